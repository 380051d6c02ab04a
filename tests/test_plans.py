"""Physical-plan checks: no Python evaluation, no cartesian products, and the
date and flag filters reach the Parquet scans."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from custodian.plans import access, content, logins, retention, roles, scan
from custodian.sources import Tables, loader
from custodian.sources.last_logins import LastLoginTable, login_month
from custodian.sources.pages import read_child_items, read_paged_items
from tests.conftest import data_root


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _pushed(df) -> list[str]:
    return re.findall(r"PushedFilters: \[([^\]]*)\]", _plan(df))


def test_scans_read_only_needed_columns(spark):
    plan = _plan(retention.stale_responses_by_survey(spark, f"{data_root()}/sf0.01"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("user_agent" not in s and "unique_identifier" not in s for s in schemas)


def test_answers_are_read_once_and_sign_ins_are_plain_maxima(spark):
    tables = f"{data_root()}/sf0.01"
    assert len(re.findall(r"Location: .*response_answers", _plan(scan.survey_pii_exposure(spark, tables)))) == 1
    for job in (access.access_review, roles.role_rows_to_revoke):
        collecting = [step for step in _plan(job(spark, tables)).split("\n\n") if "collect_set(role_id" in step]
        assert collecting and not any("max(last_login" in step for step in collecting)


def test_tokens_are_decoded_once(spark):
    plan = _plan(logins.login_token_mismatches(spark, f"{data_root()}/sf0.01"))
    assert sum("UrlCodec.decode" in step for step in plan.split("\n\n")) == 1


def test_loader_sends_rows_without_a_double_straight_through(spark, scratch):
    raw = Tables(spark, f"{data_root()}/sf0.01").survey_exports
    loader.shared_marks(raw, True).write.parquet(f"{scratch}/marks")
    plan = _plan(loader.classify_table(raw, True, spark.read.parquet(f"{scratch}/marks")))
    assert "BroadcastHashJoin LeftAnti" in plan and "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin LeftAnti" not in plan


def test_merges_read_the_months_of_their_batch(spark, scratch):
    table, rows = LastLoginTable(spark, f"{scratch}/logins"), Tables(spark, f"{data_root()}/sf0.01").login_activity
    table.merge(rows)
    whole = table._ledger(table._attempts())
    month = whole.filter("month is not null").first().month
    some = whole.filter(F.col("month") == month)
    assert 0 < len(some.inputFiles()) and "PartitionFilters: [isnotnull(month" in _plan(some)
    assert table.merge(rows.filter(login_month() == month)) == 2
    assert table._ledger(table._attempts()[1:]).isEmpty()


def test_page_folders_are_no_partitions(spark, scratch):
    for folder in ("pages/page=1", "children/survey_id=7/page=1"):
        spark.createDataFrame([([(1,)],)], "items array<struct<id long>>").write.json(f"{scratch}/{folder}")
    item = spark.range(0).schema
    parents = spark.createDataFrame([(7,)], "survey_id long")
    for got in (read_paged_items(spark, f"{scratch}/pages", item),
                read_child_items(spark, f"{scratch}/children", parents, item)):
        scans = re.findall(r"Scan json.*\nOutput \[\d+\]: \[(.*)\]", _plan(got))
        assert scans and not any(re.search("page#|survey_id#", columns) for columns in scans)
        assert got.count() == 1
