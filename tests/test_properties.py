"""Properties that hold on the real tables: counts that must agree, sets that
must be disjoint, untouched rows, idempotence, and independence from the
number of shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from custodian.functions.identity import identity_key, strip_domain
from custodian.operators import retention as R
from custodian.operators import roles as RO
from custodian.plans import access, content, retention, roles, scan
from custodian.sources import Tables
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_batches_sum_to_stale_ids(spark, folder):
    t = Tables(spark, f"{data_root()}/{folder}")
    stale = R.stale_responses(t.survey_responses, "2023-06-24 00:00:00", live_only=False)
    total = R.bulk_delete_batches(stale).agg(F.sum("n_responses")).first()[0]
    assert total == stale.select("response_id").distinct().count()
    batched = R.bulk_delete_batches(stale, max_batch=7)
    assert batched.agg(F.sum("n_responses")).first()[0] == total
    assert batched.agg(F.max("n_responses")).first()[0] <= 7


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_counts_kept(spark, folder):
    t = Tables(spark, f"{data_root()}/{folder}")
    r, a = t.survey_responses, t.response_answers
    ids = R.stale_responses(r, "2023-01-01 00:00:00").select("response_id")
    assert R.soft_delete_responses(r, "2023-01-01 00:00:00", "2026-12-15 00:00:00").count() == r.count()
    assert R.cascade_soft_delete(a, ids).count() == a.count()
    assert r.select(strip_domain("unique_identifier")).count() == r.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_reassignment_sets_and_keep_list(spark, folder):
    t = Tables(spark, f"{data_root()}/{folder}")
    rc = RO.RoleChange(spark, t.identity_roles, t.role_catalog, t.login_activity, t.accounts, t.content_items,
                       "2024-05-23 00:00:00")
    assert rc.admins_after.join(rc.respondents_after, "identity_key").count() == 0
    new = rc.new_roles()
    before = t.identity_roles.filter(identity_key("unique_identifier") == "admin").select("role_id")
    after = new.filter(F.col("identity_key") == "admin").select("role_id")
    assert _rows(before.distinct()) == _rows(after)
    # Every protected admin keeps every role row it had.
    kept = (t.identity_roles.select(identity_key("unique_identifier").alias("identity_key"), "role_id")
            .join(rc.admins_before, "identity_key", "left_semi").distinct())
    assert kept.join(new, ["identity_key", "role_id"], "left_anti").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_demotion_is_idempotent(spark, folder):
    t = Tables(spark, f"{data_root()}/{folder}")
    cands = RO.demotion_candidates(t.accounts, t.content_items, "2024-01-01 00:00:00", RO.keep_keys(spark))
    once = RO.replace_roles(t.identity_roles, cands, t.role_catalog, ["Respondent"])
    as_rows = once.select(F.col("identity_key").alias("unique_identifier"), "role_id")
    twice = RO.replace_roles(as_rows, cands, t.role_catalog, ["Respondent"])
    assert _rows(once) == _rows(twice)


QUERIES = [retention.stale_responses_by_survey, retention.responses_by_respondent, access.access_review,
           access.admin_actions_by_month, roles.role_change_preview, roles.role_rows_to_revoke,
           content.content_purge_plan, scan.survey_pii_exposure, scan.device_capture_coverage]


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_results_do_not_depend_on_partitioning(spark, job):
    tables = f"{data_root()}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, tables))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
