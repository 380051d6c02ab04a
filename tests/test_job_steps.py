"""The side steps of the writing jobs: approvals, outboxes, id lists, markers."""

import json
import os

from pyspark.sql import functions as F

from custodian.__main__ import main as cli
from custodian.plans import access, campaigns, content, roles
from custodian.sources import Tables
from custodian.sources.runs import completed_attempt, completed_path
from custodian.sources.sinks import read_text
from tests.conftest import data_root


def _tables():
    return f"{data_root()}/sf0.01"


def test_purge_applies_only_approved_kinds(spark, scratch):
    asked = {}

    def approve(kind, n):
        asked[kind] = n
        return kind == "report"

    out = content.purge_content(spark, _tables(), approve=approve, out_dir=f"{scratch}/purge")
    assert set(asked) == {"invitation", "report", "survey", "style_template"}
    before = Tables(spark, _tables()).content_items
    assert out.count() == before.count() - asked["report"]
    assert out.filter("lower(kind) <> 'report'").exceptAll(before.filter("lower(kind) <> 'report'")).count() == 0
    done = completed_path(spark, f"{scratch}/purge")
    outbox = spark.read.json(f"{done}/outbox")
    assert outbox.count() == asked["report"]
    assert outbox.filter(~F.col("resource").startswith("/api/v1/reports/")).count() == 0


def test_role_jobs_stop_without_approval(spark, scratch):
    preview = roles.reassign_roles(spark, _tables(), out_dir=f"{scratch}/roles", approve=lambda sizes: False)
    assert set(r.bucket for r in preview.select("bucket").distinct().collect()) <= {
        "admins_before", "respondents_before", "keep", "admins_after", "respondents_after"}
    assert completed_attempt(spark, f"{scratch}/roles") is None
    cands = roles.demote_inactive(spark, _tables(), out_dir=f"{scratch}/demote", approve=lambda n: False)
    assert set(cands.columns) == {"unique_identifier", "email", "phone_sms", "status", "is_email_verified"}
    assert completed_attempt(spark, f"{scratch}/demote") is None


def test_demotion_outbox_has_one_request_per_candidate(spark, scratch):
    roles.demote_inactive(spark, _tables(), out_dir=f"{scratch}/demote")
    done = completed_path(spark, f"{scratch}/demote")
    cands = spark.read.parquet(f"{done}/candidates")
    outbox = spark.read.json(f"{done}/outbox")
    assert outbox.count() == cands.count()
    assert {json.dumps(json.loads(r.body)) for r in outbox.select("body").distinct().collect()} == {'["Respondent"]'}


def test_admin_and_other_id_lists(spark, scratch):
    rows = access.active_users_by_status(spark, _tables(), out_dir=f"{scratch}/active")
    done = completed_path(spark, f"{scratch}/active")
    admins = spark.read.text(f"{done}/admins").count()
    others = spark.read.text(f"{done}/others").count()
    assert admins == rows.filter("is_admin").count() and others == rows.filter("NOT is_admin").count()


def test_campaign_outbox_and_warnings(spark, scratch):
    reqs = campaigns.invitation_campaign_requests(spark, _tables(), out_dir=f"{scratch}/camp")
    t = Tables(spark, _tables())
    assert reqs.count() == 4 * t.invitation_campaigns.count()
    done = completed_path(spark, f"{scratch}/camp")
    warned = spark.read.parquet(f"{done}/warnings/invalid_recipients").count()
    assert warned == t.invitation_recipients.filter(~F.col("status").eqNullSafe("Valid")).count()
    marker = json.loads(read_text(spark, f"{scratch}/camp/_complete"))
    assert int(marker["invalid_recipients"]) == warned


def test_command_line_writes_a_result(spark, scratch):
    cli(["retention.retention_summary", _tables(), "--out", f"{scratch}/summary"])
    assert spark.read.parquet(f"{scratch}/summary").count() == 1
    assert os.path.isdir(f"{scratch}/summary")
