"""Outboxes that are safe to send, and parameters given on the command line."""

import json

from pyspark.sql import functions as F

from custodian.__main__ import job_params
from custodian.plans import campaigns, roles, scan
from custodian.sources import Tables
from custodian.sources.runs import completed_path


def test_final_group_request_lists_exactly_the_accepted_members(spark):
    members = spark.createDataFrame([("g", m) for m in ("cy", "al", "bo")], "group_name string, member_key string")
    # Made-up replies: bo's add fails at first, cy's always.
    log = (spark.createDataFrame([("al", 1, True), ("bo", 1, False), ("bo", 2, True), ("cy", 1, False)],
                                 "member_key string, day int, ok boolean")
           .withColumn("group_name", F.lit("g"))
           .select(roles.add_request_key().alias("request_key"), "ok", F.lit(None).cast("string").alias("error"),
                   F.expr("make_timestamp_ntz(2024, 1, day, 0, 0, 0)").alias("attempted_at")))
    row = roles.finish_role_group(members, log).first()
    assert (row.n_requested, row.n_accepted, json.loads(row.body)) == (3, 2, ["al", "bo"])
    assert roles.finish_role_group(members, log.filter("not ok")).collect() == []


def test_group_outbox_has_a_key_for_each_add_and_never_empties_the_group(spark, sf001, scratch):
    members = roles.create_role_group(spark, sf001, out_dir=f"{scratch}/group").count()
    outbox = spark.read.json(f"{completed_path(spark, f'{scratch}/group')}/outbox")
    adds = outbox.filter("step = 'add_member'")
    assert adds.count() == adds.select("request_key").distinct().count() == members
    assert outbox.filter("step = 'set_members'").count() == 0


def test_campaign_requests_are_read_in_step_order(spark, sf001, scratch):
    campaigns.invitation_campaign_requests(spark, sf001, out_dir=f"{scratch}/campaigns")
    outbox = spark.read.json(f"{completed_path(spark, f'{scratch}/campaigns')}/outbox")
    steps = {}
    for row in outbox.select("campaign_id", "step").toLocalIterator():
        steps.setdefault(row.campaign_id, []).append(row.step)
    assert steps and all(s == [1, 2, 3, 4] for s in steps.values())


def test_backfilled_answers_can_be_read_as_the_answer_table(spark, sf001, scratch):
    scan.backfill_device_info(spark, sf001, out_dir=f"{scratch}/answers")
    written = Tables(spark, completed_path(spark, f"{scratch}/answers")).response_answers
    before = Tables(spark, sf001).response_answers
    assert spark.read.parquet(written.inputFiles()[0]).columns == before.columns
    assert written.count() == before.count()


def test_command_line_lists_and_flags():
    given = job_params(roles.demote_inactive, ["keep=admin", "new_roles=Respondent"])
    assert given == {"keep": ["admin"], "new_roles": ["Respondent"]}
    assert job_params(roles.reassign_roles, ["protect_admins=false", 'keep=["a","b"]']) == {
        "protect_admins": False, "keep": ["a", "b"]}
