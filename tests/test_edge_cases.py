"""Hand-worked edge cases on small made-up tables."""

import datetime as dt


from pyspark.sql import functions as F

from custodian.operators import content as C
from custodian.operators import retention as R
from custodian.operators import roles as RO
from custodian.operators.audit import all_time_admin_actors, recent_admin_actors
from custodian.operators.campaigns import invitation_campaign_requests, invalid_recipients
from custodian.operators.identity import (
    MIGRATED_COLUMNS, converted_usernames, migrate_table, rewritten_values,
)
from custodian.operators.scan import backfill_device_answers, email_scan_report
from custodian.schemas import TABLE_SCHEMAS

C0 = "2023-01-01 00:00:00"


def table(spark, name, rows):
    """A governance table from dicts; missing columns are NULL."""
    schema = TABLE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def d(s):
    return dt.datetime.fromisoformat(s)


def test_stale_rules_and_idempotent_soft_delete(spark):
    responses = table(spark, "survey_responses", [
        dict(response_id=1, survey_id=7, last_edit=d("2022-01-01"), deleted=None),
        dict(response_id=2, survey_id=7, last_edit=d("2022-01-01"), deleted=False),
        dict(response_id=3, survey_id=7, last_edit=d("2022-01-01"), deleted=True, deleted_date=d("2022-06-01")),
        dict(response_id=4, survey_id=7, last_edit=d("2023-01-01"), deleted=None),
        dict(response_id=5, survey_id=8, last_edit=None, deleted=None),
        dict(response_id=1, survey_id=7, last_edit=d("2022-01-01"), deleted=None),
    ])
    answers = table(spark, "response_answers", [
        dict(answer_id=10, response_id=1, item_id=1, deleted=None),
        dict(answer_id=11, response_id=3, item_id=1, deleted=False),
        dict(answer_id=12, response_id=4, item_id=1, deleted=None),
    ])
    assert sorted(r.response_id for r in R.stale_responses(responses, C0).collect()) == [1, 1, 2]
    ids = R.stale_responses(responses, C0).select("response_id").distinct()
    new_r = R.soft_delete_responses(responses, C0, "2026-12-15 00:00:00")
    new_a = R.cascade_soft_delete(answers, ids)
    rows = {(r.response_id, r.deleted, r.deleted_date) for r in new_r.collect()}
    assert (3, True, d("2022-06-01")) in rows and (4, None, None) in rows
    assert (1, True, d("2026-12-15")) in rows and new_r.count() == 6
    assert {r.answer_id: r.deleted for r in new_a.collect()} == {10: True, 11: False, 12: None}
    # Running again on the output finds nothing more and changes nothing.
    assert R.stale_responses(new_r, C0).count() == 0
    again = R.soft_delete_responses(new_r, C0, "2030-01-01 00:00:00")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, new_r.collect()), key=repr)
    b = R.bulk_delete_batches(R.stale_responses(responses, C0)).collect()
    assert [(r.survey_id, r.n_responses, list(r.response_ids)) for r in b] == [(7, 2, [1, 2])]


def test_bulk_delete_batches_split(spark):
    rows = [dict(response_id=i, survey_id=1, last_edit=d("2020-01-01")) for i in range(1, 26)]
    stale = table(spark, "survey_responses", rows)
    b = sorted(R.bulk_delete_batches(stale, max_batch=10).collect(), key=lambda r: r.batch)
    assert [r.n_responses for r in b] == [9, 10, 6]
    assert [x for r in b for x in r.response_ids] == list(range(1, 26))
    assert all(r.n_responses <= 10 for r in b)


def _content(spark):
    return table(spark, "content_items", [
        dict(item_id=1, kind="Survey", created_at=d("2022-01-01"), modified_at=d("2024-06-01"), deleted=False),
        dict(item_id=2, kind="survey", created_at=d("2024-01-01"), deleted=False),
        dict(item_id=3, kind="Invitation", survey_id=1, last_sent=d("2022-01-01")),
        dict(item_id=4, kind="Invitation", survey_id=1, last_sent=None),
        dict(item_id=5, kind="Invitation", survey_id=99, last_sent=d("2022-01-01")),
        dict(item_id=6, kind="Report", report_type="dashboard", modified_at=d("2022-01-01")),
        dict(item_id=7, kind="Report", report_type="Classic", modified_at=d("2022-01-01")),
        dict(item_id=8, kind="StyleTemplate", name="DEFAULT", created_at=d("2022-01-01"), is_editable=True, in_use=False),
        dict(item_id=9, kind="StyleTemplate", name=" Default", created_at=d("2022-01-01"), is_editable=True, in_use=False),
        dict(item_id=10, kind="StyleTemplate", name=None, created_at=d("2022-01-01"), is_editable=True, in_use=False),
        dict(item_id=11, kind="StyleTemplate", name="x", created_at=d("2022-01-01"), is_editable=False, in_use=False),
        dict(item_id=12, kind="StyleTemplate", name="y", created_at=d("2022-01-01"), is_editable=True, in_use=True),
        dict(item_id=13, kind="StyleTemplate", name="z", created_at=d("2022-01-01"), is_editable=True, in_use=None),
    ])


def test_content_purge_plan_rules(spark):
    plan = {r.item_id: (r.step, r.kind, r.survey_id, r.mode)
            for r in C.content_purge_plan(_content(spark), C0).collect()}
    assert plan == {1: (3, "survey", 1, "soft"), 3: (1, "invitation", 1, "hard"), 6: (2, "report", None, "hard"),
                    9: (4, "style_template", None, "hard"), 10: (4, "style_template", None, "hard")}


def test_purge_content_kinds_and_idempotence(spark):
    content = _content(spark)
    only_reports = C.purge_content(content, C0, ("report",))
    assert only_reports.count() == content.count() - 1
    assert sorted(map(tuple, only_reports.filter("item_id <> 6").collect()), key=repr) == \
        sorted(map(tuple, content.filter("item_id <> 6").collect()), key=repr)
    out = C.purge_content(content, C0)
    again = C.purge_content(out, C0)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)
    assert {r.item_id for r in out.collect()} == {1, 2, 4, 5, 7, 8, 11, 12, 13}
    assert out.filter("item_id = 1").first().deleted is True


def test_style_edits_credit_creator_and_folders(spark):
    content = table(spark, "content_items", [
        dict(item_id=1, kind="StyleTemplate", created_by="ann", created_at=d("2023-01-01"),
             modified_by="bo", modified_at=d("2024-06-01")),
        dict(item_id=2, kind="Folder", created_by="cy", created_at=d("2024-06-01")),
    ])
    accounts = table(spark, "accounts", [])
    cut = "2024-01-01 00:00:00"
    assert [r.actor for r in recent_admin_actors(content, accounts, cut).collect()] == ["ann"]
    assert [r.actor for r in recent_admin_actors(content, accounts, cut, True).collect()] == ["bo"]
    assert {r.actor_key for r in all_time_admin_actors(content, accounts).collect()} == {"ann", "bo", "cy"}


def test_role_reassignment_cases(spark):
    catalog = table(spark, "role_catalog", [dict(role_id=i + 1, role_name=n) for i, n in enumerate(
        ["System Administrator", "Contact Administrator", "Survey Administrator", "Report Administrator",
         "Survey Editor", "Respondent", "Report Viewer", "Custom"])])
    ir = table(spark, "identity_roles", [
        dict(unique_identifier="dee", role_id=5), dict(unique_identifier="eli", role_id=6),
        dict(unique_identifier="admin", role_id=1), dict(unique_identifier="fox", role_id=8),
        dict(unique_identifier=None, role_id=6)])
    accounts = table(spark, "accounts", [dict(unique_identifier=u) for u in ["dee", "eli", "admin", "fox"]])
    logins = table(spark, "login_activity", [dict(unique_identifier="ELI ", last_login=d("2024-06-01"))])
    content = table(spark, "content_items", [dict(item_id=1, kind="Survey", created_by="eli", created_at=d("2020-01-01"))])
    rc = RO.RoleChange(spark, ir, catalog, logins, accounts, content, "2024-05-23 00:00:00")
    roles = {}
    for r in rc.new_roles().collect():
        roles.setdefault(r.identity_key, set()).add(r.role_id)
    assert roles["dee"] == {5, 6, 7} and roles["eli"] == {2, 3, 4, 5}
    assert roles["admin"] == {1} and roles["fox"] == {6, 7} and roles[None] == {6}
    unprotected = {}
    for r in rc.new_roles(protect_admins=False).collect():
        unprotected.setdefault(r.identity_key, set()).add(r.role_id)
    assert unprotected["dee"] == {6, 7} and unprotected["admin"] == {1}


def test_demotion_cases(spark):
    catalog = table(spark, "role_catalog", [dict(role_id=5, role_name="Survey Editor"),
                                            dict(role_id=6, role_name="Respondent")])
    accounts = table(spark, "accounts", [dict(unique_identifier=u) for u in ["ANN", "Admin", "", "bo"]])
    content = table(spark, "content_items", [dict(item_id=1, kind="Survey", created_by="ann",
                                                  created_at=d("2024-06-01"))])
    keep = RO.keep_keys(spark)
    cands = RO.demotion_candidates(accounts, content, "2024-01-01 00:00:00", keep)
    assert [r.unique_identifier for r in cands.collect()] == ["bo"]
    ir = table(spark, "identity_roles", [dict(unique_identifier="bo", role_id=5),
                                         dict(unique_identifier="ann", role_id=5)])
    out = {(r.identity_key, r.role_id) for r in RO.replace_roles(ir, cands, catalog, ["Respondent"]).collect()}
    assert out == {("bo", 6), ("ann", 5)}


def test_classify_admin_status(spark):
    accounts = table(spark, "accounts", [
        dict(unique_identifier="a", roles=["survey editor"]), dict(unique_identifier="b", roles=["Respondent"]),
        dict(unique_identifier="c", roles=[]), dict(unique_identifier="d", roles=None),
        dict(unique_identifier="e", roles=[None, "SYSTEM ADMINISTRATOR"])])
    got = {r.unique_identifier: r.is_admin for r in RO.classify_admin_status(accounts).collect()}
    assert got == {"a": True, "b": False, "c": False, "d": None, "e": True}


def test_migration_rewrites_and_is_idempotent(spark):
    ir = table(spark, "identity_roles", [dict(unique_identifier="A\\bo", role_id=6),
                                         dict(unique_identifier="B\\Bo", role_id=6),
                                         dict(unique_identifier="cy", role_id=6),
                                         dict(unique_identifier="A\\", role_id=6)])
    sr = table(spark, "survey_responses", [dict(response_id=1, survey_id=1, unique_identifier="A\\bo")])
    ci = table(spark, "content_items", [dict(item_id=1, kind="Report", created_by="A\\bo"),
                                        dict(item_id=2, kind="folder", created_by="A\\bo")])
    tables = {"identity_roles": ir, "survey_responses": sr, "content_items": ci}
    rw = {(r.table_name, r.old_value): (r.new_value, r.n_rows) for r in rewritten_values(tables).collect()}
    assert rw == {("identity_roles", "A\\bo"): ("bo", 1), ("identity_roles", "B\\Bo"): ("Bo", 1),
                  ("identity_roles", "A\\"): ("", 1), ("survey_responses", "A\\bo"): ("bo", 1),
                  ("content_items", "A\\bo"): ("bo", 1)}
    names = {r.username_key: r.username for r in converted_usernames(rewritten_values(tables)).collect()}
    assert names == {"bo": "Bo", "": ""}
    migrated = {n: migrate_table(df, tuple(c for c in MIGRATED_COLUMNS if c.table == n)) for n, df in tables.items()}
    assert rewritten_values(migrated).count() == 0
    assert {r.created_by for r in migrated["content_items"].collect()} == {"A\\bo", "bo"}


def test_scan_report_cases(spark):
    content = table(spark, "content_items", [dict(item_id=1, kind="Survey"), dict(item_id=2, kind="Survey"),
                                             dict(item_id=3, kind="Survey"), dict(item_id=4, kind="Folder")])
    exports = table(spark, "survey_exports", [dict(survey_id=1, content="clean"),
                                              dict(survey_id=2, content="a@b.co and A@B.CO"),
                                              dict(survey_id=4, content="x@y.io")])
    got = {r.survey_id: (r.n_matches, r.emails, r.edit_url)
           for r in email_scan_report(content, exports, "https://h").collect()}
    assert got == {1: (0, [], None), 2: (2, ["a@b.co", "A@B.CO"], "https://h/admin/surveys/2"), 3: (None, None, None)}


def test_backfill_rule(spark):
    answers = table(spark, "response_answers", [
        dict(answer_id=i, response_id=i, item_id=501, answer_text="a") for i in range(1, 5)] + [
        dict(answer_id=9, response_id=1, item_id=7, answer_text="keep")])
    responses = table(spark, "survey_responses", [
        dict(response_id=1, survey_id=1, user_agent="A"), dict(response_id=2, survey_id=1, user_agent="a"),
        dict(response_id=3, survey_id=1, user_agent=""), dict(response_id=4, survey_id=1, user_agent=None)])
    out = {r.answer_id: (r.answer_text, r.changed) for r in backfill_device_answers(answers, responses).collect()}
    assert out == {1: ("A", True), 2: ("a", False), 3: ("a", False), 4: ("a", False), 9: ("keep", None)}


def test_campaign_requests_defaults(spark):
    campaigns = table(spark, "invitation_campaigns", [dict(campaign_id=1, survey_id=5, name=None)])
    recipients = table(spark, "invitation_recipients", [
        dict(campaign_id=1, position=2, email="b@x.io", status="valid"),
        dict(campaign_id=1, position=1, email=None, status=None),
        dict(campaign_id=1, position=3, email="b@x.io", status="Valid")])
    import json
    reqs = {r.step: r for r in invitation_campaign_requests(campaigns, recipients, "2024-01-02 03:04:05.678999").collect()}
    assert json.loads(reqs[1].body) == {
        "name": None, "invitation_type": "Email", "created_by": "", "status": "", "allow_opt_out": True,
        "allow_auto_login": True, "invitation_link_expiration_in_hours": 168, "company_profile_id": 1000,
        "message_source_invitation_id": None}
    assert json.loads(reqs[3].body) == [{"value": None, "type": "Email"}, {"value": "b@x.io", "type": "Email"},
                                        {"value": "b@x.io", "type": "Email"}]
    assert json.loads(reqs[4].body) == {"scheduled_date": "2024-01-02T03:04:05.678Z"}
    assert reqs[2].resource == "/api/v1/surveys/5/invitations/{invitation_id}/message"
    assert json.loads(reqs[2].body)["invitation_type"] == "Email"
    assert {r.position for r in invalid_recipients(recipients).collect()} == {1, 2}


def test_per_kind_stale_filters(spark):
    content = _content(spark)
    assert [r.item_id for r in C.stale_invitations(content, C0).collect()] == [3]
    assert [r.item_id for r in C.stale_reports(content, C0).collect()] == [6]
    assert [r.item_id for r in C.stale_surveys(content, C0).collect()] == [1]
    assert sorted(r.item_id for r in C.stale_style_templates(content, C0).collect()) == [9, 10]


def test_recent_logins_keep_repeats(spark):
    logins = table(spark, "login_activity", [
        dict(unique_identifier="Ann ", last_login=d("2024-03-01")), dict(unique_identifier="ann", last_login=d("2024-03-01")),
        dict(unique_identifier="ann", last_login=d("2024-01-29")), dict(unique_identifier="bo", last_login=d("2024-03-01")),
        dict(unique_identifier="ann", last_login=None)])
    ids = table(spark, "accounts", [dict(unique_identifier="ANN")])
    assert RO.recent_logins(logins, ids, "2024-01-29 00:00:00").count() == 2


def test_group_membership_keeps_only_accepted_adds(spark):
    from custodian.operators.requests import group_membership, reconcile_outcomes
    members = spark.createDataFrame(
        [("G", "ann", "PUT g/ann"), ("G", "bo", "PUT g/bo"), ("G", "cy", "PUT g/cy")],
        "group_name string, member_key string, request_key string")
    # Made-up replies: ann's add succeeded, bo's failed, cy's has no reply.
    outcomes = spark.createDataFrame(
        [("PUT g/ann", d("2024-01-01"), True, 200, None), ("PUT g/bo", d("2024-01-01"), False, 500, "x")],
        TABLE_SCHEMAS["api_outcomes"])
    status = {r.member_key: r.status for r in reconcile_outcomes(members, outcomes).collect()}
    assert status == {"ann": "succeeded", "bo": "failed", "cy": "pending"}
    g = group_membership(members, outcomes).first()
    assert (g.group_name, g.n_members, g.body) == ("G", 1, '["ann"]')


def test_one_id_batch_is_an_array(spark):
    import json
    stale = table(spark, "survey_responses", [dict(response_id=7, survey_id=3, last_edit=d("2020-01-01"))])
    b = R.bulk_delete_batches(stale).select(F.to_json(F.struct("survey_id", "response_ids")).alias("j")).first()
    assert json.loads(b.j) == {"survey_id": 3, "response_ids": [7]}
