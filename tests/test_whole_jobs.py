"""Jobs that rewrite several tables or chain other jobs."""

import datetime as dt

import pytest

from custodian.operators import roles as RO
from custodian.operators.retention import cascade_soft_delete
from custodian.plans import campaigns, content, erasure, identity, retention, roles, scan
from custodian.schemas import TABLE_SCHEMAS
from custodian.sources import Tables
from custodian.sources.runs import Run, completed_path, completed_runs
from tests.conftest import data_root
from tests.oracle import assert_matches

JOBS = [(retention.retention_cycle, retention.RETENTION_CYCLE_SQL),
        (identity.personal_data_inventory, identity.PERSONAL_DATA_INVENTORY_SQL),
        (scan.mask_email_addresses, scan.MASK_EMAIL_ADDRESSES_SQL),
        (content.content_handover, content.CONTENT_HANDOVER_SQL),
        (retention.survey_answer_results, retention.SURVEY_ANSWER_RESULTS_SQL),
        (erasure.erase_accounts, erasure.ERASE_ACCOUNTS_SQL),
        (campaigns.recipient_verdicts, campaigns.RECIPIENT_VERDICTS_SQL),
        (campaigns.invitation_reminders, campaigns.INVITATION_REMINDERS_SQL),
        (scan.find_text_values, scan.FIND_TEXT_VALUES_SQL),
        (campaigns.campaign_response_reach, campaigns.CAMPAIGN_RESPONSE_REACH_SQL),
        (identity.import_converted_contacts, identity.IMPORT_CONVERTED_CONTACTS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql):
    tables = f"{data_root()}/{folder}"
    assert_matches(job(spark, tables), tables, sql)


def day(n):
    return dt.datetime(2022, 1, 1) + dt.timedelta(n)


def write(spark, folder, **tables):
    """Small tables made up for a test; columns that a row leaves out are NULL."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_cycle_expires_responses_of_purged_surveys(spark, scratch, monkeypatch):
    new = dt.datetime(2025, 1, 1)
    tables = write(
        spark, f"{scratch}/in",
        content_items=[{"item_id": 1, "kind": "SURVEY", "created_at": day(0)}, {"item_id": 2, "kind": "Survey", "created_at": new},
                       {"item_id": 3, "kind": "Report", "created_at": day(0), "deleted": True}],
        survey_responses=[{"response_id": 10, "survey_id": 1, "last_edit": new}, {"response_id": 10, "survey_id": 1, "last_edit": new},
                          {"response_id": 11, "survey_id": 2, "last_edit": day(3), "deleted": False},
                          {"response_id": 12, "survey_id": 2, "last_edit": new}, {"response_id": 13, "survey_id": 3, "last_edit": None},
                          {"response_id": 14, "survey_id": 1, "last_edit": day(3), "deleted": True, "deleted_date": day(9)}],
        response_answers=[{"answer_id": i, "response_id": r, "item_id": 1, "deleted": d} for i, (r, d) in enumerate(
            [(10, None), (10, False), (10, True), (11, None), (12, None), (14, None), (99, None)])])
    cycle = f"{scratch}/cycle"

    def stopped(*_):
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(retention.ret, "cascade_soft_delete", stopped)
        with pytest.raises(InterruptedError):
            retention.retention_cycle(spark, tables, out_dir=cycle)
    with pytest.raises(FileNotFoundError):
        retention.cycle_tables(spark, cycle)
    before = completed_path(spark, f"{cycle}/purged")
    rows = {r.response_id: tuple(r)[2:] for r in retention.retention_cycle(spark, tables, out_dir=cycle).collect()}
    now = dt.datetime(2026, 12, 15)
    assert completed_path(spark, f"{cycle}/purged") == before
    assert rows == {10: (True, now, "survey_deleted", 2), 11: (True, now, "stale", 1), 12: (None, None, None, 0),
                    13: (None, None, None, 0), 14: (True, day(9), None, 0)}
    final = retention.cycle_tables(spark, cycle)
    left = {r.answer_id for r in Tables(spark, final).response_answers.filter("deleted is not true").collect()}
    assert left == {4, 5, 6} and cascade_soft_delete is retention.ret.cascade_soft_delete
    # On its own result the cycle changes nothing.
    joined = f"{scratch}/again-in"
    for name in ("content_items", "survey_responses", "response_answers"):
        getattr(Tables(spark, final), name).write.parquet(f"{joined}/{name}.parquet")
    retention.retention_cycle(spark, joined, out_dir=f"{scratch}/again")
    again = Tables(spark, retention.cycle_tables(spark, f"{scratch}/again"))
    for name in ("content_items", "survey_responses", "response_answers"):
        assert same(getattr(again, name), getattr(Tables(spark, final), name))


def test_merged_accounts_take_over_everything(spark, scratch):
    tables = write(
        spark, f"{scratch}/in",
        accounts=[{"unique_identifier": "CORP\\bo", "email": "Bo@x.io", "created_by": "corp\\BO "}, {"unique_identifier": "bo", "email": "n/a"},
                  {"unique_identifier": "robert", "email": " bo@X.io", "modified_by": "nobody"}, {"unique_identifier": "cy"}],
        identity_roles=[{"unique_identifier": u, "role_id": r} for u, r in
                        [("BO", 1), ("robert", 1), ("robert", 6), ("robert ", 6), ("ghost", 2), (None, 3)]],
        login_activity=[{"unique_identifier": u, "last_login": t} for u, t in [("bo", day(1)), ("Robert", day(2)), ("bo", None)]],
        survey_responses=[{"response_id": i, "survey_id": 1, "unique_identifier": u} for i, u in [(1, "robert"), (1, "robert"), (2, "bo"), (3, None)]],
        content_items=[{"item_id": 1, "kind": "Survey", "created_by": "CORP\\BO", "modified_by": "robert"}, {"item_id": 2, "kind": "Survey", "created_by": "cy "}])
    got = identity.merge_accounts(spark, tables, out_dir=f"{scratch}/merged")
    assert sorted(map(tuple, got.collect())) == [("CORP\\bo", 3, [1, 6], day(2), 2, 1), ("cy", 1, [], None, 0, 1)]
    out = completed_path(spark, f"{scratch}/merged")
    merged = Tables(spark, out)
    assert {(r.unique_identifier, r.created_by, r.modified_by) for r in merged.accounts.collect()} == {
        ("CORP\\bo", "CORP\\bo", None), ("cy", None, None)}
    assert sorted(map(tuple, merged.identity_roles.collect()), key=repr) == sorted(
        [("CORP\\bo", 1), ("CORP\\bo", 6), ("ghost", 2), (None, 3)], key=repr)
    assert merged.survey_responses.count() == 4 and merged.content_items.filter("modified_by = 'CORP\\\\bo'").count() == 1
    assert {tuple(r) for r in spark.read.parquet(f"{out}/removed_accounts").collect()} == {("bo", "CORP\\bo"), ("robert", "CORP\\bo")}
    identity.merge_accounts(spark, out, out_dir=f"{scratch}/again")
    again = completed_path(spark, f"{scratch}/again")
    assert spark.read.parquet(f"{again}/moves").isEmpty() and same(Tables(spark, again).accounts, merged.accounts)


def test_merged_tables_hold_every_row_once(spark, sf001, scratch):
    report = identity.merge_accounts(spark, sf001, out_dir=f"{scratch}/merged")
    before, after = Tables(spark, sf001), Tables(spark, completed_path(spark, f"{scratch}/merged"))
    for name in ("login_activity", "survey_responses", "content_items"):
        assert getattr(before, name).count() == getattr(after, name).count()
    assert report.count() == after.accounts.count() == identity.identity_merge_groups(spark, sf001).select("group_id").distinct().count()


def test_role_history_ignores_runs_that_never_completed(spark, scratch):
    def version(number, rows, complete=True):
        run = Run(spark, f"{scratch}/history/{number}", "roles")
        spark.createDataFrame(rows, TABLE_SCHEMAS["identity_roles"]).write.parquet(f"{run.path}/identity_roles.parquet")
        if complete:
            run.complete()

    tables = write(spark, f"{scratch}/in", identity_roles=[{"unique_identifier": u, "role_id": r} for u, r in [
        ("Bo ", 2), ("bo", 1), ("cy", 6), (None, 1)]])
    version("b", [("bo", 1), ("di", 7)])
    version("stopped", [("bo", 9)], complete=False)
    version("a", [("bo", 1), ("bo", 1)])
    assert len(completed_runs(spark, f"{scratch}/history")) == 2
    got = sorted(tuple(r) for r in roles.role_history(spark, tables, f"{scratch}/history").collect())
    assert got == [(1, "bo", [1, 2], [1]), (1, "cy", [6], []), (1, "di", [], [7]), (2, "bo", [1], [1]), (2, "di", [7], [])]
    with pytest.raises(ValueError):
        RO.role_history([Tables(spark, tables).identity_roles])


def test_masked_tables_hold_no_address(spark, scratch):
    texts = ["a@b.io", "x a@b.com_c@d.org@e.net\r\n\"q\"", "a@b.com@c.com", "no at", "@", None, "x@a@b.com", "$1 \\n a@b.io"]
    tables = write(spark, f"{scratch}/in", response_answers=[
        {"answer_id": i, "response_id": 1, "item_id": 1, "answer_text": t} for i, t in enumerate(texts)])
    got = scan.mask_email_addresses(spark, tables, "<$0\\>", out_dir=f"{scratch}/masked")
    assert sorted((r.id, r.n_masked, r.text) for r in got.collect()) == [
        (0, 1, "<$0\\>"), (1, 2, "x <$0\\><$0\\>@e.net\r\n\"q\""), (2, 1, "<$0\\>@c.com"), (6, 1, "x@<$0\\>"), (7, 1, "$1 \\n <$0\\>")]
    out = completed_path(spark, f"{scratch}/masked")
    assert Tables(spark, out).response_answers.count() == len(texts)
    assert scan.mask_email_addresses(spark, out).collect() == []
    with pytest.raises(ValueError):
        scan.mask_email_addresses(spark, tables, "hidden")


def test_clean_up_removes_old_deletions_with_their_answers(spark, scratch):
    old, late = dt.datetime(2026, 8, 31), dt.datetime(2026, 9, 1)
    tables = write(
        spark, f"{scratch}/in",
        survey_responses=[{"response_id": i, "survey_id": 7, "deleted": d, "deleted_date": t} for i, d, t in [
            (1, True, old), (1, True, old), (2, True, late), (3, True, None), (4, False, old), (5, None, old), (6, True, old)]],
        response_answers=[{"answer_id": i, "response_id": r, "item_id": 1, "deleted": d} for i, (r, d) in enumerate(
            [(1, True), (1, None), (2, True), (4, False), (99, None), (99, None)])])
    with pytest.raises(PermissionError):
        retention.clean_up_deleted_responses(spark, tables, approve=lambda *sizes: sizes != (2, 2), out_dir=f"{scratch}/clean")
    got = retention.clean_up_deleted_responses(spark, tables, out_dir=f"{scratch}/clean")
    assert sorted(map(tuple, got.collect())) == [(1, 7, old, 2), (6, 7, old, 0)]
    out = completed_path(spark, f"{scratch}/clean")
    assert sorted(r.response_id for r in Tables(spark, out).survey_responses.collect()) == [2, 3, 4, 5]
    assert sorted(r.answer_id for r in Tables(spark, out).response_answers.collect()) == [2, 3, 4, 5]
    assert retention.clean_up_deleted_responses(spark, out).isEmpty()
    with pytest.raises(FileExistsError):
        retention.clean_up_deleted_responses(spark, tables, out_dir=f"{scratch}/clean")


def test_restored_tables_equal_an_expiry_with_the_right_cutoff(spark, sf001, scratch):
    retention.expire_responses(spark, sf001, "2023-06-24", out_dir=f"{scratch}/late")
    retention.expire_responses(spark, sf001, "2023-01-01", out_dir=f"{scratch}/right")
    got = retention.restore_expired_responses(spark, sf001, f"{scratch}/late", "2023-01-01", out_dir=f"{scratch}/restored")
    assert not got.isEmpty()
    restored, right = (Tables(spark, completed_path(spark, f"{scratch}/{run}")) for run in ("restored", "right"))
    for name in ("survey_responses", "response_answers"):
        assert same(getattr(restored, name), getattr(right, name))
    assert retention.restore_expired_responses(
        spark, sf001, f"{scratch}/late", "2023-01-01", completed_path(spark, f"{scratch}/restored")).isEmpty()


def test_restoring_keeps_what_changed_since_the_expiry(spark, scratch):
    edited, again = dt.datetime(2023, 3, 1), dt.datetime(2026, 12, 20)
    responses = [{"response_id": i, "survey_id": 1, "last_edit": edited, "deleted": d} for i, d in [(1, None), (2, False), (3, None)]]
    answers = [{"answer_id": i, "response_id": r, "item_id": 1, "answer_text": "a", "deleted": d} for i, r, d in [
        (10, 1, False), (11, 1, True), (20, 2, None), (30, 3, None)]]
    tables = write(spark, f"{scratch}/in", survey_responses=responses, response_answers=answers)
    retention.expire_responses(spark, tables, "2023-06-24", out_dir=f"{scratch}/late")
    # Since then response 3 was deleted anew, response 4 and answer 12 came in, and answer 10 got another text.
    now = dt.datetime(2026, 12, 15)
    current = write(
        spark, f"{scratch}/current",
        survey_responses=[r | {"deleted": True, "deleted_date": again if r["response_id"] == 3 else now} for r in responses]
        + [{"response_id": 4, "survey_id": 1, "last_edit": edited, "deleted": True, "deleted_date": now}],
        response_answers=[a | {"deleted": True, "answer_text": "b" if a["answer_id"] == 10 else "a"} for a in answers]
        + [{"answer_id": 12, "response_id": 1, "item_id": 2, "deleted": True}])
    got = retention.restore_expired_responses(spark, tables, f"{scratch}/late", current_dir=current, out_dir=f"{scratch}/restored")
    assert sorted(map(tuple, got.collect())) == [(1, 1, None, None, 1), (2, 1, False, None, 1)]
    restored = Tables(spark, completed_path(spark, f"{scratch}/restored"))
    assert {r.response_id: (r.deleted, r.deleted_date) for r in restored.survey_responses.collect()} == {
        1: (None, None), 2: (False, None), 3: (True, again), 4: (True, now)}
    assert {r.answer_id: (r.answer_text, r.deleted) for r in restored.response_answers.collect()} == {
        10: ("b", False), 11: ("a", True), 12: (None, True), 20: ("a", None), 30: ("a", True)}


def test_reminders_go_to_valid_addresses_without_an_answer(spark, scratch):
    emails = ["Bo@x.io ", "bo@X.io", "cy@x.io", "x at y", None, "di@x.io", "DI@x.io", "ed@x.io", "ed@x.io\n"]
    tables = write(
        spark, f"{scratch}/in",
        invitation_campaigns=[{"campaign_id": c, "survey_id": s, "name": "n"} for c, s in [(1, 10), (2, 20), (3, 10)]],
        invitation_recipients=[{"campaign_id": 1, "position": i, "email": e} for i, e in enumerate(emails)]
        + [{"campaign_id": 2, "position": 5, "email": "cy@x.io"}, {"campaign_id": 3, "position": 0, "email": "cy@x.io"},
           {"campaign_id": 9, "position": 0, "email": "bo@x.io"}],
        address_opt_outs=[{"email": e} for e in [" Di@X.io", " di@x.io", None]],
        accounts=[{"unique_identifier": u, "email": e} for u, e in [("A\\cy", "CY@x.io"), ("cy2", "cy@x.io"), ("bo", "bo@x.io"), (None, "ed@x.io")]],
        survey_responses=[{"response_id": i, "survey_id": s, "unique_identifier": u} for i, (s, u) in enumerate(
            [(10, "a\\CY "), (20, "bo"), (10, None)])])
    verdicts = {(r.campaign_id, r.position): r.status for r in campaigns.recipient_verdicts(spark, tables).collect()}
    assert [verdicts[1, i] for i in range(9)] == [
        "Valid", "Duplicate", "Valid", "Invalid", "Invalid", "Unsubscribed", "Unsubscribed", "Valid", "Invalid"]
    got = campaigns.invitation_reminders(spark, tables, out_dir=f"{scratch}/reminders")
    assert sorted(map(tuple, got.collect())) == [(1, 0, 10, "Bo@x.io"), (1, 7, 10, "ed@x.io"), (2, 5, 20, "cy@x.io")]
    requests = campaigns.read_campaign_requests(spark, completed_path(spark, f"{scratch}/reminders")).collect()
    assert sorted((r.campaign_id, r.step) for r in requests) == [(c, step) for c in (1, 2) for step in (1, 2, 3, 4)]
    assert {r.body for r in requests if r.step == 3 and r.campaign_id == 1} == {
        '[{"value":"Bo@x.io","type":"Email"},{"value":"ed@x.io","type":"Email"}]'}


def test_text_values_are_found_where_they_stand_free(spark, scratch):
    names = ["CORP\\Bo", "bo ", "bo.li", "-x-", "\u00e9va", "...", None, "a+b*", "\U00010400q"]
    texts = ["ask Bo.", "book bo1", "BO.LI@x", "bo.lin", "a-x-", " -x-", "\u00c9VA!", "a+b*", "aa+b*", None, "", "abo.li", "\U00010428Q"]
    tables = write(spark, f"{scratch}/in", accounts=[{"unique_identifier": n} for n in names],
                   response_answers=[{"answer_id": i, "response_id": 1, "item_id": 1, "answer_text": t} for i, t in enumerate(texts)],
                   survey_exports=[{"survey_id": 3, "content": "x;bo\nbo;y"}])
    assert sorted(map(tuple, scan.find_text_values(spark, tables).collect())) == sorted([
        ("bo", "answer", 0), ("bo", "answer", 2), ("bo", "answer", 3), ("bo", "export", 3), ("bo.li", "answer", 2),
        ("-x-", "answer", 5), ("\u00e9va", "answer", 6), ("a+b*", "answer", 7), ("\U00010428q", "answer", 12)])
    odd = spark.createDataFrame([("q\\E.*r",), ("LI",)], "wanted string")
    assert {tuple(r) for r in scan.find_text_values(spark, tables, odd).collect()} == {("li", "answer", 2), ("li", "answer", 11)}


def test_erased_people_leave_only_anonymous_results(spark, scratch):
    tables = write(
        spark, f"{scratch}/in",
        accounts=[{"unique_identifier": u, "email": e, "created_by": c} for u, e, c in [
            ("Bo", "bo@x.io", "bo"), ("cy", "Team@x.io", "BO "), ("di", "team@x.io", None), ("admin", "admin@x.io", "cy")]],
        identity_roles=[{"unique_identifier": u, "role_id": 1} for u in ("bo", "BO ", "di", None)],
        login_activity=[{"unique_identifier": "bo"}, {"unique_identifier": "A\\bo"}],
        content_items=[{"item_id": 1, "kind": "Survey", "created_by": "bo", "modified_by": "bo"}],
        survey_responses=[{"response_id": i, "survey_id": 1, "unique_identifier": u} for i, u in enumerate(["bo", "bo", "di", None])],
        invitation_campaigns=[{"campaign_id": 1, "survey_id": 1, "created_by": "cy"}],
        invitation_recipients=[{"campaign_id": 1, "position": i, "email": e} for i, e in enumerate([" BO@x.io", "team@x.io", None])],
        address_opt_outs=[{"email": "bo@x.io"}],
        survey_exports=[{"survey_id": 1, "content": "bo@x.io;$1\nxbo@x.io,BO@X.io@x.io team@x.io"}, {"survey_id": 2, "content": "none"}],
        response_answers=[{"answer_id": i, "response_id": 1, "item_id": 1, "answer_text": a} for i, a in enumerate(["bo@x.io", None, "@", ""])])
    people = spark.createDataFrame([("bo",), ("CY",), ("Admin",), ("nobody",), (None,)], "unique_identifier string")
    with pytest.raises(PermissionError):
        erasure.erase_accounts(spark, tables, people, approve=lambda n: n != 2, out_dir=f"{scratch}/erased")
    got = erasure.erase_accounts(spark, tables, people, out_dir=f"{scratch}/erased")
    assert sorted(map(tuple, got.collect())) == [("Bo", 4, 4, 3), ("cy", 0, 2, 0)]
    left = Tables(spark, completed_path(spark, f"{scratch}/erased"))
    assert sorted((r.unique_identifier, r.created_by) for r in left.accounts.collect()) == [("admin", None), ("di", None)]
    assert {r.unique_identifier for r in left.identity_roles.collect()} == {"di", None}
    assert [r.unique_identifier for r in left.login_activity.collect()] == ["A\\bo"]
    assert left.content_items.filter("created_by is null and modified_by is null").count() == 1
    assert {r.response_id: r.unique_identifier for r in left.survey_responses.collect()} == {0: None, 1: None, 2: "di", 3: None}
    assert {r.position for r in left.invitation_recipients.collect()} == {1, 2}
    assert {r.survey_id: r.content for r in left.survey_exports.collect()} == {
        1: "[email];$1\nxbo@x.io,[email]@x.io team@x.io", 2: "none"}
    assert {r.answer_id: r.answer_text for r in left.response_answers.collect()} == {0: "[email]", 1: None, 2: "@", 3: ""}
