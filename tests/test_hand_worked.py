"""Reports over small tables made up for this test, against rows worked out by hand.

The tables hold NULLs, repeated rows and names in several spellings.
"""

import datetime as dt
import tempfile

import pytest

from custodian.plans import access, campaigns, content, identity, requests, retention, scan
from tests.test_whole_jobs import write


def on(year, month=1, day=1):
    return dt.datetime(year, month, day)


def rows(columns, *values):
    names = columns.split()
    return [dict(zip(names, v, strict=True)) for v in values]


@pytest.fixture(scope="module")
def tables(spark):
    return write(
        spark, tempfile.mkdtemp(prefix="custodian-test-"),
        role_catalog=rows("role_id role_name", (1, "System Administrator"), (5, "Survey Editor"), (6, "Respondent")),
        accounts=rows(
            "unique_identifier roles created_by created_at",
            ("CORP\\Ann", ["Respondent", None, "Survey Editor"], "root", on(2020)), ("bo", None, "BO ", None),
            ("BO ", [], None, on(2025)), ("ann", ["respondent"], None, None)),
        identity_roles=rows("unique_identifier role_id", ("corp\\ann ", 5), ("CORP\\Ann", 5), ("CORP\\Ann", 9), ("bo", 6), ("bo", 6),
                            ("ghost", 6), (None, 1), (None, 1)),
        login_activity=rows("unique_identifier last_login", ("bo", on(2023, 12, 31)), ("BO", None), ("corp\\ann", on(2024, 2))),
        content_items=rows(
            "item_id kind survey_id created_by created_at modified_by modified_at last_sent deleted",
            (1, "Survey", None, "ann", on(2024, 5), "Gone ", on(2023, 3, 5), None, None),
            (2, "SURVEY", None, "gone", on(2023, 3), None, None, None, True),
            (3, "Invitation", 1, None, on(2022), "bo", on(2022, 2), on(2022, 6), None),
            (4, "invitation", 3, "GONE ", None, None, None, None, None),
            (5, "invitation", None, "bo", on(2023, 3, 9), None, None, None, None),
            (6, "Folder", None, "bo", on(2023, 3, 2), "zed", on(2023, 3, 2), None, None)),
        survey_responses=rows(
            "response_id survey_id unique_identifier last_edit deleted user_agent",
            (10, 1, "bo", on(2022, 12, 31), None, "UA1"), (10, 1, "bo", on(2022, 12, 31), None, "UA1"),
            (11, 1, "BO ", on(2023), False, "UA2"), (12, 2, "bo", None, True, None), (13, 2, None, on(2022), False, "UA4")),
        response_answers=rows(
            "answer_id response_id item_id answer_text deleted",
            (100, 10, 501, "UA1", True), (101, 11, 501, "", None), (102, 12, 1, "x", False), (103, 99, 1, None, True),
            (104, 13, 501, "other", False), (105, 12, 501, "UA3", True)),
        survey_exports=rows("survey_id content", (1, "a@X.io A@x.io;b@y.co.uk"), (2, "nobody")),
        invitation_campaigns=rows("campaign_id survey_id", (1, 1), (2, 1)),
        invitation_recipients=rows(
            "campaign_id position email status", (1, 0, "A@x.io ", "Valid"), (1, 1, "a@X.io", "valid"), (1, 2, None, None),
            (1, 3, "b@x.io", "Valid"), (9, 0, "a@x.io", "Valid"), (9, 1, "a@x.io", "Valid")),
        api_outcomes=rows(
            "request_key attempted_at ok",
            ("DELETE /api/v1/surveys/1/invitations/2", on(2024), False), ("DELETE /api/v1/surveys/1/invitations/2", on(2024), False),
            ("DELETE /api/v1/surveys/1/invitations/2", on(2025), True), ("DELETE /api/v1/surveys/1", on(2024), None),
            ("PUT /api/v1/contacts/bo/roles", on(2024), False), ("GET /", on(2024), True),
            ("POST /api/v1/surveys/1/responses/bulk-delete", on(2024), True),
            ("POST /api/v1/surveys/1/responses/bulk-delete", on(2025), False)))


EXPECTED = {
    access.role_holder_counts: [(1, "System Administrator", 0, 0), (5, "Survey Editor", 1, 1), (6, "Respondent", 2, 1)],
    access.orphan_role_assignments: [
        ("CORP\\Ann", 9, "unknown_role", 1), ("ghost", 6, "unknown_identity", 1), (None, 1, "null_identity", 2)],
    access.role_source_drift: [("CORP\\Ann", ["respondent"], []), ("BO ", [], ["respondent"]), ("ann", ["respondent"], [])],
    access.dormant_accounts: [("bo", on(2023, 12, 31), False), ("BO ", on(2023, 12, 31), False)],
    access.last_admin_action: [("ann", 1, on(2024, 5)), ("gone", 3, on(2023, 3, 5)), ("bo", 3, on(2023, 3, 9)), ("root", 1, on(2020))],
    access.admin_actions_by_month: [
        (dt.date(2024, 5, 1), "survey.created", 1, 1), (dt.date(2023, 3, 1), "survey.created", 1, 1),
        (dt.date(2023, 3, 1), "survey.modified", 1, 1), (dt.date(2023, 3, 1), "invitation.created", 1, 1),
        (dt.date(2023, 3, 1), "folder.created", 1, 1), (dt.date(2020, 1, 1), "account.created", 1, 1)],
    identity.identity_collisions: [("ann", 2, ["CORP\\Ann", "ann"]), ("bo", 2, ["BO ", "bo"])],
    content.orphan_invitations: [(4, 3, "GONE ", None), (5, None, "bo", None)],
    content.purge_plan_by_owner: [(None, 1, 1), ("gone", 3, 1)],
    content.orphaned_content_owners: [("gone", "survey", 1, on(2023, 3), on(2023, 3)), ("gone", "invitation", 1, None, None)],
    requests.failed_requests_by_step: [
        ("delete_invitation", 1, 1, 0, 0, 1), ("delete_survey", 1, 0, 0, 1, 0), ("replace_roles", 1, 0, 1, 0, 0),
        ("other", 1, 1, 0, 0, 0), ("bulk_delete_responses", 1, 0, 1, 0, 1)],
    campaigns.recipient_duplicates: [(1, "a@x.io", 2, [0, 1]), (9, "a@x.io", 2, [0, 1])],
    campaigns.campaign_recipient_summary: [(1, 4, 2, 2, 2), (2, 0, 0, 0, 0)],
    retention.answers_of_stale_responses: [(100, 10, 501, True), (104, 13, 501, False)],
    retention.responses_of_deleted_surveys: [(13, 2, on(2022))],
    retention.responses_by_respondent: [("bo", 2, 1, 2, on(2023))],
    retention.retention_summary: [(2, 4, 2)],
    retention.answer_cascade_gaps: [(100, 10, "deleted_under_live"), (102, 12, "live_under_deleted"), (103, 99, "orphan")],
    retention.retention_forecast: [(1, dt.date(2022, 12, 1), 1, 1), (1, dt.date(2023, 1, 1), 1, 2), (2, dt.date(2022, 1, 1), 1, 1)],
    retention.stale_answer_volume: [(1, 1, 3), (2, 1, 5)],
    scan.email_domains_by_survey: [(1, "x.io", 2, 1), (1, "y.co.uk", 1, 1)],
    scan.device_capture_coverage: [(1, 2, 1, 1), (2, 2, 2, 0)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, tables, job):
    assert sorted(map(tuple, job(spark, tables).collect()), key=repr) == sorted(EXPECTED[job], key=repr)
