"""Identity, scan, campaign and request jobs against their reference SQL on sf0.01."""

import pytest

from custodian.plans import campaigns as CA
from custodian.plans import identity as ID
from custodian.plans import requests as RQ
from custodian.plans import scan as SC
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (ID.migrate_identities, ID.MIGRATE_IDENTITIES_SQL, ()),
    (ID.converted_usernames, ID.CONVERTED_USERNAMES_SQL, ()),
    (ID.identity_collisions, ID.IDENTITY_COLLISIONS_SQL, ()),
    (SC.email_scan_report, SC.EMAIL_SCAN_REPORT_SQL, ()),
    (SC.extract_emails, SC.EXTRACT_EMAILS_SQL, ()),
    (SC.emails_in_answers, SC.EMAILS_IN_ANSWERS_SQL, ()),
    (SC.email_domains_by_survey, SC.EMAIL_DOMAINS_BY_SURVEY_SQL, ()),
    (SC.survey_pii_exposure, SC.SURVEY_PII_EXPOSURE_SQL, ()),
    (SC.extract_emails_documents, SC.EXTRACT_EMAILS_DOCUMENTS_SQL, ()),
    (SC.backfill_device_info, SC.BACKFILL_DEVICE_INFO_SQL, ()),
    (SC.device_capture_coverage, SC.DEVICE_CAPTURE_COVERAGE_SQL, ()),
    (CA.invitation_campaign_requests, CA.INVITATION_CAMPAIGN_REQUESTS_SQL, ("body",)),
    (CA.invalid_recipients, CA.INVALID_RECIPIENTS_SQL, ()),
    (CA.recipient_duplicates, CA.RECIPIENT_DUPLICATES_SQL, ()),
    (CA.campaign_recipient_summary, CA.CAMPAIGN_RECIPIENT_SUMMARY_SQL, ()),
    (RQ.failed_requests_by_step, RQ.FAILED_REQUESTS_BY_STEP_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql, json_cols):
    tables = f"{data_root()}/{folder}"
    assert_matches(job(spark, tables), tables, sql, json_cols)
