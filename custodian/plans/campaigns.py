"""Invitation jobs: the request batches of every campaign and recipient checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from custodian.functions.emails import EMAIL_PATTERN
from custodian.functions.time import Instant
from custodian.operators import campaigns as CA
from custodian.plans.policy import NOW
from custodian.sources import Tables, write_outbox, write_snapshot
from custodian.sources.runs import Run

log = logging.getLogger(__name__)


def read_campaign_requests(spark: SparkSession, run_path: str) -> DataFrame:
    """The requests that an invitation or reminder run wrote to its outbox."""
    return spark.read.schema(
        "campaign_id bigint, method string, resource string, body string, step int").json(
        f"{run_path}/outbox").select("campaign_id", "step", "method", "resource", "body")


def invitation_campaign_requests(spark: SparkSession, tables_dir: str, now: Instant = NOW,
                                 out_dir: str | None = None) -> DataFrame:
    """The four ordered requests of every campaign, written to an outbox.

    Recipients whose status is not exactly ``Valid`` are written to a
    warnings folder and logged; scheduling goes ahead.  Nothing is sent.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, out_dir, "invitation_campaign_requests")
    out = run.path
    write_snapshot(CA.invalid_recipients(t.invitation_recipients), f"{out}/warnings/invalid_recipients")
    n_invalid = spark.read.parquet(f"{out}/warnings/invalid_recipients").count()
    if n_invalid:
        log.warning("%d recipients are not Valid; scheduling goes ahead", n_invalid)
    requests = CA.invitation_campaign_requests(t.invitation_campaigns, t.invitation_recipients, now)
    write_outbox(requests, f"{out}/outbox", together="campaign_id")
    run.complete(invalid_recipients=n_invalid)
    return read_campaign_requests(spark, out)


INVITATION_CAMPAIGN_REQUESTS_SQL = """
WITH c AS (SELECT *, '/api/v1/surveys/' || survey_id || '/invitations' AS p FROM invitation_campaigns),
rb AS (SELECT campaign_id, to_json(list({'value': email, 'type': 'Email'} ORDER BY position)) AS j
       FROM invitation_recipients GROUP BY 1)
SELECT campaign_id, 1 AS step, 'POST' AS method, p AS resource,
       to_json({'name': name, 'invitation_type': coalesce(invitation_type, 'Email'),
                'created_by': coalesce(created_by, ''), 'status': coalesce(status, ''),
                'allow_opt_out': coalesce(allow_opt_out, true), 'allow_auto_login': coalesce(allow_auto_login, true),
                'invitation_link_expiration_in_hours': coalesce(invitation_link_expiration_in_hours, 168),
                'company_profile_id': coalesce(company_profile_id, 1000),
                'message_source_invitation_id': message_source_invitation_id})::VARCHAR AS body FROM c
UNION ALL
SELECT campaign_id, 2, 'PUT', p || '/{invitation_id}/message',
       to_json({'from_email': from_email, 'from_name': from_name, 'subject': subject, 'body': body,
                'invitation_type': 'Email'})::VARCHAR FROM c
UNION ALL
SELECT campaign_id, 3, 'POST', p || '/{invitation_id}/panels/batch?skip_invalid_results=false',
       coalesce(rb.j::VARCHAR, '[]') FROM c LEFT JOIN rb USING (campaign_id)
UNION ALL
SELECT campaign_id, 4, 'POST', p || '/{invitation_id}/schedules', '{"scheduled_date":"2026-12-15T00:00:00.000Z"}' FROM c
"""


def invalid_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients whose validation status is not exactly Valid."""
    return CA.invalid_recipients(Tables(spark, tables_dir).invitation_recipients)


INVALID_RECIPIENTS_SQL = """
SELECT campaign_id, position, email, status FROM invitation_recipients
WHERE status IS DISTINCT FROM 'Valid'
"""


def recipient_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses listed twice or more in one campaign."""
    return CA.recipient_duplicates(Tables(spark, tables_dir).invitation_recipients)


RECIPIENT_DUPLICATES_SQL = """
SELECT campaign_id, lower(trim(email)) AS email_key, count(*) AS n_rows, list_sort(list(position)) AS positions
FROM invitation_recipients WHERE email IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


def campaign_recipient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: recipients, valid and invalid ones, distinct addresses."""
    t = Tables(spark, tables_dir)
    return CA.campaign_recipient_summary(t.invitation_campaigns, t.invitation_recipients)


CAMPAIGN_RECIPIENT_SUMMARY_SQL = """
SELECT c.campaign_id, count(r.campaign_id) AS n_recipients,
       count(*) FILTER (WHERE r.status = 'Valid') AS n_valid,
       count(r.campaign_id) - count(*) FILTER (WHERE r.status = 'Valid') AS n_invalid,
       count(DISTINCT lower(trim(r.email))) AS n_addresses
FROM invitation_campaigns c LEFT JOIN invitation_recipients r USING (campaign_id) GROUP BY 1
"""


def validate_recipient_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recipient's address judged Valid, Invalid or Duplicate, with a reason."""
    return CA.validate_recipient_addresses(Tables(spark, tables_dir).invitation_recipients)


def campaign_response_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: invited addresses, those of known contacts and those that answered its survey."""
    t = Tables(spark, tables_dir)
    return CA.campaign_response_reach(t.invitation_campaigns, t.invitation_recipients, t.accounts, t.survey_responses)


CAMPAIGN_RESPONSE_REACH_SQL = """
WITH r AS (SELECT DISTINCT campaign_id, survey_id, lower(trim(r.email)) AS address
           FROM invitation_campaigns JOIN invitation_recipients r USING (campaign_id) WHERE strpos(r.email, '@') > 0),
c AS (SELECT lower(trim(email)) AS address, lower(rtrim(unique_identifier)) AS k FROM accounts),
a AS (SELECT DISTINCT survey_id, lower(rtrim(unique_identifier)) AS k FROM survey_responses),
f AS (SELECT campaign_id, r.address, max(c.k IS NOT NULL) AS known, max(a.k IS NOT NULL) AS answered
      FROM r LEFT JOIN c USING (address) LEFT JOIN a ON a.k = c.k AND a.survey_id = r.survey_id GROUP BY 1, 2)
SELECT campaign_id, survey_id, count(address) AS n_addresses, count(*) FILTER (WHERE known) AS n_known,
       count(*) FILTER (WHERE answered) AS n_answered
FROM invitation_campaigns LEFT JOIN f USING (campaign_id) GROUP BY 1, 2
"""


def recipient_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recipient judged Valid, Invalid, Unsubscribed or Duplicate before invitations are sent."""
    t = Tables(spark, tables_dir)
    return CA.recipient_verdicts(t.invitation_recipients, t.address_opt_outs)


RECIPIENT_VERDICTS_SQL = rf"""
WITH r AS (SELECT campaign_id, position, email, lower(trim(email, ' ')) AS address FROM invitation_recipients)
SELECT campaign_id, position, email,
       CASE WHEN address IS NULL OR NOT regexp_full_match(address, '{EMAIL_PATTERN}') THEN 'Invalid'
            WHEN address IN (SELECT lower(trim(email, ' ')) FROM address_opt_outs WHERE email IS NOT NULL) THEN 'Unsubscribed'
            WHEN position > min(position) OVER (PARTITION BY campaign_id, address) THEN 'Duplicate' ELSE 'Valid' END AS status
FROM r
"""


def invitation_reminders(spark: SparkSession, tables_dir: str, now: Instant = NOW, out_dir: str | None = None) -> DataFrame:
    """Whom each campaign should remind, with the requests of the reminder invitations in an outbox.

    A campaign with nobody to remind gets no request, and nothing is sent.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, out_dir, "invitation_reminders")
    write_snapshot(CA.invitation_reminders(
        t.invitation_campaigns, t.invitation_recipients, t.address_opt_outs, t.accounts, t.survey_responses),
        f"{run.path}/reminders")
    reminders = spark.read.parquet(f"{run.path}/reminders")
    campaigns = t.invitation_campaigns.join(reminders, "campaign_id", "left_semi")
    write_outbox(CA.invitation_campaign_requests(campaigns, reminders, now), f"{run.path}/outbox", together="campaign_id")
    run.complete(now=now)
    return reminders


INVITATION_REMINDERS_SQL = f"""
SELECT campaign_id, position, survey_id, trim(email, ' ') AS email
FROM ({RECIPIENT_VERDICTS_SQL}) v JOIN invitation_campaigns c USING (campaign_id)
WHERE v.status = 'Valid' AND NOT EXISTS (
  FROM accounts a JOIN survey_responses s ON lower(rtrim(a.unique_identifier)) = lower(rtrim(s.unique_identifier))
  WHERE s.survey_id = c.survey_id AND lower(trim(a.email)) = lower(trim(v.email)))
"""
