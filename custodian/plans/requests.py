"""Request-outcome jobs over the REST reply log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions.time import Instant
from custodian.operators import requests as RQ
from custodian.operators.content import content_purge_plan, purge_requests
from custodian.operators.retention import bulk_delete_requests
from custodian.operators.sender import Transport, send_outbox
from custodian.plans.policy import PURGE_CUTOFF
from custodian.sources import Tables


def failed_requests_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request kind: succeeded, failed, pending and retried requests."""
    return RQ.failed_requests_by_step(Tables(spark, tables_dir).api_outcomes)


FAILED_REQUESTS_BY_STEP_SQL = """
WITH att AS (SELECT DISTINCT request_key, attempted_at, ok FROM api_outcomes),
req AS (SELECT request_key, count(*) AS attempts, arg_max_null(ok, attempted_at) AS ok FROM att GROUP BY 1),
s AS (SELECT *, CASE
  WHEN regexp_matches(request_key, '^DELETE /api/v1/surveys/[^/]+/invitations/[^/]+$') THEN 'delete_invitation'
  WHEN regexp_matches(request_key, '^DELETE /api/v1/surveys/[^/]+$') THEN 'delete_survey'
  WHEN regexp_matches(request_key, '^DELETE /api/v1/reports/[^/]+$') THEN 'delete_report'
  WHEN regexp_matches(request_key, '^DELETE /api/v1/style-templates/[^/]+$') THEN 'delete_style_template'
  WHEN regexp_matches(request_key, '^POST /api/v1/surveys/[^/]+/responses/bulk-delete$') THEN 'bulk_delete_responses'
  WHEN regexp_matches(request_key, '^PUT /api/v1/contacts/[^/]+/roles$') THEN 'replace_roles'
  ELSE 'other' END AS step FROM req)
SELECT step, count(*) AS n_requests, count(*) FILTER (WHERE ok) AS n_succeeded,
       count(*) FILTER (WHERE NOT ok) AS n_failed, count(*) FILTER (WHERE ok IS NULL) AS n_pending,
       count(*) FILTER (WHERE attempts >= 2) AS n_retried
FROM s GROUP BY 1
"""


def send_outbox_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sender's log condensed to one outcome per request, with the next
    action: done, or retry when failed or unanswered."""
    return RQ.retry_queue(Tables(spark, tables_dir).api_outcomes)


def deletion_requests(spark: SparkSession, tables_dir: str, cutoff: Instant = PURGE_CUTOFF) -> DataFrame:
    """Everything the deletion jobs ask of the platform, as ``(step, request_key, method, resource, body)``.

    Steps 1 to 4 delete content, step 5 the responses that are past retention.
    """
    t = Tables(spark, tables_dir)
    columns = ["step", "request_key", "method", "resource", "body"]
    responses = (bulk_delete_requests(t.survey_responses, cutoff).withColumn("step", F.lit(5))
                 .withColumn("request_key", F.concat_ws(" ", "method", "resource")))
    return purge_requests(content_purge_plan(t.content_items, cutoff)).select(columns).unionByName(responses.select(columns))


def send_deletion_requests(spark: SparkSession, tables_dir: str, make_transport: Callable[[], Transport],
                           log: str, cutoff: Instant = PURGE_CUTOFF) -> DataFrame:
    """Send the deletion requests step by step and return the log of replies; run it again to go on."""
    return send_outbox(deletion_requests(spark, tables_dir, cutoff), make_transport, log)
