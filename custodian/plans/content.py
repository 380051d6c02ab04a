"""Content jobs: the purge plan, its application, owner notices and outcomes."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions.time import Instant
from custodian.operators import content as C
from custodian.operators.requests import reconcile_outcomes
from custodian.plans.access import DORMANT_ACCOUNTS_SQL, dormant_accounts
from custodian.plans.policy import ADMIN_ACTION_CUTOFF, PURGE_CUTOFF
from custodian.schemas import TABLE_SCHEMAS
from custodian.sources import Tables, write_outbox, write_snapshot
from custodian.sources.runs import Run

log = logging.getLogger(__name__)

_PLAN_SQL_BODY = """
WITH surveys AS (SELECT item_id FROM content_items WHERE lower(kind) = 'survey'),
plan AS (
  SELECT 1 AS step, 'invitation' AS kind, item_id, survey_id, 'hard' AS mode, created_by FROM content_items
  WHERE lower(kind) = 'invitation' AND last_sent < TIMESTAMP '2023-06-24 00:00:00'
    AND survey_id IN (SELECT item_id FROM surveys)
  UNION ALL
  SELECT 2, 'report', item_id, NULL, 'hard', created_by FROM content_items
  WHERE lower(kind) = 'report' AND lower(report_type) = 'dashboard' AND modified_at < TIMESTAMP '2023-06-24 00:00:00'
  UNION ALL
  SELECT 3, 'survey', item_id, item_id, 'soft', created_by FROM content_items
  WHERE lower(kind) = 'survey' AND created_at < TIMESTAMP '2023-06-24 00:00:00'
  UNION ALL
  SELECT 4, 'style_template', item_id, NULL, 'hard', created_by FROM content_items
  WHERE lower(kind) = 'styletemplate' AND created_at < TIMESTAMP '2023-06-24 00:00:00'
    AND is_editable AND NOT in_use AND (name IS NULL OR lower(name) <> 'default'))
"""


def content_purge_plan(spark: SparkSession, tables_dir: str, cutoff: Instant = PURGE_CUTOFF) -> DataFrame:
    """Items the purge would delete, with step, kind and deletion mode."""
    return C.content_purge_plan(Tables(spark, tables_dir).content_items, cutoff)


CONTENT_PURGE_PLAN_SQL = _PLAN_SQL_BODY + "SELECT step, kind, item_id, survey_id, mode FROM plan"


def approve_all(kind: str, n_items: int) -> bool:
    return True


def purge_content(spark: SparkSession, tables_dir: str, cutoff: Instant = PURGE_CUTOFF,
                  approve: Callable[[str, int], bool] = approve_all,
                  out_dir: str | None = None) -> DataFrame:
    """Apply the purge for the approved kinds and write a new content table.

    The plan is written first and its size per kind is shown to ``approve``,
    which decides per kind.  Then the new content table and one DELETE
    request per hard-deleted item are written (existing paths are refused)
    and the run is marked complete.
    """
    content = Tables(spark, tables_dir).content_items
    run = Run(spark, out_dir, "purge_content")
    out = run.path
    write_snapshot(C.content_purge_plan(content, cutoff), f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    sizes = {r["kind"]: r["n"] for r in plan.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    approved = tuple(k for k in C.STEPS.values() if approve(k, sizes.get(k, 0)))
    log.info("purge plan %s; approved %s", sizes, approved)
    write_snapshot(C.purge_content(content, cutoff, approved), f"{out}/content_items.parquet")
    hard = plan.filter(F.col("kind").isin(*approved) & (F.col("mode") == "hard"))
    write_outbox(C.purge_requests(hard), f"{out}/outbox", order_by=("item_id",))
    run.complete(approved=",".join(approved))
    return spark.read.schema(TABLE_SCHEMAS["content_items"]).parquet(f"{out}/content_items.parquet")


PURGE_CONTENT_SQL = _PLAN_SQL_BODY + """
SELECT c.item_id, c.kind, c.name, c.survey_id, c.report_type, c.created_by, c.created_at, c.modified_by,
       c.modified_at, c.last_sent, c.is_editable, c.in_use,
       CASE WHEN p.mode = 'soft' THEN true ELSE c.deleted END AS deleted
FROM content_items c LEFT JOIN plan p USING (item_id)
WHERE p.mode IS NULL OR p.mode <> 'hard'
"""


def orphan_invitations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invitations whose parent survey is not in the content table."""
    return C.orphan_invitations(Tables(spark, tables_dir).content_items)


ORPHAN_INVITATIONS_SQL = """
SELECT item_id, survey_id, created_by, last_sent FROM content_items
WHERE lower(kind) = 'invitation'
  AND (survey_id IS NULL OR survey_id NOT IN (SELECT item_id FROM content_items WHERE lower(kind) = 'survey'))
"""


def purge_plan_by_owner(spark: SparkSession, tables_dir: str, cutoff: Instant = PURGE_CUTOFF) -> DataFrame:
    """Per owner and step, how many items the purge would delete."""
    return C.purge_plan_by_owner(Tables(spark, tables_dir).content_items, cutoff)


PURGE_PLAN_BY_OWNER_SQL = _PLAN_SQL_BODY + """
SELECT lower(rtrim(created_by)) AS owner_key, step, count(*) AS n_items FROM plan GROUP BY 1, 2
"""


def orphaned_content_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content per creator without an account, per kind, with creation range."""
    t = Tables(spark, tables_dir)
    return C.orphaned_content_owners(t.content_items, t.accounts)


ORPHANED_CONTENT_OWNERS_SQL = """
SELECT lower(rtrim(created_by)) AS owner_key, lower(kind) AS kind, count(*) AS n_items,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM content_items
WHERE created_by IS NOT NULL
  AND lower(rtrim(created_by)) NOT IN (SELECT lower(rtrim(unique_identifier)) FROM accounts)
GROUP BY 1, 2
"""


def reconcile_request_outcomes(spark: SparkSession, tables_dir: str, cutoff: Instant = PURGE_CUTOFF) -> DataFrame:
    """Each purge delete request labelled succeeded, failed or pending."""
    t = Tables(spark, tables_dir)
    requests = C.purge_requests(C.content_purge_plan(t.content_items, cutoff)).select(
        "request_key", "step", "item_id")
    return reconcile_outcomes(requests, t.api_outcomes).select(
        "request_key", "step", "item_id", "status", "attempts", "last_error")


RECONCILE_REQUEST_OUTCOMES_SQL = _PLAN_SQL_BODY + """,
req AS (SELECT step, item_id,
          CASE step WHEN 1 THEN 'DELETE /api/v1/surveys/' || survey_id || '/invitations/' || item_id
                    WHEN 2 THEN 'DELETE /api/v1/reports/' || item_id
                    WHEN 3 THEN 'DELETE /api/v1/surveys/' || item_id
                    ELSE 'DELETE /api/v1/style-templates/' || item_id END AS request_key FROM plan),
att AS (SELECT DISTINCT request_key, attempted_at, ok, error FROM api_outcomes),
agg AS (SELECT request_key, count(*) AS attempts, arg_max_null(ok, attempted_at) AS ok,
               arg_max_null(error, attempted_at) AS error FROM att GROUP BY request_key)
SELECT r.request_key, r.step, r.item_id,
       CASE WHEN a.ok THEN 'succeeded' WHEN NOT a.ok THEN 'failed' ELSE 'pending' END AS status,
       coalesce(a.attempts, 0) AS attempts, CASE WHEN NOT a.ok THEN a.error END AS last_error
FROM req r LEFT JOIN agg a USING (request_key)
"""


def content_handover(spark: SparkSession, tables_dir: str, cutoff: Instant = ADMIN_ACTION_CUTOFF) -> DataFrame:
    """Content of accounts about to be removed or migrated, by kind and by who could take it over."""
    t = Tables(spark, tables_dir)
    return C.content_handover(t.content_items, t.accounts, dormant_accounts(spark, tables_dir, cutoff))


CONTENT_HANDOVER_SQL = f"""
WITH gone AS (SELECT DISTINCT lower(rtrim(unique_identifier)) AS k FROM ({DORMANT_ACCOUNTS_SQL})),
acc AS (SELECT lower(rtrim(unique_identifier)) AS k, bool_or(strpos(unique_identifier, chr(92)) > 0) AS domain FROM accounts GROUP BY 1),
c AS (SELECT item_id, survey_id, lower(kind) AS kind, lower(rtrim(created_by)) AS owner, lower(rtrim(modified_by)) AS editor FROM content_items),
i AS (SELECT c.owner, c.kind, CASE WHEN c.kind = 'invitation' THEN s.owner ELSE c.editor END AS candidate
      FROM c LEFT JOIN c s ON s.kind = 'survey' AND s.item_id = c.survey_id),
able AS (SELECT k FROM acc WHERE k NOT IN (SELECT k FROM gone) AND k IN (SELECT owner FROM c WHERE kind = 'survey'))
SELECT owner AS owner_key, kind, CASE WHEN candidate IN (SELECT k FROM able) AND candidate <> owner THEN candidate END AS successor_key,
       CASE WHEN owner IN (SELECT k FROM gone) THEN 'remove' ELSE 'migrate' END AS reason, count(*) AS n_items
FROM i JOIN acc ON acc.k = owner WHERE domain OR owner IN (SELECT k FROM gone) GROUP BY 1, 2, 3, 4
"""
