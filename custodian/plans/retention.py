"""Retention jobs: sizing, previews, soft delete with cascade, REST requests."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions.time import Instant, ts
from custodian.operators import retention as ret
from custodian.plans.content import purge_content
from custodian.plans.loading import load_governance_tables
from custodian.plans.policy import CLEAN_UP_CUTOFF, NOW, PURGE_CUTOFF, RETENTION_CUTOFF
from custodian.sources import Tables, write_outbox, write_snapshot
from custodian.sources.runs import Run, completed_attempt, completed_once, completed_path, run_facts

log = logging.getLogger(__name__)


def stale_responses_by_survey(spark: SparkSession, tables_dir: str,
                              cutoff: Instant = RETENTION_CUTOFF) -> DataFrame:
    """Per survey: live responses, stale ones, stale edit range and share."""
    return ret.stale_responses_by_survey(Tables(spark, tables_dir).survey_responses, cutoff)


STALE_RESPONSES_BY_SURVEY_SQL = """
WITH r AS (SELECT DISTINCT response_id, survey_id, last_edit, deleted FROM survey_responses
           WHERE deleted IS NULL OR NOT deleted)
SELECT survey_id, count(*) AS n_live,
       count(*) FILTER (WHERE last_edit < TIMESTAMP '2023-01-01 00:00:00') AS n_stale,
       min(last_edit) FILTER (WHERE last_edit < TIMESTAMP '2023-01-01 00:00:00') AS oldest_edit,
       max(last_edit) FILTER (WHERE last_edit < TIMESTAMP '2023-01-01 00:00:00') AS newest_stale_edit,
       CAST(count(*) FILTER (WHERE last_edit < TIMESTAMP '2023-01-01 00:00:00') AS DOUBLE) / count(*) AS share_stale
FROM r GROUP BY survey_id
"""


def retention_summary(spark: SparkSession, tables_dir: str, cutoff: Instant = RETENTION_CUTOFF) -> DataFrame:
    """One row sizing a retention run: surveys, responses, stale live responses."""
    t = Tables(spark, tables_dir)
    return ret.retention_summary(t.content_items, t.survey_responses, cutoff)


RETENTION_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM content_items WHERE lower(kind) = 'survey') AS n_surveys,
       count(DISTINCT response_id) AS n_responses,
       count(DISTINCT response_id) FILTER (WHERE last_edit < TIMESTAMP '2023-01-01 00:00:00'
                                           AND (deleted IS NULL OR NOT deleted)) AS n_stale
FROM survey_responses
"""


def answers_of_stale_responses(spark: SparkSession, tables_dir: str,
                               cutoff: Instant = RETENTION_CUTOFF) -> DataFrame:
    """The answers that expiry would flag deleted, with their current flag."""
    t = Tables(spark, tables_dir)
    return ret.answers_of_stale_responses(t.survey_responses, t.response_answers, cutoff)


ANSWERS_OF_STALE_RESPONSES_SQL = """
SELECT answer_id, response_id, item_id, deleted FROM response_answers
WHERE response_id IN (SELECT response_id FROM survey_responses
                      WHERE last_edit < TIMESTAMP '2023-01-01 00:00:00' AND (deleted IS NULL OR NOT deleted))
"""


def answer_cascade_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose flag disagrees with their response, and orphaned answers."""
    t = Tables(spark, tables_dir)
    return ret.answer_cascade_gaps(t.survey_responses, t.response_answers)


ANSWER_CASCADE_GAPS_SQL = """
WITH s AS (SELECT response_id, bool_or(coalesce(deleted, false)) AS rdel FROM survey_responses GROUP BY response_id),
j AS (SELECT a.answer_id, a.response_id, a.deleted, s.rdel FROM response_answers a LEFT JOIN s USING (response_id))
SELECT answer_id, response_id,
       CASE WHEN rdel IS NULL THEN 'orphan'
            WHEN rdel AND NOT coalesce(deleted, false) THEN 'live_under_deleted'
            WHEN NOT rdel AND coalesce(deleted, false) THEN 'deleted_under_live' END AS problem
FROM j WHERE rdel IS NULL OR (rdel AND NOT coalesce(deleted, false)) OR (NOT rdel AND coalesce(deleted, false))
"""


def responses_of_deleted_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live responses still attached to surveys that are flagged deleted."""
    t = Tables(spark, tables_dir)
    return ret.responses_of_deleted_surveys(t.content_items, t.survey_responses)


RESPONSES_OF_DELETED_SURVEYS_SQL = """
SELECT DISTINCT response_id, survey_id, last_edit FROM survey_responses
WHERE (deleted IS NULL OR NOT deleted)
  AND survey_id IN (SELECT item_id FROM content_items WHERE lower(kind) = 'survey' AND deleted)
"""


def responses_by_respondent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identified respondent: responses and surveys, for access and erasure requests."""
    return ret.responses_by_respondent(Tables(spark, tables_dir).survey_responses)


RESPONSES_BY_RESPONDENT_SQL = """
WITH r AS (SELECT DISTINCT response_id, survey_id, unique_identifier, last_edit, deleted FROM survey_responses)
SELECT lower(rtrim(unique_identifier)) AS respondent_key,
       count(*) FILTER (WHERE deleted IS NULL OR NOT deleted) AS n_live,
       count(*) FILTER (WHERE deleted) AS n_deleted,
       count(DISTINCT survey_id) AS n_surveys, max(last_edit) AS last_edit
FROM r WHERE unique_identifier IS NOT NULL GROUP BY 1
"""


def expire_responses(spark: SparkSession, tables_dir: str, cutoff: Instant = RETENTION_CUTOFF,
                     now: Instant = NOW, out_dir: str | None = None) -> DataFrame:
    """Soft-delete stale live responses and cascade the flag to their answers.

    Writes both tables, under the names that jobs read, to a new version
    folder (an existing one is refused), counts the affected responses while writing,
    and writes the completion marker last; returns the new response table.
    """
    t = Tables(spark, tables_dir)
    responses, answers = t.survey_responses, t.response_answers
    run = Run(spark, out_dir, "expire_responses")
    out = run.path
    # The stale ids are written first: the cascade and the count read them,
    # and they are taken before the soft delete, which would hide them.
    write_snapshot(ret.stale_responses(responses, cutoff).select("response_id").distinct(), f"{out}/stale_ids")
    stale_ids = spark.read.parquet(f"{out}/stale_ids")
    write_snapshot(ret.cascade_soft_delete(answers, stale_ids), f"{out}/response_answers.parquet")
    write_snapshot(ret.soft_delete_responses(responses, cutoff, now), f"{out}/survey_responses.parquet")
    affected = stale_ids.count()
    log.info("expire_responses: %d responses soft-deleted", affected)
    run.complete(affected_responses=affected, cutoff=cutoff, now=now)
    return spark.read.parquet(f"{out}/survey_responses.parquet")


EXPIRE_RESPONSES_SQL = """
SELECT response_id, survey_id, unique_identifier, started_at, last_edit,
       CASE WHEN last_edit < TIMESTAMP '2023-01-01 00:00:00' AND (deleted IS NULL OR NOT deleted) THEN true ELSE deleted END AS deleted,
       CASE WHEN last_edit < TIMESTAMP '2023-01-01 00:00:00' AND (deleted IS NULL OR NOT deleted)
            THEN TIMESTAMP '2026-12-15 00:00:00' ELSE deleted_date END AS deleted_date,
       user_agent
FROM survey_responses
"""


def response_retention_requests(spark: SparkSession, tables_dir: str, cutoff: Instant = PURGE_CUTOFF,
                                out_dir: str | None = None, max_batch: int | None = None) -> DataFrame:
    """Per survey, the bulk-delete request of its responses edited before the cutoff.

    The deleted flag is ignored, as by the REST interface.  Logs the sizing
    counts and writes the requests to an outbox; nothing is sent.
    """
    t = Tables(spark, tables_dir)
    responses = t.survey_responses
    keys = ["survey_id"] + (["batch"] if max_batch else [])
    requests = ret.bulk_delete_requests(responses, cutoff, max_batch)
    run = Run(spark, out_dir, "response_retention_requests")
    out = run.path
    summary = ret.retention_summary(t.content_items, responses, cutoff, live_only=False).first()
    log.info("response retention: %s", summary.asDict())
    write_outbox(requests.withColumn("step", F.lit("bulk_delete_responses")), f"{out}/outbox",
                 order_by=tuple(keys))
    run.complete(**summary.asDict())
    return spark.read.json(f"{out}/outbox", schema=_outbox_schema(bool(max_batch))).select(
        *keys, "n_responses", "response_ids", "method", "resource", "body")


def _outbox_schema(batched: bool) -> str:
    cols = "survey_id bigint, " + ("batch bigint, " if batched else "")
    return cols + "n_responses bigint, response_ids array<bigint>, method string, resource string, body string, step string"


RESPONSE_RETENTION_REQUESTS_SQL = """
WITH s AS (SELECT DISTINCT survey_id, response_id FROM survey_responses
           WHERE last_edit < TIMESTAMP '2023-06-24 00:00:00')
SELECT survey_id, count(*) AS n_responses, list_sort(list(response_id)) AS response_ids, 'POST' AS method,
       '/api/v1/surveys/' || survey_id || '/responses/bulk-delete' AS resource,
       '{"survey_id":' || survey_id || ',"response_ids":[' || array_to_string(list_sort(list(response_id)), ',') || ']}' AS body
FROM s GROUP BY survey_id
"""


def retention_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey and month: live responses last edited then, and how many a
    cutoff at the end of that month would make stale."""
    return ret.retention_forecast(Tables(spark, tables_dir).survey_responses)


RETENTION_FORECAST_SQL = """
WITH r AS (SELECT DISTINCT response_id, survey_id, last_edit, deleted FROM survey_responses
           WHERE (deleted IS NULL OR NOT deleted) AND last_edit IS NOT NULL),
m AS (SELECT survey_id, CAST(date_trunc('month', last_edit) AS DATE) AS month, count(*) AS n_live_edited
      FROM r GROUP BY 1, 2)
SELECT survey_id, month, n_live_edited,
       CAST(sum(n_live_edited) OVER (PARTITION BY survey_id ORDER BY month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_stale_at_month_end
FROM m
"""


def stale_answer_volume(spark: SparkSession, tables_dir: str, cutoff: Instant = RETENTION_CUTOFF) -> DataFrame:
    """Per survey: answers of stale live responses and their characters of text."""
    t = Tables(spark, tables_dir)
    return ret.stale_answer_volume(t.survey_responses, t.response_answers, cutoff)


STALE_ANSWER_VOLUME_SQL = """
WITH s AS (SELECT DISTINCT response_id, survey_id FROM survey_responses
           WHERE last_edit < TIMESTAMP '2023-01-01 00:00:00' AND (deleted IS NULL OR NOT deleted))
SELECT s.survey_id, count(*) AS n_answers, CAST(coalesce(sum(length(a.answer_text)), 0) AS BIGINT) AS n_chars
FROM response_answers a JOIN s USING (response_id) GROUP BY 1
"""


def _expire_with_surveys(spark: SparkSession, tables: list[str], cutoff: Instant, now: Instant, out_dir: str) -> None:
    """Expire stale responses and those of deleted surveys; writes both tables and a row for each response."""
    t = Tables(spark, tables)
    run = Run(spark, out_dir, "retention_cycle")
    judged = ret.expiry_reasons(t.survey_responses, t.content_items, cutoff)
    write_snapshot(judged, f"{run.path}/judged")
    judged = spark.read.parquet(f"{run.path}/judged")
    gone = F.col("reason").isNotNull()
    expired = judged.filter(gone).select("response_id").distinct()
    after = judged.withColumns({
        "deleted": F.when(gone, F.lit(True)).otherwise(F.col("deleted")),
        "deleted_date": F.when(gone, ts(now)).otherwise(F.col("deleted_date"))})
    flagged = (t.response_answers.filter(ret.is_live()).join(expired, "response_id", "left_semi")
               .groupBy("response_id").agg(F.count("*").alias("n_answers")))
    write_snapshot(after.join(flagged, "response_id", "left").select(
        "response_id", "survey_id", "deleted", "deleted_date", "reason",
        F.coalesce("n_answers", F.lit(0)).alias("n_answers")), f"{run.path}/report")
    write_snapshot(ret.cascade_soft_delete(t.response_answers, expired), f"{run.path}/response_answers.parquet")
    write_snapshot(after.drop("reason"), f"{run.path}/survey_responses.parquet")
    run.complete(cutoff=cutoff, now=now)


def retention_cycle(spark: SparkSession, tables_dir: str, purge_cutoff: Instant = PURGE_CUTOFF,
                    cutoff: Instant = RETENTION_CUTOFF, now: Instant = NOW, out_dir: str | None = None) -> DataFrame:
    """Load, purge old content, then expire responses, each job on what the one before wrote.

    Besides stale responses, those of surveys that are flagged deleted expire.
    One row for each accepted response says how the cycle left it, why it
    expired and how many live answers went with it.  ``out_dir`` holds a
    folder for each job and, written last, the marker of the whole cycle: a
    stopped cycle is run again with the same ``out_dir`` and goes on after
    the last job that completed.  ``cycle_tables`` names the final tables.
    """
    run = Run(spark, out_dir, "retention_cycle")
    loaded = completed_once(spark, f"{run.root}/loaded", lambda out: load_governance_tables(
        spark, tables_dir, out, ["content_items", "survey_responses", "response_answers"]))
    purged = completed_once(spark, f"{run.root}/purged", lambda out: purge_content(
        spark, loaded, purge_cutoff, out_dir=out))
    expired = completed_once(spark, f"{run.root}/expired", lambda out: _expire_with_surveys(
        spark, [purged, loaded], cutoff, now, out))
    run.complete(purge_cutoff=purge_cutoff, cutoff=cutoff, now=now)
    return spark.read.parquet(f"{expired}/report")


def cycle_tables(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders with the content, response and answer tables of a completed cycle, for jobs to read."""
    if completed_attempt(spark, out_dir) is None:
        raise FileNotFoundError(f"{out_dir} holds no completed cycle")
    return [completed_path(spark, f"{out_dir.rstrip('/')}/{job}") for job in ("expired", "purged")]


RETENTION_CYCLE_SQL = """
WITH content AS (SELECT * FROM (SELECT DISTINCT * FROM content_items) WHERE item_id IS NOT NULL
                 QUALIFY count(*) OVER (PARTITION BY item_id) = 1),
responses AS (SELECT * FROM (SELECT DISTINCT * FROM survey_responses) WHERE response_id IS NOT NULL
              QUALIFY count(*) OVER (PARTITION BY response_id) = 1),
answers AS (SELECT * FROM (SELECT DISTINCT * FROM response_answers) WHERE answer_id IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY answer_id) = 1),
gone AS (SELECT item_id FROM content WHERE lower(kind) = 'survey'
         AND (deleted OR created_at < TIMESTAMP '2023-06-24 00:00:00')),
judged AS (SELECT *, CASE WHEN coalesce(deleted, false) THEN NULL WHEN last_edit < TIMESTAMP '2023-01-01 00:00:00' THEN 'stale'
                          WHEN survey_id IN (SELECT item_id FROM gone) THEN 'survey_deleted' END AS reason FROM responses),
live AS (SELECT response_id, count(*) AS n FROM answers WHERE NOT coalesce(deleted, false) GROUP BY 1)
SELECT response_id, survey_id, CASE WHEN reason IS NULL THEN deleted ELSE true END AS deleted,
       CASE WHEN reason IS NULL THEN deleted_date ELSE TIMESTAMP '2026-12-15 00:00:00' END AS deleted_date,
       reason, CASE WHEN reason IS NULL THEN 0 ELSE coalesce(n, 0) END AS n_answers
FROM judged LEFT JOIN live USING (response_id)
"""


def survey_answer_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey, question and answer: the responses that gave it and their share."""
    t = Tables(spark, tables_dir)
    return ret.survey_answer_results(t.survey_responses, t.response_answers)


SURVEY_ANSWER_RESULTS_SQL = """
WITH r AS (SELECT DISTINCT response_id, survey_id FROM survey_responses WHERE NOT coalesce(deleted, false)),
a AS (SELECT DISTINCT survey_id, item_id, response_id, lower(trim(answer_text, ' ')) AS answer
      FROM response_answers a JOIN r USING (response_id)
      WHERE NOT coalesce(a.deleted, false) AND trim(answer_text, ' ') <> ''),
q AS (SELECT survey_id, item_id, count(DISTINCT response_id) AS total FROM a GROUP BY 1, 2)
SELECT survey_id, item_id, answer, count(*) AS n_responses, count(*) / any_value(total) AS share
FROM a JOIN q USING (survey_id, item_id) GROUP BY 1, 2, 3
"""


def approve_any(n_responses: int, n_answers: int) -> bool:
    return True


def clean_up_deleted_responses(spark: SparkSession, tables_dir: str, cutoff: Instant = CLEAN_UP_CUTOFF,
                               approve: Callable[[int, int], bool] = approve_any,
                               out_dir: str | None = None) -> DataFrame:
    """Remove for good the responses soft-deleted before the cutoff, and all their answers.

    The list of what goes is written first, and its size is shown to
    ``approve``.  With its consent both tables are written without those rows
    and the run is marked complete; otherwise it stops with PermissionError
    and leaves only the list.  Returns the list.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, out_dir, "clean_up_deleted_responses")
    gone = ret.outdated_deletions(t.survey_responses, cutoff)
    answers = (t.response_answers.join(gone, "response_id", "left_semi")
               .groupBy("response_id").agg(F.count("*").alias("n_answers")))
    write_snapshot(gone.join(answers, "response_id", "left").fillna(0, ["n_answers"]), f"{run.path}/removed")
    removed = spark.read.parquet(f"{run.path}/removed")
    n_responses, n_answers = removed.agg(F.count("*"), F.coalesce(F.sum("n_answers"), F.lit(0))).first()
    if not approve(n_responses, n_answers):
        raise PermissionError(f"removal of {n_responses} responses was not approved; they are listed in {run.path}/removed")
    for name in ("survey_responses", "response_answers"):
        write_snapshot(getattr(t, name).join(removed, "response_id", "left_anti"), f"{run.path}/{name}.parquet")
    run.complete(cutoff=cutoff, removed_responses=n_responses, removed_answers=n_answers)
    return removed


CLEAN_UP_DELETED_RESPONSES_SQL = """
WITH gone AS (SELECT DISTINCT response_id, survey_id, deleted_date FROM survey_responses
              WHERE deleted AND deleted_date < TIMESTAMP '2026-09-01 00:00:00')
SELECT response_id, survey_id, deleted_date, count(answer_id) AS n_answers
FROM gone LEFT JOIN response_answers USING (response_id) GROUP BY 1, 2, 3
"""


def restore_expired_responses(spark: SparkSession, before_dir: str, expiry_dir: str, cutoff: Instant = RETENTION_CUTOFF,
                              current_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Undo what ``expire_responses`` took too early, as if it had run with ``cutoff``.

    ``before_dir`` holds the tables from before that run, ``expiry_dir`` is
    the folder it was given, and ``current_dir`` the tables in use now, by
    default those it wrote.  Only deletion values go back, and only where the
    run's own are still in place: rows added or changed since are kept.
    Returns the restored responses, each with the answers that came back.
    """
    expired = completed_path(spark, expiry_dir)
    expired_at = run_facts(spark, expiry_dir)["now"]
    before, current = Tables(spark, before_dir), Tables(spark, current_dir or expired)
    run = Run(spark, out_dir, "restore_expired_responses")
    write_snapshot(ret.restorable_responses(
        before.survey_responses, current.survey_responses, spark.read.parquet(f"{expired}/stale_ids"), cutoff, expired_at),
        f"{run.path}/responses")
    responses = spark.read.parquet(f"{run.path}/responses")
    write_snapshot(ret.revivable_answers(before.response_answers, current.response_answers, responses), f"{run.path}/answers")
    answers = spark.read.parquet(f"{run.path}/answers")
    write_snapshot(ret.with_values_of(current.survey_responses, responses, ["response_id"], {
        "deleted": "deleted", "deleted_date": "deleted_date"}), f"{run.path}/survey_responses.parquet")
    write_snapshot(ret.with_values_of(current.response_answers, answers, ["answer_id", "response_id"], {
        "deleted": "was"}), f"{run.path}/response_answers.parquet")
    run.complete(cutoff=cutoff, expired_at=expired_at)
    counts = answers.groupBy("response_id").agg(F.count("*").alias("n_answers"))
    return responses.join(counts, "response_id", "left").fillna(0, ["n_answers"])
