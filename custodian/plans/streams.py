"""Streaming jobs driven to completion over a folder of governance tables.

Each job streams the table file(s) in file order, runs until all available
input is processed (``availableNow``), and returns the sink's current table.
Rerunning with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodian.functions.time import Instant
from custodian.plans.policy import ADMIN_ACTION_CUTOFF, RETENTION_CUTOFF
from custodian.session import new_run_folder
from custodian.sources.sinks import is_dir
from custodian.streaming import jobs as J
from custodian.streaming.sinks import UpsertLog


def _src(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The table as a stream: the files of its folder, or the single file itself."""
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    if is_dir(spark, path):
        return J.read_stream(spark, path, table, file_glob="*.parquet")
    return J.read_stream(spark, tables_dir, table, file_glob=f"{table}.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stale_responses(spark: SparkSession, tables_dir: str, cutoff: Instant = RETENTION_CUTOFF,
                           out_dir: str | None = None) -> DataFrame:
    """Stale live responses, each appended once as its rows stream in."""
    out = out_dir or new_run_folder(spark, "stream_stale_responses")
    _run(J.start_stale_responses(spark, _src(spark, tables_dir, "survey_responses"), out, cutoff))
    return spark.read.parquet(f"{out}/table")


def stream_retention_counts(spark: SparkSession, tables_dir: str, cutoff: Instant = RETENTION_CUTOFF,
                            out_dir: str | None = None) -> DataFrame:
    """Running per-survey counts of distinct stale live responses."""
    out = out_dir or new_run_folder(spark, "stream_retention_counts")
    _run(J.start_retention_counts(spark, _src(spark, tables_dir, "survey_responses"), out, cutoff))
    return UpsertLog(spark, f"{out}/table", ["survey_id"]).read("survey_id bigint, n_stale bigint")


def stream_email_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Address matches of every export, each produced once."""
    out = out_dir or new_run_folder(spark, "stream_email_scan")
    _run(J.start_email_scan(spark, _src(spark, tables_dir, "survey_exports"), out))
    return spark.read.parquet(f"{out}/table")


def stream_latest_login(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each person's latest sign-in time."""
    out = out_dir or new_run_folder(spark, "stream_latest_login")
    _run(J.start_latest_login(spark, _src(spark, tables_dir, "login_activity"), out))
    return UpsertLog(spark, f"{out}/table", ["identity_key"]).read(
        "identity_key string, last_login timestamp_ntz")


def stream_request_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current outcome of every change request."""
    out = out_dir or new_run_folder(spark, "stream_request_status")
    _run(J.start_request_status(spark, _src(spark, tables_dir, "api_outcomes"), out))
    return UpsertLog(spark, f"{out}/table", ["request_key"]).read(
        "request_key string, attempts bigint, last_attempt timestamp_ntz, status string")


def stream_recent_admin_actors(spark: SparkSession, tables_dir: str, cutoff: Instant = ADMIN_ACTION_CUTOFF,
                               out_dir: str | None = None) -> DataFrame:
    """The set of recent admin-like actors over the content and account streams."""
    out = out_dir or new_run_folder(spark, "stream_recent_admin_actors")
    _run(J.start_recent_admin_actors(spark, _src(spark, tables_dir, "content_items"),
                                     _src(spark, tables_dir, "accounts"), out, cutoff))
    return UpsertLog(spark, f"{out}/table", ["actor_key"]).read("actor_key string, actor string")


STREAM_STALE_RESPONSES_SQL = """
SELECT DISTINCT response_id, survey_id, last_edit FROM survey_responses
WHERE last_edit < TIMESTAMP '2023-01-01 00:00:00' AND (deleted IS NULL OR NOT deleted)
"""

STREAM_RETENTION_COUNTS_SQL = """
SELECT survey_id, count(DISTINCT response_id) AS n_stale FROM survey_responses
WHERE last_edit < TIMESTAMP '2023-01-01 00:00:00' AND (deleted IS NULL OR NOT deleted) GROUP BY 1
"""

STREAM_LATEST_LOGIN_SQL = """
SELECT lower(rtrim(unique_identifier)) AS identity_key, max(last_login) AS last_login
FROM login_activity WHERE unique_identifier IS NOT NULL GROUP BY 1
"""

STREAM_REQUEST_STATUS_SQL = """
WITH att AS (SELECT DISTINCT request_key, attempted_at, ok FROM api_outcomes)
SELECT request_key, count(*) AS attempts, max(attempted_at) AS last_attempt,
       CASE WHEN arg_max_null(ok, attempted_at) THEN 'succeeded'
            WHEN NOT arg_max_null(ok, attempted_at) THEN 'failed' ELSE 'pending' END AS status
FROM att GROUP BY 1
"""
