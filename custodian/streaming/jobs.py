"""Streaming jobs.

Each ``start_*`` function starts a query over a folder of incoming Parquet
files and returns the ``StreamingQuery``; ``run_*`` functions in
``custodian.plans.streams`` drive one to completion over the governance
tables and read the result.  Late rows are never dropped: no watermark
bounds the deduplication state, which lives in the RocksDB state store
partitioned by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodian.functions.identity import identity_key
from custodian.functions.time import Instant, ts
from custodian.operators import audit as A
from custodian.operators import retention as ret
from custodian.operators.requests import outcome_status
from custodian.operators.scan import extract_emails
from custodian.schemas import TABLE_SCHEMAS
from custodian.streaming.sinks import UpsertLog


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = 64) -> DataFrame:
    """Files of ``folder`` (matching ``file_glob``) as a stream with the table's
    declared schema, oldest first, at most ``max_files_per_trigger`` per
    micro-batch (``None``: all available)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _append(df: DataFrame, out: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoint").queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(f"{out}/table")


def _upsert(df: DataFrame, log: UpsertLog, out: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(log.write_batch)
              .option("checkpointLocation", f"{out}/_checkpoint").queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_stale_responses(spark: SparkSession, responses: DataFrame, out: str, cutoff: Instant,
                          available_now: bool = True) -> StreamingQuery:
    """Append each stale live response once, whenever its row arrives."""
    stale = (ret.stale_responses(responses, cutoff).select("response_id", "survey_id", "last_edit")
             .dropDuplicates(["response_id"]))
    return _append(stale, out, "stale_responses", available_now)


def start_retention_counts(spark: SparkSession, responses: DataFrame, out: str, cutoff: Instant,
                           available_now: bool = True) -> StreamingQuery:
    """Per-survey counts of distinct stale live responses, kept in an upsert log."""
    counts = (ret.stale_responses(responses, cutoff).select("response_id", "survey_id")
              .dropDuplicates(["response_id"]).groupBy("survey_id").agg(F.count("*").alias("n_stale")))
    return _upsert(counts, UpsertLog(spark, f"{out}/table", ["survey_id"]), out, "retention_counts",
                   available_now)


def start_email_scan(spark: SparkSession, exports: DataFrame, out: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append the address matches of each export as it arrives."""
    return _append(extract_emails(exports, "survey_id", "content"), out, "email_scan", available_now)


def start_latest_login(spark: SparkSession, logins: DataFrame, out: str,
                       available_now: bool = True) -> StreamingQuery:
    """Each identity's greatest sign-in time; a late older row never lowers it."""
    latest = (logins.select(identity_key("unique_identifier").alias("identity_key"), "last_login")
              .filter(F.col("identity_key").isNotNull())
              .groupBy("identity_key").agg(F.max("last_login").alias("last_login")))
    return _upsert(latest, UpsertLog(spark, f"{out}/table", ["identity_key"]), out, "latest_login",
                   available_now)


def start_request_status(spark: SparkSession, outcomes: DataFrame, out: str,
                         available_now: bool = True) -> StreamingQuery:
    """Current outcome per request key; repeats and out-of-order replies never win."""
    status = (outcomes.select("request_key", "attempted_at", "ok")
              .dropDuplicates(["request_key", "attempted_at"])
              .groupBy("request_key").agg(
                  F.count("*").alias("attempts"), F.max("attempted_at").alias("last_attempt"),
                  F.max_by("ok", "attempted_at").alias("_ok"))
              .select("request_key", "attempts", "last_attempt", outcome_status(F.col("_ok")).alias("status")))
    return _upsert(status, UpsertLog(spark, f"{out}/table", ["request_key"]), out, "request_status",
                   available_now)


def start_recent_admin_actors(spark: SparkSession, content: DataFrame, accounts: DataFrame, out: str,
                              cutoff: Instant, available_now: bool = True) -> StreamingQuery:
    """Recent admin-like actors per key, with the least spelling seen so far."""
    acts = A.admin_actions(content, accounts, A.RECENT_ACTION_SOURCES, since=cutoff)
    recent = (acts.filter(F.col("at") > ts(cutoff))
              .groupBy("actor_key").agg(F.min("actor").alias("actor")))
    return _upsert(recent, UpsertLog(spark, f"{out}/table", ["actor_key"]), out, "recent_admin_actors",
                   available_now)
