"""Change requests and their outcomes.

Requests are keyed ``METHOD /api/v1/path``.  The reply log may hold several
attempts of a request (retries) and exact repeats of a reply; the latest
distinct attempt decides: ``succeeded`` when ok, ``failed`` when not, and
``pending`` without a reply or attempt.  One failure never affects another
request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Request kinds by key shape, checked in order.
REQUEST_STEPS = (
    ("delete_invitation", r"^DELETE /api/v1/surveys/[^/]+/invitations/[^/]+$"),
    ("delete_survey", r"^DELETE /api/v1/surveys/[^/]+$"),
    ("delete_report", r"^DELETE /api/v1/reports/[^/]+$"),
    ("delete_style_template", r"^DELETE /api/v1/style-templates/[^/]+$"),
    ("bulk_delete_responses", r"^POST /api/v1/surveys/[^/]+/responses/bulk-delete$"),
    ("replace_roles", r"^PUT /api/v1/contacts/[^/]+/roles$"),
)


def request_step(key: F.Column) -> F.Column:
    expr = F.lit("other")
    for name, pattern in reversed(REQUEST_STEPS):
        expr = F.when(key.rlike(pattern), F.lit(name)).otherwise(expr)
    return expr


def outcome_status(ok: F.Column) -> F.Column:
    return F.when(ok, F.lit("succeeded")).when(~ok, F.lit("failed")).otherwise(F.lit("pending"))


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per request key: distinct attempts, the latest attempt and its outcome.

    Repeats of a reply are copies, so attempts are distinct
    ``(request_key, attempted_at)`` pairs; ``max_by`` picks the deciding reply
    in the same aggregation, pre-aggregated map-side for retried keys.
    """
    distinct = outcomes.select("request_key", "attempted_at", "ok", "error").dropDuplicates(
        ["request_key", "attempted_at"])
    decide = F.struct("ok", "error")
    agg = distinct.groupBy("request_key").agg(
        F.count("*").alias("attempts"), F.max("attempted_at").alias("last_attempt"),
        F.max_by(decide, "attempted_at").alias("_d"))
    return agg.select("request_key", "attempts", "last_attempt",
                      outcome_status(F.col("_d.ok")).alias("status"),
                      F.when(F.col("_d.ok") == F.lit(False), F.col("_d.error")).alias("last_error"))


def reconcile_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each request with its status, attempts and the deciding error."""
    latest = latest_outcomes(outcomes)
    j = requests.join(latest, "request_key", "left")
    return j.select("request_key", *[c for c in requests.columns if c != "request_key"],
                    F.coalesce("status", F.lit("pending")).alias("status"),
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    "last_error")


def failed_requests_by_step(outcomes: DataFrame) -> DataFrame:
    """Per request kind: requests ending succeeded, failed or pending, and retried ones."""
    latest = latest_outcomes(outcomes).withColumn("step", request_step(F.col("request_key")))
    return latest.groupBy("step").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status") == "succeeded").alias("n_succeeded"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "pending").alias("n_pending"),
        F.count_if(F.col("attempts") >= 2).alias("n_retried"))


def retry_queue(outcomes: DataFrame) -> DataFrame:
    """Per request key the next action of a sender: ``done`` after success, else ``retry``.

    The number of attempts is returned beside it, so the caller decides when to stop."""
    latest = latest_outcomes(outcomes)
    action = F.when(F.col("status") == "succeeded", F.lit("done")).otherwise(F.lit("retry"))
    method = F.substring_index("request_key", " ", 1)
    resource = F.expr("substr(request_key, length(substring_index(request_key, ' ', 1)) + 2)")
    return latest.select("request_key", method.alias("method"), resource.alias("resource"),
                         request_step(F.col("request_key")).alias("step"),
                         "attempts", "last_attempt", "status", "last_error", action.alias("next_action"))


def group_membership(members: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per group, the members whose add request succeeded, their count and the
    final membership body (a JSON array of member ids)."""
    ok = reconcile_outcomes(members, outcomes).filter(F.col("status") == "succeeded")
    grouped = ok.groupBy("group_name").agg(F.sort_array(F.collect_list("member_key")).alias("members"))
    return grouped.select("group_name", F.size("members").alias("n_members"),
                          F.to_json("members").alias("body"))
