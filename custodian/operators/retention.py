"""Response retention: stale responses, soft delete and its cascade to answers.

A response is *live* when its ``deleted`` flag is NULL or false.  It is
*stale* when it was last edited strictly before the cutoff; a NULL edit date
is never stale.  Soft deletion is idempotent: rows already deleted keep their
old date and their answers are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions.identity import identity_key
from custodian.functions.time import Instant, ts


def is_live(deleted: Column | str = "deleted") -> Column:
    """NULL or false, written so that Parquet can evaluate it in the scan."""
    c = F.col(deleted) if isinstance(deleted, str) else deleted
    return c.isNull() | (c == F.lit(False))


def stale_predicate(cutoff: Instant, live_only: bool = True) -> Column:
    """``last_edit < cutoff`` and, by default, live.

    A NULL date makes the predicate NULL, which filters, ``when`` and
    ``count_if`` all treat as false; keeping it a plain comparison lets the
    date test reach the Parquet scan as a pushed filter.  Never negate it.
    """
    pred = F.col("last_edit") < ts(cutoff)
    return pred & is_live() if live_only else pred


def stale_responses(responses: DataFrame, cutoff: Instant, live_only: bool = True) -> DataFrame:
    """Rows past retention.  The REST variant tests the date only (``live_only=False``)."""
    return responses.filter(stale_predicate(cutoff, live_only))


def unique_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """One row per response_id.  Repeated rows of a response are copies, so a
    projection followed by ``distinct`` is exact and shuffles only those columns."""
    cols = ("response_id",) + tuple(c for c in columns if c != "response_id")
    return responses.select(*cols).distinct()


def soft_delete_responses(responses: DataFrame, cutoff: Instant, now: Instant) -> DataFrame:
    """The whole table, with stale live rows flagged deleted at ``now``.  No join."""
    stale = stale_predicate(cutoff)
    return responses.withColumns({
        "deleted": F.when(stale, F.lit(True)).otherwise(F.col("deleted")),
        "deleted_date": F.when(stale, ts(now)).otherwise(F.col("deleted_date")),
    })


def expiry_reasons(responses: DataFrame, content: DataFrame, cutoff: Instant) -> DataFrame:
    """``responses`` with ``reason``: why a live response expires, or NULL if it stays.

    ``stale`` when it was last edited before the cutoff, otherwise
    ``survey_deleted`` when its survey is flagged deleted in ``content``.
    """
    deleted = (content.filter((F.lower("kind") == "survey") & F.col("deleted"))
               .select(F.col("item_id").alias("survey_id"), F.lit(True).alias("_survey_deleted")).distinct())
    reason = F.when(stale_predicate(cutoff), "stale").when(is_live() & F.col("_survey_deleted"), "survey_deleted")
    return (responses.join(deleted, "survey_id", "left").withColumn("reason", reason)
            .select(*responses.columns, "reason"))


def cascade_soft_delete(answers: DataFrame, stale_ids: DataFrame) -> DataFrame:
    """Every answer, flagged deleted when its response is among ``stale_ids``.

    ``stale_ids`` must be computed from the responses *before* they are
    soft-deleted, or nothing matches.  Answers get no date.
    """
    flags = stale_ids.select("response_id").distinct().withColumn("_stale", F.lit(True))
    joined = answers.join(flags, "response_id", "left")
    return joined.withColumn(
        "deleted", F.when(F.col("_stale"), F.lit(True)).otherwise(F.col("deleted"))
    ).select(*answers.columns)


def answers_of_stale_responses(responses: DataFrame, answers: DataFrame, cutoff: Instant) -> DataFrame:
    """The answers the cascade would flag, with their current flag."""
    ids = stale_responses(responses, cutoff).select("response_id").distinct()
    return answers.join(ids, "response_id", "left_semi").select(
        "answer_id", "response_id", "item_id", "deleted")


def retention_summary(content: DataFrame, responses: DataFrame, cutoff: Instant,
                      live_only: bool = True) -> DataFrame:
    """One row: surveys, distinct responses and distinct stale responses (live
    ones only, unless ``live_only=False`` as for the REST deletion).

    Copies of a response are identical, so one ``distinct`` over the needed
    columns replaces two distinct aggregates (which would double the shuffle).
    """
    n_surveys = content.filter(F.lower("kind") == "survey").select(F.count("*")).scalar()
    r = unique_responses(responses, "last_edit", "deleted")
    stale = stale_predicate(cutoff, live_only)
    return r.agg(F.count("*").alias("n_responses"), F.count_if(stale).alias("n_stale")) \
        .select(n_surveys.alias("n_surveys"), "n_responses", "n_stale")


def bulk_delete_batches(stale: DataFrame, max_batch: int | None = None) -> DataFrame:
    """Per survey, its distinct stale response ids ascending and their count.

    With ``max_batch`` the ids are cut by ``response_id div max_batch`` into
    batches (column ``batch``): ids of one batch lie in a range of that width,
    so no batch holds more than ``max_batch`` ids, and the cut needs no
    per-survey sort that would gather a hot survey in one task.
    """
    ids = stale.select("survey_id", "response_id").distinct()
    keys = ["survey_id"]
    if max_batch:
        ids = ids.withColumn("batch", F.floor(F.col("response_id") / F.lit(max_batch)).cast("long"))
        keys.append("batch")
    return ids.groupBy(*keys).agg(
        F.count("*").alias("n_responses"),
        F.sort_array(F.collect_list("response_id")).alias("response_ids"))


def bulk_delete_requests(responses: DataFrame, cutoff: Instant, max_batch: int | None = None) -> DataFrame:
    """The bulk-delete request of each survey with responses edited before the cutoff, deleted or not."""
    batches = bulk_delete_batches(stale_responses(responses, cutoff, live_only=False), max_batch)
    return batches.select(
        *batches.columns, F.lit("POST").alias("method"),
        F.format_string("/api/v1/surveys/%d/responses/bulk-delete", "survey_id").alias("resource"),
        F.to_json(F.struct("survey_id", "response_ids")).alias("body"))


def stale_responses_by_survey(responses: DataFrame, cutoff: Instant) -> DataFrame:
    """Per survey with live responses: live and stale counts, stale edit range, share."""
    live = unique_responses(responses, "survey_id", "last_edit", "deleted").filter(is_live())
    stale = F.coalesce(F.col("last_edit") < ts(cutoff), F.lit(False))
    return live.groupBy("survey_id").agg(
        F.count("*").alias("n_live"),
        F.count_if(stale).alias("n_stale"),
        F.min(F.when(stale, F.col("last_edit"))).alias("oldest_edit"),
        F.max(F.when(stale, F.col("last_edit"))).alias("newest_stale_edit"),
    ).withColumn("share_stale", F.col("n_stale").cast("double") / F.col("n_live"))


def answer_cascade_gaps(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers whose flag disagrees with their response, and orphaned answers."""
    state = responses.groupBy("response_id").agg(
        F.max(F.coalesce(F.col("deleted"), F.lit(False))).alias("_response_deleted"))
    a = answers.select("answer_id", "response_id", "deleted").join(state, "response_id", "left")
    problem = (F.when(F.col("_response_deleted").isNull(), F.lit("orphan"))
                .when(F.col("_response_deleted") & is_live(), F.lit("live_under_deleted"))
                .when(~F.col("_response_deleted") & F.coalesce(F.col("deleted"), F.lit(False)),
                      F.lit("deleted_under_live")))
    return a.select("answer_id", "response_id", problem.alias("problem")).filter(
        F.col("problem").isNotNull())


def responses_of_deleted_surveys(content: DataFrame, responses: DataFrame) -> DataFrame:
    """Live responses of surveys that are flagged deleted."""
    deleted_surveys = content.filter(
        (F.lower("kind") == "survey") & F.coalesce(F.col("deleted"), F.lit(False))
    ).select(F.col("item_id").alias("survey_id"))
    # Filter and semi-join first, so only responses of deleted surveys are deduplicated.
    live = responses.filter(is_live()).join(deleted_surveys, "survey_id", "left_semi")
    return live.select("response_id", "survey_id", "last_edit").distinct()


def responses_by_respondent(responses: DataFrame) -> DataFrame:
    """Per identified respondent: live and deleted responses, surveys, last edit."""
    r = unique_responses(responses, "survey_id", "unique_identifier", "last_edit", "deleted")
    r = r.withColumn("respondent_key", identity_key("unique_identifier")).filter(
        F.col("respondent_key").isNotNull())
    return r.groupBy("respondent_key").agg(
        F.count_if(is_live()).alias("n_live"),
        F.count_if(F.coalesce(F.col("deleted"), F.lit(False))).alias("n_deleted"),
        F.count_distinct("survey_id").alias("n_surveys"),
        F.max("last_edit").alias("last_edit"),
    )


def retention_forecast(responses: DataFrame) -> DataFrame:
    """Per survey and calendar month of last edit: live responses edited that
    month and the running total up to it, i.e. how many a cutoff at the start
    of the next month would make stale.  The running total is a window over
    one survey's months, a few hundred rows at most."""
    from pyspark.sql import Window
    live = unique_responses(responses, "survey_id", "last_edit", "deleted").filter(
        is_live() & F.col("last_edit").isNotNull())
    monthly = live.groupBy("survey_id", F.trunc(F.col("last_edit").cast("date"), "month").alias("month")).agg(
        F.count("*").alias("n_live_edited"))
    running = Window.partitionBy("survey_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("n_stale_at_month_end", F.sum("n_live_edited").over(running))


def stale_answer_volume(responses: DataFrame, answers: DataFrame, cutoff: Instant) -> DataFrame:
    """Per survey: answers of stale live responses and the characters of text
    they hold, which is what expiry flags deleted."""
    stale = stale_responses(responses, cutoff).select("response_id", "survey_id").distinct()
    a = answers.select("response_id", F.length("answer_text").alias("_chars")).join(stale, "response_id")
    return a.groupBy("survey_id").agg(
        F.count("*").alias("n_answers"), F.coalesce(F.sum("_chars"), F.lit(0)).cast("long").alias("n_chars"))


def survey_answer_results(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """``(survey_id, item_id, answer, n_responses, share)``: how live responses answered each question.

    Answers compare without case and surrounding blanks, and empty ones do
    not count.  What a response said to an item is gathered first, at most a
    few answers, so both counts are plain sums that every task begins on its
    own, however many responses a question has.
    """
    text = F.lower(F.trim("answer_text"))
    given = answers.filter(is_live()).select("response_id", "item_id", text.alias("answer")).filter("answer <> ''")
    live = responses.filter(is_live()).select("response_id", "survey_id").distinct()
    said = given.join(live, "response_id").groupBy("survey_id", "item_id", "response_id").agg(
        F.collect_set("answer").alias("answers"))
    counts = (said.select("survey_id", "item_id", F.explode("answers").alias("answer"))
              .groupBy("survey_id", "item_id", "answer").agg(F.count("*").alias("n_responses")))
    # Counted from the same groups, so that Spark reads and joins the answers once.
    totals = said.groupBy("survey_id", "item_id").agg(F.count_if(F.size("answers") > 0).alias("total"))
    return counts.join(totals, ["survey_id", "item_id"]).select(
        "survey_id", "item_id", "answer", "n_responses", (F.col("n_responses") / F.col("total")).alias("share"))


def outdated_deletions(responses: DataFrame, cutoff: Instant) -> DataFrame:
    """``(response_id, survey_id, deleted_date)`` of the responses soft-deleted before the cutoff."""
    old = F.col("deleted") & (F.col("deleted_date") < ts(cutoff))
    return unique_responses(responses.filter(old), "survey_id", "deleted_date")


def restorable_responses(before: DataFrame, current: DataFrame, expired_ids: DataFrame, cutoff: Instant,
                         expired_at: Instant) -> DataFrame:
    """Responses that an expiry run took too early, with the deletion values they had ``before`` it.

    ``expired_ids`` are those the run expired at ``expired_at``.  A response
    that was since restored, or deleted anew, has another date and is left out.
    """
    as_left = F.col("deleted") & (F.col("deleted_date") == ts(expired_at)) & (F.col("last_edit") >= ts(cutoff))
    was = before.groupBy("response_id").agg(F.min(F.struct("deleted", "deleted_date")).alias("_was"))
    return (unique_responses(current.filter(as_left), "survey_id").join(expired_ids, "response_id", "left_semi")
            .join(was, "response_id").select("response_id", "survey_id", "_was.deleted", "_was.deleted_date"))


def revivable_answers(before: DataFrame, current: DataFrame, restored: DataFrame) -> DataFrame:
    """``(answer_id, response_id, was)``: deleted answers of ``restored`` responses that were live ``before``."""
    keys = ["answer_id", "response_id"]
    was = (before.filter(is_live()).join(restored, "response_id", "left_semi")
           .groupBy(*keys).agg(F.min(F.struct("deleted")).alias("_was")))
    return current.filter("deleted").select(*keys).distinct().join(was, keys).select(*keys, F.col("_was.deleted").alias("was"))


def with_values_of(df: DataFrame, values: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """``df`` whose rows found in ``values`` take the named columns from there; the others stay."""
    renamed = values.select(*keys, F.lit(True).alias("_found"), *[F.col(v).alias(f"_new_{c}") for c, v in columns.items()])
    return df.join(renamed, keys, "left").select(*[
        F.when(F.col("_found"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else c for c in df.columns])
