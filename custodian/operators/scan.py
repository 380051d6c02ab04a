"""Scans for personal data and the device-information backfill.

E-mail matching runs on the raw text as stored (escapes included) with the
linear-time ``SCAN_PATTERN``.  Texts without an '@' are skipped before the
regular expression runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions.emails import SCAN_PATTERN, email_matches, may_hold_address
from custodian.operators.retention import unique_responses

DEVICE_ITEM_ID = 501


def extract_emails(df: DataFrame, id_col: str, text_col: str, pattern: str = SCAN_PATTERN) -> DataFrame:
    """``(id, position, email)`` for every match, position 0 first, in text order."""
    return (df.select(id_col, text_col).filter(may_hold_address(text_col))
            .select(id_col, F.posexplode(email_matches(text_col, pattern)).alias("position", "email")))


def mask_emails(text: str, placeholder: str, pattern: str = SCAN_PATTERN) -> Column:
    """``text`` with every address replaced; texts without an '@' are passed on unread."""
    literal = placeholder.replace("\\", "\\\\").replace("$", "\\$")
    return F.when(may_hold_address(text), F.regexp_replace(text, F.lit(pattern), F.lit(literal))).otherwise(F.col(text))


def masked_texts(df: DataFrame, source: str, id_col: str, text_col: str, placeholder: str) -> DataFrame:
    """``(source, id, n_masked, text)`` of the texts that hold an address, masked."""
    return (df.filter(may_hold_address(text_col))
            .select(F.lit(source).alias("source"), F.col(id_col).alias("id"),
                    F.size(email_matches(text_col)).cast("long").alias("n_masked"),
                    mask_emails(text_col, placeholder).alias("text"))
            .filter("n_masked > 0"))


def listed_surveys(content: DataFrame) -> DataFrame:
    return content.filter(F.lower("kind") == "survey").select(F.col("item_id").alias("survey_id"))


def email_scan_report(content: DataFrame, exports: DataFrame, base_url: str,
                      pattern: str = SCAN_PATTERN) -> DataFrame:
    """Per listed survey: matches in its export, their count and an edit link.

    A survey without an export gets NULL matches and count; a clean one 0.
    """
    # Matches are found on the export side before the join, so only the
    # (small) match arrays move, never the export texts.
    emails = F.when(may_hold_address("content"), email_matches("content", pattern)).otherwise(
        F.array().cast("array<string>"))
    ex = exports.select("survey_id", emails.alias("emails"))
    out = listed_surveys(content).join(ex, "survey_id", "left")
    n = F.when(F.col("emails").isNotNull(), F.size("emails"))
    return out.select(
        "survey_id", n.cast("long").alias("n_matches"), "emails",
        F.when(n > 0, F.concat(F.lit(base_url.rstrip("/") + "/admin/surveys/"),
                               F.col("survey_id").cast("string"))).alias("edit_url"))


def email_domains_by_survey(matches: DataFrame) -> DataFrame:
    """Per survey and mail domain: matches and distinct lower-cased addresses."""
    m = matches.select("survey_id", F.lower("email").alias("_addr"))
    return m.groupBy("survey_id", F.substring_index("_addr", "@", -1).alias("domain")).agg(
        F.count("*").alias("n_matches"), F.count_distinct("_addr").alias("n_addresses"))


def survey_pii_exposure(content: DataFrame, exports: DataFrame, responses: DataFrame,
                        answers: DataFrame, pattern: str = SCAN_PATTERN) -> DataFrame:
    """Per listed survey: export matches, answer matches and distinct addresses.

    Export and answer matches are tagged and unioned, so one aggregation per
    survey yields all three figures; only answers holding an '@' are joined
    to their responses.
    """
    export_rows = exports.select("survey_id", "content")
    export_matches = (export_rows.select("survey_id", F.explode_outer(
        F.when(may_hold_address("content"), email_matches("content", pattern))
         .otherwise(F.array().cast("array<string>"))).alias("email"))
        .select("survey_id", "email", F.lit(True).alias("_export")))
    found = extract_emails(answers, "response_id", "answer_text", pattern)
    # Two numbers a response; the answers, the largest table, are read once.
    owners = responses.select("response_id", "survey_id").distinct()
    answer_matches = (found.join(owners, "response_id")
                      .select("survey_id", "email", F.lit(False).alias("_export")))
    per_survey = export_matches.unionByName(answer_matches).groupBy("survey_id").agg(
        F.max(F.col("_export")).alias("_has_export"),
        F.count_if(F.col("_export") & F.col("email").isNotNull()).alias("_n_export"),
        F.count_if(~F.col("_export")).alias("n_answer_matches"),
        F.count_distinct(F.lower("email")).alias("n_addresses"))
    out = listed_surveys(content).join(per_survey, "survey_id", "left")
    return out.select("survey_id",
                      F.when(F.col("_has_export"), F.col("_n_export")).alias("n_export_matches"),
                      F.coalesce("n_answer_matches", F.lit(0)).alias("n_answer_matches"),
                      F.coalesce("n_addresses", F.lit(0)).alias("n_addresses"))


def capture_field(field: str, observed: str):
    """The value rule of the device capture: overwrite when the observed value
    is non-empty and differs, case-sensitively (a NULL field differs)."""
    changed = (F.col(observed).isNotNull() & (F.length(observed) > 0)
               & ~F.col(observed).eqNullSafe(F.col(field)))
    return F.when(changed, F.col(observed)).otherwise(F.col(field)), changed


def backfill_device_answers(answers: DataFrame, responses: DataFrame,
                            item_id: int = DEVICE_ITEM_ID) -> DataFrame:
    """Every answer row; device answers get the observed user agent where it
    differs, and ``changed`` marks them (NULL for other answers).

    Only the device answers are joined to the responses; the other answers
    pass through without a shuffle.
    """
    agents = unique_responses(responses, "user_agent").withColumnRenamed("user_agent", "_observed")
    device = answers.filter(F.col("item_id") == item_id).join(agents, "response_id", "left")
    value, changed = capture_field("answer_text", "_observed")
    cols = [value.alias(c) if c == "answer_text" else F.col(c) for c in answers.columns]
    updated = device.select(*cols, changed.alias("changed"))
    others = answers.filter(~F.coalesce(F.col("item_id") == item_id, F.lit(False))).withColumn(
        "changed", F.lit(None).cast("boolean"))
    return updated.unionByName(others)


def device_capture_coverage(answers: DataFrame, responses: DataFrame,
                            item_id: int = DEVICE_ITEM_ID) -> DataFrame:
    """Per survey: responses, those with a captured device answer, and those agreeing.

    Responses and their captured device answers are unioned and grouped per
    response once (a response holds a handful of device answers at most),
    then counted per survey with map-side partial aggregation.
    """
    resp = responses.select("response_id", "survey_id", "user_agent", F.lit(None).cast("string").alias("_answer"))
    device = (answers.filter((F.col("item_id") == item_id) & (F.length("answer_text") > 0))
              .select("response_id", F.lit(None).cast("long").alias("survey_id"),
                      F.lit(None).cast("string").alias("user_agent"), F.col("answer_text").alias("_answer")))
    per_response = resp.unionByName(device).groupBy("response_id").agg(
        F.max("survey_id").alias("survey_id"), F.max("user_agent").alias("user_agent"),
        F.collect_set("_answer").alias("_answers"), F.count("survey_id").alias("_rows"))
    per_response = per_response.filter(F.col("_rows") > 0)
    captured = F.size("_answers") > 0
    agreeing = captured & F.coalesce(F.array_contains("_answers", F.col("user_agent")), F.lit(False))
    return per_response.groupBy("survey_id").agg(
        F.count("*").alias("n_responses"), F.count_if(captured).alias("n_captured"),
        F.count_if(agreeing).alias("n_agreeing"))
