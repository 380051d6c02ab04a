"""Personal-data scans and the device-information backfill."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions.emails import EMAIL_PATTERN
from custodian.functions.identity import strip_domain
from custodian.operators import approx as AP
from custodian.operators import scan as SC
from custodian.operators.text_values import comparable_values, texts_with_values
from custodian.plans.policy import EDIT_LINK_BASE
from custodian.sources import Tables, write_snapshot
from custodian.sources.runs import Run

_P = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def email_scan_report(spark: SparkSession, tables_dir: str, base_url: str = EDIT_LINK_BASE) -> DataFrame:
    """Per listed survey: addresses in its export, their count and an edit link."""
    t = Tables(spark, tables_dir)
    return SC.email_scan_report(t.content_items, t.survey_exports, base_url)


EMAIL_SCAN_REPORT_SQL = rf"""
WITH s AS (SELECT item_id AS survey_id FROM content_items WHERE lower(kind) = 'survey'),
j AS (SELECT s.survey_id, regexp_extract_all(e.content, '{_P}') AS emails FROM s LEFT JOIN survey_exports e USING (survey_id))
SELECT survey_id, CAST(len(emails) AS BIGINT) AS n_matches, emails,
       CASE WHEN len(emails) > 0 THEN 'https://surveys.example.test/admin/surveys/' || survey_id END AS edit_url FROM j
"""


def extract_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address match in every survey export, with its order."""
    return SC.extract_emails(Tables(spark, tables_dir).survey_exports, "survey_id", "content")


EXTRACT_EMAILS_SQL = rf"""
WITH m AS (SELECT survey_id, regexp_extract_all(content, '{_P}') AS ms FROM survey_exports)
SELECT survey_id, CAST(i - 1 AS INTEGER) AS position, ms[i] AS email
FROM m, range(1, len(ms) + 1) r(i)
"""


def emails_in_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses written into survey answers, one row per match."""
    return SC.extract_emails(Tables(spark, tables_dir).response_answers, "answer_id", "answer_text")


EMAILS_IN_ANSWERS_SQL = rf"""
WITH m AS (SELECT answer_id, regexp_extract_all(answer_text, '{_P}') AS ms FROM response_answers
           WHERE answer_text IS NOT NULL)
SELECT answer_id, CAST(i - 1 AS INTEGER) AS position, ms[i] AS email
FROM m, range(1, len(ms) + 1) r(i)
"""


def email_domains_by_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export and mail domain: matches and distinct addresses."""
    return SC.email_domains_by_survey(extract_emails(spark, tables_dir))


EMAIL_DOMAINS_BY_SURVEY_SQL = rf"""
WITH m AS (SELECT survey_id, lower(unnest(regexp_extract_all(content, '{_P}'))) AS a FROM survey_exports)
SELECT survey_id, string_split(a, '@')[-1] AS domain, count(*) AS n_matches, count(DISTINCT a) AS n_addresses
FROM m GROUP BY 1, 2
"""


def survey_pii_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed survey: addresses in its export and in its answers together."""
    t = Tables(spark, tables_dir)
    return SC.survey_pii_exposure(t.content_items, t.survey_exports, t.survey_responses, t.response_answers)


SURVEY_PII_EXPOSURE_SQL = rf"""
WITH s AS (SELECT item_id AS survey_id FROM content_items WHERE lower(kind) = 'survey'),
em AS (SELECT survey_id, unnest(regexp_extract_all(content, '{_P}')) AS a FROM survey_exports),
ec AS (SELECT e.survey_id, count(m.a) AS n FROM survey_exports e LEFT JOIN em m USING (survey_id) GROUP BY 1),
r AS (SELECT DISTINCT response_id, survey_id FROM survey_responses),
am AS (SELECT r.survey_id, unnest(regexp_extract_all(x.answer_text, '{_P}')) AS a
       FROM response_answers x JOIN r USING (response_id) WHERE x.answer_text IS NOT NULL),
ac AS (SELECT survey_id, count(*) AS n FROM am GROUP BY 1),
ad AS (SELECT survey_id, count(DISTINCT lower(a)) AS n FROM (SELECT * FROM em UNION ALL SELECT * FROM am) GROUP BY 1)
SELECT s.survey_id, ec.n AS n_export_matches, coalesce(ac.n, 0) AS n_answer_matches, coalesce(ad.n, 0) AS n_addresses
FROM s LEFT JOIN ec USING (survey_id) LEFT JOIN ac USING (survey_id) LEFT JOIN ad USING (survey_id)
"""


def extract_emails_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address match in the shared document corpus."""
    return SC.extract_emails(Tables(spark, tables_dir).documents, "doc_id", "text")


EXTRACT_EMAILS_DOCUMENTS_SQL = rf"""
WITH m AS (SELECT doc_id, regexp_extract_all(text, '{_P}') AS ms FROM documents WHERE text IS NOT NULL)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS position, ms[i] AS email
FROM m, range(1, len(ms) + 1) r(i)
"""


def backfill_device_info(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite device answers with the observed user agent.

    The full answer table, other answers unchanged, is written to a new
    path with its own columns only; the device answers with their ``changed``
    flag go to a table beside it and are returned.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, out_dir, "backfill_device_info")
    out = run.path
    full = SC.backfill_device_answers(t.response_answers, t.survey_responses)
    write_snapshot(full.drop("changed"), f"{out}/response_answers.parquet")
    write_snapshot(full.filter(F.col("item_id") == SC.DEVICE_ITEM_ID).select(
        "answer_id", "response_id", "answer_text", "changed"), f"{out}/device_answers")
    run.complete()
    return spark.read.parquet(f"{out}/device_answers")


BACKFILL_DEVICE_INFO_SQL = """
WITH r AS (SELECT response_id, any_value(user_agent) AS ua FROM survey_responses GROUP BY 1),
j AS (SELECT a.answer_id, a.response_id, a.answer_text, r.ua,
             (r.ua IS NOT NULL AND length(r.ua) > 0 AND a.answer_text IS DISTINCT FROM r.ua) AS changed
      FROM response_answers a LEFT JOIN r USING (response_id) WHERE a.item_id = 501)
SELECT answer_id, response_id, CASE WHEN changed THEN ua ELSE answer_text END AS answer_text, changed FROM j
"""


def device_capture_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey: responses, captured device answers and agreeing ones."""
    t = Tables(spark, tables_dir)
    return SC.device_capture_coverage(t.response_answers, t.survey_responses)


DEVICE_CAPTURE_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT response_id, survey_id, user_agent FROM survey_responses),
c AS (SELECT r.response_id, bool_or(coalesce(a.answer_text = r.user_agent, false)) AS agree
      FROM response_answers a JOIN r USING (response_id)
      WHERE a.item_id = 501 AND length(a.answer_text) > 0 GROUP BY 1)
SELECT r.survey_id, count(*) AS n_responses, count(c.response_id) AS n_captured,
       count(*) FILTER (WHERE c.agree) AS n_agreeing
FROM r LEFT JOIN c USING (response_id) GROUP BY 1
"""


def approx_addresses_by_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses per survey export."""
    return AP.approx_addresses_by_survey(extract_emails(spark, tables_dir))


def mask_email_addresses(spark: SparkSession, tables_dir: str, placeholder: str = "[email]",
                         out_dir: str | None = None) -> DataFrame:
    """Write the export and answer tables with a placeholder for every address; returns the changed texts.

    ``placeholder`` must not itself read as part of an address.  Scanning the
    written tables finds no address, and masking them again changes nothing.
    """
    if not placeholder or re.search(rf"^[a-zA-Z0-9.@-]|{EMAIL_PATTERN}|[a-zA-Z0-9._%+@-]$", placeholder):
        raise ValueError("the placeholder could join the text around it to an address")
    t = Tables(spark, tables_dir)
    run = Run(spark, out_dir, "mask_email_addresses")
    texts = (("export", t.survey_exports, "survey_id", "content"), ("answer", t.response_answers, "answer_id", "answer_text"))
    for (source, df, id_col, text), name in zip(texts, ("survey_exports", "response_answers"), strict=True):
        write_snapshot(SC.masked_texts(df, source, id_col, text, placeholder), f"{run.path}/masked/{source}")
        write_snapshot(df.withColumn(text, SC.mask_emails(text, placeholder)), f"{run.path}/{name}.parquet")
    run.complete(placeholder=placeholder)
    return spark.read.parquet(f"{run.path}/masked/export", f"{run.path}/masked/answer")


MASK_EMAIL_ADDRESSES_SQL = rf"""
WITH t AS (SELECT 'export' AS source, survey_id AS id, content AS text FROM survey_exports
           UNION ALL SELECT 'answer', answer_id, answer_text FROM response_answers)
SELECT source, id, len(regexp_extract_all(text, '{_P}')) AS n_masked,
       regexp_replace(text, '{_P}', '[email]', 'g') AS text
FROM t WHERE regexp_matches(text, '{_P}')
"""


def find_text_values(spark: SparkSession, tables_dir: str, values: DataFrame | None = None) -> DataFrame:
    """The survey exports and answers that hold a value of a list, by default the user name of an account.

    ``values`` is another list, in its first column.
    """
    t = Tables(spark, tables_dir)
    if values is None:
        values = t.accounts.select(strip_domain("unique_identifier").alias("value"))
    texts = t.survey_exports.select(F.lit("export").alias("source"), F.col("survey_id").alias("id"), F.col("content").alias("text"))
    texts = texts.unionByName(t.response_answers.select(
        F.lit("answer").alias("source"), F.col("answer_id").alias("id"), F.col("answer_text").alias("text")))
    return texts_with_values(comparable_values(values, values.columns[0]), texts)


FIND_TEXT_VALUES_SQL = r"""
WITH v AS (SELECT DISTINCT trim(lower(regexp_extract(unique_identifier, '[^\\]*$')), ' ') AS value FROM accounts),
t AS (SELECT 'export' AS source, survey_id AS id, lower(content) AS text FROM survey_exports
      UNION ALL SELECT 'answer', answer_id, lower(answer_text) FROM response_answers)
SELECT DISTINCT value, source, id FROM v JOIN t ON contains(text, value)
WHERE regexp_matches(value, '[\p{L}\p{Nd}]')
  AND regexp_matches(text, '(^|[^\p{L}\p{Nd}])' || regexp_escape(value) || '($|[^\p{L}\p{Nd}])')
"""
