"""Saved REST list pages.

The platform lists collections in pages ``{"items": [...]}`` and a client
reads pages 1, 2, ... up to the first empty page.  Saved pages sit under
``page=N/`` folders (``survey_id=S/page=N/`` for the children of each
survey).  Reading is distributed: every page file is parsed with a declared
item schema, the stop page is found by aggregation, and items are unpacked
with ``inline``.  Pages are ordered by the number in their folder's name, so
``page=10`` comes after ``page=9``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _number(folder: str, kind: str) -> F.Column:
    """The number in the name of the ``folder=N`` that a file sits in; null where Spark wrote a null there."""
    text = F.regexp_extract("_metadata.file_path", f"(?i).*/{folder}=([^/]*)/", 1)
    return F.nullif(text, F.lit("__HIVE_DEFAULT_PARTITION__")).cast(kind).alias(folder)


def _read_pages(spark: SparkSession, path: str, item_schema: T.StructType, **folders: str) -> DataFrame:
    """``items`` of each page under ``path``, and the numbers of its ``folders`` (name and type of each)."""
    # Whole-file JSON documents.  A malformed page fails the read, and so does one
    # without items: a saved error reply must not pass for the empty last page.
    # Folder numbers are read from file paths, as the time of partition discovery
    # grows with the square of the number of folders.
    schema = T.StructType([T.StructField("items", T.ArrayType(item_schema))])
    files = (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
             .option("recursiveFileLookup", True).json(path))
    pages = (files.filter(F.col("_metadata.file_path").rlike(f"(?i)/({'|'.join(folders)})=[^/]*/"))
             .select("items", *[_number(folder, kind) for folder, kind in folders.items()]))
    missing = F.raise_error(F.concat(F.lit("no items in page "), F.col("page").cast("string")))
    return pages.withColumn("items", F.when(F.col("items").isNull(), missing).otherwise(F.col("items")))


def read_paged_items(spark: SparkSession, path: str, item_schema: T.StructType) -> DataFrame:
    """Items of the pages numbered below the first empty page, with ``page``."""
    pages = _read_pages(spark, path, item_schema, page="int")
    stop = pages.filter(F.size("items") == 0).select(F.min("page")).scalar()
    kept = pages.filter(F.col("page") < F.coalesce(stop, F.lit(2**31 - 1)))
    return kept.select(F.inline("items"), "page")


def read_child_items(spark: SparkSession, path: str, parents: DataFrame,
                     item_schema: T.StructType) -> DataFrame:
    """Items of each listed survey's pages below that survey's first empty page.

    ``parents`` holds the listed ``survey_id`` values; folders of other
    surveys are not read into the result.
    """
    pages = _read_pages(spark, path, item_schema, survey_id="long", page="int")
    pages = pages.join(parents.select("survey_id").distinct(), "survey_id", "left_semi")
    stops = (pages.filter(F.size("items") == 0)
             .groupBy("survey_id").agg(F.min("page").alias("_stop")))
    kept = pages.join(stops, "survey_id", "left").filter(
        F.col("page") < F.coalesce("_stop", F.lit(2**31 - 1)))
    return kept.select("survey_id", F.inline("items"))
