"""Saved survey exports: one whole text file per survey under ``survey_id=K/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """``(survey_id, content)``: each file read whole (never split into lines),
    the id taken from its ``survey_id=K`` folder."""
    files = (spark.read.format("text").option("wholetext", True)
             .option("recursiveFileLookup", True).load(path))
    survey = F.regexp_extract(F.col("_metadata.file_path"), r"/survey_id=(-?[0-9]+)/", 1)
    return files.select(survey.cast("long").alias("survey_id"), F.col("value").alias("content"))
