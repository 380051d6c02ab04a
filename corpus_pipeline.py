"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.encoding import tokenizer_path
from custodian.llm.overlap_join import near_duplicate_groups
from custodian.llm.packing import pack_documents
from custodian.llm.quality_rules import DEFAULT_POLICY, passing_documents
from custodian.llm.secret_scan import mask_secrets, random_levels
from custodian.llm.staging import new_column, staged
from custodian.llm.toxicity import toxicity_scores, train_toxicity

TOXIC_FROM = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return passing_documents(docs, DEFAULT_POLICY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learnt from the labelled ones among them."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    own = new_column(docs, "toxicity")
    return toxicity_scores(docs, model, own).filter(F.col(own) < TOXIC_FROM).drop(own)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates the document that comes first in ``docs``.

    Rows are told apart by their place and not by ``doc_id``, so texts that
    share an id, or have none, are judged each for itself.  Documents without
    words are alike to nothing and stay.
    """
    # The same rows get the same numbers whenever the table is read again with the same settings.
    row = new_column(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    groups = near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"))
    dropped = groups.filter("component_id < doc_id").select(F.col("doc_id").alias(row))
    return numbered.join(dropped, row, "left_anti").drop(row)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret and ``n_chars``, if there, counted anew."""
    masked = mask_secrets(docs, random_levels(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path(), end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
