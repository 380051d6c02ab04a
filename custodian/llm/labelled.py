"""Labelled documents for training, and the split that keeps some of them out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept out of training: a quarter, by a checksum of the id."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.pmod(F.crc32(text), F.lit(4)) == 2, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents that are not held out.

    Which ones is decided by a hash of the id alone.  Ids without a label and
    ids with two different ones are left out, and so are NULL texts.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
             .filter("label = other").drop("other")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")
             .filter("text is not null").dropDuplicates(["doc_id"])
             .select("doc_id", F.encode("text", "utf-8").alias("text"), "label").toArrow().sort_by("doc_id"))
    return found["text"].to_pylist(), found["label"].to_numpy()


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 50, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack((features, np.ones(len(features))))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ weights)
        slope = x.T @ (p - labels) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights
