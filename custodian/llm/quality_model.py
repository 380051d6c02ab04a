"""A text-quality classifier on learnt vectors of words and character runs.

Each word, each pair of neighbouring words and each run of four bytes has a
vector, found by a hash.  The mean of a document's vectors goes through a
softmax.  Vectors and output weights are learnt together by stochastic
gradient descent in numpy.  Scoring needs one number for each hash value, the
vector times the output weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.labelled import held_out, logistic, training_texts
from custodian.llm.words import Block, blocks, mix, span_keys, window_keys

TRAINING_ROWS = 4000
BUCKETS = 1 << 18
DIMENSIONS = 8
EPOCHS = 6
RATE = 0.5


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature the hash values in text order, and where each text's begin and end."""
    starts, ends = block.words()
    keys, first = span_keys(block.data, starts, ends), block.first_in(starts)
    spread = np.uint64(64 - BUCKETS.bit_length() + 1)
    bucket = lambda x: (x >> spread).astype(np.int32)
    yield bucket(keys), np.stack((first[:-1], first[1:]))
    # A pair is known by the difference of its keys, so all immediate repeats are one feature.
    low = np.minimum(first[:-1], max(len(keys) - 1, 0))
    yield bucket(mix(keys[1:] - keys[:-1])), np.stack((low, np.maximum(first[1:] - 1, low)))
    runs = window_keys(block.data.astype(np.uint64) + np.uint64(1), 4)
    low = np.minimum(block.bounds[:-1], len(runs))
    yield bucket(runs), np.stack((low, np.clip(block.bounds[1:] - 3, low, len(runs))))


class QualityModel:
    """``weights`` has a number for each hash value; a text's mean plus ``constant`` is its log odds."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
        output, constant = np.zeros((DIMENSIONS, 2)), np.zeros(2)
        documents = []
        for block in blocks(pa.array(texts, pa.binary()).cast(pa.string()) if texts else pa.array([], pa.string())):
            kinds = list(_features(block))
            for i in range(len(block)):
                own = np.concatenate([hashes[at[0, i]:at[1, i]] for hashes, at in kinds])
                hashes, counts = np.unique(own, return_counts=True)
                documents.append((hashes, (counts / max(1, len(own)))[:, None]))
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            for i in rng.permutation(len(documents)):
                hashes, shares = documents[i]
                mean = (vectors[hashes] * shares).sum(axis=0)
                scores = mean @ output + constant
                slope = np.exp(scores - scores.max())
                slope /= slope.sum()
                slope[labels[i]] -= 1
                # A share is small; the vectors' own rate makes up for it.
                vectors[hashes] -= 20 * rate * shares * (output @ slope)
                output -= rate * np.outer(mean, slope)
                constant -= 0.1 * rate * slope
        self.weights = (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32)
        self.constant = float(constant[1] - constant[0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = []
        for block in blocks(texts):
            total, n = np.zeros(len(block)), np.zeros(len(block))
            for hashes, (low, high) in _features(block):
                sums = np.concatenate(([0.0], np.cumsum(self.weights[hashes], dtype=np.float64)))
                total += sums[high] - sums[low]
                n += high - low
            found.append(logistic(total / np.maximum(n, 1) + self.constant))
        return np.concatenate(found) if found else np.zeros(0)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality``, from 0 to 1; NULL counts as the empty text.

    A column of this name is replaced; all other columns and all rows stay.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(pa.array(texts, pa.string(), from_pandas=True)))

    return docs.withColumn("quality", score("text"))


def quality_of_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's quality, learnt from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = QualityModel(*training_texts(docs, labels, "quality", TRAINING_ROWS))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= threshold).cast("int").alias("predicted"))
