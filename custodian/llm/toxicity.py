"""Toxicity by compression distance.

zstandard trains one dictionary on ordinary and one on toxic text.  A window
that compresses clearly better with the toxic dictionary counts against a
document.  Toxic documents are ordinary text with some words that ordinary
documents hardly use, often new compounds of a few toxic stems, so the windows
are single words, each in a frame that both dictionaries contain.

Dictionaries trained on whole texts would hardly differ.  The toxic one is
therefore trained on the words of toxic texts whose beginnings are telling,
and the ordinary one on the words that it would otherwise lose to the toxic
one, besides those of all ordinary texts.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.labelled import fit_logistic, held_out, logistic, training_texts
from custodian.llm.memory import WordTable, resident
from custodian.llm.words import utf8_texts

TRAINING_ROWS = 8000
COMMON_BYTES, CONTRAST_BYTES = 60_000, 20_000  # of ordinary words in both dictionaries, and of what sets each apart
BEGINNINGS = range(4, 13)  # bytes
TIMES = 20  # as frequent in toxic texts is what a telling beginning is
LEAST_SHARE = 0.01  # of toxic texts, that have a telling beginning; three texts at least
FRAME = b"\n-- "
_SIGNS = b".,;:!?\"'()[]#*$%&|<>"


def _words_by_text(texts: list[bytes]) -> Counter[bytes]:
    """In how many texts each word is."""
    counts: Counter[bytes] = Counter()
    for text in texts:
        counts.update({w.strip(_SIGNS) for w in text.lower().split()} - {b""})
    return counts


def _beginnings(word: bytes) -> set[bytes]:
    return {word, *(word[:n] for n in BEGINNINGS if n < len(word))}


def _telling_words(toxic: list[bytes], ordinary: list[bytes]) -> set[bytes]:
    """Words of toxic texts that begin as hardly any word of ordinary texts does."""
    counts = []
    for texts in (toxic, ordinary):
        found: Counter[bytes] = Counter()
        for text in texts:
            found.update({b for w in text.lower().split() for b in _beginnings(w.strip(_SIGNS))} - {b""})
        counts.append(found)
    least = max(3, LEAST_SHARE * len(toxic))
    telling = {b for b, n in counts[0].items()
               if n >= least and n * len(ordinary) >= TIMES * (counts[1][b] + 0.5) * len(toxic)}
    return {w for w in _words_by_text(toxic) if not telling.isdisjoint(_beginnings(w))}


def _trained(counts: Counter[bytes], size: int, segment: int = 16) -> bytes:
    """A dictionary that zstandard trains on words, each as often as there are texts with it.

    It is put together from pieces of about ``segment`` bytes.
    """
    samples = [FRAME + w + FRAME for w, n in sorted(counts.items()) for _ in range(n)]
    random.Random(1).shuffle(samples)
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=8, steps=1).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(dict.fromkeys(samples))[-size:]


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """An ordinary and a toxic dictionary of equal length, which begin alike."""
    usual, unusual = _words_by_text(ordinary), _words_by_text(toxic)
    telling = _telling_words(toxic, ordinary)
    common = _trained(usual, COMMON_BYTES, 32)
    against = _trained(Counter({w: unusual[w] for w in telling}), CONTRAST_BYTES)
    filler = common[:len(against)].ljust(len(against))
    first = WindowDistance(common + filler, common + against)
    mistaken = _trained(Counter({w: n for w, n in usual.items() if w not in telling and first[w] >= 2}), CONTRAST_BYTES)
    return common + (filler + mistaken)[-len(against):] if against else common, common + against


class WindowDistance(WordTable):
    """Maps a word to the bytes that the toxic dictionary saves over the ordinary one."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        self.ordinary, self.toxic = self._compressor(ordinary), self._compressor(toxic)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            19, min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)

    def find(self, word: bytes) -> int:
        window = FRAME + word.strip(_SIGNS) + FRAME
        return len(self.ordinary.compress(window)) - len(self.toxic.compress(window))

    def features(self, text: bytes, least: int) -> tuple[float, float]:
        """How many windows save ``least`` bytes or more, and their share, on scales that level off."""
        words = text.lower().split()
        n = sum(saved >= least for saved in map(self.__getitem__, words))
        return min(n, 6) / 3, min(n / (len(words) + 20), 0.03) * 40


class ToxicityModel:
    """Dictionaries, the least difference that counts, and weights that turn differences into a score."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        # Two thirds of the texts make the dictionaries, the rest sets the thresholds.
        toxic, ordinary = ([t for t, y in zip(texts, labels, strict=True) if y == k] for k in (1, 0))
        seen = [[t for i, t in enumerate(texts) if i % 3] for texts in (toxic, ordinary)]
        self.dictionaries = train_dictionaries(*seen)
        rest = toxic[::3] + ordinary[::3]
        truth = np.array([1] * len(toxic[::3]) + [0] * len(ordinary[::3]))
        tried, distance = [], WindowDistance(*self.dictionaries)
        for least in (3, 4, 5, 6):
            features = np.array([distance.features(t, least) for t in rest]).reshape(-1, 2)
            weights = fit_logistic(features, truth)
            p = logistic(features @ weights[:-1] + weights[-1])
            loss = -np.log(np.where(truth == 1, p, 1 - p) + 1e-9).mean() if len(rest) else 0.0
            tried.append((loss, least, weights))
        _, self.least, self.weights = min(tried, key=lambda t: t[:2])

    def scorer(self):
        distance = WindowDistance(*self.dictionaries)
        return lambda text: float(logistic(np.dot(distance.features(text, self.least), self.weights[:-1]) + self.weights[-1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``, from 0 to 1; NULL counts as the empty text.

    A column of this name is replaced; all other columns and all rows stay.
    """
    key = hash((model.dictionaries, model.least, model.weights.tobytes()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = resident(("toxicity", key), model.scorer)
        return pd.Series([scorer(t) for t in utf8_texts(pa.array(texts, pa.string(), from_pandas=True))],
                         dtype="float64")

    return docs.withColumn(column, score("text"))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    return ToxicityModel(*training_texts(docs, labels, "toxic", rows))


def toxicity_of_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity, learnt from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
