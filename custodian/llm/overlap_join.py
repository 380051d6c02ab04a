"""Groups of near-duplicate texts: a set-similarity join by T-occurrence search.

Two texts are linked when the Jaccard similarity of their word shingles
reaches a threshold.  Of size ``n``, a set needs an overlap of at least
``t * n`` with a partner, so partners have most shingles in common.  The join
uses this three times:

1. Texts with equal sets are one class; a class is compared once.
2. Of every class only the few shingles with the smallest keys are dealt out.
   Partners share some of these, so a class that shares too few of them
   with others is done.  What remains is sent to groups named by shingles
   that partners are certain to share.
3. Within a group, inverted lists are searched as in DivideSkip: the longest
   lists are set aside, the short ones merged, and only sets found often
   enough there are looked up in the long ones by binary search.

No link between different sets is lost and no list of all pairs is made:
groups too large for one task are compared part by part, and each comparison
reports only the links that connect what was not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.forest import Forest
from custodian.llm.staging import staged
from custodian.llm.words import blocks, mix, span_keys, window_keys
from custodian.operators.components import connected_components

GROUP_SHINGLES = 2_000_000  # of the sets that one task compares, about 100 MB while it works
_PROBES = 100_000  # binary searches made at once
BROADCAST_IDS = 1_000_000  # ids that are broadcast at most; more are joined by a shuffle


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted keys of its distinct shingles of ``size`` words.

    Fewer words are one shingle; a text without words has none.  Capitals
    A-Z count as a-z.
    """
    for block in blocks(texts):
        starts, ends = block.words()
        keys, first = span_keys(block.data, starts, ends, fold=True), block.first_in(starts)
        windows = window_keys(keys, size)
        for low, high in zip(first[:-1], first[1:], strict=True):
            if high - low >= size:
                yield np.unique(windows[low:high - size + 1])
            else:
                yield window_keys(keys[low:high], max(1, high - low))


def _sure(n: int) -> int:
    """How many shingles beyond the least number are dealt out for a set of ``n``."""
    return 1 + n // 20


def _needed(n: int, percent: int) -> int:
    """The least size of a partner's set and of its overlap with a set of ``n``."""
    return -(-percent * n // 100)


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, n, set_a, set_b, dealt)``: two independent keys of the whole set and the shingles dealt out.

    Partners have ``n - needed(n) + sure(n)`` smallest shingles each, and so
    share ``sure`` of the smaller set among these.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, dealt, lengths = [], [], [0]
            for keys in shingle_sets(batch.column(1), size):
                n = len(keys)
                part = keys[:n - _needed(n, percent) + _sure(n)] if n else keys
                rows.append((n, int(np.sum(keys, dtype=np.uint64)), int(np.sum(mix(~keys), dtype=np.uint64))))
                dealt.append(part)
                lengths.append(lengths[-1] + len(part))
            table = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64)
            values = np.concatenate(dealt).view(np.int64) if dealt else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(table[:, i]) for i in range(3)),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(values))],
                names=["doc_id", "n", "set_a", "set_b", "dealt"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n long, set_a long, set_b long, dealt array<long>")


def _routes(classes: DataFrame, percent: int, job: str) -> DataFrame:
    """``(doc_id, route)``: sets that may have partners, each with the groups where it meets them.

    A set leaves out as many of its shared shingles, the most frequent ones,
    as partners can spare.  So a passage that very many texts contain makes
    no group unless it is most of a text.
    """
    dealt = classes.select("doc_id", "n", F.explode("dealt").alias("key"))
    shared = dealt.groupBy("key").agg(F.count("*").alias("n_sets")).filter("n_sets > 1")
    least = F.expr(f"1 + int(ceil({percent} * n / 100.0)) div 20")
    found = (dealt.join(shared, "key")
             .groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("n_sets", "key"))).alias("keys"))
             .filter(F.size("keys") >= least)
             .select("doc_id", F.explode(F.slice("keys", F.lit(1), (F.size("keys") - least + 1).cast("int"))).alias("k"))
             .select("doc_id", F.col("k.key").alias("key")))
    found = staged(found, job)
    leaders = found.groupBy("key").agg(F.min("doc_id").alias("route"), F.max("doc_id").alias("last")).filter(
        "route < last").drop("last")
    return found.join(leaders, "key").select("doc_id", "route").distinct()


class _Sets:
    """Sets of shingles with an inverted list for every shingle that two or more contain."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts[place] > 1
        owner, place = owner[shared], place[shared]
        order = np.argsort(place, kind="stable")
        self.members = owner[order]  # list after list, each in ascending order
        self.codes = place[order] * len(sets) + self.members
        # For each shingle of a set: where its list begins, and how many earlier sets are in it.
        self.begin = np.searchsorted(place[order], place)
        at = np.empty(len(order), np.int64)
        at[order] = np.arange(len(order))
        self.earlier = at - self.begin
        self.place = place
        self.bounds = np.searchsorted(owner, np.arange(len(sets) + 1))

    def earlier_partners(self, query: int, percent: int) -> np.ndarray:
        """Sets before ``query`` that are linked to it."""
        own = slice(self.bounds[query], self.bounds[query + 1])
        lengths = self.earlier[own]
        by_length = np.argsort(lengths, kind="stable")
        by_length = by_length[np.searchsorted(lengths[by_length], 1):]
        n = int(self.sizes[query])
        needed = _needed(n, percent)
        if len(by_length) < needed:
            return np.zeros(0, np.int64)
        # Long lists set aside: the more there are, the fewer hits among the short ones are asked for.
        aside = min(needed - 1, int(needed / (0.1 * np.log2(lengths[by_length[-1]] + 1) + 1)))
        short, long = by_length[:len(by_length) - aside], by_length[len(by_length) - aside:]
        steps = lengths[short]
        ends = np.cumsum(steps)
        places = np.repeat(self.begin[own][short] - ends + steps, steps) + np.arange(ends[-1])
        merged = np.sort(self.members[places], kind="stable")  # merges the lists, each of which is in order
        first = np.flatnonzero(np.concatenate(([True], merged[1:] != merged[:-1])))
        found, hits = merged[first], np.diff(np.concatenate((first, [len(merged)])))
        likely = (hits >= needed - aside) & (
            100 * np.minimum(self.sizes[found], n) >= percent * np.maximum(self.sizes[found], n))
        found, hits = found[likely], hits[likely]
        keys = self.place[own][long] * len(self.sizes)
        while len(found) and len(keys):
            some = max(1, _PROBES // len(found))
            codes = keys[:some, None] + found
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            keys = keys[some:]
            hits = hits + (self.codes[at] == codes).sum(axis=0)
            alive = hits + len(keys) >= needed
            found, hits = found[alive], hits[alive]
        return found[100 * hits >= percent * (self.sizes[found] + n - hits)]


def linking_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same documents as all links among ``sets`` do."""
    index, forest, out = _Sets(sets), Forest(len(sets)), []
    for query in range(len(sets)):
        partners = index.earlier_partners(query, percent)
        if len(partners):
            out += [(int(ids[query]), int(ids[p])) for p in forest.connect(query, partners)]
    return out


def _compared(sets: DataFrame, routes: DataFrame, percent: int, group_shingles: int) -> DataFrame:
    """The links ``(u, v)`` found within the groups.

    Small groups share a task.  A group beyond ``group_shingles`` is split
    into parts, and every two parts meet in a task of their own.
    """
    sizes = (routes.join(sets.select("doc_id", "n"), "doc_id").groupBy("route")
             .agg(F.sum("n").alias("total")))
    total = sizes.agg(F.sum("total")).first()[0] or 0
    n_bins = max(1, -(-4 * total // group_shingles))
    half = group_shingles // 2
    parts = F.ceil(F.col("total") / half).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = (routes.join(sizes.select("route", F.when(F.col("total") > half, parts).otherwise(1).alias("parts")), "route")
             .withColumn("part", part).withColumn("other", F.explode(others))
             .select("doc_id",
                     F.when(F.col("parts") == 1, F.struct(
                         F.lit(None).cast("long").alias("route"),
                         F.pmod(F.xxhash64("route"), F.lit(n_bins)).cast("int").alias("low"), F.lit(0).alias("high")))
                     .otherwise(F.struct("route", F.least("part", "other").alias("low"),
                                         F.greatest("part", "other").alias("high"))).alias("task"))
             .distinct())

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        found = linking_pairs(group["doc_id"].to_numpy(), [np.asarray(s) for s in group["shingles"]], percent)
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    return (dealt.join(sets, "doc_id").select("doc_id", "shingles", "task.*")
            .groupBy("route", "low", "high").applyInPandas(compare, "u long, v long"))


def _whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n, shingles)`` of the documents with the given ids."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "n", "shingles"])

    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
            .mapInArrow(shingles, "doc_id long, n long, shingles array<long>"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 80,
                          group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text)``.

    Documents are linked when the Jaccard similarity of their sets of word
    shingles is ``threshold_percent`` or more, and ``component_id`` is the
    least id that links reach.  A text without words (or NULL) has no
    shingles and is linked with nothing.  Repeated rows each get a row; where
    an id has several texts, links of any of them count for the id.  A row
    without an id links nothing; its component is that of texts with an equal
    set, or NULL.  Other columns are ignored.
    """
    sketches = staged(_sketches(docs, shingle_words, threshold_percent), "near-duplicates")
    classes = staged(sketches.filter("n > 0 and doc_id is not null").groupBy("n", "set_a", "set_b")
                     .agg(F.min("doc_id").alias("doc_id"), F.any_value("dealt").alias("dealt")), "near-duplicates")
    routes = staged(_routes(classes, threshold_percent, "near-duplicates"), "near-duplicates")
    sets = staged(_whole_sets(docs, routes.select("doc_id").distinct(), shingle_words), "near-duplicates")
    links = _compared(sets, routes, threshold_percent, group_shingles)
    components = connected_components(links)
    named = (classes.select("n", "set_a", "set_b", "doc_id")
             .join(components, F.col("doc_id") == F.col("id"), "left")
             .select("n", "set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id")))
    return (sketches.select("doc_id", "n", "set_a", "set_b").join(named, ["n", "set_a", "set_b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))



def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles of four words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle_words=4, threshold_percent=85)
