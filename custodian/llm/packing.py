"""Packing of documents into sequences of a fixed length, best fit first.

Only lengths decide, so texts never move: each task encodes its documents and
packs their pieces best fit, longest first.  Nearly full sequences are final.
The others go on as single items to fewer and fewer tasks, which pack them
again in the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.encoding import encoder, tokenizer_path
from custodian.llm.staging import staged
from custodian.llm.words import utf8_texts

CAPACITY = 4096
ITEMS_PER_TASK = 200_000  # packed together at most, some 50 MB
_PIECE = ("doc_id", "piece", "start", "length", "ids_crc32", "offset")
_SCHEMA = "filled int, pieces array<struct<" + ",".join(f"{c}:bigint" for c in _PIECE) + ">>"


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """For each item the number of its bin: items by falling length, each into the fullest bin with room.

    Bins are kept by the room they have left; the bits of one integer say
    which amounts of room exist.
    """
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins[item] = chosen
        left = room - length
        if left:
            if not by_room[left]:
                rooms |= 1 << left
            by_room[left].append(chosen)
    return bins


@dataclass
class Bins:
    """Sequences and the pieces in them: sequence ``i`` has pieces ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    pieces: np.ndarray  # a row for each piece, with the columns of _PIECE

    @property
    def filled(self) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(self.pieces[:, 3])))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def packed(self, capacity: int) -> Bins:
        """The same pieces in fewer sequences; what shares a sequence stays together."""
        filled, sizes = self.filled, np.diff(self.bounds)
        bins = best_fit(filled, capacity)
        order = np.argsort(bins, kind="stable")
        steps = sizes[order]
        ends = np.cumsum(steps)
        pieces = self.pieces[np.repeat(self.bounds[:-1][order] - ends + steps, steps) + np.arange(steps.sum())]
        counts = np.bincount(bins, weights=sizes, minlength=0).astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum(counts)))
        before = np.cumsum(pieces[:, 3]) - pieces[:, 3]
        pieces[:, 5] = before - np.repeat(before[bounds[:-1]], counts)
        return Bins(bounds, pieces)

    def batches(self) -> Iterator[pa.RecordBatch]:
        filled = self.filled
        for low in range(0, len(filled), 10_000):
            bounds = self.bounds[low:low + 10_001]
            rows = self.pieces[bounds[0]:bounds[-1]]
            missing = rows[:, 0] == _NO_ID
            columns = [pa.array(rows[:, i], mask=missing if i == 0 else None) for i in range(len(_PIECE))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled[low:low + 10_000], pa.int32()),
                 pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()),
                                          pa.StructArray.from_arrays(columns, list(_PIECE)))],
                names=["filled", "pieces"])


_NO_ID = np.iinfo(np.int64).min  # stands for a missing document id within a task


def _single(pieces: list[tuple[int, ...]]) -> Bins:
    return Bins(np.arange(len(pieces) + 1), np.array(pieces, np.int64).reshape(-1, len(_PIECE)))


def _encode_and_pack(docs: DataFrame, path: str, end_id: int, capacity: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, pieces = encoder(path), np.array([end_id], "<u4").tobytes(), []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), strict=True):
                ids = words.encode(text) + end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    pieces.append((_NO_ID if doc_id is None else doc_id, number, at // 4, len(part) // 4,
                                   zlib.crc32(part), 0))
            if len(pieces) >= ITEMS_PER_TASK:
                yield from _single(pieces).packed(capacity).batches()
                pieces = []
        if pieces:
            yield from _single(pieces).packed(capacity).batches()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, _SCHEMA)


def _pack_again(bins: DataFrame, n_tasks: int, capacity: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        lists = table["pieces"].combine_chunks()
        rows = lists.flatten()
        pieces = np.stack([rows.field(i).fill_null(_NO_ID).to_numpy() for i in range(len(_PIECE))], axis=1)
        sizes = lists.value_lengths().to_numpy()
        yield from Bins(np.concatenate(([0], np.cumsum(sizes))), pieces).packed(capacity).batches()

    dealt = bins.repartition(n_tasks, F.xxhash64(F.col("pieces")[0]))
    return dealt.mapInArrow(pack, _SCHEMA)


def pack_documents(docs: DataFrame, path: str, end_id: int, capacity: int = CAPACITY,
                   spare: int = CAPACITY // 512) -> DataFrame:
    """Every piece of ``docs(doc_id, text)`` with its ``sequence_id`` and ``offset``.

    A document is its token ids followed by ``end_id``; NULL counts as the
    empty text.  Documents longer than ``capacity`` are cut into pieces of
    that length and a rest.  A sequence with ``spare`` tokens of room or less
    is final; others are packed again until they fit one task, or until
    packing them again no longer helps.  Repeated rows are packed each; rows
    without an id keep a NULL id.  Other columns are ignored.
    """
    bins = staged(_encode_and_pack(docs, path, end_id, capacity), "packing")
    final, n_open, n_tasks = None, None, None
    while n_tasks != 1:
        full = bins.filter(F.col("filled") >= capacity - spare)
        final = full if final is None else final.unionByName(full)
        bins = bins.filter(F.col("filled") < capacity - spare)
        before, n_open = n_open, bins.count()
        n_tasks = max(1, -(-n_open // ITEMS_PER_TASK))
        if not n_open or before is not None and n_open > 0.95 * before:
            break
        bins = staged(_pack_again(bins, n_tasks, capacity), "packing")
    return (final.unionByName(bins).withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.inline("pieces"))
            .select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                    "sequence_id", "offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each followed by id 1, in sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path(), end_id=1)
