"""Token ids as memory-mappable files of equal-length sequences.

The tokens of a corpus are one stream in document order, cut into sequences of
equal length.  A file is in the Arrow IPC format: record batches with a
fixed-size list of ids and one of mask bits, so sequence ``i`` is a slice at a
known place of the mapped file, and nothing is copied or decoded to read it.
Beside it lies a small file that says where each document begins.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodian.llm.encoding import encoder, tokenizer_path
from custodian.llm.staging import staged
from custodian.llm.words import utf8_texts
from custodian.session import new_run_folder

SEQUENCE = 2048
BATCH_SEQUENCES = 256
_PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Writes a stream of ids to one file; the last sequence is padded and masked."""

    def __init__(self, uri: str, dtype: np.dtype, length: int = SEQUENCE):
        system, path = fs.FileSystem.from_uri(uri)
        self.dtype, self.length, self.n_tokens = dtype, length, 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.held: list[np.ndarray] = []
        self.n_held = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.n_held += len(ids)
        self.n_tokens += len(ids)
        if self.n_held >= BATCH_SEQUENCES * self.length:
            self._flush(BATCH_SEQUENCES * self.length)

    def _flush(self, size: int) -> None:
        ids = np.concatenate(self.held)
        while len(ids) >= size > 0:
            self._write(ids[:size], size)
            ids = ids[size:]
        self.held, self.n_held = [ids], len(ids)

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < n_real)
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
             pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        if self.n_held:
            ids = np.concatenate(self.held)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences of a file: ``file[i]`` is ``(ids, mask)``.

    On a local or mounted disk both are views of the mapped file.
    """

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        local = isinstance(system, fs.LocalFileSystem)
        self.source = pa.memory_map(path) if local else system.open_input_file(path)
        self.file = pa.ipc.open_file(self.source)
        n = self.file.num_record_batches
        self.length = self.file.schema.field("ids").type.list_size
        self.size = (n - 1) * BATCH_SEQUENCES + self.file.get_batch(n - 1).num_rows if n else 0

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        if not 0 <= i < self.size:
            raise IndexError(i)
        batch = self.file.get_batch(i // BATCH_SEQUENCES)
        row = i % BATCH_SEQUENCES
        ids, mask = (batch.column(c).slice(row, 1).flatten() for c in range(2))
        return ids.to_numpy(), mask

    def stream(self) -> Iterator[np.ndarray]:
        """All real ids in order, batch by batch."""
        for i in range(self.file.num_record_batches):
            batch = self.file.get_batch(i)
            ids, mask = batch.column(0).flatten().to_numpy(), batch.column(1).flatten()
            yield ids if i + 1 < self.file.num_record_batches else ids[:mask.true_count]

    def close(self) -> None:
        self.source.close()


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int) -> DataFrame:
    """Write the ids of ``docs(doc_id, text)`` in order of ``doc_id``; one row for each file.

    Each document is followed by ``end_id``; NULL counts as the empty text.
    The rows say which files belong to the result - ``(uri, part, n_tokens)``
    with ``part`` in document order - so a file that a lost task left behind
    is never read.  Rows that repeat an id follow each other in order of
    their text; rows without an id come first.  ``folder`` is shared by all
    machines.  Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        dtype = np.dtype("uint16" if words.vocabulary_size <= 1 << 16 else "uint32")
        end = np.array([end_id], dtype)
        part, writer, places, rows = TaskContext.get().partitionId(), None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}"
                writer = SequenceWriter(f"{uri}.arrow", dtype)
                system, name = fs.FileSystem.from_uri(f"{uri}.docs.arrow")
                sink = system.open_output_stream(name)
                places = pa.ipc.new_stream(sink, _PLACES)
            starts = [writer.n_tokens]
            for text in utf8_texts(batch.column(1)):
                writer.add(np.frombuffer(words.encode(text), "<u4"))
                writer.add(end)
                starts.append(writer.n_tokens)
            places.write_batch(pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts[:-1], pa.int64()), pa.array(np.diff(starts), pa.int64())],
                schema=_PLACES))
            rows += batch.num_rows
        if writer is not None:
            writer.close()
            places.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"uri": [uri], "part": pa.array([part], pa.int32()),
                                              "n_tokens": [writer.n_tokens]})

    fs_made, name = fs.FileSystem.from_uri(folder)
    fs_made.create_dir(name, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return staged(ordered.mapInArrow(write, "uri string, part int, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document in the files.

    ``start`` counts the ids of all documents before it, and the checksum is
    of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(batch["uri"].to_pylist(), batch["base"].to_pylist(), strict=True):
                system, name = fs.FileSystem.from_uri(f"{uri}.docs.arrow")
                with system.open_input_stream(name) as source:
                    places = pa.ipc.open_stream(source).read_all()
                file = SequenceFile(f"{uri}.arrow")
                sums = _checksums(file.stream(), np.cumsum(places["n_tokens"].to_numpy()))
                file.close()
                table = pa.table({"doc_id": places["doc_id"], "start": pa.array(places["start"].to_numpy() + base),
                                  "n_tokens": places["n_tokens"], "ids_crc32": pa.array(sums, pa.int64())})
                yield from table.combine_chunks().to_batches()

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("uri", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return based.repartition("uri").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _checksums(stream: Iterator[np.ndarray], ends: np.ndarray) -> list[int]:
    """A checksum for each run of ids; ``ends`` are the places where the runs end."""
    sums, crc, at, done = [], 0, 0, 0
    for ids in stream:
        wide = memoryview(ids.astype("<u4")).cast("B")
        first, at = at, at + len(ids)
        begin = first
        while done < len(ends) and ends[done] <= at:
            sums.append(zlib.crc32(wide[4 * (begin - first):4 * (int(ends[done]) - first)], crc))
            begin, crc, done = int(ends[done]), 0, done + 1
        crc = zlib.crc32(wide[4 * (begin - first):], crc)
    return sums


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids, each followed by id 2, and report each as read from the files."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_token_files(write_token_files(
        docs, new_run_folder(spark, "token-files"), tokenizer_path(), end_id=2))
