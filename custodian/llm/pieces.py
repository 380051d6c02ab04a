"""Encoding into the pieces of a sentencepiece model, and back.

New words of a batch are joined to one text and indexed by a suffix array.
Each piece of the vocabulary is looked up there by binary search, which gives
all places where it occurs; sorted by position, these are the edges a word can
be built of.  Relaxing follows the model: in a byte-pair model the best-scored
edge that joins two neighbouring parts is taken first.  Words seen before are
not encoded again.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custodian.llm.encoding import tokenizer_path
from custodian.llm.memory import KNOWN_WORDS, resident

SPACE = "▁"  # stands for a blank in pieces
BATCH_CHARACTERS = 250_000  # indexed at once, about 100 MB with all edges
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")
LONG_WORD = 200  # characters; longer words are relaxed one by one
_END = "\0"  # between words; no piece has it


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """All positions, sorted by the text from there on, as far as ``depth`` characters."""
    rank, width = np.unique(codes, return_inverse=True)[1], 1
    while width < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-width] = rank[width:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        width *= 2
    return np.argsort(rank, kind="stable")


class PieceIndex:
    """The pieces of a vocabulary as rows of characters, to be found in texts."""

    def __init__(self, pieces: list[str]):
        self.lengths = np.array([len(p) for p in pieces])
        self.longest = int(self.lengths.max())
        self.characters = np.zeros((len(pieces), self.longest), np.uint32)
        for row, piece in zip(self.characters, pieces, strict=True):
            row[:len(piece)] = list(map(ord, piece))

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece number of every occurrence of every piece, in order of start and length."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        order = suffix_array(codes, self.longest)
        padded = np.concatenate((codes, np.zeros(self.longest, np.uint32)))
        low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), len(codes))
        for depth in range(self.longest):
            open_ = np.flatnonzero((self.lengths > depth) & (low < high))
            wanted = self.characters[open_, depth]
            from_, upto = low[open_], high[open_]
            for bounds, beyond in ((low, np.less), (high, np.less_equal)):
                a, b = from_.copy(), upto.copy()
                while (a < b).any():
                    middle = (a + b) // 2
                    right = beyond(padded[order[np.minimum(middle, len(order) - 1)] + depth], wanted) & (a < b)
                    a, b = np.where(right, middle + 1, a), np.where(right, b, np.minimum(b, middle))
                bounds[open_] = a
        counts = np.maximum(high - low, 0)
        ends = np.cumsum(counts)
        starts = order[np.repeat(low - ends + counts, counts) + np.arange(ends[-1])]
        found = np.repeat(np.arange(len(counts)), counts)
        by_place = np.argsort(starts * (self.longest + 1) + self.lengths[found], kind="stable")
        return starts[by_place], found[by_place]


def _split(text: str) -> list[str]:
    """The words of a normalized text; a single blank before a word is left out, more are kept with it."""
    if SPACE * 2 in text or text.endswith(SPACE) or not text.startswith(SPACE):
        return _UNIT.findall(text)
    return text[1:].split(SPACE)


class PieceEncoder(dict):
    """Maps a word to piece ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        self.normalize = model.normalize
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        self.normal = [i for i in every if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.index = PieceIndex([model.id_to_piece(i) for i in self.normal])
        self.scores = [model.get_score(i) for i in self.normal]
        self.ids = np.array(self.normal)
        self.order = np.unique(-np.array(self.scores), return_inverse=True)[1]
        self.text_of = [b""] * len(every)
        for i in self.normal:
            self.text_of[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.text_of[i] = bytes([value])

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that are not known yet."""
        held, size = [], 0
        for word in words:
            held.append(word)
            size += len(word) + 1
            if size >= BATCH_CHARACTERS:
                self._learn(held)
                held, size = [], 0
        if held:
            self._learn(held)

    def _learn(self, words: list[str]) -> None:
        keys, words = words, [w if w.startswith(SPACE) else SPACE + w for w in words]
        text = _END.join(words)
        starts, found = self.index.edges(text)
        step = self.index.longest + 1
        codes = starts * step + self.index.lengths[found]
        sizes = np.array([len(w) for w in words])
        begins = np.concatenate(([0], np.cumsum(sizes[:-1] + 1)))
        self._relax_together(text, keys, begins, begins + sizes, codes, found)
        if (long := np.flatnonzero(sizes > LONG_WORD)).size:
            edges = dict(zip(codes.tolist(), found.tolist(), strict=True))
            for i in long.tolist():
                self[keys[i]] = self._relax(text, int(begins[i]), int(begins[i] + sizes[i]), edges, step)

    def _relax_together(self, text: str, keys: list[str], begins: np.ndarray, ends: np.ndarray,
                        codes: np.ndarray, found: np.ndarray) -> None:
        """Encode all words but the long ones; every round takes the best edge of each word."""
        n, step, none = len(text), self.index.longest + 1, np.iinfo(np.int64).max
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        begin, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
        inside = np.repeat(begins, ends - begins) + np.arange((ends - begins).sum()) - np.repeat(
            np.cumsum(ends - begins) - (ends - begins), ends - begins)
        begin[inside], end[inside] = np.repeat(begins, ends - begins), np.repeat(ends, ends - begins)
        best = np.full(n, none)  # of the edge that joins the part here with the next; less is better

        def pieces_of(starts: np.ndarray, upto: np.ndarray) -> np.ndarray:
            wanted = np.where(upto - starts < step, starts * step + upto - starts, -1)
            at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            return np.where(codes[at] == wanted, found[at], -1) if len(codes) else np.full(len(starts), -1)

        def offer(starts: np.ndarray) -> None:
            best[starts] = none
            starts = starts[after[starts] < end[starts]]
            piece = pieces_of(starts, after[after[starts]])
            best[starts[piece >= 0]] = self.order[piece[piece >= 0]] * n + starts[piece >= 0]

        offer(inside[end[inside] - begin[inside] <= LONG_WORD])
        part = np.zeros(n, bool)
        part[inside] = True
        while (top := np.minimum.reduceat(best, begins)).min() < none:
            left = top[top < none] % n
            right = after[left]
            after[left] = after[right]
            part[right], best[right] = False, none
            follows = after[left] < end[left]
            before[after[left][follows]] = left[follows]
            offer(left)
            offer(before[left[left > begin[left]]])
        parts = np.flatnonzero(part)
        piece = pieces_of(parts, after[parts])
        ids = np.where(piece >= 0, self.ids[piece], 0).astype("<u4")
        bounds = np.searchsorted(parts, np.concatenate((begins, [n])))
        unknown = np.flatnonzero(piece < 0)
        odd = set((np.searchsorted(bounds, unknown, "right") - 1).tolist())
        for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if i in odd:
                self[keys[i]] = b"".join(
                    ids[k].tobytes() if piece[k] >= 0 else self._fallback(text[parts[k]]) for k in range(low, high))
            else:
                self[keys[i]] = ids[low:high].tobytes()

    def _fallback(self, character: str) -> bytes:
        return np.array([self.bytes[b] for b in character.encode()], "<u4").tobytes()

    def _relax(self, text: str, begin: int, end: int, edges: dict[int, int], step: int) -> bytes:
        after = {i: i + 1 for i in range(begin, end)}  # a part's start and the next one's
        before = {i: i - 1 for i in range(begin + 1, end)}
        heap: list[tuple[float, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            k = after[j]
            if k - i < step and (piece := edges.get(i * step + k - i)) is not None:
                heapq.heappush(heap, (-self.scores[piece], i, j, k))

        for i in range(begin, end - 1):
            offer(i, i + 1)
        while heap:
            _, i, j, k = heapq.heappop(heap)
            if after.get(i) != j or after.get(j) != k:
                continue  # a part has changed since
            after[i] = k
            del after[j]
            if k < end:
                before[k] = i
                offer(i, k)
            if i > begin:
                offer(before[i], i)
        parts, i = [], begin
        while i < end:
            piece = edges.get(i * step + after[i] - i)
            parts.append(self._fallback(text[i]) if piece is None else self.ids[piece].astype("<u4").tobytes())
            i = after[i]
        return b"".join(parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the library gives them."""
        if len(self) >= 2 * KNOWN_WORDS:
            self.clear()  # before looking for unknown words, so that all words of these texts are learnt
        split = [_split(self.normalize(t)) for t in texts]
        self.learn({word for words in split for word in words} - self.keys())
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The text of ids in UTF-8, without the blank that encoding puts first."""
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:]


def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process."""
    return resident(("pieces", path), lambda: PieceEncoder(path))


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``piece_ids``, little-endian unsigned 32-bit integers; NULL counts as the empty text.

    For byte-pair models with byte fallback.  A column of this name is
    replaced; all other columns and all rows stay.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(piece_encoder(path).encode(texts.fill_null("").to_pylist()), pa.binary())

    return docs.withColumn("piece_ids", encode("text"))


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``text`` made from its ``piece_ids``; NULL gives the empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decoder = piece_encoder(path)
        return pa.array([decoder.decode(i or b"").decode("utf-8", "replace") for i in ids.to_pylist()], pa.string())

    return encoded.withColumn("text", decode("piece_ids"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document, a checksum of their ids, and whether decoding them gives the text again."""
    path = tokenizer_path("piece_bpe_32k.model")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_encoder(path)
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            ids = model.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(map(zlib.crc32, ids), pa.int64()),
                 pa.array([model.decode(i) == t.encode() for i, t in zip(ids, texts, strict=True)])],
                names=["doc_id", "n_pieces", "ids_crc32", "restored"])

    return (spark.read.parquet(f"{tables_dir}/documents.parquet")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(report, "doc_id long, n_pieces long, ids_crc32 long, restored boolean"))
