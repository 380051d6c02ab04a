"""Token counts by byte-pair merging, without making any token.

The count of a word is its number of symbols minus the number of merges.
Merges are found as the vocabulary defines them: of all neighbouring pairs the
one of lowest rank merges first.  A heap holds the pairs and a linked list the
neighbours, so a word of ``n`` characters takes ``n log n`` steps.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custodian.llm.encoding import tokenizer_path
from custodian.llm.memory import WordTable, resident
from custodian.llm.words import utf8_texts


class MergeCounter(WordTable):
    """Maps a word to its number of tokens.

    For vocabularies that split texts at white space and drop it.  The file
    gives the merges; normalizing and splitting into letters, digits and signs
    is left to its own rules.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merged = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.rules = Tokenizer.from_file(path)
        special = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.marks = [t.lower().encode() for t in special]
        self.folds_case = self._pieces("AZaz") == self._pieces("azaz")
        self.parts_signs = all(self._pieces(f"ab{sign}") == ["ab", sign] for sign in ".,")

    def _pieces(self, text: str) -> list[str]:
        normal = self.rules.normalizer.normalize_str(text)
        return [piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]

    def count_piece(self, piece: str) -> int:
        """Tokens of one run of letters, digits or signs, given as byte-level symbols."""
        symbols = [self.ids[c] for c in piece[:-1]] + [self.ids[piece[-1] + self.suffix]]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merged, heap = self.merged, []
        for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
            if pair in merged:
                heap.append((merged[pair][0], i, pair))
        heapq.heapify(heap)
        count = n
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (symbols[i], symbols[j]) != pair:
                continue  # one of the two has merged with another neighbour
            symbols[i], symbols[j] = merged[pair][1], -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := (symbols[i], symbols[k])) in merged:
                    heapq.heappush(heap, (merged[new][0], i, new))
            k = before[i]
            if k >= 0 and (new := (symbols[k], symbols[i])) in merged:
                heapq.heappush(heap, (merged[new][0], k, new))
        return count

    def find(self, word: bytes) -> int:
        if word.isalpha() and word.islower():
            count = self.count_piece(word.decode())
        elif self.parts_signs and word[-1:] in (b".", b",") and word[:-1].isalpha() and word.islower():
            count = self[word[:-1]] + self.count_piece(chr(word[-1]))
        else:
            text = word.decode("utf-8", "replace")
            count = len(self.special.findall(text))
            for part in self.special.split(text):
                count += sum(map(self.count_piece, self._pieces(part)))
        return count

    def count(self, text: bytes) -> int:
        if self.folds_case:
            folded = text.lower()
            # The strings of special tokens are told from others by their case.
            if not any(mark in folded for mark in self.marks):
                text = folded
        return sum(map(self.__getitem__, text.split()))


def merge_counter(path: str) -> MergeCounter:
    """One counter per worker process."""
    return resident(("merge counter", path), lambda: MergeCounter(path))


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for each row of ``docs(doc_id, text)``.

    ``path`` is a byte-pair vocabulary as the tokenizers library stores it.
    NULL counts as the empty text.  The strings of special tokens in a text
    count as these tokens; none are added.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(path)
        for batch in batches:
            texts = utf8_texts(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array(map(counter.count, texts), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_counts(docs, tokenizer_path()).withColumn("over_limit", F.col("n_tokens") > limit)
