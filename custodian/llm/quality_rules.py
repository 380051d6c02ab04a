"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document.  The ledger holds the measurements
and one bit per failed rule, so that a policy - a named, versioned set of
rules - is applied, compared with another or studied rule by rule without
reading a text again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.llm.memory import release
from custodian.llm.staging import new_column
from custodian.llm.words import IS_SPACE, blocks, span_keys, window_keys

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters")
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_LINE_BREAK = 10
_BLOCK_BYTES = 1 << 19  # of text measured at once; a longer text is measured alone
_KEYS = 1 << 16  # looked up at once


@dataclass(frozen=True)
class Rule:
    """A document fails where ``fails`` is true; ``bit`` never changes once ledgers exist."""

    name: str
    bit: int
    fails: str


RULES = (
    Rule("few_words", 0, "n_words < 50"),
    Rule("repeated_words", 1, "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", 2, "10 * n_symbols > 3 * n_words"),
    Rule("duplicate_lines", 3, "n_lines >= 10 and 100 * n_dup_lines > 30 * n_lines"),
    Rule("word_length", 4, "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("capitals", 5, "n_letters >= 100 and 100 * n_upper > 60 * n_letters"),
)
BASE = ("few_words", "repeated_words")


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any of ``rules``."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {r.name: r.bit for r in RULES}
        return sum(1 << bits[name] for name in self.rules)


BASE_POLICY = Policy("base", 1, BASE)
DEFAULT_POLICY = Policy("default", 1, tuple(r.name for r in RULES))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """The places of keys that occur twice or more."""
    ordered = np.sort(keys)
    often = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(often):
        return np.zeros(0, np.int64)
    found = [low + np.flatnonzero(often[np.minimum(np.searchsorted(often, part), len(often) - 1)] == part)
             for low in range(0, len(keys), _KEYS) for part in (keys[low:low + _KEYS],)]
    return np.concatenate(found)


def _measure(texts: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    found: list[np.ndarray] = []
    for block in blocks(texts, _BLOCK_BYTES):
        data, bounds = block.data, block.bounds
        out = np.zeros((len(MEASURES), len(block)), np.int64)

        def count(row: int, marked: np.ndarray, out: np.ndarray = out, bounds: np.ndarray = bounds) -> None:
            for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                out[row, i] += np.count_nonzero(marked[low:high])

        count(1, ~IS_SPACE[data] & ((data & 0xC0) != 0x80))
        count(2, _IS_SYMBOL[data])
        count(6, (data >= 65) & (data <= 90))
        count(7, (data >= 97) & (data <= 122))
        out[7] += out[6]
        starts, ends = block.words()
        first = block.first_in(starts)
        out[0] = np.diff(first)
        line_starts, line_ends = block.spans(data != _LINE_BREAK)
        full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[full], line_ends[full]
        line_keys, first_line = span_keys(data, line_starts, line_ends), block.first_in(line_starts)
        out[5] = np.diff(first_line)
        keys = span_keys(data, starts, ends)
        del starts, ends, line_starts, line_ends, full
        for i in range(len(block)):
            lines = line_keys[first_line[i]:first_line[i + 1]]
            if len(lines) > 1:
                out[3, i] = len(lines) - len(np.unique(lines))
            windows = window_keys(keys[first[i]:first[i + 1]], 3)
            if len(windows) > 1 and (again := _repeated(windows)).size:
                covered = np.zeros(len(windows) + 2, bool)
                for step in range(3):
                    covered[again + step] = True
                out[4, i] = covered.sum()
        found.append(out)
    table = np.concatenate(found, axis=1) if found else np.zeros((len(MEASURES), 0), np.int64)
    return dict(zip(MEASURES, table, strict=True))


def passing_documents(docs: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with all their columns."""
    fields = ",".join(f"{m}:bigint" for m in MEASURES)

    @F.arrow_udf(f"struct<{fields}>")
    def measured(texts: pa.Array) -> pa.Array:
        release()
        found = _measure(texts)
        return pa.StructArray.from_arrays([pa.array(v) for v in found.values()], names=list(found))

    own = new_column(docs, "measured")
    return (docs.withColumn(own, measured("text"))
            .filter(_failed_bits(rules, f"{own}.").bitwiseAND(F.lit(policy.mask)) == 0).drop(own))


def _failed_bits(rules: tuple[Rule, ...], prefix: str = "") -> Column:
    bits = F.lit(0).cast("long")
    for rule in rules:
        fails = re.sub("|".join(MEASURES), lambda m: prefix + m[0], rule.fails)
        bits = bits.bitwiseOR(F.when(F.expr(fails), F.lit(1 << rule.bit).cast("long")).otherwise(F.lit(0)))
    return bits


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` but its text, the measurements, and ``failed_bits``.

    ``docs`` has a ``text``; NULL counts as a text without words, which fails
    the rule on few words.  Repeated rows each get their row.  Measurements:

    * ``n_words``, ``word_chars``: words and the characters in them;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier one;
    * ``n_repeat_words``: words that lie in a window of three words found twice or more;
    * ``n_letters``, ``n_upper``: ASCII letters, and the capitals among them.

    Columns of ``docs`` named like these are replaced.
    """
    made = {*MEASURES, "failed_bits"}
    kept = [f for f in docs.schema.fields if f.name != "text" and f.name not in made]
    schema = T.StructType(kept + [T.StructField(m, T.LongType()) for m in MEASURES])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            columns = [batch.column(i) for i in range(len(kept))]
            measured = _measure(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(v) for v in measured.values()], names=[f.name for f in kept] + list(measured))

    measured = docs.select(*[_quoted(f.name) for f in kept], "text").mapInArrow(measure, schema)
    return measured.withColumn("failed_bits", _failed_bits(rules))


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger passes ``policy``."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    The second count is what leaving the rule out would bring back.  The
    ledger is first counted by its failure bits, at most one row for each
    combination of rules.
    """
    counts = (ledger.select(F.col("failed_bits").bitwiseAND(F.lit(policy.mask)).alias("bits"))
              .groupBy("bits").agg(F.count("*").alias("n")))
    bits = [r for r in RULES if r.name in policy.rules]
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in bits])
    return (counts.select("bits", "n", F.inline(rules))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and the default policy."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"), passes(DEFAULT_POLICY).alias("kept"), "failed_bits")
