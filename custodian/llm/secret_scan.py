"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names like ``password``, access keys and hex
digests.  Other secrets have no form, but they are random: a battery of tests
asks of each long string, within the alphabet it seems to be written in,
whether its characters are evenly used, whether their order has the runs of a
random one and whether neighbours are unrelated.

Ordinary strings may pass as random when they are short.  So the level a
string must reach is set for each alphabet and length from all distinct
strings of the corpus: of those that pass, only a small share may be ordinary
ones, as far as their number can tell.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")  # in the order in which equal starts are listed

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_DIGIT = re.compile(r"[0-9]")
# Alphabets from small to large; a string is tested in the first that has all its characters.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
_PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
BUCKETS = 50  # of the battery's probability, from 0 to 1
FALSE_SHARE = 0.05
FEW = 20  # strings that reach FEW_LEVEL; fewer cannot tell a level, and FEW_LEVEL holds
FEW_LEVEL = 0.1  # reached by nine of ten random strings, and by one of twenty identifiers in program code

Levels = dict[tuple[str, int], float]


def _tail(z: float) -> float:
    """The chance of a normal deviate of ``z`` or more."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(text: str) -> tuple[str, float]:
    """The alphabet of ``text`` and how likely a random string in it looks as regular as this one.

    For random strings the number is spread evenly over 0 to 1; for ordinary
    ones it is near 0.
    """
    used = set(text)
    name = next(n for n, places in _PLACES.items() if used <= places.keys())
    places = _PLACES[name]
    n, k = len(text), len(places)
    # Evenness: pairs of equal characters, which is chi-squared up to scale, also sound for short strings.
    equal = sum(c * (c - 1) for c in map(text.count, used))
    expected = n * (n - 1) / k
    even = _tail((equal - expected) / math.sqrt(2 * expected * (1 - 1 / k)))
    values = [places[c] for c in text]
    middle = (k - 1) / 2
    high = [v > middle for v in values]
    above = sum(high)
    below = n - above
    if not above or not below:
        return name, 0.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    mean = 1 + 2 * above * below / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    order = 2 * _tail(abs(runs - mean) / spread)
    average = sum(values) / n
    off = [v - average for v in values]
    related = sum(a * b for a, b in zip(off, off[1:], strict=False)) / sum(v * v for v in off)
    unrelated = 2 * _tail(abs(related + 1 / n) * math.sqrt(n))
    least = min(even, order, unrelated, 1.0)
    return name, 1 - (1 - least) ** 3


def length_class(n: int) -> int:
    """Strings of similar length: four classes for each doubling."""
    return int(4 * math.log2(n))


def candidates(text: str) -> Iterator[tuple[int, int, str, float]]:
    """Strings that could be secrets: at least 20 characters, with a digit and a letter."""
    for found in CANDIDATE.finditer(text):
        value = found[0]
        if _DIGIT.search(value) and not value.isdigit():
            yield found.start(), found.end(), *randomness(value)


def least_level(by_bucket: list[int], false_share: float = FALSE_SHARE) -> float:
    """The least probability that counts as random, from the number of distinct strings in each bucket.

    Random strings fill the upper half of the scale evenly, so their number is
    known from there; what is above a level and not explained by them are
    ordinary strings.  The level is the lowest that keeps these below
    ``false_share``, give or take the standard error of the explained number.
    Where ordinary strings reach into the upper half, only what lies above
    them tells the number of random ones, and the level may be as high.
    """
    if sum(by_bucket[round(FEW_LEVEL * BUCKETS):]) < FEW:
        return FEW_LEVEL
    top = BUCKETS // 2
    while top < BUCKETS * 9 // 10:
        middle = (top + BUCKETS) // 2
        if sum(by_bucket[top:middle]) <= 2 * sum(by_bucket[middle:]) + 10:
            break
        top += 1
    above = sum(by_bucket[top:])
    for bucket in range(1, top):
        passed, scale = sum(by_bucket[bucket:]), (BUCKETS - bucket) / (BUCKETS - top)
        if passed - above * scale <= false_share * passed + math.sqrt((above + 1) * scale * (scale - 1)):
            return bucket / BUCKETS
    return top / BUCKETS


def random_levels(docs: DataFrame, false_share: float = FALSE_SHARE) -> Levels:
    """The ``least_level`` of each alphabet and length class.

    All texts are read, and a string counts once however often it occurs; only
    the counts are gathered.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, tuple[str, int, int]] = {}
            for text in batch.column(0).to_pylist():
                for start, end, name, p in candidates(text):
                    value = hashlib.blake2b(text[start:end].encode(), digest_size=16).digest()
                    found[value] = name, length_class(end - start), min(int(p * BUCKETS), BUCKETS - 1)
            names, lengths, buckets = zip(*found.values(), strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(lengths, pa.int32()), pa.array(buckets, pa.int32()),
                 pa.array(found, pa.binary())], names=["alphabet", "length", "bucket", "value"])

    counts: dict[tuple[str, int], list[int]] = {}
    for row in (docs.filter("text is not null").select("text")
                .mapInArrow(strings, "alphabet string, length int, bucket int, value binary").distinct()
                .groupBy("alphabet", "length", "bucket").agg(F.count("*").alias("n")).collect()):
        counts.setdefault((row.alphabet, row.length), [0] * BUCKETS)[row.bucket] = row.n
    return {key: least_level(by_bucket, false_share) for key, by_bucket in counts.items()}


def secret_spans(text: str, levels: Levels) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret in order, in code points; ``kind`` is a place in ``KINDS``.

    Matches of one known form do not overlap; random strings are added where
    no known form lies.  Alphabets and lengths without a level have ``FEW_LEVEL``.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    starts, ends = [], []  # of the stretches that known forms cover, in order
    for start, _, end in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for start, end, name, p in candidates(text):
        if p >= levels.get((name, length_class(end - start)), FEW_LEVEL):
            before = bisect.bisect_left(starts, end)  # the last of these stretches is the only one that may reach here
            if not before or ends[before - 1] <= start:
                found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, levels: Levels) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(start, kind, end)``; NULL texts have none.

    A column of this name is replaced; all other columns and all rows stay.
    """

    @F.arrow_udf("array<struct<start:int,kind:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in secret_spans(t or "", levels)]
                         for t in texts.to_pylist()], kind)

    return docs.withColumn("secrets", find("text"))


def mask_secrets(docs: DataFrame, levels: Levels, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single one."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, at = [], 0
            for start, _, end in secret_spans(text, levels) if text else ():
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            out.append("".join(parts) + text[at:] if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, random_levels(docs)).drop("text")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def n_of(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", n_of(0).alias("n_assign"), n_of(1).alias("n_access"), n_of(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
