"""Spelling variants: words of a corpus that differ in one letter, found by permuterm rotations.

A word with an end mark is rotated to start at each of its places, as in a
permuterm index.  The rotation that ends in a letter is, but for that letter,
the same for all words that have another letter there, and it is the whole
rotation of the word that lacks the letter.  So after sorting the rotations by
what is left without the skipped letter, words that differ by one replaced,
inserted or deleted letter stand next to each other.  A group holds one word
for each letter of the alphabet at most, however large the corpus is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodian.llm.staging import staged
from custodian.llm.words import utf8_texts

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_OTHER = re.compile("[^A-Za-zÀ-ÿ]")
_TEXT_PART = 1 << 20  # characters searched for words at once
_TEXTS = 500  # unpacked at once
_COUNTED = 100_000  # distinct words counted by a task before it passes the counts on
END = "$"
LITERAL = 64  # letters; longer patterns are told apart by fingerprints
_PRIME, _BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835


def _words(text: str) -> Iterator[list[str]]:
    """The runs of letters, a part of the text at a time; parts end between words."""
    at = 0
    while at < len(text):
        end = _OTHER.search(text, at + _TEXT_PART)
        upto = end.start() if end else len(text)
        yield LETTERS.findall(text, at, upto)
        at = upto


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``(word, n)``: words of enough letters and occurrences; capitals A-Z count as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            known = [(w, n) for w, n in found.items() if len(w) >= least_length]
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in known], pa.string()), pa.array([n for _, n in known], pa.int64())],
                names=["word", "n"])

        for batch in batches:
            for text in (t for at in range(0, len(batch), _TEXTS) for t in utf8_texts(batch.column(0).slice(at, _TEXTS))):
                for words in _words(text.lower().decode()):  # of bytes, lower() changes A-Z alone
                    found.update(words)
                if len(found) > _COUNTED:
                    yield counted()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def patterns(word: str) -> Iterator[tuple[str, bool, bool]]:
    """The rotations of ``word`` without a letter and whole: ``(pattern, is_whole, is_first)``.

    ``is_first`` is false where the letter left out repeats the one before
    it, since leaving out that one gives the same word.  Time and the size of
    all patterns grow with the length of the word, also for very long ones.
    """
    n = len(word)

    def spelt(start: int, end: int) -> str:
        return word[start:] + END + word[:end]

    def marked(start: int, end: int) -> str:
        return f"{end}{END}{before[end]:x}{END}{after[n - start]:x}"

    if n > LITERAL:  # fingerprints of all beginnings and all ends
        before, after = [0], [0]
        for letter in word:
            before.append((before[-1] * _BASE + ord(letter)) % _PRIME)
        for letter in reversed(word):
            after.append((after[-1] * _BASE + ord(letter)) % _PRIME)
    # Both forms depend on the letters that are left, so that neighbours have the same.
    pattern = spelt if n - 1 <= LITERAL else marked
    for i in range(n):
        yield pattern(i + 1, i), False, i == 0 or word[i] != word[i - 1]
    pattern = spelt if n <= LITERAL else marked
    for i in range(n + 1):
        yield pattern(i, i), True, True


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(rank, n_near, nearest)`` of the words in ``vocabulary(rank, word)`` that have a near word.

    Words are near when one inserted, deleted or replaced letter makes one of
    the other.  ``nearest`` is the least rank among the near words.
    """

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranks, whole, first = [], [], [], []
            for rank, word in zip(batch["rank"].to_pylist(), batch["word"].to_pylist(), strict=True):
                for text, is_whole, is_first in patterns(word):
                    texts.append(text)
                    ranks.append(rank)
                    whole.append(is_whole)
                    first.append(is_first)
                    if len(texts) == 100_000:
                        yield _rotations(texts, ranks, whole, first)
                        texts, ranks, whole, first = [], [], [], []
            yield _rotations(texts, ranks, whole, first)

    group = F.collect_list(F.struct("rank", "whole", "first")).over(Window.partitionBy("pattern"))

    def is_near(other):
        # A whole rotation stands for the shorter word; it meets each longer word once.
        return (other["rank"] != F.col("rank")) & F.when(F.col("whole"), other["first"]).when(
            other["whole"], F.col("first")).otherwise(True)

    rotations = vocabulary.select("rank", "word").mapInArrow(
        rotate, "pattern string, rank long, whole boolean, first boolean")
    return (rotations.withColumn("group", group).filter(F.size("group") > 1)
            .select("rank", F.transform(F.filter("group", is_near), lambda o: o["rank"]).alias("near"))
            .filter(F.size("near") > 0)
            .groupBy("rank").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("nearest")))


def _rotations(texts: list, ranks: list, whole: list, first: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(texts, pa.string()), pa.array(ranks, pa.int64()), pa.array(whole, pa.bool_()),
         pa.array(first, pa.bool_())], names=["pattern", "rank", "whole", "first"])


def _with_roots(forms: DataFrame) -> DataFrame:
    """``(rank, root)``: where the forms of ``forms(rank, form)`` lead in the end.

    Each round doubles the steps taken.  A form is several times as frequent
    as its word, so chains are short.
    """
    roots = forms.select("rank", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(further, "root", "left").select("rank", F.coalesce("next", "root").alias("root")),
                       "spelling")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word in ``docs(text)``.

    A word is a run of Latin letters with at least ``least_length`` of them,
    found ``least_count`` times or more; ``n`` counts it and ``n_near`` the
    words one letter away.  ``form`` is the most frequent of these, and of
    equally frequent ones the first in code-point order, if it is at least
    ``times`` as frequent as the word, and ``form_n`` its count; both are
    NULL otherwise.  ``root`` is the form of the form and so on, or the word
    itself.  NULL texts have no words, repeated rows count each, and other
    columns are ignored.
    """
    counts = staged(word_counts(docs, least_length, least_count), "spelling")
    # The rank is in order of frequency, then spelling, so the least rank is the best form.
    vocabulary = staged(counts.orderBy(F.desc("n"), "word").withColumn("rank", F.monotonically_increasing_id()),
                        "spelling")
    near = staged(near_words(vocabulary), "spelling")
    best = vocabulary.select(F.col("rank").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    words = staged(vocabulary.join(near, "rank", "left").join(best, "nearest", "left")
                   .withColumn("has_form", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))), "spelling")
    roots = _with_roots(words.filter("has_form").select("rank", F.col("nearest").alias("form")))
    ends = roots.join(vocabulary.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root")
    return (words.join(ends.select("rank", "root_word"), "rank", "left")
            .select("word", F.when(F.col("has_form"), F.col("form")).alias("form"),
                    F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.when(F.col("has_form"), F.col("form_n")).alias("form_n")))
