import random
from collections import Counter

from custodian.llm import spelling


def near(a, b):
    """Whether one edit makes ``b`` of ``a``, tried out at every place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, least_length, least_count, times):
    counts = Counter()
    for text in texts:
        for run in spelling.LETTERS.findall(text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    counts = {w: n for w, n in counts.items() if n >= least_count and len(w) >= least_length}
    forms, n_near = {}, {}
    for word, n in counts.items():
        others = sorted((o for o in counts if near(word, o)), key=lambda o: (-counts[o], o))
        n_near[word] = len(others)
        if others and counts[others[0]] >= times * n:
            forms[word] = others[0]
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.append((word, form, root, n, n_near[word], counts.get(form)))
    return sorted(rows, key=lambda r: r[0])


def found(docs, *settings):
    return sorted((tuple(r) for r in spelling.spelling_variants(docs, *settings).collect()), key=lambda r: r[0])


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    pool = ["".join(rng.choice("aAbé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(pool, weights=[1 / (i + 1) for i in range(400)], k=200)) + "." for _ in range(60)]
    # Chains of forms, each several times as frequent as the one before.
    texts += ["zebras " * 400 + "zebrax " * 60 + "zebrxx " * 9 + "zebxxx ", None, "", "1,2;", "ÀÉ×"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n string")
    for settings in ((1, 1, 5), (3, 4, 2)):
        assert found(docs, *settings) == expected(texts, *settings)
    assert found(docs.limit(0), 1, 1, 5) == []


def test_words_of_any_length_meet(spark, monkeypatch):
    long = "".join(random.Random(1).choices("abc", k=3000))
    texts = [f"{w[:n]} {w[:n - 1]}" for n in (64, 65, 66, 67, 3000) for w in (long, long[:9] + "x" + long[10:], "b" * n)]
    monkeypatch.setattr(spelling, "_TEXT_PART", 50)
    assert found(spark.createDataFrame([(t,) for t in texts], "text string"), 6, 1, 5) == expected(texts, 6, 1, 5)
