"""Each stage of the corpus pipeline on a few documents made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, toxicity string, text string, `a.b` int, measured string, row string, n_chars int"
RNG = random.Random(6)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(3, 9))) for _ in range(3000)]


def prose(n=80):
    return " ".join(RNG.choices(WORDS, k=n))


def table(spark, *rows):
    """Rows of ``(doc_id, text)`` beside columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, "t", text, 5, "m", "r", -1) for i, text in rows], SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "toxicity", "text", "a.b", "measured", "row", "n_chars"]
    rows = df.collect()
    assert {(r.toxicity, r["a.b"], r.measured, r.row) for r in rows} <= {("t", 5, "m", "r")}
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_quality_stage_keeps_what_passes_every_rule(spark):
    good = prose()
    docs = table(spark, (1, good), (2, "too short"), (3, None), (4, "same three words " * 40), (None, good), (1, good.upper()))
    assert kept(pipeline.keep_good_quality(spark, docs, "")) == sorted([(1, good), (None, good)], key=repr)


def test_toxicity_stage_drops_toxic_documents(spark, tmp_path):
    mark = lambda text: text + " " + " ".join(RNG.choices(["vrokk", "snarg", "blistik", "morgul"], k=12))
    clean, toxic = [(i, prose()) for i in range(300)], [(i, mark(prose())) for i in range(300, 500)]
    docs = table(spark, *clean, *toxic, (900, None))
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(500)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = {i for i, _ in kept(pipeline.drop_toxic(spark, docs, str(tmp_path)))}
    assert len(left & set(range(300))) >= 297 and len(left & set(range(300, 500))) <= 4 and 900 in left


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    first, other, third = prose(), prose(), prose()
    docs = table(spark, (5, first), (5, other), (7, first + " end"), (7, third), (8, first), (None, third), (9, None), (10, ""), (10, ""))
    got = kept(pipeline.keep_one_of_near_duplicates(spark, docs.coalesce(1), ""))
    assert got == sorted([(5, first), (5, other), (7, third), (9, None), (10, ""), (10, "")], key=repr)


def test_secrets_stage_masks_and_keeps_every_row(spark):
    # Credentials are made up for the test.
    docs = table(spark, (1, "login password = abcdefghijkl99 ok"), (2, None), (2, "nothing here"))
    out = pipeline.hide_secrets(spark, docs, "")
    assert kept(out) == sorted([(1, "login [secret] ok"), (2, None), (2, "nothing here")], key=repr)
    assert {r.n_chars for r in out.filter("text is not null").collect()} == {17, 12}
    assert pipeline.hide_secrets(spark, docs.drop("n_chars"), "").count() == 3


def test_packing_stage_places_every_document(spark):
    rows = pipeline.pack(spark, table(spark, (1, prose()), (2, None), (3, prose(9000))), "").collect()
    assert {r.doc_id for r in rows} == {1, 2, 3}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 4096


@pytest.mark.parametrize("stage", [s for name, s in pipeline.STAGES if name != "toxicity"])
def test_empty_table(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").collect() == []
