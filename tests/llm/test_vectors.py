import math

import numpy as np

from custodian.llm import near_vectors


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    x = np.concatenate([centres[rng.integers(0, 40, 300)] + rng.normal(size=(300, 12)) * 0.2, np.tile(centres[0], (80, 1))])
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, n string")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    label = np.arange(len(x))
    while (new := np.minimum(label, np.where(linked, label, len(x)).min(axis=1))).tolist() != label.tolist():
        label = new
    for least, cells in ((1024, 4 << 20), (50, 3000)):
        monkeypatch.setattr(near_vectors, "LEAST_TILE", least)
        monkeypatch.setattr(near_vectors, "_CELLS", cells)
        rows = {r.vec_id: r for r in near_vectors.near_vectors(df).collect()}
        assert [rows[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
        assert [rows[i].component_id for i in range(len(x))] == label.tolist()


def test_odd_vectors_link_with_nothing(spark):
    schema = "vec_id long, embedding array<double>"
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf], [1.0, 1.0, 1.0]]
    rows = [(i, v) for i, v in enumerate(odd)] + [(20, [1.0, 2.0]), (20, [1.0, 2.0]), (21, [1e300, 2e300]), (None, [1.0, 2.0])]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(rows)
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got if r.vec_id is not None and r.vec_id < 20)
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got if (r.vec_id or 0) >= 20) == [
        (20, 1, 20, True), (20, 1, 20, True), (21, 1, 20, False)]
    assert near_vectors.near_vectors(spark.createDataFrame([], schema)).collect() == []


def test_vectors_are_compared_with_all_of_their_length(spark):
    rows = [(i, v) for i, v in enumerate([[1.0, 2.0]] * 3 + [[2.0, 1.0, 0.0]] * 2 + [[0.0, 1.0, 0.0], [1.0, 2.0, 0.0, 0.0]])]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [
        (0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)]


def test_tiles_grow_with_memory_and_the_root_of_the_cores():
    assert near_vectors.tile_count(500, 64, 1000) == 1
    assert near_vectors.tile_count(100_000, 64, 8) == 8 and near_vectors.tile_count(100_000, 64, 32) == 16
    # A tile of any length of vectors stays within its bytes.
    for size in (64, 1024):
        assert 10**7 * 8 * size / near_vectors.tile_count(10**7, size, 8) <= near_vectors.TILE_BYTES
