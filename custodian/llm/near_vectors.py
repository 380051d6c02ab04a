"""Links between embeddings of high cosine, by tiled comparison in PCA order.

Vectors are dealt into tiles, and every two tiles that may hold similar
vectors are compared as matrices.  In the order of the principal components
the first few coordinates hold most of a product; what the others can add is
at most the product of the norms of the rests.  So most rows and columns of a
tile are done after a quarter of the coordinates, and only what may still
reach the threshold is multiplied in full.

A vector is sent to as many tasks as there are tiles.  There are therefore no
more tiles than memory asks for or than it takes to give every core some pairs
of tiles: their number grows with the root of the number of cores.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.forest import Forest
from custodian.llm.staging import staged
from custodian.operators.components import connected_components

TILE_BYTES = 16 << 20  # of vectors in a tile at most, about
LEAST_TILE = 1024  # vectors; smaller tiles only cost time
TASKS_PER_CORE = 4
_CELLS = 4 << 20  # pairs compared at once


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, unit)`` without repeats, of the vectors that a cosine is defined for."""
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("x"))
              .filter("vec_id is not null and size(x) > 0")
              .filter(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))))
    largest = F.array_max(F.transform("x", F.abs))
    scaled = usable.withColumn("m", largest).filter("m > 0").withColumn(
        "x", F.transform("x", lambda v: v / F.col("m")))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v))
    return (scaled.withColumn("norm", norm)
            .select("vec_id", F.transform("x", lambda v: v / F.col("norm")).alias("unit")).distinct())


def _principal_axes(units: DataFrame, size: int) -> np.ndarray:
    """The principal axes of all vectors as columns, the strongest first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column(0))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], names=["i", "row"])

    def summed(rows: pa.Table) -> pa.Table:
        return pa.table({"i": rows["i"][:1], "row": pa.array([_matrix(rows["row"]).sum(axis=0)])})

    sums = (units.select("unit").mapInArrow(products, "i int, row array<double>")
            .groupBy("i").applyInArrow(summed, "i int, row array<double>").toArrow().sort_by("i"))
    return np.ascontiguousarray(np.linalg.eigh(_matrix(sums["row"]))[1][:, ::-1])


def tile_count(n: int, size: int, cores: int) -> int:
    """Into how many tiles ``n`` vectors of ``size`` coordinates go."""
    for_cores = min(math.ceil(math.sqrt(2 * TASKS_PER_CORE * cores)), -(-n // LEAST_TILE))
    return max(1, -(-n * 8 * size // TILE_BYTES), for_cores)


def _into_tiles(units: DataFrame, first_axis: np.ndarray, n_tiles: int) -> DataFrame:
    """Each vector with its place on the first axis, ``at``, and the ``tile`` for that place.

    Where many vectors share a place, they are spread over as many tiles as
    that place takes up.
    """
    axis = F.array(*[F.lit(float(v)) for v in first_axis])
    placed = units.withColumn("at", F.aggregate(F.zip_with("unit", axis, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v))
    if n_tiles == 1:
        return placed.withColumn("tile", F.lit(0))
    cuts = placed.agg(F.percentile_approx("at", [i / n_tiles for i in range(1, n_tiles)], 100 * n_tiles)).first()[0]

    @F.arrow_udf("int")
    def tile(at: pa.Array, spread: pa.Array) -> pa.Array:
        low, high = (np.searchsorted(cuts, at.to_numpy(), side) for side in ("left", "right"))
        return pa.array((low + spread.to_numpy() % (high - low + 1)).astype(np.int32))

    return placed.withColumn("tile", tile("at", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))))


def _tile_pairs(tiles: DataFrame, reach: float) -> DataFrame:
    """``(low, high)``: tiles whose places on the first axis come within ``reach``, each with itself too."""
    spans = tiles.groupBy("tile").agg(F.min("at").alias("a"), F.max("at").alias("b"))
    cell = lambda x: F.floor(x / reach)
    left = spans.select(F.col("tile").alias("low"), F.col("a").alias("low_a"), F.col("b").alias("low_b"),
                        F.explode(F.sequence(cell(F.col("a")), cell(F.col("b") + reach))).alias("cell"))
    right = spans.select(F.col("tile").alias("high"), "a", cell(F.col("a")).alias("cell"))
    return (left.join(right, "cell")
            .filter("(low_a < a or low_a = a and low <= high) and a <= low_b + " + repr(reach))
            .select("low", "high"))


def similar_blocks(left: np.ndarray, right: np.ndarray, axes: np.ndarray,
                   threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of ``left``, rows of ``right`` and which pairs of these reach the cosine ``threshold``."""
    size, turned = left.shape[1], (left @ axes, right @ axes)
    bounds = []
    for lead in sorted({max(1, size // 4), max(1, size // 2)}):
        # With the norm of its rest as one more coordinate, the product of two vectors is the bound.
        bounds.append([np.column_stack((t[:, :lead], np.linalg.norm(t[:, lead:], axis=1))).astype(np.float32)
                       for t in turned])
    step = max(1, _CELLS // max(1, len(right)))
    for begin in range(0, len(left), step):
        rows, columns = np.arange(begin, min(begin + step, len(left))), np.arange(len(right))
        for a, b in bounds:
            possible = a[rows] @ b[columns].T >= threshold - 1e-4
            rows, columns = rows[possible.any(axis=1)], columns[possible.any(axis=0)]
        if len(rows):
            yield rows, columns, left[rows] @ right[columns].T >= threshold


def _compare(tiles: DataFrame, pairs: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """``(u, v, n)``: links that connect something new, and with NULL as ``v`` the number of links of ``u``."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        own, ids, units = table["tile"].to_numpy(), table["vec_id"].to_numpy(), _matrix(table["unit"])
        alone = table["low"][0] == table["high"][0]
        first = np.flatnonzero(own == table["low"][0].as_py())
        second = first if alone else np.flatnonzero(own != table["low"][0].as_py())
        counts, forest, links = np.zeros(len(ids), np.int64), Forest(len(ids)), []
        for rows, columns, linked in similar_blocks(units[first], units[second], axes, threshold):
            rows, columns = first[rows], second[columns]
            linked &= ids[rows][:, None] != ids[columns]
            counts[rows] += linked.sum(axis=1)
            if not alone:
                counts[columns] += linked.sum(axis=0)
            for i in np.flatnonzero(linked.any(axis=1)):
                links += [(ids[rows[i]], ids[j]) for j in forest.connect(rows[i], columns[linked[i]])]
        some = np.flatnonzero(counts)
        return pa.table({
            "u": pa.array([int(a) for a, _ in links] + ids[some].tolist(), pa.int64()),
            "v": pa.array([int(b) for _, b in links] + [None] * len(some), pa.int64()),
            "n": pa.array([0] * len(links) + counts[some].tolist(), pa.int64())})

    meetings = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("tile"))
    return (tiles.select("tile", "vec_id", "unit").join(meetings, "tile")
            .groupBy("low", "high").applyInArrow(compare, "u long, v long, n long"))


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding)``.

    Vectors are linked when their cosine is ``threshold`` or more.
    ``component_id`` is the least id that links reach, and ``kept`` is true
    for one vector of each component.  A vector that is NULL, empty or zero
    or has a NULL or infinite component or NaN is linked with nothing; the
    others are compared with all of their own length.  Repeated rows count as
    one vector and each get its result; a row without an id has none.  Other
    columns are ignored.
    """
    units = staged(_unit_vectors(vectors), "near-vectors")
    sizes = units.groupBy(F.size("unit").alias("size")).agg(F.count("*").alias("n")).filter("n > 1").collect()
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    if not sizes:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.col("vec_id").isNotNull().alias("kept"))
    # Unit vectors of this cosine lie so far apart at most, on any axis.
    reach = math.sqrt(max(2 - 2 * threshold, 0)) + 1e-6
    parts = []
    for size, n in sizes:
        alike = units.filter(F.size("unit") == size)
        axes = _principal_axes(alike, size)
        n_tiles = tile_count(n, size, vectors.sparkSession.sparkContext.defaultParallelism)
        tiles = staged(_into_tiles(alike, axes[:, 0], n_tiles), "near-vectors")
        parts.append(staged(_compare(tiles, _tile_pairs(tiles, reach), axes, threshold), "near-vectors"))
    found = functools.reduce(DataFrame.union, parts)
    counts = found.filter("v is null").groupBy(F.col("u").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(found.filter("v is not null")).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (ids.join(counts, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept")))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links among all embeddings with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
