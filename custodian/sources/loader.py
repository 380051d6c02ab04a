"""Loading raw tables: declared schemas, checks and quarantine.

Every table is read with its declared schema after its file schema is checked
against it; a type mismatch fails the load.  Rows are then sorted into
accepted rows and rejects with a reason:

* ``repeated``      - an exact copy of another row (one copy is kept),
* ``null_key``      - the first column is NULL,
* ``key_conflict``  - for tables with a unique first column, the key also
                      occurs in a row with other values.

Accepted rows are written as clean tables, which jobs read like the raw ones,
and rejects to a quarantine folder, with one report row per table.

Only rows that may have a double are compared in full.  They are found by
counting a 64-bit hash of each row's key, or of the whole row where keys may
repeat; all other rows go from the input to the output without a shuffle.
Repeats are then counted per distinct row and conflicts per key, both
pre-aggregated map-side, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.schemas import LOADED_TABLES, TABLE_SCHEMAS, UNIQUE_KEY_TABLES


class SchemaMismatch(ValueError):
    pass


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when the file's column names or types differ from the declaration."""
    found = spark.read.parquet(path).schema
    want = [(f.name, _type_name(f.dataType)) for f in declared.fields]
    got = [(f.name, _type_name(f.dataType)) for f in found.fields]
    if want != got:
        raise SchemaMismatch(f"{path}: expected {want}, found {got}")


def classify_rows(df: DataFrame, unique_key: bool) -> DataFrame:
    """One row per distinct row with ``_copies`` and a ``_reason`` (NULL: accepted)."""
    cols = df.columns
    key = cols[0]
    distinct = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    if unique_key:
        variants = (distinct.groupBy(key).agg(F.count("*").alias("_variants"))
                    .filter(F.col("_variants") > 1).select(key, F.lit(True).alias("_conflict")))
        distinct = distinct.join(variants, key, "left")
    else:
        distinct = distinct.withColumn("_conflict", F.lit(None).cast("boolean"))
    reason = (F.when(F.col(key).isNull(), F.lit("null_key"))
              .when(F.coalesce("_conflict", F.lit(False)), F.lit("key_conflict")))
    return distinct.withColumn("_reason", reason).drop("_conflict")


def _row_mark(df: DataFrame, unique_key: bool) -> Column:
    """Equal for rows that could be copies or in conflict; seldom equal for others."""
    return F.xxhash64(*(df.columns[:1] if unique_key else df.columns))


def shared_marks(df: DataFrame, unique_key: bool) -> DataFrame:
    """The marks that two or more rows have."""
    return (df.select(_row_mark(df, unique_key).alias("_mark")).groupBy("_mark").agg(F.count("*").alias("_n"))
            .filter(F.col("_n") > 1).select("_mark"))


def classify_table(df: DataFrame, unique_key: bool, shared: DataFrame) -> DataFrame:
    """``classify_rows`` of a large table; ``shared`` holds its shared marks."""
    marked = df.withColumn("_mark", _row_mark(df, unique_key))
    alone = marked.join(shared, "_mark", "left_anti").select(
        *df.columns, F.lit(1).cast("long").alias("_copies"),
        F.when(F.col(df.columns[0]).isNull(), F.lit("null_key")).alias("_reason"))
    return alone.unionByName(classify_rows(marked.join(shared, "_mark", "left_semi").select(*df.columns), unique_key))


def table_report(name: str, classified: DataFrame) -> DataFrame:
    c = F.col("_copies")
    return classified.agg(
        F.sum(c).alias("n_rows"),
        F.sum(c - 1).alias("n_repeated"),
        F.sum(F.when(F.col("_reason") == "null_key", c).otherwise(0)).alias("n_null_key"),
        F.sum(F.when(F.col("_reason") == "key_conflict", c).otherwise(0)).alias("n_key_conflicts"),
        F.count_if(F.col("_reason").isNull()).alias("n_accepted"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x)
               for x in ("n_rows", "n_repeated", "n_null_key", "n_key_conflicts", "n_accepted")])


def load_table(spark: SparkSession, tables_dir: str, out_dir: str, name: str) -> DataFrame:
    """Check, split and write one table; returns its one-row report."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    declared = TABLE_SCHEMAS[name]
    check_schema(spark, path, declared)
    raw = spark.read.schema(declared).parquet(path)
    unique_key = name in UNIQUE_KEY_TABLES
    # Marks and classification are written once: what follows reads them, and knows the size of the marks.
    shared_path, classified_path = f"{out_dir}/_shared_marks/{name}", f"{out_dir}/_classified/{name}"
    shared_marks(raw, unique_key).write.mode("errorifexists").parquet(shared_path)
    classify_table(raw, unique_key, spark.read.parquet(shared_path)).write.mode("errorifexists").parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    cols = raw.columns
    classified.filter(F.col("_reason").isNull()).select(*cols).write.mode("errorifexists").parquet(
        f"{out_dir}/{name}.parquet")
    rejects = classified.filter(F.col("_reason").isNotNull()).select(
        *cols, F.col("_reason").alias("reason"), F.col("_copies").alias("copies"))
    repeats = classified.filter(F.col("_copies") > 1).select(
        *cols, F.lit("repeated").alias("reason"), (F.col("_copies") - 1).alias("copies"))
    rejects.unionByName(repeats).write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{name}")
    return table_report(name, classified)


def load_governance_tables(spark: SparkSession, tables_dir: str, out_dir: str,
                           names: Iterable[str] | None = None, parallelism: int = 4) -> DataFrame:
    """Check, split and write every table; returns the per-table report.

    Tables are independent, so up to ``parallelism`` of them are loaded at
    once as concurrent Spark jobs of one session.
    """
    names = list(names or LOADED_TABLES)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        reports = list(pool.map(lambda n: load_table(spark, tables_dir, out_dir, n), names))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    out.write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")
