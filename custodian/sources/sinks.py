"""Sinks.

Parquet offers no in-place update, and overwriting a dataset that is being
read destroys it, so every mutation is written as a new snapshot to a path
that must not exist yet.  Multi-table jobs write under one version folder and
write a completion marker last; readers trust a version only once it is
marked.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and what lies above it, where missing."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist), read
    from the file system without a Spark job."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Parquet to a new path; an existing path is refused."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one value of ``column`` per line as text; NULL values are skipped."""
    (df.select(F.col(column).cast("string").alias("value"))
       .filter(F.col("value").isNotNull())
       .write.mode("errorifexists").text(path))
    return path


def write_id_lists(df: DataFrame, id_col: str, flag_col: str,
                   flagged_path: str, other_path: str) -> tuple[str, str]:
    """Split ids by a boolean flag into two text files, one id per row of ``df``.

    Rows whose flag is NULL go to neither list.
    """
    write_lines(df.filter(F.col(flag_col)), id_col, flagged_path)
    write_lines(df.filter(~F.col(flag_col)), id_col, other_path)
    return flagged_path, other_path


def write_outbox(requests: DataFrame, path: str, order_by: tuple[str, ...] = (),
                 together: str | None = None) -> str:
    """Write change requests ``(step, method, resource, body, ...)`` as JSON.

    One folder for each step, each file ordered by ``order_by``; or, with a column as ``together``, all requests
    of one value in one file in order of their steps.  Nothing is sent; a
    sender reads the outbox later.
    """
    if together:
        ordered = requests.repartition(together).sortWithinPartitions(together, "step")
        ordered.write.mode("errorifexists").json(path)
    else:
        ordered = requests.sortWithinPartitions(*order_by) if order_by else requests
        ordered.write.mode("errorifexists").partitionBy("step").json(path)
    return path


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file in one step; false if ``path`` exists already.

    Of several writers of one path only one succeeds, on file systems that
    rename in one step, such as HDFS.
    """
    fs, target = _fs_path(spark, path)
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    draft = hadoop.Path(f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    files = hadoop.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration())
    try:
        files.rename(draft, target, context._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, read without a Spark job."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def one_row(spark: SparkSession, values: dict[str, str | None]) -> DataFrame:
    """A one-row frame of text literals, built on the JVM side."""
    return spark.range(1).select(*[F.lit(v).cast("string").alias(k) for k, v in values.items()])
