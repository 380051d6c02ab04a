"""Intermediate tables and columns of multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custodian.session import new_run_folder


def new_column(df: DataFrame, name: str) -> str:
    """A name like ``name`` that no column of ``df`` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared run folder and read back.

    Later steps then never repeat the work behind ``df``, and a lost executor
    costs at most the reading of the files.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
