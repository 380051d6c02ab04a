"""Table scans with declared schemas.

A governance table is a Parquet dataset ``<root>/<name>.parquet`` or a
database table reached over JDBC.  Either way the declared schema of
``custodian.schemas`` is imposed, so a type change in the source fails the
read instead of silently changing results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.schemas import TABLE_SCHEMAS
from custodian.sources.sinks import path_exists


def read_table(spark: SparkSession, source: str, name: str, *,
               schema: T.StructType | None = None,
               jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """Load one table.

    ``source`` is a folder holding ``<name>.parquet`` or a ``jdbc:`` URL.  For
    JDBC give ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``jdbc_options`` so the scan is split across tasks;
    columns are cast to the declared types.
    """
    schema = schema or TABLE_SCHEMAS[name]
    if source.startswith("jdbc:"):
        # With timestamps read as declared, the cast below is none and date filters reach the database.
        df = spark.read.format("jdbc").options(
            url=source, dbtable=name, preferTimestampNTZ=True, **(jdbc_options or {})).load()
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(f"{source.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the governance tables: ``Tables(spark, root).accounts``.

    Of several folders the first that holds a table is read.  So a job can run
    on the tables another job wrote, with the original folder behind them for
    all others.  ``jdbc_options`` gives the options of ``read_table`` by table.
    """

    def __init__(self, spark: SparkSession, root: str | Sequence[str],
                 jdbc_options: dict[str, dict[str, str]] | None = None):
        self.spark = spark
        self.roots = [r.rstrip("/") for r in ([root] if isinstance(root, str) else root)]
        self.jdbc_options = jdbc_options or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        holding = (r for r in self.roots[:-1] if path_exists(self.spark, f"{r}/{name}.parquet"))
        return read_table(self.spark, next(holding, self.roots[-1]), name, jdbc_options=self.jdbc_options.get(name))
