"""The loading job: read every raw table, check it, quarantine bad rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from custodian.schemas import LOADED_TABLES, TABLE_SCHEMAS, UNIQUE_KEY_TABLES
from custodian.sources.loader import load_governance_tables as _load
from custodian.sources.runs import Run


def load_governance_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           names: Iterable[str] | None = None) -> DataFrame:
    """Per table: rows read, repeats, NULL keys, key conflicts and accepted rows; of all tables or those named."""
    run = Run(spark, out_dir, "load_governance_tables")
    out = run.path
    report = _load(spark, tables_dir, out, names)
    run.complete()
    return report


def _table_check_sql(name: str) -> str:
    cols = TABLE_SCHEMAS[name].names
    conflict = "count(*) OVER (PARTITION BY k) > 1" if name in UNIQUE_KEY_TABLES else "false"
    return f"""SELECT '{name}' AS table_name, CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c - 1) AS BIGINT) AS n_repeated,
  CAST(coalesce(sum(c) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS n_null_key,
  CAST(coalesce(sum(c) FILTER (WHERE k IS NOT NULL AND conflict), 0) AS BIGINT) AS n_key_conflicts,
  count(*) FILTER (WHERE k IS NOT NULL AND NOT conflict) AS n_accepted
FROM (SELECT k, c, {conflict} AS conflict
      FROM (SELECT {cols[0]} AS k, count(*) AS c FROM {name} GROUP BY {", ".join(cols)}))"""


LOAD_GOVERNANCE_TABLES_SQL = "\nUNION ALL\n".join(
    _table_check_sql(n) for n in LOADED_TABLES)
