"""Sign-in jobs: token attribution and the merged last-login table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions.time import ts
from custodian.operators import logins as LG
from custodian.session import new_run_folder
from custodian.sources import Tables
from custodian.sources.last_logins import LastLoginTable


def login_token_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sign-in row with the contact named in its token."""
    return LG.login_token_claims(Tables(spark, tables_dir).login_activity)


def login_token_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ins whose token names another person than the recorded account."""
    return LG.login_token_mismatches(Tables(spark, tables_dir).login_activity)


# Sign-in batches of the merge job: rows before, within and after these bounds.
BATCH_BOUNDS = ("2022-01-01 00:00:00", "2024-01-01 00:00:00")


def batches_by_time(logins: DataFrame, bounds: Sequence[str] = BATCH_BOUNDS) -> list[DataFrame]:
    """Cut the sign-in rows into consecutive time ranges; rows without a date
    go to the first batch, so the batches hold every row exactly once."""
    edges = [ts(b) for b in bounds]
    conds: list[Column] = []
    prev = None
    for e in edges:
        c = F.col("last_login") < e
        conds.append(c if prev is None else (F.col("last_login") >= prev) & c)
        prev = e
    conds.append(F.col("last_login") >= prev)
    conds[0] = conds[0] | F.col("last_login").isNull()
    return [logins.filter(c) for c in conds]


def merge_last_logins(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the one-row-per-person last-login table by merging sign-in batches.

    The batches are merged in order and the middle one is replayed, which
    changes nothing; the final table equals one pass over all rows.
    """
    table = LastLoginTable(spark, out_dir or new_run_folder(spark, "merge_last_logins"))
    batches = batches_by_time(Tables(spark, tables_dir).login_activity)
    for batch in batches:
        table.merge(batch)
    table.merge(batches[len(batches) // 2])
    return table.read()
