"""A one-row-per-person last-login table kept current by merging batches.

Parquet has no MERGE, so the table is versioned: each merge writes a new
summary version and the batch's newly seen distinct rows (a ledger part)
into folders named by a fresh attempt id, then commits by creating
``_commits/<version>``, which lists the attempts the version consists of.
Readers use committed attempts only, so a merge that stopped half-way is
invisible and is simply redone in a new attempt; no table is ever overwritten
or deleted.  Of merges that overlap one commits, and the others start again
from its result.  The ledger makes merges idempotent: rows already seen are
removed by an anti-join before counting, so replaying a batch changes nothing,
and exact repeats across batches count once.  It is stored by month of sign-in,
and a merge reads the months of its batch only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.functions.identity import identity_key
from custodian.sources.sinks import list_names, publish, read_text

ROW_COLUMNS = ("unique_identifier", "last_login", "token")
SUMMARY_SCHEMA = T.StructType([
    T.StructField("identity_key", T.StringType()), T.StructField("last_login", T.TimestampNTZType()),
    T.StructField("n_logins", T.LongType())])
LEDGER_SCHEMA = T.StructType([
    T.StructField("identity_key", T.StringType()), T.StructField("unique_identifier", T.StringType()),
    T.StructField("last_login", T.TimestampNTZType()), T.StructField("token", T.StringType()),
    T.StructField("month", T.StringType())])


def login_month() -> Column:
    """The month by which the ledger is stored; sign-ins without a date have one of their own."""
    return F.coalesce(F.date_format("last_login", "yyyy-MM"), F.lit("none"))


class LastLoginTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _attempts(self) -> list[str]:
        """The attempts that make up the newest version, oldest first."""
        versions = [int(n) for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit()]
        return read_text(self.spark, f"{self.root}/_commits/{max(versions)}").split() if versions else []

    def version(self) -> int:
        return len(self._attempts())

    def read(self) -> DataFrame:
        return self._summary(self._attempts())

    def _summary(self, attempts: list[str]) -> DataFrame:
        if not attempts:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(f"{self.root}/summary/{attempts[-1]}")

    def _ledger(self, attempts: list[str]) -> DataFrame:
        if not attempts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        parts = [f"{self.root}/ledger/attempt={a}" for a in attempts]
        return self.spark.read.schema(LEDGER_SCHEMA).option("basePath", f"{self.root}/ledger").parquet(*parts)

    def merge(self, batch: DataFrame) -> int:
        """Upsert one batch of raw sign-in rows; returns the new version."""
        while True:
            before = self._attempts()
            new = len(before) + 1
            attempts = [*before, self._write(batch, before, new)]
            if publish(self.spark, f"{self.root}/_commits/{new}", "\n".join(attempts)):
                return new

    def _write(self, batch: DataFrame, before: list[str], new: int) -> str:
        """Write the summary and ledger part that follow the attempts in ``before``."""
        attempt = f"v{new}-{uuid.uuid4().hex[:12]}"
        rows = (batch.select(*ROW_COLUMNS).distinct()
                .withColumns({"identity_key": identity_key("unique_identifier"), "month": login_month()})
                .filter(F.col("identity_key").isNotNull()))
        months = [r.month for r in batch.select(login_month().alias("month")).distinct().collect()]
        seen = self._ledger(before).filter(F.col("month").isin(months))
        cond = [rows[c].eqNullSafe(seen[c]) for c in ("identity_key",) + ROW_COLUMNS]
        fresh = rows.join(seen, cond, "left_anti").select(*LEDGER_SCHEMA.names)
        # Rebalancing puts a month into few files and splits one that holds most rows.
        fresh.hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(
            f"{self.root}/ledger/attempt={attempt}")
        fresh = self._ledger([attempt])
        delta = fresh.groupBy("identity_key").agg(
            F.max("last_login").alias("_last"), F.count("*").alias("_n"))
        merged = (self._summary(before).join(delta, "identity_key", "full_outer")
                  .select("identity_key",
                          F.greatest("last_login", "_last").alias("last_login"),
                          (F.coalesce("n_logins", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long")
                          .alias("n_logins")))
        merged.write.mode("errorifexists").parquet(f"{self.root}/summary/{attempt}")
        return attempt
