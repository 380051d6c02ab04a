"""Exactly-once keyed tables for streaming updates.

``UpsertLog`` receives the changed rows of each micro-batch (update output
mode) and appends them, tagged with the batch id, to a folder of its own; a
commit marker per batch is written last, and a batch whose marker exists is
skipped when replayed after a restart.  The current table is the newest
committed row per key (merge-on-read, one aggregation).  ``compact`` folds
the committed deltas into a base snapshot, so reads of a long-running stream
touch the base plus the deltas committed after it; it runs by itself after
every ``PARTS`` batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.sources.sinks import list_names, one_row

PARTS = 50


class UpsertLog:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _committed(self) -> dict[int, str]:
        """Batch id -> committed delta folder, from the names under ``_commits``."""
        out = {}
        for name in list_names(self.spark, f"{self.root}/_commits"):
            batch, _, attempt = name.partition("=")
            if batch.isdigit() and attempt:
                out[int(batch)] = f"{self.root}/deltas/{attempt}"
        return out

    def _base(self) -> tuple[int, str] | None:
        """The newest compacted base: (last batch folded in, folder)."""
        bases = []
        for name in list_names(self.spark, f"{self.root}/_bases"):
            batch, _, attempt = name.partition("=")
            if batch.isdigit() and attempt:
                bases.append((int(batch), f"{self.root}/bases/{attempt}"))
        return max(bases) if bases else None

    def _parts(self) -> list[str]:
        base = self._base()
        upto = base[0] if base else -1
        parts = [path for batch, path in sorted(self._committed().items()) if batch > upto]
        return ([base[1]] if base else []) + parts

    def compact(self) -> None:
        """Fold every committed delta into a new base snapshot."""
        committed = self._committed()
        if not committed:
            return
        last = max(committed)
        current = self.read()
        attempt = f"{last}-{uuid.uuid4().hex[:12]}"
        current.withColumn("_batch", F.lit(last).cast("long")).write.mode("errorifexists").parquet(
            f"{self.root}/bases/{attempt}")
        one_row(self.spark, {"value": attempt}).write.mode("errorifexists").text(
            f"{self.root}/_bases/{last}={attempt}")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        if batch_id in self._committed():
            return
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
            f"{self.root}/deltas/{attempt}")
        one_row(self.spark, {"value": attempt}).write.mode("errorifexists").text(
            f"{self.root}/_commits/{batch_id}={attempt}")
        if len(self._parts()) > PARTS:
            self.compact()

    def read(self, schema: str | None = None) -> DataFrame:
        parts = self._parts()
        if not parts:
            if schema is None:
                raise FileNotFoundError(self.root)
            return self.spark.createDataFrame([], schema)
        deltas = self.spark.read.parquet(*parts)
        values = [c for c in deltas.columns if c not in self.keys and c != "_batch"]
        latest = deltas.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
