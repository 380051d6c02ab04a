"""Output folders of writing jobs.

A job writes into a fresh attempt folder ``<out_dir>/attempt-<id>/`` and, as
its last step, a marker ``<out_dir>/_complete`` that names it.  A stopped run
leaves an attempt without a marker; running the job again with the same
``out_dir`` simply starts a new attempt, and readers only ever follow the
marker.  Once an ``out_dir`` holds a completed run it is refused, so a
finished output is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from custodian.session import new_run_folder
from custodian.sources.sinks import list_names, path_exists, publish, read_text

COMPLETE_MARKER = "_complete"


def run_facts(spark: SparkSession, out_dir: str) -> dict[str, str | None]:
    """What the marker under ``out_dir`` says of the completed run; empty without one."""
    marker = f"{out_dir.rstrip('/')}/{COMPLETE_MARKER}"
    return json.loads(read_text(spark, marker)) if path_exists(spark, marker) else {}


def completed_attempt(spark: SparkSession, out_dir: str) -> str | None:
    """The attempt folder name that completed under ``out_dir``, if any."""
    return run_facts(spark, out_dir).get("attempt")


def completed_path(spark: SparkSession, out_dir: str) -> str:
    """The folder holding the completed run's outputs."""
    attempt = completed_attempt(spark, out_dir)
    if attempt is None:
        raise FileNotFoundError(f"{out_dir} holds no completed run")
    return f"{out_dir.rstrip('/')}/{attempt}"


class Run:
    """One attempt of a writing job; ``path`` is where it writes."""

    def __init__(self, spark: SparkSession, out_dir: str | None, job: str):
        self.spark = spark
        self.root = (out_dir or new_run_folder(spark, job)).rstrip("/")
        done = completed_attempt(spark, self.root)
        if done is not None:
            raise FileExistsError(f"{self.root} already holds the completed run {done}")
        self.attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        self.path = f"{self.root}/{self.attempt}"

    def complete(self, **facts) -> None:
        """Write the marker with a few facts; refuses when another attempt completed meanwhile."""
        known = {"attempt": self.attempt, "completed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        known |= {k: None if v is None else str(v) for k, v in facts.items()}
        if not publish(self.spark, f"{self.root}/{COMPLETE_MARKER}", json.dumps(known)):
            raise FileExistsError(f"{self.root} was completed by {completed_attempt(self.spark, self.root)} meanwhile")


def completed_once(spark: SparkSession, folder: str, job: Callable[[str], object]) -> str:
    """Call ``job(folder)`` unless it has completed there before; the path of what it wrote."""
    if completed_attempt(spark, folder) is None:
        job(folder)
    return completed_path(spark, folder)


def completed_runs(spark: SparkSession, history: str) -> list[str]:
    """The outputs of all runs that completed in folders under ``history``, in order of their completion."""
    found = []
    for name in list_names(spark, history):
        marker = f"{history.rstrip('/')}/{name}/{COMPLETE_MARKER}"
        if path_exists(spark, marker):
            known = json.loads(read_text(spark, marker))
            found.append((known["completed_at"], f"{history.rstrip('/')}/{name}/{known['attempt']}"))
    return [path for _, path in sorted(found)]
