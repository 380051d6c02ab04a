"""Sending outbox requests to the platform's REST interface.

Steps are sent one after the other, since later ones rely on earlier ones;
the requests of a step are sent by all tasks side by side.  Sending is network
I/O, which no Spark expression does, so every task opens its own transport.

Replies are saved while they come in, a few at a time, in a log folder that
all tasks share.  A task that is repeated, and a run that is started again
with the same log, read it first and leave out what has succeeded.  At most
the last few requests of a lost task are sent twice.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.sources.sinks import make_folder

REPLY_SCHEMA = ("request_key string, attempt int, step int, attempted_at timestamp_ntz, ok boolean, "
                "http_status int, error string")
_REPLIES = pa.schema([("request_key", pa.string()), ("attempt", pa.int32()), ("step", pa.int32()),
                      ("attempted_at", pa.timestamp("us")), ("ok", pa.bool_()), ("http_status", pa.int32()),
                      ("error", pa.string())])
SAVED_TOGETHER = 50  # replies that a task saves as one file


class Reply(NamedTuple):
    """What became of one sending; all fields are None when there was no answer."""

    attempted_at: dt.datetime | None = None
    ok: bool | None = None
    http_status: int | None = None
    error: str | None = None


class Transport(Protocol):
    """Sends requests; ``request`` has all columns of its row in the outbox, and ``attempt`` counts from 1."""

    def send(self, request: dict, attempt: int) -> Reply: ...

    def may_repeat(self, request: dict, attempt: int) -> bool:
        """Whether to send again after ``attempt`` did not succeed."""


class HttpTransport:
    """Sends over HTTP to ``base_url``, with growing pauses between the attempts."""

    def __init__(self, base_url: str, token: str | None = None, timeout: float = 30.0,
                 max_attempts: int = 3, pause_seconds: float = 1.0):
        self.base_url, self.token, self.timeout = base_url.rstrip("/"), token, timeout
        self.max_attempts, self.pause_seconds = max_attempts, pause_seconds

    def send(self, request: dict, attempt: int) -> Reply:
        body = request.get("body")
        call = urllib.request.Request(self.base_url + request["resource"], method=request["method"],
                                      data=None if body is None else body.encode(),
                                      headers={"Content-Type": "application/json"})
        if self.token:
            call.add_header("Authorization", f"Bearer {self.token}")
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            with urllib.request.urlopen(call, timeout=self.timeout) as answer:
                return Reply(at, True, answer.status)
        except urllib.error.HTTPError as error:
            return Reply(at, False, error.code, error.read().decode("utf-8", "replace"))
        except (urllib.error.URLError, TimeoutError) as error:
            return Reply(at, None, None, str(error))

    def may_repeat(self, request: dict, attempt: int) -> bool:
        if attempt >= self.max_attempts:
            return False
        time.sleep(self.pause_seconds * 2 ** (attempt - 1))
        return True


def read_replies(spark: SparkSession, log: str) -> DataFrame:
    """One row for each sending, from the log of ``send_outbox``."""
    return spark.read.schema(REPLY_SCHEMA).option("recursiveFileLookup", "true").parquet(log)


def _so_far(system: fs.FileSystem, folder: str) -> dict[str, tuple[int, bool]]:
    """By request key, the sendings that earlier attempts of a task have saved, and whether one succeeded."""
    found: dict[str, tuple[int, bool]] = {}
    for info in system.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        if info.path.endswith(".parquet"):
            saved = pq.read_table(info.path, filesystem=system, columns=["request_key", "attempt", "ok"])
            for key, attempt, ok in zip(*(c.to_pylist() for c in saved.columns), strict=True):
                last, done = found.get(key, (0, False))
                found[key] = max(last, attempt), done or bool(ok)
    return found


def _send_step(requests: DataFrame, make_transport: Callable[[], Transport], folder: str) -> None:
    """Send ``requests``, which also tell by ``_attempts`` how often each was sent before."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = f"{folder}/{TaskContext.get().partitionId():06d}"
        system, path = fs.FileSystem.from_uri(own)
        transport, before, replies, n_sent = None, _so_far(system, path), [], 0

        def save() -> None:
            if replies:
                system.create_dir(path, recursive=True)
                name = f"{path}/{uuid.uuid4().hex}"
                pq.write_table(pa.Table.from_pylist(replies, _REPLIES), f"{name}.draft", filesystem=system)
                system.move(f"{name}.draft", f"{name}.parquet")
                replies.clear()

        for batch in batches:
            for request in batch.to_pylist():
                attempt, done = before.get(request["request_key"], (request["_attempts"], False))
                transport = transport or make_transport()
                while not done:
                    attempt += 1
                    reply = transport.send(request, attempt)
                    replies.append({"request_key": request["request_key"], "attempt": attempt,
                                    "step": request["step"], **reply._asdict()})
                    n_sent += 1
                    if len(replies) >= SAVED_TOGETHER:
                        save()
                    done = bool(reply.ok) or not transport.may_repeat(request, attempt)
        save()
        yield pa.RecordBatch.from_pydict({"n_sent": pa.array([n_sent], pa.int64())})

    requests.mapInArrow(send, "n_sent long").write.format("noop").mode("overwrite").save()


def send_outbox(requests: DataFrame, make_transport: Callable[[], Transport], log: str) -> DataFrame:
    """Send ``requests(step, request_key, method, resource, body)`` and return the replies from the saved log.

    Steps go in ascending order.  A request is sent until it succeeds or its
    transport gives up, and one that fails never stops others.  With a
    ``log`` of an earlier run, requests that succeeded there are left out
    and the others are tried again.  Reading the result sends nothing.
    ``request_key`` is unique; ``make_transport`` runs once in each task.
    """
    spark = requests.sparkSession
    make_folder(spark, log)
    before = read_replies(spark, log).groupBy("request_key").agg(
        F.max("attempt").alias("_attempts"), F.max(F.coalesce("ok", F.lit(False))).alias("_done"))
    # Fixed before anything is sent, since the log grows meanwhile.
    todo = (requests.join(before, "request_key", "left").filter(~F.coalesce("_done", F.lit(False))).drop("_done")
            .withColumn("_attempts", F.coalesce("_attempts", F.lit(0))).checkpoint())
    for (step,) in todo.select("step").distinct().orderBy("step").collect():
        _send_step(todo.filter(F.col("step") == step), make_transport, f"{log.rstrip('/')}/{uuid.uuid4().hex}")
    return read_replies(spark, log)
