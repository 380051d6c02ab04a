"""Sending requests: order of steps, repeated attempts, runs and tasks that start again."""

import datetime as dt
import os

from pyspark.sql import functions as F

from custodian.operators.requests import reconcile_outcomes
from custodian.operators.sender import Reply, read_replies, send_outbox

SCHEMA = "step int, request_key string, method string, resource string, body string"
AT = dt.datetime(2024, 1, 1)


class MadeUpPlatform:
    """A transport made up for the test: it notes what is sent, and answers by the name of the resource."""

    def __init__(self, folder, healthy=False):
        self.folder, self.healthy = folder, healthy

    def send(self, request, attempt):
        with open(f"{self.folder}/sent", "a") as sent:
            sent.write(f"{request['step']} {request['resource']} {attempt} {request['body']}\n")
        if "crash" in request["resource"] and not os.path.exists(f"{self.folder}/crashed"):
            open(f"{self.folder}/crashed", "w").close()
            raise ConnectionError("the task is lost")
        if "silent" in request["resource"] and not self.healthy:
            return Reply()
        if "slow" in request["resource"] and attempt < 2 or "broken" in request["resource"] and not self.healthy:
            return Reply(AT + dt.timedelta(attempt), False, 500, "boom" * 5000)
        return Reply(AT + dt.timedelta(attempt), True, 204)

    def may_repeat(self, request, attempt):
        return attempt % 3 != 0


def table(spark, *rows):
    return spark.createDataFrame([(step, f"DELETE /{name}", "DELETE", f"/{name}", body) for step, name, body in rows], SCHEMA)


def sent(folder):
    return [line.split() for line in open(f"{folder}/sent")]


def test_steps_in_order_and_reruns_skip_what_succeeded(spark, scratch):
    rows = [(3, "last", None), (1, "slow", None), (1, "silent", None), (2, "broken", '{"a":1}'), (2, "good", None)]
    requests = table(spark, *rows).repartition(4)
    log = send_outbox(requests, lambda: MadeUpPlatform(scratch), f"{scratch}/log")
    steps = [int(s) for s, *_ in sent(scratch)]
    assert steps == sorted(steps) and len(steps) == log.count() == log.count() == 10
    assert ["2", "/broken", "1", '{"a":1}'] in sent(scratch)
    attempts = {r.request_key: r.n for r in log.groupBy("request_key").agg(F.count("*").alias("n")).collect()}
    assert attempts == {"DELETE /slow": 2, "DELETE /silent": 3, "DELETE /broken": 3, "DELETE /good": 1, "DELETE /last": 1}
    assert log.filter("http_status = 500").first().error == "boom" * 5000
    assert log.filter("request_key = 'DELETE /silent' and attempted_at is null and ok is null and error is null").count() == 3

    again = send_outbox(requests, lambda: MadeUpPlatform(scratch, healthy=True), f"{scratch}/log")
    assert [tuple(r[:3]) for r in sent(scratch)[10:]] == [("1", "/silent", "4"), ("2", "/broken", "4")]
    status = {r.status for r in reconcile_outcomes(requests.select("request_key"), again).collect()}
    assert status == {"succeeded"} and again.select("request_key", "attempt").distinct().count() == again.count() == 12
    send_outbox(requests, lambda: MadeUpPlatform(scratch), f"{scratch}/log")
    assert len(sent(scratch)) == 12


def test_a_repeated_task_reads_what_it_has_sent(spark, scratch):
    """Stands for Spark's repetition of a lost task, which local sessions do not offer: the step is run twice."""
    from custodian.operators import sender

    requests = table(spark, *[(1, f"r{i:03d}", None) for i in range(120)], (1, "zcrash", None)).coalesce(1)
    todo = requests.withColumn("_attempts", F.lit(0))
    try:
        sender._send_step(todo, lambda: MadeUpPlatform(scratch), f"{scratch}/log/one")
    except Exception as error:
        assert "the task is lost" in str(error)
    sender._send_step(todo, lambda: MadeUpPlatform(scratch), f"{scratch}/log/one")
    names = [name for _, name, *_ in sent(scratch)]
    assert len(set(names)) == 121 and len(names) - 121 <= sender.SAVED_TOGETHER
    assert read_replies(spark, f"{scratch}/log").select("request_key").distinct().count() == 121
