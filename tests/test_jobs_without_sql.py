"""Jobs whose results are checked against brute-force Python or exact counts."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from custodian.functions.identity import identity_key
from custodian.operators.identity import identity_merge_groups
from custodian.operators.logins import last_login_summary
from custodian.plans import campaigns as CA
from custodian.plans import identity as ID
from custodian.plans import logins as LG
from custodian.plans import requests as RQ
from custodian.sources import Tables
from custodian.sources.last_logins import LastLoginTable
from tests.conftest import data_root
from tests.test_functions import expected_claim

FOLDERS = ["sf0.01", "odd"]


def _merge_groups_expected(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = defaultdict(list)
    for uid, email in rows:
        parent.setdefault(uid, uid)
        owners["u:" + uid.split("\\")[-1].rstrip(" ").lower()].append(uid)
        if email is not None:
            e = email.strip(" ").lower()
            if "@" in e:
                owners["e:" + e].append(uid)
    for members in owners.values():
        for m in members[1:]:
            union(members[0], m)
    groups = defaultdict(list)
    for uid in parent:
        groups[find(uid)].append(uid)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_merge_groups_match_union_find(spark, folder):
    acc = Tables(spark, f"{data_root()}/{folder}").accounts
    want = _merge_groups_expected([(r[0], r[1]) for r in acc.select("unique_identifier", "email").collect()])
    got = {r[0]: (r[1], r[2]) for r in ID.identity_merge_groups(spark, f"{data_root()}/{folder}").collect()}
    assert got == want


def test_identity_merge_groups_chain(spark):
    # Made-up accounts linked in a chain: name, address, name, address.
    rows = [("A\\ann", "x@a.io"), ("ann2", "X@A.IO "), ("B\\ann2", "y@b.io"), ("cy", "y@b.io"),
            ("dee", None), ("eve", "n/a"), ("fay", "n/a")]
    df = spark.createDataFrame(rows, "unique_identifier string, email string")
    got = {r[0]: (r[1], r[2]) for r in identity_merge_groups(df).collect()}
    assert got["cy"] == ("A\\ann", 4) and got["ann2"] == ("A\\ann", 4)
    assert got["dee"] == ("dee", 1) and got["eve"] == ("eve", 1) and got["fay"] == ("fay", 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_last_logins_equals_one_pass(spark, folder):
    tables = f"{data_root()}/{folder}"
    got = sorted(map(tuple, LG.merge_last_logins(spark, tables).collect()), key=repr)
    want = sorted(map(tuple, last_login_summary(Tables(spark, tables).login_activity).collect()), key=repr)
    assert got == want


def test_merge_replay_and_stopped_merge(spark, scratch):
    # Made-up sign-in rows, with an exact repeat and a NULL identity.
    rows = [("ann", "2024-01-01 00:00:00", "t1"), ("ANN ", "2024-02-01 00:00:00", "t2"),
            ("ann", "2024-01-01 00:00:00", "t1"), (None, "2024-03-01 00:00:00", "t3"),
            ("bo", None, None)]
    df = spark.createDataFrame(rows, "unique_identifier string, last_login string, token string").withColumn(
        "last_login", F.col("last_login").cast("timestamp_ntz"))
    table = LastLoginTable(spark, f"{scratch}/logins")
    table.merge(df.limit(0).unionByName(df.filter(F.col("token") == "t1")))
    table.merge(df)
    first = sorted(map(tuple, table.read().collect()), key=repr)
    table.merge(df)
    # A merge that stopped before its commit leaves an attempt folder that readers ignore.
    df.write.parquet(f"{scratch}/logins/ledger/v9-stopped")
    assert sorted(map(tuple, table.read().collect()), key=repr) == first
    got = {r[0]: (r[1], r[2]) for r in first}
    assert got["ann"][1] == 2 and str(got["ann"][0]).startswith("2024-02-01")
    assert got["bo"] == (None, 1) and None not in got


def test_overlapping_merges_lose_no_row(spark, scratch):
    schema = "unique_identifier string, last_login timestamp_ntz, token string"
    ann, bo = (spark.createDataFrame([(name, dt.datetime(2024, 1, day), None)], schema) for name, day in (("ann", 1), ("bo", 2)))
    table, other = LastLoginTable(spark, f"{scratch}/logins"), LastLoginTable(spark, f"{scratch}/logins")
    write, started = table._write, []

    def write_while_another_merges(*args):
        attempt = write(*args)
        if not started:
            started.append(other.merge(bo))
        return attempt

    table._write = write_while_another_merges
    assert table.merge(ann) == 2 and started == [1]
    assert {r.identity_key: r.n_logins for r in table.read().collect()} == {"ann": 1, "bo": 1}


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_token_mismatches_brute_force(spark, folder):
    tables = f"{data_root()}/{folder}"
    rows = Tables(spark, tables).login_activity.collect()
    want = defaultdict(lambda: [0, None])
    for r in rows:
        c = expected_claim(r.token)
        if r.unique_identifier is None or c is None:
            continue
        ik = r.unique_identifier.split("\\")[-1].lower().rstrip(" ")
        ck = c.split("\\")[-1].lower().rstrip(" ")
        if ik != ck:
            cell = want[(ik, ck)]
            cell[0] += 1
            if r.last_login is not None and (cell[1] is None or r.last_login > cell[1]):
                cell[1] = r.last_login
    got = {(r[0], r[1]): [r[2], r[3]] for r in LG.login_token_mismatches(spark, tables).collect()}
    assert got == dict(want)


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact if exact else est == 0


def test_validate_recipient_addresses(spark):
    # Made-up recipients covering the malformed and repeated forms.
    rows = [(1, 1, " Ann@X.io "), (1, 2, "ann@x.io"), (1, 3, "x at y"), (1, 4, "name@"), (1, 5, None),
            (1, 6, "  "), (2, 1, "ann@x.io"), (2, 2, "bo@y.org")]
    df = spark.createDataFrame(rows, "campaign_id long, position long, email string").withColumn(
        "status", F.lit(None).cast("string"))
    from custodian.operators.campaigns import validate_recipient_addresses
    got = {(r.campaign_id, r.position): (r.status, r.reason) for r in validate_recipient_addresses(df).collect()}
    assert got[(1, 1)] == ("Valid", None) and got[(1, 2)] == ("Duplicate", "duplicate")
    assert got[(1, 3)] == ("Invalid", "malformed") and got[(1, 4)] == ("Invalid", "malformed")
    assert got[(1, 5)] == ("Invalid", "missing") and got[(1, 6)] == ("Invalid", "missing")
    assert got[(2, 1)] == ("Valid", None) and got[(2, 2)] == ("Valid", None)
    assert CA.validate_recipient_addresses(spark, f"{data_root()}/sf0.01").count() == \
        Tables(spark, f"{data_root()}/sf0.01").invitation_recipients.count()


def test_send_outbox_requests_retry_queue(spark):
    # Made-up reply log: a retried success, a failure under the limit, an exhausted one, a repeat.
    rows = [("DELETE /api/v1/reports/1", "2024-01-01 00:00:00", False, "boom"),
            ("DELETE /api/v1/reports/1", "2024-01-02 00:00:00", True, None),
            ("DELETE /api/v1/reports/2", "2024-01-01 00:00:00", False, "e1"),
            ("DELETE /api/v1/reports/2", "2024-01-01 00:00:00", False, "e1"),
            ("PUT /api/v1/contacts/CORP\\bo/roles", "2024-01-01 00:00:00", None, None),
            ("PUT /api/v1/contacts/CORP\\bo/roles", "2024-01-02 00:00:00", False, "e2"),
            ("PUT /api/v1/contacts/CORP\\bo/roles", "2024-01-03 00:00:00", False, "e3")]
    df = spark.createDataFrame(rows, "request_key string, attempted_at string, ok boolean, error string") \
        .withColumn("attempted_at", F.col("attempted_at").cast("timestamp_ntz"))
    from custodian.operators.requests import retry_queue
    got = {r.request_key: (r.attempts, r.status, r.next_action, r.last_error, r.step, r.resource)
           for r in retry_queue(df).collect()}
    assert got["DELETE /api/v1/reports/1"][:3] == (2, "succeeded", "done")
    assert got["DELETE /api/v1/reports/2"][:4] == (1, "failed", "retry", "e1")
    assert got["PUT /api/v1/contacts/CORP\\bo/roles"] == (
        3, "failed", "retry", "e3", "replace_roles", "/api/v1/contacts/CORP\\bo/roles")
    assert RQ.send_outbox_requests(spark, f"{data_root()}/sf0.01").count() > 0
