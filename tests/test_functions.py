"""Column functions: domain stripping, e-mail matching and token claims."""

import base64
import json
import re
import time
import urllib.parse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from custodian.functions.emails import EMAIL_PATTERN, email_matches
from custodian.functions.identity import identity_key, person_key, strip_domain
from custodian.functions.tokens import token_claim
from custodian.sources import Tables
from tests.conftest import data_root


def test_strip_domain_and_keys(spark):
    rows = [("D\\bo",), ("D\\S\\bo",), ("D\\",), ("bo",), ("5%",), (None,), ("CORP\\Ann  ",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(strip_domain("v").alias("s"), identity_key("v").alias("k"), person_key("v").alias("p")).collect()
    assert [r.s for r in got] == ["bo", "bo", "", "bo", "5%", None, "Ann  "]
    assert got[6].k == "corp\\ann" and got[6].p == "ann"
    assert got[5].k is None


def _spark_matches(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", email_matches("t").alias("m")).collect()
    return {r.i: list(r.m) if r.m is not None else None for r in rows}


def test_email_edge_cases(spark):
    got = _spark_matches(spark, ["A@x.io, A@x.io. no@tld", "a@b.co1c@d.org", "x\\nb@y.org", None])
    assert got[0] == ["A@x.io", "A@x.io"]
    assert got[1] == ["a@b.co", "1c@d.org"]
    assert got[2] == ["nb@y.org"]
    assert got[3] is None


def test_email_scan_is_linear_on_long_runs(spark):
    text = "Zm9v" * 250_000 + " a@b.com"
    start = time.perf_counter()
    glued = "Zm9v" * 250_000 + "@b.com"
    got = _spark_matches(spark, [text, "q" * 40_000 + "@" + "r" * 40_000, glued, "x" * 1_000_000])
    assert got[0] == ["a@b.com"]
    assert got[1] == []
    assert got[2] == [glued]
    assert got[3] == []
    assert time.perf_counter() - start < 30


alphabet = st.sampled_from(list("ab1.-_%+@ \\nZ") + ["co", "org", ".io"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(alphabet, max_size=30).map("".join), min_size=1, max_size=20))
def test_scan_pattern_matches_plain_pattern(spark, texts):
    want = {i: re.findall(EMAIL_PATTERN, t) for i, t in enumerate(texts)}
    assert _spark_matches(spark, texts) == want


def _b64url(obj) -> str:
    raw = json.dumps(obj).encode() if not isinstance(obj, bytes) else obj
    return base64.urlsafe_b64encode(raw).decode().rstrip("=")


def expected_claim(token, claim="contactId"):
    """Plain-Python reading of a token claim, used to check the Spark expression."""
    if token is None:
        return None
    if re.search(r"%(?![0-9A-Fa-f]{2})", token):
        return None
    try:
        decoded = urllib.parse.unquote(token, errors="strict")
        parts = decoded.split(".")
        if len(parts) < 2:
            return None
        payload = parts[1]
        if len(payload) % 4 == 1:
            return None
        raw = base64.urlsafe_b64decode(payload + "=" * (-len(payload) % 4))
        obj = json.loads(raw.decode("utf-8"))
    except Exception:
        return None
    if not isinstance(obj, dict) or claim not in obj:
        return None
    return obj[claim] if isinstance(obj[claim], str) else None


# Made-up tokens for the test; none is a real credential.
TOKENS = [
    "e30.eyJjb250YWN0SWQiOiJhbm4iLCJuIjoiPz8_Pj4-In0.sig",
    "junk", "e30.e30.s", "", "undefined", None,
    "e30." + _b64url({"contactId": "CORP\\Bo"}) + ".x",
    urllib.parse.quote("e30." + _b64url({"contactId": "cy"}) + ".x", safe=""),
    "e30." + _b64url({"other": 1}) + ".x",
    "e30.%zz.x",
    "e30." + _b64url(b"\xff\xfe{}") + ".x",
    "e30." + _b64url({"contactId": "élève"}) + ".x",
    "e30." + _b64url(b'\r\n\t {"contactId": "di"} \n') + ".x",
    "e30." + _b64url(b'{"contactId": "ed"} more') + ".x",
    "e30." + _b64url(b'{"contactId": "ed"}] more') + ".x",
    "e30." + _b64url({"contactId": {"name": "flo"}}) + ".x",
    "e30." + _b64url({"contactId": 5}) + ".x",
    "e30." + _b64url({"contactId": "5"}) + ".x",
    "e30." + _b64url(["contactId"]) + ".x",
]


def test_token_claim_made_up_tokens(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TOKENS)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", token_claim("t").alias("c")).collect()}
    assert got == {i: expected_claim(t) for i, t in enumerate(TOKENS)}
    assert got[0] == "ann" and got[1] is None and got[2] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_token_claim_matches_plain_python_on_tables(spark, folder):
    logins = Tables(spark, f"{data_root()}/{folder}").login_activity
    rows = logins.select("token", token_claim("token").alias("c")).distinct().collect()
    bad = [(r.token, r.c, expected_claim(r.token)) for r in rows if r.c != expected_claim(r.token)]
    assert not bad, bad[:5]
