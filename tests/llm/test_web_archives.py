import base64
import hashlib
import io
import random
import struct

import zstandard

from custodian.llm import web_archives

SCHEMA = "page_id long, url string, html string, payload string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_return_from_archives(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "TRAINING_BYTES", 20_000)
    rng = random.Random(2)
    html = ["<p>" + " ".join(rng.choices(["one", "two", "drei", "é\r\n\r\n", "日本"], k=60)) for _ in range(300)]
    rows = [(i, f"http://made.up/{i}", h, "x") for i, h in enumerate(html)]
    rows += [(1000 + i, "http://made.up/a b\r\nWARC-Type: none", h, "x") for i, h in enumerate(["", None, html[3], html[3], "y" * 3_000_000])]
    rows += [(None, None, "without an id", "x"), (7, "u", html[7], "x")]
    archives = web_archives.write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch}/archives")
    got = web_archives.read_archives(archives).collect()
    assert [r for r in got if r.problem] == [] and len(got) == len(rows) == sum(r.n_records for r in archives.collect())
    payloads = [(h or "").encode() for _, _, h, _ in rows]
    latest = {p: max((i for (i, *_), q in zip(rows, payloads) if q == p and i is not None), default=None) for p in payloads}
    name = lambda i: f"urn:x-page:{'' if i is None else i}"
    wanted = [(name(i), len(p), digest(p), "response" if i == latest[p] else "revisit", None if i == latest[p] else name(latest[p]))
              for (i, *_), p in zip(rows, payloads)]
    assert sorted(map(repr, wanted)) == sorted(
        repr((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got)
    assert {r.record_id: bytes(r.payload) for r in got if r.payload is not None} == {
        name(i): p for (i, *_), p in zip(rows, payloads) if i == latest[p]}
    assert {r.record_type for r in web_archives.read_archives(web_archives.write_archives(
        spark.createDataFrame(rows[:300], SCHEMA).union(spark.createDataFrame(rows[:9], SCHEMA)).selectExpr(
            "page_id + monotonically_increasing_id() as page_id", "url", "html"), f"{scratch}/small", 10_000)).collect()} == {"response"}
    assert web_archives.read_archives(web_archives.write_archives(
        spark.createDataFrame([], SCHEMA), f"{scratch}/none")).collect() == []


def records(*changes):
    """A record of a made-up page, changed in some way."""
    whole = web_archives.record(1, "http://made.up/", b"payload of a page")
    return [whole.replace(*c, 1) for c in changes]


def test_damage_is_reported(spark):
    changed = records((b"", b""), (b"WARC/1.1", b"HTTP/1.1"), (b"WARC-Date", b"Date"), (b"page\r\n", b"pag\r\n"), (b" of a ", b" of b "))
    assert [web_archives.parse(r).get("problem") for r in changed] == [
        None, "no WARC header", "no warc-date", "wrong length", "wrong digest"]
    raw = zstandard.train_dictionary(2000, [web_archives.record(i, "u", b"p %d" % i * 9) for i in range(500)])
    packed = zstandard.ZstdCompressor().compress(raw.as_bytes())
    whole = struct.pack("<II", web_archives.DICTIONARY_FRAME, len(packed)) + packed + b"".join(
        zstandard.ZstdCompressor(dict_data=raw).compress(r) for r in changed)
    assert [data for _, data in web_archives.frames(io.BytesIO(whole))] == changed
    offsets = [at for at, _ in web_archives.frames(io.BytesIO(whole))]
    assert all(whole[at:at + 4] == b"\x28\xb5\x2f\xfd" for at in offsets)
    cut = list(web_archives.frames(io.BytesIO(whole[:-5])))
    assert [data for _, data in cut] == changed[:-1] + [None] and cut[-1][0] == offsets[-1]
    assert list(web_archives.frames(io.BytesIO(whole[:30]))) == [(0, None)]
    assert web_archives.parse(None)["problem"] == "damaged frame"
