"""Readers, sinks, the loader and the streaming jobs, on files the tests write."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.schemas import TABLE_SCHEMAS
from custodian.sources import write_snapshot
from custodian.sources.exports import read_exports
from custodian.sources.loader import SchemaMismatch, check_schema, load_governance_tables
from custodian.sources.pages import read_child_items, read_paged_items
from custodian.sources.sinks import read_text
from custodian.streaming import jobs as J
from custodian.streaming.sinks import UpsertLog

ITEM = T.StructType([T.StructField("id", T.LongType()), T.StructField("created_date", T.TimestampNTZType())])


def _page(root, page, ids, survey=None):
    folder = f"{root}/survey_id={survey}/page={page}" if survey is not None else f"{root}/page={page}"
    os.makedirs(folder, exist_ok=True)
    items = [{"id": i, "created_date": "2024-01-02T03:04:05.123456"} for i in ids]
    with open(f"{folder}/part.json", "w") as fh:
        json.dump({"items": items}, fh, indent=2)


def test_paged_items_stop_at_first_empty_page(spark, scratch):
    root = f"{scratch}/pages"
    _page(root, 1, range(10))
    _page(root, 2, range(10, 13))
    _page(root, 3, [])
    _page(root, 4, range(100, 105))
    got = read_paged_items(spark, root, ITEM)
    assert got.count() == 13
    assert got.first().created_date == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)


def test_paged_items_order_by_number(spark, scratch):
    root = f"{scratch}/pages"
    for p in range(1, 11):
        _page(root, p, [p])
    _page(root, 11, [])
    assert sorted(r.page for r in read_paged_items(spark, root, ITEM).collect()) == list(range(1, 11))


def test_malformed_page_fails(spark, scratch):
    root = f"{scratch}/pages"
    _page(root, 1, [1])
    os.makedirs(f"{root}/page=2")
    with open(f"{root}/page=2/part.json", "w") as fh:
        fh.write('{"items": [ {"id": 1,')
    with pytest.raises(Exception):
        read_paged_items(spark, root, ITEM).collect()


def test_saved_error_reply_does_not_end_the_pages(spark, scratch):
    root = f"{scratch}/pages"
    _page(root, 1, [1])
    os.makedirs(f"{root}/page=2")
    with open(f"{root}/page=2/part.json", "w") as fh:
        json.dump({"message": "made-up error"}, fh)
    _page(root, 3, [3])
    with pytest.raises(Exception, match="no items in page 2"):
        read_paged_items(spark, root, ITEM).collect()


def test_child_items_stop_per_survey(spark, scratch):
    root = f"{scratch}/children"
    _page(root, 1, [1, 2], survey=10)
    _page(root, 2, [], survey=10)
    _page(root, 3, [99], survey=10)
    _page(root, 1, [], survey=20)
    _page(root, 2, [98], survey=20)
    _page(root, 1, [5], survey=30)
    parents = spark.createDataFrame([(10,), (20,)], "survey_id long")
    got = sorted((r.survey_id, r.id) for r in read_child_items(spark, root, parents, ITEM).collect())
    assert got == [(10, 1), (10, 2)]


def test_page_numbers_come_from_the_innermost_folders(spark, scratch):
    root = f"{scratch}/survey_id=5/page=9"
    _page(root, 1, [1], survey=-3)
    _page(root, 2, [], survey=-3)
    _page(root, 1, [2], survey="__HIVE_DEFAULT_PARTITION__")
    parents = spark.createDataFrame([(-3,), (5,)], "survey_id long")
    assert [tuple(r)[:2] for r in read_child_items(spark, root, parents, ITEM).collect()] == [(-3, 1)]


def test_files_beside_the_page_folders_are_not_read(spark, scratch):
    _page(scratch, 1, [1])
    _page(scratch, 2, [])
    with open(f"{scratch}/index.txt", "w") as fh:
        fh.write("not a page")
    assert [r.id for r in read_paged_items(spark, scratch, ITEM).collect()] == [1]


def test_page_file_outside_its_page_folder_fails(spark, scratch):
    _page(scratch, 1, [1], survey=10)
    with open(f"{scratch}/survey_id=10/part.json", "w") as fh:
        json.dump({"items": []}, fh)
    with pytest.raises(Exception):
        read_child_items(spark, scratch, spark.createDataFrame([(10,)], "survey_id long"), ITEM).collect()


def test_exports_read_whole_files(spark, scratch):
    # Made-up export texts with CRLF line ends, quotes, escapes and Unicode.
    texts = {7: 'a,b\r\n"x@y.io","{\\"k\\":\\"v\\n\\"}"\r\nÉlan,✓\r\n', 12: "only one line"}
    for sid, text in texts.items():
        os.makedirs(f"{scratch}/exports/survey_id={sid}")
        with open(f"{scratch}/exports/survey_id={sid}/export.csv", "wb") as fh:
            fh.write(text.encode("utf-8"))
    got = {r.survey_id: r.content for r in read_exports(spark, f"{scratch}/exports").collect()}
    assert got == texts


def test_snapshot_refuses_existing_path(spark, scratch):
    df = spark.range(3)
    write_snapshot(df, f"{scratch}/snap")
    with pytest.raises(Exception):
        write_snapshot(df, f"{scratch}/snap")


def test_loader_counts_and_schema_check(spark, scratch):
    src = f"{scratch}/tables"
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (3, "e")]
    spark.createDataFrame(rows, TABLE_SCHEMAS["role_catalog"]).coalesce(1).write.parquet(f"{src}/role_catalog.parquet")
    report = load_governance_tables(spark, src, f"{scratch}/out", ["role_catalog"]).first()
    assert (report.n_rows, report.n_repeated, report.n_null_key, report.n_key_conflicts, report.n_accepted) == \
        (7, 2, 2, 2, 2)
    assert spark.read.parquet(f"{scratch}/out/role_catalog.parquet").count() == 2
    reasons = {r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine/role_catalog").collect()}
    assert reasons == {"repeated", "null_key", "key_conflict"}
    spark.createDataFrame([(1, "a")], "role_id long, role_name string").write.parquet(f"{src}/bad.parquet")
    with pytest.raises(SchemaMismatch):
        check_schema(spark, f"{src}/bad.parquet", TABLE_SCHEMAS["role_catalog"])


def _responses(spark, rows):
    schema = TABLE_SCHEMAS["survey_responses"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _flat_file(df, path):
    """One Parquet file directly in the incoming folder, as a producer drops it."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "timestamp_ntz": pa.timestamp("us")}
    schema = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in df.schema.fields])
    pq.write_table(pa.Table.from_pandas(df.toPandas(), schema=schema, preserve_index=False), path)


def _d(s):
    return dt.datetime.fromisoformat(s)


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    incoming, out = f"{scratch}/incoming", f"{scratch}/out"
    os.makedirs(incoming)
    batches = [
        [dict(response_id=1, survey_id=1, last_edit=_d("2022-01-01")),
         dict(response_id=2, survey_id=1, last_edit=_d("2024-01-01"))],
        [dict(response_id=1, survey_id=1, last_edit=_d("2022-01-01")),
         dict(response_id=3, survey_id=2, last_edit=_d("2021-01-01"), deleted=False)],
        # A late, old row and a deleted one.
        [dict(response_id=4, survey_id=1, last_edit=_d("2019-01-01")),
         dict(response_id=5, survey_id=2, last_edit=_d("2019-01-01"), deleted=True)],
    ]
    cutoff = "2023-01-01 00:00:00"

    def drop(i):
        _flat_file(_responses(spark, batches[i]), f"{incoming}/batch{i}.parquet")

    def run():
        src = J.read_stream(spark, incoming, "survey_responses", "*.parquet")
        q1 = J.start_stale_responses(spark, src, f"{out}/stale", cutoff)
        q1.awaitTermination()
        src = J.read_stream(spark, incoming, "survey_responses", "*.parquet")
        q2 = J.start_retention_counts(spark, src, f"{out}/counts", cutoff)
        q2.awaitTermination()

    drop(0)
    run()
    drop(1)
    drop(2)
    run()
    run()
    stale = sorted(r.response_id for r in spark.read.parquet(f"{out}/stale/table").collect())
    assert stale == [1, 3, 4]
    counts = {r.survey_id: r.n_stale for r in UpsertLog(spark, f"{out}/counts/table", ["survey_id"]).read().collect()}
    assert counts == {1: 2, 2: 1}


def test_upsert_log_skips_committed_batches(spark, scratch):
    log = UpsertLog(spark, f"{scratch}/log", ["k"])
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    log.write_batch(spark.createDataFrame([("a", 99)], "k string, v int"), 1)
    assert {r.k: r.v for r in log.read().collect()} == {"a": 2, "b": 1}
    log.compact()
    log.write_batch(spark.createDataFrame([("b", 3)], "k string, v int"), 2)
    assert {r.k: r.v for r in log.read().collect()} == {"a": 2, "b": 3}
    assert len(log._parts()) == 2


def test_long_streams_keep_few_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr("custodian.streaming.sinks.PARTS", 3)
    log = UpsertLog(spark, f"{scratch}/log", ["k"])
    for batch in range(9):
        log.write_batch(spark.createDataFrame([("a", batch), (f"b{batch}", batch)], "k string, v int"), batch)
        assert len(log._parts()) <= 3
    assert {r.k: r.v for r in log.read().collect()} == {"a": 8} | {f"b{i}": i for i in range(9)}


def test_stream_latest_login_never_lowers(spark, scratch):
    incoming = f"{scratch}/logins"
    schema = TABLE_SCHEMAS["login_activity"]
    os.makedirs(incoming)
    _flat_file(spark.createDataFrame([("ann", _d("2024-05-01"), None)], schema), f"{incoming}/a.parquet")
    _flat_file(spark.createDataFrame([("ANN ", _d("2020-01-01"), None), (None, _d("2025-01-01"), None)],
                                     schema), f"{incoming}/b.parquet")
    src = J.read_stream(spark, incoming, "login_activity", "*.parquet")
    J.start_latest_login(spark, src, f"{scratch}/out").awaitTermination()
    got = UpsertLog(spark, f"{scratch}/out/table", ["identity_key"]).read().collect()
    assert [(r.identity_key, r.last_login) for r in got] == [("ann", _d("2024-05-01"))]


def test_writing_job_reruns_after_a_stop_and_refuses_a_finished_output(spark, scratch):
    from custodian.plans.retention import expire_responses
    from custodian.sources.runs import completed_path
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    out = f"{scratch}/expiry"
    # A stopped earlier attempt: outputs without a completion marker.
    spark.range(1).write.parquet(f"{out}/attempt-stopped/survey_responses.parquet")
    first = expire_responses(spark, tables, out_dir=out)
    assert first.count() == spark.read.parquet(f"{tables}/survey_responses.parquet").count()
    assert completed_path(spark, out) != f"{out}/attempt-stopped"
    with pytest.raises(FileExistsError):
        expire_responses(spark, tables, out_dir=out)
    # Expiring the output again changes nothing and affects no response.
    second = expire_responses(spark, completed_path(spark, out), out_dir=f"{scratch}/again_out")
    assert sorted(map(tuple, second.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
    marker = json.loads(read_text(spark, f"{scratch}/again_out/_complete"))
    assert marker["affected_responses"] == "0"


def test_jobs_run_on_the_tables_of_earlier_jobs(spark, scratch):
    from custodian.plans import content, loading, retention, roles
    from custodian.sources.runs import completed_path
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    loading.load_governance_tables(spark, tables, out_dir=f"{scratch}/loaded")
    loaded = completed_path(spark, f"{scratch}/loaded")
    content.purge_content(spark, loaded, out_dir=f"{scratch}/purged")
    purged = [completed_path(spark, f"{scratch}/purged"), loaded]
    retention.expire_responses(spark, purged, out_dir=f"{scratch}/expired")
    latest = [completed_path(spark, f"{scratch}/expired"), *purged]
    assert retention.answers_of_stale_responses(spark, latest).count() == 0
    assert content.content_purge_plan(spark, latest).filter("mode = 'hard'").count() == 0
    first = roles.reassign_roles(spark, latest, out_dir=f"{scratch}/roles")
    again = roles.reassign_roles(spark, [completed_path(spark, f"{scratch}/roles"), *latest])
    assert first.count() > 0 and first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_stream_request_status_and_email_scan_across_restarts(spark, scratch):
    outcomes_in, exports_in = f"{scratch}/outcomes", f"{scratch}/exports"
    os.makedirs(outcomes_in)
    os.makedirs(exports_in)
    o_schema, e_schema = TABLE_SCHEMAS["api_outcomes"], TABLE_SCHEMAS["survey_exports"]
    k = "DELETE /api/v1/reports/1"
    _flat_file(spark.createDataFrame([(k, _d("2024-01-02"), True, 204, None)], o_schema), f"{outcomes_in}/a.parquet")
    _flat_file(spark.createDataFrame([(1, _d("2024-01-01"), "x a@b.io y")], e_schema), f"{exports_in}/a.parquet")

    def run():
        J.start_request_status(spark, J.read_stream(spark, outcomes_in, "api_outcomes", "*.parquet"),
                               f"{scratch}/status").awaitTermination()
        J.start_email_scan(spark, J.read_stream(spark, exports_in, "survey_exports", "*.parquet"),
                           f"{scratch}/emails").awaitTermination()

    run()
    # An older failed reply arrives late, the newer reply is repeated, and a late export arrives.
    _flat_file(spark.createDataFrame([(k, _d("2024-01-01"), False, 500, "boom"), (k, _d("2024-01-02"), True, 204, None)],
                                     o_schema), f"{outcomes_in}/b.parquet")
    _flat_file(spark.createDataFrame([(2, _d("2020-01-01"), "c@d.org,c@d.org")], e_schema), f"{exports_in}/b.parquet")
    run()
    run()
    status = UpsertLog(spark, f"{scratch}/status/table", ["request_key"]).read().collect()
    assert [(r.request_key, r.attempts, r.last_attempt, r.status) for r in status] == [
        (k, 2, _d("2024-01-02"), "succeeded")]
    emails = sorted((r.survey_id, r.position, r.email) for r in spark.read.parquet(f"{scratch}/emails/table").collect())
    assert emails == [(1, 0, "a@b.io"), (2, 0, "c@d.org"), (2, 1, "c@d.org")]
