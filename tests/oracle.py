"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = (
    "role_catalog", "accounts", "identity_roles", "login_activity", "content_items",
    "survey_responses", "response_answers", "survey_exports", "invitation_campaigns",
    "invitation_recipients", "api_outcomes", "address_opt_outs", "documents",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def rows_of_spark(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return cols, sorted(out, key=_key)


def rows_of_duck(con, sql, cols, json_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    assert list(names) == list(cols), f"columns differ: {names} vs {cols}"
    out = []
    for r in rel.fetchall():
        vals = []
        for c, v in zip(names, r):
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_matches(df, tables_dir, sql, json_cols=()):
    cols, got = rows_of_spark(df, json_cols)
    want = rows_of_duck(duck(tables_dir), sql, cols, json_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n duckdb {w}"
