"""Helpers to compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ("employee_events", "employee_events_sparse", "position_events", "raw_payloads", "envelope_configs",
          "reference_codes", "source_snapshots", "payroll_facts", "batch_manifests", "batch_checksums",
          "query_history")
AUDIT = {"inserted_datetime", "inserted_by", "updated_datetime", "updated_by"}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def spark_rows(df, columns: list[str]):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def compare(df, data_dir: str, sql: str, ignore=AUDIT):
    cols = [c for c in df.columns if c not in ignore]
    got = collections.Counter(spark_rows(df, cols))
    want = collections.Counter(duck_rows(data_dir, sql, cols))
    missing = want - got
    extra = got - want
    return cols, list(missing.elements())[:10], list(extra.elements())[:10], sum(want.values()), sum(got.values())
