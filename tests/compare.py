"""Result comparison between Spark DataFrames and DuckDB queries over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

from keelson.sources.schemas import SCHEMAS


def duckdb_views(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(base_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}')")
    return con


def _canon_json(v):
    if isinstance(v, dict):
        return {k: _canon_json(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon_json(x) for x in v]
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return round(float(v), 9)
    return v


def norm(v, json_col: bool = False):
    if v is None:
        return None
    if json_col:
        return json.dumps(_canon_json(json.loads(v)), sort_keys=True)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", str(decimal.Decimal(repr(round(v, 9))).normalize()))
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df, json_cols=()):
    cols = df.columns
    return [tuple(norm(r[c], c in json_cols) for c in cols) for r in df.collect()]


def rows_of_duckdb(con, sql, columns, json_cols=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i], columns[k] in json_cols) for k, i in enumerate(idx)) for r in res.fetchall()]


def assert_same_rows(actual, expected, limit: int = 10):
    key = repr
    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    if a != e:
        from collections import Counter

        ca, ce = Counter(a), Counter(e)
        extra = list((ca - ce).elements())[:limit]
        missing = list((ce - ca).elements())[:limit]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs oracle {len(e)}\n extra in spark: {extra}\n missing in spark: {missing}"
        )


def schema_sql_types() -> dict:
    return {k: v.simpleString() for k, v in SCHEMAS.items()}
