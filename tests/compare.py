"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
TABLES = ("change_events", "snapshot_docs", "org_history", "org_history_detail")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _numbers(x):
    if isinstance(x, float) and x.is_integer():
        return int(x)
    if isinstance(x, list):
        return [_numbers(e) for e in x]
    if isinstance(x, dict):
        return {k: _numbers(e) for k, e in x.items()}
    return x


def _json(v):
    if v is None:
        return None
    try:
        return json.dumps(_numbers(json.loads(v, parse_float=float)), sort_keys=True, ensure_ascii=False)
    except ValueError:
        return ("not json", v)


def norm(v, as_json=False):
    if as_json:
        if isinstance(v, dict):
            return tuple(sorted((k, _json(x)) for k, x in v.items()))
        return _json(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return ("micros", (v - _EPOCH) // dt.timedelta(microseconds=1))
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(norm(r[c], c in json_cols) for c in cols))
    return cols, out


def duck_rows(folder, sql, json_cols=()):
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v, c in json_cols) for c, v in zip(cols, row)) for row in cur.fetchall()]


def utc_naive(df):
    """Zoned Spark timestamps as epoch microseconds, which need no zone to compare."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            exprs.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def assert_same(df, folder, sql, json_cols=()):
    s_cols, s = spark_rows(utc_naive(df), json_cols)
    d_cols, d = duck_rows(folder, sql, json_cols)
    assert s_cols == d_cols, (s_cols, d_cols)
    d = [tuple(_ts_text(x) for x in r) for r in d]
    s = [tuple(_ts_text(x) for x in r) for r in s]
    micros = {i for r in d for i, x in enumerate(r) if isinstance(x, tuple) and x[:1] == ("micros",)}
    s = [tuple(("micros", x) if i in micros and isinstance(x, int) else x for i, x in enumerate(r)) for r in s]
    cs, cd = Counter(s), Counter(d)
    missing, extra = cd - cs, cs - cd
    assert not missing and not extra, (
        f"{len(s)} spark rows, {len(d)} reference rows; "
        f"only in reference: {list(missing.items())[:3]}; only in spark: {list(extra.items())[:3]}")


def _ts_text(v):
    if isinstance(v, str) and len(v) >= 19 and v[4] == "-" and v[10] == "T":
        return v if "." in v else v + ".000000"
    return v
