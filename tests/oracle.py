"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.sql import TABLES

EPOCH = dt.datetime(1970, 1, 1)
EPOCH_UTC = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        base = EPOCH_UTC if v.tzinfo else EPOCH
        return ("ts", (v - base) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    names = df.columns
    rows = df.select(*cols).collect()
    out = Counter()
    for r in rows:
        vals = []
        for f, v in zip(df.schema.fields, r):
            vals.append(("ts", v) if isinstance(f.dataType, T.TimestampType) and v is not None else _norm(v))
        out[tuple(vals)] += 1
    return names, out


def duckdb_rows(data_dir: str, sql: str, names: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    missing = [n for n in names if n not in cols]
    assert not missing, f"expected-result SQL lacks columns {missing}"
    idx = [cols.index(n) for n in names]
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(r[i]) for i in idx)] += 1
    return out


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    names, got = spark_rows(df)
    want = duckdb_rows(data_dir, sql, names)
    extra = got - want
    lacking = want - got
    assert not extra and not lacking, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"unexpected e.g. {list(extra)[:3]}; missing e.g. {list(lacking)[:3]}"
    )
