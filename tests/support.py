"""Shared test helpers: a local session, DuckDB views over a table folder, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import time
from collections import Counter

import duckdb
from pyspark.sql import Row, SparkSession

# Collected timestamps become naive datetimes in the process's zone; pin it to UTC, the zone
# the sessions and the reference SQL use.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def local_spark() -> SparkSession:
    return (
        SparkSession.builder.master("local[4]")
        .appName("tally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows) -> Counter:
    return Counter(_norm(r) for r in rows)


def assert_same_rows(actual_rows, expected_rows, label: str = "") -> None:
    a, e = normalized(actual_rows), normalized(expected_rows)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )


def assert_matches_sql(df, sql: str, tables_dir: str, label: str = "") -> None:
    expected = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, label)
