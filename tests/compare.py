"""Multiset comparison of Spark rows with DuckDB rows."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["rating_messages", "rating_file_lines", "title_lines", "rollup_store", "anomaly_messages"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = spark_df.collect()
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
        return
    g, e = normalise(got), normalise(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
