"""Order-aware comparison of a Spark result with a DuckDB result of the same SQL tables."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["campaign_feed", "engagement_events", "campaign_snapshot_base", "user_state_base", "run_log"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.sql(sql)
    return result.columns, [tuple(r) for r in result.fetchall()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, ordered: bool):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_sort_key)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False):
    columns, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == list(columns), (spark_df.columns, columns)
    got = normalise(spark_df.collect(), ordered)
    want = normalise(expected, ordered)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
