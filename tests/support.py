"""Helpers that compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

UPLOAD_TABLES = ("pub_rows", "author_blocks", "venue_id_blocks", "reference_blocks",
                 "publisher_blocks", "upload_files", "graph_triples")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per upload table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in UPLOAD_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalise(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df) -> Counter:
    return Counter(normalise(tuple(r)) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(normalise(tuple(r)) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result and the SQL result hold the same multiset of rows."""
    got, want = spark_rows(df), sql_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
