"""Comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TRACKER_TABLES = (
    "bug_reports",
    "bug_history",
    "word_lists",
    "report_feed",
    "tracker_files",
    "export_lines",
    "templates",
)


def normalise(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else normalise(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    return value


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TRACKER_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches(df, tables_dir: str, sql: str, digits: int = 9) -> None:
    """The Spark DataFrame and the DuckDB query give the same multiset of rows and the same columns."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = Counter(normalise(tuple(r), digits) for r in df.collect())
    want = Counter(normalise(tuple(r), digits) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
