"""Helpers that compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_NAMES = [
    "order_header", "order_detail", "product", "product_subcategory", "product_category",
    "sales_territory", "classify_reply", "kpi_history",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is not None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, (int, float)) else (True, "num", v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, rel: float = 1e-9, ordered: bool = False):
    """Multiset equality (or ordered equality) with a relative float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {len(a)} columns, expected {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, rel), f"row {i} column {j}: {x!r} != {y!r}\n{a}\n{e}"


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9, columns=None):
    if columns is not None:
        assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql), rel=rel)
