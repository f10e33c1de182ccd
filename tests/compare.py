"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("staff_records", "staff_extract_lines", "audit_history", "audit_rules")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() or abs(v) > 2**53 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, list):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert got == expected, _diff(Counter(got), Counter(expected))
        return
    g, e = Counter(got), Counter(expected)
    assert g == e, _diff(g, e)


def _diff(g: Counter, e: Counter) -> str:
    extra = list((g - e).items())[:5]
    missing = list((e - g).items())[:5]
    return f"{sum(g.values())} vs {sum(e.values())} rows; extra {extra}; missing {missing}"
