"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math

import duckdb

AREA_TABLES = ("states", "counties", "tracts", "landing_lines")


def norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normal_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def as_bag(rows) -> list[tuple]:
    return sorted(normal_rows(rows), key=sort_key)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per area table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in AREA_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def oracle(data_dir: str, sql: str) -> list[tuple]:
    return duck(data_dir).execute(sql).fetchall()
