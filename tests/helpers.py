"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from emporium.sources.tables import RAW_COLUMNS


def data_dir(scale: str) -> str:
    """Folder of one scale of the sample tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every raw table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in RAW_COLUMNS:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (5, "nan")
        return (2, round(v, 6))
    if isinstance(v, (int, Decimal)):
        return (2, round(float(v), 6)) if isinstance(v, Decimal) and v != v.to_integral_value() else (2, float(v) if abs(v) < 2**53 else v)
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n oracle {w}"
