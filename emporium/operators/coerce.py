"""Typed coercion and label normalisation over named columns.

Each operator takes a list of columns and skips those the table lacks, so one
cleaning recipe serves exports that carry extra or fewer columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from emporium.functions.parse import (
    parse_double,
    parse_int,
    parse_long,
    parse_money,
    parse_timestamp,
)
from emporium.functions.text import lower_clean, upper_clean

NUMBER_PARSERS: dict[str, Callable[[str], Column]] = {
    "int": parse_int,
    "bigint": parse_long,
    "double": parse_double,
    "money": parse_money,
}


def _apply(df: DataFrame, columns: Sequence[str], fn: Callable[[str], Column]) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: fn(c) for c in present}) if present else df


def coerce_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to zone-less timestamps; bad text is null."""
    return _apply(df, columns, parse_timestamp)


def coerce_numbers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse text columns to numbers; ``types`` maps a column to int, bigint, double or money."""
    present = {c: t for c, t in types.items() if c in df.columns}
    return df.withColumns({c: NUMBER_PARSERS[t](c) for c, t in present.items()}) if present else df


def normalize_lower(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim white space and lower-case the named label columns."""
    return _apply(df, columns, lower_clean)


def normalize_upper(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim white space and upper-case the named label columns."""
    return _apply(df, columns, upper_clean)
