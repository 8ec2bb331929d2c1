"""DuckDB spellings of the cleaning rules, for the cross-check SQL kept beside each query.

The cross-check SQL states what a query returns over the raw tables registered
as views under their own names; tests run it in DuckDB and compare with the
Spark result. These helpers spell the shared cleaning rules once.
"""

from __future__ import annotations

from emporium.functions.parse import NUMBER_PATTERN, TIMESTAMP_PATTERN
from emporium.functions.text import WHITESPACE

WS_SQL = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def strip(x: str) -> str:
    return f"trim({x}, {WS_SQL})"


def lower(x: str) -> str:
    return f"lower({strip(x)})"


def upper(x: str) -> str:
    return f"upper({strip(x)})"


def _checked(x: str, pattern: str, cast: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{pattern.strip('^$')}') THEN TRY_CAST({s} AS {cast}) END)"


def ts(x: str) -> str:
    return _checked(x, TIMESTAMP_PATTERN, "TIMESTAMP")


def money(x: str) -> str:
    return _checked(x, NUMBER_PATTERN, "DECIMAL(18,2)")


def double(x: str) -> str:
    return _checked(x, NUMBER_PATTERN, "DOUBLE")


def whole(x: str, cast: str = "INTEGER", bound: str = "2147483647") -> str:
    d = double(x)
    return f"(CASE WHEN {d} = floor({d}) AND abs({d}) <= {bound} THEN CAST({d} AS {cast}) END)"


def bigint(x: str) -> str:
    return whole(x, "BIGINT", "9007199254740992")


def first_rows(table: str, keys: str) -> str:
    """Rows of ``table`` that come first in table order for each value of ``keys``."""
    return (
        f"(SELECT * EXCLUDE (_ord, _rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY _ord) AS _rn FROM (SELECT *, row_number() OVER () AS _ord "
        f"FROM {table})) WHERE _rn = 1)"
    )


def round2(num: str, den: str, times: int = 1) -> str:
    """``times * num / den`` rounded half away from zero to cents, from exact integers."""
    p = f"CAST(round(CAST({num} AS DECIMAL(38,2)) * {100 * times}) AS HUGEINT)"
    q = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {q} > 0 THEN CAST(CAST(sign({p}) * ((2 * abs({p}) + {q}) // (2 * {q})) AS DOUBLE) / 100 "
        f"AS DECIMAL(18,2)) END)"
    )
