"""Null-on-error parsing of exported text into typed values.

Each value is parsed on its own, so the result never depends on other rows.
Text is first trimmed of white space and checked against a strict pattern;
only then is it cast, which keeps Spark's lenient casts (``2017-1-5``,
``Infinity``, ``1d``) from accepting text the exports never mean as values.
For column names each parser is one SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import WHITESPACE, strip_sql

# Field values that CSV exports use for "no value"; they are read as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Decimal text with optional sign, point and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A timestamp written yyyy-MM-dd HH:mm:ss with an hour from 00 to 23.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

MONEY_TYPE = "decimal(18,2)"
# Text of a whole number, perhaps with a point and zeros, and text whose value needs computing.
WHOLE_PATTERN = r"^[+-]?[0-9]+([.]0*)?$"
SCALED_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*[eE][+-]?[0-9]+|[.][0-9]+([eE][+-]?[0-9]+)?)$"


def _checked_sql(name: str, pattern: str, cast: str) -> str:
    text = strip_sql(name)
    return f"CASE WHEN {text} RLIKE '{pattern}' THEN try_cast({text} AS {cast}) END"


def _whole_sql(text: str, cast: str) -> str:
    """A whole number of any size that the type holds, exact to the last digit; else null."""
    scaled = f"try_cast({text} AS DECIMAL(38,18))"
    return (
        f"CASE WHEN {text} RLIKE '{WHOLE_PATTERN}' THEN try_cast(substring_index({text}, '.', 1) AS {cast}) "
        f"WHEN {text} RLIKE '{SCALED_PATTERN}' AND {scaled} = floor({scaled}) THEN try_cast({scaled} AS {cast}) END"
    )


def _checked_col(c: Column, pattern: str, cast: str) -> Column:
    text = F.btrim(c, F.lit(WHITESPACE))
    return F.when(text.rlike(pattern), text).try_cast(cast)


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss``; impossible dates are null."""
    if isinstance(c, str):
        return F.expr(_checked_sql(c, TIMESTAMP_PATTERN, "TIMESTAMP_NTZ"))
    return _checked_col(c, TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_date(c: Column | str) -> Column:
    """Calendar date of a ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return F.to_date(parse_timestamp(c))


def parse_double(c: Column | str) -> Column:
    """Double from decimal text; NaN, infinity and other text are null."""
    if isinstance(c, str):
        return F.expr(_checked_sql(c, NUMBER_PATTERN, "DOUBLE"))
    return _checked_col(c, NUMBER_PATTERN, "double")


def _whole(c: Column | str, cast: str) -> Column:
    if isinstance(c, str):
        return F.expr(_whole_sql(strip_sql(c), cast))
    text = F.btrim(c, F.lit(WHITESPACE))
    scaled = F.when(text.rlike(SCALED_PATTERN), text).try_cast("decimal(38,18)")
    whole = F.when(text.rlike(WHOLE_PATTERN), F.substring_index(text, ".", 1)).try_cast(cast)
    return F.coalesce(whole, F.when(scaled == F.floor(scaled), scaled).try_cast(cast))


def parse_int(c: Column | str) -> Column:
    """Int from decimal text holding a whole value (``4.0`` and ``1e3`` qualify)."""
    return _whole(c, "int")


def parse_long(c: Column | str) -> Column:
    """Bigint from decimal text holding a whole value."""
    return _whole(c, "bigint")


def parse_money(c: Column | str) -> Column:
    """decimal(18,2) from decimal text, rounded half away from zero from the exact text."""
    if isinstance(c, str):
        return F.expr(_checked_sql(c, NUMBER_PATTERN, "DECIMAL(18,2)"))
    return _checked_col(c, NUMBER_PATTERN, MONEY_TYPE)
