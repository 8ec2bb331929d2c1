"""Column expressions shared by the cleaning, modelling and reporting steps."""

from emporium.functions.calendar import date_key, month_key, month_start, whole_days
from emporium.functions.parse import (
    NULL_TOKENS,
    parse_date,
    parse_double,
    parse_long,
    parse_int,
    parse_money,
    parse_timestamp,
)
from emporium.functions.rounding import ratio, round_ratio
from emporium.functions.text import WHITESPACE, lower_clean, strip_ws, upper_clean

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "date_key",
    "lower_clean",
    "month_key",
    "month_start",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_long",
    "parse_money",
    "parse_timestamp",
    "ratio",
    "round_ratio",
    "strip_ws",
    "upper_clean",
    "whole_days",
]
