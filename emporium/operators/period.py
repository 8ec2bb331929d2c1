"""Dashboard period: restrict facts to orders bought within a range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import month_start

DEFAULT_FROM = "2017-01"
DEFAULT_TO = "2018-08"


def _next_month(month: str) -> str:
    year, mon = (int(p) for p in month.split("-"))
    year, mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}"


def in_period(orders: DataFrame, start: str = DEFAULT_FROM, end: str = DEFAULT_TO) -> DataFrame:
    """Orders whose purchase month lies in ``[start, end]`` (``yyyy-MM``).

    The test is a range on the parsed timestamp, not on a formatted month, so
    it stays a plain comparison that Spark can push towards the scan.
    """
    ts = F.col("order_purchase_timestamp")
    return orders.where((ts >= month_start(start)) & (ts < month_start(_next_month(end))))


def restrict_to_period(fact: DataFrame, period_orders: DataFrame) -> DataFrame:
    """Rows of ``fact`` whose order is among ``period_orders`` (left semi join).

    Both sides are shuffled on a computed key, so that an order with very many rows can be split.
    """
    key = F.concat(F.lit("="), F.col("order_id"))
    wanted = period_orders.select(key.alias("_order_key"))
    return fact.withColumn("_order_key", key).join(wanted, "_order_key", "left_semi").drop("_order_key")
