"""Single cleaning operators applied to one raw export, and Bronze lineage.

These expose each step of the Silver recipes on its own: parsing, label
normalisation, whole-row and first-row deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import (
    coerce_numbers as coerce_numbers_op,
    coerce_timestamps as coerce_timestamps_op,
    drop_identical_rows,
    keep_first_per_key,
    normalize_lower as normalize_lower_op,
    normalize_upper as normalize_upper_op,
)
from emporium.plans import silver
from emporium.plans import sql_text as q
from emporium.sources.bronze import run_time_text, with_lineage
from emporium.sources.tables import RAW_COLUMNS, read_raw


def coerce_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The five order timestamp columns parsed; every row kept."""
    raw = read_raw(spark, folder, "purchases", positions=False)
    return coerce_timestamps_op(raw, silver.ORDER_TIMESTAMPS)


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Line number, price and freight of order lines parsed; every row kept."""
    raw = read_raw(spark, folder, "order_items", positions=False)
    return coerce_numbers_op(
        raw, {"order_item_id": "int", "price": "money", "freight_value": "money"}
    )


def normalize_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Customer city names trimmed and lower-cased; every row kept."""
    return normalize_lower_op(read_raw(spark, folder, "customers", positions=False), ["customer_city"])


def normalize_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Customer state codes trimmed and upper-cased; every row kept."""
    return normalize_upper_op(read_raw(spark, folder, "customers", positions=False), ["customer_state"])


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with rows identical in every column kept once."""
    return drop_identical_rows(read_raw(spark, folder, "order_items", positions=False))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first row of each order id, in table order."""
    first = keep_first_per_key(read_raw(spark, folder, "purchases"), ["order_id"])
    return first.select(*RAW_COLUMNS["purchases"])


def bronze_lineage(spark: SparkSession, folder: str, run_time: str | None = None) -> DataFrame:
    """Orders as landed: text columns, source file base name and the run's ingestion time."""
    raw = read_raw(spark, folder, "purchases")
    landed = with_lineage(raw, run_time or run_time_text())
    return landed.select(*RAW_COLUMNS["purchases"], "_source_file", "_ingestion_time_utc")


# --- cross-check SQL-----------------------------------------------------------------

_TS = ", ".join(f"{q.ts(c)} AS {c}" for c in silver.ORDER_TIMESTAMPS)
COERCE_TIMESTAMPS_SQL = f"SELECT order_id, customer_id, order_status, {_TS} FROM purchases"

COERCE_NUMBERS_SQL = f"""
SELECT order_id, {q.whole('order_item_id')} AS order_item_id, product_id, seller_id, shipping_limit_date,
  {q.money('price')} AS price, {q.money('freight_value')} AS freight_value
FROM order_items"""

NORMALIZE_LOWER_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, {q.lower('customer_city')} AS customer_city,
  customer_state FROM customers"""

NORMALIZE_UPPER_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
  {q.upper('customer_state')} AS customer_state FROM customers"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM order_items"

DEDUP_KEEP_FIRST_SQL = f"SELECT * FROM {q.first_rows('purchases', 'order_id')}"
