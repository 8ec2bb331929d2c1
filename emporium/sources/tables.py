"""Raw marketplace tables and their table order.

The exports deliver every column as text. Row order matters ("keep the first
row of each key"), and on a cluster the order in which splits reach tasks is
not file order, so each row carries its position in its source file as three
lineage columns: the file's base name, the byte offset of the split it was
read from, and a position inside that split. Sorting on them gives table order
independently of partitioning and of task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the nine raw exports, in export order, keyed by raw table name.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "purchases": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "category_translation": ("product_category_name", "product_category_name_english"),
}

# Bronze (and Silver) table name of each raw export.
BRONZE_NAMES: dict[str, str] = {
    "customers": "customers",
    "geolocation": "geolocation",
    "purchases": "orders",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "products": "products",
    "sellers": "sellers",
    "category_translation": "product_category_translation",
}

SOURCE_FILE = "_source_file"
SOURCE_OFFSET = "_source_offset"
SOURCE_ROW = "_source_row"
INGESTION_TIME = "_ingestion_time_utc"
ORDER_COLUMNS = (SOURCE_FILE, SOURCE_OFFSET, SOURCE_ROW)
LINEAGE_COLUMNS = (SOURCE_FILE, INGESTION_TIME, SOURCE_OFFSET, SOURCE_ROW)


class MissingColumnsError(ValueError):
    """A raw export lacks columns that every step after it relies on."""


def table_order() -> list[Column]:
    """Sort keys that put rows back in table order."""
    return [F.col(c) for c in ORDER_COLUMNS]


def with_parquet_position(df: DataFrame) -> DataFrame:
    """Add the position columns to a Parquet scan (row index within its file)."""
    return df.withColumns(
        {
            SOURCE_FILE: F.col("_metadata.file_name"),
            SOURCE_OFFSET: F.lit(0).cast("bigint"),
            SOURCE_ROW: F.col("_metadata.row_index"),
        }
    )


def with_text_position(df: DataFrame) -> DataFrame:
    """Add the position columns to a text-format scan (CSV).

    Text formats expose no row index; the split's start offset plus an id that
    grows within each task recovers file order, since one split is read by one
    task from its start.
    """
    return df.withColumns(
        {
            SOURCE_FILE: F.col("_metadata.file_name"),
            SOURCE_OFFSET: F.col("_metadata.file_block_start"),
            SOURCE_ROW: F.monotonically_increasing_id(),
        }
    )


def as_text(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Select the named columns, each cast to string, by header name."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_raw(
    spark: SparkSession, folder: str, name: str, *, positions: bool = True, fill_absent: bool = False
) -> DataFrame:
    """Read one raw export stored as Parquet at ``folder/name.parquet``.

    Columns come back as text in export order; with ``positions`` the three
    position columns follow. A column that the file lacks fails the read, or
    with ``fill_absent`` holds nulls.
    """
    columns = RAW_COLUMNS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    absent = [c for c in columns if c not in df.columns]
    if absent and not fill_absent:
        raise MissingColumnsError(f"{name} lacks the columns {absent}")
    df = df.withColumns({c: F.lit(None) for c in absent}) if absent else df
    if positions:
        df = with_parquet_position(df)
        return df.select(*[F.col(c).cast("string").alias(c) for c in columns], *ORDER_COLUMNS)
    return as_text(df, columns)


def data_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` that are not lineage or position columns."""
    return [c for c in df.columns if c not in LINEAGE_COLUMNS]
