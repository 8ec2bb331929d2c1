"""Gold star schema: dimensions and facts projected from Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.calendar import date_key, month_key, whole_days
from emporium.plans import silver
from emporium.sources.tables import read_raw

DIM_CUSTOMERS_COLUMNS = silver.CUSTOMERS_COLUMNS
DIM_PRODUCTS_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_category_name_english",
    *silver.PRODUCT_NUMBERS,
)
DIM_SELLERS_COLUMNS = silver.SELLERS_COLUMNS
DIM_DATE_COLUMNS = ("date", "date_id", "year", "month", "day", "quarter", "year_month")
FACT_ORDERS_COLUMNS = (*silver.ORDERS_COLUMNS, "purchase_date_id")
FACT_ORDER_ITEMS_COLUMNS = (*silver.ORDER_ITEMS_COLUMNS, "total_item_value")
FACT_PAYMENTS_COLUMNS = silver.PAYMENTS_COLUMNS
FACT_REVIEWS_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
)
FACT_DELIVERY_COLUMNS = (
    "order_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_days",
    "estimated_delivery_days",
    "is_late_delivery",
)


def late_flag(delivered: str = "order_delivered_customer_date",
              estimated: str = "order_estimated_delivery_date"):
    """Delivered strictly after the estimate; false when either timestamp is missing."""
    return F.coalesce(F.col(delivered) > F.col(estimated), F.lit(False))


def dim_customers_from(customers: DataFrame) -> DataFrame:
    return customers.select(*DIM_CUSTOMERS_COLUMNS)


def dim_products_from(products: DataFrame) -> DataFrame:
    """Products with the English category; without it when the input lacks one."""
    cols = [c for c in DIM_PRODUCTS_COLUMNS if c in products.columns]
    return products.select(*cols)


def dim_sellers_from(sellers: DataFrame) -> DataFrame:
    return sellers.select(*DIM_SELLERS_COLUMNS)


def dim_date_from(orders: DataFrame) -> DataFrame:
    """One row per calendar day with a purchase; days without one are not filled."""
    days = (
        orders.select(F.to_date("order_purchase_timestamp").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return days.select(
        "date",
        date_key("date").alias("date_id"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
        month_key("date").alias("year_month"),
    )


def fact_orders_from(orders: DataFrame, *, with_year: bool = False) -> DataFrame:
    """Order columns plus the purchase day key (and optionally the purchase year)."""
    cols = [*silver.ORDERS_COLUMNS, date_key("order_purchase_timestamp").alias("purchase_date_id")]
    if with_year:
        cols.append(F.year("order_purchase_timestamp").alias("purchase_year"))
    return orders.select(*cols)


def fact_order_items_from(items: DataFrame) -> DataFrame:
    """Order lines plus total_item_value = price + freight (null when either is)."""
    return items.select(
        *silver.ORDER_ITEMS_COLUMNS,
        (F.col("price") + F.col("freight_value")).cast("decimal(18,2)").alias("total_item_value"),
    )


def fact_payments_from(payments: DataFrame) -> DataFrame:
    return payments.select(*FACT_PAYMENTS_COLUMNS)


def fact_reviews_from(reviews: DataFrame) -> DataFrame:
    return reviews.select(*FACT_REVIEWS_COLUMNS)


def fact_delivery_from(orders: DataFrame) -> DataFrame:
    """Per order: whole days to delivery and to the estimate, and the late flag."""
    return orders.select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias(
            "delivery_days"
        ),
        whole_days("order_purchase_timestamp", "order_estimated_delivery_date").alias(
            "estimated_delivery_days"
        ),
        late_flag().alias("is_late_delivery"),
    )


def with_purchase_month(orders: DataFrame) -> DataFrame:
    """order_id and the purchase month (yyyy-MM) of orders that have one."""
    return orders.select(
        "order_id", month_key("order_purchase_timestamp").alias("year_month")
    ).where(F.col("year_month").isNotNull())


# --- Gold facts straight from a folder of raw exports -------------------------------


def gold_orders(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_orders(read_raw(spark, folder, "purchases"))


def gold_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return fact_order_items_from(
        silver.clean_order_items(read_raw(spark, folder, "order_items", positions=False))
    )


def gold_payments(spark: SparkSession, folder: str) -> DataFrame:
    return fact_payments_from(
        silver.clean_payments(read_raw(spark, folder, "order_payments", positions=False))
    )


def gold_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return fact_reviews_from(silver.clean_reviews(read_raw(spark, folder, "order_reviews")))


def gold_customers(spark: SparkSession, folder: str) -> DataFrame:
    return dim_customers_from(silver.clean_customers(read_raw(spark, folder, "customers")))


def gold_products(spark: SparkSession, folder: str) -> DataFrame:
    return dim_products_from(
        silver.clean_products(
            read_raw(spark, folder, "products"), read_raw(spark, folder, "category_translation")
        )
    )


def gold_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return dim_sellers_from(silver.clean_sellers(read_raw(spark, folder, "sellers")))


# --- queries ---------------------------------------------------------------------


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: one row per customer id."""
    return gold_customers(spark, folder)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with source and English category and seven size figures."""
    return gold_products(spark, folder)


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: one row per seller id."""
    return gold_sellers(spark, folder)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over the days on which at least one order was bought."""
    return dim_date_from(gold_orders(spark, folder))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact: cleaned orders plus the purchase day key."""
    return fact_orders_from(gold_orders(spark, folder))


def fact_orders_with_year(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact plus the purchase year."""
    return fact_orders_from(gold_orders(spark, folder), with_year=True)


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order line fact with the line's total value."""
    return gold_order_items(spark, folder)


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment fact: every payment row, cleaned."""
    return gold_payments(spark, folder)


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review fact: one row per (review, order)."""
    return gold_reviews(spark, folder)


def fact_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery fact: whole days to delivery and estimate, and the late flag."""
    return fact_delivery_from(gold_orders(spark, folder))


# --- cross-check SQL-----------------------------------------------------------------

DIM_CUSTOMERS_SQL = silver.SILVER_CUSTOMERS_FROM

DIM_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name, product_category_name_english, product_name_lenght,
  product_description_lenght, product_photos_qty, product_weight_g, product_length_cm,
  product_height_cm, product_width_cm
FROM ({silver.SILVER_PRODUCTS_FROM})"""

DIM_SELLERS_SQL = silver.SILVER_SELLERS_FROM

DIM_DATE_SQL = f"""
SELECT d AS date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(year(d) AS INTEGER) AS year,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  CAST(quarter(d) AS INTEGER) AS quarter, strftime(d, '%Y-%m') AS year_month
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM ({silver.SILVER_ORDERS_FROM})
      WHERE order_purchase_timestamp IS NOT NULL)"""

FACT_ORDERS_SQL = f"""
SELECT *, CAST(strftime(order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS purchase_date_id
FROM ({silver.SILVER_ORDERS_FROM})"""

FACT_ORDERS_WITH_YEAR_SQL = f"""
SELECT *, CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year FROM ({FACT_ORDERS_SQL})"""

FACT_ORDER_ITEMS_SQL = f"""
SELECT *, price + freight_value AS total_item_value FROM ({silver.SILVER_ORDER_ITEMS_FROM})"""

FACT_PAYMENTS_SQL = silver.SILVER_PAYMENTS_FROM

FACT_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
FROM ({silver.SILVER_REVIEWS_FROM})"""

_DAYS = "CAST(floor(date_diff('microsecond', {a}, {b}) / 86400000000.0) AS INTEGER)"

FACT_DELIVERY_SQL = f"""
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
  {_DAYS.format(a='order_purchase_timestamp', b='order_delivered_customer_date')} AS delivery_days,
  {_DAYS.format(a='order_purchase_timestamp', b='order_estimated_delivery_date')} AS estimated_delivery_days,
  coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late_delivery
FROM ({silver.SILVER_ORDERS_FROM})"""
