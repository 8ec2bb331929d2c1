"""Silver: typed, cleaned and deduplicated tables.

Whole-row deduplication runs first, on the raw text, and keeps one copy of
identical rows; then labels are normalised and text is parsed. Key-based
deduplication keeps each key's first row in table order, whatever its other
columns hold; orders and reviews are parsed before it, since parsed times take
less room in the shuffle. Unlisted columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.functions.parse import parse_date, parse_int, parse_timestamp
from emporium.operators.coerce import (
    coerce_numbers,
    coerce_timestamps,
    normalize_lower,
    normalize_upper,
)
from emporium.operators.dedup import drop_identical_rows, keep_first_per_key
from emporium.plans import sql_text as q
from emporium.sources.tables import read_raw

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_NUMBERS = {
    "product_name_lenght": "int",
    "product_description_lenght": "int",
    "product_photos_qty": "int",
    "product_weight_g": "double",
    "product_length_cm": "double",
    "product_height_cm": "double",
    "product_width_cm": "double",
}

ORDERS_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS)
CUSTOMERS_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)
GEOLOCATION_COLUMNS = (
    "geolocation_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
    "geolocation_city",
    "geolocation_state",
)
ORDER_ITEMS_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)
PAYMENTS_COLUMNS = (
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
)
REVIEWS_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)
PRODUCTS_COLUMNS = ("product_id", "product_category_name", *PRODUCT_NUMBERS)
SELLERS_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
TRANSLATION_COLUMNS = ("product_category_name", "product_category_name_english")


# --- cleaning plans: DataFrame in, DataFrame out ---------------------------------


def clean_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id (first in table order); status lower-case; timestamps parsed."""
    typed = coerce_timestamps(normalize_lower(orders, ["order_status"]), ORDER_TIMESTAMPS)
    return keep_first_per_key(typed, ["order_id"])


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id; city lower-case, state upper-case, zip prefix a number."""
    first = keep_first_per_key(customers, ["customer_id"])
    first = coerce_numbers(first, {"customer_zip_code_prefix": "bigint"})
    return normalize_upper(normalize_lower(first, ["customer_city"]), ["customer_state"])


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    """Distinct raw rows; numeric zip and coordinates; city lower-case, state upper-case."""
    distinct = drop_identical_rows(geolocation)
    typed = coerce_numbers(
        distinct,
        {
            "geolocation_zip_code_prefix": "bigint",
            "geolocation_lat": "double",
            "geolocation_lng": "double",
        },
    )
    return normalize_upper(normalize_lower(typed, ["geolocation_city"]), ["geolocation_state"])


def clean_order_items(items: DataFrame) -> DataFrame:
    """Distinct raw rows; shipping limit parsed; line number int; price and freight money."""
    distinct = drop_identical_rows(items)
    typed = coerce_timestamps(distinct, ["shipping_limit_date"])
    return coerce_numbers(
        typed, {"order_item_id": "int", "price": "money", "freight_value": "money"}
    )


def clean_payments(payments: DataFrame, *, distinct: bool = False) -> DataFrame:
    """Every payment row (or one per distinct raw row); type lower-case; numbers parsed."""
    rows = drop_identical_rows(payments) if distinct else payments
    typed = coerce_numbers(
        rows,
        {"payment_sequential": "int", "payment_installments": "int", "payment_value": "money"},
    )
    return normalize_lower(typed, ["payment_type"])


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id); score int; two timestamps; comments untouched."""
    typed = coerce_timestamps(reviews, ["review_creation_date", "review_answer_timestamp"])
    return keep_first_per_key(coerce_numbers(typed, {"review_score": "int"}), ["review_id", "order_id"])


def clean_reviews_distinct(reviews: DataFrame) -> DataFrame:
    """Distinct raw rows; score int; answer timestamp; creation date as a calendar date."""
    distinct = drop_identical_rows(reviews)
    return distinct.withColumns(
        {
            "review_score": parse_int("review_score"),
            "review_creation_date": parse_date("review_creation_date"),
            "review_answer_timestamp": parse_timestamp("review_answer_timestamp"),
        }
    )


def clean_category_translation(translation: DataFrame) -> DataFrame:
    """Both names trimmed and lower-cased, then the first row per cleaned category."""
    cleaned = normalize_lower(translation, list(TRANSLATION_COLUMNS))
    return keep_first_per_key(cleaned, ["product_category_name"])


def clean_products(products: DataFrame, translation: DataFrame | None = None) -> DataFrame:
    """One row per product_id; category lower-case; counts int, sizes double.

    With a translation table (raw), the cleaned English category is attached
    by a left join on the cleaned category; the translation is reduced to one
    row per category first, so a repeated translation never repeats a product.
    The category list is small, and Spark broadcasts it when its measured size
    is under the broadcast threshold.
    """
    first = keep_first_per_key(products, ["product_id"])
    typed = coerce_numbers(normalize_lower(first, ["product_category_name"]), PRODUCT_NUMBERS)
    if translation is None:
        return typed
    english = clean_category_translation(translation).select(*TRANSLATION_COLUMNS)
    return typed.join(english, "product_category_name", "left").select(
        *typed.columns, "product_category_name_english"
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller_id; city lower-case, state upper-case, zip prefix a number."""
    first = keep_first_per_key(sellers, ["seller_id"])
    first = coerce_numbers(first, {"seller_zip_code_prefix": "bigint"})
    return normalize_upper(normalize_lower(first, ["seller_city"]), ["seller_state"])


# --- queries over a folder of raw exports ------------------------------------------


def _out(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.select(*columns)


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders: one row per order id, status lower-case, five timestamps parsed."""
    return _out(clean_orders(read_raw(spark, folder, "purchases")), ORDERS_COLUMNS)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers: one row per customer id; zip number; city lower, state upper."""
    return _out(clean_customers(read_raw(spark, folder, "customers")), CUSTOMERS_COLUMNS)


def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Clean geolocation points: distinct rows, numeric zip and coordinates."""
    return _out(
        clean_geolocation(read_raw(spark, folder, "geolocation", positions=False)),
        GEOLOCATION_COLUMNS,
    )


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order lines: distinct rows, parsed shipping limit, numeric line fields."""
    return _out(
        clean_order_items(read_raw(spark, folder, "order_items", positions=False)),
        ORDER_ITEMS_COLUMNS,
    )


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean payments, every row kept."""
    return _out(
        clean_payments(read_raw(spark, folder, "order_payments", positions=False)),
        PAYMENTS_COLUMNS,
    )


def silver_payments_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Clean payments after dropping rows identical in every column."""
    return _out(
        clean_payments(read_raw(spark, folder, "order_payments", positions=False), distinct=True),
        PAYMENTS_COLUMNS,
    )


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews: one row per (review, order), comments unchanged."""
    return _out(clean_reviews(read_raw(spark, folder, "order_reviews")), REVIEWS_COLUMNS)


def silver_reviews_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews keeping every distinct row; creation date as a date."""
    return _out(
        clean_reviews_distinct(read_raw(spark, folder, "order_reviews", positions=False)),
        REVIEWS_COLUMNS,
    )


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean products with the English category attached."""
    products = clean_products(
        read_raw(spark, folder, "products"), read_raw(spark, folder, "category_translation")
    )
    return _out(products, (*PRODUCTS_COLUMNS, "product_category_name_english"))


def silver_products_untranslated(spark: SparkSession, folder: str) -> DataFrame:
    """Clean products without the English category."""
    return _out(clean_products(read_raw(spark, folder, "products")), PRODUCTS_COLUMNS)


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sellers: one row per seller id; zip number; city lower, state upper."""
    return _out(clean_sellers(read_raw(spark, folder, "sellers")), SELLERS_COLUMNS)


def silver_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Clean category translation: both names normalised, one row per category."""
    return _out(
        clean_category_translation(read_raw(spark, folder, "category_translation")),
        TRANSLATION_COLUMNS,
    )


# --- cross-check SQL (DuckDB, raw tables as views) ------------------------------------

SILVER_ORDERS_FROM = f"""
SELECT order_id, customer_id, {q.lower('order_status')} AS order_status,
  {q.ts('order_purchase_timestamp')} AS order_purchase_timestamp,
  {q.ts('order_approved_at')} AS order_approved_at,
  {q.ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
  {q.ts('order_delivered_customer_date')} AS order_delivered_customer_date,
  {q.ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM {q.first_rows('purchases', 'order_id')}"""

SILVER_CUSTOMERS_FROM = f"""
SELECT customer_id, customer_unique_id, {q.bigint('customer_zip_code_prefix')} AS customer_zip_code_prefix,
  {q.lower('customer_city')} AS customer_city, {q.upper('customer_state')} AS customer_state
FROM {q.first_rows('customers', 'customer_id')}"""

SILVER_GEOLOCATION_FROM = f"""
SELECT {q.bigint('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
  {q.double('geolocation_lat')} AS geolocation_lat, {q.double('geolocation_lng')} AS geolocation_lng,
  {q.lower('geolocation_city')} AS geolocation_city, {q.upper('geolocation_state')} AS geolocation_state
FROM (SELECT DISTINCT * FROM geolocation)"""

SILVER_ORDER_ITEMS_FROM = f"""
SELECT order_id, {q.whole('order_item_id')} AS order_item_id, product_id, seller_id,
  {q.ts('shipping_limit_date')} AS shipping_limit_date,
  {q.money('price')} AS price, {q.money('freight_value')} AS freight_value
FROM (SELECT DISTINCT * FROM order_items)"""

_PAYMENTS_SELECT = f"""
SELECT order_id, {q.whole('payment_sequential')} AS payment_sequential,
  {q.lower('payment_type')} AS payment_type,
  {q.whole('payment_installments')} AS payment_installments,
  {q.money('payment_value')} AS payment_value"""

SILVER_PAYMENTS_FROM = f"{_PAYMENTS_SELECT}\nFROM order_payments"
SILVER_PAYMENTS_DISTINCT_FROM = f"{_PAYMENTS_SELECT}\nFROM (SELECT DISTINCT * FROM order_payments)"

SILVER_REVIEWS_FROM = f"""
SELECT review_id, order_id, {q.whole('review_score')} AS review_score,
  review_comment_title, review_comment_message,
  {q.ts('review_creation_date')} AS review_creation_date,
  {q.ts('review_answer_timestamp')} AS review_answer_timestamp
FROM {q.first_rows('order_reviews', 'review_id, order_id')}"""

SILVER_REVIEWS_DISTINCT_FROM = f"""
SELECT review_id, order_id, {q.whole('review_score')} AS review_score,
  review_comment_title, review_comment_message,
  CAST({q.ts('review_creation_date')} AS DATE) AS review_creation_date,
  {q.ts('review_answer_timestamp')} AS review_answer_timestamp
FROM (SELECT DISTINCT * FROM order_reviews)"""

SILVER_CATEGORY_TRANSLATION_FROM = f"""
SELECT product_category_name, product_category_name_english FROM {q.first_rows(
    f"(SELECT {q.lower('product_category_name')} AS product_category_name, "
    f"{q.lower('product_category_name_english')} AS product_category_name_english "
    f"FROM category_translation)",
    'product_category_name')}"""

SILVER_PRODUCTS_UNTRANSLATED_FROM = f"""
SELECT product_id, {q.lower('product_category_name')} AS product_category_name,
  {q.whole('product_name_lenght')} AS product_name_lenght,
  {q.whole('product_description_lenght')} AS product_description_lenght,
  {q.whole('product_photos_qty')} AS product_photos_qty,
  {q.double('product_weight_g')} AS product_weight_g,
  {q.double('product_length_cm')} AS product_length_cm,
  {q.double('product_height_cm')} AS product_height_cm,
  {q.double('product_width_cm')} AS product_width_cm
FROM {q.first_rows('products', 'product_id')}"""

SILVER_PRODUCTS_FROM = f"""
SELECT p.*, t.product_category_name_english
FROM ({SILVER_PRODUCTS_UNTRANSLATED_FROM}) p
LEFT JOIN ({SILVER_CATEGORY_TRANSLATION_FROM}) t USING (product_category_name)"""

SILVER_SELLERS_FROM = f"""
SELECT seller_id, {q.bigint('seller_zip_code_prefix')} AS seller_zip_code_prefix,
  {q.lower('seller_city')} AS seller_city, {q.upper('seller_state')} AS seller_state
FROM {q.first_rows('sellers', 'seller_id')}"""
