"""Gold aggregate marts over Silver: sales by month, category and seller,
delivery performance and customer satisfaction by purchase month.

Each mart aggregates at the finest grain it can before joining, so joins move
one row per order (or per seller) rather than one per line, and Spark's
partial aggregation collapses hot keys (a seller with a tenth of all lines)
inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.calendar import month_key, whole_days
from emporium.functions.rounding import ratio
from emporium.plans import silver, star
from emporium.sources.tables import read_raw

NOT_INFORMED = "not_informed"
MONEY = "decimal(18,2)"

SALES_COLUMNS = ("total_orders", "total_items", "total_revenue", "total_freight", "total_sales")


def _line_sales() -> Column:
    return F.col("price") + F.col("freight_value")


def _money_sum(c: Column | str) -> Column:
    """Sum of a money column, 0 when there is nothing to add."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def sales_totals() -> list[Column]:
    """Aggregates shared by the sales marts, over order lines."""
    return [
        F.count_distinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("total_items"),
        _money_sum("price").alias("total_revenue"),
        _money_sum("freight_value").alias("total_freight"),
        _money_sum(_line_sales()).alias("total_sales"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
    ]


# Prefix of the stand-in keys given to null join keys; ids never start with it.
NULL_KEY_PREFIX = "\u0000null:"


def spread_null_key(key: str, columns: list[str]) -> Column:
    """``key``, or for a null key a stand-in that matches nothing and spreads out.

    In an outer join every null key hashes to one shuffle partition; a table
    with many null keys would send them all to one task. Replacing each null
    with a distinct stand-in (a hash of the row) spreads those rows evenly and
    keeps them unmatched, so the join's result is unchanged.
    """
    stand_in = F.concat(F.lit(NULL_KEY_PREFIX), F.xxhash64(*columns).cast("string"))
    return F.coalesce(join_key(key), stand_in)


def join_key(key: str) -> Column:
    """``key`` in a form that no table is partitioned by yet.

    A table reduced to one row per key is still partitioned by it, and a join on the key
    itself would reuse that, so that the other side's hot keys could not be split. Computed
    keys make Spark shuffle both sides, and adaptive execution then splits hot partitions.
    """
    return F.concat(F.lit("="), F.col(key))


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order_id: line count and sums of price, freight and price + freight.

    A sum stays null when the order has no value for it.
    """
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("order_item_id").alias("n_items"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
            F.sum(_line_sales()).alias("sales"),
            F.count("price").alias("n_prices"),
        )
    )


def sales_by_month_detail(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sales totals per purchase month; lines without a known, dated order drop."""
    per_order = order_line_totals(items).join(star.with_purchase_month(orders), "order_id")
    return per_order.groupBy("year_month").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("n_items").alias("total_items"),
        _money_sum("revenue").alias("total_revenue"),
        _money_sum("freight").alias("total_freight"),
        _money_sum("sales").alias("total_sales"),
    )


def sales_by_category_detail(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sales totals per English category, every line counted.

    Unknown products, null categories and untranslated categories all fall
    under ``not_informed``. The helper columns ``_price_sum`` and ``_price_n``
    let reports round the mean price exactly.
    """
    categories = products.select(
        join_key("product_id").alias("_product_key"), "product_category_name_english"
    )
    lines = (
        items.withColumn("_product_key", spread_null_key("product_id", items.columns))
        .join(categories, "_product_key", "left")
        .withColumn(
            "product_category_name_english",
            F.coalesce("product_category_name_english", F.lit(NOT_INFORMED)),
        )
    )
    return lines.groupBy("product_category_name_english").agg(*sales_totals())


def seller_sales_detail(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sales totals per seller with a known row and non-null city and state."""
    per_seller = (
        items.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(*sales_totals())
    )
    known = sellers.select("seller_id", "seller_city", "seller_state").where(
        F.col("seller_city").isNotNull() & F.col("seller_state").isNotNull()
    )
    return per_seller.join(known, "seller_id").select(
        "seller_id", "seller_city", "seller_state", *SALES_COLUMNS, "_price_sum", "_price_n"
    )


def delivery_by_month_detail(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, delivered orders, day sums and late deliveries."""
    days = whole_days("order_purchase_timestamp", "order_delivered_customer_date")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    dated = orders.withColumn("year_month", month_key("order_purchase_timestamp")).where(
        F.col("year_month").isNotNull()
    )
    # order_id is unique in cleaned orders, so counting ids counts distinct orders.
    return dated.groupBy("year_month").agg(
        F.count("order_id").alias("total_orders"),
        F.count("order_delivered_customer_date").alias("delivered_orders"),
        F.sum(days).alias("_days_sum"),
        F.count(days).alias("_days_n"),
        F.count_if(late).alias("late_deliveries"),
    )


def satisfaction_by_month_detail(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per purchase month of the reviewed order: review counts and score sums."""
    months = star.with_purchase_month(orders).select(join_key("order_id").alias("_order_key"), "year_month")
    scores = reviews.select("review_id", "review_score", join_key("order_id").alias("_order_key"))
    rows = scores.join(months, "_order_key")
    return rows.groupBy("year_month").agg(
        F.count_distinct("review_id").alias("total_reviews"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("_score_n"),
        F.count_if(F.col("review_score") <= 2).alias("low_score_reviews"),
        F.count_if(F.col("review_score") >= 4).alias("high_score_reviews"),
    )


# --- the stored marts ---------------------------------------------------------------


def agg_sales_by_month_from(orders: DataFrame, items: DataFrame) -> DataFrame:
    return sales_by_month_detail(orders, items).select("year_month", *SALES_COLUMNS)


def agg_sales_by_category_from(items: DataFrame, products: DataFrame) -> DataFrame:
    return sales_by_category_detail(items, products).select(
        "product_category_name_english",
        *SALES_COLUMNS,
        ratio("_price_sum", "_price_n").alias("avg_item_price"),
    )


def agg_seller_performance_from(items: DataFrame, sellers: DataFrame) -> DataFrame:
    return seller_sales_detail(items, sellers).select(
        "seller_id",
        "seller_city",
        "seller_state",
        *SALES_COLUMNS,
        ratio("_price_sum", "_price_n").alias("avg_item_price"),
    )


def agg_delivery_performance_from(orders: DataFrame) -> DataFrame:
    return delivery_by_month_detail(orders).select(
        "year_month",
        "total_orders",
        "delivered_orders",
        ratio("_days_sum", "_days_n").alias("avg_delivery_days"),
        "late_deliveries",
        ratio("late_deliveries", "delivered_orders").alias("late_delivery_rate"),
    )


def agg_customer_satisfaction_from(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    return satisfaction_by_month_detail(orders, reviews).select(
        "year_month",
        "total_reviews",
        ratio("_score_sum", "_score_n").alias("avg_review_score"),
        "low_score_reviews",
        "high_score_reviews",
        ratio("low_score_reviews", "total_reviews").alias("low_score_rate"),
        ratio("high_score_reviews", "total_reviews").alias("high_score_rate"),
    )


# --- cleaned inputs from a folder of raw exports -----------------------------------


def silver_orders_of(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_orders(read_raw(spark, folder, "purchases"))


def silver_items_of(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_order_items(read_raw(spark, folder, "order_items", positions=False))


def silver_products_of(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_products(
        read_raw(spark, folder, "products"), read_raw(spark, folder, "category_translation")
    )


def silver_sellers_of(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_sellers(read_raw(spark, folder, "sellers"))


def silver_reviews_of(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_reviews(read_raw(spark, folder, "order_reviews"))


# --- queries ---------------------------------------------------------------------


def agg_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals per purchase month over all order statuses."""
    return agg_sales_by_month_from(silver_orders_of(spark, folder), silver_items_of(spark, folder))


def agg_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals and mean line price per English category (unknowns as not_informed)."""
    return agg_sales_by_category_from(
        silver_items_of(spark, folder), silver_products_of(spark, folder)
    )


def agg_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: orders, delivered orders, mean days, late count and share."""
    return agg_delivery_performance_from(silver_orders_of(spark, folder))


def agg_seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals and mean line price per seller with its city and state."""
    return agg_seller_performance_from(
        silver_items_of(spark, folder), silver_sellers_of(spark, folder)
    )


def agg_customer_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: distinct reviews, mean score, low and high counts and shares."""
    return agg_customer_satisfaction_from(
        silver_orders_of(spark, folder), silver_reviews_of(spark, folder)
    )


# --- cross-check SQL-----------------------------------------------------------------

SALES_TOTALS_SQL = """
  CAST(count(DISTINCT i.order_id) AS BIGINT) AS total_orders,
  CAST(count(i.order_item_id) AS BIGINT) AS total_items,
  CAST(coalesce(sum(i.price), 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(18,2)) AS total_freight,
  CAST(coalesce(sum(i.price + i.freight_value), 0) AS DECIMAL(18,2)) AS total_sales"""

AGG_SALES_BY_MONTH_SQL = f"""
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, {SALES_TOTALS_SQL}
FROM ({silver.SILVER_ORDER_ITEMS_FROM}) i JOIN ({silver.SILVER_ORDERS_FROM}) o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1"""

AGG_SALES_BY_CATEGORY_SQL = f"""
SELECT coalesce(p.product_category_name_english, 'not_informed') AS product_category_name_english,
  {SALES_TOTALS_SQL}, CAST(sum(i.price) AS DOUBLE) / count(i.price) AS avg_item_price
FROM ({silver.SILVER_ORDER_ITEMS_FROM}) i LEFT JOIN ({silver.SILVER_PRODUCTS_FROM}) p ON i.product_id = p.product_id
GROUP BY 1"""

AGG_SELLER_PERFORMANCE_SQL = f"""
SELECT s.seller_id, s.seller_city, s.seller_state, {SALES_TOTALS_SQL},
  CAST(sum(i.price) AS DOUBLE) / count(i.price) AS avg_item_price
FROM ({silver.SILVER_ORDER_ITEMS_FROM}) i JOIN ({silver.SILVER_SELLERS_FROM}) s ON i.seller_id = s.seller_id
WHERE s.seller_city IS NOT NULL AND s.seller_state IS NOT NULL
GROUP BY 1, 2, 3"""

_DAYS_SQL = (
    "floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)"
    " / 86400000000.0)"
)

AGG_DELIVERY_PERFORMANCE_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
  CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered_orders,
  avg({_DAYS_SQL}) AS avg_delivery_days,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS BIGINT) AS late_deliveries,
  CASE WHEN count(order_delivered_customer_date) > 0 THEN
    count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) / count(order_delivered_customer_date) END
    AS late_delivery_rate
FROM ({silver.SILVER_ORDERS_FROM}) WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1"""

AGG_CUSTOMER_SATISFACTION_SQL = f"""
SELECT year_month, total_reviews, avg_review_score, low_score_reviews, high_score_reviews,
  CASE WHEN total_reviews > 0 THEN low_score_reviews / total_reviews END AS low_score_rate,
  CASE WHEN total_reviews > 0 THEN high_score_reviews / total_reviews END AS high_score_rate
FROM (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
    CAST(count(DISTINCT r.review_id) AS BIGINT) AS total_reviews,
    avg(r.review_score) AS avg_review_score,
    CAST(count(*) FILTER (WHERE r.review_score <= 2) AS BIGINT) AS low_score_reviews,
    CAST(count(*) FILTER (WHERE r.review_score >= 4) AS BIGINT) AS high_score_reviews
  FROM ({silver.SILVER_REVIEWS_FROM}) r JOIN ({silver.SILVER_ORDERS_FROM}) o ON r.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1)"""
