"""Business reports over the marts and facts: monthly reports, top-ten lists,
state and payment breakdowns, lateness against rating and the lowest-rated
categories, with dashboard-period variants.

Money stays decimal; means and shares are rounded half away from zero from
their exact parts (see ``round_ratio``). Top-ten lists sort on the rounded
value and break ties on the group key, and Spark plans ``orderBy().limit()``
as a single top-k step with no global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.rounding import round_ratio
from emporium.operators.period import DEFAULT_FROM, DEFAULT_TO, in_period, restrict_to_period
from emporium.plans import marts, silver, star
from emporium.plans import sql_text as q
from emporium.sources.tables import read_raw

TOP_K = 10
MIN_REVIEWS = 50
MONEY = "decimal(18,2)"


def _cents(c: str):
    return F.col(c).cast(MONEY)


# --- report plans over DataFrames ------------------------------------------------------


def in_order(report: DataFrame, *order) -> DataFrame:
    """Sort a report whose rows are few by construction (months, states, types, flags).

    Its rows fit in one task, so they are sorted there; a global sort would
    sample and range-partition them first, an extra job for a handful of rows.
    The aggregation before it stays parallel.
    """
    return report.repartition(1).orderBy(*order)


def monthly_sales_from(orders: DataFrame, items: DataFrame) -> DataFrame:
    return in_order(marts.agg_sales_by_month_from(orders, items), "year_month")


def top_categories_from(items: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    detail = marts.sales_by_category_detail(items, products)
    return (
        detail.select(
            "product_category_name_english",
            "total_orders",
            "total_items",
            _cents("total_revenue").alias("total_revenue"),
            _cents("total_sales").alias("total_sales"),
            round_ratio("_price_sum", "_price_n").alias("avg_item_price"),
        )
        .orderBy(F.desc("total_sales"), F.asc("product_category_name_english"))
        .limit(k)
    )


def monthly_delivery_from(orders: DataFrame) -> DataFrame:
    detail = marts.delivery_by_month_detail(orders)
    report = detail.select(
        "year_month",
        "total_orders",
        "delivered_orders",
        round_ratio("_days_sum", "_days_n").alias("avg_delivery_days"),
        "late_deliveries",
        round_ratio("late_deliveries", "delivered_orders", times=100).alias(
            "late_delivery_rate_pct"
        ),
    )
    return in_order(report, "year_month")


def top_sellers_from(items: DataFrame, sellers: DataFrame, k: int = TOP_K) -> DataFrame:
    detail = marts.seller_sales_detail(items, sellers)
    return (
        detail.select(
            "seller_id",
            "seller_city",
            "seller_state",
            "total_orders",
            "total_items",
            _cents("total_revenue").alias("total_revenue"),
            _cents("total_sales").alias("total_sales"),
            round_ratio("_price_sum", "_price_n").alias("avg_item_price"),
        )
        .orderBy(F.desc("total_sales"), F.asc("seller_id"))
        .limit(k)
    )


def monthly_satisfaction_from(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    detail = marts.satisfaction_by_month_detail(orders, reviews)
    report = detail.select(
        "year_month",
        "total_reviews",
        round_ratio("_score_sum", "_score_n").alias("avg_review_score"),
        "low_score_reviews",
        "high_score_reviews",
        round_ratio("low_score_reviews", "total_reviews", times=100).alias("low_score_rate_pct"),
        round_ratio("high_score_reviews", "total_reviews", times=100).alias("high_score_rate_pct"),
    )
    return in_order(report, "year_month")


def payment_methods_from(payments: DataFrame) -> DataFrame:
    """Rows, total and mean value per payment type (a null type is its own row)."""
    report = (
        payments.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("total_payments"),
            F.sum("payment_value").alias("_sum"),
            F.count("payment_value").alias("_n"),
        )
        .select(
            "payment_type",
            "total_payments",
            _cents("_sum").alias("total_payment_value"),
            round_ratio("_sum", "_n").alias("avg_payment_value"),
        )
    )
    return in_order(report, F.desc_nulls_first("total_payment_value"), F.asc_nulls_first("payment_type"))


def with_customer_state(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows whose customer is known, with the customer's state."""
    states = customers.select(marts.join_key("customer_id").alias("_customer_key"), "customer_state")
    return rows.withColumn("_customer_key", marts.join_key("customer_id")).join(states, "_customer_key")


def orders_by_state_from(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer state; orders without a known customer drop."""
    matched = with_customer_state(orders.select("order_id", "customer_id"), customers)
    # order_id is unique in cleaned orders and customer_id in cleaned customers,
    # so each order appears at most once and counting ids counts distinct orders.
    report = matched.groupBy("customer_state").agg(F.count("order_id").alias("total_orders"))
    return in_order(report, F.desc("total_orders"), F.asc_nulls_first("customer_state"))


def approx_orders_by_state_from(
    orders: DataFrame, customers: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per customer state.

    The sketch merges map-side, so no order id crosses the network; the
    estimate is within a few percent and exact-like for small counts.
    """
    matched = with_customer_state(orders.select("order_id", "customer_id"), customers)
    return matched.groupBy("customer_state").agg(
        F.approx_count_distinct("order_id", relative_error).cast("double").alias(
            "total_orders_estimate"
        )
    )


def sales_by_state_from(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders, revenue and sales per customer state, highest sales first.

    Lines are first summed per order, so the joins to orders and customers
    move one row per order.
    """
    per_order = marts.order_line_totals(items)
    states = with_customer_state(
        per_order.join(orders.select("order_id", "customer_id"), "order_id"), customers
    )
    report = states.groupBy("customer_state").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("sales").cast(MONEY).alias("total_sales"),
    )
    return in_order(report, F.desc_nulls_first("total_sales"), F.asc_nulls_first("customer_state"))


def review_totals_by_order(reviews: DataFrame) -> DataFrame:
    """Per order_id: sum and count of non-null review scores over its review rows."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n"))
    )


def lateness_vs_rating_from(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed orders and mean score per late flag (an order with two reviews weighs twice)."""
    delivery = star.fact_delivery_from(orders).select("order_id", "is_late_delivery")
    matched = review_totals_by_order(reviews).join(delivery, "order_id")
    report = (
        matched.groupBy("is_late_delivery")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("score_sum").alias("_sum"),
            F.sum("score_n").alias("_n"),
        )
        .select(
            "is_late_delivery", "total_orders", round_ratio("_sum", "_n").alias("avg_review_score")
        )
    )
    return in_order(report, "is_late_delivery")


def lowest_rated_categories_from(
    reviews: DataFrame,
    items: DataFrame,
    products: DataFrame,
    minimum: int = MIN_REVIEWS,
    k: int = TOP_K,
) -> DataFrame:
    """Ten translated categories with the lowest mean score among well-reviewed ones.

    A review weighs once per line of its order in the category. Rather than
    pairing every review row with every line of its order, lines are counted
    per (order, category) and reviews summed per (order, review); joining those
    two on order_id gives each review's weight ``n_lines`` exactly, and only
    multiplies a review by the number of categories in its order.
    """
    categories = products.where(F.col("product_category_name_english").isNotNull()).select(
        marts.join_key("product_id").alias("_product_key"), "product_category_name_english"
    )
    lines = (
        items.where(F.col("order_id").isNotNull())
        .withColumn("_product_key", marts.join_key("product_id"))
        .join(categories, "_product_key")
        .groupBy("order_id", "product_category_name_english")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    per_review = (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "review_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n"))
    )
    weighted = per_review.join(lines, "order_id")
    return (
        weighted.groupBy("product_category_name_english")
        .agg(
            F.count_distinct("review_id").alias("total_reviews"),
            F.sum(F.col("score_sum") * F.col("n_lines")).alias("_sum"),
            F.sum(F.col("score_n") * F.col("n_lines")).alias("_n"),
        )
        .where(F.col("total_reviews") >= minimum)
        .select(
            "product_category_name_english",
            "total_reviews",
            round_ratio("_sum", "_n").alias("avg_review_score"),
        )
        .orderBy(F.asc_nulls_last("avg_review_score"), F.asc("product_category_name_english"))
        .limit(k)
    )


# --- queries over a folder of raw exports ------------------------------------------------


def _orders(spark, folder):
    return marts.silver_orders_of(spark, folder)


def _items(spark, folder):
    return marts.silver_items_of(spark, folder)


def _period_items(spark, folder, start, end):
    return restrict_to_period(_items(spark, folder), in_period(_orders(spark, folder), start, end))


def _customers(spark, folder):
    return silver.clean_customers(read_raw(spark, folder, "customers"))


def _payments(spark, folder):
    return silver.clean_payments(read_raw(spark, folder, "order_payments", positions=False))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales report in month order."""
    return monthly_sales_from(_orders(spark, folder), _items(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten English categories with the highest total sales."""
    return top_categories_from(_items(spark, folder), marts.silver_products_of(spark, folder))


def monthly_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly delivery report with the late share as a rounded percentage."""
    return monthly_delivery_from(_orders(spark, folder))


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sellers with the highest total sales."""
    return top_sellers_from(_items(spark, folder), marts.silver_sellers_of(spark, folder))


def monthly_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly review report with shares as rounded percentages."""
    return monthly_satisfaction_from(_orders(spark, folder), marts.silver_reviews_of(spark, folder))


def payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows, total and mean value per payment type, largest total first."""
    return payment_methods_from(_payments(spark, folder))


def orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per customer state, most first."""
    return orders_by_state_from(_orders(spark, folder), _customers(spark, folder))


def approx_orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct orders per customer state."""
    return approx_orders_by_state_from(_orders(spark, folder), _customers(spark, folder))


def sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, revenue and sales per customer state, highest sales first."""
    return sales_by_state_from(_orders(spark, folder), _items(spark, folder), _customers(spark, folder))


def lateness_vs_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed orders and mean review score by late flag."""
    return lateness_vs_rating_from(_orders(spark, folder), marts.silver_reviews_of(spark, folder))


def lowest_rated_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Ten lowest-rated translated categories with at least 50 distinct reviews."""
    return lowest_rated_categories_from(
        marts.silver_reviews_of(spark, folder),
        _items(spark, folder),
        marts.silver_products_of(spark, folder),
    )


def period_top_categories(
    spark: SparkSession, folder: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO
) -> DataFrame:
    """Top ten categories by sales over lines of orders bought in the period."""
    return top_categories_from(
        _period_items(spark, folder, start, end), marts.silver_products_of(spark, folder)
    )


def period_top_sellers(
    spark: SparkSession, folder: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO
) -> DataFrame:
    """Top ten sellers by sales over lines of orders bought in the period."""
    return top_sellers_from(
        _period_items(spark, folder, start, end), marts.silver_sellers_of(spark, folder)
    )


def period_sales_by_state(
    spark: SparkSession, folder: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO
) -> DataFrame:
    """Orders, revenue and sales per customer state for orders bought in the period."""
    orders = in_period(_orders(spark, folder), start, end)
    return sales_by_state_from(orders, _items(spark, folder), _customers(spark, folder))


def period_lateness_vs_rating(
    spark: SparkSession, folder: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO
) -> DataFrame:
    """Reviewed orders and mean score by late flag for orders bought in the period."""
    orders = in_period(_orders(spark, folder), start, end)
    return lateness_vs_rating_from(orders, marts.silver_reviews_of(spark, folder))


def period_lowest_rated_categories(
    spark: SparkSession, folder: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO
) -> DataFrame:
    """Lowest-rated categories over reviews of orders bought in the period."""
    period = in_period(_orders(spark, folder), start, end)
    return lowest_rated_categories_from(
        restrict_to_period(marts.silver_reviews_of(spark, folder), period),
        _items(spark, folder),
        marts.silver_products_of(spark, folder),
    )


# --- cross-check SQL-----------------------------------------------------------------

MONTHLY_SALES_SQL = f"SELECT * FROM ({marts.AGG_SALES_BY_MONTH_SQL}) ORDER BY year_month"

_ITEMS = f"({silver.SILVER_ORDER_ITEMS_FROM})"
_ORDERS = f"({silver.SILVER_ORDERS_FROM})"
_PERIOD = (
    f"(SELECT order_id FROM {_ORDERS} WHERE strftime(order_purchase_timestamp, '%Y-%m') "
    f"BETWEEN '{DEFAULT_FROM}' AND '{DEFAULT_TO}')"
)


def _top_categories_sql(items: str) -> str:
    return f"""
SELECT product_category_name_english, total_orders, total_items, total_revenue, total_sales,
  {q.round2('price_sum', 'price_n')} AS avg_item_price
FROM (
  SELECT coalesce(p.product_category_name_english, 'not_informed') AS product_category_name_english,
    {marts.SALES_TOTALS_SQL}, sum(i.price) AS price_sum, count(i.price) AS price_n
  FROM {items} i LEFT JOIN ({silver.SILVER_PRODUCTS_FROM}) p ON i.product_id = p.product_id
  GROUP BY 1)
ORDER BY total_sales DESC, product_category_name_english LIMIT {TOP_K}"""


def _top_sellers_sql(items: str) -> str:
    return f"""
SELECT seller_id, seller_city, seller_state, total_orders, total_items, total_revenue, total_sales,
  {q.round2('price_sum', 'price_n')} AS avg_item_price
FROM (
  SELECT s.seller_id, s.seller_city, s.seller_state, {marts.SALES_TOTALS_SQL},
    sum(i.price) AS price_sum, count(i.price) AS price_n
  FROM {items} i JOIN ({silver.SILVER_SELLERS_FROM}) s ON i.seller_id = s.seller_id
  WHERE s.seller_city IS NOT NULL AND s.seller_state IS NOT NULL
  GROUP BY 1, 2, 3)
ORDER BY total_sales DESC, seller_id LIMIT {TOP_K}"""


TOP_CATEGORIES_SQL = _top_categories_sql(_ITEMS)
TOP_SELLERS_SQL = _top_sellers_sql(_ITEMS)
_PERIOD_ITEMS = f"(SELECT * FROM {_ITEMS} WHERE order_id IN {_PERIOD})"
PERIOD_TOP_CATEGORIES_SQL = _top_categories_sql(_PERIOD_ITEMS)
PERIOD_TOP_SELLERS_SQL = _top_sellers_sql(_PERIOD_ITEMS)

_DAYS = (
    "floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)"
    " / 86400000000.0)"
)

MONTHLY_DELIVERY_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
  CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered_orders,
  {q.round2(f'sum({_DAYS})', f'count({_DAYS})')} AS avg_delivery_days,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS BIGINT) AS late_deliveries,
  {q.round2('count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)',
            'count(order_delivered_customer_date)', times=100)} AS late_delivery_rate_pct
FROM {_ORDERS} WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1"""

MONTHLY_SATISFACTION_SQL = f"""
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
  CAST(count(DISTINCT r.review_id) AS BIGINT) AS total_reviews,
  {q.round2('sum(r.review_score)', 'count(r.review_score)')} AS avg_review_score,
  CAST(count(*) FILTER (WHERE r.review_score <= 2) AS BIGINT) AS low_score_reviews,
  CAST(count(*) FILTER (WHERE r.review_score >= 4) AS BIGINT) AS high_score_reviews,
  {q.round2('count(*) FILTER (WHERE r.review_score <= 2)', 'count(DISTINCT r.review_id)', times=100)} AS low_score_rate_pct,
  {q.round2('count(*) FILTER (WHERE r.review_score >= 4)', 'count(DISTINCT r.review_id)', times=100)} AS high_score_rate_pct
FROM ({silver.SILVER_REVIEWS_FROM}) r JOIN {_ORDERS} o ON r.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1"""

PAYMENT_METHODS_SQL = f"""
SELECT payment_type, CAST(count(*) AS BIGINT) AS total_payments,
  CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_payment_value,
  {q.round2('sum(payment_value)', 'count(payment_value)')} AS avg_payment_value
FROM ({silver.SILVER_PAYMENTS_FROM})
GROUP BY 1 ORDER BY 3 DESC NULLS FIRST"""

ORDERS_BY_STATE_SQL = f"""
SELECT c.customer_state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM {_ORDERS} o JOIN ({silver.SILVER_CUSTOMERS_FROM}) c ON o.customer_id = c.customer_id
GROUP BY 1 ORDER BY 2 DESC"""


def _sales_by_state_sql(items: str) -> str:
    return f"""
SELECT c.customer_state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
  CAST(sum(i.price) AS DECIMAL(18,2)) AS total_revenue,
  CAST(sum(i.price + i.freight_value) AS DECIMAL(18,2)) AS total_sales
FROM {items} i JOIN {_ORDERS} o ON i.order_id = o.order_id
  JOIN ({silver.SILVER_CUSTOMERS_FROM}) c ON o.customer_id = c.customer_id
GROUP BY 1 ORDER BY 4 DESC NULLS FIRST"""


SALES_BY_STATE_SQL = _sales_by_state_sql(_ITEMS)
PERIOD_SALES_BY_STATE_SQL = _sales_by_state_sql(_PERIOD_ITEMS)

_REVIEWS = f"({silver.SILVER_REVIEWS_FROM})"
_DELIVERY = f"({star.FACT_DELIVERY_SQL})"


def _lateness_sql(reviews: str) -> str:
    return f"""
SELECT d.is_late_delivery, CAST(count(DISTINCT d.order_id) AS BIGINT) AS total_orders,
  {q.round2('sum(r.review_score)', 'count(r.review_score)')} AS avg_review_score
FROM {_DELIVERY} d JOIN {reviews} r ON d.order_id = r.order_id
GROUP BY 1 ORDER BY 1"""


LATENESS_VS_RATING_SQL = _lateness_sql(_REVIEWS)
PERIOD_LATENESS_VS_RATING_SQL = _lateness_sql(f"(SELECT * FROM {_REVIEWS} WHERE order_id IN {_PERIOD})")


def _lowest_rated_sql(reviews: str) -> str:
    return f"""
SELECT product_category_name_english, total_reviews, avg_review_score FROM (
  SELECT p.product_category_name_english, CAST(count(DISTINCT r.review_id) AS BIGINT) AS total_reviews,
    {q.round2('sum(r.review_score)', 'count(r.review_score)')} AS avg_review_score
  FROM {reviews} r JOIN {_ITEMS} i ON r.order_id = i.order_id
    JOIN ({silver.SILVER_PRODUCTS_FROM}) p ON i.product_id = p.product_id
  WHERE p.product_category_name_english IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT r.review_id) >= {MIN_REVIEWS})
ORDER BY avg_review_score, product_category_name_english LIMIT {TOP_K}"""


LOWEST_RATED_CATEGORIES_SQL = _lowest_rated_sql(_REVIEWS)
PERIOD_LOWEST_RATED_CATEGORIES_SQL = _lowest_rated_sql(
    f"(SELECT * FROM {_REVIEWS} WHERE order_id IN {_PERIOD})"
)
