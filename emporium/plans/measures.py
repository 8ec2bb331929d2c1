"""Dashboard measures over the Gold facts.

Every measure aggregates the rows of its own fact; no fact multiplies the rows
of another, as facts are stacked and never joined with each other. Results are
put side by side (by month, or as one row) by a union of small aggregates
followed by a group on the month.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.calendar import month_key
from emporium.functions.rounding import ratio
from emporium.operators.period import DEFAULT_FROM, DEFAULT_TO, in_period, restrict_to_period
from emporium.plans import marts, silver, star
from emporium.sources.tables import read_raw

MONEY = "decimal(18,2)"


def side_by_side(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Combine aggregates that share ``keys`` into one row per key.

    Each frame holds at most one row per key and its own measure columns; a
    missing measure is null.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    measures = [c for c in stacked.columns if c not in keys]
    if keys:
        return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in measures])
    return stacked.agg(*[F.max(c).alias(c) for c in measures])


@dataclass(frozen=True)
class Measure:
    """A named aggregate over one fact; ``count`` measures read 0 where the fact has no rows."""

    fact: str
    aggregate: Callable[[], Column]
    count: bool = False


@dataclass(frozen=True)
class Derived:
    """A measure computed from other measures of the same row."""

    needs: tuple[str, ...]
    compute: Callable[[], Column]


# Dashboard measures: the fact each one aggregates and how.
MEASURES: dict[str, Measure | Derived] = {
    "total_sales": Measure("items", lambda: F.sum("total_item_value").cast(MONEY)),
    # order_id is unique in the order fact, so counting ids counts distinct orders.
    "total_orders": Measure("orders", lambda: F.count("order_id"), count=True),
    "average_ticket": Derived(("total_sales", "total_orders"),
                              lambda: ratio("total_sales", "total_orders")),
    "payment_value": Measure("payments", lambda: F.sum("payment_value").cast(MONEY)),
    "total_revenue": Measure("items", lambda: F.sum("price").cast(MONEY)),
    "avg_delivery_days": Measure("delivery", lambda: F.avg("delivery_days")),
    "total_deliveries": Measure("delivery", lambda: F.count("order_delivered_customer_date"), count=True),
    "late_deliveries": Measure("delivery", lambda: F.count_if("is_late_delivery"), count=True),
    "late_delivery_rate": Derived(("late_deliveries", "total_deliveries"),
                                  lambda: ratio("late_deliveries", "total_deliveries")),
    "avg_review_score": Measure("reviews", lambda: F.avg("review_score")),
    "total_reviews": Measure("reviews", lambda: F.count_distinct("review_id"), count=True),
    "low_score_reviews": Measure("reviews", lambda: F.count_if(F.col("review_score") <= 2), count=True),
    "high_score_reviews": Measure("reviews", lambda: F.count_if(F.col("review_score") >= 4), count=True),
}
# The delivery fact has one row per order, so order measures are taken from the same pass.
FACT_TABLES = {
    "orders": "fact_delivery",
    "items": "fact_order_items",
    "payments": "fact_payments",
    "delivery": "fact_delivery",
    "reviews": "fact_reviews",
}


def _base_measures(names: list[str]) -> list[str]:
    out: list[str] = []
    for name in names:
        m = MEASURES[name]
        for base in (m.needs if isinstance(m, Derived) else (name,)):
            if base not in out:
                out.append(base)
    return out


def measures(
    gold: dict[str, DataFrame],
    names: list[str] | tuple[str, ...],
    by: list[str] | tuple[str, ...] = (),
    period: tuple[str, str] | None = None,
) -> DataFrame:
    """Evaluate dashboard measures over the Gold facts, optionally by columns and a period.

    ``gold`` maps fact names (fact_order_items, fact_payments, fact_delivery,
    fact_reviews) to DataFrames; only the facts the measures need are read.
    ``by`` groups every fact on its own columns, or on ``year_month``, the
    purchase month of the fact row's order (rows whose order has none drop).
    ``period`` = (from, to) months keeps rows of orders bought in that
    inclusive range. Facts are aggregated on their own and the results are set
    side by side; those that need their order's month or period are stacked
    first, so that one join finds the orders of all.
    """
    names = list(names)
    by = list(by)
    per_fact: dict[str, list[str]] = {}
    for name in _base_measures(names):
        per_fact.setdefault(FACT_TABLES[MEASURES[name].fact], []).append(name)
    sources = [(gold[fact], wanted) for fact, wanted in per_fact.items()]
    if period is not None or "year_month" in by:
        orders = _dated_orders(gold["fact_delivery"], period)
        others = [fact for fact in per_fact if fact != "fact_delivery"]
        sources = [(orders, per_fact["fact_delivery"])] if "fact_delivery" in per_fact else []
        if others:
            rows = _with_month([gold[fact] for fact in others], orders)
            sources.append((rows, [name for fact in others for name in per_fact[fact]]))
    frames = [
        rows.groupBy(*by).agg(*[MEASURES[name].aggregate().alias(name) for name in wanted])
        for rows, wanted in sources
    ]
    combined = side_by_side(frames, by)
    counts = {m: F.coalesce(m, F.lit(0)).cast("bigint") for m in combined.columns
              if m in MEASURES and isinstance(MEASURES[m], Measure) and MEASURES[m].count}
    combined = combined.withColumns(counts) if counts else combined
    derived = {n: MEASURES[n].compute() for n in names if isinstance(MEASURES[n], Derived)}
    combined = combined.withColumns(derived) if derived else combined
    return combined.select(*by, *names)


def _dated_orders(deliveries: DataFrame, period: tuple[str, str] | None) -> DataFrame:
    """Orders with an id and a purchase month, of the period if there is one."""
    orders = in_period(deliveries, *period) if period else deliveries
    orders = orders.withColumn("year_month", month_key("order_purchase_timestamp"))
    return orders.where("order_id IS NOT NULL AND year_month IS NOT NULL")


def _with_month(facts: list[DataFrame], orders: DataFrame) -> DataFrame:
    """The rows of all facts whose order is among ``orders``, with its purchase month."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    months = orders.select(marts.join_key("order_id").alias("_order_key"), "year_month")
    return rows.drop("year_month").withColumn("_order_key", marts.join_key("order_id")).join(months, "_order_key")


def gold_facts(orders: DataFrame, items: DataFrame | None = None, reviews: DataFrame | None = None,
               payments: DataFrame | None = None) -> dict[str, DataFrame]:
    """The fact tables ``measures`` reads, built from cleaned orders and facts."""
    facts = {"fact_delivery": star.fact_delivery_from(orders)}
    if items is not None:
        facts["fact_order_items"] = items
    if reviews is not None:
        facts["fact_reviews"] = reviews
    if payments is not None:
        facts["fact_payments"] = payments
    return facts


SALES = ("total_sales", "total_orders", "average_ticket")
DELIVERY = ("avg_delivery_days", "total_deliveries", "late_deliveries", "late_delivery_rate")
REVIEWS = ("avg_review_score", "total_reviews", "low_score_reviews", "high_score_reviews")
EXECUTIVE = ("total_sales", "total_orders", "average_ticket", "avg_review_score", "late_delivery_rate")
TREND_COLUMNS = ("year_month", *SALES, *DELIVERY, *REVIEWS)


def kpi_executive_summary_from(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    start: str = DEFAULT_FROM,
    end: str = DEFAULT_TO,
) -> DataFrame:
    return measures(gold_facts(orders, items, reviews), EXECUTIVE, period=(start, end))


def kpi_monthly_trend_from(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    return measures(gold_facts(orders, items, reviews), TREND_COLUMNS[1:], by=["year_month"])


# --- queries over a folder of raw exports ------------------------------------------------


def _orders(spark, folder):
    return marts.silver_orders_of(spark, folder)


def _items(spark, folder):
    return star.fact_order_items_from(marts.silver_items_of(spark, folder))


def _reviews(spark, folder):
    return star.fact_reviews_from(marts.silver_reviews_of(spark, folder))


def kpi_period_filter(
    spark: SparkSession, folder: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO
) -> DataFrame:
    """Order line fact restricted to orders bought within the period."""
    orders = _orders(spark, folder)
    return restrict_to_period(_items(spark, folder), in_period(orders, start, end))


def kpi_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales, total orders and average ticket over the whole input."""
    return measures(gold_facts(_orders(spark, folder), _items(spark, folder)), SALES)


def kpi_payment_value(spark: SparkSession, folder: str) -> DataFrame:
    """Payment value per payment method."""
    payments = silver.clean_payments(read_raw(spark, folder, "order_payments", positions=False))
    facts = gold_facts(_orders(spark, folder), payments=payments)
    return measures(facts, ["payment_value"], by=["payment_type"])


def kpi_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery days, deliveries, late deliveries and late share."""
    return measures(gold_facts(_orders(spark, folder)), DELIVERY)


def kpi_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score, distinct reviews, low and high score reviews."""
    return measures(gold_facts(_orders(spark, folder), reviews=_reviews(spark, folder)), REVIEWS)


def kpi_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The executive page's five headline measures over the dashboard period."""
    return kpi_executive_summary_from(_orders(spark, folder), _items(spark, folder), _reviews(spark, folder))


def kpi_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, delivery and review measures per purchase month."""
    return kpi_monthly_trend_from(_orders(spark, folder), _items(spark, folder), _reviews(spark, folder))


def kpi_revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue (sum of line prices) per product."""
    facts = gold_facts(_orders(spark, folder), _items(spark, folder))
    return measures(facts, ["total_revenue"], by=["product_id"])


def kpi_on_time_vs_late(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders split into on time and late."""
    delivery = star.fact_delivery_from(_orders(spark, folder))
    return (
        delivery.where(F.col("order_delivered_customer_date").isNotNull())
        .groupBy("is_late_delivery")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def kpi_estimated_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Mean promised days, mean actual days and their gap over delivered orders."""
    delivery = star.fact_delivery_from(_orders(spark, folder)).where(
        F.col("delivery_days").isNotNull() & F.col("estimated_delivery_days").isNotNull()
    )
    return delivery.agg(
        F.avg("estimated_delivery_days").alias("avg_estimated_days"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    ).withColumn("avg_gap_days", F.col("avg_estimated_days") - F.col("avg_delivery_days"))


# --- cross-check SQL-----------------------------------------------------------------

_ORDERS = f"({silver.SILVER_ORDERS_FROM})"
_ITEMS = f"({star.FACT_ORDER_ITEMS_SQL})"
_REVIEWS = f"({star.FACT_REVIEWS_SQL})"
_DELIVERY = f"({star.FACT_DELIVERY_SQL})"
_PERIOD = (
    f"(SELECT order_id FROM {_ORDERS} WHERE strftime(order_purchase_timestamp, '%Y-%m') "
    f"BETWEEN '{DEFAULT_FROM}' AND '{DEFAULT_TO}')"
)

KPI_PERIOD_FILTER_SQL = f"SELECT * FROM {_ITEMS} WHERE order_id IN {_PERIOD}"

KPI_SALES_SQL = f"""
SELECT s.total_sales, o.total_orders, CAST(s.total_sales AS DOUBLE) / nullif(o.total_orders, 0) AS average_ticket
FROM (SELECT CAST(sum(total_item_value) AS DECIMAL(18,2)) AS total_sales FROM {_ITEMS}) s,
     (SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM {_ORDERS}) o"""

KPI_PAYMENT_VALUE_SQL = f"""
SELECT payment_type, CAST(sum(payment_value) AS DECIMAL(18,2)) AS payment_value
FROM ({silver.SILVER_PAYMENTS_FROM}) GROUP BY 1"""

KPI_DELIVERY_SQL = f"""
SELECT avg(delivery_days) AS avg_delivery_days,
  CAST(count(order_delivered_customer_date) AS BIGINT) AS total_deliveries,
  CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_deliveries,
  (count(*) FILTER (WHERE is_late_delivery)) / nullif(count(order_delivered_customer_date), 0) AS late_delivery_rate
FROM {_DELIVERY}"""

KPI_REVIEWS_SQL = f"""
SELECT avg(review_score) AS avg_review_score, CAST(count(DISTINCT review_id) AS BIGINT) AS total_reviews,
  CAST(count(*) FILTER (WHERE review_score <= 2) AS BIGINT) AS low_score_reviews,
  CAST(count(*) FILTER (WHERE review_score >= 4) AS BIGINT) AS high_score_reviews
FROM {_REVIEWS}"""

KPI_EXECUTIVE_SUMMARY_SQL = f"""
SELECT s.total_sales, o.total_orders, CAST(s.total_sales AS DOUBLE) / nullif(o.total_orders, 0) AS average_ticket,
  r.avg_review_score, d.late_delivery_rate
FROM (SELECT CAST(sum(total_item_value) AS DECIMAL(18,2)) AS total_sales FROM {_ITEMS} WHERE order_id IN {_PERIOD}) s,
  (SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM {_ORDERS} WHERE order_id IN {_PERIOD}) o,
  (SELECT avg(review_score) AS avg_review_score FROM {_REVIEWS} WHERE order_id IN {_PERIOD}) r,
  (SELECT (count(*) FILTER (WHERE is_late_delivery)) / nullif(count(order_delivered_customer_date), 0)
     AS late_delivery_rate FROM {_DELIVERY} WHERE order_id IN {_PERIOD}) d"""

_MONTHS = (
    f"(SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month FROM {_ORDERS} "
    f"WHERE order_purchase_timestamp IS NOT NULL)"
)

KPI_MONTHLY_TREND_SQL = f"""
SELECT m.year_month, s.total_sales, m.total_orders,
  CAST(s.total_sales AS DOUBLE) / nullif(m.total_orders, 0) AS average_ticket,
  d.avg_delivery_days, coalesce(d.total_deliveries, 0) AS total_deliveries,
  coalesce(d.late_deliveries, 0) AS late_deliveries,
  d.late_deliveries / nullif(d.total_deliveries, 0) AS late_delivery_rate,
  r.avg_review_score, coalesce(r.total_reviews, 0) AS total_reviews,
  coalesce(r.low_score_reviews, 0) AS low_score_reviews, coalesce(r.high_score_reviews, 0) AS high_score_reviews
FROM (SELECT year_month, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM {_MONTHS} GROUP BY 1) m
LEFT JOIN (SELECT m.year_month, CAST(sum(i.total_item_value) AS DECIMAL(18,2)) AS total_sales
           FROM {_ITEMS} i JOIN {_MONTHS} m ON i.order_id = m.order_id GROUP BY 1) s USING (year_month)
LEFT JOIN (SELECT m.year_month, avg(d.delivery_days) AS avg_delivery_days,
             CAST(count(d.order_delivered_customer_date) AS BIGINT) AS total_deliveries,
             CAST(count(*) FILTER (WHERE d.is_late_delivery) AS BIGINT) AS late_deliveries
           FROM {_DELIVERY} d JOIN {_MONTHS} m ON d.order_id = m.order_id GROUP BY 1) d USING (year_month)
LEFT JOIN (SELECT m.year_month, avg(r.review_score) AS avg_review_score,
             CAST(count(DISTINCT r.review_id) AS BIGINT) AS total_reviews,
             CAST(count(*) FILTER (WHERE r.review_score <= 2) AS BIGINT) AS low_score_reviews,
             CAST(count(*) FILTER (WHERE r.review_score >= 4) AS BIGINT) AS high_score_reviews
           FROM {_REVIEWS} r JOIN {_MONTHS} m ON r.order_id = m.order_id GROUP BY 1) r USING (year_month)"""

KPI_REVENUE_BY_PRODUCT_SQL = f"""
SELECT product_id, CAST(sum(price) AS DECIMAL(18,2)) AS total_revenue FROM {_ITEMS} GROUP BY 1"""

KPI_ON_TIME_VS_LATE_SQL = f"""
SELECT is_late_delivery, CAST(count(*) AS BIGINT) AS deliveries FROM {_DELIVERY}
WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1"""

KPI_ESTIMATED_VS_ACTUAL_SQL = f"""
SELECT avg(estimated_delivery_days) AS avg_estimated_days, avg(delivery_days) AS avg_delivery_days,
  avg(estimated_delivery_days) - avg(delivery_days) AS avg_gap_days
FROM {_DELIVERY} WHERE delivery_days IS NOT NULL AND estimated_delivery_days IS NOT NULL"""
