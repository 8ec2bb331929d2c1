"""Days on which the order feed looks wrong."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans import star

#: Days before a day that it is compared with.
DAYS_BEFORE = 28


def every_day(days: DataFrame) -> DataFrame:
    """(date) of each calendar day from the first to the last `date` of a table."""
    ends = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL")
    return ends.select(F.explode(F.sequence("first", "last")).alias("date"))


def order_volume_alerts_from(orders: DataFrame, low: str = "0.5", high: str = "2") -> DataFrame:
    """Per calendar day: its orders, their mean over the four weeks before, and whether it is far off.

    A day is an alert with fewer orders than `low` times that mean or more than `high` times.
    Orders are counted by day first, so what is put in order afterwards is a calendar.
    """
    counted = orders.where("order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
    days = counted.groupBy(F.to_date("order_purchase_timestamp").alias("date")).agg(F.count("*").alias("orders"))
    calendar = every_day(days).join(days, "date", "left").select("date", F.coalesce("orders", F.lit(0)).alias("total_orders"))
    before = Window.orderBy("date").rowsBetween(-DAYS_BEFORE, -1)
    calendar = calendar.withColumns({"days": F.count("*").over(before), "sum": F.sum("total_orders").over(before)})
    # Multiplied instead of divided, the comparison is exact.
    times = F.col("total_orders") * DAYS_BEFORE
    far_off = (times < F.col("sum") * F.lit(Decimal(low))) | (times > F.col("sum") * F.lit(Decimal(high)))
    whole = F.col("days") == DAYS_BEFORE
    return calendar.select(
        "date",
        "total_orders",
        F.when(whole, F.col("sum") / DAYS_BEFORE).alias("avg_orders_28d"),
        (whole & far_off).alias("is_alert"),
    )


def order_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days with far fewer or far more orders than in the four weeks before."""
    return order_volume_alerts_from(star.gold_orders(spark, folder))


# --- cross-check SQL ------------------------------------------------------------------

ORDER_VOLUME_ALERTS_SQL = f"""
WITH bought AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS date FROM ({star.FACT_ORDERS_SQL})
  WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM bought),
counted AS (SELECT d.date, count(b.date) AS total_orders FROM days d LEFT JOIN bought b ON b.date = d.date GROUP BY 1),
compared AS (
  SELECT a.date, any_value(a.total_orders) AS total_orders, CASE WHEN count(b.date) = 28 THEN avg(b.total_orders) END AS mean, sum(b.total_orders) AS orders
  FROM counted a LEFT JOIN counted b ON b.date < a.date AND b.date >= a.date - 28 GROUP BY 1)
SELECT date, total_orders, mean AS avg_orders_28d,
  mean IS NOT NULL AND (56 * total_orders < orders OR 14 * total_orders > orders) AS is_alert
FROM compared"""
