"""How likely an order's buyer is to leave a low review score, from how its delivery went.

Orders are put into cells by how late they came and how long they took. A cell's share of
low-rated orders among those already reviewed is its risk. Cells with few orders lean on all
orders that were as late, and these on all orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from emporium.functions.calendar import whole_days
from emporium.plans import layers, star
from emporium.plans.marts import join_key

#: Learn from orders delivered and reviewed before this time; estimate for those delivered since.
CUTOFF = "2018-04-01 00:00:00"
#: Highest score that counts as low.
LOW_SCORE = 2
#: How many orders of its own a cell needs to count as much as what it leans on.
LEANING = 50
#: Days of one step of the time taken, and the number of steps; the last one is open.
STEP_DAYS, STEPS = 5, 9
#: Unknown, in time, less than a week late, later.
LATENESS = 4


def _cell() -> Column:
    """Number of an order's cell: lateness, then time taken (0 if unknown)."""
    arrived, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = F.when(promised.isNull(), 0).when(arrived <= promised, 1).when(whole_days(promised, arrived) < 7, 2).otherwise(3)
    steps = F.floor(whole_days("order_purchase_timestamp", arrived) / STEP_DAYS)
    taken = F.coalesce(F.greatest(F.lit(0), F.least(steps, F.lit(STEPS - 1))) + 1, F.lit(0))
    return late * (STEPS + 1) + F.when(F.col("order_purchase_timestamp").isNull(), 0).otherwise(taken)


def risk_by_cell(reviewed: DataFrame) -> DataFrame:
    """(cell, low_score_probability) of every cell, from reviewed orders (cell, low); null without any order."""
    counted = reviewed.groupBy("cell").agg(F.count("*").alias("orders"), F.count_if("low").alias("low"))
    cells = reviewed.sparkSession.range(LATENESS * (STEPS + 1)).select(F.col("id").alias("cell"))
    cells = cells.join(counted, "cell", "left").fillna(0, ["orders", "low"])
    # There are only as many rows as cells, so one task may add them all up.
    alike, everyone = W.partitionBy(F.floor(F.col("cell") / (STEPS + 1))), W.partitionBy(F.lit(0))
    leaning = lambda low, orders, on: (low + LEANING * on) / (orders + LEANING)
    share = F.try_divide(F.sum("low").over(everyone), F.sum("orders").over(everyone))
    as_late = leaning(F.sum("low").over(alike), F.sum("orders").over(alike), share)
    return cells.select("cell", leaning(F.col("low"), F.col("orders"), as_late).alias("low_score_probability"))


def low_review_risk_from(orders: DataFrame, reviews: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """(order_id, low_score_probability) of the orders delivered at or after the cutoff.

    An order is low-rated if any of its reviews is. Reviews written since the cutoff are not
    looked at, nor are those of the orders that get an estimate.
    """
    cutoff = F.lit(cutoff).cast("timestamp_ntz")
    arrived = F.col("order_delivered_customer_date")
    delivered = orders.where(F.col("order_id").isNotNull() & arrived.isNotNull())
    past = delivered.where(arrived < cutoff).select(join_key("order_id").alias("_key"), _cell().alias("cell"))
    scored = reviews.where((F.col("review_creation_date") < cutoff) & F.col("review_score").isNotNull())
    rated = scored.groupBy("order_id").agg((F.min("review_score") <= LOW_SCORE).alias("low"))
    reviewed = past.join(rated.select(join_key("order_id").alias("_key"), "low"), "_key")
    scored_now = delivered.where(arrived >= cutoff).select("order_id", _cell().alias("cell"))
    return scored_now.join(F.broadcast(risk_by_cell(reviewed)), "cell").select("order_id", "low_score_probability")


def low_review_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per order delivered since the cutoff: how likely a low review score is."""
    tables = layers.silver_from_folder(spark, folder)
    return low_review_risk_from(tables["orders"], tables["order_reviews"])


# --- cross-check SQL ------------------------------------------------------------------

LOW_REVIEW_RISK_SQL = f"""
WITH delivered AS (
  SELECT order_id, order_delivered_customer_date AS arrived,
    CASE WHEN order_estimated_delivery_date IS NULL THEN 'unknown'
      WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'in time'
      WHEN order_delivered_customer_date < order_estimated_delivery_date + INTERVAL 7 DAY THEN 'late'
      ELSE 'very late' END AS lateness,
    CASE WHEN order_purchase_timestamp IS NULL THEN -1
      ELSE greatest(0, least(8, floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 432000))) END AS taken
  FROM ({star.FACT_ORDERS_SQL}) WHERE order_id IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
rated AS (
  SELECT order_id, CAST(min(review_score) <= 2 AS INT) AS low FROM ({star.FACT_REVIEWS_SQL})
  WHERE review_creation_date < TIMESTAMP '{CUTOFF}' AND review_score IS NOT NULL GROUP BY 1),
learned AS (SELECT * FROM delivered JOIN rated USING (order_id) WHERE arrived < TIMESTAMP '{CUTOFF}'),
everyone AS (SELECT avg(low) AS share FROM learned),
as_late AS (
  SELECT d.lateness, (coalesce(l.low, 0) + 50 * share) / (coalesce(l.orders, 0) + 50) AS share
  FROM (SELECT DISTINCT lateness FROM delivered) d CROSS JOIN everyone
  LEFT JOIN (SELECT lateness, sum(low) AS low, count(*) AS orders FROM learned GROUP BY 1) l USING (lateness)),
cells AS (SELECT lateness, taken, sum(low) AS low, count(*) AS orders FROM learned GROUP BY 1, 2)
SELECT order_id, (coalesce(low, 0) + 50 * share) / (coalesce(orders, 0) + 50) AS low_score_probability
FROM delivered JOIN as_late USING (lateness) LEFT JOIN cells USING (lateness, taken)
WHERE arrived >= TIMESTAMP '{CUTOFF}'"""
