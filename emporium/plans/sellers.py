"""How sellers stand at a moment: their rating when an order was placed, and the orders waiting at them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.running import with_sums_so_far
from emporium.plans import star
from emporium.plans.marts import join_key


def sellers_of_orders(items: DataFrame) -> DataFrame:
    """Each order_id and seller_id with a line, once, under a computed `order_key`."""
    sold = items.where("order_id IS NOT NULL AND seller_id IS NOT NULL")
    return sold.select("order_id", "seller_id").distinct().withColumn("order_key", join_key("order_id"))


def seller_rating_at_purchase_from(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order and seller: how many reviews the seller had before the purchase, and their mean score.

    A review counts for every seller of its order, from right after its creation date.
    """
    sold = sellers_of_orders(items)
    bought = orders.where("order_purchase_timestamp IS NOT NULL").select(
        join_key("order_id").alias("order_key"), F.col("order_purchase_timestamp").alias("time")
    )
    # Reviews of one order and date are added up, so that an order with many of them meets its sellers once.
    scored = reviews.where("review_score IS NOT NULL AND review_creation_date IS NOT NULL")
    scored = scored.groupBy("order_id", F.col("review_creation_date").alias("time")).agg(
        F.count("*").alias("reviews"), F.sum("review_score").alias("score")
    )
    scored = scored.select(join_key("order_id").alias("order_key"), "time", "reviews", "score")
    none = F.lit(0).cast("bigint")
    purchases = sold.join(bought, "order_key").select("seller_id", "time", F.lit(0).alias("is_review"), "order_id", none.alias("reviews"), none.alias("score"))
    written = sold.join(scored, "order_key").select("seller_id", "time", F.lit(1).alias("is_review"), "order_id", "reviews", "score")
    # Reviews of the instant of a purchase come after it and don't count.
    rated = with_sums_so_far(purchases.union(written), "seller_id", "time", "is_review", ["reviews", "score"])
    return rated.where("is_review = 0").select(
        "order_id",
        "seller_id",
        F.col("time").alias("order_purchase_timestamp"),
        F.col("reviews").alias("earlier_reviews"),
        F.try_divide("score", "reviews").alias("avg_review_score"),
    )


def seller_backlog_from(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: the most orders that waited for hand-over at once, and since when.

    An order waits from its purchase until it reaches the carrier, that instant excluded.
    """
    waited = orders.where("order_delivered_carrier_date > order_purchase_timestamp")
    change = "explode(array(struct(order_purchase_timestamp AS time, 1L AS open), struct(order_delivered_carrier_date AS time, -1L AS open))) AS event"
    changes = waited.select(join_key("order_id").alias("order_key"), F.expr(change))
    events = sellers_of_orders(items).join(changes, "order_key").select("seller_id", "event.time", "event.open", F.col("event.open").alias("change"))
    # At one instant hand-overs come first.
    open_orders = with_sums_so_far(events, "seller_id", "time", "change", ["open"]).where("change > 0")
    peak = F.min(F.struct((-F.col("open")).alias("less"), "time"))
    return open_orders.groupBy("seller_id").agg(peak.alias("peak")).select(
        "seller_id", (-F.col("peak.less")).alias("peak_open_orders"), F.col("peak.time").alias("peak_time")
    )


# --- queries over a folder of raw exports ------------------------------------------------


def seller_rating_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """The rating each seller had at the moment of each purchase."""
    return seller_rating_at_purchase_from(
        star.gold_order_items(spark, folder), star.gold_orders(spark, folder), star.gold_reviews(spark, folder)
    )


def seller_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The most orders each seller ever had waiting at once, and when."""
    return seller_backlog_from(star.gold_order_items(spark, folder), star.gold_orders(spark, folder))


# --- cross-check SQL ------------------------------------------------------------------

_SOLD = f"SELECT DISTINCT order_id, seller_id FROM ({star.FACT_ORDER_ITEMS_SQL}) WHERE order_id IS NOT NULL AND seller_id IS NOT NULL"

SELLER_RATING_AT_PURCHASE_SQL = f"""
WITH sold AS ({_SOLD}),
written AS (
  SELECT seller_id, review_creation_date, review_score FROM sold JOIN ({star.FACT_REVIEWS_SQL}) USING (order_id)
  WHERE review_score IS NOT NULL)
SELECT order_id, s.seller_id, any_value(order_purchase_timestamp) AS order_purchase_timestamp,
  count(review_score) AS earlier_reviews, avg(review_score) AS avg_review_score
FROM sold s JOIN ({star.FACT_ORDERS_SQL}) o USING (order_id)
LEFT JOIN written w ON w.seller_id = s.seller_id AND w.review_creation_date < o.order_purchase_timestamp
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2"""

SELLER_BACKLOG_SQL = f"""
WITH waiting AS (
  SELECT seller_id, order_purchase_timestamp AS bought, order_delivered_carrier_date AS handed
  FROM ({_SOLD}) JOIN ({star.FACT_ORDERS_SQL}) USING (order_id)
  WHERE order_delivered_carrier_date > order_purchase_timestamp),
instants AS (
  SELECT a.seller_id, a.bought, count(*) AS open
  FROM (SELECT DISTINCT seller_id, bought FROM waiting) a
  JOIN waiting b ON a.seller_id = b.seller_id AND b.bought <= a.bought AND b.handed > a.bought
  GROUP BY 1, 2)
SELECT seller_id, max(open) AS peak_open_orders, arg_min(bought, (-open, bought)) AS peak_time FROM instants GROUP BY 1"""
