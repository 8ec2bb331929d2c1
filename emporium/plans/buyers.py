"""People behind the customer ids: who buys again, where, and how soon.

Every order has a customer id of its own; `customer_unique_id` is the person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.calendar import month_key
from emporium.plans import star
from emporium.plans.marts import MONEY, join_key, order_line_totals
from emporium.session import new_run_folder
from emporium.sources.storage import read_table, write_table


#: Binary logarithm of a summary's number of registers; estimates are off by 0.8 % as a rule.
SKETCH_LOG_SIZE = 14


def orders_of_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that belong to a known person, with customer_unique_id and customer_state."""
    people = customers.where("customer_unique_id IS NOT NULL").select(
        join_key("customer_id").alias("_customer_key"), "customer_unique_id", "customer_state"
    )
    known = orders.where("order_id IS NOT NULL").withColumn("_customer_key", join_key("customer_id"))
    return known.join(people, "_customer_key").drop("_customer_key")


def repeat_buyers_from(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and spend per state of everyone with two or more orders over all states.

    Spend is null where no line of those orders has a value.
    """
    owned = orders_of_people(orders.select("order_id", "customer_id"), customers)
    sales = order_line_totals(items).select("order_id", "sales")
    per_state = (
        owned.join(sales, "order_id", "left")
        .groupBy("customer_unique_id", "customer_state")
        .agg(F.count("order_id").alias("total_orders"), F.sum("sales").cast(MONEY).alias("total_sales"))
    )
    everywhere = F.sum("total_orders").over(Window.partitionBy("customer_unique_id"))
    return per_state.withColumn("_all_orders", everywhere).where("_all_orders >= 2").drop("_all_orders")


def buyer_cohorts_from(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of its people bought, and their share."""
    dated = orders.select("order_id", "customer_id", "order_purchase_timestamp").where("order_purchase_timestamp IS NOT NULL")
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    active = orders_of_people(dated, customers).select("customer_unique_id", month).distinct()
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    after = F.expr("(year(month) - year(first)) * 12 + month(month) - month(first)")
    buyers = (
        active.withColumn("first", first)
        .groupBy(month_key("first").alias("cohort_month"), after.alias("months_after"))
        .agg(F.count("*").alias("buyers"))
    )
    # Everyone buys in their first month, so its buyers are the whole cohort and the largest number.
    people = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return buyers.withColumn("buyer_share", F.col("buyers") / people)


def daily_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase day, a small summary from which the number of different buyers can be estimated."""
    dated = orders.select("order_id", "customer_id", "order_purchase_timestamp").where("order_purchase_timestamp IS NOT NULL")
    day = F.to_date("order_purchase_timestamp").alias("day")
    return orders_of_people(dated, customers).groupBy(day).agg(
        F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_LOG_SIZE)).alias("buyers")
    )


def buyers_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """One row, `buyers_estimate`: the different buyers from day `first` to day `last`, both included."""
    merged = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return merged.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("buyers_estimate"))


def buyers_in_month_ranges(sketches: DataFrame) -> DataFrame:
    """The different buyers from each month to each later one, itself included, from daily summaries.

    Months are few, and each one's summary is merged into the ranges that it ends or lies in.
    """
    months = sketches.groupBy(month_key("day").alias("to_month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    until_now = Window.orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    ranges = months.withColumn("from_months", F.collect_list("to_month").over(until_now))
    ranges = ranges.select("to_month", "buyers", F.explode("from_months").alias("from_month"))
    since = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("buyers").over(since))
    return ranges.select("from_month", "to_month", merged.cast("double").alias("buyers_estimate"))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """People with more than one order, with their order count and spend per state."""
    return repeat_buyers_from(
        star.gold_orders(spark, folder), star.gold_order_items(spark, folder), star.gold_customers(spark, folder)
    )


def buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention: of the people who first bought in a month, how many bought in each later one."""
    return buyer_cohorts_from(star.gold_orders(spark, folder), star.gold_customers(spark, folder))


def buyers_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """How many different people bought in every range of months, from stored daily summaries."""
    root = new_run_folder(spark, "buyers")
    write_table(daily_buyer_sketches(star.gold_orders(spark, folder), star.gold_customers(spark, folder)), root, "daily_buyers")
    return buyers_in_month_ranges(read_table(spark, root, "daily_buyers"))


# --- cross-check SQL ------------------------------------------------------------------

REPEAT_BUYERS_SQL = f"""
WITH owned AS (
  SELECT c.customer_unique_id, c.customer_state, o.order_id
  FROM ({star.FACT_ORDERS_SQL}) o JOIN ({star.DIM_CUSTOMERS_SQL}) c ON o.customer_id = c.customer_id
  WHERE o.order_id IS NOT NULL AND c.customer_unique_id IS NOT NULL)
SELECT customer_unique_id, customer_state, count(DISTINCT owned.order_id) AS total_orders,
  CAST(sum(total_item_value) AS DECIMAL(18,2)) AS total_sales
FROM owned LEFT JOIN ({star.FACT_ORDER_ITEMS_SQL}) i ON i.order_id = owned.order_id
WHERE customer_unique_id IN (SELECT customer_unique_id FROM owned GROUP BY 1 HAVING count(DISTINCT order_id) > 1)
GROUP BY 1, 2"""

BUYER_COHORTS_SQL = f"""
WITH bought AS (
  SELECT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
  FROM ({star.FACT_ORDERS_SQL}) o JOIN ({star.DIM_CUSTOMERS_SQL}) c ON o.customer_id = c.customer_id
  WHERE o.order_id IS NOT NULL AND c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
cohort AS (SELECT person, min(month) AS first FROM bought GROUP BY 1),
size AS (SELECT first, count(*) AS people FROM cohort GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(date_diff('month', first, month) AS INTEGER) AS months_after,
  count(DISTINCT person) AS buyers, count(DISTINCT person) / any_value(people) AS buyer_share
FROM bought JOIN cohort USING (person) JOIN size USING (first)
GROUP BY first, month"""

#: Exact numbers, which the estimates come near.
BUYERS_IN_ANY_PERIOD_SQL = f"""
WITH bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
  FROM ({star.FACT_ORDERS_SQL}) o JOIN ({star.DIM_CUSTOMERS_SQL}) c ON o.customer_id = c.customer_id
  WHERE o.order_id IS NOT NULL AND c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
months AS (SELECT DISTINCT month FROM bought)
SELECT a.month AS from_month, b.month AS to_month, CAST(count(DISTINCT person) AS DOUBLE) AS buyers
FROM months a JOIN months b ON a.month <= b.month JOIN bought ON bought.month BETWEEN a.month AND b.month
GROUP BY 1, 2"""
