"""Order lines prepared for slicing: stored by purchase month, summed for every combination of labels, and by day."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans import alerts, marts, silver, star
from emporium.plans.marts import MONEY, NOT_INFORMED, SALES_COLUMNS, join_key, spread_null_key
from emporium.session import new_run_folder
from emporium.sources.months import MONTH, replace_months, stored_months

#: What the cube keeps or totals, and the flag that tells which.
LABELS = {MONTH: "all_months", "customer_state": "all_states", "product_category_name_english": "all_categories"}


def lines_with_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with the month of their order's purchase, null where that is unknown."""
    months = star.with_purchase_month(orders).select(join_key("order_id").alias("_order_key"), MONTH)
    lines = items.withColumn("_order_key", spread_null_key("order_id", items.columns))
    return lines.join(months, "_order_key", "left").drop("_order_key")


def refresh_months(items: DataFrame, orders: DataFrame, root: str, months: Collection[str] | None = None) -> DataFrame:
    """Replace months (default: all) of the lines stored under `root`; the lines and sales of each stored month."""
    lines = lines_with_month(items, orders)
    replace_months(lines, root, months)
    return stored_months(lines, root).groupBy(MONTH).agg(
        F.count("*").alias("row_count"), F.coalesce(F.sum("total_item_value"), F.lit(0)).cast(MONEY).alias("total_sales")
    )


def sales_cube_from(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by month, customer state and category, with every total over one, two or all three.

    Lines are added up by order and category before they meet the order's month and state, and
    then by these three labels, so that the eight kinds of totals only add up a short table. An
    order has one month and one state, so orders add up over these. Over categories they don't:
    there an order counts where its first category is.
    """
    categories = products.select(join_key("product_id").alias("_product_key"), "product_category_name_english")
    lines = items.withColumn("_product_key", spread_null_key("product_id", items.columns)).join(categories, "_product_key", "left")
    category = F.coalesce("product_category_name_english", F.lit(NOT_INFORMED)).alias("product_category_name_english")
    sold = lines.groupBy("order_id", category).agg(
        F.count("order_item_id").alias("items"),
        *[F.sum(c).alias(c) for c in ("price", "freight_value", "total_item_value")],
    )
    states = customers.select(join_key("customer_id").alias("_customer_key"), "customer_state")
    placed = orders.where("order_id IS NOT NULL").select("order_id", "customer_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias(MONTH))
    placed = placed.withColumn("_customer_key", spread_null_key("customer_id", ["order_id"])).join(states, "_customer_key", "left")
    placed = placed.select(join_key("order_id").alias("_order_key"), MONTH, "customer_state")
    sold = sold.withColumn("_order_key", spread_null_key("order_id", ["product_category_name_english"])).join(placed, "_order_key", "left")
    by_category = Window.partitionBy("_order_key").orderBy("product_category_name_english")
    sold = sold.withColumn("_first", F.row_number().over(by_category) == 1)
    amounts = ("items", "price", "freight_value", "total_item_value")
    sold = sold.groupBy(*LABELS).agg(
        F.count("order_id").alias("orders"),
        F.count(F.when(F.col("_first"), F.col("order_id"))).alias("first_orders"),
        *[F.sum(c).alias(c) for c in amounts],
    )
    orders_sold = F.when(F.grouping("product_category_name_english") == 1, F.sum("first_orders")).otherwise(F.sum("orders"))
    money = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY) for c in amounts[1:]]
    return sold.cube(*LABELS).agg(
        *[(F.grouping(label) == 1).alias(flag) for label, flag in LABELS.items()],
        *[c.alias(name) for name, c in zip(SALES_COLUMNS, [orders_sold, F.sum("items"), *money], strict=True)],
    )


# --- queries over a folder of raw exports ------------------------------------------------


def monthly_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Store all order lines by purchase month and count what each month holds."""
    root = new_run_folder(spark, "lines-by-month")
    return refresh_months(star.gold_order_items(spark, folder), star.gold_orders(spark, folder), root)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, customer state and category with every subtotal."""
    return sales_cube_from(
        star.gold_order_items(spark, folder),
        star.gold_orders(spark, folder),
        star.gold_customers(spark, folder),
        star.gold_products(spark, folder),
    )


def moving_sales_from(orders: DataFrame, items: DataFrame, days: int = 28) -> DataFrame:
    """Per calendar day: its sales, and those of the `days` days that end with it.

    Days without orders have sales of 0. The sum is null while fewer days are known. Sales are
    added up by day first, so what is put in order afterwards is a calendar.
    """
    dated = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("date")).where("date IS NOT NULL")
    sold = marts.order_line_totals(items).join(dated, "order_id").groupBy("date").agg(F.sum("sales").alias("total_sales"))
    sold = alerts.every_day(sold).join(sold, "date", "left").fillna(0, ["total_sales"])
    ending = Window.orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    whole = F.count("*").over(ending) == days
    return sold.select("date", "total_sales", F.when(whole, F.sum("total_sales").over(ending)).alias(f"sales_{days}d"))


def moving_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of every day and of the four weeks up to it."""
    return moving_sales_from(star.gold_orders(spark, folder), star.gold_order_items(spark, folder))


# --- cross-check SQL ------------------------------------------------------------------

MONTHLY_PARTITIONS_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS row_count,
  CAST(coalesce(sum(total_item_value), 0) AS DECIMAL(18,2)) AS total_sales
FROM ({star.FACT_ORDER_ITEMS_SQL}) i LEFT JOIN ({star.FACT_ORDERS_SQL}) o ON i.order_id = o.order_id
GROUP BY 1"""

SALES_CUBE_SQL = f"""
WITH lines AS (
  SELECT i.*, strftime(order_purchase_timestamp, '%Y-%m') AS year_month, customer_state,
    coalesce(product_category_name_english, '{NOT_INFORMED}') AS category
  FROM ({star.FACT_ORDER_ITEMS_SQL}) i
  LEFT JOIN ({star.FACT_ORDERS_SQL}) o ON i.order_id = o.order_id
  LEFT JOIN ({star.DIM_CUSTOMERS_SQL}) c ON o.customer_id = c.customer_id
  LEFT JOIN ({star.DIM_PRODUCTS_SQL}) p ON i.product_id = p.product_id)
SELECT year_month, customer_state, category, grouping(year_month) = 1 AS all_months, grouping(customer_state) = 1 AS all_states,
  grouping(category) = 1 AS all_categories, count(DISTINCT order_id) AS total_orders, count(order_item_id) AS total_items,
  coalesce(sum(price), 0) AS total_revenue, coalesce(sum(freight_value), 0) AS total_freight, coalesce(sum(total_item_value), 0) AS total_sales
FROM lines GROUP BY CUBE (year_month, customer_state, category)"""

MOVING_SALES_SQL = f"""
WITH sold AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS date, {marts.SALES_TOTALS_SQL}
  FROM ({silver.SILVER_ORDER_ITEMS_FROM}) i JOIN ({silver.SILVER_ORDERS_FROM}) o ON i.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM sold)
SELECT d.date, coalesce(any_value(s.total_sales) FILTER (s.date = d.date), 0) AS total_sales,
  CASE WHEN d.date >= (SELECT min(date) FROM sold) + 27 THEN coalesce(sum(s.total_sales), 0) END AS sales_28d
FROM days d LEFT JOIN sold s ON s.date BETWEEN d.date - 27 AND d.date GROUP BY d.date"""
