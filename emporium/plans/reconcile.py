"""Audits across tables: payments against sales, and rows whose partner is missing.

Both sides of a comparison are stacked and grouped by key instead of joined. Spark then
sums hot keys before the shuffle, and a key that one side lacks needs no outer join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import layers, star
from emporium.plans.marts import MONEY

#: Parent table and key, child table and key.
RELATIONSHIPS = (
    ("dim_customers", "customer_id", "fact_orders", "customer_id"),
    ("dim_date", "date_id", "fact_orders", "purchase_date_id"),
    ("fact_orders", "order_id", "fact_order_items", "order_id"),
    ("fact_orders", "order_id", "fact_payments", "order_id"),
    ("fact_orders", "order_id", "fact_reviews", "order_id"),
    ("fact_orders", "order_id", "fact_delivery", "order_id"),
    ("dim_products", "product_id", "fact_order_items", "product_id"),
    ("dim_sellers", "seller_id", "fact_order_items", "seller_id"),
)


def payment_reconciliation_from(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the value of their lines; a missing side counts as 0."""
    none = F.lit(0).cast(MONEY)
    sold = items.select("order_id", F.coalesce("total_item_value", none).alias("sold"), none.alias("paid"))
    paid = payments.select("order_id", none.alias("sold"), F.coalesce("payment_value", none).alias("paid"))
    sums = sold.union(paid).where("order_id IS NOT NULL").groupBy("order_id")
    return sums.agg(F.sum("sold").cast(MONEY).alias("total_sales"), F.sum("paid").cast(MONEY).alias("payment_value")).where(
        "total_sales <> payment_value"
    ).withColumn("payment_difference", F.expr("payment_value - total_sales").cast(MONEY))


def relationship_audit_from(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per relationship of the star schema: child rows, null keys, orphans, and parents without children."""
    sides: dict[str, list] = {}
    for parent, parent_key, child, child_key in RELATIONSHIPS:
        for table, key, is_parent in ((parent, parent_key, 1), (child, child_key, 0)):
            side = F.struct(
                F.lit(parent).alias("parent_table"),
                F.lit(child).alias("child_table"),
                F.col(key).cast("string").alias("key"),
                F.lit(is_parent).alias("parents"),
                F.lit(1 - is_parent).alias("children"),
            )
            sides.setdefault(table, []).append(side)
    # Each table is read once, however many relationships it is part of.
    keys = [tables[name].select(F.inline(F.array(*found))) for name, found in sides.items()]
    per_key = reduce(DataFrame.union, keys).groupBy("parent_table", "child_table", "key")
    per_key = per_key.agg(F.sum("parents").alias("parents"), F.sum("children").alias("children"))
    total = lambda what, name: F.coalesce(F.sum(F.expr(what)), F.lit(0)).alias(name)
    found = per_key.groupBy("parent_table", "child_table").agg(
        total("children", "total_rows"),
        total("IF(key IS NULL, children, 0)", "null_keys"),
        total("IF(key IS NOT NULL AND parents = 0, children, 0)", "orphan_rows"),
        total("IF(key IS NOT NULL AND children = 0, parents, 0)", "childless_parents"),
    )
    every = found.sparkSession.createDataFrame(
        [(parent, child) for parent, _, child, _ in RELATIONSHIPS], "parent_table string, child_table string"
    )
    return every.join(found, ["parent_table", "child_table"], "left").fillna(0)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments don't add up to the value of their lines."""
    return payment_reconciliation_from(star.gold_order_items(spark, folder), star.gold_payments(spark, folder))


def relationship_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The star schema's eight relationships: rows without a parent, and parents without rows."""
    return relationship_audit_from(layers.gold_from_folder(spark, folder))


# --- cross-check SQL ------------------------------------------------------------------

PAYMENT_RECONCILIATION_SQL = f"""
WITH sales AS (SELECT order_id, sum(total_item_value) AS sold FROM ({star.FACT_ORDER_ITEMS_SQL}) GROUP BY 1),
payments AS (SELECT order_id, sum(payment_value) AS paid FROM ({star.FACT_PAYMENTS_SQL}) GROUP BY 1)
SELECT order_id, CAST(coalesce(sold, 0) AS DECIMAL(18,2)) AS total_sales,
  CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS payment_value,
  CAST(coalesce(paid, 0) - coalesce(sold, 0) AS DECIMAL(18,2)) AS payment_difference
FROM sales FULL JOIN payments USING (order_id)
WHERE order_id IS NOT NULL AND coalesce(sold, 0) <> coalesce(paid, 0)"""

_TABLE_SQL = {
    "dim_customers": star.DIM_CUSTOMERS_SQL,
    "dim_date": star.DIM_DATE_SQL,
    "dim_products": star.DIM_PRODUCTS_SQL,
    "dim_sellers": star.DIM_SELLERS_SQL,
    "fact_orders": star.FACT_ORDERS_SQL,
    "fact_order_items": star.FACT_ORDER_ITEMS_SQL,
    "fact_payments": star.FACT_PAYMENTS_SQL,
    "fact_reviews": star.FACT_REVIEWS_SQL,
    "fact_delivery": star.FACT_DELIVERY_SQL,
}
RELATIONSHIP_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT '{parent}' AS parent_table, '{child}' AS child_table, (SELECT count(*) FROM ({_TABLE_SQL[child]})) AS total_rows,
  (SELECT count(*) FROM ({_TABLE_SQL[child]}) WHERE {child_key} IS NULL) AS null_keys,
  (SELECT count(*) FROM ({_TABLE_SQL[child]}) c WHERE {child_key} IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ({_TABLE_SQL[parent]}) p WHERE p.{parent_key} = c.{child_key})) AS orphan_rows,
  (SELECT count(*) FROM ({_TABLE_SQL[parent]}) p WHERE {parent_key} IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ({_TABLE_SQL[child]}) c WHERE p.{parent_key} = c.{child_key})) AS childless_parents"""
    for parent, parent_key, child, child_key in RELATIONSHIPS
)
