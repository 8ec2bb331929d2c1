"""Which products bring in the revenue, which are bought together, and how each one changed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.coerce import coerce_numbers, normalize_lower
from emporium.operators.running import with_total_so_far
from emporium.plans import measures, silver, star
from emporium.plans.marts import join_key
from emporium.session import new_run_folder
from emporium.sources.storage import read_table, write_table
from emporium.sources.tables import SOURCE_FILE, SOURCE_OFFSET, SOURCE_ROW, data_columns, read_raw, table_order

#: Baskets with more products than this don't form all their pairs.
LARGE_BASKET = 100


def revenue_classes_from(revenue: DataFrame, a: str = "0.80", b: str = "0.95") -> DataFrame:
    """Products (product_id, total_revenue) in classes by the share that better-selling ones hold.

    A product is in class A while the ones before it hold less than `a` of all revenue, in B
    while they hold less than `b`, else in C; products that earned nothing are in C too.
    """
    earned = F.when(F.col("total_revenue") > 0, F.col("total_revenue"))
    products = revenue.where("product_id IS NOT NULL").withColumn("earned", earned)
    order = [F.desc_nulls_last("earned"), F.asc("product_id")]
    ranked, total = with_total_so_far(products, order, "earned", "so_far")
    before = F.col("so_far") - F.col("earned")
    under = lambda share: before < F.lit(Decimal(share) * total)
    return ranked.select(
        "product_id",
        "total_revenue",
        F.when(F.col("earned").isNotNull(), F.try_divide(F.col("so_far").cast("double"), F.lit(float(total)))).alias("cumulative_share"),
        F.when(under(a), "A").when(under(b), "B").otherwise("C").alias("revenue_class"),
    )


def bought_together_from(items: DataFrame, minimum: int = 2) -> DataFrame:
    """Pairs of products in at least `minimum` common baskets, with their lift over chance.

    A basket is the set of products of one order. Products with fewer baskets are dropped
    before pairs are formed. A large basket forms pairs only of products that `minimum` large
    baskets hold; it is otherwise looked up for the pairs that smaller baskets have formed, as
    a pair that it holds alone can't be frequent.
    """
    spark, folder = items.sparkSession, new_run_folder(items.sparkSession, "baskets")
    write_table(items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct(), folder, "lines")
    lines = read_table(spark, folder, "lines")
    n_baskets = lines.select("order_id").distinct().count()
    counts = lines.groupBy("product_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= minimum)
    write_table(_with_sizes(_of_products(lines, counts)), folder, "frequent")
    frequent = read_table(spark, folder, "frequent")

    small = frequent.where(F.col("size").between(2, LARGE_BASKET)).groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("p"))
    pairs = "explode(flatten(transform(p, (a, i) -> transform(slice(p, i + 2, size(p)), b -> struct(a AS a, b AS b))))) AS pair"
    write_table(small.select(F.expr(pairs)).groupBy("pair.a", "pair.b").agg(F.count("*").alias("together")), folder, "pairs")
    formed = read_table(spark, folder, "pairs")
    large = frequent.where(F.col("size") > LARGE_BASKET).select("order_id", "product_id")
    holds = lambda side: large.select(F.col("product_id").alias(side), F.col("order_id").alias("basket"))
    looked_up = formed.join(holds("a"), "a").join(holds("b"), ["b", "basket"]).groupBy("a", "b").agg(F.count("*").alias("together"))
    shared = _of_products(large, large.groupBy("product_id").count().where(F.col("count") >= minimum)).select("order_id", "product_id")
    in_large = shared.alias("x").join(shared.alias("y"), F.expr("x.order_id = y.order_id AND x.product_id < y.product_id"))
    in_large = in_large.groupBy(F.col("x.product_id").alias("a"), F.col("y.product_id").alias("b")).agg(F.count("*").alias("together"))
    in_large = in_large.join(formed, ["a", "b"], "left_anti")

    together = formed.union(looked_up.select("a", "b", "together")).union(in_large).groupBy("a", "b").agg(F.sum("together").alias("together"))
    of = lambda side: counts.select(F.col("product_id").alias(side), F.col("baskets").alias(f"baskets_{side}"))
    found = together.where(F.col("together") >= minimum).join(of("a"), "a").join(of("b"), "b")
    lift = F.col("together") * F.lit(float(n_baskets)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return found.select(
        F.col("a").alias("product_id_a"), F.col("b").alias("product_id_b"), F.col("together").alias("baskets_together"),
        "baskets_a", "baskets_b", lift.alias("lift"),
    )


def _of_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The lines of the given products; a product in very many baskets can be split."""
    return lines.withColumn("_key", join_key("product_id")).join(products.select(join_key("product_id").alias("_key")), "_key", "left_semi").drop("_key")


def _with_sizes(lines: DataFrame) -> DataFrame:
    """The lines with their basket's number of products."""
    sizes = lines.groupBy("order_id").agg(F.count("*").alias("size")).select(join_key("order_id").alias("_key"), "size")
    return lines.withColumn("_key", join_key("order_id")).join(sizes, "_key").drop("_key")


def revenue_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products in classes A, B and C by how much of all revenue they bring in."""
    return revenue_classes_from(measures.kpi_revenue_by_product(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought in the same order, and how much more or less often than chance."""
    return bought_together_from(star.gold_order_items(spark, folder))


#: Rows of a file within which a product's repeated rows are compared in one task.
ROWS_TOGETHER = 1_000_000


def product_versions_from(products: DataFrame, rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """The cleaned product columns with `version` and `is_latest`: each state a product had, in table order.

    A row like the product's row before it is no new version, but a return to an earlier state is.
    Rows without an id count as one product. Stretches of a file are reduced to their changes
    first, so a product that is repeated very often doesn't meet in one task with all its rows.
    """
    found = coerce_numbers(normalize_lower(products, ["product_category_name"]), silver.PRODUCT_NUMBERS)
    columns = data_columns(found)
    state = F.struct(*columns)
    stretch = (SOURCE_FILE, SOURCE_OFFSET, F.floor(F.col(SOURCE_ROW) / rows_together))
    for within in (stretch, ()):
        so_far = Window.partitionBy("product_id", *within).orderBy(*table_order())
        found = found.withColumn("_same", F.lag(state).over(so_far).eqNullSafe(state)).where("NOT _same").drop("_same")
    version, later = F.row_number().over(so_far), F.lead(F.lit(True)).over(so_far)
    return found.select(*columns, version.alias("version"), later.isNull().alias("is_latest"))


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every state in which each product was exported, in order."""
    return product_versions_from(read_raw(spark, folder, "products"))


# --- cross-check SQL ------------------------------------------------------------------

REVENUE_CLASSES_SQL = f"""
WITH ranked AS (
  SELECT *, CASE WHEN total_revenue > 0 THEN total_revenue ELSE 0 END AS earned
  FROM ({measures.KPI_REVENUE_BY_PRODUCT_SQL}) WHERE product_id IS NOT NULL),
summed AS (
  SELECT *, sum(earned) OVER (ORDER BY earned DESC, product_id ROWS UNBOUNDED PRECEDING) AS so_far, sum(earned) OVER () AS total
  FROM ranked)
SELECT product_id, total_revenue, CASE WHEN earned > 0 THEN CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
  CASE WHEN earned = 0 THEN 'C' WHEN 100 * (so_far - earned) < 80 * total THEN 'A'
       WHEN 100 * (so_far - earned) < 95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM summed"""

BOUGHT_TOGETHER_SQL = f"""
WITH lines AS (
  SELECT DISTINCT order_id, product_id FROM ({star.FACT_ORDER_ITEMS_SQL}) WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS baskets FROM lines GROUP BY 1)
SELECT x.product_id AS product_id_a, y.product_id AS product_id_b, count(*) AS baskets_together,
  any_value(a.baskets) AS baskets_a, any_value(b.baskets) AS baskets_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM lines) / (any_value(a.baskets) * any_value(b.baskets)) AS lift
FROM lines x JOIN lines y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN counts a ON a.product_id = x.product_id JOIN counts b ON b.product_id = y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""
