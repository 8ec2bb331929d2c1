"""Hot keys: one key (and one run of copies) holding a third of the rows.

The rows are made up for the test. Results are checked against a plain
Python computation, and plans are checked to shrink hot groups before the
shuffle.
"""

import pytest
from pyspark.sql import functions as F

from emporium.operators.dedup import drop_identical_rows, keep_first_per_key
from emporium.plans import marts


def _positions(rows):
    return [(*r, "t.parquet", 0, i) for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def hot_rows():
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            rows.append(("hot", f"v{i}"))          # one key, many values
        elif i % 3 == 1:
            rows.append(("copy", "same"))          # one run of identical rows
        else:
            rows.append((f"k{i % 97}", f"v{i}"))
    rows.append((None, "null key a"))
    rows.append((None, "null key b"))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(
        _positions(rows), "k string, v string, _source_file string, _source_offset bigint, _source_row bigint"
    ).repartition(7)


def test_first_row_per_hot_key(spark, hot_rows):
    got = {r.k: r.v for r in keep_first_per_key(_frame(spark, hot_rows), ["k"]).collect()}
    want = {}
    for k, v in hot_rows:
        want.setdefault(k, v)
    assert got == want


def test_identical_rows_of_a_hot_run(spark, hot_rows):
    got = sorted((r.k or "", r.v) for r in drop_identical_rows(_frame(spark, hot_rows)).collect())
    want = sorted({(k or "", v) for k, v in hot_rows})
    assert got == want


def test_hot_groups_shrink_before_the_shuffle(spark, hot_rows):
    plan = keep_first_per_key(_frame(spark, hot_rows), ["k"])._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(k" in line]
    assert partial and exchange and min(exchange) < max(partial)  # the limit sits below the exchange


def test_hot_seller_totals(spark):
    # made-up order lines: one seller holds a third of them
    items = spark.createDataFrame(
        [(f"o{i}", 1, "p", "hot" if i % 3 == 0 else f"s{i % 5}", 1.5, 0.5) for i in range(3000)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double",
    ).withColumns({"price": F.col("price").cast("decimal(18,2)"), "freight_value": F.col("freight_value").cast("decimal(18,2)")})
    sellers = spark.createDataFrame([("hot", "x", "Y")] + [(f"s{i}", "c", "S") for i in range(5)],
                                    "seller_id string, seller_city string, seller_state string")
    got = {r.seller_id: r for r in marts.agg_seller_performance_from(items, sellers).collect()}
    assert got["hot"].total_orders == 1000 and got["hot"].total_items == 1000
    assert float(got["hot"].total_sales) == 2000.0


def test_null_product_keys_spread_and_match_nothing(spark):
    # made-up lines: a third have no product id
    items = spark.createDataFrame(
        [(f"o{i}", 1, None if i % 3 == 0 else f"p{i % 4}", "s", 2.0, 1.0) for i in range(600)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double",
    ).withColumns({"price": F.col("price").cast("decimal(18,2)"), "freight_value": F.col("freight_value").cast("decimal(18,2)")})
    products = spark.createDataFrame([("p0", "toys"), ("p1", None), ("p2", "books")],
                                     "product_id string, product_category_name_english string")
    keys = items.select(marts.spread_null_key("product_id", items.columns).alias("k")).where(F.col("product_id").isNull())
    assert keys.distinct().count() == 200
    got = {r.product_category_name_english: r.total_items for r in marts.agg_sales_by_category_from(items, products).collect()}
    assert got == {"toys": 100, "books": 100, "not_informed": 400}


def test_reviews_of_a_hot_order_are_split_over_tasks(spark):
    # made-up reviews: one order has half of them
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        order = "IF(id % 2 = 0, 'hot', CAST(id AS STRING)) AS order_id"
        reviews = spark.range(60000, numPartitions=8).selectExpr("uuid() AS review_id", order, "5 AS review_score")
        bought = "TIMESTAMP_NTZ '2017-01-05 00:00:00' AS order_purchase_timestamp"
        orders = spark.range(60000, numPartitions=8).selectExpr(order).distinct().selectExpr("order_id", bought)
        found = marts.satisfaction_by_month_detail(orders, reviews)
        assert [(r.year_month, r.total_reviews) for r in found.collect()] == [("2017-01", 60000)]
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_packed_ids_keep_any_text(spark):
    ids = ["0a1f" * 8, "0A1F", "abc", "", " ", "0a\n", "é", "00", "\u0000", "\u00010a", None]
    rows = [(i, i, "t.parquet", 0, n) for n, i in enumerate(ids * 2)]
    table = spark.createDataFrame(rows, "a_id string, b_id string, _source_file string, _source_offset bigint, _source_row bigint")
    want = sorted(((i, i) for i in ids), key=str)
    for found in (drop_identical_rows(table), keep_first_per_key(table, ["a_id"]), keep_first_per_key(table, ["a_id", "b_id"])):
        assert sorted(((r.a_id, r.b_id) for r in found.collect()), key=str) == want


def test_hexadecimal_ids_are_shuffled_as_bytes(spark):
    table = spark.createDataFrame([("0a1f", 1), ("0a1f", 1)], "order_id string, n int").repartition(7)
    plan = drop_identical_rows(table)._jdf.queryExecution().executedPlan().toString()
    assert "unhex(" in plan[plan.index("Exchange hashpartitioning") :]
