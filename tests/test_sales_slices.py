"""Lines stored by month and the sales cube: against SQL over the sample tables, and on rows made up for the test."""

import os
import tempfile
from decimal import Decimal

import pytest

from emporium.plans import marts, sales_slices
from emporium.sources.months import replace_months, stored_months
from tests.helpers import assert_same, spark_rows

CASES = [
    (sales_slices.monthly_partitions, sales_slices.MONTHLY_PARTITIONS_SQL),
    (sales_slices.sales_cube, sales_slices.SALES_CUBE_SQL),
    (sales_slices.moving_sales, sales_slices.MOVING_SALES_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_equals_sql(spark, sf001, duck_sf001, query, sql):
    assert_same(query(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_equals_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql)


def _lines(spark, *rows):
    return spark.createDataFrame(list(rows), "order_id string, year_month string")


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.startswith("part-") and "/index" not in d}


def test_a_month_is_replaced_alone(spark):
    root = tempfile.mkdtemp(prefix="months-")
    first = _lines(spark, ("a", "2017-01"), ("b", "2017-02"), ("c", "2017-03"), ("d", None))
    replace_months(first, root)
    before = _files(root)
    replace_months(_lines(spark, ("x", "2017-01"), ("e", "2017-02"), ("f", "2017-02"), ("y", None)), root, ["2017-02", "2017-03"])
    rows = lambda *period: sorted(tuple(r) for r in stored_months(first, root, *period).collect() if r.year_month) 
    assert rows() == [("a", "2017-01"), ("e", "2017-02"), ("f", "2017-02")]
    assert [r.order_id for r in stored_months(first, root).where("year_month IS NULL").collect()] == ["y"]
    assert before.items() <= _files(root).items()
    assert rows("2017-02", "2017-09") == [("e", "2017-02"), ("f", "2017-02")]
    read = {f.rsplit("year_month=", 1)[1][:7] for f in stored_months(first, root, "2017-01", "2017-01").inputFiles()}
    assert stored_months(first, root, "2018-01").collect() == [] and "2017-01" in read
    plan = stored_months(first, root, "2017-01", "2017-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [year_month" in plan or "PartitionFilters: [isnotnull(year_month" in plan


def test_a_write_that_stops_changes_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="months-")
    first = _lines(spark, ("a", "2017-01"))
    replace_months(first, root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr("emporium.sources.months._read", stop)
        with pytest.raises(RuntimeError):
            replace_months(_lines(spark, ("b", "2017-01")), root)
    assert [r.order_id for r in stored_months(first, root).collect()] == ["a"]
    replace_months(first.limit(0), root)
    assert stored_months(first, root).collect() == []


def test_months_one_after_the_other_equal_all_at_once(spark, odd):
    items, orders = sales_slices.star.gold_order_items(spark, odd), sales_slices.star.gold_orders(spark, odd)
    whole = spark_rows(sales_slices.monthly_partitions(spark, odd))
    months = sorted({r.year_month for r in sales_slices.star.with_purchase_month(orders).select("year_month").distinct().collect()})
    root = tempfile.mkdtemp(prefix="months-")
    cut = len(months) // 2
    for named in (months[:cut], months[cut:], ["1999-01"]):
        found = sales_slices.refresh_months(items, orders, root, named)
    assert spark_rows(found) == whole


def test_cube_totals_equal_monthly_sales(spark, odd):
    cube = sales_slices.sales_cube(spark, odd).where("all_states AND all_categories AND NOT all_months AND year_month IS NOT NULL")
    assert spark_rows(cube.select("year_month", *marts.SALES_COLUMNS)) == spark_rows(marts.agg_sales_by_month(spark, odd))


def test_cube_repeats_no_orders_for_its_totals(spark, odd):
    plan = sales_slices.sales_cube(spark, odd)._jdf.queryExecution().executedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand" in line]
    assert repeated and not any("order_id" in line or "_order_key" in line for line in repeated)


def test_an_unknown_label_is_not_a_total(spark):
    items = spark.createDataFrame([("o1", 1, "p", Decimal(3)), ("o2", None, None, None), (None, 1, "p", Decimal(4))], "order_id string, order_item_id int, product_id string, price decimal(18,2)")
    items = items.selectExpr("*", "CAST(1 AS DECIMAL(18,2)) AS freight_value", "CAST(price + 1 AS DECIMAL(18,2)) AS total_item_value")
    orders = spark.sql("SELECT 'o1' AS order_id, 'c' AS customer_id, TIMESTAMP_NTZ '2017-01-05 00:00:00' AS order_purchase_timestamp")
    customers = spark.sql("SELECT 'c' AS customer_id, CAST(NULL AS STRING) AS customer_state")
    products = spark.sql("SELECT 'p' AS product_id, 'toys' AS product_category_name_english")
    found = sales_slices.sales_cube_from(items, orders, customers, products)
    by_month = {(r.year_month, r.all_months): (r.total_orders, r.total_items, r.total_sales) for r in found.where("all_states AND all_categories").collect()}
    assert by_month == {("2017-01", False): (1, 1, Decimal(4)), (None, False): (1, 1, Decimal(5)), (None, True): (2, 2, Decimal(9))}


def test_moving_sales_count_days_without_orders(spark):
    orders = spark.createDataFrame(
        [("a", "2018-01-01 23:59:59"), ("b", "2018-01-04 00:00:00"), ("undated", None)], "order_id string, bought string"
    ).selectExpr("order_id", "CAST(bought AS TIMESTAMP_NTZ) AS order_purchase_timestamp")
    lines = [("a", "1", "5.00"), ("a", "2", "2.00"), ("b", "1", None), ("undated", "1", "9.00"), ("lost", "1", "9.00")]
    items = spark.createDataFrame(lines, "order_id string, order_item_id string, price string").selectExpr(
        "order_id", "order_item_id", "CAST(price AS DECIMAL(18,2)) AS price", "CAST(1 AS DECIMAL(18,2)) AS freight_value"
    )
    found = sales_slices.moving_sales_from(orders, items, days=3).orderBy("date").collect()
    assert [(r.date.day, r.total_sales, r.sales_3d) for r in found] == [(1, 9, None), (2, 0, None), (3, 0, 9), (4, 0, 0)]
    assert sales_slices.moving_sales_from(orders.limit(0), items).collect() == []
