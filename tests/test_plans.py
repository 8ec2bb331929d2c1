"""Plan-level properties: results do not depend on partitioning; no Python in the plans."""

import pytest

from emporium.plans import marts, measures, reports, silver
from tests.helpers import spark_rows

QUERIES = [
    silver.silver_orders,
    silver.silver_order_items,
    marts.agg_sales_by_category,
    reports.lowest_rated_categories,
    reports.sales_by_state,
    measures.kpi_monthly_trend,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_result_does_not_depend_on_partitioning(spark, odd, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(query(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        many = spark_rows(query(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
    assert few == many


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plans_stay_in_the_jvm(spark, odd, query):
    plan = query(spark, odd)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, odd):
    plan = reports.monthly_delivery(spark, odd)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("order_approved_at" not in s and "customer_id" not in s for s in scans)


def test_small_reports_sort_without_range_partitioning(spark, odd):
    for query in (reports.monthly_sales, reports.payment_methods, reports.lateness_vs_rating):
        plan = query(spark, odd)._jdf.queryExecution().executedPlan().toString()
        assert "rangepartitioning" not in plan, query.__name__
