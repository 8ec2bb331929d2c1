import pytest

from emporium.plans import measures
from tests.helpers import assert_same, spark_rows

CASES = [
    (measures.kpi_period_filter, measures.KPI_PERIOD_FILTER_SQL),
    (measures.kpi_sales, measures.KPI_SALES_SQL),
    (measures.kpi_payment_value, measures.KPI_PAYMENT_VALUE_SQL),
    (measures.kpi_delivery, measures.KPI_DELIVERY_SQL),
    (measures.kpi_reviews, measures.KPI_REVIEWS_SQL),
    (measures.kpi_executive_summary, measures.KPI_EXECUTIVE_SUMMARY_SQL),
    (measures.kpi_monthly_trend, measures.KPI_MONTHLY_TREND_SQL),
    (measures.kpi_revenue_by_product, measures.KPI_REVENUE_BY_PRODUCT_SQL),
    (measures.kpi_on_time_vs_late, measures.KPI_ON_TIME_VS_LATE_SQL),
    (measures.kpi_estimated_vs_actual, measures.KPI_ESTIMATED_VS_ACTUAL_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_on_sample(spark, sf001, duck_sf001, query, sql):
    assert_same(query(spark, sf001), duck_sf001, sql)


def test_unfiltered_measures_reconcile_with_marts(spark, sf001):
    from pyspark.sql import functions as F

    from emporium.plans import marts

    trend = measures.kpi_monthly_trend(spark, sf001)
    # The trend matches facts to orders by id, so an order without an id drops there.
    orders = marts.silver_orders_of(spark, sf001).where(F.col("order_id").isNotNull())
    monthly = marts.agg_delivery_performance_from(orders)
    joined = trend.join(monthly, "year_month").where(
        (trend.total_deliveries != monthly.delivered_orders)
        | (trend.late_deliveries != monthly.late_deliveries)
        | (trend.total_orders != monthly.total_orders)
    )
    assert joined.count() == 0
    sales = measures.kpi_sales(spark, sf001).first().total_sales
    by_category = marts.agg_sales_by_category(spark, sf001).agg(F.sum("total_sales")).first()[0]
    assert sales == by_category


def test_period_and_month_grouping_agree(spark, sf001):
    from emporium.plans import marts

    orders = marts.silver_orders_of(spark, sf001)
    facts = measures.gold_facts(orders, measures._items(spark, sf001), measures._reviews(spark, sf001))
    names = list(measures.TREND_COLUMNS[1:])
    in_period = measures.measures(facts, names, by=["year_month"], period=("2017-03", "2017-12"))
    trend = measures.measures(facts, names, by=["year_month"]).where(
        "year_month BETWEEN '2017-03' AND '2017-12'")
    assert spark_rows(in_period) == spark_rows(trend)
    assert in_period.count() == 10
