import pytest

from emporium.plans import marts, reports
from tests.helpers import assert_same, spark_rows

CASES = [
    (marts.agg_sales_by_month, marts.AGG_SALES_BY_MONTH_SQL),
    (marts.agg_sales_by_category, marts.AGG_SALES_BY_CATEGORY_SQL),
    (marts.agg_delivery_performance, marts.AGG_DELIVERY_PERFORMANCE_SQL),
    (marts.agg_seller_performance, marts.AGG_SELLER_PERFORMANCE_SQL),
    (marts.agg_customer_satisfaction, marts.AGG_CUSTOMER_SATISFACTION_SQL),
    (reports.monthly_sales, reports.MONTHLY_SALES_SQL),
    (reports.top_categories, reports.TOP_CATEGORIES_SQL),
    (reports.monthly_delivery, reports.MONTHLY_DELIVERY_SQL),
    (reports.top_sellers, reports.TOP_SELLERS_SQL),
    (reports.monthly_satisfaction, reports.MONTHLY_SATISFACTION_SQL),
    (reports.payment_methods, reports.PAYMENT_METHODS_SQL),
    (reports.orders_by_state, reports.ORDERS_BY_STATE_SQL),
    (reports.sales_by_state, reports.SALES_BY_STATE_SQL),
    (reports.lateness_vs_rating, reports.LATENESS_VS_RATING_SQL),
    (reports.lowest_rated_categories, reports.LOWEST_RATED_CATEGORIES_SQL),
    (reports.period_top_categories, reports.PERIOD_TOP_CATEGORIES_SQL),
    (reports.period_top_sellers, reports.PERIOD_TOP_SELLERS_SQL),
    (reports.period_sales_by_state, reports.PERIOD_SALES_BY_STATE_SQL),
    (reports.period_lateness_vs_rating, reports.PERIOD_LATENESS_VS_RATING_SQL),
    (reports.period_lowest_rated_categories, reports.PERIOD_LOWEST_RATED_CATEGORIES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_on_sample(spark, sf001, duck_sf001, query, sql):
    df = query(spark, sf001)
    assert len(spark_rows(df)) > 0
    assert_same(df, duck_sf001, sql)


def test_approx_orders_by_state_within_bounds(spark, sf001):
    approx = {r[0]: r[1] for r in reports.approx_orders_by_state(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in reports.orders_by_state(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        allowed = 10 if n < 200 else 0.05 * n
        assert abs(approx[state] - n) <= allowed, (state, n, approx[state])


def test_orders_by_state_ignores_state_case_and_padding(spark, odd):
    from pyspark.sql import functions as F

    from emporium.plans import silver
    from emporium.sources.tables import read_raw

    raw = read_raw(spark, odd, "customers")
    # the same customers with states re-cased and padded (made-up dirt)
    dirty = raw.withColumn(
        "customer_state",
        F.when(F.col("_source_row") % 2 == 0, F.concat(F.lit(" \t"), F.lower("customer_state"), F.lit(" ")))
        .otherwise(F.upper("customer_state")),
    )
    orders = marts.silver_orders_of(spark, odd)
    clean = reports.orders_by_state_from(orders, silver.clean_customers(raw))
    perturbed = reports.orders_by_state_from(orders, silver.clean_customers(dirty))
    assert spark_rows(clean) == spark_rows(perturbed)
