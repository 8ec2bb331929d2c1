import pytest

from emporium.plans import star
from tests.helpers import assert_same

CASES = [
    (star.dim_customers, star.DIM_CUSTOMERS_SQL),
    (star.dim_products, star.DIM_PRODUCTS_SQL),
    (star.dim_sellers, star.DIM_SELLERS_SQL),
    (star.dim_date, star.DIM_DATE_SQL),
    (star.fact_orders, star.FACT_ORDERS_SQL),
    (star.fact_orders_with_year, star.FACT_ORDERS_WITH_YEAR_SQL),
    (star.fact_order_items, star.FACT_ORDER_ITEMS_SQL),
    (star.fact_payments, star.FACT_PAYMENTS_SQL),
    (star.fact_reviews, star.FACT_REVIEWS_SQL),
    (star.fact_delivery, star.FACT_DELIVERY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_star_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_star(spark, sf001, duck_sf001, query, sql):
    assert_same(query(spark, sf001), duck_sf001, sql)


def test_whole_days_floor(spark):
    from pyspark.sql import functions as F

    from emporium.functions.calendar import whole_days

    df = spark.createDataFrame(
        [("2017-01-10 23:00:00", "2017-01-11 01:00:00", 0),
         ("2017-01-20 12:00:00", "2017-01-20 11:00:00", -1),
         ("2017-01-15 10:00:00", "2017-01-25 09:00:00", 9),
         ("2017-01-15 10:00:00", "2017-01-25 10:00:00", 10)],
        "a string, b string, want int",
    ).select(whole_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("got"), "want")
    assert all(r.got == r.want for r in df.collect())
