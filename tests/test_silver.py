import pytest

from emporium.plans import silver
from tests.helpers import assert_same

CASES = [
    (silver.silver_orders, silver.SILVER_ORDERS_FROM),
    (silver.silver_customers, silver.SILVER_CUSTOMERS_FROM),
    (silver.silver_geolocation, silver.SILVER_GEOLOCATION_FROM),
    (silver.silver_order_items, silver.SILVER_ORDER_ITEMS_FROM),
    (silver.silver_payments, silver.SILVER_PAYMENTS_FROM),
    (silver.silver_payments_distinct, silver.SILVER_PAYMENTS_DISTINCT_FROM),
    (silver.silver_reviews, silver.SILVER_REVIEWS_FROM),
    (silver.silver_reviews_distinct, silver.SILVER_REVIEWS_DISTINCT_FROM),
    (silver.silver_products, silver.SILVER_PRODUCTS_FROM),
    (silver.silver_products_untranslated, silver.SILVER_PRODUCTS_UNTRANSLATED_FROM),
    (silver.silver_sellers, silver.SILVER_SELLERS_FROM),
    (silver.silver_category_translation, silver.SILVER_CATEGORY_TRANSLATION_FROM),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_silver_matches_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_silver_matches_sql(spark, sf001, duck_sf001, query, sql):
    assert_same(query(spark, sf001), duck_sf001, sql)
