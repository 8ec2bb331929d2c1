"""A hand-worked case: tiny exports with copies, repeated keys, padding and bad text.

All rows are made up for the test. Expected values were worked out by hand.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.plans import marts, reports, silver, star
from emporium.sources.tables import RAW_COLUMNS


def _raw(spark, name, rows, columns):
    full = RAW_COLUMNS[name]
    data = []
    for i, row in enumerate(rows):
        values = dict(zip(columns, row))
        data.append(tuple(values.get(c) for c in full) + (f"{name}.csv", 0, i))
    schema = ", ".join(f"{c} string" for c in full) + ", _source_file string, _source_offset bigint, _source_row bigint"
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def golden(spark):
    orders = _raw(spark, "purchases", [
        ("o1", "c1", " Delivered ", "2017-01-10 23:00:00", "2017-01-12 01:00:00", "2017-01-20 00:00:00"),
        ("o1", "c2", "canceled", "2017-03-01 00:00:00", None, "2017-03-09 00:00:00"),
        ("o2", "c2", "delivered", "2017-01-15 10:00:00", "2017-01-25 09:00:00", "2017-01-25 00:00:00"),
        ("o3", "c1", "canceled", "2017-02-01 08:00:00", None, "2017-02-11 00:00:00"),
        ("o4", "c2", "delivered", "not a date", "2017-02-05 00:00:00", "2017-02-09 00:00:00"),
        ("o5", "c1", "delivered", "2017-01-20 12:00:00", "2017-01-20 11:00:00", "2017-01-30 00:00:00"),
    ], ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date"])
    items = _raw(spark, "order_items", [
        ("o1", "1", "p1", "s1", "100.00", "10.00"),
        ("o1", "1", "p1", "s1", "100.00", "10.00"),
        ("o1", "2", "p2", "s1", "50.00", "5.00"),
        ("o2", "1", "p1", "s2", "30.00", None),
        ("o3", "1", "p3", "s1", "20.00", "2.00"),
        ("o9", "1", "p1", "s9", "7.00", "1.00"),
    ], ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"])
    reviews = _raw(spark, "order_reviews", [
        ("r1", "o1", "5"), ("r1", "o5", "4"), ("r2", "o2", "1"), ("r2", "o2", "3"), ("r3", "o3", "2"),
    ], ["review_id", "order_id", "review_score"])
    payments = _raw(spark, "order_payments", [
        ("o1", "1", "Credit_Card", "165.00"), ("o1", "1", "Credit_Card", "165.00"), ("o2", "1", "boleto", "30.00"),
    ], ["order_id", "payment_sequential", "payment_type", "payment_value"])
    customers = _raw(spark, "customers", [("c1", "SP"), ("c2", " rj ")], ["customer_id", "customer_state"])
    sellers = _raw(spark, "sellers", [("s1", " Recife ", "pe"), ("s2", None, "SP")],
                   ["seller_id", "seller_city", "seller_state"])
    products = _raw(spark, "products", [("p1", " Brinquedos "), ("p2", "sem_traducao"), ("p3", None)],
                    ["product_id", "product_category_name"])
    translation = _raw(spark, "category_translation", [("brinquedos", "Toys")],
                       ["product_category_name", "product_category_name_english"])
    return {
        "orders": silver.clean_orders(orders),
        "items": silver.clean_order_items(items),
        "reviews": silver.clean_reviews(reviews),
        "payments": silver.clean_payments(payments),
        "customers": silver.clean_customers(customers),
        "sellers": silver.clean_sellers(sellers),
        "products": silver.clean_products(products, translation),
    }


def _set(df):
    return {tuple(r) for r in df.collect()}


def _d(x):
    return Decimal(str(x))


def test_delivery_fact(golden):
    got = _set(star.fact_delivery_from(golden["orders"]).select(
        "order_id", "delivery_days", "estimated_delivery_days", "is_late_delivery"))
    assert got == {("o1", 1, 9, False), ("o2", 9, 9, True), ("o3", None, 9, False),
                   ("o4", None, None, False), ("o5", -1, 9, False)}


def test_sales_by_month(golden):
    got = _set(marts.agg_sales_by_month_from(golden["orders"], golden["items"]))
    assert got == {("2017-01", 2, 3, _d(180), _d(15), _d(165)), ("2017-02", 1, 1, _d(20), _d(2), _d(22))}


def test_sales_by_category(golden):
    got = {r[0]: r[1:] for r in marts.agg_sales_by_category_from(golden["items"], golden["products"]).collect()}
    assert got["toys"][:5] == (3, 3, _d(137), _d(11), _d(118)) and got["toys"][5] == pytest.approx(137 / 3)
    assert got["not_informed"] == (2, 2, _d(70), _d(7), _d(77), 35.0)


def test_delivery_performance(golden):
    got = {r[0]: r[1:] for r in marts.agg_delivery_performance_from(golden["orders"]).collect()}
    assert got["2017-01"][:4] == (3, 3, 3.0, 1) and got["2017-01"][4] == pytest.approx(1 / 3)
    assert got["2017-02"] == (1, 0, None, 0, None)


def test_seller_performance(golden):
    got = marts.agg_seller_performance_from(golden["items"], golden["sellers"]).collect()
    assert len(got) == 1
    assert tuple(got[0])[:8] == ("s1", "recife", "PE", 2, 3, _d(170), _d(17), _d(187))
    assert got[0][8] == pytest.approx(170 / 3)


def test_customer_satisfaction(golden):
    got = {r[0]: tuple(r[1:]) for r in marts.agg_customer_satisfaction_from(golden["orders"], golden["reviews"]).collect()}
    jan = got["2017-01"]
    assert jan[0] == 2 and jan[1] == pytest.approx(10 / 3) and jan[2:] == (1, 2, 0.5, 1.0)
    assert got["2017-02"] == (1, 2.0, 1, 0, 1.0, 0.0)


def test_reports(golden):
    assert _set(reports.payment_methods_from(golden["payments"])) == {
        ("credit_card", 2, _d(330), _d(165)), ("boleto", 1, _d(30), _d(30))}
    assert _set(reports.orders_by_state_from(golden["orders"], golden["customers"])) == {("SP", 3), ("RJ", 2)}
    assert _set(reports.sales_by_state_from(golden["orders"], golden["items"], golden["customers"])) == {
        ("RJ", 1, _d(30), None), ("SP", 2, _d(170), _d(187))}
    assert [tuple(r) for r in reports.lateness_vs_rating_from(golden["orders"], golden["reviews"]).collect()] == [
        (False, 3, _d("3.67")), (True, 1, _d("1.00"))]
    assert _set(reports.lowest_rated_categories_from(
        golden["reviews"], golden["items"], golden["products"], minimum=1)) == {("toys", 2, _d("3.00"))}


def test_round_ratio_is_exact_at_half_cents(spark):
    from emporium.functions.rounding import round_ratio

    rows = [(1005, 1000, "1.01"), (-2675, 1000, "-2.68"), (1, 8, "0.13"), (1249999999, 10000000000, "0.12"),
            (5, 0, None), (None, 3, None), (2, 3, "0.67")]
    df = spark.createDataFrame(rows, "n bigint, d bigint, want string").select(
        round_ratio(F.col("n").cast("decimal(20,2)") / F.lit(1000) * F.lit(1000), "d").cast("string").alias("got"), "want")
    for r in df.collect():
        assert r.got == r.want, r
