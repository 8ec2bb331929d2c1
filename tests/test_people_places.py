"""Buyers, places and audits: against SQL over the sample tables, and on hand-worked rows made up for the test."""

import math
from decimal import Decimal

import pytest

from emporium.plans import buyers, places, reconcile
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (buyers.repeat_buyers, buyers.REPEAT_BUYERS_SQL),
    (buyers.buyer_cohorts, buyers.BUYER_COHORTS_SQL),
    (places.geolocation_by_zip, places.GEOLOCATION_BY_ZIP_SQL),
    (places.seller_customer_distance, places.SELLER_CUSTOMER_DISTANCE_SQL),
    (places.late_delivery_routes, places.LATE_DELIVERY_ROUTES_SQL),
    (places.delivery_promise, places.DELIVERY_PROMISE_SQL),
    (reconcile.payment_reconciliation, reconcile.PAYMENT_RECONCILIATION_SQL),
    (reconcile.relationship_audit, reconcile.RELATIONSHIP_AUDIT_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_equals_sql(spark, sf001, duck_sf001, query, sql):
    assert_same(query(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_equals_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql)


@pytest.fixture(scope="module")
def shop(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "2017-01-31 23:00:00", "2017-02-02 10:00:00", "2017-02-04 23:00:00", "2017-02-04 00:00:00"),
            ("o2", "c2", "2017-02-01 00:00:00", None, None, "2017-02-09 00:00:00"),
            ("o3", "c3", "2017-03-05 12:00:00", "2017-03-06 12:00:00", "2017-03-07 11:00:00", "2017-03-20 00:00:00"),
            ("o4", None, "2017-03-05 12:00:00", None, None, None),
            ("o5", "lost", "2017-03-05 12:00:00", None, None, None),
        ],
        "order_id string, customer_id string, order_purchase_timestamp string, order_delivered_carrier_date string,"
        " order_delivered_customer_date string, order_estimated_delivery_date string",
    )
    orders = orders.selectExpr("order_id", "customer_id", *(f"CAST({c} AS TIMESTAMP_NTZ) AS {c}" for c in orders.columns[2:]))
    customers = spark.createDataFrame(
        [("c1", "ann", "SP", 1), ("c2", "ann", None, 2), ("c3", "bo", "SP", 1), (None, "cy", "RJ", 1)],
        "customer_id string, customer_unique_id string, customer_state string, customer_zip_code_prefix bigint",
    )
    sellers = spark.createDataFrame(
        [("s1", "PE", 2), ("s2", "SP", 9)], "seller_id string, seller_state string, seller_zip_code_prefix bigint"
    )
    items = spark.createDataFrame(
        [
            ("o1", 1, "s1", "2017-02-01 00:00:00", Decimal(10), Decimal(1)),
            ("o1", 2, "s1", "2017-02-03 00:00:00", Decimal(20), Decimal(2)),
            ("o2", 1, "s1", None, Decimal(5), None),
            ("o3", 1, "s2", None, Decimal(7), Decimal(1)),
            ("o3", 2, None, None, Decimal(7), Decimal(1)),
        ],
        "order_id string, order_item_id int, seller_id string, shipping_limit_date string,"
        " price decimal(18,2), freight_value decimal(18,2)",
    )
    items = items.selectExpr(
        "* EXCEPT (shipping_limit_date)", "CAST(shipping_limit_date AS TIMESTAMP_NTZ) AS shipping_limit_date",
        "CAST(price + freight_value AS DECIMAL(18,2)) AS total_item_value",
    )
    geolocation = spark.createDataFrame(
        [(1, 0.0, 0.0, "b"), (1, 0.0, 2.0, "a"), (1, None, 9.0, None), (2, 0.0, 1.0, "x"), (2, 0.0, 91.0, "x"), (9, None, 1.0, "y")],
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, geolocation_city string",
    )
    return orders, customers, sellers, items, places.zip_places_from(geolocation)


def _rows(table):
    return {tuple(r) for r in table.collect()}


def test_buyers(shop):
    orders, customers, _, items, _ = shop
    assert _rows(buyers.repeat_buyers_from(orders, items, customers)) == {("ann", "SP", 1, Decimal(33)), ("ann", None, 1, None)}
    assert _rows(buyers.buyer_cohorts_from(orders, customers)) == {("2017-01", 0, 1, 1.0), ("2017-01", 1, 1, 1.0), ("2017-03", 0, 1, 1.0)}


def test_places(shop):
    orders, customers, sellers, items, zip_places = shop
    assert _rows(zip_places) == {(1, 0.0, 1.0, "a"), (2, 0.0, 46.0, "x"), (9, None, None, "y")}
    ((state, lines, distance),) = places.seller_customer_distance_from(items, orders, customers, sellers, zip_places).collect()
    # Two lines travel 45 degrees along the equator, and one stays within its zip prefix.
    assert (state, lines) == ("PE", 3) and distance == pytest.approx(6371 * math.pi / 4 * 2 / 3)


def test_late_routes(shop):
    orders, customers, sellers, items, _ = shop
    assert _rows(places.late_delivery_routes_from(items, orders, customers, sellers)) == {
        ("PE", "SP", 2, 4.0, 2, 1), ("SP", "SP", 1, 1.0, 0, 0)}


def test_payments_that_do_not_add_up(spark, shop):
    payments = spark.createDataFrame(
        [("o1", Decimal(33)), ("o2", None), ("o3", Decimal(15)), ("o8", Decimal(2)), ("o9", Decimal(0)), (None, Decimal(4))],
        "order_id string, payment_value decimal(18,2)",
    )
    assert _rows(reconcile.payment_reconciliation_from(shop[3], payments)) == {
        ("o3", Decimal(16), Decimal(15), Decimal(-1)), ("o8", Decimal(0), Decimal(2), Decimal(2))}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_buyer_estimates_are_near_the_exact_numbers(spark, scale):
    folder = data_dir(scale)
    exact = {row[:2]: row[2] for row in duck(folder).execute(buyers.BUYERS_IN_ANY_PERIOD_SQL).fetchall()}
    found = {(r.from_month, r.to_month): r.buyers_estimate for r in buyers.buyers_in_any_period(spark, folder).collect()}
    assert found.keys() == exact.keys() and exact
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_daily_summaries_answer_any_range_of_days(spark, shop):
    sketches = buyers.daily_buyer_sketches(*shop[:2])
    estimate = lambda *days: round(buyers.buyers_between(sketches, *days).first()[0])
    assert estimate("2017-01-31", "2017-02-01") == 1
    assert estimate("2017-02-01", "2017-03-05") == 2
    assert estimate("2018-01-01", "2018-12-31") == 0


def test_a_promise_covers_the_share_exactly(spark, shop):
    rows = [(f"o{i}", "c1", "2017-01-01 12:00:00", f"2017-01-{1 + i:02d} 12:00:00", None) for i in range(1, 11)]
    rows += [("early", "c2", "2017-01-02 12:00:00", "2017-01-01 12:00:00", "2017-01-07 12:00:00"), ("second", "c3", "2017-01-01 12:00:00", "2017-01-10 12:00:01", None)]
    names = ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    orders = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["order_id", "customer_id", *names]))
    orders = orders.selectExpr("order_id", "customer_id", *[f"CAST({c} AS TIMESTAMP_NTZ) AS {c}" for c in names])
    items = spark.createDataFrame([(r[0], s) for r in rows for s in ("s1", "s1", None)] + [("second", "s2")], "order_id string, seller_id string")
    found = places.delivery_promise_from(items, orders, *shop[1:3]).collect()
    assert {(r.seller_state, r.customer_state): (r.deliveries, r.promise_days, r.avg_estimated_days) for r in found} == {
        ("PE", "SP"): (11, 10, None), ("PE", None): (1, 0, 5.0), ("SP", "SP"): (1, 10, None),
    }
