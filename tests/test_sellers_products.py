"""Sellers over time and product classes: against SQL over the sample tables, and on rows made up for the test."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from emporium.plans import products, sellers
from tests.helpers import assert_same

CASES = [
    (sellers.seller_rating_at_purchase, sellers.SELLER_RATING_AT_PURCHASE_SQL),
    (sellers.seller_backlog, sellers.SELLER_BACKLOG_SQL),
    (products.revenue_classes, products.REVENUE_CLASSES_SQL),
    (products.bought_together, products.BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_equals_sql(spark, sf001, duck_sf001, query, sql):
    assert_same(query(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_equals_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql)


def _times(table, *columns):
    return table.selectExpr(*[f"CAST({c} AS TIMESTAMP_NTZ) AS {c}" if c in columns else c for c in table.columns])


@pytest.fixture(scope="module")
def items(spark):
    rows = [("o1", "s1"), ("o1", "s1"), ("o1", "s2"), ("o2", "s1"), ("o3", "s1"), ("o4", "s1"), ("lost", "s1"), (None, "s1"), ("o2", None)]
    return spark.createDataFrame(rows, "order_id string, seller_id string")


def test_rating_counts_reviews_before_the_purchase(spark, items):
    orders = [("o1", "2017-01-01 10:00:00"), ("o2", "2017-01-02 00:00:00"), ("o3", "2017-01-02 00:00:01"), ("o4", None)]
    orders = _times(spark.createDataFrame(orders, "order_id string, order_purchase_timestamp string"), "order_purchase_timestamp")
    reviews = [("o1", 5, "2017-01-01 09:00:00"), ("o4", 1, "2017-01-01 10:00:00"), ("lost", 9, "2017-01-02 00:00:00"), ("o1", None, "2016-01-01 00:00:00"), ("o1", 2, None)]
    reviews = _times(spark.createDataFrame(reviews, "order_id string, review_score int, review_creation_date string"), "review_creation_date")
    found = sellers.seller_rating_at_purchase_from(items, orders, reviews).collect()
    assert {(r.order_id, r.seller_id): (r.earlier_reviews, r.avg_review_score) for r in found} == {
        ("o1", "s1"): (1, 5.0), ("o1", "s2"): (1, 5.0), ("o2", "s1"): (2, 3.0), ("o3", "s1"): (3, 5.0),
    }


def test_backlog_ends_at_the_instant_of_hand_over(spark, items):
    orders = [
        ("o1", "2017-01-01 10:00:00", "2017-01-03 00:00:00"),
        ("o2", "2017-01-03 00:00:00", "2017-01-03 05:00:00"),
        ("o3", "2017-01-03 04:00:00", "2017-01-09 00:00:00"),
        ("o4", "2017-01-03 04:30:00", "2017-01-03 04:30:00"),
    ]
    names = "order_purchase_timestamp", "order_delivered_carrier_date"
    orders = _times(spark.createDataFrame(orders, f"order_id string, {names[0]} string, {names[1]} string"), *names)
    found = sellers.seller_backlog_from(items, orders).collect()
    assert {r.seller_id: (r.peak_open_orders, str(r.peak_time)) for r in found} == {
        "s1": (2, "2017-01-03 04:00:00"), "s2": (1, "2017-01-01 10:00:00"),
    }


def test_the_product_that_crosses_a_limit_stays_in_the_higher_class(spark):
    rows = [("a", 80), ("b", 10), ("c", 5), ("d", 3), ("e", 2), ("f", 0), ("g", None), ("h", -7), (None, 900)]
    revenue = spark.createDataFrame([(p, None if r is None else Decimal(r)) for p, r in rows], "product_id string, total_revenue decimal(18,2)")
    found = {r.product_id: (r.revenue_class, r.cumulative_share) for r in products.revenue_classes_from(revenue).collect()}
    assert found == {
        "a": ("A", 0.8), "b": ("B", 0.9), "c": ("B", 0.95), "d": ("C", 0.98), "e": ("C", 1.0), "f": ("C", None), "g": ("C", None), "h": ("C", None),
    }
    assert products.revenue_classes_from(revenue.limit(0)).collect() == []


def test_no_window_takes_the_whole_table(spark, odd):
    plan = products.revenue_classes(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" in plan and "windowspecdefinition(_file" in plan


@pytest.mark.parametrize("minimum", [2, 3])
def test_pairs_match_a_plain_count_with_large_baskets(spark, monkeypatch, minimum):
    monkeypatch.setattr(products, "LARGE_BASKET", 5)
    rng = random.Random(2)
    names = [f"p{i}" for i in range(40)]
    baskets = [set(rng.sample(names, rng.choice([1, 2, 3, 5, 6, 12, 25]))) for _ in range(30)] + [set(names)]
    rows = [(f"o{i}", p) for i, basket in enumerate(baskets) for p in basket] + [("o1", None), (None, "p1"), (None, "p2")]
    found = products.bought_together_from(spark.createDataFrame(rows + rows[:50], "order_id string, product_id string"), minimum).collect()
    alone, pairs = Counter(p for b in baskets for p in b), Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
    expected = {pair: (n, alone[pair[0]], alone[pair[1]], round(n * len(baskets) / alone[pair[0]] / alone[pair[1]], 9)) for pair, n in pairs.items() if n >= minimum}
    assert {(r[0], r[1]): (*r[2:5], round(r[5], 9)) for r in found} == expected
