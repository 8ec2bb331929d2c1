"""Risk of low review scores: against SQL over the sample tables, and on rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from emporium.plans import layers, review_risk
from tests.helpers import assert_same, data_dir

ORDERS = (
    "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz,"
    " order_estimated_delivery_date timestamp_ntz"
)
REVIEWS = "order_id string, review_score int, review_creation_date timestamp_ntz"


def _table(spark, rows, schema):
    columns = [c.split()[-2:] for c in schema.split(",")]
    text = spark.createDataFrame(rows, ", ".join(f"{name} string" for name, _ in columns))
    return text.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def _order(order, arrived, promised="2018-12-01", bought="2018-01-01"):
    return (order, bought, arrived, promised)


def _risk(spark, orders, reviews):
    found = review_risk.low_review_risk_from(_table(spark, orders, ORDERS), _table(spark, reviews, REVIEWS))
    return {r.order_id: r.low_score_probability for r in found.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_sql(spark, duck_sf001, duck_odd, scale):
    con = duck_odd if scale == "odd" else duck_sf001
    assert_same(review_risk.low_review_risk(spark, data_dir(scale)), con, review_risk.LOW_REVIEW_RISK_SQL)


def test_estimates_follow_the_orders_that_went_alike(spark):
    # Both past orders came within five days, one of them late; an order is low-rated if any of its reviews is.
    past = [_order("good", "2018-01-03"), _order("bad", "2018-01-03", "2018-01-02")]
    now = [_order("in-time", "2018-05-03", bought="2018-05-01"), _order("late", "2018-05-03", "2018-05-02", "2018-05-01")]
    now += [_order("unknown", "2018-05-03", None, None), _order(None, "2018-05-03"), _order("open", None)]
    reviews = [("good", "3", "2018-01-05"), ("bad", "5", "2018-01-05"), ("bad", "2", "2018-01-06"), ("good", None, "2018-01-05")]
    found = _risk(spark, past + now, reviews)
    assert set(found) == {"in-time", "late", "unknown"}
    in_time = (0 + 50 * (0 + 50 * 0.5) / 51) / 51
    late = (1 + 50 * (1 + 50 * 0.5) / 51) / 51
    assert found == pytest.approx({"in-time": in_time, "late": late, "unknown": 0.5})


def test_later_reviews_and_those_of_scored_orders_change_nothing(spark):
    orders = [_order("past", "2018-01-03"), _order("past-too", "2018-01-03"), _order("now", "2018-05-03")]
    reviews = [("past", "5", "2018-01-05")]
    more = [("past", "1", "2018-04-01"), ("past-too", "1", "2018-06-01"), ("now", "1", "2018-02-01"), ("past", "1", None)]
    assert _risk(spark, orders, reviews + more) == _risk(spark, orders, reviews)


def test_nothing_to_learn_from(spark):
    assert _risk(spark, [_order("now", "2018-05-03")], []) == {"now": None}
    assert _risk(spark, [], []) == {}


def test_estimates_beat_the_overall_share(spark):
    folder = data_dir("sf0.1")
    tables = layers.silver_from_folder(spark, folder)
    rated = tables["order_reviews"].where("review_score IS NOT NULL").groupBy("order_id")
    rated = rated.agg((F.min("review_score") <= 2).cast("int").alias("low"))
    learned = tables["orders"].where(F.col("order_delivered_customer_date") < review_risk.CUTOFF).join(rated, "order_id")
    share = learned.agg(F.avg("low")).first()[0]
    held_out = review_risk.low_review_risk(spark, folder).join(rated, "order_id")
    error = lambda estimate: F.avg((estimate - F.col("low")) ** 2)
    ours, flat = held_out.agg(error(F.col("low_score_probability")), error(F.lit(share))).first()
    assert ours < 0.95 * flat
