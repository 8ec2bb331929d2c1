"""Measures, top-ten lists and period edges against results worked out by hand.

All rows are made up for the test.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from emporium.plans import measures, reports, star

ORDERS = [
    # order, bought, delivered, estimated
    ("a", "2016-12-31 23:59:59", "2017-01-03 00:00:00", "2017-01-02 00:00:00"),
    ("b", "2017-01-01 00:00:00", "2017-01-03 12:00:00", "2017-01-05 00:00:00"),
    ("c", "2017-01-20 10:00:00", "2017-01-31 09:00:00", "2017-01-25 00:00:00"),
    ("d", "2018-08-31 23:59:59", None, "2018-09-10 00:00:00"),
    ("e", "2018-09-01 00:00:00", "2018-09-02 00:00:00", "2018-09-10 00:00:00"),
    ("f", None, None, None),
]
LINES = [("a", 100), ("b", 10), ("b", 20), ("c", None), ("c", 5), ("d", 7), ("e", 1000), ("f", 1), ("gone", 2)]
REVIEWS = [("r1", "b", 5), ("r2", "b", 2), ("r2", "c", 1), ("r3", "d", 4), ("r4", "e", 3), ("r5", "gone", 1)]


def _orders(spark):
    rows = spark.createDataFrame(ORDERS, "order_id string, bought string, delivered string, estimated string")
    time = lambda c: F.col(c).cast("timestamp_ntz")
    return rows.select(
        "order_id",
        F.concat(F.lit("customer-"), "order_id").alias("customer_id"),
        time("bought").alias("order_purchase_timestamp"),
        time("delivered").alias("order_delivered_customer_date"),
        time("estimated").alias("order_estimated_delivery_date"),
    )


def _facts(spark):
    items = spark.createDataFrame(LINES, "order_id string, price int").select(
        "order_id", F.col("price").cast("decimal(18,2)"), (F.col("price") + 1).cast("decimal(18,2)").alias("total_item_value")
    )
    reviews = spark.createDataFrame(REVIEWS, "review_id string, order_id string, review_score int")
    return items, reviews


def test_executive_summary_counts_both_edge_months_of_the_period(spark):
    row = measures.kpi_executive_summary_from(_orders(spark), *_facts(spark)).first()
    # b, c and d: lines 11 + 21 + 6 + 8; one of two deliveries is late; scores 5, 2, 1 and 4.
    assert (row.total_sales, row.total_orders) == (Decimal("46.00"), 3)
    assert (row.avg_review_score, row.late_delivery_rate) == (3.0, 0.5)
    assert abs(float(row.average_ticket) - 46 / 3) < 1e-6


def test_monthly_trend(spark):
    trend = measures.kpi_monthly_trend_from(_orders(spark), *_facts(spark))
    found = {
        r.year_month: (r.total_sales, r.total_orders, r.avg_delivery_days, r.total_deliveries, r.late_deliveries,
                       r.total_reviews, r.low_score_reviews, r.high_score_reviews)
        for r in trend.collect()
    }
    assert found == {
        "2016-12": (101, 1, 2.0, 1, 1, 0, 0, 0),
        # r2 covers two orders: one review, but two low scores.
        "2017-01": (38, 2, 6.0, 2, 1, 2, 2, 1),
        "2018-08": (8, 1, None, 0, 0, 1, 0, 1),
        "2018-09": (1001, 1, 1.0, 1, 0, 1, 0, 0),
    }


def test_on_time_and_estimates(spark):
    delivery = {r.order_id: r for r in star.fact_delivery_from(_orders(spark)).collect()}
    assert [delivery[o].delivery_days for o in "abcdef"] == [2, 2, 10, None, 1, None]
    assert [delivery[o].is_late_delivery for o in "abcdef"] == [True, False, True, False, False, False]


def test_top_ten_breaks_ties_by_id(spark):
    sellers = [f"s{i:02d}" for i in range(12)]
    lines = [(f"o{s}", 1, s, 5, 1) for s in reversed(sellers)] + [("extra", 1, "s11", 1, 0)]
    items = spark.createDataFrame(lines, "order_id string, order_item_id int, seller_id string, price int, freight_value int")
    items = items.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("price", "freight_value")})
    places = spark.createDataFrame([(s, "recife", "PE") for s in sellers], "seller_id string, seller_city string, seller_state string")
    top = reports.top_sellers_from(items, places).collect()
    assert [r.seller_id for r in top] == ["s11", *sellers[:9]]
    assert [r.total_sales for r in top] == [7, *[6] * 9]


def test_each_report_reads_orders_no_more_than_needed(spark, odd):
    def scans(query):
        plan = query(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
        return sum("Relation [" in line and "order_purchase_timestamp" in line for line in plan.splitlines())

    assert scans(reports.period_sales_by_state) == 1
    assert scans(reports.period_lateness_vs_rating) == 1
    # Once for their own measures, once to date lines and reviews.
    assert scans(measures.kpi_monthly_trend) == 2
    assert scans(measures.kpi_executive_summary) == 2
