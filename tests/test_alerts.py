"""Alerts on the order feed: against SQL over the sample tables, and on rows made up for the test."""

import datetime as dt

from emporium.plans import alerts
from tests.helpers import assert_same


def test_equals_sql(spark, sf001, duck_sf001, odd, duck_odd):
    assert_same(alerts.order_volume_alerts(spark, sf001), duck_sf001, alerts.ORDER_VOLUME_ALERTS_SQL)
    assert_same(alerts.order_volume_alerts(spark, odd), duck_odd, alerts.ORDER_VOLUME_ALERTS_SQL)


def test_equality_is_no_alert_and_empty_days_count(spark):
    start = dt.date(2017, 1, 1)
    per_day = [2] * 14 + [0, 4] * 7 + [1, 0, 9, 4]
    rows = [(f"o{d}-{i}", str(start + dt.timedelta(d))) for d, n in enumerate(per_day) for i in range(n)] + [(None, "2017-01-01"), ("x", None)]
    orders = spark.createDataFrame(rows, "order_id string, day string").selectExpr("order_id", "CAST(day AS TIMESTAMP_NTZ) AS order_purchase_timestamp")
    found = sorted(tuple(r) for r in alerts.order_volume_alerts_from(orders).collect())
    assert [r[1] for r in found] == per_day and all(r[2:] == (None, False) for r in found[:28])
    # The mean is 2 on the first compared day, where 1 order is exactly half of it.
    assert found[28][2:] == (2.0, False) and [r[3] for r in found[28:]] == [False, True, True, False]
    assert alerts.order_volume_alerts_from(orders.limit(0)).collect() == []
