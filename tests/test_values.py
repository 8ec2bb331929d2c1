"""Single values at the edges of their types and of the clock."""

import pytest

from emporium.functions.calendar import whole_days
from emporium.functions.parse import parse_int, parse_long

WHOLE = {
    "9007199254740993": (None, 2**53 + 1), "-2147483648": (-(2**31), -(2**31)), "2147483648": (None, 2**31),
    "-9223372036854775808": (None, -(2**63)), "9223372036854775808": (None, None), "4.0": (4, 4), "1e3": (1000, 1000),
    "12e-1": (None, None), "4.0000000000000000000000001": (None, None), "+7": (7, 7), ".0": (0, 0), "x": (None, None),
}


@pytest.mark.parametrize("by_name", [True, False])
def test_whole_numbers_are_exact(spark, by_name):
    rows = spark.createDataFrame([(text,) for text in WHOLE], "text string")
    column = "text" if by_name else rows["text"]
    found = rows.select("text", parse_int(column).alias("i"), parse_long(column).alias("l")).collect()
    assert {r.text: (r.i, r.l) for r in found} == WHOLE


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_whole_days_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        cases = [
            ("2017-10-10 00:30:00", "2017-10-15 00:00:00", 4), ("2017-10-14 23:00:00", "2017-10-15 01:00:00", 0),
            ("2017-10-10 10:00:00", "2017-10-10 09:00:00", -1), ("2018-02-10 00:00:00", "2018-02-20 00:00:00", 10),
            (None, "2018-02-20 00:00:00", None),
        ]
        rows = spark.createDataFrame(cases, "a string, b string, days int")
        rows = rows.selectExpr("CAST(a AS TIMESTAMP_NTZ) AS a", "CAST(b AS TIMESTAMP_NTZ) AS b", "days")
        assert all(r[0] == r[1] for r in rows.select(whole_days("a", "b"), "days").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
