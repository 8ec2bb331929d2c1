import re

import pytest
from pyspark.sql import functions as F

from emporium.functions import lower_clean, parse_int, parse_money, parse_timestamp
from emporium.plans import cleaning
from tests.helpers import assert_same

CASES = [
    (cleaning.coerce_timestamps, cleaning.COERCE_TIMESTAMPS_SQL),
    (cleaning.coerce_numbers, cleaning.COERCE_NUMBERS_SQL),
    (cleaning.normalize_lower, cleaning.NORMALIZE_LOWER_SQL),
    (cleaning.normalize_upper, cleaning.NORMALIZE_UPPER_SQL),
    (cleaning.dedup_rows, cleaning.DEDUP_ROWS_SQL),
    (cleaning.dedup_keep_first, cleaning.DEDUP_KEEP_FIRST_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_on_sample(spark, sf001, duck_sf001, query, sql):
    assert_same(query(spark, sf001), duck_sf001, sql)


def test_parsing_rules(spark):
    rows = [
        ("1e3", 1000, "1000.00"),
        ("4.0", 4, "4.00"),
        (" 12.345 ", None, "12.35"),
        ("-2.675", None, "-2.68"),
        ("12,90", None, None),
        ("R$ 45.00", None, None),
        ("abc", None, None),
        ("NaN", None, None),
        ("Infinity", None, None),
        ("+5", 5, "5.00"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "s string, i int, m string").select(
        parse_int("s").alias("gi"), "i", parse_money("s").cast("string").alias("gm"), "m"
    )
    for r in df.collect():
        assert r.gi == r.i and r.gm == r.m, r


def test_timestamps_parse_each_value_alone(spark):
    rows = [("2017-02-30 10:00:00",), ("not a date",), (" 2017-01-10 23:00:00\t",),
            ("2017-1-10 23:00:00",), ("2017-01-10 24:00:00",), ("2017-01-10",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_timestamp("s")).collect()]
    assert got[0] is None and got[1] is None and got[3] is None and got[4] is None and got[5] is None
    assert got[2].isoformat() == "2017-01-10T23:00:00"


def test_label_cleaning_ignores_case_and_white_space(spark):
    # made-up labels with tabs, no-break and ideographic spaces
    rows = [("\u00a0 São Paulo\t",), ("SÃO PAULO",), ("\u3000são paulo ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(lower_clean("s")).collect()]
    assert got == ["são paulo", "são paulo", "são paulo", None]


def test_bronze_lineage(spark, odd):
    df = cleaning.bronze_lineage(spark, odd, "2027-01-02T03:04:05.000006+00:00")
    raw = spark.read.parquet(f"{odd}/purchases.parquet")
    assert df.count() == raw.count()
    values = df.select("_source_file", "_ingestion_time_utc").distinct().collect()
    assert [tuple(v) for v in values] == [("purchases.parquet", "2027-01-02T03:04:05.000006+00:00")]
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00",
                        cleaning.bronze_lineage(spark, odd).first()._ingestion_time_utc)
    assert df.exceptAll(raw.withColumns({"_source_file": F.lit("purchases.parquet"),
                        "_ingestion_time_utc": F.lit("2027-01-02T03:04:05.000006+00:00")})).count() == 0
