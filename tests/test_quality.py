import tempfile

import pytest

from emporium.plans import quality, star
from emporium.sources.tables import RAW_COLUMNS, MissingColumnsError
from tests.helpers import duck_rows


def _rows(df):
    return {(r.table_name, r.check_name): (r.passed, r.details) for r in df.collect()}


def test_basic_rules_on_built_rows(spark):
    df = spark.createDataFrame(
        [("o1", "p1", 10.0, -1.0), (None, "p2", -2.0, None), (None, None, 3.0, 4.0)],
        "order_id string, product_id string, price double, freight_value double",
    )
    rules = quality.TableChecks(
        "gold", "t", required=("order_id", "seller_id"), no_nulls=("order_id", "seller_id", "product_id"),
        non_negative=("price", "freight_value", "absent"), between=(("price", 1, 5), ("score", 1, 5)),
    )
    got = _rows(quality.run_table_checks(df, rules))
    assert got[("t", "table_not_empty")] == (True, "rows=3")
    assert got[("t", "required_columns")] == (False, "missing_columns=['seller_id']")
    assert got[("t", "critical_columns_without_nulls")] == (False, "null_counts={'order_id': 2, 'product_id': 1}")
    assert got[("t", "non_negative_values")] == (False, "negative_values={'price': 1, 'freight_value': 1}")
    assert got[("t", "price_between_1_and_5")] == (False, "invalid_values=2")
    assert got[("t", "score_between_1_and_5")] == (False, "missing_column=score")


def test_basic_rules_pass_and_empty(spark):
    df = spark.createDataFrame([("o1", 1.0)], "order_id string, price double")
    rules = quality.TableChecks("gold", "t", required=("order_id",), no_nulls=("order_id",),
                                non_negative=("price",), between=(("price", 1, 5),))
    got = _rows(quality.run_table_checks(df, rules))
    assert all(passed for passed, _ in got.values())
    assert got[("t", "critical_columns_without_nulls")][1] == "ok"
    empty = _rows(quality.run_table_checks(df.limit(0), rules))
    assert empty[("t", "table_not_empty")] == (False, "rows=0")


def test_thousands_separator(spark):
    df = spark.range(1234).selectExpr("cast(id as string) as x")
    got = _rows(quality.run_table_checks(df, quality.TableChecks("landing", "t", required_check=False)))
    assert got[("t", "table_not_empty")] == (True, "rows=1,234")


def test_expectations_on_built_rows(spark):
    df = spark.createDataFrame(
        [("delivered", 1.0), ("lost", None), (None, -1.0), ("shipped", 7.0)], "order_status string, price double"
    )
    rules = [
        quality.Expectation("t", "row_count", min_value=1),
        quality.Expectation("t", "not_null", "order_status"),
        quality.Expectation("t", "in_set", "order_status", values=quality.ORDER_STATUSES),
        quality.Expectation("t", "between", "price", min_value=0, max_value=5),
        quality.Expectation("t", "between", "absent", min_value=0),
    ]
    rows = {(r.expectation, r.column_name): r for r in quality.run_table_expectations(df, rules).collect()}
    assert rows[("expect_table_row_count_to_be_between", None)].success is True
    nn = rows[("expect_column_values_to_not_be_null", "order_status")]
    assert (nn.success, nn.unexpected_count, nn.unexpected_percent) == (False, 1, 25.0)
    s = rows[("expect_column_values_to_be_in_set", "order_status")]
    assert (s.success, s.unexpected_count) == (False, 1) and abs(s.unexpected_percent - 100 / 3) < 1e-9
    b = rows[("expect_column_values_to_be_between", "price")]
    assert (b.success, b.unexpected_count) == (False, 2) and abs(b.unexpected_percent - 200 / 3) < 1e-9
    a = rows[("expect_column_values_to_be_between", "absent")]
    assert a.success is False and a.unexpected_count is None and "absent" in a.error


def test_suites_have_their_sizes(spark, odd):
    assert quality.quality_basic_suite(spark, odd).count() == 47
    assert quality.quality_expectation_suite(spark, odd).count() == 27
    gate = {r.suite: r for r in quality.quality_gate(spark, odd).collect()}
    assert gate["basic_checks"].total_checks == 47 and gate["expectations"].total_checks == 27
    for r in gate.values():
        assert r.passed_checks + r.failed_checks == r.total_checks
        assert r.success == (r.failed_checks == 0)


def test_missing_table_fails_the_suite(spark):
    with pytest.raises(quality.MissingTableError):
        quality.run_basic_suite({})


def test_value_checks_count_like_sql(spark, sf001, duck_sf001):
    got = {r.table_name: r.details for r in quality.check_no_nulls(spark, sf001).collect()}
    nulls = duck_rows(duck_sf001, f"SELECT count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE seller_id IS NULL) FROM ({star.FACT_ORDER_ITEMS_SQL})")
    order_nulls, seller_nulls = (v[1] for v in nulls[0])
    assert f"'order_id': {int(order_nulls)}" in got["fact_order_items"] or order_nulls == 0
    assert f"'seller_id': {int(seller_nulls)}" in got["fact_order_items"] or seller_nulls == 0
    neg = {r.table_name: r for r in quality.check_non_negative(spark, sf001).collect()}
    n = duck_rows(duck_sf001, f"SELECT count(*) FILTER (WHERE payment_value < 0) FROM ({star.FACT_PAYMENTS_SQL})")[0][0][1]
    assert neg["fact_payments"].passed == (n == 0)
    between = quality.check_between(spark, sf001).first()
    out = duck_rows(duck_sf001, f"SELECT count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) FROM ({star.FACT_REVIEWS_SQL})")[0][0][1]
    assert between.details == ("ok" if out == 0 else f"invalid_values={int(out)}")
    assert {r.table_name for r in quality.check_not_empty(spark, sf001).collect()} == {
        "purchases", "order_items", "order_payments", "order_reviews", "customers", "geolocation",
        "products", "sellers", "category_translation"}
    req = quality.check_required_columns(spark, sf001).collect()
    assert len(req) == 7 and all(r.passed and r.details == "ok" for r in req)


@pytest.fixture(scope="module")
def incomplete(spark, odd):
    """The odd exports, with one column gone from customers and one from order_items."""
    gone = {"customers": "customer_unique_id", "order_items": "price"}
    folder = tempfile.mkdtemp(prefix="incomplete-")
    for name in RAW_COLUMNS:
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        table.drop(gone.get(name, "")).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_missing_columns_are_named(spark, incomplete):
    found = {r.table_name: (r.passed, r.details) for r in quality.check_required_columns(spark, incomplete).collect()}
    assert found["customers"] == (False, "missing_columns=['customer_unique_id']")
    assert found["order_items"] == (False, "missing_columns=['price']")
    assert found["orders"] == (True, "ok")
    suite = quality.quality_basic_suite(spark, incomplete).where("check_name = 'required_columns' AND NOT passed")
    assert {("silver", "customers"), ("silver", "order_items"), ("gold", "fact_order_items")} <= {(r.layer, r.table_name) for r in suite.collect()}
    errors = quality.quality_expectation_suite(spark, incomplete).where("error IS NOT NULL").collect()
    assert [(r.table_name, r.column_name, r.success) for r in errors] == [("fact_order_items", "price", False)]


def test_other_queries_fail_on_missing_columns(spark, incomplete):
    with pytest.raises(MissingColumnsError, match="customer_unique_id"):
        star.dim_customers(spark, incomplete)


SQL_CASES = [
    (quality.check_not_empty, quality.CHECK_NOT_EMPTY_SQL),
    (quality.check_no_nulls, quality.CHECK_NO_NULLS_SQL),
    (quality.check_non_negative, quality.CHECK_NON_NEGATIVE_SQL),
    (quality.check_between, quality.CHECK_BETWEEN_SQL),
    (quality.expect_row_count, quality.EXPECT_ROW_COUNT_SQL),
    (quality.expect_not_null, quality.EXPECT_NOT_NULL_SQL),
    (quality.expect_in_set, quality.EXPECT_IN_SET_SQL),
    (quality.expect_between, quality.EXPECT_BETWEEN_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_checks_match_sql(spark, odd, duck_odd, query, sql):
    from tests.helpers import assert_same

    assert_same(query(spark, odd), duck_odd, sql)


def test_basic_suite_reads_each_stored_table_once(spark, odd):
    from emporium.plans import pipeline

    lake = pipeline.Lake(tempfile.mkdtemp(prefix="lake-"))
    t = "2027-01-01T00:00:00.000000+00:00"
    pipeline.ingest_bronze(spark, odd, lake, t)
    pipeline.build_silver(spark, lake)
    pipeline.build_gold(spark, lake)
    suite = quality.run_basic_suite(pipeline.stored_tables(spark, lake))
    assert suite.count() == 47
    plan = suite._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("Location:")[1].split("]")[0] for line in plan.splitlines()
             if "FileScan parquet" in line and "Location:" in line]
    assert len(scans) == 20 and len(set(scans)) == 20
