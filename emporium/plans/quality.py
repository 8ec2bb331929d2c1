"""Data-quality rules compiled into Spark aggregations.

All rules of one table become a single ``agg`` (one pass over the table) whose
counts are turned into result rows inside Spark; the per-table results are
unioned, so a whole suite runs as one job and only the result rows, a few
dozen, ever reach the Spark driver. Schema-only rules (required columns, a
missing column) are decided from the table's schema and need no scan.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emporium.plans import layers
from emporium.session import new_run_folder
from emporium.sources.storage import write_text
from emporium.sources.tables import BRONZE_NAMES, RAW_COLUMNS, read_raw

CHECK_COLUMNS = ("layer", "table_name", "check_name", "passed", "details")
EXPECTATION_COLUMNS = (
    "table_name",
    "expectation",
    "column_name",
    "success",
    "unexpected_count",
    "unexpected_percent",
    "error",
)
CHECK_SCHEMA = "layer string, table_name string, check_name string, passed boolean, details string"
EXPECTATION_SCHEMA = (
    "table_name string, expectation string, column_name string, success boolean, "
    "unexpected_count bigint, unexpected_percent double, error string"
)


class QualityGateError(RuntimeError):
    """Raised when a quality suite has failing checks."""


class MissingTableError(KeyError):
    """Raised when a table a suite needs is absent."""


# --- basic checks ---------------------------------------------------------------------


@dataclass(frozen=True)
class TableChecks:
    """Basic checks of one table."""

    layer: str
    table: str
    required: tuple[str, ...] = ()
    no_nulls: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    between: tuple[tuple[str, float, float], ...] = ()
    not_empty: bool = True
    required_check: bool = True


# Required columns per table, as the basic suite checks them.
REQUIRED_COLUMNS: dict[tuple[str, str], tuple[str, ...]] = {
    ("silver", "customers"): ("customer_id", "customer_unique_id"),
    ("silver", "orders"): ("order_id", "customer_id", "order_status"),
    ("silver", "order_items"): ("order_id", "product_id", "seller_id", "price"),
    ("silver", "order_payments"): ("order_id", "payment_type", "payment_value"),
    ("silver", "order_reviews"): ("review_id", "order_id", "review_score"),
    ("silver", "products"): ("product_id",),
    ("silver", "sellers"): ("seller_id",),
    ("gold", "dim_customers"): ("customer_id", "customer_unique_id"),
    ("gold", "dim_products"): ("product_id",),
    ("gold", "dim_sellers"): ("seller_id",),
    ("gold", "fact_orders"): ("order_id", "customer_id"),
    ("gold", "fact_order_items"): ("order_id", "product_id", "seller_id", "price"),
    ("gold", "fact_payments"): ("order_id", "payment_type", "payment_value"),
    ("gold", "fact_reviews"): ("review_id", "order_id", "review_score"),
    ("gold", "fact_delivery"): ("order_id", "delivery_days", "is_late_delivery"),
    ("gold", "agg_sales_by_month"): ("year_month", "total_orders", "total_sales"),
    ("gold", "agg_sales_by_category"): ("product_category_name_english", "total_sales"),
    ("gold", "agg_delivery_performance"): ("year_month", "late_delivery_rate"),
    ("gold", "agg_seller_performance"): ("seller_id", "total_sales"),
    ("gold", "agg_customer_satisfaction"): ("year_month", "avg_review_score"),
}
# Critical id columns that must hold no nulls.
NO_NULLS = {
    "fact_orders": ("order_id",),
    "fact_order_items": ("order_id", "product_id", "seller_id"),
    "fact_payments": ("order_id",),
    "fact_reviews": ("review_id", "order_id"),
}
# Amounts that must not be negative.
NON_NEGATIVE = {
    "fact_order_items": ("price", "freight_value", "total_item_value"),
    "fact_payments": ("payment_value",),
}
# Inclusive ranges.
BETWEEN = {"fact_reviews": (("review_score", 1, 5),)}


def basic_suite_rules() -> list[TableChecks]:
    """The 47 basic checks: not-empty and required columns on 20 tables, plus value rules.

    All rules of a table sit in one ``TableChecks``, so each table is read once.
    """
    return [
        TableChecks(
            layer,
            table,
            required=cols,
            no_nulls=NO_NULLS.get(table, ()) if layer == "gold" else (),
            non_negative=NON_NEGATIVE.get(table, ()) if layer == "gold" else (),
            between=BETWEEN.get(table, ()) if layer == "gold" else (),
        )
        for (layer, table), cols in REQUIRED_COLUMNS.items()
    ]


def _row(layer: str, table: str, check: str, passed: Column, details: Column) -> Column:
    return F.struct(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        passed.alias("passed"),
        details.alias("details"),
    )


def _count_details(prefix: str, counts: list[tuple[str, Column]]) -> Column:
    parts = [F.when(n > 0, F.concat(F.lit(f"'{c}': "), n.cast("string"))) for c, n in counts]
    return F.concat(F.lit(prefix + "={"), F.concat_ws(", ", *parts), F.lit("}"))


def _between_name(column: str, lo: float, hi: float) -> str:
    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else str(v)

    return f"{column}_between_{fmt(lo)}_and_{fmt(hi)}"


def run_table_checks(df: DataFrame, rules: TableChecks) -> DataFrame:
    """Result rows of one table's basic checks, computed in one pass."""
    present = set(df.columns)
    aggs: dict[str, Column] = {"_rows": F.count(F.lit(1))}
    null_cols = [c for c in rules.no_nulls if c in present]
    neg_cols = [c for c in rules.non_negative if c in present]
    for i, c in enumerate(null_cols):
        aggs[f"_null_{i}"] = F.count_if(F.col(c).isNull())
    for i, c in enumerate(neg_cols):
        aggs[f"_neg_{i}"] = F.count_if(F.col(c) < 0)
    for i, (c, lo, hi) in enumerate(rules.between):
        if c in present:
            aggs[f"_out_{i}"] = F.count_if(~F.col(c).between(lo, hi))
    counts = df.agg(*[v.alias(k) for k, v in aggs.items()])

    rows: list[Column] = []
    layer, table = rules.layer, rules.table
    if rules.not_empty:
        n = F.col("_rows")
        rows.append(_row(layer, table, "table_not_empty", n > 0,
                         F.concat(F.lit("rows="), F.format_number(n, 0))))
    if rules.required_check:
        missing = [c for c in rules.required if c not in present]
        rows.append(_row(layer, table, "required_columns", F.lit(not missing),
                         F.lit(f"missing_columns={missing}" if missing else "ok")))
    if rules.no_nulls:
        pairs = [(c, F.col(f"_null_{i}")) for i, c in enumerate(null_cols)]
        failed = reduce(lambda a, b: a | b, [n > 0 for _, n in pairs], F.lit(False))
        rows.append(_row(layer, table, "critical_columns_without_nulls", ~failed,
                         F.when(failed, _count_details("null_counts", pairs)).otherwise("ok")))
    if rules.non_negative:
        pairs = [(c, F.col(f"_neg_{i}")) for i, c in enumerate(neg_cols)]
        failed = reduce(lambda a, b: a | b, [n > 0 for _, n in pairs], F.lit(False))
        rows.append(_row(layer, table, "non_negative_values", ~failed,
                         F.when(failed, _count_details("negative_values", pairs)).otherwise("ok")))
    for i, (c, lo, hi) in enumerate(rules.between):
        name = _between_name(c, lo, hi)
        if c in present:
            n = F.col(f"_out_{i}")
            rows.append(_row(layer, table, name, n == 0,
                             F.when(n == 0, F.lit("ok")).otherwise(
                                 F.concat(F.lit("invalid_values="), n.cast("string")))))
        else:
            rows.append(_row(layer, table, name, F.lit(False), F.lit(f"missing_column={c}")))
    return counts.select(F.inline(F.array(*rows))).select(*CHECK_COLUMNS)


def _lookup(tables: Mapping, layer: str, table: str) -> DataFrame:
    key = (layer, table)
    for k in (key, table):
        if k in tables:
            return tables[k]
    raise MissingTableError(f"{layer} table {table} is absent")


def run_basic_suite(
    tables: Mapping, rules: list[TableChecks] | None = None
) -> DataFrame:
    """Rows of (layer, table_name, check_name, passed, details) for every rule.

    ``tables`` maps ``(layer, table)`` (or a bare table name) to a DataFrame;
    a table a rule needs that is absent raises ``MissingTableError``.
    """
    rules = rules if rules is not None else basic_suite_rules()
    frames = [run_table_checks(_lookup(tables, r.layer, r.table), r) for r in rules]
    return reduce(DataFrame.unionByName, frames)


# --- expectations ---------------------------------------------------------------------


@dataclass(frozen=True)
class Expectation:
    table: str
    kind: str  # row_count, not_null, in_set, between
    column: str | None = None
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None


EXPECTATION_NAMES = {
    "row_count": "expect_table_row_count_to_be_between",
    "not_null": "expect_column_values_to_not_be_null",
    "in_set": "expect_column_values_to_be_in_set",
    "between": "expect_column_values_to_be_between",
}
# Allowed order statuses and payment types.
ORDER_STATUSES = (
    "approved", "canceled", "created", "delivered", "invoiced", "processing", "shipped", "unavailable",
)
PAYMENT_TYPES = ("boleto", "credit_card", "debit_card", "not_defined", "voucher")

VALIDATED_TABLES = (
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_reviews",
    "agg_sales_by_month",
    "agg_delivery_performance",
    "agg_customer_satisfaction",
)


def row_count_rules() -> list[Expectation]:
    return [Expectation(t, "row_count", min_value=1) for t in VALIDATED_TABLES]


def not_null_rules() -> list[Expectation]:
    cols = [
        ("fact_orders", "order_id"), ("fact_orders", "customer_id"),
        ("fact_order_items", "order_id"), ("fact_order_items", "product_id"),
        ("fact_order_items", "seller_id"), ("fact_payments", "order_id"),
        ("fact_reviews", "review_id"), ("fact_reviews", "order_id"),
        ("agg_sales_by_month", "year_month"), ("agg_delivery_performance", "year_month"),
        ("agg_customer_satisfaction", "year_month"),
    ]
    return [Expectation(t, "not_null", c) for t, c in cols]


def in_set_rules() -> list[Expectation]:
    return [
        Expectation("fact_orders", "in_set", "order_status", values=ORDER_STATUSES),
        Expectation("fact_payments", "in_set", "payment_type", values=PAYMENT_TYPES),
    ]


def between_rules() -> list[Expectation]:
    return [
        Expectation("fact_order_items", "between", "price", min_value=0),
        Expectation("fact_order_items", "between", "freight_value", min_value=0),
        Expectation("fact_payments", "between", "payment_value", min_value=0),
        Expectation("fact_reviews", "between", "review_score", min_value=1, max_value=5),
        Expectation("agg_sales_by_month", "between", "total_sales", min_value=0),
        Expectation("agg_delivery_performance", "between", "late_delivery_rate", min_value=0, max_value=1),
        Expectation("agg_customer_satisfaction", "between", "avg_review_score", min_value=1, max_value=5),
    ]


def expectation_suite_rules() -> list[Expectation]:
    """The 27 expectations: 7 row counts, 11 not-null, 2 in-set, 7 ranges."""
    return row_count_rules() + not_null_rules() + in_set_rules() + between_rules()


def _expectation_row(rule: Expectation, success: Column, unexpected: Column,
                     percent: Column, error: Column) -> Column:
    return F.struct(
        F.lit(rule.table).alias("table_name"),
        F.lit(EXPECTATION_NAMES[rule.kind]).alias("expectation"),
        F.lit(rule.column).cast("string").alias("column_name"),
        success.alias("success"),
        unexpected.cast("bigint").alias("unexpected_count"),
        percent.cast("double").alias("unexpected_percent"),
        error.cast("string").alias("error"),
    )


def run_table_expectations(df: DataFrame, rules: list[Expectation]) -> DataFrame:
    """Result rows of one table's expectations, computed in one pass.

    A rule that cannot be evaluated (its column is absent) fails alone, with
    null counts and the reason in ``error``; the other rules still run.
    """
    present = set(df.columns)
    aggs: dict[str, Column] = {"_rows": F.count(F.lit(1))}
    rows: list[Column] = []
    for i, rule in enumerate(rules):
        if rule.column is not None and rule.column not in present:
            continue
        c = F.col(rule.column) if rule.column else None
        if rule.kind == "not_null":
            aggs[f"_bad_{i}"] = F.count_if(c.isNull())
        elif rule.kind == "in_set":
            aggs[f"_bad_{i}"] = F.count_if(c.isNotNull() & ~c.isin(list(rule.values)))
            aggs[f"_nn_{i}"] = F.count(c)
        elif rule.kind == "between":
            outside = F.lit(False)
            if rule.min_value is not None:
                outside = outside | (c < F.lit(rule.min_value))
            if rule.max_value is not None:
                outside = outside | (c > F.lit(rule.max_value))
            aggs[f"_bad_{i}"] = F.count_if(c.isNotNull() & outside)
            aggs[f"_nn_{i}"] = F.count(c)
    counts = df.agg(*[v.alias(k) for k, v in aggs.items()])
    null = F.lit(None)
    for i, rule in enumerate(rules):
        if rule.column is not None and rule.column not in present:
            rows.append(_expectation_row(rule, F.lit(False), null, null,
                                         F.lit(f"column {rule.column} not found in {rule.table}")))
            continue
        if rule.kind == "row_count":
            n = F.col("_rows")
            ok = n >= F.lit(rule.min_value if rule.min_value is not None else 0)
            if rule.max_value is not None:
                ok = ok & (n <= F.lit(rule.max_value))
            rows.append(_expectation_row(rule, ok, null, null, null))
            continue
        bad = F.col(f"_bad_{i}")
        base = F.col("_rows") if rule.kind == "not_null" else F.col(f"_nn_{i}")
        percent = F.try_divide(bad.cast("double") * F.lit(100.0), base.cast("double"))
        rows.append(_expectation_row(rule, bad == 0, bad, percent, null))
    return counts.select(F.inline(F.array(*rows))).select(*EXPECTATION_COLUMNS)


def run_expectation_suite(tables: Mapping, rules: list[Expectation] | None = None) -> DataFrame:
    """Rows of (table_name, expectation, column_name, success, counts, error)."""
    rules = rules if rules is not None else expectation_suite_rules()
    by_table: dict[str, list[Expectation]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    frames = [run_table_expectations(_lookup(tables, "gold", t), rs) for t, rs in by_table.items()]
    return reduce(DataFrame.unionByName, frames)


# --- gate and reports -------------------------------------------------------------------


def suite_totals(results: DataFrame, suite: str, passed_column: str) -> DataFrame:
    """One row: suite, total_checks, passed_checks, failed_checks, success."""
    return results.agg(
        F.lit(suite).alias("suite"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col(passed_column)).alias("passed_checks"),
    ).select(
        "suite",
        "total_checks",
        "passed_checks",
        (F.col("total_checks") - F.col("passed_checks")).alias("failed_checks"),
        (F.col("total_checks") == F.col("passed_checks")).alias("success"),
    )


def write_suite_report(spark: SparkSession, rows: list, totals: dict, path: str) -> dict:
    """Write a suite's collected result rows (a few dozen) and totals as JSON to ``path``."""
    report = {"summary": totals, "results": [r.asDict() for r in rows]}
    write_text(spark, path, json.dumps(report, indent=2, default=str))
    return totals


def totals_of(results_rows: list, passed_field: str, suite: str) -> dict:
    total = len(results_rows)
    passed = sum(1 for r in results_rows if r[passed_field])
    return {
        "suite": suite,
        "total_checks": total,
        "passed_checks": passed,
        "failed_checks": total - passed,
        "success": total == passed,
    }


# --- queries over a folder of raw exports ------------------------------------------------


#: The Silver table that each Gold dimension and fact takes its columns from.
GOLD_SOURCES = {
    "dim_customers": "customers",
    "dim_products": "products",
    "dim_sellers": "sellers",
    "fact_orders": "orders",
    "fact_order_items": "order_items",
    "fact_payments": "order_payments",
    "fact_reviews": "order_reviews",
    "fact_delivery": "orders",
}


def _tables(spark: SparkSession, folder: str) -> layers.LazyTables:
    """Silver and Gold plans, each without the columns that its raw export lacks.

    The exports are read with nulls for such columns, so that all tables can be built and
    only the rules on those columns fail.
    """
    raw_names = {bronze: raw for raw, bronze in BRONZE_NAMES.items()}
    silver_tables = layers.silver_layer_plans(layers.raw_tables(spark, folder, fill_absent=True))
    gold_tables = layers.gold_layer_plans(silver_tables)

    def find_absent(source: str) -> list[str]:
        found = spark.read.parquet(f"{folder}/{raw_names[source]}.parquet").columns
        return [c for c in RAW_COLUMNS[raw_names[source]] if c not in found]

    absent = layers.LazyTables({source: (lambda s=source: find_absent(s)) for source in silver_tables})
    builders: dict = {("silver", k): (lambda k=k: silver_tables[k].drop(*absent[k])) for k in silver_tables}
    builders |= {("gold", k): (lambda k=k: gold_tables[k]) for k in gold_tables}
    builders |= {("gold", k): (lambda k=k, s=s: gold_tables[k].drop(*absent[s])) for k, s in GOLD_SOURCES.items()}
    return layers.LazyTables(builders)


def check_not_empty(spark: SparkSession, folder: str, layer: str = "landing") -> DataFrame:
    """Each raw table has at least one row; reports its row count."""
    frames = [
        run_table_checks(read_raw(spark, folder, name, positions=False),
                         TableChecks(layer, name, required_check=False))
        for name in RAW_COLUMNS
    ]
    return reduce(DataFrame.unionByName, frames)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned tables carry the columns the rules require (schema only, no scan)."""
    tables = _tables(spark, folder)
    rows = []
    for (layer, table), cols in REQUIRED_COLUMNS.items():
        if layer != "silver":
            continue
        missing = [c for c in cols if c not in tables[(layer, table)].columns]
        rows.append((layer, table, "required_columns", not missing,
                     f"missing_columns={missing}" if missing else "ok"))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def _value_checks(spark, folder, **kinds) -> DataFrame:
    tables = _tables(spark, folder)
    frames = []
    for table in ("fact_orders", "fact_order_items", "fact_payments", "fact_reviews"):
        rule = TableChecks("gold", table, not_empty=False, required_check=False,
                           **{k: v.get(table, ()) for k, v in kinds.items()})
        if any(getattr(rule, k) for k in kinds):
            frames.append(run_table_checks(tables[("gold", table)], rule))
    return reduce(DataFrame.unionByName, frames)


def check_no_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in the critical id columns of the Gold facts; one result per fact."""
    return _value_checks(spark, folder, no_nulls=NO_NULLS)


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Negative amounts in the Gold line and payment facts; nulls pass."""
    return _value_checks(spark, folder, non_negative=NON_NEGATIVE)


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores of the review fact lie between 1 and 5."""
    return _value_checks(spark, folder, between=BETWEEN)


def _expectations(spark, folder, rules) -> DataFrame:
    return run_expectation_suite(_tables(spark, folder), rules).drop("error")


def expect_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each validated Gold table holds at least one row."""
    return _expectations(spark, folder, row_count_rules())


def expect_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """No nulls in eleven key columns of the Gold facts and marts."""
    return _expectations(spark, folder, not_null_rules())


def expect_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Order statuses and payment types come from their allowed lists."""
    return _expectations(spark, folder, in_set_rules())


def expect_between(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts, scores and rates lie within their inclusive ranges."""
    return _expectations(spark, folder, between_rules())


def _reported(spark: SparkSession, results: DataFrame, suite: str, passed: str,
              schema: str, folder: str) -> tuple[DataFrame, dict]:
    """Run a suite once, write its report with totals, and return its rows and totals."""
    rows = results.collect()
    totals = totals_of(rows, passed, suite)
    write_suite_report(spark, rows, totals, os.path.join(folder, f"{suite}.json"))
    return spark.createDataFrame(rows, schema), totals


def quality_basic_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 47 basic checks over Silver and Gold; the suite report is written with totals."""
    reports = new_run_folder(spark, "quality")
    rows, _ = _reported(spark, run_basic_suite(_tables(spark, folder)), "basic_checks", "passed",
                        CHECK_SCHEMA, reports)
    return rows


def quality_expectation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 expectations over seven Gold tables; the suite report is written with totals."""
    reports = new_run_folder(spark, "quality")
    rows, _ = _reported(spark, run_expectation_suite(_tables(spark, folder)), "expectations",
                        "success", EXPECTATION_SCHEMA, reports)
    return rows


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of both suites: checks, passed, failed and success per suite.

    Both suites run as one job (their tables share exchanges), both reports
    are written, then the totals are returned; stopping a run on a failed
    suite is the pipeline's gate (``pipeline.quality_gate``).
    """
    tables = _tables(spark, folder)
    both = (
        run_basic_suite(tables).withColumn("_suite", F.lit("basic_checks"))
        .unionByName(
            run_expectation_suite(tables).withColumn("_suite", F.lit("expectations")),
            allowMissingColumns=True,
        )
        .collect()
    )
    reports = new_run_folder(spark, "quality")
    totals = []
    for suite, passed, columns in (
        ("basic_checks", "passed", CHECK_COLUMNS),
        ("expectations", "success", EXPECTATION_COLUMNS),
    ):
        rows = [Row(**{c: r[c] for c in columns}) for r in both if r["_suite"] == suite]
        totals.append(write_suite_report(spark, rows, totals_of(rows, passed, suite),
                                         os.path.join(reports, f"{suite}.json")))
    return spark.createDataFrame(
        [(t["suite"], t["total_checks"], t["passed_checks"], t["failed_checks"], t["success"])
         for t in totals],
        "suite string, total_checks bigint, passed_checks bigint, failed_checks bigint, success boolean",
    )


def bronze_name_of(raw_name: str) -> str:
    return BRONZE_NAMES[raw_name]


# --- cross-check SQL ----------------------------------------------------------------


def _gold_sql():
    from emporium.plans import marts, star

    return {
        "fact_orders": star.FACT_ORDERS_SQL,
        "fact_order_items": star.FACT_ORDER_ITEMS_SQL,
        "fact_payments": star.FACT_PAYMENTS_SQL,
        "fact_reviews": star.FACT_REVIEWS_SQL,
        "agg_sales_by_month": marts.AGG_SALES_BY_MONTH_SQL,
        "agg_delivery_performance": marts.AGG_DELIVERY_PERFORMANCE_SQL,
        "agg_customer_satisfaction": marts.AGG_CUSTOMER_SATISFACTION_SQL,
    }


_CHECK_COLS = "layer, table_name, check_name, passed, details"

CHECK_NOT_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT 'landing' AS layer, '{name}' AS table_name, 'table_not_empty' AS check_name, "
    f"count(*) > 0 AS passed, 'rows=' || format('{{:,}}', count(*)) AS details FROM {name}"
    for name in RAW_COLUMNS
)


def _count_check_sql(table: str, check: str, prefix: str, columns, condition: str) -> str:
    counts = ", ".join(
        f"count(*) FILTER (WHERE {condition.format(c=c)}) AS n{i}" for i, c in enumerate(columns)
    )
    failing = " OR ".join(f"n{i} > 0" for i in range(len(columns)))
    parts = ", ".join(
        f"CASE WHEN n{i} > 0 THEN '''{c}'': ' || n{i} END" for i, c in enumerate(columns)
    )
    return (
        f"SELECT 'gold' AS layer, '{table}' AS table_name, '{check}' AS check_name, "
        f"NOT ({failing}) AS passed, CASE WHEN {failing} THEN '{prefix}={{' || concat_ws(', ', {parts}) "
        f"|| '}}' ELSE 'ok' END AS details FROM (SELECT {counts} FROM ({_gold_sql()[table]}))"
    )


CHECK_NO_NULLS_SQL = "\nUNION ALL\n".join(
    _count_check_sql(t, "critical_columns_without_nulls", "null_counts", cols, "{c} IS NULL")
    for t, cols in NO_NULLS.items()
)
CHECK_NON_NEGATIVE_SQL = "\nUNION ALL\n".join(
    _count_check_sql(t, "non_negative_values", "negative_values", cols, "{c} < 0")
    for t, cols in NON_NEGATIVE.items()
)
CHECK_BETWEEN_SQL = (
    "SELECT 'gold' AS layer, 'fact_reviews' AS table_name, 'review_score_between_1_and_5' AS check_name, "
    "n = 0 AS passed, CASE WHEN n = 0 THEN 'ok' ELSE 'invalid_values=' || n END AS details "
    f"FROM (SELECT count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) AS n FROM ({_gold_sql()['fact_reviews']}))"
)

EXPECT_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'expect_table_row_count_to_be_between' AS expectation, "
    f"CAST(NULL AS VARCHAR) AS column_name, count(*) >= 1 AS success, CAST(NULL AS BIGINT) AS unexpected_count, "
    f"CAST(NULL AS DOUBLE) AS unexpected_percent FROM ({_gold_sql()[t]})"
    for t in VALIDATED_TABLES
)


def _expectation_sql(rule: Expectation) -> str:
    c = rule.column
    if rule.kind == "not_null":
        bad, base = f"count(*) FILTER (WHERE {c} IS NULL)", "count(*)"
    elif rule.kind == "in_set":
        values = ", ".join(f"'{v}'" for v in rule.values)
        bad, base = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))", f"count({c})"
    else:
        tests = []
        if rule.min_value is not None:
            tests.append(f"{c} < {rule.min_value}")
        if rule.max_value is not None:
            tests.append(f"{c} > {rule.max_value}")
        bad, base = f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({' OR '.join(tests)}))", f"count({c})"
    return (
        f"SELECT '{rule.table}' AS table_name, '{EXPECTATION_NAMES[rule.kind]}' AS expectation, "
        f"'{c}' AS column_name, {bad} = 0 AS success, CAST({bad} AS BIGINT) AS unexpected_count, "
        f"CASE WHEN {base} > 0 THEN 100.0 * {bad} / {base} END AS unexpected_percent "
        f"FROM ({_gold_sql()[rule.table]})"
    )


EXPECT_NOT_NULL_SQL = "\nUNION ALL\n".join(_expectation_sql(r) for r in not_null_rules())
EXPECT_IN_SET_SQL = "\nUNION ALL\n".join(_expectation_sql(r) for r in in_set_rules())
EXPECT_BETWEEN_SQL = "\nUNION ALL\n".join(_expectation_sql(r) for r in between_rules())
