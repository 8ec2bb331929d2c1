import json
import os
import tempfile

import pytest

from emporium.plans import layers, pipeline, star
from emporium.sources.tables import BRONZE_NAMES, RAW_COLUMNS
from tests.helpers import spark_rows


def _lake():
    return pipeline.Lake(tempfile.mkdtemp(prefix="lake-"))


def test_full_refresh_writes_layers_and_report(spark, odd):
    result = pipeline.run_full_refresh(spark, odd, _lake(), run_time="2027-01-01T00:00:00.000000+00:00",
                                       raise_on_failure=False)
    lake = result.lake
    assert set(result.counts["bronze"]) == set(BRONZE_NAMES.values())
    assert len(result.counts["silver"]) == 9 and len(result.counts["gold"]) == 14
    raw = spark.read.parquet(f"{odd}/purchases.parquet").count()
    assert result.counts["bronze"]["orders"] == raw
    report = json.load(open(os.path.join(lake.reports, "execution_report.json")))
    assert report["status"] == result.status and report["layers"]["gold"]["tables_processed"] == 14
    # The odd rows break rules (negative prices, bad scores), so the gate stops the run
    # after the basic report is written, and nothing is published.
    assert result.status == "failed" and result.failed_stage == "quality"
    assert os.path.exists(os.path.join(lake.reports, "basic_checks.json"))
    assert not os.path.exists(os.path.join(lake.reports, "expectations.json"))
    assert result.published == {}
    assert report["quality"]["expectations"]["skipped"] and report["quality"]["expectations"]["success"] is False


def test_stored_gold_equals_direct_plans(spark, odd):
    lake = pipeline.run_full_refresh(spark, odd, _lake(), raise_on_failure=False).lake
    direct = layers.gold_from_folder(spark, odd)
    for name in ("fact_delivery", "agg_sales_by_month", "agg_sales_by_category", "dim_products"):
        stored = spark.read.parquet(os.path.join(lake.gold, name))
        assert spark_rows(stored) == spark_rows(direct[name]), name


def test_rerun_after_stop_gives_same_tables(spark, odd):
    class Stop(Exception):
        pass

    def stop_in_silver(layer, table, rows):
        if layer == "silver" and table == "order_items":
            raise Stop()

    t = "2027-01-01T00:00:00.000000+00:00"
    clean = pipeline.run_full_refresh(spark, odd, _lake(), run_time=t, raise_on_failure=False).lake
    broken_root = _lake()
    with pytest.raises(Stop):
        pipeline.run_full_refresh(spark, odd, broken_root, run_time=t, on_written=stop_in_silver)
    broken = pipeline.run_full_refresh(spark, odd, broken_root, run_time=t, raise_on_failure=False).lake
    assert broken.root.startswith(broken_root.root)
    assert spark_rows(pipeline.stored_counts(spark, clean)) == spark_rows(pipeline.stored_counts(spark, broken))
    for name in ("fact_order_items", "agg_customer_satisfaction"):
        a = spark.read.parquet(os.path.join(clean.gold, name))
        b = spark.read.parquet(os.path.join(broken.gold, name))
        assert spark_rows(a) == spark_rows(b)


#: One clean row for each export, made up for the test.
CLEAN = {
    "purchases": ("o1", "c1", "delivered", *["2017-05-01 10:00:00"] * 4, "2017-05-09 00:00:00"),
    "order_items": ("o1", "1", "p1", "s1", "2017-05-03 00:00:00", "10.00", "2.50"),
    "order_payments": ("o1", "1", "boleto", "1", "12.50"),
    "order_reviews": ("r1", "o1", "5", None, None, "2017-05-10 00:00:00", "2017-05-11 00:00:00"),
    "customers": ("c1", "person", "01001", "recife", "PE"),
    "geolocation": ("01001", "-8.05", "-34.9", "recife", "PE"),
    "products": ("p1", "brinquedos", *["1"] * 7),
    "sellers": ("s1", "01001", "recife", "PE"),
    "category_translation": ("brinquedos", "toys"),
}


def _clean_landing(spark):
    landing = tempfile.mkdtemp(prefix="landing-clean-")
    for name, row in CLEAN.items():
        schema = ", ".join(f"{c} string" for c in RAW_COLUMNS[name])
        spark.createDataFrame([row], schema).write.parquet(os.path.join(landing, f"{name}.parquet"))
    return landing


def test_only_runs_that_pass_the_gate_publish(spark, odd):
    root = pipeline.Lake("file:" + _lake().root)
    passed = pipeline.run_full_refresh(spark, _clean_landing(spark), root, database="gate_test")
    assert passed.status == "success" and set(passed.published) == set(layers.GOLD_TABLES)
    assert {s: (v["total_checks"], v["success"]) for s, v in passed.suites.items()} == {
        "basic_checks": (47, True), "expectations": (27, True)}
    assert [r.order_id for r in spark.table("gate_test.fact_orders").collect()] == ["o1"]
    failed = pipeline.run_full_refresh(spark, odd, root, database="gate_test", raise_on_failure=False)
    assert failed.status == "failed" and failed.published == {}
    assert [r.order_id for r in spark.table("gate_test.fact_orders").collect()] == ["o1"]
    # Reports lie beside the tables, also under a root with a scheme.
    assert os.path.exists(os.path.join(failed.lake.reports.removeprefix("file:"), "execution_report.json"))


def test_serving_tables_are_listed(spark, odd):
    listed = pipeline.serving_tables(spark, odd, database="serving_test")
    assert {r.table_name for r in listed.collect()} == set(layers.GOLD_TABLES)
    assert spark.table("serving_test.fact_orders").count() == star.fact_orders(spark, odd).count()


def test_runs_keep_their_own_folders(spark, odd):
    root = _lake()
    first = pipeline.run_full_refresh(spark, odd, root, run_time="2027-01-01T00:00:00.000000+00:00",
                                      raise_on_failure=False).lake
    second = pipeline.run_full_refresh(spark, odd, root, run_time="2027-01-02T00:00:00.000000+00:00",
                                       raise_on_failure=False).lake
    assert first.root != second.root
    assert spark_rows(pipeline.stored_counts(spark, first)) == spark_rows(pipeline.stored_counts(spark, second))


def test_missing_source_fails_ingest(spark, tmp_path):
    with pytest.raises(Exception):
        pipeline.ingest_bronze(spark, str(tmp_path), _lake(), "t")


def test_sample_run_counts(spark, odd):
    df = pipeline.sample_silver_gold_run(spark, odd)
    rows = {(r.layer, r.table_name): r.row_count for r in df.collect()}
    assert len(rows) == 11
    assert rows[("gold", "fact_orders")] == star.fact_orders_with_year(spark, odd).count()


def test_csv_landing_gives_the_same_gold_as_parquet(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    for name in RAW_COLUMNS:
        (spark.read.parquet(f"{odd}/{name}.parquet").coalesce(1).write
         .option("header", True).option("escape", '"').option("quoteAll", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(landing, f"{name}.csv")))
    t = "2027-01-01T00:00:00.000000+00:00"
    from_csv = pipeline.run_full_refresh(spark, landing, _lake(), run_time=t, fmt="csv",
                                         raise_on_failure=False).lake
    from_parquet = pipeline.run_full_refresh(spark, odd, _lake(), run_time=t, raise_on_failure=False).lake
    for name in layers.GOLD_TABLES:
        a = spark.read.parquet(os.path.join(from_csv.gold, name))
        b = spark.read.parquet(os.path.join(from_parquet.gold, name))
        assert spark_rows(a) == spark_rows(b), name


def test_layer_write_and_scan(spark, odd):
    from emporium.sources.storage import MissingLayerTableError, read_table

    written = pipeline.layer_write(spark, odd).first()
    scanned = pipeline.layer_scan(spark, odd)
    assert written.table_name == "orders" and written.row_count == scanned.count()
    assert written.row_count == star.fact_orders(spark, odd).count()
    with pytest.raises(MissingLayerTableError):
        read_table(spark, tempfile.mkdtemp(prefix="empty-layer-"), "orders")


def test_extra_export_columns_pass_through_to_silver(spark, odd):
    from pyspark.sql import functions as F

    landing = tempfile.mkdtemp(prefix="landing-extra-")
    for name in ("purchases",):
        (spark.read.parquet(f"{odd}/{name}.parquet").withColumn("export_batch", F.lit("b1"))
         .coalesce(1).write.parquet(os.path.join(landing, f"{name}.parquet")))
    from emporium.sources.bronze import bronze_table
    from emporium.plans import silver

    bronze = bronze_table(spark, landing, "purchases", "t")
    assert "export_batch" in bronze.columns
    cleaned = silver.clean_orders(bronze)
    assert "export_batch" in cleaned.columns
    assert cleaned.count() == star.fact_orders(spark, odd).count()
