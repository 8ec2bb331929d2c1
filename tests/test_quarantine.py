"""A refresh that sets rule-breaking rows aside. All rows added here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from emporium.plans import layers, pipeline, quality
from emporium.sources.tables import RAW_COLUMNS
from tests.test_pipeline import CLEAN


def _landing(spark, tmp_path, extra):
    for name, row in CLEAN.items():
        schema = ", ".join(f"{c} string" for c in RAW_COLUMNS[name])
        rows = extra[name] if name in extra else [row]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_rows_are_set_aside_with_every_rule_they_break(spark, tmp_path):
    line = CLEAN["order_items"]
    lines = [line, ("o1", "2", None, "s1", None, "-1.00", "2.50"), ("o1", "3", "p1", "s1", None, None, "-0.01")]
    # The later row of the order is a discarded duplicate and must not take the first one's place.
    lost = ("o2", "c1", "lost", *[None] * 5)
    orders = [CLEAN["purchases"], lost, ("o2", "c1", "delivered", *[None] * 5)]
    landing = _landing(spark, tmp_path, {"order_items": lines, "purchases": orders})
    rows = pipeline.quarantine_refresh(spark, landing, database="quarantine_test").collect()
    found = {(r.table_name, r.column_name): r.row_count for r in rows if r.outcome == "quarantined"}
    assert len(found) == 14
    assert {key: n for key, n in found.items() if n} == {
        ("order_items", "product_id"): 1,
        ("order_items", "price"): 1,
        ("order_items", "freight_value"): 1,
        ("orders", "order_status"): 1,
    }
    published = {r.table_name: r.row_count for r in rows if r.outcome == "published"}
    assert set(published) == set(layers.GOLD_TABLES)
    assert published["fact_orders"] == published["fact_order_items"] == 1
    assert [r.order_id for r in spark.table("quarantine_test.fact_orders").collect()] == ["o1"]


def test_every_row_is_either_kept_or_set_aside(spark, odd, tmp_path):
    lake = pipeline.Lake(str(tmp_path))
    pipeline.ingest_bronze(spark, odd, lake, "t")
    whole = pipeline.build_silver(spark, lake)
    kept, _ = pipeline.build_silver_with_quarantine(spark, lake)
    for name in ("orders", "order_items", "order_payments", "order_reviews"):
        aside = spark.read.parquet(f"{lake.layer('quarantine')}/{name}")
        assert kept[name] + aside.count() == whole[name]
        assert aside.where(F.size("broken_rules") == 0).isEmpty()


def test_an_empty_remainder_stops_the_run(spark, tmp_path):
    bad = ("o1", "1", "p1", "s1", None, "-5", "1")
    landing = _landing(spark, tmp_path, {"order_items": [bad]})
    with pytest.raises(quality.QualityGateError):
        pipeline.quarantine_refresh(spark, landing, database="quarantine_stopped")
    assert not spark.catalog.databaseExists("quarantine_stopped")
