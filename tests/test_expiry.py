"""Erasing people who haven't bought for long. All people and comments here are made up for the test."""

from pathlib import Path

import pytest

from emporium.plans import expiry, layers, pipeline
from emporium.sources.tables import INGESTION_TIME, RAW_COLUMNS
from tests.helpers import spark_rows
from tests.test_pipeline import CLEAN

OLD, NEW = "2017-08-31 23:59:59", "2017-09-01 00:00:00"


def _order(order, customer, bought):
    return (order, customer, "delivered", bought, *[None] * 4)


def _review(review, order, comment):
    return (review, order, "5", comment, comment, "2017-05-10 00:00:00", None)


ROWS = {
    "purchases": [
        _order("gone", "c1", OLD),
        _order("gone-undated", "c2", None),
        _order("back-then", "c3", OLD),
        _order("back-again", "c4", NEW),
        _order("undated", "c5", None),
        _order("nobody", "c6", OLD),
        _order("stray", None, OLD),
    ],
    "customers": [
        ("c1", "Gone", "01001", "recife", "PE"),
        ("c1", "Gone", "01001", "recife", "PE"),
        ("c1", "Other", "01002", "olinda", "PE"),
        ("c2", "Gone", "01003", "natal", "RN"),
        ("c3", "Back", "01004", "belem", "PA"),
        ("c4", "Back", "01004", "belem", "PA"),
        ("c5", "Undated", "01005", "manaus", "AM"),
        ("c6", None, "01006", "macapa", "AP"),
        (None, "gone", "01007", "palmas", "TO"),
    ],
    "order_reviews": [
        _review("r1", "gone", "secret-one"),
        _review("r1", "gone", "secret-two"),
        _review("r2", "gone-undated", "secret-three"),
        _review("r3", "back-then", "stays"),
        _review("r4", "nobody", "stays"),
        _review("r5", None, "stays"),
    ],
}


def _lake(spark, tmp_path, landing):
    lake = pipeline.Lake(str(tmp_path / "lake"))
    pipeline.ingest_bronze(spark, landing, lake, "t")
    pipeline.build_silver(spark, lake)
    pipeline.build_gold(spark, lake)
    return lake


@pytest.fixture
def lake(spark, tmp_path):
    for name, columns in RAW_COLUMNS.items():
        rows = ROWS.get(name, [CLEAN[name]])
        schema = ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return _lake(spark, tmp_path, str(tmp_path))


def _tables(spark, lake):
    names = {"bronze": layers.SILVER_TABLES, "silver": layers.SILVER_TABLES, "gold": layers.GOLD_TABLES}
    return {(y, n): spark.read.parquet(f"{lake.layer(y)}/{n}") for y in names for n in names[y]}


def _contents(spark, lake):
    return {key: spark_rows(table) for key, table in _tables(spark, lake).items()}


def _erased(report):
    return {(r.layer, r.table_name): (r.row_count, r.erased_rows) for r in report.collect()}


def test_only_people_without_a_recent_order_are_erased(spark, lake):
    before = _contents(spark, lake)
    assert _erased(expiry.erase_expired_people(spark, lake)) == {
        ("bronze", "customers"): (9, 3),
        ("bronze", "order_reviews"): (6, 3),
        ("silver", "customers"): (7, 2),
        ("silver", "order_reviews"): (5, 2),
        ("gold", "dim_customers"): (7, 2),
    }
    tables = _tables(spark, lake)
    people = tables["bronze", "customers"].select(*RAW_COLUMNS["customers"]).collect()
    kept = [row for row in ROWS["customers"] if row[1] != "Gone"]
    gone = [("c1", None, None, None, "PE")] * 2 + [("c2", None, None, None, "RN")]
    assert sorted(map(str, map(tuple, people))) == sorted(map(str, kept + gone))
    comments = [r.review_comment_message for r in tables["bronze", "order_reviews"].collect()]
    assert sorted(comments, key=str) == [None] * 3 + ["stays"] * 3
    after = _contents(spark, lake)
    assert {key for key in before if before[key] != after[key]} == set(expiry.TABLES)


def test_no_stored_file_keeps_erased_values(spark, lake, tmp_path):
    expiry.erase_expired_people(spark, lake)
    shared = Path(spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    assert not list(shared.glob("runs/expiry-*"))
    for file in Path(lake.root).rglob("*.parquet"):
        content = file.read_bytes()
        assert b"secret-" not in content and b"Gone" not in content


def test_a_second_run_finds_nobody_and_writes_nothing(spark, lake):
    expiry.erase_expired_people(spark, lake)
    files = sorted(Path(lake.root).rglob("*.parquet"))
    assert {erased for _, erased in _erased(expiry.erase_expired_people(spark, lake)).values()} == {0}
    assert sorted(Path(lake.root).rglob("*.parquet")) == files


def test_a_stopped_run_can_be_repeated(spark, lake, monkeypatch):
    write = expiry.write_table

    def stop_at_bronze(table, root, name):
        if root == lake.bronze:
            raise RuntimeError("stopped")
        return write(table, root, name)

    with monkeypatch.context() as patch:
        patch.setattr(expiry, "write_table", stop_at_bronze)
        with pytest.raises(RuntimeError, match="stopped"):
            expiry.erase_expired_people(spark, lake)
    report = _erased(expiry.erase_expired_people(spark, lake))
    assert report["bronze", "customers"] == (9, 3)
    assert report["bronze", "order_reviews"] == (6, 3)


def test_copies_set_aside_are_erased_too(spark, lake):
    pipeline.build_silver_with_quarantine(spark, lake)
    report = _erased(expiry.erase_expired_people(spark, lake))
    assert report["checked", "order_reviews"] == (5, 2)
    assert b"secret-" not in b"".join(f.read_bytes() for f in Path(lake.root).rglob("*.parquet"))


def test_layers_rebuilt_from_erased_bronze_are_the_same(spark, odd, tmp_path):
    lake = _lake(spark, tmp_path, odd)
    assert any(erased for _, erased in _erased(expiry.erase_expired_people(spark, lake)).values())
    erased = _contents(spark, lake)
    pipeline.build_silver(spark, lake)
    pipeline.build_gold(spark, lake)
    assert _contents(spark, lake) == erased
    assert INGESTION_TIME in _tables(spark, lake)["bronze", "customers"].columns


def test_orders_set_aside_still_count(spark, lake, tmp_path):
    rows = [*ROWS["purchases"], ("unknown-status", "c1", "lost", NEW, *[None] * 4)]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS["purchases"])
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / "purchases.parquet"))
    pipeline.ingest_bronze(spark, str(tmp_path), lake, "t")
    pipeline.build_silver_with_quarantine(spark, lake)
    pipeline.build_gold(spark, lake)
    assert {erased for _, erased in _erased(expiry.erase_expired_people(spark, lake)).values()} == {0}


def test_each_table_is_written_once(spark, lake, monkeypatch):
    written = {}
    write = expiry.write_table

    def counted(table, root, name):
        written[root, name] = write(table, root, name)
        return written[root, name]

    monkeypatch.setattr(expiry, "write_table", counted)
    report = _erased(expiry.erase_expired_people(spark, lake))
    assert {written[lake.layer(layer), name] for layer, name in report} == {0}
    copies = {name: rows for (_, name), rows in written.items()}
    assert all(copies[f"{layer}_{name}"] == rows for (layer, name), (rows, _) in report.items())


def test_few_rows_that_are_not_due_are_joined(spark):
    ids = spark.range(20_000).selectExpr("IF(id = 0, NULL, CAST(id AS STRING)) AS order_id")
    due, bits = ids.where("CAST(order_id AS INT) <= 100"), 100 * expiry.BITS_PER_KEY
    table = expiry.with_possible_keys(ids, "order_id", expiry.key_filter(due, "order_id", bits), bits)
    found = {row.order_id for row in table.where(expiry.POSSIBLE).collect()}
    assert {str(i) for i in range(1, 101)} <= found
    assert None not in found and len(found) < 2_500
    assert table.count() == 20_000
