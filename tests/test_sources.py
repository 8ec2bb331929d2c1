"""Sources: table order survives splitting a CSV export, and missing inputs fail."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.dedup import keep_first_per_key
from emporium.sources.csv_export import read_csv_export
from emporium.sources.storage import write_table
from emporium.sources.tables import ORDER_COLUMNS, RAW_COLUMNS, read_raw
from tests.helpers import spark_rows


def test_csv_table_order_survives_many_splits(spark, odd):
    folder = tempfile.mkdtemp(prefix="csv-order-")
    raw = read_raw(spark, odd, "purchases", positions=False)
    (raw.coalesce(1).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(folder, "orders")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        csv = read_csv_export(spark, os.path.join(folder, "orders"), multiline=False,
                              columns=RAW_COLUMNS["purchases"], positions=True)
        assert csv.rdd.getNumPartitions() > 4
        ranked = csv.withColumn("rank", F.row_number().over(Window.orderBy(*ORDER_COLUMNS)) - 1)
        parquet = read_raw(spark, odd, "purchases").withColumn("rank", F.col("_source_row"))
        cols = [*RAW_COLUMNS["purchases"], "rank"]
        assert spark_rows(ranked.select(*cols)) == spark_rows(parquet.select(*cols))
        first_csv = keep_first_per_key(csv, ["order_id"]).select(*RAW_COLUMNS["purchases"])
        first_parquet = keep_first_per_key(read_raw(spark, odd, "purchases"), ["order_id"]).select(
            *RAW_COLUMNS["purchases"])
        assert spark_rows(first_csv) == spark_rows(first_parquet)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_null_tokens_become_null(spark, tmp_path):
    path = tmp_path / "t.csv"
    # made-up rows: every export null token, plus text that only looks similar
    path.write_text('a,b\n"NA","x"\n"",""\n"null"," null"\n"NaN","nan "\n"N/A","#N/A"\n')
    rows = read_csv_export(spark, str(path), columns=["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [(None, "x"), (None, None), (None, " null"), (None, "nan "), (None, None)]


def test_many_tasks_read_one_file_with_line_breaks_in_fields(spark, tmp_path):
    # made-up comments with quotes, commas and line breaks, one of them over many splits
    comments = ["plain", 'said ""no""', "a,b", "two\nlines", "cr\r\nlf\r\n\r\n", '""\n""', "\n" * 900, "", " x "] * 30
    path = tmp_path / "t.csv"
    path.write_bytes(("id,text\n" + "".join(f'{i},"{c}"\n' for i, c in enumerate(comments))).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        found = read_csv_export(spark, str(path), positions=True)
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 40
        assert "Scan csv" not in found._jdf.queryExecution().executedPlan().toString()
        rows = [(r.id, r.text) for r in found.orderBy(*ORDER_COLUMNS).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [(str(i), c.replace('""', '"') or None) for i, c in enumerate(comments)]


def test_missing_csv_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_csv_export(spark, str(tmp_path / "absent.csv")).collect()


def test_stored_ids_take_half_their_length(spark, tmp_path):
    write_table(spark.range(50000).selectExpr("md5(string(id)) AS id"), str(tmp_path), "ids")
    assert sum(f.stat().st_size for f in (tmp_path / "ids").glob("*.parquet")) < 50000 * 20
