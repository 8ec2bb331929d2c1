"""The landing stream reads each new file once and survives restarts."""

import os
import tempfile

from emporium.plans import silver, star
from emporium.sources.tables import RAW_COLUMNS
from emporium.streaming.landing import ingest_available, landed_rows
from tests.helpers import spark_rows

COLUMNS = ("order_id", "order_status")


def _land(folder, name, text):
    staging = os.path.join(folder + "-staging", name)
    os.makedirs(os.path.dirname(staging), exist_ok=True)
    with open(staging, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.rename(staging, os.path.join(folder, name))


def test_csv_files_are_ingested_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, bronze, checkpoint = (os.path.join(root, p) for p in ("landing", "bronze", "checkpoint"))
    os.makedirs(landing)
    # made-up order exports: a quoted line break, a doubled quote and a repeated row
    _land(landing, "orders_1.csv", 'order_id,order_status\n"o1","deliv\nered"\n"o2","say ""hi"""\n')
    ingest_available(spark, landing, bronze, checkpoint, COLUMNS, fmt="csv")
    ingest_available(spark, landing, bronze, checkpoint, COLUMNS, fmt="csv")
    _land(landing, "orders_2.csv", 'order_id,order_status\n"o2","say ""hi"""\n"o3", shipped \n')
    ingest_available(spark, landing, bronze, checkpoint, COLUMNS, fmt="csv")
    rows = sorted((r.order_id, r.order_status, r._source_file) for r in spark.read.parquet(bronze).collect())
    assert rows == [
        ("o1", "deliv\nered", "orders_1.csv"),
        ("o2", 'say "hi"', "orders_1.csv"),
        ("o2", 'say "hi"', "orders_2.csv"),
        ("o3", " shipped ", "orders_2.csv"),
    ]


def test_reordered_headers_lead_to_the_same_silver_orders(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-silver-")
    landing, bronze, checkpoint = (os.path.join(root, p) for p in ("landing", "bronze", "checkpoint"))
    os.makedirs(landing)
    columns = RAW_COLUMNS["purchases"]
    rows = spark.read.parquet(f"{odd}/purchases.parquet").select(*columns).toPandas()
    half = len(rows) // 2
    _land(landing, "purchases_1.csv", rows[:half].to_csv(index=False, na_rep="NA"))
    ingest_available(spark, landing, bronze, checkpoint, columns, fmt="csv")
    _land(landing, "purchases_2.csv", rows[half:][list(reversed(columns))].to_csv(index=False))
    ingest_available(spark, landing, bronze, checkpoint, columns, fmt="csv")
    streamed = silver.clean_orders(landed_rows(spark, bronze)).select(*silver.ORDERS_COLUMNS)
    assert spark_rows(streamed) == spark_rows(star.gold_orders(spark, odd).select(*silver.ORDERS_COLUMNS))
