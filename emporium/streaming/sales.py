"""Monthly sales kept up to date while order and line exports arrive.

One stream follows the landing folders of both exports, so either may run ahead. Each arrival
adds one part to every table: its files' rows to Bronze, orders and lines not seen before to
Silver, and to the monthly sales the change that these make. The change joins orders and
lines in both directions: new lines meet all orders, new orders also the lines that came
before them. What is stored is only read for the ids that arrive, and never written again.

Parts are named after the stream's batches. A batch that was stopped runs again with the same
files, sees only the parts before it and replaces its own, so no row is lost or counted twice.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.operators.coerce import coerce_timestamps
from emporium.plans import silver, star
from emporium.plans.marts import MONEY, SALES_COLUMNS, order_line_totals
from emporium.sources.bronze import read_landing, run_time_text, with_lineage
from emporium.sources.tables import RAW_COLUMNS, SOURCE_FILE
from emporium.streaming.landing import FILE_SCHEMA

#: Folders below the landing folder, one for each export that the stream follows.
EXPORTS = ("purchases", "order_items")
#: Column that every table gains from the folders of its parts.
ARRIVAL = "arrival"
_FILE_ORDER = "_file_order"
_SUMS = ("n_items", "revenue", "freight", "sales")


def start_sales_refresh(
    spark: SparkSession,
    landing: str,
    lake: str,
    fmt: str = "parquet",
    processing_time: str | None = None,
    files_per_batch: int = 50,
) -> StreamingQuery:
    """Start carrying files of `<landing>/<export>/` into the tables below `lake`.

    Both folders must exist. Files of an export count in the order of their modification
    times. Without `processing_time` the query takes what is there and stops.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # At most files_per_batch short rows.
        files = sorted((row.modificationTime, row.path) for row in batch.select("modificationTime", "path").collect())
        if files:
            take_arrival(batch.sparkSession, lake, batch_id, [path for _, path in files], fmt)

    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    files = files.load(os.path.join(landing, f"{{{','.join(EXPORTS)}}}")).select("path", "modificationTime")
    writer = files.writeStream.foreachBatch(refresh).option("checkpointLocation", os.path.join(lake, "checkpoint"))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def take_arrival(spark: SparkSession, lake: str, number: int, paths: list[str], fmt: str) -> None:
    """Carry files, in this order, through all tables as part `number`."""
    for export in EXPORTS:
        own = [(k, path) for k, path in enumerate(paths) if os.path.basename(os.path.dirname(path)) == export]
        columns = RAW_COLUMNS[export]
        read = [read_landing(spark, path, columns, fmt, multiline=True).withColumn(_FILE_ORDER, F.lit(f"{k:06d}")) for k, path in own]
        if read:
            _write(with_lineage(reduce(DataFrame.union, read), run_time_text()), lake, f"bronze_{export}", number)
    orders, lines = (_part(spark, lake, f"bronze_{export}", number) for export in EXPORTS)
    if orders is not None:
        # The first row of an order is that of the first file, whatever the files are called.
        first = silver.clean_orders(orders.withColumn(SOURCE_FILE, F.col(_FILE_ORDER)))
        first = first.select(*silver.ORDERS_COLUMNS, F.expr("coalesce('=' || order_id, '') AS order_key"))
        _write(_unseen(first, _before(spark, lake, "silver_orders", number), "order_key"), lake, "silver_orders", number)
    if lines is not None:
        columns = RAW_COLUMNS["order_items"]
        raw = lines.select(*columns, F.sha2(F.to_json(F.struct(*columns)), 256).alias("line_key"))
        unseen = _unseen(raw, _before(spark, lake, "silver_order_items", number), "line_key")
        _write(silver.clean_order_items(unseen), lake, "silver_order_items", number)
    _write(_sales_change(spark, lake, number), lake, "monthly_sales", number)


def arrived_rows(spark: SparkSession, lake: str, name: str, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """All rows so far of a table: bronze_purchases, bronze_order_items, silver_orders or silver_order_items."""
    return spark.read.parquet(os.path.join(lake, name)).select(*columns)


def monthly_sales_so_far(spark: SparkSession, lake: str) -> DataFrame:
    """Sales per purchase month over everything that has arrived."""
    changes = spark.read.parquet(os.path.join(lake, "monthly_sales"))
    sums = [F.sum(c).cast(MONEY if k > 1 else "bigint").alias(c) for k, c in enumerate(SALES_COLUMNS)]
    return changes.groupBy("year_month").agg(*sums)


def _write(rows: DataFrame, lake: str, name: str, number: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(lake, name, f"{ARRIVAL}={number}"))


def _table(spark: SparkSession, lake: str, name: str) -> DataFrame | None:
    """A table of the lake, or none before its first part."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(lake, name, f"{ARRIVAL}=*", "*.parquet"))
    there = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return spark.read.parquet(os.path.join(lake, name)) if there else None


def _part(spark: SparkSession, lake: str, name: str, number: int) -> DataFrame | None:
    table = _table(spark, lake, name)
    part = None if table is None else table.where(F.col(ARRIVAL) == number).drop(ARRIVAL)
    return None if part is None or part.isEmpty() else part


def _before(spark: SparkSession, lake: str, name: str, number: int) -> DataFrame | None:
    table = _table(spark, lake, name)
    return None if table is None else table.where(F.col(ARRIVAL) < number).drop(ARRIVAL)


def _unseen(rows: DataFrame, before: DataFrame | None, key: str) -> DataFrame:
    """The rows whose key no earlier part has.

    The stored keys are first reduced to those that arrive. These are few, so Spark can
    broadcast them and needn't shuffle what is stored.
    """
    if before is None:
        return rows
    return rows.join(_of(before.select(key), rows, key), key, "left_anti").select(*rows.columns)


def _of(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The stored rows whose key is among the keys of `rows`."""
    return stored.join(rows.select(key).distinct(), key, "left_semi")


def _sales_change(spark: SparkSession, lake: str, number: int) -> DataFrame:
    """What part `number` adds to each month's sales."""
    tables = {}
    for name, columns in (("silver_orders", silver.ORDERS_COLUMNS), ("silver_order_items", silver.ORDER_ITEMS_COLUMNS)):
        empty = _no_rows(spark, name)
        tables[name] = [
            empty if rows is None else rows.select(*columns)
            for rows in (_before(spark, lake, name, number), _part(spark, lake, name, number))
        ]
    (orders_before, new_orders), (lines_before, new_lines) = tables["silver_orders"], tables["silver_order_items"]
    months = star.with_purchase_month(new_orders).withColumn("is_new", F.lit(True)).union(
        _of(star.with_purchase_month(orders_before), new_lines, "order_id").withColumn("is_new", F.lit(False))
    )
    arriving = new_orders.select("order_id").union(new_lines.select("order_id"))
    earlier = order_line_totals(_of(lines_before, arriving, "order_id")).withColumn("earlier", F.lit(True))
    lines = order_line_totals(new_lines).withColumn("earlier", F.lit(False)).union(earlier)
    # Earlier lines of an order that was known then are counted already.
    counts = F.expr("is_new OR NOT earlier")
    per_order = lines.join(months, "order_id").groupBy("order_id", "year_month", "is_new").agg(
        F.max("earlier").alias("had_lines"), *[F.sum(F.when(counts, F.col(c))).alias(c) for c in _SUMS]
    )
    first_lines = F.count_if(F.expr("is_new OR NOT had_lines"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint" if c == "n_items" else MONEY) for c in _SUMS]
    return per_order.groupBy("year_month").agg(*[c.alias(name) for name, c in zip(SALES_COLUMNS, [first_lines, *sums], strict=True)])


def _no_rows(spark: SparkSession, name: str) -> DataFrame:
    """An empty Silver table."""
    text = lambda export: spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS[export]))
    if name == "silver_order_items":
        return silver.clean_order_items(text("order_items"))
    return coerce_timestamps(text("purchases"), silver.ORDER_TIMESTAMPS)
