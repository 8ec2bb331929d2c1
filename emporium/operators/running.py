"""Running sums that no single task has to compute, however large a group or the whole table is."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import new_run_folder
from emporium.sources.storage import read_table, write_table

_DAY, _FILE = "_day", "_file"


def with_sums_so_far(events: DataFrame, group: str, time: str, ties: str, values: Sequence[str]) -> DataFrame:
    """Replace each of `values` by its sum over the group's events up to this one, in time order.

    Events of one instant come in the order of `ties`. A group is split by day: its days are
    added up first, and only the events of one day are ordered in one task.
    """
    events = events.withColumn(_DAY, F.to_date(time))
    earlier = Window.partitionBy(group).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(group, _DAY).agg(*[F.sum(v).alias(v) for v in values])
    days = days.select(group, _DAY, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    today = Window.partitionBy(group, _DAY).orderBy(time, ties).rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumns({v: F.sum(v).over(today) for v in values}).join(days, [group, _DAY])
    return events.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).drop(_DAY, *[f"_{v}" for v in values])


def with_total_so_far(table: DataFrame, order: Sequence[Column], value: str, name: str) -> tuple[DataFrame, Decimal]:
    """The rows with column `name`, the sum of the decimal `value` up to each row in `order`, and the sum of all.

    The sorted table is stored in files of consecutive rows. Spark's driver gets one sum for
    each file, and each file is then summed by itself. Nulls add nothing.
    """
    spark = table.sparkSession
    folder = new_run_folder(spark, "sorted")
    write_table(table.repartitionByRange(*order).sortWithinPartitions(*order), folder, "rows")
    rows = read_table(spark, folder, "rows").withColumn(_FILE, F.col("_metadata.file_name"))
    sums = rows.groupBy(_FILE).agg(F.coalesce(F.sum(value), F.lit(0)).alias("sum")).orderBy(_FILE).collect()
    before, total = [], Decimal(0)
    for row in sums:
        before.append((row[_FILE], total))
        total += row["sum"]
    before = spark.createDataFrame(before, f"{_FILE} string, _before decimal(38,2)")
    in_file = Window.partitionBy(_FILE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    so_far = F.col("_before") + F.coalesce(F.sum(value).over(in_file), F.lit(0))
    return rows.join(before, _FILE).withColumn(name, so_far).drop(_FILE, "_before"), total
