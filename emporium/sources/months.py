"""A table stored by month, so that a period reads only its months and one month can be replaced alone.

Every write goes to a folder of its own. An index tells which folder holds each month now; a
new version of it is appended last and makes the whole write visible at once. Files of months
that weren't written stay where they are, and a write that stops half-way changes nothing.
Folders that no month points at any more are left to the storage's retention policy.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.storage import MissingLayerTableError, read_table

#: Column that tells a row's month, yyyy-MM, or null.
MONTH = "year_month"
_INDEX = "index"


def replace_months(rows: DataFrame, root: str, months: Collection[str] | None = None) -> None:
    """Store the rows of the named months, and always those without a month, in place of earlier ones.

    By default every month is replaced. A named month without rows disappears.
    """
    spark = rows.sparkSession
    version, stored = _stored(spark, root)
    named = lambda month: months is None or month is None or month in months
    written = rows if months is None else rows.where(F.col(MONTH).isNull() | F.col(MONTH).isin(*months))
    folder = f"write-{uuid.uuid4().hex[:12]}"
    # Rows of a month go to few files; a month with very many rows is split.
    written.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(os.path.join(root, folder))
    there = _read(spark, root, folder, rows).select(MONTH).distinct().collect()
    entries = [(month, old) for month, old in stored.items() if not named(month)] + [(row[0], folder) for row in there]
    index = spark.createDataFrame([(version + 1, *entry) for entry in entries or [(None, None)]], f"version bigint, {MONTH} string, folder string")
    index.coalesce(1).write.mode("append").parquet(os.path.join(root, _INDEX))


def stored_months(table: DataFrame, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The stored rows from month `first` to `last`, both included, or all rows without either.

    `table` gives the columns, `year_month` among them. Only files of these months are read.
    """
    spark, folders = table.sparkSession, {}
    for month, folder in _stored(spark, root)[1].items():
        if (first is None and last is None) or (month is not None and (first or month) <= month <= (last or month)):
            folders.setdefault(folder, []).append(month)
    parts = [_read(spark, root, folder, table).where(_is_one_of(months)) for folder, months in sorted(folders.items())]
    return reduce(DataFrame.union, parts) if parts else table.limit(0)


def _is_one_of(months: list[str | None]) -> Column:
    known = F.col(MONTH).isin(*[m for m in months if m is not None])
    return known | F.col(MONTH).isNull() if None in months else known


def _read(spark: SparkSession, root: str, folder: str, table: DataFrame) -> DataFrame:
    return spark.read.schema(table.schema).parquet(os.path.join(root, folder)).select(*table.columns)


def _stored(spark: SparkSession, root: str) -> tuple[int, dict[str | None, str]]:
    """The index's last version, and the folder of each month: a row for every month at most."""
    try:
        index = read_table(spark, root, _INDEX)
    except MissingLayerTableError:
        return 0, {}
    version = index.agg(F.max("version")).first()[0]
    rows = index.where((F.col("version") == version) & F.col("folder").isNotNull()).collect()
    return version, {row[MONTH]: row["folder"] for row in rows}
