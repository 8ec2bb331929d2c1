"""Headered CSV exports.

Exports quote fields with double quotes, double a quote inside a field, and
may keep line breaks (LF or CR LF) inside quoted fields. Such files must be
read in multi-line mode: many tasks read their lines, and lines go together
while a quote is open. That takes two shuffles, so use it only for the exports
that need it (reviews with free-text comments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.parse import NULL_TOKENS
from emporium.sources.tables import ORDER_COLUMNS, SOURCE_FILE, SOURCE_OFFSET, SOURCE_ROW, with_text_position

_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def null_tokens_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn empty fields and the export's null tokens into nulls."""
    names = columns if columns is not None else df.columns
    tokens = list(NULL_TOKENS)
    return df.withColumns(
        {c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in names}
    )


def read_csv_export(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = True,
    columns: list[str] | tuple[str, ...] | None = None,
    positions: bool = False,
) -> DataFrame:
    """Read a headered CSV export by header name, every column as text.

    Field text is kept byte for byte (outer white space included); empty
    fields and null tokens become null. A missing path fails the read.
    With ``positions`` the table-order columns follow the data columns.
    """
    reader = spark.read.options(**_CSV).option("header", True).option("inferSchema", False).option("multiLine", multiline)
    df = reader.csv(path)
    names = list(columns) if columns is not None else list(df.columns)
    if multiline:
        df = _parsed(_records(spark, path), df.columns)
    extra = list(ORDER_COLUMNS) if positions else []
    if positions and not multiline:
        df = with_text_position(df)
    df = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in names], *extra)
    return null_tokens_to_null(df, names)


def _parsed(records: DataFrame, columns: list[str]) -> DataFrame:
    """The fields of CSV records under the names of their header, then the position columns."""
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    fields = F.from_csv("record", schema, {**_CSV, "multiLine": "true"})
    parsed = records.select(fields.alias("fields"), *ORDER_COLUMNS).select("fields.*", *ORDER_COLUMNS)
    return parsed.sortWithinPartitions(*ORDER_COLUMNS)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records (record) of all files under a path without their headers, and the position of each.

    A line begins a record if the quotes before it in its file are even in number. Each split
    counts its own quotes; what earlier splits add comes from a table with one row per split.
    """
    lines = with_text_position(spark.read.text(path, lineSep="\n").withColumn("_path", F.col("_metadata.file_path")))
    lines = lines.withColumn("_quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    before = lambda *keys: Window.partitionBy("_path", *keys).rowsBetween(Window.unboundedPreceding, -1)
    is_odd = lambda quotes, window: F.coalesce(F.sum(quotes).over(window), F.lit(0)) % 2 == 1
    position = lambda row: F.struct(F.col(SOURCE_OFFSET).alias("offset"), row.alias("row"))
    lines = lines.withColumn("_odd", is_odd("_quotes", before(SOURCE_OFFSET).orderBy(SOURCE_ROW)))

    row, earlier = F.col(SOURCE_ROW), before().orderBy(SOURCE_OFFSET)
    splits = lines.groupBy("_path", SOURCE_OFFSET).agg(
        F.sum("_quotes").alias("quotes"),
        F.max(F.when(~F.col("_odd"), row)).alias("last_even"),
        F.max(F.when(F.col("_odd"), row)).alias("last_odd"),
        F.min(row).alias("first"),
    )
    splits = splits.withColumn("_open", is_odd("quotes", earlier))
    last = F.when(F.col("_open"), F.col("last_odd")).otherwise(F.col("last_even"))
    splits = splits.withColumn("last", F.when(last.isNotNull(), position(last))).select(
        "_path",
        SOURCE_OFFSET,
        "_open",
        F.last("last", ignorenulls=True).over(earlier).alias("_unfinished"),
        F.min(position(F.col("first"))).over(Window.partitionBy("_path")).alias("_header"),
    )

    lines = lines.join(F.broadcast(splits), ["_path", SOURCE_OFFSET])
    begun = F.last(F.when(F.col("_odd") == F.col("_open"), position(row)), ignorenulls=True)
    begun = begun.over(Window.partitionBy("_path", SOURCE_OFFSET).orderBy(SOURCE_ROW))
    lines = lines.withColumn("_record", F.coalesce(begun, "_unfinished")).where("_record != _header")
    parts = F.array_sort(F.collect_list(F.struct(SOURCE_OFFSET, SOURCE_ROW, "value")))
    records = lines.groupBy("_path", SOURCE_FILE, "_record").agg(F.array_join(parts["value"], "\n").alias("record"))
    # Files with CR LF between records leave the CR at the end of each.
    records = records.withColumn("record", F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record")))
    return records.where("record != ''").select(
        "record", SOURCE_FILE, F.col("_record.offset").alias(SOURCE_OFFSET), F.col("_record.row").alias(SOURCE_ROW)
    )
