"""Bronze: landing rows as text plus lineage.

Every row keeps its source text and gains the base name of the file it was
read from and one ingestion time for the whole run (ISO-8601 in UTC, to the
microsecond). The table-order columns ride along so that Silver can keep the
first row of each key.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.csv_export import read_csv_export
from emporium.sources.tables import (
    BRONZE_NAMES,
    INGESTION_TIME,
    ORDER_COLUMNS,
    SOURCE_FILE,
    with_parquet_position,
)


def run_time_text(when: dt.datetime | None = None) -> str:
    """ISO-8601 UTC text ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` of a run time (default: now)."""
    when = when or dt.datetime.now(dt.timezone.utc)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return when.astimezone(dt.timezone.utc).isoformat(timespec="microseconds")


def with_lineage(df: DataFrame, run_time: str) -> DataFrame:
    """Append ``_ingestion_time_utc`` (one literal per run) after ``_source_file``.

    ``df`` must already carry the position columns (``_source_file`` first).
    """
    data = [c for c in df.columns if c not in ORDER_COLUMNS]
    return df.select(
        *data,
        SOURCE_FILE,
        F.lit(run_time).alias(INGESTION_TIME),
        *[c for c in ORDER_COLUMNS if c != SOURCE_FILE],
    )


def read_landing(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...] | None = None,
    fmt: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """Read one landing source (a file or a folder) by header name, all columns as text.

    With ``columns`` only those are read (a missing one fails the read);
    otherwise every column of the source is kept, in source order, so extra
    columns pass through to later layers.
    """
    if fmt == "csv":
        return read_csv_export(spark, path, multiline=multiline, columns=columns, positions=True)
    df = spark.read.parquet(path)
    names = list(columns) if columns is not None else list(df.columns)
    df = with_parquet_position(df)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in names], *ORDER_COLUMNS)


def landing_path(landing: str, name: str, fmt: str) -> str:
    return os.path.join(landing, f"{name}.{fmt}")


# Exports whose free text may hold line breaks; only these are read in
# multi-line mode, which makes each of their files a single split.
MULTILINE_EXPORTS = frozenset({"order_reviews"})


def bronze_table(
    spark: SparkSession,
    landing: str,
    name: str,
    run_time: str,
    fmt: str = "parquet",
    file_name: str | None = None,
) -> DataFrame:
    """Bronze rows of the raw export ``name`` found under ``landing``.

    The export is ``landing/<file_name>`` (default ``<name>.<fmt>``), a file or a
    folder of files. Every column it has is kept as text; the columns later
    steps rely on are checked by the quality suites.
    """
    path = os.path.join(landing, file_name) if file_name else landing_path(landing, name, fmt)
    df = read_landing(spark, path, None, fmt, name in MULTILINE_EXPORTS)
    return with_lineage(df, run_time)


def bronze_names() -> dict[str, str]:
    """Raw export name to Bronze table name."""
    return dict(BRONZE_NAMES)
