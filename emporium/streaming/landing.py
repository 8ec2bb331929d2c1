"""Stream export files from a landing folder into a Bronze table.

The stream follows the files of the folder, not their rows: each micro-batch is a list of
new files, which are then read just as batch Bronze reads them (columns by header name,
null tokens, table order). A batch replaces its own folder of the Bronze table, so one that
is repeated after a stop leaves every row once.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emporium.sources.bronze import read_landing, run_time_text, with_lineage

#: Column that a Bronze table gains from the folders of its batches.
BATCH = "landing_batch"
#: What Spark tells about a file; `content` is never read.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_landing_ingest(
    spark: SparkSession,
    landing: str,
    bronze_table: str,
    checkpoint: str,
    columns: tuple[str, ...] | list[str],
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_batch: int = 50,
) -> StreamingQuery:
    """Start appending new landing files to the Bronze table at ``bronze_table``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it polls on ``processing_time``.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # At most files_per_batch short rows. Files are read one by one, as their headers may differ.
        paths = [row.path for row in batch.select("path").collect()]
        if paths:
            files = [read_landing(spark, path, tuple(columns), fmt, multiline=True) for path in paths]
            rows = with_lineage(reduce(DataFrame.union, files), run_time_text())
            rows.write.mode("overwrite").parquet(os.path.join(bronze_table, f"{BATCH}={batch_id}"))

    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    files = files.option("maxFilesPerTrigger", files_per_batch).load(landing)
    writer = files.select("path").writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(
    spark: SparkSession,
    landing: str,
    bronze_table: str,
    checkpoint: str,
    columns: tuple[str, ...] | list[str],
    fmt: str = "parquet",
) -> None:
    """Ingest every file that has landed so far, then stop."""
    query = start_landing_ingest(spark, landing, bronze_table, checkpoint, columns, fmt)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed_rows(spark: SparkSession, bronze_table: str) -> DataFrame:
    """The rows of a streamed Bronze table, with the same columns as one landed in batch."""
    return spark.read.parquet(bronze_table).drop(BATCH)
