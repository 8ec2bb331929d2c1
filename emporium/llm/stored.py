"""Intermediate tables, kept as Parquet in the folder that all executors share.

Later steps read a stored table instead of repeating the work behind it, also after
an executor is lost, and Spark plans their joins from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium.session import new_run_folder


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write the table into a new folder of the shared work folder and read it back."""
    spark = table.sparkSession
    folder = new_run_folder(spark, label)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
