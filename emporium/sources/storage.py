"""Layer storage: one Parquet folder per table, replaced whole on every run; reports beside them.

Every path goes through Spark's file systems, so a layer can lie on any storage that Spark reaches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.session import new_run_folder


class MissingLayerTableError(FileNotFoundError):
    """A layer table that a step needs has not been written."""


def table_path(layer_root: str, name: str) -> str:
    return os.path.join(layer_root, name)


def write_table(df: DataFrame, layer_root: str, name: str) -> int:
    """Replace table ``name`` under ``layer_root``; return the rows written.

    The row count is observed while writing, so no second pass is needed.
    Spark's commit protocol publishes the files only when the job succeeds,
    so an interrupted write never leaves rows of two attempts mixed: the next
    run replaces whatever is there. Ids are random text, which Zstandard
    halves and Spark's default compression leaves as it is.
    """
    observed = Observation(f"rows_{name}_{uuid.uuid4().hex}")
    (
        df.observe(observed, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .parquet(table_path(layer_root, name))
    )
    return int(observed.get["rows"])


def read_table(spark: SparkSession, layer_root: str, name: str) -> DataFrame:
    """Read table ``name`` of a layer; a table that was never written fails."""
    path = table_path(layer_root, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A stopped write leaves a folder without any data file, and so without a schema.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingLayerTableError(path) from error
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a report, where Spark keeps its tables."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def move_rows(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of one stored table into another one on the same storage, without writing them again."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name[0] not in "._" and not files.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(target, name)):
            raise OSError(f"could not move {name} from {source} to {target}")


@contextmanager
def scratch_folder(spark: SparkSession, label: str, root: str | None = None) -> Iterator[str]:
    """A new folder for the tables of one step; it is removed when the step succeeds, and left when it fails.

    With `root` it lies there, hidden from reads of that folder, so that its files can be moved to tables beside it.
    """
    folder = os.path.join(root, f"_{label}-{uuid.uuid4().hex[:12]}") if root else new_run_folder(spark, label)
    yield folder
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
