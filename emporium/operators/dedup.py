"""Deduplication on a cluster: whole-row, and first row of a key in table order.

"First row of a key" is the row with the smallest table-order position. It
is found with ``row_number() = 1`` over the key ordered by position; Spark
plans this with a partial group limit before the shuffle, so every map task
sends at most one row per key: a key holding a third of the table moves one
row per task, not a third of the table to one task. Unlike an aggregate over
a struct of all columns, the window lets Catalyst prune every column the
query does not read, down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.sources.tables import ORDER_COLUMNS, data_columns

_RANK = "_first_rank"


def id_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string" and name.endswith("_id")]


def pack_ids(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The table with ids as bytes: hexadecimal ones take half their length in the shuffle.

    The first byte tells whether the text was hexadecimal, so `unpack_ids` gives back any text.
    """
    pack = "IF(coalesce(lower(hex(unhex({0}))) = {0}, false), concat(X'01', unhex({0})), concat(X'00', CAST({0} AS BINARY)))"
    return df.withColumns({c: F.expr(pack.format(f"`{c}`")) for c in ids}) if ids else df


def unpack_ids(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    unpack = "IF(substring({0}, 1, 1) = X'01', lower(hex(substring({0}, 2))), CAST(substring({0}, 2) AS STRING))"
    return df.withColumns({c: F.expr(unpack.format(f"`{c}`")) for c in ids}) if ids else df


def _first_in_order(df: DataFrame, keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in ORDER_COLUMNS])
    return df.withColumn(_RANK, F.row_number().over(order)).where(F.col(_RANK) == 1).drop(_RANK)


def drop_identical_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (default: all data columns).

    Nulls compare equal to nulls; text compares exactly. The result holds the
    compared columns only: lineage and position columns differ between copies,
    and dropping them keeps this a hash aggregation that Spark pre-aggregates
    in every map task, so a run of identical rows, however long, crosses the
    shuffle once per task.
    """
    keys = list(columns) if columns is not None else data_columns(df)
    rows = df.select(*keys)
    return unpack_ids(pack_ids(rows, id_columns(rows)).dropDuplicates(), id_columns(rows))


def keep_first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep, for each key, its first row in table order.

    Null keys count as one key. Requires the position columns, which the
    result keeps so later steps can still order rows.
    """
    missing = [c for c in ORDER_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"table order columns missing: {missing}")
    # A single key stays as it is: joins on it can then use the table's partitions.
    ids = [c for c in id_columns(df) if [c] != list(keys)]
    return unpack_ids(_first_in_order(pack_ids(df, ids), list(keys)), ids)
