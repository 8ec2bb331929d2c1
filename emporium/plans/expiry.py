"""Erase the personal data of people who haven't bought for long, in every stored layer.

Rows stay, and so does every column that a sales figure comes from: only who and where the
person was, and what they wrote in reviews, becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.operators.dedup import id_columns, pack_ids, unpack_ids
from emporium.plans import pipeline
from emporium.session import new_run_folder
from emporium.sources.bronze import run_time_text
from emporium.sources.storage import (
    MissingLayerTableError,
    move_rows,
    read_table,
    scratch_folder,
    table_path,
    write_table,
)

#: People whose last order is older are due.
CUTOFF = "2017-09-01 00:00:00"
PERSON = "customer_unique_id"
PERSONAL_COLUMNS = {
    "customers": (PERSON, "customer_zip_code_prefix", "customer_city"),
    "dim_customers": (PERSON, "customer_zip_code_prefix", "customer_city"),
    "order_reviews": ("review_comment_title", "review_comment_message"),
}
#: Copies that only some lakes have: rows checked or set aside by a refresh, and the cluster sample.
OPTIONAL_TABLES = (
    ("checked", "order_reviews"),
    ("quarantine", "order_reviews"),
    ("sample_gold", "dim_customers"),
    ("sample_silver", "order_reviews"),
    ("sample_silver", "customers"),
)
#: In the order of their replacement. The Silver customers tell who is due, so they come last:
#: until then a stopped run can be repeated and finds the same people.
TABLES = (
    ("gold", "dim_customers"),
    ("silver", "order_reviews"),
    ("bronze", "order_reviews"),
    ("bronze", "customers"),
    ("silver", "customers"),
)
DUE = "_due"
POSSIBLE = "_possible"
#: Size of the filter that keeps most other rows out of the joins: bits per due key, and 32 MB at most.
BITS_PER_KEY = 16
MOST_BITS = 2**28


def orders_of_people(orders: DataFrame, customers: DataFrame, cutoff: str) -> DataFrame:
    """(customer_unique_id, recent, order_id) of the orders whose buyer is known.

    `recent` is null for orders without a time. Recent orders, whose buyers are never due, have no order_id.
    """
    people = customers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON)
    recent = F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp_ntz")
    older_id = F.when(recent, None).otherwise(F.col("order_id"))
    bought = orders.select("customer_id", recent.alias("recent"), older_id.alias("order_id"))
    joined = pack_ids(bought, id_columns(bought)).join(pack_ids(people, id_columns(people)), "customer_id")
    return joined.select(PERSON, "recent", "order_id")


def people_due(bought: DataFrame) -> DataFrame:
    """People with an order before the cutoff and none since; orders without a time don't count."""
    return bought.groupBy(PERSON).agg(F.max("recent").alias("recent")).where(~F.col("recent")).select(PERSON)


def key_filter(due: DataFrame, key: str, bits: int) -> DataFrame:
    """A bitmap of `bits` bits, in rows of 32,768, with the bits set that due keys fall on."""
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    places = due.select(F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place).alias("_bit"))
    return places.repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))


def with_possible_keys(table: DataFrame, key: str, bitmap: DataFrame, bits: int) -> DataFrame:
    """The table with a column `_possible`, false only in rows whose `key` is certainly not due."""
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    placed = table.withColumns({"_part": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)})
    byte = F.expr("CAST(conv(hex(substring(_bitmap, CAST(_bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)")
    is_set = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    found = placed.join(F.broadcast(bitmap), "_part", "left")
    return found.select(*table.columns, F.coalesce(F.col(key).isNotNull() & is_set, F.lit(False)).alias(POSSIBLE))


def with_data_erased(
    table: DataFrame, columns: tuple[str, ...], key: str, due: DataFrame, bitmap: DataFrame, bits: int
) -> DataFrame:
    """The table with nulls in `columns` of the rows whose `key` is in `due`, which column `_due` marks.

    Only rows that the bitmap of `due` lets through are joined with it; the others stay where they are.
    """
    sifted, ids = with_possible_keys(table, key, bitmap, bits), id_columns(table)
    others = sifted.where(~F.col(POSSIBLE)).select(*table.columns, F.lit(False).alias(DUE))
    marks = pack_ids(due, [key]).withColumn(DUE, F.lit(True))
    joined = unpack_ids(pack_ids(sifted.where(POSSIBLE), ids).join(marks, key, "left"), ids)
    joined = joined.select(*table.columns, F.coalesce(DUE, F.lit(False)).alias(DUE))
    return others.union(joined.withColumns({c: F.when(~F.col(DUE), F.col(c)) for c in columns}))


def _cleaned_orders(spark: SparkSession, lake: pipeline.Lake) -> DataFrame:
    """All cleaned orders: a refresh that sets rows aside has them in `checked`, and only good ones in Silver."""
    try:
        return read_table(spark, lake.layer("checked"), "orders")
    except MissingLayerTableError:
        return read_table(spark, lake.silver, "orders")


def erase_expired_people(spark: SparkSession, lake: pipeline.Lake, cutoff: str = CUTOFF) -> DataFrame:
    """Erase in all layers of a lake; rows and erased rows per table.

    `lake` is that of one run (`RunResult.lake`). A table is first written whole into a hidden
    folder of the lake; then its files take the place of the old ones. Tables without a due row
    stay as they are. That folder, which names the people who are due, is removed at the end.
    If the run is stopped it remains, so that a table that was being replaced isn't lost: put
    its files back from there and run again.
    """
    counts = {}
    with scratch_folder(spark, "expiry", lake.root) as scratch:
        def kept(table: DataFrame, name: str) -> tuple[DataFrame, int]:
            rows = write_table(table, scratch, name)
            return read_table(spark, scratch, name), rows

        def sifted(due: DataFrame, key: str) -> tuple[str, DataFrame, DataFrame, int]:
            due, rows = kept(unpack_ids(due, [key]), key)
            bits = min((rows + 1) * BITS_PER_KEY, MOST_BITS)
            return key, due, kept(key_filter(due, key, bits), f"{key}_bitmap")[0], bits

        customers = read_table(spark, lake.silver, "customers")
        bought, _ = kept(orders_of_people(_cleaned_orders(spark, lake), customers, cutoff), "bought")
        people = sifted(people_due(bought), PERSON)
        theirs = bought.where("order_id IS NOT NULL").join(pack_ids(people[1], [PERSON]), PERSON, "left_semi")
        orders = sifted(theirs.select("order_id"), "order_id")
        for layer, name in (*OPTIONAL_TABLES, *TABLES):
            try:
                table = read_table(spark, lake.layer(layer), name)
            except MissingLayerTableError:
                if (layer, name) in OPTIONAL_TABLES:
                    continue
                raise
            due = orders if name == "order_reviews" else people
            found = Observation()
            erased = with_data_erased(table, PERSONAL_COLUMNS[name], *due)
            erased = erased.observe(found, F.count_if(DUE).alias("rows")).drop(DUE)
            erased, rows = kept(erased, f"{layer}_{name}")
            counts[layer, name] = (rows, found.get["rows"])
            if found.get["rows"]:
                write_table(erased.limit(0), lake.layer(layer), name)
                move_rows(spark, table_path(scratch, f"{layer}_{name}"), table_path(lake.layer(layer), name))
    rows = [(*table, *found) for table, found in counts.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, erased_rows bigint")


def personal_data_expiry(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Build all layers in a new run folder and erase the people in them who haven't bought since the cutoff."""
    lake = pipeline.Lake(new_run_folder(spark, "expiring"))
    pipeline.ingest_bronze(spark, folder, lake, run_time_text())
    pipeline.build_silver(spark, lake)
    pipeline.build_gold(spark, lake)
    return erase_expired_people(spark, lake, cutoff)
