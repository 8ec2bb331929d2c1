"""Serving: a Spark catalog database of the Gold tables, and a JDBC publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

JDBC_BATCH_ROWS = 5000


def register_catalog_tables(
    spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str | None = None
) -> DataFrame:
    """Save or replace each table under ``database``; return (table_schema, table_name).

    The database is created if absent (at ``location`` when given).
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`")
    return listed_tables(spark, database, list(tables))


def register_stored_tables(
    spark: SparkSession, locations: dict[str, str], database: str, location: str | None = None
) -> DataFrame:
    """Register stored Parquet tables under ``database`` without copying them.

    Each name is replaced by a table over its folder, so serving a layer costs
    catalog entries only. The database is created if absent, at ``location``
    when given (otherwise in the session's warehouse folder). All folders are
    opened before anything changes, and if an entry can't be replaced, those
    before it get back the folders that they had.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for path in locations.values():
        spark.read.parquet(path)
    served = {name: _served_folder(spark, database, name) for name in locations}
    try:
        for name, path in locations.items():
            _serve(spark, database, name, path)
    except Exception:
        for name, path in served.items():
            _serve(spark, database, name, path)
        raise
    return listed_tables(spark, database, list(locations))


def _served_folder(spark: SparkSession, database: str, name: str) -> str | None:
    """The folder behind a catalog table, or none if there is no such table."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`")
    return described.where("col_name = 'Location'").first()["data_type"]


def _serve(spark: SparkSession, database: str, name: str, path: str | None) -> None:
    """Let a catalog table stand for a folder, or take it off the catalog. Stored files stay."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    if path is not None:
        spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{path}'")


def listed_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """(table_schema, table_name) of the named tables as the catalog lists them."""
    listed = spark.sql(f"SHOW TABLES IN `{database}`").where("NOT isTemporary")
    return listed.where(listed.tableName.isin(names)).selectExpr(
        "namespace AS table_schema", "tableName AS table_name"
    )


def publish_jdbc(
    tables: dict[str, DataFrame],
    url: str,
    schema: str,
    properties: dict[str, str] | None = None,
    batch_size: int = JDBC_BATCH_ROWS,
    num_partitions: int | None = None,
) -> dict[str, int]:
    """Replace ``schema.<table>`` for every table through JDBC; return rows written.

    Spark's JDBC writer commits per partition, so every table is first written in full to a
    staging name (``<table>__staging``). One transaction then puts all of them in place of the
    published tables, for which the database must allow renames in transactions. A failure at
    any point leaves the published tables as they were. The schema is created if absent. Rows
    are inserted in batches of ``batch_size``; ``num_partitions`` caps concurrent connections.
    """
    props = dict(properties or {})
    spark = next(iter(tables.values())).sparkSession
    _execute(spark, url, props, [f"CREATE SCHEMA IF NOT EXISTS {schema}"])
    counts = {}
    for name, df in tables.items():
        observed = Observation()
        writer = df.observe(observed, F.count("*").alias("rows")).write.format("jdbc").mode("overwrite")
        writer = writer.options(**props, url=url, dbtable=f"{schema}.{name}__staging", batchsize=batch_size)
        if num_partitions:
            writer = writer.option("numPartitions", num_partitions)
        writer.save()
        counts[name] = observed.get["rows"]
    swap = [
        statement
        for name in tables
        for statement in (
            f"DROP TABLE IF EXISTS {schema}.{name}",
            f"ALTER TABLE {schema}.{name}__staging RENAME TO {name}",
        )
    ]
    _execute(spark, url, props, swap)
    return counts


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run statements over one plain connection, in one transaction.

    The database's JDBC driver must be on the class path that Spark starts with.
    """
    jvm = spark._jvm
    login = jvm.java.util.Properties()
    for key, value in properties.items():
        login.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.commit()
    finally:
        # Closing without a commit rolls the statements back.
        connection.close()
