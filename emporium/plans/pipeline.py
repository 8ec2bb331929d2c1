"""The batch pipeline: Bronze, Silver, Gold, quality gate, run report, publishing.

Each layer is written as Parquet and the next layer reads it back, so every
stage boundary cuts the lineage and a lost executor only recomputes tasks of
the current stage. Every run writes all of its tables into its own run folder;
an interrupted run is repaired by running again with the same run time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import __version__
from emporium.operators.dedup import id_columns, pack_ids, unpack_ids
from emporium.plans import layers, quality, quarantine
from emporium.session import new_run_folder, shared_root
from emporium.sources.bronze import bronze_table, run_time_text
from emporium.sources.publish import publish_jdbc, register_stored_tables
from emporium.sources.storage import read_table, write_table, write_text
from emporium.sources.tables import BRONZE_NAMES

PROJECT = "marketplace-analytics"
COUNT_SCHEMA = "table_name string, row_count bigint"
LAYER_COUNT_SCHEMA = "layer string, table_name string, row_count bigint"

#: Totals of an expectation suite that a failed basic suite kept from running.
SKIPPED_SUITE = {
    "suite": "expectations", "skipped": True,
    "total_checks": None, "passed_checks": None, "failed_checks": None, "success": False,
}

TableWritten = Callable[[str, str, int], None]
# Tables of one layer are independent, so their write jobs are submitted
# together and Spark schedules their tasks side by side; small tables then
# no longer leave most executor slots idle while they run one by one.
CONCURRENT_WRITES = 8


@dataclass
class Lake:
    """Folders of a lake: ``<root>/<layer>/<table>``.

    ``for_run`` gives the lake of one run, ``<root>/run=<run time>``; a run
    only ever replaces tables inside its own folder, so a new run never
    removes an earlier run's tables, and a rerun with the same run time
    replaces exactly the outputs of its interrupted attempt.
    """

    root: str

    def for_run(self, run_time: str) -> "Lake":
        key = "".join(ch for ch in run_time if ch.isalnum())
        return Lake(os.path.join(self.root, f"run={key}"))

    @property
    def bronze(self) -> str:
        return os.path.join(self.root, "bronze")

    @property
    def silver(self) -> str:
        return os.path.join(self.root, "silver")

    @property
    def gold(self) -> str:
        return os.path.join(self.root, "gold")

    @property
    def reports(self) -> str:
        return os.path.join(self.root, "reports")

    def layer(self, name: str) -> str:
        return os.path.join(self.root, name)


@dataclass
class RunResult:
    run_time: str
    lake: Lake | None = None
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    suites: dict[str, dict] = field(default_factory=dict)
    quarantined: dict[str, dict[str, int]] = field(default_factory=dict)
    published: dict[str, int] = field(default_factory=dict)
    status: str = "running"
    failed_stage: str | None = None
    error: str | None = None


def _noop(layer: str, table: str, rows: int) -> None:
    return None


def ingest_bronze(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    run_time: str,
    fmt: str = "parquet",
    on_written: TableWritten = _noop,
    files: dict[str, str] | None = None,
) -> dict[str, int]:
    """Land every raw export as a Bronze table; return rows landed per table.

    ``files`` maps a raw export name to its file name under ``landing`` when it
    is not ``<name>.<fmt>``. A missing source fails before anything is written.
    """
    files = files or {}
    plans = {
        bronze_name: bronze_table(spark, landing, raw_name, run_time, fmt, files.get(raw_name))
        for raw_name, bronze_name in BRONZE_NAMES.items()
    }
    return _write_all(plans, lake.bronze, "bronze", on_written)


def _write_all(plans: dict[str, DataFrame], root: str, layer: str, on_written: TableWritten) -> dict[str, int]:
    """Write every plan of a layer; return rows written per table, in plan order.

    The first failure cancels the writes that still wait, and propagates once those
    already running have ended.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(write_table, df, root, name) for name, df in plans.items()}
        counts = {}
        try:
            for name, future in futures.items():
                counts[name] = future.result()
                on_written(layer, name, counts[name])
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
    return counts


def build_silver(spark: SparkSession, lake: Lake, on_written: TableWritten = _noop) -> dict[str, int]:
    """Build and store the nine Silver tables from stored Bronze."""
    bronze = {name: read_table(spark, lake.bronze, name) for name in BRONZE_NAMES.values()}
    return _write_all(layers.silver_layer_plans(bronze), lake.silver, "silver", on_written)


def build_silver_with_quarantine(
    spark: SparkSession, lake: Lake, on_written: TableWritten = _noop
) -> tuple[dict[str, int], dict[str, dict[str, int]]]:
    """Store the Silver tables without the rows that break a quality rule; those go to ``quarantine``.

    Returns rows per Silver table, and rows breaking each rule by table and column. Tables with
    rules are cleaned once, into ``checked``, and then divided.
    """
    bronze = {name: read_table(spark, lake.bronze, name) for name in BRONZE_NAMES.values()}
    plans = dict(layers.silver_layer_plans(bronze))
    rules = quarantine.column_rules()
    checked = {name: quarantine.with_broken_rules(plans[name], rules[name]) for name in rules}
    _write_all(checked, lake.layer("checked"), "checked", _noop)
    checked = {name: read_table(spark, lake.layer("checked"), name) for name in rules}
    good = F.size(quarantine.BROKEN) == 0
    _write_all({n: t.where(~good) for n, t in checked.items()}, lake.layer("quarantine"), "quarantine", on_written)
    plans |= {name: table.where(good).drop(quarantine.BROKEN) for name, table in checked.items()}
    counts = _write_all(plans, lake.silver, "silver", on_written)
    set_aside = {name: read_table(spark, lake.layer("quarantine"), name) for name in rules}
    return counts, quarantine.broken_rule_counts(set_aside)


def _silver(spark: SparkSession, lake: Lake, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, lake.silver, name) for name in names}


def build_gold(spark: SparkSession, lake: Lake, on_written: TableWritten = _noop) -> dict[str, int]:
    """Build and store the fourteen Gold tables from stored Silver.

    The marts only count, group and join by ids, so these cross their shuffles as bytes.
    """
    silver_tables = _silver(spark, lake, layers.SILVER_TABLES)
    plans = dict(layers.gold_layer_plans(silver_tables))
    marts = layers.gold_layer_plans({n: pack_ids(t, id_columns(t)) for n, t in silver_tables.items()})
    for name in (n for n in plans if n.startswith("agg_")):
        plans[name] = unpack_ids(marts[name], [c for c in marts[name].columns if c.endswith("_id")])
    return _write_all(plans, lake.gold, "gold", on_written)


def stored_tables(spark: SparkSession, lake: Lake) -> layers.LazyTables:
    """Stored Silver and Gold tables of a lake, keyed by (layer, name), read on first use."""
    builders: dict = {("silver", n): (lambda n=n: read_table(spark, lake.silver, n))
                      for n in layers.SILVER_TABLES}
    builders.update({("gold", n): (lambda n=n: read_table(spark, lake.gold, n))
                     for n in layers.GOLD_TABLES})
    return layers.LazyTables(builders)


def run_suite(
    results: DataFrame, suite: str, passed_field: str, report_path: str
) -> dict:
    """Collect a suite's result rows (a few dozen), write its report, return totals."""
    rows = results.collect()
    totals = quality.totals_of(rows, passed_field, suite)
    return quality.write_suite_report(results.sparkSession, rows, totals, report_path)


def quality_gate(spark: SparkSession, lake: Lake, result: RunResult) -> None:
    """Run both suites over stored tables; each report is written before deciding.

    A failed basic suite stops the run before the expectation suite runs.
    """
    tables = stored_tables(spark, lake)
    basic = run_suite(
        quality.run_basic_suite(tables), "basic_checks", "passed",
        os.path.join(lake.reports, "basic_checks.json"),
    )
    result.suites["basic_checks"] = basic
    if not basic["success"]:
        result.suites["expectations"] = dict(SKIPPED_SUITE)
        raise quality.QualityGateError(f"basic checks failed: {basic['failed_checks']}")
    expectations = run_suite(
        quality.run_expectation_suite(tables), "expectations", "success",
        os.path.join(lake.reports, "expectations.json"),
    )
    result.suites["expectations"] = expectations
    if not expectations["success"]:
        raise quality.QualityGateError(f"expectations failed: {expectations['failed_checks']}")


def run_report(result: RunResult) -> dict:
    """The run report: tables and rows per layer, suite totals, project, version, status."""
    layers_report = {
        layer: {"tables_processed": len(counts), "row_counts": counts}
        for layer, counts in result.counts.items()
    }
    return {
        "project": PROJECT,
        "version": __version__,
        "run_time_utc": result.run_time,
        "status": result.status,
        "failed_stage": result.failed_stage,
        "error": result.error,
        "layers": layers_report,
        "quality": result.suites,
        "quarantined": result.quarantined,
        "published": result.published,
    }


def write_run_report(spark: SparkSession, result: RunResult, lake: Lake) -> str:
    path = os.path.join(lake.reports, "execution_report.json")
    write_text(spark, path, json.dumps(run_report(result), indent=2, default=str))
    return path


def run_full_refresh(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    run_time: str | None = None,
    fmt: str = "parquet",
    database: str | None = None,
    jdbc: dict | None = None,
    on_written: TableWritten = _noop,
    raise_on_failure: bool = True,
    files: dict[str, str] | None = None,
    database_folder: str | None = None,
    set_aside: bool = False,
) -> RunResult:
    """Bronze, Silver, Gold, both suites, run report and publishing, in order.

    Tables go to ``lake.for_run(run_time)`` (see ``RunResult.lake``). With ``set_aside``,
    rows that break a quality rule are kept out of Silver, in ``quarantine``. Publishing
    (a catalog ``database`` and/or ``jdbc`` options with ``url`` and ``schema``) happens
    only after both suites pass. The run report is written
    last, also when a stage fails, with a status derived from the stages. A new
    database is created in ``database_folder``, by default the lake's root, outside
    the folders of single runs.
    """
    result = RunResult(run_time=run_time or run_time_text())
    database_folder = database_folder or lake.root
    lake = lake.for_run(result.run_time)
    result.lake = lake
    stage = "bronze"
    try:
        result.counts["bronze"] = ingest_bronze(
            spark, landing, lake, result.run_time, fmt, on_written, files
        )
        stage = "silver"
        if set_aside:
            result.counts["silver"], result.quarantined = build_silver_with_quarantine(spark, lake, on_written)
        else:
            result.counts["silver"] = build_silver(spark, lake, on_written)
        stage = "gold"
        result.counts["gold"] = build_gold(spark, lake, on_written)
        stage = "quality"
        quality_gate(spark, lake, result)
        stage = "publish"
        gold = {n: read_table(spark, lake.gold, n) for n in layers.GOLD_TABLES}
        if database:
            register_stored_tables(
                spark, gold_locations(lake), database, os.path.join(database_folder, f"{database}.db")
            )
            result.published.update({n: result.counts["gold"][n] for n in gold})
        if jdbc:
            options = dict(jdbc)
            result.published.update(
                publish_jdbc(gold, options.pop("url"), options.pop("schema"), options)
            )
        result.status = "success"
    except Exception as exc:  # the report records any failure before it propagates
        result.status = "failed"
        result.failed_stage = stage
        result.error = f"{type(exc).__name__}: {exc}"
        write_run_report(spark, result, lake)
        if raise_on_failure:
            raise
        return result
    write_run_report(spark, result, lake)
    return result


def gold_locations(lake: Lake) -> dict[str, str]:
    return {n: os.path.join(lake.gold, n) for n in layers.GOLD_TABLES}


def counts_frame(spark: SparkSession, counts: dict[str, dict[str, int]]) -> DataFrame:
    rows = [(layer, t, n) for layer, tables in counts.items() for t, n in tables.items()]
    return spark.createDataFrame(rows, LAYER_COUNT_SCHEMA)


def run_sample(spark: SparkSession, lake: Lake) -> dict[str, dict[str, int]]:
    """The lighter cluster sample: seven Silver and four Gold tables from stored Bronze."""
    bronze = {name: read_table(spark, lake.bronze, name) for name in BRONZE_NAMES.values()}
    sample_silver = layers.sample_silver_plans(bronze)
    silver_counts = _write_all(sample_silver, lake.layer("sample_silver"), "silver", _noop)
    stored = {n: read_table(spark, lake.layer("sample_silver"), n) for n in sample_silver}
    gold_counts = _write_all(layers.sample_gold_plans(stored), lake.layer("sample_gold"), "gold", _noop)
    return {"silver": silver_counts, "gold": gold_counts}


# --- queries over a folder of raw exports (each run writes into a new folder) ----------


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(new_run_folder(spark, label))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every raw export as a Bronze table; rows landed per table."""
    lake = _lake(spark, "bronze")
    counts = ingest_bronze(spark, folder, lake, run_time_text())
    return spark.createDataFrame(list(counts.items()), COUNT_SCHEMA)


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the nine Silver tables from Bronze; rows per table."""
    lake = _lake(spark, "silver")
    ingest_bronze(spark, folder, lake, run_time_text())
    return spark.createDataFrame(list(build_silver(spark, lake).items()), COUNT_SCHEMA)


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the fourteen Gold tables from Silver; rows per table."""
    lake = _lake(spark, "gold")
    ingest_bronze(spark, folder, lake, run_time_text())
    build_silver(spark, lake)
    return spark.createDataFrame(list(build_gold(spark, lake).items()), COUNT_SCHEMA)


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline and report rows per (layer, table); the JSON run report is written last."""
    lake = _lake(spark, "audit")
    result = run_full_refresh(spark, folder, lake, raise_on_failure=False)
    return counts_frame(spark, result.counts)


def full_refresh_run(spark: SparkSession, folder: str, database: str = "marketplace_gold") -> DataFrame:
    """The main entry point; returns rows per (layer, table) and one row per suite and stage."""
    lake = _lake(spark, "refresh")
    result = run_full_refresh(spark, folder, lake, database=database, raise_on_failure=False,
                              database_folder=shared_root(spark))
    rows = [(layer, t, n, "written") for layer, tables in result.counts.items() for t, n in tables.items()]
    outcome = lambda suite: "skipped" if suite.get("skipped") else "passed" if suite["success"] else "failed"
    rows += [("quality", s, v["failed_checks"], outcome(v)) for s, v in result.suites.items()]
    rows += [("publish", t, n, "published") for t, n in result.published.items()]
    rows.append(("run", result.failed_stage or "all", None, result.status))
    return spark.createDataFrame(
        rows, "stage string, table_name string, row_count bigint, status string"
    )


def quarantine_refresh(spark: SparkSession, folder: str, database: str = "marketplace_gold") -> DataFrame:
    """Full refresh without the rows that break a quality rule: rows set aside per rule, and published.

    Fails, and publishes nothing, if a check fails on the remaining rows.
    """
    result = run_full_refresh(spark, folder, _lake(spark, "quarantine"), database=database,
                              database_folder=shared_root(spark), set_aside=True)
    rows = [("quarantined", t, c, n) for t, columns in result.quarantined.items() for c, n in columns.items()]
    rows += [("published", t, None, n) for t, n in result.published.items()]
    return spark.createDataFrame(rows, "outcome string, table_name string, column_name string, row_count bigint")


def sample_silver_gold_run(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster sample: seven Silver and four Gold tables from Bronze, rows per table."""
    lake = _lake(spark, "sample")
    ingest_bronze(spark, folder, lake, run_time_text())
    return counts_frame(spark, run_sample(spark, lake))


def serving_tables(spark: SparkSession, folder: str, database: str = "marketplace_gold") -> DataFrame:
    """Register the Gold tables under one catalog database and list them."""
    lake = _lake(spark, "serving")
    ingest_bronze(spark, folder, lake, run_time_text())
    build_silver(spark, lake)
    build_gold(spark, lake)
    return register_stored_tables(
        spark, gold_locations(lake), database, os.path.join(shared_root(spark), f"{database}.db")
    )


def stored_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows stored per (layer, table) of a lake, read back from storage in one job."""
    names = {
        "bronze": list(BRONZE_NAMES.values()),
        "silver": list(layers.SILVER_TABLES),
        "gold": list(layers.GOLD_TABLES),
    }
    counts = [
        read_table(spark, lake.layer(layer), t).agg(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for layer, tables in names.items()
        for t in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def layer_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned orders as a Silver table of a new layer; rows written."""
    lake = _lake(spark, "layer")
    orders = layers.silver_from_folder(spark, folder)["orders"]
    rows = write_table(orders, lake.silver, "orders")
    return spark.createDataFrame([("orders", rows)], COUNT_SCHEMA)


def layer_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned orders as a Silver table, then read it back by name."""
    lake = _lake(spark, "layer")
    write_table(layers.silver_from_folder(spark, folder)["orders"], lake.silver, "orders")
    return read_table(spark, lake.silver, "orders")
