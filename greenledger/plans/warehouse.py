"""Warehouse jobs: the SQL views and queries, integrity checks, and table loading and layout.

``warehouse_frames`` builds just the gold and mart tables a job needs, from one
silver build pruned to the columns those tables read.  Jobs that need written
tables write them under a fresh run folder below the session's checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.operators import checks, gold, marts, silver, views
from greenledger.schemas import (CATALOG_PARTITIONS, CLUSTER_COLUMNS, PARTITION_COLUMN, WAREHOUSE_TABLES,
                                 table_schema)
from greenledger.session import new_run_dir, short_reads, table_exists
from greenledger.sources import catalog
from greenledger.sources.tables import Tables

MART_FROM_ANOMALY = "mart_anomalies"
log = logging.getLogger(__name__)


def warehouse_frames(spark: SparkSession, tables_dir: str, names: list[str],
                     numbered: bool = True) -> dict[str, DataFrame]:
    """Lazy gold/mart DataFrames for ``names`` (dependencies resolved, silver built once).

    Fact ids need every row sorted, so numbered facts come range-partitioned by day and resource; the
    other tables are built from rows left where they were read.
    With ``numbered`` false the ids are null, for jobs that use none.
    """
    wanted = set(names)
    if MART_FROM_ANOMALY in wanted:
        wanted.add("fact_anomaly")
    need: list[str] = []
    for name in wanted:
        cols = gold.SILVER_NEEDS.get(name) or marts.MART_SILVER_NEEDS.get(name, [])
        need.extend(c for c in cols if c not in need)
    t = Tables(spark, tables_dir)
    facts = sorted(wanted.intersection(("fact_usage", "fact_cost", "fact_carbon")))
    s = silver.clean(t.usage_export(), need, in_place=numbered and bool(facts))
    if len(wanted) > 1:
        s = s.persist()
    frames: dict[str, DataFrame] = {}
    rows = None
    for name in sorted(wanted, key=lambda n: (n == MART_FROM_ANOMALY, n)):
        if name in facts:
            if rows is None:
                rows = gold.number_by_day(s, *facts) if numbered else gold.leave_unnumbered(s)
            frames[name] = getattr(gold, name)(rows)
        elif name == "fact_anomaly":
            frames[name] = gold.fact_anomaly(s, t.anomaly_causes())
        elif name == "dim_region":
            frames[name] = gold.dim_region(s, t.region_catalog())
        elif name == "dim_service":
            frames[name] = gold.dim_service(s, t.family_pricing())
        elif name.startswith("dim_"):
            frames[name] = getattr(gold, name)(s)
        elif name == MART_FROM_ANOMALY:
            frames[name] = marts.mart_anomalies(frames["fact_anomaly"])
        else:
            frames[name] = getattr(marts, name)(s)
    return frames


def named_statement(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named view or analytical query over freshly built gold and mart tables."""
    return views.build(name, warehouse_frames(spark, tables_dir, views.STATEMENTS[name][0], numbered=False))


def _sql_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return named_statement(spark, tables_dir, name)
    job.__name__ = name
    job.__doc__ = f"The named statement ``{name}``."
    return job


v_cost_summary = _sql_job("v_cost_summary")
v_cost_by_service = _sql_job("v_cost_by_service")
v_cost_by_region = _sql_job("v_cost_by_region")
v_cost_by_department = _sql_job("v_cost_by_department")
v_usage_summary = _sql_job("v_usage_summary")
v_service_utilization = _sql_job("v_service_utilization")
v_anomalies_active = _sql_job("v_anomalies_active")
v_optimization = _sql_job("v_optimization")
v_carbon_summary = _sql_job("v_carbon_summary")
v_carbon_by_region = _sql_job("v_carbon_by_region")
v_forecast_inputs = _sql_job("v_forecast_inputs")
q_top10_last30 = _sql_job("q_top10_last30")
q_daily_ma7 = _sql_job("q_daily_ma7")
q_concentration = _sql_job("q_concentration")
q_anomaly_impact = _sql_job("q_anomaly_impact")
q_carbon_vs_spend = _sql_job("q_carbon_vs_spend")
q_top20_savings = _sql_job("q_top20_savings")


# --- integrity checks --------------------------------------------------------------

GOLD_NAMES = ["dim_date", "dim_provider", "dim_region", "dim_service", "dim_resource",
              "fact_usage", "fact_cost", "fact_carbon", "fact_anomaly"]


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold table's key is unique and never null."""
    return checks.check_primary_keys(warehouse_frames(spark, tables_dir, GOLD_NAMES))


def check_referential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact foreign key value exists in its dimension."""
    return checks.check_referential(warehouse_frames(spark, tables_dir, GOLD_NAMES[:-1], numbered=False))


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No null cell in any gold table."""
    return checks.check_nulls(warehouse_frames(spark, tables_dir, GOLD_NAMES))


def check_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, carbon and utilisation invariants of the facts."""
    return checks.check_invariants(warehouse_frames(spark, tables_dir, ["fact_usage", "fact_cost", "fact_carbon"], numbered=False))


def check_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost summary mart total equals the cost fact total within 0.05."""
    f = warehouse_frames(spark, tables_dir, ["mart_cost_summary", "fact_cost"], numbered=False)
    return checks.check_reconcile(f["mart_cost_summary"], f["fact_cost"])


def integrity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 37 integrity checks in one result."""
    f = warehouse_frames(spark, tables_dir, [*GOLD_NAMES, "mart_cost_summary"])
    return checks.integrity_checks(f, f["mart_cost_summary"])


def check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall verdict of the integrity checks."""
    return checks.check_summary(integrity_checks(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(resource, day) keys occurring more than once in the cost fact."""
    return checks.duplicate_keys(warehouse_frames(spark, tables_dir, ["fact_cost"], numbered=False)["fact_cost"])


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day, last day and distinct days of the cost fact."""
    return checks.date_range(warehouse_frames(spark, tables_dir, ["fact_cost"], numbered=False)["fact_cost"])


# --- written layers and the warehouse ------------------------------------------------

def write_layer_tables(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, str]:
    """Write all 15 gold and mart tables under ``folder``; return name -> path."""
    frames = warehouse_frames(spark, tables_dir, WAREHOUSE_TABLES)
    paths = {}
    for name in WAREHOUSE_TABLES:
        path = f"{folder}/{name}"
        if name in PARTITION_COLUMN:
            write_days(day_sorted(frames[name], name), name, path)
        else:
            frames[name].write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def day_sorted(df: DataFrame, name: str) -> DataFrame:
    """Rows sorted by day, resource and service where they are, for tables whose tasks hold few days each."""
    return df.sortWithinPartitions(CATALOG_PARTITIONS[name], *CLUSTER_COLUMNS.get(name, []))


def write_days(df: DataFrame, name: str, path: str) -> None:
    """Replace the table at ``path`` by ``df``, one folder per day."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
     .partitionBy(CATALOG_PARTITIONS[name]).parquet(path))


def day_clustered(df: DataFrame, name: str) -> DataFrame:
    """Rows range-partitioned on (day, resource) and sorted by day, resource, service.

    Range partitioning keeps each write task on a contiguous run of days (few files
    per day folder) while a large day is still split across several tasks; the sort
    gives each file tight min/max statistics on resource and service for skipping.
    """
    part = CATALOG_PARTITIONS[name]
    cluster = CLUSTER_COLUMNS.get(name, [])
    return day_sorted(df.repartitionByRange(part, *cluster[:1]), name)


def read_layer(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A written layer table with its declared schema, so one without any row can be read too."""
    return spark.read.schema(table_schema(name)).parquet(path)


def count_tables(spark: SparkSession, folder: str, names=WAREHOUSE_TABLES, missing: int | None = 0) -> DataFrame:
    """Row count of each named table under ``folder``; ``missing`` when it does not exist."""
    rows = []
    for name in names:
        path = f"{folder}/{name}"
        rows.append((name, read_layer(spark, path, name).count() if table_exists(spark, path) else missing))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the layer tables, then count every one of the 15 names (0 when absent)."""
    folder = new_run_dir(spark, "layers")
    write_layer_tables(spark, tables_dir, folder)
    return count_tables(spark, folder)


def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold and mart table with its type, row count and key or grain."""
    folder = new_run_dir(spark, "layers")
    write_layer_tables(spark, tables_dir, folder)
    return checks.table_summary(count_tables(spark, folder))


def load_table(spark: SparkSession, source: str, target: str, name: str) -> tuple[str, str, int | None]:
    """Truncate-and-load one table from ``source`` into ``target`` with the declared layout."""
    if not table_exists(spark, source):
        return (name, "skipped", None)
    try:
        schema = table_schema(name)
        data = read_layer(spark, source, name).select(*schema.fieldNames())
        if name in PARTITION_COLUMN:  # the layers keep these by day already
            with short_reads(spark):
                write_days(day_sorted(data, name), name, target)
        elif name in CATALOG_PARTITIONS:
            write_days(day_clustered(data, name), name, target)
        else:
            data.write.mode("overwrite").parquet(target)
        return (name, "loaded", read_layer(spark, target, name).count())
    except Exception:  # a failed table is reported, the others still load
        log.exception("loading %s failed", name)
        return (name, "failed", None)


def load_warehouse(spark: SparkSession, layer_folder: str, warehouse_folder: str) -> DataFrame:
    """Load every gold and mart table from ``layer_folder``; one status row per table."""
    rows = [load_table(spark, f"{layer_folder}/{n}", f"{warehouse_folder}/{n}", n) for n in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, status string, rows_loaded bigint")


def load_catalog(spark: SparkSession, layer_folder: str, warehouse_folder: str) -> DataFrame:
    """Create all warehouse tables, then load those that have a source; one status row per table.

    The tables can be read with ``catalog.read_table``; those without a source are empty.
    """
    catalog.create_tables(spark, warehouse_folder)
    status = load_warehouse(spark, layer_folder, warehouse_folder)
    for row in status.where("status = 'loaded'").collect():
        catalog.take_up_files(spark, row["table_name"])
    return status


def catalog_columns(spark: SparkSession) -> DataFrame:
    """Every column of the created tables with its type, whether it partitions, and how many rows fill it."""
    rows = []
    for name in WAREHOUSE_TABLES:
        table = catalog.read_table(spark, name)
        filled = table.agg(*[F.count(F.col(c)).alias(c) for c in table.columns]).first()
        rows += [(name, c.name, c.dataType, c.isPartition, filled[c.name])
                 for c in spark.catalog.listColumns(f"`{catalog.DATABASE}`.{name}")]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, is_partition boolean, "
                                       "filled_rows bigint")


def warehouse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create all warehouse tables from their declared schemas, load them, and describe their columns."""
    run = new_run_dir(spark, "catalog")
    write_layer_tables(spark, tables_dir, f"{run}/layers")
    load_catalog(spark, f"{run}/layers", f"{run}/warehouse")
    return catalog_columns(spark)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write layers, create and load the warehouse tables, register the 11 views, run the check suite."""
    run = new_run_dir(spark, "warehouse")
    write_layer_tables(spark, tables_dir, f"{run}/layers")
    status = load_catalog(spark, f"{run}/layers", f"{run}/warehouse")
    loaded = {name: catalog.read_table(spark, name) for name in WAREHOUSE_TABLES}
    views.register(loaded)
    views.register_views(loaded)
    checks.checks_sql(loaded).write.mode("overwrite").parquet(f"{run}/check_results")
    return status


def checks_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse check suite over loaded gold and mart tables."""
    return checks.checks_sql(warehouse_frames(spark, tables_dir, WAREHOUSE_TABLES))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the written layer tables against their loaded warehouse copies."""
    run = new_run_dir(spark, "reconcile")
    write_layer_tables(spark, tables_dir, f"{run}/layers")
    load_warehouse(spark, f"{run}/layers", f"{run}/warehouse").count()
    local = (count_tables(spark, f"{run}/layers", missing=None).withColumnRenamed("row_count", "local_rows")
             .filter(F.col("local_rows").isNotNull()))
    remote = (count_tables(spark, f"{run}/warehouse", missing=None)
              .withColumnRenamed("row_count", "warehouse_rows").filter(F.col("warehouse_rows").isNotNull()))
    both = local.join(remote, "table_name", "full_outer")
    return both.select("table_name", "local_rows", "warehouse_rows",
                       F.coalesce(F.col("local_rows") == F.col("warehouse_rows"), F.lit(False)).alias("matched"))


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded tables against the declared schema registry: missing and extra columns."""
    run = new_run_dir(spark, "schema")
    write_layer_tables(spark, tables_dir, f"{run}/layers")
    load_warehouse(spark, f"{run}/layers", f"{run}/warehouse").count()
    rows = []
    for name in WAREHOUSE_TABLES:
        path = f"{run}/warehouse/{name}"
        if not table_exists(spark, path):
            rows.append((name, None, "table_missing"))
            continue
        declared = table_schema(name).fieldNames()
        empty = read_layer(spark, path, name).isEmpty()
        present = declared if empty else spark.read.parquet(path).columns
        rows += [(name, c, "missing") for c in declared if c not in present]
        rows += [(name, c, "extra") for c in present if c not in declared]
    return spark.createDataFrame(rows, "table_name string, column_name string, issue string")


def partitioned_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four usage-grain facts by usage day, clustered by resource and service; rows per day."""
    run = new_run_dir(spark, "layout")
    facts = ["fact_usage", "fact_cost", "fact_carbon", "fact_anomaly"]
    frames = warehouse_frames(spark, tables_dir, facts)
    out = None
    for name in facts:
        path = f"{run}/{name}"
        write_days(day_sorted(frames[name], name), name, path)
        counts = (read_layer(spark, path, name).groupBy("usage_date").agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("table_name"), "usage_date", "row_count"))
        out = counts if out is None else out.unionByName(counts)
    return out
