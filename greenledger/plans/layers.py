"""Layer jobs: bronze ingest, silver, each gold table and mart, and the writers of whole layers.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame.  Jobs that materialise layers write under a fresh run folder
below the session's checkpoint root and return one row per written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenledger.operators import bronze, gold, marts, silver
from greenledger.plans.warehouse import day_sorted, write_days
from greenledger.session import new_run_dir
from greenledger.sources.tables import Tables


def silver_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Silver rows (optionally only some columns) straight from the raw export."""
    return silver.clean(Tables(spark, tables_dir).usage_export(), columns)


# --- bronze and silver -------------------------------------------------------------

def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw export unchanged into a bronze table with lineage columns; return it."""
    tables = Tables(spark, tables_dir)
    out = new_run_dir(spark, "bronze") + "/bronze"
    bronze.add_lineage(tables.usage_export()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the silver table, one row per (usage_date, resource_id), and return it."""
    out = new_run_dir(spark, "silver") + "/silver"
    rows = silver_rows(spark, tables_dir)
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def silver_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows the silver deduplication dropped."""
    raw = Tables(spark, tables_dir).usage_export()
    return silver.dedup_report(raw, silver.clean(raw, ["usage_date", "resource_id"]))


# --- gold tables -------------------------------------------------------------------

def gold_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension over the distinct usage days."""
    return gold.dim_date(silver_rows(spark, tables_dir, gold.silver_needs("dim_date")))


def gold_dim_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider dimension: one row per cloud provider."""
    return gold.dim_provider(silver_rows(spark, tables_dir, gold.silver_needs("dim_provider")))


def gold_dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region dimension enriched from the region catalogue."""
    t = Tables(spark, tables_dir)
    return gold.dim_region(silver.clean(t.usage_export(), gold.silver_needs("dim_region")), t.region_catalog())


def gold_dim_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service dimension with each family's pricing model."""
    t = Tables(spark, tables_dir)
    return gold.dim_service(silver.clean(t.usage_export(), gold.silver_needs("dim_service")), t.family_pricing())


def gold_dim_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource dimension from each resource's first day."""
    return gold.dim_resource(silver_rows(spark, tables_dir, gold.silver_needs("dim_resource")))


def gold_fact_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage fact, ids by (date_key, resource_id) position."""
    s = silver_rows(spark, tables_dir, gold.silver_needs("fact_usage"))
    return gold.fact_usage(gold.number_silver(s))


def gold_fact_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost fact with effective hourly rate."""
    s = silver_rows(spark, tables_dir, gold.silver_needs("fact_cost"))
    return gold.fact_cost(gold.number_silver(s))


def gold_fact_carbon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carbon fact: power, energy and emissions per silver row."""
    s = silver_rows(spark, tables_dir, gold.silver_needs("fact_carbon"))
    return gold.fact_carbon(gold.number_silver(s))


def gold_fact_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled anomalies against each resource's normal-day median."""
    t = Tables(spark, tables_dir)
    s = silver.clean(t.usage_export(), gold.silver_needs("fact_anomaly"))
    return gold.fact_anomaly(s, t.anomaly_causes())


def build_gold(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> dict[str, DataFrame]:
    """All nine gold tables (lazy) from one silver build; the three usage facts share one numbering."""
    t = Tables(spark, tables_dir)
    if silver_df is None:
        s = gold.keep_in_order(silver.clean(t.usage_export(), gold.silver_needs(*gold.SILVER_NEEDS), in_order=True))
        numbered = gold.number_kept(s)
    else:
        s = silver_df
        numbered = gold.number_silver(s)
    return {
        "dim_date": gold.dim_date(s),
        "dim_provider": gold.dim_provider(s),
        "dim_region": gold.dim_region(s, t.region_catalog()),
        "dim_service": gold.dim_service(s, t.family_pricing()),
        "dim_resource": gold.dim_resource(s),
        "fact_usage": gold.fact_usage(numbered),
        "fact_cost": gold.fact_cost(numbered),
        "fact_carbon": gold.fact_carbon(numbered),
        "fact_anomaly": gold.fact_anomaly(s, t.anomaly_causes()),
    }


def build_marts(silver_df: DataFrame, fact_anomaly: DataFrame) -> dict[str, DataFrame]:
    """All six marts (lazy) from silver and the anomaly fact."""
    return {
        "mart_cost_summary": marts.mart_cost_summary(silver_df),
        "mart_cost_trends": marts.mart_cost_trends(silver_df),
        "mart_resource_utilization": marts.mart_resource_utilization(silver_df),
        "mart_anomalies": marts.mart_anomalies(fact_anomaly),
        "mart_optimization_opportunities": marts.mart_optimization_opportunities(silver_df),
        "mart_carbon_emissions": marts.mart_carbon_emissions(silver_df),
    }


def write_tables(spark: SparkSession, frames: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each frame as ``folder/<name>``; return row counts.

    Facts are partitioned by usage day; numbered ones come with few days in each task.
    """
    rows = []
    for name, df in frames.items():
        path = f"{folder}/{name}"
        if name.startswith("fact_"):
            write_days(day_sorted(df, name), name, path)
        else:
            df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.schema(df.schema).parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def gold_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the nine gold tables; one row per table with its written row count."""
    folder = new_run_dir(spark, "gold")
    return write_tables(spark, build_gold(spark, tables_dir), folder)


def marts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the six marts; one row per mart with its written row count."""
    t = Tables(spark, tables_dir)
    s = silver.clean(t.usage_export()).persist()
    frames = build_marts(s, gold.fact_anomaly(s, t.anomaly_causes()))
    return write_tables(spark, frames, new_run_dir(spark, "marts"))


def _mart(name: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_rows(spark, tables_dir, marts.MART_SILVER_NEEDS[name])
    return getattr(marts, name)(s)


def mart_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost summary mart by department, project, environment, service and region."""
    return _mart("mart_cost_summary", spark, tables_dir)


def mart_cost_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost trend mart with moving averages and day-over-day growth."""
    return _mart("mart_cost_trends", spark, tables_dir)


def mart_resource_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-resource utilisation mart with p95 load and a tier."""
    return _mart("mart_resource_utilization", spark, tables_dir)


def mart_optimization_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings-opportunity mart per labelled category and resource."""
    return _mart("mart_optimization_opportunities", spark, tables_dir)


def mart_carbon_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carbon mart by region."""
    return _mart("mart_carbon_emissions", spark, tables_dir)


def mart_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly incident mart over the labelled anomaly fact."""
    return marts.mart_anomalies(gold_fact_anomaly(spark, tables_dir))

