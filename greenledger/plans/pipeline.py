"""End-to-end batch jobs: the layered refresh run and the raw file copies.

The refresh run writes each layer once and re-reads it before building the next,
so every stage starts from durable files (a lost executor recomputes from the
last written layer, not from the raw export) and a failed stage leaves the
earlier layers of the same run intact.  Every run writes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenledger.operators import bronze, checks, gold, marts, silver
from greenledger.plans import warehouse
from greenledger.plans.layers import build_marts
from greenledger.session import new_run_dir
from greenledger.sources import files
from greenledger.sources.tables import Tables


class StageFailed(RuntimeError):
    """A refresh stage raised; later stages were not run."""


def _stage(name: str, action):
    try:
        return action()
    except Exception as exc:
        raise StageFailed(f"stage {name} failed: {exc}") from exc


def refresh(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """raw -> bronze -> silver -> gold -> marts -> checks and report tables, written under ``run_dir``."""
    t = Tables(spark, tables_dir)

    def write_bronze():
        bronze.add_lineage(t.usage_export()).write.mode("overwrite").parquet(f"{run_dir}/bronze")
        return spark.read.parquet(f"{run_dir}/bronze")
    bronze_df = _stage("bronze", write_bronze)

    def write_silver():
        silver.clean(bronze_df).write.mode("overwrite").parquet(f"{run_dir}/silver")
        return spark.read.parquet(f"{run_dir}/silver")
    silver_df = _stage("silver", write_silver)

    def write_gold():
        numbered = gold.number_silver(silver_df.select(*gold.silver_needs("fact_usage", "fact_cost", "fact_carbon")))
        frames = {
            "dim_date": gold.dim_date(silver_df), "dim_provider": gold.dim_provider(silver_df),
            "dim_region": gold.dim_region(silver_df, t.region_catalog()),
            "dim_service": gold.dim_service(silver_df, t.family_pricing()),
            "dim_resource": gold.dim_resource(silver_df),
            "fact_usage": gold.fact_usage(numbered), "fact_cost": gold.fact_cost(numbered),
            "fact_carbon": gold.fact_carbon(numbered),
            "fact_anomaly": gold.fact_anomaly(silver_df, t.anomaly_causes()),
        }
        for name, df in frames.items():
            if name.startswith("fact_"):
                warehouse.write_days(warehouse.day_sorted(df, name), name, f"{run_dir}/gold/{name}")
            else:
                df.write.mode("overwrite").parquet(f"{run_dir}/gold/{name}")
        return {n: warehouse.read_layer(spark, f"{run_dir}/gold/{n}", n) for n in frames}
    gold_tables = _stage("gold", write_gold)

    def write_marts():
        frames = build_marts(silver_df, gold_tables["fact_anomaly"])
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(f"{run_dir}/marts/{name}")
        return {n: warehouse.read_layer(spark, f"{run_dir}/marts/{n}", n) for n in frames}
    mart_tables = _stage("marts", write_marts)

    def run_checks():
        result = checks.integrity_checks(gold_tables, mart_tables["mart_cost_summary"])
        result.write.mode("overwrite").parquet(f"{run_dir}/report/checks")
        counts = warehouse.count_tables(spark, f"{run_dir}/gold", list(gold_tables))
        counts = counts.unionByName(warehouse.count_tables(spark, f"{run_dir}/marts", list(mart_tables)))
        checks.table_summary(counts).write.mode("overwrite").parquet(f"{run_dir}/report/tables")
        return spark.read.parquet(f"{run_dir}/report/checks")
    return _stage("checks", run_checks)


def usage_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh into a new run folder; return the integrity check rows."""
    return refresh(spark, tables_dir, new_run_dir(spark, "refresh"))


def export_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw export as a header CSV and a Parquet copy; return the CSV read back."""
    run = new_run_dir(spark, "copies")
    raw = Tables(spark, tables_dir).usage_export()
    files.write_csv_copy(raw, f"{run}/csv")
    files.write_parquet_copy(raw, f"{run}/parquet")
    return files.read_csv_copy(spark, f"{run}/csv")
