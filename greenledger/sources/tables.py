"""Read the export and its reference tables with declared schemas (no inference).

All tables live as Parquet under one folder, one ``<name>.parquet`` each.  The
raw export is read with the declared 48-column schema so a file with a drifted
type fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenledger.schemas import LOOKUP_DDL, RAW_DDL, struct


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_usage_export(spark: SparkSession, path: str) -> DataFrame:
    """The raw daily billing export at ``path`` (file, folder or glob), declared schema."""
    return spark.read.schema(struct(RAW_DDL)).parquet(path)


def read_reference(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the reference tables (region_catalog, family_pricing, ...) by name."""
    return spark.read.schema(struct(LOOKUP_DDL[name])).parquet(table_path(tables_dir, name))


class Tables:
    """Accessor for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def usage_export(self) -> DataFrame:
        return read_usage_export(self.spark, table_path(self.tables_dir, "usage_export"))

    def usage_export_path(self) -> str:
        return table_path(self.tables_dir, "usage_export")

    def region_catalog(self) -> DataFrame:
        return read_reference(self.spark, self.tables_dir, "region_catalog")

    def family_pricing(self) -> DataFrame:
        return read_reference(self.spark, self.tables_dir, "family_pricing")

    def pricing_plans(self) -> DataFrame:
        return read_reference(self.spark, self.tables_dir, "pricing_plans")

    def rate_card(self) -> DataFrame:
        return read_reference(self.spark, self.tables_dir, "rate_card")

    def anomaly_causes(self) -> DataFrame:
        return read_reference(self.spark, self.tables_dir, "anomaly_causes")

    def incidents(self) -> DataFrame:
        return read_reference(self.spark, self.tables_dir, "incidents")
