"""The warehouse tables in Spark's catalogue, created from their declared schemas.

Tables are created empty, with types and day partitions, before anything is loaded, so a table
without a source can still be queried.  Their files lie in a folder of the caller's; dropping or
replacing a table only changes the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenledger.schemas import CATALOG_PARTITIONS, WAREHOUSE_TABLES, table_schema

DATABASE = "greenledger"


def create_tables(spark: SparkSession, folder: str, database: str = DATABASE) -> None:
    """Create every warehouse table over ``folder``/<name>, in place of one of that name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    for name in WAREHOUSE_TABLES:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_schema(name))
        days = f"PARTITIONED BY ({CATALOG_PARTITIONS[name]})" if name in CATALOG_PARTITIONS else ""
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.{name}")
        spark.sql(f"CREATE TABLE `{database}`.{name} ({columns}) USING parquet {days} LOCATION '{folder}/{name}'")


def take_up_files(spark: SparkSession, name: str, database: str = DATABASE) -> None:
    """Let the catalogue know which files and days a table has now."""
    if name in CATALOG_PARTITIONS:
        spark.sql(f"MSCK REPAIR TABLE `{database}`.{name} SYNC PARTITIONS")
    spark.catalog.refreshTable(f"`{database}`.{name}")


def read_table(spark: SparkSession, name: str, database: str = DATABASE) -> DataFrame:
    """A table with its columns in declared order."""
    return spark.table(f"`{database}`.{name}").select(*table_schema(name).fieldNames())
