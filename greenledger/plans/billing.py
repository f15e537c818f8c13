"""Billing jobs: close the books, write project statements, compare pricing plans.

Invoices and statements are tables partitioned by month.  Both jobs can run again on the same
folder, and both compare what they wrote with the cost of the silver rows before they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.operators import billing
from greenledger.plans.layers import silver_rows
from greenledger.schemas import columns
from greenledger.session import new_run_dir, table_exists
from greenledger.sources.tables import Tables

INVOICE = ("invoice_month date, usage_month date, resource_id string, new_days bigint, corrected_days bigint, "
           "amount_usd double")
STATEMENT = ("usage_month date, project_id string, direct_cost_usd double, shared_cost_usd double, "
             "total_cost_usd double, total_carbon_kg double")


class OutOfBalance(RuntimeError):
    """Written amounts do not add up to the cost they bill."""


def _compare(what: str, written: float | None, wanted: float | None, unit: float, rows: int) -> None:
    """Amounts rounded to ``unit`` may miss the exact sum by half of it per row."""
    written, wanted = written or 0.0, wanted or 0.0
    if abs(written - wanted) > 0.5 * unit * (rows + 1) + 1e-9 * abs(wanted):
        raise OutOfBalance(f"{what}: {written:.4f} written, {wanted:.4f} due")


def close_books(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Write the invoices of every export month under ``folder`` and return all of them.

    The latest month may still get exports, so a later run writes it again; the months before it
    are closed and their files stay as they are.
    """
    due = billing.invoices(Tables(spark, tables_dir).usage_export())
    if table_exists(spark, folder):
        open_month = spark.read.schema(INVOICE).parquet(folder).agg(F.max("invoice_month")).first()[0]
        due = due.where(F.col("invoice_month") >= open_month) if open_month else due
    (due.repartitionByRange("invoice_month", "resource_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("invoice_month").parquet(folder))
    written = spark.read.schema(INVOICE).parquet(folder).select(*columns(INVOICE))
    billed = written.agg(F.sum("amount_usd"), F.count(F.lit(1))).first()
    owed = silver_rows(spark, tables_dir, ["net_cost_usd"]).agg(F.sum("net_cost_usd")).first()[0]
    _compare("invoices", billed[0], owed, 1e-4, billed[1])
    return written


def invoice_close_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close the books of a new ledger over the whole export."""
    return close_books(spark, tables_dir, new_run_dir(spark, "invoices") + "/invoices")


def write_statements(spark: SparkSession, tables_dir: str, folder: str,
                     shared_project: str = billing.SHARED_PROJECT) -> DataFrame:
    """Write all project statements under ``folder``, in place of those there, and return them."""
    rows = silver_rows(spark, tables_dir, ["usage_date", "project_id", "net_cost_usd", "total_carbon_gco2e"])
    (billing.project_statements(rows, shared_project).repartitionByRange("usage_month", "project_id").write
     .mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("usage_month").parquet(folder))
    written = spark.read.schema(STATEMENT).parquet(folder).select(*columns(STATEMENT))
    stated = written.groupBy("usage_month").agg(F.sum("total_cost_usd").alias("stated"), F.count(F.lit(1)).alias("rows"))
    due = rows.groupBy(F.trunc("usage_date", "month").alias("usage_month")).agg(F.sum("net_cost_usd").alias("due"))
    for month in stated.join(due, "usage_month").collect():  # one row per month
        _compare(f"statements of {month['usage_month']}", month["stated"], month["due"], 0.01, month["rows"])
    return written


def project_showback_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly statement of every project, the shared platform's bill spread over them."""
    return write_statements(spark, tables_dir, new_run_dir(spark, "statements") + "/statements")


def commitment_plan_sim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of every resource under each pricing plan."""
    rows = silver_rows(spark, tables_dir, ["resource_id", "usage_date", "pricing_tier", "list_cost_usd", "net_cost_usd"])
    return billing.commitment_plans(rows, Tables(spark, tables_dir).pricing_plans())
