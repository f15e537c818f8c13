"""Invoices, project statements and pricing plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from greenledger.plans import billing, layers
from greenledger.plans.sql import reference_sql
from greenledger.sources.tables import Tables
from tests.compare import assert_same

KEYED = {
    "invoice_close_run": (["invoice_month", "usage_month", "resource_id"], 0.0001),
    "project_showback_run": (["usage_month", "project_id"], 0.01),
    "commitment_plan_sim": (["resource_id", "pricing_plan_id"], 0.01),
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_billing_matches_reference_sql(spark, tables_dir, name):
    key, step = KEYED[name]
    assert_same(getattr(billing, name)(spark, tables_dir), reference_sql(name), tables_dir, key=key, step=step)


@pytest.fixture
def export(spark, small_tables_dir, tmp_path):
    """Write rows as an export of its own; each is a real row with made-up keys, times and costs."""
    model = Tables(spark, small_tables_dir).usage_export().limit(1)

    def write(rows):
        made = spark.createDataFrame(rows, "record_id string, usage_date string, resource_id string, t string, "
                                           "list_cost_usd double, project_id string")
        own = [c for c in model.columns if c not in made.columns and c not in ("export_time", "discount_amount_usd")]
        table = made.join(F.broadcast(model.select(own)), how="left", on=F.lit(True)).withColumns(
            {"export_time": F.col("t").cast("timestamp"), "discount_amount_usd": F.lit(0.0)})
        table.select(model.columns).write.mode("overwrite").parquet(f"{tmp_path}/usage_export.parquet")
        return str(tmp_path)
    return write


FIRST = [("r1", "2026-03-01", "vm", "2026-03-02", 10.0, "p"), ("r1", "2026-03-01", " vm ", "2026-03-02", 10.0, "p"),
         ("r2", "2026-03-02", "vm", "2026-03-03", 5.0, "p"), ("r3", "2026-03-01", "db", "2026-04-01", 7.0, "q")]
LATE = [("r4", "2026-03-01", "vm", "2026-05-05", 4.0, "p"), ("r5", "2026-05-01", "vm", "2026-05-06", 1.0, "p")]


def test_closed_invoices_stay_and_late_corrections_are_credited(spark, export, tmp_path):
    folder = str(tmp_path / "books")
    billing.close_books(spark, export(FIRST), folder)
    closed = {p: p.stat().st_mtime_ns for p in (tmp_path / "books").glob("invoice_month=2026-03-01/*.parquet")}
    tables = export(FIRST + LATE)
    for _ in range(2):
        rows = billing.close_books(spark, tables, folder).collect()
    march, may = dt.date(2026, 3, 1), dt.date(2026, 5, 1)
    assert {tuple(r) for r in [(x.invoice_month, x.usage_month, x.resource_id, x.new_days, x.corrected_days, x.amount_usd)
                               for x in rows]} == {
        (march, march, "vm", 2, 0, 15.0), (dt.date(2026, 4, 1), march, "db", 1, 0, 7.0),
        (may, march, "vm", 0, 1, -6.0), (may, may, "vm", 1, 0, 1.0)}
    assert closed and all(p.stat().st_mtime_ns == t for p, t in closed.items())


def test_export_that_rewrites_a_closed_month_is_reported(spark, export, tmp_path):
    folder = str(tmp_path / "books")
    billing.close_books(spark, export(FIRST), folder)
    with pytest.raises(billing.OutOfBalance):
        billing.close_books(spark, export(FIRST + [("r9", "2026-03-05", "vm", "2026-03-06", 3.0, "p")]), folder)


def test_statements_are_replaced_and_months_without_direct_cost_left_out(spark, export, tmp_path):
    shared = "prj-shared-platform"
    tables = export([("a", "2026-03-01", "vm", "2026-03-02", 30.0, "p"), ("b", "2026-03-01", "db", "2026-03-02", 10.0, "q"),
                     ("c", "2026-03-02", "gw", "2026-03-03", 20.0, shared), ("d", "2026-04-02", "gw", "2026-04-03", 9.0, shared)])
    for _ in range(2):
        rows = billing.write_statements(spark, tables, str(tmp_path / "statements")).collect()
    assert {(r.project_id, r.direct_cost_usd, r.shared_cost_usd, r.total_cost_usd) for r in rows} == {
        ("p", 30.0, 15.0, 45.0), ("q", 10.0, 5.0, 15.0)} and len(rows) == 2


def test_commitments_are_paid_on_days_without_usage(spark, small_tables_dir):
    rows = layers.silver_rows(spark, small_tables_dir).limit(1).drop("usage_date", "list_cost_usd", "net_cost_usd", "resource_id")
    days = spark.createDataFrame([("vm", "2026-03-01"), ("vm", "2026-03-04"), ("db", "2026-03-10")], "resource_id string, d string")
    usage = days.join(F.broadcast(rows), how="left", on=F.lit(True)).withColumns(
        {"usage_date": F.to_date("d"), "list_cost_usd": F.lit(10.0), "net_cost_usd": F.lit(9.0)})
    plans = spark.createDataFrame([("year", "c", 0.5, 12), ("free", "f", 0.0, 0)],
                                  Tables(spark, small_tables_dir).pricing_plans().schema)
    found = {(r.resource_id, r.pricing_plan_id): (r.plan_cost_usd, r.saving_usd)
             for r in billing.billing.commitment_plans(usage, plans).collect()}
    assert found == {("vm", "year"): (50.0, -32.0), ("vm", "free"): (20.0, -2.0), ("db", "year"): (5.0, 4.0), ("db", "free"): (10.0, -1.0)}
