import pytest
from pyspark.sql import functions as F

from greenledger.plans import warehouse
from greenledger.plans.sql import reference_sql
from greenledger.schemas import WAREHOUSE_TABLES, table_schema
from greenledger.sources import catalog
from tests.compare import duckdb_over

KEYED = {
    "v_cost_summary": None,
    "v_cost_by_service": ["service_name", "service_family"],
    "v_cost_by_region": ["region_name", "country", "continent"],
    "v_cost_by_department": ["department", "environment"],
    "v_anomalies_active": ["anomaly_fact_id", "resource_name", "service_name", "region_name"],
    "v_optimization": ["optimization_category", "resource_id", "resource_name", "service_name", "department"],
    "v_carbon_summary": None,
    "v_carbon_by_region": ["region_id", "region_name", "grid_carbon_intensity_gco2_per_kwh"],
    "v_forecast_inputs": ["usage_date"],
    "q_top10_last30": ["rank"],
    "q_daily_ma7": ["usage_date"],
    "q_concentration": ["department", "environment"],
    "q_anomaly_impact": ["severity", "service_name"],
    "q_carbon_vs_spend": ["region_name", "grid_carbon_intensity_gco2_per_kwh"],
    "q_top20_savings": ["rank"],
    "duplicate_keys": ["resource_id", "usage_date"],
    "date_range": None,
    "checks_sql": ["check_name"],
}


def _within_rank(values, candidate, p=0.95, slack=0.01):
    values = sorted(v for v in values if v is not None)
    n = len(values)
    lo = sum(1 for v in values if v < candidate)
    hi = sum(1 for v in values if v <= candidate)
    target = p * n
    return lo - slack * n <= target <= hi + slack * n


def test_approximate_p95_views_are_within_one_percent_of_rank(spark, tables_dir):
    row = warehouse.v_usage_summary(spark, tables_dir).collect()[0]
    con = duckdb_over(tables_dir)
    facts = con.sql(reference_sql("gold_fact_usage")).fetchall()
    cpu = [r[10] for r in facts]
    ram = [r[12] for r in facts]
    assert _within_rank(cpu, row["overall_p95_cpu_pct"])
    assert _within_rank(ram, row["overall_p95_ram_pct"])
    assert row["total_compute_hours"] == pytest.approx(sum(r[7] for r in facts), rel=1e-9)
    by_family = warehouse.v_service_utilization(spark, tables_dir).collect()
    assert len(by_family) == con.sql("SELECT count(DISTINCT service_family) FROM usage_export").fetchall()[0][0]


def test_integrity_checks_shape_and_summary(spark, tables_dir):
    checks = warehouse.integrity_checks(spark, tables_dir).collect()
    assert len(checks) == 37
    assert len({(r.category, r.test_name) for r in checks}) == 37
    by_name = {r.test_name: r.passed for r in checks}
    assert by_name["pk_fact_cost"] and by_name["pk_dim_resource"] and by_name["pk_dim_date"]
    assert all(by_name[f"fk_fact_cost_{c}"] for c in ("date_key", "resource_id", "service_id", "region_id"))
    summary = warehouse.check_summary(spark, tables_dir).collect()[0]
    assert summary.total_count == 37
    assert summary.passed_count == sum(1 for r in checks if r.passed)
    assert summary.all_passed == all(r.passed for r in checks)


def test_written_tables_counts_reconcile_and_schemas(spark, tables_dir):
    counts = {r.table_name: r.row_count for r in warehouse.table_counts(spark, tables_dir).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    con = duckdb_over(tables_dir)
    assert counts["fact_cost"] == con.sql(reference_sql("gold_fact_cost")).fetchall().__len__()
    reconcile = warehouse.reconcile_counts(spark, tables_dir).collect()
    assert {r.table_name for r in reconcile} == {n for n, c in counts.items() if c is not None}
    assert all(r.matched for r in reconcile)
    assert warehouse.schema_check(spark, tables_dir).count() == 0
    status = warehouse.warehouse_load(spark, tables_dir).collect()
    assert {r.status for r in status} == {"loaded"}
    assert {r.table_name: r.rows_loaded for r in status} == counts


def test_tables_exist_with_declared_types_before_and_without_a_load(spark, small_tables_dir, tmp_path):
    catalog.create_tables(spark, str(tmp_path / "empty"))
    created = {(r.table_name, r.column_name): r for r in warehouse.catalog_columns(spark).collect()}
    declared = {(n, f.name): f.dataType.simpleString() for n in WAREHOUSE_TABLES for f in table_schema(n)}
    assert {k: r.data_type for k, r in created.items()} == declared
    assert {t for (t, c), r in created.items() if r.is_partition} == {
        "fact_usage", "fact_cost", "fact_carbon", "fact_anomaly", "mart_cost_trends"}
    assert all(c == "usage_date" for (_, c), r in created.items() if r.is_partition)
    assert {r.filled_rows for r in created.values()} == {0}
    # Two loads into the same tables, the second without one of the sources.
    frames = warehouse.warehouse_frames(spark, small_tables_dir, ["fact_cost", "dim_region"])
    for name, df in frames.items():
        df.write.parquet(f"{tmp_path}/layers/{name}")
    counts = {n: df.count() for n, df in frames.items()}
    for _ in range(2):
        status = {r.table_name: r.status for r in warehouse.load_catalog(spark, f"{tmp_path}/layers", f"{tmp_path}/loaded").collect()}
        assert {n for n, s in status.items() if s == "loaded"} == set(counts)
        assert {n: catalog.read_table(spark, n).count() for n in counts} == counts
    assert status["fact_usage"] == "skipped" and catalog.read_table(spark, "fact_usage").count() == 0


def test_catalog_of_a_loaded_warehouse(spark, small_tables_dir):
    rows = {(r.table_name, r.column_name): r for r in warehouse.warehouse_catalog(spark, small_tables_dir).collect()}
    con = duckdb_over(small_tables_dir)
    costs = len(con.sql(reference_sql("gold_fact_cost")).fetchall())
    assert rows["fact_cost", "usage_date"].filled_rows == rows["fact_cost", "net_cost_usd"].filled_rows == costs
    memory = con.sql(f"SELECT count(avg_memory_utilization_pct) FROM ({reference_sql('gold_fact_usage')})").fetchall()[0][0]
    assert rows["fact_usage", "avg_memory_utilization_pct"].filled_rows == memory < costs


def test_partitioned_layout_counts_match_facts(spark, tables_dir):
    layout = warehouse.partitioned_layout(spark, tables_dir)
    totals = {r.table_name: r[1] for r in layout.groupBy("table_name").agg(F.sum("row_count")).collect()}
    assert totals["fact_cost"] == totals["fact_usage"] == totals["fact_carbon"]
