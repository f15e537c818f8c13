"""Jobs over exports that lack what other exports have."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from greenledger.operators import forecast
from greenledger.plans import layers, ml, pipeline, reports, warehouse
from greenledger.sources.tables import Tables
from greenledger.sources.files import read_csv_copy, write_csv_copy


@pytest.fixture(scope="module")
def calm_tables(spark, small_tables_dir, tmp_path_factory):
    """A short export without any labelled anomaly, beside the usual reference tables."""
    folder = tmp_path_factory.mktemp("calm")
    export = Tables(spark, small_tables_dir).usage_export()
    export.where("not anomaly_flag and usage_date < '2026-02-08'").write.parquet(f"{folder}/usage_export.parquet")
    for name in ("region_catalog", "family_pricing", "pricing_plans", "rate_card", "anomaly_causes"):
        spark.read.parquet(f"{small_tables_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_tables_without_rows_are_written_loaded_and_counted(spark, calm_tables):
    counts = {r.table_name: r.row_count for r in layers.gold_star_schema(spark, calm_tables).collect()}
    assert counts["fact_anomaly"] == 0 and counts["fact_cost"] > 0
    status = {r.table_name: (r.status, r.rows_loaded) for r in warehouse.warehouse_load(spark, calm_tables).collect()}
    assert status["fact_anomaly"] == ("loaded", 0)
    assert {s for s, _ in status.values()} == {"loaded"}


def test_refresh_without_anomalies(spark, calm_tables, tmp_path):
    rows = pipeline.refresh(spark, calm_tables, str(tmp_path / "run")).collect()
    wanted = warehouse.integrity_checks(spark, calm_tables).collect()
    assert {(r.category, r.test_name, r.passed) for r in rows} == {(r.category, r.test_name, r.passed) for r in wanted}
    assert len(rows) == 37
    tables = {r.table_name: r.row_count for r in spark.read.parquet(str(tmp_path / "run/report/tables")).collect()}
    assert tables["fact_anomaly"] == tables["mart_anomalies"] == 0 and len(tables) == 15


def test_fact_bundle_has_every_region(spark, tables_dir):
    rows = reports.fact_bundle(spark, tables_dir).where("section = 'regions'").collect()
    regions = layers.silver_rows(spark, tables_dir, ["region_id", "region_name"]).distinct().count()
    assert len(rows) == regions > 5
    carbon = [json.loads(r.details)["total_carbon_kg"] for r in sorted(rows, key=lambda r: r.item_rank)]
    assert carbon == sorted(carbon, reverse=True)


def test_series_too_short_to_fit_has_no_model_forecast():
    short = pd.DataFrame({"series_id": "s", "usage_date": pd.date_range("2026-02-02", periods=20), "y": range(200, 220)})
    assert forecast.recursive_forecast(short, "ridge").empty
    assert len(forecast.recursive_forecast(short, "seasonal_naive")) == forecast.HORIZON


def test_csv_copy_keeps_empty_text(spark, small_tables_dir, tmp_path):
    rows = Tables(spark, small_tables_dir).usage_export().limit(3).withColumns(
        {"resource_name": F.lit(""), "project_name": F.lit(None).cast("string")})
    write_csv_copy(rows, str(tmp_path / "copy"))
    back = read_csv_copy(spark, str(tmp_path / "copy"))
    assert back.where("resource_name = '' and project_name is null").count() == 3


def test_lookups_return_the_listed_rows(spark, tables_dir):
    anomalies = ml.detect_anomalies(spark, tables_dir).collect()
    one = anomalies[len(anomalies) // 2]
    assert ml.lookup_anomaly(spark, tables_dir, one.anomaly_id).collect() == [one]
    assert ml.lookup_anomaly(spark, tables_dir, "none").count() == 0
    history = ml.resource_cost_anomaly_history(spark, tables_dir)
    assert history.agg(F.sum("anomaly_count")).first()[0] == len(anomalies)
    recs = {r.recommendation_id: r for r in ml.recommendations(spark, tables_dir).collect()}
    details = ml.recommendation_details(spark, tables_dir).collect()
    assert {r.recommendation_id for r in details} == set(recs)
    assert all(r.reason and r.action_item and r.affected_resource in r.action_item for r in details)
    best = ml.lookup_recommendation(spark, tables_dir).first()
    assert best.estimated_monthly_saving_usd == max(r.estimated_monthly_saving_usd for r in recs.values())
