"""Documents and summaries that gather other jobs' results agree with those jobs."""

import hashlib
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from greenledger.functions.columns import record_hash
from greenledger.plans import forecasting, layers, warehouse
from greenledger.plans.sql import reference_sql
from greenledger.schemas import TABLE_KEYS
from tests.compare import duckdb_over


def _sums(records):
    """Rows, the sum of each numeric field and the texts of all others."""
    sums, texts = defaultdict(float), []
    for record in records:
        for name, value in record.items():
            if isinstance(value, (int, float)) and not isinstance(value, bool):
                sums[name] += value
            elif not name.endswith(("explanation", "description")):
                texts.append((name, str(value)))
    return len(records), sums, sorted(texts)


def test_providers_and_marts(spark, small_tables_dir):
    con = duckdb_over(small_tables_dir)
    names = {r[0] for r in con.sql("SELECT DISTINCT cloud_provider FROM usage_export").fetchall()}
    assert sorted(r.provider_id for r in layers.gold_dim_provider(spark, small_tables_dir).collect()) == sorted(names)
    summary = {r.table_name: r for r in warehouse.table_summary(spark, small_tables_dir).collect()}
    for name in ("mart_cost_summary", "mart_cost_trends", "mart_anomalies"):
        rows = len(con.sql(reference_sql(name)).fetchall())
        assert (summary[name].table_type, summary[name].row_count) == ("mart", rows)
    assert summary["fact_cost"].table_type == "fact" and summary["dim_date"].table_type == "dimension"
    assert {n: r.key_or_grain for n, r in summary.items()} == {n: ", ".join(k) for n, k in TABLE_KEYS.items()}
    written = {r.table_name: r.row_count for r in layers.marts_build(spark, small_tables_dir).collect()}
    assert written == {n: r.row_count for n, r in summary.items() if n.startswith("mart_")}


def test_record_hash_is_sha256(spark):
    row = spark.createDataFrame([("r1", "2026-03-01", "vm", 1.25)], "a string, b string, c string, d double")
    found = row.select(record_hash(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert found == hashlib.sha256(b"r1_2026-03-01_vm_1.2500").hexdigest()[:16]


def test_forests_split_on_features_that_tell_the_cost(spark, tables_dir):
    rows = forecasting.forecast_forest(spark, tables_dir).collect()
    shares = defaultdict(float)
    for r in rows:
        shares[r.series_id] += r.importance
        assert (r.trees, r.max_depth) == (100, 6) and r.train_rows > 0
    assert all(total == pytest.approx(1) for total in shares.values()) and len(shares) > 5


def test_service_utilization_matches_the_facts(spark, tables_dir):
    con = duckdb_over(tables_dir)
    wanted = con.sql(f"WITH u AS ({reference_sql('gold_fact_usage')}), s AS ({reference_sql('gold_dim_service')}) "
                     "SELECT service_family, sum(runtime_hours) FROM u JOIN (SELECT DISTINCT service_id, service_family FROM s) "
                     "USING (service_id) GROUP BY 1").fetchall()
    rows = warehouse.v_service_utilization(spark, tables_dir)
    hours = next(c for c in rows.columns if c.endswith("hours"))
    assert {r.service_family: r[hours] for r in rows.collect()} == pytest.approx(dict(wanted), rel=1e-6)
