import pytest

from greenledger.plans import layers
from greenledger.schemas import TABLE_KEYS, table_schema

KEYED = {
    "silver_clean": ["usage_date", "resource_id"],
    "silver_dedup_report": None,
    "gold_dim_date": ["date_key"],
    "gold_dim_region": TABLE_KEYS["dim_region"],
    "gold_dim_service": TABLE_KEYS["dim_service"],
    "gold_dim_resource": ["resource_id"],
    "gold_fact_usage": ["usage_fact_id"],
    "gold_fact_cost": ["cost_fact_id"],
    "gold_fact_carbon": ["carbon_fact_id"],
    "gold_fact_anomaly": ["anomaly_fact_id"],
    "mart_cost_summary": TABLE_KEYS["mart_cost_summary"],
    "mart_cost_trends": ["usage_date"],
    "mart_resource_utilization": TABLE_KEYS["mart_resource_utilization"],
    "mart_anomalies": TABLE_KEYS["mart_anomalies"],
    "mart_optimization_opportunities": TABLE_KEYS["mart_optimization_opportunities"],
    "mart_carbon_emissions": TABLE_KEYS["mart_carbon_emissions"],
}


def test_gold_tables_match_declared_schemas(spark, small_tables_dir):
    frames = layers.build_gold(spark, small_tables_dir)
    for name, df in frames.items():
        assert df.schema.fieldNames() == table_schema(name).fieldNames(), name
        assert [f.dataType for f in df.schema] == [f.dataType for f in table_schema(name)], name
