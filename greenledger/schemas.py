"""Declared schemas: the raw export, the reference tables, and every gold and mart table.

Readers use these instead of schema inference, the warehouse loader creates its
tables from them, and the schema check compares written tables against them.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

_TYPES = {"string": StringType(), "double": DoubleType(), "bigint": LongType(),
          "int": IntegerType(), "boolean": BooleanType(), "timestamp": TimestampType(),
          "date": DateType()}

# The 48 columns of the daily billing and telemetry export, in delivery order.
RAW_DDL = """
record_id string, usage_date string, cloud_provider string, project_id string,
project_name string, department string, cost_center string, environment string,
service_id string, service_name string, service_family string, resource_id string,
resource_name string, resource_type string, region_id string, region_name string,
pricing_tier string, pricing_unit string, usage_quantity double, list_unit_price_usd double,
list_cost_usd double, discount_amount_usd double, net_cost_usd double, runtime_hours double,
provisioned_vcpu double, provisioned_memory_gb double, provisioned_storage_gb double,
avg_cpu_utilization_pct double, max_cpu_utilization_pct double,
avg_memory_utilization_pct double, max_memory_utilization_pct double,
disk_read_iops double, disk_write_iops double, network_ingress_gb double,
network_egress_gb double, total_requests bigint, is_idle boolean, pue_factor double,
grid_carbon_intensity_gco2_per_kwh double, server_power_avg_watts double,
energy_consumed_kwh double, scope2_location_based_gco2e double, scope3_embodied_gco2e double,
total_carbon_gco2e double, anomaly_flag boolean, anomaly_type string,
optimization_category string, export_time timestamp
"""

LOOKUP_DDL = {
    "region_catalog": "region_id string, region_name string, country string, continent string, "
                      "pue_factor double, grid_carbon_intensity_gco2_per_kwh double, renewable_tier string",
    "family_pricing": "service_family string, pricing_model string",
    "pricing_plans": "pricing_plan_id string, commitment_type string, discount_percentage double, "
                     "commitment_duration_months int",
    "rate_card": "rate_key string, rate_kind string, rate_unit string, rate_usd double, vcpu double, "
                 "memory_gb double, category string",
    "anomaly_causes": "anomaly_type string, root_cause_description string",
    "incidents": "incident_id bigint, resource_id string, anomaly_type string, start_date date, "
                 "duration_days int, cost_multiplier double, usage_multiplier double, "
                 "requests_multiplier double, storage_multiplier double, egress_override_gb double, "
                 "vcpu_override double, avg_cpu_override double, reported_at timestamp",
}

SILVER_EXTRA_DDL = "date_key bigint, cost_per_vcpu_hour double, emissions_per_dollar_usd double"

BRONZE_EXTRA_DDL = "_ingested_at timestamp, _batch_id string, _source_file string, _record_hash string"

# Gold star schema and marts: column lists, table kind and key (or grain) columns.
GOLD_DDL = {
    "dim_date": "date_key bigint, full_date string, year int, quarter int, month int, month_name string, "
                "week_of_year int, day_of_month int, day_of_week int, day_name string, "
                "is_weekend boolean, is_month_end boolean",
    "dim_provider": "provider_id string, provider_name string, cloud_category string, headquarters string",
    "dim_region": "region_id string, region_name string, pue_factor double, "
                  "grid_carbon_intensity_gco2_per_kwh double, country string, continent string, "
                  "renewable_tier string",
    "dim_service": "service_id string, service_name string, service_family string, pricing_unit string, "
                   "pricing_model string",
    "dim_resource": "resource_id string, resource_name string, resource_type string, project_id string, "
                    "project_name string, department string, cost_center string, environment string, "
                    "service_id string, region_id string, pricing_tier string, provisioned_vcpu double, "
                    "provisioned_memory_gb double, provisioned_storage_gb double",
    "fact_usage": "usage_fact_id string, date_key bigint, usage_date date, resource_id string, "
                  "service_id string, region_id string, provider_id string, runtime_hours double, "
                  "usage_quantity double, pricing_unit string, avg_cpu_utilization_pct double, "
                  "max_cpu_utilization_pct double, avg_memory_utilization_pct double, "
                  "max_memory_utilization_pct double, disk_read_iops double, disk_write_iops double, "
                  "network_ingress_gb double, network_egress_gb double, total_requests bigint, "
                  "is_idle boolean",
    "fact_cost": "cost_fact_id string, date_key bigint, usage_date date, resource_id string, "
                 "service_id string, region_id string, provider_id string, pricing_tier string, "
                 "usage_quantity double, list_unit_price_usd double, list_cost_usd double, "
                 "discount_amount_usd double, net_cost_usd double, effective_hourly_rate double",
    "fact_carbon": "carbon_fact_id string, date_key bigint, usage_date date, resource_id string, "
                   "service_id string, region_id string, provider_id string, runtime_hours double, "
                   "server_power_avg_watts double, energy_consumed_kwh double, "
                   "scope2_location_based_gco2e double, scope3_embodied_gco2e double, "
                   "total_carbon_gco2e double, emissions_per_dollar_usd double",
    "fact_anomaly": "anomaly_fact_id string, date_key bigint, usage_date date, resource_id string, "
                    "service_id string, region_id string, provider_id string, anomaly_type string, "
                    "actual_cost_usd double, expected_cost_usd double, deviation_usd double, "
                    "deviation_pct double, severity string, root_cause_description string",
}

MART_DDL = {
    "mart_cost_summary": "department string, project_name string, environment string, "
                         "service_family string, service_name string, region_name string, "
                         "total_list_cost_usd double, total_discounts_usd double, "
                         "total_net_cost_usd double, avg_daily_net_cost_usd double, "
                         "total_energy_kwh double, total_carbon_kg double, "
                         "active_resource_count bigint, total_records bigint",
    "mart_cost_trends": "usage_date date, total_net_cost_usd double, total_list_cost_usd double, "
                        "total_discount_usd double, total_energy_kwh double, total_carbon_kg double, "
                        "rolling_7d_avg_cost double, rolling_30d_avg_cost double, daily_growth_pct double",
    "mart_resource_utilization": "resource_id string, resource_name string, service_name string, "
                                 "resource_type string, department string, environment string, "
                                 "provisioned_vcpu double, provisioned_memory_gb double, "
                                 "mean_cpu_pct double, p95_cpu_pct double, mean_ram_pct double, "
                                 "p95_ram_pct double, total_net_spend_usd double, total_carbon_kg double, "
                                 "idle_days_count bigint, utilization_tier string",
    "mart_anomalies": "anomaly_type string, severity string, root_cause_description string, "
                      "incident_days_count bigint, affected_resources_count bigint, "
                      "total_actual_cost_usd double, total_expected_cost_usd double, "
                      "total_deviation_usd double, avg_deviation_pct double, earliest_detected date, "
                      "latest_detected date",
    "mart_optimization_opportunities": "optimization_category string, resource_id string, "
                                       "resource_name string, service_name string, department string, "
                                       "active_days bigint, current_monthly_spend double, "
                                       "current_monthly_carbon_kg double, "
                                       "estimated_monthly_savings_usd double, "
                                       "estimated_annual_savings_usd double, "
                                       "estimated_monthly_carbon_saved_kg double",
    "mart_carbon_emissions": "region_id string, region_name string, "
                             "grid_carbon_intensity_gco2_per_kwh double, total_net_spend_usd double, "
                             "total_energy_kwh double, scope2_operational_kg double, "
                             "scope3_embodied_kg double, total_carbon_kg double, "
                             "carbon_per_dollar_gco2e double",
}

GOLD_TABLES = list(GOLD_DDL)
MART_TABLES = list(MART_DDL)
WAREHOUSE_TABLES = GOLD_TABLES + MART_TABLES

# Key (dimensions, facts) or grain (marts) of each warehouse table.
TABLE_KEYS = {
    "dim_date": ["date_key"],
    "dim_provider": ["provider_id"],
    "dim_region": ["region_id", "region_name", "pue_factor", "grid_carbon_intensity_gco2_per_kwh"],
    "dim_service": ["service_id", "service_name", "service_family", "pricing_unit"],
    "dim_resource": ["resource_id"],
    "fact_usage": ["usage_fact_id"],
    "fact_cost": ["cost_fact_id"],
    "fact_carbon": ["carbon_fact_id"],
    "fact_anomaly": ["anomaly_fact_id"],
    "mart_cost_summary": ["department", "project_name", "environment", "service_family",
                          "service_name", "region_name"],
    "mart_cost_trends": ["usage_date"],
    "mart_resource_utilization": ["resource_id", "resource_name", "service_name", "resource_type",
                                  "department", "environment"],
    "mart_anomalies": ["anomaly_type", "severity", "root_cause_description"],
    "mart_optimization_opportunities": ["optimization_category", "resource_id", "resource_name",
                                        "service_name", "department"],
    "mart_carbon_emissions": ["region_id", "region_name", "grid_carbon_intensity_gco2_per_kwh"],
}

# Single-column primary key checked for uniqueness on each gold table.
PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_provider": "provider_id",
    "dim_region": "region_id",
    "dim_service": "service_id",
    "dim_resource": "resource_id",
    "fact_usage": "usage_fact_id",
    "fact_cost": "cost_fact_id",
    "fact_carbon": "carbon_fact_id",
    "fact_anomaly": "anomaly_fact_id",
}

# Foreign key column of the usage-grain facts -> dimension table holding it.
FOREIGN_KEYS = {
    "date_key": "dim_date",
    "resource_id": "dim_resource",
    "service_id": "dim_service",
    "region_id": "dim_region",
    "provider_id": "dim_provider",
}

# Physical layout of the warehouse copies: usage-grain tables are day partitioned
# and clustered by resource and service inside each day.
PARTITION_COLUMN = {name: "usage_date" for name in ("fact_usage", "fact_cost", "fact_carbon",
                                                    "fact_anomaly")}
CLUSTER_COLUMNS = {name: ["resource_id", "service_id"] for name in PARTITION_COLUMN}
# The catalogue also keeps the daily trend by day.
CATALOG_PARTITIONS = PARTITION_COLUMN | {"mart_cost_trends": "usage_date"}


def table_kind(name: str) -> str:
    if name.startswith("dim_"):
        return "dimension"
    if name.startswith("fact_"):
        return "fact"
    return "mart"


def struct(ddl: str) -> StructType:
    """Turn a flat ``name type, name type`` column list into a StructType (no session needed)."""
    fields = []
    for item in ddl.replace("\n", " ").split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def columns(ddl: str) -> list[str]:
    return struct(ddl).fieldNames()


def raw_schema() -> StructType:
    return struct(RAW_DDL)


def raw_columns() -> list[str]:
    return raw_schema().fieldNames()


def table_schema(name: str) -> StructType:
    ddl = GOLD_DDL.get(name) or MART_DDL[name]
    return struct(ddl)
