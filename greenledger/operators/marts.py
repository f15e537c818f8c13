"""Presentation marts: pre-aggregated tables over silver rows and the anomaly fact.

Every mart is a single ``groupBy`` (partial aggregation map-side, one shuffle on
its grain); the daily trend windows run after aggregation to one row per day, so
the un-partitioned window sees one row per calendar day, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions.columns import kg

# Savings ratios (cost, carbon) applied to the run-rate of each labelled category.
SAVINGS_RATIOS = {
    "idle_zombie": (1.00, 1.00),
    "compute_rightsizing": (0.50, 0.45),
    "storage_lifecycle": (0.65, 0.20),
    "green_migration": (0.00, 0.90),
}


def _r2(c):
    return F.round(c, 2)


def mart_cost_summary(silver: DataFrame) -> DataFrame:
    keys = ["department", "project_name", "environment", "service_family", "service_name", "region_name"]
    agg = silver.groupBy(*keys).agg(
        F.sum("list_cost_usd").alias("l"), F.sum("discount_amount_usd").alias("d"),
        F.sum("net_cost_usd").alias("n"), F.avg("net_cost_usd").alias("a"),
        F.sum("energy_consumed_kwh").alias("e"), F.sum("total_carbon_gco2e").alias("c"),
        F.countDistinct("resource_id").alias("active_resource_count"),
        F.count(F.lit(1)).alias("total_records"))
    return agg.select(*keys,
                      _r2("l").alias("total_list_cost_usd"), _r2("d").alias("total_discounts_usd"),
                      _r2("n").alias("total_net_cost_usd"), _r2("a").alias("avg_daily_net_cost_usd"),
                      _r2("e").alias("total_energy_kwh"), _r2(kg(F.col("c"))).alias("total_carbon_kg"),
                      "active_resource_count", "total_records")


def daily_totals(silver: DataFrame) -> DataFrame:
    """One row per usage day: sums of net, list, discount, energy and carbon grams."""
    return silver.groupBy("usage_date").agg(
        F.sum("net_cost_usd").alias("total_net_cost_usd"),
        F.sum("list_cost_usd").alias("total_list_cost_usd"),
        F.sum("discount_amount_usd").alias("total_discount_usd"),
        F.sum("energy_consumed_kwh").alias("total_energy_kwh"),
        F.sum("total_carbon_gco2e").alias("_carbon_g"))


def mart_cost_trends(silver: DataFrame) -> DataFrame:
    days = daily_totals(silver)
    by_day = Window.orderBy("usage_date")
    net = F.col("total_net_cost_usd")
    prev = F.lag(net, 1).over(by_day)
    growth = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(F.round((net / prev - 1.0) * 100.0, 2))
    return days.select(
        "usage_date", "total_net_cost_usd", "total_list_cost_usd", "total_discount_usd",
        "total_energy_kwh", kg(F.col("_carbon_g")).alias("total_carbon_kg"),
        _r2(F.avg(net).over(by_day.rowsBetween(-6, 0))).alias("rolling_7d_avg_cost"),
        _r2(F.avg(net).over(by_day.rowsBetween(-29, 0))).alias("rolling_30d_avg_cost"),
        growth.alias("daily_growth_pct"))


def mart_resource_utilization(silver: DataFrame) -> DataFrame:
    keys = ["resource_id", "resource_name", "service_name", "resource_type", "department", "environment"]
    agg = (silver.filter(F.col("provisioned_vcpu") > 0).groupBy(*keys).agg(
        F.min_by(F.struct("provisioned_vcpu", "provisioned_memory_gb"), F.col("usage_date")).alias("_first"),
        F.avg("avg_cpu_utilization_pct").alias("mc"),
        F.percentile("max_cpu_utilization_pct", 0.95).alias("pc"),
        F.avg("avg_memory_utilization_pct").alias("mr"),
        F.percentile("max_memory_utilization_pct", 0.95).alias("pr"),
        F.sum("net_cost_usd").alias("n"), F.sum("total_carbon_gco2e").alias("c"),
        F.count_if(F.col("is_idle")).alias("idle_days_count")))
    shaped = agg.select(
        *keys, F.col("_first.provisioned_vcpu").alias("provisioned_vcpu"),
        F.col("_first.provisioned_memory_gb").alias("provisioned_memory_gb"),
        _r2("mc").alias("mean_cpu_pct"), _r2("pc").alias("p95_cpu_pct"),
        _r2("mr").alias("mean_ram_pct"), _r2("pr").alias("p95_ram_pct"),
        _r2("n").alias("total_net_spend_usd"), _r2(kg(F.col("c"))).alias("total_carbon_kg"),
        "idle_days_count")
    tier = (F.when(F.col("idle_days_count") > 100, "Zombie / Abandoned")
            .when(F.col("p95_cpu_pct") < 25, "Over-Provisioned")
            .when(F.col("p95_cpu_pct") > 85, "Saturated")
            .otherwise("Healthy"))
    return shaped.withColumn("utilization_tier", tier)


def mart_anomalies(fact_anomaly: DataFrame) -> DataFrame:
    keys = ["anomaly_type", "severity", "root_cause_description"]
    return fact_anomaly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("incident_days_count"),
        F.countDistinct("resource_id").alias("affected_resources_count"),
        _r2(F.sum("actual_cost_usd")).alias("total_actual_cost_usd"),
        _r2(F.sum("expected_cost_usd")).alias("total_expected_cost_usd"),
        _r2(F.sum("deviation_usd")).alias("total_deviation_usd"),
        _r2(F.avg("deviation_pct")).alias("avg_deviation_pct"),
        F.min("usage_date").alias("earliest_detected"),
        F.max("usage_date").alias("latest_detected"))


def _ratio_column(position: int):
    cat = F.col("optimization_category")
    expr = F.lit(None).cast("double")
    for name, ratios in SAVINGS_RATIOS.items():
        expr = F.when(cat == name, F.lit(ratios[position])).otherwise(expr)
    return expr


def mart_optimization_opportunities(silver: DataFrame) -> DataFrame:
    keys = ["optimization_category", "resource_id", "resource_name", "service_name", "department"]
    agg = (silver.filter(F.col("optimization_category") != "None").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("net_cost_usd").alias("n"), F.sum("total_carbon_gco2e").alias("c")))
    months = F.col("active_days") / 30.0
    spend = _r2(F.col("n") / months)
    carbon = _r2(kg(F.col("c")) / months)
    saving = _r2(F.col("current_monthly_spend") * _ratio_column(0))
    return (agg.select(*keys, "active_days", spend.alias("current_monthly_spend"),
                       carbon.alias("current_monthly_carbon_kg"))
            .withColumn("estimated_monthly_savings_usd", saving)
            .withColumn("estimated_annual_savings_usd", _r2(F.col("estimated_monthly_savings_usd") * 12))
            .withColumn("estimated_monthly_carbon_saved_kg",
                        _r2(F.col("current_monthly_carbon_kg") * _ratio_column(1))))


def mart_carbon_emissions(silver: DataFrame) -> DataFrame:
    keys = ["region_id", "region_name", "grid_carbon_intensity_gco2_per_kwh"]
    agg = silver.groupBy(*keys).agg(
        _r2(F.sum("net_cost_usd")).alias("total_net_spend_usd"),
        _r2(F.sum("energy_consumed_kwh")).alias("total_energy_kwh"),
        _r2(kg(F.sum("scope2_location_based_gco2e"))).alias("scope2_operational_kg"),
        _r2(kg(F.sum("scope3_embodied_gco2e"))).alias("scope3_embodied_kg"),
        _r2(kg(F.sum("total_carbon_gco2e"))).alias("total_carbon_kg"))
    spend = F.col("total_net_spend_usd")
    per_dollar = F.when(spend == 0, F.lit(None).cast("double")).otherwise(
        F.round(F.col("total_carbon_kg") * 1000.0 / spend, 1))
    return agg.withColumn("carbon_per_dollar_gco2e", per_dollar)


# Silver columns each mart reads.
MART_SILVER_NEEDS = {
    "mart_cost_summary": ["department", "project_name", "environment", "service_family", "service_name",
                          "region_name", "list_cost_usd", "discount_amount_usd", "net_cost_usd",
                          "energy_consumed_kwh", "total_carbon_gco2e", "resource_id"],
    "mart_cost_trends": ["usage_date", "net_cost_usd", "list_cost_usd", "discount_amount_usd",
                         "energy_consumed_kwh", "total_carbon_gco2e"],
    "mart_resource_utilization": ["resource_id", "resource_name", "service_name", "resource_type",
                                  "department", "environment", "provisioned_vcpu", "provisioned_memory_gb",
                                  "usage_date", "avg_cpu_utilization_pct", "max_cpu_utilization_pct",
                                  "avg_memory_utilization_pct", "max_memory_utilization_pct",
                                  "net_cost_usd", "total_carbon_gco2e", "is_idle"],
    "mart_optimization_opportunities": ["optimization_category", "resource_id", "resource_name",
                                        "service_name", "department", "net_cost_usd", "total_carbon_gco2e"],
    "mart_carbon_emissions": ["region_id", "region_name", "grid_carbon_intensity_gco2_per_kwh",
                              "net_cost_usd", "energy_consumed_kwh", "scope2_location_based_gco2e",
                              "scope3_embodied_gco2e", "total_carbon_gco2e"],
}
