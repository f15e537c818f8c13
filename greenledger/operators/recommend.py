"""Rule-based savings recommendations from per-resource statistics.

Statistics are aggregated per resource first (one shuffle on resource_id); the
four rules are then one ``when`` chain over that much smaller table, first match
wins.  Thresholds are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.functions.columns import kg
from greenledger.functions.numbering import with_row_number


@dataclass(frozen=True)
class RuleConfig:
    idle_cpu_pct: float = 3.0
    idle_min_days: int = 7
    rightsize_min_vcpu: float = 4.0
    rightsize_p95_cpu: float = 25.0
    rightsize_p95_ram: float = 40.0
    storage_max_read_iops: float = 0.5
    storage_max_egress_gb: float = 5.0
    dirty_grid_gco2_per_kwh: float = 300.0


# Rule id -> (rule name, category, id tag, cost ratio, carbon ratio), in evaluation order.
RULES = {
    1: ("RULE_IDLE_ZOMBIE_TERMINATION", "idle_zombie", "ZOMBIE", 1.00, 1.00),
    2: ("RULE_COMPUTE_RIGHTSIZING", "compute_rightsizing", "RIGHTSIZE", 0.50, 0.45),
    3: ("RULE_STORAGE_LIFECYCLE_TIER", "storage_lifecycle", "STORAGE", 0.65, 0.20),
    4: ("RULE_GREEN_WORKLOAD_MIGRATION", "green_migration", "GREEN", 0.00, 0.90),
}

STAT_INPUTS = ["resource_id", "usage_date", "avg_cpu_utilization_pct", "max_cpu_utilization_pct",
               "avg_memory_utilization_pct", "max_memory_utilization_pct", "network_egress_gb",
               "disk_read_iops", "is_idle", "net_cost_usd", "total_carbon_gco2e", "provisioned_vcpu",
               "resource_type", "resource_name", "department", "environment", "service_family",
               "grid_carbon_intensity_gco2_per_kwh"]

ATTRIBUTES = ["provisioned_vcpu", "resource_type", "resource_name", "department", "environment",
              "service_family", "grid_carbon_intensity_gco2_per_kwh"]


def resource_stats(silver: DataFrame) -> DataFrame:
    """Per resource: load means and p95s, egress, reads, idle days, cost and carbon run-rates."""
    agg = silver.groupBy("resource_id").agg(
        F.avg("avg_cpu_utilization_pct").alias("mean_cpu"),
        F.percentile("max_cpu_utilization_pct", 0.95).alias("p95_cpu"),
        F.avg("avg_memory_utilization_pct").alias("mean_ram"),
        F.percentile("max_memory_utilization_pct", 0.95).alias("p95_ram"),
        F.sum("network_egress_gb").alias("total_egress_gb"),
        F.avg("disk_read_iops").alias("mean_read_iops"),
        F.count_if(F.col("is_idle")).cast("long").alias("idle_days"),
        F.countDistinct("usage_date").alias("total_days"),
        F.coalesce(F.sum("net_cost_usd"), F.lit(0.0)).alias("total_cost_usd"),
        kg(F.coalesce(F.sum("total_carbon_gco2e"), F.lit(0.0))).alias("total_carbon_kg"),
        F.min_by(F.struct(*ATTRIBUTES), F.col("usage_date")).alias("_first"))
    days = F.greatest(F.col("total_days"), F.lit(1))
    return agg.select(
        "resource_id", "mean_cpu", "p95_cpu", "mean_ram", "p95_ram", "total_egress_gb", "mean_read_iops",
        "idle_days", "total_days", "total_cost_usd", "total_carbon_kg",
        (F.col("total_cost_usd") / days * 30.0).alias("monthly_cost_usd"),
        (F.col("total_carbon_kg") / days * 30.0).alias("monthly_carbon_kg"),
        *[F.col("_first." + a).alias(a) for a in ATTRIBUTES])


def matched_rule(cfg: RuleConfig = RuleConfig()):
    """Id of the first rule a resource's statistics satisfy (null when none)."""
    c = F.col
    return (F.when((c("idle_days") >= cfg.idle_min_days) & (c("mean_cpu") < cfg.idle_cpu_pct), 1)
            .when((c("provisioned_vcpu") >= cfg.rightsize_min_vcpu) & (c("p95_cpu") < cfg.rightsize_p95_cpu)
                  & (c("p95_ram") < cfg.rightsize_p95_ram), 2)
            .when((c("service_family") == "Storage") & (c("resource_type") == "hot-object")
                  & (c("mean_read_iops") < cfg.storage_max_read_iops)
                  & (c("total_egress_gb") < cfg.storage_max_egress_gb), 3)
            .when((c("grid_carbon_intensity_gco2_per_kwh") > cfg.dirty_grid_gco2_per_kwh)
                  & c("environment").isin("development", "staging"), 4))


def _rule_field(index: int):
    expr = F.lit(None)
    for rule_id, spec in RULES.items():
        expr = F.when(F.col("_rule") == rule_id, F.lit(spec[index])).otherwise(expr)
    return expr


def recommendations(stats: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """One recommendation per resource matching a rule, with savings and carbon saved."""
    matched = stats.withColumn("_rule", matched_rule(cfg)).filter(F.col("_rule").isNotNull())
    numbered = with_row_number(matched, ["resource_id"], "_no")
    monthly = F.col("monthly_cost_usd")
    saving = F.round(monthly * _rule_field(3), 2)
    return numbered.select(
        F.concat(F.lit("REC-"), _rule_field(2), F.lit("-"), F.format_string("%03d", F.col("_no")))
        .alias("recommendation_id"),
        _rule_field(0).alias("rule_triggered"), _rule_field(1).alias("optimization_category"),
        F.col("resource_id").alias("affected_resource"), "resource_name", "department",
        F.round(monthly, 2).alias("current_monthly_cost_usd"),
        F.round(monthly - saving, 2).alias("estimated_optimized_monthly_cost_usd"),
        saving.alias("estimated_monthly_saving_usd"),
        F.round(saving * 12.0, 2).alias("estimated_annual_saving_usd"),
        F.round(F.col("monthly_carbon_kg") * _rule_field(4), 2).alias("estimated_monthly_carbon_saved_kg"))


def recommendation_rollup(recs: DataFrame) -> DataFrame:
    """Counts and savings per category plus an 'all' row."""
    measures = [F.count(F.lit(1)).cast("long").alias("recommendation_count"),
                F.round(F.coalesce(F.sum("estimated_monthly_saving_usd"), F.lit(0.0)), 2).alias("monthly_saving_usd"),
                F.round(F.coalesce(F.sum("estimated_annual_saving_usd"), F.lit(0.0)), 2).alias("annual_saving_usd"),
                F.round(F.coalesce(F.sum("estimated_monthly_carbon_saved_kg"), F.lit(0.0)), 2)
                .alias("monthly_carbon_saved_kg")]
    per_cat = recs.groupBy("optimization_category").agg(*measures)
    overall = recs.agg(*measures).select(F.lit("all").alias("optimization_category"), "*")
    return per_cat.unionByName(overall)


def green_flag(silver: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Row label: green_migration for dirty-grid non-production rows without another label."""
    candidate = ((F.col("grid_carbon_intensity_gco2_per_kwh") > cfg.dirty_grid_gco2_per_kwh)
                 & F.col("environment").isin("development", "staging")
                 & (F.col("optimization_category") == "None"))
    return silver.select("usage_date", "resource_id",
                         F.when(candidate, F.lit("green_migration"))
                         .otherwise(F.col("optimization_category")).alias("optimization_category"))


def _rounded(column: str, digits: int):
    return F.format_string(f"%.{digits}f", F.round(column, digits))


def explain(recs: DataFrame, stats: DataFrame, regions: DataFrame) -> DataFrame:
    """Confidence, reason and action of every recommendation.

    ``stats`` are the statistics the rules saw; ``regions`` has each resource's region_name.
    """
    facts = recs.join(stats.drop("resource_name", "department").withColumnRenamed("resource_id", "affected_resource"),
                      "affected_resource").join(regions, F.col("affected_resource") == F.col("resource_id"))
    name = F.col("affected_resource")
    texts = {
        1: ("High (Deterministic)",
            F.concat(F.lit("Resource has been idle for "), "idle_days", F.lit(" days with mean CPU of "),
                     _rounded("mean_cpu", 1), F.lit("%.")),
            F.concat(F.lit("Terminate or snapshot and delete zombie resource "), name, F.lit("."))),
        2: ("High (P95 Telemetry)",
            F.concat(F.lit("P95 peak CPU is only "), _rounded("p95_cpu", 1), F.lit("% and RAM is "),
                     _rounded("p95_ram", 1), F.lit("% on "), _rounded("provisioned_vcpu", 0), F.lit(" vCPUs.")),
            F.concat(F.lit("Downsize "), name, F.lit(" from "), "resource_type", F.lit(" to next smaller instance tier."))),
        3: ("High (Zero Read Access)",
            F.concat(F.lit("Standard storage bucket has near-zero read IOPS ("), _rounded("mean_read_iops", 2),
                     F.lit(") and minimal egress.")),
            F.concat(F.lit("Configure Object Lifecycle Management on "), name, F.lit(" to auto-transition to colder storage."))),
        4: ("High (Carbon Arbitrage)",
            F.concat(F.lit("Non-production workload hosted in "), "region_name", F.lit(" with high carbon grid ("),
                     _rounded("grid_carbon_intensity_gco2_per_kwh", 1), F.lit(" g/kWh).")),
            F.concat(F.lit("Migrate "), name, F.lit(" to a low-carbon region to eliminate ~90% operational carbon."))),
    }

    def by_rule(part: int):
        text = F.lit(None).cast("string")
        for rule, parts in texts.items():
            value = F.lit(parts[part]) if isinstance(parts[part], str) else parts[part]
            text = F.when(F.col("rule_triggered") == RULES[rule][0], value).otherwise(text)
        return text

    return facts.select("recommendation_id", "affected_resource", "rule_triggered", by_rule(0).alias("confidence"),
                        by_rule(1).alias("reason"), by_rule(2).alias("action_item"))
