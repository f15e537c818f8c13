"""Re-rating, energy/emissions estimation and incident overlay for silver rows.

Rates and region factors come from small reference tables joined on their keys
(broadcast behind a size check).  Named constant rates are read with scalar
subqueries, so every row sees one value without a cross join.  Incidents are
expanded to one row per covered (resource, day) and joined on that equi-key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.functions.lookup import small_side

# Power model constants: watts per idle vCPU, extra watts per vCPU at full load,
# watts per GB of memory, watts per TB of storage; embodied grams per server
# (amortised over its life in hours, shared by 128 vCPUs); storage-only grams per GB-day.
IDLE_WATTS_PER_VCPU = 12.5
LOAD_WATTS_PER_VCPU = 22.5
WATTS_PER_GB_MEMORY = 0.38
WATTS_PER_TB_STORAGE = 1.2
EMBODIED_GRAMS_PER_SERVER = 1_200_000.0
SERVER_LIFE_HOURS = 35_064.0
VCPUS_PER_SERVER = 128.0
STORAGE_EMBODIED_GRAMS_PER_GB = 0.005

HOURS_PER_MONTH = 720.0
DAYS_PER_MONTH = 30.0
SERVERLESS_SECONDS_PER_REQUEST = 0.15
DEFAULT_UNIT_PRICE = 0.10


def _rate(rate_card: DataFrame, key: str) -> Column:
    return rate_card.filter(F.col("rate_key") == key).select("rate_usd").scalar()


def rate_usage(silver: DataFrame, rate_card: DataFrame, pricing_plans: DataFrame) -> DataFrame:
    """Recompute quantity, unit price, list cost, plan discount and net per silver row."""
    by_type = small_side(rate_card.select(F.col("rate_key").alias("resource_type"),
                                          F.col("rate_usd").alias("_r")))
    plans = small_side(pricing_plans.select(F.col("commitment_type").alias("pricing_tier"),
                                            F.col("discount_percentage").alias("_disc")))
    rows = silver.join(by_type, "resource_type", "left").join(plans, "pricing_tier", "left")
    fam, r = F.col("service_family"), F.col("_r")
    runtime, storage = F.col("runtime_hours"), F.col("provisioned_storage_gb")
    requests, vcpu = F.col("total_requests").cast("double"), F.col("provisioned_vcpu")
    egress = F.col("network_egress_gb")
    ssd, fn_req, fn_cpu = _rate(rate_card, "block-ssd"), _rate(rate_card, "fn_million_requests"), _rate(rate_card, "fn_vcpu_hour")
    scan, gw, eg = _rate(rate_card, "query_tib_scanned"), _rate(rate_card, "gateway_hour"), _rate(rate_card, "egress_gib")
    serverless_q = F.round(requests / 1e6, 4)
    serverless_l = serverless_q * fn_req + requests * SERVERLESS_SECONDS_PER_REQUEST / 3600.0 * vcpu * fn_cpu
    network_q = F.round(egress, 3)
    network_l = runtime * gw + network_q * eg
    db_p = F.round(r + storage * ssd / HOURS_PER_MONTH, 4)
    storage_q = F.round(storage, 2)
    storage_p = F.round(r / DAYS_PER_MONTH, 6)
    q = (F.when(fam.isin("Compute", "Containers", "Database"), runtime)
         .when(fam == "Storage", storage_q).when(fam == "Serverless", serverless_q)
         .when(fam == "Analytics", F.col("usage_quantity")).when(fam == "Networking", network_q)
         .otherwise(runtime))
    p = (F.when(fam.isin("Compute", "Containers"), r).when(fam == "Database", db_p)
         .when(fam == "Storage", storage_p)
         .when(fam == "Serverless", F.round(serverless_l / F.greatest(serverless_q, F.lit(0.0001)), 4))
         .when(fam == "Analytics", scan)
         .when(fam == "Networking", F.round(network_l / F.greatest(network_q, F.lit(0.01)), 4))
         .otherwise(F.lit(DEFAULT_UNIT_PRICE)))
    raw_list = (F.when(fam.isin("Compute", "Containers"), runtime * r).when(fam == "Database", runtime * db_p)
                .when(fam == "Storage", storage_q * storage_p).when(fam == "Serverless", serverless_l)
                .when(fam == "Analytics", F.col("usage_quantity") * scan).when(fam == "Networking", network_l)
                .otherwise(runtime * DEFAULT_UNIT_PRICE))
    listed = F.round(raw_list, 4)
    discount = F.round(listed * F.coalesce(F.col("_disc"), F.lit(0.0)), 4)
    return rows.select("usage_date", "resource_id", q.alias("usage_quantity"), p.alias("list_unit_price_usd"),
                       listed.alias("list_cost_usd"), discount.alias("discount_amount_usd"),
                       F.round(listed - discount, 4).alias("net_cost_usd"))


def estimate_carbon(silver: DataFrame, region_catalog: DataFrame) -> DataFrame:
    """Power, energy and scope 2/3 emissions per silver row from capacity, load and region factors."""
    factors = small_side(region_catalog.select("region_id", F.col("pue_factor").alias("_pue"),
                                               F.col("grid_carbon_intensity_gco2_per_kwh").alias("_grid")))
    rows = silver.join(factors, "region_id", "left")
    vcpu, cpu = F.col("provisioned_vcpu"), F.col("avg_cpu_utilization_pct")
    pue = F.coalesce(F.col("_pue"), F.col("pue_factor"))
    grid = F.coalesce(F.col("_grid"), F.col("grid_carbon_intensity_gco2_per_kwh"))
    compute_watts = F.when(vcpu > 0, IDLE_WATTS_PER_VCPU * vcpu + LOAD_WATTS_PER_VCPU * vcpu * cpu / 100.0) \
        .when(vcpu.isNotNull(), F.lit(0.0))
    watts = (compute_watts + WATTS_PER_GB_MEMORY * F.col("provisioned_memory_gb")
             + WATTS_PER_TB_STORAGE * F.col("provisioned_storage_gb") / 1000.0)
    kwh = watts * pue / 1000.0 * F.col("runtime_hours")
    scope3 = (F.when(vcpu > 0, EMBODIED_GRAMS_PER_SERVER / SERVER_LIFE_HOURS * (vcpu / VCPUS_PER_SERVER)
                     * F.col("runtime_hours"))
              .when(vcpu.isNotNull(), STORAGE_EMBODIED_GRAMS_PER_GB * F.col("provisioned_storage_gb")))
    return rows.select("usage_date", "resource_id", watts.alias("server_power_avg_watts"),
                       kwh.alias("energy_consumed_kwh"), (kwh * grid).alias("scope2_location_based_gco2e"),
                       scope3.alias("scope3_embodied_gco2e"),
                       (kwh * grid + scope3).alias("total_carbon_gco2e"))


def incident_days(incidents: DataFrame) -> DataFrame:
    """One row per (resource, covered day) with the governing (greatest id) incident's effects."""
    effects = ["incident_id", "anomaly_type", "cost_multiplier", "usage_multiplier", "requests_multiplier",
               "storage_multiplier", "egress_override_gb", "vcpu_override", "avg_cpu_override"]
    days = incidents.filter(F.col("duration_days") > 0).select(
        "resource_id", *effects,
        F.explode(F.sequence(F.col("start_date"), F.date_add(F.col("start_date"), F.col("duration_days") - 1)))
        .alias("usage_date"))
    latest = days.groupBy("resource_id", "usage_date").agg(
        F.max_by(F.struct(*effects), F.col("incident_id")).alias("_i"))
    return latest.select("resource_id", "usage_date", "_i.*")


def incident_overlay(silver: DataFrame, incidents: DataFrame) -> DataFrame:
    """Silver rows with catalogued incidents applied: flags, overrides and multipliers."""
    hit = incident_days(incidents).withColumnRenamed("anomaly_type", "_type")
    rows = silver.join(hit, ["resource_id", "usage_date"], "left")
    covered = F.col("incident_id").isNotNull()

    def times(col: str, factor: str) -> Column:
        return F.when(F.col(factor).isNotNull(), F.col(col) * F.col(factor)).otherwise(F.col(col))

    cpu_override = F.col("avg_cpu_override")
    requests = F.when(F.col("requests_multiplier").isNotNull(),
                      F.floor(F.col("total_requests") * F.col("requests_multiplier")).cast("long")) \
        .otherwise(F.col("total_requests"))
    return rows.select(
        "usage_date", "resource_id", "incident_id",
        F.when(covered, F.lit(True)).otherwise(F.col("anomaly_flag")).alias("anomaly_flag"),
        F.when(covered, F.col("_type")).otherwise(F.col("anomaly_type")).alias("anomaly_type"),
        F.coalesce(F.col("vcpu_override"), F.col("provisioned_vcpu")).alias("provisioned_vcpu"),
        F.coalesce(cpu_override, F.col("avg_cpu_utilization_pct")).alias("avg_cpu_utilization_pct"),
        F.when(cpu_override.isNotNull(), F.least(F.lit(100.0), cpu_override + 3.0))
        .otherwise(F.col("max_cpu_utilization_pct")).alias("max_cpu_utilization_pct"),
        F.coalesce(F.col("egress_override_gb"), F.col("network_egress_gb")).alias("network_egress_gb"),
        times("provisioned_storage_gb", "storage_multiplier").alias("provisioned_storage_gb"),
        requests.alias("total_requests"),
        times("usage_quantity", "usage_multiplier").alias("usage_quantity"),
        times("list_cost_usd", "cost_multiplier").alias("list_cost_usd"))
