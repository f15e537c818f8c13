"""Report, serving and data-quality jobs: paging, lookups, KPI row, bundles, profiles, re-rating."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenledger.operators import (anomaly, carbon, cost, forecast, gold, profile, rating, recommend, serve,
                                   silver, usage)
from greenledger.plans import forecasting
from greenledger.plans.layers import silver_clean
from greenledger.session import new_run_dir
from greenledger.sources.tables import Tables

# A resource present at every data size (the shared transit gateway); default for lookups.
DEFAULT_RESOURCE = "gw-shared-transit-01"


def _silver(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return silver.clean(Tables(spark, tables_dir).usage_export(), columns)


def resource_search(spark: SparkSession, tables_dir: str, page: int = 1, page_size: int = 10,
                    search: str | None = None, department: str | None = None) -> DataFrame:
    """One page of per-resource spend filtered by text and department, with paging totals."""
    s = _silver(spark, tables_dir, [*cost.RESOURCE_GROUP, "usage_date", "net_cost_usd"])
    spend = cost.resource_spend(s).select(
        *cost.RESOURCE_GROUP, F.round("total_net_cost_usd", 2).alias("total_net_cost_usd"),
        F.round("avg_daily_cost_usd", 2).alias("avg_daily_cost_usd"), "active_days")
    return serve.resource_search(spend, page, page_size, search, department)


def _anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.detect_anomalies(_silver(spark, tables_dir, ["resource_id", "usage_date", "net_cost_usd",
                                                                "service_name"]))


def _recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.recommendations(recommend.resource_stats(_silver(spark, tables_dir, recommend.STAT_INPUTS)))


def anomaly_page(spark: SparkSession, tables_dir: str, severity: str | None = None, limit: int = 50,
                 offset: int = 0) -> DataFrame:
    """A page of detected anomalies, newest first, optionally of one severity."""
    return serve.anomaly_page(_anomalies(spark, tables_dir), severity, limit, offset)


def recommendation_page(spark: SparkSession, tables_dir: str, category: str | None = None, limit: int = 50,
                        offset: int = 0) -> DataFrame:
    """A page of savings recommendations, largest saving first, optionally of one category."""
    return serve.recommendation_page(_recommendations(spark, tables_dir), category, limit, offset)


def lookup_resource(spark: SparkSession, tables_dir: str, resource_id: str = DEFAULT_RESOURCE) -> DataFrame:
    """One resource's dimension attributes with its total net spend and active days."""
    s = _silver(spark, tables_dir, gold.silver_needs("dim_resource", "fact_cost"))
    rid = resource_id.strip()
    one = s.filter(F.col("resource_id") == rid)
    return serve.lookup_resource(gold.dim_resource(one), one.select("resource_id", "usage_date", "net_cost_usd"), rid)


# --- data quality and re-aimed formulas ---------------------------------------------------

def dq_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality profile of the raw export as delivered."""
    return profile.dq_profile(Tables(spark, tables_dir).usage_export())


def dq_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-report tables by anomaly type, optimisation category, service family and region."""
    return profile.dq_breakdowns(Tables(spark, tables_dir).usage_export())


def rate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-rate each silver row from the rate card and pricing plans."""
    t = Tables(spark, tables_dir)
    cols = ["usage_date", "resource_id", "service_family", "resource_type", "pricing_tier", "runtime_hours",
            "provisioned_storage_gb", "total_requests", "provisioned_vcpu", "network_egress_gb", "usage_quantity"]
    return rating.rate_usage(silver.clean(t.usage_export(), cols), t.rate_card(), t.pricing_plans())


def estimate_carbon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate power, energy and emissions of each silver row."""
    t = Tables(spark, tables_dir)
    cols = ["usage_date", "resource_id", "region_id", "pue_factor", "grid_carbon_intensity_gco2_per_kwh",
            "provisioned_vcpu", "avg_cpu_utilization_pct", "provisioned_memory_gb", "provisioned_storage_gb",
            "runtime_hours"]
    return rating.estimate_carbon(silver.clean(t.usage_export(), cols), t.region_catalog())


def incident_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply catalogued incidents to the silver rows they cover."""
    t = Tables(spark, tables_dir)
    cols = ["usage_date", "resource_id", "anomaly_flag", "anomaly_type", "provisioned_vcpu",
            "avg_cpu_utilization_pct", "max_cpu_utilization_pct", "network_egress_gb", "provisioned_storage_gb",
            "total_requests", "usage_quantity", "list_cost_usd"]
    return rating.incident_overlay(silver.clean(t.usage_export(), cols), t.incidents())


# --- KPI row and bundles ----------------------------------------------------------------

def kpi_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executive KPI row: spend, carbon, anomalies, savings, idle waste and 30-day forecast."""
    s = silver_clean(spark, tables_dir)
    totals = cost.cost_totals(s)
    detected = anomaly.detect_anomalies(s)
    rollup = recommend.recommendation_rollup(recommend.recommendations(recommend.resource_stats(s)))
    overall = rollup.filter(F.col("optimization_category") == "all")
    points = forecasting.forecast_points(spark, tables_dir)
    f30 = forecast.forecast_totals(points).filter(F.col("series_id") == forecast.ALL_SERIES)
    return totals.select(
        "total_net_cost_usd", "avg_daily_net_cost_usd", "discount_pct",
        carbon.carbon_summary(s).select("total_carbon_kg").scalar().alias("total_carbon_kg"),
        detected.select(F.count(F.lit(1))).scalar().alias("anomalies_detected"),
        detected.select(F.count_if(F.col("severity") == "Critical")).scalar().alias("critical_anomalies"),
        overall.select("recommendation_count").scalar().alias("recommendation_count"),
        overall.select("monthly_saving_usd").scalar().alias("monthly_savings_usd"),
        usage.usage_overall(s).select("idle_cost_waste_usd").scalar().alias("idle_cost_waste_usd"),
        f30.select("projected_30d_usd").scalar().alias("forecast_30d_usd"))


def _section(name: str, df: DataFrame, order: list, n: int | None = None) -> DataFrame:
    rows = df.orderBy(*order)
    if n is not None:
        rows = rows.limit(n)
    ranked = rows.withColumn("_r", F.monotonically_increasing_id())
    return ranked.select(F.lit(name).alias("section"),
                         F.row_number().over(Window.orderBy("_r")).cast("int").alias("item_rank"),
                         F.to_json(F.struct(*[c for c in df.columns])).alias("details"))


def fact_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grounding facts: estate overview plus top five anomalies and recommendations, and every region."""
    t = Tables(spark, tables_dir)
    s = silver_clean(spark, tables_dir)
    recs = recommend.recommendations(recommend.resource_stats(s))
    rollup = recommend.recommendation_rollup(recs).filter(F.col("optimization_category") == "all")
    summary = carbon.carbon_summary(s)
    overview = cost.cost_totals(s).select(
        "total_net_cost_usd", "avg_daily_net_cost_usd",
        summary.select("total_energy_kwh").scalar().alias("total_energy_kwh"),
        summary.select("total_carbon_kg").scalar().alias("total_carbon_kg"),
        rollup.select("monthly_saving_usd").scalar().alias("monthly_savings_usd"),
        rollup.select("annual_saving_usd").scalar().alias("annual_savings_usd"))
    parts = [
        _section("overview", overview, [F.lit(1)]),
        _section("top_anomalies", anomaly.detect_anomalies(s),
                 [F.col("financial_impact_usd").desc(), "resource_id", "usage_date"], 5),
        _section("top_recommendations", recs, [F.col("estimated_monthly_saving_usd").desc(), "affected_resource"], 5),
        _section("regions", carbon.carbon_by_region(s, t.region_catalog()),
                 [F.col("total_carbon_kg").desc(), "region_id"]),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def root_cause_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root-cause facts: top three critical anomalies, top three families by spend, idle waste."""
    s = silver_clean(spark, tables_dir)
    critical = anomaly.detect_anomalies(s).filter(F.col("severity") == "Critical")
    families = cost.cost_breakdown(s, ("service_family",))
    parts = [
        _section("critical_anomalies", critical, [F.col("financial_impact_usd").desc(), "resource_id", "usage_date"], 3),
        _section("top_service_families", families, [F.col("net_cost_usd").desc(), "dimension_value"], 3),
        _section("idle_waste", usage.usage_overall(s).select("total_idle_hours", "idle_cost_waste_usd"), [F.lit(1)]),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- the analytics document ----------------------------------------------------------

BUNDLE_SCHEMA = "report string, section string, payload string"


def report_sections(spark: SparkSession, tables_dir: str) -> dict[tuple[str, str], DataFrame]:
    """Every report section of the analytics document as a DataFrame."""
    t = Tables(spark, tables_dir)
    s = silver_clean(spark, tables_dir)
    # The rollups read these several times; written once, no resource's history is searched again for them.
    recs = recommend.recommendations(recommend.resource_stats(s)).checkpoint()
    detected = anomaly.detect_anomalies(s).checkpoint()
    series = forecast.daily_series(s)
    sf = forecast.with_split(forecast.forecast_features(series)).persist()
    # Four sections read the scores and two the points; written once, no model is fitted again for them.
    evals = forecast.model_eval(sf, forecast.ridge_coefficients(sf)).checkpoint()
    best = forecast.champion(evals)
    points = forecast.forecast_points(series, best.select("series_id", F.col("champion_model").alias("model"))).checkpoint()
    return {
        ("cost", "totals"): cost.cost_totals(s),
        ("cost", "breakdown"): cost.cost_breakdown(s),
        ("cost", "top_resources"): cost.top_resources(s, 15),
        ("cost", "daily_trend"): cost.cost_daily_trend(s),
        ("cost", "pricing_consistency"): cost.pricing_consistency(s),
        ("usage", "overall"): usage.usage_overall(s),
        ("usage", "by_service"): usage.usage_by_service(s),
        ("usage", "correlations"): usage.usage_correlations(s),
        ("carbon", "summary"): carbon.carbon_summary(s),
        ("carbon", "by_region"): carbon.carbon_by_region(s, t.region_catalog()),
        ("carbon", "daily_trend"): carbon.carbon_daily_trend(s),
        ("anomaly", "events"): detected,
        ("anomaly", "rollup"): anomaly.anomaly_rollup(detected),
        ("optimization", "recommendations"): recs,
        ("optimization", "rollup"): recommend.recommendation_rollup(recs),
        ("forecast", "model_eval"): evals,
        ("forecast", "champion"): best,
        ("forecast", "points"): points,
        ("forecast", "totals"): forecast.forecast_totals(points),
        ("forecast", "history30"): forecast.history_tail(series, 30),
    }


def write_analytics_document(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write all report sections as one JSON-lines document (one line per record); return counts."""
    parts = [df.select(F.lit(report).alias("report"), F.lit(section).alias("section"),
                       F.to_json(F.struct(*df.columns)).alias("payload"))
             for (report, section), df in report_sections(spark, tables_dir).items()]
    reduce(lambda a, b: a.unionByName(b), parts).write.mode("overwrite").json(path)
    return read_analytics_document(spark, path).groupBy("report", "section").agg(
        F.count(F.lit(1)).alias("records"))


def read_analytics_document(spark: SparkSession, path: str) -> DataFrame:
    """The analytics document at ``path`` (declared schema; fails if it is missing)."""
    return spark.read.schema(BUNDLE_SCHEMA).json(path)


def analytics_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all six reports and write them together as one JSON analytics document."""
    return write_analytics_document(spark, tables_dir, new_run_dir(spark, "analytics") + "/document")


def bundle_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the analytics document, read it back and serve its records unchanged."""
    path = new_run_dir(spark, "analytics") + "/document"
    write_analytics_document(spark, tables_dir, path)
    return read_analytics_document(spark, path)
