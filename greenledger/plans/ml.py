"""Detection and recommendation jobs over silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.operators import anomaly, recommend, silver
from greenledger.sources.tables import Tables


def _silver(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return silver.clean(Tables(spark, tables_dir).usage_export(), columns)


def detector_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir, ["resource_id", "usage_date", "net_cost_usd", "service_name"])


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 14-row statistics of each resource's daily net cost (current day excluded)."""
    return anomaly.rolling_stats(anomaly.daily_resource_cost(detector_input(spark, tables_dir)))


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling consensus anomalies on each resource's daily net cost."""
    return anomaly.detect_anomalies(detector_input(spark, tables_dir))


def anomaly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected anomalies by severity, method and in total."""
    return anomaly.anomaly_rollup(detect_anomalies(spark, tables_dir))


def resource_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-resource statistics feeding the savings rules."""
    return recommend.resource_stats(_silver(spark, tables_dir, recommend.STAT_INPUTS))


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based savings recommendations, first matching rule per resource."""
    return recommend.recommendations(resource_stats(spark, tables_dir))


def recommendation_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendation counts and savings per category and overall."""
    return recommend.recommendation_rollup(recommendations(spark, tables_dir))


def green_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-migration candidate label per silver row."""
    cols = ["usage_date", "resource_id", "grid_carbon_intensity_gco2_per_kwh", "environment",
            "optimization_category"]
    return recommend.green_flag(_silver(spark, tables_dir, cols))


def resource_cost_anomaly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected anomalies and their impact per resource and month."""
    return anomaly.monthly_history(detect_anomalies(spark, tables_dir))


def incident_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon, and for how many dollars, the detector caught each catalogued incident."""
    return anomaly.incident_detection(Tables(spark, tables_dir).incidents(), detect_anomalies(spark, tables_dir))


def lookup_anomaly(spark: SparkSession, tables_dir: str, anomaly_id: str | None = None) -> DataFrame:
    """One detected anomaly by exact id; without an id, the one with the largest impact."""
    found = detect_anomalies(spark, tables_dir)
    if anomaly_id is not None:
        return found.where(F.col("anomaly_id") == anomaly_id)
    return found.orderBy(F.desc("financial_impact_usd"), "resource_id", "usage_date").limit(1)


def _explained(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Recommendations and their explanations, from one set of statistics."""
    rows = _silver(spark, tables_dir, [*recommend.STAT_INPUTS, "region_name"])
    stats = recommend.resource_stats(rows)
    recs = recommend.recommendations(stats)
    regions = rows.groupBy("resource_id").agg(F.min_by("region_name", "usage_date").alias("region_name"))
    return recs, recommend.explain(recs, stats, regions)


def recommendation_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence, reason and action of every savings recommendation."""
    return _explained(spark, tables_dir)[1]


def lookup_recommendation(spark: SparkSession, tables_dir: str, recommendation_id: str | None = None) -> DataFrame:
    """One recommendation with its reason by exact id; without an id, the one that saves most."""
    recs, details = _explained(spark, tables_dir)
    if recommendation_id is not None:
        one = recs.where(F.col("recommendation_id") == recommendation_id)
    else:
        one = recs.orderBy(F.desc("estimated_monthly_saving_usd"), "affected_resource").limit(1)
    return one.join(details.drop("affected_resource", "rule_triggered"), "recommendation_id")
