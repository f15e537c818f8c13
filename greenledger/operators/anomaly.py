"""Rolling consensus outlier detection on per-entity daily series.

For each point after a warm-up of ``window`` rows, the ``window`` rows before it
(current row excluded) form the history.  Three tests vote: z-score, modified
z-score on the median absolute deviation, and an upper IQR fence.  A point is
flagged with two or more votes and a dollar gap above the history median of at
least ``min_gap``.  Only the high side is tested.

Series are windows partitioned by entity and ordered by time, so the work is
spread over entities; each history is one ``collect_list`` over a fixed 14-row
frame, and the order statistics come from sorting that short array with
higher-order functions, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DetectorConfig:
    window: int = 14
    z_threshold: float = 3.0
    mad_threshold: float = 3.5
    iqr_multiplier: float = 2.0
    min_gap: float = 40.0
    min_spread: float = 0.001
    mad_scale: float = 0.6745


SEVERITY_LEVELS = ("Critical", "High", "Medium", "Low")


def _quantile(sorted_values: Column, size: int, p: float) -> Column:
    """Linear-interpolation quantile of a sorted array of known ``size`` (1-based element_at)."""
    pos = p * (size - 1)
    lo = int(pos)
    frac = pos - lo
    low = F.try_element_at(sorted_values, F.lit(lo + 1))
    if frac == 0:
        return low
    high = F.try_element_at(sorted_values, F.lit(lo + 2))
    return low + (high - low) * F.lit(frac)


def rolling_stats(series: DataFrame, entity: str = "resource_id", time: str = "usage_date",
                  value: str = "value", window: int = 14, first: Sequence[str] = ()) -> DataFrame:
    """Trailing statistics of ``value`` over the ``window`` rows before each point.

    Input: one row per (entity, time) with a numeric ``value``.  Output: one row per
    point at position >= ``window`` of series with at least ``window + 2`` points:
    entity, time, value, hist_mean, hist_std (population), hist_median, hist_mad,
    hist_q1, hist_q3, and the columns named in ``first`` as the series' first row has them.
    """
    ordered = Window.partitionBy(entity).orderBy(time)
    whole = Window.partitionBy(entity)
    frame = ordered.rowsBetween(-window, -1)
    x = F.col(value).cast("double")
    # Mean, spread and quartiles are window aggregates (computed once, inside the
    # Window operator); only the MAD needs the frame's values as an array.
    staged = series.select(
        F.col(entity), F.col(time), x.alias("value"),
        (F.row_number().over(ordered) - 1).alias("_pos"),
        F.count(F.lit(1)).over(whole).alias("_len"),
        F.avg(x).over(frame).alias("hist_mean"),
        F.stddev_pop(x).over(frame).alias("hist_std"),
        F.percentile(x, [0.25, 0.5, 0.75]).over(frame).alias("_q"),
        F.collect_list(x).over(frame).alias("_h"),
        *[F.first(c).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in first])
    kept = staged.filter((F.col("_pos") >= window) & (F.col("_len") >= window + 2))
    median = F.col("_q")[1]
    deviations = F.array_sort(F.transform(F.col("_h"), lambda v: F.abs(v - median)))
    return kept.select(
        entity, time, "value", "hist_mean", "hist_std", median.alias("hist_median"),
        _quantile(deviations, window, 0.5).alias("hist_mad"),
        F.col("_q")[0].alias("hist_q1"), F.col("_q")[2].alias("hist_q3"), *first)


def score_points(stats: DataFrame, cfg: DetectorConfig = DetectorConfig()) -> DataFrame:
    """Add z, modified-MAD score, fence test, votes, gap, surge % and the flag to rolling stats."""
    x, mean, std = F.col("value"), F.col("hist_mean"), F.col("hist_std")
    med, mad = F.col("hist_median"), F.col("hist_mad")
    q1, q3 = F.col("hist_q1"), F.col("hist_q3")
    z = F.when(std > cfg.min_spread, (x - mean) / std).otherwise(F.lit(0.0))
    m = F.when(mad > cfg.min_spread, F.lit(cfg.mad_scale) * (x - med) / mad).otherwise(F.lit(0.0))
    fence = x > q3 + F.lit(cfg.iqr_multiplier) * (q3 - q1)
    scored = stats.select("*", z.alias("z_score"), m.alias("mad_score"), fence.alias("iqr_flag"))
    votes = ((F.col("z_score") > cfg.z_threshold).cast("int")
             + (F.col("mad_score") > cfg.mad_threshold).cast("int")
             + F.col("iqr_flag").cast("int"))
    gap = x - med
    return scored.select(
        "*", votes.alias("votes"), gap.alias("gap"),
        (gap / F.greatest(med, F.lit(0.01)) * 100.0).alias("surge_pct"),
        ((votes >= 2) & (gap >= cfg.min_gap)).alias("flagged"))


def severity(gap: Column, pct: Column) -> Column:
    return (F.when((gap > 500) | (pct > 300), "Critical")
            .when((gap > 150) | (pct > 150), "High")
            .otherwise("Medium"))


def daily_resource_cost(silver: DataFrame) -> DataFrame:
    """The series the detector runs on: one row per (resource, day) with its net cost."""
    return silver.select("resource_id", "usage_date", F.col("net_cost_usd").alias("value"), "service_name")


def detect_anomalies(silver: DataFrame, cfg: DetectorConfig = DetectorConfig()) -> DataFrame:
    """Flagged (resource, day) points with method, score, severity, impact and explanation."""
    stats = rolling_stats(daily_resource_cost(silver), window=cfg.window, first=["service_name"])
    flagged = score_points(stats, cfg).filter("flagged")
    use_mad = F.col("mad_score") > cfg.mad_threshold
    method = F.when(use_mad, F.lit("Rolling Modified MAD")).otherwise(F.lit("Rolling Z-Score"))
    score = F.when(use_mad, F.col("mad_score")).otherwise(F.col("z_score"))
    shaped = flagged.select(
        "resource_id", "service_name", "usage_date", "value", "hist_median", "gap", "surge_pct",
        method.alias("detection_method"), score.alias("_score"),
        severity(F.col("gap"), F.col("surge_pct")).alias("severity"))
    per_day = Window.partitionBy("usage_date").orderBy("resource_id")
    explanation = F.format_string(
        "Daily cost surged to $%.2f (baseline: $%.2f), representing a +%.1f%% deviation (+$%.2f) "
        "flagged by %s (score: %.2f).",
        F.round("value", 2), F.round("hist_median", 2), F.round("surge_pct", 1), F.round("gap", 2),
        F.col("detection_method"), F.round("_score", 2))
    anomaly_id = F.concat(F.lit("ANOM-"), F.date_format("usage_date", "yyyyMMdd"), F.lit("-"),
                          F.format_string("%03d", F.row_number().over(per_day)))
    return shaped.select(
        anomaly_id.alias("anomaly_id"), "resource_id", "service_name", "usage_date",
        F.round("value", 2).alias("observed_value"), F.round("hist_median", 2).alias("expected_value"),
        F.round("_score", 2).alias("anomaly_score"), "detection_method", "severity",
        F.round("gap", 2).alias("financial_impact_usd"), explanation.alias("explanation"))


def anomaly_rollup(anomalies: DataFrame) -> DataFrame:
    """Counts and dollar impact by severity (all four levels), by method, and in total."""
    per_severity = anomalies.groupBy("severity").agg(
        F.count(F.lit(1)).alias("n"), F.sum("financial_impact_usd").alias("usd"))
    levels = anomalies.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(v) for v in SEVERITY_LEVELS])).alias("group_value"))
    by_sev = (levels.join(per_severity, levels.group_value == per_severity.severity, "left")
              .select(F.lit("severity").alias("group_type"), "group_value",
                      F.coalesce("n", F.lit(0)).cast("long").alias("anomaly_count"),
                      F.round(F.coalesce("usd", F.lit(0.0)), 2).alias("dollar_impact_usd")))
    by_method = anomalies.groupBy("detection_method").agg(
        F.count(F.lit(1)).cast("long").alias("anomaly_count"),
        F.round(F.sum("financial_impact_usd"), 2).alias("dollar_impact_usd")).select(
        F.lit("method").alias("group_type"), F.col("detection_method").alias("group_value"),
        "anomaly_count", "dollar_impact_usd")
    total = anomalies.agg(
        F.count(F.lit(1)).cast("long").alias("anomaly_count"),
        F.round(F.coalesce(F.sum("financial_impact_usd"), F.lit(0.0)), 2).alias("dollar_impact_usd")).select(
        F.lit("total").alias("group_type"), F.lit("all").alias("group_value"),
        "anomaly_count", "dollar_impact_usd")
    return by_sev.unionByName(by_method).unionByName(total)


def monthly_history(anomalies: DataFrame) -> DataFrame:
    """Anomalies and their dollar impact per resource and month, with the months affected so far."""
    so_far = Window.partitionBy("resource_id").orderBy("usage_month")
    return (anomalies.groupBy("resource_id", F.trunc("usage_date", "month").alias("usage_month"))
            .agg(F.count(F.lit(1)).alias("anomaly_count"),
                 F.round(F.sum("financial_impact_usd"), 2).alias("dollar_impact_usd"))
            .withColumn("months_affected", F.row_number().over(so_far).cast("long")))


def incident_detection(incidents: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Whether and when the detector caught each incident, and the dollar impact it saw.

    An anomaly counts for every incident of its resource that covers its day.  An incident that
    covers no day is never detected.
    """
    days = incidents.where("duration_days > 0").select("incident_id", "resource_id", F.explode(F.sequence(
        F.col("start_date"), F.date_add("start_date", F.col("duration_days") - 1))).alias("usage_date"))
    hits = days.join(anomalies, ["resource_id", "usage_date"]).groupBy("incident_id").agg(
        F.min("usage_date").alias("first_detected"), F.count(F.lit(1)).alias("detected_days"),
        F.sum("financial_impact_usd").alias("impact"))
    return incidents.join(hits, "incident_id", "left").select(
        "incident_id", "resource_id", "anomaly_type", "start_date",
        F.col("first_detected").isNotNull().alias("detected"), "first_detected",
        F.date_diff("first_detected", "start_date").alias("days_to_detect"),
        F.coalesce("detected_days", F.lit(0)).cast("long").alias("detected_days"),
        F.round(F.coalesce("impact", F.lit(0.0)), 2).alias("detected_impact_usd"))
