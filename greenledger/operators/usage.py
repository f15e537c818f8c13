"""Utilisation analytics over silver rows: fleet load, per-family profile, load-vs-cost correlation.

Exact percentiles use ``percentile`` (linear interpolation).  Its state is a map
of distinct value -> count per group; utilisation is recorded with two decimals in
[0, 100], so that state holds at most 10,001 entries whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.functions.numbering import with_running_total

# Workload class -> (service family, load column) for the load-vs-cost correlation.
WORKLOAD_CLASSES = {
    "compute": ("Compute", "avg_cpu_utilization_pct"),
    "serverless": ("Serverless", "total_requests"),
    "analytics": ("Analytics", "usage_quantity"),
}
MIN_CORRELATION_ROWS = 10


def usage_overall(silver: DataFrame) -> DataFrame:
    """Fleet mean/p95 load of compute rows, compute hours, idle hours and idle cost."""
    compute = F.col("provisioned_vcpu") > 0
    idle = F.col("is_idle")

    def on_compute(c: str):
        return F.when(compute, F.col(c))

    agg = silver.agg(
        F.avg(on_compute("avg_cpu_utilization_pct")).alias("mc"),
        F.percentile(on_compute("max_cpu_utilization_pct"), 0.95).alias("pc"),
        F.avg(on_compute("avg_memory_utilization_pct")).alias("mr"),
        F.percentile(on_compute("max_memory_utilization_pct"), 0.95).alias("pr"),
        F.sum(on_compute("runtime_hours")).alias("ch"),
        F.sum(F.when(idle, F.col("runtime_hours"))).alias("ih"),
        F.sum(F.when(idle, F.col("net_cost_usd"))).alias("ic"))
    return agg.select(
        F.round("mc", 2).alias("overall_mean_cpu_pct"), F.round("pc", 2).alias("overall_p95_cpu_pct"),
        F.round("mr", 2).alias("overall_mean_ram_pct"), F.round("pr", 2).alias("overall_p95_ram_pct"),
        F.round(F.coalesce("ch", F.lit(0.0)), 1).alias("total_compute_hours"),
        F.round(F.coalesce("ih", F.lit(0.0)), 1).alias("total_idle_hours"),
        F.round(F.coalesce("ic", F.lit(0.0)), 2).alias("idle_cost_waste_usd"))


def usage_by_service(silver: DataFrame) -> DataFrame:
    """Per service family: load means and p95s, hours, storage GB-days, egress, requests, idle rows."""
    agg = silver.groupBy("service_family").agg(
        F.avg("avg_cpu_utilization_pct").alias("mc"),
        F.percentile("max_cpu_utilization_pct", 0.95).alias("pc"),
        F.avg("avg_memory_utilization_pct").alias("mr"),
        F.percentile("max_memory_utilization_pct", 0.95).alias("pr"),
        F.sum("runtime_hours").alias("h"), F.sum("provisioned_storage_gb").alias("s"),
        F.sum("network_egress_gb").alias("e"), F.sum("total_requests").alias("total_requests"),
        F.count_if(F.col("is_idle")).alias("idle_resources_count"))
    return agg.select(
        "service_family",
        F.round("mc", 2).alias("mean_cpu_pct"), F.round("pc", 2).alias("p95_cpu_pct"),
        F.round("mr", 2).alias("mean_ram_pct"), F.round("pr", 2).alias("p95_ram_pct"),
        F.round("h", 1).alias("total_compute_hours"), F.round("s", 1).alias("total_storage_gb"),
        F.round("e", 1).alias("total_network_egress_gb"),
        F.col("total_requests").cast("long"), F.col("idle_resources_count").cast("long"))


def workload_points(silver: DataFrame, classes=None) -> DataFrame:
    """(workload_type, x, y) per silver row of each class; rows with null x are dropped."""
    classes = WORKLOAD_CLASSES if classes is None else classes
    family = F.col("service_family")
    kind = F.lit(None).cast("string")
    x = F.lit(None).cast("double")
    for name, (fam, col) in classes.items():
        kind = F.when(family == fam, F.lit(name)).otherwise(kind)
        x = F.when(family == fam, F.col(col).cast("double")).otherwise(x)
    return (silver.select(kind.alias("workload_type"), x.alias("x"),
                          F.col("net_cost_usd").alias("y"))
            .filter(F.col("workload_type").isNotNull() & F.col("x").isNotNull()))


def _class_rank(pairs: DataFrame, value: str, name: str) -> DataFrame:
    """Average rank of every distinct ``value`` within its class, from counted pairs."""
    counts = pairs.groupBy("workload_type", value).agg(F.sum("n").alias("_n"))
    ranked = with_running_total(counts, ["workload_type", value], "_n", "_before")
    # Running totals run across classes in (workload_type, value) order; subtract each
    # class's own starting offset (its smallest running total).
    starts = ranked.groupBy("workload_type").agg(F.min("_before").alias("_start"))
    return (ranked.join(F.broadcast(starts), "workload_type")
            .select("workload_type", F.col(value),
                    (F.col("_before") - F.col("_start") + (F.col("_n") + 1) / 2.0).alias(name)))


def _weighted_corr(x: str, y: str) -> Column:
    """Pearson r of pairs that occur ``n`` times, null when either side is constant."""
    dx, dy, n = F.col(x) - F.col(f"mean_{x}"), F.col(y) - F.col(f"mean_{y}"), F.col("n")
    flat = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    return F.when(~flat, F.sum(n * dx * dy) / F.sqrt(F.sum(n * dx * dx)) / F.sqrt(F.sum(n * dy * dy)))


def usage_correlations(silver: DataFrame, classes=None, min_rows: int = MIN_CORRELATION_ROWS) -> DataFrame:
    """Pearson and Spearman correlation of load (x) with net cost (y) per workload class.

    Equal points are counted first, so a load or cost that many rows share meets its rank once.
    """
    pairs = (workload_points(silver, classes).groupBy("workload_type", "x", "y")
             .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    ranked = (pairs.join(_class_rank(pairs, "x", "rx"), ["workload_type", "x"])
              .join(_class_rank(pairs, "y", "ry"), ["workload_type", "y"]))
    rows = F.sum("n")
    # One row per class.
    means = pairs.groupBy("workload_type").agg(
        rows.alias("sample_rows"), (F.sum(F.col("n") * F.col("x")) / rows).alias("mean_x"),
        (F.sum(F.col("n") * F.col("y")) / rows).alias("mean_y"),
        ((rows + 1) / 2.0).alias("mean_rx"), ((rows + 1) / 2.0).alias("mean_ry"))
    return (ranked.join(F.broadcast(means.where(F.col("sample_rows") > min_rows)), "workload_type")
            .groupBy("workload_type", "sample_rows")
            .agg(F.round(_weighted_corr("x", "y"), 3).alias("pearson_correlation"),
                 F.round(_weighted_corr("rx", "ry"), 3).alias("spearman_correlation")))
