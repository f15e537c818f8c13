"""Data-quality profile of the raw export as delivered (no trim, no dedup).

Counts, null cells and the range and equation violations are conditional
aggregates of one pass over the scan; the three distinct counts are separate
single-column aggregations attached as scalar subqueries, which avoids expanding
every row once per distinct column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions.columns import kg


def dq_profile(raw: DataFrame) -> DataFrame:
    c = F.col
    null_cells = reduce(lambda a, b: a + b, [F.count_if(c(n).isNull()) for n in raw.columns])
    cost_gap = F.abs(c("list_cost_usd") - c("discount_amount_usd") - c("net_cost_usd"))
    carbon_gap = F.abs(c("scope2_location_based_gco2e") + c("scope3_embodied_gco2e") - c("total_carbon_gco2e"))
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        # Each distinct count is its own single-column aggregation (no row expansion
        # of the whole profile); they run as scalar subqueries over narrow scans.
        raw.select(F.countDistinct("record_id")).scalar().alias("unique_records"),
        raw.select(F.countDistinct("usage_date")).scalar().alias("unique_dates"),
        raw.select(F.countDistinct("resource_id")).scalar().alias("unique_resources"),
        F.min("usage_date").alias("min_date"), F.max("usage_date").alias("max_date"),
        null_cells.alias("total_null_cells"),
        F.count_if((c("avg_cpu_utilization_pct") < 0) | (c("avg_cpu_utilization_pct") > 100)).alias("cpu_out_of_bounds"),
        F.count_if((c("avg_memory_utilization_pct") < 0) | (c("avg_memory_utilization_pct") > 100)).alias("ram_out_of_bounds"),
        F.count_if(c("max_cpu_utilization_pct") < c("avg_cpu_utilization_pct")).alias("cpu_max_less_than_avg"),
        F.count_if(c("max_memory_utilization_pct") < c("avg_memory_utilization_pct")).alias("ram_max_less_than_avg"),
        F.count_if(c("net_cost_usd") < 0).alias("negative_costs"),
        F.count_if(c("energy_consumed_kwh") < 0).alias("negative_energy"),
        F.count_if(c("total_carbon_gco2e") < 0).alias("negative_carbon"),
        F.count_if(cost_gap > 0.001).alias("cost_equation_violations"),
        F.count_if(carbon_gap > 0.002).alias("carbon_equation_violations"),
        F.sum("net_cost_usd").alias("_net"), F.sum("energy_consumed_kwh").alias("_kwh"),
        F.sum("total_carbon_gco2e").alias("_g"), F.count_if(c("anomaly_flag")).alias("anomaly_count"))
    counts = ["unique_records", "unique_dates", "unique_resources", "total_null_cells", "cpu_out_of_bounds",
              "ram_out_of_bounds", "cpu_max_less_than_avg", "ram_max_less_than_avg", "negative_costs",
              "negative_energy", "negative_carbon", "cost_equation_violations", "carbon_equation_violations"]
    return agg.select(
        F.col("total_rows").cast("long"), F.lit(len(raw.columns)).cast("int").alias("total_columns"),
        *[F.col(n).cast("long") for n in counts[:3]], "min_date", "max_date",
        *[F.col(n).cast("long") for n in counts[3:]],
        F.round(F.coalesce("_net", F.lit(0.0)), 2).alias("total_net_spend_usd"),
        F.round(F.coalesce("_kwh", F.lit(0.0)), 2).alias("total_energy_kwh"),
        F.round(kg(F.coalesce("_g", F.lit(0.0))), 2).alias("total_carbon_kg_co2e"),
        F.col("anomaly_count").cast("long"),
        F.round(F.try_divide(F.col("anomaly_count") * 100.0, F.col("total_rows")), 3).alias("anomaly_rate_pct"))


DQ_GROUPINGS = ("anomaly_type", "optimization_category", "service_family", "region_name")


def dq_breakdowns(raw: DataFrame) -> DataFrame:
    """Rows, share of rows, net and carbon per value of four groupings (anomaly type: flagged rows only).

    The export is read once and reduced to the combinations of the four columns, from which
    each grouping and its total follow.
    """
    combinations = raw.groupBy("anomaly_flag", *DQ_GROUPINGS).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("net_cost_usd").alias("_n"), F.sum("total_carbon_gco2e").alias("_g"))
    values = F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("group_value")) for g in DQ_GROUPINGS])
    per_value = (combinations.select("anomaly_flag", "_rows", "_n", "_g", F.inline(values))
                 .where((F.col("grouping") != "anomaly_type") | F.col("anomaly_flag"))
                 .groupBy("grouping", "group_value")
                 .agg(F.sum("_rows").alias("row_count"), F.sum("_n").alias("_n"), F.sum("_g").alias("_g")))
    total = F.sum("row_count").over(Window.partitionBy("grouping"))
    return per_value.select(
        "grouping", "group_value", "row_count", F.round(F.col("row_count") * 100.0 / total, 2).alias("pct_of_rows"),
        F.round("_n", 2).alias("net_cost_usd"), F.round(kg(F.col("_g")), 2).alias("total_carbon_kg"))
