"""Spend analytics over silver rows: totals, breakdowns, top resources, daily trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions.columns import pct_change

BREAKDOWN_DIMENSIONS = ("cloud_provider", "service_family", "region_name", "department", "environment")
RESOURCE_GROUP = ("resource_id", "resource_name", "service_name", "department", "environment", "region_name")


def cost_totals(silver: DataFrame) -> DataFrame:
    """One row: list, discount and net sums, net per distinct day, discount share of list."""
    agg = silver.agg(F.sum("list_cost_usd").alias("l"), F.sum("discount_amount_usd").alias("d"),
                     F.sum("net_cost_usd").alias("n"), F.countDistinct("usage_date").alias("days"))
    l, d, n = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("l", "d", "n"))
    return agg.select(
        F.round(l, 2).alias("total_list_cost_usd"),
        F.round(d, 2).alias("total_discount_usd"),
        F.round(n, 2).alias("total_net_cost_usd"),
        F.round(n / F.greatest(F.col("days"), F.lit(1)), 2).alias("avg_daily_net_cost_usd"),
        F.round(d / F.greatest(l, F.lit(1.0)) * 100.0, 2).alias("discount_pct"))


def cost_breakdown(silver: DataFrame, dimensions=BREAKDOWN_DIMENSIONS) -> DataFrame:
    """Spend per value of each dimension, with share of total net and distinct resources.

    Rows are first reduced to one per (dimension values..., resource) so the five
    breakdowns fan out from a much smaller table; ``stack`` then emits one row per
    dimension for each reduced row, and a single aggregation produces all five.
    """
    reduced = silver.groupBy(*dimensions, "resource_id").agg(
        F.sum("list_cost_usd").alias("l"), F.sum("discount_amount_usd").alias("d"),
        F.sum("net_cost_usd").alias("n"))
    pairs = ", ".join(f"'{dim}', CAST({dim} AS STRING)" for dim in dimensions)
    stacked = reduced.selectExpr(f"stack({len(dimensions)}, {pairs}) AS (dimension, dimension_value)",
                                 "resource_id", "l", "d", "n")
    per_value = stacked.groupBy("dimension", "dimension_value").agg(
        F.sum("l").alias("l"), F.sum("d").alias("d"), F.sum("n").alias("n"),
        F.countDistinct("resource_id").alias("resource_count"))
    total = F.sum("n").over(Window.partitionBy("dimension"))
    share = F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col("n") / total * 100.0)
    return per_value.select(
        "dimension", "dimension_value",
        F.round("l", 2).alias("list_cost_usd"), F.round("d", 2).alias("discount_usd"),
        F.round("n", 2).alias("net_cost_usd"), F.round(share, 2).alias("share_pct"),
        "resource_count")


def resource_spend(silver: DataFrame) -> DataFrame:
    """Per resource group: total and mean daily net, distinct active days (not rounded)."""
    return silver.groupBy(*RESOURCE_GROUP).agg(
        F.sum("net_cost_usd").alias("total_net_cost_usd"),
        F.avg("net_cost_usd").alias("avg_daily_cost_usd"),
        F.countDistinct("usage_date").alias("active_days"))


def top_resources(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` resource groups with the largest net spend, ranked 1..n."""
    spend = resource_spend(silver)
    order = [F.col("total_net_cost_usd").desc(), *[F.col(c).asc() for c in RESOURCE_GROUP]]
    top = spend.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *RESOURCE_GROUP,
                      F.round("total_net_cost_usd", 2).alias("total_net_cost_usd"),
                      F.round("avg_daily_cost_usd", 2).alias("avg_daily_cost_usd"), "active_days")


def cost_daily_trend(silver: DataFrame) -> DataFrame:
    """Daily net with 7/30-row moving averages and change versus 1 and 30 rows earlier."""
    days = silver.groupBy("usage_date").agg(F.sum("net_cost_usd").alias("x"))
    w = Window.orderBy("usage_date")
    x = F.col("x")
    return days.select(
        "usage_date", F.round(x, 2).alias("net_cost_usd"),
        F.round(F.avg(x).over(w.rowsBetween(-6, 0)), 2).alias("rolling_7d_avg"),
        F.round(F.avg(x).over(w.rowsBetween(-29, 0)), 2).alias("rolling_30d_avg"),
        F.round(pct_change(x, F.lag(x, 1).over(w)), 2).alias("dod_change_pct"),
        F.round(pct_change(x, F.lag(x, 30).over(w)), 2).alias("mom_change_pct"))


def pricing_consistency(silver: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Whether every row's net equals list minus discount within ``tolerance``."""
    gap = F.abs(F.col("list_cost_usd") - F.col("discount_amount_usd") - F.col("net_cost_usd"))
    bad = silver.agg(F.count_if(~(gap <= tolerance)).alias("violating_rows"))
    return bad.select((F.col("violating_rows") == 0).alias("consistent"),
                      F.col("violating_rows").cast("long"))


def cost_by_family(fact_cost: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Record count and net rounded to cents per service family (cost fact joined to services)."""
    joined = fact_cost.join(dim_service, "service_id", "inner")
    return joined.groupBy("service_family").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.round(F.sum("net_cost_usd"), 2).alias("total_net_cost_usd"))


def change_drivers(silver: DataFrame, resources: DataFrame) -> DataFrame:
    """Why spend changed from one month to the next, per department and service.

    A resource's change is spend that started or stopped with it or, if it ran in both months,
    the effect of its usage at the old rate and what remains as the effect of the rate.
    ``resources`` names each resource's department and service.  The first month has no rows.
    """
    monthly = silver.groupBy("resource_id", F.trunc("usage_date", "month").alias("month")).agg(
        F.sum("net_cost_usd").alias("cost"), F.coalesce(F.sum("usage_quantity"), F.lit(0.0)).alias("quantity"))
    # One row per calendar month.
    follows = monthly.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))
    later = follows.where("next is not null").select(F.col("next").alias("month"))
    nothing = F.lit(None).cast("double")
    both = monthly.join(later, "month").select(
        "resource_id", F.col("month").alias("usage_month"), "cost", "quantity",
        nothing.alias("old_cost"), nothing.alias("old_quantity"),
    ).unionByName(monthly.join(follows.where("next is not null"), "month").select(
        "resource_id", F.col("next").alias("usage_month"), nothing.alias("cost"), nothing.alias("quantity"),
        F.col("cost").alias("old_cost"), F.col("quantity").alias("old_quantity")))
    pairs = both.groupBy("resource_id", "usage_month").agg(
        *[F.max(c).alias(c) for c in ("cost", "quantity", "old_cost", "old_quantity")])
    started, stopped = F.col("old_cost").isNull(), F.col("cost").isNull()
    volume = F.coalesce(F.try_divide("quantity", "old_quantity") - 1, F.lit(0.0)) * F.col("old_cost")
    effects = pairs.withColumns({
        "started_usd": F.when(started, F.col("cost")),
        "stopped_usd": F.when(stopped, -F.col("old_cost")),
        "volume_usd": F.when(~started & ~stopped, volume),
        "rate_usd": F.when(~started & ~stopped, F.col("cost") - F.col("old_cost") - volume),
    }).join(resources.select("resource_id", "department", "service_id"), "resource_id")
    sums = {"old_cost": "previous_cost_usd", "started_usd": "started_usd", "stopped_usd": "stopped_usd",
            "volume_usd": "volume_usd", "rate_usd": "rate_usd", "cost": "cost_usd"}
    return effects.groupBy("usage_month", "department", "service_id").agg(
        *[F.round(F.coalesce(F.sum(c), F.lit(0.0)), 2).alias(name) for c, name in sums.items()])
