"""Month-end billing: invoices per export month, project statements, and pricing-plan what-ifs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions.lookup import small_side
from greenledger.operators import silver

SHARED_PROJECT = "prj-shared-platform"


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def invoices(raw: DataFrame) -> DataFrame:
    """What each month's exports add to the bill, per resource and usage month.

    A resource-day is billed at its latest export.  Within one export month that is the month's
    own latest row, because every later month exports later, so each month needs only its winner
    and the one before it.  The winners come from a ``max`` that combines before the shuffle; a
    day restated thousands of times leaves one row per export month.
    """
    priced = silver.derive(silver.trim_ids(raw.select(*silver.raw_inputs(["net_cost_usd"]))),
                           ["record_id", "export_time", "usage_date", "resource_id", "net_cost_usd"])
    winners = (priced.groupBy("resource_id", "usage_date", _month("export_time").alias("invoice_month"))
               .agg(F.max(F.struct("export_time", "record_id", "net_cost_usd")).alias("latest")))
    earlier = F.lag("latest").over(Window.partitionBy("resource_id", "usage_date").orderBy("invoice_month"))
    changes = winners.withColumn("earlier", earlier)
    known = F.col("earlier").isNotNull()
    added = F.coalesce("latest.net_cost_usd", F.lit(0.0)) - F.coalesce("earlier.net_cost_usd", F.lit(0.0))
    return (changes.groupBy("invoice_month", _month("usage_date").alias("usage_month"), "resource_id")
            .agg(F.count_if(~known).alias("new_days"), F.count_if(known).alias("corrected_days"),
                 F.round(F.sum(added), 4).alias("amount_usd")))


def project_statements(silver_rows: DataFrame, shared_project: str = SHARED_PROJECT) -> DataFrame:
    """Monthly cost and carbon per project, the shared project's spread in proportion to direct cost.

    Months in which the other projects cost nothing have no share to spread by, and no rows.
    """
    monthly = silver_rows.groupBy(_month("usage_date").alias("usage_month"), "project_id").agg(
        F.sum("net_cost_usd").alias("cost"), F.sum("total_carbon_gco2e").alias("carbon"))
    shared = F.col("project_id") == shared_project
    totals = monthly.groupBy("usage_month").agg(
        F.sum(F.when(~shared, F.col("cost"))).alias("direct_total"),
        F.coalesce(F.sum(F.when(shared, F.col("cost"))), F.lit(0.0)).alias("shared_total"),
        F.coalesce(F.sum(F.when(shared, F.col("carbon"))), F.lit(0.0)).alias("shared_carbon"))
    share = F.col("cost") / F.col("direct_total")
    own = monthly.where(~shared).join(totals.where("direct_total > 0"), "usage_month")
    spread = share * F.col("shared_total")
    return own.select(
        "usage_month", "project_id", F.round("cost", 2).alias("direct_cost_usd"),
        F.round(spread, 2).alias("shared_cost_usd"), F.round(F.col("cost") + spread, 2).alias("total_cost_usd"),
        F.round((F.col("carbon") + share * F.col("shared_carbon")) / 1000.0, 2).alias("total_carbon_kg"))


def commitment_plans(silver_rows: DataFrame, pricing_plans: DataFrame) -> DataFrame:
    """Each resource's cost under every pricing plan.

    A plan with a commitment is paid for every calendar day from the resource's first day to the last
    day of all usage, at the resource's average daily list cost, whether it ran or not.
    """
    resources = silver_rows.groupBy("resource_id").agg(
        F.min_by("pricing_tier", "usage_date").alias("current_tier"), F.sum("net_cost_usd").alias("current"),
        F.sum("list_cost_usd").alias("listed"), F.count(F.lit(1)).alias("days"), F.min("usage_date").alias("first"))
    last = silver_rows.agg(F.max("usage_date")).scalar()
    plans = small_side(pricing_plans).select(F.collect_list(F.struct(
        "pricing_plan_id", F.col("discount_percentage").alias("discount"),
        (F.col("commitment_duration_months") > 0).alias("committed")))).scalar()
    fanned = resources.select("*", (F.datediff(last, "first") + 1).alias("span"), F.explode(plans).alias("plan"))
    paid = F.when(F.col("plan.committed"), F.col("listed") / F.col("days") * F.col("span")).otherwise(F.col("listed"))
    cost = paid * (1.0 - F.col("plan.discount"))
    return fanned.select(
        "resource_id", "plan.pricing_plan_id", "current_tier", F.round("current", 2).alias("current_cost_usd"),
        F.round(cost, 2).alias("plan_cost_usd"), F.round(F.col("current") - cost, 2).alias("saving_usd"))
