"""Serving helpers over report tables: search with paging, filtered pages, lookups, bundles.

Pages are ``orderBy(...).offset(o).limit(n)``: Spark plans that as a top-(o+n)
selection per partition, so a page never sorts or moves the whole table, and the
total count is a separate aggregate attached as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.operators.cost import RESOURCE_GROUP


def _page(rows: DataFrame, order: list[Column], offset: int, limit: int) -> DataFrame:
    return rows.orderBy(*order).offset(max(offset, 0)).limit(max(limit, 0))


def resource_search(resource_spend: DataFrame, page: int = 1, page_size: int = 10, search: str | None = None,
                    department: str | None = None) -> DataFrame:
    """One page of per-resource spend matching ``search`` / ``department`` plus paging totals."""
    rows = resource_spend
    if search:
        needle = search.lower()
        rows = rows.filter(F.lower("resource_id").contains(needle) | F.lower("resource_name").contains(needle))
    if department:
        rows = rows.filter(F.lower("department").contains(department.lower()))
    total = rows.select(F.count(F.lit(1))).scalar()
    pages = F.when(total == 0, F.lit(1)).otherwise(F.ceil(total / F.lit(page_size))).cast("int")
    order = [F.col("total_net_cost_usd").desc(), F.col("resource_id").asc(),
             *[F.col(c).asc() for c in RESOURCE_GROUP[1:]]]
    picked = _page(rows, order, (page - 1) * page_size, page_size)
    return picked.select(*RESOURCE_GROUP, "total_net_cost_usd", "avg_daily_cost_usd", "active_days",
                         F.lit(page).cast("int").alias("page"), F.lit(page_size).cast("int").alias("page_size"),
                         total.cast("long").alias("total_items"), pages.alias("total_pages"))


def anomaly_page(anomalies: DataFrame, severity: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    rows = anomalies
    if severity:
        rows = rows.filter(F.col("severity") == severity[:1].upper() + severity[1:].lower())
    total = rows.select(F.count(F.lit(1))).scalar()
    picked = _page(rows, [F.col("usage_date").desc(), F.col("resource_id").asc()], offset, limit)
    return picked.select("anomaly_id", "resource_id", "usage_date", "severity", "financial_impact_usd",
                         total.cast("long").alias("total_items"))


def recommendation_page(recs: DataFrame, category: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    rows = recs
    if category:
        rows = rows.filter(F.col("optimization_category") == category.lower())
    total = rows.select(F.count(F.lit(1))).scalar()
    picked = _page(rows, [F.col("estimated_monthly_saving_usd").desc(), F.col("affected_resource").asc()],
                   offset, limit)
    return picked.select("recommendation_id", "affected_resource", "optimization_category",
                         "estimated_monthly_saving_usd", total.cast("long").alias("total_items"))


def lookup_resource(dim_resource: DataFrame, fact_cost: DataFrame, resource_id: str) -> DataFrame:
    """One resource's attributes with its total net and active days; no row for an unknown id."""
    rid = resource_id.strip()
    spend = (fact_cost.filter(F.col("resource_id") == rid).groupBy("resource_id")
             .agg(F.sum("net_cost_usd").alias("total_net_cost_usd"),
                  F.countDistinct("usage_date").alias("active_days")))
    return (dim_resource.filter(F.col("resource_id") == rid).join(spend, "resource_id", "left")
            .select("resource_id", "resource_name", "resource_type", "department", "environment", "service_id",
                    "region_id", "provisioned_vcpu",
                    F.coalesce(F.col("total_net_cost_usd"), F.lit(0.0)).alias("total_net_cost_usd"),
                    F.coalesce(F.col("active_days"), F.lit(0)).cast("long").alias("active_days")))

