"""Gold layer: the star schema (five dimensions, four facts) built from silver rows.

Fact ids are positions in (date_key, resource_id) order.  They come from the
distributed numbering in :mod:`greenledger.functions.numbering`, computed once on
silver and shared by the usage, cost and carbon facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.functions.columns import date_key, is_month_end, padded_id, weekday_monday0
from greenledger.functions.lookup import small_side
from greenledger.functions.numbering import mark_places, number_marked, with_row_number
from greenledger.schemas import columns, GOLD_DDL

UNKNOWN = "Unknown"
DEFAULT_CAUSE = "Unidentified anomalous operational surge."

FACT_ORDER = ("date_key", "resource_id")


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per distinct usage day with calendar attributes (Monday = 0, ISO week)."""
    d = F.col("usage_date")
    days = silver.select("usage_date").distinct()
    return days.select(
        date_key(d).alias("date_key"),
        F.date_format(d, "yyyy-MM-dd").alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        weekday_monday0(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (weekday_monday0(d) >= 5).alias("is_weekend"),
        is_month_end(d).alias("is_month_end"),
    )


def dim_provider(silver: DataFrame) -> DataFrame:
    """One row per distinct cloud provider; the export says nothing of a provider but its name."""
    p = F.col("cloud_provider")
    return silver.select(p).distinct().select(
        p.alias("provider_id"), F.initcap(p).alias("provider_name"),
        F.lit("Public cloud").alias("cloud_category"), F.lit("Not recorded").alias("headquarters"))


def dim_region(silver: DataFrame, region_catalog: DataFrame) -> DataFrame:
    """Distinct region attributes of silver, with country/continent/tier from the catalogue."""
    keys = ["region_id", "region_name", "pue_factor", "grid_carbon_intensity_gco2_per_kwh"]
    catalog = small_side(region_catalog.select("region_id", "country", "continent", "renewable_tier"))
    return (silver.select(*keys).distinct()
            .join(catalog, "region_id", "left")
            .select(*keys, *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c)
                             for c in ("country", "continent", "renewable_tier")]))


def dim_service(silver: DataFrame, family_pricing: DataFrame) -> DataFrame:
    """Distinct service attributes of silver with the family's pricing model (null if unknown)."""
    keys = ["service_id", "service_name", "service_family", "pricing_unit"]
    return (silver.select(*keys).distinct()
            .join(small_side(family_pricing), "service_family", "left")
            .select(*keys, "pricing_model"))


def dim_resource(silver: DataFrame) -> DataFrame:
    """One row per resource with the attributes of its earliest silver row."""
    cols = columns(GOLD_DDL["dim_resource"])
    attrs = [c for c in cols if c != "resource_id"]
    first = silver.groupBy("resource_id").agg(
        F.min_by(F.struct(*attrs), F.col("usage_date")).alias("_first"))
    return first.select("resource_id", *[F.col("_first." + c).alias(c) for c in attrs])


def number_silver(silver: DataFrame) -> DataFrame:
    """Silver rows with ``fact_no``: 1-based position in (date_key, resource_id) order."""
    return with_row_number(silver, FACT_ORDER, "fact_no")


def keep_in_order(silver: DataFrame) -> DataFrame:
    """Persisted silver rows for ``number_kept``; they must come range-partitioned and sorted by day and resource."""
    return mark_places(silver).persist()


def number_kept(silver: DataFrame) -> DataFrame:
    """``number_silver`` for rows of ``keep_in_order``, which stay where they are."""
    return number_marked(silver, "fact_no")


def number_by_day(silver: DataFrame, *facts: str) -> DataFrame:
    """``number_silver`` with the columns that ``facts`` read and few days in each task."""
    rows = silver.select(*silver_needs(*facts))
    return number_kept(keep_in_order(rows.repartitionByRange(*FACT_ORDER).sortWithinPartitions(*FACT_ORDER)))


def leave_unnumbered(silver: DataFrame) -> DataFrame:
    """Silver rows with a null ``fact_no``, for facts whose ids nobody reads."""
    return silver.withColumn("fact_no", F.lit(None).cast("long"))


def fact_usage(numbered: DataFrame) -> DataFrame:
    cols = columns(GOLD_DDL["fact_usage"])
    return numbered.select(
        padded_id("f_usg_", F.col("fact_no"), 6).alias("usage_fact_id"),
        *[F.col("cloud_provider").alias(c) if c == "provider_id" else F.col(c) for c in cols[1:]])


def fact_cost(numbered: DataFrame) -> DataFrame:
    cols = columns(GOLD_DDL["fact_cost"])
    rate = F.when(F.col("runtime_hours") > 0, F.col("net_cost_usd") / F.col("runtime_hours")).otherwise(0.0)
    out = []
    for c in cols[1:]:
        if c == "provider_id":
            out.append(F.col("cloud_provider").alias(c))
        elif c == "effective_hourly_rate":
            out.append(rate.alias(c))
        else:
            out.append(F.col(c))
    return numbered.select(padded_id("f_cst_", F.col("fact_no"), 6).alias("cost_fact_id"), *out)


def fact_carbon(numbered: DataFrame) -> DataFrame:
    cols = columns(GOLD_DDL["fact_carbon"])
    return numbered.select(
        padded_id("f_crb_", F.col("fact_no"), 6).alias("carbon_fact_id"),
        *[F.col("cloud_provider").alias(c) if c == "provider_id" else F.col(c) for c in cols[1:]])


def normal_day_medians(silver: DataFrame) -> DataFrame:
    """Per resource: median net cost over its days without an anomaly label."""
    return (silver.filter(~F.col("anomaly_flag"))
            .groupBy("resource_id")
            .agg(F.percentile(F.col("net_cost_usd"), 0.5).alias("_base")))


def fact_anomaly(silver: DataFrame, anomaly_causes: DataFrame) -> DataFrame:
    """Labelled anomaly rows with deviation from the normal-day median, severity and cause."""
    flagged = silver.filter(F.col("anomaly_flag"))
    base = F.coalesce(F.col("_base"), F.col("net_cost_usd") / 2.0)
    deviation = F.round(F.col("net_cost_usd") - F.col("_b"), 4)
    pct = F.round(F.col("deviation_usd") / F.greatest(F.col("_b"), F.lit(0.01)) * 100.0, 2)
    severity = (F.when((F.col("deviation_usd") > 500) | (F.col("deviation_pct") > 300), "Critical")
                .when((F.col("deviation_usd") > 150) | (F.col("deviation_pct") > 150), "High")
                .otherwise("Medium"))
    scored = (flagged.join(normal_day_medians(silver), "resource_id", "left")
              .withColumn("_b", base)
              .withColumn("deviation_usd", deviation)
              .withColumn("deviation_pct", pct)
              .withColumn("severity", severity)
              .join(small_side(anomaly_causes), "anomaly_type", "left"))
    numbered = with_row_number(scored, FACT_ORDER, "fact_no")
    return numbered.select(
        padded_id("f_anm_", F.col("fact_no"), 4).alias("anomaly_fact_id"),
        "date_key", "usage_date", "resource_id", "service_id", "region_id",
        F.col("cloud_provider").alias("provider_id"), "anomaly_type",
        F.col("net_cost_usd").alias("actual_cost_usd"),
        F.round(F.col("_b"), 4).alias("expected_cost_usd"),
        "deviation_usd", "deviation_pct", "severity",
        F.coalesce(F.col("root_cause_description"), F.lit(DEFAULT_CAUSE)).alias("root_cause_description"),
    )


# Silver columns each gold table needs (used to prune the silver build).
SILVER_NEEDS = {
    "dim_date": ["usage_date"],
    "dim_provider": ["cloud_provider"],
    "dim_region": ["region_id", "region_name", "pue_factor", "grid_carbon_intensity_gco2_per_kwh"],
    "dim_service": ["service_id", "service_name", "service_family", "pricing_unit"],
    "dim_resource": ["usage_date", *columns(GOLD_DDL["dim_resource"])],
    "fact_usage": ["cloud_provider", *[c for c in columns(GOLD_DDL["fact_usage"])[1:] if c != "provider_id"]],
    "fact_cost": ["cloud_provider", *[c for c in columns(GOLD_DDL["fact_cost"])[1:]
                                      if c not in ("provider_id", "effective_hourly_rate")], "runtime_hours"],
    "fact_carbon": ["cloud_provider", *[c for c in columns(GOLD_DDL["fact_carbon"])[1:] if c != "provider_id"]],
    "fact_anomaly": ["date_key", "usage_date", "resource_id", "service_id", "region_id", "cloud_provider",
                     "anomaly_type", "anomaly_flag", "net_cost_usd"],
}


def silver_needs(*tables: str) -> list[str]:
    need: list[str] = []
    for t in tables:
        for c in SILVER_NEEDS[t]:
            if c not in need:
                need.append(c)
    return need
