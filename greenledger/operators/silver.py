"""Silver layer: trimmed ids, one row per (usage day, resource), bounded and consistent values.

Deduplication keeps, per natural key, the row with the latest ``export_time``
(ties: greatest ``record_id``).  It is written as one aggregation of ``max`` over a
struct that starts with (export_time, record_id): the partial aggregate runs
map-side, so a key restated millions of times (a shared gateway resource) is
reduced inside each input partition before anything is shuffled, instead of
being collected into one window task.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.functions.columns import clamp, date_key, null_safe_max, ratio_or_zero
from greenledger.schemas import raw_columns

ID_COLUMNS = ("project_id", "service_id", "resource_id", "region_id")
NATURAL_KEY = ("usage_date", "resource_id")
OFTEN = 10_000
# Repeated keys are known by an 8-byte hash each when every task gets them; more than this aren't sent.
MOST_REPEATED = 4_000_000


def trim_ids(raw: DataFrame) -> DataFrame:
    """Raw rows with the four id columns trimmed and usage_date parsed to a date."""
    cols = []
    for name in raw.columns:
        if name in ID_COLUMNS:
            cols.append(F.trim(F.col(name)).alias(name))
        elif name == "usage_date":
            cols.append(F.to_date(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (usage_date, resource_id): latest export_time, then greatest record_id."""
    rest = [c for c in rows.columns if c not in ("export_time", "record_id", *NATURAL_KEY)]
    ordered = F.struct("export_time", "record_id", *rest)
    winners = rows.groupBy(*NATURAL_KEY).agg(F.max(ordered).alias("_w"))
    return winners.select(*NATURAL_KEY, "_w.*")


def latest_in_order(rows: DataFrame) -> DataFrame:
    """``latest_per_key``, range-partitioned and sorted by the natural key, for tables kept by day.

    Whole rows are shuffled once, to their place in the order, and reduced there.  Keys with more
    than ``OFTEN`` rows are reduced before, so none of them fills a task.
    """
    often = (rows.groupBy(*[F.col(k).alias(f"_{k}") for k in NATURAL_KEY]).agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > OFTEN).drop("_rows").persist())
    if not often.isEmpty():
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in NATURAL_KEY])
        rest = rows.join(F.broadcast(often), same, "left_anti")
        rows = rest.unionByName(latest_per_key(rows.join(F.broadcast(often), same, "left_semi")))
    return latest_per_key(rows.repartitionByRange(*NATURAL_KEY)).sortWithinPartitions(*NATURAL_KEY)


def latest_in_place(rows: DataFrame) -> DataFrame:
    """``latest_per_key`` that shuffles only rows whose key may occur more than once.

    All others stay where they were read, where a resource has many days, so totals per resource
    shrink before they are shuffled.  Keys are told apart by hash; two keys that share one are reduced
    as if repeated, which changes nothing.
    """
    key = F.xxhash64(*NATURAL_KEY)
    repeated = (rows.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1).select("_key").persist())
    if repeated.count() > MOST_REPEATED:
        return latest_per_key(rows)
    same = key == F.col("_key")
    single = rows.join(F.broadcast(repeated), same, "left_anti")
    return single.unionByName(latest_per_key(rows.join(F.broadcast(repeated), same, "left_semi")))


SILVER_COLUMNS = [*raw_columns(), "date_key", "cost_per_vcpu_hour", "emissions_per_dollar_usd"]

# Raw inputs of each silver column that is computed rather than passed through.
_INPUTS = {
    "max_cpu_utilization_pct": ("avg_cpu_utilization_pct", "max_cpu_utilization_pct"),
    "max_memory_utilization_pct": ("avg_memory_utilization_pct", "max_memory_utilization_pct"),
    "net_cost_usd": ("list_cost_usd", "discount_amount_usd"),
    "total_carbon_gco2e": ("scope2_location_based_gco2e", "scope3_embodied_gco2e"),
    "date_key": ("usage_date",),
    "cost_per_vcpu_hour": ("list_cost_usd", "discount_amount_usd", "provisioned_vcpu", "runtime_hours"),
    "emissions_per_dollar_usd": ("list_cost_usd", "discount_amount_usd",
                                 "scope2_location_based_gco2e", "scope3_embodied_gco2e"),
}


def raw_inputs(columns: Iterable[str] | None) -> list[str]:
    """Raw columns needed to produce the given silver columns (plus the dedup keys)."""
    wanted = SILVER_COLUMNS if columns is None else list(columns)
    needed = {"record_id", "export_time", *NATURAL_KEY}
    for name in wanted:
        if name not in SILVER_COLUMNS:
            raise ValueError(f"not a silver column: {name}")
        needed.update(_INPUTS.get(name, (name,)) if name in _INPUTS else (name,))
    return [c for c in raw_columns() if c in needed]


def derive(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply the silver value rules to deduplicated rows; return ``columns`` in silver order."""
    wanted = SILVER_COLUMNS if columns is None else [c for c in SILVER_COLUMNS if c in set(columns)]
    c = F.col
    have = set(rows.columns)
    expr: dict[str, Column] = {name: c(name) for name in have}
    if "avg_cpu_utilization_pct" in have:
        expr["avg_cpu_utilization_pct"] = clamp(c("avg_cpu_utilization_pct"), 0, 100)
        if "max_cpu_utilization_pct" in have:
            expr["max_cpu_utilization_pct"] = null_safe_max(
                expr["avg_cpu_utilization_pct"], clamp(c("max_cpu_utilization_pct"), 0, 100))
    if "avg_memory_utilization_pct" in have:
        expr["avg_memory_utilization_pct"] = clamp(c("avg_memory_utilization_pct"), 0, 100)
        if "max_memory_utilization_pct" in have:
            expr["max_memory_utilization_pct"] = null_safe_max(
                expr["avg_memory_utilization_pct"], clamp(c("max_memory_utilization_pct"), 0, 100))
    if {"list_cost_usd", "discount_amount_usd"} <= have:
        expr["list_cost_usd"] = F.round(c("list_cost_usd"), 4)
        expr["discount_amount_usd"] = F.round(c("discount_amount_usd"), 4)
        expr["net_cost_usd"] = F.round(
            F.greatest(F.lit(0.0), expr["list_cost_usd"] - expr["discount_amount_usd"]), 4)
    if {"scope2_location_based_gco2e", "scope3_embodied_gco2e"} <= have:
        expr["scope2_location_based_gco2e"] = F.round(c("scope2_location_based_gco2e"), 3)
        expr["scope3_embodied_gco2e"] = F.round(c("scope3_embodied_gco2e"), 3)
        expr["total_carbon_gco2e"] = F.round(
            expr["scope2_location_based_gco2e"] + expr["scope3_embodied_gco2e"], 3)
    staged = rows.select(*[e.alias(n) for n, e in expr.items()])
    net = c("net_cost_usd")
    out: dict[str, Column] = {}
    for name in wanted:
        if name == "date_key":
            out[name] = date_key(c("usage_date"))
        elif name == "cost_per_vcpu_hour":
            vcpu, runtime = c("provisioned_vcpu"), c("runtime_hours")
            out[name] = F.round(ratio_or_zero(net, vcpu * runtime, (vcpu > 0) & (runtime > 0)), 4)
        elif name == "emissions_per_dollar_usd":
            out[name] = F.round(ratio_or_zero(c("total_carbon_gco2e"), net, net > 0), 2)
        else:
            out[name] = c(name)
    return staged.select(*[e.alias(n) for n, e in out.items()])


def clean(raw: DataFrame, columns: Iterable[str] | None = None, in_order: bool = False,
          in_place: bool = False) -> DataFrame:
    """Raw (or bronze) export rows -> silver rows, one per (usage_date, trimmed resource_id).

    ``columns`` limits the output to the silver columns a caller needs; only their
    raw inputs are read and carried through the deduplication shuffle.  With ``in_order``
    they are range-partitioned and sorted by day and resource; with ``in_place`` most stay where they
    are read.
    """
    pruned = trim_ids(raw.select(*raw_inputs(columns)))
    latest = latest_in_order if in_order else latest_in_place if in_place else latest_per_key
    return derive(latest(pruned), columns)


def dedup_report(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Raw rows, silver rows, dropped rows and keys that had more than one raw row."""
    keyed = trim_ids(raw.select(*NATURAL_KEY)).groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_key = keyed.agg(F.sum("n").alias("raw_rows"),
                        F.count_if(F.col("n") > 1).alias("keys_with_duplicates"))
    silver_rows = silver.select(F.count(F.lit(1))).scalar()
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long")
    return per_key.select(
        raw_rows.alias("raw_rows"), silver_rows.cast("long").alias("silver_rows"),
        (raw_rows - silver_rows).cast("long").alias("dropped_rows"),
        F.col("keys_with_duplicates").cast("long"))
