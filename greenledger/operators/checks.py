"""Integrity checks over the star schema and marts, each a (category, test_name, passed, details) row.

Everything a table has to satisfy by itself is measured in one aggregation over it; the
foreign keys of a fact are looked up together, as distinct (column, value) pairs.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_KEYS, table_kind

USAGE_FACTS = ("fact_usage", "fact_cost", "fact_carbon")

# Aggregates by name, and the checks (category, test name, passed, details) that read them.
Measures = tuple[dict[str, Column], list[tuple[str, str, Column, Column]]]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rows(stats: DataFrame, **columns: list[Column]) -> DataFrame:
    """One output row per check from the single row of ``stats``; each column lists its values."""
    named = zip(*[[value.alias(name) for value in values] for name, values in columns.items()], strict=True)
    return stats.select(F.inline(F.array(*[F.struct(*row) for row in named])))


def _verdicts(stats: DataFrame, checks: Iterable[tuple[str, str, Column, Column]]) -> DataFrame:
    category, test_name, passed, details = zip(*checks, strict=True)
    return _rows(stats, category=[F.lit(c) for c in category], test_name=[F.lit(t) for t in test_name],
                 passed=list(passed), details=list(details))


def _key(table: str, frame: DataFrame) -> Measures:
    key = PRIMARY_KEYS[table]
    # Counted apart, so that only the key is shuffled.
    distinct = frame.select(F.countDistinct(key)).scalar()
    return ({"n": F.count(F.lit(1)), "d": distinct, "z": F.count_if(F.col(key).isNull())},
            [("primary_key", f"pk_{table}", (F.col("z") == 0) & (F.col("d") == F.col("n")),
              F.format_string(f"{key}: %d rows, %d distinct, %d null", "n", "d", "z"))])


def _completeness(table: str, frame: DataFrame) -> Measures:
    empty_cells = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in frame.columns])
    return ({"cells": F.coalesce(F.sum(empty_cells), F.lit(0))},
            [("completeness", f"nulls_{table}", F.col("cells") == 0, F.format_string("%d null cells", "cells"))])


def _gap(name: str, gap: Column, tolerance: float) -> Measures:
    return ({"gap": F.coalesce(F.max(F.abs(gap)), F.lit(0.0))},
            [("invariant", name, F.col("gap") < tolerance, F.format_string("max gap %.6f", "gap"))])


def _invariants(table: str, frame: DataFrame) -> Measures:
    c = F.col
    if table == "fact_cost":
        return _gap("net_equals_list_minus_discount",
                    c("list_cost_usd") - c("discount_amount_usd") - c("net_cost_usd"), 0.001)
    if table == "fact_carbon":
        return _gap("carbon_total_equals_scopes",
                    c("scope2_location_based_gco2e") + c("scope3_embodied_gco2e") - c("total_carbon_gco2e"), 0.002)
    if table == "fact_usage":
        outside = [F.count_if((c(f"avg_{load}") < 0) | (c(f"avg_{load}") > 100) | (c(f"max_{load}") < c(f"avg_{load}")))
                   for load in ("cpu_utilization_pct", "memory_utilization_pct")]
        return ({"outside": outside[0] + outside[1]},
                [("invariant", "utilization_bounds", c("outside") == 0,
                  F.format_string("%d rows out of bounds", "outside"))])
    return {}, []


def _measure(gold: dict[str, DataFrame], tables: Iterable[str], *kinds) -> DataFrame:
    """The checks of all ``kinds``, with one aggregation per table."""
    rows = []
    for table in tables:
        found = [kind(table, gold[table]) for kind in kinds]
        stats = gold[table].agg(*[measure.alias(name) for measures, _ in found for name, measure in measures.items()])
        rows.append(_verdicts(stats, [check for _, checks in found for check in checks]))
    return _union(rows)


def check_primary_keys(gold: dict[str, DataFrame]) -> DataFrame:
    return _measure(gold, PRIMARY_KEYS, _key)


def check_nulls(gold: dict[str, DataFrame]) -> DataFrame:
    return _measure(gold, PRIMARY_KEYS, _completeness)


def check_invariants(gold: dict[str, DataFrame]) -> DataFrame:
    return _measure(gold, USAGE_FACTS, _invariants)


def _orphans(tables: dict[str, DataFrame], facts: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Foreign key values that their dimension lacks: fact, column, value, and the rows that use them."""
    def pairs(frame: DataFrame, names: dict[str, str]) -> DataFrame:
        return _rows(frame, column=[F.lit(c) for c in names], value=[F.col(n).cast("string") for n in names.values()])

    used = _union([pairs(tables[fact], {c: c for c in columns}).groupBy("column", "value")
                   .agg(F.count(F.lit(1)).alias("rows")).withColumn("fact", F.lit(fact)) for fact in facts])
    known = _union([pairs(tables[FOREIGN_KEYS[c]], {c: PRIMARY_KEYS[FOREIGN_KEYS[c]]}) for c in columns])
    return used.join(known, ["column", "value"], "left_anti")


def check_referential(gold: dict[str, DataFrame]) -> DataFrame:
    keys = [(fact, column) for fact in USAGE_FACTS for column in FOREIGN_KEYS]
    counts = _orphans(gold, USAGE_FACTS, FOREIGN_KEYS).agg(*[
        F.count_if((F.col("fact") == fact) & (F.col("column") == column)).alias(f"{fact}_{column}")
        for fact, column in keys])
    return _verdicts(counts, [
        ("referential", f"fk_{fact}_{column}", F.col(f"{fact}_{column}") == 0,
         F.format_string(f"{column} -> {FOREIGN_KEYS[column]}.{PRIMARY_KEYS[FOREIGN_KEYS[column]]}: %d orphan values",
                         f"{fact}_{column}")) for fact, column in keys])


def check_reconcile(mart_cost_summary: DataFrame, fact_cost: DataFrame, tolerance: float = 0.05) -> DataFrame:
    fact_total = fact_cost.select(F.coalesce(F.sum("net_cost_usd"), F.lit(0.0))).scalar()
    stats = mart_cost_summary.agg(F.coalesce(F.sum("total_net_cost_usd"), F.lit(0.0)).alias("m")).select(
        "m", fact_total.alias("f"))
    return _verdicts(stats, [("reconciliation", "mart_cost_summary_net_total",
                              F.abs(F.col("m") - F.col("f")) < tolerance,
                              F.format_string("mart %.2f vs fact %.2f", "m", "f"))])


def integrity_checks(gold: dict[str, DataFrame], mart_cost_summary: DataFrame) -> DataFrame:
    dimensions = [table for table in PRIMARY_KEYS if table not in USAGE_FACTS]
    return _union([_measure(gold, dimensions, _key, _completeness),
                   _measure(gold, USAGE_FACTS, _key, _completeness, _invariants),
                   check_referential(gold), check_reconcile(mart_cost_summary, gold["fact_cost"])])


def check_summary(checks: DataFrame) -> DataFrame:
    return checks.agg(F.coalesce(F.bool_and("passed"), F.lit(True)).alias("all_passed"),
                      F.count_if("passed").cast("long").alias("passed_count"),
                      F.count(F.lit(1)).cast("long").alias("total_count"))


def duplicate_keys(fact_cost: DataFrame) -> DataFrame:
    return (fact_cost.groupBy("resource_id", "usage_date").agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def date_range(fact_cost: DataFrame) -> DataFrame:
    return fact_cost.agg(F.min("usage_date").alias("min_date"), F.max("usage_date").alias("max_date"),
                         F.countDistinct("usage_date").alias("distinct_days"))


def checks_sql(tables: dict[str, DataFrame]) -> DataFrame:
    """The warehouse check suite: nulls, duplicates, negatives, prices, orphans, dates, anomaly count."""
    def zero(stats: DataFrame, names: dict[str, str]) -> DataFrame:
        """A check for each named count, passed when it is zero."""
        return _rows(stats, check_name=[F.lit(n) for n in names], passed=[F.col(m) == 0 for m in names.values()],
                     metric=[F.col(m).cast("double") for m in names.values()])

    c, cost = F.col, tables["fact_cost"]
    rows = []
    for table in (*USAGE_FACTS, "fact_anomaly"):
        keys = [PRIMARY_KEYS[table], "date_key", "resource_id", "usage_date"]
        measures = {"nulls": F.count_if(reduce(lambda a, b: a | b, [c(k).isNull() for k in keys]))}
        names = {f"nulls_{table}_keys": "nulls"}
        if table == "fact_cost":
            amounts = ("list_cost_usd", "discount_amount_usd", "net_cost_usd")
            gap = F.abs(c("list_cost_usd") - c("discount_amount_usd") - c("net_cost_usd"))
            measures |= {"negative": F.count_if(reduce(lambda a, b: a | b, [c(a) < 0 for a in amounts])),
                         "prices": F.count_if(~(gap <= 0.01))}
            names |= {"non_negative_costs": "negative", "price_consistency": "prices"}
        rows.append(zero(tables[table].agg(*[m.alias(n) for n, m in measures.items()]), names))
    rows.append(zero(duplicate_keys(cost).agg(F.count(F.lit(1)).alias("m")), {"duplicate_resource_day": "m"}))
    orphans = {"orphans_resource": "resource_id", "orphans_service": "service_id", "orphans_region": "region_id",
               "orphans_date": "date_key"}
    missing = _orphans(tables, ["fact_cost"], list(orphans.values())).agg(*[
        F.coalesce(F.sum(F.when(c("column") == column, c("rows"))), F.lit(0)).alias(column)
        for column in orphans.values()])
    rows.append(zero(missing, orphans))
    rows.append(date_range(cost).select(
        F.lit("date_range").alias("check_name"),
        F.coalesce((c("min_date") <= c("max_date")) & (c("distinct_days") > 0), F.lit(False)).alias("passed"),
        c("distinct_days").cast("double").alias("metric")))
    mart_sum = tables["mart_anomalies"].select(F.coalesce(F.sum("incident_days_count"), F.lit(0))).scalar()
    anomalies = tables["fact_anomaly"].agg(F.count(F.lit(1)).alias("n")).select((c("n") - mart_sum).alias("m"))
    rows.append(zero(anomalies, {"anomaly_count_vs_mart": "m"}))
    return _union(rows)


def table_summary(counts: DataFrame) -> DataFrame:
    """(table_name, row_count) -> with table type and key or grain columns."""
    kinds = F.create_map(*[x for name in TABLE_KEYS for x in (F.lit(name), F.lit(table_kind(name)))])
    keys = F.create_map(*[x for name, cols in TABLE_KEYS.items() for x in (F.lit(name), F.lit(", ".join(cols)))])
    return counts.select("table_name", kinds[F.col("table_name")].alias("table_type"), "row_count",
                         keys[F.col("table_name")].alias("key_or_grain"))
