"""Integrity checks on sound tables and on tables broken for the test."""

import pytest
from pyspark.sql import functions as F

from greenledger.operators import checks
from greenledger.plans import warehouse


@pytest.fixture(scope="module")
def star(spark, small_tables_dir):
    """The gold tables and the cost mart without empty cells or clipped costs, so that every check passes."""
    tables = warehouse.warehouse_frames(spark, small_tables_dir, [*warehouse.GOLD_NAMES, "mart_cost_summary"])
    sound = {}
    for name, frame in tables.items():
        texts = [f.name for f in frame.schema if f.dataType.simpleString() == "string"]
        frame = frame.fillna("none", texts).fillna(0)
        if name == "fact_cost":
            frame = frame.withColumn("list_cost_usd", F.col("net_cost_usd") + F.col("discount_amount_usd"))
        if name == "fact_usage":
            frame = frame.withColumns({f"max_{load}_utilization_pct": F.greatest(
                f"avg_{load}_utilization_pct", f"max_{load}_utilization_pct") for load in ("cpu", "memory")})
        sound[name] = frame.checkpoint()
    return sound


def _failed(tables):
    rows = checks.integrity_checks(tables, tables["mart_cost_summary"]).collect()
    assert len(rows) == len({r.test_name for r in rows}) == 37
    return {r.test_name for r in rows if not r.passed}


def test_sound_tables_pass_every_check(star):
    assert _failed(star) == set()


def test_every_check_fails_on_what_it_looks_for(star):
    broken = dict(star)
    for name in warehouse.GOLD_NAMES:
        # A second copy of one row repeats its key; an emptied cell follows in the same copy.
        extra = star[name].limit(1)
        other = next(c for c in reversed(extra.columns) if c not in (checks.PRIMARY_KEYS[name], *checks.FOREIGN_KEYS)
                     and not c.endswith(("_usd", "_pct", "co2e")))
        kind = extra.schema[other].dataType
        extra = extra.withColumn(other, F.lit(None).cast(kind))
        if name in checks.USAGE_FACTS:
            extra = extra.withColumns({c: F.lit("-1").cast(extra.schema[c].dataType) for c in checks.FOREIGN_KEYS})
        if name == "fact_cost":
            extra = extra.withColumn("net_cost_usd", F.col("net_cost_usd") + 1.0)
        if name == "fact_carbon":
            extra = extra.withColumn("total_carbon_gco2e", F.col("total_carbon_gco2e") + 1.0)
        if name == "fact_usage":
            extra = extra.withColumn("avg_cpu_utilization_pct", F.lit(101.0))
        broken[name] = star[name].unionByName(extra)
    assert len(_failed(broken)) == 37


def test_verdict_counts_passed_checks(spark):
    rows = spark.createDataFrame([("a", True), ("b", False)], "test_name string, passed boolean")
    assert checks.check_summary(rows).first() == (False, 1, 2)
    assert checks.check_summary(rows.where("passed")).first() == (True, 1, 1)
