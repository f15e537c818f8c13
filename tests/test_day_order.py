"""Silver rows and facts in day order: the right rows, at their place after one shuffle."""

import pytest
from pyspark.sql import functions as F

from greenledger.operators import silver
from greenledger.plans import layers, warehouse
from greenledger.sources.tables import Tables


def overlapping_days(rows, part):
    """Neighbouring parts, in day order, that share more than the day where one ends and the next begins."""
    spans = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).agg(
        F.min("usage_date"), F.max("usage_date")).select("min(usage_date)", "max(usage_date)").collect())
    return [(a, b) for a, b in zip(spans, spans[1:]) if b[0] < a[1]]


def test_ordered_silver_holds_the_latest_rows_of_rare_and_frequent_keys(spark, monkeypatch):
    monkeypatch.setattr(silver, "OFTEN", 3)
    rows = spark.createDataFrame(
        [(f"r{n}", day, resource, n % 7, n) for n in range(60) for day, resource in
         [("2026-01-01", "often"), (None, "often"), ("2026-01-02", None), (f"2026-02-{n % 28 + 1:02}", f"rare{n}")]],
        "record_id string, usage_date string, resource_id string, export_time int, net_cost_usd int")
    found, wanted = silver.latest_in_order(rows), silver.latest_per_key(rows)
    assert found.count() == wanted.count() == 63
    assert wanted.exceptAll(found.select(wanted.columns)).isEmpty()
    assert not overlapping_days(found.where("usage_date is not null"), F.spark_partition_id())


def test_whole_rows_are_shuffled_once(spark, small_tables_dir):
    rows = silver.clean(Tables(spark, small_tables_dir).usage_export(), in_order=True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning") == 1


def test_facts_are_written_and_loaded_without_a_shuffle(spark, small_tables_dir, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(warehouse, "write_days", lambda df, name, path, write=warehouse.write_days: (
        written.append((name, df._jdf.queryExecution().executedPlan().toString())), write(df, name, path)))
    warehouse.write_layer_tables(spark, small_tables_dir, str(tmp_path / "layers"))
    status = warehouse.load_warehouse(spark, str(tmp_path / "layers"), str(tmp_path / "warehouse"))
    assert status.where("status != 'loaded'").isEmpty()
    plans = [plan.split("InMemoryRelation")[0] for name, plan in written if name in ("fact_usage", "fact_cost", "fact_carbon")]
    assert len(plans) == 6 and not any("rangepartitioning" in plan for plan in plans)


@pytest.mark.parametrize("most", [silver.MOST_REPEATED, 2])
def test_silver_left_in_place_holds_the_latest_row_of_each_key(spark, monkeypatch, most):
    monkeypatch.setattr(silver, "MOST_REPEATED", most)
    rows = spark.createDataFrame(
        [(f"r{n}", day, resource, n % 7, n) for n in range(20) for day, resource in
         [("2026-01-01", "often"), (None, "often"), ("2026-01-02", None), (f"2026-02-{n + 1:02}", f"rare{n}")]],
        "record_id string, usage_date string, resource_id string, export_time int, net_cost_usd int")
    found, wanted = silver.latest_in_place(rows), silver.latest_per_key(rows)
    assert found.count() == wanted.count() == 23
    assert wanted.exceptAll(found.select(wanted.columns)).isEmpty()


def test_tables_per_resource_are_built_from_rows_left_where_they_were_read(spark, small_tables_dir):
    frames = warehouse.warehouse_frames(spark, small_tables_dir, ["dim_resource", "fact_cost"])
    plan = frames["dim_resource"]._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "BroadcastHashJoin" in plan


def test_numbered_tables_equal_those_of_their_own_jobs(spark, small_tables_dir):
    frames = warehouse.warehouse_frames(spark, small_tables_dir, warehouse.GOLD_NAMES)
    for name in ("dim_resource", "fact_usage", "fact_cost", "fact_carbon"):
        alone = getattr(layers, f"gold_{name}")(spark, small_tables_dir)
        assert frames[name].count() == alone.count() > 0
        assert alone.exceptAll(frames[name].select(alone.columns)).isEmpty()
