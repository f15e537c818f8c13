"""Spend forecasts for single resources, from one model learned over all of them.

A resource with a few weeks of history can't carry a model of its own.  Dividing a resource's
costs by its mean of the last 14 days makes series of any size alike, so one model serves all.
The ridge needs nothing but sums of products, which Spark adds up in one aggregation however
many resources there are; the forest is Spark's own distributed one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions.columns import let
from greenledger.operators.forecast import (FEATURES, FOREST_DEPTH, FOREST_SEED, FOREST_TREES, RIDGE_ALPHA, TEST_ROWS,
                                            WARMUP, calendar_features, forecast_features)

LAGGED = ["lag_1", "lag_2", "lag_7", "lag_14", "rolling_mean_7", "rolling_std_7"]
SCALE = "rolling_mean_14"
TERMS = [f for f in FEATURES if f != SCALE]
CALENDAR = [f for f in TERMS if f not in LAGGED]
HORIZON = 30


def resource_series(silver: DataFrame) -> DataFrame:
    """(series_id, usage_date, y): the daily net cost of every resource."""
    return silver.select(F.col("resource_id").alias("series_id"), "usage_date", F.col("net_cost_usd").alias("y"))


def pooled_rows(series: DataFrame) -> DataFrame:
    """Feature rows of all series with a split, costs divided by ``rolling_mean_14``.

    The last 30 rows of each series are test rows.  Rows whose last 14 days cost nothing are left out.
    """
    latest = Window.partitionBy("series_id").orderBy(F.desc("usage_date"))
    split = F.when(F.row_number().over(latest) <= TEST_ROWS, "test").otherwise("train")
    return (forecast_features(series).withColumn("split", split).where(F.col(SCALE) != 0)
            .withColumns({c: F.col(c) / F.col(SCALE) for c in ["y", *LAGGED]}))


def fit_ridge(rows: DataFrame, terms: list[str] = TERMS, alpha: float = RIDGE_ALPHA) -> dict[str, float] | None:
    """Weights and intercept of one ridge over the train rows; None without any.

    Only the sums of products of every two columns leave the cluster, a few hundred numbers.
    """
    held = [F.lit(1.0), *[F.col(t).cast("double") for t in terms], F.col("y")]
    places = [(i, k) for i in range(len(held)) for k in range(i, len(held))]
    sums = rows.where("split = 'train'").agg(*[F.sum(held[i] * held[k]) for i, k in places]).first()
    if sums[0] is None:
        return None
    products = np.zeros((len(held), len(held)))
    for (i, k), value in zip(places, sums, strict=True):
        products[i, k] = products[k, i] = value
    penalty = np.diag([0.0] + [alpha] * len(terms))
    found = np.linalg.solve(products[:-1, :-1] + penalty, products[:-1, -1])
    return dict(zip(["intercept", *terms], found.tolist(), strict=True))


def ridge_value(weights: dict[str, float], terms: list[str]) -> Column:
    """Intercept plus weighted terms."""
    out = F.lit(weights["intercept"])
    for term in terms:
        out = out + F.col(term) * F.lit(weights[term])
    return out


def compare_models(rows: DataFrame, weights: dict[str, float], families: DataFrame) -> DataFrame:
    """Mean absolute error in dollars of naive, ridge and forest forecasts per service family.

    ``families`` names the service_family of each (series_id, usage_date).  The order of ``rows`` must
    be fixed, because the forest draws its samples by position.
    """
    ready = VectorAssembler(inputCols=TERMS, outputCol="features").transform(rows)
    forest = RandomForestRegressor(labelCol="y", predictionCol="forest", numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH,
                                   seed=FOREST_SEED).fit(ready.where("split = 'train'").select("features", "y"))
    test = forest.transform(ready.where("split = 'test'")).withColumns(
        {"naive": F.col("lag_7"), "ridge": F.greatest(F.lit(0.0), ridge_value(weights, TERMS))})
    errors = [F.avg(F.abs(F.col("y") - F.col(m)) * F.col(SCALE)).alias(f"{m}_mae") for m in ("naive", "ridge", "forest")]
    return (test.join(families, ["series_id", "usage_date"]).groupBy("service_family")
            .agg(F.count(F.lit(1)).alias("test_rows"), *errors))


def roll_forward(history: Column, calendar: Column, predict: Callable[[dict[str, Column], Column], Column]) -> Column:
    """Forecast step by step, each prediction joining the history that the next one reads.

    ``history`` is an array of the last 14 values, oldest first; ``calendar`` has one number per
    step.  ``predict`` gets the lagged features and the step's number.  Returns the array of predictions.
    """

    def step(state: Column, fixed: Column) -> Column:
        past = [state["history"][k] for k in range(WARMUP)]
        week, fortnight = (sum(past[-n:], F.lit(0.0)) / n for n in (7, 14))
        spread = let(week, lambda mean: F.sqrt(sum(((v - mean) * (v - mean) for v in past[-7:]), F.lit(0.0)) / 6))
        lagged = {"lag_1": past[-1], "lag_2": past[-2], "lag_7": past[-7], "lag_14": past[-14],
                  "rolling_mean_7": week, "rolling_std_7": spread, SCALE: fortnight}
        return let(predict(lagged, fixed), lambda new: F.struct(
            F.concat(F.slice(state["history"], 2, WARMUP - 1), F.array(new)).alias("history"),
            F.concat(state["found"], F.array(new)).alias("found")))

    start = F.struct(history.alias("history"), F.array().cast("array<double>").alias("found"))
    return F.aggregate(calendar, start, step, lambda state: state["found"])


def calendar_part(last: Column, weights: dict[str, Column | float], horizon: int) -> Column:
    """For each of the ``horizon`` days after ``last`` the intercept and the weighted calendar features."""

    def of(k: Column) -> Column:
        values = dict(zip(CALENDAR, calendar_features(F.date_add(last, k)), strict=True))
        return sum((values[c].cast("double") * weights[c] for c in CALENDAR), F.lit(0.0) + weights["intercept"])

    return F.transform(F.sequence(F.lit(1), F.lit(horizon)), of)


def spend_forecast(series: DataFrame, weights: dict[str, float], horizon: int = HORIZON) -> DataFrame:
    """Spend of the next and the last 30 days of every resource that runs on the latest day and has 14 days."""
    last = series.agg(F.max("usage_date")).first()[0]
    day = F.struct("usage_date", "y")
    # A resource has one row a day, so its history is as short as the calendar.
    held = series.groupBy("series_id").agg(
        F.max("usage_date").alias("last"), F.sort_array(F.collect_list(day)).alias("days"),
        F.sum(F.when(F.col("usage_date") > F.date_sub(F.lit(last), HORIZON), F.col("y"))).alias("last_30_days_usd"))
    running = held.where((F.col("last") == F.lit(last)) & (F.size("days") >= WARMUP))

    def predict(lagged: dict[str, Column], fixed: Column) -> Column:
        scale = lagged[SCALE]
        weighted = sum((lagged[c] * weights[c] for c in LAGGED), F.lit(0.0))
        return let(scale, lambda m: F.when(m == 0, 0.0).otherwise(m * F.greatest(F.lit(0.0), fixed + weighted / m)))

    history = F.slice(F.transform("days", lambda d: d["y"]), -WARMUP, WARMUP)
    calendar = F.array(*[F.lit(v) for v in series.sparkSession.range(1).select(
        calendar_part(F.lit(last), weights, horizon)).first()[0]])
    points = roll_forward(history, calendar, predict)
    next_ = F.aggregate(points, F.lit(0.0), lambda a, b: a + b)
    change = F.when(F.col("last_30_days_usd") != 0, (F.col("next_30_days_usd") / F.col("last_30_days_usd") - 1) * 100)
    return running.select(F.col("series_id").alias("resource_id"), "last_30_days_usd", next_.alias("next_30_days_usd")
                          ).withColumn("change_pct", change)
