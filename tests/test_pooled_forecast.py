"""One model over all resources, and forecasts replayed from past month ends, against plain numpy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from greenledger.operators import forecast, pooled
from greenledger.plans import forecasting, layers

DAYS = pd.date_range("2026-02-02", periods=120)


@pytest.fixture(scope="module")
def spend():
    """Daily cost of a few resources of very different size, made up for these tests; one stops early, one pauses."""
    chance = np.random.default_rng(3)
    size = {"small": 0.5, "large": 4000.0, "middle": 30.0, "stopped": 9.0, "new": 12.0}
    made = {name: s * (1 + 0.2 * (DAYS.dayofweek < 5) + 0.1 * chance.random(len(DAYS))) for name, s in size.items()}
    made["idle"] = np.r_[np.zeros(40), np.full(80, 3.0)]
    lengths = {"stopped": slice(0, 70), "new": slice(-20, None)}
    return {n: pd.Series(v, DAYS)[lengths.get(n, slice(None))] for n, v in made.items()}


def _table(spark, spend):
    return spark.createDataFrame(pd.concat([pd.DataFrame({"series_id": n, "usage_date": v.index.date, "y": v.to_numpy()})
                                            for n, v in spend.items()]), "series_id string, usage_date date, y double")


def _row(past, day):
    """Scaled features of one day in the order of the model's terms, and the scale."""
    scale, turn = past[-14:].mean(), 2 * np.pi * day.day / 31
    with np.errstate(all="ignore"):
        lagged = np.array([past[-1], past[-2], past[-7], past[-14], past[-7:].mean(), past[-7:].std(ddof=1)]) / scale
    return np.r_[lagged, day.dayofweek >= 5, day.is_month_end, np.sin(turn), np.cos(turn), np.arange(7) == day.dayofweek], scale


def _fit(spend):
    x, y = [], []
    for values in spend.values():
        for k in range(14, len(values) - 30):
            row, scale = _row(values.to_numpy()[:k], values.index[k])
            if scale:
                x.append([1, *row])
                y.append(values.iloc[k] / scale)
    x, y = np.array(x, float), np.array(y)
    return np.linalg.solve(x.T @ x + 10 * np.diag([0] + [1] * 17), x.T @ y)


def test_pooled_ridge_solves_the_pooled_rows(spark, spend):
    found = pooled.fit_ridge(pooled.pooled_rows(_table(spark, spend)))
    assert [found[t] for t in ["intercept", *pooled.TERMS]] == pytest.approx(_fit(spend), rel=1e-8, abs=1e-9)
    doubled = pooled.fit_ridge(pooled.pooled_rows(_table(spark, spend | {"middle": spend["middle"] * 2})))
    assert doubled == pytest.approx(found, rel=1e-8, abs=1e-10)
    assert pooled.fit_ridge(pooled.pooled_rows(_table(spark, {"new": spend["new"]}))) is None


def test_forecast_feeds_back_and_scales(spark, spend):
    weights = dict(zip(["intercept", *pooled.TERMS], _fit(spend).tolist(), strict=True))
    found = {r.resource_id: r for r in pooled.spend_forecast(_table(spark, spend), weights).collect()}
    assert found.keys() == spend.keys() - {"stopped"}
    for name, row in found.items():
        past = spend[name].to_numpy()
        for k in range(30):
            terms, scale = _row(past, DAYS[-1] + pd.Timedelta(days=k + 1))
            past = np.append(past, scale * max(0, np.r_[1, terms] @ list(weights.values())))
        assert row.next_30_days_usd == pytest.approx(past[-30:].sum(), rel=1e-9)
        assert row.last_30_days_usd == pytest.approx(spend[name][-30:].sum())
        assert row.change_pct == pytest.approx((row.next_30_days_usd / row.last_30_days_usd - 1) * 100)


def test_rolling_in_spark_equals_the_ridge_points(spark, spend):
    series = _table(spark, {"s": spend["large"]})
    wanted = forecast.recursive_forecast(series.toPandas(), "ridge", 90)
    split = forecast.with_split(forecast.forecast_features(series))
    weights = {r.term: r.coefficient for r in forecast.ridge_coefficients(split).collect()}

    def predict(lagged, fixed):
        return F.greatest(F.lit(forecast.FLOOR), fixed + sum((v * weights[c] for c, v in lagged.items()), F.lit(0.0)))
    history = F.array(*[F.lit(float(v)) for v in spend["large"][-14:]])
    calendar = pooled.calendar_part(F.lit(DAYS[-1].date()), weights, 90)
    found = spark.range(1).select(pooled.roll_forward(history, calendar, predict)).first()[0]
    assert found == pytest.approx(wanted["predicted_cost_usd"].to_list(), abs=0.006)


def test_pooled_jobs(spark, small_tables_dir):
    ridge = forecasting.forecast_pooled_ridge(spark, small_tables_dir).collect()
    assert [r.term for r in ridge] == [*pooled.TERMS, "intercept"]
    scores = forecasting.forecast_pooled_eval(spark, small_tables_dir).collect()
    again = forecasting.forecast_pooled_eval(spark, small_tables_dir).collect()
    assert sorted(scores) == sorted(again)
    total = {m: sum(r.test_rows * r[f"{m}_mae"] for r in scores) for m in ("naive", "ridge", "forest")}
    assert 0 < total["forest"] <= 2 * total["ridge"]
    rows = layers.silver_rows(spark, small_tables_dir, ["resource_id", "usage_date", "net_cost_usd", "service_family"])
    test = pooled.pooled_rows(pooled.resource_series(rows)).where("split = 'test'").count()
    assert sum(r.test_rows for r in scores) == test
    assert forecasting.resource_spend_forecast(spark, small_tables_dir).where("next_30_days_usd < 0").count() == 0


def test_backtest_only_knows_what_came_before(spark, spend):
    values = spend["large"].drop(spend["large"].index[100])
    found = {(r.origin_date, r.horizon_days): r for r in forecast.backtest(_table(spark, {"s": values})).collect()}
    end = dt.date(2026, 3, 31)
    assert found.keys() == {(end, 30), (end, 60), (dt.date(2026, 4, 30), 30)}
    before = values[:"2026-03-31"]
    points = forecast.recursive_forecast(pd.DataFrame({"series_id": "s", "usage_date": before.index, "y": before.to_numpy()}), "ridge")
    points = points[:60].set_index(pd.to_datetime(points["forecast_date"][:60])).join(values.rename("y"), how="inner")
    row = found[end, 60]
    assert row.points == len(points) == 59
    assert row.mae == pytest.approx((points["y"] - points["predicted_cost_usd"]).abs().mean())
    assert row.mape_pct == pytest.approx(((points["y"] - points["predicted_cost_usd"]).abs() / points["y"]).mean() * 100)
    assert row.inside_80_pct == pytest.approx(points["y"].between(points["lower_80"], points["upper_80"]).mean() * 100)
    later = values.copy()
    later["2026-05-15":] = 1e6
    again = {(r.origin_date, r.horizon_days): r for r in forecast.backtest(_table(spark, {"s": later})).collect()}
    assert again[end, 30][3:] == pytest.approx(found[end, 30][3:])
