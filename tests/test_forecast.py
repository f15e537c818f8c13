import numpy as np
import pandas as pd
import pytest

from greenledger.operators import forecast
from greenledger.plans import forecasting
from greenledger.plans.sql import reference_sql
from tests.compare import assert_same, duckdb_over

KEYED = {
    "forecast_features": ["series_id", "usage_date"],
    "forecast_split": ["series_id", "usage_date"],
    "forecast_baseline_eval": ["series_id"],
    "forecast_history30": ["series_id", "usage_date"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_forecast_inputs_match_reference_sql(spark, tables_dir, name):
    got = getattr(forecasting, name)(spark, tables_dir)
    assert_same(got, reference_sql(name), tables_dir, key=KEYED[name], rel=1e-8, abs_tol=1e-8)


def test_ridge_coefficients_solve_the_penalised_least_squares(spark, tables_dir):
    con = duckdb_over(tables_dir)
    sql = reference_sql("forecast_features")
    split = dict(((r[0], r[1]), r[2]) for r in con.sql(reference_sql("forecast_split")).fetchall())
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    got = {(r.series_id, r.term): r.coefficient for r in forecasting.forecast_ridge(spark, tables_dir).collect()}
    series_ids = {r[0] for r in rows}
    for sid in series_ids:
        train = [r for r in rows if r[0] == sid and split[(r[0], r[1])] == "train"]
        x = np.array([[float(r[cols.index(f)]) for f in forecast.FEATURES] for r in train])
        y = np.array([r[2] for r in train])
        xa = np.hstack([np.ones((len(x), 1)), x])
        penalty = 10.0 * np.eye(xa.shape[1])
        penalty[0, 0] = 0.0
        beta = np.linalg.solve(xa.T @ xa + penalty, xa.T @ y)
        assert got[(sid, "intercept")] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
        for i, f in enumerate(forecast.FEATURES):
            assert got[(sid, f)] == pytest.approx(beta[i + 1], rel=1e-6, abs=1e-6)


def test_ridge_points_floor_bands_and_horizon(spark, tables_dir):
    pts = forecasting.forecast_ridge_points(spark, tables_dir).collect()
    by_series = {}
    for p in pts:
        by_series.setdefault(p.series_id, []).append(p)
        assert p.predicted_cost_usd >= 100.0
        assert 0.0 <= p.lower_95 <= p.lower_80 <= p.predicted_cost_usd <= p.upper_80 <= p.upper_95
    for rows in by_series.values():
        assert sorted(r.step for r in rows) == list(range(1, 91))


def _features(history, day):
    past, turn = pd.Series(history), 2 * np.pi * day.day / 31
    return [past.iloc[-1], past.iloc[-2], past.iloc[-7], past.iloc[-14], past.tail(7).mean(), past.tail(7).std(),
            past.tail(14).mean(), day.dayofweek >= 5, day.is_month_end, np.sin(turn), np.cos(turn),
            *(day.dayofweek == k for k in range(7))]


def test_ridge_forecast_feeds_its_predictions_back():
    days = pd.date_range("2026-02-02", periods=100)
    spend = [300 + 2 * k + 60 * (d.dayofweek < 5) + 15 * np.sin(k) for k, d in enumerate(days)]
    got = forecast.recursive_forecast(pd.DataFrame({"series_id": "s", "usage_date": days, "y": spend}), "ridge")
    x = np.array([[1, *_features(spend[:k], days[k])] for k in range(14, 70)], float)
    y = np.array(spend[14:70])
    beta = np.linalg.solve(x.T @ x + 10 * np.diag([0] + [1] * 18), x.T @ y)
    spread = np.std(y - x @ beta)
    for step in range(1, 91):
        day = days[-1] + pd.Timedelta(days=step)
        spend.append(max(100, np.array([1, *_features(spend, day)], float) @ beta))
        row = got.iloc[step - 1]
        assert row["predicted_cost_usd"] == pytest.approx(spend[-1], abs=0.02)
        width = forecast.Z80 * spread * np.sqrt(1 + forecast.BAND_GROWTH * step)
        assert row["upper_80"] == pytest.approx(spend[-1] + width, abs=0.02)


def test_forest_fits_a_step_function_exactly():
    x = np.arange(40, dtype=float).reshape(-1, 1)
    y = np.where(x[:, 0] < 20, 5.0, 50.0)
    forest = forecast.forest_fit(x, y, trees=10, max_depth=3, seed=1)
    pred = forecast.forest_predict(forest, np.array([[3.0], [35.0]]))
    assert pred[0] == pytest.approx(5.0, abs=5.0)
    assert pred[1] == pytest.approx(50.0, abs=5.0)


def test_model_eval_and_champion(spark, tables_dir):
    ev = forecasting.forecast_model_eval(spark, tables_dir).collect()
    assert {r.model for r in ev} == set(forecast.MODELS)
    base = {r.series_id: r for r in forecasting.forecast_baseline_eval(spark, tables_dir).collect()}
    for r in ev:
        if r.model == "seasonal_naive":
            assert r.rmse == pytest.approx(base[r.series_id].rmse)
    champ = {r.series_id: r.champion_model for r in forecasting.forecast_champion(spark, tables_dir).collect()}
    best = {}
    for r in ev:
        if r.series_id not in best or r.rmse < best[r.series_id][1]:
            best[r.series_id] = (r.model, r.rmse)
    assert champ == {k: v[0] for k, v in best.items()}
