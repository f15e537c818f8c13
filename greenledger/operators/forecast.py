"""Daily spend forecasting per series: features, chronological split, three models, recursion.

Series are the daily net-cost totals of each service family plus the whole estate
(``ALL``); every step below runs for all series at once.  Features, the split and
the seasonal-naive and ridge scores are Spark window and aggregate expressions.
Model fitting and the 90-step recursive forecast are per-series work on at most
one row per calendar day, so they run in ``applyInPandas`` on one series per group
(the group size is bounded by the number of days in the data, not its volume).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions.lookup import small_side

FEATURES = ["lag_1", "lag_2", "lag_7", "lag_14", "rolling_mean_7", "rolling_std_7", "rolling_mean_14",
            "is_weekend", "is_month_end", "dom_sin", "dom_cos",
            "dow_0", "dow_1", "dow_2", "dow_3", "dow_4", "dow_5", "dow_6"]
WARMUP = 14
TEST_ROWS = 30
RIDGE_ALPHA = 10.0
FOREST_TREES = 100
FOREST_DEPTH = 6
FOREST_SEED = 42
HORIZON = 90
FLOOR = 100.0
BAND_GROWTH = 0.015
Z80, Z95 = 1.282, 1.960
ALL_SERIES = "ALL"
MODELS = ("seasonal_naive", "ridge", "random_forest")


# --- series, features, split ---------------------------------------------------------

def daily_series(silver: DataFrame) -> DataFrame:
    """(series_id, usage_date, y): per-family daily net totals plus the estate total ``ALL``."""
    per_family = (silver.groupBy("service_family", "usage_date").agg(F.sum("net_cost_usd").alias("y"))
                  .select(F.col("service_family").alias("series_id"), "usage_date", "y"))
    estate = per_family.groupBy("usage_date").agg(F.sum("y").alias("y")).select(
        F.lit(ALL_SERIES).alias("series_id"), "usage_date", "y")
    return per_family.unionByName(estate)


def calendar_features(day) -> list:
    wd = F.weekday(day)
    dom = F.dayofmonth(day).cast("double")
    return [(wd >= 5).cast("int").alias("is_weekend"),
            (F.last_day(day) == day).cast("int").alias("is_month_end"),
            F.sin(F.lit(2 * math.pi) * dom / 31.0).alias("dom_sin"),
            F.cos(F.lit(2 * math.pi) * dom / 31.0).alias("dom_cos"),
            *[(wd == k).cast("int").alias(f"dow_{k}") for k in range(7)]]


def forecast_features(series: DataFrame) -> DataFrame:
    """One row per series day with full history: lags, rolling stats and calendar features."""
    w = Window.partitionBy("series_id").orderBy("usage_date")
    y = F.col("y")
    staged = series.select(
        "series_id", "usage_date", "y",
        *[F.lag(y, k).over(w).alias(f"lag_{k}") for k in (1, 2, 7, 14)],
        F.avg(y).over(w.rowsBetween(-7, -1)).alias("rolling_mean_7"),
        F.stddev_samp(y).over(w.rowsBetween(-7, -1)).alias("rolling_std_7"),
        F.avg(y).over(w.rowsBetween(-14, -1)).alias("rolling_mean_14"),
        F.row_number().over(w).alias("_pos"),
        *calendar_features(F.col("usage_date")))
    return staged.filter(F.col("_pos") > WARMUP).drop("_pos")


def forecast_split(features: DataFrame, test_rows: int = TEST_ROWS) -> DataFrame:
    """Label each feature row 'test' (the series' latest ``test_rows`` days) or 'train'."""
    latest = Window.partitionBy("series_id").orderBy(F.col("usage_date").desc())
    return features.select("series_id", "usage_date",
                           F.when(F.row_number().over(latest) <= test_rows, "test").otherwise("train")
                           .alias("split"))


def with_split(features: DataFrame, test_rows: int = TEST_ROWS) -> DataFrame:
    return features.join(forecast_split(features, test_rows), ["series_id", "usage_date"])


def score(predictions: DataFrame, model: str | None = None) -> DataFrame:
    """MAE, RMSE, MAPE per (series, model) from rows with split, y and ``pred`` (test rows scored)."""
    test = F.col("split") == "test"
    err = F.col("y") - F.col("pred")
    keys = ["series_id"] if model else ["series_id", "model"]
    agg = predictions.groupBy(*keys).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.avg(F.when(test, F.abs(err))).alias("mae"),
        F.sqrt(F.avg(F.when(test, err * err))).alias("rmse"),
        (F.avg(F.when(test & (F.col("y") != 0), F.abs(err) / F.abs(F.col("y")))) * 100.0).alias("mape_pct"))
    if model:
        agg = agg.withColumn("model", F.lit(model))
    return agg.filter(F.col("train_rows") > 0).select(
        "series_id", "model", "train_rows", "test_rows", "mae", "rmse", "mape_pct")


def baseline_eval(split_features: DataFrame) -> DataFrame:
    """Seasonal naive (value seven rows earlier) scored on the test rows."""
    return score(split_features.withColumn("pred", F.col("lag_7")), "seasonal_naive")


# --- per-series model fitting (pandas inside each series group) ----------------------

def ridge_fit(x: np.ndarray, y: np.ndarray, alpha: float = RIDGE_ALPHA) -> tuple[float, np.ndarray]:
    """Intercept and weights minimising ||y - b - Xw||^2 + alpha ||w||^2 (intercept unpenalised)."""
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    gram = xc.T @ xc + alpha * np.eye(x.shape[1])
    w = np.linalg.solve(gram, xc.T @ yc)
    return float(ym - xm @ w), w


def _build_tree(x, y, depth, max_depth, rng, nodes):
    """Append a CART regression tree (squared error, all features) to ``nodes``; return its root index."""
    idx = len(nodes)
    nodes.append([-1, 0.0, -1, -1, float(y.mean())])
    n = len(y)
    if depth >= max_depth or n < 2 or np.all(y == y[0]):
        return idx
    best = (0.0, -1, 0.0)
    total, total_sq = y.sum(), (y * y).sum()
    parent_sse = total_sq - total * total / n
    for f in rng.permutation(x.shape[1]):
        order = np.argsort(x[:, f], kind="mergesort")
        xs, ys = x[order, f], y[order]
        csum = np.cumsum(ys)[:-1]
        csq = np.cumsum(ys * ys)[:-1]
        left_n = np.arange(1, n)
        right_n = n - left_n
        sse = (csq - csum * csum / left_n) + ((total_sq - csq) - (total - csum) ** 2 / right_n)
        valid = xs[1:] > xs[:-1]
        if not valid.any():
            continue
        sse = np.where(valid, sse, np.inf)
        k = int(np.argmin(sse))
        gain = parent_sse - sse[k]
        if gain > best[0] + 1e-12:
            mid = (xs[k] + xs[k + 1]) / 2.0
            best = (gain, int(f), mid if mid < xs[k + 1] else xs[k])
    if best[1] < 0:
        return idx
    _, f, thr = best
    mask = x[:, f] <= thr
    nodes[idx][0], nodes[idx][1] = f, thr
    nodes[idx][2] = _build_tree(x[mask], y[mask], depth + 1, max_depth, rng, nodes)
    nodes[idx][3] = _build_tree(x[~mask], y[~mask], depth + 1, max_depth, rng, nodes)
    return idx


def forest_fit(x: np.ndarray, y: np.ndarray, trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
               seed: int = FOREST_SEED) -> list[np.ndarray]:
    """Bootstrap-aggregated regression trees; each tree is an array of (feature, threshold, left, right, value)."""
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        sample = rng.integers(0, len(y), len(y))
        nodes: list = []
        _build_tree(x[sample], y[sample], 0, max_depth, rng, nodes)
        forest.append(np.array(nodes, dtype=float))
    return forest


def forest_predict(forest: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    out = np.zeros(len(x))
    for tree in forest:
        node = np.zeros(len(x), dtype=int)
        for _ in range(64):
            feat = tree[node, 0].astype(int)
            leaf = feat < 0
            if leaf.all():
                break
            go_left = x[np.arange(len(x)), np.maximum(feat, 0)] <= tree[node, 1]
            nxt = np.where(go_left, tree[node, 2], tree[node, 3]).astype(int)
            node = np.where(leaf, node, nxt)
        out += tree[node, 4]
    return out / len(forest)


def forest_importance(forest: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Share of splits per feature across the forest (a simple, scale-free importance)."""
    counts = np.zeros(x.shape[1])
    for tree in forest:
        feats = tree[:, 0].astype(int)
        for f in feats[feats >= 0]:
            counts[f] += 1
    return counts / counts.sum() if counts.sum() > 0 else counts


RIDGE_SCHEMA = "series_id string, term string, coefficient double"


def ridge_coefficients(split_features: DataFrame) -> DataFrame:
    """One ridge fit per series on its train rows: a row per feature weight plus the intercept."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["split"] == "train"]
        if train.empty:
            return pd.DataFrame(columns=["series_id", "term", "coefficient"])
        b, w = ridge_fit(train[FEATURES].to_numpy(float), train["y"].to_numpy(float))
        sid = pdf["series_id"].iloc[0]
        return pd.DataFrame({"series_id": sid, "term": [*FEATURES, "intercept"], "coefficient": [*w, b]})
    return (split_features.select("series_id", "split", "y", *FEATURES)
            .groupBy("series_id").applyInPandas(fit, RIDGE_SCHEMA))


def ridge_predictions(split_features: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Feature rows with ``pred`` = intercept + x.w from the series' ridge coefficients."""
    wide = coefficients.groupBy("series_id").pivot("term", [*FEATURES, "intercept"]).agg(F.first("coefficient"))
    wide = wide.select("series_id", *[F.col(t).alias(f"_w_{t}") for t in [*FEATURES, "intercept"]])
    pred = F.col("_w_intercept")
    for f in FEATURES:
        pred = pred + F.col(f"_w_{f}") * F.col(f).cast("double")
    return split_features.join(wide, "series_id").withColumn("pred", pred)


def ridge_eval(split_features: DataFrame, coefficients: DataFrame) -> DataFrame:
    return score(ridge_predictions(split_features, coefficients), "ridge")


FOREST_PRED_SCHEMA = "series_id string, usage_date date, split string, y double, pred double"


def forest_predictions(split_features: DataFrame) -> DataFrame:
    """One forest per series fitted on train rows; ``pred`` on every feature row."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("usage_date")
        train = pdf[pdf["split"] == "train"]
        out = pdf[["series_id", "usage_date", "split", "y"]].copy()
        if train.empty:
            out["pred"] = np.nan
            return out
        forest = forest_fit(train[FEATURES].to_numpy(float), train["y"].to_numpy(float))
        out["pred"] = forest_predict(forest, pdf[FEATURES].to_numpy(float))
        return out
    # A series is little data and much work, so the planner must not put all of them into one task.
    parts = int(split_features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (split_features.select("series_id", "usage_date", "split", "y", *FEATURES).repartition(parts, "series_id")
            .groupBy("series_id").applyInPandas(fit, FOREST_PRED_SCHEMA))


FOREST_SCHEMA = "series_id string, feature string, importance double, train_rows bigint, trees int, max_depth int"


def forest_models(split_features: DataFrame) -> DataFrame:
    """Per series: the fitted forest summarised as per-feature split shares."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["split"] == "train"]
        if train.empty:
            return pd.DataFrame(columns=FOREST_SCHEMA_COLUMNS)
        x, y = train[FEATURES].to_numpy(float), train["y"].to_numpy(float)
        forest = forest_fit(x, y)
        return pd.DataFrame({"series_id": pdf["series_id"].iloc[0], "feature": FEATURES,
                             "importance": forest_importance(forest, x, y), "train_rows": len(train),
                             "trees": FOREST_TREES, "max_depth": FOREST_DEPTH})
    return (split_features.select("series_id", "split", "y", *FEATURES)
            .groupBy("series_id").applyInPandas(fit, FOREST_SCHEMA))


FOREST_SCHEMA_COLUMNS = ["series_id", "feature", "importance", "train_rows", "trees", "max_depth"]


def model_eval(split_features: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Seasonal naive, ridge and random forest scores per series, for display sorted by MAPE.

    Three rows per series fit one partition, so no ranges have to be sampled for the order.
    """
    forest = score(forest_predictions(split_features), "random_forest")
    scores = baseline_eval(split_features).unionByName(ridge_eval(split_features, coefficients)).unionByName(forest)
    return scores.repartition(1).sortWithinPartitions("series_id", F.asc_nulls_last("mape_pct"), "model")


def champion(evaluations: DataFrame) -> DataFrame:
    """Per series, the model with the lowest test RMSE (ties: model name order)."""
    best = evaluations.filter(F.col("rmse").isNotNull()).groupBy("series_id").agg(
        F.min_by(F.struct("model", "rmse", "mae", "mape_pct"), F.struct("rmse", "model")).alias("_b"))
    return best.select("series_id", F.col("_b.model").alias("champion_model"), F.col("_b.rmse").alias("rmse"),
                       F.col("_b.mae").alias("mae"), F.col("_b.mape_pct").alias("mape_pct"))


# --- recursive multi-step forecast -----------------------------------------------------

POINTS_SCHEMA = ("series_id string, model string, step int, forecast_date date, predicted_cost_usd double, "
                 "lower_80 double, upper_80 double, lower_95 double, upper_95 double")


def _features_from_history(history: list[float], day: pd.Timestamp) -> np.ndarray:
    h = history
    last7 = np.array(h[-7:])
    wd = day.weekday()
    dom = day.day
    month_end = (day + pd.Timedelta(days=1)).day == 1
    return np.array([h[-1], h[-2], h[-7], h[-14], last7.mean(), last7.std(ddof=1), np.mean(h[-14:]),
                     float(wd >= 5), float(month_end), math.sin(2 * math.pi * dom / 31),
                     math.cos(2 * math.pi * dom / 31), *[float(wd == k) for k in range(7)]])


def recursive_forecast(series_pdf: pd.DataFrame, model: str, horizon: int = HORIZON) -> pd.DataFrame:
    """Forecast ``horizon`` days of one series with ``model``, feeding predictions back as lags.

    ``series_pdf`` holds one series' (usage_date, y).  The model is fitted on the
    series' train feature rows (all but the latest 30); the band width uses the
    population standard deviation of its train residuals.
    """
    pdf = series_pdf.sort_values("usage_date").reset_index(drop=True)
    ys = pdf["y"].to_numpy(float)
    days = pd.to_datetime(pdf["usage_date"])
    cols = ["series_id", "model", "step", "forecast_date", "predicted_cost_usd",
            "lower_80", "upper_80", "lower_95", "upper_95"]
    if len(ys) < WARMUP:
        return pd.DataFrame(columns=cols)
    rows_x = [_features_from_history(list(ys[:t]), days[t]) for t in range(WARMUP, len(ys))]
    x = np.array(rows_x) if rows_x else np.zeros((0, len(FEATURES)))
    y = ys[WARMUP:]
    n_train = max(len(y) - TEST_ROWS, 0)
    if not n_train and model != "seasonal_naive":
        return pd.DataFrame(columns=cols)  # too short to fit a model on
    xt, yt = x[:n_train], y[:n_train]
    if model == "ridge" and n_train > 0:
        b, w = ridge_fit(xt, yt)

        def predict(v: np.ndarray) -> float:
            return float(b + v @ w)
        sigma = float(np.std(yt - (b + xt @ w)))
    elif model == "random_forest" and n_train > 0:
        forest = forest_fit(xt, yt)

        def predict(v: np.ndarray) -> float:
            return float(forest_predict(forest, v[None, :])[0])
        sigma = float(np.std(yt - forest_predict(forest, xt)))
    else:
        predict = None
        sigma = float(np.std(yt - xt[:, 2])) if n_train else 0.0
    history = list(ys)
    last_day = days.iloc[-1]
    out = []
    for h in range(1, horizon + 1):
        day = last_day + pd.Timedelta(days=h)
        feats = _features_from_history(history, day)
        raw = history[-7] if predict is None else predict(feats)
        pred = max(FLOOR, float(raw))
        history.append(pred)
        s = sigma * math.sqrt(1 + BAND_GROWTH * h)
        out.append((pdf["series_id"].iloc[0], model, h, day.date(), round(pred, 2),
                    round(max(0.0, pred - Z80 * s), 2), round(pred + Z80 * s, 2),
                    round(max(0.0, pred - Z95 * s), 2), round(pred + Z95 * s, 2)))
    return pd.DataFrame(out, columns=cols)


def forecast_points(series: DataFrame, models: DataFrame) -> DataFrame:
    """Recursive 90-day forecast per series with the model named in ``models`` (series_id, model)."""
    def run(key, series_pdf: pd.DataFrame, model_pdf: pd.DataFrame) -> pd.DataFrame:
        if series_pdf.empty or model_pdf.empty:
            return pd.DataFrame(columns=POINTS_SCHEMA_COLUMNS)
        return recursive_forecast(series_pdf, model_pdf["model"].iloc[0])
    chosen = models.select(F.col("series_id").alias("_model_series"), "model")
    return (series.groupBy("series_id")
            .cogroup(chosen.groupBy("_model_series"))
            .applyInPandas(run, POINTS_SCHEMA))


POINTS_SCHEMA_COLUMNS = ["series_id", "model", "step", "forecast_date", "predicted_cost_usd",
                         "lower_80", "upper_80", "lower_95", "upper_95"]


def forecast_totals(points: DataFrame, horizons=(30, 60, 90)) -> DataFrame:
    """Projected spend per series over each horizon: sum of the forecast points up to it."""
    return points.groupBy("series_id", "model").agg(
        *[F.round(F.sum(F.when(F.col("step") <= h, F.col("predicted_cost_usd"))), 2).alias(f"projected_{h}d_usd")
          for h in horizons])


def history_tail(series: DataFrame, n: int = 30) -> DataFrame:
    """The latest ``n`` observed points of each series."""
    latest = Window.partitionBy("series_id").orderBy(F.col("usage_date").desc())
    return series.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") <= n).select(
        "series_id", "usage_date", "y")


# --- replay from past month ends -------------------------------------------------------

def month_ends(series: DataFrame) -> DataFrame:
    """Every calendar month end before the latest day of all series."""
    span = series.agg(F.min("usage_date").alias("first"), F.max("usage_date").alias("last"))
    ends = F.transform(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month")), F.last_day)
    return span.where("first is not null").select(F.explode(ends).alias("origin_date"), "last").where(
        "origin_date < last").drop("last")


def backtest(series: DataFrame, horizons: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Ridge forecasts from every past month end, compared with what was spent.

    A forecast sees only the points up to its origin.  One row per series, origin and horizon whose last
    day the series reaches; days without a point are skipped.  Bands count with their ends.
    """
    origins = small_side(month_ends(series))
    known = series.join(origins, F.col("usage_date") <= F.col("origin_date"))

    def run(key: tuple, points: pd.DataFrame) -> pd.DataFrame:
        return recursive_forecast(points.drop(columns="origin_date"), "ridge").assign(origin_date=key[1])

    points = known.groupBy("series_id", "origin_date").applyInPandas(run, f"{POINTS_SCHEMA}, origin_date date")
    reached = series.groupBy("series_id").agg(F.max("usage_date").alias("last"))
    ends = points.where(F.col("step").isin(*horizons)).select(
        "series_id", "origin_date", F.col("step").alias("horizon_days"), F.col("forecast_date").alias("end"))
    whole = ends.join(reached, "series_id").where("end <= last").select("series_id", "origin_date", "horizon_days")
    actual = series.withColumnRenamed("usage_date", "forecast_date")
    both = points.join(actual, ["series_id", "forecast_date"]).join(whole, ["series_id", "origin_date"]).where("step <= horizon_days")
    error = F.abs(F.col("y") - F.col("predicted_cost_usd"))

    def inside(band: int) -> Column:
        within = F.col("y").between(F.col(f"lower_{band}"), F.col(f"upper_{band}"))
        return (F.avg(within.cast("double")) * 100).alias(f"inside_{band}_pct")

    return both.groupBy("series_id", "origin_date", "horizon_days").agg(
        F.count(F.lit(1)).alias("points"), F.avg(error).alias("mae"),
        (F.avg(F.when(F.col("y") != 0, error / F.abs("y"))) * 100).alias("mape_pct"), inside(80), inside(95))
