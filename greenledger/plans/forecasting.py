"""Forecast jobs: features, split, model fits and scores, champion, recursive points, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.operators import forecast, pooled, silver
from greenledger.session import ensure_checkpoint_dir
from greenledger.sources.tables import Tables


def spend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net-cost series per service family plus the estate total."""
    s = silver.clean(Tables(spark, tables_dir).usage_export(), ["service_family", "usage_date", "net_cost_usd"])
    return forecast.daily_series(s)


def _split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.with_split(forecast.forecast_features(spend_series(spark, tables_dir)))


def forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autoregressive and calendar features per series day with full history."""
    return forecast.forecast_features(spend_series(spark, tables_dir))


def forecast_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test label per feature row: the latest 30 rows of each series are test."""
    return forecast.forecast_split(forecast_features(spark, tables_dir))


def forecast_baseline_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal-naive scores on each series' test rows."""
    return forecast.baseline_eval(_split_features(spark, tables_dir))


def forecast_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge coefficients (penalty 10, intercept unpenalised) per series."""
    return forecast.ridge_coefficients(_split_features(spark, tables_dir))


def forecast_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest per series (100 trees, depth 6, seed 42), summarised by feature split shares."""
    return forecast.forest_models(_split_features(spark, tables_dir))


def forecast_model_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out scores of the three models per series."""
    sf = _split_features(spark, tables_dir).persist()
    return forecast.model_eval(sf, forecast.ridge_coefficients(sf))


def forecast_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the model with the lowest test RMSE."""
    return forecast.champion(forecast_model_eval(spark, tables_dir))


def forecast_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive 90-day forecast per series with its champion model and widening bands."""
    series = spend_series(spark, tables_dir).persist()
    best = forecast_champion(spark, tables_dir).select("series_id", F.col("champion_model").alias("model"))
    return forecast.forecast_points(series, best)


def forecast_ridge_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive 90-day forecast per series with the ridge model."""
    series = spend_series(spark, tables_dir).persist()
    models = series.select("series_id").distinct().withColumn("model", F.lit("ridge"))
    return forecast.forecast_points(series, models).drop("model")


def forecast_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected 30/60/90-day spend per series from the champion forecast."""
    return forecast.forecast_totals(forecast_points(spark, tables_dir))


def forecast_history30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest 30 observed points of each series."""
    return forecast.history_tail(spend_series(spark, tables_dir), 30)


# --- one model over all resources --------------------------------------------------------

def _resource_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost of every resource, written once and dealt by resource.

    The number of parts is fixed, so windows over a resource need no other shuffle and rows keep their order.
    """
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = silver.clean(Tables(spark, tables_dir).usage_export(),
                        ["resource_id", "usage_date", "service_family", "net_cost_usd"])
    return rows.repartition(parts, "resource_id").sortWithinPartitions("resource_id", "usage_date").checkpoint()


def _pooled_fit(rows: DataFrame) -> dict[str, float] | None:
    return pooled.fit_ridge(pooled.pooled_rows(pooled.resource_series(rows)))


def forecast_pooled_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of one ridge over the daily spend of all resources; no rows without a train row."""
    weights = _pooled_fit(_resource_usage(spark, tables_dir)) or {}
    return spark.createDataFrame([(t, weights[t]) for t in [*pooled.TERMS, "intercept"] if weights],
                                 "term string, coefficient double")


def forecast_pooled_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error per service family of the naive forecast, one ridge and one forest for all resources."""
    usage = _resource_usage(spark, tables_dir)
    parts = usage.rdd.getNumPartitions()
    rows = (pooled.pooled_rows(pooled.resource_series(usage).repartition(parts, "series_id"))
            .sortWithinPartitions("series_id", "usage_date").checkpoint())
    weights = pooled.fit_ridge(rows)
    if not weights:
        return spark.createDataFrame([], "service_family string, test_rows bigint, naive_mae double, ridge_mae double, "
                                         "forest_mae double")
    families = usage.select(F.col("resource_id").alias("series_id"), "usage_date", "service_family")
    return pooled.compare_models(rows, weights, families)


def resource_spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 30 days' spend of every running resource, from the ridge over all resources."""
    usage = _resource_usage(spark, tables_dir)
    weights = _pooled_fit(usage)
    if not weights:
        return spark.createDataFrame([], "resource_id string, last_30_days_usd double, next_30_days_usd double, "
                                         "change_pct double")
    return pooled.spend_forecast(pooled.resource_series(usage), weights)


# --- replaying past forecasts ------------------------------------------------------------

def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and band coverage of the ridge forecast as it would have been made at every past month end."""
    series = spend_series(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    return forecast.backtest(series.checkpoint())
