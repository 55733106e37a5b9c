"""Score series models: forecasting, backtesting, shape clustering and next-day trend prediction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundswell.operators import forecast, outlook
from groundswell.operators.points import distinct_point_keys
from groundswell.operators.shapes import shape_clusters
from groundswell.plans.common import RUN_TIME, build_dense_series
from groundswell.runtime import literal_frame, materialize, scratch_folder
from groundswell.settings import TODAY, WEEK
from groundswell.sources.inputs import Inputs

LAST_SETTLED_MIDNIGHT = RUN_TIME - timedelta(days=1)
SHARED_FIT = {"horizon": "string", "series_count": "bigint"} | dict.fromkeys(
    ["alpha", "beta", "phi", "loss"], "double"
)


def holt_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Fit a Holt smoothing model to each eligible publication's series and forecast the next window.

    Returns the forecast (``projected_change`` in the trend table) with the selected parameters and their sum of
    squared errors.
    """
    inputs = Inputs(spark, data_dir)
    forecast_df = forecast.with_forecast(
        build_dense_series(inputs, inputs.horizons(), as_of)
    )
    return forecast_df.select(
        "horizon", "doi", "alpha", "beta", "phi", "sse", "forecast"
    )


def holt_shared_fit(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Fit one set of smoothing parameters across all weekly series, for series too sparse to fit individually.

    Returns one row, or no rows if there are no series. Each series' error is normalized by its magnitude so that a
    viral publication does not dominate the fit.
    """
    fit = forecast.shared_fit(
        build_dense_series(Inputs(spark, data_dir), [WEEK], as_of)
    )
    return literal_frame(spark, [(WEEK.name, *fit)] if fit else [], SHARED_FIT)


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Backtest the Holt forecast against last-value and mean baselines on the last 12 windows of the daily series.

    Returns one row per method and forecast origin, with the MAE and RMSE over all eligible series.
    """
    return forecast.backtest(
        build_dense_series(Inputs(spark, data_dir), [TODAY], as_of), first_origin=48
    )


def curve_fit_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compute an alternative next-window ``forecast`` by fitting a damped curve to each full series.

    Also returns the published ``projected_change`` and the difference between the two (``jump``), which shows how
    sensitive the forecast is to the method. This does not reproduce any other system's forecasts.
    """
    inputs = Inputs(spark, data_dir)
    holt_df = forecast.with_forecast(
        build_dense_series(inputs, inputs.horizons(), as_of)
    )
    projected_change = col("forecast").alias("projected_change")
    comparison_df = forecast.with_curve_forecast(
        holt_df.select("horizon", "doi", "scores", projected_change)
    )
    forecast_diff = col("projected_change") - col("forecast")
    return comparison_df.select(
        "horizon",
        "doi",
        "forecast",
        "sse",
        "projected_change",
        forecast_diff.alias("jump"),
    )


def trend_shape_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME, clusters: int = 6
) -> DataFrame:
    """Cluster the week's trending publications by series shape, from early burst to late surge.

    The shape is the cumulative share of the week's score, so the clustering is scale-invariant.
    """
    return shape_clusters(
        build_dense_series(Inputs(spark, data_dir), [WEEK], as_of), clusters
    )


def still_trending_model(
    spark: SparkSession,
    data_dir: str,
    midnight: datetime = LAST_SETTLED_MIDNIGHT,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on the days before ``midnight``, save and reload the model, and score the candidates at ``midnight``.

    ``probability`` is the predicted probability that a publication discussed on the previous day gets more than ten
    points on the next day. ``outcome`` is the observed result and is never used as a model input.
    """
    candidates = materialize(
        outlook.build_daily_candidates(
            distinct_point_keys(Inputs(spark, data_dir)["raw_points"])
        )
    )
    model_dir = model_folder or scratch_folder(spark, "model")
    outlook.train(candidates, before=midnight).save(model_dir)
    return outlook.predict(
        candidates, LogisticRegressionModel.load(model_dir), midnight
    )
