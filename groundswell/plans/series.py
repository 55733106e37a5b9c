"""Score time series and derived metrics: moving averages, bursts and slopes."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundswell.operators import series, slopes
from groundswell.plans.common import RUN_TIME, build_score_lookback, build_dense_series
from groundswell.settings import CURRENTLY, MONTH, TODAY, WEEK
from groundswell.sources.inputs import Inputs

MID_WINDOW_RUN = datetime(2024, 1, 30, 21, 25, 15, tzinfo=UTC)


def score_series(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each eligible publication's stored ``today`` scores, with the running total that yields its trend score.

    There is one row per two-minute tier row, in time order and without gap filling. Slopes are computed from this
    series.
    """
    series_df = series.stored_series(
        build_score_lookback(Inputs(spark, data_dir), [TODAY], as_of)
    )
    return series_df.select("doi", "position", "ts", "score", "running_score")


def dense_score_series(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Resample each eligible publication's scores to 60 evenly spaced, zero-filled windows per horizon.

    Indicators and forecasts are computed from this series. Position 1 is the oldest window.
    """
    inputs = Inputs(spark, data_dir)
    windows_df = series.series_windows(
        build_dense_series(inputs, inputs.horizons(), as_of)
    )
    return windows_df.select("horizon", "doi", "position", "window_start", "score")


def series_indicators(
    spark: SparkSession, data_dir: str, as_of: datetime = MID_WINDOW_RUN
) -> DataFrame:
    """Compute only the volatility, moving average, efficiency ratio and adaptive average for each horizon.

    The default run time falls mid-window, as in live runs, so the latest window is partial.
    """
    inputs = Inputs(spark, data_dir)
    indicators_df = series.with_indicators(
        build_dense_series(inputs, inputs.horizons(), as_of)
    )
    return indicators_df.select("horizon", "doi", "stddev", "ema", "ker", "kama")


def moving_average_series(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME, period: int = 12
) -> DataFrame:
    """Compute a short exponential moving average and rolling volatility over the weekly series.

    Intended for charts. Returns one row per eligible publication and position from ``period`` to 60.
    """
    smoothed_df = series.moving_averages(
        build_dense_series(Inputs(spark, data_dir), [WEEK], as_of), period
    )
    return smoothed_df.select("doi", "position", "score", "ema", "stddev")


def adaptive_average_series(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME, period: int = 10
) -> DataFrame:
    """Compute Kaufman's efficiency ratio and adaptive moving average over the daily series.

    The average responds quickly to a steady trend and very slowly to noise. Returns one row per eligible
    publication and position after ``period``.
    """
    smoothed_df = series.adaptive_averages(
        build_dense_series(Inputs(spark, data_dir), [TODAY], as_of), period
    )
    return smoothed_df.select("doi", "position", "score", "ker", "kama")


def score_bursts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Detect the windows in each publication's weekly series with a z-score of at least ``min_z_score``.

    ``z_score`` uses the mean and standard deviation of all 60 windows. A constant series has no bursts.
    """
    bursts_df = series.detect_bursts(
        build_dense_series(Inputs(spark, data_dir), [WEEK], as_of), min_z_score
    )
    return bursts_df.select("doi", "position", "window_start", "score", "z_score")


def sens_slope(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compute the exact Theil-Sen slope for each eligible publication and horizon.

    The slope is the median change per position over all pairs of tier rows, so it is robust to a single viral post.
    """
    inputs = Inputs(spark, data_dir)
    slopes_df = slopes.median_slopes(
        build_score_lookback(inputs, inputs.horizons(), as_of)
    )
    return slopes_df.select("horizon", "doi", "tier_rows", "slope")


def approx_sens_slope(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compute the Theil-Sen slope over a month of raw points.

    Viral publications have too many pairs to enumerate. Inversion counting is cheap enough to find the exact median
    at any series length, so there is no approximation error.
    """
    lookback = build_score_lookback(
        Inputs(spark, data_dir), [MONTH.on_raw_points()], as_of
    ).materialized()
    return slopes.median_slopes(lookback).select(
        "doi", col("tier_rows").alias("points"), "slope"
    )


def trend_significance(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the Mann-Kendall test for a statistically significant trend over the last six hours.

    ``direction`` is ``increasing`` or ``decreasing`` if significant at the two-sided 5% level, otherwise ``no trend``.
    """
    results_df = slopes.mann_kendall(
        build_score_lookback(Inputs(spark, data_dir), [CURRENTLY], as_of).materialized()
    )
    return results_df.select(
        "doi", col("tier_rows").alias("points"), "s", "s_variance", "z", "direction"
    )
