"""Train on daily history to predict which publications discussed today will have high activity tomorrow."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, log1p, zeroifnull

from groundswell.functions.time import (
    timestamp_literal,
    seconds_between,
    window_end,
    window_number,
)
from groundswell.timeline import DAY_S, HOUR_S

# A day is labelled busy if it has more than this many points.
BUSY_POINTS = 10
# Point counts in the final hours of a day distinguish rising activity from declining activity.
RECENT_HOURS = {"last_12_hours": 12, "last_6_hours": 6, "last_2_hours": 2}
FEATURES = ("recent_points", *RECENT_HOURS, "day_before", "week_before")


def build_daily_candidates(points: DataFrame) -> DataFrame:
    """Build one feature row per UTC ``midnight`` and DOI with points on the preceding day.

    The :data:`FEATURES` use only data from before that midnight; the ``outcome`` label is whether the next day was
    busy. Points are pre-aggregated by day, so a DOI's window partition has one row per day regardless of volume.
    """
    age_s = seconds_between("ts", "midnight")
    recent_counts = [
        count_if(age_s <= hours * HOUR_S).alias(name)
        for name, hours in RECENT_HOURS.items()
    ]
    daily_window = Window.partitionBy("doi").orderBy("day")

    def count_points_between(start_offset: int, end_offset: int) -> Column:
        return zeroifnull(
            F.sum("recent_points").over(
                daily_window.rangeBetween(start_offset, end_offset)
            )
        )

    return (
        points.withColumn("midnight", window_end("ts", DAY_S))
        .groupBy("doi", "midnight")
        .agg(count("*").alias("recent_points"), *recent_counts)
        .withColumn("day", window_number("midnight", DAY_S))
        .select(
            "*",
            count_points_between(-1, -1).alias("day_before"),
            count_points_between(-6, -1).alias("week_before"),
            (count_points_between(1, 1) > BUSY_POINTS).alias("outcome"),
        )
    )


def _with_features(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn(
        "features", array_to_vector(array(*map(log1p, FEATURES)))
    )


def train(candidates: DataFrame, before: datetime) -> LogisticRegressionModel:
    """Fit a logistic regression on the candidates whose outcome was known by ``before``."""
    labelled_df = candidates.filter(
        col("midnight") <= timestamp_literal(before - timedelta(days=1))
    )
    train_df = labelled_df.select(
        col("outcome").cast("bigint").alias("label"), *FEATURES
    )
    # Laplace smoothing: one all-zero example per class keeps the fit defined on a short or single-class history.
    prior_df = candidates.sparkSession.range(2, numPartitions=1).select(
        "id", *(lit(0) for _ in FEATURES)
    )
    return LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        _with_features(train_df.union(prior_df))
    )


def predict(
    candidates: DataFrame, model: LogisticRegressionModel, midnight: datetime
) -> DataFrame:
    """Predict the ``probability`` of a busy day for each candidate at ``midnight``."""
    scored_df = model.transform(
        _with_features(
            candidates.filter(col("midnight") == timestamp_literal(midnight))
        )
    )
    # Round because the last digits depend on the order in which task gradients were summed.
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored_df.select(
        "doi", "recent_points", "outcome", probability.alias("probability")
    )
