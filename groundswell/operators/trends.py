"""Build the trend table: 17 metrics per eligible publication and run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    floor,
    isnotnull,
    try_divide,
    when,
)

from groundswell.functions.time import as_utc, seconds_between
from groundswell.operators import long_series
from groundswell.operators.blocks import to_blocks
from groundswell.operators.forecast import with_forecast
from groundswell.operators.lookback import RUN_KEY, SERIES_KEY, Lookback, RunTimes
from groundswell.operators.points import POINT_KEY_COLUMNS, latest, deduplicate_points
from groundswell.operators.ranking import with_rank
from groundswell.operators.rollup import tier_aggregates
from groundswell.operators.series import (
    dense_and_stored_series,
    dense_series,
    with_indicators,
)
from groundswell.operators.skew import broadcast_if_small, max_rows_per_task
from groundswell.operators.slopes import median_slopes, slope_of
from groundswell.runtime import materialize
from groundswell.schemas import TIER_FIELDS, TREND_SCORES, TRENDS
from groundswell.settings import Horizon

# Output metrics that are the unweighted mean of a field.
FIELD_MEANS = {
    "abstract_difference": "contains_abstract_raw",
    "mean_sentiment": "sentiment_raw",
    "mean_length": "length",
    "mean_questions": "questions",
    "mean_exclamations": "exclamations",
    "mean_bot_rating": "bot_rating",
}
ENGAGEMENT = ["count", "sum_followers", "mean_score", "mean_age", *FIELD_MEANS]

PUBLISHED_NAMES = {
    "doi": "publication_doi",
    "horizon": "duration",
    "slope": "trending",
    "forecast": "projected_change",
}


def post_count() -> Column:
    """Sum the post counts of the aggregated rows."""
    return F.sum("count").cast("bigint")


def _engagement_aggregates() -> list[Column]:
    """Build the engagement aggregates. Means are over tier rows and are not weighted by post count."""
    rounded_age_s = floor(seconds_between("ts", "computed_at") + 0.5)
    return [
        post_count().alias("count"),
        F.sum("followers").alias("sum_followers"),
        avg(try_divide("score", "count")).alias("mean_score"),
        avg(when(isnotnull("length"), rounded_age_s)).alias("mean_age"),
        *(avg(field).alias(name) for name, field in FIELD_MEANS.items()),
    ]


def engagement(lookback: Lookback) -> DataFrame:
    """Compute engagement metrics for every series, eligible or not. A metric is null if its field has no values."""
    return lookback.per_series(*_engagement_aggregates())


def decayed_scores(lookback: Lookback, *aggregates: Column) -> DataFrame:
    """Compute the time-decayed ``score`` used for ranking, plus any extra ``aggregates``, per eligible series."""
    return lookback.per_eligible_series(
        *aggregates, F.sum(lookback.decayed_score).alias("score")
    )


def _scores_with_complete_measures(lookback: Lookback) -> DataFrame:
    return decayed_scores(lookback, *_engagement_aggregates()).dropna(subset=ENGAGEMENT)


def trend_table(lookback: Lookback) -> DataFrame:
    """Compute all 17 metrics, dropping any series that is missing one because a field is entirely null.

    The first pass computes totals to determine each series' eligibility and length. The second collects the scores
    of eligible series only. Because the input is read twice, pass stored tiers or a materialized lookback.
    """
    totals = materialize(_scores_with_complete_measures(lookback))
    scores = lookback.rows.select(*SERIES_KEY, "ts", "score")
    is_long = col("tier_rows") > max_rows_per_task(totals.sparkSession)
    short_df = dense_and_stored_series(
        lookback, scores.join(totals.filter(~is_long), SERIES_KEY, "left_semi")
    )
    series = short_df.select(*SERIES_KEY, "scores", slope_of("stored_scores"))
    if not totals.filter(is_long).isEmpty():
        long_rows = scores.join(
            broadcast_if_small(totals.filter(is_long).select(*SERIES_KEY, "tier_rows")),
            SERIES_KEY,
        )
        long_df = dense_series(lookback, long_rows).join(
            long_series.median_slopes(to_blocks(long_rows)), SERIES_KEY
        )
        series = series.unionByName(long_df.select(*series.columns))
    metrics = totals.join(
        with_forecast(with_indicators(series)).hint("merge"), SERIES_KEY
    )
    return metrics.withColumnsRenamed(PUBLISHED_NAMES).select(*TRENDS)


def eligible_scores(
    write_log: DataFrame, horizons: Sequence[Horizon], as_of: RunTimes
) -> DataFrame:
    """Compute ``score`` and ``count`` for every eligible series directly from a write log, without stored tiers.

    ``fully_measured`` indicates whether the series has a row in :func:`trend_table`. It is derived from a bitmask
    of non-null fields, so the fields themselves are never shuffled.
    """
    non_null_bits = [
        when(isnotnull(field), 1 << index).otherwise(0)
        for index, field in enumerate(TIER_FIELDS)
    ]
    flagged_points = deduplicate_points(
        write_log.withColumn("fields_seen", sum(non_null_bits))
    )
    aggregates = {**tier_aggregates("score", "count"), "fields_seen": bit_or}
    scores = decayed_scores(
        Lookback.from_points(flagged_points, horizons, as_of, aggregates),
        post_count().alias("count"),
        (bit_count(bit_or("fields_seen")) == len(TIER_FIELDS)).alias("fully_measured"),
    )
    return scores.withColumnsRenamed(PUBLISHED_NAMES).select(
        *TREND_SCORES, "fully_measured"
    )


def event_trends(
    events: DataFrame,
    *,
    key: str,
    time: str,
    score: str,
    version: str,
    horizon: Horizon,
    as_of: datetime,
) -> DataFrame:
    """Compute score, rank, indicators and slope per ``key`` for any table of scored events.

    Events need a key, a timestamp and a finite score; timestamps without a time zone are treated as UTC. Events are
    deduplicated by key and timestamp, keeping the highest ``version`` and breaking ties by highest score.
    """
    normalized_df = events.select(key, time, col(score).cast("double"), version).toDF(
        "doi", "ts", "score", "seq"
    )
    if dict(normalized_df.dtypes)["ts"] == "timestamp_ntz":
        normalized_df = normalized_df.withColumn("ts", as_utc("ts"))
    valid_df = normalized_df.filter(isnotnull("doi") & (F.abs("score") < float("inf")))
    points = latest(valid_df, POINT_KEY_COLUMNS, ["seq", "score"])
    lookback = Lookback.from_points(
        points, [horizon.on_raw_points()], as_of, tier_aggregates("score")
    ).materialized()
    return (
        with_rank(decayed_scores(lookback), RUN_KEY, col("score"), "trending_ranking")
        .join(with_indicators(dense_series(lookback)), SERIES_KEY)
        .join(median_slopes(lookback).drop("tier_rows"), SERIES_KEY)
        .select(
            "doi",
            "tier_rows",
            "score",
            "trending_ranking",
            "ema",
            "stddev",
            "ker",
            "kama",
            "slope",
        )
        .withColumnsRenamed({"tier_rows": "points", "slope": "trending", "doi": key})
    )
