"""Build charts (publications ranked by decayed score) and compare them across time, horizons and settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from groundswell.functions.time import (
    decay_weight,
    timestamp_literal,
    add_seconds,
    window_end,
    window_number,
)
from groundswell.operators.lookback import RUN_KEY, Lookback
from groundswell.operators.ranking import with_rank
from groundswell.operators.trends import decayed_scores, post_count
from groundswell.runtime import literal_frame
from groundswell.settings import Horizon
from groundswell.timeline import DAY_S


def rank_by_score(
    scores: DataFrame, partition_cols: Sequence[str], rank_col: str = "trending_ranking"
) -> DataFrame:
    """Rank rows by ``score`` within each group of ``partition_cols``."""
    return with_rank(scores, partition_cols, col("score"), rank_col)


def value_at_max_score(column: str) -> Column:
    """Return an aggregate that takes ``column`` from the row with the highest ``score``. Ties take the lowest value."""
    return min_by(column, struct(0 - col("score"), column))


def chart(lookback: Lookback, *aggregates: Column) -> DataFrame:
    """Return the eligible series with their ``score`` and ``trending_ranking`` within each run."""
    return rank_by_score(decayed_scores(lookback, *aggregates), RUN_KEY)


def rank_listed(trends: DataFrame, publications: DataFrame) -> DataFrame:
    """Drop trends with no match in ``publications``, then add ``trending_ranking`` per ``duration``."""
    listed_dois = publications.select(col("doi").alias("publication_doi"))
    return rank_by_score(
        trends.join(listed_dois, "publication_doi", "left_semi"), ["duration"]
    )


def with_publication(trends: DataFrame, publications: DataFrame) -> DataFrame:
    """Join publication metadata onto trends. Apply this after ranking to keep long titles out of the sort."""
    return trends.join(
        publications.withColumnRenamed("doi", "publication_doi"), "publication_doi"
    )


def compute_rank_changes(
    charts: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return each publication's score and rank in two runs of one horizon, and its ``movement`` between them."""
    pivot_columns = [
        F.max(
            when(col("computed_at") == timestamp_literal(run_time), col(column))
        ).alias(f"{prefix}_{name}")
        for name, column in (("score", "score"), ("rank", "trending_ranking"))
        for prefix, run_time in (("old", old_time), ("new", new_time))
    ]
    gain = col("old_rank") - col("new_rank")
    movement = (
        when(isnull("old_rank"), "entered")
        .when(isnull("new_rank"), "left")
        .when(gain > 0, "up")
        .when(gain < 0, "down")
        .otherwise("same")
    )
    return (
        charts.groupBy("doi")
        .agg(*pivot_columns)
        .withColumns({"rank_gain": gain, "movement": movement})
    )


def rank_matrix(lookback: Lookback) -> DataFrame:
    """Pivot the ranks at a single run time into ``rank_<horizon>`` columns and count each publication's horizons."""
    ranks = [
        F.max(when(col("horizon") == horizon.name, col("trending_ranking"))).alias(
            f"rank_{horizon.name}"
        )
        for horizon in lookback.horizons
    ]
    return (
        chart(lookback)
        .groupBy("doi")
        .agg(*ranks, count("*").cast("int").alias("horizon_count"))
    )


def compare_decay_rates(
    lookback: Lookback, rates: Mapping[str, float], baseline: str
) -> DataFrame:
    """Rank one run under each named decay rate, with ``rank_gain`` relative to the ``baseline`` rate."""
    sums = [
        F.sum(col("score") * decay_weight("ts", "computed_at", rate)).alias(name)
        for name, rate in rates.items()
    ]
    scores = lookback.per_eligible_series(*sums).unpivot(
        "doi", list(rates), "rate_of", "score"
    )
    rank = col("trending_ranking")
    baseline_rank = F.max(when(col("rate_of") == baseline, rank)).over(
        Window.partitionBy("doi")
    )
    ranked = rank_by_score(scores, ["rate_of"])
    return ranked.select(
        "rate_of", "doi", "score", rank, (baseline_rank - rank).alias("rank_gain")
    )


def threshold_curve(lookback: Lookback, thresholds: Sequence[int]) -> DataFrame:
    """Count the eligible publications, tier rows and posts at each minimum count. Threshold 0 is always included."""
    thresholds = sorted({0, *thresholds})
    eligible_counts = (
        lookback.per_series(post_count().alias("posts"))
        .withColumn("threshold", explode(lit(thresholds)))
        .filter("tier_rows > threshold")
        .groupBy("horizon", "threshold")
        .agg(
            count("*").alias("dois"),
            F.sum("tier_rows").alias("tier_rows"),
            F.sum("posts").alias("posts"),
        )
    )
    all_combinations = literal_frame(
        eligible_counts.sparkSession,
        [
            (horizon.name, threshold)
            for horizon in lookback.horizons
            for threshold in thresholds
        ],
        {"horizon": "string", "threshold": "int"},
    )
    curve = all_combinations.join(
        eligible_counts, ["horizon", "threshold"], "left"
    ).fillna(0)
    return curve.withColumn(
        "post_share",
        try_divide("posts", F.max("posts").over(Window.partitionBy("horizon"))),
    )


def daily_charts(tier_rows: DataFrame, horizon: Horizon, until: datetime) -> DataFrame:
    """Compute the horizon's chart at every UTC midnight up to ``until``. The lookback must be a whole number of days.

    Exponential decay is multiplicative, so each day is aggregated once and then rescaled for each run that includes it.
    """
    lookback_days, remainder_s = divmod(horizon.lookback_s, DAY_S)
    if remainder_s:
        raise ValueError(
            f"The look-back of {horizon.name} is not a whole number of days."
        )

    def decayed_sum(time_col: str, as_of: str) -> Column:
        return F.sum(
            col("score") * decay_weight(time_col, as_of, horizon.decay_per_s)
        ).alias("score")

    scores = (
        tier_rows.withColumn("midnight", window_end("ts", DAY_S))
        .groupBy("doi", "midnight")
        .agg(count("*").alias("tier_rows"), decayed_sum("ts", as_of="midnight"))
        .withColumn("days_later", explode(sequence(lit(0), lit(lookback_days - 1))))
        .withColumn("computed_at", add_seconds("midnight", col("days_later") * DAY_S))
        .filter(col("computed_at") <= timestamp_literal(until))
        .groupBy("doi", "computed_at")
        .agg(
            F.sum("tier_rows").alias("tier_rows"),
            decayed_sum("midnight", as_of="computed_at"),
        )
        .filter(col("tier_rows") > horizon.min_count)
    )
    return rank_by_score(scores, ["computed_at"])


def lifecycles(charts: DataFrame) -> DataFrame:
    """Summarise each publication's history in :func:`daily_charts`. A *spell* is a streak of consecutive chart days."""
    day = window_number("computed_at", DAY_S)
    doi_window = Window.partitionBy("doi").orderBy("computed_at")
    is_consecutive = (day - 1).eqNullSafe(lag(day).over(doi_window))
    return (
        charts.withColumn("entered", when(~is_consecutive, day))
        .withColumn("day_of_spell", day - F.max("entered").over(doi_window) + 1)
        .groupBy("doi")
        .agg(
            F.min("computed_at").alias("first_run"),
            F.max("computed_at").alias("last_run"),
            count("*").alias("runs"),
            count("entered").alias("spells"),
            F.max("day_of_spell").alias("longest_spell"),
            F.min("trending_ranking").alias("best_rank"),
            F.max("score").alias("peak_score"),
            value_at_max_score("computed_at").alias("peak_run"),
        )
    )
