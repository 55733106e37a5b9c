"""Queries for publication eligibility, rankings, and rank changes across time and settings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from groundswell.functions.time import in_time_range
from groundswell.operators import charts
from groundswell.operators.attention import attention_by_year
from groundswell.operators.authors import author_ranking
from groundswell.operators.lookback import Lookback
from groundswell.operators.points import distinct_point_keys
from groundswell.operators.rollup import cascade, tier_aggregates
from groundswell.operators.topics import entity_ranking
from groundswell.operators.trends import decayed_scores, eligible_scores, post_count
from groundswell.plans.common import RUN_TIME, build_score_lookback
from groundswell.schemas import PUBLICATION_DETAILS
from groundswell.settings import MONTH, WEEK, YEAR
from groundswell.sources.inputs import Inputs
from groundswell.timeline import TimeRange

THRESHOLDS = (0, 1, 2, 5, 10, 20, 30, 50, 100)


def rank_catalogued_trends(inputs: Inputs, as_of: datetime) -> DataFrame:
    """Rank the trends of catalogued publications per horizon, skipping the more expensive metrics."""
    trends = eligible_scores(inputs["raw_points"], inputs.horizons(), as_of).filter(
        "fully_measured"
    )
    return charts.rank_listed(
        trends.drop("fully_measured", "computed_at"), inputs["publications"]
    )


def _post_counts(inputs: Inputs, as_of: datetime) -> Lookback:
    return Lookback.from_points(
        inputs.points(), inputs.horizons(), as_of, tier_aggregates("count")
    )


def eligible_publications(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the publications with enough tier rows to qualify for trend calculation in each horizon.

    Eligibility counts tier rows, not posts, and requires strictly more than the horizon's minimum.
    """
    lookback = _post_counts(Inputs(spark, data_dir), as_of)
    eligible = lookback.per_eligible_series(
        post_count().alias("posts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return eligible.select(
        "horizon", "doi", "tier_rows", "posts", "first_ts", "last_ts"
    )


def eligibility_threshold_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Report each horizon's coverage at several minimum counts, to help tune the eligibility threshold.

    Returns one row per horizon and threshold, with the counts of eligible publications, their tier rows and their
    posts, and their share of all posts.
    """
    return charts.threshold_curve(
        _post_counts(Inputs(spark, data_dir), as_of), THRESHOLDS
    )


def decayed_score_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Rank this month's trending publications directly from raw points.

    This is a lightweight query that needs no tiers. Publications with more than 30 points are ranked by the sum of
    their time-decayed scores.
    """
    lookback = build_score_lookback(
        Inputs(spark, data_dir), [MONTH.on_raw_points()], as_of
    )
    ranked = charts.chart(lookback, F.sum("score").alias("raw_score"))
    return ranked.select(
        "doi",
        col("tier_rows").alias("points"),
        "raw_score",
        "score",
        "trending_ranking",
    )


def ranked_publications(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the overall ranking for each horizon, with title, date and citations.

    Publications missing from the catalogue are filtered out before ranking. Topic leaderboards and digests show
    these ranks.
    """
    inputs = Inputs(spark, data_dir)
    ranked = charts.with_publication(
        rank_catalogued_trends(inputs, as_of), inputs["publications"]
    )
    return ranked.select(
        "duration",
        "publication_doi",
        "trending_ranking",
        "score",
        "count",
        *PUBLICATION_DETAILS,
    )


def rank_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compute day-over-day entries, exits and rank changes in the weekly ranking.

    Returns one row per publication in either ranking. ``rank_gain`` is positive when the rank improved.
    """
    run_times = (as_of - timedelta(days=1), as_of)
    return charts.compute_rank_changes(
        charts.chart(build_score_lookback(Inputs(spark, data_dir), [WEEK], run_times)),
        *run_times,
    )


def trend_lifecycle(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Summarize each publication's entry, peak, best rank and longest streak over all daily runs of the weekly ranking.

    A ranking is computed at every UTC midnight up to ``as_of``. ``spells`` counts the separate streaks in it.
    """
    points = Inputs(spark, data_dir).points()
    tier_rows = cascade(
        points, {WEEK.tier: TimeRange.before(as_of)}, tier_aggregates("score")
    )
    return charts.lifecycles(charts.daily_charts(tier_rows, WEEK, as_of))


def horizon_rank_matrix(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Pivot each publication's ranks into one column per horizon, to distinguish spikes from sustained attention.

    The rank is null for horizons in which the publication is not eligible.
    """
    inputs = Inputs(spark, data_dir)
    return charts.rank_matrix(build_score_lookback(inputs, inputs.horizons(), as_of))


def decay_rate_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Rank the same week using each horizon's decay rate.

    ``rank_gain`` is the number of positions a publication would gain if the week used the rate of the ``rate_of``
    horizon, which shows how sensitive the ranking is to that setting.
    """
    inputs = Inputs(spark, data_dir)
    rates = {horizon.name: horizon.decay_per_s for horizon in inputs.horizons()}
    return charts.compare_decay_rates(
        build_score_lookback(inputs, [WEEK], as_of), rates, baseline=WEEK.name
    )


def entity_trend_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Rank this week's trending entities by the scores of the publications in which they are a top entity.

    Useful for discovering topics that are not yet watched. ``top_doi`` is the entity's highest-scoring publication.
    """
    inputs = Inputs(spark, data_dir)
    return entity_ranking(
        decayed_scores(build_score_lookback(inputs, [WEEK], as_of)),
        inputs.leading_entities(),
    )


def author_trend_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Rank this week's trending authors by the scores of their publications.

    ``score`` credits each author with a publication's full score; ``shared_score`` splits it equally among co-authors.
    """
    inputs = Inputs(spark, data_dir)
    scores = decayed_scores(build_score_lookback(inputs, [WEEK], as_of))
    return author_ranking(scores, inputs["publication_authors"], inputs["authors"])


def attention_by_publication_year(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compare the past year's post counts with citation counts, grouped by publication year.

    ``rank_correlation`` is the Spearman correlation between post and citation counts within a publication year. It is
    null if either count is constant.
    """
    inputs = Inputs(spark, data_dir)
    posts = distinct_point_keys(
        inputs["raw_points"].filter(in_time_range(YEAR.range_at(as_of)))
    )
    return attention_by_year(posts, inputs["publications"])
