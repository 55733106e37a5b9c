"""Plans for topic membership, leaderboards and digests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from groundswell.jobs import catalogue, publish
from groundswell.operators import authors, digest, topics
from groundswell.operators.charts import with_publication
from groundswell.operators.lookback import Lookback
from groundswell.operators.skew import build_hot_key_predicate
from groundswell.operators.trends import eligible_scores
from groundswell.plans.charts import rank_catalogued_trends
from groundswell.plans.common import RUN_TIME, create_scratch_store
from groundswell.runtime import run_concurrently
from groundswell.settings import TODAY
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import (
    LEADERBOARDS,
    SCORE_SNAPSHOT,
    SNAPSHOT,
    TOPIC_CHART,
    Store,
)


def _members(inputs: Inputs) -> DataFrame:
    return topics.topic_members(inputs.leading_entities(), inputs.topics())


def _trend_scores(inputs: Inputs, as_of: datetime) -> DataFrame:
    return eligible_scores(inputs["raw_points"], inputs.horizons(), as_of).filter(
        "fully_measured"
    )


def _top_publications(inputs: Inputs, as_of: datetime) -> DataFrame:
    leaderboards = topics.topic_trends(
        rank_catalogued_trends(inputs, as_of), _members(inputs)
    ).drop("count")
    top_publications = digest.top_publications(
        leaderboards, inputs["publication_authors"], inputs["authors"]
    )
    return with_publication(top_publications, inputs["publications"])


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most-mentioned entities in each publication's discussion.

    Mentions of the same text are summed across term IDs. Ties share a rank, so a publication can have more than three.
    """
    return Inputs(spark, data_dir).leading_entities()


def topic_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publications that belong to each tracked topic.

    A publication belongs to a topic if one of its top entities contains the topic name as a literal,
    case-sensitive substring.
    """
    return _members(Inputs(spark, data_dir))


def topic_score_series(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each tracked topic's daily score and share of the total score over one year.

    Every topic has a row for every UTC day; days without activity are zero-filled.
    """
    inputs = Inputs(spark, data_dir)
    return topics.daily_topic_scores(
        inputs.points(), _members(inputs), inputs.topics(), days=365, until=as_of
    )


def topic_leaderboard(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Publish trends for all horizons, refresh the COVID-19 table from that snapshot and return it ordered by rank.

    Ranks come from the overall chart, so they can have gaps. Each row includes the catalogue metadata and all 17
    measures.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, inputs.horizons())
    is_hot_key = build_hot_key_predicate(inputs["raw_points"], "doi")
    lookback = Lookback.from_points(
        inputs.points(), store.horizons, as_of, crowded=is_hot_key
    )
    publish.publish_trends(store, lookback.materialized())
    publish.refresh_topic_table(store, store[SNAPSHOT].read(), inputs)
    return publish.read_topic_table(store).drop("computed_at", "topic")


def daily_digest(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Build the morning digest of today's top three COVID-19 publications and enqueue it in the outbox if publishable.

    Always returns one row. Titles are truncated until the text fits in 280 characters.
    """
    inputs = Inputs(spark, data_dir)
    today_horizons = [
        horizon for horizon in inputs.horizons() if horizon.name == TODAY.name
    ]
    trends = eligible_scores(inputs["raw_points"], today_horizons, as_of).filter(
        "fully_measured"
    )
    store = create_scratch_store(inputs)
    publish.refresh_topic_table(store, trends, inputs, table=TOPIC_CHART)
    return publish.enqueue_daily_digest(store, inputs, as_of, table=TOPIC_CHART)


def multi_topic_leaderboards(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Publish the leaderboards for all tracked topics and horizons to one table and return its rows.

    ``trending_ranking`` is the rank in the overall chart and ``topic_ranking`` is the rank within the topic.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    trends = _trend_scores(inputs, as_of)
    publish.refresh_leaderboards(
        store, trends, inputs["publications"], _members(inputs), inputs.topics()
    )
    return store[LEADERBOARDS].read().drop("count", "computed_at")


def catalogue_change_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    new_publications: str = "pub_date >= DATE '2024-01-29'",
    new_mentions: str = "discussion_data_point_id % 4 = 0",
) -> DataFrame:
    """Store trends and leaderboards, ingest a second catalogue batch and report the leaderboard changes.

    The two SQL predicates select the second batch. Returns one row per topic, horizon and publication on the old or new
    leaderboard, with its overall ``old_rank`` and ``new_rank`` and a ``change`` of ``entered``, ``left``, ``moved`` or
    ``same``. The second run does not recompute trends and re-ranks entities only for publications with new mentions.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    tracked_topics = inputs.topics()

    def get_batch(is_new: bool) -> dict[str, DataFrame]:
        return {
            "publications": inputs["publications"].filter(
                expr(new_publications).eqNullSafe(True) == is_new
            ),
            "mentions": inputs["discussion_data_points"].filter(
                expr(new_mentions).eqNullSafe(True) == is_new
            ),
        }

    run_concurrently(
        spark,
        lambda: store[SCORE_SNAPSHOT].replace_groups(_trend_scores(inputs, as_of)),
        lambda: catalogue.ingest_catalogue_batch(
            store, "first", terms=inputs["discussion_data"], **get_batch(is_new=False)
        ),
    )
    catalogue.refresh_leaderboards(store, tracked_topics, SCORE_SNAPSHOT)

    reopened_store = Store(spark, store.root)
    catalogue.ingest_catalogue_batch(reopened_store, "second", **get_batch(is_new=True))
    return catalogue.refresh_leaderboards(
        reopened_store, tracked_topics, SCORE_SNAPSHOT
    )


def topic_top_publications(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the top three publications per tracked topic and horizon, each with one author.

    These are the publications listed in digests. Publications without a known author are skipped.
    """
    detail_columns = [
        "publication_doi",
        "trending_ranking",
        "score",
        "author_id",
        "author_name",
        "title",
    ]
    return _top_publications(Inputs(spark, data_dir), as_of).select(
        "topic", "duration", "position", *detail_columns
    )


def multi_topic_digests(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Build a digest per tracked topic and horizon and enqueue the publishable ones in the outbox.

    A topic without publications still gets its header and footer.
    """
    inputs = Inputs(spark, data_dir)
    durations = [horizon.name for horizon in inputs.horizons()]
    drafts = digest.digests(
        _top_publications(inputs, as_of), inputs.topics(), durations
    )
    return publish.enqueue_digests(create_scratch_store(inputs), drafts, as_of)


def publication_bylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short byline with surname and title for each publication that has an author.

    Titles over 100 characters are truncated at a space, as in digests.
    """
    inputs = Inputs(spark, data_dir)
    return authors.bylines(
        inputs["publications"], inputs["publication_authors"], inputs["authors"]
    )
