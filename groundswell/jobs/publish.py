"""Publish the serving tables: KPIs, the trend snapshot and its history, topic tables and digests."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from groundswell.functions.time import timestamp_literal
from groundswell.jobs.tiers import expire_kpis
from groundswell.operators.charts import rank_listed, rank_by_score, with_publication
from groundswell.operators.digest import BOARD, digests, top_publications
from groundswell.operators.kpis import global_kpis, minutely_kpis, minutely_runs
from groundswell.operators.lookback import Lookback
from groundswell.operators.topics import topic_members, topic_trends
from groundswell.operators.trends import trend_table
from groundswell.runtime import run_concurrently, materialize
from groundswell.schemas import TREND_KEY, TREND_MEASURES, TREND_SCORES
from groundswell.settings import COVID, TODAY, Horizon, Topic
from groundswell.sources.database import Database
from groundswell.sources.inputs import Inputs
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import (
    HISTORY,
    KPIS,
    LEADERBOARDS,
    OUTBOX,
    SNAPSHOT,
    TOPIC_MEMBERS,
    TOPIC_TRENDS,
    Store,
)
from groundswell.sources.tables import Table
from groundswell.timeline import DAY_S, TimeRange, floor_time, to_micros


def run_mark(horizon: Horizon) -> str:
    """Return the marker key for the run time of a horizon's last published trends."""
    return f"trends_of.{horizon.name}"


def revision_marker_key(horizon: Horizon) -> str:
    """Return the marker key for the tier table revision that a horizon's published trends were computed from."""
    return f"trends_know.{horizon.name}"


def get_current_revisions(store: Store, horizons: Sequence[Horizon]) -> dict[str, int]:
    """Return the current revision of each horizon's tier table, keyed by :func:`revision_marker_key`."""
    return {
        revision_marker_key(horizon): store.table_of(horizon.tier)[0].pointer.revision
        for horizon in horizons
    }


def publish_kpis(store: Store, lookback: Lookback) -> None:
    """Write the runs' KPIs to the KPI table, replacing all earlier results for the same horizon and run time."""
    store[KPIS].replace_runs(lookback.runs, global_kpis(lookback))


def backfill_kpis(
    store: Store, tier_rows: DataFrame, horizon: Horizon, as_of: datetime
) -> None:
    """Rebuild a horizon's per-minute KPIs for the retention period, and drop older runs."""
    expire_kpis(store, as_of)
    store[KPIS].replace_runs(
        minutely_runs(store.spark, horizon, as_of),
        minutely_kpis(tier_rows, horizon, as_of),
    )


def record_trends(store: Store, lookback: Lookback) -> DataFrame:
    """Compute trends for the given runs in one plan, overwrite those runs in the history and return the trends."""
    return store[HISTORY].replace_runs(lookback.runs, trend_table(lookback)).rows


def publish_trends(
    store: Store, lookback: Lookback, database: Database | None = None
) -> DataFrame:
    """Write one run time's trends to the history, the snapshot and any database snapshot, and return them.

    A horizon without trends keeps its old snapshot rows, and a failed computation publishes nothing.
    """
    revisions = get_current_revisions(store, lookback.horizons)
    trends = record_trends(store, lookback)
    store[SNAPSHOT].replace_groups(trends)
    if database:
        database.replace(SNAPSHOT.name, trends, group="duration", keys=list(TREND_KEY))
    store.note(
        revisions
        | dict.fromkeys(
            map(run_mark, lookback.horizons), to_micros(lookback.run_times[-1])
        )
    )
    return trends


def read_snapshot(store: Store, duration: str) -> DataFrame:
    """Read one horizon of the stored snapshot, ordered by descending score."""
    return (
        store[SNAPSHOT].read(group=duration).orderBy(desc("score"), "publication_doi")
    )


def read_database_snapshot(database: Database) -> DataFrame:
    """Read the database snapshot, left-joined with the rank and title from its topic table."""
    # Join in Spark, because database collations may ignore case or trailing spaces.
    ranks = database.read(TOPIC_TRENDS.name).select(
        *TREND_KEY, "trending_ranking", "title"
    )
    return (
        database.read(SNAPSHOT.name)
        .join(ranks, list(TREND_KEY), "left")
        .select(*ranks.columns, *TREND_MEASURES)
    )


def _in_topics(topics: Sequence[Topic]) -> Column:
    return col("topic").isin([topic.name for topic in topics])


def _replace_topics(table: Table, df: DataFrame, topics: Sequence[Topic]) -> None:
    """Atomically replace all rows for ``topics`` with ``df``, provided there are no duplicate keys."""
    table.replace(
        table.read()
        .filter(~_in_topics(topics))
        .unionByName(df.select(*table.spec.columns))
    )


def get_topic_members(
    store: Store, inputs: Inputs, topics: Sequence[Topic]
) -> DataFrame:
    """Return the stored publications for ``topics``, recomputing membership only if the terms or mentions changed."""
    input_version = inputs.edition("discussion_data", "discussion_data_points")
    if stale_topics := [
        topic
        for topic in topics
        if store.position(f"members.{topic.name}") != input_version
    ]:
        _replace_topics(
            store[TOPIC_MEMBERS],
            topic_members(inputs.leading_entities(), stale_topics),
            stale_topics,
        )
        store.note({f"members.{topic.name}": input_version for topic in stale_topics})
    return store[TOPIC_MEMBERS].read().filter(_in_topics(topics))


def refresh_topic_table(
    store: Store,
    trends: DataFrame,
    inputs: Inputs,
    topics: Sequence[Topic] = (COVID,),
    table: TableSpec = TOPIC_TRENDS,
) -> None:
    """Replace each topic's rows in ``table`` with the ranked ``trends`` whose top entities include that topic."""
    publications = inputs["publications"]
    ranked, members = run_concurrently(
        store.spark,
        lambda: rank_listed(trends, publications),
        lambda: get_topic_members(store, inputs, topics),
    )
    _replace_topics(
        store[table],
        with_publication(topic_trends(ranked, members), publications),
        topics,
    )


def read_full_snapshot(store: Store, database: Database | None = None) -> DataFrame:
    """Read the trend snapshot used for rankings from the database if given, otherwise from the store."""
    if database is None:
        return store[SNAPSHOT].read()
    df = database.read(SNAPSHOT.name)
    snapshot = (
        df
        if "computed_at" in df.columns
        else df.withColumn("computed_at", lit(None).cast("timestamp"))
    )
    return snapshot.select(*SNAPSHOT.columns)


def database_topic_table(topic: Topic) -> str:
    """Return a topic's default database table name, which the database's ``names`` can override."""
    if topic.name == COVID.name:
        return TOPIC_TRENDS.name
    slug = re.sub("[^a-z0-9]", "", topic.name.lower())[:20]
    return f"{TOPIC_TRENDS.name}_{slug}_{zlib.crc32(topic.name.encode()):08x}"


def publish_topics(
    store: Store, inputs: Inputs, topics: Sequence[Topic] = (COVID,)
) -> None:
    """Refresh the topic table from :func:`read_full_snapshot`, and write a table per topic to any configured database."""
    refresh_topic_table(
        store, read_full_snapshot(store, inputs.database), inputs, topics
    )
    for topic in topics if inputs.database else ():
        topic_df = (
            store[TOPIC_TRENDS]
            .read()
            .filter(_in_topics([topic]))
            .drop("computed_at", "topic")
        )
        inputs.database.replace(database_topic_table(topic), topic_df)


def read_topic_table(store: Store, topic: Topic = COVID) -> DataFrame:
    """Read one topic's rows from the stored topic table, ordered by rank."""
    return (
        store[TOPIC_TRENDS]
        .read()
        .filter(_in_topics([topic]))
        .orderBy("trending_ranking", "duration", "publication_doi")
    )


def refresh_leaderboards(
    store: Store,
    trends: DataFrame,
    publications: DataFrame,
    members: DataFrame,
    topics: Sequence[Topic],
) -> None:
    """Replace the topics' leaderboards with their catalogued members' trends, ranked overall and per leaderboard."""
    leaderboards = topic_trends(
        rank_listed(trends.select(*TREND_SCORES), publications), members
    )
    _replace_topics(
        store[LEADERBOARDS], rank_by_score(leaderboards, BOARD, "topic_ranking"), topics
    )


def enqueue_digests(store: Store, drafts: DataFrame, as_of: datetime) -> DataFrame:
    """Append the publishable digests to the outbox and return all drafts.

    Each topic and duration gets one digest per UTC day. Later runs never overwrite it, as it may already have been sent.
    """
    day = floor_time(as_of, DAY_S)
    drafts = materialize(drafts)
    publishable = drafts.filter("publishable").withColumn("day", timestamp_literal(day))
    store[OUTBOX].append(
        publishable.join(
            store[OUTBOX].read(TimeRange.since(day)), list(OUTBOX.keys), "left_anti"
        )
    )
    return drafts


def enqueue_daily_digest(
    store: Store,
    inputs: Inputs,
    as_of: datetime,
    topics: Sequence[Topic] = (COVID,),
    table: TableSpec = TOPIC_TRENDS,
) -> DataFrame:
    """Enqueue a digest of today's top publications for each topic, read from a stored topic table."""
    today_trends = store[table].read(group=TODAY.name).filter(_in_topics(topics))
    leaderboard = today_trends.select(
        *BOARD, "publication_doi", "trending_ranking", "title"
    )
    top_ranked = top_publications(
        leaderboard, inputs["publication_authors"], inputs["authors"]
    )
    return enqueue_digests(store, digests(top_ranked, topics, [TODAY.name]), as_of)
