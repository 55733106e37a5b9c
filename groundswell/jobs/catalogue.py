"""Ingest catalogue batches into the store and refresh the leaderboards between trend runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from groundswell.jobs import publish
from groundswell.operators.skew import only_of
from groundswell.operators.topics import leading_entities, topic_members
from groundswell.runtime import run_concurrently, materialize
from groundswell.schemas import INPUTS
from groundswell.settings import Topic
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import LEADERBOARD_KEY, LEADERBOARDS, SNAPSHOT, Store
from groundswell.sources.tables import TableSlice

DOI = "publication_doi"
TERM = "discussion_data_point_id"

PUBLICATIONS = TableSpec(
    "publications", INPUTS["publications"], ["doi"], bucketed_by=["doi"]
)
TERMS = TableSpec("terms", INPUTS["discussion_data"], ["id"], bucketed_by=["id"])
# Include the term in the bucket key to avoid skew: one publication can account for a third of the mentions.
MENTIONS = TableSpec(
    "mentions",
    {**INPUTS["discussion_data_points"], "delivery": "string"},
    [DOI, TERM, "delivery"],
    bucketed_by=[DOI, TERM],
    sought_by=DOI,
)
TOP_ENTITIES = TableSpec(
    "leading_entities",
    {DOI: "string", "value": "string", "mentions": "bigint", "entity_rank": "bigint"},
    [DOI, "value"],
    run=[DOI],
)
CATALOGUE_TABLES = (PUBLICATIONS, TERMS, MENTIONS, TOP_ENTITIES)


def ingest_catalogue_batch(
    store: Store,
    name: str,
    publications: DataFrame | None = None,
    terms: DataFrame | None = None,
    mentions: DataFrame | None = None,
) -> None:
    """Upsert publications and terms, and append mentions.

    Mentions are keyed by the batch ``name``, so re-ingesting a batch at any later time does not double-count them.
    """
    if mentions is not None:
        mentions = (
            mentions.groupBy(DOI, TERM)
            .agg(F.sum("count").alias("count"))
            .withColumn("delivery", lit(name))
        )
    updates = [(PUBLICATIONS, publications), (TERMS, terms), (MENTIONS, mentions)]
    run_concurrently(
        store.spark,
        *(
            partial(store[spec].append, df, name)
            for spec, df in updates
            if df is not None
        ),
    )


def update_top_entities(store: Store) -> None:
    """Re-rank entities only for publications that have new mentions or that mention a new or changed term."""
    tables_by_marker = {
        f"leaders_know.{spec.name}": store[spec] for spec in (MENTIONS, TERMS)
    }
    revisions = {
        marker: table.pointer.revision for marker, table in tables_by_marker.items()
    }
    mentions, terms = (
        table.written_after(store.position(marker) or 0)
        for marker, table in tables_by_marker.items()
    )
    if mentions.parts or terms.parts:
        changed_term_mentions = (
            store[MENTIONS]
            .versions([TableSlice()])
            .join(terms.rows.withColumnRenamed("id", TERM), TERM, "left_semi")
        )
        affected_dois = materialize(
            mentions.rows.select(DOI)
            .union(changed_term_mentions.select(DOI))
            .distinct()
        )
        affected_mentions = store[MENTIONS].current(
            narrow=partial(only_of, wanted=affected_dois, column=DOI)
        )
        store[TOP_ENTITIES].replace_runs(
            affected_dois, leading_entities(affected_mentions, store[TERMS].read())
        )
    store.advance(revisions)


def diff_leaderboards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every entry of either leaderboard with its ``score``, ``old_rank``, ``new_rank`` and ``change`` type."""
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    previous = old.selectExpr(
        *LEADERBOARD_KEY, "score AS old_score", "trending_ranking AS old_rank"
    )
    joined = previous.join(
        new.withColumnRenamed("trending_ranking", "new_rank"), LEADERBOARD_KEY, "full"
    )
    change = (
        when(isnull(old_rank), "entered")
        .when(isnull(new_rank), "left")
        .when(old_rank != new_rank, "moved")
    )
    score = coalesce("score", "old_score").alias("score")
    return joined.select(
        *LEADERBOARD_KEY,
        score,
        old_rank,
        new_rank,
        change.otherwise("same").alias("change"),
    )


def refresh_leaderboards(
    store: Store, topics: Sequence[Topic], trends_spec: TableSpec = SNAPSHOT
) -> DataFrame:
    """Rebuild and publish the leaderboards from the stored trends and catalogue, and return :func:`diff_leaderboards`.

    Trends are not recomputed. The leaderboards are replaced atomically, so a failure leaves the old ones intact.
    """
    update_top_entities(store)
    previous = store[LEADERBOARDS].read()
    members = topic_members(store[TOP_ENTITIES].read(), topics)
    publish.refresh_leaderboards(
        store, store[trends_spec].read(), store[PUBLICATIONS].read(), members, topics
    )
    return diff_leaderboards(previous, store[LEADERBOARDS].read())
