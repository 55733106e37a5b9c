"""Top entities per publication, membership in watched topics, and topic rankings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    date_sub,
    desc,
    explode,
    explode_outer,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
)

from groundswell.functions.time import timestamp_literal, utc_date, in_time_range
from groundswell.operators.charts import value_at_max_score
from groundswell.operators.ranking import with_rank
from groundswell.runtime import literal_frame
from groundswell.settings import Topic
from groundswell.timeline import DAY_S, TimeRange, floor_time

LEADING_ENTITIES = 3


def entity_mentions(mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(publication_doi, value, count)`` for each named-entity mention with a non-null count.

    Both sides of the join come directly from a scan, so adaptive query execution (AQE) can split a skewed term.
    """
    entities = terms.filter("type = 'entity' AND value IS NOT NULL").withColumnRenamed(
        "id", "discussion_data_point_id"
    )
    valid_mentions = mentions.filter("count IS NOT NULL")
    return valid_mentions.join(entities, "discussion_data_point_id").select(
        "publication_doi", "value", "count"
    )


def leading_entities(
    mentions: DataFrame, terms: DataFrame, max_rank: int = LEADING_ENTITIES
) -> DataFrame:
    """Return each publication's top entities by ``mentions``, up to an ``entity_rank`` of ``max_rank``, including ties.

    Only a publication's distinct mention counts are ranked, and the top ones are joined back. Tied entities are
    therefore counted map-side and never sorted by publication, and AQE can split the join if it is skewed.
    """
    totals = (
        entity_mentions(mentions, terms)
        .groupBy("publication_doi", "value")
        .agg(F.sum("count").alias("mentions"))
    )
    rank_window = Window.partitionBy("publication_doi").orderBy(desc("mentions"))
    top_counts = (
        totals.groupBy("publication_doi", "mentions")
        .agg(count("*").alias("ties"))
        .withColumn("entity_rank", F.sum("ties").over(rank_window) - col("ties") + 1)
        .filter(col("entity_rank") <= max_rank)
    )
    top_entities = totals.join(
        top_counts.hint("merge"), ["publication_doi", "mentions"]
    )
    return top_entities.select("publication_doi", "value", "mentions", "entity_rank")


def topic_members(top_entities: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Return one row per topic and publication where a top entity contains the topic name as a literal substring."""
    names = lit(sorted({topic.name for topic in topics})).cast("array<string>")
    return (
        top_entities.withColumn(
            "topic", explode(F.filter(names, lambda name: col("value").contains(name)))
        )
        .groupBy("topic", "publication_doi")
        .agg(
            count("*").alias("matched_values"),
            F.sum("mentions").alias("mentions"),
            F.min("entity_rank").alias("best_rank"),
        )
    )


def topic_trends(ranked_trends: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ranked trends per ``topic``. Ranks come from the overall ranking, so they can have gaps."""
    return ranked_trends.join(
        members.select("publication_doi", "topic"), "publication_doi"
    )


def entity_ranking(scores: DataFrame, top_entities: DataFrame) -> DataFrame:
    """Rank entities by the total ``score`` of the publications in which they are a top entity."""
    totals = (
        top_entities.join(
            scores.select(col("doi").alias("publication_doi"), "score"),
            "publication_doi",
        )
        .groupBy("value")
        .agg(
            count("*").alias("papers"),
            F.sum("score").alias("score"),
            value_at_max_score("publication_doi").alias("top_doi"),
        )
    )
    # Round so that entities with the same publications tie regardless of floating-point summation order.
    return with_rank(totals, [], F.round("score", 4), "entity_ranking")


def daily_topic_scores(
    points: DataFrame,
    members: DataFrame,
    topics: Sequence[Topic],
    days: int,
    until: datetime,
) -> DataFrame:
    """Compute score, ``score_share`` and point and publication counts per topic and full UTC day before ``until``."""
    midnight = floor_time(until, DAY_S)
    per_publication = (
        points.filter(in_time_range(TimeRange.last(days * DAY_S, before=midnight)))
        .groupBy(col("doi").alias("publication_doi"), utc_date("ts").alias("post_date"))
        .agg(F.sum("score").alias("score"), count("*").alias("points"))
    )
    publication_topics = members.groupBy("publication_doi").agg(
        collect_list("topic").alias("topics")
    )
    # Add a null topic to every publication to compute the daily total in the same pass.
    per_topic = (
        per_publication.join(publication_topics, "publication_doi", "left")
        .withColumn(
            "topic", explode_outer(array_append("topics", lit(None).cast("string")))
        )
        .groupBy("topic", "post_date")
        .agg(
            F.sum("score").alias("score"),
            F.sum("points").alias("points"),
            count("*").alias("pub_count"),
        )
    )
    date_spine = (
        literal_frame(
            points.sparkSession, [[topic.name] for topic in topics], {"topic": "string"}
        )
        .withColumn("days_back", explode(sequence(lit(1), lit(days))))
        .select(
            "topic",
            date_sub(utc_date(timestamp_literal(midnight)), "days_back").alias(
                "post_date"
            ),
        )
    )
    daily_total = F.sum(when(isnull("topic"), col("score"))).over(
        Window.partitionBy("post_date")
    )
    return (
        date_spine.join(per_topic, ["topic", "post_date"], "full")
        .fillna(0)
        .withColumn("score_share", try_divide("score", daily_total))
        .filter("topic IS NOT NULL")
    )
