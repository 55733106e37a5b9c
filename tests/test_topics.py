"""Test top entity ranking and topic membership, using synthetic data."""

import pytest
from groundswell.operators.topics import leading_entities, topic_members
from groundswell.settings import COVID, Topic
from tests.support import make_df, collect_sorted_rows

LEADERBOARD_SCHEMA = {
    "topic": "string",
    "duration": "string",
    "trending_ranking": "bigint",
}


def get_top_entities(spark, mentions):
    """Return the top-ranked entities for a list of ``(doi, entity, count)`` tuples."""
    term_rows = [
        (term_id, value, "entity") for term_id, (_, value, _) in enumerate(mentions)
    ]
    count_rows = [
        (doi, term_id, count) for term_id, (doi, _, count) in enumerate(mentions)
    ]
    return leading_entities(
        make_df(spark, "discussion_data_points", count_rows),
        make_df(spark, "discussion_data", term_rows),
    )


def test_ties_can_return_more_than_three_top_entities(spark):
    counts = [
        ("v", 2),
        ("v", 3),
        ("w", 4),
        ("x", 3),
        ("y", 3),
        ("z", 1),
        ("z", None),
        (None, 9),
    ]
    top_entities_df = get_top_entities(
        spark, [("a", value, count) for value, count in counts]
    )
    assert collect_sorted_rows(top_entities_df, "value", "mentions", "entity_rank") == [
        ("v", 5, 1),
        ("w", 4, 2),
        ("x", 3, 3),
        ("y", 3, 3),
    ]


def test_topics_match_literally_and_count_each_publication_once(spark):
    mentions = [
        ("a", "COVID-19", 2),
        ("a", "COVID-19 vaccine", 5),
        ("b", "covid-19", 1),
    ]
    mentions += [("c", "5ab", 1), ("d", "5%_", 1)]
    members_df = topic_members(
        get_top_entities(spark, mentions), [COVID, Topic("5%_", "", "")]
    )
    assert collect_sorted_rows(members_df) == [
        ("5%_", "d", 1, 1, 1),
        ("COVID-19", "a", 2, 7, 1),
    ]
    assert topic_members(get_top_entities(spark, mentions), []).isEmpty()
