"""Schemas for the input tables and the tables maintained by the jobs."""

from __future__ import annotations

from collections.abc import Mapping

# Ordered mapping of column names to Spark SQL types.
Columns = Mapping[str, str]


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


POINT_KEY = {"doi": "string", "ts": "timestamp"}

POINT_FIELDS = {
    "score": "double",
    "contains_abstract_raw": "double",
    "sentiment_raw": "double",
    "followers": "bigint",
    "length": "bigint",
    "questions": "bigint",
    "exclamations": "bigint",
    "bot_rating": "double",
    "time_score": "double",
    "type_factor": "double",
    "user_score": "double",
    "content_score": "double",
    "count": "bigint",
}

# Fields retained in rollups. The KPIs sum and average the same fields.
SUMMED_FIELDS = ("score", "count", "followers")
AVERAGED_FIELDS = (
    "sentiment_raw",
    "contains_abstract_raw",
    "questions",
    "exclamations",
    "length",
    "bot_rating",
)
TIER_FIELDS = SUMMED_FIELDS + AVERAGED_FIELDS

PUBLICATION_DETAILS = {
    "pub_date": "date",
    "year": "int",
    "citation_count": "bigint",
    "title": "string",
}

INPUTS: Mapping[str, Columns] = {
    "raw_points": {
        "seq": "bigint",
        **POINT_KEY,
        "written_at": "timestamp",
        **POINT_FIELDS,
    },
    "discussion_messages": {
        "msg_offset": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
    "point_fields": {
        "seq": "bigint",
        "measurement": "string",
        **POINT_KEY,
        "field": "string",
        "value": "double",
    },
    "publications": {"doi": "string", **PUBLICATION_DETAILS},
    "discussion_data": {"id": "bigint", "value": "string", "type": "string"},
    "discussion_data_points": {
        "publication_doi": "string",
        "discussion_data_point_id": "bigint",
        "count": "bigint",
    },
    "authors": {"id": "bigint", "name": "string"},
    "publication_authors": {"publication_doi": "string", "author_id": "bigint"},
    "horizons": {
        "tier_no": "int",
        "name": "string",
        "grain_s": "bigint",
        "retention_s": "bigint",
        "lookback_s": "bigint",
        "decay_per_s": "double",
        "window_s": "bigint",
        "min_count": "int",
    },
    "topics": {"topic": "string", "header_text": "string", "footer_text": "string"},
    "events": {
        "event_id": "bigint",
        "ts": "timestamp",
        "user_id": "bigint",
        "value": "double",
    },
}
DIMENSIONS = (
    "publications",
    "discussion_data",
    "discussion_data_points",
    "publication_authors",
    "authors",
)

RAW_TIER = {
    **POINT_KEY,
    "origin": "string",
    "seq": "bigint",
    "written_at": "timestamp",
    **POINT_FIELDS,
}
ROLLED_TIERS = {"tier": "string", **POINT_KEY, **dict.fromkeys(TIER_FIELDS, "double")}
REJECTED_MESSAGES = {
    "msg_offset": "bigint",
    "received_at": "timestamp",
    "reason": "string",
    "payload": "string",
}
MESSAGE_OUTCOMES = {
    "msg_offset": "bigint",
    "received_at": "timestamp",
    "file_name": "string",
    "outcome": "string",
    **POINT_KEY,
}
KPIS = {
    "horizon": "string",
    "metric": "string",
    "value": "double",
    "computed_at": "timestamp",
}

TREND_KEY = {"publication_doi": "string", "duration": "string"}
TREND_MEASURES = {
    "score": "double",
    "count": "bigint",
    "sum_followers": "double",
    "mean_sentiment": "double",
    "mean_length": "double",
    "mean_questions": "double",
    "mean_exclamations": "double",
    "mean_bot_rating": "double",
    "abstract_difference": "double",
    "mean_score": "double",
    "mean_age": "double",
    "stddev": "double",
    "ema": "double",
    "ker": "double",
    "kama": "double",
    "trending": "double",
    "projected_change": "double",
}
TRENDS = {**TREND_KEY, "computed_at": "timestamp", **TREND_MEASURES}
TREND_SCORES = {
    **TREND_KEY,
    "score": "double",
    "count": "bigint",
    "computed_at": "timestamp",
}
TOPIC_TRENDS = {
    **TREND_KEY,
    "trending_ranking": "bigint",
    **PUBLICATION_DETAILS,
    **TREND_MEASURES,
    "computed_at": "timestamp",
    "topic": "string",
}
TOPIC_CHART = {
    name: TOPIC_TRENDS[name]
    for name in (*TREND_KEY, "trending_ranking", "title", *TREND_SCORES, "topic")
}
TOPIC_MEMBERS = {"topic": "string", "publication_doi": "string"}
LEADERBOARD_KEY = {"topic": "string", "duration": "string", "publication_doi": "string"}
LEADERBOARDS = {
    **LEADERBOARD_KEY,
    "score": "double",
    **dict.fromkeys(["count", "trending_ranking", "topic_ranking"], "bigint"),
    "computed_at": "timestamp",
}
OUTBOX = {
    "topic": "string",
    "duration": "string",
    "day": "timestamp",
    "text": "string",
    "title_limit": "int",
}
