"""DuckDB reference queries for :mod:`groundswell.plans.ingest`."""

from groundswell.plans.common_sql import FIELDS, RUNS_AT_T, TIER_FIELDS, points, query
from groundswell.schemas import POINT_FIELDS

_NUMERIC_FIELDS = [
    "score",
    "sentiment_raw",
    "time_score",
    "type_factor",
    "user_score",
    "content_score",
]
_NULLABLE_FIELDS = ["bot_rating", "contains_abstract_raw"]
_COUNT_FIELDS = ["followers", "length", "question_mark_count", "exclamation_mark_count"]


def _json_type(key: str) -> str:
    return f"json_type(event, '$.subj.processed.{key}')"


def _extract_number(key: str) -> str:
    return f"TRY_CAST(event ->> '$.subj.processed.{key}' AS DOUBLE)"


def _is_number(key: str) -> str:
    return f"coalesce(isfinite({_extract_number(key)}), false)"


_HAS_REQUIRED_FIELDS = " AND ".join(
    f"{_json_type(key)} IS NOT NULL"
    for key in [*_NUMERIC_FIELDS, *_COUNT_FIELDS, "bot_rating"]
)
_HAS_VALID_VALUES = " AND ".join(
    [
        *map(_is_number, _NUMERIC_FIELDS),
        *(
            f"(coalesce({_json_type(key)}, 'NULL') = 'NULL' OR {_is_number(key)})"
            for key in _NULLABLE_FIELDS
        ),
        *(
            f"({_json_type(key)} = 'NULL' OR {_is_number(key)} AND {_extract_number(key)} % 1 = 0)"
            for key in _COUNT_FIELDS
        ),
    ]
)

MESSAGES = rf"""
    documents_sent AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS event
        FROM (SELECT *, count(*) AS deliveries FROM discussion_messages GROUP BY ALL)),
    messages AS (
        SELECT msg_offset, msg_offset AS seq, received_at, payload, deliveries, event ->> '$.obj.data.doi' AS doi,
            event ->> '$.timestamp' AS written_time,
            CASE WHEN regexp_full_match(written_time, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)?') THEN
                TRY_CAST(regexp_replace(written_time, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS ts,
            {", ".join(f"{_extract_number(key)} AS {key}" for key in [*_NUMERIC_FIELDS, "bot_rating"])},
            coalesce({_extract_number("contains_abstract_raw")}, 0) AS contains_abstract_raw,
            {", ".join(f"TRY_CAST({_extract_number(key)} AS BIGINT) AS {key}" for key in _COUNT_FIELDS)},
            question_mark_count AS questions, exclamation_mark_count AS exclamations, 1::BIGINT AS count,
            CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(event, '$.obj.data.doi') IS DISTINCT FROM 'VARCHAR' OR doi = '' THEN 'bad_doi'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN NOT ({_HAS_REQUIRED_FIELDS}) THEN 'missing_field'
                WHEN NOT ({_HAS_VALID_VALUES}) THEN 'bad_value' END AS reason
        FROM documents_sent),
    valid AS (SELECT * FROM messages WHERE reason IS NULL)"""

MERGED_POINTS = f"""{MESSAGES},
    points AS (
        SELECT * FROM (
            SELECT doi, ts, 'message' AS origin, seq, received_at AS written_at, {FIELDS} FROM valid
            UNION ALL SELECT doi, ts, 'stored', seq, written_at, {FIELDS} FROM raw_points WHERE doi IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY doi, ts ORDER BY origin, seq DESC) = 1)"""

INGEST_MESSAGES = query(
    MESSAGES, points(writes="valid"), f"SELECT doi, ts, seq, {FIELDS} FROM points"
)

INGEST_REJECTS = query(
    MESSAGES,
    "SELECT msg_offset, received_at, reason, payload FROM messages WHERE reason IS NOT NULL",
)

INGEST_JSON_LINES = query(MESSAGES, f"SELECT doi, ts, {FIELDS} FROM valid")

MESSAGE_FIELD_PROFILE = query(
    MESSAGES,
    """used AS (
        SELECT msg_offset, event -> '$.subj.processed' AS sent FROM documents_sent
        WHERE json_type(event, '$.subj.processed') = 'OBJECT')""",
    """SELECT field,
        CASE WHEN json_type(sent -> field) = 'VARCHAR' THEN 'string'
            WHEN json_type(sent -> field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(sent -> field)) END AS kind,
        count(*) AS messages, count(*) / (SELECT count(*) FROM used) AS share,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM (SELECT *, unnest(json_keys(sent)) AS field FROM used) GROUP BY 1, 2""",
)

RAW_TIER_COMPACTION = f"""
    SELECT doi, ts, seq, written_at, {FIELDS}, count(DISTINCT seq) OVER (PARTITION BY doi, ts) AS writes
    FROM raw_points WHERE doi IS NOT NULL QUALIFY row_number() OVER (PARTITION BY doi, ts ORDER BY seq DESC) = 1"""

FIELD_EXPORT_IMPORT = f"""
    SELECT doi, ts, {", ".join(f"arg_max(value, seq) FILTER (field = '{name}') AS {name}" for name in POINT_FIELDS)}
    FROM point_fields WHERE measurement = 'trending' AND doi IS NOT NULL AND field IN {tuple(POINT_FIELDS)}
    GROUP BY doi, ts"""

TIER_LONG_EXPORT = query(
    RUNS_AT_T,
    f"""SELECT 'trending' AS measurement, doi, ts, field, value
    FROM ranged UNPIVOT (value FOR field IN ({TIER_FIELDS})) WHERE horizon = 'today'""",
)
