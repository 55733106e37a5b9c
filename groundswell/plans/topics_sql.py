"""DuckDB SQL equivalents of the results of :mod:`groundswell.plans.topics`."""

from groundswell.plans.common_sql import (
    COVID_FILTER,
    PUBLICATION_AUTHORS,
    ENGAGEMENT,
    LEADING_ENTITIES,
    CATALOGUED_TRENDS,
    POINTS,
    RUNS_AT_T,
    TRENDS,
    query,
)

_SURNAME = "string_split(coalesce(author_name, ''), ' ')[-1]"


def _short_title(max_length: int | str) -> str:
    return rf"""CASE WHEN length(title) > {max_length}
        THEN regexp_replace(left(title, {max_length} + 1), '(^| )[^ ]*\z', '') || ' (...)'
        ELSE coalesce(title, '') END"""


_CHARTS = f"{RUNS_AT_T}, {ENGAGEMENT}, {CATALOGUED_TRENDS}, {LEADING_ENTITIES}"
_ALL_LEADERBOARDS = "boards AS (SELECT topic, listed.* FROM listed JOIN members USING (publication_doi))"

_TOP_PUBLICATIONS = f"""{PUBLICATION_AUTHORS},
    top AS (
        SELECT topic, duration,
            (row_number() OVER (PARTITION BY topic, duration ORDER BY trending_ranking))::INT AS position,
            publication_doi, trending_ranking, score, author_id, name AS author_name, title
        FROM (
            SELECT * FROM boards JOIN authored USING (publication_doi)
            QUALIFY row_number() OVER (
                PARTITION BY topic, duration, trending_ranking ORDER BY publication_doi, author_id) = 1)
        QUALIFY position <= 3)"""

_DIGESTS = f"""
    SELECT topic, duration, text, title_limit, length(text) > 100 AND length(text) < 280 AS publishable
    FROM (
        SELECT topic, duration, title_limit, concat_ws(chr(10), header_text, string_agg(
            trending_ranking || '. ' || {_SURNAME} || ' et al. ' || {_short_title("title_limit")},
            chr(10) ORDER BY position), footer_text) AS text
        FROM (SELECT *, unnest([40, 30, 20, 10]) AS title_limit FROM wanted) LEFT JOIN top USING (topic, duration)
        GROUP BY topic, duration, title_limit, header_text, footer_text)
    WHERE length(text) <= 280 OR title_limit = 10
    QUALIFY title_limit = max(title_limit) OVER (PARTITION BY topic, duration)"""

TOP_ENTITIES = query(LEADING_ENTITIES, "SELECT * FROM leaders")

TOPIC_MEMBERS = query(LEADING_ENTITIES, "SELECT * FROM members")

TOPIC_SCORE_SERIES = query(
    POINTS,
    LEADING_ENTITIES,
    "posts AS (SELECT doi AS publication_doi, (ts AT TIME ZONE 'UTC')::DATE AS post_date, score AS x FROM points)",
    """SELECT topic, post_date, coalesce(sum(x), 0) AS score, count(x) AS points,
        count(DISTINCT publication_doi) AS pub_count, score / nullif(any_value(day_total), 0) AS score_share
    FROM (SELECT topic, DATE '2024-01-30' - unnest(range(365))::INT AS post_date FROM topics)
    LEFT JOIN (SELECT * FROM posts JOIN members USING (publication_doi)) USING (topic, post_date)
    LEFT JOIN (SELECT post_date, sum(x) AS day_total FROM posts GROUP BY post_date) USING (post_date)
    GROUP BY topic, post_date""",
)

TOPIC_LEADERBOARD = query(
    RUNS_AT_T,
    TRENDS,
    CATALOGUED_TRENDS,
    LEADING_ENTITIES,
    f"""SELECT publication_doi, duration, trending_ranking, pub_date, year, citation_count, title,
        trends.* EXCLUDE (publication_doi, duration, computed_at)
    FROM listed JOIN trends USING (publication_doi, duration) WHERE {COVID_FILTER}""",
)

DAILY_DIGEST = query(
    _CHARTS,
    f"boards AS (SELECT 'COVID-19' AS topic, * FROM listed WHERE {COVID_FILTER})",
    _TOP_PUBLICATIONS,
    """wanted AS (
        SELECT 'COVID-19' AS topic, 'today' AS duration, 'Todays trending COVID-19 papers:' AS header_text,
            'https://t.example/hot3' AS footer_text)""",
    _DIGESTS,
)

MULTI_TOPIC_LEADERBOARDS = query(
    _CHARTS,
    _ALL_LEADERBOARDS,
    """SELECT topic, duration, publication_doi, score, trending_ranking,
        rank() OVER (PARTITION BY topic, duration ORDER BY score DESC) AS topic_ranking
    FROM boards""",
)

_INITIAL_CATALOGUE = """
    publications AS (FROM main.publications WHERE coalesce(pub_date < DATE '2024-01-29', true)),
    discussion_data_points AS (FROM main.discussion_data_points WHERE discussion_data_point_id % 4 != 0)"""

CATALOGUE_CHANGE_REFRESH = query(
    f"old AS MATERIALIZED ({query(_INITIAL_CATALOGUE, _CHARTS, _ALL_LEADERBOARDS, 'FROM boards')})",
    f"new AS MATERIALIZED ({query(_CHARTS, _ALL_LEADERBOARDS, 'FROM boards')})",
    """SELECT topic, duration, publication_doi, coalesce(new.score, old.score) AS score,
        old.trending_ranking AS old_rank, new.trending_ranking AS new_rank,
        CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN old_rank != new_rank THEN 'moved' ELSE 'same' END AS change
    FROM old FULL JOIN new USING (topic, duration, publication_doi)""",
)

TOPIC_TOP_PUBLICATIONS = query(
    _CHARTS, _ALL_LEADERBOARDS, _TOP_PUBLICATIONS, "SELECT * FROM top"
)

MULTI_TOPIC_DIGESTS = query(
    _CHARTS,
    _ALL_LEADERBOARDS,
    _TOP_PUBLICATIONS,
    "wanted AS (SELECT topics.*, name AS duration FROM topics, horizons)",
    _DIGESTS,
)

PUBLICATION_BYLINES = query(
    PUBLICATION_AUTHORS,
    f"""SELECT doi, author_count, author_id, {_SURNAME} AS surname, {_short_title(100)} AS short_title,
        surname || ' et al. ' || short_title AS byline
    FROM publications JOIN (
        SELECT publication_doi AS doi, count(*) AS author_count, min(a.author_id) AS author_id,
            first(name ORDER BY a.author_id) AS author_name
        FROM authored a GROUP BY publication_doi) USING (doi)""",
)
