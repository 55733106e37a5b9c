"""DuckDB reference queries for :mod:`groundswell.plans.charts`."""

from groundswell.plans.common_sql import (
    PUBLICATION_AUTHORS,
    ENGAGEMENT,
    LEADING_ENTITIES,
    CATALOGUED_TRENDS,
    POINTS,
    RUNS_AT_T,
    TIERS,
    T,
    plus,
    query,
    runs,
)

_WEEKLY = "(SELECT doi AS publication_doi, score FROM scores WHERE horizon = 'week')"
_FIRST_DAY = "(SELECT epoch_ms(min(ts)) FROM points) // 86400000"
_EVERY_MIDNIGHT = (
    f"to_timestamp(86400 * unnest(range({_FIRST_DAY}, epoch_ms({T}) // 86400000 + 1)))"
)

ELIGIBLE_PUBLICATIONS = query(
    RUNS_AT_T,
    """SELECT horizon, doi, count(*) AS tier_rows, sum(count)::BIGINT AS posts, min(ts) AS first_ts, max(ts) AS last_ts
    FROM eligible GROUP BY horizon, doi""",
)

ELIGIBILITY_THRESHOLD_CURVE = query(
    RUNS_AT_T,
    "sizes AS (SELECT horizon, doi, count(*) AS n, sum(count) AS posted FROM ranged GROUP BY horizon, doi)",
    """SELECT name AS horizon, threshold, count(doi) AS dois, coalesce(sum(n), 0)::BIGINT AS tier_rows,
        coalesce(sum(posted), 0)::BIGINT AS posts,
        posts / (SELECT sum(posted) FROM sizes s WHERE s.horizon = name) AS post_share
    FROM (SELECT name, unnest([0, 1, 2, 5, 10, 20, 30, 50, 100]) AS threshold FROM horizons)
    LEFT JOIN sizes ON sizes.horizon = name AND n > threshold GROUP BY name, threshold""",
)

DECAYED_SCORE_RANKING = query(
    TIERS,
    runs(T, tier="'currently'"),
    "SELECT doi, tier_rows AS points, raw_score, score, place AS trending_ranking FROM scores WHERE horizon = 'month'",
)

RANKED_PUBLICATIONS = query(
    RUNS_AT_T,
    ENGAGEMENT,
    CATALOGUED_TRENDS,
    "SELECT * EXCLUDE (computed_at) FROM listed",
)

RANK_MOVERS = query(
    TIERS,
    runs(plus(T, -86400), T),
    f"""SELECT doi, o.score AS old_score, n.score AS new_score, o.place AS old_rank, n.place AS new_rank,
        o.place - n.place AS rank_gain,
        CASE WHEN o.place IS NULL THEN 'entered' WHEN n.place IS NULL THEN 'left'
            WHEN rank_gain > 0 THEN 'up' WHEN rank_gain < 0 THEN 'down' ELSE 'same' END AS movement
    FROM (SELECT * FROM scores WHERE horizon = 'week' AND computed_at < {T}) o
    FULL JOIN (SELECT * FROM scores WHERE horizon = 'week' AND computed_at = {T}) n USING (doi)""",
)

TREND_LIFECYCLE = query(
    TIERS,
    runs(_EVERY_MIDNIGHT, only="week"),
    """stays AS (
        SELECT *, count(*) OVER (PARTITION BY doi, spell) AS days FROM (
            SELECT *, epoch(computed_at) / 86400 - row_number() OVER (PARTITION BY doi ORDER BY computed_at) AS spell
            FROM scores))""",
    """SELECT doi, min(computed_at) AS first_run, max(computed_at) AS last_run, count(*) AS runs,
        count(DISTINCT spell) AS spells, max(days) AS longest_spell, min(place) AS best_rank, max(score) AS peak_score,
        first(computed_at ORDER BY score DESC, computed_at) AS peak_run
    FROM stays GROUP BY doi""",
)

HORIZON_RANK_MATRIX = query(
    RUNS_AT_T,
    """SELECT doi, max(place) FILTER (horizon = 'currently') AS rank_currently,
        max(place) FILTER (horizon = 'today') AS rank_today, max(place) FILTER (horizon = 'week') AS rank_week,
        max(place) FILTER (horizon = 'month') AS rank_month, max(place) FILTER (horizon = 'year') AS rank_year,
        count(*)::INT AS horizon_count
    FROM scores GROUP BY doi""",
)

DECAY_RATE_COMPARISON = query(
    RUNS_AT_T,
    """rated AS (
        SELECT *, rank() OVER (PARTITION BY rate_of ORDER BY score DESC) AS trending_ranking FROM (
            SELECT name AS rate_of, doi, sum(score * exp(h.decay_per_s * age) ORDER BY ts) AS score
            FROM eligible, horizons h WHERE horizon = 'week' GROUP BY name, doi))""",
    """SELECT r.*, w.trending_ranking - r.trending_ranking AS rank_gain
    FROM rated r JOIN rated w ON w.doi = r.doi AND w.rate_of = 'week'""",
)

ENTITY_TREND_RANKING = query(
    RUNS_AT_T,
    LEADING_ENTITIES,
    f"""SELECT *, rank() OVER (ORDER BY round(score, 4) DESC) AS entity_ranking FROM (
        SELECT value, count(*) AS papers, sum(w.score) AS score,
            first(publication_doi ORDER BY w.score DESC, publication_doi) AS top_doi
        FROM leaders JOIN {_WEEKLY} w USING (publication_doi) GROUP BY value)""",
)

AUTHOR_TREND_RANKING = query(
    RUNS_AT_T,
    PUBLICATION_AUTHORS,
    f"""SELECT *, rank() OVER (ORDER BY round(score, 4) DESC) AS author_ranking FROM (
        SELECT author_id, name, count(*) AS papers, sum(w.score) AS score, sum(w.score / team) AS shared_score
        FROM (SELECT *, count(*) OVER (PARTITION BY publication_doi) AS team FROM authored)
        JOIN {_WEEKLY} w USING (publication_doi) GROUP BY author_id, name)""",
)

ATTENTION_BY_PUBLICATION_YEAR = query(
    POINTS,
    f"""dated AS (
        SELECT year, citation_count,
            (SELECT count(*) FROM points WHERE doi = p.doi AND ts < {T} AND ts >= {plus(T, -365 * 86400)}) AS n
        FROM publications p WHERE year IS NOT NULL)""",
    """mean_ranks AS (
        SELECT year, rank() OVER (PARTITION BY year ORDER BY n) + (count(*) OVER (PARTITION BY year, n) - 1) / 2 AS x,
            rank() OVER (PARTITION BY year ORDER BY citation_count)
                + (count(*) OVER (PARTITION BY year, citation_count) - 1) / 2 AS y
        FROM dated WHERE citation_count IS NOT NULL)""",
    """SELECT year, count(*) AS papers, count(*) FILTER (n > 0) AS discussed, sum(n)::BIGINT AS posts,
        sum(citation_count)::BIGINT AS citations,
        (SELECT nullif(corr(x, y), 'NaN') FROM mean_ranks m WHERE m.year = dated.year) AS rank_correlation
    FROM dated GROUP BY year""",
)
