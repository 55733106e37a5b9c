"""DuckDB SQL equivalents of the results of :mod:`groundswell.plans.trends`."""

from groundswell.plans.common_sql import (
    COVID_FILTER,
    DENSE_SERIES,
    ENGAGEMENT,
    INDICATORS,
    KPIS,
    LEADING_ENTITIES,
    CATALOGUED_TRENDS,
    RUNS_AT_T,
    SLOPES,
    TIERS,
    TRENDS,
    T,
    plus,
    points,
    query,
    runs,
    tiers,
)
from groundswell.plans.ingest_sql import MERGED_POINTS
from groundswell.plans.tiers_sql import RETAINED

_SCORES = "doi AS publication_doi, horizon AS duration, score, count, computed_at"
_BACKFILL_RUN_TIMES = [
    f"TIMESTAMPTZ '2024-01-30 {hour:02}:05:15+00'" for hour in range(0, 24, 3)
]

TREND_RUN_ALL_HORIZONS = query(
    RUNS_AT_T, TRENDS, "SELECT * EXCLUDE (computed_at) FROM trends"
)

TREND_RUN_CURRENTLY = query(
    TIERS,
    runs(T, only="currently"),
    TRENDS,
    "SELECT * EXCLUDE (computed_at) FROM trends",
)

TREND_HISTORY_BACKFILL = query(
    TIERS, runs(*_BACKFILL_RUN_TIMES, only="month"), TRENDS, "SELECT * FROM trends"
)

WORKER_CYCLE = query(
    MERGED_POINTS,
    tiers(),
    runs(T),
    ENGAGEMENT,
    CATALOGUED_TRENDS,
    LEADING_ENTITIES,
    KPIS,
    RETAINED,
    f"""SELECT h.name AS horizon,
        (SELECT count(*) FROM retained WHERE tier = h.name) AS tier_rows,
        (SELECT value FROM kpis k WHERE k.horizon = h.name AND metric = 'score') AS kpi_score,
        (SELECT value FROM kpis k WHERE k.horizon = h.name AND metric = 'pub_count') AS kpi_pub_count,
        (SELECT count(*) FROM complete c WHERE c.horizon = h.name) AS trend_rows,
        (SELECT first(doi ORDER BY score DESC, doi) FROM complete c WHERE c.horizon = h.name) AS top_doi,
        (SELECT max(score) FROM complete c WHERE c.horizon = h.name) AS top_score,
        (SELECT count(*) FROM listed WHERE duration = h.name AND {COVID_FILTER}) AS topic_rows,
        (SELECT min(trending_ranking) FROM listed WHERE duration = h.name AND {COVID_FILTER}) AS best_topic_rank
    FROM horizons h""",
)

ENGAGEMENT_MEASURES = query(
    RUNS_AT_T,
    ENGAGEMENT,
    "SELECT * EXCLUDE (horizon, computed_at) FROM engagement WHERE horizon = 'week'",
)

GENERIC_EVENT_TRENDS = query(
    """tiers AS (
        SELECT 'month' AS tier, user_id AS doi, make_timestamptz(epoch_us(e.ts)) AS ts, value AS score, 1 AS count
        FROM events e WHERE user_id IS NOT NULL AND e.ts IS NOT NULL AND isfinite(value)
        QUALIFY row_number() OVER (PARTITION BY user_id, e.ts ORDER BY event_id DESC, value DESC) = 1)""",
    runs(T),
    DENSE_SERIES,
    INDICATORS,
    SLOPES,
    """SELECT doi AS user_id, scores.tier_rows AS points, score, place AS trending_ranking, ema, stddev, ker, kama,
        slope AS trending
    FROM scores JOIN indicators USING (doi) JOIN slopes USING (doi)""",
)

SNAPSHOT_REPLACE = query(
    TIERS,
    runs(plus(T, -86400), T, plus(T, 7 * 86400)),
    f"""SELECT {_SCORES} FROM scores
    WHERE computed_at < {T} OR computed_at = {T} AND horizon IN ('today', 'week')
        OR computed_at > {T} AND horizon = 'currently'
    QUALIFY computed_at = max(computed_at) OVER (PARTITION BY horizon)""",
)

SNAPSHOT_UPSERT = query(
    TIERS,
    runs(plus(T, -86400), T),
    f"""SELECT {_SCORES},
        CASE WHEN count(*) OVER one_key = 2 THEN 'replaced'
            WHEN computed_at = {T} THEN 'inserted' ELSE 'kept' END AS action
    FROM scores WINDOW one_key AS (PARTITION BY horizon, doi) QUALIFY computed_at = max(computed_at) OVER one_key""",
)

SNAPSHOT_DATABASE_SYNC = query(
    RUNS_AT_T, f"SELECT {_SCORES}, title FROM scores LEFT JOIN publications USING (doi)"
)


def _tiers_as_of(as_of: str) -> str:
    return (
        f"{points(writes=f'(FROM raw_points WHERE written_at < {as_of})')}, {tiers()}"
    )


def _scheduled_run_sql(run_index: int, horizon: str, time_of_day: str) -> str:
    run_at = f"TIMESTAMPTZ '2024-01-30 {time_of_day}+00'"
    scores = query(
        _tiers_as_of(run_at),
        runs(run_at, only=horizon),
        ENGAGEMENT,
        f"SELECT {_SCORES} FROM complete",
    )
    return f"FROM (SELECT {run_index} AS run, '{horizon}' AS run_horizon, {run_at} AS run_at) LEFT JOIN ({scores}) ON true"


_SCHEDULED_RUNS = [
    ("currently", "23:21:15"),
    ("today", "23:21:15"),
    ("currently", "23:24:15"),
    ("week", "23:25:15"),
    ("currently", "23:27:15"),
]
WORKER_TIMETABLE = query(
    f"results AS MATERIALIZED ({' UNION ALL '.join(_scheduled_run_sql(i, *run) for i, run in enumerate(_SCHEDULED_RUNS))})",
    """snapshots AS (
        SELECT r.run_horizon, r.run_at, s.* EXCLUDE (run_horizon, run_at)
        FROM (SELECT DISTINCT run, run_horizon, run_at FROM results) r JOIN results s ON s.run <= r.run
        QUALIFY s.run = max(s.run) OVER (PARTITION BY r.run, s.duration))""",
    """charts AS (
        SELECT *, rank() OVER (PARTITION BY run_horizon, run_at, duration ORDER BY score DESC) AS trending_ranking
        FROM snapshots WHERE publication_doi IN (SELECT doi FROM publications))""",
    LEADING_ENTITIES,
    """SELECT run_horizon, run_at, topic, duration, publication_doi, score, count, trending_ranking,
        rank() OVER (PARTITION BY run_horizon, run_at, topic, duration ORDER BY score DESC) AS topic_ranking,
        computed_at
    FROM charts JOIN members USING (publication_doi)""",
)

TREND_DATABASE_CORRECTION = query(
    f"first AS MATERIALIZED ({query(_tiers_as_of(plus(T, -1800)), runs(T), ENGAGEMENT, 'FROM complete')})",
    RUNS_AT_T,
    TRENDS,
    f"affected AS (SELECT DISTINCT doi, horizon FROM ranged WHERE written_at >= {plus(T, -1800)})",
    """SELECT publication_doi, duration,
        CASE WHEN a.doi IS NULL THEN 'kept' WHEN f.doi IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
        f.score AS old_score, t.* EXCLUDE (publication_doi, duration, computed_at)
    FROM trends t LEFT JOIN first f ON f.doi = publication_doi AND f.horizon = duration
    LEFT JOIN affected a ON a.doi = publication_doi AND a.horizon = duration""",
)
