"""DuckDB SQL equivalents of the final results of :mod:`groundswell.plans.streams`."""

from groundswell.plans.audits_sql import DEADLINE
from groundswell.plans.common_sql import (
    COVID_FILTER,
    ENGAGEMENT,
    KPIS,
    LEADING_ENTITIES,
    CATALOGUED_TRENDS,
    POINTS,
    TIER_AGGREGATES,
    TIERS,
    TRENDS,
    age,
    floor_to,
    plus,
    points,
    query,
    runs,
    stamp,
    tiers,
)
from groundswell.plans.ingest_sql import MERGED_POINTS, MESSAGES
from groundswell.plans.tiers_sql import ROLLUP_CASCADE

_WRITE_CLOCK = f"(SELECT {stamp('max(written_at)', 1)} FROM raw_points)"
_MESSAGE_CLOCK = f"(SELECT {stamp('max(received_at)', 1)} FROM discussion_messages)"

INGEST_STREAM = query(MERGED_POINTS, "SELECT * EXCLUDE (written_at) FROM points")

INGEST_HEALTH_STREAM = query(
    MESSAGES,
    f"""SELECT {floor_to("received_at", 600)} AS window_start, sum(deliveries)::BIGINT AS deliveries,
        count(*) AS messages, count(reason) AS rejected, count(DISTINCT doi) FILTER (reason IS NULL) AS dois,
        max({age("ts", "received_at")}) FILTER (reason IS NULL) AS max_lag_s
    FROM messages GROUP BY 1""",
)

ROLLUP_STREAM = query(
    points(writes=f"(SELECT * FROM raw_points WHERE written_at < {DEADLINE})"),
    f"""SELECT doi, {stamp("ts", 120)} AS ts, {TIER_AGGREGATES}
    FROM (SELECT * FROM points WHERE {DEADLINE} <= (SELECT max(written_at) FROM raw_points)) GROUP BY 1, 2""",
)

WATERMARK_ROLLUP_STREAM = query(
    points(
        writes=f"(SELECT * FROM raw_points WHERE ts <= written_at AND written_at < {plus('ts', 240)})"
    ),
    f"windows AS (SELECT doi, {stamp('ts', 120)} AS ts, {TIER_AGGREGATES} FROM points GROUP BY 1, 2)",
    f"SELECT * FROM windows WHERE ts <= (SELECT {plus('max(ts)', -240)} FROM points)",
)

TIERS_STREAM = ROLLUP_CASCADE

KPI_STREAM = query(TIERS, runs(_WRITE_CLOCK), KPIS, "SELECT * FROM kpis")

TREND_STREAM = query(
    TIERS, runs(_WRITE_CLOCK, only="currently"), TRENDS, "SELECT * FROM trends"
)

DECAYED_SCORE_STREAM = f"""
    SELECT doi, count(*) AS writes, last_ts, sum(score * exp(-0.000025 * {age("ts", "last_ts")})) AS score
    FROM (
        SELECT *, max(ts) OVER (PARTITION BY doi) AS last_ts
        FROM (SELECT DISTINCT seq, doi, ts, score FROM raw_points WHERE doi IS NOT NULL))
    GROUP BY doi, last_ts"""

ELIGIBILITY_ALERT_STREAM = query(
    POINTS,
    f"""SELECT a.doi, a.ts AS alert_ts, min(b.ts) AS since_ts,
        sum(b.score * exp(-0.00036 * {age("b.ts", "a.ts")})) AS score
    FROM points a JOIN points b ON a.doi = b.doi AND b.ts <= a.ts AND b.ts > {plus("a.ts", -21600)}
    GROUP BY a.doi, a.ts HAVING count(*) > 10 QUALIFY a.ts = min(a.ts) OVER (PARTITION BY a.doi)""",
)

WORKER_STREAM = query(
    MERGED_POINTS,
    tiers(),
    runs(_MESSAGE_CLOCK),
    ENGAGEMENT,
    CATALOGUED_TRENDS,
    LEADING_ENTITIES,
    f"""SELECT publication_doi, duration, trending_ranking, title, score, count, computed_at
    FROM listed WHERE {COVID_FILTER}""",
)
