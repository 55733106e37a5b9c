"""DuckDB SQL equivalents of the results of :mod:`groundswell.plans.tiers`."""

from groundswell.plans.common_sql import (
    POINTS,
    TIER_CHAIN,
    TIER_FIELDS,
    TIERS,
    T,
    floor_to,
    plus,
    points,
    query,
    stamp,
    tiers,
)

_ROLLUP_SELECT = (
    f"SELECT tier, doi, ts, {TIER_FIELDS} FROM tiers WHERE tier <> 'currently'"
)
_GRAIN = f"CASE tier {' '.join(f'WHEN {tier!r} THEN {grain}' for tier, _, grain in TIER_CHAIN)} END"
_LATEST_CLOSED_WINDOW = floor_to("TIMESTAMPTZ '2024-01-30 21:35:00+00'", _GRAIN)
_BUILT_AT = "TIMESTAMPTZ '2024-01-30 00:00:00+00'"

ROLLUP_CASCADE = query(TIERS, _ROLLUP_SELECT)

ROLLUP_SCHEDULED_RUN = query(
    TIERS, f"{_ROLLUP_SELECT} AND {_LATEST_CLOSED_WINDOW} IN (ts, {plus('ts', _GRAIN)})"
)

ROLLUP_CATCH_UP = query(
    TIERS,
    f"{_ROLLUP_SELECT} AND ts > TIMESTAMPTZ '2024-01-27 09:10:00+00' AND ts <= {T}",
)

ROLLUP_LATE_REPAIR = query(
    TIERS,
    points("old_points", f"(SELECT * FROM raw_points WHERE written_at < {_BUILT_AT})"),
    tiers("old_tiers", "old_points"),
    f"""SELECT tier, doi, ts, n.score, n.count, o.score AS old_score, o.count AS old_count
    FROM tiers n LEFT JOIN old_tiers o USING (tier, doi, ts)
    WHERE tier <> 'currently' AND ts <= {_BUILT_AT} AND n.written_at >= {_BUILT_AT}""",
)

RETAINED = f"""
    retained AS (
        SELECT tier, doi, ts, score, count FROM tiers LEFT JOIN horizons ON name = tier
        WHERE name IS NULL OR ts >= {plus(T, "-retention_s")})"""

TIER_RETENTION = query(TIERS, RETAINED, "SELECT * FROM retained")

_PREVIOUS_RUN_TIME = f"(SELECT max(run) FROM (SELECT {plus(T, '-3600 * unnest([36, 11, 1])')} AS run) WHERE run <= written_at)"

STORE_UPKEEP = query(
    f"""writes AS (
        SELECT DISTINCT *, coalesce({plus("ts", 25200)} < {_PREVIOUS_RUN_TIME}, false) AS too_old
        FROM raw_points WHERE doi IS NOT NULL)""",
    points(writes="(SELECT * FROM writes WHERE NOT too_old)"),
    tiers(),
    RETAINED,
    """SELECT * FROM retained UNION ALL
    SELECT 'too_old', doi, ts, sum(score), sum(count)::DOUBLE FROM writes WHERE too_old GROUP BY doi, ts""",
)

_NORMALIZED_DOI = """regexp_replace(translate(regexp_replace(doi, '^ +| +$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^doi:', '') AS plain"""
_TOTALS = (
    "tier, doi, count(*) AS tier_rows, sum(count)::BIGINT AS count, sum(score) AS score"
)

DOI_SPELLING_MERGE = query(
    TIERS,
    f"""moves AS (
        SELECT DISTINCT doi, merged_into FROM (SELECT doi, {_NORMALIZED_DOI} FROM points ANTI JOIN publications USING (doi))
        JOIN (SELECT {_NORMALIZED_DOI}, min(doi) AS merged_into FROM publications GROUP BY 1 HAVING count(*) = 1)
            USING (plain))""",
    "affected AS (SELECT * FROM moves UNION SELECT merged_into, NULL FROM moves)",
    "moved AS (SELECT p.* REPLACE (coalesce(merged_into, doi) AS doi) FROM points p LEFT JOIN moves USING (doi))",
    points("merged", "moved"),
    tiers("new_tiers", "merged"),
    f"""SELECT tier, doi, merged_into,
        coalesce(o.tier_rows, 0) AS old_rows, coalesce(o.count, 0) AS old_count, coalesce(o.score, 0) AS old_score,
        coalesce(n.tier_rows, 0) AS new_rows, coalesce(n.count, 0) AS new_count, coalesce(n.score, 0) AS new_score
    FROM (SELECT {_TOTALS} FROM tiers GROUP BY ALL) o
    FULL JOIN (SELECT {_TOTALS} FROM new_tiers GROUP BY ALL) n USING (tier, doi) JOIN affected USING (doi)""",
)

TIER_RECONCILIATION = query(
    TIERS,
    """SELECT tier, count(doi) AS tier_rows, count(DISTINCT doi) AS dois, min(ts) AS first_ts, max(ts) AS last_ts,
        sum(count)::BIGINT AS total_count, sum(followers) AS total_followers, sum(score) AS total_score,
        count(doi) / (SELECT nullif(count(*), 0) FROM points) AS row_share
    FROM (SELECT name AS tier FROM horizons UNION SELECT 'history') LEFT JOIN tiers USING (tier) GROUP BY tier""",
)

CUSTOM_DOWNSAMPLE = query(
    POINTS,
    f"""SELECT doi, {stamp("p.ts", 3600)} AS ts, sum(score) AS score, sum(count)::DOUBLE AS count,
        max(followers)::DOUBLE AS followers, min(sentiment_raw) AS sentiment_raw, median(length::DOUBLE) AS length,
        avg(time_score) AS time_score, avg(type_factor) AS type_factor, avg(user_score) AS user_score,
        avg(content_score) AS content_score, arg_max(bot_rating, p.ts) AS bot_rating
    FROM points p GROUP BY 1, 2""",
)
