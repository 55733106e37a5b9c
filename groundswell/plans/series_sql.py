"""DuckDB reference queries for the exact results of :mod:`groundswell.plans.series`."""

from groundswell.plans.common_sql import (
    DENSE_SERIES,
    INDICATORS,
    RUNS_AT_T,
    SLOPES,
    TIERS,
    query,
    runs,
)

SCORE_SERIES = query(
    RUNS_AT_T,
    """SELECT doi, (row_number() OVER in_time)::INT AS position, ts, score,
        sum(score * exp(decay_per_s * age)) OVER in_time AS running_score
    FROM eligible WHERE horizon = 'today' WINDOW in_time AS (PARTITION BY doi ORDER BY ts)""",
)

DENSE_SCORE_SERIES = query(
    RUNS_AT_T,
    DENSE_SERIES,
    "SELECT horizon, doi, position, window_start, x AS score FROM dense",
)

SERIES_INDICATORS = query(
    TIERS,
    runs("TIMESTAMPTZ '2024-01-30 21:25:15+00'"),
    DENSE_SERIES,
    INDICATORS,
    "SELECT * EXCLUDE (computed_at) FROM indicators",
)

MOVING_AVERAGE_SERIES = query(
    RUNS_AT_T,
    DENSE_SERIES,
    """rolling AS (
        SELECT doi, position, x, avg(x) OVER twelve AS seed, stddev_samp(x) OVER twelve AS stddev
        FROM dense WHERE horizon = 'week' WINDOW twelve AS (PARTITION BY doi ORDER BY position ROWS 11 PRECEDING))""",
    """averaged AS (
        SELECT doi, position, x AS score, seed AS ema, stddev FROM rolling WHERE position = 12
        UNION ALL
        SELECT r.doi, r.position, x, ema + 2 / 13 * (x - ema), r.stddev
        FROM averaged a JOIN rolling r ON r.doi = a.doi AND r.position = a.position + 1)""",
    "SELECT * FROM averaged",
)

ADAPTIVE_AVERAGE_SERIES = query(
    RUNS_AT_T,
    DENSE_SERIES,
    """ratios AS (
        SELECT doi, position, x, coalesce(abs(x - first(x) OVER (in_time ROWS 10 PRECEDING))
            / nullif(sum(step) OVER (in_time ROWS 9 PRECEDING), 0), 0) AS ker
        FROM (
            SELECT *, abs(x - lag(x) OVER (PARTITION BY doi ORDER BY position)) AS step
            FROM dense WHERE horizon = 'today')
        WINDOW in_time AS (PARTITION BY doi ORDER BY position))""",
    """averaged AS (
        SELECT doi, position, x AS score, ker, x AS kama FROM ratios WHERE position = 10
        UNION ALL
        SELECT r.doi, r.position, x, r.ker, kama + pow(r.ker * (2 / 3 - 2 / 31) + 2 / 31, 2) * (x - kama)
        FROM averaged a JOIN ratios r ON r.doi = a.doi AND r.position = a.position + 1)""",
    "SELECT * FROM averaged WHERE position > 10",
)

SCORE_BURSTS = query(
    RUNS_AT_T,
    DENSE_SERIES,
    """SELECT doi, position, window_start, x AS score,
        (x - avg(x) OVER whole) / nullif(stddev_samp(x) OVER whole, 0) AS z_score
    FROM dense WHERE horizon = 'week' WINDOW whole AS (PARTITION BY doi) QUALIFY z_score >= 3""",
)

SENS_SLOPE = query(
    RUNS_AT_T, SLOPES, "SELECT horizon, doi, tier_rows, slope FROM slopes"
)

TREND_SIGNIFICANCE = query(
    RUNS_AT_T,
    SLOPES,
    """ties AS (
        SELECT doi, sum(g * (g - 1) * (2 * g + 5)) AS correction
        FROM (SELECT doi, count(*) AS g FROM eligible WHERE horizon = 'currently' GROUP BY doi, score) GROUP BY doi)""",
    """SELECT doi, tier_rows AS points, s, (points * (points - 1) * (2 * points + 5) - correction) / 18 AS s_variance,
        CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt(s_variance) END AS z,
        CASE WHEN z > 1.96 THEN 'increasing' WHEN z < -1.96 THEN 'decreasing' ELSE 'no trend' END AS direction
    FROM slopes JOIN ties USING (doi) WHERE horizon = 'currently'""",
)
