"""DuckDB reference queries for the exact results of :mod:`groundswell.plans.kpis`."""

from groundswell.plans.common_sql import (
    KPIS,
    LEADING_ENTITIES,
    POINTS,
    RUNS_AT_T,
    TIER_AGGREGATES,
    TIER_FIELDS,
    T,
    plus,
    query,
)

KPI_REFRESH = query(RUNS_AT_T, KPIS, "SELECT * FROM kpis")

KPI_HISTORY_BACKFILL = query(
    POINTS,
    f"""ranged AS (
        SELECT 'currently' AS horizon, * FROM points
        JOIN (SELECT {plus(T, "-60 * range")} AS computed_at FROM range(7 * 1440))
            ON ts < computed_at AND ts >= {plus("computed_at", -21600)})""",
    KPIS,
    "SELECT * FROM kpis",
)

TOPIC_KPIS = query(
    RUNS_AT_T,
    LEADING_ENTITIES,
    f"""SELECT * FROM (
        SELECT topic, {TIER_AGGREGATES}, count(DISTINCT doi)::DOUBLE AS pub_count
        FROM ranged JOIN members ON doi = publication_doi WHERE horizon = 'currently' GROUP BY topic)
    UNPIVOT (value FOR metric IN ({TIER_FIELDS}, pub_count))""",
)
