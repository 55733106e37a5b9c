"""DuckDB reference queries for the exact results of :mod:`groundswell.plans.forecasts`."""

from groundswell.plans.common_sql import (
    DENSE_SERIES,
    HOLT_FITS,
    RUNS_AT_T,
    TIERS,
    T,
    query,
    runs,
)

HOLT_FORECAST = query(
    RUNS_AT_T,
    DENSE_SERIES,
    HOLT_FITS,
    "SELECT horizon, doi, alpha, beta, phi, sse, forecast FROM fits WHERE position = 60",
)

FORECAST_BACKTEST = query(
    TIERS,
    runs(T, only="today"),
    DENSE_SERIES,
    HOLT_FITS,
    """predictions AS (
        SELECT position AS origin, actual, x AS last, mean, forecast AS holt FROM fits JOIN (
            SELECT doi, position, x, avg(x) OVER so_far AS mean, lead(x) OVER so_far AS actual
            FROM dense WINDOW so_far AS (PARTITION BY doi ORDER BY position)) USING (doi, position)
        WHERE position < 60)""",
    """SELECT method, origin, count(*) AS series_count, avg(abs(actual - predicted)) AS mae,
        sqrt(avg(pow(actual - predicted, 2))) AS rmse
    FROM predictions UNPIVOT (predicted FOR method IN (last, mean, holt)) GROUP BY method, origin""",
)
