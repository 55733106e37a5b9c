"""DuckDB reference queries for :mod:`groundswell.plans.audits`."""

from groundswell.plans.common_sql import (
    PUBLICATION_AUTHORS,
    ENGAGEMENT,
    LEADING_ENTITIES,
    RUNS_AT_T,
    TIER_CHAIN,
    TIERS,
    T,
    age,
    plus,
    query,
    stamp,
)

DEADLINE = plus(stamp("ts", 240), 6)

LATE_WRITE_REPORT = f"""
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS post_date, count(*) AS writes, count(*) FILTER (missed) AS missed_rollup,
        coalesce(sum(score) FILTER (missed), 0) AS missed_score, count(*) FILTER (lag_s > 25200) AS past_retention,
        count(*) FILTER (lag_s < 0) AS early, median(lag_s) AS median_lag_s, max(lag_s) AS max_lag_s
    FROM (
        SELECT DISTINCT seq, ts, score, {age("ts", "written_at")} AS lag_s, written_at >= {DEADLINE} AS missed
        FROM raw_points)
    GROUP BY 1"""

OVERWRITTEN_EVENTS = """
    SELECT doi, count(*) AS writes, count(*) FILTER (lost) AS lost_writes, sum(score) FILTER (lost) AS lost_score,
        lost_writes / writes AS lost_share, first(ts ORDER BY n DESC, ts) AS worst_ts, max(n) AS worst_writes
    FROM (
        SELECT *, seq < max(seq) OVER (PARTITION BY doi, ts) AS lost, count(*) OVER (PARTITION BY doi, ts) AS n
        FROM (SELECT DISTINCT seq, doi, ts, score FROM raw_points WHERE doi IS NOT NULL))
    GROUP BY doi HAVING lost_writes > 0"""

CASCADE_DRIFT = query(
    TIERS,
    f"""direct AS (
        SELECT doi, {stamp("ts", 86400)} AS ts, sum(count) AS count, sum(score) AS score, avg(length) AS length
        FROM points GROUP BY 1, 2)""",
    """SELECT doi, ts, coalesce(c.count, 0)::BIGINT AS cascade_count, coalesce(d.count, 0)::BIGINT AS direct_count,
        coalesce(c.score, 0) AS cascade_score, coalesce(d.score, 0) AS direct_score,
        c.length AS cascade_length, d.length AS direct_length
    FROM tiers_year c FULL JOIN direct d USING (doi, ts)""",
)

_UNKNOWN_DOIS = (
    "count(*) FILTER (publication_doi NOT IN (SELECT doi FROM publications))"
)
_QUALITY_RULES = (
    ("publications", "no_title", "count(*) FILTER (title IS NULL OR title = '')"),
    ("publications", "year_mismatch", "count(*) FILTER (year <> year(pub_date))"),
    ("authors", "no_name", "count(*) FILTER (name IS NULL OR name = '')"),
    ("discussion_data", "no_value", "count(*) FILTER (value IS NULL OR value = '')"),
    ("discussion_data_points", "unknown_doi", _UNKNOWN_DOIS),
    (
        "discussion_data_points",
        "unknown_term",
        "count(*) FILTER (discussion_data_point_id NOT IN (SELECT id FROM discussion_data))",
    ),
    ("discussion_data_points", "no_count", "count(*) - count(count)"),
    ("publication_authors", "unknown_doi", _UNKNOWN_DOIS),
    (
        "publication_authors",
        "unknown_author",
        "count(*) FILTER (author_id NOT IN (SELECT id FROM authors))",
    ),
    (
        "publication_authors",
        "repeated",
        "count(*) - count(DISTINCT (publication_doi, author_id))",
    ),
)

DIMENSION_CHECK = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked, {failed} AS failed FROM {table}"
    for table, rule, failed in _QUALITY_RULES
)

TREND_DROPOUTS = query(
    RUNS_AT_T,
    ENGAGEMENT,
    LEADING_ENTITIES,
    PUBLICATION_AUTHORS,
    """SELECT doi,
        CASE WHEN doi NOT IN (SELECT doi FROM complete WHERE horizon = 'today') THEN 'missing_measure'
            WHEN doi NOT IN (SELECT doi FROM publications) THEN 'no_publication'
            WHEN doi NOT IN (SELECT publication_doi FROM entity_sums) THEN 'no_entity'
            WHEN doi NOT IN (SELECT publication_doi FROM authored) THEN 'no_author' END AS reason, score
    FROM scores WHERE horizon = 'today' AND reason IS NOT NULL""",
)

_STAMPS = {"currently": "w.ts"}
for _tier, _finer, _grain in TIER_CHAIN:
    _STAMPS[_tier] = (
        f"make_timestamptz((epoch_us({_STAMPS[_finer]}) // {_grain}000000 + 1) * {_grain}000000)"
    )

SCHEDULE_REPLAY_AUDIT = query(
    f"""schedule AS (
        SELECT name, {plus(T, "unnest(range(first_s, 86400, every_s)) - 86400")} AS computed_at
        FROM (VALUES ('currently', 15, 180), ('today', 75, 600), ('week', 1515, 3600), ('month', 315, 10800),
            ('year', 7455, 86400)) v(name, first_s, every_s))""",
    f"""stamped AS (
        SELECT *, CASE name {" ".join(f"WHEN {tier!r} THEN {time}" for tier, time in _STAMPS.items())} END AS stamp
        FROM raw_points w, horizons WHERE doi IS NOT NULL)""",
    f"""known AS (
        SELECT * FROM stamped JOIN schedule USING (name), (VALUES ('live'), ('final')) v(side)
        WHERE stamp < computed_at AND computed_at <= {plus("stamp", "lookback_s")}
            AND (side = 'final' OR written_at < computed_at)
        QUALIFY row_number() OVER (PARTITION BY side, name, computed_at, doi, ts ORDER BY seq DESC) = 1)""",
    f"""charts AS (
        SELECT *, rank() OVER (PARTITION BY side, duration, computed_at ORDER BY score DESC) AS place FROM (
            SELECT side, name AS duration, computed_at, doi,
                sum(score * exp(decay_per_s * {age("stamp", "computed_at")})) AS score
            FROM known GROUP BY ALL HAVING count(DISTINCT stamp) > max(min_count)))""",
    """SELECT duration, computed_at, doi, l.score AS live_score, l.place AS live_rank,
        f.score AS final_score, f.place AS final_rank
    FROM (FROM charts WHERE side = 'live') l
    FULL JOIN (FROM charts WHERE side = 'final') f USING (duration, computed_at, doi)""",
)
