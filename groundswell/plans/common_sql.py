"""Shared DuckDB SQL fragments for the reference queries, written for clarity rather than scalability."""

T = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"

FIELDS = """score, contains_abstract_raw, sentiment_raw, followers, length, questions, exclamations, bot_rating,
    time_score, type_factor, user_score, content_score, count"""
TIER_FIELDS = """score, count, followers,
    sentiment_raw, contains_abstract_raw, questions, exclamations, length, bot_rating"""
TIER_AGGREGATES = """sum(score) AS score, sum(count::DOUBLE) AS count, sum(followers::DOUBLE) AS followers,
    avg(sentiment_raw) AS sentiment_raw, avg(contains_abstract_raw) AS contains_abstract_raw,
    avg(questions) AS questions, avg(exclamations) AS exclamations, avg(length) AS length,
    avg(bot_rating) AS bot_rating"""

# (tier, source tier, window size in seconds) for each rollup tier.
TIER_CHAIN = (
    ("today", "currently", 120),
    ("week", "today", 1200),
    ("month", "week", 7200),
    ("year", "month", 86400),
    ("history", "year", 259200),
)


def query(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def plus(timestamp: str, seconds: int | str) -> str:
    """Return a SQL expression that adds ``seconds`` to ``timestamp``."""
    return f"make_timestamptz(epoch_us({timestamp}) + ({seconds})::BIGINT * 1000000)"


def floor_to(timestamp: str, seconds: int | str) -> str:
    """Return a SQL expression for the start of the epoch-aligned window containing ``timestamp``."""
    return f"make_timestamptz(epoch_us({timestamp}) - epoch_us({timestamp}) % (({seconds})::BIGINT * 1000000))"


def stamp(timestamp: str, seconds: int) -> str:
    """Return a SQL expression for the end of the epoch-aligned window containing ``timestamp``."""
    return plus(floor_to(timestamp, seconds), seconds)


def age(timestamp: str, as_of: str) -> str:
    """Return a SQL expression for the seconds elapsed from ``timestamp`` to ``as_of``."""
    return f"((epoch_us({as_of}) - epoch_us({timestamp})) / 1e6)"


def points(name: str = "points", writes: str = "raw_points") -> str:
    """Build a CTE that deduplicates writes, keeping the latest for each ``(doi, ts)``."""
    return f"""{name} AS (
        SELECT * FROM {writes} WHERE doi IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY doi, ts ORDER BY seq DESC) = 1)"""


def tiers(name: str = "tiers", source: str = "points") -> str:
    """Build CTEs that compute all six tiers in full. A row's ``written_at`` is the latest among its source points."""
    ctes = [
        f"{name}_currently AS (SELECT doi, ts, {TIER_FIELDS}, written_at FROM {source})"
    ]
    ctes += [
        f"""{name}_{tier} AS (
            SELECT doi, {stamp("ts", grain)} AS ts, {TIER_AGGREGATES}, max(written_at) AS written_at
            FROM {name}_{source_tier} GROUP BY 1, 2)"""
        for tier, source_tier, grain in TIER_CHAIN
    ]
    tier_names = ["currently", *(tier for tier, _, _ in TIER_CHAIN)]
    union_sql = " UNION ALL ".join(
        f"SELECT '{tier}' AS tier, * FROM {name}_{tier}" for tier in tier_names
    )
    return f"{', '.join(ctes)}, {name} AS ({union_sql})"


def runs(*run_times: str, only: str = "%", tier: str = "h.name") -> str:
    """Build the ``ranged``, ``eligible`` and ``scores`` CTEs for the given run times.

    ``ranged`` holds the tier rows in each horizon's lookback. Pass ``only`` to filter the horizons by name.
    """
    return f"""
    ranged AS (
        SELECT h.name AS horizon, r.computed_at, h.decay_per_s, h.window_s, h.min_count, t.* EXCLUDE (tier),
            {age("t.ts", "r.computed_at")} AS age
        FROM horizons h JOIN tiers t ON t.tier = {tier} AND h.name LIKE '{only}'
        JOIN ({" UNION ALL ".join(f"SELECT {run_time} AS computed_at" for run_time in run_times)}) r
            ON t.ts < r.computed_at AND t.ts >= {plus("r.computed_at", "-h.lookback_s")}),
    eligible AS (SELECT * FROM ranged QUALIFY count(*) OVER (PARTITION BY horizon, computed_at, doi) > min_count),
    scores AS (
        SELECT *, rank() OVER (PARTITION BY horizon, computed_at ORDER BY score DESC) AS place
        FROM (
            SELECT horizon, computed_at, doi, count(*) AS tier_rows, sum(score) AS raw_score,
                sum(score * exp(decay_per_s * age)) AS score, sum(count)::BIGINT AS count
            FROM eligible GROUP BY horizon, computed_at, doi))"""


POINTS = points()
TIERS = f"{POINTS}, {tiers()}"
RUNS_AT_T = f"{TIERS}, {runs(T)}"

DENSE_SERIES = f"""
    grid AS (
        SELECT horizon, computed_at, doi, position::INT AS position,
            {plus(floor_to("computed_at - INTERVAL 1 MICROSECOND", "window_s"), "(position - 60) * window_s")}
                AS window_start
        FROM (
            SELECT *, unnest(range(1, 61)) AS position
            FROM (SELECT DISTINCT horizon, computed_at, doi, window_s FROM eligible))),
    dense AS (
        SELECT grid.*, coalesce(x, 0) AS x FROM grid LEFT JOIN (
            SELECT horizon, computed_at, doi, {floor_to("ts", "window_s")} AS window_start, sum(score) AS x
            FROM eligible GROUP BY ALL) USING (horizon, computed_at, doi, window_start))"""

INDICATORS = """
    indicators AS (
        SELECT horizon, computed_at, doi, stddev_samp(x) AS stddev, avg(x) AS ema,
            coalesce(abs(arg_max(x, position) - arg_min(x, position)) / nullif(sum(abs(x - previous)), 0), 0) AS ker,
            arg_max(previous, position)
                + pow(ker * (2 / 3 - 2 / 31) + 2 / 31, 2) * arg_max(x - previous, position) AS kama
        FROM (SELECT *, lag(x) OVER (PARTITION BY horizon, computed_at, doi ORDER BY position) AS previous FROM dense)
        GROUP BY horizon, computed_at, doi)"""

SLOPES = """
    numbered AS (
        SELECT horizon, computed_at, doi, score,
            row_number() OVER (PARTITION BY horizon, computed_at, doi ORDER BY ts) AS i
        FROM eligible),
    slopes AS (
        SELECT horizon, computed_at, doi, max(b.i) AS tier_rows, median((b.score - a.score) / (b.i - a.i)) AS slope,
            sum(sign(b.score - a.score))::BIGINT AS s
        FROM numbered a JOIN numbered b USING (horizon, computed_at, doi) WHERE a.i < b.i GROUP BY ALL)"""

HOLT_FITS = """
    smoothing AS (
        SELECT horizon, computed_at, doi, position, [0.1, 0.3, 0.5, 0.7, 0.9][k // 15 + 1]::DOUBLE AS alpha,
            [0.1, 0.3, 0.5, 0.7, 0.9][k // 3 % 5 + 1]::DOUBLE AS beta, [0.8, 0.9, 1.0][k % 3 + 1]::DOUBLE AS phi,
            x AS l, 0::DOUBLE AS b, 0::DOUBLE AS sse
        FROM (SELECT *, unnest(range(75)) AS k FROM dense WHERE position = 1)
        UNION ALL
        SELECT horizon, computed_at, doi, position + 1, alpha, beta, phi,
            l + phi * b + alpha * e, phi * b + alpha * beta * e, sse + e * e
        FROM (
            SELECT s.*, d.x - (l + phi * b) AS e FROM smoothing s JOIN dense d ON d.position = s.position + 1
                AND d.horizon = s.horizon AND d.computed_at = s.computed_at AND d.doi = s.doi)),
    fits AS (
        SELECT *, l + phi * b AS forecast FROM (
            SELECT * FROM smoothing WHERE position >= 48
            QUALIFY sse <= (1 + 1e-9) * min(sse) OVER (PARTITION BY horizon, computed_at, doi, position))
        QUALIFY row_number() OVER (PARTITION BY horizon, computed_at, doi, position ORDER BY alpha, beta, phi) = 1)"""

ENGAGEMENT = """
    engagement AS (
        SELECT horizon, computed_at, doi, sum(count)::BIGINT AS count, sum(followers) AS sum_followers,
            avg(score / count) AS mean_score, avg(floor(age + 0.5)) FILTER (length IS NOT NULL) AS mean_age,
            avg(contains_abstract_raw) AS abstract_difference, avg(sentiment_raw) AS mean_sentiment,
            avg(length) AS mean_length, avg(questions) AS mean_questions, avg(exclamations) AS mean_exclamations,
            avg(bot_rating) AS mean_bot_rating
        FROM ranged GROUP BY horizon, computed_at, doi),
    complete AS (
        SELECT e.*, score FROM (SELECT * FROM engagement WHERE COLUMNS(*) IS NOT NULL) e
        JOIN scores USING (horizon, computed_at, doi))"""

TRENDS = f"""{DENSE_SERIES}, {INDICATORS}, {SLOPES}, {HOLT_FITS}, {ENGAGEMENT},
    trends AS (
        SELECT doi AS publication_doi, horizon AS duration, computed_at, score, count, sum_followers, mean_sentiment,
            mean_length, mean_questions, mean_exclamations, mean_bot_rating, abstract_difference, mean_score, mean_age,
            stddev, ema, ker, kama, slope AS trending, forecast AS projected_change
        FROM complete JOIN indicators USING (horizon, computed_at, doi) JOIN slopes USING (horizon, computed_at, doi)
        JOIN fits USING (horizon, computed_at, doi) WHERE position = 60)"""

CATALOGUED_TRENDS = """
    listed AS (
        SELECT horizon AS duration, doi AS publication_doi,
            rank() OVER (PARTITION BY horizon ORDER BY score DESC) AS trending_ranking,
            score, count, pub_date, year, citation_count, title, computed_at
        FROM complete JOIN publications USING (doi))"""

KPIS = f"""
    kpis AS (
        SELECT horizon, metric, value, computed_at FROM (
            SELECT horizon, computed_at, {TIER_AGGREGATES}, count(DISTINCT doi)::DOUBLE AS pub_count
            FROM ranged GROUP BY horizon, computed_at)
        UNPIVOT (value FOR metric IN ({TIER_FIELDS}, pub_count)))"""

LEADING_ENTITIES = """
    entity_sums AS (
        SELECT publication_doi, value, sum(count)::BIGINT AS mentions
        FROM discussion_data_points JOIN discussion_data ON discussion_data_point_id = id
        WHERE type = 'entity' AND value IS NOT NULL AND count IS NOT NULL GROUP BY ALL),
    leaders AS (
        SELECT *, rank() OVER (PARTITION BY publication_doi ORDER BY mentions DESC) AS entity_rank
        FROM entity_sums QUALIFY entity_rank <= 3),
    members AS (
        SELECT topic, publication_doi, count(*) AS matched_values, sum(mentions)::BIGINT AS mentions,
            min(entity_rank) AS best_rank
        FROM leaders JOIN topics ON contains(value, topic) GROUP BY topic, publication_doi)"""
COVID_FILTER = "publication_doi IN (SELECT publication_doi FROM leaders WHERE contains(value, 'COVID-19'))"

PUBLICATION_AUTHORS = """
    authored AS (
        SELECT DISTINCT publication_doi, author_id, name FROM publication_authors JOIN authors ON author_id = id)"""
