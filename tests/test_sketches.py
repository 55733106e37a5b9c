"""Tests that estimates stay within their error bounds, using enough rows to force the sketches to approximate."""

from datetime import timedelta

import numpy as np
import pytest

from groundswell.operators import sketches
from groundswell.plans import kpis
from groundswell.settings import CURRENTLY, HORIZONS, YEAR
from tests.support import NOW, ago, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def log(spark):
    """Generate 120,000 writes over 40 days: a third for one hot DOI, a long tail, and some null or empty DOIs."""
    return spark.range(120_000, numPartitions=5).selectExpr(
        f"timestamp_seconds({int(NOW.timestamp())} - id * 29) AS ts",
        """CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 101 = 0 THEN NULL WHEN id % 103 = 0 THEN ''
            WHEN id % 3 = 1 THEN string(id) ELSE concat('d', 100000 div (pmod(hash(id), 100000) + 1)) END AS doi""",
        "exp(pmod(hash(id, 1), 10000) / 500D) AS score",
        "IF(id < 1000, NULL, id % 7) AS length",
    )


@pytest.fixture(scope="module")
def exact(log):
    return log.toArrow().to_pandas()


def last(pdf, seconds, before=NOW):
    return pdf[(pdf.ts >= before - timedelta(seconds=seconds)) & (pdf.ts < before)]


def test_publication_counts_from_daily_sketches(log, exact):
    estimates_df = sketches.sliding_publication_counts(
        sketches.daily_publication_sketches(log), (1, 7, 30), 45, NOW
    )
    run_times = [ago(days=days_ago) for days_ago in range(45)]
    expected = {
        (run_time, days): last(exact, days * 86400, run_time).doi.nunique()
        for run_time in run_times
        for days in (1, 7, 30)
    }
    actual = {
        (run_time, days): count
        for run_time, days, count in collect_sorted_rows(estimates_df)
    }
    assert actual == pytest.approx(
        {key: count for key, count in expected.items() if count}, rel=0.05, abs=2
    )


def test_stored_sketches_are_exact_on_low_cardinality_edge_cases(spark, awkward_tables):
    query = """SELECT run, days, count(DISTINCT doi)
        FROM (SELECT to_timestamp(1706659200 - 86400 * range) AS run, unnest([1, 7, 30, 365]) AS days FROM range(365))
        JOIN raw_points ON ts < run AND ts >= run - to_days(days) AND doi IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    expected = [
        tuple(row.values()) for row in run_sql(query, awkward_tables).to_pylist()
    ]
    assert collect_sorted_rows(kpis.approx_pub_count(spark, awkward_tables)) == expected


def assert_heavy_hitters(estimates, writes_pdf):
    for horizon in HORIZONS:
        counts = last(writes_pdf, horizon.lookback_s).doi.value_counts()
        reported = {row.doi: row for row in estimates if row.horizon == horizon.name}
        total = counts.sum()
        assert (
            set(counts[counts >= 0.002 * total].index)
            <= set(reported)
            <= set(counts[counts >= 0.001 * total].index)
        )
        for doi, row in reported.items():
            assert (
                row.total_writes == total
                and abs(row.writes - counts[doi]) <= 0.001 * total
            )


def assert_quantiles(estimates, points_pdf):
    lookbacks_s = {horizon.name: horizon.lookback_s for horizon in HORIZONS}
    for row in estimates:
        values = last(points_pdf, lookbacks_s[row.horizon])[row.field].dropna()
        assert row.value_count == len(values)
        assert 100 * np.mean(values < row.value) <= row.pct + 0.5
        assert 100 * np.mean(values > row.value) <= 100 - row.pct + 0.5


def test_heavy_publications(log, exact):
    assert_heavy_hitters(
        sketches.heavy_publications(log, HORIZONS, NOW, min_share=0.002).collect(),
        exact,
    )


def test_field_quantiles(log, exact):
    quantiles = sketches.field_quantiles(
        log, [CURRENTLY, YEAR], NOW, ["score", "length"], [50, 90, 99]
    ).collect()
    horizon_fields = {(row.horizon, row.field) for row in quantiles}
    assert horizon_fields == {
        ("currently", "score"),
        ("year", "score"),
        ("year", "length"),
    }
    assert_quantiles(quantiles, exact)


def test_heavy_hitters_count_all_writes_and_quantiles_use_deduplicated_points(
    spark, awkward_tables
):
    writes_pdf = run_sql(
        "SELECT * FROM raw_points ORDER BY seq", awkward_tables
    ).to_pandas()
    assert_heavy_hitters(
        kpis.approx_heavy_publications(spark, awkward_tables).collect(), writes_pdf
    )
    quantiles = kpis.approx_field_quantiles(spark, awkward_tables).collect()
    assert len(quantiles) == 75
    assert_quantiles(
        quantiles,
        writes_pdf.dropna(subset="doi").drop_duplicates(["doi", "ts"], keep="last"),
    )
