"""Validate slopes and trend tests against a brute-force pairwise reference."""

import math

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from groundswell.plans.common_sql import POINTS
from groundswell.plans.series import approx_sens_slope
from tests.support import make_current_lookback, posts, collect_sorted_rows, run_sql

RNG = np.random.default_rng(5)
SERIES = {
    "noisy": RNG.gamma(2, 5, 420).round(3) + np.arange(420) / 100,
    "mostly ties": RNG.integers(0, 2, 303).astype(float),
    "straight": np.arange(150) * -0.1,
    "one step": np.repeat([0.0, 1.0], [120, 105]),
    "zero": np.zeros(130),
    "short": np.array([1.0, 3, 2, 6]),
}
short_series = st.lists(
    st.integers(-3, 3).map(float) | st.floats(-100, 100), min_size=2, max_size=50
).map(np.array)


def compute_pairwise_slopes(y):
    start_idx, end_idx = np.triu_indices(len(y), 1)
    return (y[end_idx] - y[start_idx]) / (end_idx - start_idx)


def make_lookback(spark, series):
    return make_current_lookback(
        spark, [row for doi, scores in series.items() for row in posts(doi, scores)]
    ).materialized()


def test_sens_slope_matches_brute_force_on_edge_cases_at_any_task_size(
    spark, awkward_tables, any_task_size
):
    query = f"""WITH {POINTS} SELECT doi, list(score ORDER BY ts) AS scores FROM points
        WHERE ts >= '2024-01-01' AND ts < '2024-01-31' GROUP BY doi HAVING count(*) > 30"""
    series = {
        row["doi"]: np.array(row["scores"])
        for row in run_sql(query, awkward_tables).to_pylist()
    }
    expected_slopes = {
        doi: pytest.approx(np.median(compute_pairwise_slopes(y)), abs=1e-12)
        for doi, y in series.items()
    }
    assert (
        dict(
            collect_sorted_rows(
                approx_sens_slope(spark, awkward_tables), "doi", "slope"
            )
        )
        == expected_slopes
    )
