"""Validate fitted models against reference implementations of their objectives and against held-out days."""

from datetime import timedelta

import numpy as np
import pytest
from groundswell.operators.shapes import shape_clusters
from groundswell.plans import forecasts
from groundswell.plans.series_sql import DENSE_SCORE_SERIES
from tests.support import ago, make_df, collect_sorted_rows, run_sql, save_table, write

MIDNIGHT = ago(days=1)


def make_dense_series_df(spark, series):
    rows = [(f"{i:04}", list(scores)) for i, scores in enumerate(series)]
    return make_df(
        spark, {"doi": "string", "scores": "array<double>"}, rows
    ).repartition(3)


def generate_burst_series(count):
    """Generate `count` Gaussian-shaped bursts with Poisson noise, followed by one all-zero series."""
    rng = np.random.default_rng(7)
    peaks = rng.uniform(0, 60, (count, 1))
    widths = rng.uniform(2, 25, (count, 1))
    return np.vstack(
        [
            rng.poisson(20 * np.exp(-(((np.arange(60) - peaks) / widths) ** 2))),
            np.zeros(60),
        ]
    )


def sum_squared_errors(scores, alpha, beta, phi):
    level, trend, total = scores[0], 0.0, 0.0
    for value in scores[1:]:
        error = value - (level + phi * trend)
        level = level + phi * trend + alpha * error
        trend = phi * trend + alpha * beta * error
        total = total + error**2
    return total


def area_under_curve(scores, outcomes):
    return np.mean(
        (np.sign(np.subtract.outer(scores[outcomes], scores[~outcomes])) + 1) / 2
    )


def assert_converged(fit, series):
    def loss(params):
        return np.mean(
            [
                sum_squared_errors(scores, *params) / np.square(scores).sum()
                for scores in nonzero_series
            ]
        )

    nonzero_series = series[series.any(axis=1)]
    fitted_params = np.array([fit.alpha, fit.beta, fit.phi])
    assert fit.series_count == len(nonzero_series) < len(series)
    assert fit.loss == pytest.approx(loss(fitted_params)) and fit.loss <= loss(
        (0.5, 0.1, 0.9)
    )
    for perturbation in np.vstack([np.eye(3), -np.eye(3)]) / 100:
        assert loss(
            np.clip(fitted_params + perturbation, (0, 0, 0.8), 1)
        ) >= fit.loss * (1 - 1e-8)


@pytest.fixture(scope="module")
def awkward_series(awkward_tables):
    """Compute the week-horizon series of the edge-case tables in DuckDB, ordered by DOI."""
    query = f"""SELECT list(score ORDER BY position) FROM ({DENSE_SCORE_SERIES})
        WHERE horizon = 'week' GROUP BY doi ORDER BY doi"""
    return np.array(run_sql(query, awkward_tables).column(0).to_pylist())


def simulate_recursive_forecast(level, trend, alpha, beta, phi):
    """Return 61 damped-trend forecasts, feeding each one back as the next observation."""
    predictions = [level + phi * trend]
    damping_sum = phi
    for step in range(1, 61):
        new_level = alpha * predictions[-1] + (1 - alpha) * (level + phi * trend)
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * phi * trend
        predictions.append(level + damping_sum * trend)
        damping_sum += phi**step
    return predictions


def assert_converged_and_beats_baseline(clustered_df, series):
    rows = collect_sorted_rows(clustered_df, "doi", "cluster", "distance")
    series = series[series.sum(axis=1) > 0]
    labels, distances = (np.array([row[i] for row in rows]) for i in (1, 2))
    curves = series.cumsum(axis=1) / series.sum(axis=1, keepdims=True)

    def compute_centroid_distances(assignments):
        by_cluster = {
            cluster: np.square(
                curves - curves[assignments == cluster].mean(axis=0)
            ).sum(axis=1)
            for cluster in set(assignments)
        }
        return np.array(
            [by_cluster[cluster][i] for i, cluster in enumerate(assignments)]
        ), np.min([*by_cluster.values()], axis=0)

    assigned_distances, min_distances = compute_centroid_distances(labels)
    assert (
        len(rows) == len(series)
        and set(labels) <= set(range(6))
        and distances == pytest.approx(assigned_distances)
    )
    assert np.mean(assigned_distances <= min_distances + 1e-12) >= 0.98
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances((curves >= 0.5).argmax(axis=1) // 10)[0].sum()
        + 1e-9
    )


def test_shape_clusters(spark, awkward_tables, awkward_series):
    for series in (generate_burst_series(2), generate_burst_series(300)):
        assert_converged_and_beats_baseline(
            shape_clusters(make_dense_series_df(spark, series), 6), series
        )
    assert_converged_and_beats_baseline(
        forecasts.trend_shape_clusters(spark, awkward_tables), awkward_series
    )


@pytest.fixture(scope="module")
def discussions():
    """Generate writes for 500 publications with activity bursts in the ten days ending one day after MIDNIGHT."""
    rng, events = np.random.default_rng(8), []
    for doi in range(500):
        days_ago = rng.normal(
            rng.uniform(-1, 8), rng.uniform(0.3, 2), int(rng.lognormal(3.8, 0.8))
        )
        events += [
            (str(doi), ago(seconds=int(age * 86400)))
            for age in days_ago
            if 0 < age < 10
        ]
    return [
        write(seq, doi, ts)
        for seq, (doi, ts) in enumerate([*events, *events[:50], (None, ago(days=1.5))])
    ]


def run_outlook(spark, folder, writes):
    folder.mkdir()
    save_table(folder, "raw_points", writes)
    predictions_df = forecasts.still_trending_model(
        spark, str(folder), MIDNIGHT, model_folder=str(folder / "model")
    )
    return predictions_df.toArrow().to_pandas().sort_values("doi")


def test_outlook_beats_baselines_on_held_out_day_without_leakage(
    spark, tmp_path, discussions
):
    predictions = run_outlook(spark, tmp_path / "all", discussions)
    outcomes = predictions.outcome.to_numpy()
    probabilities = predictions.probability.to_numpy()
    recent_keys = {
        (row["doi"], row["ts"])
        for row in discussions
        if MIDNIGHT - timedelta(days=1) <= row["ts"] < MIDNIGHT
    }
    assert (
        predictions.recent_points.sum() == len(recent_keys) - 1
        and (tmp_path / "all/model/metadata").is_dir()
    )
    assert np.mean((probabilities - outcomes) ** 2) < outcomes.var()
    assert area_under_curve(probabilities, outcomes) > area_under_curve(
        predictions.recent_points.to_numpy(), outcomes
    )

    history_only_predictions = run_outlook(
        spark, tmp_path / "past", [row for row in discussions if row["ts"] < MIDNIGHT]
    )
    assert history_only_predictions.probability.to_numpy() == pytest.approx(
        probabilities, abs=2e-6
    )
