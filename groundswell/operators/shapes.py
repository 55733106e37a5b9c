"""Cluster dense score series by attention curve shape, using Lloyd's k-means algorithm (Lloyd, 1982)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from groundswell.functions.arrays import (
    array_sum,
    map_matrix_batches,
    sum_matrix_batches,
)
from groundswell.runtime import materialize
from groundswell.settings import SERIES_LENGTH

# The fit has converged when an iteration reassigns at most this fraction of the series.
CONVERGENCE_THRESHOLD = 0.005

Labeller = Callable[[np.ndarray], np.ndarray]


def _cumulative_shares(series: np.ndarray) -> np.ndarray:
    cumulative = series.cumsum(axis=1)
    return cumulative / cumulative[:, -1:]


def _half_time_labeller(k: int) -> Labeller:
    return lambda curves: (curves >= 0.5).argmax(axis=1) * k // SERIES_LENGTH


def _nearest_centroid_labeller(centroids: np.ndarray, sizes: np.ndarray) -> Labeller:
    squared_norms = np.where(sizes > 0, np.square(centroids).sum(axis=1), np.inf)
    return lambda curves: (
        squared_norms - 2 * np.einsum("sp,cp->sc", curves, centroids)
    ).argmin(axis=1)


def _make_cluster_aggregator(
    k: int, labeller: Labeller, prev_labeller: Labeller
) -> Callable[[np.ndarray], np.ndarray]:
    def compute_cluster_stats(batch: np.ndarray) -> np.ndarray:
        curves = _cumulative_shares(batch)
        labels = labeller(curves)
        sums = [curves[labels == cluster].sum(axis=0) for cluster in range(k)]
        return np.concatenate(
            [
                [(labels != prev_labeller(curves)).sum()],
                np.bincount(labels, minlength=k),
                *sums,
            ]
        )

    return compute_cluster_stats


def shape_clusters(dense_df: DataFrame, k: int) -> DataFrame:
    """Return the ``cluster`` and squared ``distance`` to its centroid for each series with a positive ``total_score``.

    Each series is normalized to a curve of its cumulative share of the total. The ``k`` clusters are initialized by
    when each curve reaches 0.5, so the result is deterministic and lower labels mean earlier attention; MLlib's
    k-means does not support this initialization. Each iteration collects only aggregates such as cluster sizes and sums.
    """
    totals_df = dense_df.select(
        "doi", "scores", array_sum("scores").alias("total_score")
    )
    series_df = materialize(totals_df).filter("total_score > 0")

    def run_iteration(
        labeller: Labeller, prev_labeller: Labeller
    ) -> tuple[float, np.ndarray, np.ndarray]:
        totals = sum_matrix_batches(
            series_df, "scores", _make_cluster_aggregator(k, labeller, prev_labeller)
        )
        num_reassigned, sizes, sums = np.split(totals, [1, 1 + k])
        return (
            num_reassigned.sum(),
            sizes,
            sums.reshape(-1, SERIES_LENGTH) / np.maximum(sizes, 1)[:, None],
        )

    labeller = _half_time_labeller(k)
    _, sizes, centroids = run_iteration(labeller, labeller)
    while True:
        next_labeller = _nearest_centroid_labeller(centroids, sizes)
        num_reassigned, *next_stats = run_iteration(next_labeller, labeller)
        if num_reassigned <= CONVERGENCE_THRESHOLD * sizes.sum():
            break
        labeller, (sizes, centroids) = next_labeller, next_stats

    def assign_clusters(batch: np.ndarray) -> dict[str, np.ndarray]:
        curves = _cumulative_shares(batch)
        labels = labeller(curves)
        return {
            "cluster": labels.astype(np.int32),
            "distance": np.square(curves - centroids[labels]).sum(axis=1),
        }

    clustered_df = series_df.withColumn(
        "shape",
        map_matrix_batches(assign_clusters, "scores", "cluster: int, distance: double"),
    )
    return clustered_df.select("doi", "total_score", "shape.*")
