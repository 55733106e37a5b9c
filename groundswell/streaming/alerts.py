"""Emit one alert per publication, at the time it first has enough points to trend.

Late writes can only move an alert earlier, so a publication's keyed state holds only its points up to the alert. This
bounds the state to the minimum count per lookback window, regardless of volume. Each task prunes its writes by the same
rule before the shuffle, so even a hot key with a third of all writes shuffles only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from groundswell.settings import Horizon
from groundswell.sources.layout import TableSpec
from groundswell.streaming.batches import StatefulJob
from groundswell.timeline import SECOND_US

ALERTS = TableSpec(
    "alerts",
    {
        "doi": "string",
        "alert_ts": "timestamp",
        "since_ts": "timestamp",
        "score": "double",
    },
    ["doi"],
    version=["-unix_micros(alert_ts)"],
    bucketed_by=["doi"],
)
POINT_COLUMNS = ("time", "seq", "score")
STATE_SCHEMA = "times array<bigint>, seqs array<bigint>, scores array<double>"
ALERT_SCHEMA = "doi string, alert_time bigint, since_time bigint, score double"
# A task flushes its buffer of retained writes once it reaches this many rows.
PRUNE_BATCH_ROWS = 50_000


def find_points_until_first_alert(
    doi_ids: np.ndarray, times: np.ndarray, seqs: np.ndarray, horizon: Horizon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ordered indices of each encoded DOI's deduplicated writes up to its first alert, and an alert mask."""
    order = np.lexsort((seqs, times, doi_ids))
    is_last_write = np.append(
        (np.diff(doi_ids[order]) != 0) | (np.diff(times[order]) != 0), True
    )
    indices = order[is_last_write]
    doi_ids = doi_ids[indices]
    times = times[indices]
    positions = np.arange(len(indices))
    doi_starts = np.searchsorted(doi_ids, doi_ids)
    window_starts = positions - horizon.min_count
    is_alert = (window_starts >= doi_starts) & (
        times[np.maximum(window_starts, 0)] > times - horizon.lookback_s * SECOND_US
    )
    prior_alert_counts = np.cumsum(is_alert) - is_alert
    keep_mask = prior_alert_counts == prior_alert_counts[doi_starts]
    return indices[keep_mask], is_alert[keep_mask]


def _prune_batches(
    batches: Iterable[pa.RecordBatch], horizon: Horizon
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        writes = pa.concat_batches([*buffer, batch])
        doi_ids = writes["doi"].dictionary_encode().indices.to_numpy()
        buffer = [
            writes.take(
                find_points_until_first_alert(
                    doi_ids,
                    writes["time"].to_numpy(),
                    writes["seq"].to_numpy(),
                    horizon,
                )[0]
            )
        ]
        if len(buffer[0]) >= PRUNE_BATCH_ROWS:
            yield buffer.pop()
    yield from buffer


def _compute_alert_updates(
    log: DataFrame, horizon: Horizon, idle_s: int | None
) -> DataFrame:
    def update_state(
        key: tuple[str], pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        previous_points = points = tuple(state.get) if state.exists else ([], [], [])
        for pdf in pdf_iter:
            columns = [pdf[name].to_numpy() for name in POINT_COLUMNS]
            times, seqs, scores = (
                np.append(new, np.array(old, new.dtype))
                for old, new in zip(points, columns)
            )
            indices, is_alert = find_points_until_first_alert(
                np.zeros_like(times), times, seqs, horizon
            )
            points = tuple(column[indices].tolist() for column in (times, seqs, scores))
        state.update(points)
        if idle_s is not None:
            state.setTimeoutTimestamp(
                state.getCurrentProcessingTimeMs() + 1000 * idle_s
            )
        if is_alert[-1] and points != previous_points:
            times, scores = (
                column[indices[-horizon.min_count - 1 :]] for column in (times, scores)
            )
            score = scores @ np.exp(
                horizon.decay_per_s * ((times[-1] - times) / SECOND_US)
            )
            yield pd.DataFrame(
                {
                    "doi": key,
                    "alert_time": times[-1],
                    "since_time": times[0],
                    "score": score,
                }
            )

    writes_df = log.where("doi IS NOT NULL").select(
        "doi", unix_micros("ts").alias("time"), "seq", "score"
    )
    writes_df = writes_df.mapInArrow(
        partial(_prune_batches, horizon=horizon), writes_df.schema
    )
    timeout = GroupStateTimeout.NoTimeout
    if idle_s is not None:
        # Watermark on the batch timestamp, so no write is ever late and an idle stream does not keep running batches.
        writes_df = writes_df.withColumn(
            "batch_time", current_timestamp()
        ).withWatermark("batch_time", "0 seconds")
        timeout = GroupStateTimeout.EventTimeTimeout
    alerts_df = writes_df.groupBy("doi").applyInPandasWithState(
        update_state, ALERT_SCHEMA, STATE_SCHEMA, "update", timeout
    )
    return alerts_df.select(
        "doi", *map(timestamp_micros, ("alert_time", "since_time")), "score"
    ).toDF(*ALERTS.columns)


def build_alerts_job(horizon: Horizon, idle_s: int | None = None) -> StatefulJob:
    """Build a job that upserts new or changed alerts from a write log into :data:`ALERTS`.

    An alert is a publication's earliest point with more than ``min_count`` points in its trailing lookback window.
    With ``idle_s``, a publication's state times out after that many seconds without a write. Counting then restarts,
    and a new alert takes effect only if it is earlier than the stored one.
    """
    transform = partial(_compute_alert_updates, horizon=horizon, idle_s=idle_s)
    return StatefulJob(
        transform, lambda store, batch: store[ALERTS].append(batch.rows, batch.name)
    )
