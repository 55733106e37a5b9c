"""Helpers for configuring and starting streaming jobs.

A job is a function that applies one micro-batch to a store. Its state lives in the store's tables or upstream in
Spark's keyed state. Spark may replay a batch after a failure, so jobs are idempotent: every write is keyed or happens
once per batch name, and the stream clock is a high-water mark.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundswell.jobs.compaction import compact
from groundswell.operators.points import get_time_range
from groundswell.runtime import get_fixed_partition_count, materialize, session_setting
from groundswell.sources.store import Store
from groundswell.sources.streams import MicroBatch, start_foreach_batch
from groundswell.sources.tables import Table
from groundswell.timeline import SECOND_US, TimeRange, floor_time, from_micros

NEWEST_ARRIVAL = "newest_arrival"
# Every batch appends to its tables, so they are compacted periodically: hourly with a three-minute trigger.
BATCHES_PER_COMPACTION = 20
# RocksDB keeps state on disk, so it need not fit in executor memory, and each batch uploads only its changelog.
STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}

BatchJob = Callable[[Store, MicroBatch], object]


class StatefulJob(NamedTuple):
    """A job with keyed state: ``track`` transforms a stream into changed rows, and ``publish`` stores them."""

    track: Callable[[DataFrame], DataFrame]
    publish: BatchJob
    output_mode: str = "update"


def _process_batch(store: Store, job: BatchJob, batch: MicroBatch) -> None:
    # Cleanup of the files superseded by the previous batch is deferred until now to protect in-flight readers.
    store.sweep()
    job(store, batch)
    if (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
        compact(store)


def start(
    stream_df: DataFrame,
    store: Store,
    job: BatchJob | StatefulJob,
    checkpoint_dir: str,
    interval_s: int | None = None,
) -> StreamingQuery:
    """Start or resume a job. Without ``interval_s``, it processes the available data and then stops."""
    if not isinstance(job, StatefulJob):
        return start_foreach_batch(
            stream_df, partial(_process_batch, store, job), checkpoint_dir, interval_s
        )

    def publish_batch(batch: MicroBatch) -> None:
        # Spark updates state by evaluating the batch, so materialize it exactly once, even if a replay writes nothing.
        _process_batch(store, job.publish, batch._replace(rows=materialize(batch.rows)))

    spark_conf = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in STATE_SETTINGS.items()
    }
    spark_conf["spark.sql.shuffle.partitions"] = str(
        get_fixed_partition_count(store.spark)
    )
    with ExitStack() as stack:
        for key, value in spark_conf.items():
            stack.enter_context(session_setting(store.spark, key, value))
        return start_foreach_batch(
            job.track(stream_df),
            publish_batch,
            checkpoint_dir,
            interval_s,
            job.output_mode,
        )


def forget(table: Table, batch_range: TimeRange, remember_s: int | None) -> None:
    """Expire rows more than ``remember_s`` seconds before a batch's start, so a replay still finds its own rows."""
    if remember_s is not None and not batch_range.is_empty:
        table.expire({None: from_micros(batch_range.start_us - remember_s * SECOND_US)})


def record_latest_arrival(store: Store, rows: DataFrame, arrival_col: str) -> None:
    """Advance the high-water mark to the latest ``arrival_col`` timestamp read so far."""
    arrival_range = get_time_range(rows, arrival_col)
    if not arrival_range.is_empty:
        store.advance({NEWEST_ARRIVAL: from_micros(arrival_range.end_us - 1)})


def get_refresh_time(store: Store) -> datetime | None:
    """Return the as-of time for streaming refreshes: the first whole second after the latest arrival, if any."""
    latest_arrival = store.mark(NEWEST_ARRIVAL)
    return latest_arrival and floor_time(latest_arrival, 1) + timedelta(seconds=1)
