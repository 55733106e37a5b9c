"""Compute the finest-grained rollup in Spark's streaming state, for when raw points need not be stored.

This is the cheapest way to compute the two-minute windows, but the log must arrive in write order: anything that
arrives behind the watermark is quarantined. :func:`groundswell.streaming.tiers.close_windows` has no such
limitation.

The watermark lags by one batch, so every write in a backlog passes through the state store. To limit per-key overhead,
open windows are hashed into a fixed number of shards, each holding its pending writes as one Arrow table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from groundswell.functions.time import seconds_between, window_end
from groundswell.jobs.ingest import log_to_writes, quarantine_writes
from groundswell.operators.rollup import cast_tier_fields
from groundswell.schemas import (
    AVERAGED_FIELDS,
    POINT_KEY,
    SUMMED_FIELDS,
    TIER_FIELDS,
    to_ddl,
)
from groundswell.settings import ROLLUP_INTERVAL_S, TODAY
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import Store
from groundswell.sources.streams import MicroBatch
from groundswell.streaming.batches import StatefulJob
from groundswell.streaming.watermarks import (
    union_step_output_with_writes,
    split_results_and_writes,
)

# Each window is emitted once, so the table needs no keys.
LIVE_WINDOWS = TableSpec(
    "live_windows", {**POINT_KEY, **dict.fromkeys(TIER_FIELDS, "double")}, time="ts"
)
STATE_SHARDS = 256

# Timestamps are in microseconds. The "stamp" column holds the end of the write's window.
_PENDING_WRITES_SCHEMA = pa.schema(
    {"doi": pa.string()}
    | dict.fromkeys(["stamp", "posted", "seq"], pa.int64())
    | dict.fromkeys(TIER_FIELDS, "double")
)
_CLOSED_WINDOW_SCHEMA = {
    "doi": "string",
    "stamp": "bigint",
    **dict.fromkeys(TIER_FIELDS, "double"),
}
_AGGREGATES = dict.fromkeys(SUMMED_FIELDS, "sum") | dict.fromkeys(
    AVERAGED_FIELDS, "mean"
)


def _rejection_reason(delay_s: int) -> Column:
    """Return a write's rejection reason, or null for a valid write made within ``delay_s`` after its event time.

    A future-dated write would advance the watermark past open windows, and whether a late write is included would
    depend on batch boundaries.
    """
    lag = seconds_between("ts", "written_at")
    missing_field_reason = when(isnull("doi"), "no_doi").when(isnull(lag), "no_time")
    return missing_field_reason.when(lag < 0, "early").when(lag >= delay_s, "late")


def _make_shard_updater() -> (
    Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]
):
    """Build the state update function. It is a closure, so executors do not need this library installed.

    It yields a shard's closed windows, plus a marker row with a null DOI whose ``stamp`` is the earliest event time
    in its input.
    """

    def aggregate_windows(writes: pa.Table) -> pd.DataFrame:
        sorted_writes = writes.sort_by("seq").append_column(
            "place", pa.array(np.arange(len(writes)))
        )
        latest_indices = sorted_writes.group_by(
            ["doi", "posted"], use_threads=False
        ).aggregate([("place", "max")])
        windows = sorted_writes.take(latest_indices["place_max"]).group_by(
            ["doi", "stamp"], use_threads=False
        )
        rename_map = {
            f"{field}_{agg_func}": field for field, agg_func in _AGGREGATES.items()
        }
        return (
            windows.aggregate(list(_AGGREGATES.items()))
            .to_pandas(use_threads=False)
            .rename(columns=rename_map)
        )

    def serialize_writes(writes: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, _PENDING_WRITES_SCHEMA, options=options) as writer:
            writer.write_table(writes.combine_chunks())
        return sink.getvalue().to_pybytes()

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        tables = [
            pa.Table.from_pandas(pdf, _PENDING_WRITES_SCHEMA, nthreads=1)
            for pdf in pdf_iter
            if len(pdf)
        ]
        if tables:
            min_event_time = min(pc.min(table["posted"]).as_py() for table in tables)
            yield pd.DataFrame(
                [
                    dict.fromkeys(_CLOSED_WINDOW_SCHEMA, 0.0)
                    | {"doi": None, "stamp": min_event_time}
                ]
            )
        if state.exists:
            tables.append(pa.ipc.open_stream(bytes(state.get[0])).read_all())
        writes = pa.concat_tables(tables)
        is_closed = pc.less_equal(writes["stamp"], state.getCurrentWatermarkMs() * 1000)
        if len(closed := writes.filter(is_closed)):
            yield aggregate_windows(closed)[list(_CLOSED_WINDOW_SCHEMA)]
        if len(pending := writes.filter(pc.invert(is_closed))):
            state.update((serialize_writes(pending),))
            # Subtract 1 ms: a timeout fires after the watermark passes it, but a window closes when its end is reached.
            state.setTimeoutTimestamp(pc.min(pending["stamp"]).as_py() // 1000 - 1)
        else:
            state.remove()

    return update_state


def _build_window_stream(
    log: DataFrame, every_s: int, delay_s: int, shards: int
) -> DataFrame:
    on_time_df = cast_tier_fields(
        log.where(isnull(_rejection_reason(delay_s)))
    ).withWatermark("ts", f"{delay_s} seconds")
    window_end_us = unix_micros(window_end("ts", every_s))
    closed_df = (
        on_time_df.withColumns({"stamp": window_end_us, "posted": unix_micros("ts")})
        .select(
            pmod(xxhash64("doi", "stamp"), lit(shards)).alias("shard"),
            "ts",
            *_PENDING_WRITES_SCHEMA.names,
        )
        .groupBy("shard")
        .applyInPandasWithState(
            _make_shard_updater(),
            to_ddl(_CLOSED_WINDOW_SCHEMA),
            "writes binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    window_struct = struct("doi", timestamp_micros("stamp").alias("ts"), *TIER_FIELDS)
    result = when(isnotnull("doi"), window_struct)
    min_event_time = when(isnull("doi"), col("stamp"))
    return union_step_output_with_writes(
        closed_df.select(result.alias("result"), min_event_time.alias("admitted")),
        log_to_writes(log),
    )


def _publish_batch(store: Store, batch: MicroBatch, delay_s: int) -> None:
    windows_df, writes_df = split_results_and_writes(batch.rows, "ts")
    reason = coalesce(
        _rejection_reason(delay_s), when(col("is_refused"), "behind_watermark")
    )
    quarantine_writes(store, writes_df.where(isnotnull(reason)), reason, batch.name)
    store[LIVE_WINDOWS].append(windows_df, batch.name)


def build_live_windows_job(
    every_s: int = TODAY.tier.grain_s,
    delay_s: int = ROLLUP_INTERVAL_S,
    shards: int = STATE_SHARDS,
) -> StatefulJob:
    """Build a job that writes a log's windows to :data:`LIVE_WINDOWS`, ``delay_s`` behind the latest on-time event.

    Writes not included in any window are quarantined with a reason. A task holds one shard of a batch in memory at a
    time. ``shards`` must not change for an existing checkpoint directory.
    """
    transform = partial(
        _build_window_stream, every_s=every_s, delay_s=delay_s, shards=shards
    )
    return StatefulJob(
        transform, partial(_publish_batch, delay_s=delay_s), output_mode="append"
    )
