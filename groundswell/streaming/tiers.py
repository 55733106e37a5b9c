"""Streaming jobs that keep the raw and rolled-up tiers up to date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql.functions import col

from groundswell.jobs import ingest, tiers
from groundswell.operators.points import get_time_range
from groundswell.operators.rollup import downsample, with_tier, rollup_deadline
from groundswell.runtime import run_concurrently
from groundswell.settings import ROLLUP_GRACE_S, ROLLUP_INTERVAL_S
from groundswell.sources.store import RAW_TIER, ROLLED_TIERS, Store
from groundswell.sources.streams import MicroBatch
from groundswell.streaming.batches import NEWEST_ARRIVAL, record_latest_arrival
from groundswell.timeline import TimeRange, floor_time, from_micros


def ingest_messages(store: Store, batch: MicroBatch) -> None:
    """Ingest a batch's valid messages into the raw tier and quarantine the invalid ones."""
    ingest.store_messages(store, batch.rows, batch=batch.name)


def update_tiers(store: Store, batch: MicroBatch) -> None:
    """Store a write log batch and update every affected rollup window, including open ones, regardless of lateness."""
    ingest.store_writes(store, ingest.log_to_writes(batch.rows), batch.name)
    tiers.roll_up_incremental(store)


def close_windows(store: Store, batch: MicroBatch) -> None:
    """Write each window of the finest rolled-up tier once its deadline has passed.

    Late writes are quarantined and never change a window. Lateness is based on each write's ``written_at``
    rather than on a watermark, so batch boundaries have no effect.
    """
    tier = store.rolled_tiers[0]
    progress_key = f"closed_up_to.{tier.name}"
    is_late = col("written_at") >= rollup_deadline()
    on_time_range, *_ = run_concurrently(
        store.spark,
        lambda: get_time_range(batch.rows.filter(~is_late), "ts"),
        lambda: record_latest_arrival(store, batch.rows, "written_at"),
        lambda: ingest.store_writes(
            store, ingest.log_to_writes(batch.rows), batch.name, is_late
        ),
    )
    latest_arrival = store.mark(NEWEST_ARRIVAL)
    if latest_arrival is None:
        return

    closed_up_to = floor_time(
        latest_arrival - timedelta(seconds=ROLLUP_GRACE_S), ROLLUP_INTERVAL_S
    )
    resume_from = store.mark(progress_key)
    if resume_from is not None and not on_time_range.is_empty:
        # An on-time write can still be delivered out of order, after its window was written.
        resume_from = min(
            resume_from, floor_time(from_micros(on_time_range.start_us), tier.grain_s)
        )
    pending_points = store[RAW_TIER].read(
        TimeRange.since(resume_from) & TimeRange.before(closed_up_to)
    )
    store[ROLLED_TIERS].append(
        with_tier(downsample(pending_points, tier.grain_s), tier), batch.name
    )
    store.advance({progress_key: closed_up_to})
