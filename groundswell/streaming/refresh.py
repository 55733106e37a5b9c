"""Streaming jobs that refresh KPIs, trends and the topic table after each batch, as of the stream clock.

KPIs and rankings come from running :mod:`~groundswell.jobs.totals`, so their cost scales with a batch's changes. Medians
and fitted forecasts cannot be updated incrementally, so the batch job recomputes them for horizons with new data.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundswell.jobs import ingest, intake, publish, tiers, totals
from groundswell.jobs.worker import open_store
from groundswell.operators.lookback import build_runs
from groundswell.runtime import run_concurrently
from groundswell.settings import COVID, DIGEST_TIME, Topic
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import KPIS, TOPIC_CHART, Store
from groundswell.sources.streams import MAX_BATCH_BYTES, MicroBatch, read_parquet_stream
from groundswell.streaming.batches import get_refresh_time, record_latest_arrival, start
from groundswell.streaming.tiers import ingest_messages, update_tiers
from groundswell.timeline import HOUR_S, floor_time


def update_kpis(store: Store, batch: MicroBatch) -> None:
    """Ingest a batch of the write log into all tiers and store the KPIs for all horizons."""
    run_concurrently(
        store.spark,
        lambda: update_tiers(store, batch),
        lambda: record_latest_arrival(store, batch.rows, "written_at"),
    )
    if now := get_refresh_time(store):
        store[KPIS].replace_runs(
            build_runs(store.spark, store.horizons, [now]),
            totals.get_current_kpis(store, now),
        )


def update_current_trends(store: Store, batch: MicroBatch) -> None:
    """Ingest a batch of the write log and publish trends for the horizon that reads raw points."""
    run_concurrently(
        store.spark,
        lambda: ingest.store_writes(
            store, ingest.log_to_writes(batch.rows), batch.name
        ),
        lambda: record_latest_arrival(store, batch.rows, "written_at"),
    )
    if now := get_refresh_time(store):
        publish.publish_trends(
            store, store.lookback(now, store.horizons[:1]).materialized()
        )


def _ingest_message_batch(store: Store, batch: MicroBatch) -> datetime | None:
    """Ingest a batch of messages into all tiers and return the refresh time."""
    run_concurrently(
        store.spark,
        lambda: ingest_messages(store, batch),
        lambda: record_latest_arrival(store, batch.rows, "received_at"),
    )
    tiers.roll_up_incremental(store)
    return get_refresh_time(store)


def update_leaderboard(
    store: Store, batch: MicroBatch, inputs: Inputs, topic: Topic = COVID
) -> None:
    """Ingest a batch of messages, re-rank all horizons and overwrite the topic's leaderboard of ranks and scores."""
    if now := _ingest_message_batch(store, batch):
        publish.refresh_topic_table(
            store, totals.get_current_scores(store, now), inputs, [topic], TOPIC_CHART
        )


def update_everything(
    store: Store, batch: MicroBatch, inputs: Inputs, topic: Topic = COVID
) -> None:
    """Ingest a batch of messages, publish KPIs, all trend metrics, the topic table and the digest, and expire rows.

    A horizon is refreshed only when its tier has closed a new window, to avoid recomputing the yearly horizon every
    minute. If ``inputs`` has a database, the trends and the topic table are also written to it.
    """
    now = _ingest_message_batch(store, batch)
    if now is None:
        return
    refresh_keys = {horizon: f"refreshed.{horizon.name}" for horizon in store.horizons}
    stale_horizons = [
        horizon
        for horizon in store.horizons
        if horizon.tier.has_news(store.mark(refresh_keys[horizon]), now)
    ]
    lookback = store.lookback(now, stale_horizons).materialized()
    publish.publish_kpis(store, lookback)
    publish.publish_trends(store, lookback, inputs.database)
    publish.publish_topics(store, inputs, [topic])
    store.advance({refresh_keys[horizon]: now for horizon in stale_horizons})
    if now.time() >= DIGEST_TIME:
        publish.enqueue_daily_digest(store, inputs, now, [topic])
    tiers.expire(store, floor_time(now, HOUR_S))


def start_worker(
    inputs: Inputs,
    source: str | DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    interval_s: int | None = None,
    job: Callable[[Store, MicroBatch, Inputs], None] = update_leaderboard,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Start or resume the streaming worker on a directory of message files, or on any stream of messages.

    ``inputs`` provides the settings, dimension tables and an optional write log, whose new files are ingested first.
    A backlog in a directory is split into batches of ``max_batch_bytes``.
    """
    store = open_store(inputs, store_dir)
    store.create_tables()
    if inputs.has("raw_points"):
        # The first batch rolls these points up along with its own.
        intake.take_in_log(store, inputs.path("raw_points"))
    if isinstance(source, str):
        source = read_parquet_stream(
            inputs.spark, source, "discussion_messages", max_batch_bytes
        )
    return start(source, store, partial(job, inputs=inputs), checkpoint_dir, interval_s)
