"""Run the streaming jobs against a replay of a stored log.

The log is replayed in chunks by arrival time. A job stops after each chunk and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from groundswell.functions.time import timestamp_literal
from groundswell.jobs.tiers import backfill, full_time_ranges
from groundswell.plans.common import create_scratch_store
from groundswell.runtime import scratch_folder
from groundswell.settings import CURRENTLY, TODAY
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import (
    HISTORY,
    KPIS,
    RAW_TIER,
    ROLLED_TIERS,
    TOPIC_CHART,
    Store,
)
from groundswell.sources.streams import read_parquet_stream, replay_log
from groundswell.streaming import alerts, health, live, refresh, scores, tiers
from groundswell.streaming.batches import BatchJob, StatefulJob, get_refresh_time, start

DELIVERIES = 3
ARRIVAL_TIMES = {"raw_points": "written_at", "discussion_messages": "received_at"}


def _replay_table(
    inputs: Inputs, table: str, start_query: Callable[[DataFrame, str], StreamingQuery]
) -> None:
    """Replay a table in chunks, running a streaming query to termination after each one.

    ``start_query`` receives the table's stream and the checkpoint directory.
    """
    checkpoint_dir = scratch_folder(inputs.spark, "restart")
    for landing_dir in replay_log(inputs[table], ARRIVAL_TIMES[table], DELIVERIES):
        start_query(
            read_parquet_stream(inputs.spark, landing_dir, table), checkpoint_dir
        ).awaitTermination()


def _run_on_replay(
    inputs: Inputs, table: str, store: Store, job: BatchJob | StatefulJob
) -> Store:
    _replay_table(
        inputs,
        table,
        lambda stream, checkpoint_dir: start(stream, store, job, checkpoint_dir),
    )
    return store


def _filter_to_latest_refresh(store: Store, rows: DataFrame) -> DataFrame:
    refresh_time = get_refresh_time(store)
    return (
        rows.filter(col("computed_at") == timestamp_literal(refresh_time))
        if refresh_time
        else rows
    )


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed messages into a raw tier backfilled from the write log and return the tier.

    A valid message overwrites all fields of a stored point, and ``origin`` records each row's source. Invalid
    messages are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    backfill(store, inputs["raw_points"], full_time_ranges([store.raw_tier]))
    _run_on_replay(inputs, "discussion_messages", store, tiers.ingest_messages)
    return store[RAW_TIER].read().drop("written_at")


def ingest_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume, redeliveries, rejects and latency of streamed messages per ten-minute window.

    Windows are based on arrival time, and all counts are exact.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    _run_on_replay(inputs, "discussion_messages", store, health.update_health)
    return store[health.INGEST_HEALTH].read()


def rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up on-time streamed writes into two-minute windows and return the closed windows.

    A write is on time until six seconds after the next four-minute boundary. Late writes are routed to a separate
    table.
    """
    inputs = Inputs(spark, data_dir)
    store = _run_on_replay(
        inputs, "raw_points", create_scratch_store(inputs), tiers.close_windows
    )
    return store[ROLLED_TIERS].read(group=TODAY.name).drop("tier")


def watermark_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up streamed writes into two-minute windows and return those closed by a four-minute watermark.

    Writes made within four minutes of their event time are aggregated in Spark's streaming state. No raw points are
    stored, and all other writes are quarantined with a reason.
    """
    inputs = Inputs(spark, data_dir)
    return _run_on_replay(
        inputs,
        "raw_points",
        create_scratch_store(inputs),
        live.build_live_windows_job(),
    )[live.LIVE_WINDOWS].read()


def tiers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all rollup tiers incrementally with each micro-batch and return them.

    Late writes are always accepted, so the result matches a full rebuild.
    """
    inputs = Inputs(spark, data_dir)
    store = _run_on_replay(
        inputs,
        "raw_points",
        create_scratch_store(inputs, inputs.horizons()),
        tiers.update_tiers,
    )
    return store[ROLLED_TIERS].read()


def kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for all horizons after the final micro-batch.

    They are computed as of the stream's refresh time: the first whole second after the latest write.
    """
    inputs = Inputs(spark, data_dir)
    store = _run_on_replay(
        inputs,
        "raw_points",
        create_scratch_store(inputs, inputs.horizons()),
        refresh.update_kpis,
    )
    return _filter_to_latest_refresh(store, store[KPIS].read())


def trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-hour trends after the final micro-batch.

    Each batch overwrites the snapshot and appends a run to the history as of the stream's refresh time. The result
    is the latest run in the history, so an empty refresh returns no rows, although the snapshot keeps its old rows.
    """
    inputs = Inputs(spark, data_dir)
    store = _run_on_replay(
        inputs,
        "raw_points",
        create_scratch_store(inputs),
        refresh.update_current_trends,
    )
    return _filter_to_latest_refresh(store, store[HISTORY].read())


def decayed_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's running decayed score after the final micro-batch.

    No lookback or threshold applies: every distinct write is included, decayed to the publication's latest event time.
    """
    inputs = Inputs(spark, data_dir)
    store = _run_on_replay(
        inputs,
        "raw_points",
        create_scratch_store(inputs),
        scores.build_running_scores_job(TODAY.decay_per_s),
    )
    return scores.read_running_scores(store, TODAY.decay_per_s)


def eligibility_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a publication first has enough streamed points to trend in the six-hour horizon.

    Returns one row per publication. ``since_ts`` and ``score`` describe the points that triggered the alert.
    """
    inputs = Inputs(spark, data_dir)
    return _run_on_replay(
        inputs,
        "raw_points",
        create_scratch_store(inputs),
        alerts.build_alerts_job(CURRENTLY),
    )[alerts.ALERTS].read()


def worker_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the COVID-19 leaderboard after the continuous worker has processed all messages.

    Each micro-batch updates the raw and rollup tiers, then recomputes the rankings for all horizons as of the
    stream's refresh time.
    """
    inputs = Inputs(spark, data_dir)
    store_dir = scratch_folder(spark, "store")
    _replay_table(
        inputs,
        "discussion_messages",
        lambda stream, checkpoint_dir: refresh.start_worker(
            inputs, stream, store_dir, checkpoint_dir
        ),
    )
    return Store(spark, store_dir)[TOPIC_CHART].read().drop("topic")
