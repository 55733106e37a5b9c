"""Health metrics for the event topic: volume, redeliveries, rejects and lag per arrival-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from groundswell.functions.time import seconds_between, window_start, in_time_range
from groundswell.operators.events import parsed_once
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import Store
from groundswell.sources.streams import MicroBatch
from groundswell.streaming.batches import forget
from groundswell.timeline import MINUTE_S, TimeRange

HEALTH_WINDOW_S = 10 * MINUTE_S

RECEIPTS = TableSpec(
    "ingest_receipts",
    {
        "window_start": "timestamp",
        "msg_offset": "bigint",
        "doi": "string",
        "lag_s": "double",
    },
    time="window_start",
)
LATE_RECEIPTS = TableSpec("late_ingest_receipts", RECEIPTS.columns)
INGEST_HEALTH = TableSpec(
    "ingest_health",
    {
        "window_start": "timestamp",
        **dict.fromkeys(["deliveries", "messages", "rejected", "dois"], "bigint"),
        "max_lag_s": "double",
    },
    ["window_start"],
    time="window_start",
)


def build_receipts(
    messages_df: DataFrame, window_s: int = HEALTH_WINDOW_S
) -> DataFrame:
    """Build one narrow receipt row per delivery. ``doi`` and ``lag_s`` are null for invalid messages."""
    is_valid = isnull("reason")
    return parsed_once(messages_df).select(
        window_start("received_at", window_s).alias("window_start"),
        "msg_offset",
        when(is_valid, col("doi")).alias("doi"),
        when(is_valid, seconds_between("ts", "received_at")).alias("lag_s"),
    )


def compute_health_metrics(receipts_df: DataFrame) -> DataFrame:
    """Aggregate receipts into per-window metrics. Grouping by DOI first requires only one distinct count."""
    per_doi_df = receipts_df.groupBy("window_start", "doi").agg(
        count("*").alias("deliveries"),
        count_distinct("msg_offset").alias("messages"),
        F.max("lag_s").alias("lag_s"),
    )
    return per_doi_df.groupBy("window_start").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("messages").alias("messages"),
        F.sum(when(isnull("doi"), col("messages")).otherwise(0)).alias("rejected"),
        count("doi").alias("dois"),
        F.max("lag_s").alias("max_lag_s"),
    )


def update_health(
    store: Store,
    batch: MicroBatch,
    window_s: int = HEALTH_WINDOW_S,
    remember_s: int | None = None,
) -> None:
    """Append a batch's receipts idempotently and recompute exact metrics for the affected windows.

    ``remember_s`` sets a retention period for receipts. Expired windows keep their metrics, and late deliveries for
    them go to :data:`LATE_RECEIPTS`.
    """
    changes = store[RECEIPTS].append(build_receipts(batch.rows, window_s), batch.name)
    batch_range = TimeRange.hull(span for span, _ in changes.slices)
    retained_range = TimeRange.since(store[RECEIPTS].kept_from())
    if changes.slices and batch_range & retained_range != batch_range:
        store[LATE_RECEIPTS].append(
            changes.rows.filter(~in_time_range(retained_range, "window_start")),
            batch.name,
        )
    store[INGEST_HEALTH].append(
        compute_health_metrics(store[RECEIPTS].current(changes.slices)), batch.name
    )
    forget(store[RECEIPTS], batch_range, remember_s)
