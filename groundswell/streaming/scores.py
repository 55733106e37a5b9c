"""Maintain a running time-decayed score per publication in Spark's keyed state.

The state holds the deduplication keys and a sum per publication, and only the sums updated by a batch are emitted.
Map-side partial aggregation handles skew: a publication with a third of the writes reaches its state as a few rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from groundswell.functions.time import decay_weight, era_end
from groundswell.jobs.ingest import log_to_writes, quarantine_writes
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import Store
from groundswell.sources.streams import MicroBatch
from groundswell.streaming.batches import StatefulJob
from groundswell.streaming.watermarks import (
    split_results_and_writes,
    union_results_with_writes,
)

# Scores are decayed to the end of their era (a few weeks long), since no single reference time suits all timestamps.
ERA_SCORES = TableSpec(
    "era_scores",
    {
        "doi": "string",
        "era": "timestamp",
        "writes": "bigint",
        "last_ts": "timestamp",
        "score": "double",
    },
    ["doi", "era"],
    bucketed_by=["doi"],
)


def _aggregate_era_scores(writes: DataFrame, decay_per_s: float) -> DataFrame:
    deduplicated = writes.select(
        "seq", "written_at", "doi", "ts", "score"
    ).dropDuplicates(["seq", "written_at"])
    return (
        deduplicated.withColumn("era", era_end("ts", decay_per_s))
        .groupBy("doi", "era")
        .agg(
            count("*").alias("writes"),
            F.max("ts").alias("last_ts"),
            F.sum(col("score") * decay_weight("ts", "era", decay_per_s)).alias("score"),
        )
    )


def _aggregate_with_watermark(
    log: DataFrame, decay_per_s: float, remember_s: int
) -> DataFrame:
    writes = log.filter("doi IS NOT NULL")
    watermarked = writes.withWatermark("written_at", f"{remember_s} seconds")
    return union_results_with_writes(
        _aggregate_era_scores(watermarked, decay_per_s),
        log_to_writes(writes),
        watermarked,
        "written_at",
    )


def _publish_scores(store: Store, batch: MicroBatch) -> None:
    store[ERA_SCORES].append(batch.rows, batch.name)


def _publish_and_quarantine(store: Store, batch: MicroBatch) -> None:
    scores, writes = split_results_and_writes(batch.rows, "written_at")
    quarantine_writes(store, writes.filter("is_refused"), lit("too_old"), batch.name)
    _publish_scores(store, batch._replace(rows=scores))


def build_running_scores_job(
    decay_per_s: float, remember_s: int | None = None
) -> StatefulJob:
    """Build a job that aggregates the log's distinct writes that have a DOI and upserts changed :data:`ERA_SCORES`.

    Duplicates can arrive at any time, so by default the deduplication state never expires. ``remember_s`` sets a
    watermark delay on ``written_at``: older deduplication state is evicted, and writes that arrive later are quarantined.
    """
    if remember_s is None:
        return StatefulJob(
            lambda log: _aggregate_era_scores(
                log.filter("doi IS NOT NULL"), decay_per_s
            ),
            _publish_scores,
        )
    transform = partial(
        _aggregate_with_watermark, decay_per_s=decay_per_s, remember_s=remember_s
    )
    return StatefulJob(transform, _publish_and_quarantine)


def read_running_scores(store: Store, decay_per_s: float) -> DataFrame:
    """Return ``(doi, writes, last_ts, score)`` without a shuffle, decaying each score to the publication's last post."""
    era_scores = (
        store[ERA_SCORES]
        .read()
        .withColumn("last_ts", F.max("last_ts").over(Window.partitionBy("doi")))
    )
    return era_scores.groupBy("doi").agg(
        F.sum("writes").alias("writes"),
        F.max("last_ts").alias("last_ts"),
        F.sum(col("score") * decay_weight("era", "last_ts", decay_per_s)).alias(
            "score"
        ),
    )
