"""Batch ingestion, import and export of events and points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from groundswell.jobs import ingest
from groundswell.operators import events, points
from groundswell.operators.rollup import cascade, tier_aggregates
from groundswell.plans.common import RUN_TIME, create_scratch_store
from groundswell.runtime import scratch_folder
from groundswell.schemas import POINT_FIELDS, POINT_KEY, TIER_FIELDS
from groundswell.settings import TODAY, Tier
from groundswell.sources.archive import write_archive
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import RAW_TIER, REJECTED_MESSAGES
from groundswell.timeline import TimeRange

LAST_DAY = TODAY.range_at(RUN_TIME)


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the message backlog into a raw tier, quarantining invalid messages, and return the tier.

    Deduplicates on ``(doi, ts)``, taking all fields from the valid message with the highest offset, which becomes
    ``seq``. Redelivered or out-of-order messages do not change the result.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    ingest.store_messages(store, inputs["discussion_messages"])
    return store[RAW_TIER].read().select(*POINT_KEY, "seq", *POINT_FIELDS)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with a rejection reason and return the quarantine table.

    Returns one row per offset, with the original payload so that it can be fixed and resent. The reason is the
    first of ``bad_json``, ``bad_doi``, ``bad_timestamp``, ``missing_field`` and ``bad_value`` that applies.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    ingest.quarantine_messages(store, inputs["discussion_messages"])
    return store[REJECTED_MESSAGES].read()


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the backlog as JSON Lines files and replay the archive into flattened events.

    Lines have no offsets, so they cannot be upserted or deduplicated: every valid line produces one row. Invalid
    lines are quarantined with their source file name.
    """
    inputs = Inputs(spark, data_dir)
    archive_dir = scratch_folder(spark, "archive")
    write_archive(inputs["discussion_messages"], archive_dir)
    return ingest.replay_archive(create_scratch_store(inputs), archive_dir)


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types that producers send, to detect schema drift in the untyped events.

    Returns one row per ``subj.processed`` key and JSON type, with its message count and offset range.
    Events are included even if they are otherwise invalid.
    """
    return events.field_profile(Inputs(spark, data_dir)["discussion_messages"])


def raw_tier_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log to one row per point and return the compacted table.

    All fields, including nulls, come from the write with the highest ``seq``. ``writes`` is the number of writes
    to the point. Writes without a DOI are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    ingest.compact_log(store, inputs["raw_points"])
    return store[ingest.COMPACTED_POINTS].read()


def field_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import another store's long-format export (one field per row) and pivot it into a wide table of points.

    Each field takes its latest value, or null if it was never written. Other measurements and unknown fields
    are ignored.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    ingest.import_fields(store, inputs["point_fields"])
    return store[ingest.IMPORTED_POINTS].read()


def tier_long_export(
    spark: SparkSession,
    data_dir: str,
    tier: Tier = TODAY.tier,
    span: TimeRange = LAST_DAY,
    fields: Sequence[str] = TIER_FIELDS,
    export_folder: str | None = None,
) -> DataFrame:
    """Export a time range of a rollup tier to a new directory in long format and return the exported rows.

    Time-series tools expect this one-field-per-row format. Null fields are omitted.
    """
    long_df = points.to_long(
        cascade(
            Inputs(spark, data_dir).points(), {tier: span}, tier_aggregates(*fields)
        ),
        fields,
    )
    export_dir = export_folder or scratch_folder(spark, "export")
    long_df.write.mode("errorifexists").parquet(export_dir)
    return spark.read.schema(long_df.schema).parquet(export_dir)
