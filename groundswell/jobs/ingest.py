"""Ingest writes, topic messages and archived events into a store, quarantining records that cannot become points."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, isnotnull, lit, when

from groundswell.functions.time import in_time_range
from groundswell.operators.events import parsed_once, rejected_messages
from groundswell.operators.points import POINT_KEY_COLUMNS, compact, latest, to_wide
from groundswell.runtime import run_concurrently
from groundswell.schemas import POINT_FIELDS, POINT_KEY
from groundswell.sources.archive import read_archive
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import (
    RAW_TIER,
    REJECTED_MESSAGES,
    QUARANTINED_WRITES,
    Store,
)
from groundswell.sources.tables import TableChanges

COMPACTED_POINTS = TableSpec(
    "compacted_points",
    {
        **POINT_KEY,
        "seq": "bigint",
        "written_at": "timestamp",
        **POINT_FIELDS,
        "writes": "bigint",
    },
    POINT_KEY_COLUMNS,
    time="ts",
)
IMPORTED_POINTS = TableSpec(
    "imported_points",
    {**POINT_KEY, **dict.fromkeys(POINT_FIELDS, "double")},
    POINT_KEY_COLUMNS,
    time="ts",
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    {"file_name": "string", "payload": "string", "reason": "string", "lines": "bigint"},
    ["payload", "file_name"],
)


def log_to_writes(write_log: DataFrame) -> DataFrame:
    """Convert a write log to the raw tier schema."""
    return write_log.withColumn("origin", lit("stored")).select(*RAW_TIER.columns)


def messages_to_writes(parsed: DataFrame) -> DataFrame:
    """Convert valid parsed messages to the raw tier schema, using the offset as the sequence number."""
    valid = parsed.filter("reason IS NULL").withColumnsRenamed(
        {"msg_offset": "seq", "received_at": "written_at"}
    )
    return valid.withColumn("origin", lit("message")).select(*RAW_TIER.columns)


def quarantine_writes(
    store: Store, writes: DataFrame, reason: Column, batch: str | None = None
) -> None:
    """Append rejected writes to ``QUARANTINED_WRITES`` with all their columns and the rejection ``reason``."""
    if not writes.isEmpty():
        store[QUARANTINED_WRITES].append(
            writes.withColumn("reason", reason).distinct(), batch
        )


def store_writes(
    store: Store,
    writes: DataFrame,
    batch: str | None = None,
    is_late: Column | None = None,
) -> TableChanges:
    """Append writes to the raw tier. Input order and duplicates do not affect the result.

    A write is quarantined if it has ``no_doi`` or ``no_time``, is ``late`` according to ``is_late``, or is ``too_old``,
    meaning that some of the points it would be rolled up with have expired.
    """
    checks = {
        "no_doi": isnotnull("doi"),
        "no_time": isnotnull("ts"),
        "late": lit(True) if is_late is None else ~is_late,
        "too_old": in_time_range(store.open_times()),
    }
    is_accepted = reduce(and_, checks.values())
    reason = coalesce(*(when(~check, name) for name, check in checks.items()))
    latest_writes = latest(
        writes.filter(is_accepted),
        RAW_TIER.keys,
        [expr(order) for order in RAW_TIER.version],
    )
    changes, _ = run_concurrently(
        store.spark,
        lambda: store[RAW_TIER].append(latest_writes, batch),
        lambda: quarantine_writes(store, writes.filter(~is_accepted), reason, batch),
    )
    return changes


def store_messages(
    store: Store, messages: DataFrame, batch: str | None = None
) -> TableChanges:
    """Append valid messages to the raw tier and quarantine the rest."""
    return store_parsed(store, parsed_once(messages), batch)


def store_parsed(
    store: Store, parsed: DataFrame, batch: str | None = None
) -> TableChanges:
    """Like :func:`store_messages`, but for already parsed messages."""
    changes, _ = run_concurrently(
        store.spark,
        lambda: store_writes(store, messages_to_writes(parsed), batch),
        lambda: store[REJECTED_MESSAGES].append(rejected_messages(parsed), batch),
    )
    return changes


def quarantine_messages(store: Store, messages: DataFrame) -> None:
    """Quarantine the invalid messages without storing the valid ones."""
    store[REJECTED_MESSAGES].append(rejected_messages(parsed_once(messages)))


def replay_archive(store: Store, folder: str) -> DataFrame:
    """Return one flattened event per valid line of a JSON Lines archive. Invalid lines go to :data:`REJECTED_LINES`."""
    parsed = parsed_once(read_archive(store.spark, folder))
    invalid = parsed.filter("reason IS NOT NULL").groupBy(
        "file_name", "payload", "reason"
    )
    store[REJECTED_LINES].append(invalid.agg(count("*").alias("lines")))
    return parsed.filter("reason IS NULL").select(*POINT_KEY, *POINT_FIELDS)


def compact_log(store: Store, write_log: DataFrame) -> None:
    """Compact a write log into :data:`COMPACTED_POINTS`. Writes without a DOI are quarantined."""
    run_concurrently(
        store.spark,
        lambda: store[COMPACTED_POINTS].append(compact(write_log)),
        lambda: quarantine_writes(
            store, log_to_writes(write_log.filter("doi IS NULL")), lit("no_doi")
        ),
    )


def import_fields(store: Store, field_writes: DataFrame) -> None:
    """Pivot an external one-field-per-row export to wide format and append it to :data:`IMPORTED_POINTS`."""
    store[IMPORTED_POINTS].append(to_wide(field_writes))
