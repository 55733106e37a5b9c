"""Build, extend, repair, expire and validate the stored tiers.

All rolled-up tiers share one table, so each job updates them atomically.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, try_divide

from groundswell.functions.time import window_end, in_time_range
from groundswell.jobs.compaction import compact
from groundswell.jobs.ingest import log_to_writes, store_writes
from groundswell.jobs.intake import take_in_log
from groundswell.operators.audits import tier_totals
from groundswell.operators.points import (
    POINT_KEY_COLUMNS,
    deduplicate_points,
    get_time_ranges_by_group,
)
from groundswell.operators.rollup import (
    TIER_KEY_COLUMNS,
    TierRanges,
    filter_to_point_windows,
    cascade,
    revise_cascade,
    get_parent_window_keys,
    filter_to_parent_windows,
)
from groundswell.operators.skew import (
    build_pruning_predicate,
    is_broadcastable,
    build_hot_key_predicate,
    prefilter_by_key_bitmap,
)
from groundswell.runtime import (
    run_concurrently,
    literal_frame,
    materialize,
    session_setting,
    union_all,
)
from groundswell.settings import KPI_RETENTION_S, Tier
from groundswell.sources.store import KPIS, RAW_TIER, ROLLED_TIERS, Store
from groundswell.sources.tables import TableSlice, TableChanges
from groundswell.timeline import ALL_TIME, TimeRange, floor_time, to_micros

# A scheduled run also recomputes the window before the latest closed one, to pick up slightly late rows.
OVERLAP_WINDOWS = 2
# Checkpoint key for the last raw tier revision that has been rolled up into all other tiers.
ROLLED_UP = "rolled_up_revision"
COMPACTION_INTERVAL = timedelta(hours=1)
# Totals that must match across tiers, each with its relative tolerance for rounding error.
CONSERVED_TOTALS = {
    "dois": 0.0,
    "total_count": 0.0,
    "total_followers": 1e-9,
    "total_score": 1e-9,
}


class ReconciliationError(RuntimeError):
    """The stored tiers are inconsistent with each other or contain duplicate keys."""


def full_time_ranges(tiers: Iterable[Tier]) -> TierRanges:
    """Map each tier to an unbounded time range."""
    return dict.fromkeys(tiers, ALL_TIME)


def backfill(store: Store, log: DataFrame, tier_ranges: TierRanges) -> None:
    """Backfill each tier's time range directly from a write log. The given rolled-up tiers are fully overwritten."""
    rollup_ranges = {
        tier: span for tier, span in tier_ranges.items() if not tier.is_raw
    }
    raw_range = TimeRange.hull(
        span for tier, span in tier_ranges.items() if tier.is_raw
    )

    def roll_up() -> None:
        source_range = TimeRange.hull(
            span.before_rollup(*tier.grains_s) for tier, span in rollup_ranges.items()
        )
        is_hot_key = build_hot_key_predicate(
            log.filter(in_time_range(source_range)), "doi"
        )
        store[ROLLED_TIERS].replace_groups(
            cascade(deduplicate_points(log), rollup_ranges, crowded=is_hot_key)
        )

    steps = [roll_up] if rollup_ranges else []
    if not raw_range.is_empty:
        steps.append(
            lambda: store_writes(
                store,
                log_to_writes(log.filter(in_time_range(raw_range) & isnotnull("doi"))),
            )
        )
    run_concurrently(store.spark, *steps)


def _bucketed_join_context(store: Store) -> AbstractContextManager[None]:
    """Return a context in which joins reuse the DOI bucketing of rolled-up rows, even with additional join keys.

    The other side is then partitioned by DOI alone. To limit skew it must contain distinct windows, whose number per
    DOI is bounded by the time range.
    """
    return session_setting(
        store.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def _read_source_rows(
    store: Store,
    tier_ranges: Mapping[Tier, Sequence[TimeRange]],
    above: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Read the raw points and all versions of the rolled-up rows, if any, needed to compute ``tier_ranges``.

    If ``above`` is given, return only rows in the windows containing its points. When those cover few publications,
    Spark prunes all other buckets and row groups. When they cover many, they are shuffled so that no single task holds
    all their windows.
    """
    finest = store.rolled_tiers[0]
    table = store[ROLLED_TIERS]

    def get_source_slices(tier: Tier, group: str | None) -> list[TableSlice]:
        return [
            TableSlice(span.before_rollup(tier.grain_s), group)
            for span in tier_ranges[tier]
        ]

    points = store[RAW_TIER].current(get_source_slices(finest, None))
    slices = [
        s
        for source, tier in pairwise(store.rolled_tiers)
        for s in get_source_slices(tier, source.name)
    ]
    stored = table.versions(slices) if table.parts(slices) else None
    if above is None:
        return points, stored
    doi_filter = build_pruning_predicate(above, "doi")
    if not is_broadcastable(above):
        points = prefilter_by_key_bitmap(
            points, above, window_end("ts", finest.grain_s), "doi"
        )
        above = above.hint("merge")
    return (
        filter_to_point_windows(points.filter(doi_filter), finest.grain_s, above),
        (
            None
            if stored is None
            else filter_to_parent_windows(
                stored.filter(doi_filter), store.rolled_tiers, above
            )
        ),
    )


def _build_hot_key_condition(store: Store, time_ranges: Sequence[TimeRange]) -> Column:
    """Build a predicate matching DOIs with many raw source rows for ``time_ranges`` of the finest rolled-up tier."""
    slices = [
        TableSlice(span.before_rollup(store.rolled_tiers[0].grain_s))
        for span in time_ranges
    ]
    return build_hot_key_predicate(store[RAW_TIER].versions(slices), "doi")


def _append_revised_rollups(
    store: Store,
    points: DataFrame,
    stored: DataFrame | None,
    predicates: Mapping[Tier, Column],
    crowded: Column | None,
) -> TableChanges:
    """Append the output of :func:`~groundswell.operators.rollup.revise_cascade` for windows with no expired sources."""
    intact_predicates = {
        tier: predicates[tier] & in_time_range(span)
        for tier, span in store.intact_stamps().items()
    }
    return store[ROLLED_TIERS].append(
        revise_cascade(points, stored, intact_predicates, crowded)
    )


def _get_rollup_ranges(
    store: Store, spans: Sequence[TimeRange]
) -> dict[Tier, list[TimeRange]]:
    return {
        tier: [span.after_rollup(*tier.grains_s) for span in spans]
        for tier in store.rolled_tiers
    }


def recompute(store: Store, tier_ranges: TierRanges) -> TableChanges:
    """Recompute and store the given time range of each rolled-up tier from the next finer stored tier."""
    points, stored = _read_source_rows(
        store, {tier: [span] for tier, span in tier_ranges.items()}
    )
    predicates = {tier: in_time_range(span) for tier, span in tier_ranges.items()}
    is_hot_key = _build_hot_key_condition(store, [tier_ranges[store.rolled_tiers[0]]])
    return _append_revised_rollups(
        store, points.withColumn("is_new", lit(True)), stored, predicates, is_hot_key
    )


def rebuild(store: Store) -> TableChanges:
    """Recompute every window whose source rows are still stored, including open windows."""
    raw_revision = store[RAW_TIER].pointer.revision
    changes = recompute(store, store.intact_stamps())
    store.advance({ROLLED_UP: raw_revision})
    return changes


def build(store: Store, log: DataFrame) -> None:
    """Ingest a full write log into the raw tier and roll it up through all other tiers."""
    store_writes(store, log_to_writes(log))
    rebuild(store)


def last_closed_windows(tier: Tier, as_of: datetime) -> TimeRange:
    """Return the range of window timestamps that a scheduled run at ``as_of`` writes to a tier."""
    latest_end = floor_time(as_of, tier.grain_s)
    return TimeRange.through(
        latest_end, after=latest_end - timedelta(seconds=OVERLAP_WINDOWS * tier.grain_s)
    )


def run_scheduled_rollup(store: Store, as_of: datetime) -> TableChanges:
    """Recompute and store the last two closed windows of each tier."""
    return recompute(
        store, {tier: last_closed_windows(tier, as_of) for tier in store.rolled_tiers}
    )


def record_progress(store: Store, as_of: datetime) -> None:
    """Advance each tier's watermark to the last window that closed by ``as_of``."""
    store.advance(
        {
            f"rolled_up_to.{tier.name}": floor_time(as_of, tier.grain_s)
            for tier in store.rolled_tiers
        }
    )


def catch_up(store: Store, as_of: datetime) -> TableChanges:
    """Roll up every window that closed between each tier's watermark and ``as_of``, leaving no gaps."""
    watermarks = {
        tier: store.mark(f"rolled_up_to.{tier.name}") for tier in store.rolled_tiers
    }
    changes = recompute(
        store,
        {
            tier: TimeRange.through(as_of, after=watermark)
            for tier, watermark in watermarks.items()
        },
    )
    record_progress(store, as_of)
    return changes


def repair(store: Store, changes: TableChanges) -> TableChanges:
    """Recompute the windows in all tiers that contain points inserted or updated by a write to the raw tier.

    Only the affected time ranges are read, and only rows that share a window with a changed point are rolled up.
    A window whose source rows have partly expired keeps its value.
    """
    tier_ranges = _get_rollup_ranges(store, [span for span, _ in changes.slices])
    points, stored = _read_source_rows(store, tier_ranges, above=changes.rows)
    predicates = dict.fromkeys(store.rolled_tiers, col("is_new"))
    with _bucketed_join_context(store):
        return _append_revised_rollups(
            store, points.withColumn("is_new", changes.is_new), stored, predicates, None
        )


def roll_up_incremental(store: Store) -> None:
    """Recompute the windows affected by raw tier writes since the last run. This is a no-op if there are none."""
    raw_revision = store[RAW_TIER].pointer.revision
    changes = store[RAW_TIER].written_after(store.position(ROLLED_UP) or 0)
    if changes.parts and store[ROLLED_TIERS].parts():
        repair(store, changes)
        store.advance({ROLLED_UP: raw_revision})
    elif changes.parts:
        rebuild(store)


def repair_and_report(store: Store, changes: TableChanges) -> DataFrame:
    """Run :func:`repair` and return the updated rows with their previous values as ``old_score`` and ``old_count``."""
    tier_ranges = _get_rollup_ranges(store, [span for span, _ in changes.slices])
    slices = [
        TableSlice(span, tier.name)
        for tier, spans in tier_ranges.items()
        for span in spans
    ]
    old = (
        store[ROLLED_TIERS]
        .current(slices)
        .selectExpr(*TIER_KEY_COLUMNS, "score AS old_score", "count AS old_count")
    )
    return repair(store, changes).rows.join(old, TIER_KEY_COLUMNS, "left")


def replace_points(store: Store, old: DataFrame, new: DataFrame) -> None:
    """Replace the stored ``old`` points with ``new`` ones in all tiers, deleting windows that become empty.

    Both must be materialized and fall within :meth:`~groundswell.sources.store.Store.open_times`. Only their partitions
    are rewritten. The raw tier is updated last, so an interrupted replacement is safe to retry.
    """
    changed_keys = old.select(*POINT_KEY_COLUMNS).unionByName(
        new.select(*POINT_KEY_COLUMNS)
    )
    window_keys = materialize(get_parent_window_keys(changed_keys, store.rolled_tiers))
    points, stored = _read_source_rows(
        store,
        _get_rollup_ranges(
            store, get_time_ranges_by_group(changed_keys, "ts").get(None, [])
        ),
        changed_keys,
    )
    points = points.join(changed_keys, POINT_KEY_COLUMNS, "left_anti").unionByName(
        new, allowMissingColumns=True
    )
    unaffected = (
        None
        if stored is None
        else stored.join(window_keys, TIER_KEY_COLUMNS, "left_anti")
    )
    predicates = dict.fromkeys(store.rolled_tiers, lit(True))
    revised = revise_cascade(
        points.withColumn("is_new", lit(True)), unaffected, predicates
    )
    with _bucketed_join_context(store):
        store[ROLLED_TIERS].upsert(revised, window_keys)
    store[RAW_TIER].upsert(new, changed_keys)


def expire_kpis(store: Store, as_of: datetime) -> None:
    """Expire the KPI runs that are past their retention period at ``as_of``."""
    store[KPIS].expire({None: as_of - timedelta(seconds=KPI_RETENTION_S)})


def expire(store: Store, as_of: datetime) -> None:
    """Expire the tier rows and KPI runs that are past their retention period at ``as_of``.

    Points that have not reached every tier yet, for example after a rollup outage, are rolled up first.
    """
    roll_up_incremental(store)
    cutoffs = {
        tier: tier.expiry(as_of) for tier in store.tiers if tier.retention_s is not None
    }
    store[RAW_TIER].expire(
        {None: cutoff for tier, cutoff in cutoffs.items() if tier.is_raw}
    )
    store[ROLLED_TIERS].expire(
        {tier.name: cutoff for tier, cutoff in cutoffs.items() if not tier.is_raw}
    )
    expire_kpis(store, as_of)


def expire_and_compact_hourly(store: Store, as_of: datetime) -> None:
    """Expire rows, and compact if an hour has passed since the last compaction or since the first run."""
    expire(store, as_of)
    next_compaction_us = store.position("compaction_due")
    if next_compaction_us is not None and next_compaction_us > to_micros(as_of):
        return
    if next_compaction_us is not None:
        compact(store)
    store.advance({"compaction_due": as_of + COMPACTION_INTERVAL})


def run_maintenance(store: Store, log_folder: str, as_of: datetime) -> None:
    """Ingest the write log files added since the last run, update all tiers, expire rows and compact.

    Every write is either stored in the tiers or quarantined with a reason, regardless of file arrival order.
    """
    take_in_log(store, log_folder)
    expire(store, as_of)
    compact(store)


def reconcile(store: Store) -> DataFrame:
    """Return each tier's totals and its ``row_share`` relative to the raw tier. Assumes that no rows have expired.

    Raises :class:`ReconciliationError` if a tier has duplicate keys or its totals differ from the raw tier's.
    """
    tier_names = literal_frame(
        store.spark, [[tier.name] for tier in store.tiers], {"tier": "string"}
    )
    # Aggregate each table separately so that a key's rows stay in one bucket and are counted without a shuffle.
    tables = (
        store.read_tiers(full_time_ranges(tiers))
        for tiers in ([store.raw_tier], store.rolled_tiers)
        if tiers
    )
    stats = tier_names.join(
        union_all(materialize(tier_totals(rows)) for rows in tables), "tier", "left"
    )
    stats = materialize(stats.fillna(0, ["tier_rows", "dois", "repeated_keys"]))
    stats_by_tier = {row.tier: row for row in stats.take(len(store.tiers))}
    raw = stats_by_tier[store.raw_tier.name]
    errors = [
        f"{name} repeats {row.repeated_keys} keys"
        for name, row in stats_by_tier.items()
        if row.repeated_keys
    ]
    errors += [
        f"{name} has {metric} {row[metric]}, but {raw.tier} has {raw[metric]}"
        for name, row in stats_by_tier.items()
        for metric, tolerance in CONSERVED_TOTALS.items()
        if not math.isclose(
            row[metric] or 0, raw[metric] or 0, rel_tol=tolerance, abs_tol=tolerance
        )
    ]
    if errors:
        raise ReconciliationError("; ".join(errors))
    return stats.drop("repeated_keys").withColumn(
        "row_share", try_divide("tier_rows", lit(raw.tier_rows))
    )
