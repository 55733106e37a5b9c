"""Incrementally maintain the totals of all lookback periods, so that a ranking or KPI refresh reads only changed rows.

These are the rows that entered or left a lookback period since the last refresh, plus those written within it since
then. A one-year lookback advances once a day, and new posts fall into windows that are still open, so most refreshes
read none of it. The :mod:`~groundswell.operators.totals` of the changes are appended as deltas to additive tables.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, row_number

from groundswell.operators import totals
from groundswell.operators.rollup import cast_tier_fields, with_tier
from groundswell.operators.skew import only_of
from groundswell.operators.totals import (
    METRIC_KEY,
    METRIC_SUMS,
    SERIES_KEY,
    SERIES_SUMS,
)
from groundswell.runtime import run_concurrently, materialize, union_all
from groundswell.schemas import POINT_KEY, TIER_FIELDS
from groundswell.settings import Horizon
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import RAW_TIER, ROLLED_TIERS, Store
from groundswell.sources.tables import TableSlice, Table
from groundswell.timeline import TimeRange, from_micros, to_micros

SERIES_TOTALS = TableSpec(
    "series_totals",
    SERIES_KEY | SERIES_SUMS,
    list(SERIES_KEY),
    summed=list(SERIES_SUMS),
    bucketed_by=["doi"],
)
METRIC_TOTALS = TableSpec(
    "metric_totals",
    METRIC_KEY | METRIC_SUMS,
    list(METRIC_KEY),
    summed=list(METRIC_SUMS),
)
TOTALS_TABLES = (SERIES_TOTALS, METRIC_TOTALS)


class TotalsCheckpoint(NamedTuple):
    """The state that totals reflect: a run time, the revisions of both tier tables, and a checksum of the horizons.

    It is stored as the name of the batch that updated the totals, so both are committed atomically.
    """

    as_of_us: int
    raw: int
    rolled: int
    settings: int

    @classmethod
    def present(cls, store: Store, as_of: datetime) -> TotalsCheckpoint:
        """Create a checkpoint from the store's current tier revisions and the run time ``as_of``."""
        revisions = (store[spec].pointer.revision for spec in (RAW_TIER, ROLLED_TIERS))
        return cls(
            to_micros(as_of), *revisions, zlib.crc32(repr(store.horizons).encode())
        )

    def slice(self, horizon: Horizon) -> TableSlice:
        """Return the slice a horizon reads. Its bounds align to the tier, so they move only when a window closes."""
        span = horizon.range_at(from_micros(self.as_of_us))
        tier = horizon.tier
        return (
            TableSlice(span)
            if tier.is_raw
            else TableSlice(span.rounded_up(tier.grain_s), tier.name)
        )


def _can_update_incrementally(
    store: Store, old: TotalsCheckpoint, new: TotalsCheckpoint
) -> bool:
    """Check that the checkpoints are compatible and the tiers still retain the source rows of the ``old`` totals."""
    return (
        old.settings == new.settings
        and old.as_of_us <= new.as_of_us
        and store[RAW_TIER].pointer.traceable_from <= old.raw
        and store[ROLLED_TIERS].pointer.traceable_from <= old.rolled
        and all(
            store.keeps(horizon.tier, old.slice(horizon).span)
            for horizon in store.horizons
        )
    )


def _read_table_changes(
    table: Table,
    old_revision: int,
    old_slices: Sequence[TableSlice],
    new_slices: Sequence[TableSlice],
) -> DataFrame:
    """Return the signed row deltas from ``old_slices`` at ``old_revision`` to ``new_slices`` at the current revision."""
    changes = table.written_after(old_revision)
    read_slices = []
    for (old, group), (new, _) in zip(old_slices, new_slices):
        removed, added = old & TimeRange(end_us=new.start_us), new & TimeRange(
            start_us=old.end_us
        )
        updated = [
            span & old & new
            for span, slice_group in changes.slices
            if slice_group == group
        ]
        read_slices += [TableSlice(span, group) for span in (removed, added, *updated)]

    spec = table.spec
    in_old_slices = table.is_in(old_slices)
    in_new_slices = table.is_in(new_slices)
    # Joining on the bucket columns alone matches a few extra rows, but avoids shuffling the table.
    changed_keys = (
        changes.rows.select(*spec.bucketed_by)
        .distinct()
        .withColumn("is_touched", lit(True))
    )
    rows = table.versions(read_slices).join(
        changed_keys, list(spec.bucketed_by), "left"
    )
    latest_first = Window.partitionBy(*spec.keys).orderBy(
        *(F.expr(expr).desc() for expr in [*spec.version, "revision"])
    )
    in_new_totals = in_new_slices & (row_number().over(latest_first) == 1)
    in_old_totals = (
        in_old_slices
        & ~changes.is_new
        & (count_if(~changes.is_new).over(latest_first) == 1)
    )
    candidates = rows.filter(col("is_touched") | (in_old_slices != in_new_slices))
    return candidates.withColumn(
        "sign", in_new_totals.cast("int") - in_old_totals.cast("int")
    ).filter("sign != 0")


def read_changes_between(
    store: Store, old: TotalsCheckpoint | None, new: TotalsCheckpoint
) -> DataFrame:
    """Read the changes to all lookback periods between two checkpoints, or all their rows if ``old`` is ``None``."""
    columns = [col("tier").alias("horizon"), *POINT_KEY, *TIER_FIELDS, "sign"]
    if old is None:
        tier_ranges = {
            horizon.tier: new.slice(horizon).span for horizon in store.horizons
        }
        return store.read_tiers(tier_ranges).withColumn("sign", lit(1)).select(*columns)

    def read_changes(
        spec: TableSpec, old_revision: int, horizons: Sequence[Horizon]
    ) -> DataFrame:
        return _read_table_changes(
            store[spec],
            old_revision,
            list(map(old.slice, horizons)),
            list(map(new.slice, horizons)),
        )

    raw_changes, rollup_changes = run_concurrently(
        store.spark,
        lambda: with_tier(
            read_changes(RAW_TIER, old.raw, store.horizons[:1]), store.raw_tier
        ),
        lambda: read_changes(ROLLED_TIERS, old.rolled, store.horizons[1:]),
    )
    return union_all(
        cast_tier_fields(rows).select(*columns)
        for rows in (raw_changes, rollup_changes)
    )


def _advance_totals(
    store: Store,
    spec: TableSpec,
    new: TotalsCheckpoint,
    compute_deltas: Callable[[TotalsCheckpoint | None], DataFrame],
) -> None:
    """Append the deltas since a table's checkpoint. Rebuild it on the first run or if deltas cannot be computed."""
    table, batch_name = store[spec], json.dumps(new)
    old = table.pointer.batch and TotalsCheckpoint(*json.loads(table.pointer.batch))
    if old == new:
        return
    if old and _can_update_incrementally(store, old, new):
        table.append(compute_deltas(old), batch_name)
    else:
        table.replace(compute_deltas(None), batch_name)


def get_current_scores(store: Store, as_of: datetime) -> DataFrame:
    """Refresh the series totals and return the ``score`` and ``count`` of every trend in all horizons at ``as_of``."""
    new = TotalsCheckpoint.present(store, as_of)
    horizons = store.horizons
    _advance_totals(
        store,
        SERIES_TOTALS,
        new,
        lambda old: totals.series_totals(
            read_changes_between(store, old, new), horizons
        ),
    )
    return totals.trend_scores(store[SERIES_TOTALS].read(), horizons, as_of)


def get_current_kpis(store: Store, as_of: datetime) -> DataFrame:
    """Refresh both totals tables and return the KPIs of all horizons at ``as_of``."""
    new = TotalsCheckpoint.present(store, as_of)

    @cache
    def get_changes(old: TotalsCheckpoint | None) -> DataFrame:
        return materialize(read_changes_between(store, old, new))

    def compute_metric_deltas(old: TotalsCheckpoint | None) -> DataFrame:
        changed_dois = get_changes(old).select("doi").distinct()
        series = store[SERIES_TOTALS].current(
            narrow=partial(only_of, wanted=changed_dois, column="doi")
        )
        return totals.metric_totals(get_changes(old), series)

    _advance_totals(
        store,
        SERIES_TOTALS,
        new,
        lambda old: totals.series_totals(get_changes(old), store.horizons),
    )
    _advance_totals(store, METRIC_TOTALS, new, compute_metric_deltas)
    return totals.global_kpis(store[METRIC_TOTALS].read(), as_of)
