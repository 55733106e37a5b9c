"""The store: a root directory with all tables maintained by the jobs, plus each job's progress markers."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import DataFrame, SparkSession

from groundswell import schemas
from groundswell.operators.lookback import (
    RUN_KEY,
    Lookback,
    RunTimes,
    get_lookback_ranges,
)
from groundswell.operators.points import POINT_KEY_COLUMNS
from groundswell.operators.rollup import (
    TIER_KEY_COLUMNS,
    TierRanges,
    cast_tier_fields,
    with_tier,
)
from groundswell.runtime import run_concurrently, union_all
from groundswell.settings import HORIZONS, Horizon, Tier, get_tiers
from groundswell.sources.files import Journal
from groundswell.sources.layout import TableSpec
from groundswell.sources.tables import TableSlice, Table
from groundswell.timeline import TimeRange, from_micros, to_micros

# Message offsets and log positions are not comparable, so messages always take precedence over write log points.
WRITE_ORDER = ("origin = 'message'", "seq")
TREND_KEY = list(schemas.TREND_KEY)
LEADERBOARD_KEY = list(schemas.LEADERBOARD_KEY)

ProgressMarkers = Mapping[str, datetime | int]

# One publication can have a third of the points, so also bucket by time to avoid skew. It has few rollup windows.
RAW_TIER = TableSpec(
    "raw_tier",
    schemas.RAW_TIER,
    POINT_KEY_COLUMNS,
    WRITE_ORDER,
    time="ts",
    bucketed_by=POINT_KEY_COLUMNS,
    sought_by="doi",
)
ROLLED_TIERS = TableSpec(
    "rolled_tiers",
    schemas.ROLLED_TIERS,
    TIER_KEY_COLUMNS,
    group="tier",
    time="ts",
    # Days per partition. The raw tier uses a week; coarser tiers have fewer rows per day, so they use longer periods.
    longer_periods={"today": 14, "week": 28, "month": 56, "year": 112, "history": 224},
    bucketed_by=["doi"],
)
MESSAGE_OUTCOMES = TableSpec(
    "message_outcomes", schemas.MESSAGE_OUTCOMES, time="received_at"
)
REJECTED_MESSAGES = TableSpec(
    "rejected_messages", schemas.REJECTED_MESSAGES, ["msg_offset"], time="received_at"
)
QUARANTINED_WRITES = TableSpec(
    "set_aside_writes",
    {**schemas.RAW_TIER, "reason": "string"},
    ["seq", "origin"],
    time="written_at",
    period_days=224,
)
KPIS = TableSpec(
    "kpis", schemas.KPIS, [*RUN_KEY, "metric"], run=RUN_KEY, time="computed_at"
)
SNAPSHOT = TableSpec("trends", schemas.TRENDS, TREND_KEY, group="duration")
SCORE_SNAPSHOT = TableSpec(
    "trend_scores", schemas.TREND_SCORES, TREND_KEY, group="duration"
)
HISTORY = TableSpec(
    "trend_history",
    schemas.TRENDS,
    ["computed_at", *TREND_KEY],
    run=["duration", "computed_at"],
    group="duration",
    time="computed_at",
)
TOPIC_MEMBERS = TableSpec(
    "topic_members", schemas.TOPIC_MEMBERS, list(schemas.TOPIC_MEMBERS)
)
# The topic table has a wide variant with all 17 metrics and a narrow one with only the chart and digest columns.
TOPIC_TRENDS = TableSpec(
    "topic_trends", schemas.TOPIC_TRENDS, LEADERBOARD_KEY, group="duration"
)
TOPIC_CHART = TableSpec(
    "topic_chart", schemas.TOPIC_CHART, LEADERBOARD_KEY, group="duration"
)
LEADERBOARDS = TableSpec("leaderboards", schemas.LEADERBOARDS, LEADERBOARD_KEY)
LEADERBOARD_HISTORY = TableSpec(
    "leaderboard_history",
    {"run_horizon": "string", "run_at": "timestamp", **schemas.LEADERBOARDS},
    ["run_horizon", "run_at", *LEADERBOARD_KEY],
    run=["run_horizon", "run_at", "topic"],
    time="run_at",
)
OUTBOX = TableSpec("outbox", schemas.OUTBOX, ["day", "topic", "duration"], time="day")

POINT_TABLES = (RAW_TIER, ROLLED_TIERS, REJECTED_MESSAGES, QUARANTINED_WRITES)
TOPIC_TABLES = (
    TOPIC_MEMBERS,
    TOPIC_TRENDS,
    TOPIC_CHART,
    LEADERBOARDS,
    LEADERBOARD_HISTORY,
)
STANDARD_TABLES = (
    *POINT_TABLES,
    MESSAGE_OUTCOMES,
    KPIS,
    SNAPSHOT,
    HISTORY,
    *TOPIC_TABLES,
    OUTBOX,
)


class Store:
    """Access to the tables under ``root`` for a single job run, e.g. ``store[SNAPSHOT].read()``.

    Opening a store writes nothing, and reading a table that was never written returns an empty DataFrame.
    """

    def __init__(
        self, spark: SparkSession, root: str, horizons: Sequence[Horizon] = HORIZONS
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.horizons = tuple(horizons)
        self.tiers = get_tiers(self.horizons)
        self.raw_tier, *self.rolled_tiers = self.tiers
        self._tables: dict[str, Table] = {}
        self._marks = Journal(spark, f"{self.root}/_marks")
        self._lock = threading.RLock()

    def __getitem__(self, spec: TableSpec) -> Table:
        with self._lock:
            if spec.name not in self._tables:
                self._tables[spec.name] = Table(self.spark, self.root, spec)
            return self._tables[spec.name]

    def horizons_named(self, names: Sequence[str]) -> list[Horizon]:
        """Look up horizons by name, ignoring duplicates. Return all horizons if ``names`` is empty."""
        horizons_by_name = {horizon.name: horizon for horizon in self.horizons}
        if unknown := set(names) - set(horizons_by_name):
            raise ValueError(
                f"Unknown horizons {sorted(unknown)}; choose from {list(horizons_by_name)}."
            )
        return [
            horizons_by_name[name] for name in dict.fromkeys(names or horizons_by_name)
        ]

    def create_tables(self) -> None:
        """Create any missing standard tables, leaving existing ones unchanged."""
        run_concurrently(self.spark, *(self[spec].create for spec in STANDARD_TABLES))

    @property
    def opened_tables(self) -> list[Table]:
        """The tables accessed so far in this run."""
        with self._lock:
            return list(self._tables.values())

    def sweep(self) -> None:
        """Delete files that were written and later superseded during this run."""
        for table in self.opened_tables:
            table.sweep()

    def read_tiers(self, tier_ranges: TierRanges) -> DataFrame:
        """Read the given time range of each tier as ``tier``, ``doi``, ``ts`` and the nine fields all tiers share."""
        return union_all(
            df for df in self._raw_and_rolled(tier_ranges) if df is not None
        )

    def lookback(
        self, as_of: RunTimes, horizons: Sequence[Horizon] | None = None
    ) -> Lookback:
        """Read the lookback data for the given horizons (all by default) from the stored tiers."""
        horizons = horizons or self.horizons
        return Lookback.from_tiers(
            *self._raw_and_rolled(get_lookback_ranges(horizons, as_of)), horizons, as_of
        )

    def _raw_and_rolled(
        self, tier_ranges: TierRanges
    ) -> tuple[DataFrame | None, DataFrame | None]:
        raw_dfs = [
            with_tier(self[RAW_TIER].read(time_range), tier)
            for tier, time_range in tier_ranges.items()
            if tier.is_raw
        ]
        slices = [
            TableSlice(time_range, tier.name)
            for tier, time_range in tier_ranges.items()
            if not tier.is_raw
        ]
        return (
            (
                cast_tier_fields(union_all(raw_dfs).select(*ROLLED_TIERS.columns))
                if raw_dfs
                else None
            ),
            (
                self[ROLLED_TIERS].current(slices).select(*ROLLED_TIERS.columns)
                if slices
                else None
            ),
        )

    def table_of(self, tier: Tier) -> tuple[Table, str | None]:
        """Return the table that stores a tier, and the tier's partition group in that table."""
        return (
            (self[RAW_TIER], None) if tier.is_raw else (self[ROLLED_TIERS], tier.name)
        )

    def keeps(self, tier: Tier, time_range: TimeRange) -> bool:
        """Return whether the tier still retains the entire time range."""
        table, group = self.table_of(tier)
        return time_range & TimeRange.since(table.kept_from(group)) == time_range

    def intact_stamps(self) -> TierRanges:
        """Return each rollup tier's range with fully retained source rows. Recomputing older windows would lose data."""
        recomputable_ranges = {}
        for source_tier, tier in pairwise(self.tiers):
            table, group = self.table_of(source_tier)
            cutoff = table.kept_from(group)
            recomputable_ranges[tier] = TimeRange.since(
                cutoff and cutoff + timedelta(seconds=tier.grain_s)
            )
        return recomputable_ranges

    def open_times(self) -> TimeRange:
        """Return the event time range in which a new point can still be rolled up into every tier."""
        return reduce(
            and_,
            (
                time_range.before_rollup(*tier.grains_s)
                for tier, time_range in self.intact_stamps().items()
            ),
        )

    def position(self, name: str) -> int | str | None:
        """Return the raw value of progress marker ``name``, or ``None`` if it is unset."""
        return self._marks.latest()[1].get(name)

    def mark(self, name: str) -> datetime | None:
        """Return progress marker ``name`` as a timestamp, or ``None`` if it is unset."""
        micros = self.position(name)
        return None if micros is None else from_micros(micros)

    def behind(self, markers: ProgressMarkers) -> dict[str, int]:
        """Return the markers that are new or ahead of their stored values, with timestamps as microseconds."""
        state = self._marks.latest()[1]
        positions = {
            name: marker if isinstance(marker, int) else to_micros(marker)
            for name, marker in markers.items()
        }
        return {
            name: position
            for name, position in positions.items()
            if position > state.get(name, position - 1)
        }

    def advance(self, markers: ProgressMarkers) -> None:
        """Atomically advance progress markers, ignoring values that would move one backwards."""
        with self._lock:
            self.note(self.behind(markers))

    def note(self, values: Mapping[str, int | str]) -> None:
        """Atomically set progress markers, overwriting their previous values."""
        with self._lock:
            version, state = self._marks.latest()
            if not values.items() <= state.items():
                self._marks.record(version + 1, state | dict(values))
