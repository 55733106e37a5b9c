"""Lookback data for trend runs, covering any number of horizons and run times in one DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    when,
)

from groundswell.functions.time import (
    decay_weight,
    timestamp_literal,
    add_seconds,
    in_time_range,
)
from groundswell.operators.rollup import (
    TIER_AGGREGATES,
    Aggregate,
    TierRanges,
    cast_tier_fields,
    cascade,
    with_tier,
)
from groundswell.operators.skew import build_pruning_predicate
from groundswell.runtime import run_concurrently, literal_frame, materialize, union_all
from groundswell.settings import Horizon
from groundswell.timeline import TimeRange, to_micros

RUN_KEY = ["horizon", "computed_at"]
SERIES_KEY = ["doi", *RUN_KEY]

RunTimes = datetime | Sequence[datetime]


def _as_list(as_of: RunTimes) -> list[datetime]:
    return [as_of] if isinstance(as_of, datetime) else sorted(set(as_of))


def get_lookback_ranges(horizons: Sequence[Horizon], as_of: RunTimes) -> TierRanges:
    """Return the time range that the runs at ``as_of`` read from each horizon's tier."""
    return {
        horizon.tier: TimeRange.hull(map(horizon.range_at, _as_list(as_of)))
        for horizon in horizons
    }


def build_runs(
    spark: SparkSession, horizons: Sequence[Horizon], run_times: Sequence[datetime]
) -> DataFrame:
    """Build one ``(horizon, computed_at)`` row for each combination of horizon and run time."""
    records = [
        (horizon.name, to_micros(run_time))
        for horizon in horizons
        for run_time in run_times
    ]
    runs_df = literal_frame(
        spark, records, {"horizon": "string", "computed_at": "bigint"}
    )
    return runs_df.withColumn("computed_at", timestamp_micros("computed_at"))


def horizon_attribute(horizons: Sequence[Horizon], name: str) -> Column:
    """Return an expression that looks up attribute ``name`` for each row's ``horizon``."""
    *others, last = horizons
    value = lit(getattr(last, name))
    for horizon in others:
        value = when(col("horizon") == horizon.name, getattr(horizon, name)).otherwise(
            value
        )
    return value


def _expand_by_run(
    tier_df: DataFrame | None, horizons: Sequence[Horizon], as_of: RunTimes
) -> DataFrame | None:
    """Emit one copy of each row for every run that reads it."""
    if tier_df is None:
        return None
    df = tier_df.withColumnRenamed("tier", "horizon")
    run_times = [timestamp_literal(time) for time in _as_list(as_of)]
    if len(run_times) == 1:
        return df.withColumn("computed_at", run_times[0])
    run_time = col("computed_at")
    in_lookback = (col("ts") < run_time) & (
        run_time <= add_seconds("ts", horizon_attribute(horizons, "lookback_s"))
    )
    return df.withColumn("computed_at", explode(array(*run_times))).filter(in_lookback)


@dataclass(frozen=True)
class Lookback:
    """Tier rows tagged with the run that reads them: ``horizon``, ``computed_at``, ``doi``, ``ts`` and fields.

    The rows of one DOI in one run form a *series*. Operators group by :data:`SERIES_KEY`, so a single query plan
    covers all runs. A ``rolled`` series has at most one row per window (720 with the standard horizons). A ``raw``
    series is unbounded, so the two are held in separate DataFrames.
    """

    horizons: Sequence[Horizon]
    run_times: Sequence[datetime]
    raw: DataFrame | None
    rolled: DataFrame | None

    @classmethod
    def from_tiers(
        cls,
        raw: DataFrame | None,
        rolled: DataFrame | None,
        horizons: Sequence[Horizon],
        as_of: RunTimes,
    ) -> Lookback:
        """Build a lookback from ``(tier, doi, ts, *fields)`` rows filtered to exactly :func:`get_lookback_ranges`."""
        return cls(
            horizons,
            _as_list(as_of),
            _expand_by_run(raw, horizons, as_of),
            _expand_by_run(rolled, horizons, as_of),
        )

    @classmethod
    def from_points(
        cls,
        points: DataFrame,
        horizons: Sequence[Horizon],
        as_of: RunTimes,
        aggregates: Mapping[str, Aggregate] = TIER_AGGREGATES,
        crowded: Column | None = None,
    ) -> Lookback:
        """Roll up only the points and fields that the runs need, without storing any tier.

        ``crowded`` is the hot-key predicate described in :func:`~groundswell.operators.rollup.revise_cascade`.
        """
        ranges = get_lookback_ranges(horizons, as_of)
        df = cast_tier_fields(points.select("doi", "ts", *aggregates))
        raw_dfs = [
            with_tier(df.filter(in_time_range(span)), tier)
            for tier, span in ranges.items()
            if tier.is_raw
        ]
        rollup_ranges = {tier: span for tier, span in ranges.items() if not tier.is_raw}
        rollup_df = (
            cascade(df, rollup_ranges, aggregates, crowded) if rollup_ranges else None
        )
        return cls.from_tiers(
            union_all(raw_dfs) if raw_dfs else None, rollup_df, horizons, as_of
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The union of the raw and rolled-up rows for all runs."""
        return union_all(df for df in (self.raw, self.rolled) if df is not None)

    @cached_property
    def runs(self) -> DataFrame:
        """The ``horizon`` and ``computed_at`` of every run, including runs with no rows."""
        return build_runs(self.rows.sparkSession, self.horizons, self.run_times)

    def materialized(self) -> Lookback:
        """Return a materialized copy to avoid recomputation in operators that read it several times."""
        dfs = run_concurrently(
            self.rows.sparkSession,
            *(partial(materialize, df) for df in self._parts.values()),
        )
        return replace(self, **dict(zip(self._parts, dfs)))

    def of_series(self, wanted: DataFrame) -> Lookback:
        """Filter the lookback to the ``(doi, horizon)`` pairs in ``wanted``."""
        prefilter = build_pruning_predicate(wanted, "doi")
        join_keys = ["doi", "horizon"]
        parts = {
            name: df.filter(prefilter).join(wanted, join_keys, "left_semi")
            for name, df in self._parts.items()
        }
        return replace(self, **parts)

    @property
    def _parts(self) -> dict[str, DataFrame]:
        return {
            name: getattr(self, name)
            for name in ("raw", "rolled")
            if getattr(self, name) is not None
        }

    def setting(self, name: str) -> Column:
        """Return attribute ``name`` of each row's :class:`~groundswell.settings.Horizon` as a column."""
        return horizon_attribute(self.horizons, name)

    @cached_property
    def is_eligible(self) -> Column:
        """Whether a series is eligible to trend: ``tier_rows`` must exceed its horizon's ``min_count``."""
        return col("tier_rows") > self.setting("min_count")

    @cached_property
    def decayed_score(self) -> Column:
        """The row's time-decayed score as of its run time."""
        return col("score") * decay_weight(
            "ts", "computed_at", self.setting("decay_per_s")
        )

    def per_series(self, *aggregates: Column) -> DataFrame:
        """Compute the ``tier_rows`` count and the named aggregates for every series, regardless of eligibility."""
        return self.rows.groupBy(*SERIES_KEY).agg(
            count("*").alias("tier_rows"), *aggregates
        )

    def per_eligible_series(self, *aggregates: Column) -> DataFrame:
        """Aggregate as in :meth:`per_series`, keeping only series with enough rows to trend."""
        return self.per_series(*aggregates).filter(self.is_eligible)
