"""Shared defaults and helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from groundswell.functions.time import in_time_range
from groundswell.operators.lookback import Lookback, RunTimes
from groundswell.operators.rollup import tier_aggregates
from groundswell.operators.series import dense_series
from groundswell.runtime import COMPRESSION, scratch_folder
from groundswell.settings import HORIZONS, Horizon
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import Store
from groundswell.timeline import TimeRange

# A fixed default keeps results reproducible; pass ``as_of`` to override it.
RUN_TIME = datetime(2024, 1, 31, tzinfo=UTC)


def create_scratch_store(
    inputs: Inputs, horizons: Sequence[Horizon] = HORIZONS
) -> Store:
    """Create an empty store in the cluster's shared scratch directory."""
    return Store(inputs.spark, scratch_folder(inputs.spark, "store"), horizons)


def build_score_lookback(
    inputs: Inputs, horizons: Sequence[Horizon], as_of: RunTimes
) -> Lookback:
    """Build a ``score``-only lookback for the given horizons directly from the write log."""
    return Lookback.from_points(
        inputs.points(), horizons, as_of, tier_aggregates("score")
    )


def build_dense_series(
    inputs: Inputs, horizons: Sequence[Horizon], as_of: datetime
) -> DataFrame:
    """Build the dense score series for the given horizons directly from the write log."""
    return dense_series(build_score_lookback(inputs, horizons, as_of))


def deliver_writes(inputs: Inputs, landing_dir: str, arrival_range: TimeRange) -> None:
    """Append the write log rows with ``written_at`` in ``arrival_range`` to ``landing_dir`` as Parquet files."""
    writes_df = inputs["raw_points"].filter(in_time_range(arrival_range, "written_at"))
    writes_df.write.parquet(landing_dir, mode="append", compression=COMPRESSION)
