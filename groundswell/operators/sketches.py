"""Approximate metrics from mergeable sketches, used where exact results would shuffle all keys or values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from groundswell.functions.time import window_number, window_start, in_time_range
from groundswell.operators.sliding import merge_sliding_windows
from groundswell.settings import Horizon
from groundswell.timeline import DAY_S, SECOND_US, TimeRange, to_micros

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def _expand_by_horizon(
    df: DataFrame, horizons: Sequence[Horizon], as_of: datetime
) -> DataFrame:
    """Emit each row once per ``horizon`` whose lookback window contains it."""
    ranges = {horizon.name: horizon.range_at(as_of) for horizon in horizons}
    horizon_names = array(
        *(when(in_time_range(time_range), name) for name, time_range in ranges.items())
    )
    in_range_df = df.filter(in_time_range(TimeRange.hull(ranges.values())))
    return in_range_df.withColumn("horizon", explode(horizon_names)).filter(
        "horizon IS NOT NULL"
    )


def daily_publication_sketches(writes: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of discussed DOIs per UTC ``day``. Duplicates and overwrites do not affect it."""
    grouped_by_day = writes.filter("doi IS NOT NULL").groupBy(
        window_start("ts", DAY_S).alias("day")
    )
    # Hash the DOI first, because the sketch ignores empty strings.
    return grouped_by_day.agg(
        hll_sketch_agg(xxhash64("doi"), REGISTER_BITS).alias("sketch")
    )


def sliding_publication_counts(
    sketches: DataFrame, lookbacks_days: Sequence[int], runs: int, until: datetime
) -> DataFrame:
    """Estimate distinct DOIs per lookback window ending at each of the last ``runs`` midnights up to ``until``."""
    last_run = to_micros(until) // (DAY_S * SECOND_US)
    daily_df = sketches.select(window_number("day", DAY_S).alias("step"), "sketch")
    merged_df = merge_sliding_windows(
        daily_df,
        {"sketch": hll_union_agg},
        lookbacks_days,
        range(last_run + 1 - runs, last_run + 1),
    )
    return merged_df.select(
        timestamp_seconds(col("run") * DAY_S).alias("computed_at"),
        col("width").alias("lookback_days"),
        hll_sketch_estimate("sketch").alias("pub_count"),
    ).filter("pub_count > 0")


def heavy_publications(
    writes: DataFrame, horizons: Sequence[Horizon], as_of: datetime, min_share: float
) -> DataFrame:
    """Find heavy hitters per lookback: all DOIs with at least ``min_share`` of the rows, and none below half of that.

    The frequent-items sketch has a maximum error of 3.5 * rows / capacity, and is sized for an eighth of ``min_share``.
    """
    top_k = call_function(
        "approx_top_k", col("doi"), lit(int(2 / min_share)), lit(int(28 / min_share))
    )
    return (
        _expand_by_horizon(writes.filter("doi IS NOT NULL"), horizons, as_of)
        .groupBy("horizon")
        .agg(top_k.alias("frequent"), count("*").alias("total_writes"))
        .select("horizon", inline("frequent").alias("doi", "writes"), "total_writes")
        .filter(col("writes") >= col("total_writes") * (0.75 * min_share))
    )


def field_quantiles(
    points: DataFrame,
    horizons: Sequence[Horizon],
    as_of: datetime,
    fields: Sequence[str],
    percents: Sequence[int],
) -> DataFrame:
    """Compute approximate percentiles and the exact ``value_count`` per field over the points in each lookback."""

    def summarize_field(field: str) -> Column:
        quantiles = [percent / 100 for percent in percents]
        values = percentile_approx(
            col(field).cast("double"), quantiles, QUANTILE_ACCURACY
        )
        by_percent = map_from_arrays(lit(list(percents)), values)
        return struct(
            count(field).alias("value_count"), by_percent.alias("by_percent")
        ).alias(field)

    return (
        _expand_by_horizon(points, horizons, as_of)
        .groupBy("horizon")
        .agg(*map(summarize_field, fields))
        .unpivot("horizon", list(fields), "field", "summary")
        .select(
            "horizon",
            "field",
            "summary.value_count",
            explode("summary.by_percent").alias("pct", "value"),
        )
        .select("horizon", "field", "pct", "value_count", "value")
    )
