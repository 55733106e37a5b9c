"""Build score time series for eligible publications and compute indicators from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    get,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    timestamp_seconds,
    transform,
    try_divide,
    try_element_at,
    unix_micros,
)

from groundswell.functions import indicators
from groundswell.functions.arrays import projection_barrier
from groundswell.functions.time import window_number
from groundswell.operators.lookback import SERIES_KEY, Lookback
from groundswell.operators.ranking import with_running_totals
from groundswell.operators.skew import split_by_size
from groundswell.settings import SERIES_LENGTH


def split_by_length(lookback: Lookback) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into series that fit in one task and oversized series, if any, with their ``tier_rows`` count.

    Only raw series need to be counted.
    """
    small_df, oversized_df = (
        (None, None)
        if lookback.raw is None
        else split_by_size(lookback.raw, SERIES_KEY)
    )
    if oversized_df is None:
        return lookback.rows, None
    small_df = (
        small_df if lookback.rolled is None else small_df.unionByName(lookback.rolled)
    )
    return small_df, oversized_df.withColumnRenamed("group_rows", "tier_rows")


def stored_series(lookback: Lookback) -> DataFrame:
    """Return the rows of each eligible series with their chronological ``position`` and decayed ``running_score``."""
    small_df, oversized_df = split_by_length(lookback)
    values = {"position": lit(1), "running_score": lookback.decayed_score}
    ordered_window = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {name: F.sum(value).over(running_window) for name, value in values.items()}
    numbered_df = small_df.withColumns(
        {**totals, "tier_rows": count("*").over(full_window)}
    )
    if oversized_df is not None:
        numbered_df = numbered_df.unionByName(
            with_running_totals(oversized_df, SERIES_KEY, ["ts"], values)
        )
    eligible_df = numbered_df.filter(lookback.is_eligible)
    return eligible_df.select(
        *SERIES_KEY, col("position").cast("int"), "ts", "score", "running_score"
    )


def _first_window(lookback: Lookback) -> Column:
    just_before_run = timestamp_micros(unix_micros("computed_at") - 1)
    return window_number(just_before_run, lookback.setting("window_s")) - (
        SERIES_LENGTH - 1
    )


def _window_sums(df: DataFrame, lookback: Lookback, *aggregates: Column) -> DataFrame:
    slot = (
        window_number("ts", lookback.setting("window_s")) - _first_window(lookback)
    ).cast("int")
    return df.groupBy(*SERIES_KEY, slot.alias("slot")).agg(
        F.sum("score").alias("sum"), *aggregates
    )


def _build_dense_series(
    sums_df: DataFrame, lookback: Lookback, **aggregates: Column
) -> DataFrame:
    slots = sequence(lit(0), lit(SERIES_LENGTH - 1))
    scores = transform(
        slots, lambda slot: coalesce(try_element_at("sum_at", slot), lit(0.0))
    )
    extra_aggs = [agg.alias(name) for name, agg in aggregates.items()]
    return (
        sums_df.groupBy(*SERIES_KEY)
        .agg(collect_list(struct("slot", "sum")).alias("sums"), *extra_aggs)
        .select(
            *SERIES_KEY,
            *aggregates,
            projection_barrier(map_from_entries("sums").alias("sum_at")),
        )
        .withColumns(
            {
                "first_window": _first_window(lookback),
                "window_s": lookback.setting("window_s"),
            }
        )
        .withColumn("scores", scores)
        .drop("sum_at")
    )


def dense_series(lookback: Lookback, df: DataFrame | None = None) -> DataFrame:
    """Return one row per eligible series with ``scores``: its sums in the last 60 windows starting before the run.

    Empty windows are zero-filled. The latest window may be partial, and rows before the earliest window count only
    towards eligibility. Scores are summed per window before being collected, so hot DOIs do not produce larger arrays.
    Pass ``df`` to restrict the lookback to a subset of its series.
    """
    sums_df = _window_sums(
        lookback.rows if df is None else df, lookback, count("*").alias("tier_rows")
    )
    counted_df = sums_df.withColumn(
        "tier_rows", F.sum("tier_rows").over(Window.partitionBy(*SERIES_KEY))
    )
    return _build_dense_series(counted_df.filter(lookback.is_eligible), lookback)


def dense_and_stored_series(lookback: Lookback, df: DataFrame) -> DataFrame:
    """Build series as in :func:`dense_series`, adding ``stored_scores``: the row-level scores in time order.

    Every series in ``df`` must be eligible and fit in one task. Both arrays are built with a single shuffle.
    """
    sums_df = _window_sums(
        df.repartition(*SERIES_KEY),
        lookback,
        collect_list(struct("ts", "score")).alias("stored"),
    )
    return _build_dense_series(
        sums_df,
        lookback,
        stored_scores=sort_array(flatten(collect_list("stored")))["score"],
    )


def series_windows(dense_df: DataFrame) -> DataFrame:
    """Explode dense series into one row per ``position``, with its ``window_start`` and ``score``."""
    slot = col("slot")
    return (
        dense_df.select("*", posexplode_outer("scores").alias("slot", "score"))
        .withColumn("position", slot + 1)
        .withColumn(
            "window_start",
            timestamp_seconds((col("first_window") + slot) * col("window_s")),
        )
        .drop("scores", "slot", "first_window", "window_s")
    )


def with_indicators(dense_df: DataFrame) -> DataFrame:
    """Add ``stddev``, ``ema``, ``ker`` and ``kama`` at the last position, each computed over the whole series."""
    steps = SERIES_LENGTH - 1
    return dense_df.select(
        "*",
        indicators.sample_stddev("scores").alias("stddev"),
        get(indicators.exponential_averages("scores", SERIES_LENGTH), 0).alias("ema"),
        indicators.efficiency_ratio("scores", lit(SERIES_LENGTH), steps).alias("ker"),
        get(indicators.adaptive_averages("scores", steps), 0).alias("kama"),
    )


def _explode_averages(
    dense_df: DataFrame, averages: Column, first_position: int
) -> DataFrame:
    """Return one row per ``position``, starting at ``first_position``, with its ``score`` and ``average``."""
    if not 2 <= first_position <= SERIES_LENGTH:
        raise ValueError(
            f"The period must leave at least one of the {SERIES_LENGTH} positions and span two values."
        )
    return (
        dense_df.select(
            *SERIES_KEY, "scores", posexplode(averages).alias("step", "average")
        )
        .withColumn("position", col("step") + first_position)
        .withColumn("score", element_at("scores", col("position")))
    )


def moving_averages(dense_df: DataFrame, period: int) -> DataFrame:
    """Return ``score``, exponential moving average ``ema`` and rolling ``stddev`` from position ``period`` onwards."""
    return (
        _explode_averages(
            dense_df, indicators.exponential_averages("scores", period), period
        )
        .withColumn("recent", F.slice("scores", col("position") - (period - 1), period))
        .withColumn("stddev", indicators.sample_stddev("recent"))
        .select(*SERIES_KEY, "position", "score", col("average").alias("ema"), "stddev")
    )


def adaptive_averages(dense_df: DataFrame, period: int) -> DataFrame:
    """Return ``score``, efficiency ratio ``ker`` and adaptive average ``kama`` at every position after ``period``."""
    return (
        _explode_averages(
            dense_df, indicators.adaptive_averages("scores", period), period + 1
        )
        .withColumn(
            "ker", indicators.efficiency_ratio("scores", col("position"), period)
        )
        .select(*SERIES_KEY, "position", "score", "ker", col("average").alias("kama"))
    )


def detect_bursts(dense_df: DataFrame, min_z_score: float) -> DataFrame:
    """Return the windows whose score is at least ``min_z_score`` standard deviations above the series mean."""
    stats_df = dense_df.withColumns(
        {
            "usual": indicators.mean("scores"),
            "spread": indicators.sample_stddev("scores"),
        }
    )
    return (
        series_windows(stats_df)
        .withColumn("z_score", try_divide(col("score") - col("usual"), "spread"))
        .filter(col("z_score") >= min_z_score)
        .drop("usual", "spread")
    )
