"""Downsample points into time windows, and roll those up through a cascade of tiers.

A rolled-up row is timestamped with its window's end, which determines its window in the next tier.
Coarser tiers therefore hold means of means and lag a direct rollup slightly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from groundswell.functions.time import add_seconds, window_end, in_time_range
from groundswell.operators.points import POINT_KEY_COLUMNS
from groundswell.operators.ranking import aggregate_with_medians
from groundswell.runtime import union_all
from groundswell.schemas import AVERAGED_FIELDS, SUMMED_FIELDS
from groundswell.settings import ROLLUP_GRACE_S, ROLLUP_INTERVAL_S, Tier
from groundswell.timeline import TimeRange

Aggregate = Callable[[Column], Column]
# The timestamp range to select from each tier.
TierRanges = Mapping[Tier, TimeRange]
TIER_KEY_COLUMNS = [*POINT_KEY_COLUMNS, "tier"]
# An epoch-seconds value that sorts after every real window end.
WINDOW_END_SENTINEL = 2**43

MEDIAN = "median"
NAMED_AGGREGATES: Mapping[str, Aggregate] = {
    "sum": F.sum,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "count": lambda value: count(value).cast("double"),
    "first": lambda value: min_by(value, when(value.isNotNull(), col("ts"))),
    "last": lambda value: max_by(value, when(value.isNotNull(), col("ts"))),
}
# Aggregates whose result does not depend on intermediate tiers.
ASSOCIATIVE_AGGREGATES = {F.sum, F.min, F.max, bit_or}
# Aggregates that Spark can also evaluate as window functions.
SIMPLE_AGGREGATES = {*ASSOCIATIVE_AGGREGATES, avg}

TIER_AGGREGATES: Mapping[str, Aggregate] = dict.fromkeys(
    SUMMED_FIELDS, F.sum
) | dict.fromkeys(AVERAGED_FIELDS, avg)


def tier_aggregates(*fields: str) -> dict[str, Aggregate]:
    """Return the tier rollup aggregate for each of the given fields."""
    return {field: TIER_AGGREGATES[field] for field in fields}


def cast_tier_fields(points: DataFrame) -> DataFrame:
    """Cast integer fields to double to match the rolled-up tiers and avoid overflow in sums."""
    integer_cols = [
        name
        for name, dtype in points.dtypes
        if name in TIER_AGGREGATES and dtype != "double"
    ]
    return points.withColumns({name: col(name).cast("double") for name in integer_cols})


def rollup_deadline() -> Column:
    """Return the time by which a write must arrive to be included in its window's first rollup."""
    return add_seconds(window_end("ts", ROLLUP_INTERVAL_S), ROLLUP_GRACE_S)


def _build_agg_exprs(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    return [agg(col(field)).alias(field) for field, agg in aggregates.items()]


def downsample(
    points: DataFrame,
    every_s: int,
    aggregates: Mapping[str, str | Aggregate] = TIER_AGGREGATES,
) -> DataFrame:
    """Return one row per DOI and non-empty window of ``every_s`` seconds, with one aggregate per field.

    An aggregate is ``median``, a key of :data:`NAMED_AGGREGATES` or a function such as ``F.stddev``. Fields are
    cast to double before aggregation, and nulls are ignored.
    """
    unknown = {agg for agg in aggregates.values() if isinstance(agg, str)} - {
        *NAMED_AGGREGATES,
        MEDIAN,
    }
    if unknown:
        raise ValueError(
            f"Unknown aggregates {sorted(unknown)}; choose from {[*NAMED_AGGREGATES, MEDIAN]}."
        )
    medians = {field: col(field) for field, agg in aggregates.items() if agg == MEDIAN}
    other_aggs = {
        field: NAMED_AGGREGATES.get(agg, agg)
        for field, agg in aggregates.items()
        if agg != MEDIAN
    }

    double_cols = (col(field).cast("double") for field in aggregates)
    windowed_df = points.select(
        window_end("ts", every_s).alias("stamp"), "doi", "ts", *double_cols
    )
    aggregated_df = aggregate_with_medians(
        windowed_df, ["stamp", "doi"], _build_agg_exprs(other_aggs), medians
    )
    return aggregated_df.select("doi", col("stamp").alias("ts"), *aggregates)


def _rollup_next_tier(
    df: DataFrame, end_ts: Column, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Roll up one tier, computing ``ts`` as an aggregate to block predicate pushdown on it.

    All tiers of a cascade then share identical shuffles, which Spark runs once and reuses.
    """
    return (
        df.groupBy(end_ts.alias("stamp"), "doi")
        .agg(F.max(end_ts).alias("ts"), *agg_exprs)
        .drop("stamp")
    )


def with_tier(df: DataFrame, tier: Tier) -> DataFrame:
    """Prepend a ``tier`` column containing the tier's name."""
    return df.select(lit(tier.name).alias("tier"), "*")


def cascade(
    points: DataFrame,
    wanted: TierRanges,
    aggregates: Mapping[str, Aggregate] = TIER_AGGREGATES,
    crowded: Column | None = None,
) -> DataFrame:
    """Compute ``(tier, doi, ts, *fields)`` for the ``wanted`` ranges of one chain's rolled-up tiers in a single plan.

    ``crowded`` is the hot-key predicate described in :func:`revise_cascade`.
    """
    input_range = TimeRange.hull(
        span.before_rollup(*tier.grains_s) for tier, span in wanted.items()
    )
    df = cast_tier_fields(
        points.filter(in_time_range(input_range)).select("doi", "ts", *aggregates)
    )
    if ASSOCIATIVE_AGGREGATES.issuperset(aggregates.values()):
        return _rollup_direct(df, wanted, aggregates)
    if SIMPLE_AGGREGATES.issuperset(aggregates.values()) and any(
        len(tier.grains_s) > 2 for tier in wanted
    ):
        return _rollup_single_sort(df, wanted, aggregates, crowded)
    return _rollup_sequential(df, wanted, aggregates)


def _rollup_direct(
    points: DataFrame, wanted: TierRanges, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    window_ends = [
        when(
            in_time_range(span.before_rollup(*tier.grains_s)),
            window_end("ts", *tier.grains_s),
        ).alias(tier.name)
        for tier, span in wanted.items()
    ]
    windowed_df = points.unpivot(
        ["doi", *aggregates], window_ends, "tier", "ts"
    ).filter("ts IS NOT NULL")
    return windowed_df.groupBy("tier", "doi", "ts").agg(*_build_agg_exprs(aggregates))


def _rollup_single_sort(
    points: DataFrame,
    wanted: TierRanges,
    aggregates: Mapping[str, Aggregate],
    crowded: Column | None,
) -> DataFrame:
    """Roll up any number of tiers in at most two shuffles. The output is partitioned by DOI, like the stored tiers."""
    grains = max((tier.grains_s for tier in wanted), key=len)
    chain = [Tier(str(depth), grains[:depth]) for depth in range(1, len(grains) + 1)]
    recompute_all = dict.fromkeys(chain, lit(True))
    df = _recompute_parent_windows(
        points.withColumn("is_new", lit(True)), None, recompute_all, aggregates, crowded
    )
    tier_names = (
        when((col("tier") == str(len(tier.grains_s))) & in_time_range(span), tier.name)
        for tier, span in wanted.items()
    )
    return df.withColumn("tier", explode(array(*tier_names))).filter("tier IS NOT NULL")


def _rollup_sequential(
    df: DataFrame, wanted: TierRanges, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    agg_exprs = _build_agg_exprs(aggregates)
    tier_dfs = []
    for depth, grain_s in enumerate(
        max((tier.grains_s for tier in wanted), key=len), start=1
    ):
        df = _rollup_next_tier(df, window_end("ts", grain_s), agg_exprs)
        tiers_at_depth = (tier for tier in wanted if len(tier.grains_s) == depth)
        tier_dfs += [
            with_tier(df.filter(in_time_range(wanted[tier])), tier)
            for tier in tiers_at_depth
        ]
    return union_all(tier_dfs)


def revise_cascade(
    points: DataFrame,
    stored_df: DataFrame | None,
    predicates: Mapping[Tier, Column],
    crowded: Column | None = None,
) -> DataFrame:
    """Recompute selected windows of existing tiers.

    ``predicates`` maps each tier, finest first, to a condition selecting the windows to recompute. It may reference
    ``ts`` or ``is_new``, which is true for windows derived from a point flagged ``is_new``.

    Each tier aggregates the previous tier's recomputed rows together with that tier's rows in ``stored_df``, using
    the highest ``revision`` of each. A coarse window therefore stays complete when most of its points have expired.

    All tiers share one shuffle by DOI. Publications that may have too many points for one task are pre-aggregated
    before the shuffle, which limits them to one row per time window. By default this applies to all publications;
    pass a predicate from :func:`~groundswell.operators.skew.build_hot_key_predicate` as ``crowded`` to pre-aggregate
    only hot keys. The result is the same either way.
    """
    return _recompute_parent_windows(
        cast_tier_fields(points), stored_df, predicates, TIER_AGGREGATES, crowded
    )


def _assign_windows(
    points: DataFrame,
    grain_s: int,
    aggregates: Mapping[str, Aggregate],
    crowded: Column | None,
) -> DataFrame:
    """Set ``ts`` to each point's window end and pre-aggregate hot keys (``crowded``) to one row per window.

    Re-aggregating such a row leaves it unchanged for every function in :data:`SIMPLE_AGGREGATES`.
    """
    end_ts = window_end("ts", grain_s)
    agg_exprs = [*_build_agg_exprs(aggregates), bool_or("is_new").alias("is_new")]
    if crowded is None:
        return _rollup_next_tier(points, end_ts, agg_exprs)
    non_hot_df = points.filter(~crowded).select(
        "doi", end_ts.alias("ts"), *aggregates, "is_new"
    )
    return _rollup_next_tier(points.filter(crowded), end_ts, agg_exprs).unionByName(
        non_hot_df
    )


def _with_window_ends(
    df: DataFrame, tiers: Sequence[Tier], end_cols: Sequence[str]
) -> DataFrame:
    """Add each tier's window end in epoch seconds. Tiers finer than the row's own get :data:`WINDOW_END_SENTINEL`."""
    parent_end = lit(WINDOW_END_SENTINEL)
    for tier, name, parent_tier in zip_longest(tiers, end_cols, tiers[1:]):
        df = df.withColumn(
            name,
            when(col("tier") == tier.name, unix_seconds("ts")).otherwise(parent_end),
        )
        if parent_tier:
            end_s = unix_seconds(
                window_end(timestamp_seconds(name), parent_tier.grain_s)
            )
            parent_end = when(col(name) != WINDOW_END_SENTINEL, end_s).otherwise(
                WINDOW_END_SENTINEL
            )
    return df


def _recompute_parent_windows(
    points: DataFrame,
    stored_df: DataFrame | None,
    predicates: Mapping[Tier, Column],
    aggregates: Mapping[str, Aggregate],
    crowded: Column | None,
) -> DataFrame:
    """Recompute the parent windows of ``points`` that match ``predicates``, as described in :func:`revise_cascade`.

    Sorting by DOI and then by window end, coarsest tier first, makes every window's rows contiguous. All tiers
    therefore share one sort, after which a task buffers only one window per tier. The first row of a recomputed
    window receives its aggregates and is flagged in ``stands`` as the input to the next tier. All other windows
    contribute their stored row.
    """
    finest_tier, *_ = tiers = list(predicates)
    end_cols = [f"stamp_{depth}" for depth in range(len(tiers))]
    is_new = col("is_new")
    is_stored = col("is_stored")
    is_input = col("stands")

    def build_output_struct(tier: Tier) -> Column:
        return when(is_new, struct(lit(tier.name).alias("tier"), "ts", *aggregates))

    df = with_tier(
        _assign_windows(points, finest_tier.grain_s, aggregates, crowded), finest_tier
    ).withColumn("is_stored", lit(False))
    latest_stored_first = [is_stored.desc()]
    if stored_df is not None:
        df = df.unionByName(
            stored_df.withColumn("is_stored", lit(True)), allowMissingColumns=True
        )
        latest_stored_first.append(desc("revision"))
    df = _with_window_ends(df.repartition("doi"), tiers, end_cols).withColumn(
        "stands", ~is_stored
    )
    for depth, tier in enumerate(tiers):
        order_cols = reversed(end_cols[:depth]) if depth else latest_stored_first
        ordered_window = Window.partitionBy("doi", *reversed(end_cols[depth:])).orderBy(
            *order_cols
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        agg_cols = {
            f"all_{name}": agg(when(is_input, col(name))).over(full_window)
            for name, agg in aggregates.items()
        }
        # ``is_new`` is null if the window has no input rows.
        metadata_cols = {
            "ts": timestamp_seconds(end_cols[depth]),
            "is_new": F.max(when(is_input, is_new)).over(full_window),
        }
        df = df.withColumns(
            agg_cols
            | metadata_cols
            | {"is_first": row_number().over(ordered_window) == 1}
        )
        if not depth:
            # Drop the already aggregated points and the superseded stored rows of every tier.
            df = df.filter("is_first")
        is_recomputed = isnotnull(is_new) & predicates[tier]
        is_output = is_recomputed & col("is_first")
        updated_cols = {
            name: when(is_output, col(f"all_{name}")).otherwise(col(name))
            for name in aggregates
        }
        flags = {
            "is_new": is_output,
            "stands": is_output
            | (~is_recomputed & is_stored & (col("tier") == tier.name)),
        }
        df = df.withColumns(updated_cols | flags).withColumn(
            f"finished_{depth}", build_output_struct(tier)
        )
    results = inline(array(*(f"finished_{depth}" for depth in range(len(tiers)))))
    return (
        df.select("doi", results)
        .filter("tier IS NOT NULL")
        .select("tier", "doi", "ts", *aggregates)
    )


def get_parent_window_keys(points: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Return the distinct ``(doi, tier, ts)`` keys of the windows that ``points`` contribute to."""
    window_ends = [
        (col("ts") if tier.is_raw else window_end("ts", *tier.grains_s)).alias(
            tier.name
        )
        for tier in tiers
    ]
    return points.unpivot("doi", window_ends, "tier", "ts").distinct()


def filter_to_point_windows(
    df: DataFrame, grain_s: int, points: DataFrame
) -> DataFrame:
    """Keep the rows that share a DOI and a window of ``grain_s`` seconds with any of ``points``.

    The join keys match the grouping keys of a rollup to that grain, so the two share one shuffle.
    """
    end_ts = window_end("ts", grain_s)
    window_keys = points.select(
        end_ts.alias("touched_stamp"), col("doi").alias("touched_doi")
    ).distinct()
    return df.join(
        window_keys,
        (end_ts == col("touched_stamp")) & (col("doi") == col("touched_doi")),
        "left_semi",
    )


def filter_to_parent_windows(
    df: DataFrame, chain: Sequence[Tier], points: DataFrame
) -> DataFrame:
    """Keep the rows that share a parent window, in the next tier of ``chain``, with any of ``points``."""

    def build_window_key(tier: Tier) -> Column:
        return struct(
            lit(tier.name).alias("tier"), window_end("ts", tier.grain_s).alias("ts")
        )

    parents = (
        when(col("tier") == source.name, build_window_key(tier))
        for source, tier in pairwise(chain)
    )
    window_keys = get_parent_window_keys(points, chain[1:]).select(
        "doi", struct("tier", "ts").alias("parent")
    )
    return (
        df.withColumn("parent", coalesce(*parents))
        .join(window_keys, ["doi", "parent"], "left_semi")
        .drop("parent")
    )
