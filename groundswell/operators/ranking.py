"""Exact running totals, row numbers, ranks and medians within groups of any size.

A window function sorts each group in one task, and a median holds each group in memory. These operators
use them only after checking that the groups fit in a task. Otherwise they range-partition the data, process
each partition independently and add an offset from the preceding partitions. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    percentile,
    rank,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from groundswell.operators.skew import groups_fit_one_task, split_by_size
from groundswell.runtime import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum of each non-null value, including the current row. ``order_cols`` must have no ties."""
    # Range boundaries are sampled, so materialize to give both branches below the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    offsets = (
        partitioned_df.groupBy("_range", *group_cols)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumns(
            {name: zeroifnull(F.sum(name).over(offset_window)) for name in values}
        )
    )
    totals = [
        (col(name) + F.sum(value).over(running_window)).alias(name)
        for name, value in values.items()
    ]
    return partitioned_df.join(offsets, ["_range", *group_cols]).select(
        *df.columns, *totals
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within very large groups, ascending by ``order_cols``, which must have no ties."""
    return with_running_totals(df, group_cols, order_cols, {name: lit(1)})


def _with_rank_bounds(
    df: DataFrame, group_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add a struct per named value with its ``first`` and ``last`` ascending position in the row's group."""
    ranked_df = materialize(df.withColumns(dict(values)))
    if groups_fit_one_task(ranked_df, group_cols):
        for name in values:
            rank_window = Window.partitionBy(*group_cols).orderBy(name)
            min_rank = rank().over(rank_window).cast("bigint")
            max_rank = count("*").over(rank_window)
            ranked_df = ranked_df.withColumn(
                name, struct(min_rank.alias("first"), max_rank.alias("last"))
            )
        return ranked_df

    # Sort only distinct values so that a very frequent value cannot skew a range partition.
    value_counts = {
        name: ranked_df.groupBy(*group_cols, name).agg(count("*").alias("ties"))
        for name in values
    }
    for name, counts_df in value_counts.items():
        cumulative_df = with_running_totals(
            counts_df, group_cols, [name], {"last": col("ties")}
        )
        rank_bounds = struct(
            (col("last") - col("ties") + 1).alias("first"), "last"
        ).alias("_places")
        ranked_df = ranked_df.join(
            cumulative_df.select(*group_cols, name, rank_bounds), [name, *group_cols]
        )
        ranked_df = ranked_df.drop(name).withColumnRenamed("_places", name)
    return ranked_df.select(*df.columns, *values)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], score: Column, name: str
) -> DataFrame:
    """Rank by the non-null ``score``, highest first. Ties share a rank and leave gaps."""
    return with_ranks(df, group_cols, {name: score})


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], scores: Mapping[str, Column]
) -> DataFrame:
    """Add a rank column for each named score, as in :func:`with_rank`."""
    ranked_df = _with_rank_bounds(
        df, group_cols, {name: 0 - score for name, score in scores.items()}
    )
    return ranked_df.withColumns({name: col(name)["first"] for name in scores})


def with_mean_ranks(
    df: DataFrame, group_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add a rank for each named non-null value, lowest first. Ties get their average rank."""
    mean_ranks = {name: (col(name)["first"] + col(name)["last"]) / 2 for name in values}
    return _with_rank_bounds(df, group_cols, values).withColumns(mean_ranks)


def _median_in_memory(value: Column, frequency: Column | None) -> Column:
    """Compute the exact median. Unweighted values use a sorted array to avoid ``percentile``'s high per-group cost."""
    if frequency is not None:
        return percentile(value, 0.5, frequency)
    sorted_values = sort_array(collect_list(value))
    size = count(value).cast("int")
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _median_by_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    frequency: Column | None,
    name: str,
) -> DataFrame:
    tie_count = count("*") if frequency is None else F.sum(frequency)
    counts_df = materialize(
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.alias(name))
        .agg(tie_count.alias("ties"))
    )
    sizes_df = counts_df.groupBy(*group_cols).agg(F.sum("ties").alias("size"))
    cumulative_df = with_running_totals(
        counts_df, group_cols, [name], {"last": col("ties")}
    ).join(materialize(sizes_df), list(group_cols))
    middle_df = cumulative_df.filter("2 * (last - ties) <= size AND size <= 2 * last")
    return middle_df.groupBy(*group_cols).agg(avg(name).alias(name))


def aggregate_with_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, Column],
    frequency: Column | None = None,
) -> DataFrame:
    """Compute the named ``aggregates`` and the exact median of each double column in ``medians`` per group.

    Medians weight each row by ``frequency``, which defaults to 1.
    """
    small_df, oversized_df = split_by_size(df, group_cols) if medians else (df, None)
    median_exprs = [
        _median_in_memory(value, frequency).alias(name)
        for name, value in medians.items()
    ]
    small_agg = small_df.groupBy(*group_cols).agg(*aggregates, *median_exprs)
    if oversized_df is None:
        return small_agg
    oversized_agg = (
        oversized_df.groupBy(*group_cols).agg(*aggregates)
        if aggregates
        else oversized_df.select(*group_cols).distinct()
    )
    for name, value in medians.items():
        oversized_agg = oversized_agg.join(
            _median_by_ranges(oversized_df, group_cols, value, frequency, name),
            list(group_cols),
            "left",
        )
    return small_agg.unionByName(oversized_agg)
