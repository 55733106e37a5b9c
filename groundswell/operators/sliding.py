"""Sliding window aggregation over pre-aggregated time steps, such as per-minute totals or daily sketches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    floor,
    inline_outer,
    lit,
    sequence,
    struct,
    when,
)

from groundswell.runtime import literal_frame


def merge_sliding_windows(
    steps_df: DataFrame,
    merge_funcs: Mapping[str, Callable[[str], Column]],
    widths: Sequence[int],
    runs: range,
) -> DataFrame:
    """For each ``width`` and ``run``, merge the aggregates of steps ``[run - width, run)``, omitting empty windows.

    ``steps_df`` has at most one row per integer ``step``, and ``merge_funcs`` maps columns to aggregate functions.
    Steps are partitioned into blocks of size ``width``. Each window is then a suffix of one block plus a prefix of
    the next, so two running aggregates cover all runs without any subtraction.
    """
    all_steps = sequence(
        lit(runs.start).cast("bigint") - col("width"), lit(runs.stop - 1).cast("bigint")
    )
    widths_df = literal_frame(
        steps_df.sparkSession, [[width] for width in widths], {"width": "int"}
    )
    flagged_df = steps_df.withColumn("occupied", lit(True))
    dense_df = widths_df.withColumn("step", explode(all_steps)).join(
        flagged_df, "step", "left"
    )

    def aggregate_frame(run: Column, frame: WindowSpec) -> Column:
        merged = (
            merge(name).over(frame).alias(name) for name, merge in merge_funcs.items()
        )
        return struct(when(bool_or("occupied").over(frame), run).alias("run"), *merged)

    step = col("step")
    width = col("width")
    block_window = Window.partitionBy("width", "block")
    prefix = aggregate_frame(
        step, block_window.orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix = aggregate_frame(
        step + width,
        block_window.orderBy(step.desc()).rowsBetween(Window.unboundedPreceding, 0),
    )
    return (
        dense_df.withColumn("block", floor(step / width))
        .select("width", array(prefix, suffix).alias("parts"))
        .select("width", inline_outer("parts"))
        .filter(col("run").between(runs.start, runs.stop - 1))
        .groupBy("width", "run")
        .agg(*(merge(name).alias(name) for name, merge in merge_funcs.items()))
    )
