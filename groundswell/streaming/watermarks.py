"""Identify the late writes that a watermark drops, so they can be quarantined instead of silently lost.

Spark's progress reports count dropped rows, but only after the batch, and are lost in a crash. Instead, the write
timestamps pass through a small stateful operator on the same watermark, which emits the accepted ones within the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull, struct, unix_micros

from groundswell.functions.time import in_time_range
from groundswell.timeline import TimeRange


def union_results_with_writes(
    results: DataFrame, writes: DataFrame, watermarked: DataFrame, time_col: str
) -> DataFrame:
    """Union the ``results`` of a ``watermarked`` stream with its accepted ``time_col`` values and the ``writes``."""
    # current_timestamp() is the batch timestamp, so times are only deduplicated within a batch.
    accepted = watermarked.select(
        time_col, current_timestamp().alias("batch")
    ).dropDuplicates()
    accepted_times = accepted.select(unix_micros(time_col).alias("admitted"))
    step_output = results.select(struct("*").alias("result")).unionByName(
        accepted_times, allowMissingColumns=True
    )
    return union_step_output_with_writes(step_output, writes)


def union_step_output_with_writes(
    step_output: DataFrame, writes: DataFrame
) -> DataFrame:
    """Like :func:`union_results_with_writes`, for a step whose rows each hold a ``result`` or an ``admitted`` timestamp.

    Timestamps are in microseconds and must include the earliest one accepted in each batch.
    """
    return step_output.unionByName(
        writes.select(struct("*").alias("write")), allowMissingColumns=True
    )


def split_results_and_writes(
    batch_df: DataFrame, time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split a :func:`union_results_with_writes` batch, flagging writes older than all accepted ones as ``is_refused``."""
    (min_accepted_us,) = batch_df.agg(F.min("admitted")).first()
    results, writes = (
        batch_df.filter(isnotnull(struct_col)).select(f"{struct_col}.*")
        for struct_col in ("result", "write")
    )
    return results, writes.withColumn(
        "is_refused", in_time_range(TimeRange(end_us=min_accepted_us), time_col)
    )
