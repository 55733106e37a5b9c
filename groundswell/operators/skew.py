"""Size checks for handling data skew and avoiding oversized broadcast joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from groundswell.functions import ColumnOrName
from groundswell.runtime import materialize

ROWS_PER_TASK_SETTING = "spark.groundswell.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_ROWS = 100_000
MAX_LISTED_VALUES = 100
# The minimum support that Spark's freqItems accepts.
LEAST_CROWDED_SHARE = 1e-4
# Key bitmap size in 64-bit words. With seven million keys, the false positive rate is about 10%.
SIEVE_WORDS = 2**20


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum group size that one task may sort or buffer. Larger groups are split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def is_broadcastable(rows: DataFrame) -> bool:
    """Count ``rows`` and return whether they are within the broadcast limit. Assumes a narrow schema."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is small, otherwise a sort-merge join. Assumes a narrow schema."""
    return rows.hint("broadcast" if is_broadcastable(rows) else "merge")


def disable_broadcast_if_large(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for stored ``rows`` if their count exceeds the broadcast limit.

    Spark decides by file size, but a few megabytes on disk can expand to a hash table of hundreds of megabytes.
    """
    return rows if is_broadcastable(rows) else rows.hint("merge")


def build_pruning_predicate(wanted: DataFrame, column: str) -> Column:
    """Build a predicate matching a superset of the ``column`` values in ``wanted``, to apply before an exact join.

    Small value sets become an IN list so Spark can prune buckets and row groups. Larger sets would prune nothing.
    """
    values = [
        value
        for (value,) in wanted.select(column).distinct().take(MAX_LISTED_VALUES + 1)
    ]
    return col(column).isin(values) if len(values) <= MAX_LISTED_VALUES else lit(True)


def only_of(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Semi-join ``rows`` to ``wanted`` on ``column``, after filtering with :func:`build_pruning_predicate`."""
    return rows.filter(build_pruning_predicate(wanted, column)).join(
        wanted, column, "left_semi"
    )


def prefilter_by_key_bitmap(
    rows: DataFrame, wanted: DataFrame, *key: ColumnOrName
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` occurs in ``wanted``, plus false positives, before an exact shuffle join.

    Only a bitmap of the key hashes is broadcast, capped at :data:`SIEVE_WORDS` words regardless of the key count.
    The join key must have the same types on both sides.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bitmap_df = wanted.groupBy(word_index.alias("sieve_word")).agg(
        bitmask.alias("sieve_bits")
    )
    join_condition = (word_index == col("sieve_word")) & (
        bit_get("sieve_bits", bit_index) == 1
    )
    return rows.join(broadcast(bitmap_df), join_condition, "left_semi")


def build_hot_key_predicate(rows: DataFrame, column: str) -> Column:
    """Build a predicate matching nulls and keys that would fill a quarter of a shuffle partition, plus false positives.

    Scans the column once, with each task keeping a few counters per partition. The predicate never evaluates to null.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (hot_keys,) = (
        rows.select(column)
        .dropna()
        .freqItems([column], max(0.25 / partitions, LEAST_CROWDED_SHARE))
        .first()
    )
    return isnull(column) | col(column).isin(hot_keys)


def _oversized_groups(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    group_sizes = rows.groupBy(*group_cols).agg(count("*").alias("group_rows"))
    return group_sizes.filter(col("group_rows") > max_rows_per_task(rows.sparkSession))


def groups_fit_one_task(rows: DataFrame, group_cols: Sequence[str]) -> bool:
    """Count the rows per group and return whether every group is within :func:`max_rows_per_task`."""
    return _oversized_groups(rows, group_cols).isEmpty()


def split_by_size(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups that fit in one task and oversized groups (``None`` if there are none).

    Rows of oversized groups include their group size as ``group_rows``. Grouping columns must not be null.
    """
    if groups_fit_one_task(rows, group_cols):
        return rows, None
    oversized = broadcast_if_small(materialize(_oversized_groups(rows, group_cols)))
    return rows.join(oversized, list(group_cols), "left_anti"), rows.join(
        oversized, list(group_cols)
    )
