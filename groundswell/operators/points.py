"""Convert writes to points: last-write-wins deduplication, compaction, and long/wide reshaping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    max_by,
    row_number,
    unix_micros,
    when,
)

from groundswell.functions import ColumnOrName
from groundswell.functions.time import window_number
from groundswell.schemas import POINT_FIELDS, TIER_FIELDS
from groundswell.timeline import HOUR_S, TimeRange

# Name of the measurement that holds posts in time-series databases.
MEASUREMENT = "trending"

# Timestamp first: DOIs share long prefixes, which makes them slow leading sort keys.
POINT_KEY_COLUMNS = ["ts", "doi"]
# Bucket size for summarizing timestamps, and the maximum number of ranges in a pushed-down filter.
STRETCH_S, MAX_STRETCHES = 2 * HOUR_S, 8


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the highest ``version_cols``.

    Spark also applies the limit on the map side, so each task shuffles only one row for a frequently rewritten key.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    return (
        df.withColumn("recency", row_number().over(newest_first))
        .filter("recency = 1")
        .drop("recency")
    )


def deduplicate_points(writes: DataFrame) -> DataFrame:
    """Keep the write with the highest ``seq`` per ``(doi, ts)``, dropping writes with a null DOI or timestamp."""
    return latest(
        writes.filter("doi IS NOT NULL AND ts IS NOT NULL"), POINT_KEY_COLUMNS, ["seq"]
    )


def get_time_range(df: DataFrame, ts_col: str) -> TimeRange:
    """Return the smallest range covering all ``ts_col`` values, or an empty range if there are none."""
    min_ts, max_ts = df.agg(
        unix_micros(F.min(ts_col)), unix_micros(F.max(ts_col))
    ).first()
    return TimeRange(0, 0) if min_ts is None else TimeRange(min_ts, max_ts + 1)


def get_time_ranges_by_group(
    df: DataFrame, ts_col: str, group_col: str | None = None
) -> dict[str | None, list[TimeRange]]:
    """Return a bounded list of ranges covering ``ts_col`` for each non-empty group, excluding the largest gaps."""
    group_key = col(group_col) if group_col else lit(None).cast("string")
    micros = unix_micros(ts_col)
    buckets = (
        df.filter(isnotnull(ts_col))
        .groupBy(group_key, window_number(ts_col, STRETCH_S))
        .agg(F.min(micros), F.max(micros))
    )
    ranges_by_group = defaultdict(list)
    for group, _, min_ts, max_ts in buckets.collect():
        ranges_by_group[group].append(TimeRange(min_ts, max_ts + 1))
    return {
        group: TimeRange.covering(ranges, MAX_STRETCHES)
        for group, ranges in ranges_by_group.items()
    }


def distinct_point_keys(writes: DataFrame) -> DataFrame:
    """Return the distinct ``(doi, ts)`` keys, which does not require resolving the latest write."""
    return writes.filter("doi IS NOT NULL").select("doi", "ts").distinct()


def compact(writes: DataFrame) -> DataFrame:
    """Deduplicate a write log into points, each with its count of distinct ``writes``."""
    write_counts = (
        writes.filter("doi IS NOT NULL")
        .groupBy(*POINT_KEY_COLUMNS)
        .agg(count_distinct("seq").alias("writes"))
        .filter("writes > 1")
    )
    return (
        deduplicate_points(writes)
        .join(write_counts, POINT_KEY_COLUMNS, "left")
        .fillna({"writes": 1})
    )


def to_long(points: DataFrame, fields: Sequence[str] = TIER_FIELDS) -> DataFrame:
    """Unpivot points to one ``(measurement, doi, ts, field, value)`` row per non-null field."""
    double_cols = (col(field).cast("double") for field in fields)
    wide_df = points.select(
        lit(MEASUREMENT).alias("measurement"), "doi", "ts", *double_cols
    )
    return wide_df.unpivot(
        ["measurement", "doi", "ts"], list(fields), "field", "value"
    ).filter("value IS NOT NULL")


def to_wide(
    long_df: DataFrame, fields: Sequence[str] = tuple(POINT_FIELDS)
) -> DataFrame:
    """Pivot a long-format export to one row per ``(doi, ts)``, keeping each field's value with the highest ``seq``."""
    field_col, seq = col("field"), col("seq")
    valid_df = long_df.filter(
        (col("measurement") == MEASUREMENT)
        & col("doi").isNotNull()
        & field_col.isin(*fields)
    )
    latest_values = (
        max_by("value", when(field_col == field, seq)).alias(field) for field in fields
    )
    return valid_df.groupBy("doi", "ts").agg(*latest_values)
