"""Tests for point deduplication, long/wide conversion, and rollups."""

import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, var_pop
from groundswell.operators.points import compact, deduplicate_points, to_long, to_wide
from groundswell.operators.rollup import cascade, downsample, tier_aggregates
from groundswell.settings import HORIZONS, TODAY, WEEK, get_tiers
from groundswell.timeline import ALL_TIME, TimeRange
from tests.awkward import generate_edge_case_writes
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    write,
)


def after(minutes, seconds=0):
    return NOW + timedelta(minutes=minutes, seconds=seconds)


def test_latest_write_overwrites_all_fields(spark):
    latest_write = write(2, "a", NOW, 7, followers=None)
    writes_df = make_df(
        spark,
        "raw_points",
        [
            latest_write,
            write(1, "a", NOW, 5),
            latest_write,
            write(3, "A", NOW),
            write(4, None, NOW),
        ],
    )
    assert collect_sorted_rows(
        compact(writes_df), "doi", "score", "followers", "count", "writes"
    ) == [
        ("A", 1.0, 120, 1, 1),
        ("a", 7.0, None, 1, 2),
    ]


def test_long_to_wide_round_trip_preserves_points(spark):
    points_df = deduplicate_points(
        make_df(spark, "raw_points", generate_edge_case_writes(200))
    )
    long_df = to_long(points_df, ["score", "length"]).withColumn("seq", lit(1))
    expected_df = points_df.select("doi", "ts", "score", col("length").cast("double"))
    assert_same_rows(to_wide(long_df, ["score", "length"]), expected_df)


def test_tiers_use_window_end_timestamps_and_mean_of_means(spark):
    times_scores_lengths = [
        (after(0), 1, 10),
        (after(1, 59), 3, 30),
        (after(2), 5, 50),
        (after(19, 30), 9, None),
    ]
    writes = [
        write(seq, "a", ts, score, length=length)
        for seq, (ts, score, length) in enumerate(times_scores_lengths)
    ]
    tiers_df = cascade(
        make_df(spark, "raw_points", writes),
        {TODAY.tier: ALL_TIME, WEEK.tier: ALL_TIME},
    )
    assert collect_sorted_rows(tiers_df, "tier", "ts", "score", "length", "count") == [
        ("today", after(2), 4, 20, 2),
        ("today", after(4), 5, 50, 1),
        ("today", after(20), 9, None, 1),
        ("week", after(20), 9, 35, 3),
        ("week", after(40), 9, None, 1),
    ]


def test_direct_sums_match_cascaded_sums(spark):
    points_df = deduplicate_points(
        make_df(spark, "raw_points", generate_edge_case_writes(500))
    )
    tier_ranges = {
        tier: TimeRange.last(9 * tier.grain_s + 7, ago(seconds=1))
        for tier in get_tiers(HORIZONS)[1:]
    }
    direct_df = cascade(points_df, tier_ranges, tier_aggregates("score", "followers"))
    assert_same_rows(
        direct_df, cascade(points_df, tier_ranges).select(direct_df.columns)
    )


def test_sums_of_large_counts_do_not_overflow(spark):
    writes = [write(seq, "a", after(0, seq), followers=2**63 - 1) for seq in range(3)]
    assert collect_sorted_rows(
        downsample(make_df(spark, "raw_points", writes), 60), "followers"
    ) == [(3 * 2.0**63,)]


def test_downsample_supports_per_field_aggregates(spark, any_task_size):
    lengths = [None if i % 10 == 0 else i * i % 37 for i in range(400)]
    busy_writes = [
        write(i, "busy", after(0, i), i, length=length, questions=None)
        for i, length in enumerate(lengths)
    ]
    quiet_writes = [
        write(1, "quiet", after(1), 2, length=1),
        write(2, "quiet", after(2), 4, length=4, bot_rating=None),
    ]
    aggregates = {
        "length": "median",
        "questions": "median",
        "bot_rating": "last",
        "followers": "count",
        "score": var_pop,
    }
    assert collect_sorted_rows(
        downsample(
            make_df(spark, "raw_points", busy_writes + quiet_writes), 3600, aggregates
        ).drop("ts")
    ) == [
        (
            "busy",
            statistics.median(n for n in lengths if n is not None),
            None,
            1.0,
            400,
            pytest.approx(13333.25),
        ),
        ("quiet", 2.5, 1.0, 1.0, 2, 1.0),
    ]


def test_downsample_rejects_unknown_aggregate(spark):
    with pytest.raises(ValueError, match="mode"):
        downsample(make_df(spark, "raw_points", []), 60, {"score": "mode"})
