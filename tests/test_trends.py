"""Test eligibility, trend metrics, series and indicators against hand-calculated values."""

from dataclasses import replace
from datetime import timedelta

import pytest

from groundswell.operators import series, trends
from groundswell.operators.lookback import Lookback
from groundswell.settings import MONTH, TODAY
from tests.support import (
    NOW,
    ago,
    make_current_lookback,
    make_df,
    posts,
    collect_sorted_rows,
    write,
)

# Each case pairs an input series with its expected (ema, stddev, ker, kama, forecast).
INDICATOR_CASES = {
    "rising": (list(range(1, 61)), (30.5, 17.464249, 1, 59.444444, 61)),
    "flat": ([5] * 60, (5, 0, 0, 5, 5)),
    "last-minute burst": ([0] * 59 + [60], (1, 7.745967, 1, 26.666667, 6.48)),
    "alternating": ([0, 10] * 30, (5, 5.042195, 0.016949, 0.055834, 5.300635)),
}


def test_lookback_includes_start_and_excludes_run_time(spark):
    timestamps = [ago(hours=6, microseconds=1), ago(hours=6), NOW]
    lookback = make_current_lookback(
        spark, [write(seq, "a", ts) for seq, ts in enumerate(timestamps)]
    )
    assert collect_sorted_rows(lookback.rows, "ts") == [(ago(hours=6),)]


def test_trend_requires_count_above_minimum_and_non_null_metrics(spark):
    null_metric_writes = [
        row | {"bot_rating": None} for row in posts("unmeasured", [1] * 11)
    ]
    lookback = make_current_lookback(
        spark,
        posts("ten", [1] * 10) + posts("eleven", [1] * 11) + null_metric_writes,
        min_count=10,
    )
    assert collect_sorted_rows(trends.decayed_scores(lookback), "doi") == [
        ("eleven",),
        ("unmeasured",),
    ]
    assert collect_sorted_rows(
        trends.trend_table(lookback), "publication_doi", "count", "trending"
    ) == [("eleven", 11, 0.0)]


def test_scores_decay_and_mean_age_rounds_half_up_ignoring_null_lengths(spark):
    writes = [write(1, "a", ago(hours=1), 10), write(2, "a", ago(minutes=10), 20)]
    writes += [
        write(3, "b", ago(seconds=2.5), 0),
        write(4, "b", ago(seconds=99), 0, length=None),
    ]
    trends_df = trends.trend_table(make_current_lookback(spark, writes))
    assert collect_sorted_rows(trends_df, "score", "mean_age") == [
        (0, 3),
        (pytest.approx(18.850947), 2100),
    ]


def test_mean_score_averages_tier_rows_not_posts(spark):
    writes = [
        write(1, "a", ago(minutes=10), 1),
        write(2, "a", ago(minutes=9), 3),
        write(3, "a", ago(minutes=8), 5),
    ]
    lookback = Lookback.from_points(make_df(spark, "raw_points", writes), [TODAY], NOW)
    assert collect_sorted_rows(trends.engagement(lookback), "count", "mean_score") == [
        (3, 3.5)
    ]


def test_mid_window_run_keeps_latest_partial_window_and_drops_oldest(spark):
    writes = [
        write(score, "a", NOW + timedelta(minutes=minute), score)
        for score, minute in ((1, 4), (2, 7), (3, 361))
    ]
    lookback = make_current_lookback(
        spark, writes, NOW + timedelta(hours=6, minutes=3), min_count=2
    )
    assert collect_sorted_rows(series.dense_series(lookback), "scores") == [
        ([2] + [0] * 58 + [3],)
    ]


def test_flat_series_has_no_bursts_or_volatility(spark):
    dense_df = series.dense_series(
        make_current_lookback(spark, posts("a", [0.1] * 60, every_s=360))
    )
    assert series.detect_bursts(dense_df, min_z_score=0).isEmpty()
    assert set(collect_sorted_rows(series.moving_averages(dense_df, 12), "stddev")) == {
        (0.0,)
    }
    with pytest.raises(ValueError):
        series.adaptive_averages(dense_df, 60)


def test_final_running_score_equals_trend_score(spark, any_task_size):
    lookback = make_current_lookback(
        spark, posts("long", range(350)) + posts("short", [4, 2])
    )
    series_rows = collect_sorted_rows(
        series.stored_series(lookback), "doi", "position", "score", "running_score"
    )
    expected_rows = [("long", i + 1, i) for i in range(350)] + [
        ("short", 1, 4),
        ("short", 2, 2),
    ]
    assert [row[:3] for row in series_rows] == expected_rows
    final_scores = {doi: running_score for doi, _, _, running_score in series_rows}
    assert final_scores == pytest.approx(
        dict(collect_sorted_rows(trends.decayed_scores(lookback), "doi", "score"))
    )


def test_event_trends_supports_custom_event_schema(spark):
    schema = {"shop": "int", "at": "timestamp_ntz", "amount": "int", "id": "bigint"}
    timestamps = [ago(hours=hours).replace(tzinfo=None) for hours in (3, 2, 1)]
    sales = [(7, ts, 2 * i, 1) for i, ts in enumerate(timestamps)] + [
        (7, timestamps[0], 99, 0),
        (None, timestamps[0], 1, 2),
    ]
    column_mapping = {"key": "shop", "time": "at", "score": "amount", "version": "id"}
    result_df = trends.event_trends(
        make_df(spark, schema, sales),
        **column_mapping,
        horizon=replace(MONTH, min_count=2),
        as_of=NOW
    )
    assert collect_sorted_rows(
        result_df, "shop", "points", "trending_ranking", "ema", "trending"
    ) == [(7, 3, 1, 0.1, 2.0)]
