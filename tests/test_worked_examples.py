"""Report tests on small synthetic tables with hand-calculated expected values.

In the ``chart`` fixture, each publication has one post every 20 minutes, and only the latest has a non-zero score.
``a`` and ``b`` tie. ``edge`` has a tier row count equal to the eligibility threshold, one short of qualifying.
"""

from datetime import date
from itertools import product
from math import exp, sqrt

import pytest
from pytest import approx

from groundswell.plans import charts, kpis, series, streams, topics
from groundswell.settings import CURRENTLY, WEEK
from tests.awkward import save_settings
from tests.support import (
    NOW,
    ago,
    make_event_json,
    collect_sorted_rows,
    save_table,
    write,
)

# DOI -> (post count, hours since the latest post's 20-minute window ended, latest post's score).
LEADERBOARD_INPUTS = {
    "a": (31, 1, 10),
    "b": (31, 1, 10),
    "old": (31, 30, 20),
    "gone": (31, 170, 90),
    "edge": (30, 1, 99),
}
A, OLD = (
    score * exp(WEEK.decay_per_s * hours * 3600)
    for _, hours, score in (LEADERBOARD_INPUTS["a"], LEADERBOARD_INPUTS["old"])
)


def tables(input_dir, **rows_by_table):
    save_settings(input_dir)
    for table_name, rows in rows_by_table.items():
        save_table(input_dir, table_name, rows)
    return str(input_dir)


@pytest.fixture(scope="module")
def chart(tmp_path_factory):
    posts = [
        (doi, ago(hours=hours, minutes=10 + 20 * step), 0 if step else score)
        for doi, (count, hours, score) in (
            LEADERBOARD_INPUTS | {None: (31, 1, 50)}
        ).items()
        for step in range(count)
    ]
    return tables(
        tmp_path_factory.mktemp("chart"),
        raw_points=[
            write(seq, *post, length=None if post[0] == "b" else 140)
            for seq, post in enumerate(posts)
        ],
        publications=[
            ("a", date(2020, 12, 31), 2021, 1, ""),
            ("b", None, 2020, 1, None),
            ("old", None, None, 1, "t"),
        ],
        discussion_data=[
            (1, "COVID-19", "entity"),
            (2, "flu", "entity"),
            (3, None, "entity"),
            (4, "mask", "word"),
        ],
        discussion_data_points=[
            *product("ab", (1, 2, 3, 4), [1]),
            ("old", 1, None),
            ("x", 9, 1),
        ],
        authors=[(1, "Ada Example"), (2, None), (3, "Ada Example")],
        publication_authors=[
            ("b", 1),
            ("b", 1),
            ("b", 2),
            ("old", 3),
            ("a", 9),
            ("edge", 3),
        ],
    )


def test_rank_movers(spark, chart):
    gone_prev_score = 90 * exp(WEEK.decay_per_s * 146 * 3600)
    old_prev_score = 20 * exp(WEEK.decay_per_s * 6 * 3600)
    assert collect_sorted_rows(charts.rank_movers(spark, chart)) == [
        ("a", None, approx(A), None, 2, None, "entered"),
        ("b", None, approx(A), None, 2, None, "entered"),
        ("gone", approx(gone_prev_score), None, 2, None, None, "left"),
        ("old", approx(old_prev_score), approx(OLD), 1, 1, 0, "same"),
    ]


def test_trend_lifecycle(spark, chart):
    assert collect_sorted_rows(charts.trend_lifecycle(spark, chart)) == [
        ("a", NOW, NOW, 1, 1, 1, 2, approx(A), NOW),
        ("b", NOW, NOW, 1, 1, 1, 2, approx(A), NOW),
        (
            "gone",
            ago(days=7),
            ago(days=1),
            7,
            1,
            7,
            1,
            approx(90 * exp(WEEK.decay_per_s * 7200)),
            ago(days=7),
        ),
        (
            "old",
            ago(days=1),
            NOW,
            2,
            1,
            2,
            1,
            approx(20 * exp(WEEK.decay_per_s * 21600)),
            ago(days=1),
        ),
    ]


def test_horizon_rank_matrix(spark, chart):
    # a, b and edge each have 15 posts in the last six hours.
    tied_values = (2, 1, 2, None, None, 3)
    expected = [
        ("a", *tied_values),
        ("b", *tied_values),
        ("edge", 1, *[None] * 4, 1),
        ("old", None, None, 1, None, None, 1),
    ]
    assert collect_sorted_rows(charts.horizon_rank_matrix(spark, chart)) == expected


def test_decay_rate_comparison(spark, chart):
    recent_score = approx(10 * exp(-0.09))
    old_score = approx(20 * exp(-2.7))
    comparison_df = (
        charts.decay_rate_comparison(spark, chart)
        .filter("rate_of = 'today'")
        .drop("rate_of")
    )
    assert collect_sorted_rows(comparison_df) == [
        ("a", recent_score, 1, 1),
        ("b", recent_score, 1, 1),
        ("old", old_score, 3, -2),
    ]


def test_eligibility_threshold_curve(spark, chart):
    curve_df = charts.eligibility_threshold_curve(spark, chart).filter(
        "horizon = 'week' AND threshold BETWEEN 20 AND 50"
    )
    assert collect_sorted_rows(curve_df.drop("horizon")) == [
        (20, 4, 123, 123, 1),
        (30, 3, 93, 93, 93 / 123),
        (50, 0, 0, 0, 0),
    ]


def test_entity_and_author_rankings(spark, chart):
    tied_values = (2, approx(2 * A), "a", 1)
    assert collect_sorted_rows(charts.entity_trend_ranking(spark, chart)) == [
        ("COVID-19", *tied_values),
        ("flu", *tied_values),
    ]
    assert collect_sorted_rows(charts.author_trend_ranking(spark, chart)) == [
        (1, "Ada Example", 1, approx(A), approx(A / 2), 2),
        (2, None, 1, approx(A), approx(A / 2), 2),
        (3, "Ada Example", 1, approx(OLD), approx(OLD), 1),
    ]


def test_topic_kpis(spark, chart):
    expected_metrics = {
        "count": 30,
        "score": 20,
        "followers": 30 * 120,
        "pub_count": 2,
        "length": 140,
        "bot_rating": 1,
    }
    expected_metrics |= {
        "contains_abstract_raw": 0.25,
        "sentiment_raw": -0.5,
        "questions": 1,
        "exclamations": 0,
    }
    assert collect_sorted_rows(kpis.topic_kpis(spark, chart)) == [
        ("COVID-19", *metric) for metric in sorted(expected_metrics.items())
    ]


def test_topic_score_series(spark, chart):
    daily_scores_df = topics.topic_score_series(spark, chart).filter(
        "topic = 'COVID-19' AND post_date >= '2024-01-28'"
    )
    assert collect_sorted_rows(daily_scores_df.drop("topic")) == [
        (date(2024, 1, 28), 0, 0, 0, None),
        (date(2024, 1, 29), 0, 0, 0, 0),
        (date(2024, 1, 30), 20, 62, 2, 20 / 119),
    ]


def test_moving_average_after_a_single_score(spark, chart):
    # The latest window started 72 minutes ago, so a timestamp from 30 hours ago falls 11 windows earlier.
    result_df = (
        series.moving_average_series(spark, chart)
        .filter("doi = 'old' AND position BETWEEN 48 AND 50")
        .drop("doi")
    )
    expected_stddev = approx(20 / sqrt(12))
    assert collect_sorted_rows(result_df) == [
        (48, 0, 0, 0),
        (49, 20, approx(40 / 13), expected_stddev),
        (50, 0, approx(440 / 169), expected_stddev),
    ]


def test_adaptive_average_after_a_single_score(spark, chart):
    result_df = (
        series.adaptive_average_series(spark, chart)
        .filter("doi = 'a' AND position BETWEEN 57 AND 59")
        .drop("doi")
    )
    decayed_avg = approx(40 / 9 * (1 - (2 / 31) ** 2))
    assert collect_sorted_rows(result_df) == [
        (57, 0, 0, 0),
        (58, 10, 1, approx(40 / 9)),
        (59, 0, 0, decayed_avg),
    ]


def test_ingest_health(spark, tmp_path):
    valid_message = (1, ago(minutes=10), make_event_json("a", "2024-01-30T23:00:00Z"))
    messages = [
        valid_message,
        valid_message,
        (2, ago(seconds=0.5), valid_message[2]),
        (3, ago(minutes=5), "{"),
        (4, NOW, None),
    ]
    health_df = streams.ingest_health_stream(
        spark, tables(tmp_path, discussion_messages=messages)
    )
    assert collect_sorted_rows(health_df) == [
        (ago(minutes=10), 4, 3, 1, 1, 3599.5),
        (NOW, 1, 1, 1, 0, None),
    ]


def test_eligibility_alerts(spark, tmp_path):
    first_post_times = {
        "a": ago(hours=6, seconds=-1),
        "too spread": ago(hours=6),
        None: ago(hours=1),
    }
    posts = [(doi, posted_at, 100) for doi, posted_at in first_post_times.items()] + [
        ("a", NOW, 7)
    ]
    posts += [
        (doi, ago(minutes=step), 0 if step else 3)
        for doi in first_post_times
        for step in range(10)
    ]
    input_dir = tables(
        tmp_path, raw_points=[write(seq, *post) for seq, post in enumerate(posts)]
    )
    expected_score = approx(3 + 100 * exp(CURRENTLY.decay_per_s * 21599))
    assert collect_sorted_rows(streams.eligibility_alert_stream(spark, input_dir)) == [
        ("a", NOW, first_post_times["a"], expected_score)
    ]
