"""Tests for publishing, the end-to-end pipeline and the CLI. All names and titles are synthetic."""

import shutil
from datetime import timedelta

import pytest

from groundswell import cli
from groundswell.jobs import ingest, publish, timetable
from groundswell.jobs.compaction import compact
from groundswell.plans import kpis_sql, topics_sql
from groundswell.schemas import INPUTS, SchemaError
from groundswell.settings import COVID, CURRENTLY, HORIZONS
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import (
    HISTORY,
    KPIS,
    OUTBOX,
    REJECTED_MESSAGES,
    SNAPSHOT,
    TOPIC_TRENDS,
    Store,
)
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    make_current_lookback,
    make_df,
    posts,
    collect_sorted_rows,
    run_sql,
    save_table,
    stop,
    write,
)


def test_publish_trends_overwrites_snapshot_and_appends_history_unless_empty_or_duplicate(
    spark, store
):
    next_run_time = NOW + timedelta(minutes=3)
    for doi, as_of in (
        ("a", NOW),
        ("b", next_run_time),
        ("b", next_run_time),
        ("c", NOW + timedelta(days=7)),
    ):
        publish.publish_trends(
            store, make_current_lookback(spark, posts(doi, [1, 2]), as_of)
        )
    assert collect_sorted_rows(
        store[SNAPSHOT].read(), "publication_doi", "computed_at"
    ) == [("b", next_run_time)]
    assert collect_sorted_rows(
        store[HISTORY].read(), "publication_doi", "computed_at"
    ) == [("a", NOW), ("b", next_run_time)]


def test_read_snapshot_sorts_by_score_descending(spark, store):
    publish.publish_trends(
        store,
        make_current_lookback(
            spark, posts("a", [2]) + posts("b", [9]) + posts("c", [5])
        ),
    )
    assert [
        row.publication_doi
        for row in publish.read_snapshot(store, "currently").collect()
    ] == ["b", "c", "a"]


def test_kpi_backfill_overwrites_runs_with_same_timestamp_and_drops_expired_runs(
    spark, store
):
    for as_of in (ago(days=8), NOW, NOW):
        publish.publish_kpis(
            store,
            make_current_lookback(
                spark, [write(1, "a", as_of - timedelta(seconds=1), 99)], as_of
            ),
        )
    assert store[KPIS].read().count() == 20
    publish.backfill_kpis(
        store,
        make_df(spark, "raw_points", [write(1, "a", ago(seconds=61), 5)]),
        CURRENTLY,
        NOW,
    )
    scores_df = store[KPIS].read().filter("metric = 'score'")
    assert collect_sorted_rows(scores_df, "computed_at", "value") == [
        (ago(minutes=1), 5),
        (NOW, 5),
    ]


def test_rerun_fully_replaces_previous_output_even_when_empty(spark, store):
    for doi, as_of in (("kept", ago(days=-0.1)), ("replaced", NOW)):
        publish.publish_trends(
            store, make_current_lookback(spark, posts(doi, [1, 2]), as_of)
        )
    publish.publish_trends(store, make_current_lookback(spark, []))
    for as_of in (ago(days=1), NOW):
        publish.publish_kpis(
            store,
            make_current_lookback(
                spark, [write(1, "a", as_of - timedelta(seconds=1))], as_of
            ),
        )
    null_length_df = make_df(
        spark, "raw_points", [write(1, "a", ago(seconds=1), length=None)]
    )
    publish.backfill_kpis(store, null_length_df, CURRENTLY, NOW)
    for _ in range(2):
        assert collect_sorted_rows(store[HISTORY].read(), "publication_doi") == [
            ("kept",)
        ]
        assert (
            collect_sorted_rows(store[KPIS].read(), "computed_at", "metric = 'length'")
            == [(NOW, False)] * 9
        )
        compact(store, thorough=True)


def test_topic_members_refresh_when_mentions_change(spark, store, tmp_path):
    save_table(tmp_path, "discussion_data", [(1, "COVID-19", "entity")])
    for doi in ("a", "b"):
        save_table(tmp_path, "discussion_data_points", [(doi, 1, 1)])
        assert collect_sorted_rows(
            publish.get_topic_members(store, Inputs(spark, str(tmp_path)), [COVID])
        ) == [("COVID-19", doi)]


def test_outbox_accepts_one_publishable_digest_per_day(spark, store):
    base_df = spark.sql("SELECT 't' AS topic, 'today' AS duration, 40 AS title_limit")
    for hours, text, publishable in (
        (5, "short", False),
        (6, "first", True),
        (7, "again", True),
        (30, "next", True),
    ):
        draft_df = base_df.selectExpr(
            "*", f"'{text}' AS text", f"{publishable} AS publishable"
        )
        publish.enqueue_digests(store, draft_df, NOW + timedelta(hours=hours))
    assert collect_sorted_rows(store[OUTBOX].read(), "text") == [("first",), ("next",)]


def test_due_runs_are_sorted_by_time_then_tier():
    due_runs = timetable.get_due_runs(
        HORIZONS, ago(minutes=38, seconds=45), ago(minutes=32, seconds=45)
    )
    formatted_runs = [
        (f"{run_time:%M:%S}", horizon.name) for run_time, horizon in due_runs
    ]
    assert formatted_runs == [
        ("21:15", "currently"),
        ("21:15", "today"),
        ("24:15", "currently"),
        ("25:15", "week"),
    ]
    assert (
        len(timetable.get_due_runs(HORIZONS, ago(days=1), NOW))
        == 480 + 144 + 24 + 8 + 1
    )


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    save_table(tmp_path, "authors", [], {"id": "string"})
    save_table(
        tmp_path,
        "events",
        [],
        {**INPUTS["events"], "ts": "timestamp_ntz", "extra": "int"},
    )
    with pytest.raises(
        SchemaError,
        match="^authors.id is string, not bigint; authors has no column name$",
    ):
        Inputs(spark, str(tmp_path)).check("authors", "events")


def test_individual_cli_commands_produce_expected_published_tables(
    spark, awkward_tables, tmp_path, capsys
):
    def run_cli(*args):
        cli.main([*args, "--inputs", awkward_tables, "--store", store.root])

    store = Store(spark, str(tmp_path / "store"))
    ingest.store_writes(
        store, ingest.log_to_writes(Inputs(spark, awkward_tables)["raw_points"])
    )
    for command in ("rollup", "kpis", "trends", "correct", "digest", "expire"):
        run_cli(command, "--as-of", "2024-01-31T01:00+01:00")
    run_cli("compact")
    run_cli("show", "kpis", "--output", str(tmp_path / "kpis"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "kpis")),
        run_sql(kpis_sql.KPI_REFRESH, awkward_tables),
    )
    leaderboard = publish.read_topic_table(store).drop("computed_at", "topic").toArrow()
    assert_same_rows(leaderboard, run_sql(topics_sql.TOPIC_LEADERBOARD, awkward_tables))
    assert leaderboard["trending_ranking"].to_pylist() == sorted(
        leaderboard["trending_ranking"].to_pylist()
    )

    capsys.readouterr()
    run_cli("obsolete")
    assert f"{store.root}/raw_tier/" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="decade"):
        run_cli("trends", "--horizon", "decade")


def test_cli_query_prints_results(spark, awkward_tables, capsys):
    cli.main(["query", "top_entities", "--inputs", awkward_tables])
    assert "entity_rank" in capsys.readouterr().out
