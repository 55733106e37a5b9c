"""Test that streaming results are independent of arrival order, batch boundaries, failures and restarts."""

import itertools
import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count_distinct

from groundswell import cli
from groundswell.jobs.tiers import backfill, build, full_time_ranges
from groundswell.operators.points import deduplicate_points
from groundswell.operators.rollup import downsample
from groundswell.plans import streams, streams_sql
from groundswell.runtime import LASTING_PARTITIONS_SETTING, session_setting
from groundswell.schemas import INPUTS
from groundswell.settings import CURRENTLY, TODAY
from groundswell.sources.inputs import Inputs
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import (
    HISTORY,
    KPIS,
    OUTBOX,
    RAW_TIER,
    ROLLED_TIERS,
    QUARANTINED_WRITES,
    TOPIC_CHART,
    TOPIC_MEMBERS,
    TOPIC_TRENDS,
    Store,
)
from groundswell.sources.streams import MicroBatch, read_parquet_stream
from groundswell.streaming import alerts, health, live, refresh, scores, tiers
from groundswell.streaming.batches import BatchJob, StatefulJob, get_refresh_time, start
from tests.awkward import save_settings
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    make_event_json,
    make_df,
    posts,
    collect_sorted_rows,
    run_sql,
    save_table,
    stop,
    write,
)


class StreamCase(NamedTuple):
    source: str
    job: BatchJob | StatefulJob
    result: TableSpec


# Keyed by the name of the SQL query in streams_sql that produces the expected final result.
CASES = {
    "WORKER_STREAM": StreamCase(
        "discussion_messages", refresh.update_leaderboard, TOPIC_CHART
    ),
    "KPI_STREAM": StreamCase("raw_points", refresh.update_kpis, KPIS),
    "TIERS_STREAM": StreamCase("raw_points", tiers.update_tiers, ROLLED_TIERS),
    "TREND_STREAM": StreamCase("raw_points", refresh.update_current_trends, HISTORY),
    "INGEST_STREAM": StreamCase("discussion_messages", tiers.ingest_messages, RAW_TIER),
    "INGEST_HEALTH_STREAM": StreamCase(
        "discussion_messages", health.update_health, health.INGEST_HEALTH
    ),
    "ROLLUP_STREAM": StreamCase("raw_points", tiers.close_windows, ROLLED_TIERS),
    "DECAYED_SCORE_STREAM": StreamCase(
        "raw_points",
        scores.build_running_scores_job(TODAY.decay_per_s),
        scores.ERA_SCORES,
    ),
    "ELIGIBILITY_ALERT_STREAM": StreamCase(
        "raw_points", alerts.build_alerts_job(CURRENTLY), alerts.ALERTS
    ),
}


def run_shuffled(spark, tables, folder, case):
    """Stream a shuffled table in three micro-batches. The second fails after writing its output and is replayed."""
    store = Store(spark, str(folder / "store"))
    call_counter = itertools.count()
    if case.result is RAW_TIER:
        backfill(
            store,
            Inputs(spark, tables)["raw_points"],
            full_time_ranges([store.raw_tier]),
        )
    if case.result is TOPIC_CHART:
        build(store, Inputs(spark, tables)["raw_points"])
        case = case._replace(job=partial(case.job, inputs=Inputs(spark, tables)))

    is_stateful = isinstance(case.job, StatefulJob)

    def flaky_process_batch(store, batch):
        (case.job.publish if is_stateful else case.job)(store, batch)
        if next(call_counter) == 1:
            raise InterruptedError

    def run_stream():
        stream_df = read_parquet_stream(spark, str(folder / "inbox"), case.source)
        job = (
            case.job._replace(publish=flaky_process_batch)
            if is_stateful
            else flaky_process_batch
        )
        start(
            stream_df, Store(spark, store.root), job, str(folder / "restart")
        ).awaitTermination()

    rows = pq.read_table(f"{tables}/{case.source}.parquet").to_pylist()
    random.Random(9).shuffle(rows)
    (folder / "inbox").mkdir()
    for batch_index in range(3):
        save_table(
            folder / "inbox",
            f"part-{batch_index}",
            rows[batch_index::3],
            INPUTS[case.source],
        )
        if batch_index == 1:
            pytest.raises(StreamingQueryException, run_stream)
        else:
            run_stream()
    assert next(call_counter) == 4
    return store


@pytest.fixture(scope="module")
def stores(spark, awkward_tables, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=6) as pool:
        submit_case = partial(pool.submit, run_shuffled, spark, awkward_tables)
        return {
            name: submit_case(tmp_path_factory.mktemp(name), case)
            for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_out_of_order_stream_with_replay_matches_reference_sql(
    stores, awkward_tables, name
):
    store = stores[name].result()
    expected = run_sql(getattr(streams_sql, name), awkward_tables)
    actual_df = store[CASES[name].result].read()
    if CASES[name].result is scores.ERA_SCORES:
        actual_df = scores.read_running_scores(store, TODAY.decay_per_s)
    if "computed_at" in actual_df.columns:
        actual_df = actual_df.filter(col("computed_at") == get_refresh_time(store))
    assert expected.num_rows
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_late_writes_are_quarantined_once(stores, awkward_tables):
    late_writes_sql = f"SELECT DISTINCT seq FROM raw_points WHERE doi IS NOT NULL AND written_at >= {streams_sql.DEADLINE}"
    quarantined_df = (
        stores["ROLLUP_STREAM"]
        .result()[QUARANTINED_WRITES]
        .read()
        .filter("reason = 'late'")
    )
    assert_same_rows(
        quarantined_df.select("seq"), run_sql(late_writes_sql, awkward_tables)
    )


def test_topic_members_are_computed_once_across_batches(stores):
    assert stores["WORKER_STREAM"].result()[TOPIC_MEMBERS].pointer.revision == 1


@pytest.fixture
def small_state(spark):
    with session_setting(spark, LASTING_PARTITIONS_SETTING, "2"):
        yield


@pytest.fixture
def deliver(spark, store, tmp_path, small_state):
    """Provide a function that adds a file to the write log, resumes a job and returns per-batch state metrics."""
    (tmp_path / "inbox").mkdir()
    file_ids = itertools.count()

    def append_and_resume(job, writes):
        save_table(
            tmp_path / "inbox", str(next(file_ids)), writes, INPUTS["raw_points"]
        )
        query = start(
            read_parquet_stream(spark, f"{tmp_path}/inbox", "raw_points"),
            store,
            job,
            f"{tmp_path}/restart",
        )
        query.awaitTermination()
        return [progress.stateOperators for progress in query.recentProgress]

    return append_and_resume


@pytest.mark.parametrize("name", ["DECAYED_SCORE_STREAM", "ELIGIBILITY_ALERT_STREAM"])
def test_single_publication_batch_updates_only_its_state_and_writes_one_row(
    store, deliver, name
):
    _, job, table = CASES[name]
    deliver(
        job,
        [write(seq, f"d{seq % 100}", ago(minutes=seq // 100)) for seq in range(1200)],
    )
    (operators,) = deliver(job, [write(5000, "d7", ago(hours=1))])
    assert all(op.numRowsUpdated == 1 and op.numRowsTotal >= 100 for op in operators)
    assert collect_sorted_rows(store[table].written_after(1).rows, "doi") == [("d7",)]


def test_alert_prefilter_keeps_only_points_up_to_first_alert():
    timestamps = np.random.default_rng(0).permutation(100_000)
    selected_indices, is_eligible = alerts.find_points_until_first_alert(
        timestamps % 2, timestamps, timestamps, CURRENTLY
    )
    assert timestamps[selected_indices].tolist() == [*range(0, 22, 2), *range(1, 22, 2)]
    assert np.flatnonzero(is_eligible).tolist() == [10, 21]


def test_idle_state_times_out_without_duplicate_alert(store, deliver):
    job = alerts.build_alerts_job(CURRENTLY, idle_s=0)
    deliver(
        job,
        [row | {"ts": row["ts"] - timedelta(days=1)} for row in posts("a", [1] * 11)],
    )
    batch_metrics = deliver(job, posts("b", [1]))
    assert sum(op.numRowsRemoved for (op,) in batch_metrics) == 1
    deliver(job, posts("a", [1] * 11))
    assert collect_sorted_rows(store[alerts.ALERTS].read(), "doi", "alert_ts") == [
        ("a", ago(days=1, seconds=1))
    ]


def test_refresh_with_same_timestamp_fully_overwrites_previous_result(spark, tmp_path):
    initial_writes = [
        row | {"written_at": NOW + timedelta(seconds=0.1)}
        for row in posts("a", [5] * 11)
    ]
    overrides = {
        "written_at": NOW + timedelta(seconds=0.6),
        "score": 7.0,
        "length": None,
    }
    save_settings(tmp_path)
    save_table(
        tmp_path,
        "raw_points",
        initial_writes
        + [row | overrides | {"seq": row["seq"] + 11} for row in initial_writes],
    )
    kpis = dict(
        collect_sorted_rows(
            streams.kpi_stream(spark, str(tmp_path)).filter("horizon = 'currently'"),
            "metric",
            "value",
        )
    )
    assert kpis["score"] == 77 and len(kpis) == 9 and "length" not in kpis
    assert streams.trend_stream(spark, str(tmp_path)).isEmpty()


def test_bounded_state_quarantines_writes_too_old_to_deduplicate(store, deliver):
    job = scores.build_running_scores_job(TODAY.decay_per_s, remember_s=3600)
    for seq, written_at in [(1, ago(days=3)), (5, NOW), (5, NOW), (1, ago(days=3))]:
        *_, operators = deliver(job, [write(seq, "a", NOW, written_at=written_at)])
    assert collect_sorted_rows(
        scores.read_running_scores(store, TODAY.decay_per_s), "writes"
    ) == [(2,)]
    assert [op.numRowsTotal for op in operators[:2]] == [1, 1]
    assert collect_sorted_rows(store[QUARANTINED_WRITES].read(), "seq", "reason") == [
        (1, "too_old")
    ]


def test_receipt_expiry_preserves_metrics_of_old_windows(spark, store):
    for batch_id, offset, arrival_time in [
        (0, 1, ago(days=3)),
        (1, 5, NOW),
        (1, 5, NOW),
        (2, 1, ago(days=3)),
    ]:
        messages_df = make_df(
            spark, "discussion_messages", [(offset, arrival_time, make_event_json())]
        )
        health.update_health(
            store, MicroBatch(messages_df, str(batch_id)), remember_s=3600
        )
    assert collect_sorted_rows(store[health.INGEST_HEALTH].read(), "deliveries") == [
        (1,),
        (1,),
    ]
    assert [
        store[table].read().count() for table in (health.RECEIPTS, health.LATE_RECEIPTS)
    ] == [1, 1]


def test_failed_publish_and_redelivery_do_not_double_count_scores(store, deliver):
    job = scores.build_running_scores_job(TODAY.decay_per_s)
    writes = [write(1, "a", ago(days=4000), 7), write(2, "a", NOW, 3)]
    with pytest.raises(StreamingQueryException):
        deliver(job._replace(publish=stop), writes)
    deliver(job, writes)
    assert collect_sorted_rows(
        scores.read_running_scores(store, TODAY.decay_per_s)
    ) == [("a", 2, NOW, pytest.approx(3))]


def test_watermarked_windows_are_emitted_once_despite_batch_replay(
    spark, store, tmp_path, small_state, monkeypatch
):
    def run_stream():
        stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), "raw_points")
        start(
            stream_df, store, live.build_live_windows_job(), str(tmp_path / "restart")
        ).awaitTermination()

    def append_then_fail(rows, batch):
        if not original_append(rows, batch).rows.isEmpty():
            raise InterruptedError

    same_key_writes = [
        write(2, "a", ago(minutes=10), 7),
        write(1, "a", ago(minutes=10), 5),
    ]
    early_and_late_writes = [
        write(3, "a", ago(days=-1), written_at=NOW),
        write(4, "a", ago(minutes=9), written_at=NOW),
    ]
    (tmp_path / "inbox").mkdir()
    save_table(
        tmp_path / "inbox",
        "raw_points",
        [*same_key_writes, *early_and_late_writes, write(5, "a", ago(minutes=3))],
    )
    original_append = store[live.LIVE_WINDOWS].append
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store[live.LIVE_WINDOWS], "append", append_then_fail)
        run_stream()
    run_stream()
    assert collect_sorted_rows(
        store[live.LIVE_WINDOWS].read(), "ts", "score", "count"
    ) == [(ago(minutes=8), 7, 1)]
    assert collect_sorted_rows(store[QUARANTINED_WRITES].read(), "seq", "reason") == [
        (3, "early"),
        (4, "late"),
    ]


@pytest.mark.parametrize("restarts", [True, False])
def test_watermarked_stream_aggregates_or_quarantines_every_write(
    spark, store, tmp_path, small_state, restarts
):
    (tmp_path / "inbox").mkdir()
    dropped_count = 0
    for seq, minutes in enumerate([20, 50, 24, 23.5, -60]):
        save_table(
            tmp_path / "inbox",
            str(seq),
            [write(seq, "a", ago(minutes=minutes), 2**seq)],
            INPUTS["raw_points"],
        )
        os.utime(tmp_path / "inbox" / f"{seq}.parquet", (NOW.timestamp() + seq,) * 2)
        if restarts or minutes < 0:
            stream_df = read_parquet_stream(
                spark, str(tmp_path / "inbox"), "raw_points", max_batch_bytes=1
            )
            query = start(
                stream_df,
                store,
                live.build_live_windows_job(),
                str(tmp_path / "restart"),
            )
            query.awaitTermination()
            dropped_count += sum(
                max(op.numRowsDroppedByWatermark for op in progress.stateOperators)
                for progress in query.recentProgress
            )
    aggregated_score, quarantined_score = (
        collect_sorted_rows(store[table].read(), "sum(score)")[0][0]
        for table in (live.LIVE_WINDOWS, QUARANTINED_WRITES)
    )
    assert (
        quarantined_score
        and aggregated_score + quarantined_score == 0b1111
        and not int(aggregated_score) & int(quarantined_score)
    )
    assert dropped_count == int(quarantined_score).bit_count()


def test_backlog_updates_few_state_keys_and_retains_only_open_window(
    spark, store, deliver
):
    backlog = [
        write(seq, f"d{seq % 50}", ago(minutes=10, seconds=7 * seq), seq)
        for seq in range(3000)
    ]
    backlog += [
        row | {"seq": row["seq"] + 3000, "length": None, "followers": None}
        for row in backlog[::9]
    ] * 2
    batch_metrics = deliver(
        live.build_live_windows_job(), [*backlog, write(9000, "open", NOW)]
    )
    assert (
        sum(op.numRowsUpdated for operators in batch_metrics for op in operators)
        < len(backlog) / 10
    )
    assert sum(op.numRowsTotal for op in batch_metrics[-1]) == 1
    expected_df = downsample(
        deduplicate_points(make_df(spark, "raw_points", backlog)), TODAY.tier.grain_s
    )
    assert_same_rows(store[live.LIVE_WINDOWS].read(), expected_df)


def test_window_closes_exactly_when_watermark_reaches_window_end(store, deliver):
    job = live.build_live_windows_job()
    deliver(
        job,
        [
            write(2, "a", ago(minutes=4, microseconds=1), 5),
            write(3, "b", ago(milliseconds=1)),
        ],
    )
    assert store[live.LIVE_WINDOWS].read().isEmpty()
    deliver(job, [write(1, "a", ago(minutes=4, microseconds=1), 7), write(4, "b", NOW)])
    assert collect_sorted_rows(
        store[live.LIVE_WINDOWS].read(), "doi", "ts", "score", "count"
    ) == [("a", ago(minutes=4), 5, 1)]


def test_running_stream_splits_backlog_into_batches_and_discovers_new_files(
    spark, store, tmp_path
):
    def add_input_file(seq):
        save_table(tmp_path, "raw_points", [write(seq, "a", NOW)])
        (tmp_path / "raw_points.parquet").rename(tmp_path / "inbox" / f"{seq}.parquet")

    (tmp_path / "inbox").mkdir()
    for seq in (1, 2):
        add_input_file(seq)
    batch_sizes = {}
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), "raw_points", max_batch_bytes=1
    )
    query = start(
        stream_df,
        store,
        lambda _, batch: batch_sizes.update({batch.name: batch.rows.count()}),
        f"{tmp_path}/r",
        1,
    )
    query.processAllAvailable()
    add_input_file(3)
    query.processAllAvailable()
    query.stop()
    assert list(batch_sizes.values()) == [1, 1, 1]


def test_full_worker_refreshes_due_horizons_queues_one_digest_and_expires_rows(
    spark, awkward_tables, tmp_path
):
    start_time = NOW + timedelta(hours=6)
    store = Store(spark, f"{tmp_path}/store")
    (tmp_path / "inbox").mkdir()
    for minute in (0, 3):
        arrival_time = start_time + timedelta(minutes=minute)
        message = (
            minute,
            arrival_time,
            make_event_json("busy", arrival_time.isoformat()),
        )
        save_table(
            tmp_path / "inbox",
            f"part-{minute}",
            [message],
            INPUTS["discussion_messages"],
        )
        path_args = [
            "--inputs",
            awkward_tables,
            "--store",
            store.root,
            "--restart",
            f"{tmp_path}/restart",
        ]
        cli.main(["stream", f"{tmp_path}/inbox", *path_args])

    assert get_refresh_time(store) == start_time + timedelta(minutes=3, seconds=1)
    refresh_counts_df = (
        store[KPIS].read().groupBy("horizon").agg(count_distinct("computed_at"))
    )
    assert dict(collect_sorted_rows(refresh_counts_df)) == {
        "currently": 2,
        "today": 2,
        "week": 1,
        "month": 1,
        "year": 1,
    }
    ((min_ts, max_ts),) = collect_sorted_rows(
        store[RAW_TIER].read(), "min(ts)", "max(ts)"
    )
    assert min_ts == start_time - timedelta(hours=7) and max_ts >= start_time
    assert (
        store[OUTBOX].read().count() == 1 and not store[TOPIC_TRENDS].read().isEmpty()
    )
