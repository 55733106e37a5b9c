"""Tests that rollups hash-aggregate only the windows of hot-key publications and shuffle all other points once."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from groundswell.jobs import tiers
from groundswell.jobs.compaction import compact
from groundswell.jobs.timetable import run_schedule
from groundswell.operators import skew
from groundswell.operators.lookback import Lookback
from groundswell.operators.rollup import TIER_AGGREGATES, revise_cascade
from groundswell.plans import tiers as tier_plans
from groundswell.plans import tiers_sql
from groundswell.plans.common import deliver_writes
from groundswell.plans.topics import topic_leaderboard
from groundswell.runtime import session_setting
from groundswell.sources.inputs import Inputs
from groundswell.sources.layout import Layout
from groundswell.sources.store import ROLLED_TIERS
from groundswell.sources.streams import MicroBatch, replay_log
from groundswell.streaming.tiers import update_tiers
from groundswell.timeline import ALL_TIME
from tests.awkward import write_edge_case_tables
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    get_executed_plan,
    list_files_recursive,
    collect_sorted_rows,
    run_sql,
    save_table,
    write,
)
from tests.test_task_sizes import ROLLUP_TIERS, downsample_tiers_sequentially

QUIET_DOI_COUNT = 1000


def sum_operator_metric(df, operator, metric):
    """Execute a DataFrame and sum a metric across all physical operators of the given type."""

    def sum_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node_type == operator else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def get_compression_codecs(folder):
    footers = [
        pq.read_metadata(path)
        for path in list_files_recursive(folder)
        if path.endswith(".parquet")
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


@pytest.fixture
def tables(tmp_path):
    """Write skewed input tables: one hot-key publication and many with a single post on each of two days."""
    (folder := tmp_path / "tables").mkdir()
    write_edge_case_tables(folder)
    points = [
        (f"quiet/{i}", ago(days=days, seconds=i))
        for i in range(QUIET_DOI_COUNT)
        for days in (1, 5)
    ]
    points += [
        ("busy", ago(days=days, seconds=i)) for i in range(300) for days in (1, 5)
    ]
    save_table(
        folder,
        "raw_points",
        [write(seq, *point, score=seq % 7) for seq, point in enumerate(points)],
    )
    return str(folder)


@pytest.fixture
def hashed(monkeypatch):
    """Capture the total HashAggregateExec output row count for each write of rolled-up tiers."""
    row_counts, original_write = [], Layout.write

    def write_spy(layout, folder, df, revision):
        if "tier" in df.columns:
            row_counts.append(
                sum_operator_metric(df, "HashAggregateExec", "numOutputRows")
            )
        original_write(layout, folder, df, revision)

    monkeypatch.setattr(Layout, "write", write_spy)
    return row_counts


def test_hot_key_predicate_matches_all_hot_keys_with_few_false_positives(spark):
    doi_expr = "CASE WHEN id = 1 THEN NULL WHEN id % 25 = 0 THEN 'spread' WHEN id > 9600 THEN 'last' ELSE string(id) END"
    df = spark.range(10_000, numPartitions=5).selectExpr(f"{doi_expr} AS doi")
    matched_keys = {
        doi
        for (doi,) in collect_sorted_rows(
            df.filter(skew.build_hot_key_predicate(df, "doi"))
        )
    }
    assert {None, "spread", "last"} <= matched_keys and len(matched_keys) < 40
    assert collect_sorted_rows(
        df.filter(skew.build_hot_key_predicate(df.filter("false"), "doi"))
    ) == [(None,)]


@pytest.mark.parametrize("crowded", ["false", "hash(doi) % 2 = 0"])
def test_tiers_are_independent_of_hot_key_selection(spark, awkward_tables, crowded):
    points_df = (
        Inputs(spark, awkward_tables)
        .points()
        .withColumn("is_new", lit(True))
        .localCheckpoint()
    )
    expected_df = (
        downsample_tiers_sequentially(points_df)
        .select("tier", "doi", "ts", *TIER_AGGREGATES)
        .localCheckpoint()
    )
    stale_df = expected_df.withColumns({"score": lit(-1.0), "revision": lit(1)})
    assert_same_rows(
        revise_cascade(
            points_df,
            stale_df,
            dict.fromkeys(ROLLUP_TIERS, col("is_new")),
            expr(crowded),
        ),
        expected_df,
    )


def test_catch_up_hash_aggregates_few_windows(spark, tables, hashed):
    assert_same_rows(
        tier_plans.rollup_catch_up(spark, tables),
        run_sql(tiers_sql.ROLLUP_CATCH_UP, tables),
    )
    assert len(hashed) == 2 and 0 < min(hashed) and max(hashed) < QUIET_DOI_COUNT / 2


def test_scheduled_run_reads_zstd_input_and_hash_aggregates_few_windows(
    spark, tables, tmp_path, hashed
):
    landing_dir = str(tmp_path / "inbox")
    deliver_writes(Inputs(spark, tables), landing_dir, ALL_TIME)
    assert get_compression_codecs(landing_dir) == {"ZSTD"}
    inputs = Inputs(spark, tables, paths={"raw_points": landing_dir})
    run_schedule(
        inputs, str(tmp_path / "store"), ago(minutes=4), NOW, [], ["log", "rollup"]
    )
    assert len(hashed) == 1 and 0 < hashed[0] < QUIET_DOI_COUNT / 2


def test_full_build_hash_aggregates_few_windows_and_keeps_zstd_after_expiry(
    spark, tables, store, hashed
):
    tiers.build(store, Inputs(spark, tables)["raw_points"])
    assert len(hashed) == 1 and 0 < hashed[0] < QUIET_DOI_COUNT / 2
    tiers.expire(store, NOW)
    compact(store, thorough=True)
    assert get_compression_codecs(store.root) == {"ZSTD"}


def test_incremental_batch_rolls_up_join_output_without_reshuffling(
    spark, tables, store, monkeypatch
):
    inputs, plans = Inputs(spark, tables), []

    def revise_cascade_spy(*args):
        plans.append(get_executed_plan(df := revise_cascade(*args)))
        return df

    update_tiers(store, MicroBatch(inputs["raw_points"].filter("seq % 3 = 0"), "first"))
    monkeypatch.setattr(tiers, "revise_cascade", revise_cascade_spy)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        update_tiers(
            store, MicroBatch(inputs["raw_points"].filter("seq % 3 > 0"), "second")
        )
    (plan,) = plans
    partial_agg_parent = plan[: plan.index("partial_sum")].splitlines()[-2]
    assert "HashAggregate" in partial_agg_parent
    assert_same_rows(
        store[ROLLED_TIERS].read(), downsample_tiers_sequentially(inputs.points())
    )


def test_replay_uses_zstd_and_first_batch_hash_aggregates_few_windows(
    spark, tables, store, hashed
):
    for landing_dir in replay_log(Inputs(spark, tables)["raw_points"], "written_at", 1):
        assert get_compression_codecs(landing_dir.removeprefix("file:")) == {"ZSTD"}
        update_tiers(store, MicroBatch(spark.read.parquet(landing_dir), "first"))
    assert len(hashed) == 1 and 0 < hashed[0] < QUIET_DOI_COUNT / 2


def test_leaderboard_shuffles_points_once_for_deduplication_and_once_for_all_tiers(
    spark, tables, monkeypatch
):
    shuffle_record_counts = []

    def record_shuffle_and_abort(lookback):
        shuffle_record_counts.append(
            sum_operator_metric(
                lookback.rolled, "ShuffleExchangeExec", "shuffleRecordsWritten"
            )
        )
        raise InterruptedError

    monkeypatch.setattr(Lookback, "materialized", record_shuffle_and_abort)
    with pytest.raises(InterruptedError):
        topic_leaderboard(spark, tables)
    point_count = Inputs(spark, tables).points().count()
    assert point_count < shuffle_record_counts[0] <= 2 * point_count
