"""Test that the data held per task does not grow with input size or the number of tiers."""

import math
import os

import pytest
from pyspark.sql.functions import col, lit

from groundswell.jobs import tiers
from groundswell.operators.rollup import (
    TIER_AGGREGATES,
    downsample,
    with_tier,
    revise_cascade,
)
from groundswell.plans import tiers_sql
from groundswell.plans.common import create_scratch_store
from groundswell.plans.tiers import rollup_late_repair
from groundswell.runtime import (
    BYTES_PER_TASK_SETTING,
    LASTING_PARTITIONS_SETTING,
    get_session_for_input_size,
    union_all,
)
from groundswell.settings import HORIZONS, get_tiers
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import RAW_TIER, ROLLED_TIERS
from tests.awkward import generate_edge_case_writes
from tests.support import assert_same_rows, get_executed_plan, run_sql, save_table

ROLLUP_TIERS = get_tiers(HORIZONS)[1:]
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def own_session(spark):
    session = spark.newSession()
    session.conf.unset(LASTING_PARTITIONS_SETTING)
    return session


def downsample_tiers_sequentially(df):
    return union_all(
        [with_tier(df := downsample(df, tier.grain_s), tier) for tier in ROLLUP_TIERS]
    )


@pytest.mark.parametrize("has_stored", [False, True])
def test_coarser_tiers_share_one_sort_and_avoid_hash_aggregation(
    spark, awkward_tables, has_stored
):
    points_df = Inputs(spark, awkward_tables).points().localCheckpoint()
    expected_df = downsample_tiers_sequentially(points_df)
    stale_df = (
        expected_df.withColumns(
            {"score": lit(-1.0), "revision": lit(1)}
        ).localCheckpoint()
        if has_stored
        else None
    )
    revised_df = revise_cascade(
        points_df.withColumn("is_new", lit(True)),
        stale_df,
        dict.fromkeys(ROLLUP_TIERS, col("is_new")),
    )
    plan = get_executed_plan(revised_df)
    assert plan.count("HashAggregate") == 2 and plan.count(" Sort [") == 1
    assert_same_rows(
        revised_df, expected_df.select("tier", "doi", "ts", *TIER_AGGREGATES)
    )


def test_partition_count_scales_with_input_without_modifying_caller_session(
    own_session,
):
    own_session.conf.set(BYTES_PER_TASK_SETTING, "1m")
    own_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    original_conf = own_session.conf.getAll
    assert get_session_for_input_size(own_session, 2**20) is own_session
    for num_tasks in (1000, 6000):
        scaled_conf = get_session_for_input_size(own_session, num_tasks * 2**20).conf
        assert (
            scaled_conf.get(SHUFFLE_PARTITIONS_KEY)
            == scaled_conf.get(LASTING_PARTITIONS_SETTING)
            == str(num_tasks)
        )
        assert scaled_conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        ) == str(2**20)
        assert scaled_conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert own_session.conf.getAll == original_conf
    own_session.conf.set(LASTING_PARTITIONS_SETTING, "5")
    assert (
        get_session_for_input_size(own_session, 2**40).conf.get(
            LASTING_PARTITIONS_SETTING
        )
        == "5"
    )


def test_new_store_derives_bucket_count_from_input_size(own_session, tmp_path):
    save_table(tmp_path, "raw_points", generate_edge_case_writes(100))
    input_bytes = os.path.getsize(tmp_path / "raw_points.parquet")
    bytes_per_task = input_bytes // (own_session.sparkContext.defaultParallelism + 2)
    own_session.conf.set(BYTES_PER_TASK_SETTING, bytes_per_task)
    inputs = Inputs(own_session, str(tmp_path))
    tiers.build(store := create_scratch_store(inputs), inputs["raw_points"])
    assert (
        store[RAW_TIER].pointer.buckets
        == store[ROLLED_TIERS].pointer.buckets
        == math.ceil(input_bytes / bytes_per_task)
    )
    assert_same_rows(
        store[ROLLED_TIERS].read(), downsample_tiers_sequentially(inputs.points())
    )


def test_repair_with_many_small_tasks_matches_reference_sql(
    own_session, awkward_tables
):
    input_bytes = os.path.getsize(f"{awkward_tables}/raw_points.parquet")
    own_session.conf.set(
        BYTES_PER_TASK_SETTING,
        input_bytes // (own_session.sparkContext.defaultParallelism + 1),
    )
    expected = run_sql(tiers_sql.ROLLUP_LATE_REPAIR, awkward_tables)
    assert_same_rows(rollup_late_repair(own_session, awkward_tables), expected)
