"""Tests for physical plan properties that determine performance at scale."""

import re
from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import spark_partition_id

from groundswell import runtime
from groundswell.jobs.tiers import full_time_ranges
from groundswell.operators.lookback import Lookback, get_lookback_ranges
from groundswell.operators.rollup import cascade
from groundswell.operators.topics import leading_entities
from groundswell.operators.trends import trend_table
from groundswell.plans import series
from groundswell.schemas import INPUTS
from groundswell.settings import HORIZONS, get_tiers
from groundswell.sources.inputs import Inputs
from tests.support import NOW, make_current_lookback, posts, save_table

# Spark's size thresholds, scaled down to match the test tables.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def inputs(spark, awkward_tables):
    return Inputs(spark, awkward_tables)


@pytest.fixture
def executed(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_time_filter_and_projection_are_pushed_below_deduplication(
    spark, awkward_tables, executed
):
    plan = executed(series.score_series(spark, awkward_tables))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(ts", plan)
    assert "ReadSchema: struct<seq:bigint,doi:string,ts:timestamp,score:double>" in plan


def test_partial_deduplication_runs_before_shuffle(inputs, executed):
    assert re.search(r"WindowGroupLimit .*Partial", executed(inputs.points()))


def test_tied_entities_of_one_publication_are_distributed_across_partitions(spark):
    ids_df = spark.range(60_000, numPartitions=8)
    mentions_df = ids_df.selectExpr("string(IF(id % 3 = 0, 0, id))", "id", "1L").toDF(
        *INPUTS["discussion_data_points"]
    )
    terms_df = ids_df.selectExpr("id", "sha1(string(id)) AS value", "'entity' AS type")
    with ExitStack() as stack:
        for key, value in LARGE_SCALE_CONF.items():
            stack.enter_context(runtime.session_setting(spark, key, value))
        top_entities = (
            leading_entities(mentions_df, terms_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    rows_per_partition = Counter(
        row.task for row in top_entities if row.publication_doi == "0"
    )
    assert (
        rows_per_partition.total() == 20_000 and max(rows_per_partition.values()) < 5000
    )


@pytest.mark.parametrize(
    "wanted",
    [full_time_ranges(get_tiers(HORIZONS)[1:]), get_lookback_ranges(HORIZONS[1:], NOW)],
)
def test_cascade_uses_one_scan_and_three_shuffles(inputs, executed, wanted):
    plan = executed(cascade(inputs.points(), wanted))
    # One shuffle each for the points, the finest tier, and all coarser tiers combined.
    assert plan.count("FileScan") == 1 and plan.count("+- Exchange") == 3


def test_trend_table_avoids_cross_joins_and_row_wise_python_udfs(spark, executed):
    plan = executed(trend_table(make_current_lookback(spark, posts("a", [1, 2, 3]))))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    assert plan.count("ArrowEvalPython") == 1


def test_trend_table_scans_once_after_totals_and_aggregates_only_eligible_series(
    spark, tmp_path, executed
):
    save_table(
        tmp_path, "raw_points", posts("a", [1] * 11) + posts("too quiet", [1] * 10)
    )
    points_df = Inputs(spark, str(tmp_path))["raw_points"]
    plan = executed(trend_table(Lookback.from_points(points_df, HORIZONS[:1], NOW)))
    assert plan.count("FileScan") == 1 and plan.rindex("collect_list") < plan.index(
        "LeftSemi"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(runtime, "is_single_process", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(spark, "test")
