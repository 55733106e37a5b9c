"""Tests for publishing over JDBC, using an embedded database that opens no network port."""

import shutil
from dataclasses import replace
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from groundswell.jobs import publish, tiers
from groundswell.settings import COVID
from groundswell.sources.database import Database, connect
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import TOPIC_MEMBERS, TOPIC_TRENDS
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    save_table,
    write,
)

SCORES_SCHEMA = {"doi": "string", "duration": "string", "score": "double"}


@pytest.fixture
def database(spark):
    with connect(spark) as embedded_db:
        yield embedded_db


def publish_scores(database, *rows):
    database.replace(
        "scores", make_df(database.spark, SCORES_SCHEMA, rows), group="duration"
    )


def test_catalogue_round_trips_and_is_loaded_only_once(spark, database, tmp_path):
    rows = [("a ", date(2020, 2, 29), 2020, 2**62, "📈 é\n" * 20_000)]
    rows += [("a", None, None, None, None), ("", None, 1, 0, "")]
    for batch in (rows, rows[:1]):
        database.load_if_empty("publications", make_df(spark, "publications", batch))
    inputs = Inputs(spark, str(tmp_path), database)
    inputs.check("publications")
    assert_same_rows(inputs["publications"], make_df(spark, "publications", rows))


def test_replace_overwrites_only_the_published_horizon(database):
    publish_scores(database, ("a", "today", 1), ("b", "today", 2), ("a", "week", 3))
    publish_scores(database, ("c", "today", 4))
    publish_scores(database)
    assert collect_sorted_rows(database.read("scores")) == [
        ("a", "week", 3),
        ("c", "today", 4),
    ]


@pytest.mark.parametrize("group", ["duration", None])
def test_failed_replace_preserves_existing_rows(spark, database, group):
    database.transact(
        [
            "CREATE TABLE scores (doi VARCHAR(9), duration VARCHAR(9), score DOUBLE CHECK (score > 0))"
        ]
    )
    publish_scores(database, ("a", "today", 1))
    with pytest.raises(Py4JJavaError):
        database.replace(
            "scores",
            make_df(spark, SCORES_SCHEMA, [("b", "today", 2), ("c", "today", -2)]),
            group,
        )
    assert collect_sorted_rows(database.read("scores")) == [("a", "today", 1)]


@pytest.mark.parametrize(
    ("split", "tasks"), [(None, 4), ("age", 4), (["name < 'n5'", "name >= 'n5'"], 2)]
)
def test_reads_external_table_in_parallel_partitions(database, split, tasks):
    rows = [(f"n{i}", i, -i) for i in range(9)]
    insert_sql = (
        f"INSERT INTO people VALUES {', '.join(map(str, rows))}, ('none', NULL, NULL)"
    )
    database.transact(
        ["CREATE TABLE people (name VARCHAR(9), id BIGINT, age INT)", insert_sql]
    )
    result_df = replace(
        database, names={"authors": "people"}, split_by={"authors": split}
    ).read("authors")
    assert (
        collect_sorted_rows(result_df) == [*rows, ("none", None, None)]
        and result_df.rdd.getNumPartitions() == tasks
    )


@pytest.mark.parametrize("table", ["trends", "discussion_data_points"])
def test_partitions_stay_below_twice_the_mean_size_despite_outliers_or_skew(
    spark, database, table
):
    range_df = spark.range(6000)
    doi_expr = 'IF(id % 3 = 0, "it\'s", id || chr(92)) AS doi'
    exprs_by_table = {
        "trends": ["IF(id = 0, 1000000, 11 + id % 5) AS count", "rand(1) AS score"],
        "discussion_data_points": [
            doi_expr,
            "IF(id % 2 = 0, 0, id) AS term",
            "id % 7 AS n",
        ],
    }
    source_df = range_df.selectExpr(*exprs_by_table[table])
    database.replace(table, source_df, keys=["doi"] * ("doi" in source_df.columns))
    result_df = replace(database, connections=12).read(table)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            result_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2 * 6000 / 12
    assert_same_rows(result_df, source_df)


def test_merge_is_atomic_and_affects_only_exactly_matching_keys(spark, database):
    def merge_scores(rows, keys):
        database.merge(
            "scores",
            make_df(spark, SCORES_SCHEMA, rows),
            make_df(spark, SCORES_SCHEMA, keys).drop("score"),
        )

    columns_ddl = "id INT GENERATED ALWAYS AS IDENTITY, doi VARCHAR(9), duration VARCHAR(9), score DOUBLE CHECK (score > 0)"
    initial_rows = [
        ("a", "today", 1),
        ("a ", "today", 2),
        ("A", "today", 3),
        ("a", "week", 4),
        ("b", "today", 5),
    ]
    insert_sql = f"INSERT INTO scores (doi, duration, score) VALUES {', '.join(map(str, initial_rows))}"
    database.transact([f"CREATE TABLE scores ({columns_ddl})", insert_sql])
    keys = [("a", "today"), ("a  ", "today"), ("b", "today"), ("never", "today")]
    with pytest.raises(Py4JJavaError):
        merge_scores([("a", "today", 10), ("a  ", "today", -1)], keys)
    assert collect_sorted_rows(database.read("scores")) == [
        (row_id, *row) for row_id, row in enumerate(initial_rows, start=1)
    ]

    for _ in range(2):
        merge_scores([("a", "today", 10), ("a  ", "today", 6)], keys)
        *existing_rows, inserted_row = collect_sorted_rows(database.read("scores"))
        assert existing_rows == [
            (1, "a", "today", 10),
            (2, *initial_rows[1]),
            (3, *initial_rows[2]),
            (4, *initial_rows[3]),
        ]
        assert inserted_row[1:] == ("a  ", "today", 6)


@pytest.mark.parametrize(
    "query", [None, 'SELECT SUM("count") n FROM discussion_data_points']
)
def test_database_mentions_are_reranked_only_when_changed(
    spark, database, store, tmp_path, query
):
    version_queries = {"discussion_data_points": query} if query else {}
    save_table(tmp_path, "discussion_data", [(1, "COVID-19", "entity")])
    inputs = Inputs(
        spark,
        str(tmp_path),
        replace(database, editions=version_queries),
        ["discussion_data_points"],
    )
    for doi, count in [("a", 1), ("a", 1), ("b", 2)]:
        database.replace(
            "discussion_data_points",
            make_df(spark, "discussion_data_points", [(doi, 1, count)]),
        )
        assert collect_sorted_rows(
            publish.get_topic_members(store, inputs, [COVID]), "publication_doi"
        ) == [(doi,)]
        assert store[TOPIC_MEMBERS].pointer.revision == count


def test_reloads_staging_table_when_task_retry_duplicates_rows(database, monkeypatch):
    original_writer = Database._writer
    tables_with_duplicates = []

    def duplicate_rows_once(self, table, df):
        if not tables_with_duplicates and not df.isEmpty():
            tables_with_duplicates.append(table)
            df = df.union(df)
        return original_writer(self, table, df)

    monkeypatch.setattr(Database, "_writer", duplicate_rows_once)
    publish_scores(database, ("a", "today", 1))
    assert tables_with_duplicates and collect_sorted_rows(database.read("scores")) == [
        ("a", "today", 1)
    ]
