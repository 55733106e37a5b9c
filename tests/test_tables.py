"""Test table appends, upserts, overwrites, expiry and file cleanup."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from groundswell.jobs.compaction import compact_table
from groundswell.runtime import LASTING_PARTITIONS_SETTING, session_setting
from groundswell.schemas import SchemaError
from groundswell.sources.files import ConcurrentWriteError, Folder, Journal
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import Store
from groundswell.sources.tables import DuplicateKeyError, Table
from groundswell.timeline import TimeRange
from tests.support import (
    NOW,
    ago,
    get_executed_plan,
    list_files_recursive,
    count_scanned_files,
    make_df,
    collect_sorted_rows,
    stop,
    count_parquet_rows,
)

READINGS_SCHEMA = {"site": "string", "ts": "timestamp", "n": "int"}
SPEC = TableSpec(
    "readings",
    READINGS_SCHEMA,
    ["site", "ts"],
    group="site",
    time="ts",
    longer_periods={"b:/ é": 28},
)
OLD = ago(days=9)
BORDER = ago(hours=20)
KEPT = ago(hours=3)
NEW = NOW
BEFORE_NOON = {"a": ago(hours=12)}


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SPEC.columns, values)


@pytest.fixture(params=[(), ["ts"]], ids=["plain", "bucketed"])
def table(spark, tmp_path, rows, request):
    seeded_table = Table(spark, str(tmp_path), replace(SPEC, bucketed_by=request.param))
    seeded_table.append(
        rows(("a", OLD, 1), ("a", BORDER, 2), ("a", KEPT, 3), ("b:/ é", OLD, 4))
    )
    return seeded_table


def numbers(df):
    return [n for (n,) in collect_sorted_rows(df, "n")]


def read_stored_numbers(folder):
    return sorted(
        n
        for file in folder.rglob("*.parquet")
        for n in pq.ParquetFile(file).read()["n"].to_pylist()
    )


def test_append_supersedes_rows_by_key_without_rewriting_files(table, rows, tmp_path):
    files_before = list_files_recursive(tmp_path)
    snapshot_df = table.read()
    write_result = table.append(rows(("a", KEPT, 30), ("a", NEW, 50)))
    assert numbers(table.read()) == [1, 2, 4, 30, 50] and numbers(
        write_result.rows
    ) == [30, 50]
    assert files_before < list_files_recursive(tmp_path) and numbers(snapshot_df) == [
        1,
        2,
        3,
        4,
    ]


def test_version_column_takes_precedence_over_write_order(spark, rows, tmp_path):
    versioned_table = Table(spark, str(tmp_path), replace(SPEC, version=["n"]))
    for n in (9, 5):
        versioned_table.append(rows(("a", NEW, n)))
    assert numbers(versioned_table.read()) == [9]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(table, rows):
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(rows(("a", KEPT, 30), ("a", NEW, 50)))
        assert numbers(table.read()) == [1, 2, 4, 30, 50] and [
            part.write == 1 for part in table.parts()
        ] == [1, 1, 0]
    assert numbers(snapshot_df) == [1, 2, 3, 4]
    table.upsert(rows(), instead_of=rows(("a", NEW, 0), ("a", OLD, 0)))
    assert numbers(table.read()) == [2, 4, 30]


def test_read_prunes_partitions(table, tmp_path):
    recent_df = table.read(TimeRange.since(KEPT), "a")
    latest_partition = max(tmp_path.glob("*/*/site=a/*"))
    assert numbers(recent_df) == [3] and count_scanned_files(recent_df) == len(
        list(latest_partition.glob("*.parquet"))
    )
    for group, expected in (("b:/ é", [4]), (None, [1, 4])):
        assert (
            numbers(
                table.read(TimeRange.last(1, before=OLD + timedelta(seconds=1)), group)
            )
            == expected
        )


def test_write_records_timestamp_statistics_without_changing_session_config(
    spark, table, tmp_path
):
    assert (
        pq.read_metadata(next(tmp_path.rglob("*.parquet")))
        .row_group(0)
        .column(1)
        .statistics.has_min_max
    )
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_bucketed_table_keeps_bucket_count_and_deduplicates_without_shuffle(
    spark, rows, tmp_path
):
    folder = str(tmp_path / "it's 100% odd")
    spec = replace(SPEC, bucketed_by=["ts"])
    for n in (3, 4, 5):
        with session_setting(spark, LASTING_PARTITIONS_SETTING, str(n)):
            Table(spark, folder, spec).append(
                rows(("a", NEW, n), ("b:/ é", ago(minutes=n), 10 * n))
            )
    result_df = Table(spark, folder, spec).read()
    plan = get_executed_plan(result_df)
    assert (
        numbers(result_df) == [5, 30, 40, 50]
        and "Window" in plan
        and "Exchange" not in plan
        and "out of 3" in plan
    )


def test_summed_table_accumulates_deltas_and_drops_zero_totals(spark, rows, tmp_path):
    counts_table = Table(spark, str(tmp_path), replace(SPEC, summed=["n"]))
    for deltas in ([("a", NEW, 2), ("a", KEPT, 7)], [("a", NEW, 3), ("a", KEPT, -7)]):
        counts_table.append(rows(*deltas))
    assert numbers(counts_table.read()) == [5]
    compact_table(counts_table)
    assert numbers(counts_table.read()) == read_stored_numbers(tmp_path) == [5]


def test_append_is_idempotent_per_batch_id(spark, rows, tmp_path):
    for batch_id in ("first", "first", "second"):
        log_table = Table(spark, str(tmp_path), replace(SPEC, keys=()))
        assert numbers(log_table.append(rows(("a", NEW, 1)), batch_id).rows) == [1]
    assert numbers(log_table.read()) == [1, 1]


def test_replace_groups_writes_only_given_groups_and_ignores_empty_input(
    table, rows, tmp_path
):
    files_before = list_files_recursive(tmp_path)
    table.replace_groups(rows(("a", NEW, 5)))
    table.replace_groups(rows())
    assert (
        numbers(table.read()) == [4, 5]
        and count_parquet_rows(list_files_recursive(tmp_path) - files_before) == 1
    )
    table.replace(rows())
    assert table.read().isEmpty()


def test_overwrite_is_not_committed_on_failure_or_duplicate_keys(table, rows):
    with pytest.raises(DuplicateKeyError):
        table.replace(rows(("a", NEW, 1), ("a", NEW, 2)))
    with pytest.raises(PySparkException):
        table.replace_groups(
            rows(("a", NEW, 1)).repartition(2).withColumn("n", raise_error(col("site")))
        )
    assert numbers(table.read()) == [1, 2, 3, 4]


def test_rejected_overwrite_can_be_retried_after_file_cleanup(table, rows):
    with pytest.raises(DuplicateKeyError):
        table.replace(rows(("a", NEW, 1), ("a", NEW, 2)))
    table.sweep()
    table.replace(rows(("a", NEW, 7)))
    assert numbers(table.read()) == [7]


def test_expiry_and_compaction_reclaim_current_run_storage_and_are_idempotent(
    table, rows, tmp_path
):
    table.append(rows(("a", KEPT, 30)))
    unrelated_file = tmp_path / SPEC.name / "notes.txt"
    unrelated_file.write_text("not the table's")
    file_listings = []
    for _ in range(2):
        table.expire(BEFORE_NOON)
        assert numbers(table.read()) == [4, 30]
        compact_table(table, thorough=True)
        file_listings.append(list_files_recursive(tmp_path))
    assert (
        numbers(table.read()) == read_stored_numbers(tmp_path) == [4, 30]
        and file_listings[0] == file_listings[1]
        and unrelated_file.exists()
    )


def test_uncommitted_writes_are_never_visible(
    spark, table, rows, tmp_path, monkeypatch
):
    table.expire(BEFORE_NOON)
    for write_fn in (
        lambda: compact_table(table),
        lambda: table.append(rows(("a", NEW, 5))),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Journal, "record", stop)
            write_fn()
    Table(spark, str(tmp_path), table.spec).append(rows(("c", NEW, 6)))
    assert numbers(table.read()) == [3, 4, 6]
    assert [
        read_stored_numbers(Path(folder)) for folder in table.obsolete_folders()
    ] == [[1], [3], [5]]


def test_later_run_lists_obsolete_folders_without_deleting_them(spark, table, tmp_path):
    files_before = list_files_recursive(tmp_path)
    reopened_table = Table(spark, str(tmp_path), table.spec)
    reopened_table.expire(BEFORE_NOON)
    assert read_stored_numbers(tmp_path) == [1, 2, 3, 4]
    compact_table(reopened_table)
    assert numbers(reopened_table.read()) == [
        3,
        4,
    ] and files_before < list_files_recursive(tmp_path)
    assert [
        read_stored_numbers(Path(folder))
        for folder in reopened_table.obsolete_folders()
    ] == [[1], [2, 3]]
    for folder in reopened_table.obsolete_folders():
        shutil.rmtree(folder)
    assert numbers(Table(spark, str(tmp_path), table.spec).read()) == [3, 4]
    folder = Folder(spark, str(tmp_path))
    assert not folder.claim(SPEC.name)
    with pytest.raises(PermissionError):
        folder.remove(SPEC.name)


def test_upsert_is_not_committed_after_concurrent_write(
    spark, table, rows, tmp_path, monkeypatch
):
    def scan_with_concurrent_append(parts):
        Table(spark, str(tmp_path), table.spec).append(rows(("a", KEPT, 30)))
        return original_scan(parts)

    original_scan = table.scan
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(table, "scan", scan_with_concurrent_append)
        table.upsert(rows(("a", NEW, 5)))
    assert numbers(table.read()) == [1, 2, 4, 30]


def test_opening_table_with_mismatched_schema_raises(spark, table, tmp_path):
    with pytest.raises(SchemaError):
        Table(
            spark, str(tmp_path), replace(SPEC, columns={**SPEC.columns, "n": "string"})
        )


def test_journal_returns_latest_state_and_rejects_concurrent_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for revision in range(1, 12):
        journal.record(revision, {"n": revision})
        assert Journal(spark, str(tmp_path)).latest() == (revision, {"n": revision})
    with pytest.raises(ConcurrentWriteError):
        Journal(spark, str(tmp_path)).record(11, {})


def test_high_water_marks_survive_restart_and_are_monotonic(spark, store):
    store.advance({"a": NEW, "b": OLD})
    store.advance({"a": OLD, "b": KEPT.replace(tzinfo=None)})
    assert [Store(spark, store.root).mark(name) for name in "abc"] == [NEW, KEPT, None]
