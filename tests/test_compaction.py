"""Tests for which parts compaction rewrites or skips, and when recurring jobs trigger it."""

from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from groundswell.jobs import ingest, tiers
from groundswell.jobs.compaction import (
    PartSize,
    compact,
    get_storage_usage,
    count_parts_to_merge,
)
from groundswell.schemas import INPUTS
from groundswell.sources.store import RAW_TIER, ROLLED_TIERS, Store
from groundswell.sources.streams import read_parquet_stream
from groundswell.streaming import batches
from tests.support import (
    NOW,
    ago,
    list_files_recursive,
    make_df,
    collect_sorted_rows,
    save_table,
    count_parquet_rows,
    write,
)


@pytest.mark.parametrize(
    ("sizes", "thrifty", "thorough"),
    [
        ([(100, 0)], 0, 0),
        ([(100, 1)], 0, 1),
        ([(50, 50)], 1, 1),
        ([(100, 0), (1, 0)], 0, 2),
        ([(100, 0), (1, 0), (1, 0)], 2, 3),
        ([(100, 0), (60, 0), (40, 0)], 3, 3),
        ([(0, 0), (0, 0)], 2, 2),
    ],
)
def test_part_is_rewritten_when_newer_and_expired_rows_reach_its_row_count(
    sizes, thrifty, thorough
):
    sizes = [PartSize(*size) for size in sizes]
    assert (
        count_parts_to_merge(sizes),
        count_parts_to_merge(sizes, thorough=True),
    ) == (thrifty, thorough)


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=300))
def test_part_count_and_write_amplification_are_logarithmic(append_sizes):
    part_sizes, rows_rewritten = [], 0
    for row_count in append_sizes:
        part_sizes.append(row_count)
        if merge_count := count_parts_to_merge(list(map(PartSize, part_sizes))):
            part_sizes[-merge_count:] = [sum(part_sizes[-merge_count:])]
            rows_rewritten += part_sizes[-1]
    assert (
        len(part_sizes) <= sum(append_sizes).bit_length()
        and rows_rewritten <= sum(append_sizes) * sum(append_sizes).bit_length()
    )


def test_small_incremental_run_writes_few_rows_and_does_not_rewrite_history(
    spark, store, tmp_path
):
    def ingest_and_measure(name, rows, as_of):
        save_table(tmp_path / "inbox", name, rows, INPUTS["raw_points"])
        files_before = list_files_recursive(store.root)
        job_store = Store(spark, store.root)
        tiers.run_maintenance(job_store, str(tmp_path / "inbox"), as_of)
        return count_parquet_rows(
            list_files_recursive(store.root) - files_before
        ), get_storage_usage(job_store)

    (tmp_path / "inbox").mkdir()
    backlog = [
        write(seq, f"d{seq % 50}", ago(seconds=1.006**seq)) for seq in range(3000)
    ]
    initial_row_count, _ = ingest_and_measure("backlog", backlog, NOW)
    historical_parts = set(store[ROLLED_TIERS].parts())
    incremental_row_count, usage = ingest_and_measure(
        "little", [write(9000, "d1", NOW)], NOW + timedelta(minutes=5)
    )
    assert initial_row_count > 3000 and incremental_row_count == len(store.tiers)
    assert (
        historical_parts < set(store[ROLLED_TIERS].parts())
        and usage.live > 0
        and usage.obsolete == 0
    )


def test_hourly_compaction_skips_first_cycle_and_does_not_trigger_reprocessing(
    spark, store
):
    part_counts = []
    for seq, minutes in enumerate([0, 30, 60]):
        for seq_offset in (0, 10):
            ingest.store_writes(
                store,
                ingest.log_to_writes(
                    make_df(spark, "raw_points", [write(seq + seq_offset, "a", NOW)])
                ),
            )
        tiers.expire_and_compact_hourly(store, NOW + timedelta(minutes=minutes))
        part_counts.append(len(store[RAW_TIER].parts()))
    files_after_compaction = list_files_recursive(store.root)
    tiers.roll_up_incremental(store)
    compact(store, thorough=True)
    assert part_counts == [2, 4, 1] and collect_sorted_rows(
        store[RAW_TIER].read(), "seq"
    ) == [(12,)]
    assert list_files_recursive(store.root) == files_after_compaction


def test_stream_compacts_across_restarts_and_replayed_batch_returns_same_rows(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    batch_results = []
    failures = [RuntimeError("The second batch fails once, after the compaction.")]
    input_dir.mkdir()

    def process_batch(store, batch):
        written = ingest.store_writes(
            store, ingest.log_to_writes(batch.rows), batch.name
        )
        batch_results.append(
            (collect_sorted_rows(written.rows, "seq"), len(store[RAW_TIER].parts()))
        )

    def compact_and_fail_once(store):
        compact(store)
        if failures:
            raise failures.pop()

    def run_stream(*new_seqs):
        for seq in new_seqs:
            save_table(
                input_dir,
                str(seq),
                [write(seq, "a", ago(minutes=seq))],
                INPUTS["raw_points"],
            )
        stream = read_parquet_stream(spark, str(input_dir), "raw_points")
        batches.start(
            stream,
            Store(spark, f"{tmp_path}/store"),
            process_batch,
            f"{tmp_path}/restart",
        ).awaitTermination()

    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    monkeypatch.setattr(batches, "compact", compact_and_fail_once)
    run_stream(1)
    with pytest.raises(StreamingQueryException):
        run_stream(2)
    run_stream(3)
    assert batch_results == [([(1,)], 1), ([(2,)], 2), ([(2,)], 1), ([(3,)], 2)]
