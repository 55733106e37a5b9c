"""Test the tier maintenance jobs, using a full rollup cascade over all points as the reference."""

import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from groundswell.jobs import ingest, tiers
from groundswell.jobs.spellings import merge_doi_variants
from groundswell.operators.points import deduplicate_points
from groundswell.operators.rollup import cascade
from groundswell.runtime import LASTING_PARTITIONS_SETTING, session_setting
from groundswell.sources.layout import Layout
from groundswell.sources.store import RAW_TIER, ROLLED_TIERS, QUARANTINED_WRITES, Store
from groundswell.timeline import ALL_TIME, TimeRange
from tests.awkward import generate_edge_case_writes
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    get_executed_plan,
    list_files_recursive,
    make_df,
    collect_sorted_rows,
    rows_scanned,
    save_table,
    stop,
    write,
)

LOG = [row for row in generate_edge_case_writes(700) if row["ts"] > ago(days=5)]


def ingest_rows(store, rows):
    return ingest.store_writes(
        store, ingest.log_to_writes(make_df(store.spark, "raw_points", rows))
    )


def assert_tiers_match(store, rows, get_time_range=lambda tier: ALL_TIME):
    points_df = deduplicate_points(make_df(store.spark, "raw_points", rows))
    assert_same_rows(
        store[ROLLED_TIERS].read(),
        cascade(points_df, {tier: get_time_range(tier) for tier in store.rolled_tiers}),
    )


@pytest.fixture
def built(store):
    ingest_rows(store, LOG)
    tiers.rebuild(store)
    return store


def test_backfill_is_idempotent(spark, store):
    log_df = make_df(spark, "raw_points", LOG)
    for _ in range(2):
        tiers.backfill(store, log_df, tiers.full_time_ranges(store.tiers))
    assert_same_rows(
        store[RAW_TIER].read().select(log_df.columns), deduplicate_points(log_df)
    )
    assert_tiers_match(store, LOG)


def test_incremental_catch_up_leaves_no_gaps_and_is_idempotent(store):
    ingest_rows(store, LOG)
    for restart_time in (ago(days=2, minutes=7), NOW):
        tiers.catch_up(store, restart_time)
    assert tiers.catch_up(store, NOW).rows.isEmpty()
    assert_tiers_match(store, LOG, lambda _: TimeRange.through(NOW))


def test_scheduled_rollup_includes_late_rows_only_within_its_windows(built):
    in_range_write, too_late_write, open_window_write = (
        write(9000 + m, "new", ago(minutes=m)) for m in (3, 5, 0)
    )
    ingest_rows(built, [in_range_write, too_late_write, open_window_write])
    before_df = built[ROLLED_TIERS].read()
    for _ in range(2):
        tiers.run_scheduled_rollup(built, NOW + timedelta(seconds=6))
    added_rows = collect_sorted_rows(
        built[ROLLED_TIERS].read().filter("doi = 'new'"), "tier", "ts", "count"
    )
    assert added_rows == [("today", ago(minutes=2), 1), ("week", NOW, 1)]
    assert_same_rows(built[ROLLED_TIERS].read().filter("doi != 'new'"), before_df)


def test_repair_rewrites_only_windows_with_new_or_updated_points(built):
    updated_row, unchanged_row = (
        next(row for row in LOG if row["doi"] == doi) for doi in ("busy", "unlisted")
    )
    late_writes = [
        updated_row | {"seq": 9000, "length": None},
        unchanged_row | {"seq": -1},
        write(9001, "Busy", ago(days=3)),
    ]
    for _ in range(2):
        repair_result = tiers.repair(built, ingest_rows(built, late_writes))
        assert collect_sorted_rows(repair_result.rows.groupBy("doi").count()) == [
            ("Busy", 5),
            ("busy", 5),
        ]
    assert_tiers_match(built, LOG + late_writes)


def test_coarse_windows_stay_complete_after_raw_points_expire(built):
    tiers.expire(built, NOW)
    retained_write = write(9000, "busy", ago(hours=6))
    expired_write = write(9001, "busy", ago(hours=8))
    tiers.repair(built, ingest_rows(built, [retained_write, expired_write]))
    assert_tiers_match(built, [*LOG, retained_write], lambda tier: tier.retained(NOW))
    tiers.rebuild(built)
    assert_tiers_match(built, [*LOG, retained_write], lambda tier: tier.retained(NOW))


def test_expiry_after_rollup_outage_preserves_totals(store):
    ingest_rows(store, [write(1, "a", ago(hours=11), 3)])
    tiers.catch_up(store, ago(hours=10))
    ingest_rows(store, [write(2, "a", ago(hours=9), 5), write(3, "a", ago(hours=3), 4)])
    tiers.expire(store, NOW)
    tiers.catch_up(store, NOW)
    assert collect_sorted_rows(store[RAW_TIER].read(), "score") == [(4,)]
    assert (
        collect_sorted_rows(
            store[ROLLED_TIERS].read().groupBy("tier").sum("score").drop("tier")
        )
        == [(12,)] * 5
    )


def test_every_write_reaches_all_tiers_or_is_quarantined_with_reason(store):
    tiers.expire(store, NOW + timedelta(seconds=17))
    partial_window_ts = ago(hours=7, seconds=-30)
    first_full_window_ts = ago(hours=7, minutes=-2)
    writes = [
        write(1, "a", ago(hours=8)),
        write(2, "a", partial_window_ts),
        write(3, "a", first_full_window_ts),
    ]
    for _ in range(2):
        ingest_rows(store, [*writes, *writes, write(4, None, NOW)])
        tiers.roll_up_incremental(store)
    assert collect_sorted_rows(store[QUARANTINED_WRITES].read(), "seq", "reason") == [
        (1, "too_old"),
        (2, "too_old"),
        (4, "no_doi"),
    ]
    assert_tiers_match(store, writes[2:])


def test_interrupted_or_repeated_maintenance_writes_no_duplicates(
    spark, store, tmp_path, monkeypatch
):
    def run_maintenance():
        tiers.run_maintenance(Store(spark, store.root), str(tmp_path / "inbox"), NOW)

    (tmp_path / "inbox").mkdir()
    save_table(tmp_path / "inbox", "raw_points", LOG)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "advance", stop)
        run_maintenance()
    run_maintenance()
    files_before_rerun = list_files_recursive(store.root)
    run_maintenance()
    assert (
        list_files_recursive(store.root) == files_before_rerun
        and store[RAW_TIER].pointer.revision == 1
    )
    assert_tiers_match(store, LOG, lambda tier: tier.retained(NOW))


def test_single_publication_repair_scans_small_fraction_of_rows(
    spark, store, monkeypatch
):
    writes = [
        write(seq, f"d{seq % 4000}", ago(seconds=1 + seq // 4000))
        for seq in range(8000)
    ]
    with session_setting(spark, LASTING_PARTITIONS_SETTING, "16"):
        tiers.build(store, make_df(spark, "raw_points", writes))
    late_batch = ingest_rows(store, [write(20_000, "d7", ago(seconds=1.5))])
    monkeypatch.setattr(store[ROLLED_TIERS], "append", rows_scanned)
    # All rows share a few windows, so time filters prune nothing. Data skipping comes from bucket pruning in the rollup
    # tiers and from Bloom filters in the raw tier, where the publication's two points may be in different buckets.
    assert (
        0
        < tiers.repair(store, late_batch)
        < store.read_tiers(tiers.full_time_ranges(store.tiers)).count() / 10
    )


def test_doi_variant_merge_is_idempotent_and_quarantines_superseded_points(
    spark, store
):
    doi_variants = ["a", " DOI:A ", "A", "doi:doi:a", "TWIN", "b"]
    writes = [
        write(seq, doi, ago(minutes=seq // 2), score=seq)
        for seq, doi in enumerate(doi_variants)
    ]
    tiers.build(store, make_df(spark, "raw_points", writes))
    publications_df = make_df(
        spark, "publications", [{"doi": doi} for doi in ("a", "b", "twin", "Twin")]
    )
    assert collect_sorted_rows(
        merge_doi_variants(store, publications_df)
        .filter("tier = 'currently'")
        .drop("tier")
    ) == [
        (" DOI:A ", "a", 1, 1, 1, 0, 0, 0),
        ("A", "a", 1, 1, 2, 0, 0, 0),
        ("a", None, 1, 1, 0, 2, 2, 3),
    ]
    assert merge_doi_variants(store, publications_df).isEmpty()
    assert collect_sorted_rows(store[QUARANTINED_WRITES].read(), "seq", "reason") == [
        (0, "outranked")
    ]
    assert_tiers_match(store, [row | {"doi": "a"} for row in writes[:3]] + writes[3:])


def test_doi_variant_merge_after_expiry_moves_retained_points_and_reports_remainder(
    spark, store
):
    writes = [
        write(1, "A", ago(hours=9), 1),
        write(2, "A", ago(hours=6), 2),
        write(3, "a", ago(hours=5), 4),
    ]
    ingest_rows(store, writes)
    tiers.expire(store, NOW)
    report_df = merge_doi_variants(
        store, make_df(spark, "publications", [{"doi": "a"}])
    ).filter("tier = 'history'")
    assert collect_sorted_rows(report_df, "doi", "old_score", "new_score") == [
        ("A", 3, 1),
        ("a", 4, 6),
    ]
    assert_tiers_match(
        store,
        [writes[0], writes[1] | {"doi": "a"}, writes[2]],
        lambda tier: tier.retained(NOW),
    )


def test_expiry_keeps_row_at_retention_boundary_and_is_idempotent(store):
    timestamps = [ago(hours=7, microseconds=1), ago(hours=7), ago(days=-1)]
    ingest_rows(
        store, [write(seq, "a", ts) for seq, ts in enumerate(timestamps, start=1)]
    )
    tiers.expire(store, NOW)
    files_before_rerun = list_files_recursive(store.root)
    tiers.expire(store, NOW)
    assert (
        collect_sorted_rows(store[RAW_TIER].read(), "seq") == [(2,), (3,)]
        and list_files_recursive(store.root) == files_before_rerun
    )


def test_extreme_timestamps_roll_up_through_all_tiers(store):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, tzinfo=UTC) for year in (1500, 1969, 9000)
    ]
    initial_writes, late_writes = (
        [write(seq, "a", ts, score=seq) for ts in timestamps] for seq in (1, 2)
    )
    for rows in (initial_writes, late_writes):
        tiers.repair(store, ingest_rows(store, rows))
    assert_tiers_match(store, late_writes)
    tiers.expire(store, NOW)
    assert collect_sorted_rows(store[RAW_TIER].read(), "ts", "score") == [
        (timestamps[-1], 2)
    ]


def test_reconciliation_fails_on_missing_point_and_duplicate_key(built):
    ingest_rows(built, [write(9000, "busy", ago(minutes=1, seconds=0.25))])
    window_df = (
        built[ROLLED_TIERS]
        .read(group="week")
        .limit(1)
        .withColumn("ts", lit(ago(days=50)))
    )
    built[ROLLED_TIERS].upsert(window_df.union(window_df))
    with pytest.raises(
        tiers.ReconciliationError, match="week repeats 1 keys.*today has total_count"
    ):
        tiers.reconcile(built)


@pytest.fixture
def read_by_bucket(spark, built, monkeypatch):
    """Record whether each rollup table scan in subsequent writes is bucketed, with auto-broadcast joins disabled."""
    bucketed_flags, original_write = [], Layout.write

    def write_spy(layout, folder, rows, revision):
        bucketed_flags.extend(
            re.findall(
                r"FileScan parquet \S*rolled_tiers.*? Bucketed: (\w+)",
                get_executed_plan(rows),
            )
        )
        original_write(layout, folder, rows, revision)

    monkeypatch.setattr(Layout, "write", write_spy)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield bucketed_flags


def test_replace_points_uses_bucketed_scans_for_stored_windows(built, read_by_bucket):
    old_points_df = built[RAW_TIER].read().filter("doi = 'busy'").localCheckpoint()
    tiers.replace_points(
        built,
        old_points_df,
        old_points_df.withColumn("doi", lit("moved")).localCheckpoint(),
    )
    assert set(read_by_bucket) == {"true"}
    assert_tiers_match(
        built, [row | {"doi": "moved"} if row["doi"] == "busy" else row for row in LOG]
    )


def test_repair_uses_bucketed_scans_for_stored_windows(built, read_by_bucket):
    late_writes = [
        write(9000, "busy", ago(days=2, seconds=0.25)),
        write(9001, "new", ago(hours=3)),
    ]
    tiers.repair(built, ingest_rows(built, late_writes))
    assert set(read_by_bucket) == {"true"}
    assert_tiers_match(built, LOG + late_writes)


def test_reconciliation_counts_rows_per_key_without_shuffle(built, monkeypatch):
    plans = []
    original_materialize = tiers.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(tiers, "materialize", materialize_spy)
    tier_counts_df = (
        built.read_tiers(tiers.full_time_ranges(built.tiers)).groupBy("tier").count()
    )
    assert collect_sorted_rows(
        tiers.reconcile(built), "tier", "tier_rows"
    ) == collect_sorted_rows(tier_counts_df)
    assert plans and not re.search(
        r"(Exchange hashpartitioning\(|HashAggregate\(keys=\[)[^])]*\bts#",
        "".join(plans),
    )
