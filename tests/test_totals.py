"""Test that running totals match a full recomputation of the lookbacks while scanning only changed data."""

import math
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from groundswell.functions.exact import to_fixed_point, get_magnitude, from_fixed_point
from groundswell.jobs import ingest, tiers, totals
from groundswell.runtime import LASTING_PARTITIONS_SETTING, session_setting
from groundswell.schemas import KPIS, TREND_SCORES
from tests.support import NOW, ago, make_df, collect_sorted_rows, rows_scanned, write


def ingest_and_roll_up(store, rows):
    ingest.store_writes(
        store, ingest.log_to_writes(make_df(store.spark, "raw_points", rows))
    )
    tiers.roll_up_incremental(store)


def test_fixed_point_sum_cancels_terms_of_any_magnitude_without_precision_loss(spark):
    retained_terms = [0.1, -0.7, 3e-9, 12345.678, 0.0]
    cancelled_terms = [1.7e308, -1e300, 2.0**62, 1e6 / 3, 5e-324]
    terms_df = make_df(
        spark,
        {"x": "double"},
        zip([*cancelled_terms, *retained_terms, *(-term for term in cancelled_terms)]),
    ).repartition(3)
    sums_df = (
        terms_df.withColumn("m", get_magnitude(col("x")))
        .groupBy("m")
        .agg(F.sum(to_fixed_point(col("x"), col("m"))))
    )
    (total,) = (
        sums_df.toDF("m", "amount")
        .agg(F.sum(from_fixed_point(col("amount"), col("m"))))
        .first()
    )
    assert math.isclose(total, math.fsum(retained_terms), rel_tol=1e-15)


def test_incremental_update_scans_small_fraction_of_lookback_and_preserves_ties(
    spark, store
):
    def make_tied_writes(seq, ts):
        return [
            write(2 * seq + i, doi, ts, 1 / (3 + seq))
            for i, doi in enumerate(["twin", "other twin"])
        ]

    ages = [timedelta(days=2 + seq % 360, hours=seq // 360) for seq in range(3000)]
    recent_writes = [
        row
        for seq in range(5000, 5030)
        for row in make_tied_writes(seq, ago(minutes=seq - 4900))
    ]
    # Files this small can only be skipped entirely, so the fraction scanned depends on the file count.
    with session_setting(spark, LASTING_PARTITIONS_SETTING, "8"):
        ingest_and_roll_up(
            store,
            [write(seq, f"d{seq % 7}", NOW - age) for seq, age in enumerate(ages)]
            + recent_writes[:-19],
        )
    totals.get_current_scores(store, NOW + timedelta(seconds=1))
    previous_checkpoint = totals.TotalsCheckpoint.present(
        store, NOW + timedelta(seconds=1)
    )
    next_run_time = NOW + timedelta(minutes=3)

    ingest_and_roll_up(store, recent_writes[-19:])
    changes_df = totals.read_changes_between(
        store,
        previous_checkpoint,
        totals.TotalsCheckpoint.present(store, next_run_time),
    )
    assert 0 < rows_scanned(changes_df) < store.lookback(next_run_time).rows.count() / 4
    scores = collect_sorted_rows(
        totals.get_current_scores(store, next_run_time).filter(
            "duration = 'currently'"
        ),
        "score",
    )
    assert len(scores) == 2 and scores[0] == scores[1]
