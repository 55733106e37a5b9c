"""Plans for building and maintaining tiers: rollups, repairs, retention and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.time import in_time_range
from groundswell.jobs import ingest, tiers
from groundswell.jobs.compaction import compact
from groundswell.jobs.spellings import merge_doi_variants
from groundswell.jobs.worker import open_store
from groundswell.operators.rollup import downsample
from groundswell.plans.common import RUN_TIME, deliver_writes, create_scratch_store
from groundswell.runtime import scratch_folder
from groundswell.settings import Tier
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import QUARANTINED_WRITES
from groundswell.timeline import ALL_TIME, HOUR_S, TimeRange, to_micros

EVENING_RUN = datetime(2024, 1, 30, 21, 35, tzinfo=UTC)
OUTAGE_START = datetime(2024, 1, 27, 9, 10, tzinfo=UTC)
LAST_BUILD = datetime(2024, 1, 30, tzinfo=UTC)
UPKEEP_RUNS = tuple(RUN_TIME - timedelta(hours=hours) for hours in (36, 11, 1, 0))

HOURLY_PROFILE = {
    "score": "sum",
    "count": "sum",
    "followers": "max",
    "sentiment_raw": "min",
    "length": "median",
    "time_score": "mean",
    "type_factor": "mean",
    "user_score": "mean",
    "content_score": "mean",
    "bot_rating": "last",
}


def rollup_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all five rollup tiers, from 2-minute to 3-day granularity, and return their rows.

    Each tier is aggregated from the previous one, so long horizons scan few rows. ``score``, ``count`` and
    ``followers`` are summed and the other six fields averaged. Each row's timestamp is the end of its window.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    rollup_ranges = tiers.full_time_ranges(store.rolled_tiers)
    tiers.backfill(store, inputs["raw_points"], rollup_ranges)
    return store.read_tiers(rollup_ranges)


def rollup_scheduled_run(
    spark: SparkSession, data_dir: str, as_of: datetime = EVENING_RUN
) -> DataFrame:
    """Seed a store with the state of earlier runs, run one scheduled rollup and return the rows written.

    The run recomputes each tier's last two closed windows and leaves all other stored windows unchanged. The window
    containing the run time is still open and is not written.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)

    def get_backfill_range(tier: Tier) -> TimeRange:
        written = (
            ALL_TIME
            if tier.is_raw
            else TimeRange(end_us=tiers.last_closed_windows(tier, as_of).start_us)
        )
        return written & tier.retained(as_of)

    tiers.backfill(
        store,
        inputs["raw_points"],
        {tier: get_backfill_range(tier) for tier in store.tiers},
    )
    return tiers.run_scheduled_rollup(store, as_of).rows


def rollup_catch_up(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = OUTAGE_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill the tiers up to an outage, resume the rollups and return the added windows.

    Each tier resumes from its recorded progress, so the result matches a full rebuild up to ``as_of``,
    regardless of the outage duration.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, inputs.horizons())
    rollup_ranges = dict.fromkeys(store.rolled_tiers, TimeRange.through(stopped_at))
    tiers.backfill(
        store,
        inputs["raw_points"],
        {store.raw_tier: store.raw_tier.retained(stopped_at), **rollup_ranges},
    )
    tiers.record_progress(store, stopped_at)
    return tiers.catch_up(store, as_of).rows


def rollup_late_repair(
    spark: SparkSession, data_dir: str, built_at: datetime = LAST_BUILD
) -> DataFrame:
    """Build the tiers from writes before ``built_at``, merge later writes and return the affected closed windows.

    Returns one row per repaired window in any tier, with its new and old ``score`` and ``count``. The old values are
    null if the window did not exist.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, inputs.horizons())
    is_new_write = in_time_range(TimeRange.since(built_at), "written_at")
    tiers.build(store, inputs["raw_points"].filter(~is_new_write))
    new_writes = ingest.store_writes(
        store, ingest.log_to_writes(inputs["raw_points"].filter(is_new_write))
    )
    closed_windows = tiers.repair_and_report(store, new_writes).filter(
        in_time_range(TimeRange.through(built_at))
    )
    return closed_windows.select(
        "tier", "doi", "ts", "score", "count", "old_score", "old_count"
    )


def tier_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Build all tiers, expire rows past their retention period and return the remaining rows.

    Each horizon's tier retains slightly more than its lookback period, and ``history`` never expires. Expiring rows
    in a fine-grained tier never changes a coarser tier.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, inputs.horizons())
    tiers.build(store, inputs["raw_points"])
    tiers.expire(store, as_of)
    compact(store, thorough=True)
    return store.read_tiers(tiers.full_time_ranges(store.tiers)).select(
        "tier", "doi", "ts", "score", "count"
    )


def store_upkeep(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = UPKEEP_RUNS
) -> DataFrame:
    """Run maintenance on one store several times, with outages between runs, and return its tiers.

    Each run reopens the store and sees the files written before its run time; the last run sees all files. Writes
    that arrive after adjacent points have expired are quarantined and returned, summed, as the tier ``too_old``.
    """
    inputs = Inputs(spark, data_dir)
    store_dir = scratch_folder(spark, "store")
    for as_of, bounds in zip(
        run_times, pairwise([None, *map(to_micros, run_times[:-1]), None])
    ):
        deliver_writes(inputs, f"{store_dir}/inbox", TimeRange(*bounds))
        tiers.run_maintenance(
            open_store(inputs, store_dir), f"{store_dir}/inbox", as_of
        )
    store = open_store(inputs, store_dir)
    columns = ["tier", "doi", "ts", "score", "count"]
    too_old_groups = (
        store[QUARANTINED_WRITES]
        .read()
        .filter("reason = 'too_old'")
        .groupBy("reason", "doi", "ts")
    )
    too_old_totals = too_old_groups.agg(
        F.sum("score"), F.sum("count").cast("double")
    ).toDF(*columns)
    return (
        store.read_tiers(tiers.full_time_ranges(store.tiers))
        .select(*columns)
        .unionByName(too_old_totals)
    )


def doi_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tiers, merge the points of DOI variants into their catalogued DOIs and report the changes.

    Leaderboards drop DOIs that differ from the catalogue in padding, prefix or case. Returns one row per tier and
    source or target DOI; see :func:`~groundswell.jobs.spellings.merge_doi_variants`.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    tiers.build(store, inputs["raw_points"])
    return merge_doi_variants(store, inputs["publications"])


def tier_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tiers, reconcile their totals and report each tier's reduction in row count.

    Returns one row per tier. Raises :class:`~groundswell.jobs.tiers.ReconciliationError` if DOIs or sums differ
    between tiers, or if a tier contains duplicate keys.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, inputs.horizons())
    tiers.build(store, inputs["raw_points"])
    return tiers.reconcile(store)


def custom_downsample(
    spark: SparkSession,
    data_dir: str,
    every_s: int = HOUR_S,
    aggregates: Mapping[str, str] = HOURLY_PROFILE,
) -> DataFrame:
    """Downsample the points with a custom window size and per-field aggregates.

    Also supports fields that the standard tiers drop. See :func:`~groundswell.operators.rollup.downsample`
    for the available aggregates.
    """
    return downsample(Inputs(spark, data_dir).points(), every_s, aggregates)
