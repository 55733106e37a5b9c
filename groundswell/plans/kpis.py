"""Aggregate discussion KPIs, computed exactly or approximated with sketches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from groundswell.jobs import publish
from groundswell.operators import kpis, sketches
from groundswell.operators.lookback import Lookback
from groundswell.operators.topics import topic_members
from groundswell.plans.common import RUN_TIME, create_scratch_store
from groundswell.settings import CURRENTLY
from groundswell.sources.inputs import Inputs
from groundswell.sources.layout import TableSpec
from groundswell.sources.store import KPIS

DAILY_SKETCHES = TableSpec(
    "publication_sketches", {"day": "timestamp", "sketch": "binary"}, ["day"]
)
QUANTILE_FIELDS = ("score", "followers", "length", "sentiment_raw", "bot_rating")


def kpi_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Append one run of the ten KPIs for every horizon to a KPI table and return the table.

    Returns one row per horizon and metric: the sums of ``score``, ``count`` and ``followers``, the means of the six
    other fields over the horizon's tier rows, and the exact ``pub_count``. Non-trending publications are included.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, inputs.horizons())
    publish.publish_kpis(
        store, Lookback.from_points(inputs.points(), store.horizons, as_of)
    )
    return store[KPIS].read()


def kpi_history_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Backfill seven days of per-minute KPIs for the six-hour horizon and return the KPI table.

    Equivalent to running :func:`kpi_refresh` for every minute, but avoids exploding each point into the 360 runs
    whose lookback contains it.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    publish.backfill_kpis(store, inputs.points(), CURRENTLY, as_of)
    return store[KPIS].read()


def topic_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compute the ten KPIs over the six-hour horizon for each tracked topic.

    A publication's points are counted once for each topic it belongs to. Topics without points are omitted.
    """
    inputs = Inputs(spark, data_dir)
    members_df = topic_members(inputs.leading_entities(), inputs.topics())
    lookback = Lookback.from_points(inputs.points(), [CURRENTLY], as_of)
    return kpis.topic_kpis(lookback, members_df).select("topic", "metric", "value")


def approx_pub_count(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Store daily sketches and use them to estimate a year of rolling 1-, 7-, 30- and 365-day distinct DOI counts.

    Each sketch is only a few kilobytes, so it can be retained longer than the points. The standard error is 0.8%.
    """
    inputs = Inputs(spark, data_dir)
    table = create_scratch_store(inputs)[DAILY_SKETCHES]
    table.append(sketches.daily_publication_sketches(inputs["raw_points"]))
    return sketches.sliding_publication_counts(
        table.read(), lookbacks_days=(1, 7, 30, 365), runs=365, until=as_of
    )


def approx_heavy_publications(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Find heavy hitters: publications that account for at least 0.2% of the writes in each horizon's lookback.

    These hot keys cause data skew in every job. Duplicates and updates are counted because they also add load.
    ``writes`` is estimated from a sketch, while ``total_writes`` is exact.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.heavy_publications(
        inputs["raw_points"], inputs.horizons(), as_of, min_share=0.002
    )


def approx_field_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Estimate medians and upper percentiles per horizon. Unlike sums, these are robust to a few very large accounts.

    Returns one row per horizon, field and percentile, computed over individual points. Rank error is at most 0.2%.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.field_quantiles(
        inputs.points(),
        inputs.horizons(),
        as_of,
        QUANTILE_FIELDS,
        percents=(50, 90, 99),
    )
