"""Incremental totals over a sliding lookback window, maintained by adding new rows and subtracting expired ones.

*Changes* are tier rows with a ``horizon`` and a ``sign``: 1 for a row that entered the window and -1 for one that
expired or was overwritten. Aggregating changes gives the deltas to apply to the totals. All totals are integers
or :mod:`~groundswell.functions.exact` sums, so the result does not depend on how the changes were batched, and
publications with identical posts keep identical scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, least, try_divide, when

from groundswell.functions.exact import (
    AMOUNT_TYPE,
    to_fixed_point,
    get_magnitude,
    from_fixed_point,
)
from groundswell.functions.time import decay_weight, era_end, timestamp_literal
from groundswell.operators.lookback import horizon_attribute
from groundswell.schemas import AVERAGED_FIELDS, TIER_FIELDS, TREND_SCORES
from groundswell.settings import Horizon

# A series has one row per era and decayed-score magnitude, which comes to one or two.
SERIES_KEY = {
    "doi": "string",
    "horizon": "string",
    "era": "timestamp",
    "magnitude": "int",
}
VALUE_COUNTS = {field: f"{field}_values" for field in TIER_FIELDS}
SERIES_SUMS = {
    "amount": AMOUNT_TYPE,
    **dict.fromkeys(["tier_rows", "count", *VALUE_COUNTS.values()], "bigint"),
}
METRIC_KEY = {"horizon": "string", "metric": "string", "magnitude": "int"}
METRIC_SUMS = {"amount": AMOUNT_TYPE, "terms": "bigint"}


def series_totals(changes: DataFrame, horizons: Sequence[Horizon]) -> DataFrame:
    """Compute per-series deltas for the score (decayed to the end of its era) and the row, post and non-null counts."""
    sign = col("sign")
    decay_rate = horizon_attribute(horizons, "decay_per_s")
    return (
        changes.withColumn("era", era_end("ts", decay_rate))
        .withColumn(
            "decayed", sign * col("score") * decay_weight("ts", "era", decay_rate)
        )
        .withColumn("magnitude", get_magnitude(col("decayed")))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(to_fixed_point(col("decayed"), col("magnitude"))).alias("amount"),
            F.sum(sign).alias("tier_rows"),
            F.sum(sign * col("count").cast("bigint")).alias("count"),
            *(
                F.sum(sign * isnotnull(field).cast("int")).alias(name)
                for field, name in VALUE_COUNTS.items()
            ),
        )
    )


def trend_scores(
    totals: DataFrame, horizons: Sequence[Horizon], as_of: datetime
) -> DataFrame:
    """Derive the trend table rows at ``as_of`` from series totals, with ``score`` and ``count`` as the only metrics."""
    weight = decay_weight(
        "era", timestamp_literal(as_of), horizon_attribute(horizons, "decay_per_s")
    )
    counts = (F.sum(name).alias(name) for name in SERIES_SUMS if name != "amount")
    return (
        totals.groupBy("doi", "horizon")
        .agg(
            F.sum(from_fixed_point(col("amount"), col("magnitude")) * weight).alias(
                "score"
            ),
            *counts,
        )
        .filter(
            (col("tier_rows") > horizon_attribute(horizons, "min_count"))
            & (least(*VALUE_COUNTS.values()) > 0)
        )
        .withColumnsRenamed({"doi": "publication_doi", "horizon": "duration"})
        .withColumn("computed_at", timestamp_literal(as_of))
        .select(*TREND_SCORES)
    )


def metric_totals(changes: DataFrame, updated_series: DataFrame) -> DataFrame:
    """Compute per-horizon deltas for each field's sum and non-null count (``terms``), and for the publication count.

    ``updated_series`` must contain the totals of at least the changed series, with the changes already applied.
    """
    field_deltas = (
        changes.unpivot(["horizon", "sign"], list(TIER_FIELDS), "metric", "value")
        .filter("value IS NOT NULL")
        .withColumn("magnitude", get_magnitude(col("value")))
        .groupBy(*METRIC_KEY)
        .agg(
            F.sum(to_fixed_point(col("sign") * col("value"), col("magnitude"))),
            F.sum("sign"),
        )
        .toDF(*METRIC_KEY, *METRIC_SUMS)
    )
    row_deltas = (
        changes.groupBy("doi", "horizon")
        .agg(F.sum("sign").alias("gained"))
        .filter("gained != 0")
    )
    row_counts = updated_series.groupBy("doi", "horizon").agg(
        F.sum("tier_rows").alias("tier_rows")
    )
    has_rows = col("tier_rows") > 0
    had_rows = col("tier_rows") > col("gained")
    publication_deltas = (
        row_deltas.join(row_counts, ["doi", "horizon"], "left")
        .fillna({"tier_rows": 0})
        .groupBy("horizon")
        .agg((count_if(has_rows) - count_if(had_rows)).alias("terms"))
        .selectExpr(
            "*",
            "'pub_count' AS metric",
            "0 AS magnitude",
            f"CAST(0 AS {AMOUNT_TYPE}) AS amount",
        )
    )
    return field_deltas.unionByName(publication_deltas)


def global_kpis(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Derive ``(horizon, metric, value, computed_at)`` from metric totals. Metrics with zero ``terms`` are omitted."""
    total = F.sum(from_fixed_point(col("amount"), col("magnitude")))
    terms = F.sum("terms")
    metric = col("metric")
    value = when(metric == "pub_count", terms).when(
        metric.isin(*AVERAGED_FIELDS), try_divide(total, terms)
    )
    kpis = totals.groupBy("horizon", "metric").agg(
        when(terms > 0, value.otherwise(total)).alias("value")
    )
    return kpis.filter("value IS NOT NULL").withColumn(
        "computed_at", timestamp_literal(as_of)
    )
