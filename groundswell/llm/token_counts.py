"""Compute exact token statistics for any context limit from a single histogram of document lengths.

``k`` distinct lengths require at least ``k (k - 1) / 2`` tokens, so the histogram has at most about
``sqrt(2 * total_tokens)`` rows. Every step after the aggregation runs on this small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lead, lit, zeroifnull


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` value, with suffix sums. Null lengths are treated as zero.

    - ``n_docs``: number of documents of this length;
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length;
    - ``total_docs``, ``total_tokens``: document and token counts across all lengths;
    - ``quantile``: fraction of documents of at most this length;
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length.

    Duplicate rows are counted separately and other columns are ignored. Empty input returns no rows.
    """
    length = zeroifnull("n_tokens").cast("bigint").alias("n_tokens")
    length_counts = lengths.groupBy(length).agg(count("*").alias("n_docs"))
    suffix_window = Window.orderBy(desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_count = F.sum("n_docs")
    token_count = F.sum(col("n_docs") * col("n_tokens"))
    return length_counts.select(
        "*",
        doc_count.over(suffix_window).alias("docs_at_least"),
        token_count.over(suffix_window).alias("tokens_at_least"),
        doc_count.over(full_window).alias("total_docs"),
        token_count.over(full_window).alias("total_tokens"),
    ).selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the documents truncated, tokens kept and tokens lost for each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("A context limit cannot be negative.")
    # Match each limit to the smallest length at or above it, falling back to the maximum length.
    matched_limits = (
        histogram.withColumn(
            "shorter",
            lead("n_tokens", default=-1).over(Window.orderBy(desc("n_tokens"))),
        )
        .withColumn(
            "context_limit", explode(lit(sorted(set(limits))).cast("array<bigint>"))
        )
        .filter(
            "context_limit > shorter AND (context_limit <= n_tokens OR docs_at_least = n_docs)"
        )
    )
    return matched_limits.selectExpr(
        "context_limit",
        "docs_at_least - IF(context_limit >= n_tokens, n_docs, 0) AS docs_cut",
        "tokens_at_least - least(context_limit, n_tokens) * docs_at_least AS tokens_lost",
        "total_tokens - tokens_lost AS tokens_kept",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents."""
    if not all(0 <= prob <= 1 for prob in probabilities):
        raise ValueError("A share lies between 0 and 1.")
    # Use decimals because 0.07 * 100 is greater than 7 in floating point.
    decimal_probs = lit(
        [Decimal(str(prob)) for prob in sorted(set(probabilities))]
    ).cast("array<decimal(16, 15)>")
    return (
        histogram.withColumn("share", explode(decimal_probs))
        .filter(
            "greatest(ceil(share * total_docs), 1) - (total_docs - docs_at_least) BETWEEN 1 AND n_docs"
        )
        .select(col("share").cast("double"), "n_tokens")
    )
