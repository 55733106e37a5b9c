"""Merge discussion data stored under DOI variants into the matching catalogued publications."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    translate,
    trim,
)

from groundswell.jobs.ingest import quarantine_writes
from groundswell.jobs.tiers import replace_points, full_time_ranges, roll_up_incremental
from groundswell.operators.points import POINT_KEY_COLUMNS, latest
from groundswell.runtime import materialize
from groundswell.sources.store import RAW_TIER, Store

TOTALS = {
    "rows": "count(*)",
    "count": "CAST(sum(count) AS bigint)",
    "score": "sum(score)",
}


def _normalize_doi() -> Column:
    lowercased = translate(trim("doi"), ascii_uppercase, ascii_lowercase)
    return regexp_replace(lowercased, r"\Adoi:", "").alias("plain")


def find_doi_variants(dois: DataFrame, publications: DataFrame) -> DataFrame:
    """Return ``(doi, merged_into)`` for each uncatalogued DOI that matches exactly one catalogued DOI once normalized.

    Normalization trims surrounding spaces, lowercases A-Z and strips a leading ``doi:``.
    """
    doi_lookup = publications.groupBy(_normalize_doi()).agg(
        F.min("doi").alias("merged_into"), count("*").alias("listed")
    )
    unmatched = dois.select("doi").distinct().join(publications, "doi", "left_anti")
    return (
        unmatched.select("doi", _normalize_doi())
        .join(doi_lookup.filter("listed = 1"), "plain")
        .select("doi", "merged_into")
    )


def _compute_totals(store: Store, affected_dois: DataFrame, prefix: str) -> DataFrame:
    rows = store.read_tiers(full_time_ranges(store.tiers)).join(
        affected_dois, "doi", "left_semi"
    )
    return rows.groupBy("tier", "doi").agg(
        *(F.expr(expr).alias(f"{prefix}_{name}") for name, expr in TOTALS.items())
    )


def merge_doi_variants(store: Store, publications: DataFrame) -> DataFrame:
    """Reassign the points of the DOIs found by :func:`find_doi_variants` to their catalogued DOI in every tier.

    Key conflicts are resolved by last-write-wins, and superseded writes are quarantined as ``outranked``. Returns the
    ``old_`` and ``new_`` rows, count and score per tier and source or target DOI. Expired points cannot be reassigned,
    so their contribution to coarser tiers stays in the source DOI's ``new_`` totals. The merge is idempotent and can be
    rerun after an interruption.
    """
    roll_up_incremental(store)
    # The coarsest tier never expires, so it has every DOI.
    doi_mapping = materialize(
        find_doi_variants(
            store.read_tiers(full_time_ranges(store.tiers[-1:])), publications
        )
    )
    target_dois = doi_mapping.select(col("merged_into").alias("doi")).distinct()
    affected_dois = materialize(
        doi_mapping.unionByName(target_dois, allowMissingColumns=True)
    )
    old_totals = materialize(_compute_totals(store, affected_dois, "old"))

    points = store[RAW_TIER].read(store.open_times())
    variants = materialize(points.join(doi_mapping, "doi"))
    if not variants.isEmpty():
        target_keys = variants.select("ts", col("merged_into").alias("doi"))
        candidates = variants.unionByName(
            points.join(target_keys, POINT_KEY_COLUMNS, "left_semi"),
            allowMissingColumns=True,
        )
        remapped = candidates.withColumn("doi", coalesce("merged_into", "doi")).select(
            *RAW_TIER.columns
        )
        latest_points = materialize(
            latest(
                remapped, RAW_TIER.keys, [F.expr(order) for order in RAW_TIER.version]
            )
        )
        superseded = candidates.join(
            latest_points, ["seq", "origin"], "left_anti"
        ).select(*RAW_TIER.columns)
        quarantine_writes(store, superseded, lit("outranked"))
        replace_points(store, variants, latest_points)

    report = old_totals.join(
        materialize(_compute_totals(store, affected_dois, "new")),
        ["tier", "doi"],
        "full",
    ).fillna(0)
    return report.join(affected_dois, "doi").select(
        "tier", "doi", "merged_into", *report.columns[2:]
    )
