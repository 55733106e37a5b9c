"""Data quality rules for the five dimension tables used to build leaderboards and digests."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when, zeroifnull

from groundswell.runtime import union_all


class ForeignKey(NamedTuple):
    """A referential integrity ``rule``: every value of ``table.column`` must exist in ``target.key``."""

    table: str
    rule: str
    column: str
    target: str
    key: str


# Row-level rules per table, mapping each rule name to the SQL condition that flags a violation.
ROW_RULES = {
    "publications": {
        "no_title": "coalesce(title, '') = ''",
        "year_mismatch": "year != year(pub_date)",
    },
    "authors": {"no_name": "coalesce(name, '') = ''"},
    "discussion_data": {"no_value": "coalesce(value, '') = ''"},
    "discussion_data_points": {"no_count": "count IS NULL"},
}
FOREIGN_KEYS = (
    ForeignKey(
        "discussion_data_points",
        "unknown_doi",
        "publication_doi",
        "publications",
        "doi",
    ),
    ForeignKey(
        "discussion_data_points",
        "unknown_term",
        "discussion_data_point_id",
        "discussion_data",
        "id",
    ),
    ForeignKey(
        "publication_authors", "unknown_doi", "publication_doi", "publications", "doi"
    ),
    ForeignKey("publication_authors", "unknown_author", "author_id", "authors", "id"),
)
UNIQUE_ROW_TABLES = ("publication_authors",)


def _aggregate_rule_results(
    table: str, df: DataFrame, checked: Column, failed: Mapping[str, Column]
) -> DataFrame:
    """Sum the checked and failed row counts per rule. Each row of ``df`` may represent several source rows."""
    sums = (
        zeroifnull(F.sum(count)).alias(name)
        for name, count in {"checked": checked, **failed}.items()
    )
    totals = df.agg(lit(table).alias("table_name"), *sums)
    return totals.unpivot(["table_name", "checked"], list(failed), "rule", "failed")


def validate_dimensions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, rule, checked, failed)`` for every data quality rule.

    Foreign keys are aggregated before the lookup, so a skewed key is joined only once.
    """
    row_count, results = col("count"), []
    for table, rules in ROW_RULES.items():
        failed = {
            rule: expr(condition).cast("int") for rule, condition in rules.items()
        }
        results.append(_aggregate_rule_results(table, tables[table], lit(1), failed))
    for table, rule, column, target, key in FOREIGN_KEYS:
        target_keys = tables[target].select(
            col(key).alias(column), lit(True).alias("known")
        )
        joined = (
            tables[table]
            .select(column)
            .groupBy(column)
            .count()
            .join(target_keys, column, "left")
        )
        results.append(
            _aggregate_rule_results(
                table, joined, row_count, {rule: when(isnull("known"), row_count)}
            )
        )
    for table in UNIQUE_ROW_TABLES:
        distinct_rows = tables[table].groupBy(*tables[table].columns).count()
        results.append(
            _aggregate_rule_results(
                table, distinct_rows, row_count, {"repeated": row_count - 1}
            )
        )
    return union_all(results).select("table_name", "rule", "checked", "failed")
