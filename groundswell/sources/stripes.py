"""SQL builders that split a database table into roughly equal range partitions for parallel JDBC reads."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# java.sql.Types codes: TINYINT, BIGINT, NUMERIC, DECIMAL, INTEGER, SMALLINT, FLOAT, REAL, DOUBLE; and VARCHAR.
NUMBER_TYPES = (-6, -5, 2, 3, 4, 5, 6, 7, 8)
TEXT_TYPE = 12
MAX_SORT_KEYS = 3
SAMPLE_ROWS_PER_PARTITION = 48
# Golden-ratio (Fibonacci) hashing modulo this prime samples row numbers evenly and avoids periodic patterns.
MODULUS = 2_147_483_647
GOLDEN_STEP = 1_327_217_885


class SortKey(NamedTuple):
    """A non-null SQL ``expression`` used to order rows."""

    expression: str
    is_text: bool

    def literal(self, value: str) -> str:
        """Return an approximate SQL literal. Text is truncated at a backslash, an escape character in some databases."""
        if self.is_text:
            return "'" + value.partition("\\")[0].replace("'", "''") + "'"
        return value if math.isfinite(float(value)) else "0"


def select_sort_keys(jdbc_types: Mapping[str, int]) -> list[SortKey]:
    """Return sort keys for the first :data:`MAX_SORT_KEYS` columns with a sortable JDBC type."""
    sortable = {
        column: code == TEXT_TYPE
        for column, code in jdbc_types.items()
        if code in (*NUMBER_TYPES, TEXT_TYPE)
    }
    null_defaults = {True: "''", False: "0"}
    keys = [
        SortKey(f"COALESCE({column}, {null_defaults[is_text]})", is_text)
        for column, is_text in sortable.items()
    ]
    return keys[:MAX_SORT_KEYS]


def build_sample_query(
    table: str, sort_keys: Sequence[SortKey], row_count: int, num_partitions: int
) -> str:
    """Build a single-scan query for the sorted keys of about :data:`SAMPLE_ROWS_PER_PARTITION` rows per partition."""
    aliases = [f"key_{i}" for i in range(len(sort_keys))]
    key_exprs = ", ".join(
        f"{key.expression} AS {alias}" for key, alias in zip(sort_keys, aliases)
    )
    threshold = min(
        MODULUS * SAMPLE_ROWS_PER_PARTITION * num_partitions // max(row_count, 1) + 1,
        MODULUS,
    )
    return f"""SELECT {", ".join(aliases)} FROM (SELECT {key_exprs}, ROW_NUMBER() OVER () AS place FROM {table}) numbered
        WHERE MOD(MOD(place, {MODULUS}) * {GOLDEN_STEP}, {MODULUS}) < {threshold} ORDER BY {", ".join(aliases)}"""


def build_partition_predicates(
    sort_keys: Sequence[SortKey], bounds: Sequence[Sequence[str]]
) -> list[str]:
    """Build one predicate per partition, split at the key values in ``bounds``. Every row matches exactly one."""

    def build_less_than(keys: Sequence[SortKey], bound: Sequence[str]) -> str:
        key = keys[0].expression
        literal = keys[0].literal(bound[0])
        tiebreaker = (
            f" OR {key} = {literal} AND ({build_less_than(keys[1:], bound[1:])})"
            if keys[1:]
            else ""
        )
        return f"{key} < {literal}{tiebreaker}"

    if not bounds:
        return ["1 = 1"]
    cases = " ".join(
        f"WHEN {build_less_than(sort_keys, bound)} THEN {partition}"
        for partition, bound in enumerate(bounds)
    )
    return [
        f"CASE {cases} ELSE {len(bounds)} END = {partition}"
        for partition in range(len(bounds) + 1)
    ]
