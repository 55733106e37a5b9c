"""Compact tables per partition by merging small writes and dropping superseded and expired rows.

Partitions with no new writes and no expired rows are never read. Elsewhere, a part is rewritten only once its expired
rows plus the rows in newer parts reach its own live row count. This keeps both the parts per partition and the write
amplification logarithmic, and a run with little input usually writes little.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql.functions import col, count, count_if, lit, struct

from groundswell.runtime import run_concurrently
from groundswell.sources.files import Folder
from groundswell.sources.layout import Part
from groundswell.sources.store import Store
from groundswell.sources.tables import Table
from groundswell.timeline import TimeRange


class PartSize(NamedTuple):
    """Counts of retained and expired rows in a part."""

    kept: int = 0
    expired: int = 0


class StorageUsage(NamedTuple):
    """Size in bytes of a store's live table data and of its obsolete folders."""

    live: int
    obsolete: int


def count_parts_to_merge(sizes: Sequence[PartSize], thorough: bool = False) -> int:
    """Return how many of a partition's newest parts to merge, given the part ``sizes`` ordered oldest first."""
    for index, size in enumerate(sizes):
        gain = size.expired + sum(map(sum, sizes[index + 1 :]))
        if (
            gain
            and (thorough or gain >= size.kept)
            or not size.kept
            and index + 1 < len(sizes)
        ):
            return len(sizes) - index
    return 0


def _find_partitions_to_compact(table: Table) -> list[list[Part]]:
    """Return the parts of each partition that has multiple parts or starts before a retention cutoff."""
    partitions = defaultdict(list)
    cutoffs = table.pointer.kept_from
    for part in table.parts():
        partitions[part.partition].append(part)

    def starts_before_cutoff(part: Part) -> bool:
        return any(
            part.span.overlaps(TimeRange(end_us=cutoffs[group]))
            for group in {"", part.group} & set(cutoffs)
        )

    return [
        parts
        for parts in partitions.values()
        if len(parts) > 1 or starts_before_cutoff(parts[0])
    ]


def _get_part_sizes(table: Table, parts: tuple[Part, ...]) -> dict[Part, PartSize]:
    spec = table.spec
    key_cols = [
        col(name) if name else lit(None)
        for name in ("write", spec.group, spec.time and "period")
    ]
    counts = (
        table.scan(parts)
        .groupBy(struct(*key_cols))
        .agg(count_if(table.is_kept), count("*"))
    )
    sizes_by_key = {
        tuple(key): PartSize(retained, total - retained)
        for key, retained, total in counts.collect()
    }
    return {
        part: sizes_by_key.get((part.write, *part.partition), PartSize())
        for part in parts
    }


def compact_table(table: Table, thorough: bool = False) -> None:
    """Merge the parts that meet the compaction threshold, then delete obsolete data written by this run.

    A ``thorough`` compaction leaves one part per partition and no expired rows, regardless of cost.
    """
    if partitions := _find_partitions_to_compact(table):
        sizes = _get_part_sizes(
            table, tuple(part for parts in partitions for part in parts)
        )
        to_merge = []
        for parts in partitions:
            to_merge += parts[
                len(parts)
                - count_parts_to_merge([sizes[part] for part in parts], thorough) :
            ]
        if to_merge:
            table.merge(to_merge)
    table.sweep()


def compact(store: Store, thorough: bool = False) -> None:
    """Apply :func:`compact_table` to the tables opened by this run."""
    run_concurrently(
        store.spark,
        *(partial(compact_table, table, thorough) for table in store.opened_tables),
    )


def get_storage_usage(store: Store) -> StorageUsage:
    """Return the storage usage of the tables opened by this run."""

    def get_folder_size(path: str) -> int:
        return Folder(store.spark, path).stamp("")[0]

    tables = store.opened_tables
    live_bytes = sum(
        get_folder_size(f"{store.root}/{table.spec.name}/{part.folder}")
        for table in tables
        for part in table.parts()
    )
    return StorageUsage(
        live_bytes,
        sum(
            get_folder_size(folder)
            for table in tables
            for folder in table.obsolete_folders()
        ),
    )
