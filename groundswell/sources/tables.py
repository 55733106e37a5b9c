"""Partitioned Parquet tables with atomic commits through a small manifest, so a failed write publishes nothing.

Every write goes to new directories, one *part* per partition, and the manifest lists the active parts. An append adds
parts, and readers keep the latest row per key (merge-on-read). Any other change replaces only the parts of the affected
partitions. A table supports one writer at a time.

A run deletes superseded parts only if it wrote them itself. :meth:`Table.obsolete_folders` lists the rest for the
storage owner to clean up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import cached_property, lru_cache, reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from groundswell.functions.time import in_any_time_range
from groundswell.operators.points import latest, get_time_ranges_by_group
from groundswell.runtime import get_fixed_partition_count
from groundswell.schemas import Columns, SchemaError, to_ddl
from groundswell.sources.files import Folder, Journal
from groundswell.sources.layout import Layout, Part, TableSpec
from groundswell.timeline import ALL_TIME, TimeRange, from_micros, to_micros

Selection = Callable[[DataFrame], DataFrame]


class DuplicateKeyError(ValueError):
    """Raised when the rows being committed contain a duplicate key."""


class TableSlice(NamedTuple):
    """A time range of a table, optionally restricted to one group."""

    span: TimeRange = ALL_TIME
    group: str | None = None


@dataclass(frozen=True)
class TableManifest:
    """A table's committed state: its active ``parts`` and the retention cutoffs in ``kept_from``.

    ``revision`` is the last of its ``writes`` that changed rows, and ``batch`` is that write's batch name. The table
    can still be reconstructed from the parts as of any revision since ``traceable_from``.
    """

    columns: Columns
    buckets: int
    step: int = 0
    parts: Sequence[str] = ()
    writes: int = 0
    revision: int = 0
    batch: str | None = None
    traceable_from: int = 0
    kept_from: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class TableChanges:
    """The changes written to a table since revision ``after`` (exclusive)."""

    table: Table
    parts: tuple[Part, ...]
    after: int

    @property
    def is_new(self) -> Column:
        """A predicate on ``revision`` that matches the changed rows."""
        return col("revision") > self.after

    @cached_property
    def rows(self) -> DataFrame:
        """The changed rows, read back from their files."""
        return self.table.declared(self.table.scan(self.parts).filter(self.is_new))

    @cached_property
    def slices(self) -> list[TableSlice]:
        """A few slices per group that cover all changed rows."""
        spans_by_group = (
            get_time_ranges_by_group(
                self.rows, self.table.spec.time, self.table.spec.group
            )
            if self.parts
            else {}
        )
        return [
            TableSlice(span, group)
            for group, spans in spans_by_group.items()
            for span in spans
        ]


class Table:
    """A Parquet table defined by ``spec`` and stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, f"{root}/{spec.name}")
        self._pointers = Journal(spark, f"{self._folder.path}/_pointer")
        self._unwritten = TableManifest(
            dict(spec.columns), get_fixed_partition_count(spark)
        )
        self._layouts = lru_cache(
            lambda num_buckets: Layout(spark, self._folder, spec, num_buckets)
        )
        self._own_writes: set[str] = set()
        self.scan = lru_cache(maxsize=4)(lambda parts: self._layout.scan(parts))
        if self.pointer.columns != dict(spec.columns):
            raise SchemaError(
                f"{self._folder.path} holds {to_ddl(self.pointer.columns)}, not {to_ddl(spec.columns)}."
            )

    @property
    def pointer(self) -> TableManifest:
        """The table's current manifest."""
        version, state = self._pointers.latest()
        return TableManifest(**state) if version else self._unwritten

    def parts(self, slices: Sequence[TableSlice] = (TableSlice(),)) -> tuple[Part, ...]:
        """Return the active parts that overlap ``slices`` (the whole table by default), oldest first."""
        return tuple(
            part
            for part in map(self._layout.part, self.pointer.parts)
            if any(
                group in (None, part.group) and span.overlaps(part.span)
                for span, group in slices
            )
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not (manifest := self.pointer).step:
            self._record(manifest)

    def read(self, span: TimeRange = ALL_TIME, group: str | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by time range and group."""
        return self.declared(self.current([TableSlice(span, group)]))

    def current(
        self,
        slices: Sequence[TableSlice] = (TableSlice(),),
        narrow: Selection = lambda rows: rows,
    ) -> DataFrame:
        """Like :meth:`versions`, but resolved to the current rows. ``narrow`` may filter out entire keys first."""
        return self._counting(narrow(self.versions(slices)), self.parts(slices))

    def versions(self, slices: Sequence[TableSlice]) -> DataFrame:
        """Return all unexpired rows in ``slices`` with their ``revision``, including superseded versions."""
        df = self.scan(self.parts(slices)).filter(self.is_in(slices) & self.is_kept)
        return df.select(*self.spec.columns, "revision")

    def declared(self, rows: DataFrame) -> DataFrame:
        """Select the table's declared columns from scanned rows, dropping any run marker rows."""
        return (
            rows.dropna(subset=list(self.spec.keys)) if self.spec.run else rows
        ).select(*self.spec.columns)

    def is_in(self, slices: Iterable[TableSlice]) -> Column:
        """Build a predicate that matches rows in any of the slices."""
        spans_by_group, predicates = defaultdict(list), []
        for span, group in slices:
            spans_by_group[group].append(span)
        for group, spans in spans_by_group.items():
            in_range = in_any_time_range(spans, self.spec.time)
            predicates.append(
                in_range
                if group is None
                else (col(self.spec.group) == group) & in_range
            )
        return reduce(or_, predicates, lit(False))

    @property
    def is_kept(self) -> Column:
        """A predicate that matches unexpired rows."""
        expired = (
            TableSlice(TimeRange(end_us=cutoff), group or None)
            for group, cutoff in self.pointer.kept_from.items()
        )
        return reduce(
            and_, (~self.is_in([table_slice]) for table_slice in expired), lit(True)
        )

    def kept_from(self, group: str | None = None) -> datetime | None:
        """Return the retention cutoff of the table or of one group, if set. Earlier rows have expired."""
        cutoff = self.pointer.kept_from.get(group or "")
        return None if cutoff is None else from_micros(cutoff)

    def written_after(self, revision: int) -> TableChanges:
        """Return the changes written after ``revision``."""
        has_changes = revision < self.pointer.revision
        return TableChanges(
            self,
            tuple(
                part for part in self.parts() if has_changes and part.write > revision
            ),
            revision,
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> TableChanges:
        """Append ``rows``, which must have unique keys. On read, they supersede stored rows with the same keys.

        If the last change has the same ``batch`` name, the write is skipped and that change is returned.
        """
        return self._change(self.pointer, rows.drop("revision"), batch=batch)

    def replace_runs(self, runs_df: DataFrame, rows: DataFrame) -> TableChanges:
        """Replace all stored rows of the runs in ``runs_df`` with ``rows``, including runs that are now empty."""
        # Add a marker row with only the run columns for each run, so an empty run also supersedes the stored one.
        return self.append(
            rows.unionByName(runs_df.toDF(*self.spec.run), allowMissingColumns=True)
        )

    def replace_groups(self, rows: DataFrame) -> None:
        """Overwrite each group present in ``rows``. Other groups are neither read nor written."""

        def get_replaced_parts(added: Sequence[Part]) -> Sequence[Part]:
            return self.parts(
                [TableSlice(group=group) for group in {part.group for part in added}]
            )

        self._change(self.pointer, rows.drop("revision"), get_replaced_parts)

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Overwrite the whole table, unless the last change has the same ``batch`` name.

        Raises :class:`DuplicateKeyError` and leaves the table unchanged if ``rows`` contains a duplicate key.
        """

        def validate_and_get_replaced_parts(added: Sequence[Part]) -> Sequence[Part]:
            key_counts_df = (
                self.scan(tuple(added))
                .groupBy(*self.spec.keys)
                .agg(count("*").alias("copies"))
            )
            if duplicate := key_counts_df.filter("copies > 1").first():
                raise DuplicateKeyError(
                    f"{self.spec.name} would hold {duplicate.asDict()}"
                )
            return self.parts()

        self._change(
            self.pointer, rows.drop("revision"), validate_and_get_replaced_parts, batch
        )

    def upsert(self, rows: DataFrame, instead_of: DataFrame | None = None) -> None:
        """Upsert ``rows`` by key. ``instead_of`` optionally gives a superset of their keys to remove first.

        Only the partitions that contain those keys are rewritten.
        """
        manifest = self.pointer
        keys_df = (rows if instead_of is None else instead_of).select(*self.spec.keys)
        partition_exprs = self.spec.partition_labels()
        partitions_df = keys_df.select(
            *(
                partition_exprs.get(name, lit(None))
                for name in (self.spec.group, "period")
            )
        )
        affected_partitions = set(
            map(tuple, partitions_df.toDF("group", "period").distinct().collect())
        )
        parts = tuple(
            part for part in self.parts() if part.partition in affected_partitions
        )
        unchanged_df = self._counting_in(parts).join(
            keys_df, list(self.spec.keys), "left_anti"
        )
        merged_df = unchanged_df.unionByName(
            rows.select(*self.spec.columns), allowMissingColumns=True
        )
        self._change(manifest, merged_df, lambda _: parts)

    def merge(self, parts: Sequence[Part]) -> None:
        """Compact ``parts``, the newest in their partitions, to one per partition. Drop superseded and expired rows."""
        manifest = self.pointer
        write_id, added = self._write(manifest, self._counting_in(tuple(parts)))
        self._record(
            manifest, added, parts, writes=write_id, traceable_from=manifest.revision
        )

    def expire(self, cutoffs: Mapping[str | None, datetime]) -> None:
        """Expire the rows before each group's cutoff. The cutoff for ``None`` applies to all groups.

        This is a metadata-only operation. Fully expired periods are dropped from the manifest.
        """
        manifest = self.pointer
        requested = {
            group or "": to_micros(cutoff) for group, cutoff in cutoffs.items()
        }
        kept_from = manifest.kept_from | {
            group: max(ts, manifest.kept_from.get(group, ts))
            for group, ts in requested.items()
        }

        def has_expired(part: Part) -> bool:
            return any(
                not part.span.overlaps(TimeRange(kept_from.get(group)))
                for group in ("", part.group)
            )

        if kept_from != manifest.kept_from:
            self._record(
                manifest, dropped=filter(has_expired, self.parts()), kept_from=kept_from
            )

    def sweep(self) -> None:
        """Delete the directories written by this run that the manifest does not reference."""
        self._layout.forget(unreferenced := self._unused(self._own_writes))
        for name in unreferenced:
            self._folder.remove(name)
            self._own_writes.discard(name)
            # The next write can reuse an uncommitted write's ID, and a cached scan would miss the new files.
            self.scan.cache_clear()

    def obsolete_folders(self) -> list[str]:
        """List unreferenced directories. They are safe to delete while no job is writing to the table."""
        return [
            f"{self._folder.path}/{name}"
            for name in self._unused(self._folder.matching(["write=*"]))
        ]

    @property
    def _layout(self) -> Layout:
        return self._layouts(self.pointer.buckets)

    def _unused(self, write_folders: Iterable[str]) -> list[str]:
        referenced = set(self.pointer.parts)
        unreferenced = []
        active_writes = {folder.partition("/")[0] for folder in referenced}
        for name in sorted(write_folders):
            candidates = (
                [part.folder for part in self._layout.parts_in(name)]
                if name in active_writes
                else [name]
            )
            unreferenced += [
                folder for folder in candidates if folder not in referenced
            ]
        return unreferenced

    def _counting_in(self, parts: tuple[Part, ...]) -> DataFrame:
        return self._counting(
            self.scan(parts)
            .filter(self.is_kept)
            .select(*self.spec.columns, "revision"),
            parts,
        )

    def _counting(self, rows: DataFrame, parts: Sequence[Part]) -> DataFrame:
        spec = self.spec
        if not spec.keys or len({part.partition for part in parts}) == len(parts):
            return rows
        if spec.run:
            latest_revisions_df = rows.groupBy(*spec.run).agg(
                F.max("revision").alias("revision")
            )
            return rows.join(latest_revisions_df, [*spec.run, "revision"], "left_semi")
        if spec.summed:
            agg_exprs = [
                F.max("revision").alias("revision"),
                *(F.sum(name).alias(name) for name in spec.summed),
            ]
            return (
                rows.groupBy(*spec.keys)
                .agg(*agg_exprs)
                .filter(" OR ".join(f"`{name}` != 0" for name in spec.summed))
            )
        return latest(rows, spec.keys, [*map(expr, spec.version), "revision"])

    def _change(
        self,
        manifest: TableManifest,
        rows: DataFrame,
        get_replaced_parts: Callable[[Sequence[Part]], Sequence[Part]] = lambda _: (),
        batch: str | None = None,
    ) -> TableChanges:
        if batch is not None and batch == manifest.batch:
            return self.written_after(manifest.revision - 1)
        write_id, added = self._write(manifest, rows)
        dropped = get_replaced_parts(added)
        traceable_from = write_id if dropped else manifest.traceable_from
        self._record(
            manifest,
            added,
            dropped,
            writes=write_id,
            revision=write_id,
            batch=batch,
            traceable_from=traceable_from,
        )
        return TableChanges(self, tuple(added), write_id - 1)

    def _write(
        self, manifest: TableManifest, rows: DataFrame
    ) -> tuple[int, list[Part]]:
        """Stage uncommitted parts. Rows without a revision get the write ID as their revision."""
        write_id = manifest.writes + 1
        while not self._folder.claim(folder := f"write={write_id}"):
            write_id += 1
        self._own_writes.add(folder)
        revision = (
            coalesce("revision", lit(write_id))
            if "revision" in rows.columns
            else lit(write_id)
        )
        self._layout.write(folder, rows, revision)
        return write_id, self._layout.parts_in(folder)

    def _record(
        self,
        manifest: TableManifest,
        added: Iterable[Part] = (),
        dropped: Iterable[Part] = (),
        **changes,
    ) -> None:
        dropped_folders = {part.folder for part in dropped}
        parts = [
            *(folder for folder in manifest.parts if folder not in dropped_folders),
            *(part.folder for part in added),
        ]
        self._pointers.record(
            manifest.step + 1,
            asdict(replace(manifest, step=manifest.step + 1, parts=parts, **changes)),
        )
