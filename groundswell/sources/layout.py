"""Physical table layout: partitioned by write, group and period, and optionally bucketed and sorted.

Spark only supports bucketing through its catalog, so a bucketed table is registered as an external table, which does
not own its files. Its directories are registered as partitions on first read.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from groundswell.functions.time import window_number
from groundswell.runtime import COMPRESSION, empty_frame, session_setting
from groundswell.schemas import Columns, to_ddl
from groundswell.sources.files import Folder
from groundswell.timeline import ALL_TIME, DAY_S, SECOND_US, TimeRange

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, merge rules and physical layout, independent of data volume.

    Rows are deduplicated on ``keys``: the highest ``version`` expressions win, with ties going to the latest write.
    Alternatively, their ``summed`` columns are summed per key. Without keys, all rows are kept. If a subset of the keys
    identifies a ``run``, the latest write of a run replaces all of that run's rows.

    The table is partitioned by its ``group`` column and by periods of its ``time`` column, and its files are sorted by
    time. A period spans ``period_days``, overridden per group by ``longer_periods``. If ``bucketed_by`` is a subset of
    the keys, Spark deduplicates without a shuffle. Parquet Bloom filters are written for the ``sought_by`` column.
    """

    name: str
    columns: Columns
    keys: Sequence[str] = ()
    version: Sequence[str] = ()
    summed: Sequence[str] = ()
    run: Sequence[str] = ()
    group: str | None = None
    time: str | None = None
    period_days: int = 7
    longer_periods: Mapping[str, int] = field(default_factory=dict)
    bucketed_by: Sequence[str] = ()
    sought_by: str | None = None

    def period_s(self, group: str | None) -> int:
        """Return the length of a group's partition period in seconds."""
        return self.longer_periods.get(group, self.period_days) * DAY_S

    def partition_labels(self) -> dict[str, Column]:
        """Return the expression for each partition column."""
        partition_exprs = {self.group: col(self.group)} if self.group else {}
        if self.time:
            period_length = lit(self.period_s(None))
            for group in self.longer_periods:
                period_length = when(
                    col(self.group) == group, self.period_s(group)
                ).otherwise(period_length)
            partition_exprs["period"] = window_number(self.time, period_length)
        return partition_exprs


class Part(NamedTuple):
    """The output of one ``write`` to one partition, stored in ``folder``, with timestamps within ``span``."""

    write: int
    group: str | None
    period: int | None
    span: TimeRange
    folder: str

    @property
    def partition(self) -> tuple[str | None, int | None]:
        """The ``(group, period)`` partition key."""
        return self.group, self.period

    @property
    def labels(self) -> list[str]:
        """The write ID and non-null partition values as strings."""
        return [
            str(value) for value in (self.write, *self.partition) if value is not None
        ]


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Layout:
    """Writes and scans the parts of table ``spec`` in ``folder``. Each row records the ``revision`` that produced it."""

    def __init__(
        self, spark: SparkSession, folder: Folder, spec: TableSpec, buckets: int
    ):
        self._spark = spark
        self._folder = folder
        self._spec = spec
        self._buckets = buckets
        columns = {**spec.columns, "revision": "bigint"}
        self._labels = {
            name: columns.get(name, "bigint")
            for name in (spec.group, spec.time and "period")
            if name
        }
        self._stored = {
            name: dtype for name, dtype in columns.items() if name != spec.group
        }
        self._entered: set[Part] = set()

    def part(self, path: str) -> Part:
        """Parse a Hive-style partition path into a :class:`Part`."""
        segments = (segment.split("=", 1) for segment in path.split("/"))
        partition_values = {
            name: unquote(value)
            for name, value in segments
            if value != NULL_PARTITION_VALUE
        }
        group = partition_values.get(self._spec.group)
        period = None
        time_range = ALL_TIME
        if "period" in partition_values:
            period = int(partition_values["period"])
            period_us = self._spec.period_s(group) * SECOND_US
            time_range = TimeRange(period * period_us, (period + 1) * period_us)
        return Part(int(partition_values["write"]), group, period, time_range, path)

    def parts_in(self, write_dir: str) -> list[Part]:
        """List the parts stored under one write's directory."""
        return list(
            map(
                self.part,
                self._folder.matching(
                    [write_dir, *(f"{name}=*" for name in self._labels)]
                ),
            )
        )

    def write(self, write_dir: str, rows: DataFrame, revision: Column) -> None:
        """Write rows as Parquet to a new directory."""
        spec = self._spec
        path = f"{self._folder.path}/{write_dir}"
        columns = self._stored | self._labels
        # Add the revision after the shuffle so that the generated code for upstream stages is compiled only once.
        input_df = (
            rows.repartition(self._buckets, *spec.bucketed_by)
            if spec.bucketed_by
            else rows
        )
        with_metadata_df = input_df.withColumns(
            {**spec.partition_labels(), "revision": revision}
        )
        typed_df = with_metadata_df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in columns.items()
            )
        )
        # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping by time.
        with session_setting(
            rows.sparkSession,
            "spark.sql.parquet.outputTimestampType",
            "TIMESTAMP_MICROS",
        ):
            if not spec.bucketed_by:
                rebalanced_df = typed_df.hint("rebalance", *self._labels)
                sorted_df = (
                    rebalanced_df.sortWithinPartitions(*self._labels, spec.time)
                    if spec.time
                    else rebalanced_df
                )
                sorted_df.write.partitionBy(*self._labels).options(
                    **self._options
                ).parquet(path)
                return
            name = self._external_table(path, self._labels)
            try:
                typed_df.write.insertInto(name)
            finally:
                self._spark.sql(f"DROP TABLE {name}")

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts, including their ``write`` and partition columns."""
        partition_columns = {"write": "bigint"} | self._labels
        path = self._folder.path
        if not parts:
            return empty_frame(self._spark, self._stored | partition_columns)
        if not self._spec.bucketed_by:
            reader = self._spark.read.schema(
                to_ddl(self._stored | partition_columns)
            ).option("basePath", path)
            return reader.parquet(*(f"{path}/{part.folder}" for part in parts))
        with _catalog_lock:
            if unregistered := set(parts) - self._entered:
                clauses = (
                    f"{self._entry(part)} LOCATION {_quote_literal(f'{path}/{part.folder}')}"
                    for part in unregistered
                )
                name = self._external_table(path, partition_columns)
                self._spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}"
                )
                self._entered |= unregistered
        partition_keys = ", ".join(
            _quote_literal("/".join(part.labels)) for part in parts
        )
        return self._spark.table(self._catalog_name(path)).filter(
            f"concat_ws('/', {', '.join(partition_columns)}) IN ({partition_keys})"
        )

    def forget(self, deleted_dirs: Sequence[str]) -> None:
        """Drop the catalog partitions of deleted directories so that they do not accumulate in streaming jobs."""
        with _catalog_lock:
            if stale_parts := {
                part
                for part in self._entered
                if {part.folder, f"write={part.write}"} & set(deleted_dirs)
            }:
                name = self._catalog_name(self._folder.path)
                self._spark.sql(
                    f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(self._entry, stale_parts))}"
                )
                self._entered -= stale_parts

    def _entry(self, part: Part) -> str:
        assignments = (
            f"`{name}` = {_quote_literal(value)}"
            for name, value in zip(["write", *self._labels], part.labels)
        )
        return f"PARTITION ({', '.join(assignments)})"

    @property
    def _options(self) -> dict[str, str]:
        options = {"compression": COMPRESSION}
        if not self._spec.sought_by:
            return options
        # Adaptive Bloom filters are sized to the number of distinct values in each row group.
        bloom_flags = f"enabled#{self._spec.sought_by}", "adaptive.enabled"
        return options | {
            f"parquet.bloom.filter.{flag}": "true" for flag in bloom_flags
        }

    def _catalog_name(self, path: str) -> str:
        digest = hashlib.sha256(
            repr((path, self._spec, self._buckets)).encode()
        ).hexdigest()
        return f"groundswell_{self._spec.name}_{digest[:16]}"

    def _external_table(self, path: str, partition_columns: Columns) -> str:
        spec, name = self._spec, self._catalog_name(path)
        sort_columns = dict.fromkeys(filter(None, [spec.time, *spec.bucketed_by]))
        options = ", ".join(
            " ".join(map(_quote_literal, option))
            for option in [("path", path), *self._options.items()]
        )
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self._stored | partition_columns)}) USING parquet OPTIONS ({options})
            {f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""}
            CLUSTERED BY ({", ".join(spec.bucketed_by)}) SORTED BY ({", ".join(sort_columns)}) INTO {self._buckets} BUCKETS"""
        )
        return name
