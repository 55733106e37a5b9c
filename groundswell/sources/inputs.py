"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from groundswell.operators.points import deduplicate_points
from groundswell.operators.topics import leading_entities
from groundswell.runtime import run_concurrently, get_session_for_input_size
from groundswell.schemas import DIMENSIONS, INPUTS, SchemaError, to_ddl
from groundswell.settings import HORIZONS, Horizon, Topic, build_horizon_chain
from groundswell.sources.database import Database
from groundswell.sources.files import Folder

# Settings are embedded in query plans, so their tables must be small.
MAX_SETTINGS_ROWS = 10_000
# Tables that continuously receive new files, possibly in nested directories. They may not have any files yet.
LANDING_TABLES = ("discussion_messages", "raw_points")


@dataclass(frozen=True)
class Inputs:
    """Reader for the :data:`~groundswell.schemas.INPUTS` tables, each stored as ``<name>.parquet`` in ``folder``.

    If ``database`` is set, the ``in_database`` tables (by default the five dimensions) are read from it instead.
    ``paths`` overrides the location of individual tables.

    ``spark`` is replaced by :func:`~groundswell.runtime.get_session_for_input_size`, based on the landing tables' size.
    """

    spark: SparkSession
    folder: str
    database: Database | None = None
    in_database: Sequence[str] = DIMENSIONS
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        input_bytes = sum(
            Folder(self.spark, self.path(name)).stamp("")[0]
            for name in LANDING_TABLES
            if self.has(name)
        )
        object.__setattr__(
            self, "spark", get_session_for_input_size(self.spark, input_bytes)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if self._is_in_database(name):
            return self.database.read(name).select(*INPUTS[name])
        return self._reader(name).schema(to_ddl(INPUTS[name])).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the path of a table's file or directory."""
        return self.paths.get(name, f"{self.folder}/{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether a table's file or directory exists."""
        return Folder(self.spark, self.path(name)).has("")

    def edition(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of the given tables changes."""

        def get_fingerprint(name: str) -> object:
            if self._is_in_database(name):
                return self.database.edition(name)
            return sorted(self[name].inputFiles()), Folder(
                self.spark, self.path(name)
            ).stamp("")

        return hashlib.sha256(
            repr(list(map(get_fingerprint, names))).encode()
        ).hexdigest()

    def check(self, *names: str) -> None:
        """Raise :class:`~groundswell.schemas.SchemaError` if a declared column is missing or has the wrong type.

        Without this check, a missing column is read as null. Timestamps without a time zone are accepted as UTC.
        """
        errors = []
        actual_schemas = run_concurrently(
            self.spark, *(partial(self._stored_types, name) for name in names)
        )
        for name, actual_types in zip(names, actual_schemas):
            for column, expected_type in INPUTS[name].items():
                if column not in actual_types:
                    errors.append(f"{name} has no column {column}")
                elif actual_types[column].removesuffix("_ntz") != expected_type:
                    errors.append(
                        f"{name}.{column} is {actual_types[column]}, not {expected_type}"
                    )
        if errors:
            raise SchemaError("; ".join(errors))

    def points(self) -> DataFrame:
        """Return deduplicated points from the write log (last write wins)."""
        return deduplicate_points(self["raw_points"])

    def leading_entities(self) -> DataFrame:
        """Return the top entities for each publication."""
        return leading_entities(self["discussion_data_points"], self["discussion_data"])

    def horizons(self) -> tuple[Horizon, ...]:
        """Return the configured horizons, finest first, or the defaults if the table does not exist."""
        return (
            build_horizon_chain(row[1:] for row in self._settings("horizons"))
            if self.has("horizons")
            else HORIZONS
        )

    def topics(self) -> tuple[Topic, ...]:
        """Return the tracked topics."""
        return tuple(Topic(*row) for row in self._settings("topics"))

    def _is_in_database(self, name: str) -> bool:
        return self.database is not None and name in self.in_database

    def _stored_types(self, name: str) -> dict[str, str]:
        if self._is_in_database(name):
            return self.database.column_types(name)
        if name in LANDING_TABLES and not self[name].inputFiles():
            return dict(INPUTS[name])
        return dict(self._reader(name).parquet(self.path(name)).dtypes)

    def _reader(self, name: str) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", name in LANDING_TABLES)

    def _settings(self, name: str) -> list[Row]:
        rows = self[name].take(MAX_SETTINGS_ROWS + 1)
        if len(rows) > MAX_SETTINGS_ROWS:
            raise ValueError(
                f"{name} holds settings and may not have more than {MAX_SETTINGS_ROWS} rows."
            )
        return sorted(rows)
