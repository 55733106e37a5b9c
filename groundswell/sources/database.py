"""JDBC access to the database that holds the publication catalogue, the trend snapshot and the topic table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json, xxhash64

from groundswell.runtime import is_single_process
from groundswell.sources import stripes

URL_SETTING = "spark.groundswell.databaseUrl"
STAGING_ATTEMPTS = 3
# By default Spark maps strings to CLOB in some databases, and CLOB columns cannot be compared.
KEY_TYPE = "VARCHAR(4000)"
# Flag in the merge staging table: 1 upserts the key's row and 0 deletes it.
KEEP_ROW_COLUMN = "row_stays"


def _quote_identifier(column: str) -> str:
    return f'"{column}"'


def _key_column_type_options(rows: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Return writer options that create string ``keys`` as VARCHAR so that they can be compared."""
    types = [
        f"`{name}` {KEY_TYPE}"
        for name, dtype in rows.dtypes
        if name in keys and dtype == "string"
    ]
    return {"createTableColumnTypes": ", ".join(types)} if types else {}


@dataclass(frozen=True)
class Database:
    """A JDBC client for ``url`` and its ``properties``, using at most ``connections`` concurrent connections.

    ``names`` maps this library's table names to physical ones. ``split_by`` optionally sets how each table is
    partitioned for reading: by the quantiles of one column, or by predicates where every row matches exactly one.
    ``editions`` optionally maps a table to a cheap query whose result changes whenever the table does. ``same_text`` is
    the SQL template for exact equality of string keys; a case-insensitive database needs a binary collation here.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    names: Mapping[str, str] = field(default_factory=dict)
    split_by: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    editions: Mapping[str, str] = field(default_factory=dict)
    same_text: str = "{0} = {1} AND LENGTH({0}) = LENGTH({1})"

    def read(self, table: str) -> DataFrame:
        """Read a full table in roughly equal-sized partitions and lowercase its column names."""
        # Disable predicate pushdown, because databases may ignore case or trailing spaces when comparing strings.
        options = {
            "fetchsize": "10000",
            "pushDownPredicate": "false",
            **self.properties,
        }
        name = self.names.get(table, table)
        split = self.split_by.get(table)
        predicates = (
            self._stripes(name, split)
            if split is None or isinstance(split, str)
            else list(split)
        )
        rows = self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=options
        )
        return rows.toDF(*map(str.lower, rows.columns))

    def column_types(self, table: str) -> dict[str, str]:
        """Map a table's lowercased column names to their Spark data types."""
        return {name.lower(): dtype for name, dtype in self._unread(table).dtypes}

    def edition(self, table: str) -> str:
        """Return a fingerprint for change detection. Scans the full table unless ``editions`` has a query for it."""
        if table in self.editions:
            reader = self.spark.read.format("jdbc").options(
                url=self.url, **self.properties
            )
            return str(reader.option("query", self.editions[table]).load().first())
        checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20, 0)"))
        return str(tuple(self.read(table).agg(count("*"), checksum).first()))

    def create(self, table: str, rows: DataFrame, keys: Sequence[str] = ()) -> None:
        """Create a table with the schema of ``rows`` and an index on ``keys``, unless it already exists."""
        name = self.names.get(table, table)
        try:
            self._writer(name, rows.limit(0)).save(
                **_key_column_type_options(rows, keys)
            )
        except AnalysisException as exc:
            if "already exists" not in str(exc):
                raise
        else:
            self.transact(
                [
                    f"CREATE INDEX {name}_key ON {name} ({', '.join(map(_quote_identifier, keys))})"
                ]
                if keys
                else []
            )

    def load_if_empty(self, table: str, rows: DataFrame) -> None:
        """Atomically load ``rows`` into ``table`` if it is missing or empty; otherwise do nothing."""
        self.create(table, rows)
        if self._unread(table).isEmpty():
            self.replace(table, rows)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        group: str | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Atomically overwrite the whole table, or only the ``group`` values present in ``rows``.

        A missing table is created with support for merging on ``keys``. An existing table keeps its schema, and
        columns that it does not have are ignored.
        """
        name = self.names.get(table, table)
        key_columns = list(keys) or list(filter(None, [group]))
        self.create(table, rows, key_columns)
        target_columns = self._targets(table, rows)
        with self._staged(
            name,
            rows.select(*target_columns),
            **_key_column_type_options(rows, key_columns),
        ) as staging:
            where_clause = (
                f" WHERE {target_columns[group]} IN (SELECT DISTINCT {_quote_identifier(group)} FROM {staging})"
                if group
                else ""
            )
            select_list = ", ".join(map(_quote_identifier, target_columns))
            insert_sql = f"INSERT INTO {name} ({', '.join(target_columns.values())}) SELECT {select_list} FROM {staging}"
            self.transact([f"DELETE FROM {name}{where_clause}", insert_sql])

    def merge(self, table: str, rows: DataFrame, keys: DataFrame) -> None:
        """Upsert ``rows`` into an existing table for the distinct ``keys``, deleting keys with no match in ``rows``.

        Changes are written to a staging table and applied in one atomic ``MERGE``. Other keys are unaffected.
        """
        name = self.names.get(table, table)
        target_columns = self._targets(table, rows)
        changes_df = keys.join(
            rows.select(*target_columns, lit(1).alias(KEEP_ROW_COLUMN)),
            keys.columns,
            "left",
        ).fillna({KEEP_ROW_COLUMN: 0})
        key_templates = {
            column: self.same_text if dtype == "string" else "{0} = {1}"
            for column, dtype in keys.dtypes
        }
        merge_condition = " AND ".join(
            template.format(f"t.{target_columns[key]}", f"s.{_quote_identifier(key)}")
            for key, template in key_templates.items()
        )
        updates = ", ".join(
            f"{target_columns[column]} = s.{_quote_identifier(column)}"
            for column in target_columns
            if column not in key_templates
        )
        values = ", ".join(
            f"s.{_quote_identifier(column)}" for column in target_columns
        )
        with self._staged(
            name, changes_df, **_key_column_type_options(changes_df, keys.columns)
        ) as staging:
            self.transact(
                [
                    f"""MERGE INTO {name} t USING {staging} s ON {merge_condition}
                    WHEN MATCHED AND s.{_quote_identifier(KEEP_ROW_COLUMN)} = 0 THEN DELETE
                    WHEN MATCHED THEN UPDATE SET {updates}
                    WHEN NOT MATCHED AND s.{_quote_identifier(KEEP_ROW_COLUMN)} = 1
                        THEN INSERT ({", ".join(target_columns.values())}) VALUES ({values})"""
                ]
            )

    def transact(self, statements: Sequence[str]) -> None:
        """Execute SQL statements in a single transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    def _unread(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, self.names.get(table, table), properties=dict(self.properties)
        )

    def _targets(self, table: str, rows: DataFrame) -> dict[str, str]:
        """Map each column shared by ``rows`` and the table to its quoted name in the database."""
        return {
            name.lower(): _quote_identifier(name)
            for name in self._unread(table).columns
            if name.lower() in rows.columns
        }

    def _stripes(self, name: str, split_column: str | None) -> list[str]:
        """Build predicates that range-partition a table by quantiles of its sortable columns, or of ``split_column``.

        Later columns break ties in earlier ones, so skewed values are split too. Quantiles are estimated from a
        fixed-size sample. They only affect partition balance: every row matches exactly one predicate.
        """
        with self._transaction() as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {name} WHERE 1 = 0"
            ).getMetaData()
            jdbc_types = {
                metadata.getColumnName(i): metadata.getColumnType(i)
                for i in range(1, metadata.getColumnCount() + 1)
            }
            candidates = (
                column
                for column in jdbc_types
                if split_column is None or column.lower() == split_column.lower()
            )
            sort_keys = stripes.select_sort_keys(
                {_quote_identifier(column): jdbc_types[column] for column in candidates}
            )
            if not sort_keys:
                return stripes.build_partition_predicates(sort_keys, [])
            (row_count,) = self._numbers(name, "COUNT(*)")
            result = statement.executeQuery(
                stripes.build_sample_query(name, sort_keys, row_count, self.connections)
            )
            sample = []
            while result.next():
                sample.append([result.getString(i + 1) for i in range(len(sort_keys))])
        boundary_indices = range(1, self.connections if sample else 1)
        return stripes.build_partition_predicates(
            sort_keys,
            [sample[len(sample) * i // self.connections] for i in boundary_indices],
        )

    @contextmanager
    def _staged(self, table: str, rows: DataFrame, **options: str) -> Iterator[str]:
        """Load ``rows`` into a staging table, yield its name for use in a transaction, and drop it on exit.

        A task that is retried after committing inserts duplicates. A row count check detects this and retries
        the load with a new staging table.
        """
        expected_count = rows.count()
        for _ in range(STAGING_ATTEMPTS):
            staging = f"{table}_{uuid.uuid4().hex[:12]}"
            self._writer(staging, rows.limit(0)).save(**options)
            try:
                self._writer(staging, rows).mode("append").save()
                if self._numbers(staging, "COUNT(*)") == [expected_count]:
                    yield staging
                    return
            finally:
                self.transact([f"DROP TABLE {staging}"])
        raise RuntimeError(
            f"The rows for {table} could not be staged exactly once, so it was left as it was."
        )

    def _writer(self, table: str, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format("jdbc").option("numPartitions", self.connections)
        return writer.options(url=self.url, dbtable=table, **self.properties)

    def _numbers(self, table: str, *aggregates: str) -> list[int]:
        with self._transaction() as statement:
            result = statement.executeQuery(
                f"SELECT {', '.join(aggregates)} FROM {table}"
            )
            result.next()
            return [result.getLong(i + 1) for i in range(len(aggregates))]

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def connect(
    spark: SparkSession, url: str | None = None, **properties: str
) -> Iterator[Database]:
    """Yield the database at ``url``, which defaults to the ``spark.groundswell.databaseUrl`` setting.

    If neither is set, fall back to a new in-memory Derby database that is dropped on exit. It opens no port, so
    only a single-process session can use it.
    """
    if url := url or spark.conf.get(URL_SETTING, None):
        yield Database(spark, url, properties)
        return
    if not is_single_process(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {URL_SETTING} to a shared one."
        )
    java = spark._jvm.java
    if java.lang.System.getProperty("derby.stream.error.file") is None:
        java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
    embedded_url = f"jdbc:derby:memory:groundswell_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{embedded_url};create=true")
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{embedded_url};drop=true")
