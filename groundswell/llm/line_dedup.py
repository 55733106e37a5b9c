"""Remove lines shared by many documents, using an LSM-style index of sorted runs. Implemented in pure Spark SQL.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. Empty keys are never counted and their
lines are always kept. A *run* is a table of key hashes and their document counts, bucketed and sorted by hash so that
it needs no shuffle or sort when joined with a batch.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from groundswell.functions.arrays import projection_barrier
from groundswell.llm.batches import pack_row, unpack_row
from groundswell.runtime import (
    empty_frame,
    materialize,
    session_setting,
    shared_folder,
    union_all,
)
from groundswell.schemas import to_ddl
from groundswell.sources.files import Folder, Journal

RUN_SCHEMA = {"hash": "binary", "n_docs": "bigint"}


@contextmanager
def _run_merge_context(spark: SparkSession) -> Iterator[None]:
    """Use the runs' sort order, but stop Spark 4.1 from treating their union as bucketed, which gives wrong counts."""
    with (
        session_setting(spark, "spark.sql.unionOutputPartitioning", "false"),
        session_setting(
            spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true"
        ),
    ):
        yield


def _split_lines(text_col: str) -> Column:
    return split(coalesce(col(text_col), lit("")), "\n")


def _key_hash(stripped: Column) -> Column:
    is_ascii = octet_length(stripped) == length(stripped)
    ascii_lowered = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return when(
        stripped != "",
        unhex(md5(when(is_ascii, lower(stripped)).otherwise(ascii_lowered))),
    )


def _document_hash() -> Column:
    """Hash id and text to identify rows despite null or duplicate ids. The newline avoids collisions with line keys."""
    parts = (coalesce(col(name).cast("string"), lit("")) for name in ("doc_id", "text"))
    return unhex(md5(concat_ws("\n", *parts))).alias("document")


def hash_lines(documents: DataFrame) -> DataFrame:
    """Return each row's ``document`` hash and the 128-bit ``hashes`` of its line keys (null for empty keys)."""
    stripped = transform(
        _split_lines("text"), lambda line: btrim(line, lit(string.whitespace))
    )
    return documents.select(
        projection_barrier(
            _document_hash(), transform(stripped, _key_hash).alias("hashes")
        )
    )


class LineIndex:
    """Persistent index of the line keys in all ingested batches, which later sessions can reopen.

    A key is *common* once it has appeared in ``min_docs`` documents. When a level reaches ``fanout`` runs, they are
    compacted into one run in the next level, so the run count grows logarithmically with the number of batches. The
    first batch fixes the threshold and the bucket count, which is the session's number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_docs: int = 10, fanout: int = 4
    ):
        self._spark = spark
        self._min_docs = min_docs
        self._fanout = fanout
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, f"{path}/_state")
        self._written: set[str] = set()
        _, state = self._journal.latest()
        self._buckets = state.get("buckets") or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        if fanout < 2 or state.get("min_docs", min_docs) != min_docs:
            raise ValueError(
                "The fanout must be at least 2, and an index keeps the threshold that it began with."
            )

    @property
    def levels(self) -> list[list[str]]:
        """The run names in each level, newest level first."""
        return [list(level) for level in self._journal.latest()[1].get("levels", [[]])]

    def add(self, line_hashes: DataFrame, batch_id: int) -> None:
        """Atomically add a batch of :func:`hash_lines` output. Batch ids must increase, and replays are no-ops.

        A sort-merge anti join against each run drops the keys that are already common. The remaining keys are written
        as a new run.
        """
        version, state = self._journal.latest()
        if batch_id <= state.get("batch_id", -1):
            return
        levels, compacted_runs = self.levels, []
        # Cast to string because array_distinct hashes strings but compares binary values pairwise.
        keys = line_hashes.select(
            explode(array_distinct(col("hashes").cast("array<string>"))).alias("hash")
        )
        doc_counts = (
            keys.dropna()
            .groupBy(col("hash").cast("binary").alias("hash"))
            .agg(count("*").alias("n_docs"))
        )
        # Materialize, or the optimizer would join before aggregating and send all copies of a line to one task.
        new_counts = materialize(doc_counts).repartition(self._buckets, "hash")
        with _run_merge_context(self._spark):
            for run in sum(levels, []):
                new_counts = new_counts.join(
                    self._common(self._read(run)).hint("merge"), "hash", "left_anti"
                )
            levels[0].append(self._write(new_counts))
            for depth, level in enumerate(levels):
                if len(level) >= self._fanout:
                    if depth + 1 == len(levels):
                        levels.append([])
                    levels[depth + 1].append(
                        self._write(
                            self._summed(level).repartition(self._buckets, "hash")
                        )
                    )
                    compacted_runs += level
                    level.clear()
        settings = {"min_docs": self._min_docs, "buckets": self._buckets}
        self._journal.record(
            version + 1, settings | {"batch_id": batch_id, "levels": levels}
        )
        for run in self._written.intersection(compacted_runs):
            self._folder.remove(run)

    def common_keys(self) -> DataFrame:
        """Return the ``hash`` of every common key."""
        with _run_merge_context(self._spark):
            return materialize(self._common(self._summed(sum(self.levels, []))))

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_docs") >= self._min_docs).select("hash")

    def _summed(self, runs: list[str]) -> DataFrame:
        counts = (
            union_all(map(self._read, runs))
            if runs
            else empty_frame(self._spark, RUN_SCHEMA)
        )
        return counts.groupBy("hash").agg(F.sum("n_docs").alias("n_docs"))

    @contextmanager
    def _as_table(self, run: str) -> Iterator[str]:
        """Register a run as an external table, as bucketing requires the catalog. Dropping it keeps the files."""
        table = f"line_run_{uuid.uuid4().hex}"
        location = f"{self._folder.path}/{run}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        layout = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE {table} ({to_ddl(RUN_SCHEMA)}) USING parquet {layout} LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _read(self, run: str) -> DataFrame:
        with self._as_table(run) as table:
            return self._spark.table(table)

    def _write(self, counts: DataFrame) -> str:
        run = self._folder.new_subfolder("run")
        self._written.add(run)
        with self._as_table(run) as table:
            counts.write.insertInto(table)
        return run


def drop_lines_by_key(
    documents: DataFrame, line_hashes: DataFrame, keys: DataFrame
) -> DataFrame:
    """Drop the lines matching ``keys`` from each document's ``text``, using its :func:`hash_lines` output.

    Adds ``n_lines``, the original line count, and ``n_dropped``. Only hashes are joined with the keys, and AQE handles
    skew from very common lines. The texts are shuffled once, evenly, and never sorted.
    """
    lines = line_hashes.select("document", posexplode("hashes").alias("line", "hash"))
    # Salt empty keys with the document hash so they do not all land in one partition.
    salted = lines.withColumn("hash", coalesce("hash", "document"))
    retained_lines = salted.join(keys.hint("merge"), "hash", "left_anti")
    positions = retained_lines.groupBy("document").agg(
        sort_array(collect_set("line")).alias("kept")
    )
    joined = documents.select(pack_row(), _document_hash()).join(
        positions.hint("shuffle_hash"), "document", "left"
    )
    all_lines = projection_barrier(_split_lines("row.text").alias("all"))
    split_docs = joined.select(
        "row", coalesce("kept", array()).alias("kept"), all_lines
    )
    output_cols = {
        "text": array_join(
            transform("kept", lambda line_idx: get("all", line_idx)), "\n"
        ),
        "n_lines": size("all").cast("bigint"),
        "n_dropped": (size("all") - size("kept")).cast("bigint"),
    }
    return unpack_row(split_docs, output_cols)


def drop_common_lines(
    documents: DataFrame, min_docs: int = 10, batches: int = 5
) -> DataFrame:
    """Drop every line whose key appears in at least ``min_docs`` documents.

    The corpus is loaded into a temporary :class:`LineIndex` in ``batches`` parts; their number does not affect the
    result. All rows are preserved, with the columns added by :func:`drop_lines_by_key`. A null or empty text counts as
    one empty line and is returned as an empty string. A key counts once per row, and duplicate rows count separately.
    Empty input gives empty output, and existing output columns are overwritten.
    """
    if batches < 1:
        raise ValueError("The corpus must enter the index in at least one batch.")
    spark = documents.sparkSession
    line_hashes = materialize(hash_lines(documents))
    shared_dir = Folder(spark, shared_folder(spark))
    temp_dir = shared_dir.new_subfolder("line-index")
    try:
        index = LineIndex(spark, f"{shared_dir.path}/{temp_dir}", min_docs)
        for batch_id in range(batches):
            index.add(
                line_hashes.filter(
                    pmod(xxhash64("document"), lit(batches)) == batch_id
                ),
                batch_id,
            )
        return drop_lines_by_key(documents, line_hashes, index.common_keys())
    finally:
        shared_dir.remove(temp_dir)
