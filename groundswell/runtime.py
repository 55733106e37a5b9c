"""Spark session utilities: configuration, shared scratch space, checkpointing and DataFrame helpers."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from groundswell.schemas import Columns, to_ddl

# When enabled, the last value of a duplicate JSON key is used. Otherwise duplicate keys make the event invalid.
REPEATED_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"
LASTING_PARTITIONS_SETTING = "spark.groundswell.buckets"
BYTES_PER_TASK_SETTING = "spark.groundswell.bytesPerTask"
# Points expand to roughly 20x their Parquet size when sorted or hashed.
DEFAULT_BYTES_PER_TASK = "16m"
# Compression codec for Parquet output. It compresses points significantly better than Spark's default.
COMPRESSION = "zstd"

SESSION_DEFAULTS = {
    REPEATED_JSON_KEYS: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates several hundred classes. Cache and reuse them to avoid recompiling for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
_saved_settings: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("groundswell")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the original value when the last thread exits the context."""
    with _settings_lock:
        previous_values = _saved_settings.setdefault(spark, {}).setdefault(key, [])
        previous_values.append(spark.conf.get(key, None))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := previous_values.pop()) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new table or state partitions for a new stream. Both are fixed at creation.

    Defaults to one per core. A cluster may still be scaling up, so its default is at least the shuffle partition count.
    """
    min_count = (
        1
        if is_single_process(spark)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return int(
        spark.conf.get(
            LASTING_PARTITIONS_SETTING,
            str(max(spark.sparkContext.defaultParallelism, min_count)),
        )
    )


def get_session_for_input_size(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session that scales the number of tasks and buckets, rather than their size, with the input.

    Returns ``spark`` itself if one task per core is enough. Otherwise returns a new session with the same settings,
    adjusting those that would exceed the target bytes per task. An explicitly configured bucket count is preserved.
    """

    def get_conf_bytes(key: str, *default: str) -> int:
        return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(key, *default)
        )

    bytes_per_task = get_conf_bytes(BYTES_PER_TASK_SETTING, DEFAULT_BYTES_PER_TASK)
    num_tasks = math.ceil(input_bytes / bytes_per_task)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return spark
    limits = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.openCostInBytes": bytes_per_task // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4
        * bytes_per_task,
    }
    overrides = {key: min(limit, get_conf_bytes(key)) for key, limit in limits.items()}
    overrides["spark.sql.shuffle.partitions"] = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket_defaults = {
        LASTING_PARTITIONS_SETTING: max(num_tasks, get_fixed_partition_count(spark))
    }
    tuned_session = spark.newSession()
    for key, value in (
        bucket_defaults | spark.conf.getAll | overrides
    ).items() - tuned_session.conf.getAll.items():
        tuned_session.conf.set(key, value)
    return tuned_session


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="groundswell-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/groundswell-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so all readers see the same data even if executors are lost."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_to_cores(source: DataFrame) -> DataFrame:
    """Repartition a source DataFrame with few partitions across all cores before expensive per-row work.

    Spark splits any input into about one partition per core, but partitions without a Parquet row group are empty.
    """
    num_cores = source.sparkSession.sparkContext.defaultParallelism
    return (
        source.repartition(num_cores)
        if source.rdd.getNumPartitions() < 2 * num_cores
        else source
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results, or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def empty_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
        )
        .limit(0)
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from rows of configuration values."""
    column_values = [list(column) for column in zip(*rows)]
    if not column_values:
        return empty_frame(spark, columns)
    return spark.createDataFrame(
        pa.table(column_values, names=list(columns)), to_ddl(columns)
    )
