"""Streaming sources: a Kafka topic, a Parquet landing directory, and the replay of a stored log."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, raise_error, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from groundswell.functions.time import in_time_range
from groundswell.runtime import COMPRESSION, shared_folder
from groundswell.schemas import INPUTS, to_ddl
from groundswell.sources.files import Folder
from groundswell.timeline import TimeRange

MAX_KAFKA_PARTITIONS = 2**14
# A backlog that exceeds these limits is split into multiple micro-batches.
MAX_BATCH_BYTES = 16 * 2**30
MAX_BATCH_MESSAGES = 50_000_000


class MicroBatch(NamedTuple):
    """A micro-batch's rows, unique name (reused only on replay) and batch ID (stable across restarts)."""

    rows: DataFrame
    name: str
    number: int = 0


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the declared input schema for ``table_name``.

    ``max_batch_bytes`` splits a backlog into multiple batches. Files must appear atomically and be immutable.
    """
    # By default Spark ignores files over a week older than the newest one, which could skip files copied in late.
    options = {
        "maxBytesPerTrigger": max_batch_bytes,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(to_ddl(INPUTS[table_name]))
        .options(**options)
        .parquet(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], object],
    checkpoint_dir: str,
    interval_s: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query. Without ``interval_s``, it processes the available data and then stops."""
    sc = stream_df.sparkSession.sparkContext

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            MicroBatch(
                batch_df,
                f"{sc.getLocalProperty('sql.streaming.queryId')}/{batch_id}",
                batch_id,
            )
        )

    trigger = (
        {"availableNow": True}
        if interval_s is None
        else {"processingTime": f"{interval_s} seconds"}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**trigger).start()


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``msg_offset`` is unique across partitions and ordered within each, so producers should key events by DOI. The
    query fails if a record's partition or offset is too large to encode.
    """
    is_encodable = (col("partition") < MAX_KAFKA_PARTITIONS) & (
        col("offset") < 2**63 // MAX_KAFKA_PARTITIONS
    )
    msg_offset = when(
        is_encodable, col("offset") * MAX_KAFKA_PARTITIONS + col("partition")
    )
    return records_df.select(
        msg_offset.otherwise(
            raise_error("The topic has too many partitions or messages.")
        ).alias("msg_offset"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, max_offsets: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Stream a Kafka topic from its earliest offsets. Spark's Kafka connector must be on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return kafka_records_to_messages(
        spark.readStream.format("kafka")
        .options(**options, maxOffsetsPerTrigger=max_offsets)
        .load()
    )


def replay_log(log_df: DataFrame, arrival_col: str, num_batches: int) -> Iterator[str]:
    """Replay a stored log, unchanged, in roughly equal batches split on ``arrival_col``.

    Batches are appended to a temporary directory in the shared folder. Its path is yielded after each batch, and the
    directory is deleted at the end.
    """
    quantiles = [i / num_batches for i in range(1, num_batches)]
    split_points = (
        log_df.agg(percentile_approx(unix_micros(arrival_col), quantiles, 100)).first()[
            0
        ]
        if quantiles
        else None
    )
    shared_dir = Folder(log_df.sparkSession, shared_folder(log_df.sparkSession))
    landing_dir = shared_dir.new_subfolder("groundswell-inbox")
    try:
        for bounds in pairwise([None, *sorted(set(split_points or [])), None]):
            batch_df = log_df.filter(in_time_range(TimeRange(*bounds), arrival_col))
            batch_df.write.parquet(
                f"{shared_dir.path}/{landing_dir}",
                mode="append",
                compression=COMPRESSION,
            )
            yield f"{shared_dir.path}/{landing_dir}"
    finally:
        shared_dir.remove(landing_dir)
