"""Read and write event archives as JSON Lines files. Archives do not include message offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from groundswell.functions.time import window_number
from groundswell.timeline import HOUR_S

FOLDER_SPAN_S = 6 * HOUR_S


def write_archive(messages: DataFrame, path: str) -> None:
    """Deduplicate messages and write one payload per line to a new directory, partitioned by six-hour window."""
    line = col("payload")
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    window_start = window_number("received_at", FOLDER_SPAN_S) * FOLDER_SPAN_S
    deduped_df = (
        messages.filter("payload IS NOT NULL")
        .select("msg_offset", "received_at", "payload")
        .distinct()
    )
    lines_df = deduped_df.select(
        line.alias("value"), window_start.alias("received_from")
    )
    lines_df.write.partitionBy("received_from").mode("errorifexists").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` recursively, returning one ``(file_name, payload)`` row per line."""
    lines_df = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("payload")
    )
