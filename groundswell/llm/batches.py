"""Shared helpers for the corpus operators: limiting Arrow batch sizes and avoiding column name collisions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

SLICE_BYTES = 2 << 20


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in ``max_bytes`` or has a single row. Empty batches are dropped."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            yield from slices(
                [batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]], max_bytes
            )
        elif batch.num_rows:
            yield batch


def positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its own list, for flattened lists of the given ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so that Python can read the text column."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by :func:`pack_row`, adding ``result_columns`` or replacing columns of that name."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
