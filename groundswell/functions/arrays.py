"""Helpers for array columns, including NumPy interop through Arrow batches."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    get,
    inline_outer,
    lit,
    struct,
    transform,
)

from groundswell.functions import ColumnOrName


def projection_barrier(*columns: ColumnOrName) -> Column:
    """Select named columns through a generator to prevent the optimizer from inlining them downstream."""
    return inline_outer(array(struct(*columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as one expression that evaluates ``value`` once, however often it is referenced."""
    return get(transform(array(value), body), 0)


def array_sum(
    values: ColumnOrName, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Sum ``func`` over an array's elements, from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def _to_matrix(arrays: pa.ListArray) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def map_arrays(
    func: Callable[[np.ndarray], float | int], column: ColumnOrName, return_type: str
) -> Column:
    """Apply ``func`` to each array in a column of variable-length arrays."""

    def apply(arrays: pa.Array) -> pa.Array:
        values = arrays.values.to_numpy()
        offsets = arrays.offsets.to_pylist()
        return pa.array(
            [func(values[start:end]) for start, end in zip(offsets, offsets[1:])]
        )

    return arrow_udf(apply, return_type)(column)


def map_matrix_batches(
    func: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    column: ColumnOrName,
    fields: str,
) -> Column:
    """Apply ``func`` to batches of equal-length arrays, one per matrix row, and return a struct of ``fields``."""

    def apply(arrays: pa.Array) -> pa.Array:
        results = func(_to_matrix(arrays))
        return pa.StructArray.from_arrays(
            [_to_arrow(values) for values in results.values()], list(results)
        )

    return arrow_udf(apply, f"struct<{fields}>")(column)


def sum_matrix_batches(
    df: DataFrame, column: str, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size vectors that ``func`` returns per batch, as one pass of an iterative fit.

    Only the summed vector is collected to the driver. It is empty if there are no rows.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            func(_to_matrix(batch.column(0))) for batch in batches if batch.num_rows
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"slot": np.arange(len(total)), "total": total.astype(np.float64)}
            )

    partial_sums = df.select(column).mapInArrow(
        sum_partition, "slot bigint, total double"
    )
    return np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("slot").sum("total").collect())
        ]
    )
