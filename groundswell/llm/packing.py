"""Pack documents into training sequences of several allowed lengths using variable-size best-fit bin packing.

A document is split only if it exceeds the maximum length (Ding et al. 2024, "Fewer Truncations Improve Language
Modeling"). The pieces are hash-partitioned into pools of bounded size, and each pool is packed independently with
best-fit decreasing: longest piece first, into the open sequence of any length that leaves the least free space. If
none fits, a new sequence is opened at the length with the lowest cost per token. Finally, each sequence is shrunk to
the cheapest length that fits its contents (Friesen and Langston 1986).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from groundswell.llm.bpe import ID_BYTES, pack_ids
from groundswell.runtime import materialize

# Sequence cost in tokens: a fixed overhead, a linear per-position term and a quadratic attention term.
DEFAULT_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}
DEFAULT_POOL_SIZE = 8192
PLAN_SCHEMA = "doc_id bigint, piece int, start bigint, n_tokens int, sequence_id bigint, position int, capacity int"


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in the given order. Return each piece's sequence and position, and each sequence's capacity."""
    sequence_ids, positions, used_tokens = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)

    def choose_capacity(required: int, available: int) -> int:
        """Return the cheapest capacity per token that fits ``required`` tokens, given ``available`` to fill it."""
        candidates = (capacity for capacity in costs if capacity >= required)
        return min(
            candidates,
            key=lambda capacity: (
                costs[capacity] / max(min(capacity, available), 1),
                capacity,
            ),
        )

    for length in lengths:
        best_fit_index = bisect_left(open_sequences, (length, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            free_space = choose_capacity(length, remaining_tokens)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        positions.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        remaining_tokens -= length
        insort(open_sequences, (free_space - length, sequence_id))
    return (
        sequence_ids,
        positions,
        [choose_capacity(num_tokens, num_tokens) for num_tokens in used_tokens],
    )


def _number_duplicates(df: DataFrame, batch_size: int = 1 << 16) -> DataFrame:
    """Index duplicate rows as ``repeat`` so they can hash to different pools, without moving them to one partition."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("times"))
    batches = counts.selectExpr(
        "*", f"explode(sequence(0L, times - 1, {batch_size})) AS first"
    )
    return batches.repartition(*df.columns, "first").selectExpr(
        *df.columns,
        f"explode(sequence(first, least(first + {batch_size}, times) - 1)) AS repeat",
    )


def plan_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_size: int = DEFAULT_POOL_SIZE,
) -> DataFrame:
    """Build a packing plan for ``(doc_id, n_tokens)`` rows. ``costs`` maps each allowed sequence length to its cost.

    Each output row is a ``piece`` of a document: ``n_tokens`` tokens from offset ``start``, placed at ``position`` in
    sequence ``sequence_id`` of length ``capacity``. A null or zero length produces one empty piece. Ties in length
    are broken by ``doc_id``, so the plan does not depend on partitioning. Duplicate rows and rows with a null id are
    packed like any other. ``pool_size`` is the mean number of pieces packed together. Other columns are ignored, and
    empty input produces an empty plan.
    """
    if not costs or min(costs) < 1:
        raise ValueError("There must be permitted lengths, all of them positive.")
    max_len, costs = max(costs), dict(costs)
    pieces = materialize(
        _number_duplicates(
            lengths.selectExpr(
                "CAST(doc_id AS bigint)", "greatest(bigint(n_tokens), 0) AS whole"
            )
        )
        .selectExpr(
            "*",
            f"posexplode(sequence(0L, greatest(whole - 1, 0), {max_len})) AS (piece, start)",
        )
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            f"CAST(least(whole - start, {max_len}) AS int) AS n_tokens",
            "repeat",
        )
    )
    num_pools = max(math.ceil(pieces.count() / pool_size), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
        )
        sequence_ids, positions, capacities = pack_best_fit(
            pool["n_tokens"].to_pylist(), costs
        )
        return (
            pool.drop_columns("pool")
            .append_column(
                "sequence_id",
                pa.array((pool["pool"][0].as_py() << 32) + np.array(sequence_ids)),
            )
            .append_column("position", pa.array(positions, pa.int32()))
            .append_column(
                "capacity", pa.array(capacities, pa.int32()).take(sequence_ids)
            )
        )

    pooled = pieces.withColumn(
        "pool", pmod(xxhash64(*pieces.columns), lit(num_pools))
    ).drop("repeat")
    return pooled.groupBy("pool").applyInArrow(pack_pool, PLAN_SCHEMA)


def place_tokens(
    encoded: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_size: int = DEFAULT_POOL_SIZE,
) -> DataFrame:
    """Run :func:`plan_sequences` on ``(doc_id, token_ids)`` rows and attach each piece's ``token_ids``.

    The result contains everything a trainer needs. Each input row gets a surrogate key, ``document``, which
    distinguishes the pieces of duplicate and null-id rows and breaks ties in length. Null ``token_ids`` are treated as
    empty. Tokens are shuffled once, without skew, and the packing step uses only their lengths.
    """
    token_ids = coalesce("token_ids", lit(b"")).alias("token_ids")
    keyed = materialize(
        encoded.select(
            "doc_id", monotonically_increasing_id().alias("document"), token_ids
        )
    )
    lengths = keyed.selectExpr(
        "document AS doc_id", f"length(token_ids) DIV {ID_BYTES} AS n_tokens"
    )
    plan = plan_sequences(lengths, costs, pool_size).withColumnRenamed(
        "doc_id", "document"
    )
    token_slice = col("token_ids").substr(
        (col("start") * ID_BYTES + 1).cast("int"), col("n_tokens") * ID_BYTES
    )
    return keyed.join(plan.hint("shuffle_hash"), "document").select(
        "doc_id", *plan.columns, token_slice.alias("token_ids")
    )


def build_sequences(placed_pieces: DataFrame, pad_id: int) -> DataFrame:
    """Concatenate the pieces from :func:`place_tokens` into training sequences.

    Returns one row per ``sequence_id`` with its packed ``token_ids``, padded to capacity, and the ``doc_ids`` and
    ``positions`` of its pieces, which a trainer uses to build the attention mask.
    """
    pieces = sort_array(collect_list(struct("position", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        placed_pieces.groupBy("sequence_id", "capacity")
        .agg(pieces)
        .select(
            "sequence_id",
            "capacity",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.position").alias("positions"),
            rpad(
                concatenated, col("capacity") * ID_BYTES, lit(pack_ids([pad_id]))
            ).alias("token_ids"),
        )
    )
