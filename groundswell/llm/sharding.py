"""Balanced, stable shard assignment using a permutation-based lookup table.

Implements Maglev consistent hashing (Eisenbud et al. 2016). Slot counts differ by at most one between shards, and
adding or removing a shard reassigns few slots among the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from groundswell.llm.batches import pack_row, unpack_row
from groundswell.runtime import literal_frame

DEFAULT_TABLE_SIZE = 65_537
# Cap the size of the lookup table because it is broadcast.
MAX_TABLE_SIZE = 1 << 23


def build_lookup_table(
    shards: Iterable[int], size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Return the shard for each slot. ``size`` must be prime, and ideally at least 100 times the number of shards.

    Each shard's preference list is ``offset, offset + skip, ...``, with both values hashed from its id. Because the
    size is prime, the list covers every slot. Shards claim their first free preferred slot in round-robin order.
    """
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime of at most {MAX_TABLE_SIZE}.")
    if not 0 < len(shards) <= size:
        raise ValueError("There must be at least one shard, and a slot for each.")

    preferred_slot = {
        shard: xxhash.xxh64_intdigest(b"offset %d" % shard) % size for shard in shards
    }
    skip = {
        shard: xxhash.xxh64_intdigest(b"skip %d" % shard) % (size - 1) + 1
        for shard in shards
    }
    shard_by_slot: list[int | None] = [None] * size
    for shard in islice(cycle(shards), size):
        slot = preferred_slot[shard]
        while shard_by_slot[slot] is not None:
            slot = (slot + skip[shard]) % size
        shard_by_slot[slot], preferred_slot[shard] = shard, slot
    return shard_by_slot


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key_col: str = "doc_id",
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's ``key_col`` hashes to and the corresponding ``shard``, without a shuffle.

    Assignment depends only on the key, so a large source or duplicate group is distributed like any other rows. Rows
    with equal keys, including null, share a shard. Keep ``table_size`` fixed when the shards change. Existing ``slot``
    and ``shard`` columns are replaced, and empty input produces no rows.
    """
    slot_assignments = enumerate(build_lookup_table(shards, table_size))
    lookup_df = literal_frame(
        df.sparkSession, slot_assignments, {"slot": "int", "shard": "int"}
    )
    with_slot = df.select(
        pack_row(), pmod(xxhash64(key_col), lit(table_size)).cast("int").alias("slot")
    )
    return unpack_row(
        with_slot.join(broadcast(lookup_df), "slot"),
        {"slot": col("slot"), "shard": col("shard")},
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new ``path`` as Parquet, partitioned by shard.

    Returns the row count per shard, read back from the written files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(count("*").alias("n_rows"))
