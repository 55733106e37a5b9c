"""Shared utilities for near-duplicate detection: tiled comparison of skewed buckets, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    struct,
    when,
)

from groundswell.runtime import materialize

LINK_SCHEMA = "node bigint, parent bigint"
MAX_LINKS_IN_MEMORY = 500_000


def plan_tiles(entries: DataFrame, tile_size: float) -> DataFrame:
    """Count ``home_tiles`` and ``visitor_tiles`` for each bucket of ``(bucket, is_visitor)`` with a candidate pair."""
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), count_if("is_visitor").alias("visitors")
    )
    return materialize(
        bucket_sizes.filter("size > 1 AND size > visitors").select(
            "bucket",
            ceil((col("size") - col("visitors")) / tile_size).alias("home_tiles"),
            ceil(col("visitors") / tile_size).alias("visitor_tiles"),
        )
    )


def assign_tiles(entries_with_plan: DataFrame) -> DataFrame:
    """Replicate each ``(bucket, node, is_visitor, ...)`` entry, already joined to its tile plan, to its tile pairs.

    A bucket's home entries must be compared with each other and with its visitors (entries that only probe it). Both
    are hash-partitioned into tiles, so each candidate pair falls in exactly one tile pair ``(bucket, low, high)``.
    This splits an arbitrarily large bucket into small units of work.
    """
    tile_expr = "IF(is_visitor, home_tiles + pmod(xxhash64(node), visitor_tiles), pmod(xxhash64(node), home_tiles))"
    other_tiles_expr = "sequence(0, home_tiles + IF(is_visitor, 0, visitor_tiles) - 1)"
    replicated = entries_with_plan.selectExpr(
        "*", f"{tile_expr} AS tile", f"explode({other_tiles_expr}) AS other"
    )
    return replicated.selectExpr(
        "*", "least(tile, other) AS low", "greatest(tile, other) AS high"
    )


def build_tile_pairs(tiled_entries: DataFrame, *fields: str) -> DataFrame:
    """Return one row per tile pair with candidates, collecting member ``fields`` into ``left`` and ``right`` arrays.

    When a tile is paired with itself, ``is_same`` is true and the arrays are equal.
    """
    pair_keys = ["bucket", "low", "high"]
    member = struct(*fields)
    is_low = col("tile") == col("low")
    is_same = col("low") == col("high")
    left, right = (
        collect_list(when(is_on_side, member))
        for is_on_side in (is_low, ~is_low | is_same)
    )
    return (
        tiled_entries.repartition(*pair_keys)
        .withColumn("members", count("*").over(Window.partitionBy(*pair_keys)))
        .filter("members > 1")
        .groupBy(*pair_keys)
        .agg(left.alias("left"), right.alias("right"))
        .filter("size(left) > 0 AND size(right) > 0")
        .select(is_same.alias("is_same"), "left", "right")
    )


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root, (src, dst) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return nodes, nodes[root]


def reduce_to_spanning_links(
    links: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of links to spanning forests (:data:`LINK_SCHEMA`), preserving connectivity in bounded memory."""

    def build_spanning_forest(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        nodes, roots = find_local_components(*map(np.concatenate, zip(*buffer)))
        return pa.record_batch(
            {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
        )

    buffer, num_buffered = [], 0
    for src, dst in links:
        buffer.append((src, dst))
        num_buffered += len(src)
        if num_buffered >= MAX_LINKS_IN_MEMORY:
            yield build_spanning_forest(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield build_spanning_forest(buffer)


def _contract_links(links: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_to_spanning_links(
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )

    return materialize(
        links.distinct()
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract, LINK_SCHEMA)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` for each non-root node in ``links`` (:data:`LINK_SCHEMA`).

    A component's id is its root, the smallest node. The algorithm alternates the two steps of Kiveris et al. 2014
    ("Connected Components in MapReduce and Beyond") and converges in a logarithmic number of iterations in practice.
    First, a node's parents are merged, along with any other nodes connected within the same task. Then each link is
    repointed to its grandparent. A node's children are never collected into a single task.
    """
    while True:
        links = _contract_links(links)
        endpoints = links.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (parent, above)"
        )
        # Converged when every non-root node has exactly one parent and no children.
        unconverged = materialize(
            endpoints.groupBy("parent")
            .agg(
                F.min("above").alias("grandparent"),
                expr("any(above IS NULL) OR min(above) < max(above) AS busy"),
            )
            .filter("busy AND grandparent IS NOT NULL")
            .drop("busy")
        )
        if unconverged.count() == 0:
            return links.groupBy("node").agg(F.min("parent").alias("component_id"))
        with_grandparents = links.join(unconverged.hint("merge"), "parent", "left")
        links = with_grandparents.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
