"""Find near-duplicate embeddings using an inverted multi-index, verifying candidates by exact cosine similarity.

Each vector dimension has its own index, fitted on a bounded sample and holding the full vectors of that dimension. Its
search margin is tuned to a target recall, first on synthetic pairs at the similarity threshold, then against a
brute-force search of all rows for a bounded set of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from groundswell.llm.batches import get_shuffle_partitions, slices
from groundswell.llm.links import (
    connected_components,
    assign_tiles,
    plan_tiles,
    find_local_components,
    build_tile_pairs,
)
from groundswell.llm.multi_index import MultiIndex
from groundswell.runtime import empty_frame, materialize
from groundswell.schemas import to_ddl

LINK_STATS_SCHEMA = {"node": "bigint", "parent": "bigint", "n_links": "bigint"}
SEARCH_SLICE_BYTES = 1 << 17
# Upper bound on the difference between two cells' squared distances from a unit vector.
EXHAUSTIVE_MARGIN = 8.0


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for near-duplicate search.

    Vectors are linked if their cosine similarity is at least ``threshold``, and ``target_recall`` is the fraction of
    links to find. The index targets ``cell_size`` vectors per label and cell, with at most ``max_codewords`` per vector
    half, and is fitted on at most ``sample_size`` vectors. Of those, ``queries`` are used to measure recall. Each task
    compares tiles of about ``tile_size`` vectors, so cells of any size are searched exhaustively.
    """

    threshold: float = 0.98
    target_recall: float = 0.995
    cell_size: int = 64
    max_codewords: int = 4096
    sample_size: int = 32_768
    queries: int = 256
    tile_size: int = 512


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of the same dimension in double precision."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def measure_recall(
    vectors: DataFrame,
    queries: pa.RecordBatch,
    index: MultiIndex,
    threshold: float,
    margins: np.ndarray,
) -> np.ndarray | None:
    """Return the recall at each margin against a brute-force search, or ``None`` if the queries have no links."""
    query_vectors = _normalize_vectors(queries["embedding"])
    groups = queries["group"].to_numpy(zero_copy_only=False)
    nodes = queries["node"].to_numpy()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(len(margins) + 1, np.int64)
        for batch in slices(batches, SEARCH_SLICE_BYTES):
            batch_vectors = _normalize_vectors(batch["embedding"])
            query_idx, row_idx = np.nonzero(
                query_vectors @ batch_vectors.T >= threshold
            )
            is_linked = (
                groups[query_idx]
                == batch["group"].to_numpy(zero_copy_only=False)[row_idx]
            )
            is_linked &= nodes[query_idx] != batch["node"].to_numpy()[row_idx]
            required_margins = index.margins(
                query_vectors[query_idx[is_linked]], batch_vectors[row_idx[is_linked]]
            )
            histogram += np.bincount(
                np.searchsorted(margins, required_margins), minlength=len(histogram)
            )
        yield pa.record_batch({"step": np.arange(len(histogram)), "links": histogram})

    link_counts = (
        vectors.mapInArrow(count_links, "step bigint, links bigint")
        .groupBy("step")
        .sum("links")
    )
    cumulative_links = np.cumsum([links for _, links in sorted(link_counts.collect())])
    return (
        cumulative_links[:-1] / cumulative_links[-1] if cumulative_links[-1] else None
    )


def tune_index(
    vectors: DataFrame, max_group_size: int, config: SearchConfig
) -> tuple[MultiIndex, float]:
    """Fit an index on ``vectors`` of one dimension and find the smallest margin that meets the target recall.

    Each sampled vector gets a synthetic neighbour at the similarity threshold, so there are always pairs to calibrate
    on. The queries' actual links can only widen the margin.
    """
    sample = (
        vectors.orderBy(xxhash64("node"))
        .limit(config.sample_size)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    sample_vectors = _normalize_vectors(sample["embedding"])
    num_codewords = min(
        math.ceil(math.sqrt(max_group_size / config.cell_size)), config.max_codewords
    )
    radius = math.sqrt(2 - 2 * config.threshold)
    index = MultiIndex.fit(sample_vectors, num_codewords, radius)

    noise = np.random.default_rng(0).normal(size=sample_vectors.shape)
    perturbed = sample_vectors + radius * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )
    min_margin = max(
        float(
            np.quantile(index.margins(sample_vectors, perturbed), config.target_recall)
        ),
        1e-6,
    )
    margins = np.geomspace(min_margin, EXHAUSTIVE_MARGIN, 64)
    recall = measure_recall(
        vectors, sample[: config.queries], index, config.threshold, margins
    )
    return index, (
        min_margin
        if recall is None
        else float(margins[np.argmax(recall >= config.target_recall)])
    )


def tune_indexes(
    vectors: DataFrame, config: SearchConfig
) -> dict[int, tuple[MultiIndex, float]]:
    """Run :func:`tune_index` per vector dimension, skipping dimensions where every group fits in a single cell."""
    group_sizes = vectors.groupBy("group", size("embedding").alias("length")).count()
    dims_to_index = (
        group_sizes.filter(col("count") > config.cell_size)
        .groupBy("length")
        .max("count")
    )
    return {
        dim: tune_index(
            vectors.filter(size("embedding") == dim), max_group_size, config
        )
        for dim, max_group_size in dims_to_index.collect()
    }


def _compute_link_stats(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each linked vector's link count and smallest reachable node within each tile pair."""
    indexes = tune_indexes(vectors, config)

    def build_probes(batch: pa.RecordBatch, dim: int) -> pa.RecordBatch:
        rows = np.arange(batch.num_rows)
        cells = np.zeros(batch.num_rows, np.int64)
        if dim in indexes:
            index, margin = indexes[dim]
            rows, cells = index.traverse(_normalize_vectors(batch["embedding"]), margin)
        # Probe only a vector's own cell and higher-numbered ones, so no pair is compared or counted twice.
        primary_cells = cells[rows]
        should_probe = cells >= cells[rows]
        probes = (
            batch.select(["group", "node"])
            .take(rows)
            .append_column("cell", pa.array(cells))
        )
        return probes.append_column(
            "is_visitor", pa.array(cells != primary_cells)
        ).filter(should_probe)

    def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SEARCH_SLICE_BYTES):
            dims = batch["embedding"].value_lengths().to_numpy()
            yield from (
                build_probes(batch.filter(dims == dim), dim) for dim in np.unique(dims)
            )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            stats = [
                _find_links(left.values, right.values, same.as_py(), config)
                for same, left, right in zip(*batch)
            ]
            yield pa.record_batch(
                dict(zip(LINK_STATS_SCHEMA, map(np.concatenate, zip(*stats))))
            )

    probes = vectors.mapInArrow(
        probe_cells, "group binary, node bigint, cell bigint, is_visitor boolean"
    )
    entries = materialize(
        probes.select(struct("group", "cell").alias("bucket"), "node", "is_visitor")
    )
    # Join the vectors last to avoid shuffling them to empty cells. AQE splits the join for skewed cells.
    planned = entries.join(
        plan_tiles(entries, config.tile_size).hint("shuffle_hash"), "bucket"
    )
    tiled = assign_tiles(planned).join(vectors.hint("merge"), "node")
    return materialize(
        build_tile_pairs(tiled, "node", "copies", "embedding").mapInArrow(
            verify_pairs, to_ddl(LINK_STATS_SCHEMA)
        )
    )


def _find_links(
    left: pa.StructArray,
    right: pa.StructArray,
    is_same_tile: bool,
    config: SearchConfig,
) -> tuple[np.ndarray, ...]:
    members = pa.concat_arrays([left, right])
    vectors = _normalize_vectors(members.field("embedding"))
    is_linked = vectors[: len(left)] @ vectors[len(left) :].T >= config.threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if is_same_tile else is_linked
    )
    endpoints = np.stack([left_idx, right_idx + len(left)])
    linked_nodes = members.field("node").to_numpy()[endpoints]
    neighbour_copies = members.field("copies").to_numpy()[endpoints[::-1]]
    nodes, parents = find_local_components(*linked_nodes)
    counts = np.bincount(
        np.searchsorted(nodes, linked_nodes.ravel()), neighbour_copies.ravel()
    )
    return nodes, parents, counts.astype(np.int64)


def _content_hash() -> Column:
    """Return a 128-bit hash of the ``group`` and ``embedding`` columns."""
    return struct(
        *(
            xxhash64(lit(half), "group", "embedding").alias(half)
            for half in ("high", "low")
        )
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows that share a label and meet the cosine similarity threshold.

    Each row gets ``n_links``, the number of other rows linked to it; ``component_id``, the smallest id in its connected
    component; and ``kept``, whether that id is its own. There are no false positives, and exact duplicates are always
    found. A vector has no links if it or its label is null, if it is empty or zero, or if it contains a null or
    non-finite value. Vectors of different dimensions are never linked. Repeated rows count as exact duplicates. A row
    with a null id has no component and is not kept. Other columns are ignored, and empty input gives empty output.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    has_keys = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid = has_keys & is_finite & exists("embedding", lambda value: value != 0)
    group_key = concat_ws(" ", size("embedding"), col("label").cast("string")).cast(
        "binary"
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        "embedding",
        when(is_valid, group_key).alias("group"),
    )

    grouped = rows.dropna().groupBy("group", "embedding")
    copy_counts = grouped.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    deduped = materialize(
        copy_counts.repartition(get_shuffle_partitions(rows), "group", "embedding")
    )
    link_stats = (
        empty_frame(rows.sparkSession, LINK_STATS_SCHEMA)
        if deduped.isEmpty()
        else _compute_link_stats(deduped, config)
    )
    components = connected_components(
        link_stats.filter("parent < node").select("node", "parent")
    )
    by_content = materialize(
        deduped.select(_content_hash().alias("content"), "node", "copies")
        .join(
            link_stats.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .hint("merge"),
            "node",
            "left",
        )
        .join(components.hint("merge"), "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + zeroifnull(n_links) AS n_links",
            "coalesce(component_id, node) AS root",
        )
    )
    joined = rows.select("vec_id", _content_hash().alias("content")).join(
        by_content.hint("merge"), "content", "left"
    )
    return joined.selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(vec_id = component_id, false) AS kept",
    )
