"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code fuzzy hashing to generate candidates.

A fingerprint is split into three segments. For each segment, a bucket key uses the exact bits, a Golay key that
tolerates one or two bit errors, or nothing. By the pigeonhole principle, a few such *layouts* cover every distribution
of the allowed errors across the segments, so no link is missed. At Hamming distance 4, a bucket key uses at least
33 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)

from groundswell.llm import golay
from groundswell.llm.batches import (
    positions_within_lists,
    pack_row,
    get_shuffle_partitions,
    slices,
)
from groundswell.llm.links import (
    LINK_SCHEMA,
    connected_components,
    assign_tiles,
    plan_tiles,
    reduce_to_spanning_links,
    build_tile_pairs,
)
from groundswell.operators.skew import broadcast_if_small
from groundswell.runtime import materialize

BITS, SEED = 64, 42
# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Number of bit errors that a bucket tolerates in a segment.
EXACT, FUZZY, IGNORED = 0, (1, 2), BITS
SHINGLE_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 19
TILE_SIZE = 256
# Sample one in N fingerprints to detect hot buckets. This affects only how the work is split, not the result.
HOT_BUCKET_SAMPLING = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in more than half of its shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``(doc_id, bits)`` with the :func:`fingerprint` of each row. Null text hashes to zero."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = [
                fingerprint(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "bits": pa.array(bits, pa.int64())}
            )

    texts = documents.selectExpr("CAST(doc_id AS bigint)", "CAST(text AS binary)")
    return texts.mapInArrow(fingerprint_batches, "doc_id bigint, bits bigint")


def get_error_layouts(max_distance: int) -> list[tuple[int, ...]]:
    """Return the non-redundant per-segment tolerances that cover every distribution of ``max_distance`` bit errors."""
    if not 0 <= max_distance < len(SEGMENTS) * (max(FUZZY) + 1):
        raise ValueError(
            "At this distance no segment is sure to be within reach of its fuzzy keys."
        )
    layouts = set()
    for error_counts in product(range(max_distance + 1), repeat=len(SEGMENTS)):
        if sum(error_counts) == max_distance:
            layout = [
                errors if errors <= max(FUZZY) else IGNORED for errors in error_counts
            ]
            # One exact segment plus one other segment is as selective as three fuzzy segments.
            if EXACT in layout and IGNORED not in layout:
                layout[layout.index(EXACT) - 1] = IGNORED
            layouts.add(tuple(layout))
    return sorted(
        candidate
        for candidate in layouts
        if not any(
            np.less_equal(candidate, other).all() for other in layouts - {candidate}
        )
    )


def _with_keys(fingerprints: DataFrame) -> DataFrame:
    """Add ``keys_s_e`` arrays to ``(bits, node)`` rows, with the keys that tolerate ``e`` errors in segment ``s``."""
    key_specs = list(product(range(len(SEGMENTS)), (EXACT, *FUZZY)))

    def compute_keys(bits: np.ndarray, segment: int, errors: int) -> pa.ListArray:
        offset, width = SEGMENTS[segment]
        words = (bits >> offset & (1 << width) - 1).astype(np.int32)
        values, counts = (
            golay.find_nearby_codewords(words, width, errors)
            if errors
            else (words, np.ones_like(words))
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), values
        )

    def append_key_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, errors in key_specs:
                batch = batch.append_column(
                    f"keys_{segment}_{errors}",
                    compute_keys(batch["bits"].to_numpy(), segment, errors),
                )
            yield batch

    key_schema = ", ".join(
        f"keys_{segment}_{errors} array<int>" for segment, errors in key_specs
    )
    return fingerprints.select("bits", "node").mapInArrow(
        append_key_columns, f"bits bigint, node bigint, {key_schema}"
    )


def _buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one bucket entry for each combination of a fingerprint's keys that matches a layout.

    Layouts that differ only in the error tolerance of their fuzzy segments form a *family* and share buckets.
    """

    def keys_expr(segment: int, errors: int) -> str:
        return "array(0)" if errors == IGNORED else f"keys_{segment}_{errors}"

    def build_predicate(layout: tuple[int, ...]) -> str:
        return " AND ".join(
            f"array_contains({keys_expr(i, errors)}, key_{i})"
            for i, errors in enumerate(layout)
        )

    family_by_layout = {
        layout: tuple(max(FUZZY) if errors in FUZZY else errors for errors in layout)
        for layout in get_error_layouts(max_distance)
    }
    families = sorted(set(family_by_layout.values()))
    family_structs = [
        struct(
            lit(family_id).alias("family"),
            *(
                expr(f"{keys_expr(*spec)} AS key_{spec[0]}")
                for spec in enumerate(family)
            ),
        )
        for family_id, family in enumerate(families)
    ]
    entries = _with_keys(fingerprints).select("*", inline(array(*family_structs)))
    key_cols = [f"key_{segment}" for segment in range(len(SEGMENTS))]
    for key_col in key_cols:
        entries = entries.withColumn(key_col, explode(key_col))
    matched = entries.filter(
        " OR ".join(
            f"family = {families.index(family_by_layout[layout])} AND {build_predicate(layout)}"
            for layout in family_by_layout
        )
    )
    return matched.select(
        xxhash64("family", *key_cols).alias("bucket"),
        "node",
        "bits",
        lit(False).alias("is_visitor"),
    )


def _find_close_pairs(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs within Hamming distance ``max_distance``, batching comparisons across many small tile pairs."""
    left = tiles["left"].flatten()
    right = tiles["right"].flatten()
    left_bits, left_nodes, right_bits, right_nodes = (
        side.field(name).to_numpy()
        for side in (left, right)
        for name in ("bits", "node")
    )
    left_sizes, right_sizes = (
        tiles[side].value_lengths().to_numpy() for side in ("left", "right")
    )
    # For each left entry, compute the start offset and count of its candidates on the right.
    skipped = (positions_within_lists(left_sizes) + 1) * np.repeat(
        tiles["is_same"].to_numpy(zero_copy_only=False), left_sizes
    )
    starts = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes) + skipped
    candidate_counts = np.repeat(right_sizes, left_sizes) - skipped
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(candidate_counts) // PAIR_BATCH_SIZE)) + 1
    )
    for batch_idx in np.split(np.arange(len(left)), split_points):
        left_idx = np.repeat(batch_idx, candidate_counts[batch_idx])
        right_idx = starts[left_idx] + positions_within_lists(
            candidate_counts[batch_idx]
        )
        is_match = (
            np.bitwise_count(
                (left_bits[left_idx] ^ right_bits[right_idx]).view(np.uint64)
            )
            <= max_distance
        )
        yield left_nodes[left_idx[is_match]], right_nodes[right_idx[is_match]]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, bits)``: the smallest id connected by links of at most ``max_distance`` bits.

    Fingerprints are deduplicated before the search. Hot buckets are compared in tiles, and each task emits only enough
    links to preserve connectivity. Rows with a null id are not linked and get a null component.
    """
    fingerprints = materialize(fingerprints)
    deduplicated = (
        fingerprints.dropna().groupBy("bits").agg(F.min("doc_id").alias("node"))
    )
    # Repartition explicitly: each fingerprint explodes into about 100 entries, which AQE cannot anticipate.
    deduplicated = materialize(
        deduplicated.repartition(get_shuffle_partitions(deduplicated), "bits")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_spanning_links(
            pairs
            for tiles in slices(batches)
            for pairs in _find_close_pairs(tiles, max_distance)
        )

    sampled = _buckets(
        deduplicated.filter(xxhash64("bits") % HOT_BUCKET_SAMPLING == 0), max_distance
    )
    hot_buckets = broadcast_if_small(
        plan_tiles(sampled, tile_size / HOT_BUCKET_SAMPLING).filter("home_tiles > 1")
    )
    entries = _buckets(deduplicated, max_distance).join(hot_buckets, "bucket", "left")
    tiles = build_tile_pairs(
        assign_tiles(entries.fillna({"home_tiles": 1, "visitor_tiles": 0})),
        "node",
        "bits",
    )
    components = connected_components(tiles.mapInArrow(verify_candidates, LINK_SCHEMA))
    labelled = deduplicated.join(components.hint("merge"), "node", "left")
    component_lookup = materialize(
        labelled.select("bits", coalesce("component_id", "node").alias("component_id"))
    )
    joined = fingerprints.join(component_lookup.hint("merge"), "bits", "left")
    return joined.selectExpr(
        "doc_id", "bits", "IF(doc_id IS NULL, NULL, component_id) AS component_id"
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row, with the fingerprint as 16 hexadecimal digits.

    Texts with no words have a zero fingerprint and are linked like any other. Duplicate rows are preserved. Rows with
    a null id get a fingerprint but a null component. Texts of any length are processed in full, other columns are
    ignored, and empty input produces no rows.
    """
    linked = link_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )
    return linked.select(
        "doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` component, plus all rows with a null id.

    Rows that share an id are deduplicated to the one with the smallest text hash. Each task does this locally before
    the texts are shuffled, so a heavily duplicated id does not cause skew.
    """
    components = find_near_duplicates(documents, shingle_words, max_distance)
    canonical_ids = (
        components.filter("doc_id = component_id")
        .select("doc_id")
        .distinct()
        .hint("merge")
    )
    rows_with_id = documents.filter("doc_id IS NOT NULL").select(
        pack_row(), col("doc_id").cast("bigint")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    deduplicated = rows_with_id.withColumn("repeat", row_number).filter("repeat = 1")
    return (
        deduplicated.join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
        .union(documents.filter("doc_id IS NULL"))
    )
