"""Stupid-backoff language-model scores (Brants et al. 2007) from hash-partitioned n-gram count tables.

1. Explode documents into n-grams, which are identified and partitioned by their 64-bit hashes.
2. Aggregate those rows into the count table.
3. Join the exploded n-grams to the table. The table is co-partitioned with them, so they are shuffled only once.
4. Map the matched counts back to their words and sum the word scores per document.

Documents are exploded in *blocks* of a few megabytes, and n-grams are deduplicated within each block. Even the most
frequent word therefore has only one row per block, and a task holds only the distinct n-grams of its hash bucket. The
hash range is processed in several passes, each of which cleans up its shuffle files.

Words are lower-cased runs of letters, marks and digits. N-grams never cross document boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

from groundswell.llm.batches import (
    positions_within_lists,
    get_shuffle_partitions,
    slices,
    sanitize_text,
)
from groundswell.llm.words import TokenizedTexts
from groundswell.runtime import materialize, session_setting, union_all

WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
BACKOFF_FACTOR = 0.4
BLOCK_BYTES = 5 << 20
NGRAMS_PER_BUCKET = 1_000_000
# Several slots per n-gram in a bucket keep the collision rate low.
FILTER_SLOTS = 1 << 23
BATCH_SIZE = "4m"
# At any other limit Spark checks the batch size after every row, which is slow for the many small rows of a join.
UNLIMITED_BATCH_SIZE = str(2**31 - 1)
# Number of blocks that fit in one batch. A typical file split produces fewer.
BLOCKS_PER_BATCH = 100
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, words binary"
WORD_SCORE_SCHEMA = "block bigint, document int, doc_id bigint, score double, is_unknown boolean, backs_off boolean"
NGRAM_KEY = ["bucket", "gram"]


@dataclass(frozen=True)
class Partitioning:
    """Splits the hash range of n-grams up to ``order`` into ``passes`` subranges of ``buckets_per_pass`` buckets."""

    order: int
    passes: int
    buckets_per_pass: int

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket of each hash. The mapping is monotonic, so sorted hashes are grouped by bucket."""
        return ((hashes >> 32) + (1 << 31)) * (
            self.passes * self.buckets_per_pass
        ) >> 32

    def of_pass(self, hashes: np.ndarray, pass_index: int) -> np.ndarray:
        """Return the hashes whose buckets belong to the given pass."""
        low, high = (
            (math.ceil((bound << 32) / self.passes) - (1 << 31)) << 32
            for bound in (pass_index, pass_index + 1)
        )
        return hashes.compress((hashes >= low) & (hashes <= high - 1))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the rows of one pass into one partition per ``bucket``."""
        return df.repartitionById(self.buckets_per_pass, "bucket")


@dataclass(frozen=True)
class NgramCounts:
    """A language model: the ``(bucket, gram, total, turn)`` count ``table``, its partitioning and the corpus size."""

    table: DataFrame
    partitioning: Partitioning
    total_words: int


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers at the byte width of the largest, byte-shuffled so small values compress well."""
    width = math.ceil(int(values.max(initial=1)).bit_length() / 8)
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width].copy()
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    values = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one hash, using the constants of the SplitMix64 generator."""
    mixed = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(
        np.uint64
    )
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> 27).view(np.int64)


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of hashes, several times faster than NumPy's.

    Sorting values directly is fast, so each hash's index is packed into its low bits. Only hashes that match in all
    other bits can then be out of order, and a merge sort of the nearly sorted input fixes those in about one pass.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    approx_order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _run_lengths(run_start_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(run_start_mask), append=len(run_start_mask))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes, the vocabulary index of every word, and the word count of each text.

    Texts are first split on ASCII separators, so the slow regular expression runs only once per distinct pre-token.
    """
    pretokenized = TokenizedTexts.of(texts)
    pretokens = pretokenized.spellings.dictionary_encode()
    parts = pc.split_pattern_regex(
        pc.utf8_lower(pretokens.dictionary.cast(pa.large_string())),
        WORD_SEPARATOR_PATTERN,
    )
    is_word = pc.not_equal(parts.flatten(), "")
    words = (
        parts.flatten()
        .filter(is_word)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    sizes = np.bincount(
        pc.list_parent_indices(parts).filter(is_word), minlength=len(parts)
    )
    offsets, counts = (
        values[pretokens.indices.to_numpy()]
        for values in (np.cumsum(sizes) - sizes, sizes)
    )
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64),
        np.repeat(offsets, counts) + positions_within_lists(counts),
        np.diff(np.append(0, np.cumsum(counts))[pretokenized.first]),
    )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into the fewest evenly sized blocks of at most :data:`BLOCK_BYTES`, excluding their first text.

    Larger blocks pre-aggregate more occurrences of each n-gram before the shuffle.
    """
    for batch in filter(len, batches):
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        )
        starts = np.flatnonzero(
            _is_run_start((ends - 1) * math.ceil(ends[-1] / BLOCK_BYTES) // ends[-1])
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def build_word_blocks(documents: DataFrame) -> DataFrame:
    """Tokenize the documents once and materialize them as the blocks used for counting and scoring."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(_split_into_blocks(batches)):
            vocabulary, word_indices, lengths = _tokenize_texts(batch["text"])
            block = {
                "block": [(TaskContext.get().partitionId() << 32) + block_index],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [lengths],
                "vocabulary": [_compress_ints(vocabulary)],
                "words": [_compress_ints(word_indices)],
            }
            yield pa.record_batch(block)

    return materialize(
        documents.select(col("doc_id").cast("bigint"), sanitize_text()).mapInArrow(
            tokenize_partition, BLOCK_SCHEMA
        )
    )


def _hash_ngrams(block: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram hashes and a mask of shape (order, words) marking where each n-gram ends."""
    hashes = np.tile(
        _decompress_ints(block["vocabulary"])[_decompress_ints(block["words"])],
        (order, 1),
    )
    for context_length in range(1, order):
        hashes[context_length, 1:] = _combine_hashes(
            hashes[context_length - 1, :-1], hashes[0, 1:]
        )
    ngram_mask = (
        positions_within_lists(np.array(block["lengths"])) >= np.arange(order)[:, None]
    )
    return hashes[ngram_mask], ngram_mask


def _plan_partitioning(
    blocks: DataFrame, order: int, passes: int
) -> tuple[Partitioning, int]:
    """Return a partitioning whose buckets each fit in one task, and the total word count of all blocks."""
    if min(order, passes) < 1:
        raise ValueError("The order and the number of passes must be positive.")
    total_words = (
        blocks.select(explode("lengths").alias("words"))
        .agg(zeroifnull(F.sum("words")))
        .first()[0]
    )
    buckets_per_pass = max(
        math.ceil(total_words * order / passes / NGRAMS_PER_BUCKET),
        get_shuffle_partitions(blocks),
    )
    return Partitioning(order, passes, buckets_per_pass), total_words


def build_ngram_lists(
    blocks: DataFrame, partitioning: Partitioning, pass_index: int
) -> DataFrame:
    """Build the ``gram`` and ``count`` arrays per ``block`` and ``bucket`` for one pass, partitioned by bucket."""

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for block in batch.to_pylist():
                hashes, _ = _hash_ngrams(block, partitioning.order)
                hashes, counts = np.unique(
                    partitioning.of_pass(hashes, pass_index), return_counts=True
                )
                buckets = partitioning.bucket(hashes).astype(np.int32)
                starts = np.flatnonzero(_is_run_start(buckets))
                columns = {
                    "bucket": buckets[starts],
                    "gram": _lists(hashes, starts),
                    "count": _lists(counts, starts),
                }
                yield pa.record_batch(
                    columns | {"block": np.full(len(starts), block["block"])}
                )

    ngram_lists = blocks.mapInArrow(
        count_block_ngrams,
        "bucket int, gram array<bigint>, count array<bigint>, block bigint",
    )
    # Spark would infer this filter for the join but not for the aggregation, which would prevent shuffle reuse.
    return partitioning.deal(
        ngram_lists.filter("bucket IS NOT NULL AND gram IS NOT NULL AND size(gram) > 0")
    )


def explode_ngram_lists(ngram_lists: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_ngram_lists` to one row per n-gram, with its array index as ``entry``."""
    exploded = ngram_lists.select(
        "bucket", "block", "count", posexplode("gram").alias("entry", "gram")
    )
    # Indexing avoids the struct per n-gram that zipping the two arrays would allocate.
    return exploded.withColumn("count", expr("count[entry]"))


def _prefilter_shared_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flatten a partition's lists to ``(bucket, gram, count)``, dropping most n-grams that occur in only one list.

    An entry that is alone in its hash slot is buffered and emitted only if another entry later hits that slot. Shared
    n-grams are therefore never dropped, and the buffer holds at most one entry per slot.
    """
    slot_counts = np.zeros(FILTER_SLOTS, np.uint8)
    buffered = []
    for batch in batches:
        buckets = np.repeat(
            batch["bucket"].to_numpy(), batch["gram"].value_lengths().to_numpy()
        )
        entries = pa.record_batch(
            {"bucket": buckets}
            | {name: batch[name].flatten() for name in ("gram", "count")}
        )
        slots = (entries["gram"].to_numpy() & FILTER_SLOTS - 1).astype(np.int32)
        unique_slots, batch_counts = np.unique(slots, return_counts=True)
        slot_counts[unique_slots] = np.minimum(
            slot_counts[unique_slots] + batch_counts, 2
        )
        is_singleton = slot_counts[slots] == 1
        buffered.append(
            (entries.take(np.flatnonzero(is_singleton)), slots.compress(is_singleton))
        )
        yield entries.take(np.flatnonzero(~is_singleton))
    yield from (
        entries.take(np.flatnonzero(slot_counts[slots] > 1))
        for entries, slots in buffered
    )


def _run_in_passes(
    blocks: DataFrame, passes: int, build_pass: Callable[[int], DataFrame]
) -> DataFrame:
    spark = blocks.sparkSession
    overflow_blocks = blocks.filter(col("block") % (1 << 32) >= BLOCKS_PER_BATCH)
    batch_size = BATCH_SIZE if overflow_blocks.count() else UNLIMITED_BATCH_SIZE
    with session_setting(spark, SHUFFLE_CLEANUP_CONF, "true"), session_setting(
        spark, ARROW_BATCH_BYTES_CONF, batch_size
    ):
        return union_all(
            [
                materialize(build_pass(index)).withColumn("turn", lit(index))
                for index in range(passes)
            ]
        )


def count_ngrams(
    blocks: DataFrame, order: int = 3, min_count: int = 1, passes: int = 4
) -> NgramCounts:
    """Count the n-grams of 1 to ``order`` words in all blocks, keeping those seen at least ``min_count`` times.

    Increasing ``passes`` reduces peak disk usage without changing the counts.
    """
    partitioning, total_words = _plan_partitioning(blocks, order, passes)

    def build_pass(pass_index: int) -> DataFrame:
        count_table = (
            explode_ngram_lists(build_ngram_lists(blocks, partitioning, pass_index))
            .groupBy(*NGRAM_KEY)
            .agg(F.sum("count").alias("total"))
        )
        return count_table.filter(col("total") >= min_count)

    return NgramCounts(
        _run_in_passes(blocks, passes, build_pass), partitioning, total_words
    )


def _joined(
    ngram_lists: DataFrame, count_table: DataFrame, partitioning: Partitioning
) -> DataFrame:
    return explode_ngram_lists(ngram_lists).join(
        partitioning.deal(count_table).hint("shuffle_hash"), NGRAM_KEY
    )


def count_in_other_blocks(
    ngram_lists: DataFrame, partitioning: Partitioning
) -> DataFrame:
    """Return the :func:`explode_ngram_lists` n-grams shared with other blocks, with their count there as ``found``.

    Most distinct n-grams occur in a single block and need no row in the count table, so they are filtered out before
    the aggregation.
    """
    count_table = (
        ngram_lists.mapInArrow(
            _prefilter_shared_ngrams, "bucket int, gram bigint, count bigint"
        )
        .groupBy(*NGRAM_KEY)
        .agg(F.sum("count").alias("total"), F.count("*").alias("blocks"))
        .filter("blocks > 1")
        .drop("blocks")
    )
    return _joined(ngram_lists, count_table, partitioning).withColumn(
        "found", expr("total - count")
    )


def _group_counts_by_block(matched_ngrams: DataFrame) -> DataFrame:
    """Collect each block's ``found`` counts into one row, with their bucket and entry positions in ``places``.

    Consecutive rows of the same block are combined into one row before the shuffle.
    """

    def combine_consecutive_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids, *values = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(_is_run_start(block_ids))
            yield pa.record_batch(
                [block_ids[starts], *(_lists(column, starts) for column in values)],
                batch.column_names,
            )

    def pack_block_counts(runs: pa.Table) -> pa.Table:
        positions, counts = (
            pc.list_flatten(runs[name]).to_numpy() for name in ("place", "found")
        )
        sort_indices = np.argsort(positions, kind="stable")
        packed_deltas = _compress_ints(np.diff(positions[sort_indices], prepend=0))
        packed_counts = _compress_ints(counts[sort_indices])
        return pa.table(
            {
                "block": runs["block"][:1],
                "places": [packed_deltas],
                "found": [packed_counts],
            }
        )

    return (
        matched_ngrams.selectExpr(
            "block", "shiftleft(bigint(bucket), 32) | entry AS place", "found"
        )
        .mapInArrow(
            combine_consecutive_rows,
            "block bigint, place array<bigint>, found array<bigint>",
        )
        .groupBy("block")
        .applyInArrow(pack_block_counts, "block bigint, places binary, found binary")
    )


def _unpack_block_counts(block_counts: pa.Table, buckets: np.ndarray) -> np.ndarray:
    """Unpack :func:`_group_counts_by_block` rows into a count per distinct n-gram, given the n-grams' ``buckets``."""
    counts = np.zeros(len(buckets), np.int64)
    for row in block_counts.to_pylist():
        bucket, entry = np.divmod(np.cumsum(_decompress_ints(row["places"])), 1 << 32)
        is_bucket_start = _is_run_start(bucket)
        bucket_offsets = np.repeat(
            np.searchsorted(buckets, bucket[is_bucket_start]),
            _run_lengths(is_bucket_start),
        )
        counts[bucket_offsets + entry] = _decompress_ints(row["found"])
    return counts


def _compute_backoff_scores(
    counts: np.ndarray, ngram_mask: np.ndarray, corpus_sizes: np.ndarray
) -> dict[str, np.ndarray]:
    """Score each word from the ``counts`` of the n-grams ending at it and the corresponding corpus size."""
    relative_freq = 1 / (corpus_sizes + 1)
    context_count = corpus_sizes
    matched_order = np.zeros(len(corpus_sizes), np.int64)
    for order, count in enumerate(counts, 1):
        is_seen = (count > 0) & (context_count > 0)
        np.divide(count, context_count, out=relative_freq, where=is_seen)
        matched_order[is_seen], context_count = order, np.roll(count, 1)
    backoff_steps = ngram_mask.sum(axis=0) - np.maximum(matched_order, 1)
    score = np.log10(relative_freq) + backoff_steps * math.log10(BACKOFF_FACTOR)
    return {
        "score": score,
        "is_unknown": matched_order == 0,
        "backs_off": backoff_steps > 0,
    }


def _score_documents(
    blocks: DataFrame,
    lookup_counts: Callable[[DataFrame, int], DataFrame],
    partitioning: Partitioning,
    total_words: int,
    add_block: bool = False,
    leave_out: bool = False,
) -> DataFrame:
    """Score documents using the n-gram counts that ``lookup_counts`` returns for each pass.

    ``add_block`` adds each block's own counts, and ``leave_out`` subtracts each document's own counts.
    """
    order = partitioning.order

    def score_words(block_table: pa.Table, block_counts: pa.Table) -> pa.Table:
        block = block_table.to_pylist()[0]
        lengths = np.array(block["lengths"])
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        hashes, ngram_mask = _hash_ngrams(block, order)
        sort_indices = _argsort_hashes(hashes)
        hashes = hashes[sort_indices]
        positions = np.flatnonzero(ngram_mask)[sort_indices]
        is_new_ngram = _is_run_start(hashes)
        matched_counts = _unpack_block_counts(
            block_counts, partitioning.bucket(hashes[is_new_ngram])
        )
        local_counts = _run_lengths(is_new_ngram)
        sorted_counts = np.repeat(
            matched_counts + local_counts * add_block, local_counts
        )
        corpus_sizes = np.full(len(doc_indices), total_words)
        if leave_out:
            # The sort is stable, so occurrences of an n-gram within a document are contiguous.
            doc_counts = _run_lengths(
                is_new_ngram | _is_run_start(np.tile(doc_indices, order)[positions])
            )
            sorted_counts -= np.repeat(doc_counts, doc_counts)
            corpus_sizes -= lengths[doc_indices]
        counts = np.zeros(ngram_mask.shape, np.int64)
        counts.put(positions, sorted_counts)

        def build_key_columns(indices: np.ndarray) -> dict:
            doc_ids = pc.list_flatten(block_table["doc_ids"]).take(indices)
            return {
                "block": np.full(len(indices), block["block"]),
                "document": indices,
                "doc_id": doc_ids,
            }

        word_scores = pa.table(
            build_key_columns(doc_indices)
            | _compute_backoff_scores(counts, ngram_mask, corpus_sizes)
        )
        empty_docs = pa.table(
            build_key_columns(np.flatnonzero(lengths == 0).astype(np.int32))
        )
        return pa.concat_tables([word_scores, empty_docs], promote_options="default")

    def build_pass(pass_index: int) -> DataFrame:
        return _group_counts_by_block(
            lookup_counts(
                build_ngram_lists(blocks, partitioning, pass_index), pass_index
            )
        )

    counts_by_block = _run_in_passes(blocks, partitioning.passes, build_pass)
    scored_words = (
        blocks.groupBy("block")
        .cogroup(counts_by_block.groupBy("block"))
        .applyInArrow(score_words, WORD_SCORE_SCHEMA)
    )
    return (
        scored_words.groupBy("block", "document", "doc_id")
        .agg(
            F.count("score").alias("n_words"),
            count_if("is_unknown").alias("n_unknown"),
            count_if("backs_off").alias("n_backed_off"),
            zeroifnull(F.sum("score")).alias("log10_score"),
        )
        .drop("block", "document")
        .withColumn("perplexity", expr("pow(10, -try_divide(log10_score, n_words))"))
    )


def score_blocks(
    blocks: DataFrame, model: NgramCounts, leave_out: bool = False
) -> DataFrame:
    """Score every document in ``blocks``. With ``leave_out``, first subtract its own n-grams from the counts.

    A word's score is the count of the longest known n-gram ending at it divided by the count of that n-gram's context,
    multiplied by :data:`BACKOFF_FACTOR` for each context word dropped. An unknown word is treated as occurring once in
    a corpus that is one word longer. The first words of a document are not penalized for having less context.

    The result has ``doc_id``, ``n_words``, ``n_unknown``, ``n_backed_off``, the summed ``log10_score`` and the
    ``perplexity``, defined as ``10 ** (-log10_score / n_words)``. Texts are never truncated. A document with no words,
    such as a null text, has a score of zero and a null perplexity. Duplicate rows and rows with a null id are scored
    as separate documents. Other columns are ignored, and empty input returns no rows.
    """

    def lookup_counts(ngram_lists: DataFrame, pass_index: int) -> DataFrame:
        count_table = model.table.filter(col("turn") == pass_index).selectExpr(
            *NGRAM_KEY, "total AS found"
        )
        return _joined(ngram_lists, count_table, model.partitioning)

    return _score_documents(
        blocks,
        lookup_counts,
        model.partitioning,
        model.total_words,
        leave_out=leave_out,
    )


def score_leave_one_out(
    documents: DataFrame, order: int = 3, passes: int = 4
) -> DataFrame:
    """Score each document as in :func:`score_blocks`, using counts from all other documents, duplicates included."""
    blocks = build_word_blocks(documents)
    partitioning, total_words = _plan_partitioning(blocks, order, passes)

    def lookup_counts(ngram_lists: DataFrame, _: int) -> DataFrame:
        return count_in_other_blocks(ngram_lists, partitioning)

    return _score_documents(
        blocks, lookup_counts, partitioning, total_words, add_block=True, leave_out=True
    )
