"""Detect overlap between documents and a benchmark, to drop contaminated documents or redact the matching spans.

A *window* is a word n-gram of a benchmark item, or the whole item if it has fewer than n words. Each task receives the
windows of a size-limited block of items and scans its documents with :mod:`~groundswell.llm.wu_manber`. A benchmark
that fits in one block therefore needs one pass over the corpus and no shuffle, regardless of the number of matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    unhex,
    when,
    zip_with,
)

from groundswell.llm.batches import (
    positions_within_lists,
    pack_row,
    slices,
    unpack_row,
    sanitize_text,
)
from groundswell.llm.words import BLOCK_BYTES, TokenizedTexts, iter_item_blocks
from groundswell.llm.wu_manber import Matcher
from groundswell.runtime import materialize, union_all

WINDOW_WORDS = 10
# A span covers the words in ``[first_word, end_word)`` and the corresponding code points in ``[start, end)``.
SPAN_FIELDS = ("first_word", "end_word", "start", "end")
SPANS_TYPE = f"array<struct<{', '.join(f'`{name}` bigint' for name in SPAN_FIELDS)}>>"


def _lists(row_indices: np.ndarray, values: pa.Array, num_rows: int) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _find_union_boundaries(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the intervals that start and end each merged interval. Adjacent intervals also merge."""
    by_start = np.argsort(starts)
    by_end = np.argsort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = ends[by_end][:-1] < starts[by_start][1:]
    return by_start[is_gap[:-1]], by_end[is_gap[1:]]


class _WindowIndex:
    """Index of a block's distinct windows, with one matcher per length so short windows do not slow down the rest."""

    def __init__(self, block: pa.Table, window_words: int):
        words = TokenizedTexts.of(block["text"])
        self._vocabulary = words.spellings.unique()
        self._item_ids = block["item_id"].combine_chunks()
        token_ids = words.numbers(self._vocabulary)
        lengths = np.minimum(words.counts, window_words)

        # Window ids are unique across matchers. Each maps to the sorted row indices of the items that contain it.
        self._matchers = []
        num_windows = 0
        postings = [np.zeros(0, np.int64)]
        for length in np.unique(lengths[lengths > 0]):
            counts = np.where(lengths == length, words.counts - length + 1, 0)
            items = np.repeat(np.arange(len(block)), counts)
            windows = token_ids[
                (words.first[items] + positions_within_lists(counts))[:, None]
                + np.arange(length)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            self._matchers.append((Matcher(patterns), num_windows))
            postings.append((num_windows + pattern_ids.ravel()) * len(block) + items)
            num_windows += len(patterns)
        windows, self._holders = np.divmod(
            np.unique(np.concatenate(postings)), max(len(block), 1)
        )
        self._first_holder = np.searchsorted(windows, np.arange(num_windows + 1))

    def _occurrences(self, words: TokenizedTexts) -> np.ndarray:
        """Return the stacked text indices, starts, ends and window ids of all matches within a single text."""
        token_ids = words.numbers(self._vocabulary)
        matches = [np.zeros((4, 0), np.int64)]
        for matcher, id_offset in self._matchers:
            starts, pattern_ids = matcher.occurrences(token_ids)
            rows = np.searchsorted(words.first, starts, "right") - 1
            ends = starts + matcher.length
            matches.append(
                np.stack([rows, starts, ends, id_offset + pattern_ids])[
                    :, ends <= words.first[rows + 1]
                ]
            )
        return np.hstack(matches)

    def _items(
        self, rows: np.ndarray, window_ids: np.ndarray, num_rows: int
    ) -> pa.ListArray:
        """Return the matched item ids per text. Looping over texts bounds the cost of a window shared by all items."""
        order = np.argsort(rows)
        matched_rows, offsets = np.unique(rows[order], return_index=True)
        items_per_text = []
        for ids in map(np.unique, np.split(window_ids[order], offsets)[1:]):
            starts = self._first_holder[ids]
            counts = self._first_holder[ids + 1] - self._first_holder[ids]
            items_per_text.append(
                np.unique(
                    self._holders[
                        np.repeat(starts, counts) + positions_within_lists(counts)
                    ]
                )
            )
        item_ids = self._item_ids.take(np.concatenate([rows[:0], *items_per_text]))
        return _lists(
            np.repeat(matched_rows, list(map(len, items_per_text))), item_ids, num_rows
        )

    def findings(self, column: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words``, the merged ``spans`` of its matches and the matched ``item_ids``."""
        words = TokenizedTexts.of(column)
        rows, starts, ends, window_ids = self._occurrences(words)
        # Offset by the row index so that spans from consecutive texts are never merged.
        start_idx, end_idx = _find_union_boundaries(starts + rows, ends + rows)
        span_rows = rows[start_idx]
        first = starts[start_idx]
        end = ends[end_idx]
        bounds = [
            first - words.first[span_rows],
            end - words.first[span_rows],
            *words.characters(first, end - 1),
        ]
        spans = _lists(
            span_rows, pa.StructArray.from_arrays(bounds, SPAN_FIELDS), len(column)
        )
        fields = [
            pa.array(words.counts),
            spans,
            self._items(rows, window_ids, len(column)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])


def _find_overlaps(block: pa.Table, id_type: str, window_words: int) -> Column:
    index = _WindowIndex(block, window_words)

    def match_windows(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for batch in slices([pa.record_batch({"text": column})]):
                yield index.findings(batch["text"])

    return_type = (
        f"struct<n_words bigint, spans {SPANS_TYPE}, item_ids array<{id_type}>>"
    )
    return arrow_udf(match_windows, return_type)(sanitize_text())


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_batch(span_lists: pa.Array) -> pa.Array:
        rows = np.repeat(
            np.arange(len(span_lists)), span_lists.value_lengths().to_numpy()
        )
        first_words, end_words, starts, ends = (
            field.to_numpy() for field in span_lists.flatten().flatten()
        )
        row_offsets = rows * (end_words.max(initial=0) + 1)
        start_idx, end_idx = _find_union_boundaries(
            first_words + row_offsets, end_words + row_offsets
        )
        bounds = [
            first_words[start_idx],
            end_words[end_idx],
            starts[start_idx],
            ends[end_idx],
        ]
        return _lists(
            rows[start_idx],
            pa.StructArray.from_arrays(bounds, SPAN_FIELDS),
            len(span_lists),
        )

    return arrow_udf(merge_batch, SPANS_TYPE)(spans)


def with_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and a benchmark of ``(item_id, text)`` rows.

    ``spans`` are the ranges that match benchmark windows, covering ``n_hit`` of the document's ``n_words``, and
    ``contaminated`` is true if there are any. ``item_ids`` lists the matched items in sorted order. See
    :mod:`~groundswell.llm.words` for tokenization. A benchmark larger than ``block_bytes`` needs one pass per block
    and a join on a hash of the text.

    Texts are never truncated, and null or empty texts have no words. All rows are preserved, including duplicates and
    rows with a null id. Empty input gives empty output, and an empty benchmark matches nothing. All texts under a
    duplicate item id are used. Items with a null id match but are not listed. Existing output columns are overwritten.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    overlap_cols = (
        _find_overlaps(block, id_type, window_words).alias("found")
        for block in iter_item_blocks(benchmark, block_bytes)
    )
    digest = unhex(sha2(sanitize_text(), 256)).alias("digest")
    rows = documents.select(pack_row(), digest, next(overlap_cols)).select(
        "row", "digest", "found.*"
    )

    def find_block_matches(overlap_col: Column) -> DataFrame:
        overlaps = documents.select(digest, explode(array(overlap_col)).alias("found"))
        matches = overlaps.select("digest", "found.spans", "found.item_ids").filter(
            "size(spans) > 0"
        )
        return materialize(matches.distinct())

    if extra_matches := list(map(find_block_matches, overlap_cols)):
        agg_exprs = (
            flatten(collect_list(name)).alias(f"more_{name}")
            for name in ("spans", "item_ids")
        )
        combined = {
            name: coalesce(concat(name, f"more_{name}"), name)
            for name in ("spans", "item_ids")
        }
        # Materialize first so both join sides are shuffled and Spark can split partitions skewed by duplicate texts.
        by_digest = materialize(
            union_all(extra_matches).groupBy("digest").agg(*agg_exprs)
        ).hint("merge")
        rows = rows.join(by_digest, "digest", "left").withColumns(
            combined | {"spans": _merge_spans(combined["spans"])}
        )

    output_cols = {
        "n_words": col("n_words"),
        "n_hit": expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
        ),
        "spans": col("spans"),
        "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
        "contaminated": size("spans") > 0,
    }
    return unpack_row(rows, output_cols)


def redact_spans(overlaps: DataFrame, replacement: str = "\n") -> DataFrame:
    """Replace each span of ``text`` found by :func:`with_overlaps` with ``replacement``. Clean texts are unchanged."""
    starts = concat(array(lit(0)), col("spans.end").cast("array<int>"))
    ends = concat(
        col("spans.start").cast("array<int>"), array(F.length(sanitize_text()))
    )
    clean_segments = zip_with(
        starts, ends, lambda start, end: sanitize_text().substr(start + 1, end - start)
    )
    redacted = when(
        col("contaminated"), array_join(clean_segments, replacement)
    ).otherwise(col("text"))
    return overlaps.withColumn("text", redacted)


def summarize_leaked_items(overlaps: DataFrame) -> DataFrame:
    """Return the ``documents`` count and ``first_doc_id`` for each item matched by :func:`with_overlaps`."""
    leaks = overlaps.select("doc_id", explode("item_ids").alias("item_id"))
    return leaks.groupBy("item_id").agg(
        count("*").alias("documents"), F.min("doc_id").alias("first_doc_id")
    )
