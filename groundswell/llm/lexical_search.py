"""Ranked lexical search using the Best Position Algorithm (BPA2 of Akbarinia, Pacitti and Valduriez 2007).

The corpus is indexed once per block of queries, with BM25 statistics computed over the whole corpus. Each task then
processes one size-limited shard at a time, building *impact lists*: per-term posting lists sorted by the term's
contribution to each document's score. The shards' top results are merged in Spark. The index is partitioned by
document, so frequent terms do not cause skew.

Scores are integers, so they do not depend on summation order, and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    row_number,
)

from groundswell.llm.batches import slices, sanitize_text
from groundswell.llm.words import BLOCK_BYTES, TokenizedTexts, iter_item_blocks
from groundswell.runtime import materialize, union_all
from groundswell.schemas import to_ddl

INDEX_SCHEMA = {
    "doc_id": "bigint",
    "n_terms": "bigint",
    "terms": "array<int>",
    "counts": "array<int>",
}
# Number of positions read from each list in the first search iteration. The stride doubles on each iteration.
INITIAL_STRIDE = 4
LOOKUP_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class BM25Config:
    """Configuration for integer BM25: ``k1`` in tenths, ``b`` in hundredths and ``top`` results per query.

    A term's weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. If it occurs ``tf`` times in a document of
    ``n`` terms, it contributes its weight times ``10**9 * tf // (1000 * tf + k1 * (100 - b + b * n * N // L))``.
    ``N`` is the number of documents with at least one term, ``L`` is their total term count, and ``df`` is the term's
    document frequency.

    Queries are processed in blocks of ``block_bytes``, against index shards of about ``shard_bytes``.
    """

    top: int = 10
    k1: int = 8
    b: int = 90
    block_bytes: int = BLOCK_BYTES
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                "A ranking needs a top of at least 1, a k1 of at least 0 and a b from 0 to 100."
            )


class TopKCollector:
    """Track the ``top`` highest positive scores for a query, breaking ties by ascending document id."""

    def __init__(self, top: int):
        self.top = top
        self.doc_ids = self.scores = np.zeros(0, np.int64)

    @property
    def entry_score(self) -> int:
        """The minimum score a document needs to be considered for the top k."""
        return self.scores[-1] if len(self.scores) == self.top else 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate documents into the current top k."""
        is_eligible = scores >= self.entry_score
        doc_ids = np.append(self.doc_ids, doc_ids[is_eligible])
        scores = np.append(self.scores, scores[is_eligible])
        top_indices = np.lexsort((doc_ids, -scores))[: self.top]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


class ImpactLists:
    """A shard's concatenated impact lists, built from ``(rows, terms, impacts)`` postings sorted by row and term."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        vocab_size: int,
    ):
        by_impact = np.lexsort((-impacts, terms))
        self._doc_ids, self._lists = doc_ids, vocab_size
        self._rows = rows[by_impact]
        self._impacts = impacts[by_impact]
        self._starts = np.searchsorted(terms[by_impact], np.arange(vocab_size + 1))
        self._postings = rows * vocab_size + terms
        self._positions = np.empty_like(by_impact)
        self._positions[by_impact] = np.arange(len(by_impact))
        self._seen = bytearray(len(by_impact))

    def _random_access(
        self, rows: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total scores of the given documents and their positions in the lists for ``terms``."""
        lookup_keys = rows[:, None] * self._lists + terms
        indices = np.minimum(
            np.searchsorted(self._postings, lookup_keys), len(self._postings) - 1
        )
        is_match = self._postings[indices] == lookup_keys
        positions = self._positions[indices[is_match]]
        impacts = np.zeros(lookup_keys.shape, np.int64)
        impacts[is_match] = self._impacts[positions]
        return impacts.sum(axis=1), positions

    def search(self, terms: np.ndarray, collector: TopKCollector) -> int:
        """Pass every potential top-k document to ``collector`` and return the number of documents scored.

        A list's *best position* is the end of its longest fully seen prefix, whether seen by scanning the list or by
        random access from another. The sum of the impacts just after the best positions is an upper bound on the score
        of any unseen document. Direct access resumes there, so no position is read twice. The search stops only when
        that bound is strictly below the k-th best score, since a tied document could still win on id.
        """
        seen = np.frombuffer(self._seen, bool)
        seen_positions = []
        cursors, ends = self._starts[terms], self._starts[terms + 1]
        stride, num_scored = INITIAL_STRIDE, 0
        while True:
            is_active = (cursors >= 0) & (cursors < ends)
            terms, cursors, ends = terms[is_active], cursors[is_active], ends[is_active]
            if self._impacts[cursors].sum() < collector.entry_score:
                break
            next_positions = np.minimum(
                cursors[:, None] + np.arange(stride), ends[:, None] - 1
            )
            unseen_rows = np.unique(self._rows[next_positions[~seen[next_positions]]])
            for rows in np.array_split(
                unseen_rows, len(unseen_rows) * len(terms) // LOOKUP_BATCH_SIZE + 1
            ):
                scores, positions = self._random_access(rows, terms)
                seen[positions] = True
                seen_positions.append(positions)
                collector.offer(self._doc_ids[rows], scores)
            cursors = np.array(
                [
                    self._seen.find(0, *bounds)
                    for bounds in zip(cursors.tolist(), ends.tolist())
                ]
            )
            stride = min(2 * stride, LOOKUP_BATCH_SIZE // len(terms) + 1)
            num_scored = num_scored + len(unseen_rows)
        for positions in seen_positions:
            seen[positions] = False
        return num_scored


def _count_terms(
    words: TokenizedTexts, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count ``vocabulary`` terms per text in CSR layout: row offsets, sorted distinct term ids and frequencies."""
    term_ids = words.numbers(vocabulary)
    width = len(vocabulary) + 1
    postings, counts = np.unique(
        (words.texts * width + term_ids)[term_ids < len(vocabulary)], return_counts=True
    )
    return (
        np.searchsorted(postings, np.arange(len(words.first)) * width),
        postings % width,
        counts,
    )


def build_forward_index(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return ``n_terms``, the in-vocabulary ``terms`` and their ``counts`` for each document with at least one term."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = TokenizedTexts.of(batch["text"])
            offsets, *arrays = (
                array.astype(np.int32) for array in _count_terms(words, vocabulary)
            )
            terms, counts = (
                pa.ListArray.from_arrays(offsets, array) for array in arrays
            )
            yield pa.record_batch(
                [batch["doc_id"], words.counts, terms, counts], list(INDEX_SCHEMA)
            )

    texts = documents.select(documents["doc_id"].cast("bigint"), sanitize_text())
    return texts.mapInArrow(index_batches, to_ddl(INDEX_SCHEMA)).filter("n_terms > 0")


def _compute_term_weights(
    index: DataFrame, num_docs: int, vocab_size: int
) -> np.ndarray:
    doc_freqs = index.select(explode("terms").alias("term")).groupBy("term").count()
    idf = floor(1000 * ln(lit(2 * num_docs + 2) / (2 * col("count") + 1)))
    idf_table = doc_freqs.select("term", idf.alias("weight")).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for batch in slices(batches, shard_bytes):
        if buffer and buffer_bytes + batch.nbytes > shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(batch)
        buffer_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _build_impact_lists(shard: pa.RecordBatch, weights: np.ndarray) -> ImpactLists:
    rows = np.repeat(
        np.arange(shard.num_rows), shard["terms"].value_lengths().to_numpy()
    )
    terms = shard["terms"].flatten().to_numpy()
    counts = shard["counts"].flatten().to_numpy().astype(np.int64)
    impacts = weights[terms] * (
        10**9 * counts // (1000 * counts + shard["damping"].to_numpy()[rows])
    )
    positive = impacts > 0
    return ImpactLists(
        shard["doc_id"].to_numpy(),
        rows[positive],
        terms[positive],
        impacts[positive],
        len(weights),
    )


def _search_block(
    documents: DataFrame, block: pa.Table, id_type: str, config: BM25Config
) -> DataFrame:
    query_words = TokenizedTexts.of(block["text"])
    item_ids = block["item_id"].combine_chunks()
    vocabulary = query_words.spellings.unique()
    offsets, query_terms, _ = _count_terms(query_words, vocabulary)

    index = materialize(build_forward_index(documents, vocabulary))
    num_docs, total_terms = index.agg(count("*"), F.sum("n_terms")).first()
    weights = _compute_term_weights(index, num_docs, len(vocabulary))
    candidate_schema = {
        "query": "bigint",
        "item_id": id_type,
        "doc_id": "bigint",
        "score": "bigint",
    }

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Reuse the collectors across a task's shards so that later searches terminate earlier.
        collectors = [TopKCollector(config.top) for _ in item_ids]
        for shard in _iter_shards(batches, config.shard_bytes):
            impact_lists = _build_impact_lists(shard, weights)
            for start, end, top_k in zip(offsets, offsets[1:], collectors):
                impact_lists.search(query_terms[start:end], top_k)
        if collectors:
            query_idx = np.repeat(
                np.arange(len(collectors)), [len(top_k.scores) for top_k in collectors]
            )
            doc_ids, scores = map(
                np.concatenate,
                zip(*((top_k.doc_ids, top_k.scores) for top_k in collectors)),
            )
            yield pa.record_batch(
                [query_idx, item_ids.take(query_idx), doc_ids, scores],
                list(candidate_schema),
            )

    relative_length = f"CAST({config.b} * n_terms AS decimal(19, 0)) * {num_docs} DIV {total_terms or 1}"
    damping = expr(f"{config.k1} * ({100 - config.b} + {relative_length})")
    searchable_docs = index.filter("doc_id IS NOT NULL").withColumn("damping", damping)
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    return (
        searchable_docs.mapInArrow(search_shards, to_ddl(candidate_schema))
        .select(
            "item_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .filter(col("rank") <= config.top)
    )


def search(
    documents: DataFrame, queries: DataFrame, config: BM25Config = BM25Config()
) -> DataFrame:
    """Return the top documents for each ``(item_id, text)`` query as ``(item_id, rank, doc_id, score)`` rows.

    Only positive scores are returned. Each query term counts once, and ties are broken by ascending ``doc_id``. Texts
    are never truncated. Null or empty texts have no terms and never match, and empty input gives empty output.
    Duplicate document rows count as separate documents. Documents with a null id contribute to the statistics but are
    not returned. Query rows are deduplicated, and different texts with the same id or a null id are ranked separately.
    Other columns are ignored.
    """
    id_type = queries.schema["item_id"].dataType.simpleString()
    blocks = iter_item_blocks(queries, config.block_bytes)
    return union_all(
        materialize(_search_block(documents, block, id_type, config))
        for block in blocks
    )
