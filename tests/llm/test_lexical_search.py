"""Test BM25 rankings against a brute-force reference, and check early termination. All texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm import queries
from groundswell.llm.lexical_search import (
    ImpactLists,
    TopKCollector,
    BM25Config,
    search,
)
from groundswell.llm.words import ITEM_BYTES, TokenizedTexts, iter_item_blocks
from tests.llm.corpora import (
    ITEMS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    reference_tokenize,
    generate_text,
    load_sample_items,
    load_sample_documents,
)
from tests.support import make_df, collect_sorted_rows, get_sample_folder


def reference_search(rows, items, top_k=10):
    doc_term_freqs = [
        (doc_id, Counter(reference_tokenize(text)))
        for doc_id, text in rows
        if reference_tokenize(text)
    ]
    total_words = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(t for _, tf in doc_term_freqs for t in tf)
    doc_stats = [
        (doc_id, tf, 10 + 90 * tf.total() * len(doc_term_freqs) // total_words)
        for doc_id, tf in doc_term_freqs
    ]

    def score_document(query_terms, tf, length_norm):
        idf = {
            t: math.floor(
                1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[t] + 1))
            )
            for t in query_terms
        }
        return sum(
            weight * (10**9 * tf[t] // (1000 * tf[t] + 8 * length_norm))
            for t, weight in idf.items()
        )

    results = []
    for item_id, text in set(items):
        query_terms = set(reference_tokenize(text))
        scores = [
            (-score_document(query_terms, tf, length_norm), doc_id)
            for doc_id, tf, length_norm in doc_stats
            if doc_id is not None
        ]
        results += [
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(sorted(scores)[:top_k], start=1)
            if s
        ]
    return sort_rows(results)


def build_impact_lists(impacts, doc_ids):
    rows, terms = np.nonzero(impacts)
    return ImpactLists(
        np.array(doc_ids), rows, terms, impacts[rows, terms], impacts.shape[1]
    )


@given(st.lists(st.text(max_size=12) | st.text("aZ9_ -é\n", max_size=12), max_size=5))
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    assert [word.decode() for word in tokenized.spellings.to_pylist()] == [
        w for text in texts for w in reference_tokenize(text)
    ]
    assert tokenized.counts.tolist() == [
        len(reference_tokenize(text)) for text in texts
    ]


@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([2, 1000]))
@settings(deadline=None, max_examples=150)
def test_impact_lists_return_top_k_even_with_many_ties(seed, top_k, n_levels):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(0, n_levels, (200, 6)) * (
        rng.random((200, 6)) < rng.random(6)
    )
    doc_ids = rng.permutation(200).tolist()
    impact_lists = build_impact_lists(impacts, doc_ids)
    for terms in ([0, 1, 2, 3, 4, 5], [1, 4], [5], []):
        collector = TopKCollector(top_k)
        impact_lists.search(np.array(terms, np.int64), collector)
        ranked = sorted(zip((-impacts[:, terms].sum(axis=1)).tolist(), doc_ids))[:top_k]
        assert list(zip(-collector.scores, collector.doc_ids)) == [
            entry for entry in ranked if entry[0]
        ]


def test_best_position_threshold_terminates_earlier_than_last_read_threshold():
    # Each list's first four documents are the next four in the other. The last-read impacts still sum to over 2 * 90.
    impacts = np.ones((1000, 2), np.int64)
    impacts[:8] = [(100, 90)] * 4 + [(90, 100)] * 4
    collector = TopKCollector(8)
    assert build_impact_lists(impacts, range(1000)).search(np.arange(2), collector) == 8
    assert collector.scores.tolist() == [190] * 8


def test_search_continues_while_unseen_document_could_tie():
    impacts = np.full((100, 1), 7)
    collector = TopKCollector(3)
    build_impact_lists(impacts, range(100, 0, -1)).search(np.arange(1), collector)
    assert collector.doc_ids.tolist() == [1, 2, 3]


@pytest.mark.parametrize(
    "ranking", [BM25Config(), BM25Config(top=3, block_bytes=150, shard_bytes=500)]
)
def test_edge_cases_and_duplicates_match_reference_for_any_block_and_shard_size(
    spark, ranking
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id % 40, 30, 200)) for doc_id in range(100, 400)),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "unknown"),
        (4, "THE same same LINE"),
        (4, "THE same same LINE"),
        (4, "one"),
    ]
    items += [
        (None, "a row without an id"),
        (5, "漢字 Ünïcödé"),
        (6, generate_text(7, 12, 200)),
        (7, generate_text(1, 3000)),
    ]
    result_df = search(
        documents(spark, rows, clashing=True),
        make_df(spark, ITEMS_SCHEMA, items),
        ranking,
    )
    assert collect_sorted_rows(result_df) == reference_search(rows, items, ranking.top)


def test_blocks_are_bounded_in_size_and_contain_each_item_once(spark):
    items = [(item_id, "x" * item_id) for item_id in range(60)]
    blocks = [
        block.to_pydict()
        for block in iter_item_blocks(make_df(spark, ITEMS_SCHEMA, items * 2), 1000)
    ]
    assert sorted(item for block in blocks for item in zip(*block.values())) == items
    assert all(
        sum(len(text) + ITEM_BYTES for text in block["text"]) <= 1000 + 59 + ITEM_BYTES
        for block in blocks
    )


def test_empty_tables_return_no_rows(spark):
    assert search(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "one")])
    ).isEmpty()
    assert search(
        documents(spark, EDGE_CASE_ROWS[:4]), make_df(spark, ITEMS_SCHEMA, [])
    ).isEmpty()


def test_query_matches_reference_on_sample_data(spark):
    result_df = queries.benchmark_search(spark, get_sample_folder("sf0.01"))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == reference_search(
        load_sample_documents(), load_sample_items()
    )
