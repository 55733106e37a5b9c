"""Test benchmark overlap detection against a brute-force reference. All texts are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm import queries
from groundswell.llm.decontamination import (
    redact_spans,
    summarize_leaked_items,
    with_overlaps,
)
from groundswell.llm.words import BLOCK_BYTES
from groundswell.llm.wu_manber import Matcher
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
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


def reference_overlaps(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = reference_tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hit_positions), sum(
            pos - 1 not in hit_positions for pos in hit_positions
        ), sorted(matched_ids)


@given(
    st.integers(0, 10**6), st.integers(1, 10), st.integers(1, 4), st.integers(0, 900)
)
@settings(deadline=None, max_examples=150)
def test_matcher_finds_every_occurrence(
    seed, pattern_length, alphabet_size, text_length
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, alphabet_size, (20, pattern_length)), axis=0)
    text = rng.integers(0, alphabet_size + 1, text_length)
    pattern_ids = {tuple(row): i for i, row in enumerate(patterns)}
    windows = (
        (start, tuple(text[start : start + pattern_length]))
        for start in range(text_length)
    )
    assert sorted(zip(*Matcher(patterns).occurrences(text))) == [
        (s, pattern_ids[w]) for s, w in windows if w in pattern_ids
    ]


def test_shift_table_skips_most_non_matching_text():
    rng = np.random.default_rng(0)
    candidates, n_inspected = Matcher(rng.integers(0, 5000, (5000, 10))).stops(
        rng.integers(0, 5000, 100_000)
    )
    assert n_inspected < 100_000 / 7 and len(candidates) < 500


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 200])
def test_edge_cases_and_overlapping_items_match_reference_for_any_block_size(
    spark, block_bytes
):
    passage = generate_text(1, 40).split()
    items = [
        (1, None),
        (2, " ?! "),
        (3, "ONE"),
        (3, "second line"),
        (None, "without an id"),
        (10, generate_text(0, 25)),
    ]
    items += [
        (4, " ".join(passage[:25])),
        (4, " ".join(passage[:25])),
        (5, " ".join(passage[12:])),
        (6, "漢字 😀"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (20, ", ".join(passage).upper()),
        (21, " ".join(passage[:9])),
        (22, " ".join(passage[9:18])),
    ]
    rows += [(23, " ".join(passage[:10] * 2 + ["gap"] + passage[30:]))]
    input_df = documents(spark, rows, clashing=True).withColumnsRenamed(
        {"slot": "spans", "shard": "digest"}
    )
    result_df = with_overlaps(
        input_df, make_df(spark, ITEMS_SCHEMA, items), block_bytes=block_bytes
    )
    expected = sort_rows(reference_overlaps(rows, items))
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "size(spans)", "item_ids"
        )
        == expected
    )
    assert set(
        collect_sorted_rows(result_df, "digest", f"`{CONFLICTING_COLUMN_NAMES[-1]}`")
    ) == {("extra", "extra")}


def test_matches_do_not_cross_document_boundaries(spark):
    input_df = make_df(
        spark,
        {"doc_id": "bigint", "text": "string"},
        [(1, "a b"), (2, "c"), (3, "a b c"), (4, "a b c")],
    )
    result_df = with_overlaps(
        input_df.coalesce(1), make_df(spark, ITEMS_SCHEMA, [(1, "a b c")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_hit") == [
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 3),
    ]


def test_redacts_spans_by_code_point_and_counts_leaks_per_item(spark):
    rows = [
        (1, "Café 😀: Who, wrote it? Ünd who wrote it"),
        (2, "who wrote it"),
        (3, "clean"),
        (4, None),
    ]
    overlaps_df = with_overlaps(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, [(8, "Who wrote it?"), (9, "never")]),
    )
    assert collect_sorted_rows(redact_spans(overlaps_df, "#"), "doc_id", "text") == [
        (1, "Café 😀: #? Ünd #"),
        (2, "#"),
        *rows[2:],
    ]
    assert collect_sorted_rows(summarize_leaked_items(overlaps_df)) == [(8, 2, 1)]


def test_empty_tables(spark):
    assert with_overlaps(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "one")])
    ).isEmpty()
    unmatched_df = with_overlaps(
        documents(spark, [(1, "one two")]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        unmatched_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]


def test_query_matches_reference_on_sample_data(spark):
    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    reference_rows = reference_overlaps(load_sample_documents(), load_sample_items())
    expected = sort_rows(
        (doc_id, n_words, n_hit, len(ids), hash_item_ids(ids), n_hit > 0)
        for doc_id, n_words, n_hit, _, ids in reference_rows
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_overlaps(spark, get_sample_folder("sf0.01"))
        )
        == expected
    )
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 2
