"""Tests that fingerprints estimate the Jaccard similarity of two texts' dictionary phrase sets."""

from itertools import product

import pytest

from groundswell.llm.phrase_fingerprints import (
    fingerprint_texts,
    estimate_jaccard_similarity,
    hash_phrases,
    extract_phrases,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, load_sample_documents
from tests.support import make_df, collect_sorted_rows


def compute_similarities(spark, pairs):
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = make_df(spark, {"doc_id": "bigint", "a": "string", "b": "string"}, rows)
    similarities_df = fingerprint_texts(pairs_df, {"a": "a", "b": "b"}).select(
        "doc_id", estimate_jaccard_similarity("a", "b")
    )
    return [similarity for _, similarity in collect_sorted_rows(similarities_df)]


def test_extracts_expected_phrases():
    assert extract_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}
    assert extract_phrases("é😀é😀") == {"é", "😀", "é😀"}


def test_phrase_hashes_are_unique_and_independent_of_other_phrases():
    phrases = {
        "".join(letters)
        for length in range(1, 6)
        for letters in product("ab\x00é😀", repeat=length)
    }
    hashes = hash_phrases(phrases).tolist()
    assert len(set(hashes)) == len(phrases)
    assert hashes == [hash_phrases({phrase})[0] for phrase in phrases]
    assert len(hash_phrases(set())) == 0


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [("aab", "aac"), ("same", "same"), ("abc", "xyz"), (None, ""), ("", "a")]
    assert compute_similarities(spark, pairs) == [1 / 3, 1, 0, 1, 0]


def test_similarity_estimate_is_unbiased_for_long_texts(spark):
    texts = [text for _, text in load_sample_documents("sf0.001")]
    pairs = [
        (text, text[: len(text) * (i % 5) // 4] + texts[i - 1][:300])
        for i, text in enumerate(texts)
    ]
    exact = [
        len(extract_phrases(a) & extract_phrases(b))
        / len(extract_phrases(a) | extract_phrases(b))
        for a, b in pairs
    ]
    estimated = compute_similarities(spark, pairs)
    assert estimated == pytest.approx(exact, abs=0.17)
    assert sum(estimated) == pytest.approx(sum(exact), rel=0.04)


def test_fingerprints_handle_edge_case_rows_and_trailing_characters(spark):
    rows = [*EDGE_CASE_ROWS, (7, "a" * 500_000), (8, "a" * 500_000 + "bc")]
    fingerprints = collect_sorted_rows(
        fingerprint_texts(documents(spark, rows, clashing=True)),
        "doc_id",
        "fingerprint.hex",
    )
    assert len(fingerprints) == len(rows) and len(set(fingerprints)) == len(rows) - 1
    assert (
        dict(fingerprints)[1] == dict(fingerprints)[2] == ""
        and len(dict(fingerprints)[1 << 62]) == 128 * 8
    )
    assert extract_phrases(rows[-1][1]) > extract_phrases(rows[-2][1])
    assert fingerprint_texts(documents(spark, [])).isEmpty()
