"""Tests that fuzzy keys find every near-duplicate pair and that components match a brute-force comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from groundswell.llm import golay, queries, simhash
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    reference_connected_components,
    documents,
    sort_rows,
    generate_text,
    load_sample_documents,
)
from tests.support import make_df, collect_sorted_rows, get_sample_folder

FINGERPRINTS_SCHEMA = {"doc_id": "bigint", "bits": "bigint"}


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_components(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def expected_rows(rows):
    component_ids = reference_simhash_components(
        {
            doc_id: reference_fingerprint(text)
            for doc_id, text in rows
            if doc_id is not None
        }
    )
    return sort_rows(
        (doc_id, f"{reference_fingerprint(text):016x}", component_ids.get(doc_id))
        for doc_id, text in rows
    )


def test_golay_code_is_perfect():
    assert set(np.bincount(golay.decode(np.arange(1 << 23, dtype=np.int32)))) == {2048}


@pytest.mark.parametrize("errors", [1, 2])
def test_words_within_hamming_distance_share_one_of_at_most_six_keys(errors):
    error_masks = [
        sum(1 << bit for bit in bits)
        for count in range(errors + 1)
        for bits in combinations(range(21), count)
    ]
    for word in random.Random(0).sample(range(1 << 21), 100):
        keys, counts = golay.find_nearby_codewords(
            np.array(error_masks) ^ word, 21, errors
        )
        word_keys, *neighbor_key_sets = map(set, np.split(keys, np.cumsum(counts)[:-1]))
        assert counts.max() <= 6 and all(
            word_keys & neighbor_keys for neighbor_keys in neighbor_key_sets
        )


@pytest.mark.parametrize("max_distance", [0, 4, 6])
def test_links_exactly_the_pairs_within_max_distance_for_any_error_distribution(
    spark, max_distance
):
    rng, fingerprints = random.Random(max_distance), []
    for error_counts in (
        error_counts
        for error_counts in product(range(8), repeat=3)
        if sum(error_counts) <= max_distance + 1
    ):
        for _ in range(4):
            segment_errors = zip(simhash.SEGMENTS, error_counts)
            error_mask = sum(
                1 << bit
                for (offset, width), n in segment_errors
                for bit in rng.sample(range(offset, offset + width), n)
            )
            fingerprints += [base := rng.getrandbits(64), base ^ error_mask]
    signed_fingerprints = {
        doc_id: value - (value >> 63 << 64) for doc_id, value in enumerate(fingerprints)
    }
    components_df = simhash.link_fingerprints(
        make_df(spark, FINGERPRINTS_SCHEMA, signed_fingerprints.items()), max_distance
    )
    assert dict(
        collect_sorted_rows(components_df, "doc_id", "component_id")
    ) == reference_simhash_components(signed_fingerprints, max_distance)


def test_tiled_comparison_of_many_near_duplicates_matches_reference(spark, tiny_tasks):
    rng = random.Random(2)
    fingerprints = {
        doc_id: sum(
            1 << bit for bit in rng.sample(range(63), doc_id % 3 and doc_id % 6)
        )
        for doc_id in range(900)
    }
    components_df = simhash.link_fingerprints(
        make_df(spark, FINGERPRINTS_SCHEMA, fingerprints.items()), tile_size=16
    )
    assert dict(
        collect_sorted_rows(components_df, "doc_id", "component_id")
    ) == reference_simhash_components(fingerprints)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows(spark, rows):
    corpus_df = documents(spark, rows, clashing=True)
    assert collect_sorted_rows(
        simhash.find_near_duplicates(corpus_df)
    ) == expected_rows(rows)
    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == (
        [(-6,), (1,), (4,), (5,), (1 << 62,), (None,)] if rows else []
    )


def test_skewed_doc_id_is_partially_deduplicated_before_shuffle(spark):
    texts = [generate_text(seed, 30) for seed in range(5)]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [(1, "alone"), *((7, text) for text in texts * 200)])
    )
    expected_text = min(
        texts,
        key=lambda text: int.from_bytes(
            xxhash.xxh64_digest(text.encode(), 42), signed=True
        ),
    )
    assert collect_sorted_rows(deduplicated_df) == [(1, "alone"), (7, expected_text)]
    assert re.search(
        r"WindowGroupLimit .* Partial",
        deduplicated_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_query_matches_brute_force(spark):
    expected = expected_rows(load_sample_documents())
    assert len({component_id for *_, component_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    assert (
        collect_sorted_rows(
            queries.simhash_components(spark, get_sample_folder("sf0.01"))
        )
        == expected
    )
