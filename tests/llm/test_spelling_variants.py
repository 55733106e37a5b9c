"""Tests for one-edit pairs, canonical forms and roots against a brute-force reference. All words are synthetic."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from groundswell.llm import queries, spelling_variants
from groundswell.llm.automata import Acceptor, find_one_edit_pairs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    load_sample_documents,
)
from tests.support import make_df, collect_sorted_rows, get_sample_folder

VOCABULARY_SCHEMA = {"word": "string", "n": "bigint"}


def is_spelling_variant(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variant_groups(counts):
    """Group variants by symmetric deletion: words one edit apart match after deleting at most one letter from each."""
    words_by_deletion_key = defaultdict(set)
    neighbors = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            words_by_deletion_key[word[:i] + word[i + 1 :]].add(word)
    for candidates in words_by_deletion_key.values():
        for first, second in itertools.permutations(candidates, 2):
            if is_spelling_variant(first, second):
                neighbors[first].add(second)
    top_neighbors = {
        word: min(variants, key=lambda variant: (-counts[variant], variant))
        for word, variants in neighbors.items()
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sort_rows(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def reference_vocabulary(rows):
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    return {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}


@given(
    st.lists(
        st.sets(st.text("ab\0😀", max_size=5), min_size=1, max_size=30),
        min_size=1,
        max_size=3,
    )
)
@settings(deadline=None, max_examples=200)
def test_acceptor_is_minimal_and_yields_each_one_edit_pair_once_per_group(groups):
    words = [word for group in groups for word in sorted(group)]
    group_ids = np.repeat(np.arange(len(groups)), list(map(len, groups)))
    acceptor = Acceptor(words, group_ids)
    suffix_sets = {
        frozenset(
            other[prefix_len:] for other in group if other.startswith(word[:prefix_len])
        )
        for group in groups
        for word in group
        for prefix_len in range(len(word) + 1)
    }
    assert acceptor.size == len(suffix_sets) + 1

    actual_pairs = [
        pair
        for left_ids, right_ids in find_one_edit_pairs(acceptor, range(7))
        for pair in zip(left_ids, right_ids)
    ]
    candidate_pairs = (
        (a, b)
        for a, b in itertools.combinations(range(len(words)), 2)
        if group_ids[a] == group_ids[b]
    )
    assert sorted(map(sorted, actual_pairs)) == [
        [a, b] for a, b in candidate_pairs if is_spelling_variant(words[a], words[b])
    ]


@pytest.mark.parametrize("words_per_state", [4, 2048])
def test_finds_each_pair_once_regardless_of_state_splitting(spark, words_per_state):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randrange(9))) for _ in range(700)}
    pairs_df = spelling_variants.find_near_pairs(
        make_df(spark, VOCABULARY_SCHEMA, [(word, 1) for word in words]),
        words_per_state,
    )
    expected = [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if is_spelling_variant(*pair)
    ]
    assert (
        sorted(
            tuple(sorted(pair))
            for pair in collect_sorted_rows(pairs_df, "word", "other")
        )
        == expected
    )


def test_state_size_is_bounded_for_words_with_common_prefix_and_suffix(spark):
    words_df = spark.range(10_000).selectExpr(
        "concat('thesamebeginning', lpad(id, 4, '0'), 'end') AS word", "1L AS n"
    )
    ((max_state_size,),) = collect_sorted_rows(
        spelling_variants.build_initial_states(words_df, 200), "max(size(members))"
    )
    assert max_state_size <= 200


def test_canonical_forms_require_10x_count_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    counts = {
        "colour": 2,
        "color": 20,
        "colon": 200,
        "colony": 2000,
        "colonyx": 20_000,
        "colonyxy": 200_000,
    }
    counts |= {"tie": 3, "tié": 30, "tia": 30, "nearly": 5, "nearlx": 49, "alone": 7}
    groups = collect_sorted_rows(
        spelling_variants.group_variants(
            make_df(spark, VOCABULARY_SCHEMA, counts.items())
        )
    )
    assert groups == reference_variant_groups(counts)
    assert ("colour", "color", "colonyxy", 2, 1, 20) in groups and (
        "tie",
        "tia",
        "tia",
        3,
        2,
        30,
    ) in groups
    assert ("nearly", None, "nearly", 5, 1, None) in groups and (
        "alone",
        None,
        "alone",
        7,
        0,
        None,
    ) in groups


def test_handles_edge_case_vocabulary_rows(spark):
    long_word = "ab" * 2000
    rows = [
        (None, 5),
        ("x", None),
        ("y", 0),
        ("", 1),
        ("a", 6),
        ("a", 6),
        (long_word, 1),
        (long_word[1:], 10),
    ]
    vocabulary_df = make_df(spark, VOCABULARY_SCHEMA, rows).withColumns(
        dict.fromkeys(["length", "root", "form"], lit("extra"))
    )
    expected = reference_variant_groups(
        {"": 1, "a": 12, long_word: 1, long_word[1:]: 10}
    )
    assert (
        collect_sorted_rows(spelling_variants.group_variants(vocabulary_df)) == expected
    )
    assert spelling_variants.group_variants(vocabulary_df.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        spelling_variants.group_variants(vocabulary_df, dominance=1)


def test_vocabulary_lowercases_only_ascii_and_counts_duplicate_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(7, "ÉCOLIERS Écoliers écoliers, six666 Lengthy" + " overlong" * 30_000)] * 2,
    ]
    vocabulary = dict(
        collect_sorted_rows(
            spelling_variants.build_vocabulary(documents(spark, rows, clashing=True))
        )
    )
    assert (
        vocabulary
        == reference_vocabulary(rows)
        == {"Écoliers": 4, "écoliers": 2, "lengthy": 2, "overlong": 60_000}
    )


def test_query_matches_python_reference(spark):
    expected = reference_variant_groups(reference_vocabulary(load_sample_documents()))
    assert (
        collect_sorted_rows(queries.spelling_groups(spark, get_sample_folder("sf0.01")))
        == expected
    )
    assert any(form for _, form, *_ in expected)
