"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance one.

Near pairs are found with :mod:`~groundswell.llm.automata`. The search is partitioned so that no task receives the whole
vocabulary. An *initial state* covers the pairs whose shorter word has a given ``length`` and whose first mismatch is at
a position in ``[low, high)``. Such words share the prefix and suffix outside that range, so a single group-by finds
them. Oversized states are split in half recursively, and every pair belongs to exactly one state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
)

from groundswell.llm.automata import Acceptor, find_one_edit_pairs
from groundswell.llm.batches import get_shuffle_partitions, slices, sanitize_text
from groundswell.operators.skew import broadcast_if_small
from groundswell.runtime import materialize, union_all

# ASCII and Latin-1 letters.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT, DOMINANCE = 7, 2, 10
WORDS_PER_STATE = 2048
ACCEPTOR_BYTES = 1 << 18
STATE_KEY = ["length", "low", "high", "context"]
PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"


def explode_words(text_col: str = "text", min_length: int = MIN_LENGTH) -> Column:
    """Explode a text column into one row per run of at least ``min_length`` letters. Null text yields no rows."""
    return explode(
        regexp_extract_all(text_col, lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)
    )


def lower_ascii(word_col: str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(word_col) == length(word_col)
    return when(is_ascii, lower(word_col)).otherwise(
        translate(word_col, ascii_uppercase, ascii_lowercase)
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count rows per ``word`` and return ``(word, n)`` for words that meet ``min_length`` and ``min_count``."""
    word_counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return word_counts.filter(col("n") >= min_count)


def build_vocabulary(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build a vocabulary from the full ``text`` of every row, including duplicates. Other columns are ignored."""
    words = documents.select(explode_words("text", min_length).alias("word"))
    return count_words(
        words.select(lower_ascii("word").alias("word")), min_length, min_count
    )


def _split_states(members: DataFrame) -> DataFrame:
    """Split each state's position range in half and assign its members to both halves."""
    midpoint = "(low + high) DIV 2"
    context = "xxhash64(left(word, low), right(word, length - high)) AS context"
    halves = members.selectExpr(
        "word",
        "n",
        "length",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    return halves.filter("low < high").selectExpr("*", context)


def build_initial_states(
    vocabulary: DataFrame, words_per_state: int = WORDS_PER_STATE
) -> DataFrame:
    """Return the states that may contain a near pair, each with its sorted ``members``.

    Only a single-position state can exceed ``words_per_state``; its size is bounded by the alphabet.
    """
    lengths = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS length"
    )
    members = _split_states(
        lengths.filter("length >= 0").selectExpr(
            "*", "0L AS low", "length + 1L AS high"
        )
    )
    finalized = []
    while True:
        sizes = members.filter("high - low > 1").groupBy(*STATE_KEY).count()
        oversized_keys = materialize(
            sizes.filter(col("count") > words_per_state).select(*STATE_KEY)
        )
        if oversized_keys.isEmpty():
            break
        oversized_keys = broadcast_if_small(oversized_keys)
        finalized.append(members.join(oversized_keys, STATE_KEY, "left_anti"))
        members = materialize(
            _split_states(members.join(oversized_keys, STATE_KEY, "left_semi"))
        )

    sorted_members = sort_array(collect_list(struct("word", "n")))
    return (
        union_all([*finalized, members])
        .repartition(get_shuffle_partitions(members), *STATE_KEY)
        .groupBy(*STATE_KEY)
        .agg(sorted_members.alias("members"), F.min(length("word")).alias("least"))
        .filter("size(members) > 1 AND least = length")
        .select("length", "low", "high", "members")
    )


def _find_accepted_pairs(states: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the near pairs of states that share a position range, using a single acceptor."""
    words, counts = states["members"].flatten().flatten()
    state_indices = np.repeat(
        np.arange(states.num_rows), states["members"].value_lengths().to_numpy()
    )
    # Skip pairs of two longer words, which are covered by a state for their own length.
    is_short = (
        pc.utf8_length(words).to_numpy() == states["length"].to_numpy()[state_indices]
    )
    edit_positions = range(states["low"][0].as_py(), states["high"][0].as_py())
    for first, second in find_one_edit_pairs(
        Acceptor(words.to_pylist(), state_indices), edit_positions
    ):
        first, second = first[is_short[first]], second[is_short[first]]
        if len(first):
            columns = [
                column.take(indices)
                for indices in (first, second)
                for column in (words, counts)
            ]
            yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _sum_word_counts(vocabulary: DataFrame) -> DataFrame:
    valid = vocabulary.filter("word IS NOT NULL AND n > 0").select(
        sanitize_text("word"), col("n").cast("bigint")
    )
    return materialize(
        valid.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .repartition(get_shuffle_partitions(valid), "word")
    )


def _find_near_pairs(words: DataFrame, words_per_state: int) -> DataFrame:
    def find_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            range_keys = batch["low"].to_numpy() << 32 | batch["high"].to_numpy()
            for states in slices(
                (batch.filter(range_keys == key) for key in np.unique(range_keys)),
                ACCEPTOR_BYTES,
            ):
                yield from _find_accepted_pairs(states)

    return build_initial_states(words, words_per_state).mapInArrow(
        find_partition_pairs, PAIR_SCHEMA
    )


def find_near_pairs(
    vocabulary: DataFrame, words_per_state: int = WORDS_PER_STATE
) -> DataFrame:
    """Return one ``(word, n, other, other_n)`` row per pair of words at Levenshtein distance one, in code points."""
    return _find_near_pairs(_sum_word_counts(vocabulary), words_per_state)


def _with_roots(forms: DataFrame, dominance: int) -> DataFrame:
    """Add ``root``, the last form in each word's chain, by pointer jumping.

    Counts increase along a chain, which bounds its length, and each iteration halves that length.
    """
    (max_count,) = forms.agg(F.max("form_n")).first()
    max_chain_length = math.ceil(math.log(max_count or dominance, dominance))
    roots = forms.withColumn("root", col("form"))
    for _ in range((max_chain_length - 1).bit_length()):
        parents = roots.selectExpr("word AS root", "root AS further").hint("merge")
        roots = (
            roots.join(parents, "root", "left")
            .withColumn("root", coalesce("further", "root"))
            .drop("further")
        )
        roots = materialize(roots)
    return roots


def group_variants(
    vocabulary: DataFrame,
    dominance: int = DOMINANCE,
    words_per_state: int = WORDS_PER_STATE,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for every word in a ``(word, n)`` vocabulary.

    ``n_near`` counts the words at edit distance one. The most frequent of these (ties broken by code point order) is
    the word's ``form`` if it occurs at least ``dominance`` times as often; otherwise ``form`` and ``form_n`` are null.
    Following forms transitively gives the ``root``, which identifies the group. A word without a form is its own root.

    Words may be empty or of any length. Counts of duplicate words are summed, rows with a null word or without a
    positive count are dropped, and other columns are ignored. Empty input returns no rows.
    """
    if dominance < 2:
        raise ValueError("A form must be at least twice as common as its variants.")
    words = _sum_word_counts(vocabulary)
    symmetric_pairs = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    candidate = when(
        expr(f"other_n DIV {dominance} >= n"),
        struct((-col("other_n")).alias("rarity"), "other"),
    )
    neighbours = materialize(
        _find_near_pairs(words, words_per_state)
        .selectExpr(symmetric_pairs)
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min(candidate).alias("best"))
        .selectExpr("word", "n_near", "best.other AS form", "-best.rarity AS form_n")
    )
    roots = _with_roots(
        neighbours.filter("form IS NOT NULL").select("word", "form", "form_n"),
        dominance,
    )
    return (
        words.join(neighbours.hint("merge"), "word", "left")
        .join(roots.select("word", "root").hint("merge"), "word", "left")
        .selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "zeroifnull(n_near) AS n_near",
            "form_n",
        )
    )
