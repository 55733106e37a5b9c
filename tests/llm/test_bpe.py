"""Test that streaming BPE matches the ``tokenizers`` library regardless of chunk boundaries."""

import hashlib
import os
import random
import sys
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from groundswell.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    load_sample_documents,
)
from tests.support import make_df, collect_sorted_rows, get_sample_folder

FRAGMENTS = [
    *"as tdm'\n\t.1é漢😀 \x85\x1c",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|endof",
    "|>",
]
texts = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 25])),
    max_size=25,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.StreamingEncoder(vocabulary)


@pytest.fixture(scope="module")
def counter(vocabulary):
    encode = bpe.select_encoder(vocabulary)(vocabulary)
    return lambda text: len(encode(text)) // bpe.ID_BYTES


def encode_in_chunks(encoder, text, chunk_size):
    encoded_chunks = [
        encoder.feed(text[offset : offset + chunk_size])
        for offset in range(0, len(text), chunk_size)
    ]
    return list(
        bpe.unpack_ids(b"".join([*encoded_chunks, encoder.feed("", final=True)]))
    )


@settings(max_examples=600, deadline=None)
@given(texts, st.sampled_from([1, 2, 3, 7, 19, 1000]))
def test_token_ids_do_not_depend_on_chunk_size(encoder, tokenizer, text, chunk_size):
    assert (
        encode_in_chunks(encoder, text, chunk_size)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=300, deadline=None)
@given(texts | st.text())
def test_token_count_matches_reference(counter, tokenizer, text):
    assert counter(text) == len(tokenizer.encode(text, add_special_tokens=False))


def test_tokenization_matches_reference_across_unicode(encoder, counter, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode + 1, 61),
    ]
    text = "".join(f"{chr(code_point)}'s1" for code_point in code_points)
    assert (
        encode_in_chunks(encoder, text, 50_000)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    for chunk in (
        text[offset : offset + 50_000] for offset in range(0, len(text), 50_000)
    ):
        assert counter(chunk) == len(encode_in_chunks(encoder, chunk, len(chunk)))


@pytest.mark.parametrize(
    "alphabet",
    ["a", "ab", "etaoinshr", "0123456789", " ", "\n ", "=-_*.", "ÃÂ", "漢字の"],
)
def test_encodes_very_long_word_in_constant_memory(
    encoder, tokenizer, vocabulary, alphabet
):
    text = "".join(random.Random(1).choices(alphabet, k=12_000))
    ids = b""
    for offset in range(0, len(text), 100):
        ids += encoder.feed(text[offset : offset + 100])
        assert (
            len(encoder.held_text) <= 20
            and len(encoder.open_word) <= 2 * vocabulary.lookahead + 128
        )
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert list(bpe.unpack_ids(ids + encoder.feed("", final=True))) == expected
    assert list(bpe.unpack_ids(encoder.feed(text, final=True))) == expected


def test_required_lookahead_equals_merge_chain_length():
    assert bpe.compute_required_lookahead([(3, 4), (2, 3), (1, 2), (0, 1)]) == 4
    assert bpe.compute_required_lookahead([(0, 1), (1, 2), (2, 3), (3, 4)]) == 1


@pytest.mark.parametrize("seed", range(12))
def test_suffix_does_not_change_tokens_before_lookahead(seed):
    rng = random.Random(seed)
    merges = []
    token_lengths = {0: 1, 1: 1}
    while len(merges) < 4:
        if (pair := tuple(rng.choices(list(token_lengths), k=2))) not in merges:
            token_lengths[256 + len(merges)] = (
                token_lengths[pair[0]] + token_lengths[pair[1]]
            )
            merges.append(pair)

    def get_prefix_tokens(word, end):
        for symbol, pair in enumerate(merges, 256):
            merged = []
            for token in word:
                merged[-1:] = (
                    [symbol] if (*merged[-1:], token) == pair else [*merged[-1:], token]
                )
            word = merged
        return [
            token
            for i, token in enumerate(word)
            if sum(map(token_lengths.get, word[: i + 1])) <= end
        ]

    for word in product((0, 1), repeat=11):
        end = 8 - bpe.compute_required_lookahead(merges)
        assert get_prefix_tokens(word[:8], end) == get_prefix_tokens(word, end)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=12))
def test_streaming_decoder_matches_reference(vocabulary, tokenizer, ids):
    decoder = bpe.StreamingDecoder(vocabulary)
    text = "".join(decoder.feed(bpe.pack_ids([token])) for token in ids) + decoder.feed(
        b"", final=True
    )
    assert text == tokenizer.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, (7, "x" * 300_000)], []])
def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer, rows):
    input_df = documents(spark, rows, clashing=True)
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = sort_rows(
        (doc_id, len(ids), bpe.pack_ids(ids), text or "")
        for (doc_id, text), ids in zip(rows, ids_per_doc)
    )
    assert (
        collect_sorted_rows(bpe.decode(bpe.encode(input_df, vocabulary), vocabulary))
        == expected
    )
    assert collect_sorted_rows(bpe.count_tokens(input_df, vocabulary)) == [
        row[:2] for row in expected
    ]


def test_null_token_ids_decode_to_empty_string(spark, vocabulary):
    encoded_df = make_df(
        spark, {"token_ids": "binary", "text": "string"}, [(None, "old")]
    )
    assert collect_sorted_rows(bpe.decode(encoded_df, vocabulary)) == [(None, "")]


def test_round_trip_query_hashes_ids_and_text_of_all_documents(spark, tokenizer):
    expected = []
    for doc_id, text in load_sample_documents():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (bpe.pack_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, get_sample_folder("sf0.01"))
    ) == sorted(expected)


def test_counts_short_and_long_texts_with_tiktoken_incompatible_merges(
    spark, vocabulary, tmp_path
):
    # "abc" is a token, but "b c" merges first and leaves the pair "a bc", which has no merge rule.
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    incompatible_vocab = bpe.load_vocabulary(str(tmp_path / "tokenizer.json"))
    assert bpe.is_tiktoken_compatible(vocabulary) and not bpe.is_tiktoken_compatible(
        incompatible_vocab
    )
    rows = [(n_lines, "abc\n" * n_lines) for n_lines in (1, 16_384, 16_385)]
    expected = [(n_lines, len(tokenizer.encode(text))) for n_lines, text in rows]
    assert (
        collect_sorted_rows(
            bpe.count_tokens(documents(spark, rows), incompatible_vocab)
        )
        == expected
    )


@pytest.mark.parametrize("ending", ["", "x", "<|endoftext|> y"])
def test_selected_encoder_handles_very_long_whitespace_run(
    vocabulary, tokenizer, ending
):
    text = "a" + " \n " * 400_000 + ending
    ids = bpe.select_encoder(vocabulary)(vocabulary)(text)
    assert ids == bpe.pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
