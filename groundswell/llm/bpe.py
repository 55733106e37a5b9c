"""Byte-level BPE as a streaming transducer with bounded lookahead.

Further input can only change tokens near the end of the text read so far, within a distance set by the merge list
(Berglund and van der Merwe 2023, "Formalizing BPE Tokenization"). The encoder emits everything before that
suffix, so its state has a constant size regardless of document or word length.

Token ids are packed as little-endian unsigned 32-bit integers, the format that trainers memory-map from disk.
"""

from __future__ import annotations

import codecs
import json
import os
import struct
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import cycle

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from groundswell.llm.batches import slices, sanitize_text
from groundswell.schemas import to_ddl

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
CHUNK_SIZE = 1 << 16
CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 128
NO_MERGE = (1 << 30) - 1

# Byte-level BPE pre-tokenization pattern: letters, English contractions, digits, other symbols, and whitespace.
WORD_PATTERN = (
    r" ?[a-zA-Z{L}]++|'(?:[stmd]|re|ve|ll)| ?{N}++| ?[^\s{L}{N}]++|\s+(?!\S)|\s"
)
# Maximum number of lookahead characters the pattern needs to find the end of a word.
WORD_LOOKAHEAD = 2
# Matches whitespace runs long enough to overflow the stack of tiktoken's regex engine.
LONG_WHITESPACE_PATTERN = r"(\s{65536,})(?!\S)"
ENCODED_SCHEMA = {"doc_id": "bigint", "n_tokens": "bigint", "token_ids": "binary"}

# Maps a complete text to its packed token ids.
Encoder = Callable[[str], bytes]


def compute_required_lookahead(merges: Sequence[tuple[int, int]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Symbols below 256 are bytes, and merge ``r`` produces symbol ``256 + r``. A change propagates left one token at a
    time, and only through merges of increasing rank: a merge can consume another token if its right side starts with
    the token that an earlier merge consumed. The result is the byte length of the longest such chain.
    """
    symbol_lengths = [1] * 256
    chain_lengths = [0] * (256 + len(merges))
    for left, right in merges:
        symbol_lengths.append(symbol_lengths[left] + symbol_lengths[right])
        right_chain_length = chain_lengths[right]
        while right >= 256:
            right = merges[right - 256][0]
            right_chain_length = max(right_chain_length, chain_lengths[right])
        chain_lengths[left] = max(
            chain_lengths[left], right_chain_length + symbol_lengths[left]
        )
    return max(chain_lengths)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model.

    ``merges`` lists symbol pairs as in :func:`compute_required_lookahead`, ``ids`` maps each symbol to its token id,
    and ``spelling`` maps each token id to its bytes, including special tokens.
    """

    merges: list[tuple[int, int]]
    ids: list[int]
    spelling: dict[int, bytes]
    specials: dict[str, int]
    word_pattern: str
    lookahead: int


def _bytes_to_unicode() -> list[str]:
    """Return the character representing each byte in a tokenizer file: itself if visible, else one from U+0100 on."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _build_word_pattern() -> str:
    """Build :data:`WORD_PATTERN` for the tokenizers library's Unicode version, which may lack the newest scripts."""
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = "".join(
        character
        for character in alphanumerics
        if unicodedata.category(character) == "Cn"
    )
    unsupported_chars = tokenizers.normalizers.Replace(
        tokenizers.Regex(r"[\p{L}\p{N}]"), ""
    ).normalize_str(recent_chars)
    code_points = set(map(ord, unsupported_chars))
    starts, ends = (
        sorted(point for point in code_points if point + step not in code_points)
        for step in (-1, 1)
    )
    ranges = "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))
    exclusion = f"--[{ranges}]" if ranges else ""
    return WORD_PATTERN.format(L=rf"[\p{{L}}{exclusion}]", N=rf"[\p{{N}}{exclusion}]")


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizer.json``, by default :data:`DEFAULT_TOKENIZER` in the folder ``$TOKENIZER_DIR``.

    Raises ``ValueError`` unless it is plain byte-level BPE whose merges each make a new token from earlier ones.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    unsupported_options += [
        token[key]
        for token in added_tokens
        for key in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{file.name} is not a plain byte-level BPE tokenizer.")

    symbols = {character: byte for byte, character in enumerate(_bytes_to_unicode())}
    merges = []
    symbol_bytes = [bytes([byte]) for byte in range(256)]
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in symbols or right not in symbols or left + right in symbols:
            raise ValueError(
                f"The merge of {left!r} and {right!r} in {file.name} is out of order."
            )
        symbols[left + right] = len(symbols)
        merges.append((symbols[left], symbols[right]))
        symbol_bytes.append(symbol_bytes[symbols[left]] + symbol_bytes[symbols[right]])
    ids = [model["vocab"][token] for token in symbols]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = dict(zip(ids, symbol_bytes)) | {
        token_id: content.encode() for content, token_id in special_tokens.items()
    }
    return Vocabulary(
        merges,
        ids,
        id_to_bytes,
        special_tokens,
        _build_word_pattern(),
        compute_required_lookahead(merges),
    )


class _WordTokenCache(dict):
    """Cache of packed token ids by word, filled on first access and cleared once it exceeds :data:`CACHE_BYTES`."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary, self._bytes = vocabulary, 0
        self._window = 2 * vocabulary.lookahead + max(
            map(len, vocabulary.spelling.values())
        )
        self._merged: list[dict[int, int]] = [{} for _ in vocabulary.ids]
        for symbol, (left, right) in enumerate(vocabulary.merges, 256):
            self._merged[left][right] = symbol

    def __missing__(self, word: str | bytes) -> bytes:
        remainder = word.encode() if isinstance(word, str) else word
        stable_ids = b""
        if len(remainder) > self._window:
            stable_ids, remainder = self.stable_part(remainder)
        if self._bytes > CACHE_BYTES:
            self.clear()
            self._bytes = 0
        packed_ids = self[word] = stable_ids + self._merge(remainder)
        self._bytes += CACHE_ENTRY_BYTES + len(word) + len(packed_ids)
        return packed_ids

    def stable_part(self, word_prefix: bytes) -> tuple[bytes, bytes]:
        """Return the packed ids that further input cannot change, and the remaining bytes, which fit in one window."""
        stable_ids, offset = bytearray(), 0
        while len(word_prefix) - offset > self._window:
            packed_ids = self[word_prefix[offset : offset + self._window]]
            token_ends = np.cumsum(
                [
                    len(self._vocabulary.spelling[token_id])
                    for token_id in unpack_ids(packed_ids)
                ]
            )
            n_stable = np.searchsorted(
                token_ends, self._window - self._vocabulary.lookahead, "right"
            )
            stable_ids += packed_ids[: n_stable * ID_BYTES]
            offset += token_ends[n_stable - 1]
        return bytes(stable_ids), word_prefix[offset:]

    def _merge(self, word: bytes) -> bytes:
        merge_table, symbols = self._merged, list(word)
        candidates = [
            merge_table[left].get(right, NO_MERGE)
            for left, right in zip(word, word[1:])
        ]
        while candidates and (best_merge := min(candidates)) != NO_MERGE:
            index = candidates.index(best_merge)
            symbols[index] = best_merge
            del symbols[index + 1], candidates[index]
            if index:
                candidates[index - 1] = merge_table[symbols[index - 1]].get(
                    best_merge, NO_MERGE
                )
            if index < len(candidates):
                candidates[index] = merge_table[best_merge].get(
                    symbols[index + 1], NO_MERGE
                )
        ids = self._vocabulary.ids
        return pack_ids([ids[symbol] for symbol in symbols])


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed_ids: bytes) -> tuple[int, ...]:
    """Unpack token ids packed by :func:`pack_ids`."""
    return struct.unpack(f"<{len(packed_ids) // ID_BYTES}I", packed_ids)


def _compile_special_token_pattern(vocabulary: Vocabulary) -> regex.Pattern:
    longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    return regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})")


class StreamingEncoder:
    """Incrementally encodes text chunks into packed ids. The output does not depend on chunk boundaries.

    It buffers the trailing characters whose word boundary is not yet known and the unstable bytes of a partial word.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = _WordTokenCache(vocabulary)
        self._words = regex.compile(vocabulary.word_pattern, regex.V1)
        self._specials = {
            content: pack_ids([token_id])
            for content, token_id in vocabulary.specials.items()
        }
        self._special = _compile_special_token_pattern(vocabulary)
        self._undecided = WORD_LOOKAHEAD + max(map(len, vocabulary.specials), default=0)
        self.held_text, self.open_word = "", b""

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume ``chunk`` and return the newly stable ids. A ``final`` chunk resets the encoder for the next text."""
        *segments, tail = self._special.split(self.held_text + chunk)
        encoded = [
            self._plain(text, True) + self._specials[special]
            for text, special in zip(segments[::2], segments[1::2])
        ]
        return b"".join([*encoded, self._plain(tail, final)])

    def stream(self, text: str) -> Iterator[bytes]:
        """Encode a complete text, yielding packed ids one chunk at a time."""
        for start in range(0, len(text), CHUNK_SIZE):
            yield self.feed(
                text[start : start + CHUNK_SIZE], final=start + CHUNK_SIZE >= len(text)
            )

    def _plain(self, text: str, final: bool) -> bytes:
        words = self._words.findall(text, concurrent=False)
        buffered_text = ""
        while words and not final and len(buffered_text) <= self._undecided:
            buffered_text = words.pop() + buffered_text
        if words and self.open_word:
            words[0], self.open_word = self.open_word + words[0].encode(), b""
        packed_ids = b"".join(map(self._tokens.__getitem__, words))

        # A long buffered word is a run of one character class, so the pattern can resume from its last characters.
        flush_length = len(buffered_text) - self._undecided - WORD_LOOKAHEAD
        if flush_length > WORD_LOOKAHEAD:
            stable_ids, self.open_word = self._tokens.stable_part(
                self.open_word + buffered_text[:flush_length].encode()
            )
            packed_ids = packed_ids + stable_ids
            buffered_text = buffered_text[flush_length:]
        self.held_text = buffered_text
        return packed_ids


class StreamingDecoder:
    """Incrementally decodes packed ids into text, buffering at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._spelling = vocabulary.spelling
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, packed_ids: bytes, final: bool = False) -> str:
        """Return the characters completed by these ids. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        return self._characters.decode(
            b"".join(filter(None, map(self._spelling.get, unpack_ids(packed_ids)))),
            final,
        )

    def stream(self, packed_ids: bytes) -> Iterator[str]:
        """Decode a complete id sequence, yielding text one chunk at a time."""
        for start in range(0, len(packed_ids), CHUNK_SIZE):
            yield self.feed(
                packed_ids[start : start + CHUNK_SIZE],
                final=start + CHUNK_SIZE >= len(packed_ids),
            )


def is_tiktoken_compatible(vocabulary: Vocabulary) -> bool:
    """Check whether merging any adjacent pair that forms a token, as tiktoken does, is equivalent to the merge list.

    The two can first diverge only where a token's bytes are split into two parts other than its own merge pair.
    Encoding those bytes in isolation would give the same two parts, so it suffices that every token encodes to itself.
    """
    token_cache = _WordTokenCache(vocabulary)
    return all(
        token_cache[vocabulary.spelling[token_id]] == pack_ids([token_id])
        for token_id in vocabulary.ids
    )


def streaming_encoder(vocabulary: Vocabulary) -> Encoder:
    """Wrap a :class:`StreamingEncoder` in a function that encodes complete texts."""
    encoder = StreamingEncoder(vocabulary)
    return lambda text: b"".join(encoder.stream(text))


def _build_tiktoken_encoder(vocabulary: Vocabulary) -> Encoder:
    ranks = {
        vocabulary.spelling[token_id]: rank
        for rank, token_id in enumerate(vocabulary.ids)
    }
    ids = np.array(vocabulary.ids, "<u4")
    special_pattern = _compile_special_token_pattern(vocabulary)
    whitespace_pattern = regex.compile(LONG_WHITESPACE_PATTERN)

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode_plain(text: str) -> bytes:
        parts = zip(
            whitespace_pattern.split(text), cycle([vocabulary.word_pattern, "(?s).+"])
        )
        rank_arrays = (
            array("I", get_encoding(pattern).encode_ordinary(part))
            for part, pattern in parts
        )
        return ids[np.frombuffer(b"".join(rank_arrays), np.uintc)].tobytes()

    def encode_special(content: str) -> bytes:
        return pack_ids([vocabulary.specials[content]])

    return lambda text: b"".join(
        encode_part(part)
        for part, encode_part in zip(
            special_pattern.split(text), cycle([encode_plain, encode_special])
        )
    )


def select_encoder(vocabulary: Vocabulary) -> Callable[[Vocabulary], Encoder]:
    """Select tiktoken if :func:`is_tiktoken_compatible`, else the streaming encoder, which takes about twice as long.

    The choice depends only on the vocabulary, so all texts in a job use the same encoder regardless of length.
    """
    return (
        _build_tiktoken_encoder
        if is_tiktoken_compatible(vocabulary)
        else streaming_encoder
    )


def _encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    encoder_factory: Callable[[Vocabulary], Encoder],
    columns: Sequence[str],
) -> DataFrame:
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        vars(vocabulary)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory(Vocabulary(**broadcast_vocabulary.value))
        for batch in slices(batches):
            packed_ids = list(map(encoder, batch["text"].to_pylist()))
            token_counts = [len(ids) // ID_BYTES for ids in packed_ids]
            yield pa.record_batch(
                dict(zip(columns, [batch["doc_id"], token_counts, packed_ids]))
            )

    texts = documents.select(documents["doc_id"].cast("bigint"), sanitize_text())
    return texts.mapInArrow(
        encode_partition, to_ddl({name: ENCODED_SCHEMA[name] for name in columns})
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    encoder_factory: Callable[[Vocabulary], Encoder] = streaming_encoder,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids)`` for every row, including duplicates and rows with a null id.

    A null or empty text has no tokens. No special tokens are added, but one that appears literally in a text is
    encoded as that token. Texts may be of any length, other columns are ignored, and empty input returns no rows.
    """
    return _encode_documents(
        documents, vocabulary, encoder_factory, list(ENCODED_SCHEMA)
    )


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, n_tokens)`` as in :func:`encode`, without the token ids."""
    return _encode_documents(
        documents, vocabulary, select_encoder(vocabulary), ["doc_id", "n_tokens"]
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed ``token_ids`` into a ``text`` column, including special tokens. Null ids give an empty string."""
    broadcast_vocabulary = encoded_df.sparkSession.sparkContext.broadcast(
        vars(vocabulary)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = StreamingDecoder(Vocabulary(**broadcast_vocabulary.value))
        for batch in slices(batches):
            texts = [
                "".join(decoder.stream(ids or b""))
                for ids in batch["token_ids"].to_pylist()
            ]
            yield batch.append_column("text", pa.array(texts))

    input_df = encoded_df.drop("text")
    return input_df.mapInArrow(
        decode_partition, f"{input_df.schema.toDDL()}, text string"
    )
