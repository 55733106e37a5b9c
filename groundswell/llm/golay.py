"""Generate fuzzy-matching keys with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. A word has at
most six keys: the indices of the codewords that it and its one-bit neighbours decode to. Words at distance 2 share a
neighbour, and therefore a key. Words at distance 1 share the larger of their two decoded indices, so matching at that
distance can omit the keys below a word's own index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS, CORRECTS = 23, 11, 3
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(CHECK_BITS, LENGTH)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits
        for weight in range(CORRECTS + 1)
        for bits in combinations(range(LENGTH), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


ERRORS_BY_SYNDROME = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each word."""
    return (words ^ ERRORS_BY_SYNDROME[_compute_syndromes(words)]) >> CHECK_BITS


def find_nearby_codewords(
    words: np.ndarray, width: int, max_errors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys and per-word key counts of ``width``-bit words, tolerating ``max_errors`` (1 or 2)."""
    flip_masks = np.array([0, *(1 << bit for bit in range(width))], np.int32)
    decoded = decode(words.astype(np.int32)[:, None] ^ flip_masks)
    indices = np.sort(decoded, axis=1)
    is_key = (np.diff(indices, axis=1, prepend=-1) > 0) & (
        (indices >= decoded[:, :1]) | (max_errors > 1)
    )
    return indices[is_key], is_key.sum(axis=1)
