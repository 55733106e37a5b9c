"""Wu-Manber multi-pattern search (Wu and Manber 1994) over word ids instead of characters."""

from __future__ import annotations

import numpy as np

from groundswell.llm.batches import positions_within_lists

# With thousands of distinct words, a two-word block is rare enough to allow long shifts.
BLOCK_SIZE = 2
# The text is split into lanes of this many positions, which are scanned together in vectorised steps.
LANE_SIZE = 256
MAX_TABLE_BITS = 24
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PREFIX_BITS = 32


def _hash_windows(
    symbols: np.ndarray, ends: np.ndarray, length: int, bits: int
) -> np.ndarray:
    """Hash the ``length`` symbols preceding each offset in ``ends``."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length, 0, -1):
        hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class Matcher:
    """Searches a sequence of symbols for equal-length patterns, given as the rows of ``patterns``.

    The *shift table* maps the hash of a window's last block to how far the window can advance without skipping a
    match. When the shift is 0, the hash identifies a *bucket* of patterns with that suffix. Buckets are sorted by
    prefix hash, so only a few candidates need comparing even when thousands of patterns share a suffix.
    """

    def __init__(self, patterns: np.ndarray):
        n_patterns, self.length = patterns.shape
        self._patterns, self._block = patterns, min(BLOCK_SIZE, self.length)
        self._bits = min((16 * patterns.size).bit_length(), MAX_TABLE_BITS)
        symbols = patterns.ravel()
        ends = np.arange(1, n_patterns + 1) * self.length

        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[
                _hash_windows(symbols, ends - shift, self._block, self._bits)
            ] = shift
        hash_keys = self._bucket_places(symbols, ends)
        self._bucketed = np.argsort(hash_keys)
        self._places = hash_keys[self._bucketed]

    def _bucket_places(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash_windows(
            symbols, ends - self._block, self.length - self._block, PREFIX_BITS
        )
        return (
            _hash_windows(symbols, ends, self._block, self._bits) << PREFIX_BITS
            | prefix_hashes
        )

    def stops(self, symbols: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the end offsets of candidate (zero-shift) windows and the number of windows scanned."""
        ends = np.arange(self.length, len(symbols) + 1, LANE_SIZE)
        limits = np.minimum(ends + LANE_SIZE, len(symbols) + 1)
        candidate_ends = [ends[:0]]
        n_scanned = 0
        while len(ends):
            shifts = self._shifts[_hash_windows(symbols, ends, self._block, self._bits)]
            candidate_ends.append(ends[shifts == 0])
            n_scanned += len(ends)
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends), n_scanned

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, verified symbol by symbol."""
        ends, _ = self.stops(symbols)
        hash_keys = self._bucket_places(symbols, ends)
        low, high = (
            np.searchsorted(self._places, hash_keys, side) for side in ("left", "right")
        )
        starts = np.repeat(ends - self.length, high - low)
        pattern_indices = self._bucketed[
            np.repeat(low, high - low) + positions_within_lists(high - low)
        ]
        for position in range(self.length):
            is_match = (
                symbols[starts + position] == self._patterns[pattern_indices, position]
            )
            starts = starts[is_match]
            pattern_indices = pattern_indices[is_match]
        return starts, pattern_indices
