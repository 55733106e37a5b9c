"""A minimal finite-state acceptor for word lists, and its composition with a one-edit transducer and with itself.

All lists share one acceptor, each with its own initial state. Labels are code points plus one, and every word ends
with the label :data:`END`, which leads to the only final state. States and paths are stored as arrays, so each search
step is vectorized over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from groundswell.llm.batches import positions_within_lists

END, FINAL = 0, 0
ALPHABET_SIZE = 0x110001


class Paths(NamedTuple):
    """Paths through an acceptor: each path's current state (``states``) and first reachable word index (``words``)."""

    states: np.ndarray
    words: np.ndarray

    def take(self, indices: np.ndarray) -> Paths:
        """Return the paths at the given indices."""
        return Paths(self.states[indices], self.words[indices])


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _build_trie(
    words: Sequence[str], list_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a trie's sorted arcs, encoded as ``source * ALPHABET_SIZE + label``, and the longest path length from each.

    The list roots are numbered first, followed by the target states in arc order.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    labels = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.int32) + 1
    labels[np.cumsum(lengths) - 1] = END
    states = list_ids
    num_states = list_ids[-1] + 1
    offsets = np.cumsum(lengths) - lengths
    remaining = lengths
    arcs, arc_heights = [], []
    while len(states):
        word_arcs = states * ALPHABET_SIZE + labels[offsets]
        starts = _run_starts(word_arcs)
        arcs.append(word_arcs[starts])
        arc_heights.append(np.maximum.reduceat(remaining, starts))
        states = np.repeat(
            num_states + np.arange(len(starts)), np.diff(starts, append=len(word_arcs))
        )
        states = states[remaining > 1]
        num_states = num_states + len(starts)
        offsets = offsets[remaining > 1] + 1
        remaining = remaining[remaining > 1] - 1
    return np.concatenate(arcs), np.concatenate(arc_heights)


class Acceptor:
    """A minimal acceptor for distinct ``words``, which must be sorted by list ID and then by code point.

    Trie states with identical outgoing arcs are merged bottom-up (Revuz 1992). Each arc stores the number of words
    reachable through its state's earlier arcs, so summing along a path gives the word's index without decoding it.
    """

    def __init__(self, words: Sequence[str], list_ids: np.ndarray):
        arcs, arc_heights = _build_trie(words, list_ids)
        (sources, labels), num_roots = np.divmod(arcs, ALPHABET_SIZE), list_ids[-1] + 1
        starts = _run_starts(sources)
        heights = np.repeat(
            np.maximum.reduceat(arc_heights, starts), np.diff(starts, append=len(arcs))
        )
        by_height = np.argsort(heights, kind="stable")

        state_map = np.full(num_roots + len(arcs), FINAL)
        word_counts = np.ones(num_roots + len(arcs) + 1, np.int64)
        minimized_levels, self.size = [], 1
        for level in np.split(by_height, _run_starts(heights[by_height]))[1:]:
            targets = state_map[num_roots + level]
            starts = _run_starts(sources[level])
            signatures = targets * ALPHABET_SIZE + labels[level]
            offsets = np.append(starts, len(level)) * signatures.itemsize
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(signatures)]
            encoded = pa.Array.from_buffers(
                pa.large_binary(), len(starts), buffers
            ).dictionary_encode()
            states = state_map[sources[level[starts]]] = (
                self.size + encoded.indices.to_numpy().astype(np.int64)
            )
            word_counts[states] = np.add.reduceat(word_counts[targets], starts)

            _, representatives = np.unique(states, return_index=True)
            degrees = np.diff(starts, append=len(level))[representatives]
            first_arc_idx = np.repeat(starts[representatives], degrees)
            arc_idx = first_arc_idx + positions_within_lists(degrees)
            word_offsets = np.cumsum(word_counts[targets]) - word_counts[targets]
            merged_arcs = (
                np.repeat(states[representatives], degrees) * ALPHABET_SIZE
                + labels[level[arc_idx]]
            )
            minimized_levels.append(
                (
                    merged_arcs,
                    targets[arc_idx],
                    word_offsets[arc_idx] - word_offsets[first_arc_idx],
                )
            )
            self.size += len(representatives)

        self._arcs, self._targets, self._skipped = map(
            np.concatenate, zip(*minimized_levels)
        )
        self._first_arc = np.searchsorted(
            self._arcs, np.arange(self.size + 1) * ALPHABET_SIZE
        )
        self.initial = Paths(state_map[:num_roots], _run_starts(list_ids))

    def _along(self, words: np.ndarray, arcs: np.ndarray) -> Paths:
        return Paths(self._targets[arcs], words + self._skipped[arcs])

    def read_any(self, paths: Paths) -> tuple[np.ndarray, np.ndarray, Paths]:
        """Follow every outgoing arc, returning the source path indices, arc labels and extended paths."""
        first_arcs = self._first_arc[paths.states]
        degrees = self._first_arc[paths.states + 1] - first_arcs
        path_idx = np.repeat(np.arange(len(first_arcs)), degrees)
        arcs = first_arcs[path_idx] + positions_within_lists(degrees)
        return (
            path_idx,
            self._arcs[arcs] % ALPHABET_SIZE,
            self._along(paths.words[path_idx], arcs),
        )

    def read(self, paths: Paths, labels: np.ndarray) -> tuple[np.ndarray, Paths]:
        """Advance each path by its label, returning the indices of paths with a matching arc and the extended paths."""
        arc_keys = paths.states * ALPHABET_SIZE + labels
        arcs = np.minimum(np.searchsorted(self._arcs, arc_keys), len(self._arcs) - 1)
        path_idx = np.flatnonzero(self._arcs[arcs] == arc_keys)
        return path_idx, self._along(paths.words[path_idx], arcs[path_idx])


def _apply_edit(acceptor: Acceptor, unedited: Paths) -> tuple[Paths, Paths]:
    """Return the left and right paths after applying the transducer's single edit at their first difference.

    A substitution must increase the label, and an insertion must be followed by a copy of a different label. Decreasing
    substitutions and deletions are skipped because they would only produce the same pairs in reverse.
    """
    path_idx, in_labels, left = acceptor.read_any(unedited)
    path_idx, out_labels, right = acceptor.read_any(unedited.take(path_idx))
    in_labels = in_labels[path_idx]
    left = left.take(path_idx)
    substitutions = np.flatnonzero((END < in_labels) & (in_labels < out_labels))
    insertions = np.flatnonzero((out_labels != END) & (out_labels != in_labels))
    matched, insertion_paths = acceptor.read(
        right.take(insertions), in_labels[insertions]
    )
    return left.take(np.append(substitutions, insertions[matched])), Paths(
        *map(np.append, right.take(substitutions), insertion_paths)
    )


def find_one_edit_pairs(
    acceptor: Acceptor, edit_positions: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of word pairs accepted by the acceptor-transducer-acceptor composition, each pair once.

    The transducer copies a prefix, makes one edit at one of ``edit_positions``, and copies the suffix. Only composed
    states reachable from a list's initial state are built. The first word of a pair is never longer than the second.
    """
    unedited = acceptor.initial
    left = right = unedited.take(np.arange(0))
    for position in range(edit_positions.stop):
        if position in edit_positions:
            new_left, new_right = _apply_edit(acceptor, unedited)
            left = Paths(*map(np.append, left, new_left))
            right = Paths(*map(np.append, right, new_right))
        _, _, unedited = acceptor.read_any(unedited)
    while len(left.states):
        is_accepted = left.states == FINAL
        yield left.words[is_accepted], right.words[is_accepted]
        path_idx, labels, left = acceptor.read_any(left)
        path_idx, right = acceptor.read(right.take(path_idx), labels)
        left = left.take(path_idx)
