"""Lempel-Ziv phrase fingerprints (Raff and Nicholas 2017, "Lempel-Ziv Jaccard Distance").

Texts that compress well together share many dictionary phrases. A fingerprint is a bottom-k MinHash sketch of a text's
phrases, used to estimate the Jaccard similarity of two phrase sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    sort_array,
    try_divide,
)

from groundswell.llm.batches import positions_within_lists, slices, sanitize_text

SIGNATURE_SIZE = 128
FINGERPRINT_TYPE = "struct<signature: array<int>, hex: string>"


def extract_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text. Each phrase is the shortest next substring not yet in the dictionary."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def hash_phrases(phrases: set[str]) -> np.ndarray:
    """Compute a signed 32-bit hash of each phrase in one vectorized pass.

    Uses tabulation hashing: each (character, position) pair maps to a pseudo-random value, and the values are summed
    per phrase. The mixing constants come from the SplitMix64 generator.
    """
    lengths = np.fromiter(map(len, phrases), np.int64, len(phrases))
    code_points = np.frombuffer("".join(phrases).encode("utf-32-le"), "<u4")
    mixed = ((positions_within_lists(lengths) + 1) << 32 | code_points).view(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (np.add.reduceat(mixed, np.cumsum(lengths) - lengths) >> 32).astype(np.int32)


def signature(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return the ``size`` smallest distinct signed 32-bit hashes of a text's phrases, in ascending order."""
    sorted_hashes = np.sort(hash_phrases(extract_phrases(text)))
    return np.delete(
        sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    )[:size]


def fingerprint_texts(
    df: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    keep_cols: Sequence[str] = ("doc_id",),
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Return ``keep_cols`` and a fingerprint of each text column for every row, without a shuffle.

    ``text_cols`` maps each output column to its source text, by default ``fingerprint`` to ``text``. A fingerprint is
    a struct of the :func:`signature` and its ``hex`` encoding. Equal texts have equal fingerprints, and null or empty
    texts have empty ones. Texts of any length are processed in full. Duplicate rows are preserved, an output column
    replaces a kept column of the same name, and empty input produces no rows.
    """
    text_cols = dict(text_cols or {"fingerprint": "text"})
    keep_cols = [name for name in keep_cols if name not in text_cols]

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=2 * len(text_cols))
        def get_fingerprint(text: str) -> dict:
            """Fingerprint a text, cached so that a text shared by adjacent rows is parsed only once."""
            hashes = signature(text, size)
            return {"signature": hashes, "hex": hashes.astype(">i4").tobytes().hex()}

        arrow_type = pa.struct({"signature": pa.list_(pa.int32()), "hex": pa.string()})
        for batch in slices(batches):
            by_row = [
                list(map(get_fingerprint, row))
                for row in zip(*(batch[name].to_pylist() for name in text_cols))
            ]
            fingerprint_cols = {
                name: pa.array(column, arrow_type)
                for name, column in zip(text_cols, zip(*by_row))
            }
            yield pa.record_batch(
                {name: batch[name] for name in keep_cols} | fingerprint_cols
            )

    selected = df.select(
        *keep_cols,
        *(sanitize_text(source).alias(name) for name, source in text_cols.items()),
    )
    output_template = selected.withColumns(
        {name: lit(None).cast(FINGERPRINT_TYPE) for name in text_cols}
    )
    return selected.mapInArrow(fingerprint_batches, output_template.schema)


def estimate_jaccard_similarity(
    left_col: str, right_col: str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two fingerprint columns, from 0 to 1. Two empty texts score 1.

    The estimate is the fraction of the ``size`` smallest hashes in the union that appear in both signatures.
    """
    left = col(left_col)["signature"]
    right = col(right_col)["signature"]
    union_sketch = F.slice(sort_array(array_union(left, right)), 1, size)
    shared_hashes = array_intersect(union_sketch, array_intersect(left, right))
    return coalesce(try_divide(F.size(shared_hashes), F.size(union_sketch)), lit(1.0))
