"""Corpus search helpers: encode full texts as word ids and split query sets into size-bounded blocks.

A word is a run of characters other than ASCII whitespace, control characters and punctuation, with A-Z lowercased.
Separator bytes never occur inside another character, so texts can be tokenized without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

from groundswell.llm.batches import sanitize_text
from groundswell.operators.ranking import with_running_totals
from groundswell.runtime import materialize

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
IS_WORD_BYTE = bytes(byte not in SEPARATORS for byte in range(256))
BLOCK_BYTES = 4 << 20
# Per-item overhead counted towards the block size, in addition to the item's text.
ITEM_BYTES = 16


class TokenizedTexts:
    """The flattened words of a batch of UTF-8 texts. Text ``i`` spans word indices ``[first[i], first[i + 1])``."""

    def __init__(self, texts: Sequence[bytes]):
        self._joined = b" ".join([b"", *texts, b""])
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        word_mask = np.frombuffer(self._joined.translate(IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.first = np.searchsorted(self._starts, self._text_starts)

        offsets = np.append(0, np.cumsum(self._ends - self._starts))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self._joined.lower().translate(None, SEPARATORS)),
        ]
        self.spellings = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), buffers
        )

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize an Arrow column, which must not contain nulls."""
        return cls(texts.cast(pa.large_binary()).to_pylist())

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def numbers(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``. Out-of-vocabulary words map to ``len(vocabulary)``."""
        return (
            pc.index_in(self.spellings, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )

    def characters(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word spans to zero-based start and end code point offsets within their texts."""
        continuations = np.flatnonzero(
            np.frombuffer(self._joined, np.uint8) >> 6 == 0b10
        )
        text_starts = self._text_starts[
            np.searchsorted(self.first, first_words, "right") - 1
        ]
        byte_offsets = text_starts, self._starts[first_words], self._ends[last_words]
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        )
        return starts - text_starts, ends - text_starts


def iter_item_blocks(
    items: DataFrame, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Yield the distinct ``(item_id, text)`` rows of a query set in blocks that fit in task memory.

    At least one block is yielded, possibly empty. Sizes are computed up front, so a block exceeds ``block_bytes`` by
    at most one item. Null text is treated as empty.
    """
    item_size = octet_length("text") + ITEM_BYTES
    distinct = materialize(items.select("item_id", sanitize_text()).distinct())
    (total_bytes,) = distinct.agg(zeroifnull(F.sum(item_size))).first()
    if total_bytes <= block_bytes:
        yield distinct.toArrow()
        return
    offsets = with_running_totals(
        distinct.withColumn("all", lit(0)),
        ["all"],
        distinct.columns,
        {"end": item_size},
    )
    item_blocks = materialize(
        offsets.selectExpr(*distinct.columns, f"(end - 1) DIV {block_bytes} AS block")
    )
    for (block_id,) in item_blocks.select("block").distinct().collect():
        yield item_blocks.filter(col("block") == block_id).drop("block").toArrow()
