"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, get_sample_folder

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row slot shard score grade hash hashes document kept all line bits node repeat words n_tokens a.b".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``n_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n \r\n"),
    (4, "one"),
    (5, "The same words twice.\nAnd a second line."),
    (5, "The same words twice.\nAnd a second line."),
    (-6, "Ünïcödé 漢字 😀 İß no-break x\x00y"),
    (None, "a row without an id"),
    (1 << 62, generate_text(0, 60_000)),
]


def documents(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame. If ``clashing``, add columns with conflicting names."""
    df = make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    return (
        df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else df
    )


def load_sample_documents(scale: str = "sf0.01") -> list[tuple[int, str]]:
    """Load the sample documents as ``(doc_id, text)`` tuples."""
    table: pa.Table = pq.read_table(f"{get_sample_folder(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def load_sample_items(scale: str = "sf0.01") -> list[tuple[int, str]]:
    """Load the sample benchmark as ``(item_id, text)`` tuples."""
    table: pa.Table = pq.read_table(f"{get_sample_folder(scale)}/benchmark.parquet")
    return list(zip(table["item_id"].to_pylist(), table["text"].to_pylist()))


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into words with a regex, as a reference for the search operators' tokenization."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls last, matching :func:`tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def reference_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
