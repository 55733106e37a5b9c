"""Tests that the shard lookup table is balanced and stable, and that rows are assigned according to it."""

import struct
from collections import Counter

import pytest
import xxhash

from groundswell.llm import queries, sharding
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    load_sample_documents,
)
from tests.support import collect_sorted_rows, get_sample_folder


def test_lookup_table_is_filled_round_robin_from_full_preference_lists():
    table_size, shard_by_slot = 101, {}
    for i in range(table_size):
        shard = i % 7
        offset, skip = (
            xxhash.xxh64_intdigest(template % shard)
            for template in (b"offset %d", b"skip %d")
        )
        preferences = [
            (offset + step * (skip % (table_size - 1) + 1)) % table_size
            for step in range(table_size)
        ]
        assert sorted(preferences) == list(range(table_size))
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    assert sharding.build_lookup_table(range(7), table_size) == [
        shard_by_slot[slot] for slot in range(table_size)
    ]


def test_slots_are_balanced_and_few_are_reassigned_on_shard_removal():
    before = sharding.build_lookup_table(range(100))
    after = sharding.build_lookup_table(set(range(100)) - {40})
    assert set(Counter(before).values()) == {655, 656}
    assert sum(old != new for old, new in zip(before, after) if old != 40) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(3, 100), (0, 101), (102, 101), (3, (1 << 31) - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(range(shards), size)


def test_query_assigns_every_document_to_a_shard_without_shuffle(spark):
    sharded_df = queries.document_shards(spark, get_sample_folder("sf0.01"))
    lookup_table = sharding.build_lookup_table(range(256))
    digests = {
        doc_id: xxhash.xxh64_digest(struct.pack("<q", doc_id), 42)
        for doc_id, _ in load_sample_documents()
    }
    expected = [
        (doc_id, lookup_table[int.from_bytes(digest, signed=True) % len(lookup_table)])
        for doc_id, digest in sorted(digests.items())
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "shard") == expected
    assert (
        "Exchange hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_writes_edge_case_rows_to_assigned_shards(spark, tmp_path, rows):
    sharded_df = sharding.assign_shards(
        documents(spark, rows, clashing=True), range(4), table_size=401
    )
    assert sharded_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    shard_sizes_df = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(shard_sizes_df) == sorted(
        Counter(shard for (shard,) in collect_sorted_rows(sharded_df, "shard")).items()
    )
    stored_df = spark.read.schema(sharded_df.schema).parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df, "doc_id", "text") == sort_rows(rows)
