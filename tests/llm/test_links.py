"""Tests that tiling generates each pair in a bucket once and that connected components span partitions."""

import random
from itertools import combinations, product

import pytest

from groundswell.llm.links import (
    connected_components,
    assign_tiles,
    plan_tiles,
    build_tile_pairs,
)
from tests.llm.corpora import reference_connected_components
from tests.support import make_df, collect_sorted_rows


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    entries_df = spark.range(101).selectExpr(
        "IF(id < 100, 0, 1) AS bucket", "id AS node", "id % 100 >= 60 AS is_visitor"
    )
    actual_pairs = []
    planned_df = entries_df.join(plan_tiles(entries_df, 8), "bucket")
    for is_same_tile, left, right in build_tile_pairs(
        assign_tiles(planned_df), "node"
    ).collect():
        assert max(len(left), len(right)) <= 20
        pairs = combinations(left, 2) if is_same_tile else product(left, right)
        actual_pairs += [tuple(sorted((a.node, b.node))) for a, b in pairs]
    assert sorted(actual_pairs) == [
        (a, b) for a, b in combinations(range(100), 2) if a < 60
    ]


def generate_edges():
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [(node, node + 1) for node in range(-100, 200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(5000, node) for node in range(4000, 4800)] + [(7, 7), (9000, 9000)]
    return edges + [
        (rng.randrange(6000, 6600), rng.randrange(6000, 6600)) for _ in range(400)
    ]


@pytest.mark.parametrize("links", [generate_edges(), []])
def test_connected_components_match_reference_on_path_star_and_random_graphs(
    spark, any_task_size, links
):
    components_df = connected_components(
        make_df(spark, {"node": "bigint", "parent": "bigint"}, links)
    )
    expected = reference_connected_components(
        {node for edge in links for node in edge}, links
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if root < node
    )
