"""Test that the multi-index visits cells in order and finds nearly all brute-force matches, with no false positives."""

import math

import numpy as np
import pytest

from groundswell.llm import queries
from groundswell.llm.embedding_dedup import (
    SearchConfig,
    measure_recall,
    find_near_duplicate_vectors,
)
from groundswell.llm.multi_index import MultiIndex
from tests.llm.corpora import reference_connected_components
from tests.support import make_df, collect_sorted_rows, get_sample_folder, save_table

EMBEDDINGS_SCHEMA = {
    "vec_id": "bigint",
    "embedding": "array<double>",
    "label": "int",
    "group": "string",
    "node": "string",
}


def embeddings(spark, rows):
    return make_df(spark, EMBEDDINGS_SCHEMA, [(*row, "extra", "extra") for row in rows])


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_search_and_brute_force(spark, vectors, labels, config):
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    _, n_links, roots, _ = np.array(
        collect_sorted_rows(
            find_near_duplicate_vectors(embeddings(spark, rows), config)
        )
    ).T
    return n_links, roots, adjacency


def test_visits_cells_in_ascending_distance_within_margin():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(300, 7)))
    index = MultiIndex.fit(vectors, 6, 0.01)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    rows, cells = index.traverse(vectors, 0.7)
    assert np.array_equal(cells[:300], index.homes(vectors))
    for row, vector in enumerate(vectors):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert list(cells[rows == row]) == list(
            np.argsort(distances)[: (distances <= distances.min() + 0.7).sum()]
        )


def test_meets_target_recall_for_pairs_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    near_duplicates = originals + rng.uniform(0.15, 0.23, (2000, 1)) * l2_normalize(
        rng.normal(size=(2000, 64))
    )
    labels = np.tile(rng.integers(2, size=2000), 2)
    n_links, _, adjacency = run_search_and_brute_force(
        spark,
        np.vstack([originals, 3 * near_duplicates]),
        labels,
        SearchConfig(cell_size=4),
    )
    assert 1000 < adjacency.sum() < 3600 and (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.98 * adjacency.sum()


def test_counts_all_links_in_large_exact_and_near_duplicate_clusters(spark, tiny_tasks):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(900, 16)))
    vectors[:300] = vectors[0] + 0.04 * rng.normal(size=(300, 16))
    vectors[300:600] = vectors[1]
    config = SearchConfig(target_recall=1, queries=900, tile_size=32)
    n_links, roots, adjacency = run_search_and_brute_force(
        spark, vectors, np.zeros(900, int), config
    )
    assert list(n_links) == list(adjacency.sum(axis=1))
    assert dict(enumerate(roots)) == reference_connected_components(
        range(900), zip(*np.nonzero(adjacency))
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)] + [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
    ]
    rows += [(32, [1.0, 0.0], 1), (33, [1.0, 0.0, 0.0], 0), (34, [-1.0, 0.0], 0)]
    expected_unlinked = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, False)
    ]
    # 1 and 3 are only linked transitively through 2, which is duplicated.
    rows += [
        (1, [1e300, 0.0], 0),
        (2, [1.0, 0.15], 0),
        (2, [1.0, 0.15], 0),
        (3, [1e-300, 3e-301], 0),
    ]
    rows += [(None, [1.0, 0.15], 0)]
    expected_linked = [
        (1, 2, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 2, 1, False),
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(embeddings(spark, rows)))
        == expected_linked + expected_unlinked
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [2.0], 0)]])
def test_empty_and_single_row_tables(spark, rows):
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, rows))
    ) == [(1, 0, 1, True)] * len(rows)


@pytest.mark.parametrize("width", [384, 768])
def test_high_dimensional_index_keeps_codebook_size_and_scales_subquadratically(width):
    rng, comparisons = np.random.default_rng(3), []
    for count, n_codewords in ((4000, 8), (16_000, 16)):
        vectors = l2_normalize(rng.normal(size=(count, width)))
        index = MultiIndex.fit(vectors, n_codewords, 0.2)
        margin = np.quantile(
            index.margins(
                vectors, vectors + 0.2 * l2_normalize(rng.normal(size=vectors.shape))
            ),
            0.995,
        )
        cell_sizes = np.bincount(index.homes(vectors), minlength=n_codewords**2)
        assert (
            len(index.first) == len(index.second) == n_codewords
            and cell_sizes.max() < 0.04 * count
        )
        comparisons.append(cell_sizes[index.traverse(vectors, margin)[1]].sum())
    assert comparisons[1] < 4**1.5 * comparisons[0]


def test_query_finds_near_duplicates_with_mixed_embedding_dimensions(spark, tmp_path):
    rng, rows, expected = np.random.default_rng(4), [], []
    for width, count in ((384, 900), (768, 500)):
        # The 768-dimensional originals differ only after the first 384 dimensions.
        originals = np.pad(
            l2_normalize(rng.normal(size=(count, 384))), ((0, 0), (width - 384, 0))
        )
        vectors = l2_normalize(
            np.vstack(
                [
                    originals,
                    originals[:300]
                    + 0.19 * l2_normalize(rng.normal(size=(300, width))),
                ]
            )
        )
        rows += [
            (len(rows) + i, vector, 0, None, None)
            for i, vector in enumerate(vectors.tolist())
        ]
        expected += list((vectors @ vectors.T >= 0.98).sum(axis=1) - 1)
    save_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)
    _, n_links = np.array(
        collect_sorted_rows(
            queries.embedding_components(spark, str(tmp_path)), "vec_id", "n_links"
        )
    ).T
    assert (n_links <= expected).all() and sum(expected) == 1200
    assert n_links[:1200].sum() >= 0.97 * 600 and n_links[1200:].sum() >= 0.97 * 600


def test_recall_is_none_when_queries_have_no_matches(spark):
    schema = {"group": "binary", "node": "bigint", "embedding": "array<double>"}
    vectors_df = make_df(
        spark,
        schema,
        [(b"", node, vector) for node, vector in enumerate(np.eye(4).tolist())],
    )
    query_batch = vectors_df.toArrow().combine_chunks().to_batches()[0]
    assert (
        measure_recall(
            vectors_df, query_batch, MultiIndex.fit(np.eye(4), 2, 0.2), 0.98, np.ones(1)
        )
        is None
    )


def test_query_returns_every_vector(spark):
    folder = get_sample_folder("sf0.001")
    expected = collect_sorted_rows(
        queries.read_table(spark, folder, "embeddings"), "vec_id"
    )
    assert (
        collect_sorted_rows(queries.embedding_components(spark, folder), "vec_id")
        == expected
    )
