"""Tests that common lines are removed from every document, regardless of how the corpus is batched."""

import hashlib
from collections import Counter

import duckdb
import pytest

from groundswell.llm import line_dedup, queries, queries_sql
from groundswell.llm.line_dedup import LineIndex, hash_lines, drop_lines_by_key
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    load_sample_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_folder

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


@pytest.mark.parametrize("batches", [1, 5])
def test_line_normalization_and_min_docs_threshold(spark, batches):
    rows = [
        (1, "Menu\nfirst\n\nmenu\nÉté"),
        (2, " \tMENU\x0b\r\nsecond\n\nÉTé\ntwice\ntwice"),
        (3, "menu\n\nété\ntwice\n menu\n"),
        (4, "Été"),
    ]
    assert collect_sorted_rows(
        line_dedup.drop_common_lines(documents(spark, rows), 3, batches), *COLUMNS
    ) == [
        (1, "first\n", 5, 3),
        (2, "second\n\ntwice\ntwice", 6, 2),
        (3, "\nété\ntwice\n menu\n", 6, 1),
        (4, "", 1, 1),
    ]


def test_preserves_all_edge_case_rows(spark, tiny_tasks):
    many_lines = "\n".join(map(str, range(100_000)))
    rows = [*EDGE_CASE_ROWS, (None, "another row without an id\nONE"), (8, many_lines)]
    cleaned_df = line_dedup.drop_common_lines(
        documents(spark, rows, clashing=True), min_docs=2, batches=2
    )
    changed = {
        rows[3]: ("", 1),
        rows[4]: ("", 2),
        rows[-2]: ("another row without an id", 1),
    }
    outcomes = [changed.get(row, (row[1] or "", 0)) for row in rows]
    expected = [
        (doc_id, cleaned_text, (text or "").count("\n") + 1, n_dropped)
        for (doc_id, text), (cleaned_text, n_dropped) in zip(rows, outcomes)
    ]
    assert collect_sorted_rows(cleaned_df, *COLUMNS) == sort_rows(expected)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_dropped",
    ]
    assert line_dedup.drop_common_lines(documents(spark, []), batches=1).isEmpty()


def test_index_compacts_across_reopens_and_ignores_replayed_batches(spark, tmp_path):
    path = str(tmp_path / "index")
    for batch_id, expected_level_sizes in enumerate([[1], [0, 1], [1, 1], [0, 0, 1]]):
        index = LineIndex(spark, path, min_docs=2, fanout=2)
        hashed_df = hash_lines(
            documents(spark, [(batch_id, f"everywhere\nonly in {batch_id}")])
        )
        index.add(hashed_df, batch_id)
        index.add(hashed_df, batch_id)
        assert list(map(len, index.levels)) == expected_level_sizes
    # The shared line reached min_docs in the first compaction, so later batches skipped it.
    assert collect_sorted_rows(
        spark.read.parquet(f"{path}/{index.levels[2][0]}"), "n_docs"
    ) == [(1,)] * 4 + [(2,)]
    new_df = documents(spark, [(9, "only in 0\nEverywhere")])
    assert collect_sorted_rows(
        drop_lines_by_key(new_df, hash_lines(new_df), index.common_keys()), "text"
    ) == [("only in 0",)]
    with pytest.raises(ValueError):
        LineIndex(spark, path, min_docs=3)


def test_query_matches_sql_and_uses_no_python_udfs(spark):
    folder = get_sample_folder("sf0.1")
    result_df = queries.common_line_removal(spark, folder)
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        expected = conn.sql(queries_sql.COMMON_LINE_REMOVAL).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(result_df, expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_query_matches_python_reference(spark):
    doc_lines = [
        (doc_id, text.encode().split(b"\n")) for doc_id, text in load_sample_documents()
    ]
    doc_frequency = Counter(
        key
        for _, lines in doc_lines
        for key in {line.strip().lower() for line in lines} - {b""}
    )
    expected = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_frequency[line.strip().lower()] < 10
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                hashlib.sha256(b"\n".join(retained_lines)).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        queries.common_line_removal(spark, get_sample_folder("sf0.01"))
    ) == sorted(expected)


def test_rejects_zero_batches(spark):
    with pytest.raises(ValueError):
        line_dedup.drop_common_lines(documents(spark, []), batches=0)
