"""Tests for catalogue batch ingestion and the resulting leaderboard updates."""

import pytest

from groundswell import cli
from groundswell.jobs import catalogue, publish
from groundswell.settings import COVID
from groundswell.sources.files import Journal
from groundswell.sources.store import LEADERBOARDS
from tests.awkward import save_settings
from tests.support import (
    make_current_lookback,
    make_df,
    posts,
    collect_sorted_rows,
    save_table,
    stop,
)

TERMS = [
    (1, "COVID-19", "entity"),
    (2, "x", "entity"),
    (3, "y", "entity"),
    (4, "z", "entity"),
]


def ingest_catalogue_delivery(store, batch_name, dois=(), terms=(), mentions=()):
    publications = [{"doi": doi} for doi in dois]
    rows_by_table = {
        "publications": publications,
        "discussion_data": terms,
        "discussion_data_points": mentions,
    }
    catalogue.ingest_catalogue_batch(
        store,
        batch_name,
        *(
            make_df(store.spark, table, rows) if rows else None
            for table, rows in rows_by_table.items()
        )
    )


def refresh_and_collect_changes(store):
    changes_df = catalogue.refresh_leaderboards(store, [COVID])
    return collect_sorted_rows(
        changes_df, "publication_doi", "old_rank", "new_rank", "change"
    )


@pytest.fixture
def stocked(spark, store):
    """Seed a store with four trends. The top one is not in the catalogue, and the last references an unknown term."""
    writes = [
        row for doi, score in zip("abcd", [9, 7, 5, 3]) for row in posts(doi, [score])
    ]
    publish.publish_trends(store, make_current_lookback(spark, writes))
    mentions = [
        ("a", 1, 1),
        ("b", 1, 5),
        ("c", 1, 5),
        ("c", 2, 6),
        ("c", 3, 6),
        ("c", 4, 2),
        ("d", 5, 1),
    ]
    ingest_catalogue_delivery(store, "first", "bcd", TERMS, mentions)
    assert refresh_and_collect_changes(store) == [
        ("b", None, 1, "entered"),
        ("c", None, 2, "entered"),
    ]
    return store


def test_mentions_accumulate_once_per_batch_and_only_affected_publications_are_reranked(
    stocked,
):
    for batch_name in ("second", "other", "second"):
        ingest_catalogue_delivery(
            stocked, batch_name, mentions=[("c", 4, 2 if batch_name == "second" else 1)]
        )
    assert refresh_and_collect_changes(stocked) == [
        ("b", 1, 1, "same"),
        ("c", 2, 2, "same"),
    ]
    assert set(
        collect_sorted_rows(
            stocked[catalogue.TOP_ENTITIES].written_after(1).rows, "publication_doi"
        )
    ) == {("c",)}

    ingest_catalogue_delivery(
        stocked, "third", "a", [(5, "COVID-19 vaccine", "entity")], [("c", 4, 1)]
    )
    expected = [
        ("a", None, 1, "entered"),
        ("b", 1, 2, "moved"),
        ("c", 2, None, "left"),
        ("d", None, 4, "entered"),
    ]
    assert refresh_and_collect_changes(stocked) == expected


def test_failed_refresh_preserves_leaderboards_and_cli_completes_it(
    stocked, tmp_path, monkeypatch, capsys
):
    save_settings(tmp_path)
    save_table(tmp_path, "publications", [{"doi": "a"}])
    ingest_catalogue_delivery(stocked, str(tmp_path), "a")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "record", stop)
        refresh_and_collect_changes(stocked)
    assert collect_sorted_rows(stocked[LEADERBOARDS].read(), "publication_doi") == [
        ("b",),
        ("c",),
    ]

    cli.main(
        ["catalogue", str(tmp_path), "--inputs", str(tmp_path), "--store", stocked.root]
    )
    assert collect_sorted_rows(
        stocked[LEADERBOARDS].read(), "publication_doi", "topic_ranking"
    ) == [("a", 1), ("b", 2), ("c", 3)]
    assert capsys.readouterr().out.count("moved") == 2
