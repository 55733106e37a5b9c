"""Tests that no ingestion task holds all keys of a large batch in memory. Malformed payloads are synthetic."""

import re

import pytest

from groundswell.jobs import tiers
from groundswell.operators import skew
from groundswell.runtime import session_setting
from groundswell.sources.layout import Layout
from groundswell.sources.store import (
    MESSAGE_OUTCOMES,
    RAW_TIER,
    REJECTED_MESSAGES,
    ROLLED_TIERS,
)
from tests.support import get_executed_plan, collect_sorted_rows, write


@pytest.fixture
def plans(monkeypatch):
    """Capture the executed plan of each DataFrame passed to Layout.write."""
    captured_plans, original_write = [], Layout.write

    def write_spy(layout, folder, df, revision):
        captured_plans.append(get_executed_plan(df))
        original_write(layout, folder, df, revision)

    monkeypatch.setattr(Layout, "write", write_spy)
    return captured_plans


@pytest.mark.parametrize(("words", "most_passing"), [(1, 10_000), (2**20, 1010)])
def test_bitmap_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    df = spark.range(10_000).selectExpr("id", "nullif(string(id % 5000), '0') AS doi")
    keys_df = df.filter("id % 10 = 0")
    candidates = collect_sorted_rows(
        skew.prefilter_by_key_bitmap(df, keys_df, "doi"), "id"
    )
    assert (
        set(collect_sorted_rows(keys_df, "id")) <= set(candidates)
        and len(set(candidates)) == len(candidates) <= most_passing
    )
