"""Tests for JSON event ingestion. All payloads, including malformed ones, are synthetic."""

from datetime import UTC, datetime

import pytest

from groundswell.jobs import ingest
from groundswell.sources.archive import write_archive
from groundswell.sources.store import RAW_TIER, REJECTED_MESSAGES
from groundswell.sources.streams import kafka_records_to_messages
from tests.support import NOW, ago, make_event_json, make_df, collect_sorted_rows

REJECTED_CASES = {
    "null": (None, "bad_json"),
    "empty": ("", "bad_json"),
    "json null": ("null", "bad_json"),
    "array": (f"[{make_event_json()}]", "bad_json"),
    "cut off": (make_event_json()[:-1], "bad_json"),
    "trailing text": (f"{make_event_json()} x", "bad_json"),
    "trailing bracket": (f"{make_event_json()}]", "bad_json"),
    "two values": (f"{make_event_json()},1", "bad_json"),
    "trailing comma": (f"{make_event_json()[:-1]},}}", "bad_json"),
    "single quotes": (make_event_json().replace('"', "'"), "bad_json"),
    "bare NaN": (make_event_json(score=float("nan")), "bad_json"),
    "nested too deep": ('{"a":' * 5000 + "1" + "}" * 5000, "bad_json"),
    "no doi": ("{}", "bad_doi"),
    "empty doi": (make_event_json(doi=""), "bad_doi"),
    "numeric doi": (make_event_json(doi=10.5), "bad_doi"),
    "key in other case": (make_event_json().replace('"doi"', '"DOI"'), "bad_doi"),
    "obj is no object": ('{"obj": 3}', "bad_doi"),
    "date only": (make_event_json(timestamp="2024-01-30"), "bad_timestamp"),
    "no such day": (make_event_json(timestamp="2023-02-29T00:00:00Z"), "bad_timestamp"),
    "no such hour": (make_event_json(timestamp="2024-01-30T25:00:00"), "bad_timestamp"),
    "named zone": (
        make_event_json(timestamp="2024-01-30T23:00:00 Europe/Paris"),
        "bad_timestamp",
    ),
    "epoch number": (make_event_json(timestamp=1706655600), "bad_timestamp"),
    "absent score": (make_event_json(without="score"), "missing_field"),
    "absent nullable": (make_event_json(without="followers"), "missing_field"),
    "processed is no object": (
        make_event_json().replace('"processed":', '"processed": [], "other":'),
        "missing_field",
    ),
    "null score": (make_event_json(score=None), "bad_value"),
    "boolean score": (make_event_json(score=True), "bad_value"),
    "list score": (make_event_json(score=[1]), "bad_value"),
    "spelled NaN": (make_event_json(score="NaN"), "bad_value"),
    "overflowing score": (make_event_json(score="1e999"), "bad_value"),
    "type suffix": (make_event_json(score="1.5d"), "bad_value"),
    "abbreviated count": (make_event_json(followers="1.2k"), "bad_value"),
    "fractional count": (make_event_json(length=1.5), "bad_value"),
    "tiny count": (make_event_json(length=1e-30), "bad_value"),
    "count over 64 bits": (make_event_json(followers=2**63), "bad_value"),
    "bad optional": (make_event_json(contains_abstract_raw="none"), "bad_value"),
}
EVENT_TIME = datetime(2024, 1, 30, 23, tzinfo=UTC)
ACCEPTED_CASES = {
    "plain": (
        make_event_json(),
        {"doi": "10.5555/a", "ts": EVENT_TIME, "score": 10.0, "count": 1},
    ),
    "mark counts": (make_event_json(), {"questions": 1, "exclamations": 0}),
    "padded": (f" \n{make_event_json(doi=' É ')}\t", {"doi": " É "}),
    "absent overlap": (
        make_event_json(without="contains_abstract_raw"),
        {"contains_abstract_raw": 0.0},
    ),
    "nulls": (
        make_event_json(contains_abstract_raw=None, length=None),
        {"contains_abstract_raw": 0.0, "length": None},
    ),
    "numbers in strings": (
        make_event_json(score="-1.5e1", length="3"),
        {"score": -15.0, "length": 3},
    ),
    "whole doubles": (
        make_event_json(length=140.0, followers="3e2"),
        {"length": 140, "followers": 300},
    ),
    "largest count": (make_event_json(followers=2**63 - 1), {"followers": 2**63 - 1}),
    "exact doubles": (
        make_event_json(score=0.1 + 0.2, user_score=1e-300),
        {"score": 0.1 + 0.2, "user_score": 1e-300},
    ),
    "repeated key": (
        make_event_json().replace('"score":', '"score": "x", "score":'),
        {"score": 10.0},
    ),
    "long text": (make_event_json(text="word " * 100_000), {"score": 10.0}),
    "no offset": (make_event_json(timestamp="2024-01-30T23:00:00"), {"ts": EVENT_TIME}),
    "offset": (
        make_event_json(timestamp="2024-01-31T04:30:00+05:30"),
        {"ts": EVENT_TIME},
    ),
    "basic form": (make_event_json(timestamp="20240130T1800-0500"), {"ts": EVENT_TIME}),
    "nanoseconds": (
        make_event_json(timestamp="2024-01-30T23:00:00.123456789Z"),
        {"ts": EVENT_TIME.replace(microsecond=123456)},
    ),
    "decimal comma": (
        make_event_json(timestamp="2024-01-30T23:00:00,5"),
        {"ts": EVENT_TIME.replace(microsecond=500000)},
    ),
}


def test_backlog_ingestion_is_idempotent(spark, store):
    backlog = [
        (2, NOW, make_event_json(score=7)),
        (1, NOW, make_event_json(score=5)),
        (3, NOW, "{"),
        (3, NOW, "{"),
    ]
    for batch in (backlog, backlog[1:]):
        ingest.store_messages(store, make_df(spark, "discussion_messages", batch))
    assert collect_sorted_rows(store[RAW_TIER].read(), "seq", "score") == [(2, 7)]
    assert collect_sorted_rows(store[REJECTED_MESSAGES].read()) == [
        (3, NOW, "bad_json", "{")
    ]


def test_archive_replay_keeps_duplicates_and_quarantines_invalid_lines_with_file_name(
    spark, store, tmp_path
):
    multiline = make_event_json().replace(", ", ",\r\n")
    messages = [
        (1, ago(days=1), multiline),
        (1, ago(days=1), multiline),
        (2, NOW, make_event_json()),
        (3, NOW, None),
    ]
    write_archive(
        make_df(
            spark, "discussion_messages", [*messages, (4, NOW, "{"), (5, NOW, "{")]
        ),
        f"{tmp_path}/archive",
    )
    assert len(list(tmp_path.glob("archive/*/*.txt"))) > 1

    for _ in range(2):
        assert (
            collect_sorted_rows(
                ingest.replay_archive(store, f"{tmp_path}/archive"), "doi", "ts"
            )
            == [("10.5555/a", EVENT_TIME)] * 2
        )
    ((file_name, *rejected),) = collect_sorted_rows(store[ingest.REJECTED_LINES].read())
    assert file_name.endswith(".txt") and rejected == ["{", "bad_json", 2]


def test_kafka_offsets_stay_unique_and_ordered_within_a_partition(spark):
    columns = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    records_df = make_df(
        spark,
        columns,
        [(0, 5, NOW, "é".encode()), (1, 5, NOW, b"b"), (0, 6, NOW, None)],
    )
    messages = collect_sorted_rows(
        kafka_records_to_messages(records_df), "msg_offset", "payload"
    )
    assert len(dict(messages)) == 3 and [payload for _, payload in messages] == [
        "é",
        "b",
        None,
    ]
