"""Small input tables that cover edge cases. All data, including the malformed messages, is synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from groundswell.settings import HORIZONS
from tests.support import NOW, ago, make_event_json, save_table, write

# "busy" is a hot key (over a third of writes), both "silent" DOIs always score 0, and "faceless" has null followers.
DOIS = ["busy"] * 5 + [
    "Busy",
    "busy ",
    "",
    "silent",
    "silent too",
    "faceless",
    "unlisted",
    "é📈",
]
LAGS_S = [0.5, 1, 3, 5.999999, 6, 100, 246, 4000, 25200, 25201, 900_000, -30]


def generate_edge_case_writes(count: int = 2600, seed: int = 1) -> list[dict]:
    """Generate a write log with overwrites, duplicates, nulls, late and early writes, and window boundary cases."""
    rng, rows = random.Random(seed), []
    for seq in range(count):
        lookback_s = rng.choice([horizon.lookback_s for horizon in HORIZONS])
        step_s = rng.choice([1, 1, 120, lookback_s // 60])
        age_s = rng.randrange(
            -2 * step_s, lookback_s + 2 * step_s, step_s
        ) + rng.choice([0, 0, 0, 0.5, 1e-6])
        doi = rng.choice([*DOIS, None])
        ts = ago(seconds=age_s)
        if rows and rng.random() < 0.08:
            overwritten = rng.choice(rows)
            doi, ts = overwritten["doi"], overwritten["ts"]
        fields = {
            name: rng.randrange(200)
            for name in ("followers", "length", "questions", "exclamations")
        }
        fields["bot_rating"] = rng.random()
        fields = {
            name: None if rng.random() < 0.1 else value
            for name, value in fields.items()
        }
        fields |= {"followers": None} if doi == "faceless" else {}
        score = 0 if (doi or "").startswith("silent") else round(rng.uniform(0, 30), 3)
        written_at = min(
            ts + timedelta(seconds=rng.choice(LAGS_S)), NOW + timedelta(minutes=20)
        )
        rows.append(
            write(
                seq,
                doi,
                ts,
                score,
                written_at=written_at,
                sentiment_raw=rng.uniform(-1, 1),
                **fields,
            )
        )
    return rows + rng.sample(rows, count // 20)


def generate_edge_case_messages(writes: list[dict]) -> list[tuple]:
    """Generate messages that overwrite stored points or each other, are duplicated, or are malformed."""
    rng = random.Random(2)
    malformed = [
        None,
        "",
        "[]",
        make_event_json()[:-9],
        make_event_json(doi=7),
        make_event_json(timestamp="30/01/2024"),
        make_event_json(without="score"),
    ]
    payloads = [
        *malformed,
        make_event_json(score="NaN"),
        make_event_json(length=1.5),
        make_event_json(score="2.5", followers=None, length=140.0),
    ]
    for target in rng.choices(writes[:60], k=80):
        payloads.append(
            make_event_json(
                target["doi"],
                target["ts"].isoformat(),
                score=rng.randrange(50),
                extra=[1],
            )
        )
    rng.shuffle(payloads)
    messages = [
        (10 * i, ago(minutes=200 - 2.25 * i), payload)
        for i, payload in enumerate(payloads)
    ]
    return messages + messages[::7]


def save_settings(folder: Path) -> None:
    """Write the default horizons and a few sample topics."""
    horizons = [
        {
            **vars(horizon),
            **vars(horizon.tier),
            "tier_no": tier_no,
            "grain_s": horizon.tier.grain_s if tier_no else 0,
        }
        for tier_no, horizon in enumerate(HORIZONS)
    ]
    save_table(folder, "horizons", reversed(horizons))
    save_table(
        folder,
        "topics",
        [
            ("COVID-19", "📈 Top:", "more"),
            ("5%_", "h" * 250, ""),
            ("nothing", "None:", ""),
        ],
    )


def write_edge_case_tables(folder: Path) -> None:
    """Write every input table to ``folder``."""
    rng = random.Random(3)
    writes = generate_edge_case_writes()
    dois = sorted(set(DOIS))
    save_settings(folder)
    save_table(folder, "raw_points", writes)
    save_table(folder, "discussion_messages", generate_edge_case_messages(writes))

    point_fields = [
        (
            seq,
            rng.choice(["trending"] * 5 + ["other"]),
            row["doi"],
            row["ts"],
            field,
            rng.random(),
        )
        for seq, row in enumerate(rng.choices(writes[:30], k=200))
        for field in rng.choices(["score", "Score", "length", "count", "unknown"])
    ]
    save_table(folder, "point_fields", point_fields + point_fields[::9])
    values = [None, float("nan"), float("inf"), *map(float, range(40))]
    events = [
        (row["seq"] // 2, row["ts"], rng.choice([None, 1, 1, 2, 3]), rng.choice(values))
        for row in writes
    ]
    save_table(folder, "events", events)

    titles = [
        None,
        "",
        "x" * 150,
        "Two  spaces\nand a line break in a title of more than forty characters",
        "📈 " * 70,
    ]
    publication_dois = [doi for doi in dois if doi != "unlisted"] + [
        "never discussed",
        "nor this",
    ]
    publications = [
        (
            doi,
            date(2020 + i % 3, 1, 1),
            None if i == 4 else 2020 + i % 2,
            [3, None, 3, 8, 1][i % 5],
            titles[i % 5],
        )
        for i, doi in enumerate(publication_dois)
    ]
    save_table(folder, "publications", publications)

    terms = [
        "COVID-19",
        "COVID-19",
        "COVID-19 vaccine",
        "covid-19",
        "5%_",
        "50x",
        "",
        None,
    ]
    term_types = ["entity", "Entity", None]
    save_table(
        folder,
        "discussion_data",
        [(i, terms[i % 8], term_types[i // 8]) for i in range(24)],
    )
    mentions = [
        (rng.choice(dois[1:]), rng.randrange(26), rng.choice([None, 1, 2, 2]))
        for _ in range(220)
    ]
    save_table(folder, "discussion_data_points", mentions)

    names = [None, "", "Solo", "Ada Example ", "Jo\u00a0Sample", "Kim van Placeholder"]
    save_table(folder, "authors", list(enumerate(names)))
    publication_authors = [
        (doi, rng.randrange(7)) for doi in [*dois[:-1], "unknown"] for _ in range(3)
    ]
    save_table(folder, "publication_authors", publication_authors)
