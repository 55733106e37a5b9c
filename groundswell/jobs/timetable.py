"""Execute the trend runs scheduled within a time range, such as those missed during an outage."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql.functions import col, lit

from groundswell.functions.time import timestamp_literal
from groundswell.jobs.worker import open_store, run_cycle
from groundswell.runtime import literal_frame
from groundswell.settings import TREND_SCHEDULE, Horizon, Topic
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import LEADERBOARD_HISTORY, LEADERBOARDS, Store
from groundswell.timeline import SECOND_US, from_micros, to_micros

TREND_RUN_STAGES = ("log", "messages", "rollup", "trends", "leaderboards")


def get_due_runs(
    horizons: Sequence[Horizon],
    start: datetime,
    end: datetime,
    schedule: Mapping[str, Sequence[int]] = TREND_SCHEDULE,
) -> list[tuple[datetime, Horizon]]:
    """Return the runs scheduled in ``[start, end)``, sorted by time with ties in ``horizons`` order."""
    runs = []
    for horizon in (horizon for horizon in horizons if horizon.name in schedule):
        offset_us, interval_us = (
            seconds * SECOND_US for seconds in schedule[horizon.name]
        )
        first_run_us = to_micros(start) + (offset_us - to_micros(start)) % interval_us
        runs += [
            (from_micros(run_us), horizon)
            for run_us in range(first_run_us, to_micros(end), interval_us)
        ]
    return sorted(runs, key=lambda run: run[0])


def _save_leaderboard_history(
    store: Store, horizon: Horizon, run_at: datetime, topics: Sequence[Topic]
) -> None:
    run_columns = {
        "run_horizon": lit(horizon.name),
        "run_at": timestamp_literal(run_at),
    }
    topic_names = [topic.name for topic in topics]
    run_keys = literal_frame(
        store.spark, zip(topic_names), {"topic": "string"}
    ).withColumns(run_columns)
    rows = (
        store[LEADERBOARDS]
        .read()
        .filter(col("topic").isin(topic_names))
        .withColumns(run_columns)
    )
    store[LEADERBOARD_HISTORY].replace_runs(
        run_keys.select(*LEADERBOARD_HISTORY.run), rows
    )


def run_schedule(
    inputs: Inputs,
    store_folder: str,
    start: datetime,
    end: datetime,
    topics: Sequence[Topic],
    stages: Collection[str] = TREND_RUN_STAGES,
    before_run: Callable[[datetime], object] = lambda _: None,
) -> Store:
    """Run the worker once per scheduled horizon and time, and snapshot the leaderboards after each run.

    ``before_run`` is called with each run's time first, for example to fetch its input. Runs already completed for all
    ``topics`` are skipped, so repeating a call resumes after an interruption and is otherwise a no-op.
    """
    progress_store = open_store(inputs, store_folder)
    for run_at, horizon in get_due_runs(progress_store.horizons, start, end):
        watermark_keys = {
            topic: f"timetable.{horizon.name}.{topic.name}" for topic in topics
        }
        pending_topics = [
            topic
            for topic in topics
            if progress_store.behind({watermark_keys[topic]: run_at})
        ]
        if pending_topics or not topics:
            before_run(run_at)
            store = run_cycle(
                inputs, store_folder, run_at, pending_topics, [horizon.name], stages
            )
            _save_leaderboard_history(store, horizon, run_at, pending_topics)
            store.advance({watermark_keys[topic]: run_at for topic in pending_topics})
    return progress_store
