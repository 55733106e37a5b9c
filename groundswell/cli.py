"""The command line: one command per job, for a scheduler to call."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from groundswell.jobs import (
    catalogue,
    compaction,
    corrections,
    publish,
    tiers,
    timetable,
    totals,
    worker,
)
from groundswell.plans.catalogue import discover_queries
from groundswell.runtime import build_session
from groundswell.settings import COVID, Horizon, Topic
from groundswell.sources.database import URL_SETTING, Database
from groundswell.sources.inputs import Inputs
from groundswell.sources.store import STANDARD_TABLES, Store
from groundswell.sources.streams import (
    MAX_BATCH_BYTES,
    MAX_BATCH_MESSAGES,
    read_parquet_stream,
    read_kafka_stream,
)
from groundswell.streaming import refresh
from groundswell.timeline import floor_time

TABLES = {
    spec.name: spec
    for spec in (*STANDARD_TABLES, *catalogue.CATALOGUE_TABLES, *totals.TOTALS_TABLES)
}

Command = Callable[[Inputs, Namespace], None]


def _open_store(inputs: Inputs, options: Namespace) -> Store:
    return worker.open_store(inputs, options.store)


def _resolve_horizons(store: Store, options: Namespace) -> list[Horizon]:
    try:
        return store.horizons_named(options.horizon)
    except ValueError as fault:
        raise SystemExit(str(fault)) from None


def _resolve_topics(
    inputs: Inputs, options: Namespace, default: Sequence[Topic] = (COVID,)
) -> Sequence[Topic]:
    if not options.topic:
        return default
    known = {topic.name: topic for topic in inputs.topics()}
    if unknown := set(options.topic) - set(known):
        raise SystemExit(
            f"Unknown topics {sorted(unknown)}; choose from {list(known)}."
        )
    return [known[name] for name in dict.fromkeys(options.topic)]


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.mode("errorifexists").parquet(options.output)
    else:
        rows.show(options.rows, truncate=60)


def run_cycle(inputs: Inputs, options: Namespace) -> None:
    """Run every stage once, from ingest to expiry, and show what the store then holds."""
    store = worker.run_cycle(
        inputs,
        options.store,
        options.as_of,
        _resolve_topics(inputs, options),
        options.horizon,
    )
    worker.summary(store, options.as_of).show()


def run_timetable(inputs: Inputs, options: Namespace) -> None:
    """Make the trend runs that were due since a time, each followed by a refresh of the leaderboards."""
    topics = _resolve_topics(inputs, options, inputs.topics())
    timetable.run_schedule(inputs, options.store, options.since, options.as_of, topics)


def run_ingest(inputs: Inputs, options: Namespace) -> None:
    """Load the new files of messages and writes into the raw tier and quarantine invalid messages."""
    store = _open_store(inputs, options)
    for table, take_in in worker.INTAKES.values():
        if inputs.has(table):
            take_in(store, inputs.path(table))
    if options.repair:
        tiers.roll_up_incremental(store)


def run_rollup(inputs: Inputs, options: Namespace) -> None:
    """Roll up all windows that closed since the last rollup, and redo the last two of each tier."""
    store = _open_store(inputs, options)
    tiers.catch_up(store, options.as_of)
    tiers.run_scheduled_rollup(store, options.as_of)


def run_kpis(inputs: Inputs, options: Namespace) -> None:
    """Add the ten global figures to the KPI table."""
    store = _open_store(inputs, options)
    publish.publish_kpis(
        store, store.lookback(options.as_of, _resolve_horizons(store, options))
    )


def run_trends(inputs: Inputs, options: Namespace) -> None:
    """Publish trends to the snapshot and the history and refresh the topic table, in any database as well."""
    store = _open_store(inputs, options)
    topics = _resolve_topics(inputs, options)
    lookback = store.lookback(
        options.as_of, _resolve_horizons(store, options)
    ).materialized()
    publish.publish_trends(store, lookback, inputs.database)
    publish.publish_topics(store, inputs, topics)


def run_correct(inputs: Inputs, options: Namespace) -> None:
    """Recompute the published trends that later writes have affected, and refresh the topic table."""
    store = _open_store(inputs, options)
    topics = _resolve_topics(inputs, options)
    corrections.correct_trends(store, options.as_of, inputs.database, options.horizon)
    publish.publish_topics(store, inputs, topics)


def run_catalogue(inputs: Inputs, options: Namespace) -> None:
    """Take in a folder with new publications, terms or mentions, refresh the leaderboards and show what changed."""
    store = _open_store(inputs, options)
    delivery = Inputs(inputs.spark, options.delivery.rstrip("/"))
    tables = (
        delivery[name] if delivery.has(name) else None
        for name in ("publications", *worker.MENTIONS)
    )
    catalogue.ingest_catalogue_batch(store, delivery.folder, *tables)
    _write_or_show(
        catalogue.refresh_leaderboards(store, inputs.topics()).filter(
            "change != 'same'"
        ),
        options,
    )


def run_digest(inputs: Inputs, options: Namespace) -> None:
    """Put each topic's digest of the day into the outbox, if it is publishable, and show it."""
    drafts = publish.enqueue_daily_digest(
        _open_store(inputs, options),
        inputs,
        options.as_of,
        _resolve_topics(inputs, options),
    )
    drafts.show(truncate=False, vertical=True)


def run_expire(inputs: Inputs, options: Namespace) -> None:
    """Expire the tier rows and KPI runs that are past their retention."""
    tiers.expire(_open_store(inputs, options), options.as_of)


def run_compact(inputs: Inputs, options: Namespace) -> None:
    """Rewrite every partition that has replaced or expired rows, which leaves its old folders obsolete."""
    store = _open_store(inputs, options)
    for spec in TABLES.values():
        compaction.compact_table(store[spec], thorough=True)


def run_obsolete(inputs: Inputs, options: Namespace) -> None:
    """List the folders that no table reads any more, and log how much they take up."""
    store = _open_store(inputs, options)
    for spec in TABLES.values():
        for folder in store[spec].obsolete_folders():
            print(folder)
    logging.getLogger(__name__).info(
        "%d bytes are in use and %d are obsolete.", *compaction.get_storage_usage(store)
    )


def run_stream(inputs: Inputs, options: Namespace) -> None:
    """Run the worker continuously on a folder of message files or on a Kafka topic."""
    if options.kafka:
        source = read_kafka_stream(
            inputs.spark, options.kafka, options.source, options.batch_messages
        )
    else:
        source = read_parquet_stream(
            inputs.spark, options.source, "discussion_messages", options.batch_bytes
        )
    job = refresh.update_everything
    refresh.start_worker(
        inputs, source, options.store, options.restart, options.interval, job
    ).awaitTermination()


def run_show(inputs: Inputs, options: Namespace) -> None:
    """Show or export one of the store's tables."""
    _write_or_show(_open_store(inputs, options)[TABLES[options.table]].read(), options)


def run_query(inputs: Inputs, options: Namespace) -> None:
    """Show or export the result of a ready-made query."""
    _write_or_show(
        discover_queries()[options.name](inputs.spark, inputs.folder), options
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="groundswell",
        description="Find what is trending in scored discussion events.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    now = floor_time(datetime.now(UTC), 1)

    def add(run: Command, stored: bool = True, timed: bool = False) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.removeprefix("run_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument(
            "--inputs", required=True, help="folder with the input tables"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if stored:
            command.add_argument("--store", required=True, help="folder of the store")
        if timed:
            command.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=now,
                help="ISO 8601; default: now",
            )
        return command

    timed_runs = run_cycle, run_timetable, run_kpis, run_trends, run_correct, run_digest
    cycle, due, kpis, trends, correct, digest = (
        add(run, timed=True) for run in timed_runs
    )
    for command in (cycle, trends, correct, digest):
        command.add_argument(
            "--topic", action="append", default=[], help=f"default: {COVID.name}"
        )
    due.add_argument("--topic", action="append", default=[], help="default: all")
    due.add_argument(
        "--since", type=datetime.fromisoformat, required=True, help="ISO 8601"
    )
    for run in (run_rollup, run_expire):
        add(run, timed=True)
    for command in (cycle, kpis, trends, correct):
        command.add_argument(
            "--horizon", action="append", default=[], help="default: all"
        )
    add(run_ingest).add_argument(
        "--repair",
        action="store_true",
        help="also revise the windows above the new points",
    )
    add(run_compact)
    add(run_obsolete)

    stream = add(run_stream)
    stream.add_argument(
        "source",
        help="folder that receives Parquet files of messages, or a topic with --kafka",
    )
    stream.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    stream.add_argument(
        "--restart",
        required=True,
        help="folder in which Spark records the stream's progress",
    )
    stream.add_argument(
        "--interval",
        type=int,
        metavar="SECONDS",
        help="default: stop once all that arrived is done",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="the most per batch from a folder",
    )
    stream.add_argument(
        "--batch-messages",
        type=int,
        default=MAX_BATCH_MESSAGES,
        help="the most per batch from Kafka",
    )

    delivery = add(run_catalogue)
    show = add(run_show)
    query = add(run_query, stored=False)
    delivery.add_argument("delivery", help="folder with the delivered tables")
    show.add_argument("table", choices=TABLES)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    for command in (delivery, show, query):
        command.add_argument(
            "--output", help="a new folder to write all rows to, as Parquet"
        )
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show without --output",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("groundswell").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in options.conf))
    url = spark.conf.get(URL_SETTING, None)
    options.run(
        Inputs(spark, options.inputs, Database(spark, url) if url else None), options
    )
