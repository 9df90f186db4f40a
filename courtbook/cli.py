"""Command-line interface. Run with `python -m courtbook <command>` or through spark-submit."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from courtbook.definitions import all_queries
from courtbook.league import CURRENT_SEASON
from courtbook.plans import batch, compaction, export, incremental, mirror, upkeep
from courtbook.plans.daily import DailyRun
from courtbook.plans.scrape import publish_pages
from courtbook.plans.setup import set_up_warehouse
from courtbook.quality.gate import enforce_gate
from courtbook.reports.endpoints import ENDPOINTS, ask
from courtbook.reports.views import run_sql
from courtbook.schemas.tables import (
    DIM_TEAM,
    FACT_GAME,
    SITE_PAGES,
    TRACKED_TEAMS,
    TableSpec,
)
from courtbook.session import build_session
from courtbook.sources.broker import broker_at
from courtbook.sources.database import Database
from courtbook.sources.raw_zone import BULK_COMPRESSION, RawZone
from courtbook.sources.store import Store
from courtbook.sources.warehouse import Warehouse, open_tables
from courtbook.streaming import backlog, decoding, games, lag, landing, standings
from courtbook.streaming.sinks import DEFAULT_INTERVAL_SECONDS

Arguments = argparse.Namespace


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _read_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    reader = spark.read.schema(spec.schema)
    return (
        reader.csv(path, header=True) if path.endswith(".csv") else reader.parquet(path)
    )


def _get_compacted_store(spark: SparkSession, args: Arguments) -> Store | None:
    return Store(spark, args.compacted) if args.compacted else None


def _setup(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse's tables, add the season and upsert the tracked teams."""
    teams = _read_table(spark, TRACKED_TEAMS, args.teams)
    set_up_warehouse(Warehouse(spark, args.warehouse), teams, args.season)


def _scrape(spark: SparkSession, args: Arguments) -> None:
    """Parse fetched pages and publish their messages."""
    print(publish_pages(_read_table(spark, SITE_PAGES, args.pages), args.broker))


def _land(spark: SparkSession, args: Arguments) -> None:
    """Stream the broker's messages into the raw zone."""
    messages = args.broker.subscribe(spark)
    raw_zone = RawZone(spark, args.raw, args.compression)
    interval = None if args.drain else args.interval
    landing.start(messages, raw_zone, args.batch_size, interval).awaitTermination()


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Curate the whole raw zone and upsert the result into the warehouse."""
    raw_zone = RawZone(spark, args.raw)
    curated = Store(spark, args.curated)
    warehouse = Warehouse(spark, args.warehouse)
    compacted = _get_compacted_store(spark, args)
    return batch.run_batch(
        raw_zone, curated, warehouse, args.load_time, args.strict, compacted
    )


def _load_incremental(spark: SparkSession, args: Arguments) -> DataFrame:
    """Like load, but read only the dates that have new files, and load only the changed keys."""
    state = Store(spark, args.curated)
    incremental.catch_up(RawZone(spark, args.raw), state)
    incremental.load_changes(
        state, Warehouse(spark, args.warehouse), args.load_time, args.strict
    )
    return incremental.weekly_counts(state)


def _run_quality_gate(spark: SparkSession, args: Arguments) -> None:
    """Fail unless the season has team records."""
    enforce_gate(open_tables(spark, args.warehouse), args.season)


def _daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Scrape, land, load and gate. Give the same --load-time again to resume a stopped run."""
    return DailyRun(
        pages=_read_table(spark, SITE_PAGES, args.pages),
        broker=args.broker,
        zone=RawZone(spark, args.raw, args.compression),
        curated=Store(spark, args.curated),
        warehouse=Warehouse(spark, args.warehouse),
        load_time=args.load_time,
        season=args.season,
        strict=args.strict,
        compacted=_get_compacted_store(spark, args),
        database=Database.from_settings(spark) if args.serve else None,
    ).run()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Copy the raw zone's new days into a few compressed files."""
    compaction.compact(RawZone(spark, args.raw), Store(spark, args.output))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the answer to every request as JSON, and print the folder."""
    print(
        export.export_answers(
            open_tables(spark, args.warehouse), Store(spark, args.output)
        )
    )


def _organize(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the warehouse for cheap lookups, and print the folders that can now be expired."""
    print(*upkeep.organize(Warehouse(spark, args.warehouse), args.file_bytes), sep="\n")


def _mirror(spark: SparkSession, args: Arguments) -> DataFrame:
    """Set up the database that spark.courtbook.database.url names, and send it what changed."""
    database = Database.from_settings(spark)
    serving_log = Store(spark, f"{args.warehouse}/{mirror.SERVING_LOG}")
    mirror.mirror_tables(open_tables(spark, args.warehouse), database, serving_log)
    if args.gate:
        enforce_gate(database, args.season)
    return mirror.count_objects(database, serving_log)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the broker; games and standings also read the warehouse."""
    store = Store(spark, args.output)
    tables = open_tables(spark, args.warehouse)
    messages = args.broker.subscribe(spark)
    interval = None if args.drain else args.interval
    stream_factories = {
        "decoded": lambda: decoding.start(messages, args.output, interval),
        "games": lambda: games.start(messages, store, tables.read(FACT_GAME), interval),
        "standings": lambda: standings.start(
            messages, store, tables.read(DIM_TEAM), interval
        ),
        "lag": lambda: lag.start(messages, store, interval),
        "backlog": lambda: backlog.start(messages, store, interval),
    }
    stream_factories[args.table]().awaitTermination()


def _run_request(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer one request, such as: ask leaders gender=WBB season=2025-26 stat=blocks limit=5."""
    parameters = {
        name: int(text) if name == "limit" else text for name, text in args.parameters
    }
    return ask(open_tables(spark, args.warehouse), args.endpoint, **parameters)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over the warehouse, with each :name bound to a name=value parameter."""
    return run_sql(
        open_tables(spark, args.warehouse), args.statement, dict(args.parameters)
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a folder of tables."""
    return all_queries()[args.query](spark, args.tables)


def _argument_specs() -> dict[str, dict]:
    """Return the `add_argument` options for every CLI argument, keyed by name."""
    now = datetime.now(UTC)
    return {
        "--pages": {"required": True, "help": "Parquet table of fetched pages"},
        "--teams": {"required": True, "help": "Parquet or CSV list of tracked teams"},
        "--broker": {
            "required": True,
            "type": broker_at,
            "help": "kafka://host:port or a folder",
        },
        "--raw": {"required": True, "help": "folder of the raw zone"},
        "--curated": {"required": True, "help": "folder of the curated snapshots"},
        "--warehouse": {"required": True, "help": "folder of the warehouse"},
        "--tables": {
            "required": True,
            "help": "folder of <table>.parquet, or a warehouse",
        },
        "--output": {"required": True, "help": "folder to write to"},
        "--compacted": {
            "help": "folder written by compact, to read finished dates from"
        },
        "--serve": {
            "action": "store_true",
            "help": "then mirror to the database and gate on it",
        },
        "--gate": {
            "action": "store_true",
            "help": "fail unless the database has the season",
        },
        "--file-bytes": {
            "type": int,
            "default": upkeep.DEFAULT_FILE_BYTES,
            "help": "per file",
        },
        "--season": {"default": CURRENT_SEASON, "help": "default: %(default)s"},
        "--load-time": {
            "type": _parse_timestamp,
            "default": now,
            "help": "ISO time; default: now",
        },
        "--compression": {
            "default": "none",
            "help": "codec for new raw files, such as gzip",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail rather than quarantine bad rows",
        },
        "--drain": {"action": "store_true", "help": "work off the backlog, then end"},
        "--batch-size": {
            "type": int,
            "default": landing.DEFAULT_BATCH_SIZE,
            "help": "lines per file",
        },
        "--interval": {
            "type": int,
            "default": DEFAULT_INTERVAL_SECONDS,
            "help": "seconds per batch",
        },
        "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
        "--save": {"help": "new folder to write the whole result to, as Parquet"},
        "table": {"choices": ["decoded", "games", "standings", "lag", "backlog"]},
        "endpoint": {"choices": list(ENDPOINTS)},
        "query": {
            "choices": list(all_queries()),
            "metavar": "query",
            "help": "%(choices)s",
        },
        "statement": {},
        "parameters": {"nargs": "*", "type": _parse_key_value, "metavar": "name=value"},
    }


_LOAD_OPTIONS = ("--raw", "--curated", "--warehouse", "--load-time", "--strict")
_SCRAPE_OPTIONS = ("--pages", "--broker", "--compression")
_TRIGGER_OPTIONS = ("--interval", "--drain")
_OUTPUT_OPTIONS = ("--rows", "--save")

# Maps each command to its handler and argument names.
_COMMANDS = {
    "setup": (_setup, ("--warehouse", "--teams", "--season")),
    "scrape": (_scrape, ("--pages", "--broker")),
    "land": (
        _land,
        ("--broker", "--raw", "--compression", "--batch-size", *_TRIGGER_OPTIONS),
    ),
    "load": (_load, (*_LOAD_OPTIONS, "--compacted", *_OUTPUT_OPTIONS)),
    "catch-up": (_load_incremental, (*_LOAD_OPTIONS, *_OUTPUT_OPTIONS)),
    "gate": (_run_quality_gate, ("--warehouse", "--season")),
    "daily": (
        _daily,
        (
            *_SCRAPE_OPTIONS,
            *_LOAD_OPTIONS,
            "--compacted",
            "--season",
            "--serve",
            *_OUTPUT_OPTIONS,
        ),
    ),
    "compact": (_compact, ("--raw", "--output")),
    "export": (_export, ("--warehouse", "--output")),
    "organize": (_organize, ("--warehouse", "--file-bytes")),
    "mirror": (_mirror, ("--warehouse", "--gate", "--season", *_OUTPUT_OPTIONS)),
    "stream": (
        _stream,
        ("table", "--broker", "--warehouse", "--output", *_TRIGGER_OPTIONS),
    ),
    "ask": (_run_request, ("endpoint", "parameters", "--warehouse", *_OUTPUT_OPTIONS)),
    "sql": (_sql, ("statement", "parameters", "--warehouse", *_OUTPUT_OPTIONS)),
    "query": (_query, ("query", "--tables", *_OUTPUT_OPTIONS)),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    parser = argparse.ArgumentParser(
        prog="courtbook", description="Basketball league data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    specs = _argument_specs()
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **specs[argument])
    subparsers.choices["daily"].set_defaults(compression=BULK_COMPRESSION)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command, and print or save its result if it has one."""
    result = args.action(spark, args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(f"courtbook {args.command}") as spark:
        run(spark, args)
