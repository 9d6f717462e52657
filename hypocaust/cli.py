"""The command line: one command per job, for a scheduler or an operator to call.

This is the only place that reads the clock. A job that takes `--now` logs the time it used; given
the same time again, it goes on where it stopped.
"""

import inspect
import json
import logging
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from hypocaust.jobs import learning, loading, scoring, upkeep
from hypocaust.operators.kmeans import DEFAULT_NUM_CLUSTERS, MAX_ITERATIONS
from hypocaust.operators.queue import CLAIM_TIMEOUT
from hypocaust.plans import all_plans
from hypocaust.session import build_session
from hypocaust.sources import schemas
from hypocaust.sources.cells import CELL_FORMATS
from hypocaust.sources.landing import read_landing_stream, read_weather_files
from hypocaust.sources.warehouse import Warehouse
from hypocaust.streaming import STREAM_JOBS, OutsideTemperatures
from hypocaust.streaming.replay import DEFAULT_NUM_BATCHES, replay

_LOG = logging.getLogger(__name__)

_TABLES = {table.name: table for table in schemas.RAW_TABLES}
_STREAM_JOBS = {job.name: job for job in STREAM_JOBS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that `argv` names, by default that of this process."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "now" in arguments:
        _LOG.info("running with --now %d", arguments.now)
    spark = SparkSession.getActiveSession() or build_session()
    arguments.run(
        Warehouse(spark, arguments.warehouse, dict(arguments.table)), arguments
    )


def poll(warehouse: Warehouse, arguments: Namespace) -> None:
    """Claim the queue entries that are due, and hand on their keys."""
    _write_or_show(scoring.poll_queue(warehouse, arguments.now), arguments)


def score(warehouse: Warehouse, arguments: Namespace) -> None:
    """Score all open runs, or the given ones, and store the scores."""
    keys = None
    if arguments.key:
        keys = warehouse.spark.createDataFrame(
            [(key,) for key in arguments.key], "rowkey STRING"
        )
    elif arguments.keys_from:
        keys = warehouse.spark.read.schema("rowkey STRING").parquet(arguments.keys_from)
    # Other keys at the same time are another job, not a repeat of this one.
    request = crc32(repr((arguments.key, arguments.keys_from)).encode())
    _write_or_show(
        scoring.score_and_store(warehouse, f"{arguments.now}-{request}", keys),
        arguments,
    )


def hourly(warehouse: Warehouse, arguments: Namespace) -> None:
    """Claim and score the runs that are due, and take them off the queue."""
    _show_counts(scoring.run_hourly_cycle(warehouse, arguments.now), "outcome")


def export_cycle(warehouse: Warehouse, arguments: Namespace) -> None:
    """Run an hourly cycle unless it is done, and export its writes for the key-value store."""
    _show_counts(
        scoring.export_cycle(warehouse, arguments.now, arguments.writes), "store", "op"
    )


def recover(warehouse: Warehouse, arguments: Namespace) -> None:
    """Finish or release the queue entries that a stopped cycle left running."""
    _show_counts(
        scoring.recover_claims(warehouse, arguments.now, arguments.timeout), "action"
    )


def rebuild_queue(warehouse: Warehouse, arguments: Namespace) -> None:
    """Make the queue list exactly the open runs."""
    _show_counts(scoring.rebuild_queue(warehouse), "action")


def refresh(warehouse: Warehouse, arguments: Namespace) -> None:
    """Pick the best scenario per temperature group and publish a new catalogue version."""
    if arguments.groups == "preset":
        centres = warehouse.read(schemas.PRESET_CENTRES)
        version = learning.refresh_from_centres(warehouse, arguments.now, centres)
    else:
        job = (
            learning.refresh_per_hub
            if arguments.groups == "hub"
            else learning.refresh_for_fleet
        )
        version = job(
            warehouse, arguments.now, arguments.clusters, arguments.max_iterations
        )
    _show_counts(version, "is_winner")


def daily(warehouse: Warehouse, arguments: Namespace) -> None:
    """Score the due runs, refit each hub's temperature groups and publish."""
    outcomes, version = learning.run_daily_cycle(warehouse, arguments.now)
    _show_counts(outcomes, "outcome")
    _show_counts(version, "is_winner")


def roll_back(warehouse: Warehouse, arguments: Namespace) -> None:
    """Publish an earlier version again for the hubs whose scores got worse under the newest."""
    newest = learning.roll_back(warehouse, arguments.now)
    _show_counts(
        newest.selectExpr("source_key IS NOT NULL AS rolled_back"), "rolled_back"
    )


def save_model(warehouse: Warehouse, arguments: Namespace) -> None:
    """Learn the fleet's groups and each hub's winners into a new model folder."""
    runs = warehouse.scored_runs()
    learning.save_model(
        runs, arguments.model, arguments.clusters, arguments.max_iterations
    )


def apply_model(warehouse: Warehouse, arguments: Namespace) -> None:
    """Recommend a scenario for each open run from a stored model."""
    _write_or_show(
        learning.apply_model(warehouse.open_runs(), arguments.model), arguments
    )


def weather(warehouse: Warehouse, arguments: Namespace) -> None:
    """Merge landed weather documents into the outside temperatures."""
    if arguments.answers:
        documents = read_weather_files(warehouse.spark, arguments.answers)
    else:
        documents = warehouse.read(schemas.WEATHER_DOCS)
    _show_counts(loading.ingest_weather(warehouse, documents), "origin")


def follow_weather(warehouse: Warehouse, arguments: Namespace) -> None:
    """Stream the weather answers that land in a folder into the outside temperatures."""
    answers = read_weather_files(warehouse.spark, arguments.answers, streaming=True)
    OutsideTemperatures(warehouse).start(
        answers, every=arguments.every
    ).awaitTermination()


def load_readings(warehouse: Warehouse, arguments: Namespace) -> None:
    """Add the uploads since the last load to the typed readings table."""
    if arguments.all:
        loading.load_readings(warehouse)
    else:
        loading.load_increment(warehouse, arguments.through)


def archive_readings(warehouse: Warehouse, arguments: Namespace) -> None:
    """Archive the old readings that no open or queued run needs."""
    counts = upkeep.archive_readings(warehouse, arguments.now, arguments.keep_seconds)
    counts.groupBy().sum().show()


def load_runs(warehouse: Warehouse, arguments: Namespace) -> None:
    """Write the typed runs table."""
    _show_counts(loading.load_runs(warehouse), "stage")


def validate(warehouse: Warehouse, arguments: Namespace) -> None:
    """List the keys and cells of the raw stores that cannot be decoded."""
    _show_counts(loading.validate_stores(warehouse), "store", "reason")


def merge_changes(warehouse: Warehouse, arguments: Namespace) -> None:
    """Apply a piece of the change log to the runs and the queue."""
    changes = warehouse.read(schemas.CELL_CHANGES)
    for store in schemas.LOGGED_CELLS:
        _show_counts(upkeep.merge_changes(warehouse, store, changes), "deleted")


def compact_catalog(warehouse: Warehouse, arguments: Namespace) -> None:
    """Archive the catalogue rows that nothing needs any more."""
    _show_counts(upkeep.compact_catalog(warehouse), "action")


def export_catalog(warehouse: Warehouse, arguments: Namespace) -> None:
    """Write each hub's newest catalogue version as cells for the key-value store."""
    upkeep.export_catalog(warehouse, arguments.cells, arguments.format)


def import_cells(warehouse: Warehouse, arguments: Namespace) -> None:
    """Put a dump of the key-value store's cells into the catalogue or the queue."""
    reader = warehouse.spark.read.schema(schemas.CATALOG_CELLS.schema).format(
        arguments.format
    )
    upkeep.import_cells(
        warehouse, _TABLES[arguments.into], reader.load(arguments.cells)
    )


def stream(warehouse: Warehouse, arguments: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    job = _STREAM_JOBS[arguments.job](warehouse)
    landing = arguments.landing
    limit = arguments.files_per_batch
    streams = (
        read_landing_stream(
            warehouse.spark, table, f"{landing}/{table.name}", arguments.format, limit
        )
        for table in job.sources
    )
    job.start(*streams, every=arguments.every).awaitTermination()


def backfill(warehouse: Warehouse, arguments: Namespace) -> None:
    """Fill a new streaming job's tables from the stored rows; `stream` can go on from there."""
    replay(_STREAM_JOBS[arguments.job](warehouse), arguments.batches)


def report(warehouse: Warehouse, arguments: Namespace) -> None:
    """Run one of the ready-made queries. The warehouse is not changed."""
    options = {name: json.loads(value) for name, value in arguments.set}
    _write_or_show(
        all_plans()[arguments.query](warehouse.spark, warehouse.folder, **options),
        arguments,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hypocaust", description="Jobs for a fleet of heating hubs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[Warehouse, Namespace], None], *shared: ArgumentParser):
        name = run.__name__.replace("_", "-")
        about = inspect.getdoc(run)
        options = commands.add_parser(
            name, help=about, description=about, parents=shared
        )
        options.add_argument("warehouse", help="the folder that holds the tables")
        options.set_defaults(run=run, table=[])
        return options

    tables, timed, fitted, output, cells = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    tables.add_argument(
        "--table",
        action="append",
        type=_table_path,
        metavar="NAME=PATH",
        help="take a table's export from another place",
    )
    timed.add_argument(
        "--now", type=int, default=int(time.time()), help="seconds since 1970"
    )
    fitted.add_argument("--clusters", type=int, default=DEFAULT_NUM_CLUSTERS)
    fitted.add_argument("--max-iterations", type=int, default=MAX_ITERATIONS)
    output.add_argument(
        "--output", help="a new folder for all rows; else the first are shown"
    )
    output.add_argument("--format", default="parquet")
    cells.add_argument("--cells", required=True, help="the folder of the cell files")
    cells.add_argument("--format", choices=CELL_FORMATS, default="parquet")

    for run in (rebuild_queue, load_runs, validate, merge_changes, compact_catalog):
        command(run, tables)
    for run in (hourly, daily, roll_back):
        command(run, tables, timed)
    command(poll, tables, timed, output)
    keys = command(score, tables, timed, output).add_mutually_exclusive_group()
    keys.add_argument(
        "--key", action="append", help="a run to score, scored before or not"
    )
    keys.add_argument(
        "--keys-from", help="a Parquet folder of run keys, as `poll` writes it"
    )
    command(recover, tables, timed).add_argument(
        "--timeout", type=int, default=CLAIM_TIMEOUT
    )
    command(refresh, tables, timed, fitted).add_argument(
        "--groups",
        choices=("hub", "fleet", "preset"),
        default="hub",
        help="whose groups to use",
    )
    command(save_model, tables, fitted).add_argument("--model", required=True)
    command(apply_model, tables, output).add_argument("--model", required=True)
    command(weather, tables).add_argument(
        "--answers", help="JSON files in location_id=<place>/"
    )
    options = command(follow_weather, tables)
    options.add_argument(
        "--answers", required=True, help="JSON files in location_id=<place>/"
    )
    options.add_argument(
        "--every", help="keep running, with a batch every '5 minutes', say"
    )
    extent = command(load_readings, tables).add_mutually_exclusive_group()
    extent.add_argument(
        "--through", type=date.fromisoformat, help="stop after this upload date"
    )
    extent.add_argument(
        "--all", action="store_true", help="look through the whole export again"
    )
    command(archive_readings, tables, timed).add_argument(
        "--keep-seconds",
        type=int,
        default=upkeep.RETENTION_SECONDS,
        help="how far back all readings stay",
    )
    command(export_cycle, tables, timed).add_argument(
        "--writes", required=True, help="a folder"
    )
    command(export_catalog, tables, cells)
    stores = [store.name for store in upkeep.IMPORTABLE_TABLES]
    command(import_cells, tables, cells).add_argument(
        "--into", choices=stores, required=True
    )

    options = command(stream, tables)
    options.add_argument("job", choices=_STREAM_JOBS)
    options.add_argument(
        "--landing", required=True, help="has a subfolder per source table"
    )
    options.add_argument("--format", default="parquet")
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--every", help="keep running, with a batch every '5 minutes', say"
    )

    options = command(backfill, tables)
    options.add_argument("job", choices=_STREAM_JOBS)
    options.add_argument("--batches", type=int, default=DEFAULT_NUM_BATCHES)

    options = command(report, output)
    options.add_argument(
        "query", choices=all_plans(), metavar="query", help="one of %(choices)s"
    )
    options.add_argument(
        "--set", action="append", default=[], type=_pair, metavar="OPTION=JSON"
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected a name, '=' and a value, not {text!r}")
    return name, value


def _table_path(text: str) -> tuple[str, str]:
    name, path = _pair(text)
    if name not in _TABLES:
        raise ArgumentTypeError(f"{name} is not one of {', '.join(_TABLES)}")
    return name, path


def _write_or_show(rows: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        rows.write.format(arguments.format).option("header", True).save(
            arguments.output
        )
    else:
        rows.show(truncate=False)


def _show_counts(rows: DataFrame, *by: str) -> None:
    rows.groupBy(*by).count().orderBy(*by).show(truncate=False)
