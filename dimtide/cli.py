"""Maintain the customer dimension as slowly changing dimension (SCD) types 1 to 4.

An interrupted job leaves all tables unchanged, and a failed job exits with a non-zero status.
"""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide import customer
from dimtide.customer import DIMENSION_TABLE, FLOWS, HISTORY_TABLE, STAGING_TABLE
from dimtide.functions.csv import CsvFormat
from dimtide.jobs import tables
from dimtide.jobs.flows import set_suspended, get_task_status
from dimtide.jobs.histories import StoredHistory
from dimtide.jobs.loading import Loader
from dimtide.jobs.runs import Run, read_run_log, utc_now
from dimtide.model import CUSTOMER
from dimtide.queries.catalog import QUERIES
from dimtide.queries.inputs import EDITS, PURCHASES, SCHEMAS
from dimtide.reports.runs import summarize_task_health
from dimtide.session import build_session
from dimtide.sources.archive import restore_files
from dimtide.sources.landing import LandingFolder
from dimtide.sources.warehouse import Warehouse
from dimtide.streaming.edits import start_history_stream
from dimtide.streaming.ingest import ingest_files, get_ingest_totals
from dimtide.streaming.loads import merge_load_stream
from dimtide.streaming.service import TaskService
from dimtide.streaming.totals import start_daily_revenue_stream, start_edit_rates_stream

_ARGUMENTS = {
    "warehouse": {"help": "root folder of the tables"},
    "landing": {"help": "folder in which the CSV files land"},
    "source": {"help": "Parquet file or folder with the input"},
    "data_dir": {"help": "folder with one <table>.parquet per table"},
    "table": {"help": "name of a table in the warehouse"},
    "statement": {"help": "a Spark SQL query"},
    "task": {
        "choices": sorted({task.name for flow in FLOWS.values() for task in flow.tasks})
    },
    "flow": {"choices": FLOWS},
    "loads_flow": {"choices": ["scd1-loads", "scd2-loads", "scd3-loads", "scd4-loads"]},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "--then": {
        "choices": FLOWS,
        "help": "flow to run after each load; lines then need an id",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--retain": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
        "help": "remove what this process wrote once no table has held it for so long",
    },
    "--at": {"type": datetime.fromisoformat, "help": "run time in UTC (default: now)"},
    "--quoted": {
        "action": "store_true",
        "help": "fields may be enclosed in double quotes",
    },
    "--out": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
}

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = arguments
        return command

    return register


def _get_landing_folder(args: Namespace) -> LandingFolder:
    return LandingFolder(args.landing, customer.FILE_PATTERN)


def _build_loader(args: Namespace, *, require_key: bool) -> Loader:
    csv_format = CsvFormat(quoting=args.quoted)
    return replace(customer.LOADER, csv_format=csv_format, require_key=require_key)


def _history(spark: SparkSession, args: Namespace) -> StoredHistory:
    return StoredHistory(Warehouse(spark, args.warehouse), HISTORY_TABLE, CUSTOMER)


def _print_runs(*runs: Run) -> None:
    for result in runs:
        print(f"{result.task_name}: {result.run_state} {result.message}")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(40, truncate=60)


@_register_command("warehouse", "table", "source")
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Register existing Parquet data as a table. The source files are never copied or modified."""
    with Warehouse(spark, args.warehouse).transaction() as transaction:
        transaction.adopt(
            args.table, spark.read.parquet(args.source).schema, args.source
        )


@_register_command("warehouse", "flow")
def setup(spark: SparkSession, args: Namespace) -> None:
    """Create a flow's missing tables and start retaining input for its tasks."""
    FLOWS[args.flow].install(Warehouse(spark, args.warehouse))


@_register_command("warehouse", "flow", "--at")
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a flow once on its pending input. Use this command from a scheduler."""
    _print_runs(*FLOWS[args.flow].run(Warehouse(spark, args.warehouse), args.at))


@_register_command("warehouse", "landing", "--then", "--every", "--retain", "--quoted")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load each newly landed file into staging once, and quarantine invalid lines."""
    warehouse = Warehouse(spark, args.warehouse, args.retain)
    flow = FLOWS.get(args.then)
    loader = _build_loader(args, require_key=flow is not None)
    stream = ingest_files(
        warehouse, _get_landing_folder(args), loader, then=flow, interval=args.every
    )
    stream.awaitTermination()
    print(json.dumps(get_ingest_totals(warehouse, loader)))


@_register_command("warehouse", "landing", "--quoted", "--at")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load whole files into staging in one batch, skipping any file with an invalid line."""
    warehouse = Warehouse(spark, args.warehouse)
    loader = _build_loader(args, require_key=False)
    _print_runs(loader.copy_clean_files(warehouse, _get_landing_folder(args), args.at))


@_register_command("warehouse", "landing", "flow", "--every", "--retain", "--quoted")
def serve(spark: SparkSession, args: Namespace) -> None:
    """Load files as they land and run a flow periodically (default: every minute) until stopped."""
    warehouse = Warehouse(spark, args.warehouse, args.retain)
    loader = _build_loader(args, require_key=True)
    service = TaskService(
        warehouse, _get_landing_folder(args), loader, FLOWS[args.flow]
    )
    service.start(args.every or "1 minute")
    try:
        service.wait()
    except KeyboardInterrupt:
        print("stopping; the next start goes on from here")
    finally:
        service.stop()


@_register_command("warehouse", "task")
def suspend(spark: SparkSession, args: Namespace) -> None:
    """Suspend a task in all flows. Its pending input is retained."""
    set_suspended(Warehouse(spark, args.warehouse), args.task, True)


@_register_command("warehouse", "task")
def resume(spark: SparkSession, args: Namespace) -> None:
    """Resume a suspended task."""
    set_suspended(Warehouse(spark, args.warehouse), args.task, False)


@_register_command("warehouse", "flow")
def skip(spark: SparkSession, args: Namespace) -> None:
    """Advance a flow's tasks past their pending input without processing it."""
    for task in FLOWS[args.flow].tasks:
        task.skip_pending(Warehouse(spark, args.warehouse))


@_register_command("warehouse", "source", "loads_flow", "--every", "--retain")
def stream_loads(spark: SparkSession, args: Namespace) -> None:
    """Merge staging loads as they arrive in a Parquet folder."""
    loads = spark.readStream.schema(SCHEMAS[STAGING_TABLE]).parquet(args.source)
    warehouse = Warehouse(spark, args.warehouse, args.retain)
    flow = FLOWS[args.loads_flow]
    merge_load_stream(
        loads, warehouse, *flow.tasks, interval=args.every
    ).awaitTermination()


@_register_command("warehouse", "source", "table", "--every", "--retain")
def stream_edits(spark: SparkSession, args: Namespace) -> None:
    """Maintain a new type 2 history from edits that may be late, duplicated or out of order."""
    edits = spark.readStream.schema(SCHEMAS[EDITS]).parquet(args.source)
    warehouse = Warehouse(spark, args.warehouse, args.retain)
    start_history_stream(
        edits, warehouse, args.table, CUSTOMER, interval=args.every
    ).awaitTermination()


@_register_command("warehouse", "source", "table", "--every", "--retain")
def stream_edit_rates(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of all edits and of edits that arrived over a minute late."""
    edits = spark.readStream.schema(SCHEMAS[EDITS]).parquet(args.source)
    warehouse = Warehouse(spark, args.warehouse, args.retain)
    start_edit_rates_stream(
        edits, warehouse, args.table, interval=args.every
    ).awaitTermination()


@_register_command("warehouse", "source", "table", "--every", "--retain")
def stream_revenue(spark: SparkSession, args: Namespace) -> None:
    """Aggregate daily revenue by the customer's country at the time of purchase."""
    purchases = spark.readStream.schema(SCHEMAS[PURCHASES]).parquet(args.source)
    warehouse = Warehouse(spark, args.warehouse, args.retain)
    start_daily_revenue_stream(
        purchases,
        HISTORY_TABLE,
        warehouse,
        args.table,
        CUSTOMER,
        ["country"],
        interval=args.every,
    ).awaitTermination()


@_register_command("warehouse", "--at")
def seed_history(spark: SparkSession, args: Namespace) -> None:
    """Add an initial version for each customer who predates change data capture."""
    history = _history(spark, args)
    _print_runs(history.seed(history.warehouse.read(DIMENSION_TABLE), args.at))


@_register_command("warehouse", "--at")
def repair_history(spark: SparkSession, args: Namespace) -> None:
    """Remove overlaps and extra current versions, quarantining the dropped rows."""
    _print_runs(_history(spark, args).repair(args.at))


@_register_command("warehouse", "--at")
def compact_history(spark: SparkSession, args: Namespace) -> None:
    """Merge consecutive versions with identical attributes."""
    _print_runs(_history(spark, args).compact(args.at))


@_register_command("warehouse", "source", "--at")
def rebuild_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the history from an edit log, with one version per insert or update."""
    _print_runs(_history(spark, args).rebuild(spark.read.parquet(args.source), args.at))


@_register_command("warehouse", "source", "--at")
def splice_edits(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving and backdated edits into the history."""
    _print_runs(_history(spark, args).splice(spark.read.parquet(args.source), args.at))


@_register_command("warehouse", "source", "--at")
def apply_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Update the history from a full extract of the dimension."""
    _print_runs(
        _history(spark, args).apply_snapshot(spark.read.parquet(args.source), args.at)
    )


@_register_command("warehouse", "source", "--at")
def load_star(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema from the history and a table of purchases."""
    warehouse = Warehouse(spark, args.warehouse)
    purchases = spark.read.parquet(args.source)
    _print_runs(
        customer.STAR_SCHEMA.load(
            warehouse, purchases, warehouse.read(HISTORY_TABLE), args.at
        )
    )


@_register_command("warehouse", "source", "--at")
def keep_star(spark: SparkSession, args: Namespace) -> None:
    """Apply pending changes and new purchases to a star schema with stable surrogate keys."""
    warehouse = Warehouse(spark, args.warehouse)
    task = customer.MAINTAIN_STAR_SCHEMA
    task.start_from(warehouse, warehouse.read(HISTORY_TABLE))
    _print_runs(task.run(warehouse, args.at))
    _print_runs(task.add_facts(warehouse, spark.read.parquet(args.source), args.at))


@_register_command("warehouse")
def status(spark: SparkSession, args: Namespace) -> None:
    """Show ingest totals and each task's suspension status and backlog."""
    warehouse = Warehouse(spark, args.warehouse)
    totals = get_ingest_totals(warehouse, customer.LOADER)
    print(
        json.dumps(
            {"ingest": totals, "tasks": get_task_status(warehouse.snapshot())}, indent=2
        )
    )


@_register_command("warehouse", "--out")
def log(spark: SparkSession, args: Namespace) -> None:
    """Show the run log, newest first."""
    runs = read_run_log(Warehouse(spark, args.warehouse))
    _write_or_show(runs.orderBy(F.desc("completed_time")), args)


@_register_command("warehouse", "--out")
def health(spark: SparkSession, args: Namespace) -> None:
    """Summarize the run log per task: successes, failures, overruns and rows changed."""
    _write_or_show(
        summarize_task_health(
            read_run_log(Warehouse(spark, args.warehouse)), customer.INTERVAL
        ),
        args,
    )


@_register_command("warehouse", "table", "--out")
def show(spark: SparkSession, args: Namespace) -> None:
    """Show or export a table."""
    _write_or_show(Warehouse(spark, args.warehouse).read(args.table), args)


@_register_command("warehouse", "statement", "--at", "--out")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the tables, the pending change feed and its change sets by name."""
    customer.register_views(Warehouse(spark, args.warehouse), lambda: args.at)
    _write_or_show(spark.sql(args.statement), args)


@_register_command("warehouse", "table")
def truncate(spark: SparkSession, args: Namespace) -> None:
    """Remove all rows from a table, preserving its schema."""
    tables.truncate(Warehouse(spark, args.warehouse), [args.table])


@_register_command("warehouse", "table")
def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small data folders into evenly sized files."""
    tables.compact_table(Warehouse(spark, args.warehouse), args.table)


@_register_command("warehouse")
def unused(spark: SparkSession, args: Namespace) -> None:
    """List data folders that are no longer referenced by any table. Nothing is deleted."""
    for folder in tables.list_unreferenced_folders(Warehouse(spark, args.warehouse)):
        print(folder)


@_register_command("landing", "--out")
def files(spark: SparkSession, args: Namespace) -> None:
    """List the files in a landing folder and show which would be loaded."""
    _write_or_show(_get_landing_folder(args).list_files(spark), args)


@_register_command("source", "landing")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore files to a landing folder from an archive of their raw lines."""
    restore_files(spark.read.parquet(args.source), _get_landing_folder(args))


@_register_command()
def queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@_register_command("name", "data_dir", "--out")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a folder of tables without modifying them."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="dimtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(command=command, at=utc_now())
    args = parser.parse_args(argv)
    args.command(build_session(), args)
