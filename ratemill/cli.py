"""Run the jobs from a shell or a scheduler.

Tables are written as namespace.table. Wherever rows are only read, a path to Parquet files (any
text with a slash in it) may stand in for a table.
"""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ratemill import schemas
from ratemill.errors import RatemillError
from ratemill.jobs import changes, foundation, ingest, scoring, training
from ratemill.jobs.backfill import backfill
from ratemill.jobs.chain import run_chain
from ratemill.jobs.erasure import erase_loans
from ratemill.jobs.retraining import RetrainingPolicy, run_retraining
from ratemill.jobs.runs import DatedRun
from ratemill.jobs.sql_runner import run_sql
from ratemill.jobs.tables import DEFAULT_TABLES, RunTables
from ratemill.plans.catalog import named_queries
from ratemill.session import get_session
from ratemill.sources.deliveries import RawLoanFiles
from ratemill.sources.model_store import read_model
from ratemill.sources.warehouse import Warehouse, WriteMode
from ratemill.streaming.ingest import FileIngest
from ratemill.streaming.requests import Replies

log = logging.getLogger(__name__)

CommandHandler = Callable[[Warehouse, argparse.Namespace], DataFrame | None]

_DATE_OPTION = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_OPTION = {"action": "store_true", "default": False}
_POLICY_OPTIONS = {
    name.replace("_", "-"): {
        "type": type(value),
        "default": value,
        "help": "default: %(default)s",
    }
    for name, value in asdict(RetrainingPolicy()).items()
}
# Maps each table name override option to its `RunTables` field.
_RUN_TABLES = {
    "inputs": "inputs",
    "features": "features",
    "predictions": "predictions",
    "actuals": "actuals",
    "summary": "summary_history",
    "history": "performance_history",
}

# Option definitions shared by all commands. Options without a default are required.
_OPTIONS = {
    "folder": {"help": "folder of input files"},
    "table": {"help": "table to write"},
    "aside": {"help": "table for the rows that are set aside"},
    "sources": {"nargs": "+", "help": "tables to read"},
    "deliveries": {
        "nargs": "+",
        "metavar": "TABLE=FOLDER",
        "help": "each source's files",
    },
    "mode": {
        "type": WriteMode,
        "choices": list(WriteMode),
        "help": "what to do to existing rows",
    },
    "strict": _FLAG_OPTION
    | {"help": "also refuse files with records of the wrong width"},
    "compact": _FLAG_OPTION
    | {"help": "afterwards, rewrite the table without its replaced rows"},
    "sql": {"help": "a Spark SQL query"},
    "export": {"default": None, "help": "folder for a CSV export"},
    "replace-export": _FLAG_OPTION | {"help": "replace an export that exists"},
    "loans": {
        "default": DEFAULT_TABLES.foundation,
        "help": "the loans (default: %(default)s)",
    },
    "test-loans": {"help": "the loans to test on"},
    "changes": {"help": "the feed of loan changes"},
    "requests": {"help": "the request log"},
    "model": {"help": "JSON file of the model"},
    "run-date": _DATE_OPTION | {"help": "the date that the run is for"},
    "today": _DATE_OPTION | {"default": None, "help": "date to stamp on history rows"},
    "first": _DATE_OPTION | {"help": "first run date"},
    "last": _DATE_OPTION | {"help": "last run date"},
    "portfolio": {
        "default": None,
        "help": "names the run's tables (default: the loan table)",
    },
    **{
        name: {"default": None, "help": f"another table for the {name}"}
        for name in _RUN_TABLES
    },
    **_POLICY_OPTIONS,
    "tables": {"nargs": "+", "help": "tables to go through"},
    "ids": {"help": "rows with the member_id of each loan to erase"},
    "output": {"help": "shared folder for the job's files and progress"},
    "once": _FLAG_OPTION
    | {"help": "stop when the files that are there have been read"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"help": "folder that holds the input datasets"},
    "save-to": {"default": None, "help": "new folder for the whole result as Parquet"},
}
_COMMANDS: dict[str, tuple[CommandHandler, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show its report if it has one, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratemill").setLevel(logging.INFO)
    try:
        report = args.handler(
            Warehouse(get_session(), args.prefix, args.location), args
        )
    except (RatemillError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    if report is not None:
        report.show(truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratemill", description=__doc__)
    parser.add_argument(
        "--prefix", default="", help="put before every table name, such as dev_"
    )
    parser.add_argument(
        "--location", help="folder below which tables are stored and found again"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            spec = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )
    return parser


def _register_command(
    name: str, *options: str
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _rows(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.spark.read.parquet(name) if "/" in name else warehouse.read(name)


@_register_command("ingest", "folder", "table", "strict")
def _ingest(warehouse, args):
    """Replace a loan table by the cleaned rows of delivered CSV files; shows refused files."""
    raw_files = RawLoanFiles(warehouse.spark, args.folder)
    report = ingest.ingest_files(raw_files, warehouse, args.table, args.strict)
    return report.dropna(subset="refusal")


@_register_command("ingest-records", "folder", "table", "aside")
def _ingest_records(warehouse, args):
    """Load the good records of delivered files, and quarantine the others."""
    records = RawLoanFiles(warehouse.spark, args.folder).archive()
    outcomes = ingest.load_or_quarantine(records, warehouse, args.table, args.aside)
    return outcomes.groupBy("outcome").count()


@_register_command("merge-deliveries", "folder", "table", "aside", "compact")
def _merge_deliveries(warehouse, args):
    """Upsert delivered records by loan number, under ids that never change."""
    records = RawLoanFiles(warehouse.spark, args.folder).archive()
    ingest.merge_deliveries(records, warehouse, args.table, args.aside)
    if args.compact:
        ingest.compact_deliveries(warehouse, args.table)


@_register_command("append-raw", "folder", "table")
def _append_raw(warehouse, args):
    """Append delivered files unchanged to a table of 145 strings."""
    return ingest.append_raw(
        RawLoanFiles(warehouse.spark, args.folder), warehouse, args.table
    )


@_register_command("load-csv", "folder", "table")
def _load_csv(warehouse, args):
    """Replace the rows of an existing table by CSV files, bound by position."""
    ingest.load_csv(args.folder, warehouse, args.table)


@_register_command("consolidate", "sources", "table", "mode")
def _consolidate(warehouse, args):
    """Write all rows of several tables to one."""
    foundation.consolidate(warehouse, args.sources, args.table, args.mode)


@_register_command("sql", "sql", "table", "mode", "export", "replace-export")
def _run_sql(warehouse, args):
    """Store the result of a query, and perhaps export the table as CSV."""
    export_options = {"export_to": args.export, "replace_export": args.replace_export}
    run_sql(warehouse, args.sql, args.table, args.mode, **export_options)


@_register_command(
    "score", "loans", "model", "run-date", "today", "export", "portfolio", *_RUN_TABLES
)
def _score(warehouse, args):
    """Snapshot, profile, featurize and score the loans for one run date."""
    _build_dated_run(warehouse, args).scoring(
        _rows(warehouse, args.loans), args.model, args.export
    )


@_register_command("monitor", "loans", "run-date", "today", "portfolio", *_RUN_TABLES)
def _monitor(warehouse, args):
    """Append the error of one run date's predictions to the history."""
    run = _build_dated_run(warehouse, args)
    run.monitoring(_rows(warehouse, args.loans))
    return warehouse.read(run.tables.performance_history).orderBy(
        "running_date", ascending=False
    )


@_register_command("chain", "deliveries", "model", "run-date", "today", "output")
def _run_pipeline(warehouse, args):
    """Ingest, consolidate, score and monitor, skipping the steps that have finished before."""
    folders = dict(entry.split("=", 1) for entry in args.deliveries)
    run_chain(
        warehouse, folders, args.model, args.run_date, args.output, today=args.today
    )
    return DatedRun(warehouse, args.run_date).errors()


@_register_command("erase", "tables", "ids")
def _erase(warehouse, args):
    """Remove loans from every date of dated tables."""
    return erase_loans(warehouse, args.tables, _rows(warehouse, args.ids))


@_register_command("leftovers", "tables")
def _list_orphaned_folders(warehouse, args):
    """List the folders that these tables no longer use and that can be removed."""
    for table in args.tables:
        for folder in warehouse.leftovers(table):
            print(folder)


@_register_command("score-export", "folder", "model", "table")
def _score_export(warehouse, args):
    """Score features that were exported as CSV."""
    model = read_model(warehouse.spark, args.model)
    scoring.score_export(args.folder, model, warehouse, args.table)


@_register_command("score-requests", "requests", "model", "table")
def _score_requests(warehouse, args):
    """Answer every request in a log."""
    scoring.score_logged_requests(
        _rows(warehouse, args.requests), args.model, warehouse, args.table
    )
    return warehouse.read(args.table).groupBy("error").count()


@_register_command("merge-changes", "changes", "table")
def _merge_changes(warehouse, args):
    """Merge the change feed into a table of model inputs and rates."""
    changes.merge_changes(_rows(warehouse, args.changes), warehouse, args.table)


@_register_command("backfill", "loans", "changes", "model", "first", "last", "table")
def _backfill(warehouse, args):
    """Store the data summary and the error for each date of a range that lacks them."""
    inputs = _rows(warehouse, args.loans), _rows(warehouse, args.changes)
    model = read_model(warehouse.spark, args.model)
    backfill(*inputs, model, args.first, args.last, warehouse, args.table)
    return warehouse.read(args.table).orderBy("run_date", ascending=False)


@_register_command("train", "loans", "test-loans", "model")
def _train(warehouse, args):
    """Train a rate model, store it and report its error."""
    loans = _rows(warehouse, args.loans)
    test_loans = _rows(warehouse, args.test_loans)
    training.train_and_test(loans, test_loans, args.model)


@_register_command(
    "retrain", "loans", "changes", "model", "first", "last", "output", *_POLICY_OPTIONS
)
def _retrain(warehouse, args):
    """Check drift and error day by day, and promote a retrained model that does better."""
    inputs = _rows(warehouse, args.loans), _rows(warehouse, args.changes)
    model = read_model(warehouse.spark, args.model)
    policy = RetrainingPolicy(
        **{name: getattr(args, name) for name in asdict(RetrainingPolicy())}
    )
    date_range = args.first, args.last
    decisions = run_retraining(
        *inputs, model, *date_range, warehouse, args.output, policy
    )
    return decisions.orderBy("run_date", ascending=False)


@_register_command("watch-deliveries", "folder", "output", "once")
def _watch_deliveries(warehouse, args):
    """Ingest each CSV file that appears in a folder exactly once."""
    job = FileIngest(warehouse.spark, args.output)
    job.start(args.folder, **_trigger_options(args)).awaitTermination()
    return job.report().groupBy("refusal").count()


@_register_command("watch-requests", "folder", "model", "output", "once")
def _watch_requests(warehouse, args):
    """Answer the requests in each Parquet file that appears in a folder."""
    spark = warehouse.spark
    job = Replies(warehouse.spark, args.output)
    requests = spark.readStream.schema(schemas.REQUEST_SCHEMA).parquet(args.folder)
    job.start(
        requests, read_model(spark, args.model), **_trigger_options(args)
    ).awaitTermination()
    return job.results().groupBy("error").count()


@_register_command("query", "name", "data", "save-to")
def _run_named_query(warehouse, args):
    """Run a named query over a data folder."""
    result = named_queries()[args.name](warehouse.spark, args.data)
    return result.write.parquet(args.save_to) if args.save_to else result


def _build_dated_run(warehouse: Warehouse, args: argparse.Namespace) -> DatedRun:
    portfolio = args.portfolio or (
        DEFAULT_TABLES.foundation if "/" in args.loans else args.loans
    )
    overrides = {
        field: name
        for key, field in _RUN_TABLES.items()
        if (name := getattr(args, key))
    }
    tables = replace(RunTables.of_portfolio(portfolio), **overrides)
    return DatedRun(warehouse, args.run_date, args.today, tables)


def _trigger_options(args: argparse.Namespace) -> dict:
    return {"availableNow": True} if args.once else {}
