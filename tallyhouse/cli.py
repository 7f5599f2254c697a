"""Run the bank's warehouse, reporting, mining and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MalformedSourceError, MissingTableError
from tallyhouse.maintenance.snapshots import derive_trans_changes
from tallyhouse.plans.calendar import build_calendar
from tallyhouse.plans.dashboard import export_dashboard
from tallyhouse.plans.gate import ingest_delivery
from tallyhouse.plans.mining import run_mining
from tallyhouse.plans.warehouse import build_warehouse, compute_control_totals
from tallyhouse.reports.slicing import CubeView
from tallyhouse.session import build_session
from tallyhouse.sinks.versions import publish
from tallyhouse.sources.bank import BankTables
from tallyhouse.sources.folder import load_compressed, load_folder
from tallyhouse.sources.ingest import TransactionFiles
from tallyhouse.streaming.changes import DailyChangeCountsJob, TransactionCdcJob
from tallyhouse.streaming.job import read_file_stream
from tallyhouse.streaming.loans import LoanScoringJob
from tallyhouse.streaming.transactions import (
    ClientActivity,
    FactLoad,
    LiveDistrictTotals,
)
from tallyhouse.warehouse.star import FACTS, open_star
from tallyhouse.warehouse.stored import StoredStar

Options = argparse.Namespace

_QUERY_PACKAGES = (
    "quality",
    "warehouse",
    "reports",
    "features",
    "mining",
    "maintenance",
    "plans",
)

_STREAM_JOBS = {
    "fact-load": lambda spark, opts: FactLoad(
        open_star(spark, opts.tables), opts.output
    ),
    "district-totals": lambda spark, opts: LiveDistrictTotals(
        open_star(spark, opts.tables), opts.output
    ),
    "client-activity": lambda spark, opts: ClientActivity(
        open_star(spark, opts.tables), opts.output
    ),
    "mirror": lambda spark, opts: TransactionCdcJob(
        BankTables.from_parquet(spark, opts.tables)["trans"], opts.output
    ),
    "daily-changes": lambda spark, opts: DailyChangeCountsJob(spark, opts.output),
    "loan-scoring": lambda spark, opts: LoanScoringJob(
        open_star(spark, opts.tables), opts.model or f"{opts.output}/model", opts.output
    ),
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tallyhouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result_df = options.run(build_session(options.master), options)
    except (MissingTableError, MalformedSourceError) as error:
        raise SystemExit(str(error)) from None
    if options.save:
        result_df = publish(result_df, options.save)
    result_df.show(options.rows, truncate=60)


def _inspect(spark: SparkSession, options: Options) -> DataFrame:
    """Load a directory of delimited files with schema inference; show the load report, schemas or one table."""
    tables = (load_compressed if options.compressed else load_folder)(
        spark, options.input
    )
    if not options.table:
        return tables.schema_report() if options.types else tables.load_report()
    table_df = tables.get(options.table)
    if table_df is None:
        raise MissingTableError(
            f"No table {options.table}; there are: {', '.join(tables.names())}"
        )
    return table_df


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest a directory of transaction files into one typed table and show the quarantined records."""
    return TransactionFiles(spark, options.input).ingest(options.output).quarantined


def _warehouse(spark: SparkSession, options: Options) -> DataFrame:
    """Build and write the star schema and its pivot tables from a directory of delimited files."""
    return compute_control_totals(
        build_warehouse(spark, options.input, options.output, options.multiline)
    )


def _deliver(spark: SparkSession, options: Options) -> DataFrame:
    """Validate a delivery directory, publish it as the warehouse or reject it, and show the delivery history."""
    return ingest_delivery(spark, options.input, options.output).sort(
        "delivery", ascending=False
    )


def _calendar(spark: SparkSession, options: Options) -> DataFrame:
    """Write a calendar table spanning all dated files in a directory, with daily coverage."""
    return build_calendar(spark, options.input, options.output)


def _diff(spark: SparkSession, options: Options) -> DataFrame:
    """Compare two stored transaction snapshots and write the changes."""
    return derive_trans_changes(spark, options.old, options.new, options.output)


def _dashboard(spark: SparkSession, options: Options) -> DataFrame:
    """Export the four yearly pivot tables as JSON records from a directory of delimited files."""
    return export_dashboard(spark, options.input, options.output, options.multiline)


def _mining(spark: SparkSession, options: Options) -> DataFrame:
    """Run the four mining tasks on a directory of delimited files."""
    return run_mining(spark, options.input, options.output, options.multiline)


def _slice(spark: SparkSession, options: Options) -> DataFrame:
    """Group, filter and pivot a fact table in a stored warehouse."""
    view = CubeView(options.fact, tuple(options.by), tuple(options.measures))
    for attribute, *values in options.where:
        view = view.dice(
            **{attribute: map(int, values) if attribute == "year" else values}
        )
    star = StoredStar(spark, options.warehouse)
    return view.pivot(star, options.across) if options.across else view.table(star)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query on a directory of Parquet source tables."""
    query_kwargs = {"output": options.output} if "output" in options else {}
    return get_named_queries()[options.name](spark, options.tables, **query_kwargs)


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Process the files in the inbox directory as a stream, resuming from the last run."""
    job = _STREAM_JOBS[options.job](spark, options)
    stream_df = read_file_stream(
        spark,
        options.inbox,
        job.input_schema,
        options.format,
        multiline=options.multiline,
    )
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--save", metavar="LOCATION", help="also store the whole result as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler)
        for name in positional_args:
            command.add_argument(name)
        return command

    inspect_parser = add_command(_inspect, "input")
    inspect_parser.add_argument(
        "--types", action="store_true", help="show the inferred column types"
    )
    inspect_parser.add_argument(
        "--compressed",
        action="store_true",
        help="load the .csv.gz and .csv.bz2 files instead",
    )
    inspect_parser.add_argument("--table", help="show this table")

    for job in (_ingest, _deliver, _calendar):
        add_command(job, "input", "output")
    add_command(_diff, "old", "new", "output")
    batch_parsers = [
        add_command(job, "input", "output") for job in (_warehouse, _dashboard, _mining)
    ]

    slice_parser = add_command(_slice, "warehouse")
    slice_parser.add_argument("fact", choices=FACTS)
    slice_parser.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    slice_parser.add_argument(
        "--measures", nargs="+", default=["amount", "count"], metavar="MEASURE"
    )
    slice_parser.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("ATTRIBUTE", "VALUE"),
    )
    slice_parser.add_argument(
        "--across",
        metavar="ATTRIBUTE",
        help="one column per value, of the first measure",
    )

    query_subparsers = add_command(_query).add_subparsers(
        required=True, dest="name", metavar="NAME"
    )
    for name, query in get_named_queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        query_parser.add_argument("tables")
        if "output" in inspect.signature(query).parameters:
            query_parser.add_argument(
                "--output", help="where to keep what the query stores"
            )

    stream_parser = add_command(_stream)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    for name in ("tables", "inbox", "output"):
        stream_parser.add_argument(name)
    stream_parser.add_argument(
        "--format", default="parquet", help="format of the arriving files, such as csv"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )
    stream_parser.add_argument(
        "--model", help="the stored loan-status model; OUTPUT/model by default"
    )

    for subparser in (*batch_parsers, stream_parser):
        subparser.add_argument(
            "--multiline", action="store_true", help="quoted text may hold line breaks"
        )
    return parser
