"""Code free-text cause labels with ICD-11: build the tables, keep them current, query them."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from causebridge.errors import BuildError
from causebridge.operators.keys import common_spellings
from causebridge.plans import build
from causebridge.plans.corrections import merge_corrections, refresh_monthly_totals
from causebridge.plans.deliveries import DeliveryTable
from causebridge.plans.edits import apply_dictionary_edits, recurate
from causebridge.plans.migration import migrate
from causebridge.plans.reports import report_on_table
from causebridge.plans.warehouse import Warehouse
from causebridge.queries.catalog import discover_queries, writes_tables
from causebridge.schema import CORRECTION_SCHEMA, EDIT_SCHEMA, LABEL, SERIES_BREAK_CODES
from causebridge.session import create_session
from causebridge.sources.scratch import materialize
from causebridge.sources.tables import COMPRESSION, read_parquet
from causebridge.streaming import curation, monitors
from causebridge.streaming.feed import Feed

DELIVERIES_TABLE = "curated_deliveries"

Command = Callable[[SparkSession, Namespace], build.Metrics | None]

STREAMING_JOBS = {
    "curation": curation.start_curation,
    "coverage": monitors.start_coverage,
    "work-list": monitors.start_work_list,
    "weekly-series": monitors.start_weekly_series,
}

OPTIONS = {
    "--out": {"required": True, "help": "the warehouse folder, as a path or URI"},
    "--classification": {
        "required": True,
        "help": "XLSX file or folder, or a Parquet table",
    },
    "--dictionary": {
        "help": "CSV file or Parquet table (default: the bundled dictionary)"
    },
    "--records": {"required": True, "help": "Parquet file or folder of raw records"},
    "--label-column": {
        "default": LABEL,
        "help": "the records' label (default: %(default)s)",
    },
    "--break-codes": {
        "nargs": "*",
        "default": SERIES_BREAK_CODES,
        "help": "the codes to flag as series breaks (default: %(default)s)",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep tables that are finished and up to date",
    },
    "--corrections": {
        "required": True,
        "help": "Parquet table of corrections to the records",
    },
    "--edits": {"required": True, "help": "Parquet table of edits to the dictionary"},
    "--delivery": {
        "required": True,
        "type": int,
        "help": "a number that names this delivery",
    },
    "--inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--interval": {
        "help": "time between batches, such as '1 minute' (default: catch up and end)"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
    "--past-records": {
        "help": "records whose common spellings are normalised ahead, for speed"
    },
    "--data": {"required": True, "help": "the folder that holds the input tables"},
    "--table": {
        "required": True,
        "help": "a curated table from a build, deliveries or the stream",
    },
    "--period": {
        "help": "the date column of the series (default: fecha, if there is one)"
    },
    "--measure": {
        "help": "the column to sum as visits (default: total, if there is one)"
    },
    "--sheet": {
        "required": True,
        "help": "Parquet table of the new release's worksheet",
    },
    "--to": {"required": True, "help": "the folder for the migrated warehouse"},
    "--save": {
        "help": "store the result here as Parquet instead of printing its first rows"
    },
}


def _build(spark: SparkSession, args: Namespace) -> build.Metrics:
    """Run all three stages."""
    return build.run_build(
        Warehouse(spark, args.out),
        args.classification,
        args.records,
        args.dictionary,
        label_col=args.label_column,
        break_codes=args.break_codes,
        resume=args.resume,
    )


def _master(spark: SparkSession, args: Namespace) -> build.Metrics:
    """Stage 1: store the code master."""
    return build.master_stage(
        Warehouse(spark, args.out), args.classification, resume=args.resume
    )


def _resolver(spark: SparkSession, args: Namespace) -> build.Metrics:
    """Stage 2: store the lookup from label keys to codes."""
    warehouse = Warehouse(spark, args.out)
    return build.resolver_stage(
        warehouse, args.dictionary, break_codes=args.break_codes, resume=args.resume
    )


def _curate(spark: SparkSession, args: Namespace) -> build.Metrics:
    """Stage 3: store every record with its code."""
    return build.curate_stage(
        Warehouse(spark, args.out),
        args.records,
        label_col=args.label_column,
        resume=args.resume,
    )


def _coverage(spark: SparkSession, args: Namespace) -> build.Metrics:
    """Count the stored records with and without a code."""
    return build.report_metrics(
        "coverage", build.read_stored_coverage(Warehouse(spark, args.out))
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Report by precision, code and month from a stored curated table alone."""
    _write_or_show(report_on_table(spark, args.table, args.period, args.measure), args)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Store the finished build again, recoded to a new release of the classification."""
    migrate(Warehouse(spark, args.out), args.sheet, Warehouse(spark, args.to))


def _correct(spark: SparkSession, args: Namespace) -> build.Metrics:
    """Merge corrections into the curated table."""
    warehouse = Warehouse(spark, args.out)
    merge_corrections(
        warehouse, read_parquet(spark, args.corrections, CORRECTION_SCHEMA.names)
    )
    refresh_monthly_totals(warehouse)
    return _coverage(spark, args)


def _edit(spark: SparkSession, args: Namespace) -> build.Metrics:
    """Apply dictionary edits to the resolver and the curated table."""
    warehouse = Warehouse(spark, args.out)
    edits = read_parquet(spark, args.edits, EDIT_SCHEMA.names)
    figures = apply_dictionary_edits(warehouse, edits)
    recurate(warehouse)
    return figures | _coverage(spark, args)


def _deliver(spark: SparkSession, args: Namespace) -> build.Metrics:
    """Add one delivery of records to the table of deliveries."""
    warehouse = Warehouse(spark, args.out)
    table = DeliveryTable(spark, warehouse.path(DELIVERIES_TABLE))
    records = read_parquet(spark, args.records, open_schema=True)
    resolver = warehouse.read_resolver()
    added = table.load(args.delivery, records, resolver, label_col=args.label_column)
    return {"added": added, "deliveries": len(table.loaded())}


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over arriving files."""
    warehouse = Warehouse(spark, args.out)
    spellings = None
    if args.past_records:
        past = read_parquet(spark, args.past_records, [args.label_column])
        spellings = materialize(common_spellings(past, args.label_column))
    feed = Feed(
        args.inbox, args.files_per_batch, args.interval, spellings, args.label_column
    )
    if args.job in STREAMING_JOBS:
        STREAMING_JOBS[args.job](
            warehouse, feed, warehouse.read_resolver()
        ).awaitTermination()
    else:
        curation.start_corrections(warehouse, feed).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    query = discover_queries()[args.name]
    result = (
        query(spark, args.data, args.out)
        if writes_tables(query)
        else query(spark, args.data)
    )
    _write_or_show(result, args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save, compression=COMPRESSION)
    else:
        result.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="causebridge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *options: str) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    stage = ("--out", "--resume")
    for_resolver = ("--dictionary", "--break-codes")
    for_records = ("--records", "--label-column")
    command(_build, "--classification", *for_resolver, *for_records, *stage)
    command(_master, "--classification", *stage)
    command(_resolver, *for_resolver, *stage)
    command(_curate, *for_records, *stage)
    command(_coverage, "--out")
    command(_correct, "--corrections", "--out")
    command(_edit, "--edits", "--out")
    command(_report, "--table", "--period", "--measure", "--save")
    command(_migrate, "--out", "--sheet", "--to")
    command(_deliver, *for_records, "--delivery", "--out")
    pace = ("--interval", "--files-per-batch")
    stream = command(
        _stream, "--inbox", "--out", *pace, "--past-records", "--label-column"
    )
    stream.add_argument("job", choices=[*STREAMING_JOBS, "corrections"])
    query = command(_query, "--data", "--save")
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'list'"
    )
    query.add_argument(
        "--out", help="keep the tables that the query stores in this folder"
    )
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its figures as JSON, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in discover_queries().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        figures = args.run(SparkSession.getActiveSession() or create_session(), args)
    except BuildError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if figures:
        print(json.dumps(figures))
    return 0
