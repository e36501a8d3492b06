"""Clean used-vehicle listings, generate reports, and run the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.records import BACKSLASH, QUOTE
from forecourt.operators.lines import parse_listing_records
from forecourt.plans import city_report, cleaning, full_run, ladder, model_report
from forecourt.registry import Query, all_queries
from forecourt.schema import LISTING_COLUMNS
from forecourt.session import build_session
from forecourt.sources import catalog, files
from forecourt.sources.scratch import stage
from forecourt.sources.tables import write_table

_USER_ERRORS = (
    AnalysisException,
    FileExistsError,
    files.HeaderError,
    full_run.ReconciliationError,
)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse `argv` and run the selected command. `parser` defaults to the listing jobs parser."""
    args = (parser or _build_parser()).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    try:
        args.command(args)
    except _USER_ERRORS as error:
        raise SystemExit(f"forecourt: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument(
        "input", help="a file, a folder, or the name of a catalog table"
    )
    job_parser.add_argument(
        "output", help="the folder to write to; earlier results there are replaced"
    )
    job_parser.add_argument(
        "--format",
        choices=("csv", "lines", "parquet", "table"),
        default="csv",
        help="csv: files with a header (default); lines: one record per line, fields by position",
    )
    job_parser.add_argument(
        "--escape",
        choices=(QUOTE, BACKSLASH),
        default=QUOTE,
        help="how csv input escapes a quote",
    )
    job_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no csv field holds a line break, so large files can be split over tasks",
    )

    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    add_command = partial(_add_command, commands)
    add_command("run", _run, job_parser).add_argument(
        "--dataset", choices=ladder.DATASET_SIZES, default=full_run.DEFAULT_DATASET
    )
    ladder_parser = add_command("ladder", _write_scaled_datasets, job_parser)
    ladder_parser.add_argument(
        "--output-escape", choices=(QUOTE, BACKSLASH), default=QUOTE
    )
    ladder_parser.add_argument(
        "--trim", action="store_true", help="drop the padding of written fields"
    )
    add_command("model-report", _write_model_report, job_parser).add_argument(
        "--preset", choices=model_report.PRESETS, default="sql"
    )
    add_command("city-report", _write_city_report, job_parser).add_argument(
        "--preset", choices=city_report.PRESETS, default="sql"
    )
    add_query_commands(commands, all_queries())
    return parser


def add_query_commands(commands, queries: Mapping[str, Query]) -> None:
    """Register the `list` and `query` subcommands for `queries` on the `commands` subparsers."""

    def validate_query_name(name: str) -> str:
        if name not in queries:
            raise argparse.ArgumentTypeError(
                f"unknown query {name!r}; see the command `list`"
            )
        return name

    _add_command(commands, "list", _list_queries).set_defaults(queries=queries)
    query_parser = _add_command(commands, "query", _run_query)
    query_parser.set_defaults(queries=queries)
    query_parser.add_argument(
        "name", type=validate_query_name, help="see the command `list`"
    )
    query_parser.add_argument(
        "data_dir", help="a folder with each table as NAME.parquet"
    )
    query_parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    query_parser.add_argument(
        "--folder", help="where a job keeps its files and its state between runs"
    )


def _add_command(commands, name: str, command, *parents) -> argparse.ArgumentParser:
    summary = inspect.getdoc(command)
    subparser = commands.add_parser(
        name, help=summary, description=summary, parents=parents
    )
    subparser.set_defaults(command=command)
    return subparser


def _read(
    spark: SparkSession, args: argparse.Namespace, required_columns: Sequence[str]
) -> DataFrame:
    if args.input.rstrip("/") == args.output.rstrip("/"):
        raise SystemExit("the output would replace the input")
    if args.format == "table":
        return catalog.scan_table(spark, args.input)
    if args.format == "parquet":
        return spark.read.parquet(args.input)
    if args.format == "lines":
        records = parse_listing_records(
            files.scan_lines(spark, args.input), *LISTING_COLUMNS
        )
        return records.select(*LISTING_COLUMNS)
    dialect = {"escape": args.escape, "multi_line": not args.single_line}
    return files.scan_raw_listings(spark, args.input, required_columns, **dialect)


def _run(args: argparse.Namespace) -> None:
    """Clean an export, build a dataset of the chosen size and write both reports."""
    listings = _read(build_session(), args, full_run.INPUT_COLUMNS)
    full_run.run_all_jobs(listings, args.output, args.dataset)


def _write_scaled_datasets(args: argparse.Namespace) -> None:
    """Clean an export and write scaled datasets in eight sizes."""
    listings = _read(build_session(), args, cleaning.INPUT_COLUMNS)
    ladder.write_scaled_datasets(
        listings, args.output, escape=args.output_escape, trim=args.trim
    ).show()


def _write_model_report(args: argparse.Namespace) -> None:
    """Write price statistics and model years per make and model."""
    listings = _read(build_session(), args, model_report.INPUT_COLUMNS)
    model_report.run_model_report(listings, args.output, args.preset)


def _write_city_report(args: argparse.Namespace) -> None:
    """Write listing counts, days on market and top terms per city, year and price band."""
    listings = _read(build_session(), args, city_report.INPUT_COLUMNS)
    if args.format in ("csv", "lines"):
        listings = stage(listings.select(*city_report.INPUT_COLUMNS))
    city_report.run_city_report(listings, args.output, args.preset)


def _list_queries(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in args.queries.items():
        print(f"{name:<30} {inspect.getdoc(query)}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory."""
    query = args.queries[args.name]
    if args.folder:
        if "folder" not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} keeps no files, so it takes no --folder")
        query = partial(query, folder=args.folder)
    result = query(build_session(), args.data_dir)
    if args.output:
        write_table(result, args.output)
    else:
        result.show()
