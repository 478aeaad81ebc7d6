"""Command-line interface for running warehouse jobs, viewing dashboard pages and running named queries.

Each command is a single Spark application that exits non-zero on failure, so any scheduler can call it.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.forecasts import outlook
from skyledger.operators.coverage import get_catch_up_ranges
from skyledger.operators.quality import QualityGateError, enforce_quality_gate
from skyledger.operators.summaries import PUBLISHED_SUMMARIES
from skyledger.plans.clean import clean_history
from skyledger.plans.clean_new import clean_new_rows
from skyledger.plans.daily import (
    RETRY_DELAY_SECONDS,
    register_views,
    run_daily_pipeline,
)
from skyledger.plans.ingest import ingest_overwritten_file, write_day_file
from skyledger.plans.publish import (
    Dashboard,
    NotReadyError,
    validate_and_publish,
    publish_summaries,
)
from skyledger.queries.catalogue import QUERIES, STREAMS
from skyledger.session import build_session
from skyledger.sources.inputs import read_parquet, ensure_parallelism
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.responses import with_query_string
from skyledger.sources.tables import Table
from skyledger.streaming.ingest import append_landed_files

log = logging.getLogger(__name__)


def _show_or_write_parquet(
    df: DataFrame, output_path: str | None, shown: int = 20
) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(shown, truncate=False)


def _run_import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialise a raw history from a twelve-column CSV with a header, or from Parquet observations."""
    history = RawHistory(spark, args.history)
    if args.format == "csv":
        history.import_csv(args.source)
        log.info(
            "The history's quarantine holds %d malformed records",
            history.quarantine().count(),
        )
    else:
        history.append(
            ensure_parallelism(
                read_parquet(spark, args.source, "observations"), "row_id"
            ),
            args.label,
        )


def _run_export_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a raw history to a new Parquet folder as the observations table for the built-in queries."""
    RawHistory(spark, args.history).as_observations().write.parquet(args.output)


def _run_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the API requests that fetch a day and backfill any missed days for every listed city."""
    cities_df = read_parquet(spark, args.cities, "cities")
    history_df = RawHistory(spark, args.history).read()
    with_query_string(
        get_catch_up_ranges(cities_df, history_df, args.day)
    ).write.parquet(args.output)


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert landed API responses into the day file."""
    write_day_file(read_parquet(spark, args.responses, "api_responses"), args.output)


def _run_append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder's headerless CSV files to a raw history, ingesting each file version once."""
    append_landed_files(spark, args.day_files, args.history)


def _run_append_file(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a headerless day file that is overwritten daily, skipping it if unchanged since the last run."""
    ingest_overwritten_file(spark, args.day_file, args.history)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a table with Parquet observations if they pass the quality gate, and print the published path."""
    print(
        validate_and_publish(
            read_parquet(spark, args.observations, "observations"), args.table
        )
    )


def _run_outlook(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast the next day for each city using the saved models, optionally training them first."""
    observations_df = read_parquet(spark, args.observations, "observations")
    _show_or_write_parquet(
        outlook(observations_df, args.models, args.train), args.output
    )


def _run_quality_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate on Parquet observations and fail if they do not pass."""
    print(
        enforce_quality_gate(
            read_parquet(spark, args.observations, "observations")
        ).asDict()
    )


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a raw history and write the processed table."""
    clean_history(spark, args.history, args.output)


def _run_clean_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean new Parquet observations with the saved parameters and add them to the history and processed table."""
    new_df = read_parquet(spark, args.observations, "new_observations")
    clean_new_rows(new_df, args.history, args.cleaned)


def _run_summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the six summary tables from the cleaning job's output."""
    publish_summaries(spark, args.cleaned, args.output)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run fetch, append, clean and summarise on a warehouse, and mark the run as complete."""
    run_daily_pipeline(
        read_parquet(spark, args.responses, "api_responses"),
        args.warehouse,
        args.run_id,
        args.retry_delay,
    )


def _run_page(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show all rows of a published summary for one city."""
    page_df = Dashboard(spark, args.warehouse).page(args.analysis, args.city, args.year)
    _show_or_write_parquet(page_df, args.output, shown=page_df.count())


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on a warehouse, with the processed table registered as `weather` and each summary by name."""
    register_views(spark, args.warehouse)
    _show_or_write_parquet(spark.sql(args.statement), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    query = QUERIES[args.name]
    query_kwargs = {"output_dir": args.keep} if args.keep else {}
    if args.keep and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} writes no tables or models to keep")
    _show_or_write_parquet(query(spark, args.data_dir, **query_kwargs), args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files that have landed since a stream last wrote to its output folder, then stop."""
    STREAMS[args.name](spark, args.data_dir, args.output)


def _run_list_current(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders containing a table's current data, for external Parquet readers."""
    print(*Table(spark, args.table).current_folders(), sep="\n")


def _run_list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's folders whose data files are superseded, so a retention policy can expire those files."""
    for folder in Table(spark, args.table).superseded_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    import_parser = add_command(
        "import-history", _run_import_history, "source", "history"
    )
    import_parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    import_parser.add_argument(
        "--label", default="import", help="Parquet is imported only once under a label"
    )
    add_command("export-history", _run_export_history, "history", "output")
    requests_parser = add_command(
        "requests", _run_requests, "cities", "history", "output"
    )
    requests_parser.add_argument("--day", type=date.fromisoformat, default=date.today())
    add_command("fetch", _run_fetch, "responses", "output")
    add_command("append", _run_append, "day_files", "history")
    add_command("append-file", _run_append_file, "day_file", "history")
    add_command("gate", _run_quality_gate, "observations")
    add_command("publish", _publish, "observations", "table")
    add_command("clean", _run_clean, "history", "output")
    add_command(
        "clean-new", _run_clean_incremental, "observations", "history", "cleaned"
    )
    add_command("summarise", _run_summarise, "cleaned", "output")
    daily_parser = add_command("daily", _run_daily, "responses", "warehouse")
    daily_parser.add_argument(
        "run_id",
        help="names the run, such as by its date; give the same one to resume it",
    )
    daily_parser.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )
    page_parser = add_command("page", _run_page, "warehouse")
    page_parser.add_argument("analysis", choices=PUBLISHED_SUMMARIES)
    page_parser.add_argument("city")
    page_parser.add_argument("--year", type=int)
    output_help = "write all rows to this new Parquet folder instead of showing any"
    page_parser.add_argument("--output", help=output_help)
    outlook_parser = add_command("outlook", _run_outlook, "observations", "models")
    outlook_parser.add_argument(
        "--train", action="store_true", help="fit and save the models first"
    )
    outlook_parser.add_argument("--output", help=output_help)
    add_command("sql", _sql, "warehouse", "statement").add_argument(
        "--output", help=output_help
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help=output_help)
    query_parser.add_argument(
        "--keep",
        metavar="FOLDER",
        help="keep the tables or models that the query writes here",
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument(
        "name", choices=sorted(STREAMS), metavar="name", help="one of: %(choices)s"
    )
    stream_parser.add_argument("data_dir")
    stream_parser.add_argument("output")
    add_command("current", _run_list_current, "table")
    add_command("superseded", _run_list_superseded, "table")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 1 for a failed quality gate or a missing completion marker; other errors propagate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (QualityGateError, NotReadyError) as error:
        log.error("%s", error)
        return 1
    return 0
