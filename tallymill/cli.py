"""Command-line interface."""

import argparse
import inspect
import logging
import os
import shlex
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import SparkSession

import tallymill
from tallymill import schemas
from tallymill.catalog import QUERIES
from tallymill.functions.classes import DEFAULT_CUTOFFS, Cutoffs
from tallymill.incremental.accounts import upsert_changes
from tallymill.incremental.backfill import backfill_months
from tallymill.incremental.totals import update_monthly_totals
from tallymill.incremental.transactions import upsert_feed
from tallymill.plans.batch import (
    REPORTS,
    compute_control_totals,
    load_reports,
    report_paths,
    run_batch,
)
from tallymill.plans.consistency import check_reports
from tallymill.plans.conversion import convert_exports
from tallymill.plans.monthly_close import close_month
from tallymill.privacy import erasure
from tallymill.privacy.pseudonyms import write_pseudonymized
from tallymill.session import build_session
from tallymill.sources.export import overwrite_table, require_no_input_overlap
from tallymill.sources.filesystem import glob, join_path
from tallymill.sources.monthly_table import TARGET_FILE_BYTES, compact_months
from tallymill.sources.tables import DataFolder
from tallymill.streaming import bursts, ingest, live_reports, new_accounts
from tallymill.streaming.runtime import StreamingTable, StreamTarget, read_stream

UPDATES = {
    "transactions": lambda data, folder: upsert_feed(
        data.transactions(), data.feed(), folder
    ),
    "accounts": lambda data, folder: upsert_changes(
        data.accounts(), data.account_changes(), folder
    ),
    "monthly-totals": lambda data, folder: update_monthly_totals(
        data.bank(), data.feed(), folder
    ),
    "classified": lambda data, folder: backfill_months(
        data.bank(), data.feed(), folder
    ),
}
FEED_STREAMS = {
    "distinct-messages": ingest.start_deduplication,
    "bursts": bursts.start_burst_detection,
}
LIVE_REPORTS = {
    "classified": live_reports.start_classification,
    "monthly-totals": live_reports.start_monthly_totals,
    "weekly-counts": live_reports.start_weekly_counts,
    "daily-largest": live_reports.start_daily_largest,
    "customer-averages": live_reports.start_customer_averages,
}
OPENING_MATCHES_JOB = "opening-matches"

_ARGUMENT_FILES_HELP = "Arguments may also stand in a file, named as @FILE."


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the CSV exports into typed Parquet tables."""
    exports = {
        name: join_path(args.exports, f"{name}.csv") for name in schemas.BANK_SCHEMAS
    }
    convert_exports(
        spark,
        exports | dict(args.input),
        DataFolder(spark, args.data).bank_paths() | dict(args.output),
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the six report tables and show their control totals."""
    inputs = DataFolder(spark, args.data).bank_paths() | dict(args.input)
    outputs = report_paths(args.reports) | dict(args.output)
    cutoffs = Cutoffs(args.medium_from, args.high_above)
    reports = run_batch(
        spark,
        inputs,
        outputs,
        args.format,
        reports=args.only,
        cutoffs=cutoffs,
        journal=args.journal,
    )
    compute_control_totals(reports).show(truncate=False)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the six stored reports for consistency and fail on any mismatch."""
    checks = check_reports(load_reports(spark, report_paths(args.reports), args.format))
    if failed_reports := [
        check.output_name for check in checks.collect() if not check.passed
    ]:
        raise SystemExit(
            f"Out of step with classified_data: {', '.join(failed_reports)}"
        )


def _close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the six reports for one month, using the tables as of that month's end."""
    compute_control_totals(
        close_month(DataFolder(spark, args.data), args.month, args.editions)
    ).show(truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files of a transactions table partitioned by month."""
    compact_months(spark, args.table, args.target_bytes)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Permanently erase customers whose accounts are all closed from the tables in the data directory."""
    paths = {
        name: DataFolder(spark, args.data).path(name) for name in erasure.INPUT_TABLES
    }
    erasure.erase_former_customers(spark, paths | dict(args.also), args.work)


def _pseudonymize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the three tables, tokenizing ids and names with the TALLYMILL_PSEUDONYM_KEY environment variable as key."""
    inputs, outputs = (
        DataFolder(spark, folder).bank_paths() for folder in (args.data, args.copies)
    )
    write_pseudonymized(
        spark, inputs, outputs, os.environ.get("TALLYMILL_PSEUDONYM_KEY")
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query and save its result or show its first rows."""
    result = QUERIES[args.name](
        spark, _validated_data_folder(spark, args.data, args.save).folder
    )
    if args.save:
        overwrite_table(result, args.save, args.format)
    else:
        result.show(truncate=40)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored table from the feed or the change log, creating it on the first run."""
    result = UPDATES[args.table](
        _validated_data_folder(spark, args.data, args.target, args.save), args.target
    )
    if args.save:
        overwrite_table(result, args.save, args.format)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest transaction CSV files from a landing directory, processing each exactly once."""
    ingest.start_csv_ingest(
        spark, args.landing, StreamTarget(args.target, args.every)
    ).query.awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as Parquet files arrive in the feed and change log."""
    data = _validated_data_folder(spark, args.data, args.target, args.save)
    streaming_table = _start_stream(
        args.job, data, StreamTarget(args.target, args.every)
    )
    streaming_table.query.awaitTermination()
    if args.save:
        overwrite_table(streaming_table.read(), args.save, args.format)


def _validated_data_folder(
    spark: SparkSession, folder: str, *targets: str | None
) -> DataFolder:
    """Return the `DataFolder` after checking that no target overlaps its tables or an earlier target."""
    data = DataFolder(spark, folder)
    protected_paths = data.paths()
    for target in filter(None, targets):
        require_no_input_overlap(spark, protected_paths, target)
        protected_paths.append(target)
    return data


def _start_stream(job: str, data: DataFolder, target: StreamTarget) -> StreamingTable:
    feed = read_stream(data.spark, data.path("transaction_feed"), schemas.FEED)
    if job in FEED_STREAMS:
        return FEED_STREAMS[job](feed, target)
    if job in LIVE_REPORTS:
        return LIVE_REPORTS[job](live_reports.StreamingBank(feed, data.bank()), target)
    changes = read_stream(
        data.spark, data.path("account_changes"), schemas.ACCOUNT_CHANGES
    )
    traffic = (
        data.transactions()
        if glob(data.spark, data.path("bank_transactions"))
        else data.feed()
    )
    return new_accounts.start_opening_matches(feed, changes, target, traffic=traffic)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f'expected NAME=VALUE, got "{text}"')
    return name, value


def _make_named_path_parser(names: Sequence[str]) -> Callable[[str], tuple[str, str]]:
    def parse_named_path(text: str) -> tuple[str, str]:
        name, path = _parse_key_value(text)
        if name not in names:
            raise argparse.ArgumentTypeError(f'"{name}" is none of {", ".join(names)}')
        return name, path

    return parse_named_path


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f'expected an amount, got "{text}"') from None


def _parse_month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise argparse.ArgumentTypeError(
            f'expected a month as YYYY-MM, got "{text}"'
        ) from None


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _add_path_overrides(
    command: argparse.ArgumentParser, outputs: Sequence[str]
) -> None:
    for flag, names in (("--input", [*schemas.BANK_SCHEMAS]), ("--output", outputs)):
        help_text = f"another place for one of: {', '.join(names)}"
        command.add_argument(
            flag,
            action="append",
            default=[],
            type=_make_named_path_parser(names),
            metavar="NAME=PATH",
            help=help_text,
        )


def _add_format_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--format",
        help="parquet, orc or delta; default: delta if Spark can write it, else parquet",
    )


def _add_save_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--save",
        metavar="PATH",
        help="overwrite this plain table with all resulting rows",
    )
    command.add_argument(
        "--format",
        default="parquet",
        help="parquet, orc, or delta if its connector is installed",
    )


def _add_stream_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "target", help="folder for output and progress; naming it again resumes the job"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, e.g. "1 minute"; default: catch up, stop',
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand except `list` stores its handler in `args.run`."""
    parser = _Parser(
        prog="tallymill",
        description=tallymill.__doc__,
        epilog=_ARGUMENT_FILES_HELP,
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="SETTING=VALUE",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    data_help = "folder that holds each input table as NAME.parquet"

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    convert = add_command("convert", _convert)
    convert.add_argument(
        "exports", help="folder with transactions.csv, accounts.csv and customers.csv"
    )
    convert.add_argument("data", help=data_help)
    _add_path_overrides(convert, [*schemas.BANK_SCHEMAS])

    report = add_command("report", _report)
    report.add_argument("data", help=data_help)
    report.add_argument("reports", help="folder that gets one table per report")
    _add_path_overrides(report, REPORTS)
    report.add_argument(
        "--only", nargs="+", default=REPORTS, choices=REPORTS, metavar="REPORT"
    )
    _add_format_argument(report)
    report.add_argument(
        "--journal",
        metavar="PATH",
        help="add this run's stages and row counts to a stored journal",
    )
    report.add_argument(
        "--medium-from",
        type=_parse_amount,
        default=DEFAULT_CUTOFFS.medium_from,
        metavar="AMOUNT",
    )
    report.add_argument(
        "--high-above",
        type=_parse_amount,
        default=DEFAULT_CUTOFFS.high_above,
        metavar="AMOUNT",
    )

    verify = add_command("verify", _verify)
    verify.add_argument("reports", help="folder with one table per report")
    _add_format_argument(verify)

    close = add_command("close", _close)
    close.add_argument("month", type=_parse_month, help="as YYYY-MM")
    close.add_argument("data", help=data_help)
    close.add_argument(
        "editions", help="folder that gets a subfolder of reports for each month"
    )

    compact = add_command("compact", _compact)
    compact.add_argument(
        "table", help="folder with a subfolder year_month=YYYY-MM for each month"
    )
    compact.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, metavar="BYTES"
    )

    erase = add_command("erase", _erase)
    erase.add_argument("data", help=data_help)
    erase.add_argument(
        "work", help="folder for progress; naming it again completes a stopped run"
    )
    erase.add_argument(
        "--also",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=PATH",
        help="more tables",
    )

    pseudonymize = add_command("pseudonymize", _pseudonymize)
    pseudonymize.add_argument("data", help=data_help)
    pseudonymize.add_argument("copies", help="folder that gets the three copies")

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("data", help=data_help)
    _add_save_arguments(query)

    update = add_command("update", _update)
    update.add_argument("table", choices=UPDATES)
    update.add_argument("data", help=data_help)
    update.add_argument("target", help="folder of the stored table")
    _add_save_arguments(update)

    csv_stream = add_command("ingest", _ingest)
    csv_stream.add_argument("landing", help="folder in which the CSV files arrive")
    _add_stream_arguments(csv_stream)

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=[*LIVE_REPORTS, *FEED_STREAMS, OPENING_MATCHES_JOB]
    )
    stream.add_argument("data", help=data_help)
    _add_stream_arguments(stream)
    _add_save_arguments(stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:34}{inspect.getdoc(query)}\n" for name, query in QUERIES.items()
            ),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(args.log_level)
    args.run(build_session(f"tallymill {args.command}", dict(args.conf)), args)
