"""Batch job that builds and writes the reports from the three bank tables.

Each report fully overwrites its table and the job keeps no other state. To recover from an interrupted run, rerun
the job; until then, any tables it did not reach still contain the previous run's output.

A full run shuffles the transactions once, into a scratch table bucketed by account, and caches nothing. That table is
read once for the monthly aggregates shared by all summaries, and once for the classified table, from which the last
two reports are derived. Accounts and customers are joined once.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import DecimalType

from tallymill.functions.classes import DEFAULT_CUTOFFS, Cutoffs
from tallymill.operators.checks import require_rows
from tallymill.operators.rows import (
    dates_to_timestamps,
    union_tables,
    union_with_source_label,
)
from tallymill.plans.analysis import SUMMARIES, analyze_groups, analyze_tables
from tallymill.plans.enrichment import (
    EMPTY_MERGE_MESSAGE,
    ClassTally,
    classify,
    enrich_stored,
    enrich_tables,
    compute_class_stats,
)
from tallymill.plans.journal import ProgressTracker
from tallymill.plans.merge import (
    Holders,
    get_account_holders,
    count_merged_rows,
    group_by_account,
    has_merged_rows,
)
from tallymill.schemas import REPORT_SCHEMAS
from tallymill.sources.buckets import Bucketed
from tallymill.sources.export import (
    default_format,
    overwrite_table,
    require_no_input_overlap,
    require_export_paths,
)
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import (
    BankTables,
    DataFolder,
    TablePaths,
    get_input_paths,
    load_bank,
    read_table,
)
from tallymill.workspace import new_folder, scratch_folder

log = logging.getLogger(__name__)

REPORTS = tuple(REPORT_SCHEMAS)

# The SQL expression summed to produce each report's control total.
CONTROL_VALUES = {
    "total_deposits_withdrawals": "total_deposit + total_withdrawal",
    "total_balance_by_account_type": "total_balance",
    "avg_transaction_per_customer": "avg_transaction_amount",
    "classified_data": "amount",
    "weekly_aggregates": "transaction_count",
    "largest_transactions": "amount",
}


def report_paths(folder: str) -> dict[str, str]:
    """Map each report name to its subfolder of `folder`."""
    return {name: join_path(folder, name) for name in REPORTS}


def load_reports(
    spark: SparkSession, paths: Mapping[str, str], table_format: str | None = None
) -> dict[str, DataFrame]:
    """Load the current version of each report in `paths`."""
    table_format = table_format or default_format(spark)
    return {
        name: read_table(spark, str(path), REPORT_SCHEMAS[name], table_format)
        for name, path in paths.items()
    }


def run_batch(
    spark: SparkSession,
    input_paths: TablePaths,
    output_paths: Mapping[str, str],
    table_format: str | None = None,
    *,
    reports: Sequence[str] = REPORTS,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    on_written: Callable[[str], None] | None = None,
    journal: str | None = None,
    transactions: Bucketed | None = None,
    activity: Bucketed | None = None,
) -> dict[str, DataFrame]:
    """Load, validate and merge the bank tables, overwrite the selected reports in order, and return them reloaded.

    An input with multiple locations, such as historical data and incremental loads, can be given as a list of paths.
    The output format defaults to Delta if the session supports it, and Parquet otherwise.
    `on_written` is called with each report's name as soon as its write completes, for example to notify consumers.
    Each stage is logged. If a `journal` folder is given, it is also recorded there, at the cost of counting its rows.
    If the merge is empty, nothing is written: summaries are returned empty, and enrichments raise an error.
    Pass `transactions` already bucketed by account to override that input path. If their monthly aggregates are
    bucketed the same way, pass those as `activity`.
    """
    exit_stack = ExitStack()
    try:
        if unknown := [name for name in reports if name not in REPORTS]:
            raise ValueError(f"Unknown reports: {unknown}")
        require_export_paths(reports, output_paths)
        table_format, progress = table_format or default_format(spark), ProgressTracker(
            spark, journal
        )
        summaries = [name for name in reports if name in SUMMARIES]
        enrichments = [name for name in reports if name not in SUMMARIES]

        with progress.stage("load") as stage:
            tables = load_bank(
                spark, input_paths, transactions.rows if transactions else None
            )
            source_paths = [
                path
                for name in input_paths
                if input_paths[name]
                for path in get_input_paths(input_paths, name)
            ]
            for name in reports:
                require_no_input_overlap(
                    spark, filter(None, [*source_paths, journal]), output_paths[name]
                )
            get_transaction_count = cache(tables.transactions.count)
            stage.count_rows = lambda: get_transaction_count() + _count_total_rows(
                [tables.accounts, tables.customers]
            )

        with progress.stage("transform") as stage:
            if not (has_matches := has_merged_rows(tables)):
                require_rows(tables.items())
            if (
                use_bucketing := has_matches
                and bool(summaries)
                and "classified_data" in reports
            ):
                folder = exit_stack.enter_context(scratch_folder(spark, "batch"))
                num_rows_to_write = None if transactions else get_transaction_count()
                groups = group_by_account(
                    tables, folder, transactions, activity, num_rows_to_write
                )
            else:
                groups = (
                    [(tables, Holders.of(get_account_holders(tables)))]
                    if "classified_data" in reports
                    else []
                )
            monthly_totals = (
                union_tables(group.activity for group, _ in groups)
                if use_bucketing
                else None
            )
            stage.count_rows = cache(lambda: count_merged_rows(tables, monthly_totals))
            get_merged_count = stage.count_rows

        with progress.stage("analyze") as stage:
            report_dfs = (
                analyze_groups(groups, summaries)
                if use_bucketing
                else analyze_tables(tables, summaries)
            )
            stage.count_rows = lambda: _count_total_rows(report_dfs.values())

        written_dfs = {}

        @cache
        def get_class_stats() -> ClassTally:
            """Compute class statistics. The journal needs them before the classified write; the export reuses them."""
            classified_df = written_dfs.get("classified_data")
            return (
                compute_class_stats(tables, groups, cutoffs)
                if classified_df is None
                else ClassTally.of(classified_df)
            )

        def count_enrichment_rows(name: str) -> int:
            if name in report_dfs:
                return get_merged_count()
            return enrich_tables(
                tables,
                name,
                cutoffs,
                get_class_stats() if set(reports) == set(REPORTS) else None,
            ).count()

        with progress.stage("enrich") as stage:
            if enrichments and not has_matches:
                raise ValueError(EMPTY_MERGE_MESSAGE)
            if groups:
                merged_df = union_tables(
                    holders.merge(group.transactions) for group, holders in groups
                )
                report_dfs["classified_data"] = classify(
                    dates_to_timestamps(merged_df), cutoffs
                )
            stage.count_rows = lambda: sum(map(count_enrichment_rows, enrichments))

        with progress.stage("export", table_format) as stage:
            if not has_matches:
                log.warning(
                    "No transaction survives the merge; %s left untouched.",
                    ", ".join(reports),
                )
                return report_dfs
            for name in dict.fromkeys(reports):
                df = (
                    report_dfs[name]
                    if name in report_dfs
                    else _build_derived_report(
                        name, tables, written_dfs, cutoffs, get_class_stats
                    )
                )
                overwrite_table(df, output_paths[name], table_format)
                written_dfs |= load_reports(
                    spark, {name: output_paths[name]}, table_format
                )
                if on_written:
                    on_written(name)
            stage.count_rows = lambda: _count_total_rows(written_dfs.values())
        return written_dfs
    except Exception:
        log.exception("The batch job failed.")
        raise
    finally:
        exit_stack.close()


def _count_total_rows(tables: Iterable[DataFrame]) -> int:
    marker_dfs = [df.select(lit(True).alias("is_row")) for df in tables]
    return union_tables(marker_dfs).count() if marker_dfs else 0


def _build_derived_report(
    name: str,
    tables: BankTables,
    written_dfs: Mapping[str, DataFrame],
    cutoffs: Cutoffs,
    get_class_stats: Callable[[], ClassTally],
) -> DataFrame:
    """Build the weekly counts or largest transactions, skipping the join if this run wrote the classified table."""
    if "classified_data" in written_dfs:
        return enrich_stored(written_dfs["classified_data"], name, get_class_stats())
    return enrich_tables(tables, name, cutoffs)


def compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each report's row count and exact sum, for comparing runs and reconciling with downstream copies."""

    def select_control_values(name: str) -> DataFrame:
        value = expr(CONTROL_VALUES[name]).cast(DecimalType(38, 6))
        df = reports[name].select(value.alias("value"), lit(True).alias("is_row"))
        # Append an all-null row so that empty reports still appear in the output.
        return union_tables([df, df.sparkSession.range(1, numPartitions=1).select()])

    by_report = union_with_source_label(
        ((name, select_control_values(name)) for name in reports), "output_name"
    ).groupBy("output_name")
    return by_report.agg(
        count("is_row").alias("row_count"), F.sum("value").alias("control_total")
    )


def _run_in_new_folder(
    spark: SparkSession, data_dir: str, reports: Sequence[str]
) -> dict[str, DataFrame]:
    output_paths = report_paths(new_folder(spark, "reports"))
    return run_batch(
        spark, DataFolder(spark, data_dir).bank_paths(), output_paths, reports=reports
    )


def _run_single_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _run_in_new_folder(spark, data_dir, [name])[name]


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six reports and return their control totals."""
    return compute_control_totals(_run_in_new_folder(spark, data_dir, REPORTS))


def total_deposits_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of monthly deposits and withdrawals per account."""
    return _run_single_report(spark, data_dir, "total_deposits_withdrawals")


def total_balance_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of balances summed over each month's transactions, by account type."""
    return _run_single_report(spark, data_dir, "total_balance_by_account_type")


def avg_transaction_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of the mean transaction amount per customer."""
    return _run_single_report(spark, data_dir, "avg_transaction_per_customer")


def classified_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all merged rows, classified as low, medium or high."""
    return _run_single_report(spark, data_dir, "classified_data")


def weekly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of transaction counts per amount class and week of the year."""
    return _run_single_report(spark, data_dir, "weekly_aggregates")


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of the largest transaction in each amount class."""
    return _run_single_report(spark, data_dir, "largest_transactions")
