"""Monthly close: generate the six reports from month-end snapshots of the three tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from tallymill import schemas
from tallymill.functions.dates import midnight_utc, month_start, utc_date
from tallymill.incremental.accounts import with_changes_applied
from tallymill.incremental.messages import snapshot_as_of, build_monthly_versions
from tallymill.operators.rows import (
    drop_incomplete,
    empty_dataframe,
    union_tables,
    union_with_source_label,
)
from tallymill.operators.skew import KeySpread, anti_join_keys
from tallymill.plans.batch import compute_control_totals, report_paths, run_batch
from tallymill.plans.merge import sum_activity
from tallymill.sources.buckets import Bucketed
from tallymill.sources.csv_files import parse_archive
from tallymill.sources.export import require_no_input_overlap, write_once
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import BankTables, DataFolder
from tallymill.workspace import new_folder, scratch_folder

_RESULT_SCHEMA = "close_month string, output_name string, row_count bigint, control_total decimal(38,6)"


def _next_month_start(month: date) -> Column:
    return add_months(month_start(lit(month)), 1)


def snapshot_dimensions_at_month_end(
    data: DataFolder, month: date
) -> dict[str, DataFrame]:
    """Return accounts and customers as of the end of a UTC month, applying account changes and adding new customers."""
    next_month = _next_month_start(month)
    exported = drop_incomplete(
        parse_archive(data.csv_lines("customers"), schemas.CUSTOMERS)
    )
    new_customers = anti_join_keys(
        exported.where(col("join_date") < next_month),
        data.customers().select("customer_id"),
    )
    changes = data.account_changes().where(col("changed_at") < midnight_utc(next_month))
    return {
        "accounts": with_changes_applied(data.accounts(), changes),
        "customers": data.customers().unionByName(new_customers),
    }


def close_month(data: DataFolder, month: date, output_dir: str) -> dict[str, DataFrame]:
    """Write the six reports to the `yyyy-MM` subfolder of `output_dir`, then read them back and return them.

    Each close is independent of the others and idempotent, so it can be rerun after an interruption.
    """
    return close_months(data, [month], output_dir)[_format_month(month)]


def close_months(
    data: DataFolder, months: Sequence[date], output_dir: str
) -> dict[str, dict[str, DataFrame]]:
    """Close each month like `close_month`, keyed by `yyyy-MM`. Transactions are bucketed and aggregated only once."""
    if not months:
        return {}
    for month in months:
        require_no_input_overlap(
            data.spark, data.paths(), join_path(output_dir, _format_month(month))
        )
    history = data.transactions()
    feed = data.feed().where(
        col("received_at") < midnight_utc(_next_month_start(max(months)))
    )
    key_spread = KeySpread.of(union_tables([history, feed]), ["account_id"])
    with scratch_folder(data.spark, "versions") as folder:
        versions = Bucketed.store(
            build_monthly_versions(history, feed), key_spread, folder
        )
        totals = versions.transform(
            lambda df: sum_activity(df, "known_from", "replaced_in")
        )
        activity = totals.save(join_path(folder, "activity"))
        return {
            _format_month(month): _write_close_reports(
                data, versions, activity, month, output_dir
            )
            for month in months
        }


def _write_close_reports(
    data: DataFolder,
    versions: Bucketed,
    activity: Bucketed,
    month: date,
    output_dir: str,
) -> dict[str, DataFrame]:
    txn_snapshot, activity_snapshot = (
        table.transform(lambda df: snapshot_as_of(df, month))
        for table in (versions, activity)
    )
    with scratch_folder(data.spark, "close") as folder:
        input_paths = DataFolder(data.spark, folder).bank_paths()
        for name, table in snapshot_dimensions_at_month_end(data, month).items():
            write_once(table, input_paths[name])
        output_paths = report_paths(join_path(output_dir, _format_month(month)))
        return run_batch(
            data.spark,
            input_paths,
            output_paths,
            transactions=txn_snapshot,
            activity=activity_snapshot,
        )


def find_months_to_close(data: DataFolder) -> list[date]:
    """Return the first day of each UTC month with a feed message or account change, in ascending order."""
    timestamps = (
        data.feed()
        .select("received_at")
        .union(data.account_changes().select("changed_at"))
    )
    months = timestamps.select(month_start(utc_date("received_at"))).dropna().distinct()
    return sorted(month for (month,) in months.collect())


def _format_month(month: date) -> str:
    return f"{month.year:04}-{month.month:02}"


def monthly_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every month in the feed and the change log, and return each month's control totals."""
    data = DataFolder(spark, data_dir)
    output_dir = new_folder(spark, "editions")
    reports_by_month = close_months(data, find_months_to_close(data), output_dir)
    totals = {
        month: compute_control_totals(reports)
        for month, reports in reports_by_month.items()
    }
    return (
        union_with_source_label(totals.items(), "close_month")
        if totals
        else empty_dataframe(spark, _RESULT_SCHEMA)
    )
