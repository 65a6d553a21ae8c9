"""Historical account states, reconstructed from the change log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tallymill.functions.dates import month_label, month_number, utc_date
from tallymill.functions.money import total
from tallymill.incremental.messages import CHANGE_ORDER, is_close
from tallymill.operators.ordered import OrderedGroups
from tallymill.operators.rows import (
    drop_incomplete,
    first_per_key,
    is_complete,
    last_per_key,
    union_tables,
)
from tallymill.sources.export import overwrite_table
from tallymill.sources.tables import DataFolder, read_table
from tallymill.workspace import new_folder

STATE_COLUMNS = ("customer_id", "account_type", "balance")

_PRE_LOG_SENTINEL = -1


def build_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per period in which an account was open and unchanged.

    `valid_to` is exclusive, or null for the current version.
    """
    valid_changes = changes.where(isnotnull("account_id"))
    # The outer struct is never null, which distinguishes "closed" from "no previous entry".
    state = struct(when(~is_close(), struct(*STATE_COLUMNS)).alias("open"))
    states = valid_changes.groupBy("account_id", "changed_at").agg(
        max_by(state, "change_id").alias("state")
    )
    transitions = (
        OrderedGroups.of(
            states, ["account_id"], ["changed_at"], sample_from=valid_changes
        )
        .previous("earlier", col("state"))
        .where(~col("state").eqNullSafe(col("earlier")))
        .following("valid_to", col("changed_at"))
    )
    return transitions.rows.where(isnotnull("state.open")).select(
        "account_id", col("changed_at").alias("valid_from"), "valid_to", "state.open.*"
    )


def attach_account_state(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join each message to its account's latest change at or before `received_at`.

    Messages and changes are unioned into one timeline per account, and the latest change is forward-filled. Each
    message matches at most one change, so there is no join fan-out.
    """
    change_cols = ("change_id", "change_kind", "account_type", "balance")
    messages = feed.select("delivery_id", "received_at", "account_id", "amount")
    change_events = changes.where(isnotnull("account_id")).select(
        "account_id",
        col("changed_at").alias("received_at"),
        struct("changed_at", *change_cols).alias("change"),
    )
    timeline = OrderedGroups.of(
        union_tables([messages, change_events]), ["account_id"], ["received_at"]
    )
    return (
        timeline.running_max("latest", col("change"))
        .rows.where(isnull("change"))
        .select(*messages.columns, *(f"latest.{name}" for name in change_cols))
    )


def _get_monthly_states(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each account's initial state and its latest valid change in each month that has one."""
    columns = ["account_id", "account_type", "balance"]
    dedup_order = [desc("balance"), "account_type"]
    initial = first_per_key(
        drop_incomplete(accounts.select(*columns)), ["account_id"], dedup_order
    )
    valid_changes = changes.where(
        isnotnull("account_id") & (is_close() | is_complete(columns))
    )
    latest = last_per_key(
        valid_changes.withColumn("closed", is_close()),
        ["account_id", "month"],
        CHANGE_ORDER,
    )
    states = union_tables(
        [
            initial.withColumns(
                {"month": lit(_PRE_LOG_SENTINEL), "closed": lit(False)}
            ),
            latest,
        ]
    )
    return states.select(*columns, "month", "closed")


def sum_month_end_balances(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Count accounts and sum balances by type at the end of each UTC month in the log, forward-filling states."""
    changes_with_month = changes.withColumn(
        "month", month_number(utc_date("changed_at"))
    )
    next_change_month = lead("month").over(
        Window.partitionBy("account_id").orderBy("month")
    )
    # Pre-aggregate states with the same validity interval before exploding to one row per month.
    interval_totals = (
        _get_monthly_states(accounts, changes_with_month)
        .withColumn("until", next_change_month)
        .where(~col("closed"))
        .groupBy("account_type", "month", "until")
        .agg(count("*").alias("accounts"), F.sum("balance").alias("balance"))
        .withColumn(
            "report_months", changes_with_month.agg(collect_set("month")).scalar()
        )
    )
    report_month = col("report_month")
    return (
        interval_totals.withColumn("report_month", explode("report_months"))
        .where(
            (report_month >= col("month"))
            & (isnull("until") | (report_month < col("until")))
        )
        .groupBy(month_label(report_month).alias("year_month"), "account_type")
        .agg(
            F.sum("accounts").alias("account_count"),
            total("balance").alias("total_balance"),
        )
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of account versions with their validity intervals."""
    versions = build_versions(DataFolder(spark, data_dir).account_changes())
    path = new_folder(spark, "account-history")
    overwrite_table(versions, path)
    return read_table(spark, path, versions.schema)


def feed_with_account_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed message with its account's logged type and balance as of its arrival time."""
    inputs = DataFolder(spark, data_dir)
    return attach_account_state(inputs.feed(), inputs.account_changes())


def month_end_balance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time month-end balances by account type."""
    inputs = DataFolder(spark, data_dir)
    return sum_month_end_balances(inputs.accounts(), inputs.account_changes())
