"""The three summary reports of the merged table.

All three are based on sums, so they are defined on a rollup in which each row aggregates any number of merged rows:
`rows` is their count, and `amount`, `balance`, `deposits` and `withdrawals` are their sums. The merged table is the
rollup at its finest grain. The batch job uses a much smaller rollup and never builds the merged table for summaries.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tallymill.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    amount_if_kind,
    exact_mean,
    total,
)
from tallymill.operators.checks import require_columns
from tallymill.operators.rows import union_tables
from tallymill.plans.merge import (
    ACTIVITY_SUM_COLUMNS,
    AccountGroup,
    Holders,
    join_summary_to_holders,
    sum_activity,
)
from tallymill.sources.tables import BankTables
from tallymill.workspace import checkpoint

REQUIRED_COLUMNS = (
    "customer_id",
    "account_id",
    "amount",
    "transaction_type",
    "year_month",
    "account_type",
    "balance",
)


def sum_monthly_flows(rollup: DataFrame) -> DataFrame:
    """Sum deposits and withdrawals per account and month. Both are 0.00 if a month has only other transaction types."""
    return rollup.groupBy("account_id", "year_month").agg(
        total("deposits").alias("total_deposit"),
        total("withdrawals").alias("total_withdrawal"),
    )


def sum_balances(rollup: DataFrame) -> DataFrame:
    """Sum balances per account type and month, weighted by activity: each balance counts once per merged row."""
    return rollup.groupBy("account_type", "year_month").agg(
        total("balance").alias("total_balance")
    )


def average_amounts(rollup: DataFrame) -> DataFrame:
    """Compute each customer's mean transaction amount to six decimal places. Withdrawals are not negated."""
    return rollup.groupBy("customer_id").agg(
        exact_mean(F.sum("amount"), F.sum("rows")).alias("avg_transaction_amount")
    )


class Summary(NamedTuple):
    """A summary's aggregation function and the grouping columns its rollup needs in addition to the account.

    A `per_account` summary never aggregates across accounts.
    """

    compute: Callable[[DataFrame], DataFrame]
    kept_apart: set[str]
    per_account: bool = False


SUMMARIES = {
    "total_deposits_withdrawals": Summary(
        sum_monthly_flows, {"year_month"}, per_account=True
    ),
    "total_balance_by_account_type": Summary(
        sum_balances, {"year_month", "account_type", "balance"}
    ),
    "avg_transaction_per_customer": Summary(average_amounts, {"customer_id"}),
}


def analyze(merged_df: DataFrame) -> dict[str, DataFrame]:
    """Return the three summaries of a merged table, keyed by name. Empty input yields three empty summaries."""
    require_columns(merged_df, REQUIRED_COLUMNS, "merged_data")
    rollup = merged_df.withColumns(
        {
            "rows": when(isnotnull("amount"), 1),
            "deposits": amount_if_kind(DEPOSIT),
            "withdrawals": amount_if_kind(WITHDRAWAL),
        }
    )
    return {name: summary.compute(rollup) for name, summary in SUMMARIES.items()}


def analyze_tables(
    tables: BankTables,
    names: Sequence[str] = tuple(SUMMARIES),
    holders: Holders | None = None,
) -> dict[str, DataFrame]:
    """Compute the named summaries directly from the bank tables, with a single scan of the transactions.

    Pass `holders` if available to avoid joining accounts and customers again.
    """
    if not names:
        return {}
    rollup = roll_up(
        tables,
        {column for name in names for column in SUMMARIES[name].kept_apart},
        holders,
    )
    if len(names) > 1:
        rollup = checkpoint(rollup)
    return {name: SUMMARIES[name].compute(rollup) for name in names}


def analyze_groups(
    groups: Sequence[tuple[AccountGroup, Holders]], names: Sequence[str]
) -> dict[str, DataFrame]:
    """Compute the named summaries from the monthly aggregates of `group_by_account`, without scanning transactions."""
    group_cols = {column for name in names for column in SUMMARIES[name].kept_apart}
    rollups = [
        roll_up(group, group_cols, holders, group.activity) for group, holders in groups
    ]

    def compute_summary(summary: Summary) -> DataFrame:
        return (
            union_tables(map(summary.compute, rollups))
            if summary.per_account
            else summary.compute(union_tables(rollups))
        )

    return {name: compute_summary(SUMMARIES[name]) for name in names}


def roll_up(
    tables: BankTables,
    group_cols: Collection[str],
    holders: Holders | None = None,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Return the merged data aggregated by account and `group_cols`.

    Transactions are aggregated before joining to account holders, so accounts with many transactions or holders do
    not skew the join. Pass `activity` if the transactions are already aggregated.
    """
    if activity is None:
        activity = sum_activity(tables.transactions, monthly="year_month" in group_cols)
    holder_cols = sorted(set(group_cols) - {"year_month"})
    joined_df = (
        holders.credit(activity, *holder_cols)
        if holders
        else join_summary_to_holders(activity, tables, *holder_cols)
    )
    rollup = joined_df.withColumns(
        {name: col(name) * col("copies") for name in ACTIVITY_SUM_COLUMNS}
    ).drop("copies")
    return (
        rollup.withColumn("balance", col("balance") * col("rows"))
        if "balance" in group_cols
        else rollup
    )
