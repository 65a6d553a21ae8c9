"""Build the merged table by joining complete transaction, account and customer rows.

Ids match exactly and nothing is deduplicated, so a transaction on an account with two holders yields two merged rows.
Accounts and customers are joined first, so transactions are shuffled at most once.

Reports that only count or sum merged rows can avoid the fan-out by using `join_weighted` or `join_summary_to_holders`.
Both add a `copies` weight column with the number of merged rows that each row represents.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, isnull, lit, when

from tallymill.functions.dates import month_number, month_start, year_month
from tallymill.functions.money import DEPOSIT, WITHDRAWAL, amount_if_kind, total_or_zero
from tallymill.operators.checks import require_rows
from tallymill.operators.rows import (
    dates_to_timestamps,
    drop_incomplete,
    first_per_key,
    is_complete,
)
from tallymill.operators.skew import (
    FAN_OUT_GRANULARITY,
    KeySpread,
    find_hot_keys,
    fits_broadcast,
    salted_join,
)
from tallymill.sources.buckets import Bucketed
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import BankTables, DataFolder
from tallymill.workspace import checkpoint

HOLDER_DETAIL_COLUMNS = ("account_type", "balance", "customer_name", "join_date")
ACTIVITY_SUM_COLUMNS = ("rows", "amount", "deposits", "withdrawals")

_PROBE_ROWS = 20


def _join_accounts(
    tables: BankTables, customers: DataFrame, how: str = "inner", fans_out: bool = False
) -> DataFrame:
    """Join complete account rows to customer data, salting because one customer may hold many accounts."""
    accounts = drop_incomplete(tables.accounts)
    return salted_join(
        accounts,
        customers,
        ["customer_id"],
        how,
        sample_from=tables.accounts,
        fans_out=fans_out,
    )


def get_account_holders(tables: BankTables, how: str = "inner") -> DataFrame:
    """Join complete account rows to complete customer rows."""
    return _join_accounts(tables, drop_incomplete(tables.customers), how, fans_out=True)


@dataclass(frozen=True)
class Holders:
    """Account holder rows, materialised and sized once for reuse in joins on `account_id`.

    If `in_buckets` is set, the rows are bucketed like the transactions and contain no hot keys. They use a plain
    bucketed join, because salting or changing the partition count would reshuffle both tables.
    """

    rows: DataFrame
    is_small: bool
    in_buckets: bool = False

    @classmethod
    def of(cls, holders: DataFrame) -> "Holders":
        df = checkpoint(holders)
        return cls(df, fits_broadcast(df))

    def join(
        self,
        transactions: DataFrame,
        how: str = "inner",
        sample_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join complete transactions to their holders, shuffling only if the holders are too large to broadcast."""
        facts = drop_incomplete(transactions)
        sample_from = transactions if sample_from is None else sample_from
        if self.is_small:
            return facts.join(broadcast(self.rows), "account_id", how)
        if self.in_buckets:
            return facts.join(self.rows, "account_id", how)
        # Sampling a proxy table identifies the hot keys, but not the number of transactions.
        bounded = sample_from is transactions
        return salted_join(
            facts,
            self.rows,
            ["account_id"],
            how,
            sample_from=sample_from,
            fans_out=True,
            bounded=bounded,
        )

    def merge(
        self, transactions: DataFrame, sample_from: DataFrame | None = None
    ) -> DataFrame:
        """Return merged rows without casting dates. `transactions` may be a stream and may have extra columns."""
        keys = [
            key for key in ("customer_id", "account_id") if key in self.rows.columns
        ]
        return self.join(transactions, sample_from=sample_from).select(
            *keys,
            *(column for column in transactions.columns if column not in keys),
            year_month("transaction_date").alias("year_month"),
            *(column for column in self.rows.columns if column not in keys),
        )

    def copies(self, *holder_cols: str) -> DataFrame:
        """Count these rows per account and `holder_cols`, as in `holder_copies`."""
        return self.rows.groupBy("account_id", *holder_cols).agg(
            count("*").alias("copies")
        )

    def credit(self, summary: DataFrame, *holder_cols: str) -> DataFrame:
        """Join a per-account summary to these holders, as in `join_summary_to_holders`."""
        weights = self.copies(*holder_cols)
        if self.in_buckets:
            return weights.join(summary, "account_id")
        return salted_join(weights, summary, ["account_id"], sample_from=self.rows)


def sum_activity(
    transactions: DataFrame, *labels: str, monthly: bool = True
) -> DataFrame:
    """Aggregate complete transactions into `ACTIVITY_SUM_COLUMNS` per account and `year_month` (null unless `monthly`).

    `labels` are additional grouping columns. Nulls in them do not make a transaction incomplete.
    """
    month = month_start("transaction_date") if monthly else lit(None).cast("date")
    return (
        transactions.where(
            is_complete(
                column for column in transactions.columns if column not in labels
            )
        )
        .groupBy("account_id", month.alias("month"), *labels)
        .agg(
            count("*").alias("rows"),
            F.sum("amount").alias("amount"),
            F.sum(amount_if_kind(DEPOSIT)).alias("deposits"),
            F.sum(amount_if_kind(WITHDRAWAL)).alias("withdrawals"),
        )
        .select(
            "account_id",
            year_month("month").alias("year_month"),
            *labels,
            *ACTIVITY_SUM_COLUMNS,
        )
    )


@dataclass(frozen=True, kw_only=True)
class AccountGroup(BankTables):
    """Bank tables with transactions limited to a subset of accounts, plus their `activity` from `sum_activity`."""

    activity: DataFrame


def group_by_account(
    tables: BankTables,
    folder: str,
    transactions: Bucketed | None = None,
    activity: Bucketed | None = None,
    transaction_count: int | None = None,
) -> list[tuple[AccountGroup, Holders]]:
    """Bucket transactions, monthly totals and holders by account under `folder`, and return disjoint account groups.

    The first group holds the non-skewed accounts and can be aggregated and joined without a shuffle. Accounts skewed
    by transaction or holder count get separate groups. Pass already bucketed `transactions`, optionally with their
    `activity`, to reuse them. Otherwise the transactions are counted first, unless `transaction_count` is given.
    """
    if transactions is None:
        key_spread = KeySpread.of(
            tables.transactions, ["account_id"], transaction_count
        )
        transactions = Bucketed.store(
            drop_incomplete(tables.transactions),
            key_spread,
            join_path(folder, "transactions"),
        )
    if activity is None:
        activity = transactions.transform(sum_activity).save(
            join_path(folder, "activity")
        )
    holders = Bucketed.store(
        checkpoint(get_account_holders(tables)),
        transactions.spread,
        join_path(folder, "holders"),
    )
    bucketed_parts, *hot_parts = zip(
        transactions.parts, activity.parts, holders.parts, strict=True
    )
    holder_spread = replace(
        holders.spread,
        hot=find_hot_keys(holders.parts[0], ["account_id"], FAN_OUT_GRANULARITY),
    )
    (regular_txns, regular_totals, regular_holders), (
        fan_out_txns,
        fan_out_totals,
        fan_out_holders,
    ) = zip(*map(holder_spread.split, bucketed_parts), strict=True)
    groups = [
        (
            regular_txns,
            regular_totals,
            Holders(regular_holders, fits_broadcast(regular_holders), in_buckets=True),
        )
    ]
    groups += [
        (txns, totals, Holders(hot_holders, fits_broadcast(hot_holders)))
        for txns, totals, hot_holders in hot_parts
    ]
    if fan_out_txns is not None:
        # Avoid a broadcast: the single task reading a high fan-out account's bucket would produce all its merged rows.
        groups.append(
            (fan_out_txns, fan_out_totals, Holders(fan_out_holders, is_small=False))
        )
    return [
        (
            AccountGroup(txns, tables.accounts, tables.customers, activity=totals),
            group_holders,
        )
        for txns, totals, group_holders in groups
    ]


def join_holders(
    transactions: DataFrame, holders: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Run `Holders.merge` for holder rows that are used only once."""
    return Holders.of(holders).merge(transactions, sample_from)


def join_tables(tables: BankTables, *holder_cols: str) -> DataFrame:
    """Return merged rows with only the selected `HOLDER_DETAIL_COLUMNS`, without validating inputs or casting dates."""
    return join_holders(
        tables.transactions,
        get_account_holders(tables).select("customer_id", "account_id", *holder_cols),
    )


def merge_tables(tables: BankTables, check_inputs: bool = True) -> DataFrame:
    """Build the full merged table, with dates cast to timestamps at midnight UTC.

    With `check_inputs`, an empty input raises an error. An input that is empty only after cleaning is allowed.
    """
    if check_inputs:
        require_rows(tables.items())
    return dates_to_timestamps(
        join_holders(tables.transactions, get_account_holders(tables))
    )


def has_merged_rows(tables: BankTables) -> bool:
    """Return whether the merged table has any rows. Join the tables only if probing a few keys finds no match."""
    transactions, accounts, customers = (
        drop_incomplete(table) for _, table in tables.items()
    )

    def probe_keys(source: DataFrame, key: str, target: DataFrame) -> DataFrame:
        return target.where(
            col(key).isin({row[key] for row in source.select(key).take(_PROBE_ROWS)})
        )

    if not probe_keys(
        probe_keys(transactions, "account_id", accounts), "customer_id", customers
    ).isEmpty():
        return True
    if customers.isEmpty() or accounts.isEmpty():
        return False
    # Probe in reverse too: transactions sorted by account start with only one or two ids, which may be orphan keys.
    if not probe_keys(
        probe_keys(customers, "customer_id", accounts), "account_id", transactions
    ).isEmpty():
        return True
    referenced_ids = transactions.select("account_id").distinct()
    return (
        not holder_copies(tables)
        .join(referenced_ids, "account_id", "left_semi")
        .isEmpty()
    )


def holder_copies(tables: BankTables, *holder_cols: str) -> DataFrame:
    """Compute `copies`, the number of merged rows per transaction, for each account and `holder_cols` combination."""
    customer_cols = [
        column
        for column in tables.customers.columns
        if column in ("customer_id", *holder_cols)
    ]
    customers = drop_incomplete(tables.customers).groupBy(*customer_cols).count()
    return (
        _join_accounts(tables, customers)
        .groupBy("account_id", *holder_cols)
        .agg(F.sum("count").alias("copies"))
    )


def get_first_holders(tables: BankTables) -> DataFrame:
    """Return each account's first `get_account_holders` row, ordered by `customer_id`, then `HOLDER_DETAIL_COLUMNS`."""
    customers = first_per_key(
        drop_incomplete(tables.customers),
        ["customer_id"],
        ["customer_name", "join_date"],
    )
    return first_per_key(
        _join_accounts(tables, customers),
        ["account_id"],
        ["customer_id", *HOLDER_DETAIL_COLUMNS],
    )


def join_weighted(
    tables: BankTables, *holder_cols: str, holders: Holders | None = None
) -> DataFrame:
    """Join like `join_tables`, but collapse holders with equal `holder_cols` into one row weighted by `copies`.

    Pass precomputed `holders` to avoid joining accounts and customers again.
    """
    if holders is None:
        return join_holders(tables.transactions, holder_copies(tables, *holder_cols))
    weights = holders.copies(*holder_cols)
    return Holders(
        weights, holders.is_small or fits_broadcast(weights), holders.in_buckets
    ).merge(tables.transactions)


def join_summary_to_holders(
    summary: DataFrame, tables: BankTables, *holder_cols: str
) -> DataFrame:
    """Join per-account transaction aggregates to the account holders, adding `holder_cols` and `copies`.

    Pre-aggregating shrinks the join and removes skew from hot accounts.
    """
    return salted_join(
        holder_copies(tables, *holder_cols),
        summary,
        ["account_id"],
        sample_from=tables.accounts,
    )


def aggregate_monthly_by_holder(tables: BankTables, *agg_exprs: Column) -> DataFrame:
    """Aggregate transactions per account and `month_number`, then join each holder's `customer_id`."""
    month = month_number("transaction_date").alias("month")
    by_account = (
        drop_incomplete(tables.transactions)
        .groupBy("account_id", month)
        .agg(*agg_exprs)
    )
    return join_summary_to_holders(by_account, tables, "customer_id")


def weighted_sum(column: str) -> Column:
    """Sum a column weighted by `copies`, which equals its total in the merged table."""
    return F.sum(col(column) * col("copies"))


def weighted_money_sum(column: str) -> Column:
    """Return the `weighted_sum` of a monetary column, defaulting to zero."""
    return total_or_zero(weighted_sum(column))


def count_merged_rows(tables: BankTables, activity: DataFrame | None = None) -> int:
    """Count merged rows without materialising them. Pass `activity` to avoid scanning the transactions."""
    if activity is None:
        by_account = drop_incomplete(tables.transactions).groupBy("account_id").count()
    else:
        by_account = activity.groupBy("account_id").agg(F.sum("rows").alias("count"))
    return (
        join_summary_to_holders(by_account, tables)
        .agg(weighted_sum("count"))
        .first()[0]
        or 0
    )


def sum_by_customer(tables: BankTables) -> DataFrame:
    """Return each customer's merged row count (`transaction_count`) and total amount (`volume`)."""
    by_account = (
        drop_incomplete(tables.transactions)
        .groupBy("account_id")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    return (
        join_summary_to_holders(by_account, tables, "customer_id")
        .groupBy("customer_id")
        .agg(
            weighted_sum("rows").alias("transaction_count"),
            weighted_money_sum("amount").alias("volume"),
        )
    )


def merge_keeping_unmatched(tables: BankTables) -> DataFrame:
    """Left-join the tables and add a `match_status` of matched, no_account or no_customer. Dates are not cast."""
    joined = Holders.of(get_account_holders(tables, "left")).join(
        tables.transactions, "left"
    )
    status = (
        when(isnull("customer_id"), "no_account")
        .when(isnull("join_date"), "no_customer")
        .otherwise("matched")
    )
    return joined.select(
        *tables.transactions.columns,
        "customer_id",
        *HOLDER_DETAIL_COLUMNS,
        status.alias("match_status"),
    )


def merge_first_holders(tables: BankTables) -> DataFrame:
    """Join each transaction row to only the first holder of its account, avoiding the fan-out."""
    return dates_to_timestamps(
        join_holders(tables.transactions, get_first_holders(tables))
    )


def merge_latest_per_transaction(tables: BankTables) -> DataFrame:
    """Return the latest merged row per transaction id, breaking ties by value so the result is deterministic."""
    order_by = [
        desc("transaction_date"),
        "customer_id",
        "account_id",
        "amount",
        "transaction_type",
    ]
    return first_per_key(merge_first_holders(tables), ["transaction_id"], order_by)


def merged_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide fact table of transactions with their accounts and customers."""
    return merge_tables(DataFolder(spark, data_dir).bank())


def merged_data_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table including transactions without an account or customer, flagged by match status."""
    return merge_keeping_unmatched(DataFolder(spark, data_dir).bank())


def merged_data_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table deduplicated by transaction id."""
    return merge_latest_per_transaction(DataFolder(spark, data_dir).bank())
