"""Reports on account balances and activity over time.

Most of these reports pre-aggregate to one row per account and day or month before applying window functions. Window
partition size is then bounded by the date range, regardless of an account's transaction volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last_day,
    lead,
    least,
    length,
    lit,
    sequence,
    unix_date,
    when,
)

from tallymill.functions.dates import (
    day_in_month,
    month_label,
    month_number,
    year_month,
)
from tallymill.functions.money import flow_totals, total_or_zero, signed_amount
from tallymill.operators.folding import aggregate_partitioned
from tallymill.operators.ordered import OrderedGroups
from tallymill.operators.rows import drop_incomplete, union_tables
from tallymill.operators.skew import KeySpread
from tallymill.periods import PERIOD_END, PERIOD_START
from tallymill.schemas import MONEY_TOTAL
from tallymill.sources.tables import DataFolder


def build_statements(transactions: DataFrame) -> DataFrame:
    """Build one row per account and month from its first transaction to its last, including inactive months."""
    active_months = (
        drop_incomplete(transactions)
        .groupBy("account_id", month_number("transaction_date").alias("active_month"))
        .agg(count("*").alias("transaction_count"), *flow_totals())
    )
    window = Window.partitionBy("account_id").orderBy("active_month")
    net = col("total_deposit") - col("total_withdrawal")
    fill_end_month = coalesce(lead("active_month").over(window) - 1, "active_month")
    months = active_months.withColumns(
        {"closing": F.sum(net).over(window), "until": fill_end_month}
    ).withColumn("month", explode(sequence("active_month", "until")))

    def zero_if_inactive(value: Column) -> Column:
        return when(col("month") == col("active_month"), value).otherwise(0)

    return months.select(
        "account_id",
        month_label("month").alias("year_month"),
        zero_if_inactive(col("transaction_count")).alias("transaction_count"),
        (col("closing") - zero_if_inactive(net)).cast(MONEY_TOTAL).alias("opening_net"),
        zero_if_inactive(col("total_deposit")).alias("total_deposit"),
        zero_if_inactive(col("total_withdrawal")).alias("total_withdrawal"),
        col("closing").cast(MONEY_TOTAL).alias("closing_net"),
    )


def build_running_ledger(transactions: DataFrame) -> DataFrame:
    """Return each complete transaction with its account's running net total.

    The total is ordered by date, then by ID as a serial number (shorter IDs first). Tied rows get the same total.
    """
    with_id_length = transactions.withColumn("id_length", length("transaction_id"))
    entries = drop_incomplete(with_id_length).withColumn(
        "signed_amount", signed_amount()
    )
    sort_keys = ["transaction_date", "id_length", "transaction_id"]
    ledgers = OrderedGroups.of(
        entries, ["account_id"], sort_keys, sample_from=with_id_length
    )
    return ledgers.running_sums(net=col("signed_amount")).rows.select(
        "account_id",
        "transaction_id",
        "transaction_date",
        "signed_amount",
        col("net_through").cast(MONEY_TOTAL).alias("running_net"),
    )


def _balance_intervals(
    transactions: DataFrame, accounts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the intervals (`day` to `until`, inclusive) over which an account's end-of-day `balance` is constant."""
    movements = (
        drop_incomplete(transactions)
        .select(
            "account_id",
            col("transaction_date").alias("day"),
            signed_amount().alias("net"),
        )
        .where((col("day") > start_date) & (col("day") <= end_date))
    )
    seed_rows = drop_incomplete(accounts).select(
        "account_id", lit(start_date).alias("day"), "balance"
    )
    daily = aggregate_partitioned(
        union_tables([movements, seed_rows.withColumnRenamed("balance", "stated")]),
        ["account_id", "day"],
        [F.sum("net").alias("net"), F.max("stated").alias("stated")],
        KeySpread.of(
            union_tables(
                table.select("account_id") for table in (transactions, accounts)
            ),
            ["account_id"],
        ),
    )
    desc_window = Window.partitionBy("account_id").orderBy(desc("day"))
    stated = F.max("stated").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    later_net = F.sum("net").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    until = coalesce(date_sub(lag("day").over(desc_window), 1), lit(end_date))
    intervals = daily.select(
        "account_id",
        "day",
        until.alias("until"),
        (stated - total_or_zero(later_net)).alias("balance"),
    )
    return intervals.where(isnotnull("balance"))


def summarise_daily_balances(
    transactions: DataFrame,
    accounts: DataFrame,
    start_date: date = PERIOD_START,
    end_date: date = PERIOD_END,
) -> DataFrame:
    """Compute the average and minimum end-of-day balance and the days overdrawn per account and month.

    Balances are derived backwards from the maximum stated balance, taken as the closing balance on `end_date`.
    Constant-balance intervals are weighted by length to avoid exploding to one row per day.
    """
    months = explode(sequence(month_number("day"), month_number("until")))
    monthly_intervals = (
        _balance_intervals(transactions, accounts, start_date, end_date)
        .withColumn("month", months)
        .withColumn("month", day_in_month("month"))
        .withColumn(
            "days",
            datediff(least("until", last_day("month")), greatest("day", "month")) + 1,
        )
    )
    balance, days = col("balance"), col("days")
    return (
        monthly_intervals.groupBy("account_id", "month")
        .agg(
            (F.sum(balance * days) / F.sum(days))
            .cast(MONEY_TOTAL)
            .alias("avg_balance"),
            F.min(balance).cast(MONEY_TOTAL).alias("min_balance"),
            F.sum(when(balance < 0, days).otherwise(0))
            .cast("int")
            .alias("overdrawn_days"),
        )
        .select(
            "account_id",
            year_month("month").alias("year_month"),
            "avg_balance",
            "min_balance",
            "overdrawn_days",
        )
    )


def find_overdrafts(
    transactions: DataFrame,
    accounts: DataFrame,
    start_date: date = PERIOD_START,
    end_date: date = PERIOD_END,
) -> DataFrame:
    """Find runs of consecutive days with a negative end-of-day balance, derived as in `summarise_daily_balances`."""
    desc_window = Window.partitionBy("account_id").orderBy(desc("day"))
    return (
        _balance_intervals(transactions, accounts, start_date, end_date)
        .withColumn("overdraft", count_if(col("balance") >= 0).over(desc_window))
        .where(col("balance") < 0)
        .groupBy("account_id", "overdraft")
        .agg(
            F.min("day").alias("first_day"),
            F.max("until").alias("last_day"),
            (datediff(F.max("until"), F.min("day")) + 1).alias("day_count"),
            F.min("balance").cast(MONEY_TOTAL).alias("lowest_balance"),
            (F.max("until") == end_date).alias("ongoing"),
        )
        .drop("overdraft")
    )


def sum_rolling_flows(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Aggregate each account's activity over a trailing window of `days` days ending on each date it was active."""
    daily = (
        drop_incomplete(transactions)
        .groupBy("account_id", "transaction_date")
        .agg(count("*").alias("rows"), F.max("amount").alias("largest"), *flow_totals())
    )
    trailing_window = (
        Window.partitionBy("account_id").orderBy("day_number").rangeBetween(1 - days, 0)
    )
    return daily.withColumn("day_number", unix_date("transaction_date")).select(
        "account_id",
        "transaction_date",
        F.sum("rows").over(trailing_window).alias(f"count_{days}d"),
        F.sum("total_deposit")
        .over(trailing_window)
        .cast(MONEY_TOTAL)
        .alias(f"deposit_{days}d"),
        F.sum("total_withdrawal")
        .over(trailing_window)
        .cast(MONEY_TOTAL)
        .alias(f"withdrawal_{days}d"),
        F.max("largest").over(trailing_window).alias(f"max_amount_{days}d"),
    )


def find_dormant_accounts(
    transactions: DataFrame,
    accounts: DataFrame,
    report_date: date = PERIOD_END,
    min_idle_days: int = 180,
) -> DataFrame:
    """Find accounts never used, or idle for at least `min_idle_days`, as of `report_date`.

    Incomplete transactions still count as activity.
    """
    last_activity = (
        transactions.where(col("transaction_date") <= report_date)
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_date"))
    )
    balances = (
        accounts.where(isnotnull("account_id"))
        .groupBy("account_id")
        .agg(F.max("balance").alias("balance"))
    )
    return (
        balances.join(last_activity, "account_id", "left")
        .select(
            "account_id",
            "last_date",
            datediff(lit(report_date), "last_date").alias("idle_days"),
            "balance",
        )
        .where(isnull("last_date") | (col("idle_days") >= min_idle_days))
    )


def monthly_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly statement lines per account, with opening and closing net position."""
    return build_statements(DataFolder(spark, data_dir).transactions())


def running_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each transaction with its account's running total of deposits minus withdrawals."""
    return build_running_ledger(DataFolder(spark, data_dir).transactions())


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's monthly average balance, minimum balance and days overdrawn."""
    folder = DataFolder(spark, data_dir)
    return summarise_daily_balances(folder.transactions(), folder.accounts())


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each overdraft period with its duration and lowest balance, for credit review."""
    folder = DataFolder(spark, data_dir)
    return find_overdrafts(folder.transactions(), folder.accounts())


def rolling_30_day_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's trailing 30-day activity for every date it was active."""
    return sum_rolling_flows(DataFolder(spark, data_dir).transactions())


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts never used or idle for at least 180 days, with their remaining balances."""
    folder = DataFolder(spark, data_dir)
    return find_dormant_accounts(folder.transactions(), folder.accounts())
