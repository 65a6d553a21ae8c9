"""Bank-wide weekly and monthly aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    unix_date,
    weekofyear,
)

from tallymill.functions.classes import DEFAULT_CUTOFFS, Cutoffs
from tallymill.functions.dates import iso_year, month_start, week_start, year_month
from tallymill.functions.money import flow_totals, total
from tallymill.operators.rows import drop_incomplete
from tallymill.plans.enrichment import classify
from tallymill.plans.merge import (
    join_summary_to_holders,
    holder_copies,
    join_weighted,
    weighted_sum,
    weighted_money_sum,
)
from tallymill.sources.tables import BankTables, DataFolder


def compare_weeks(tables: BankTables, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Compute transaction count and total amount per class and ISO week, with prior-week and prior-year counts."""
    weekly = (
        classify(join_weighted(tables), cutoffs)
        .groupBy("classification", week_start("transaction_date").alias("week_start"))
        .agg(
            F.sum("copies").alias("transaction_count"),
            weighted_money_sum("amount").alias("total_amount"),
        )
        .withColumns(
            {
                "iso_year": iso_year("week_start"),
                "week_number": weekofyear("week_start"),
            }
        )
    )

    def count_at_offset(window: WindowSpec, offset: int) -> Column:
        return coalesce(
            F.max("transaction_count").over(window.rangeBetween(offset, offset)), lit(0)
        )

    # There is now one row per class and week, so the date range bounds the partition size of both windows.
    day_window = Window.partitionBy("classification").orderBy(unix_date("week_start"))
    year_window = Window.partitionBy("classification", "week_number").orderBy(
        "iso_year"
    )
    return weekly.select(
        "classification",
        "iso_year",
        "week_number",
        "week_start",
        "transaction_count",
        "total_amount",
        count_at_offset(day_window, -7).alias("previous_week_count"),
        count_at_offset(year_window, -1).alias("previous_year_count"),
    )


def cube_flows(tables: BankTables, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Cube flows and exact distinct customer counts by account type, class and month. Null marks a subtotal."""
    account_summary = (
        classify(drop_incomplete(tables.transactions), cutoffs)
        .groupBy(
            "account_id",
            "classification",
            month_start("transaction_date").alias("month"),
        )
        .agg(count("*").alias("rows"), *flow_totals())
    )
    return (
        join_summary_to_holders(account_summary, tables, "customer_id", "account_type")
        .cube("account_type", "classification", "month")
        .agg(
            weighted_sum("rows").alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
            weighted_money_sum("total_deposit").alias("total_deposit"),
            weighted_money_sum("total_withdrawal").alias("total_withdrawal"),
        )
        .withColumn("month", year_month("month"))
        .withColumnRenamed("month", "year_month")
    )


def sum_active_balances(tables: BankTables) -> DataFrame:
    """Count accounts with merged rows per account type and month, summing each account's maximum balance once."""
    activity = drop_incomplete(tables.transactions).select(
        "account_id", month_start("transaction_date").alias("month")
    )
    balances = (
        holder_copies(tables, "account_type", "balance")
        .groupBy("account_id", "account_type")
        .agg(F.max("balance").alias("balance"))
    )
    return (
        activity.distinct()
        .join(balances, "account_id")
        .groupBy("account_type", year_month("month").alias("year_month"))
        .agg(count("*").alias("account_count"), total("balance").alias("total_balance"))
    )


def weekly_trend_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and amounts per class, ISO year and week, with prior-week and prior-year counts."""
    return compare_weeks(DataFolder(spark, data_dir).bank())


def flow_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deposits, withdrawals and active customers by account type, class and month, with all subtotals."""
    return cube_flows(DataFolder(spark, data_dir).bank())


def balance_by_type_once_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balances of each month's active accounts, counting each account once instead of once per transaction."""
    return sum_active_balances(DataFolder(spark, data_dir).bank())
