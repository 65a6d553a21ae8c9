"""Restatements of previously reported months caused by feed updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, negative

from tallymill.functions.dates import year_month
from tallymill.functions.money import flow_totals
from tallymill.incremental.messages import get_latest_messages
from tallymill.operators.rows import drop_incomplete, union_tables
from tallymill.operators.skew import semi_join_keys
from tallymill.periods import PERIOD_END
from tallymill.plans.merge import join_summary_to_holders, weighted_money_sum
from tallymill.sources.tables import BankTables, DataFolder


def find_restatements(
    tables: BankTables, feed: DataFrame, reported_through: date = PERIOD_END
) -> DataFrame:
    """For each reported month, count the accounts whose totals the feed changes and sum those changes.

    Only deltas are aggregated: each latest message is added, and the stored rows it replaces are subtracted.
    """
    replaced = semi_join_keys(
        drop_incomplete(tables.transactions),
        drop_incomplete(feed).select("transaction_id"),
    )
    account_deltas = (
        union_tables(
            [
                get_latest_messages(feed),
                replaced.withColumn("amount", negative("amount")),
            ]
        )
        .where(col("transaction_date") <= reported_through)
        .groupBy("account_id", year_month("transaction_date").alias("year_month"))
        .agg(*flow_totals())
        .where((col("total_deposit") != 0) | (col("total_withdrawal") != 0))
    )
    return (
        join_summary_to_holders(account_deltas, tables)
        .groupBy("year_month")
        .agg(
            count("*").alias("account_count"),
            weighted_money_sum("total_deposit").alias("deposit_change"),
            weighted_money_sum("total_withdrawal").alias("withdrawal_change"),
        )
    )


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported months affected by late or corrected transactions, to decide which reports to reissue."""
    inputs = DataFolder(spark, data_dir)
    return find_restatements(inputs.bank(), inputs.feed())
