"""Backfill of new and late-arriving transactions into the month-partitioned classified table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallymill import schemas
from tallymill.functions.classes import DEFAULT_CUTOFFS, HIGH, Cutoffs
from tallymill.functions.money import total
from tallymill.incremental.messages import get_latest_messages
from tallymill.operators.rows import union_tables
from tallymill.operators.skew import semi_join_keys, prune_keys
from tallymill.plans.enrichment import classify
from tallymill.plans.merge import merge_tables
from tallymill.sources.export import append_table, write_once
from tallymill.sources.tables import BankTables, DataFolder, read_table
from tallymill.workspace import checkpoint, new_folder


def _merge_and_classify(
    tables: BankTables, cutoffs: Cutoffs, from_feed: bool
) -> DataFrame:
    return classify(merge_tables(tables, check_inputs=False), cutoffs).withColumn(
        "from_feed", lit(from_feed)
    )


def _filter_new_messages(messages: DataFrame, *existing_tables: DataFrame) -> DataFrame:
    """Return messages whose id is in no existing table. Tables are pruned to the message ids before any shuffle."""
    existing_ids = union_tables(
        table.select("transaction_id") for table in existing_tables
    )
    matched_ids = semi_join_keys(
        existing_ids, prune_keys(messages.select("transaction_id"), existing_ids)
    )
    return messages.join(matched_ids.distinct(), "transaction_id", "left_anti")


def backfill_months(
    tables: BankTables, feed: DataFrame, path: str, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Write the month-partitioned classified history if missing, append new feed transactions, and return the table.

    Writes are append-only, so existing files are never modified. Ids already in the history or the table are
    skipped, which makes reruns idempotent. `from_feed` flags the appended rows.
    """
    history = _merge_and_classify(tables, cutoffs, from_feed=False)
    # Each write task sorts its rows by month, so rebalance to Spark's advisory partition size first.
    write_once(
        history.hint("rebalance", "year_month"), path, partition_by=["year_month"]
    )
    existing = read_table(history.sparkSession, path, history.schema)

    messages = checkpoint(get_latest_messages(feed).select(*schemas.TRANSACTIONS.names))
    new_messages = checkpoint(
        _filter_new_messages(messages, tables.transactions, existing.where("from_feed"))
    )
    if not new_messages.isEmpty():
        new_rows = _merge_and_classify(
            replace(tables, transactions=new_messages), cutoffs, from_feed=True
        )
        # Range partitioning spreads a skewed month across tasks but keeps each transaction's rows in one file,
        # so they are appended atomically.
        append_table(
            new_rows.repartitionByRange("year_month", "transaction_id"),
            path,
            partition_by=["year_month"],
        )
    return read_table(history.sparkSession, path, history.schema)


def summarise_months(classified: DataFrame) -> DataFrame:
    """Compute control totals for each month of the backfilled table."""
    return classified.groupBy("year_month").agg(
        count("*").alias("row_count"),
        count_if(col("classification") == HIGH).alias("high_count"),
        total("amount").alias("total_amount"),
        count_if("from_feed").alias("added_rows"),
    )


def classified_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the classified table partitioned by month, append new feed transactions, and summarise each month."""
    inputs = DataFolder(spark, data_dir)
    return summarise_months(
        backfill_months(
            inputs.bank(), inputs.feed(), new_folder(spark, "classified-by-month")
        )
    )
