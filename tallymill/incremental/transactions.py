"""Incremental upserts from the feed into the transaction table, without a full rewrite."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    left,
    length,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymill import schemas
from tallymill.incremental.messages import MESSAGE_ORDER, iter_monthly_batches
from tallymill.operators.rows import drop_incomplete, union_tables
from tallymill.operators.skew import get_split_count
from tallymill.sources.export import get_or_create_metadata
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import DataFolder
from tallymill.sources.upsert_table import UpsertTable, build_change_set
from tallymill.workspace import checkpoint, new_folder

ID_LOCALITY_DIGITS = 4


def get_or_create_transaction_table(folder: str, history: DataFrame) -> UpsertTable:
    """Return the table in `folder`, creating it from `history` if needed. Each row records its source message, if any.

    Ids that differ only in their last digits share a partition, so a batch of new sequential ids touches few
    partitions. The partition count depends on the parallelism of the cluster that creates the table.
    """
    spark = history.sparkSession
    null_delivery_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schemas.DELIVERY
    )
    initial_rows = history.select(
        *schemas.TRANSACTIONS.names,
        lit("kept").alias("row_state"),
        *null_delivery_columns
    )
    num_partitions = get_or_create_metadata(
        spark, join_path(folder, "parts.json"), lambda: get_split_count(spark)
    )
    id_prefix = left("transaction_id", length("transaction_id") - ID_LOCALITY_DIGITS)
    table = UpsertTable(
        folder,
        ["transaction_id"],
        initial_rows,
        pmod(xxhash64(id_prefix), num_partitions),
    )
    table.create()
    return table


def apply_messages(table: UpsertTable, messages: DataFrame) -> None:
    """Upsert the latest complete message for each transaction, replacing all existing rows with its id.

    Existing rows are ranked against new messages by the time of their source message. The upsert is therefore
    idempotent, and batches may arrive in any order.
    """
    complete_messages = checkpoint(
        drop_incomplete(messages.select(*schemas.FEED.names))
    )
    existing_rows = table.lookup(complete_messages.select("transaction_id"))
    value_columns = [name for name in schemas.FEED.names if name != "transaction_id"]
    was_in_history = bool_or(col("row_state") != "inserted")
    latest_rows = (
        union_tables([existing_rows, complete_messages])
        .groupBy("transaction_id")
        .agg(
            max_by(struct(*value_columns), struct(*MESSAGE_ORDER)).alias("latest"),
            when(was_in_history, "updated").otherwise("inserted").alias("row_state"),
        )
        .select("transaction_id", "row_state", "latest.*")
    )
    table.commit(table.version + 1, build_change_set(latest_rows, existing_rows))


def apply_by_month(
    table: UpsertTable, feed: DataFrame, after_batch: Callable[[], None] | None = None
) -> None:
    """Apply a stored feed in batches by arrival month, prefetching the existing rows for all batches in one scan."""
    with table.prefetched(feed.select("transaction_id")):
        for batch in iter_monthly_batches(feed):
            apply_messages(table, batch)
            if after_batch:
                after_batch()


def upsert_feed(history: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Initialize the table in `folder` from `history` if needed, apply the feed by month, and return the result."""
    table = get_or_create_transaction_table(folder, history)
    apply_by_month(table, feed)
    return table.read().select(*schemas.TRANSACTIONS.names, "row_state")


def feed_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions after upserting the feed's new and corrected records."""
    inputs = DataFolder(spark, data_dir)
    return upsert_feed(
        inputs.transactions(), inputs.feed(), new_folder(spark, "transactions")
    )
