"""Data quality checks for the live feed: late arrivals and corrections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, dayofmonth, isnotnull, struct, when

from tallymill.functions.dates import utc_date
from tallymill.functions.text import concat_matching_names
from tallymill.incremental.messages import MESSAGE_ORDER
from tallymill.operators.ordered import OrderedGroups
from tallymill.operators.quantiles import value_at_percentile
from tallymill.operators.rows import drop_incomplete, last_per_key, union_tables
from tallymill.operators.skew import semi_join_keys
from tallymill.sources.tables import DataFolder
from tallymill.workspace import checkpoint

CORRECTABLE_COLUMNS = ("account_id", "transaction_date", "amount", "transaction_type")


def measure_lateness(feed: DataFrame) -> DataFrame:
    """Summarize the lag in days from business date to arrival, per UTC arrival date. Includes redeliveries."""
    received_date = utc_date("received_at")
    lags = (
        feed.where(isnotnull("transaction_date"))
        .groupBy(
            received_date.alias("received_date"),
            datediff(received_date, "transaction_date").alias("lag"),
        )
        .count()
    )
    # Each window partition has at most one row per transaction date, regardless of message volume.
    w = Window.partitionBy("received_date")
    cumulative = lags.withColumns(
        {
            "through": F.sum("count").over(w.orderBy("lag")),
            "total": F.sum("count").over(w),
        }
    )

    def count_messages(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return cumulative.groupBy("received_date").agg(
        F.sum("count").alias("message_count"),
        count_messages(col("lag") > 0).alias("late_count"),
        count_messages(col("lag") >= dayofmonth("received_date")).alias(
            "earlier_month_count"
        ),
        value_at_percentile("lag", 99, col("through"), col("total")).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
    )


def find_corrections(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each complete message that changes its transaction, with the changed columns.

    The feed does not flag corrections, so each message is compared with the previous one for its id. The first message
    for an id is compared with that id's latest stored row and has a null `corrected_delivery_id`.
    """
    messages = drop_incomplete(feed)
    keys = ["transaction_id"]
    matched_history = semi_join_keys(drop_incomplete(history), messages.select(*keys))
    baseline = last_per_key(
        matched_history,
        keys,
        ["transaction_date", "account_id", "amount", "transaction_type"],
    )
    versions = OrderedGroups.of(
        union_tables([messages, checkpoint(baseline)]),
        keys,
        MESSAGE_ORDER,
        sample_from=feed,
    )
    changed_cols = concat_matching_names(
        {name: col(name) != col(f"earlier.{name}") for name in CORRECTABLE_COLUMNS}
    )
    diffs = versions.previous(
        "earlier", struct("delivery_id", *CORRECTABLE_COLUMNS)
    ).rows.select(
        "delivery_id",
        "received_at",
        "transaction_id",
        changed_cols.alias("changed_columns"),
        col("earlier.delivery_id").alias("corrected_delivery_id"),
        col("earlier.amount").alias("old_amount"),
        col("amount").alias("new_amount"),
    )
    return diffs.where(col("changed_columns") != "")


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late transactions arrive, to help decide how long monthly reports must stay open."""
    return measure_lateness(DataFolder(spark, data_dir).feed())


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of feed messages that correct a transaction, with the changed columns and amounts."""
    folder = DataFolder(spark, data_dir)
    return find_corrections(folder.transactions(), folder.feed())
