"""Ordering, deduplication and versioning rules for feed messages and account changes."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, isnull, lead, lit

from tallymill.functions.dates import midnight_utc, month_start, utc_date
from tallymill.operators.rows import drop_incomplete, last_per_key
from tallymill.operators.skew import (
    anti_join_keys,
    join_dimension,
    semi_join_keys,
    prune_keys,
)
from tallymill.workspace import checkpoint

# The latest timestamp takes precedence, with the id as the tiebreaker.
MESSAGE_ORDER = ("received_at", "delivery_id")
CHANGE_ORDER = ("changed_at", "change_id")


def is_close() -> Column:
    """Return a predicate matching changes that close an account."""
    return col("change_kind") == "close"


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest complete message per transaction id. Earlier ones are duplicates or have been corrected."""
    return last_per_key(drop_incomplete(feed), ["transaction_id"], MESSAGE_ORDER)


def with_messages_applied(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return `history` with each id's latest message upserted, replacing all existing rows for that id."""
    latest = checkpoint(get_latest_messages(feed).select(*history.columns))
    return anti_join_keys(
        history, prune_keys(latest.select("transaction_id"), history)
    ).unionByName(latest)


def build_monthly_versions(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute `with_messages_applied` for all month ends at once. Query the result with `snapshot_as_of`.

    A row is valid from UTC month `known_from` (inclusive) to `replaced_in` (exclusive). Null means unbounded.
    """
    key = "transaction_id"
    valid_messages = drop_incomplete(feed).withColumn(
        "known_from", month_start(utc_date("received_at"))
    )
    latest = last_per_key(valid_messages, [key, "known_from"], MESSAGE_ORDER).select(
        *history.columns, "known_from"
    )
    next_version_month = lead("known_from").over(
        Window.partitionBy(key).orderBy("known_from")
    )
    messages = checkpoint(latest.withColumn("replaced_in", next_version_month))
    corrections = semi_join_keys(messages, prune_keys(messages.select(key), history))
    first_corrections = checkpoint(
        corrections.groupBy(key).agg(F.min("known_from").alias("replaced_in"))
    )
    return messages.unionByName(
        join_dimension(history, first_corrections, [key], "left"),
        allowMissingColumns=True,
    )


def snapshot_as_of(versions: DataFrame, month: date) -> DataFrame:
    """Return the transactions from `build_monthly_versions` that are valid at the end of `month`."""
    first_day = month_start(lit(month))
    has_arrived = isnull("known_from") | (col("known_from") <= first_day)
    is_current = isnull("replaced_in") | (col("replaced_in") > first_day)
    return versions.where(has_arrived & is_current).drop("known_from", "replaced_in")


def iter_monthly_batches(feed: DataFrame) -> Iterator[DataFrame]:
    """Yield one feed batch per UTC arrival month, oldest first. Range filters allow Parquet predicate pushdown."""
    months = (
        feed.select(month_start(utc_date("received_at"))).dropna().distinct().collect()
    )
    for (month,) in sorted(months):
        start, end = (midnight_utc(add_months(lit(month), offset)) for offset in (0, 1))
        yield feed.where((col("received_at") >= start) & (col("received_at") < end))
