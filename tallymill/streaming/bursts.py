"""Detect bursts of rapid account activity using incremental sessionization.

Spark's session windows either need a watermark, which drops late messages, or rewrite every session after every batch.
This module stores sessions in a table instead, and each micro-batch upserts only those it creates, extends or merges.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from tallymill.functions.dates import floor_divide
from tallymill.functions.money import total
from tallymill.operators.rows import drop_incomplete, empty_dataframe, union_tables
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import DataFolder
from tallymill.sources.upsert_table import UpsertTable, build_change_set
from tallymill.streaming.runtime import StreamingTable, StreamTarget, replayed
from tallymill.workspace import checkpoint

SESSION_KEY = ("account_id", "first_at")
SESSION_SCHEMA = "account_id string, first_at timestamp, last_at timestamp, message_count bigint, total_amount decimal(28,2)"


def _session_aggregates(
    start_col: str, end_col: str, message_count: Column, amount_col: str
) -> list[Column]:
    return [
        F.min(start_col).alias("first_at"),
        F.max(end_col).alias("last_at"),
        F.sum(message_count).alias("message_count"),
        total(amount_col).alias("total_amount"),
    ]


def find_adjacent_sessions(
    sessions: UpsertTable, slots: DataFrame, gap: int
) -> DataFrame:
    """Return stored sessions within `gap` microseconds of their account's time range in `slots`.

    An on-time batch skips older files, and a late message loads sessions only for its own account.
    """
    start = F.min(unix_micros("first_at")) - gap
    end = F.max(unix_micros("last_at")) + gap

    def overlaps(since: Column, until: Column) -> Column:
        return (col("last_at") >= timestamp_micros(since)) & (
            col("first_at") <= timestamp_micros(until)
        )

    account_ranges = checkpoint(
        slots.groupBy("account_id").agg(start.alias("since"), end.alias("until"))
    )
    batch_range = (
        lit(micros).cast("long")
        for micros in account_ranges.agg(F.min("since"), F.max("until")).first()
    )
    return sessions.lookup_near(
        account_ranges,
        overlaps(col("since"), col("until")),
        within=overlaps(*batch_range),
    )


def compute_session_changes(
    sessions: UpsertTable, messages: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Compute the change set to apply to the stored sessions for a batch of complete messages.

    Messages in the same time slot of length `max_gap` always share a session, so they are pre-aggregated by slot. The
    number of rows the window sorts per account is then bounded by the time range rather than by message volume.
    """
    gap = max_gap // timedelta(microseconds=1)
    slots = messages.groupBy(
        "account_id", floor_divide(unix_micros("received_at"), gap).alias("slot")
    ).agg(*_session_aggregates("received_at", "received_at", lit(1), "amount"))
    account_window = Window.partitionBy("account_id").orderBy("first_at", "slot")
    previous_end = F.max("last_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = checkpoint(
        union_tables([find_adjacent_sessions(sessions, slots, gap), slots])
        .withColumn(
            "after_pause", unix_micros("first_at") - unix_micros(previous_end) > gap
        )
        .withColumn("session", count_if("after_pause").over(account_window))
        .withColumn(
            "new_slots", count("slot").over(Window.partitionBy("account_id", "session"))
        )
        .where(col("new_slots") > 0)
    )
    merged_sessions = segments.groupBy("account_id", "session").agg(
        *_session_aggregates(
            "first_at", "last_at", col("message_count"), "total_amount"
        )
    )
    return build_change_set(merged_sessions, segments.where(isnull("slot")))


def start_burst_detection(
    feed: DataFrame,
    target: StreamTarget,
    max_gap: timedelta = timedelta(minutes=30),
    min_messages: int = 3,
) -> StreamingTable:
    """Maintain a table of sessions with at least `min_messages`. Only a gap longer than `max_gap` ends a session."""
    empty_df = empty_dataframe(feed.sparkSession, SESSION_SCHEMA)
    sessions = UpsertTable(join_path(target.folder, "sessions"), SESSION_KEY, empty_df)
    bursts = UpsertTable(target.output, SESSION_KEY, empty_df)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if sessions.version < version:
            sessions.commit(
                version, compute_session_changes(sessions, messages, max_gap)
            )
        bursts.commit(
            version,
            sessions.change_set(version).where(col("message_count") >= min_messages),
        )

    return StreamingTable(
        target.for_each_batch(drop_incomplete(feed), process_batch), bursts.read
    )


def stream_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return each account's bursts of three or more messages with no gap over 30 minutes."""
    with replayed(DataFolder(spark, data_dir), "transaction_feed") as feed:
        return start_burst_detection(feed, StreamTarget.fresh(spark, "bursts")).finish()
