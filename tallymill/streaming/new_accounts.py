"""Stream-stream join of an account's first transactions with its opening event in the change log."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    make_interval,
    pmod,
    sequence,
)

from tallymill.operators.rows import drop_incomplete, literal_dataframe
from tallymill.operators.skew import find_hot_keys, key_hash, get_split_count
from tallymill.sources.export import get_or_create_metadata
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import DataFolder
from tallymill.streaming.runtime import StreamingTable, StreamTarget, replayed


def plan_state_shards(
    spark: SparkSession, target: StreamTarget, traffic: DataFrame | None
) -> tuple[int, dict[int, int]]:
    """Return the default number of state shards per account and the shard counts of hot accounts by `key_hash`.

    A hot account in `traffic` gets one shard per half a task's worth of rows. The default also scales with the cluster,
    to cover accounts that become hot later. State cannot be resharded, so the first plan is persisted with the target.
    """

    def build_plan() -> tuple[int, list[tuple[int, int]]]:
        hot_keys = {} if traffic is None else find_hot_keys(traffic, ["account_id"])
        return math.isqrt(get_split_count(spark)) + 1, list(hot_keys.items())

    default_shards, hot_keys = get_or_create_metadata(
        spark, join_path(target.folder, "lanes.json"), build_plan
    )
    return default_shards, dict(hot_keys)


def start_opening_matches(
    feed: DataFrame,
    changes: DataFrame,
    target: StreamTarget,
    within: timedelta = timedelta(hours=168),
    max_lateness: timedelta | None = None,
    traffic: DataFrame | None = None,
) -> StreamingTable:
    """Join each message to its account's opening events at most `within` before or after it, and append the matches.

    Join state is kept indefinitely unless `max_lateness` sets a watermark, which bounds the state and drops late rows.
    Openings are rare, so each is replicated to all shards of its account while messages are salted across them. A stream
    cannot be sampled, so `traffic`, any stored table of transactions, is used to find accounts that need more shards.
    """
    messages = drop_incomplete(feed)
    openings = drop_incomplete(changes).where(col("change_kind") == "open")
    if max_lateness is not None:
        delay = f"{max_lateness.total_seconds():.0f} seconds"
        messages = messages.withWatermark("received_at", delay)
        openings = openings.withWatermark("changed_at", delay)

    default_shards, hot_keys = plan_state_shards(feed.sparkSession, target, traffic)
    hot_accounts = broadcast(
        literal_dataframe(
            feed.sparkSession, hot_keys.items(), "account_hash long, lanes long"
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_shard_counts = df.withColumn(
            "account_hash", key_hash(["account_id"])
        ).join(hot_accounts, "account_hash", "left")
        return with_shard_counts.select(*df.columns, salt.alias("lane"))

    num_shards = greatest("lanes", lit(default_shards))
    salted = add_salt(messages, pmod(F.hash("delivery_id"), num_shards))
    replicated = add_salt(
        openings.dropDuplicates(["change_id", "changed_at"]),
        explode(sequence(lit(0), num_shards - 1)),
    )
    # Use seconds, because an interval of whole days would be affected by daylight saving time in the session time zone.
    tolerance = make_interval(secs=lit(within.total_seconds()))
    matches = salted.join(replicated, ["account_id", "lane"]).where(
        col("received_at").between(
            col("changed_at") - tolerance, col("changed_at") + tolerance
        )
    )
    output_columns = (
        "delivery_id",
        "change_id",
        "account_id",
        "transaction_id",
        "amount",
        "customer_id",
        "account_type",
    )
    return target.append(matches.select(*output_columns), large_state=True)


def stream_new_account_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and join each account opening to the account's feed messages received within a week of it."""
    inputs = DataFolder(spark, data_dir)
    with replayed(inputs, "transaction_feed") as feed, replayed(
        inputs, "account_changes"
    ) as changes:
        target = StreamTarget.fresh(spark, "opening-matches")
        return start_opening_matches(
            feed, changes, target, traffic=inputs.feed()
        ).finish()
