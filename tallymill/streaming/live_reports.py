"""Streaming versions of the batch reports, which join the feed with accounts and customers as it arrives."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, negative, struct, weekofyear

from tallymill import schemas
from tallymill.functions.classes import DEFAULT_CUTOFFS, Cutoffs
from tallymill.functions.dates import utc_date, week_start
from tallymill.functions.money import exact_mean, total_or_zero
from tallymill.incremental.totals import MonthlyTotals
from tallymill.operators.checks import require_rows
from tallymill.operators.rows import dates_to_timestamps, empty_dataframe
from tallymill.plans.enrichment import classify
from tallymill.plans.merge import (
    get_account_holders,
    get_first_holders,
    holder_copies,
    join_holders,
    sum_by_customer,
)
from tallymill.sources.export import write_once
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import BankTables, DataFolder
from tallymill.sources.upsert_table import UpsertTable, build_change_set
from tallymill.streaming.runtime import (
    StreamingTable,
    StreamTarget,
    read_stream,
    replayed,
)
from tallymill.workspace import checkpoint


@dataclass(frozen=True)
class StreamingBank:
    """The streaming `feed` together with the `stored` bank tables.

    Accounts and customers are joined once when a job starts and are not refreshed until it restarts. A stream cannot be
    sampled, so the stored transactions are used to detect the hot accounts that must be spread across tasks.
    """

    feed: DataFrame
    stored: BankTables

    def merged(self) -> DataFrame:
        """Return complete messages joined with all account holder columns."""
        return self._join(get_account_holders(self.stored))

    def weighted(self, *holder_columns: str) -> DataFrame:
        """Return complete messages joined with the given holder columns and their `copies` count."""
        return self._join(holder_copies(self.stored, *holder_columns))

    def with_first_holder(self) -> DataFrame:
        """Return complete messages with the lowest `customer_id` among their account holders."""
        return self._join(
            get_first_holders(self.stored).select("account_id", "customer_id")
        )

    def _join(self, holders: DataFrame) -> DataFrame:
        return join_holders(self.feed, holders, sample_from=self.stored.transactions)


def start_classification(
    bank: StreamingBank, target: StreamTarget, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> StreamingTable:
    """Append each message's joined and classified rows. Redeliveries and corrections are treated as ordinary messages."""
    require_rows(
        [("accounts", bank.stored.accounts), ("customers", bank.stored.customers)]
    )
    classified = classify(dates_to_timestamps(bank.merged()), cutoffs)
    return target.append(
        classified.select(
            "delivery_id", *classified.drop(*schemas.DELIVERY.names).columns
        )
    )


def start_monthly_totals(bank: StreamingBank, target: StreamTarget) -> StreamingTable:
    """Maintain monthly totals of the feed's transactions. A correction retracts the message it replaces."""
    empty_history = empty_dataframe(bank.feed.sparkSession, schemas.TRANSACTIONS)
    totals = MonthlyTotals(
        target.output,
        BankTables(empty_history, bank.stored.accounts, bank.stored.customers),
    )
    return StreamingTable(
        target.for_each_batch(bank.feed, lambda messages, _: totals.apply(messages)),
        totals.read,
    )


def start_weekly_counts(
    bank: StreamingBank, target: StreamTarget, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> StreamingTable:
    """Maintain joined row counts per class and business week. State is one row per group, so no week is ever evicted."""
    counts = (
        classify(bank.weighted(), cutoffs)
        .groupBy("classification", week_start("transaction_date").alias("week_start"))
        .agg(F.sum("copies").alias("transaction_count"))
    )
    week_number = weekofyear("week_start").alias("week_number")
    return target.replace(
        counts.select("classification", "week_start", week_number, "transaction_count")
    )


def start_daily_largest(
    bank: StreamingBank, target: StreamTarget, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> StreamingTable:
    """Maintain the largest transaction per UTC arrival date and class. Ties are broken by the lowest delivery ID."""
    output_fields = struct(
        "amount", "delivery_id", "transaction_id", "account_id", "customer_id"
    )
    daily_largest = (
        classify(bank.with_first_holder(), cutoffs)
        .groupBy(utc_date("received_at").alias("received_date"), "classification")
        .agg(
            max_by(output_fields, struct("amount", negative("delivery_id"))).alias(
                "largest"
            )
        )
    )
    return target.replace(
        daily_largest.select("received_date", "classification", "largest.*")
    )


def start_customer_averages(
    bank: StreamingBank, target: StreamTarget
) -> StreamingTable:
    """Maintain each customer's transaction count and exact mean amount over the stored history and all later messages.

    The history is aggregated once into the job's folder and seeds the state through a second file source. Spark tracks
    the files it has processed, which guarantees that a restart does not ingest the history again.
    """
    spark = bank.feed.sparkSession
    history = sum_by_customer(bank.stored)
    history_path = join_path(target.folder, "history")
    write_once(history, history_path)
    increments = bank.weighted("customer_id").select(
        "customer_id",
        col("copies").alias("transaction_count"),
        total_or_zero(col("amount") * col("copies")).alias("volume"),
    )
    count = F.sum("transaction_count")
    averages = (
        read_stream(spark, history_path, history.schema)
        .unionByName(increments)
        .groupBy("customer_id")
        .agg(
            count.alias("transaction_count"),
            exact_mean(F.sum("volume"), count).alias("avg_transaction_amount"),
        )
    )
    table = UpsertTable(
        target.output, ["customer_id"], empty_dataframe(spark, averages.schema)
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        # Checkpointing evaluates the whole batch even if the table already has it; the state store needs that to commit.
        table.commit(batch_id + 1, build_change_set(checkpoint(updates)))

    return StreamingTable(
        target.for_each_batch(averages, upsert_batch, "update", large_state=True),
        table.read,
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[StreamingBank, StreamTarget], StreamingTable],
    with_history: bool = False,
) -> DataFrame:
    """Run a job over the archived feed. If no history is needed, hot accounts are detected from the archive itself."""
    inputs = DataFolder(spark, data_dir)
    stored = (
        inputs.bank()
        if with_history
        else BankTables(inputs.feed(), inputs.accounts(), inputs.customers())
    )
    with replayed(inputs, "transaction_feed") as feed:
        return start_job(
            StreamingBank(feed, stored), StreamTarget.fresh(spark, "live-report")
        ).finish()


def stream_classified_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classified table by cleaning, joining and classifying feed messages as they arrive."""
    return _replay(spark, data_dir, start_classification)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return monthly deposit and withdrawal totals per account."""
    return _replay(spark, data_dir, start_monthly_totals)


def stream_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return transaction counts per class and business week."""
    return _replay(spark, data_dir, start_weekly_counts)


def stream_customer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each customer's mean amount, including the stored history."""
    return _replay(spark, data_dir, start_customer_averages, with_history=True)


def stream_largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the largest transaction received each day per class."""
    return _replay(spark, data_dir, start_daily_largest)
