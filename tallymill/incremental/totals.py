"""Monthly deposit and withdrawal totals, updated incrementally from new, late and corrected transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, translate

from tallymill import schemas
from tallymill.functions.dates import year_month
from tallymill.functions.money import FLOW_TOTALS, flow_totals, total_or_zero, total
from tallymill.incremental.transactions import (
    apply_by_month,
    apply_messages,
    get_or_create_transaction_table,
)
from tallymill.operators.rows import is_complete, union_tables
from tallymill.plans.merge import holder_copies
from tallymill.sources.export import write_once
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import BankTables, DataFolder, read_table
from tallymill.sources.upsert_table import UpsertTable, build_change_set
from tallymill.workspace import checkpoint, new_folder

GROUP_KEYS = ("account_id", "year_month")


class MonthlyTotals:
    """Monthly totals of `tables.transactions` and all subsequent batches, materialized in `folder`.

    Each batch is first upserted into the transaction table, whose change set lists the added and removed rows. That
    delta is then applied to the totals and committed under the same version number. If a job fails between the two
    commits, the next batch applies the missed version.

    Transactions are partitioned by id and totals by month, and a batch reads only the affected partitions. The
    history, accounts and customers are snapshotted on the first run.
    """

    def __init__(self, folder: str, tables: BankTables) -> None:
        spark = tables.accounts.sparkSession
        holder_counts = holder_copies(tables)
        holders_path = join_path(folder, "holders")
        write_once(holder_counts.sortWithinPartitions("account_id"), holders_path)
        self._copies = read_table(spark, holders_path, holder_counts.schema)
        self._transactions = get_or_create_transaction_table(
            join_path(folder, "transactions"), tables.transactions
        )
        initial_totals = _scale_by_holder_count(
            _aggregate_by_month(tables.transactions, lit(1), col("amount")),
            self._copies,
        )
        self._totals = UpsertTable(
            join_path(folder, "totals"),
            GROUP_KEYS,
            initial_totals,
            translate("year_month", "-", ""),
        )
        self._totals.create()

    def apply(self, messages: DataFrame) -> None:
        """Insert, update or delete the groups that a batch of feed messages affects."""
        apply_messages(self._transactions, messages)
        self._catch_up()

    def apply_by_month(self, feed: DataFrame) -> None:
        """Apply a stored feed in batches by arrival month, updating the totals after each batch."""
        apply_by_month(self._transactions, feed, after_batch=self._catch_up)

    def read(self) -> DataFrame:
        """Return the current totals, which match a full recomputation."""
        return self._totals.read().select(*GROUP_KEYS, *FLOW_TOTALS)

    def _catch_up(self) -> None:
        for version in range(self._totals.version + 1, self._transactions.version + 1):
            self._follow(version)

    def _follow(self, version: int) -> None:
        weight = col("weight")
        changes = self._transactions.change_set(version)
        [(min_account_id, max_account_id)] = changes.agg(
            F.min("account_id"), F.max("account_id")
        ).collect()
        holder_counts = self._copies.where(
            col("account_id").between(min_account_id, max_account_id)
        )
        deltas = checkpoint(
            _scale_by_holder_count(
                _aggregate_by_month(changes, weight, col("amount") * weight),
                holder_counts,
            )
        )
        existing_totals = self._totals.lookup(deltas.select(*GROUP_KEYS))
        updated_totals = (
            union_tables([existing_totals, deltas])
            .groupBy(*GROUP_KEYS)
            .agg(
                F.sum("transactions").alias("transactions"),
                *(total(name).alias(name) for name in FLOW_TOTALS)
            )
        )
        self._totals.commit(
            version,
            build_change_set(
                updated_totals.where(col("transactions") > 0), existing_totals
            ),
        )


def _aggregate_by_month(
    transactions: DataFrame, count: Column, amount: Column
) -> DataFrame:
    return (
        transactions.where(is_complete(schemas.TRANSACTIONS.names))
        .groupBy("account_id", year_month("transaction_date").alias("year_month"))
        .agg(F.sum(count).alias("transactions"), *flow_totals(amount))
    )


def _scale_by_holder_count(totals: DataFrame, holder_counts: DataFrame) -> DataFrame:
    """Multiply pre-aggregated totals by each account's holder row count, avoiding a transaction-level join."""
    scaled_columns = {
        name: total_or_zero(col(name) * col("copies")) for name in FLOW_TOTALS
    }
    return (
        totals.join(holder_counts, "account_id")
        .withColumns(scaled_columns)
        .drop("copies")
    )


def update_monthly_totals(
    tables: BankTables, feed: DataFrame, folder: str
) -> DataFrame:
    """Initialize the totals in `folder` from the history if needed, apply the feed by month, and return them."""
    totals = MonthlyTotals(folder, tables)
    totals.apply_by_month(feed)
    return totals.read()


def incremental_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly totals after applying the feed's new, late and corrected transactions."""
    inputs = DataFolder(spark, data_dir)
    return update_monthly_totals(
        inputs.bank(), inputs.feed(), new_folder(spark, "monthly-totals")
    )
