"""Incremental upserts from the change log into the accounts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tallymill import schemas
from tallymill.incremental.messages import CHANGE_ORDER, is_close
from tallymill.operators.rows import last_per_key, union_tables
from tallymill.operators.skew import join_dimension
from tallymill.sources.tables import DataFolder
from tallymill.sources.upsert_table import UpsertTable
from tallymill.workspace import checkpoint, new_folder

CHANGE_DETAILS = ("change_id", "changed_at", "change_kind")


def get_or_create_account_table(folder: str, accounts: DataFrame) -> UpsertTable:
    """Return the upsert table in `folder`, seeded from `accounts`. Each row tracks its last applied change.

    Closed accounts are soft-deleted: the log records only the primary holder, so it could not restore the other
    holders if the account were reopened.
    """
    return UpsertTable(folder, ["account_id"], _with_empty_change_metadata(accounts))


def apply_changes(table: UpsertTable, changes: DataFrame) -> None:
    """Apply each account's latest change if it is newer than the stored one.

    A change log affects most accounts, so this writes a full snapshot instead of a change set.
    """
    table.replace(_build_changed_rows(table.read(), changes))


def with_changes_applied(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log and return the open accounts, without writing an accounts table."""
    return _filter_open_accounts(
        _build_changed_rows(_with_empty_change_metadata(accounts), changes)
    ).select(*schemas.ACCOUNTS.names)


def _with_empty_change_metadata(accounts: DataFrame) -> DataFrame:
    null_metadata = (
        lit(None).cast(schemas.ACCOUNT_CHANGES[name].dataType).alias(name)
        for name in CHANGE_DETAILS
    )
    return accounts.select(
        *schemas.ACCOUNTS.names, *null_metadata, lit(False).alias("from_log")
    )


def _build_changed_rows(existing: DataFrame, changes: DataFrame) -> DataFrame:
    valid_changes = changes.select(*schemas.ACCOUNT_CHANGES.names).where(
        isnotnull("account_id")
    )
    latest_changes = checkpoint(
        last_per_key(valid_changes, ["account_id"], CHANGE_ORDER)
    )
    value_cols = [name for name in latest_changes.columns if name != "account_id"]

    is_newer = struct(
        *(col(f"new_{name}").alias(name) for name in CHANGE_ORDER)
    ) > struct(*CHANGE_ORDER)
    should_update = {
        name: is_newer & col("from_log") if name == "customer_id" else is_newer
        for name in value_cols
    }
    incoming = latest_changes.withColumnsRenamed(
        {name: f"new_{name}" for name in value_cols}
    )
    updated = join_dimension(existing, incoming, ["account_id"], "left").withColumns(
        {
            name: when(should_update[name], col(f"new_{name}")).otherwise(col(name))
            for name in value_cols
        }
    )
    new_accounts = latest_changes.join(
        existing.select("account_id").distinct(), "account_id", "left_anti"
    )
    return union_tables(
        [
            updated.select(*existing.columns),
            new_accounts.withColumn("from_log", lit(True)),
        ]
    )


def _filter_open_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(isnull("change_kind") | ~is_close())


def read_open_accounts(table: UpsertTable) -> DataFrame:
    """Read all open account rows, with the id of the last applied change."""
    return _filter_open_accounts(table.read()).select(
        *schemas.ACCOUNTS.names, col("change_id").alias("last_change_id")
    )


def upsert_changes(accounts: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Create the accounts table in `folder` if needed, apply the change log, and return the open accounts."""
    table = get_or_create_account_table(folder, accounts)
    table.create()
    apply_changes(table, changes)
    return read_open_accounts(table)


def account_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored accounts after applying the change log's inserts, updates and deletes."""
    inputs = DataFolder(spark, data_dir)
    return upsert_changes(
        inputs.accounts(), inputs.account_changes(), new_folder(spark, "accounts")
    )
