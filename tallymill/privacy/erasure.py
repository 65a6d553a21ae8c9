"""Erase former customers with their accounts and transactions, retaining data shared with remaining customers."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from tallymill import schemas
from tallymill.incremental.messages import CHANGE_ORDER, is_close
from tallymill.operators.rows import last_per_key, union_tables, union_with_source_label
from tallymill.operators.skew import anti_join_keys, salted_join
from tallymill.plans.enrichment import enrich_tables
from tallymill.sources.export import (
    is_write_complete,
    overwrite_table,
    require_no_input_overlap,
    write_once,
)
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import DataFolder, read_table
from tallymill.workspace import checkpoint, new_folder, resumable_folder

ID_COLUMNS = ("customer_id", "account_id")
INPUT_TABLES = (
    "bank_transactions",
    "bank_accounts",
    "bank_customers",
    "transaction_feed",
    "account_changes",
)
ERASURE_SCHEMAS = {name: schemas.INPUT_SCHEMAS[name] for name in INPUT_TABLES} | {
    "classified_data": schemas.CLASSIFIED
}


def find_ids_to_erase(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ids to erase, with either `customer_id` or `account_id` set in each row.

    A customer is erased once every account they ever held is closed, and an account once all its holders are erased.
    """
    holdings = checkpoint(
        union_tables(table.select(*ID_COLUMNS) for table in (accounts, changes))
        .dropna()
        .distinct()
    )
    account_states = last_per_key(changes, ["account_id"], CHANGE_ORDER).select(
        "account_id", is_close().alias("gone")
    )

    def find_erasable(group_key: str, join_key: str, flags: DataFrame) -> DataFrame:
        joined = salted_join(holdings, flags, [join_key], "left").fillna(False, "gone")
        return (
            joined.groupBy(group_key).agg(bool_and("gone").alias("gone")).where("gone")
        )

    customers = checkpoint(find_erasable("customer_id", "account_id", account_states))
    return union_tables(
        [customers, find_erasable("account_id", "customer_id", customers)]
    ).select(*ID_COLUMNS)


def drop_erased_ids(df: DataFrame, ids_to_erase: DataFrame) -> DataFrame:
    """Drop rows that reference an erased customer or account. Null ids never match."""
    for column in _get_id_columns(df):
        df = anti_join_keys(df, ids_to_erase.select(column).dropna())
    return df


def erase_former_customers(
    spark: SparkSession,
    paths: Mapping[str, str],
    staging_dir: str,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Erase former customers from the given Parquet tables, which must include `bank_accounts` and `account_changes`.

    The ids to erase are computed once and saved in `staging_dir`, as is each table's new content before it overwrites
    the original. To resume an interrupted run, rerun it with the same folder before any other job writes to the
    tables. `on_written` is called with each table's name as soon as that table is overwritten.
    """
    for path in paths.values():
        require_no_input_overlap(spark, [staging_dir], path)
    with resumable_folder(spark, staging_dir) as folder:

        def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
            if not is_write_complete(spark, join_path(folder, name)):
                write_once(compute(), join_path(folder, name))
            return spark.read.parquet(join_path(folder, name))

        def read_source(name: str) -> DataFrame:
            """Read a table with the merged schema of its files to preserve undeclared columns."""
            return spark.read.parquet(paths[name], mergeSchema=True)

        ids_to_erase = load_or_compute(
            "departed",
            lambda: find_ids_to_erase(
                read_source("bank_accounts"), read_source("account_changes")
            ),
        )
        for table_name, path in paths.items():
            overwrite_table(
                load_or_compute(
                    table_name,
                    lambda: drop_erased_ids(read_source(table_name), ids_to_erase),
                ),
                path,
            )
            if on_written:
                on_written(table_name)


def count_deleted(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `deleted_rows` for each combination of ids whose row count decreased."""
    deltas = union_tables(
        [before.withColumn("sign", lit(1)), after.withColumn("sign", lit(-1))]
    )
    return (
        deltas.groupBy(*_get_id_columns(before))
        .agg(F.sum("sign").alias("deleted_rows"))
        .where(col("deleted_rows") > 0)
    )


def _get_id_columns(df: DataFrame) -> list[str]:
    return [column for column in ID_COLUMNS if column in df.columns]


def departed_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase former customers from copies of the stored tables, and count the deleted rows per id."""
    inputs = DataFolder(spark, data_dir)
    outputs = DataFolder(spark, new_folder(spark, "erasure"))
    originals = {name: inputs.table(name) for name in INPUT_TABLES}
    originals["classified_data"] = enrich_tables(inputs.bank(), "classified_data")
    paths = {name: outputs.path(name) for name in originals}
    for name, df in originals.items():
        write_once(df, paths[name])
    erase_former_customers(spark, paths, join_path(outputs.folder, "work"))
    after = {
        name: read_table(spark, path, ERASURE_SCHEMAS[name])
        for name, path in paths.items()
    }
    deleted_counts = union_with_source_label(
        ((name, count_deleted(originals[name], after[name])) for name in paths),
        "table_name",
    )
    return deleted_counts.select("table_name", *ID_COLUMNS, "deleted_rows")
