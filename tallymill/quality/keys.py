"""Key integrity checks: orphan keys, duplicate keys and gaps in id sequences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from tallymill.functions.text import concat_matching_names
from tallymill.operators.gaps import find_missing_ranges
from tallymill.operators.rows import union_with_source_label
from tallymill.operators.skew import prefilter_duplicate_keys
from tallymill.schemas import BANK_SCHEMAS
from tallymill.sources.tables import BankTables, DataFolder

SERIAL_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"


def find_unmatched_keys(key: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Return non-null keys found in only one table, with their row counts and that table's label as `problem`."""
    ids = union_with_source_label(
        ((name, df.select(key).where(isnotnull(key))) for name, df in tables.items()),
        "side",
    )
    counts = ids.groupBy(key).agg(
        count("*").alias("row_count"),
        *(count_if(col("side") == name).alias(name) for name in tables)
    )
    problem = coalesce(*(when(col(name) == col("row_count"), name) for name in tables))
    return counts.select(
        problem.alias("problem"), col(key).alias("key_value"), "row_count"
    ).dropna()


def find_orphans(tables: BankTables) -> DataFrame:
    """Find account and customer ids that have no parent row or are never referenced. Includes incomplete rows."""
    accounts = find_unmatched_keys(
        "account_id",
        {"unknown_account": tables.transactions, "unused_account": tables.accounts},
    )
    customers = find_unmatched_keys(
        "customer_id",
        {
            "unknown_customer": tables.accounts,
            "customer_without_account": tables.customers,
        },
    )
    return accounts.union(customers)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys and the columns in which their rows differ (empty for exact duplicates)."""

    def has_conflict(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    versions = (
        prefilter_duplicate_keys(df.where(isnotnull(key)), [key])
        .groupBy(*df.columns)
        .count()
    )
    diff_cols = concat_matching_names(
        {column: has_conflict(column) for column in df.columns if column != key}
    )
    return (
        versions.groupBy(col(key).alias("key_value"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            diff_cols.alias("differing_columns"),
        )
        .where(col("row_count") > 1)
    )


def find_id_gaps(transactions: DataFrame) -> DataFrame:
    """Find missing ranges in the transaction id sequence. Ids that are not plain digits are ignored."""
    numeric_ids = transactions.where(
        col("transaction_id").rlike(SERIAL_NUMBER_PATTERN)
    ).select(col("transaction_id").try_cast("long").alias("serial"))
    return find_missing_ranges(numeric_ids, "serial").withColumn(
        "missing_count", col("gap_end") - col("gap_start") + 1
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan foreign keys and unreferenced accounts or customers."""
    return find_orphans(DataFolder(spark, data_dir).bank())


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in each table, distinguishing exact duplicates from conflicting versions."""
    tables = DataFolder(spark, data_dir).bank()
    duplicates = (
        (name, find_duplicate_keys(df, BANK_SCHEMAS[name].names[0]))
        for name, df in tables.items()
    )
    return union_with_source_label(duplicates, "table_name")


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the transaction id sequence as a completeness check."""
    return find_id_gaps(DataFolder(spark, data_dir).transactions())
