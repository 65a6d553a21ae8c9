"""Repair mistyped transactions that would otherwise be dropped by the merge or excluded from totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, levenshtein, lit, lower, trim, when

from tallymill.functions.money import DEPOSIT, WITHDRAWAL, flow_kind
from tallymill.functions.text import concat_matching_names
from tallymill.operators.skew import join_dimension
from tallymill.sources.tables import DataFolder
from tallymill.workspace import checkpoint


def _normalize_text(column: str) -> Column:
    return lower(trim(column))


def _repaired_account_ids(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map unknown account ids to the known ids they match after trimming and lowercasing."""
    known_ids = accounts.select("account_id").distinct()
    dirty_ids = (
        transactions.select("account_id")
        .where(col("account_id") != _normalize_text("account_id"))
        .distinct()
    )
    unmatched = dirty_ids.join(known_ids, "account_id", "left_anti").withColumn(
        "mended_id", _normalize_text("account_id")
    )
    return unmatched.join(known_ids.toDF("mended_id"), "mended_id", "left_semi")


def _repaired_type(max_edits: int) -> Column:
    fuzzy_matches = (
        when(
            levenshtein(_normalize_text("transaction_type"), lit(valid_type), max_edits)
            >= 0,
            valid_type,
        )
        for valid_type in (DEPOSIT, WITHDRAWAL)
    )
    return when(flow_kind().isNull(), coalesce(*fuzzy_matches))


def repair_transactions(
    transactions: DataFrame, accounts: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Return all transactions with unambiguous typos fixed and the affected columns listed in `repaired_columns`.

    An unknown account id is trimmed and lowercased if it then matches a known id. A type normalized the same way is set
    to deposit or withdrawal if it is within edit distance `max_edits` of it. The result is valid batch job input.
    """
    id_mapping = checkpoint(_repaired_account_ids(transactions, accounts))
    joined = join_dimension(transactions, id_mapping, ["account_id"], "left")
    replacements = {
        "account_id": col("mended_id"),
        "transaction_type": col("mended_type"),
    }
    repaired_cols = concat_matching_names(
        {name: value.isNotNull() for name, value in replacements.items()}
    )
    return (
        joined.withColumn("mended_type", _repaired_type(max_edits))
        .withColumns(
            {name: coalesce(value, name) for name, value in replacements.items()}
        )
        .select(*transactions.columns, repaired_cols.alias("repaired_columns"))
    )


def repaired_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions, repairing padded or capitalized account ids and misspelled types to avoid data loss."""
    folder = DataFolder(spark, data_dir)
    return repair_transactions(folder.transactions(), folder.accounts())
