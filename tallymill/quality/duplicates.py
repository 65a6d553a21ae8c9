"""Detect duplicate postings and duplicate customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, least, lit

from tallymill.functions.money import flow_kind, total_or_zero
from tallymill.functions.text import normalize_name
from tallymill.operators.edit_distance import find_similar_text_pairs
from tallymill.operators.rows import drop_incomplete
from tallymill.operators.skew import (
    prefilter_duplicate_keys,
    get_split_count,
    salted_join,
)
from tallymill.sources.tables import DataFolder
from tallymill.workspace import checkpoint


def find_duplicate_postings(transactions: DataFrame) -> DataFrame:
    """Find deposits and withdrawals with the same account, date, amount and type but different transaction ids."""
    posting_keys = ["account_id", "transaction_date", "amount", "transaction_type"]
    postings = drop_incomplete(transactions).withColumn("transaction_type", flow_kind())
    return (
        prefilter_duplicate_keys(
            postings.where(isnotnull("transaction_type")), posting_keys
        )
        .distinct()
        .groupBy(*posting_keys)
        .agg(
            count("*").alias("id_count"),
            F.min("transaction_id").alias("least_id"),
            F.max("transaction_id").alias("greatest_id"),
        )
        .where(col("id_count") > 1)
        .withColumn(
            "excess_amount", total_or_zero(col("amount") * (col("id_count") - 1))
        )
    )


def find_duplicate_customers(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all pairs of customer ids with the same join date and names within edit distance `max_edits`.

    Distinct names are matched first and only the matches are joined back to ids, so no non-matching id pairs are built.
    """
    names = drop_incomplete(customers).select(
        "customer_id", "join_date", normalize_name("customer_name").alias("name")
    )
    records = checkpoint(names.where(col("name") != "").distinct())
    duplicate_names = (
        records.groupBy("join_date", "name").count().where(col("count") > 1)
    )
    name_pairs = find_similar_text_pairs(
        records, ["join_date"], "name", max_edits
    ).union(duplicate_names.select("join_date", "name", "name", lit(0)))

    # Repartition by id so that pair generation for a very common name is distributed across tasks.
    repartitioned = records.repartition(
        get_split_count(customers.sparkSession), "customer_id"
    )
    pairs = name_pairs
    for side in "ab":
        renames = {"customer_id": f"id_{side}", "name": f"text_{side}"}
        join_keys = ["join_date", f"text_{side}"]
        pairs = salted_join(
            repartitioned.withColumnsRenamed(renames),
            pairs,
            join_keys,
            sample_from=records.withColumnsRenamed(renames),
        )
    return (
        pairs.where(col("id_a") != col("id_b"))
        .groupBy(
            least("id_a", "id_b").alias("customer_id_a"),
            greatest("id_a", "id_b").alias("customer_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments that appear to be posted more than once under different transaction ids."""
    return find_duplicate_postings(DataFolder(spark, data_dir).transactions())


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely duplicate customer pairs: same join date and names within an edit distance of two."""
    return find_duplicate_customers(DataFolder(spark, data_dir).customers())
