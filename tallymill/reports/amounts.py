"""Exact distribution statistics for merged transaction amounts."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from tallymill.functions.classes import (
    AMOUNT_CLASSES,
    DEFAULT_CUTOFFS,
    Cutoffs,
    amount_class,
)
from tallymill.operators.ordered import add_row_numbers
from tallymill.operators.quantiles import exact_quantiles, build_histogram
from tallymill.operators.rows import drop_incomplete, union_tables
from tallymill.plans.enrichment import classify
from tallymill.plans.merge import (
    join_summary_to_holders,
    join_tables,
    join_weighted,
    weighted_sum,
    weighted_money_sum,
)
from tallymill.sources.tables import BankTables, DataFolder

PERCENTILES = (25, 50, 75, 90, 99)

# Cutoff pairs compared in the sensitivity analysis.
CANDIDATE_CUTOFFS = tuple(
    Cutoffs(*pair) for pair in product((100, 250, 500), (1000, 2500, 10000))
)


def rank_by_amount(tables: BankTables, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Rank merged rows per class by descending amount, breaking ties by id. Each class is distributed across tasks."""
    id_cols = ["transaction_id", "account_id", "customer_id"]
    classified = classify(join_tables(tables), cutoffs).select(
        "classification", *id_cols, "amount"
    )
    ranked = add_row_numbers(
        classified,
        [desc("amount"), *id_cols],
        "amount_rank",
        sections=["classification"],
    )
    return ranked.select("classification", "amount_rank", *id_cols, "amount")


def percentiles_by_account_type(
    tables: BankTables, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of merged transaction amounts per account type."""
    histogram = build_histogram(
        join_weighted(tables, "account_type"), ["account_type"], "amount", col("copies")
    )
    quantiles = exact_quantiles(
        histogram, ["account_type"], "amount", {f"p{pct}": pct for pct in percentiles}
    )
    return quantiles.withColumnRenamed("row_count", "transaction_count")


def evaluate_cutoffs(
    tables: BankTables, candidates: Sequence[Cutoffs] = CANDIDATE_CUTOFFS
) -> DataFrame:
    """Compute the transaction count, distinct customers and total amount per class for each cutoff pair in one scan.

    Amounts between adjacent cutoffs form a bucket that no candidate splits across classes. Transactions are aggregated
    to one row per account and bucket before being exploded per candidate. Any amount in a bucket can represent it.
    """
    amount = col("amount")
    conditions = [
        amount >= threshold
        for threshold in {cutoffs.medium_from for cutoffs in candidates}
    ]
    conditions += [
        amount > threshold
        for threshold in {cutoffs.high_above for cutoffs in candidates}
    ]
    by_account = (
        drop_incomplete(tables.transactions)
        .groupBy(
            "account_id",
            sum(condition.cast("int") for condition in conditions).alias("band"),
        )
        .agg(
            count("*").alias("rows"),
            F.sum(amount).alias("money"),
            F.max(amount).alias("amount"),
        )
    )
    return _aggregate_by_cutoffs(
        join_summary_to_holders(by_account, tables, "customer_id"), candidates
    )


def _aggregate_by_cutoffs(
    buckets: DataFrame, candidates: Sequence[Cutoffs]
) -> DataFrame:
    cutoff_structs = [
        struct(
            lit(cutoffs.medium_from).alias("medium_from"),
            lit(cutoffs.high_above).alias("high_above"),
        )
        for cutoffs in dict.fromkeys(candidates)
    ]
    exploded_cutoffs = inline(array(*cutoff_structs))
    classification = amount_class(col("amount"), col("medium_from"), col("high_above"))
    classified = buckets.select("*", exploded_cutoffs).withColumn(
        "classification", classification
    )
    cutoff_spine = buckets.sparkSession.range(1).select(exploded_cutoffs)
    class_spine = cutoff_spine.withColumn(
        "classification", explode(lit([*AMOUNT_CLASSES]))
    )
    return (
        union_tables([classified, class_spine])
        .groupBy("medium_from", "high_above", "classification")
        .agg(
            coalesce(weighted_sum("rows"), lit(0)).alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
            weighted_money_sum("money").alias("total_amount"),
        )
    )


def rank_in_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merged transactions within their amount class, largest first."""
    return rank_by_amount(DataFolder(spark, data_dir).bank())


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quartiles and tail percentiles of transaction amounts per account type."""
    return percentiles_by_account_type(DataFolder(spark, data_dir).bank())


def class_cutoff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount class distribution under nine candidate cutoff pairs."""
    return evaluate_cutoffs(DataFolder(spark, data_dir).bank())
