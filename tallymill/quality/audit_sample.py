"""Reproducible stratified sampling of transactions for audits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from tallymill.functions.classes import DEFAULT_CUTOFFS, HIGH, LOW, MEDIUM, Cutoffs
from tallymill.operators.rows import drop_incomplete
from tallymill.plans.enrichment import classify
from tallymill.sources.tables import DataFolder

# Inverse sampling rate per class: a weight of N samples one in N transactions.
AUDIT_WEIGHTS = {HIGH: 10, MEDIUM: 50, LOW: 200}


def draw_audit_sample(
    transactions: DataFrame,
    seed: int = 0,
    weights: Mapping[str, int] = AUDIT_WEIGHTS,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Sample each distinct complete row with probability 1 / `weight`.

    Selection uses a hash of the seed and the row, so it is independent of row order and of other rows.
    Duplicates hash to the same value, so only the sampled rows need deduplicating.
    """
    weight = map_from_arrays(lit([*weights]), lit([*weights.values()]))[
        col("classification")
    ]
    row_hash = xxhash64(lit(seed), *transactions.columns)
    weighted = classify(drop_incomplete(transactions), cutoffs).withColumn(
        "weight", weight
    )
    return weighted.where(pmod(row_hash, "weight") == 0).distinct()


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of transactions that oversamples the higher amount classes."""
    return draw_audit_sample(DataFolder(spark, data_dir).transactions())
