"""Measure distribution drift between a new export and the stored tables to detect changed units or codes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from tallymill.operators.ordered import OrderedGroups
from tallymill.operators.rows import union_with_source_label
from tallymill.schemas import BANK_SCHEMAS
from tallymill.sources.csv_files import parse_archive
from tallymill.sources.tables import DataFolder
from tallymill.workspace import checkpoint

MONITORED_COLUMNS = {
    "transactions": ("amount", "transaction_type"),
    "accounts": ("balance", "account_type"),
}

_SIDES = ("old", "new")


def measure_drift(old: DataFrame, new: DataFrame, column: str) -> DataFrame:
    """Return one row with each side's non-null and null counts, and the exact `distance` between the distributions.

    Numeric columns use the Kolmogorov-Smirnov distance, the maximum difference between the empirical CDFs. Other types
    use the total variation distance. Both range from 0 to 1, and are null if either side has no non-null values.
    """
    values = union_with_source_label(
        zip(_SIDES, (table.select(col(column).alias("value")) for table in (old, new))),
        "side",
    )
    count_exprs = (count_if(col("side") == side).alias(side) for side in _SIDES)
    counts = checkpoint(
        values.groupBy("value").agg(*count_exprs).withColumn("is_null", isnull("value"))
    )
    filters = {"count": isnotnull("value"), "nulls": isnull("value")}
    sum_exprs = [
        F.sum(when(filters[metric], col(side))).alias(f"{side}_{metric}")
        for metric in filters
        for side in _SIDES
    ]
    totals = {
        name: lit(total or 0).cast("long")
        for name, total in counts.agg(*sum_exprs).first().asDict().items()
    }

    def compute_proportion_diff(suffix: str = "") -> Column:
        old_proportion, new_proportion = (
            try_divide(side + suffix, totals[f"{side}_count"]) for side in _SIDES
        )
        return F.abs(old_proportion - new_proportion)

    non_null_counts = counts.where(filters["count"])
    if isinstance(old.schema[column].dataType, NumericType):
        non_null_counts = (
            OrderedGroups.of(non_null_counts, ["is_null"], ["value"])
            .running_sums(old=col("old"), new=col("new"))
            .rows
        )
        distance = F.max(compute_proportion_diff("_through"))
    else:
        distance = F.sum(compute_proportion_diff()) / 2
    # Round off floating-point error, which depends on summation order and could push the result just above 1.
    return non_null_counts.agg(
        *(total.alias(name) for name, total in totals.items()),
        F.round(distance, 12).alias("distance"),
    )


def export_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in amounts, balances and types between the exports and the stored tables."""
    inputs, results = DataFolder(spark, data_dir), {}
    for table_name, columns in MONITORED_COLUMNS.items():
        stored, exported = inputs.table(f"bank_{table_name}"), parse_archive(
            inputs.csv_lines(table_name), BANK_SCHEMAS[table_name]
        )
        results |= {
            column: measure_drift(stored, exported, column) for column in columns
        }
    return union_with_source_label(results.items(), "column_name")
