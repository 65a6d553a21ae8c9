"""Classify transactions by amount, and derive weekly counts and the largest transaction for each class."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, weekofyear

from tallymill.functions.classes import DEFAULT_CUTOFFS, Cutoffs
from tallymill.functions.dates import utc_date, year_month
from tallymill.operators.checks import require_columns
from tallymill.operators.rows import (
    any_of,
    dates_to_timestamps,
    drop_incomplete,
    first_per_key,
    literal_dataframe,
    union_tables,
)
from tallymill.plans.merge import (
    Holders,
    join_weighted,
    merge_first_holders,
    merge_tables,
)
from tallymill.sources.tables import BankTables, DataFolder
from tallymill.workspace import checkpoint

REQUIRED_COLUMNS = ("transaction_id", "transaction_date", "amount")
EMPTY_MERGE_MESSAGE = "Merged data is missing or empty."

# The top amount range of each class is wide enough to cover transactions from about this many accounts.
_TOP_ACCOUNT_LIMIT = 16


def classify(df: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Add a `classification` column based on each row's amount."""
    return df.withColumn("classification", cutoffs.classify())


def count_by_week(
    classified: DataFrame, weight: Column | None = None, *agg_exprs: Column
) -> DataFrame:
    """Count rows per class and ISO week number, with an optional `weight` and additional aggregates.

    The same week number is grouped across years to show seasonality.
    """
    week = weekofyear(utc_date("transaction_date")).alias("week_number")
    count = F.count("*") if weight is None else F.sum(weight)
    grouped = dates_to_timestamps(classified).groupBy("classification", week)
    return grouped.agg(count.alias("transaction_count"), *agg_exprs)


@dataclass(frozen=True)
class ClassTally:
    """The `weekly` counts and maximum amount (`peaks`) per class, computed in one pass over complete classified rows.

    Also caches the `largest` transactions if they have already been computed.
    """

    weekly: DataFrame
    peaks: dict[str, Decimal]
    largest: DataFrame | None = None

    @classmethod
    def of(cls, classified: DataFrame, weight: Column | None = None) -> "ClassTally":
        by_week = count_by_week(classified, weight, F.max("amount").alias("peak"))
        # Safe to collect: there are at most 53 rows per class, regardless of table size.
        rows, max_amounts = by_week.collect(), {}
        for row in rows:
            max_amounts[row.classification] = max(
                row.peak, max_amounts.get(row.classification, row.peak)
            )
        counts = [row[:-1] for row in rows]
        return cls(
            literal_dataframe(
                classified.sparkSession, counts, by_week.drop("peak").schema
            ),
            max_amounts,
        )


def largest_per_class(classified: DataFrame) -> DataFrame:
    """Return the highest-amount row per class, breaking ties by transaction id, then other columns, ascending."""
    ranking_columns = ("classification", "amount", "transaction_id")
    tiebreakers = [
        column for column in classified.columns if column not in ranking_columns
    ]
    return first_per_key(
        classified, ["classification"], [desc("amount"), "transaction_id", *tiebreakers]
    )


def enrich(
    merged: DataFrame | None, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> dict[str, DataFrame]:
    """Return the three enrichment outputs, keyed by name. The merged table must not be empty."""
    if merged is None or merged.isEmpty():
        raise ValueError(EMPTY_MERGE_MESSAGE)
    require_columns(merged, REQUIRED_COLUMNS, "merged_data")
    classified = classify(merged, cutoffs)
    return {
        "classified_data": classified,
        "weekly_aggregates": count_by_week(classified),
        "largest_transactions": largest_per_class(classified),
    }


def enrich_tables(
    tables: BankTables,
    name: str,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    stats: ClassTally | None = None,
) -> DataFrame:
    """Compute one enrichment output directly from the bank tables. Only the classified table needs all merged rows.

    Reuses precomputed results from `stats`, which must describe the same tables.
    """
    if name == "weekly_aggregates":
        return (
            stats.weekly
            if stats
            else count_by_week(classify(join_weighted(tables), cutoffs), col("copies"))
        )
    if name == "largest_transactions":
        return (
            stats.largest
            if stats and stats.largest is not None
            else _find_largest(tables, cutoffs, stats)
        )
    return classify(merge_tables(tables, check_inputs=False), cutoffs)


def compute_class_stats(
    tables: BankTables, groups: Sequence[tuple[BankTables, Holders]], cutoffs: Cutoffs
) -> ClassTally:
    """Compute class statistics and largest transactions from `group_by_account` output, without a merged table."""
    weighted = union_tables(
        join_weighted(group, holders=holders) for group, holders in groups
    )
    stats = ClassTally.of(classify(weighted, cutoffs), col("copies"))
    return replace(
        stats, largest=enrich_tables(tables, "largest_transactions", cutoffs, stats)
    )


def enrich_stored(
    classified: DataFrame, name: str, stats: ClassTally | None = None
) -> DataFrame:
    """Compute the weekly counts or the largest transactions from a stored classified table, without a join.

    Passing the table's precomputed `stats` saves a scan for either output.
    """
    if name == "weekly_aggregates":
        return stats.weekly if stats else count_by_week(classified)
    if stats and stats.largest is not None:
        return stats.largest
    # Aggregate the maximum amounts first, which needs no sort, then rank only the matching rows.
    max_amounts = (
        stats.peaks
        if stats
        else dict(classified.groupBy("classification").agg(F.max("amount")).collect())
    )
    return largest_per_class(
        classified.where(col("amount").isin([*max_amounts.values()]))
    )


def _top_amount_ranges(tables: BankTables, cutoffs: Cutoffs) -> list[Row]:
    """Return each class's top amount range: the lowest and highest of its maximums per account hash bucket."""
    return (
        classify(drop_incomplete(tables.transactions), cutoffs)
        .groupBy("classification", pmod(F.hash("account_id"), lit(_TOP_ACCOUNT_LIMIT)))
        .agg(F.max("amount").alias("peak"))
        .groupBy("classification")
        .agg(F.min("peak"), F.max("peak"))
        .collect()
    )


def _find_largest(
    tables: BankTables, cutoffs: Cutoffs, stats: ClassTally | None
) -> DataFrame:
    """Find the largest transaction per class by joining top candidates, or all rows if a class has no holder match."""

    def select_largest(candidates: BankTables) -> DataFrame:
        return largest_per_class(classify(merge_first_holders(candidates), cutoffs))

    if stats:
        candidate_ranges = [
            (label, max_amount, max_amount) for label, max_amount in stats.peaks.items()
        ]
    else:
        candidate_ranges = _top_amount_ranges(tables, cutoffs)
    is_candidate = any_of(
        col("amount").between(lower, upper) for _, lower, upper in candidate_ranges
    )
    largest = checkpoint(select_largest(tables.where(is_candidate)))
    return (
        largest if largest.count() == len(candidate_ranges) else select_largest(tables)
    )


def label_transactions(
    transactions: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Add month, ISO week and amount class columns to transactions, keeping incomplete rows."""
    with_date_parts = transactions.withColumns(
        {
            "year_month": year_month("transaction_date"),
            "week_number": weekofyear("transaction_date"),
        }
    )
    return dates_to_timestamps(classify(with_date_parts, cutoffs))


def label_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw transactions with month, week and amount class, without cleaning or joining them."""
    return label_transactions(DataFolder(spark, data_dir).transactions())
