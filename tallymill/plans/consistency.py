"""Consistency checks for the six stored reports, which can fall out of sync if a run is interrupted between writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, negative, when

from tallymill.operators.rows import union_tables, union_with_source_label
from tallymill.plans.analysis import analyze
from tallymill.plans.enrichment import enrich_stored


def compare_tables(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return one row with the row count of `actual_df` and its surplus and missing row counts versus `expected_df`."""
    combined_df = union_tables(
        [
            actual_df.withColumn("_side", lit(1)),
            expected_df.withColumn("_side", lit(-1)),
        ]
    )
    diff_df = combined_df.groupBy(*actual_df.columns).agg(
        count_if(col("_side") > 0).alias("held"), F.sum("_side").alias("net")
    )
    counts = {
        "row_count": col("held"),
        "surplus_rows": col("net"),
        "missing_rows": negative("net"),
    }
    return diff_df.agg(
        *(
            coalesce(F.sum(when(n > 0, n)), lit(0)).alias(name)
            for name, n in counts.items()
        )
    )


def check_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Recompute the other five reports from the classified table and compare them row by row with the stored ones."""
    classified_df = reports["classified_data"]
    enrichments = {
        name: enrich_stored(classified_df, name)
        for name in ("weekly_aggregates", "largest_transactions")
    }
    expected = analyze(classified_df) | enrichments
    comparison_df = union_with_source_label(
        ((name, compare_tables(reports[name], expected[name])) for name in expected),
        "output_name",
    )
    return comparison_df.withColumn(
        "passed", col("surplus_rows") + col("missing_rows") == 0
    )
