"""High-cardinality aggregations with bounded memory per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.operators.skew import KeySpread


def aggregate_partitioned(
    df: DataFrame,
    group_keys: Sequence[str],
    aggs: Sequence[Column],
    distribution: KeySpread,
) -> DataFrame:
    """Aggregate by `group_keys`, which must include `distribution.keys`, and partition the result by the latter.

    A plain `groupBy` holds all groups of an input split in memory before the shuffle. This repartitions first and
    pre-aggregates only the hot keys. Each expression in `aggs` must therefore preserve its input column's name and
    support re-aggregating partial results, as sum and max do.
    """
    df, hot_df = distribution.split(df)
    if hot_df is not None:
        df = df.unionByName(hot_df.groupBy(*group_keys).agg(*aggs))
    return (
        df.repartition(distribution.tasks, *distribution.keys)
        .groupBy(*group_keys)
        .agg(*aggs)
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its `count`, treating nulls as equal."""
    with_count = df.withColumn("count", lit(1).cast("long"))
    return aggregate_partitioned(
        with_count,
        df.columns,
        [F.sum("count").alias("count")],
        KeySpread.of(df, df.columns),
    )
