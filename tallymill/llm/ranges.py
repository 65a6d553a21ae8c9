"""Range partitioning with explicit boundaries, and prefix sums across range partitions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    from_json,
    get,
    isnotnull,
    lit,
    rand,
    when,
    zeroifnull,
)

from tallymill.llm.tables import shuffle_partition_count

SAMPLES_PER_RANGE = 500
MAX_SAMPLES = 1_000_000


def literal_array(values: Sequence, element_type: str = "long") -> Column:
    """Build an array literal that is sent to Spark in a single call, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def range_partition_id(
    sort_key: Column, boundaries: Sequence, boundary_type: str = "long"
) -> Column:
    """Return the number of sorted `boundaries` at or below `sort_key`, using binary search."""
    boundary_array = literal_array(boundaries, boundary_type)
    steps = literal_array(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def sample_range_boundaries(df: DataFrame, sort_key: Column, load: Column) -> list:
    """Sample boundaries that give each shuffle partition roughly the same total `load`, which must be positive."""
    num_partitions = shuffle_partition_count(df.sparkSession)
    probability = load * (
        min(SAMPLES_PER_RANGE * num_partitions, MAX_SAMPLES)
        / (df.agg(F.sum(load)).first()[0] or 1)
    )
    sample = sorted(
        row[0]
        for row in df.where(rand(seed=0) < probability).select(sort_key).collect()
    )
    return [
        sample[index]
        for index in sorted(
            {
                len(sample) * partition // num_partitions
                for partition in range(num_partitions)
            }
            - {0}
        )
    ]


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    load: Column | None = None,
) -> DataFrame:
    """Add `output_col`, the sum of an integer `value` over the preceding rows in each row's group.

    `group_col` and `order_cols` must be non-null long columns that together form a unique key. The input is scanned
    three times, so materialize it if it is expensive to compute. It is shuffled once, into ranges of equal `load` (row
    count by default), regardless of group skew. Only a group that spans a range boundary needs a carry-over total, so
    fewer totals are broadcast than there are partitions.
    """
    sort_key = array(group_col, *order_cols)
    boundaries = sample_range_boundaries(df, sort_key, lit(1) if load is None else load)
    with_range_id = df.withColumn(
        "_range", range_partition_id(sort_key, boundaries, "array<long>")
    )

    preceding_ranges = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("_range", group_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_totals = (
        with_range_id.groupBy("_range", group_col)
        .agg(F.sum(value).alias("total"))
        .select(
            "_range", group_col, F.sum("total").over(preceding_ranges).alias("_carry")
        )
        .where(isnotnull("_carry"))
    )
    return (
        with_range_id.join(broadcast(carry_totals), ["_range", group_col], "left")
        .repartitionById(len(boundaries) + 1, "_range")
        .select(
            *df.columns,
            (
                zeroifnull("_carry") + zeroifnull(F.sum(value).over(preceding_rows))
            ).alias(output_col),
        )
    )
