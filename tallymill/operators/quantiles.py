"""Exact nearest-rank quantiles, without interpolation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    struct,
    when,
)

from tallymill.operators.rows import any_of
from tallymill.workspace import checkpoint

# Bins are 0.4% wide, so about 19,000 bins cover the full range of monetary amounts.
_BINS_PER_LOG_UNIT = 256


def value_at_percentile(
    value_col: str, percentile: int, running_count: Column, total_count: Column
) -> Column:
    """Return an aggregate for the value at rank ceil(total_count * percentile / 100), given running counts."""
    return F.min(when(running_count * 100 >= total_count * percentile, col(value_col)))


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Sum `weight` per group and distinct value, counting rows by default. The result is checkpointed."""
    return checkpoint(
        df.groupBy(*keys, value_col).agg(
            F.sum(lit(1) if weight is None else weight).alias("weight")
        )
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group with `row_count` and a column per named percentile, given `build_histogram` output.

    Values are first counted in narrow logarithmic bins. Only the bins containing a target rank are then sorted.
    """
    bin_id = floor(signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)
    binned_df = histogram.select(
        struct(*keys).alias("group"), bin_id.alias("band"), value_col, "weight"
    )
    group_window = Window.partitionBy("group")
    offset = col("before")
    total_count = col("total")
    contains_target_rank = any_of(
        (total_count * p).between(offset * 100, (offset + col("rows")) * 100)
        for p in percentiles.values()
    )
    target_bins = (
        binned_df.groupBy("group", "band")
        .agg(F.sum("weight").alias("rows"))
        .withColumn(
            "before", F.sum("rows").over(group_window.orderBy("band")) - col("rows")
        )
        .withColumn("total", F.sum("rows").over(group_window))
        .where(contains_target_rank)
    )
    running_count = offset + F.sum("weight").over(
        Window.partitionBy("group", "band").orderBy(value_col)
    )
    return (
        binned_df.join(target_bins, ["group", "band"])
        .select("group.*", value_col, total_count, running_count.alias("through"))
        .groupBy(*keys)
        .agg(
            F.max(total_count).alias("row_count"),
            *(
                value_at_percentile(value_col, p, col("through"), total_count).alias(
                    name
                )
                for name, p in percentiles.items()
            ),
        )
    )


def with_median(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the lower median of each row's group. Each group must fit in one task; see `skew.split_hot_keys`."""
    ordered_window = Window.partitionBy(*keys).orderBy("_value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.withColumn("_value", value).withColumns(
        {
            "_through": row_number().over(ordered_window).cast("long"),
            "_total": count("*").over(full_window),
        }
    )
    median = value_at_percentile("_value", 50, col("_through"), col("_total")).over(
        full_window
    )
    return ranked_df.select(*df.columns, median.alias(name))
