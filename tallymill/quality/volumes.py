"""Daily volume checks that detect missing or duplicate loads even when every individual row is valid."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dayofmonth,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    sqrt,
    weekday,
    when,
    zeroifnull,
)

from tallymill.functions.dates import floor_divide
from tallymill.operators.folding import count_row_occurrences
from tallymill.operators.rows import build_date_spine, union_tables
from tallymill.periods import PERIOD_END, PERIOD_START
from tallymill.sources.tables import DataFolder

# A count of n has a standard deviation of about sqrt(n). Differences within this many deviations raise no alert.
NOISE_THRESHOLD_STDDEVS = 4


def compare_daily_volumes(
    transactions: DataFrame,
    start_date: date = PERIOD_START,
    end_date: date = PERIOD_END,
    half_window: int = 4,
    max_ratio: float = 1.6,
) -> DataFrame:
    """Return the raw row count, distinct id count, baseline (`usual_count`) and any `alert` for each day in the period.

    The baseline is the median for the same weekday over `half_window` weeks on either side, plus the median residual
    for the same day of the month over `half_window` months on either side, which captures effects such as paydays.
    The alert is `repeated` if the ratio of rows with an id to distinct ids exceeds `max_ratio`, and otherwise `low` or
    `high` if the row count and baseline differ by more than that ratio. Differences within random noise are ignored.
    """
    in_period = transactions.where(
        col("transaction_date").between(start_date, end_date)
    )
    date_spine = build_date_spine(
        transactions.sparkSession, start_date, end_date, "transaction_date"
    )
    daily_counts = (
        union_tables(
            [
                count_row_occurrences(
                    in_period.select("transaction_date", "transaction_id")
                ),
                date_spine,
            ]
        )
        .groupBy("transaction_date")
        .agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(isnotnull("transaction_id"), col("count")))).alias(
                "with_id"
            ),
            count("transaction_id").alias("distinct_ids"),
        )
    )

    def rolling_median(value: Column, partition_key: Column) -> Column:
        window = (
            Window.partitionBy(partition_key)
            .orderBy("transaction_date")
            .rowsBetween(-half_window, half_window)
        )
        values = sort_array(collect_list(value).over(window))
        return get(values, floor_divide(size(values) - 1, 2).cast("int"))

    def significantly_exceeds(value: Column, reference: Column) -> Column:
        return (value > reference * max_ratio) & (
            value - reference > NOISE_THRESHOLD_STDDEVS * sqrt(value)
        )

    row_count = col("row_count")
    weekday_median = col("by_weekday")
    baseline = col("usual_count")
    day_of_month_effect = rolling_median(
        row_count - weekday_median, dayofmonth("transaction_date")
    )
    alert = (
        when(significantly_exceeds(col("with_id"), col("distinct_ids")), "repeated")
        .when(significantly_exceeds(baseline, row_count), "low")
        .when(significantly_exceeds(row_count, baseline), "high")
    )
    return (
        daily_counts.withColumn(
            "by_weekday", rolling_median(row_count, weekday("transaction_date"))
        )
        .withColumn(
            "usual_count", greatest(weekday_median + day_of_month_effect, lit(0))
        )
        .select(
            "transaction_date",
            "row_count",
            "distinct_ids",
            "usual_count",
            alert.alias("alert"),
        )
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily transaction counts with a seasonal baseline to detect missing or duplicate loads."""
    return compare_daily_volumes(DataFolder(spark, data_dir).transactions())
