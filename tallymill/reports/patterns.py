"""Per-account transaction patterns: recurring payments, reversals and outliers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    datediff,
    dayofmonth,
    desc,
    exists,
    isnotnull,
    last_day,
    lit,
    row_number,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallymill.functions.dates import day_in_month, month_number
from tallymill.functions.money import flow_kind
from tallymill.incremental.messages import with_messages_applied
from tallymill.operators.gaps import find_consecutive_runs
from tallymill.operators.quantiles import exact_quantiles, build_histogram, with_median
from tallymill.operators.rows import drop_incomplete, union_tables
from tallymill.operators.skew import semi_join_keys, salted_join, split_hot_keys
from tallymill.periods import PERIOD_END
from tallymill.sources.tables import DataFolder
from tallymill.workspace import checkpoint


def _filter_flows(transactions: DataFrame) -> DataFrame:
    """Return complete deposits and withdrawals, with the transaction type normalised to lower case."""
    normalised = drop_incomplete(transactions).withColumn(
        "transaction_type", flow_kind()
    )
    return normalised.where(isnotnull("transaction_type"))


def find_recurring_payments(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Find payments that repeat in consecutive months with the same account, type, amount and day of month."""
    payment_keys = ["account_id", "transaction_type", "amount"]
    flows = _filter_flows(transactions).withColumns(
        {
            "day": dayofmonth("transaction_date"),
            "month": month_number("transaction_date"),
        }
    )
    return find_consecutive_runs(
        flows.where(col("amount") > 0), [*payment_keys, "day"], "month", min_months
    ).select(
        *payment_keys,
        day_in_month("first", col("day")).alias("first_date"),
        day_in_month("last", col("day")).alias("last_date"),
        (col("last") - col("first") + 1).alias("month_count"),
    )


def find_missed_payments(
    history: DataFrame, feed: DataFrame, history_end: date = PERIOD_END
) -> DataFrame:
    """Find recurring payments that were active in the last month of history but are missing from the next month.

    Late-arriving and corrected transactions from the feed are applied to both months. A payment made on another day of
    the month is not missed, but one corrected to another amount is. Each received payment settles one due date: the
    nearest or, if that is already matched, the unmatched one closest to any received payment. The date arrays collected
    per payment are bounded by the number of days in a month.
    """
    payment_keys = ["account_id", "transaction_type", "amount"]
    last_month = month_number(lit(history_end))
    merged = with_messages_applied(history, feed)
    day = col("transaction_date")
    month_end, next_month_end = (
        last_day(add_months(lit(history_end), months)) for months in (0, 1)
    )
    active = find_recurring_payments(merged.where(day <= month_end)).where(
        month_number("last_date") == last_month
    )
    received = (
        _filter_flows(merged.where((day > month_end) & (day <= next_month_end)))
        .groupBy(*payment_keys)
        .agg(
            collect_set(day).alias("days"),
            count_distinct("transaction_id").alias("arrivals"),
        )
    )

    def find_nearest_date(dates_col: str, target: Column) -> Column:
        gaps = transform(
            dates_col,
            lambda x: struct(F.abs(datediff(x, target)).alias("gap"), x.alias("day")),
        )
        return array_min(gaps)

    due_date = col("due_date")
    payment_window = Window.partitionBy(*payment_keys)
    is_matched = exists(
        "days",
        lambda paid_date: find_nearest_date("due_dates", paid_date)["day"] == due_date,
    )
    return (
        active.withColumn("due_date", add_months("last_date", 1))
        .join(received, payment_keys, "left")
        .withColumn("due_dates", collect_list(due_date).over(payment_window))
        .withColumns(
            {
                "is_claimed": is_matched,
                "gap": find_nearest_date("days", due_date)["gap"],
            }
        )
        .withColumn(
            "turn",
            row_number().over(
                payment_window.orderBy(desc("is_claimed"), "gap", "last_date")
            ),
        )
        .where(col("turn") > zeroifnull("arrivals"))
        .select(*active.columns, due_date)
    )


def match_reversals(transactions: DataFrame, max_days: int = 60) -> DataFrame:
    """Match each negative posting to the latest opposite one of the same account and type, up to `max_days` earlier.

    This is an as-of join that avoids pairing every reversal with every candidate. Both are aggregated together to one
    row per key and day, and a window forward-fills the latest candidate.
    """
    match_keys = ["account_id", "transaction_type", "size"]
    flows = _filter_flows(transactions).withColumn("size", F.abs("amount"))
    reversals = checkpoint(flows.where(col("amount") < 0))
    matching_flows = semi_join_keys(flows, reversals.select(*match_keys))
    daily = matching_flows.groupBy(*match_keys, "transaction_date").agg(
        F.min(when(col("amount") > 0, col("transaction_id"))).alias("id"),
        bool_or(col("amount") < 0).alias("has_reversal"),
    )
    candidate = when(
        isnotnull("id"), struct(col("transaction_date").alias("date"), "id")
    )
    originals = (
        daily.withColumn(
            "original",
            F.max(candidate).over(
                Window.partitionBy(*match_keys).orderBy("transaction_date")
            ),
        )
        .where(
            col("has_reversal")
            & (datediff("transaction_date", "original.date") <= max_days)
        )
        .select(*match_keys, "transaction_date", "original")
    )
    return salted_join(
        reversals, originals, [*match_keys, "transaction_date"], "left"
    ).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        col("original.id").alias("original_id"),
        col("original.date").alias("original_date"),
    )


def _with_median_and_mad(df: DataFrame) -> DataFrame:
    """Add each account's median amount and median absolute deviation (MAD) in a single shuffle."""
    median_df = with_median(df, ["account_id"], col("amount"), "median_amount")
    return with_median(
        median_df,
        ["account_id"],
        F.abs(col("amount") - col("median_amount")),
        "median_deviation",
    )


def _with_median_and_mad_for_hot_keys(df: DataFrame) -> DataFrame:
    """Add the median and MAD for hot accounts, computed across tasks. Hot keys are few, so results are broadcast."""
    keys = ["account_id"]
    amount_hist = build_histogram(df, keys, "amount")
    medians = exact_quantiles(amount_hist, keys, "amount", {"median_amount": 50}).drop(
        "row_count"
    )
    deviations = amount_hist.join(broadcast(medians), keys).withColumn(
        "deviation", F.abs(col("amount") - col("median_amount"))
    )
    mad_keys = [*keys, "median_amount"]
    deviation_hist = build_histogram(deviations, mad_keys, "deviation", col("weight"))
    return df.join(
        broadcast(
            exact_quantiles(
                deviation_hist, mad_keys, "deviation", {"median_deviation": 50}
            )
        ),
        keys,
    )


def find_amount_outliers(
    transactions: DataFrame, mad_threshold: int = 10, min_rows: int = 10
) -> DataFrame:
    """Find transactions more than `mad_threshold` MADs from their account's median amount. Both medians are exact."""
    columns = ["transaction_id", "account_id", "transaction_date", "amount"]
    complete_df = drop_incomplete(transactions).select(*columns)
    regular_df, hot_df = split_hot_keys(
        complete_df, ["account_id"], sample_from=transactions
    )
    stats_df = _with_median_and_mad(regular_df).withColumn(
        "row_count", count("*").over(Window.partitionBy("account_id"))
    )
    if hot_df is not None:
        stats_df = union_tables([stats_df, _with_median_and_mad_for_hot_keys(hot_df)])
    mad = col("median_deviation")
    is_outlier = F.abs(col("amount") - col("median_amount")) > mad * mad_threshold
    return stats_df.where(
        (col("row_count") >= min_rows) & (mad > 0) & is_outlier
    ).select(*columns, "median_amount", "median_deviation")


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report standing orders and salaries: the same amount on the same day of three or more consecutive months."""
    return find_recurring_payments(DataFolder(spark, data_dir).transactions())


def missed_recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report standing orders and salaries that were due in the feed's first month but were not paid."""
    folder = DataFolder(spark, data_dir)
    return find_missed_payments(folder.transactions(), folder.feed())


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reversal with its most likely original posting, if any."""
    return match_reversals(DataFolder(spark, data_dir).transactions())


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions whose amounts are outliers for their account."""
    return find_amount_outliers(DataFolder(spark, data_dir).transactions())
