"""Forecast of weekly transaction counts per amount class.

Weeks differ mostly by which days of the month they contain, so the model uses daily granularity: a Poisson regression
on class, weekday, day of the month and month of the year, with a trend for each class. It is fitted to the full
history, with sample weights that decay with age.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    lead,
    lit,
    month,
    percentile,
    sequence,
    tanh,
    transform,
    when,
)

from tallymill.functions.classes import AMOUNT_CLASSES, DEFAULT_CUTOFFS, Cutoffs
from tallymill.functions.dates import week_start
from tallymill.models.regression import DECIMALS
from tallymill.operators.rows import build_date_spine, union_tables
from tallymill.periods import HOLDOUT_START
from tallymill.plans.enrichment import classify
from tallymill.plans.merge import join_weighted
from tallymill.sources.tables import BankTables, DataFolder
from tallymill.workspace import checkpoint

YEAR_DAYS = 365
# A day's weight halves with each year of age, and also at this multiple of its class's 90th-percentile daily count.
# Days far above that are bulk loads, which have little predictive value.
HALF_WEIGHT_FACTOR = 5


def _one_hot(position: Column, size: int, value: Column | float = 1.0) -> Column:
    """One-hot encode a position from 1 to `size`, scaled by `value`. Any other position gives all zeros."""
    return transform(
        sequence(lit(1), lit(size)),
        lambda index: when(index == position, value).otherwise(0.0),
    )


def _years_since(reference_date: date) -> Column:
    return datediff("transaction_date", lit(reference_date)) / YEAR_DAYS


def _calendar_features(reference_date: date) -> Column:
    day = col("transaction_date")
    class_position = array_position(lit([*AMOUNT_CLASSES]), col("classification"))
    # Saturate the trend so that a placeholder date decades ago does not become a high-leverage point.
    trend = tanh(_years_since(reference_date) / 4) * 4
    indicators = concat(
        _one_hot(class_position, len(AMOUNT_CLASSES)),
        _one_hot(class_position, len(AMOUNT_CLASSES), trend),
        _one_hot(dayofweek(day), 7),
        _one_hot(dayofmonth(day), 31),
        _one_hot(month(day), 12),
    )
    return array_to_vector(indicators)


def _daily_counts(tables: BankTables, cutoffs: Cutoffs, last_day: date) -> DataFrame:
    """Count merged rows per class and day, up to and including `last_day`."""
    classified_df = classify(
        join_weighted(tables.where(col("transaction_date") <= last_day)), cutoffs
    )
    return classified_df.groupBy("classification", "transaction_date").agg(
        F.sum("copies").alias("count")
    )


def _build_training_days(counts: DataFrame, end_date: date) -> DataFrame:
    """Return daily counts before `end_date` with a sample `weight`, zero-filling the gaps after observed days.

    A gap of over a year between observed days is treated as time before business began, such as after a placeholder
    date, and is not zero-filled. Each class has one row per day, which bounds the window partition size.
    """
    day = col("transaction_date")
    count = col("count")
    class_window = Window.partitionBy("classification")
    next_day = lead(day).over(class_window.orderBy(day))
    fill_end = when(datediff(next_day, day) > YEAR_DAYS, day).otherwise(
        coalesce(next_day, lit(end_date)) - 1
    )
    filled_df = (
        counts.where(day < end_date)
        .withColumns(
            {"until": fill_end, "busy_day": percentile(count, 0.9).over(class_window)}
        )
        .withColumn("filled_day", explode(sequence(day, "until")))
        .withColumns({"count": when(day == col("filled_day"), count).otherwise(0)})
        .withColumn("transaction_date", col("filled_day"))
    )
    outlier_ratio = count / (HALF_WEIGHT_FACTOR * col("busy_day"))
    return filled_df.withColumn(
        "weight", F.pow(2, _years_since(end_date)) / (1 + outlier_ratio**4)
    )


def _build_forecast_days(
    counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return counts for every class and day in the forecast period, zero-filling missing days."""
    date_spine = build_date_spine(
        counts.sparkSession, first_day, last_day, "transaction_date"
    )
    zero_counts = date_spine.select(
        "*",
        explode(lit([*AMOUNT_CLASSES])).alias("classification"),
        lit(0).alias("count"),
    )
    combined_df = union_tables(
        [counts.where(col("transaction_date") >= first_day), zero_counts]
    )
    return combined_df.groupBy("classification", "transaction_date").agg(
        F.sum("count").alias("count")
    )


def forecast_weeks(
    tables: BankTables,
    start: date = HOLDOUT_START,
    weeks: int = 13,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Return forecast and actual merged row counts per class and week, beginning with the week containing `start`.

    Training uses only days before that week's Monday. A class with no training data is forecast as zero.
    """
    forecast_start = start - timedelta(days=start.weekday())
    last_day = forecast_start + timedelta(weeks=weeks, days=-1)
    features = _calendar_features(forecast_start)
    counts = checkpoint(_daily_counts(tables, cutoffs, last_day))
    training_df = checkpoint(
        _build_training_days(counts, forecast_start).withColumn("features", features)
    )
    forecast_df = _build_forecast_days(counts, forecast_start, last_day).withColumn(
        "features", features
    )

    training_classes = [
        name for (name,) in training_df.select("classification").distinct().collect()
    ]
    if training_classes:
        poisson_glm = GeneralizedLinearRegression(
            family="poisson",
            labelCol="count",
            weightCol="weight",
            regParam=1e-3,
            maxIter=10,
            tol=1e-3,
        )
        prediction_or_zero = when(
            col("classification").isin(training_classes), col("prediction")
        ).otherwise(0.0)
        predictions = (
            poisson_glm.fit(training_df)
            .transform(forecast_df)
            .withColumn("prediction", prediction_or_zero)
        )
    else:
        predictions = forecast_df.withColumn("prediction", lit(0.0))
    return predictions.groupBy(
        "classification", week_start("transaction_date").alias("week_start")
    ).agg(
        F.sum("count").alias("actual_count"),
        F.round(F.sum("prediction"), DECIMALS).alias("forecast_count"),
    )


def weekly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each amount class's weekly counts one quarter ahead, alongside the actual counts."""
    return forecast_weeks(DataFolder(spark, data_dir).bank())
