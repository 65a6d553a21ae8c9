"""Helpers for creating, cleaning, unioning and deduplicating DataFrames."""

import json
import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, from_json, inline, isnotnull, lit
from pyspark.sql.types import ArrayType, StructType

from tallymill.functions.dates import midnight_utc
from tallymill.schemas import date_columns


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def is_complete(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (isnotnull(column) for column in columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows containing any null. Empty strings are not treated as null."""
    return df.where(is_complete(df.columns))


def dates_to_timestamps(df: DataFrame) -> DataFrame:
    """Convert every date column to a timestamp at midnight UTC."""
    return df.withColumns(
        {name: midnight_utc(name) for name in date_columns(df.schema)}
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers, embedded in the query plan so no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = lit(
        json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(records_json, ArrayType(schema)))
    )


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, name: str
) -> DataFrame:
    """Return one row per day in the inclusive date range, so days without data still appear in results."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(name)
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_label(
    tables: Iterable[tuple[str, DataFrame]], label_col: str
) -> DataFrame:
    """Union tables like `union_tables`, prepending a `label_col` column that identifies each row's source table."""
    return union_tables(
        df.select(lit(name).alias(label_col), "*") for name, df in tables
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`.

    Spark also applies the rank limit before the shuffle, so each task emits at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row when sorted ascending by `order_by`."""
    return first_per_key(df, keys, [desc(column) for column in order_by])
