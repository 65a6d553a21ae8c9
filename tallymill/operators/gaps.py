"""Gaps-and-islands operators for integer columns. Values are packed into 64-bit bitmaps to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
)

from tallymill.operators.rows import union_tables

_WORD_BITS = 6
_CELL_BITS = 16
_LEVELS = 4


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the inclusive `gap_start` and `gap_end` of each missing range in a column of non-negative longs.

    Adjacent values are compared within buckets of 65,536 values. Each bucket is then reduced to its min-max range, and
    the ranges are compared within parent buckets of 65,536 buckets. Four levels cover all longs, and no window
    partition exceeds 65,536 rows.
    """
    buckets = (
        _pack_bitmaps(df, [], column)
        .withColumn("cell", shiftright("lowest", _CELL_BITS))
        .repartition("cell")
    )
    ranges = _unpack_bitmaps(buckets).select(
        "cell", col("number").alias("first"), col("number").alias("last")
    )
    next_start = lead("first").over(Window.partitionBy("cell").orderBy("first"))
    adjacent_pairs = []
    for _ in range(_LEVELS):
        adjacent_pairs.append(ranges.select("last", next_start.alias("next_first")))
        ranges = (
            ranges.groupBy("cell")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("cell", shiftright("cell", _CELL_BITS))
        )
    return (
        union_tables(adjacent_pairs)
        .where(col("next_first") - col("last") > 1)
        .select(
            (col("last") + 1).alias("gap_start"),
            (col("next_first") - 1).alias("gap_end"),
        )
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], column: str, min_length: int
) -> DataFrame:
    """Return the `first` and `last` value of each run of at least `min_length` consecutive integers per key.

    Each key's distinct values must fit in one task (e.g. month indices). Values too sparse to form a run are filtered
    out after a single shuffle.
    """
    touches_boundary = (_bit_position("lowest") == 0) | (
        _bit_position("highest") == (1 << _WORD_BITS) - 1
    )
    candidates = _pack_bitmaps(df, keys, column).where(
        (bit_count("bits") >= min_length) | touches_boundary
    )
    # The value minus its row number is constant within a run.
    run_id = col("number") - row_number().over(
        Window.partitionBy(*keys).orderBy("number")
    )
    return (
        _unpack_bitmaps(candidates)
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(F.min("number").alias("first"), F.max("number").alias("last"))
        .where(col("last") - col("first") + 1 >= min_length)
        .drop("run")
    )


def _bit_position(column: str) -> Column:
    return pmod(column, lit(1 << _WORD_BITS)).cast("int")


def _pack_bitmaps(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.groupBy(*keys, shiftright(column, _WORD_BITS).alias("word")).agg(
        bit_or(
            call_function("shiftleft", lit(1).cast("long"), _bit_position(column))
        ).alias("bits"),
        F.min(column).alias("lowest"),
        F.max(column).alias("highest"),
    )


def _unpack_bitmaps(bitmaps: DataFrame) -> DataFrame:
    exploded = bitmaps.withColumn("number", explode(sequence("lowest", "highest")))
    return exploded.where(getbit("bits", _bit_position("number")) == 1)
