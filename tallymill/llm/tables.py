"""Helpers for materializing intermediate tables and applying decisions computed on narrow rows to full documents."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    md5,
    struct,
    to_json,
    xxhash64,
)

from tallymill.operators.skew import SPLITS_PER_TASK, join_dimension, get_split_count
from tallymill.session import temporary_settings
from tallymill.sources.filesystem import join_path
from tallymill.workspace import new_folder

# Each Arrow batch sent to Python has several off-heap copies, so stay well below Spark's 64 MB default.
_SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "6000k"}
_BINS_PER_DOUBLING = 4
_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_MICROS_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_MICROS_FORMAT,
}


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions for this session."""
    return get_split_count(spark) // SPLITS_PER_TASK


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as a new Parquet table in the shared workspace, or under `folder`, and read it back.

    The table survives executor loss. Unlike a checkpoint, it is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = (
        new_folder(spark, "corpus")
        if folder is None
        else join_path(folder, uuid.uuid4().hex)
    )
    with temporary_settings(spark, _SMALL_ARROW_BATCHES):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_name = f"_{uuid.uuid4().hex}"
    struct_df = rows.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            name: struct_df[temp_name][name]
            for name in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def unwrap_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Restore the caller's columns from the `row` struct and add `extra_columns`.

    The struct keeps the caller's column names from colliding with intermediate columns.
    """
    temp_name = f"_{uuid.uuid4().hex}"
    unwrapped_df = rows.select(
        "row.*",
        struct(*(value.alias(name) for name, value in extra_columns.items())).alias(
            temp_name
        ),
    )
    return with_struct_fields(unwrapped_df, unwrapped_df[temp_name]).drop(temp_name)


def row_key(docs: DataFrame) -> Column:
    """Hash all columns to identify a row even when IDs are null or duplicated. Only identical rows share a key."""
    columns = (
        (col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in docs.dtypes
    )
    values = [
        xxhash64(column) if dtype in ("string", "binary") else column
        for column, dtype in columns
    ]
    return md5(to_json(struct(*values), _LOSSLESS_JSON_OPTIONS))


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Drop or replicate documents. `decisions` has one row, with its `row_key`, per potentially affected document.

    Identical rows share a key, so `copies` is an aggregate expression for their combined output count. Only decisions
    that change the count are joined, and the texts are not shuffled as long as those decisions can be broadcast.
    """
    counts_by_key = decisions.groupBy("row_key").agg(
        count("*").alias("rows"), copies.alias("copies")
    )
    changes = stored(counts_by_key.where(col("copies") != col("rows")))
    keyed_docs = docs.select(struct("*").alias("row"), row_key(docs).alias("row_key"))
    copies_per_row = changes.select("row_key", expr("copies div rows").alias("times"))
    docs_with_counts = join_dimension(
        keyed_docs, copies_per_row, ["row_key"], "left", sample_from=decisions
    ).fillna(1, "times")
    remainders = changes.select(
        "row_key", (col("copies") % col("rows")).alias("times")
    ).where("times > 0")
    if not remainders.isEmpty():
        remainder_docs = join_dimension(
            keyed_docs, remainders, ["row_key"], sample_from=decisions
        ).dropDuplicates(["row_key"])
        docs_with_counts = docs_with_counts.unionByName(remainder_docs)
    return docs_with_counts.select(
        "row", explode(array_repeat(lit(0), col("times").cast("int")))
    ).select("row.*")


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`, using a threshold to avoid a global sort."""
    count_bin = floor(log2("count") * _BINS_PER_DOUBLING)
    cumulative_rows = 0
    for bin_index, rows in sorted(
        counts.groupBy(count_bin).agg(count("*")).collect(), reverse=True
    ):
        cumulative_rows += rows
        if cumulative_rows > limit:
            return counts.where(count_bin > bin_index)
    return counts
