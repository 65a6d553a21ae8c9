"""Skew-aware joins and splits that keep tasks balanced when a few keys dominate the data.

Hot keys are detected from a sample whose size scales with cluster parallelism rather than data size. Sampling only
affects how work is distributed, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tallymill.operators.rows import literal_dataframe
from tallymill.session import BROADCAST_LIMIT_BYTES, MIN_HOT_KEY_ROWS, ROWS_PER_TASK
from tallymill.workspace import checkpoint

MAX_SPLITS = 100_000
SPLITS_PER_TASK = 2
SAMPLES_PER_SPLIT = 64
SAMPLE_SEED = 1
# Rows that cause join fan-out are split more finely by this factor, since each one generates far more work.
FAN_OUT_GRANULARITY = 64

_BYTES_PER_FIELD = 8
_MIN_ROWS_PER_TASK = 50_000
# Above this granularity, sampling noise would cause keys to be misclassified as hot.
_MAX_SPLIT_GRANULARITY = 32
_LEFT_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits needed for each to be about half of one shuffle task's workload."""
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(SPLITS_PER_TASK * num_tasks, MAX_SPLITS)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width, null-safe hash of any number of key columns."""
    return xxhash64(lit(0), *keys)


def sample_for_splits(df: DataFrame, row_count: int | None = None) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SPLIT` rows per split, or return None if `df` is too small to contain a hot key."""
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    min_hot_rows = MIN_HOT_KEY_ROWS.value(spark)
    if row_count <= min_hot_rows:
        return None
    rows_per_split = max(
        row_count / get_split_count(spark),
        min_hot_rows / SPLITS_PER_TASK,
        SAMPLES_PER_SPLIT,
    )
    return df.sample(SAMPLES_PER_SPLIT / rows_per_split, SAMPLE_SEED)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    granularity: int = 1,
    row_count: int | None = None,
) -> dict[int, int]:
    """Map the `key_hash` of each key that exceeds one task's share of the rows to its split count.

    The result is bounded because there are fewer hot keys than tasks. A `granularity` of n acts like n times as many
    tasks. Pass `row_count` if known to avoid an extra scan.
    """
    sample_df = sample_for_splits(df.select(*keys), row_count)
    if sample_df is None:
        return {}
    split_counts = sample_df.groupBy(key_hash(keys)).agg(
        F.ceil(count("*") * granularity / SAMPLES_PER_SPLIT).alias("pieces")
    )
    return dict(split_counts.where(col("pieces") > SPLITS_PER_TASK).collect())


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], sample_from: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows whose key fits in one task and rows with hot keys (None if there are no hot keys)."""
    return _split_by_hot_keys(
        df, keys, find_hot_keys(df if sample_from is None else sample_from, keys)
    )


def _split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> tuple[DataFrame, DataFrame | None]:
    if not hot_keys:
        return df, None
    is_hot = key_hash(keys).isin(*hot_keys)
    return df.where(~is_hot), df.where(is_hot)


@dataclass(frozen=True)
class KeySpread:
    """A table's key distribution: `tasks` needed at about `ROWS_PER_TASK` each, and `hot` keys too large for one."""

    keys: Sequence[str]
    tasks: int
    hot: dict[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "KeySpread":
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        min_tasks = min(
            spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK + 1
        )
        num_tasks = min(
            max(ceil(row_count / ROWS_PER_TASK.value(spark)), min_tasks), MAX_SPLITS
        )
        granularity = min(
            ceil(num_tasks * SPLITS_PER_TASK / get_split_count(spark)),
            _MAX_SPLIT_GRANULARITY,
        )
        return cls(keys, num_tasks, find_hot_keys(df, keys, granularity, row_count))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split any DataFrame with these key columns like `split_hot_keys`, reusing the detected hot keys."""
        return _split_by_hot_keys(df, self.keys, self.hot)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of a DataFrame of scalar columns is within `BROADCAST_LIMIT_BYTES`.

    Spark's own size estimate is unreliable after a join or filter. Always returns False if the session has
    automatic broadcast joins disabled.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = octet_length(concat_ws("", *string_cols)) + _BYTES_PER_FIELD * (
        len(df.columns) + 1
    )
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= BROADCAST_LIMIT_BYTES.value(spark)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
    fans_out: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Perform an equi-join, salting the hot keys in `left` and replicating matching `right` rows for each salt value.

    Set `fans_out` if `right` may also have many rows per key. Those keys are salted with the sides reversed.
    A `bounded` join uses more than the session's shuffle partitions when needed to meet `ROWS_PER_TASK`.

    Pass `sample_from` to detect hot keys from another DataFrame when `left` is streaming or expensive to compute. An
    unfiltered Parquet table works best: its row count comes from file footers and only its key columns are read.
    """
    if how not in _LEFT_SALTABLE_JOIN_TYPES:
        raise ValueError(
            f'A salted join is one of {_LEFT_SALTABLE_JOIN_TYPES}, not "{how}".'
        )
    sample_from = left if sample_from is None else sample_from
    salt_cols = []
    if (
        fans_out
        and how in ("inner", "left")
        and (right_hot_keys := find_hot_keys(right, keys, FAN_OUT_GRANULARITY))
    ):
        left, right = _salt_right_side(left, right, keys, right_hot_keys, "_share")
        salt_cols.append("_share")
    key_stats = (
        KeySpread.of(sample_from, keys)
        if bounded and not sample_from.isStreaming
        else None
    )
    if not sample_from.isStreaming and (
        left_hot_keys := (
            key_stats.hot if key_stats else find_hot_keys(sample_from, keys)
        )
    ):
        left, right = _salt_left_side(left, right, keys, left_hot_keys, "_salt")
        salt_cols.append("_salt")
    if key_stats and key_stats.tasks > int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        left, right = (
            df.repartition(key_stats.tasks, *keys, *salt_cols) for df in (left, right)
        )
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def _with_split_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    """Add each key's split count as `_pieces`, defaulting to 1 for keys that are not hot."""
    split_counts = literal_dataframe(
        df.sparkSession, hot_keys.items(), "_hash long, _pieces long"
    )
    return (
        df.withColumn("_hash", key_hash(keys))
        .join(broadcast(split_counts), "_hash", "left")
        .fillna(1, "_pieces")
    )


def _salt_left_side(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the left rows of hot keys and replicate the matching right rows for every salt value.

    Unlike a random salt, a hash is deterministic across task retries. Including the source partition ID separates
    even identical rows. Doubles are excluded because a recomputed sum may differ in its last bit.
    """
    num_splits = col("_pieces")
    hash_cols = [
        field.name
        for field in left.schema
        if "double" not in field.dataType.simpleString()
    ]
    left_salt = when(
        num_splits > 1, pmod(F.hash(spark_partition_id(), *hash_cols), num_splits)
    ).otherwise(0)
    right_salts = explode(sequence(lit(0), num_splits - 1))
    return (
        _with_split_counts(left, keys, hot_keys).select(
            *left.columns, left_salt.alias(salt_col)
        ),
        _with_split_counts(right, keys, hot_keys).select(
            *right.columns, right_salts.alias(salt_col)
        ),
    )


def _salt_right_side(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the right rows of hot keys round-robin and replicate the matching left rows for each salt value used.

    The salts are checkpointed so both sides see the same assignment even if tasks are retried.
    """
    round_robin_salt = monotonically_increasing_id() % col("_pieces")
    salted_df = checkpoint(
        _with_split_counts(right, keys, hot_keys).withColumn(salt_col, round_robin_salt)
    )
    used_salts = salted_df.where(col("_pieces") > 1).select(*keys, salt_col).distinct()
    return join_dimension(left, used_salts, keys, "left").fillna(
        0, salt_col
    ), salted_df.select(*right.columns, salt_col)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
    fans_out: bool = False,
) -> DataFrame:
    """Broadcast-join a small enough dimension to avoid shuffling the facts; otherwise use `salted_join`.

    The dimension is read more than once, so checkpoint it if it is expensive to compute.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), [*keys], how)
    return salted_join(
        facts, dimension, keys, how, sample_from=sample_from, fans_out=fans_out
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key appears in `keys_df`, which holds only key columns and may contain duplicates."""
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi").select(
            *df.columns
        )
    # Avoid a semi join: Spark 4.1 pushes it into a union and may then skip a shuffle that later steps depend on.
    return salted_join(df, keys_df.distinct(), keys_df.columns).select(*df.columns)


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no matching key in `keys_df`, the complement of `semi_join_keys`."""
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti").select(
            *df.columns
        )
    return salted_join(df, keys_df.distinct(), keys_df.columns, "left_anti").select(
        *df.columns
    )


def prune_keys(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Filter `keys_df` to the keys present in `df` if `keys_df` is too large to broadcast.

    Only keys are shuffled. If most are new, the matching keys can be broadcast, which avoids shuffling full rows.
    """
    if fits_broadcast(keys_df):
        return keys_df
    keys = keys_df.columns
    return checkpoint(
        salted_join(df.select(*keys), keys_df.distinct(), keys, bounded=True).distinct()
    )


def prefilter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate candidates, dropping nearly all rows with a unique key and keeping all others.

    Counting key hashes shuffles far less data than full rows. A unique key is retained if its hash collides.
    """
    hashed_df = df.withColumn("_key", key_hash(keys))
    duplicate_hashes = checkpoint(
        hashed_df.groupBy("_key").count().where(col("count") > 1).select("_key")
    )
    return semi_join_keys(hashed_df, duplicate_hashes).drop("_key")
