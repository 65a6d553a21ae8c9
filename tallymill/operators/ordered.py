"""Running totals, lag/lead values and row numbers over ordered groups of any size.

A standard window sorts an entire group in one task. Here, hot groups are range-partitioned into blocks using sampled
boundaries. Windows run within each block, and a summary with one row per block carries results across boundaries.
The boundary count scales with cluster parallelism rather than data size, so boundaries and summaries can be
broadcast. A group that fits in one task has no boundaries, forms a single block and is excluded from the summary.

Rows equal to a boundary form their own block. They are all tied, so their results come from the summary alone and
they can be distributed freely across tasks. This prevents a large run of tied rows from overloading a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallymill.operators.skew import (
    SPLITS_PER_TASK,
    SAMPLES_PER_SPLIT,
    key_hash,
    get_split_count,
    sample_for_splits,
)
from tallymill.workspace import checkpoint

_BLOCK = "_block"
_SPREAD = "_spread"
_CARRY = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and assigned to blocks in ascending `order`. Create with `OrderedGroups.of`."""

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Split hot groups into blocks. If `keys` is empty, all rows form a single group.

        `df` is read several times, so checkpoint it if it is expensive. Boundaries come from `sample_from` if given.
        """
        boundaries = _compute_range_boundaries(
            df if sample_from is None else sample_from, keys, order_by
        )
        if boundaries is None:
            return cls(
                df.withColumn(_BLOCK, lit(None).cast("int")),
                tuple(keys),
                tuple(order_by),
            )
        return cls(
            _assign_block_ids(df, boundaries, keys, order_by),
            tuple(keys),
            tuple(order_by),
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the block ID."""
        return self.blocked.drop(_BLOCK)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows while preserving block assignments, so the next step needs no new sample or shuffle."""
        return replace(self, blocked=self.blocked.where(condition))

    def running_sums(self, **values: Column) -> "OrderedGroups":
        """Add three sums over the row's group for each named, non-null value.

        `NAME_through` covers rows up to and including the current row and its ties, `NAME_before` covers strictly
        preceding rows, and `NAME_total` covers the entire group.
        """
        summary_window = self._across_blocks()
        block_window = self._within_block(_SPREAD)
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        tie_window = Window.partitionBy(*self.keys, _BLOCK, _SPREAD, *self.order)
        carry_cols, output_cols = {}, {}
        for name, value in values.items():
            through_col = f"{name}_through"
            before_col = f"{name}_before"
            total_col = f"{name}_total"
            carry_cols[through_col] = F.sum(name).over(summary_window)
            carry_cols[before_col] = carry_cols[through_col] - col(name)
            carry_cols[total_col] = F.sum(name).over(
                summary_window.rowsBetween(*full_frame)
            )
            running_sum = coalesce(_carry_field(before_col), lit(0)) + F.sum(
                value
            ).over(block_window)
            output_cols[through_col] = when(
                _is_boundary_block(), _carry_field(through_col)
            ).otherwise(running_sum)
            output_cols[before_col] = when(
                _is_boundary_block(), _carry_field(before_col)
            ).otherwise(running_sum - F.sum(value).over(tie_window))
            output_cols[total_col] = coalesce(
                _carry_field(total_col),
                F.sum(value).over(block_window.rowsBetween(*full_frame)),
            )
        return self._extend(
            {name: F.sum(value) for name, value in values.items()},
            carry_cols,
            output_cols,
        )

    def running_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the maximum non-null value up to and including the current row and its ties."""
        summary_window = self._across_blocks()
        carry_cols = {
            "through": F.max(name).over(summary_window),
            "before": F.max(name).over(
                summary_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
        cumulative_max = greatest(
            _carry_field("before"), F.max(value).over(self._within_block(_SPREAD))
        )
        result = when(_is_boundary_block(), _carry_field("through")).otherwise(
            cumulative_max
        )
        return self._extend({name: F.max(value)}, carry_cols, {name: result})

    def previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the lag of a non-null value, or null for a group's first row. The ordering must have no ties."""
        return self._neighbour(name, value, lag, max_by)

    def following(self, name: str, value: Column) -> "OrderedGroups":
        """Add the lead of a non-null value, or null for a group's last row. The ordering must have no ties."""
        return self._neighbour(name, value, lead, min_by)

    def _neighbour(
        self, name: str, value: Column, offset_fn: Callable, agg_fn: Callable
    ) -> "OrderedGroups":
        return self._extend(
            {name: agg_fn(value, struct(*self.order))},
            {name: offset_fn(name).over(self._across_blocks())},
            {
                name: coalesce(
                    offset_fn(value).over(self._within_block()), _carry_field(name)
                )
            },
        )

    def _within_block(self, *salt_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK, *salt_cols).orderBy(*self.order)

    @staticmethod
    def _across_blocks() -> WindowSpec:
        return Window.partitionBy("_group").orderBy(_BLOCK)

    def _extend(
        self,
        block_aggs: dict[str, Column],
        carry_cols: dict[str, Column],
        output_cols: dict[str, Column],
    ) -> "OrderedGroups":
        """Aggregate each block, apply windows to the aggregates, and combine the results with per-block windows."""
        grouped_df = self.blocked.withColumn(
            "_group", struct(isnotnull(_BLOCK).alias("_is_cut"), *self.keys)
        )
        summary_df = (
            grouped_df.where(isnotnull(_BLOCK))
            .groupBy("_group", _BLOCK)
            .agg(*(value.alias(name) for name, value in block_aggs.items()))
            .select(
                "_group",
                _BLOCK,
                struct(
                    *(value.alias(name) for name, value in carry_cols.items())
                ).alias(_CARRY),
            )
        )
        result_df = (
            grouped_df.join(broadcast(summary_df), ["_group", _BLOCK], "left")
            .withColumn(_SPREAD, when(_is_boundary_block(), spark_partition_id()))
            .select(
                *self.blocked.columns,
                *(value.alias(name) for name, value in output_cols.items()),
            )
        )
        return replace(self, blocked=result_df)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, sections: Sequence[str]
) -> DataFrame:
    """Add consecutive row numbers sorted by `order_by`, starting at 1 in each section. Ties get distinct numbers.

    The `sections` columns must have low cardinality, and each value must be contiguous in the sort order.
    Each range partition is sorted independently, then offset by the row count of the preceding partitions.
    """
    # Use the source partition ID as a tiebreaker so that even identical rows are split across ranges.
    partitioned_df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    id_cols = {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    # Checkpoint to materialize the IDs so they stay stable when a downstream task is retried.
    indexed_df = checkpoint(
        partitioned_df.drop("_source")
        .sortWithinPartitions(*order_by)
        .withColumns(id_cols)
    )
    indexed_df = indexed_df.withColumn("_section", struct(*sections))
    preceding_count = F.sum("rows").over(
        Window.partitionBy("_section").orderBy("_range")
    ) - col("rows")
    offsets_df = (
        indexed_df.groupBy("_section", "_range")
        .agg(count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            "_section",
            "_range",
            (preceding_count - col("first_place") + 1).alias("_shift"),
        )
    )
    joined_df = indexed_df.join(broadcast(offsets_df), ["_section", "_range"])
    return joined_df.select(*df.columns, (col("_place") + col("_shift")).alias(name))


def _carry_field(field: str) -> Column:
    return col(_CARRY)[field]


def _is_boundary_block() -> Column:
    return col(_BLOCK) % 2 == 1


def _compute_range_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Return each hot group's sorted boundaries, checkpointed for consistent reads, or None if no group is hot."""
    sample_df = sample_for_splits(df.select(*keys, *order_by))
    if sample_df is None:
        return None
    boundaries = checkpoint(
        sample_df.select(
            key_hash(keys).alias("_hash"), struct(*order_by).alias("position")
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy("_hash").orderBy("position"))
        )
        .groupBy("_hash")
        .agg(
            count("*").alias("samples"),
            collect_set(
                when(col("place") % SAMPLES_PER_SPLIT == 0, col("position"))
            ).alias("fences"),
        )
        .where(col("samples") > SPLITS_PER_TASK * SAMPLES_PER_SPLIT)
        .select("_hash", sort_array("fences").alias("_fences"))
    )
    return None if boundaries.isEmpty() else boundaries


def _assign_block_ids(
    df: DataFrame, boundaries: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a block ID: 2i - 1 on boundary i, 2i between boundaries i and i + 1, and null for groups without boundaries.

    The binary search uses one projection per step. A higher-order function would fall back from codegen, causing the
    entire boundary array to be copied into every row.
    """
    sort_key = col("_position")
    index = col("_passed")
    search_df = df.withColumns(
        {"_hash": key_hash(keys), "_position": struct(*order_by), "_passed": lit(0)}
    )
    search_df = search_df.join(broadcast(boundaries), "_hash", "left")
    for power in range(get_split_count(df.sparkSession).bit_length(), -1, -1):
        candidate_index = index + (1 << power)
        next_index = when(
            get("_fences", candidate_index - 1) <= sort_key, candidate_index
        ).otherwise(index)
        search_df = search_df.withColumn("_passed", next_index)
    on_boundary = get("_fences", index - 1).eqNullSafe(sort_key)
    block_id = when(isnotnull("_fences"), index * 2 - on_boundary.cast("int"))
    # The generator prevents predicate pushdown on the block ID, which would inline the search into downstream filters.
    return search_df.select(*df.columns, explode(array(block_id)).alias(_BLOCK))
