"""Split a corpus into shards of equal byte size with histogram sort, using only DataFrame functions.

Based on Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Each pass computes the exact byte
count below each probe key, and new probes are added only where a boundary is not yet within tolerance of its target.
The passes scan only a (key, size) pair per document; the full documents are shuffled once, at the end.
"""

from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.ranges import literal_array, range_partition_id
from tallymill.llm.tables import row_key, stored, shuffle_partition_count, unwrap_row
from tallymill.workspace import scratch_folder

ROW_OVERHEAD_BYTES = 8
PROBES_PER_CELL = 256
PROBES_PER_PASS = 65_536
# Ranges that only split a shard across tasks can tolerate more skew.
TASK_TOLERANCE = 0.25

# The sort key holds the group hash in its high bits and the row hash in its low bits.
_GROUP_BITS, _MEMBER_BITS = 42, 20


class Splitter(NamedTuple):
    """A range boundary immediately before `key`."""

    key: int
    rows_below: int


class HistogramBin(NamedTuple):
    """Statistics for the rows between two probes: min and max key, and exact totals within and below the bin."""

    first: int
    last: int
    size: int
    rows: int
    size_below: int
    rows_below: int

    def miss(self, target: int) -> int:
        """Return the distance in bytes from a target offset inside this bin to the nearest bin edge."""
        return min(target - self.size_below, self.size_below + self.size - target)

    def nearer_edge(self, target: int) -> Splitter:
        if self.miss(target) == target - self.size_below:
            return Splitter(self.first, self.rows_below)
        return Splitter(self.last + 1, self.rows_below + self.rows)

    def is_one_group(self) -> bool:
        return self.first >> _MEMBER_BITS == self.last >> _MEMBER_BITS


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    group_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` (text bytes plus 8), its `shard` and its `slot` in that shard, both zero-based.

    Documents are sorted in a seeded random order that keeps rows with the same `group_col` value adjacent. Each
    boundary is within `tolerance` times the shard size, or failing that half the largest document, of its target. A
    group is split only when needed to meet that bound, so even a very large group of duplicates is distributed evenly.

    Nulls are treated as ordinary values, and null text counts as zero bytes. Fully identical rows get consecutive slots
    in the same shard. Some shards are empty if there are too few documents. Existing output columns are overwritten,
    and empty input yields no rows. The result does not depend on partitioning or cluster size.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    group_hash = _seeded_hash(seed, col(group_col), _GROUP_BITS)
    row_hash = _seeded_hash(seed, row_key(docs), _MEMBER_BITS)
    keyed = docs.select(
        struct("*").alias("row"),
        row_key(docs).alias("row_key"),
        (shiftleft(group_hash, _MEMBER_BITS) + row_hash).alias("key"),
        (zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
    )
    with scratch_folder(spark, "sharding") as folder:
        shard_splitters, task_splitters = _plan_boundaries(
            stored(keyed.select("key", "size"), folder), num_shards, tolerance
        )

    # A shard may span many tasks. The row count below each splitter determines each task's starting slot.
    shard_starts = [Splitter(0, 0), *shard_splitters]
    range_starts = sorted({*shard_starts, *task_splitters})
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows_below - shard_starts[shard].rows_below
        for start, shard in zip(range_starts, shard_ids)
    ]
    with_range_id = keyed.withColumn(
        "range",
        range_partition_id(col("key"), [start.key for start in range_starts[1:]]),
    )
    row_index = (
        row_number().over(Window.partitionBy("range").orderBy("key", "row_key")) - 1
    )
    return unwrap_row(
        with_range_id.repartitionById(len(range_starts), "range").withColumn(
            "place", row_index
        ),
        size=col("size"),
        shard=literal_array(shard_ids, "int")[col("range")],
        slot=literal_array(slot_offsets)[col("range")] + col("place"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds consecutive slots in sorted order."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _seeded_hash(seed: int, value: Column, num_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), value), 64 - num_bits)


def _plan_boundaries(
    keys: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[Splitter], list[Splitter]]:
    """Return the shard boundaries, plus additional boundaries that balance bytes across tasks."""
    total_bytes, max_doc_bytes = keys.agg(F.sum("size"), F.max("size")).first()
    if total_bytes is None:
        return [], []
    num_partitions = shuffle_partition_count(keys.sparkSession)
    key_space_size = 2 ** (_GROUP_BITS + _MEMBER_BITS)
    bins = _build_histogram(
        keys, list(range(0, key_space_size, key_space_size // PROBES_PER_CELL))
    )

    def max_shard_error(bin_: HistogramBin) -> float:
        return max(
            tolerance * total_bytes / num_shards,
            max_doc_bytes / 2 if bin_.is_one_group() else 0,
        )

    num_ranges = num_shards * -(-num_partitions // num_shards)
    shard_targets = [total_bytes * i // num_shards for i in range(1, num_shards)]
    task_targets = [
        total_bytes * i // num_ranges
        for i in range(num_ranges)
        if i % (num_ranges // num_shards)
    ]
    return (
        _find_splitters(keys, bins, shard_targets, max_shard_error),
        _find_splitters(
            keys,
            bins,
            task_targets,
            lambda bin_: TASK_TOLERANCE * total_bytes / num_ranges,
        ),
    )


def _find_splitters(
    keys: DataFrame,
    bins: list[HistogramBin],
    targets: list[int],
    max_error: Callable[[HistogramBin], float],
) -> list[Splitter]:
    """Refine the histogram until every target is within `max_error` of a bin edge or falls in a single-key bin."""
    while True:
        target_bins = [
            bins[bisect_right(bins, target, key=lambda bin_: bin_.size_below) - 1]
            for target in targets
        ]
        coarse_bins = {
            bin_
            for bin_, target in zip(target_bins, targets)
            if bin_.miss(target) > max_error(bin_) and bin_.first < bin_.last
        }
        if not coarse_bins:
            return [
                bin_.nearer_edge(target) for bin_, target in zip(target_bins, targets)
            ]
        probes = {edge for bin_ in target_bins for edge in (bin_.first, bin_.last + 1)}
        probes_per_bin = min(
            max(PROBES_PER_PASS // len(coarse_bins), 4), PROBES_PER_CELL
        )
        for bin_ in coarse_bins:
            probes.update(
                range(
                    bin_.first,
                    bin_.last + 1,
                    (bin_.last - bin_.first) // probes_per_bin + 1,
                )
            )
        bins = _build_histogram(keys, sorted(probes))


def _build_histogram(keys: DataFrame, probes: list[int]) -> list[HistogramBin]:
    """Return the non-empty bins in key order. There are at most `len(probes) + 1`."""
    grouped = keys.groupBy(range_partition_id(col("key"), probes).alias("cell"))
    totals = grouped.agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    bins, size_below, rows_below = [], 0, 0
    for _, min_key, max_key, size, num_rows in sorted(totals.collect()):
        bins.append(
            HistogramBin(min_key, max_key, size, num_rows, size_below, rows_below)
        )
        size_below = size_below + size
        rows_below = rows_below + num_rows
    return bins
