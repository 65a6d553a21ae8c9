"""Weighted source mixing by systematic sampling, using only DataFrame functions.

Within a source, a cumulative sum of expected copy counts, shifted by one random offset, gives each document an interval.
The document is sampled once per integer in that interval, so its copy count is the expected count rounded down or up.
Documents are sorted by size, which keeps each source's sampled word count within one document's size of the target.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftright,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.ranges import with_exclusive_prefix_sum
from tallymill.llm.tables import replicate_documents, row_key, stored
from tallymill.llm.words import WORD_PATTERN
from tallymill.operators.ordered import OrderedGroups, add_row_numbers
from tallymill.operators.skew import join_dimension

# Expected copy counts are fixed-point integers, so their sums are exact regardless of summation order.
_FRACTION_BITS = 24


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float,
    max_epochs: int,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each document unchanged and replicated by its copy count from `plan_mix`."""
    plan = stored(
        plan_mix(docs, weights, scale, max_epochs, size, seed).select(
            "row_key", "copies"
        )
    )
    return replicate_documents(docs, plan, F.sum("copies"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float,
    max_epochs: int,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `row_key`, `doc_id`, `source`, `size`, per-source `source_size` and `target`, and `copies`.

    A budget of `scale` times the corpus size is allocated in proportion to the `weight` of each `source` in `weights`.
    Each source is capped at `max_epochs` times its own size, and the excess is redistributed to the others. `size`
    defaults to the word count but can be any integer measure, such as a token count.

    Null is treated as a regular source, sources without a positive weight are not sampled, and a null text or size
    counts as 0. Duplicate rows and rows with null or duplicate ids are sampled normally. A seeded hash breaks ties in
    size, so results are reproducible under any partitioning. Other columns are dropped; empty input returns no rows.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    doc_sizes = stored(
        docs.select(
            row_key(docs).alias("row_key"),
            "doc_id",
            "source",
            _source_join_key(),
            zeroifnull(size.cast("long")).alias("size"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    targets = stored(_compute_source_targets(doc_sizes, weights, scale, max_epochs))
    sampling_rate = least(
        zeroifnull(try_divide("target", "source_size")), lit(max_epochs)
    )
    expected_copies = join_dimension(doc_sizes, targets, ["source_key"]).withColumns(
        {
            "expected": F.round(sampling_rate * 2**_FRACTION_BITS).cast("long"),
            "draw": xxhash64(lit(seed), "row_key"),
        }
    )
    prefix_sums = with_exclusive_prefix_sum(
        expected_copies,
        "source_key",
        ["size", "draw", "serial"],
        col("expected"),
        "before",
    )
    start = col("before") + pmod(xxhash64(lit(seed), "source_key"), 2**_FRACTION_BITS)
    n_copies = shiftright(start + col("expected"), _FRACTION_BITS) - shiftright(
        start, _FRACTION_BITS
    )
    return prefix_sums.select(
        "row_key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        n_copies.alias("copies"),
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("all", lit(0))
    numbered_sources = add_row_numbers(
        sources, [asc_nulls_last("source")], "number", ["all"]
    )
    return numbered_sources.select(
        "source", lit(list(weights))[(col("number") - 1) % len(weights)].alias("weight")
    )


def _source_join_key() -> Column:
    """Hash `source` into a null-safe join key, since a null source would never match in an equi-join."""
    return xxhash64(col("source").cast("string")).alias("source_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's total size and target size.

    A target is the source's weight times a shared multiplier, capped at its limit. Sources saturate in order of their
    limit-to-weight ratio. Assuming the wrong number of saturated sources can only underestimate the multiplier, so the
    correct value is the maximum over the candidates in that order, and no iteration is needed.
    """
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    derived_columns = {
        "limit": col("source_size") * max_epochs,
        "has_weight": isnotnull("weight"),
    }
    sources = stored(
        source_sizes.join(source_weights, "source_key", "left").withColumns(
            derived_columns
        )
    )
    budget = scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted_sources = sources.where(isnotnull("weight")).withColumn(
        "full_at", col("limit") / col("weight")
    )
    ordered_sources = OrderedGroups.of(weighted_sources, ["has_weight"], ["full_at"])
    running_sums = ordered_sources.running_sums(
        limits=col("limit"), weights=col("weight")
    ).rows
    candidate_multiplier = try_divide(
        budget - col("limits_before"), col("weights_total") - col("weights_before")
    )
    multiplier = running_sums.agg(F.max(candidate_multiplier)).first()[0] or 0.0
    target = least(zeroifnull("weight") * multiplier, col("limit").cast("double"))
    return sources.select("source_key", "source_size", target.alias("target"))
