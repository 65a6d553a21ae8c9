"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Two filters generate candidate pairs, and neither produces false negatives:

* Segments (Li et al., "Pass-Join", VLDB 2011). If a string is split into k + 1 segments, k edits leave one intact and
  near its original position. This needs about a dozen keys per string, but a common segment creates a hot bucket.
* Deletions (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Strings within k edits become equal
  after at most k deletions from each. This needs many keys per string, but only similar strings share a key.

The segment filter handles all buckets except hot ones. In a hot bucket, short strings use the deletion filter, while
long strings have their shared segment removed and the remainder is segmented recursively.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tallymill.operators.skew import join_dimension, get_split_count, salted_join
from tallymill.workspace import checkpoint

MIN_CROWD = 16
SHORT_TEXT = 48


def find_similar_text_pairs(
    rows: DataFrame, block_keys: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Find all unique pairs of distinct strings that match on `block_keys` and are at most `max_edits` apart.

    Returns the blocking columns, `text_a`, `text_b` and their Levenshtein `distance` in code points.
    """
    deduplicated = rows.select(*block_keys, col(text).alias("text")).dropna().distinct()
    texts = checkpoint(deduplicated.withColumn("id", monotonically_increasing_id()))
    sides = [
        texts.select(
            *block_keys, col("id").alias(f"id_{s}"), col("text").alias(f"text_{s}")
        )
        for s in "ab"
    ]
    return (
        _candidate_pairs(
            texts.select("id", "text", xxhash64(lit(0), *block_keys).alias("block")),
            max_edits,
        )
        .join(sides[0], "id_a")
        .join(sides[1], [*block_keys, "id_b"])
        .select(
            *block_keys,
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .where(col("distance") >= 0)
    )


def _candidate_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    probes = _segment_keys(texts, max_edits)
    # The number of deletion keys is quadratic in string length, so allow larger buckets for longer strings.
    max_bucket_size = greatest(
        lit(MIN_CROWD), F.pow(least("length", lit(SHORT_TEXT)), 2) / MIN_CROWD
    )
    bucket_sizes = probes.where("own").groupBy("key", "length").count()
    hot_keys = checkpoint(
        bucket_sizes.where(col("count") > max_bucket_size).select("key")
    )
    if hot_keys.isEmpty():
        return _pairs_sharing_a_key(probes, probes.where("own")).distinct()

    flagged = join_dimension(
        probes, hot_keys.withColumn("crowded", lit(True)), ["key"], "left"
    )
    cold_probes = flagged.where(isnull("crowded"))
    hot_probes = flagged.where("crowded")
    is_short = col("length") <= SHORT_TEXT
    deletions = checkpoint(
        _deletion_keys(
            hot_probes.where(is_short).select(*texts.columns).distinct(), max_edits
        )
    )
    pairs = _pairs_sharing_a_key(cold_probes, cold_probes.where("own")).union(
        _pairs_sharing_a_key(deletions, deletions)
    )
    shortened = checkpoint(
        hot_probes.where(~is_short)
        .select("id", "rest", "key")
        .toDF(*texts.columns)
        .distinct()
    )
    return (
        pairs
        if shortened.isEmpty()
        else pairs.union(checkpoint(_candidate_pairs(shortened, max_edits)))
    ).distinct()


def _pairs_sharing_a_key(probes: DataFrame, index: DataFrame) -> DataFrame:
    joined = salted_join(
        probes.select("key", "id"),
        index.select("key", col("id").alias("other")),
        ["key"],
    )
    return joined.where(col("id") != col("other")).select(
        least("id", "other").alias("id_a"), greatest("id", "other").alias("id_b")
    )


def _segment_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate probe keys for segments of equal-length or shorter matches; `own` flags a string's own segments."""
    num_segments = max_edits + 1
    probe_specs = [
        struct(
            lit(length_diff).alias("shorter"),
            lit(segment).alias("segment"),
            lit(shift).alias("shift"),
        )
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    target_length = length("text") - col("shorter")
    start, end = (
        floor((col("segment") + offset) * target_length / num_segments)
        for offset in (0, 1)
    )
    position = greatest(start + col("shift"), lit(0)) + 1
    segment_text = substr("text", position, end - start)
    return (
        texts.select("*", inline(array(*probe_specs)))
        .where(target_length >= 0)
        .select(
            *texts.columns,
            overlay("text", lit(""), position, end - start).alias("rest"),
            target_length.alias("length"),
            xxhash64("block", target_length, "segment", segment_text).alias("key"),
            ((col("shorter") == 0) & (col("shift") == 0)).alias("own"),
        )
    )


def _deletion_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a join key per deletion variant. Positions are non-decreasing; deleting past the end is a no-op."""
    variants = texts.withColumn("position", lit(1))
    past_end = length("text") + 1
    for _ in range(max_edits):
        variants = (
            variants.repartition(get_split_count(texts.sparkSession), "id", "position")
            .withColumn(
                "position", explode(sequence(least("position", past_end), past_end))
            )
            .withColumn("text", overlay("text", lit(""), "position", 1))
        )
    return variants.select("id", xxhash64("block", "text").alias("key")).distinct()
