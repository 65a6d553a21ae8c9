"""Word shingle sets, represented as sorted arrays of 63-bit hash codes."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil, floor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tallymill.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    byte_lengths,
    stretches,
    segment_sums,
    apply_text_udf,
    sanitized_text,
)
from tallymill.llm.tables import most_frequent, stored
from tallymill.llm.words import Words, extend_hash, hash_words
from tallymill.schemas import concat_schemas, schema_of

# Maximum number of frequent shingles that tasks deprioritize. This affects performance only, never results.
MAX_COMMON_SHINGLES = 1_000_000

# A code's high bits hold the inverted shingle length, so long shingles, which tend to be rare, sort first.
_HASH_BITS, _LONGEST_BYTES = 57, 63


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct codes, flattened, and offsets. Fewer than `width` words form one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    num_words = len(words.ids)
    padding = (0, width - 1)
    word_hashes = np.pad(hash_words(words.vocabulary)[words.ids], padding)
    word_bytes = np.pad(byte_lengths(words.vocabulary)[words.ids], padding)
    remaining_words = np.repeat(words.bounds[1:], words.counts) - np.arange(num_words)
    hashes = np.zeros(num_words, np.uint64)
    lengths = np.zeros(num_words, np.int64)
    for step in range(width):
        in_bounds = remaining_words > step
        hashes = extend_hash(hashes, word_hashes[step : step + num_words] * in_bounds)
        lengths += word_bytes[step : step + num_words] * in_bounds
    inverted_lengths = np.maximum(_LONGEST_BYTES - lengths, 0)
    codes = (inverted_lengths << _HASH_BITS) | (
        hashes >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    codes = codes[stretches(words.bounds[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_codes in np.split(codes, offsets[1:-1]):
        text_codes.sort()
    is_first_occurrence = np.diff(codes, prepend=-1) != 0
    is_first_occurrence[offsets[offsets < len(codes)]] = True
    return codes[is_first_occurrence], lengths_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )


@dataclass(frozen=True)
class ShingleOrder:
    """A global shingle ordering: by `count` in `common` (0 for unlisted shingles, the majority), then by `code`."""

    width: int
    common: pa.Table

    @classmethod
    def of(cls, docs: DataFrame, width: int, folder: str) -> "ShingleOrder":
        """Build the ordering by summing, across batches, the counts of shingles that repeat within a batch."""

        def count_repeated_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                codes, counts = np.unique(
                    shingle_sets(batch["text"], width)[0], return_counts=True
                )
                yield pa.record_batch(
                    {"code": codes[counts > 1], "count": counts[counts > 1]}
                )

        batch_counts = docs.select(sanitized_text()).mapInArrow(
            count_repeated_shingles, "code long, count long"
        )
        counts = stored(
            batch_counts.groupBy("code").agg(F.sum("count").alias("count")), folder
        )
        return cls(
            width, most_frequent(counts, MAX_COMMON_SHINGLES).toArrow().combine_chunks()
        )

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.common["code"].to_numpy()), np.append(
            self.common["count"].to_numpy(), 0
        )

    def rarest_first(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set sorted by this ordering, rarest first."""
        (codes, offsets), (index, counts) = (
            shingle_sets(texts, self.width),
            self._lookup,
        )
        sets = zip(
            np.split(codes, offsets[1:-1]),
            np.split(counts[index.get_indexer(codes)], offsets[1:-1]),
        )
        return [
            text_codes[np.argsort(frequencies, kind="stable")]
            for text_codes, frequencies in sets
        ]


def prefix_margin(threshold: Fraction) -> Fraction:
    """Return the extra prefix length, as a fraction of set size, beyond that needed to guarantee one shared shingle."""
    return (threshold * (1 - threshold) / 4).limit_denominator(1_000)


def signature(order: ShingleOrder, threshold: Fraction) -> Column:
    """Return a struct of the shingle set's `size`, its 128-bit fingerprint `set_key`, and its `prefix`.

    The prefix holds the rarest shingles. If two sets meet the similarity threshold, their prefix overlap exceeds the
    `prefix_margin` fraction of the smaller set, as in Wang et al., "Can We Beat the Prefix Filtering?" (2012). This
    keeps two long texts from becoming a candidate pair just because they share a sentence.
    """
    margin = prefix_margin(threshold)

    def prefix_length(size: int) -> int:
        return size - ceil(threshold * size) + floor(margin * size) + 1

    def compute_signatures(texts: pa.Array) -> dict[str, pa.Array]:
        sets = order.rarest_first(texts)
        return {
            "size": pa.array(map(len, sets), pa.int64()),
            "set_key": pa.array(map(xxhash.xxh3_128_hexdigest, sets)),
            "prefix": pa.array(
                [codes[: prefix_length(len(codes))] for codes in sets],
                pa.list_(pa.int64()),
            ),
        }

    return apply_text_udf(
        lambda: compute_signatures, "size long, set_key string, prefix array<long>"
    )


def extract_shared_shingles(texts: DataFrame, order: ShingleOrder) -> DataFrame:
    """Replace `text` with its sorted shingle `codes`, excluding the `private` rarest, and their hash as `part_key`."""

    def extract_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = zip(order.rarest_first(batch["text"]), batch["private"].to_pylist())
            shared_codes = [
                np.sort(codes[num_private:]).tobytes() for codes, num_private in sets
            ]
            keys = pa.array(map(xxhash.xxh3_128_hexdigest, shared_codes))
            yield batch.drop_columns("text").append_column(
                "part_key", keys
            ).append_column("codes", pa.array(shared_codes))

    passthrough = texts.drop("text")
    schema = concat_schemas(
        passthrough.schema, schema_of(part_key=StringType(), codes=BinaryType())
    )
    return texts.select(*passthrough.columns, sanitized_text()).mapInArrow(
        extract_codes, schema
    )
