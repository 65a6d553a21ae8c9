"""Pack tokenized documents into fixed-length sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing plan is built from
a histogram of piece lengths, so its size and cost depend only on the sequence length, not on the corpus size. Each
piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

import heapq
import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tallymill.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    lengths_to_parent_indices,
    stretches,
    sanitized_text,
)
from tallymill.llm.encoding import SegmentEncoder, TokenizerFile
from tallymill.llm.ranges import with_exclusive_prefix_sum
from tallymill.llm.tables import row_key, stored, unwrap_row

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

# Approximate per-row overhead of a piece's other columns, measured in token ids.
_ROW_TOKENS = 32
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "repeats",
)


class Pattern(NamedTuple):
    """A layout shared by `packs` sequences, each with `filled` tokens in `runs` of (piece length, piece count)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, num_packs: int) -> "Pattern":
        """Return a pattern for `num_packs` of these packs, each with one more piece of `length` tokens."""
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.filled + length, runs, num_packs)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize and pack documents by running `tokenize_into_pieces`, then `assign_pieces_to_sequences`."""
    return assign_pieces_to_sequences(
        tokenize_into_pieces(docs, tokenizer_path, end_id, capacity), capacity
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces only at multiples of `capacity` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian uint32) for each piece; other columns
    are dropped. Null or empty text yields one piece containing only the end id. Rows with null or duplicate ids, and
    duplicate rows, each yield their own pieces. Empty input yields no rows.
    """
    get_encoder = SegmentEncoder.per_worker(
        docs.sparkSession, TokenizerFile.read(tokenizer_path), _ids_to_bytes
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in split_batches_by_bytes(batches):
            segments, encoded = encoder(batch["text"])
            data, segment_offsets = flatten_bytes(
                pa.array(encoded, pa.large_binary()).take(segments.ids)
            )
            doc_offsets = segment_offsets[segments.bounds] // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), doc_offsets[1:], end_id)
            doc_tokens = np.diff(doc_offsets) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = lengths_to_parent_indices(piece_counts)
            starts = stretches(np.zeros_like(piece_counts), piece_counts) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            piece_ids = to_binary_array(ids, lengths_to_offsets(lengths)).cast(
                pa.binary()
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    doc_tokens[doc_indices],
                    piece_ids,
                ],
                column_names,
            )

    texts = docs.select("doc_id", sanitized_text())
    numeric_fields = [
        StructField(name, LongType()) for name in ("start", "length", "doc_tokens")
    ]
    schema = StructType(
        [texts.schema[0], *numeric_fields, StructField("ids", BinaryType())]
    )
    column_names = schema.names
    return texts.mapInArrow(tokenize_batches, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add `sequence_id` and `offset` columns. Raise ValueError unless every `length` is between 1 and `capacity`.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ranked by content hash, so the
    result does not depend on partitioning. The pieces are materialized once and shuffled once, into balanced ranges.
    """
    # Materialize the generated serial number so it remains a stable tiebreaker for duplicate pieces on task retries.
    materialized = stored(
        pieces.select(
            F.struct("*").alias("row"),
            col("length").cast("long").alias("length"),
            xxhash64(row_key(pieces)).alias("content"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = dict(
        materialized.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    slots = pieces.sparkSession.createDataFrame(
        _slots(shortest_pack_first(histogram, capacity))
    )
    assigned_pieces = (
        with_exclusive_prefix_sum(
            materialized,
            "length",
            ["content", "serial"],
            lit(1),
            "rank",
            load=col("length") + _ROW_TOKENS,
        )
        .join(broadcast(slots), "length")
        .where(col("rank").between(col("first_rank"), col("last_rank")))
    )
    return unwrap_row(
        assigned_pieces,
        sequence_id=expr("first_sequence + (rank - first_rank) div repeats"),
        offset=expr("first_offset + (rank - first_rank) % repeats * length"),
    )


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and its pieces' `doc_ids` and `lengths` in order."""
    pieces = sort_array(collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, capacity * ID_TYPE.itemsize, lit(_ids_to_bytes([pad_id]))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumns(
            {
                "doc_ids": col("pieces.doc_id"),
                "lengths": col("pieces.length"),
                "ids": padded_ids,
            }
        )
        .drop("pieces")
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest pack, opening a new pack only when the piece does not fit.

    Each length splits at most one pattern or creates at most two, so there are at most `2 * capacity` patterns.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_assigned)
                )
            remaining -= num_assigned
        while remaining:
            repeats = min(capacity // length, remaining)
            num_packs, remaining = divmod(remaining, repeats)
            heapq.heappush(
                patterns, Pattern(length * repeats, ((length, repeats),), num_packs)
            )
    return sorted(patterns, reverse=True)


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _slots(patterns: list[Pattern]) -> pa.Table:
    """Map each pattern's runs to rank ranges for their piece lengths. A pattern has under sqrt(2 * capacity) runs."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            num_pieces = repeats * pattern.packs
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_pieces - 1,
                    sequence_id,
                    offset,
                    repeats,
                )
            )
            next_rank[length] += num_pieces
            offset += length * repeats
        sequence_id += pattern.packs
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
