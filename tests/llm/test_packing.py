"""Tests for sequence packing, using an exact round trip and a reference that packs one piece at a time."""

import heapq
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
    shortest_pack_first,
)
from tallymill.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.corpus import edge_case_rows, read_sample_table


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_dir / PACKING_TOKENIZER))
    return lambda text: np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
    )


def assert_contiguous(pieces, capacity):
    assert sorted(set(pieces.sequence_id)) == list(range(pieces.sequence_id.nunique()))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= capacity


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_histogram_packing_matches_per_piece_reference(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        heapq.heappush(
            packs,
            length + (heapq.heappop(packs) if packs and packs[0] + length <= 24 else 0),
        )
    patterns = shortest_pack_first(histogram, 24)
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.packs)
    ) == sorted(packs)
    packed_lengths = [
        length
        for pattern in patterns
        for length, n in pattern.runs
        for _ in range(n * pattern.packs)
    ]
    assert Counter(packed_lengths) == histogram and len(patterns) <= 2 * len(histogram)


def test_edge_case_documents_round_trip_through_packed_sequences(odd_docs, ids_of):
    packed_df = pack_documents(odd_docs, PACKING_TOKENIZER, end_id=1, capacity=128)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=99_999, capacity=128).collect()
    }
    pieces = packed_df.toPandas()
    assert_contiguous(pieces, 128)
    unpacked_pieces = Counter(
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.collect()
    )
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text, *_ in edge_case_rows()]
    assert unpacked_pieces == Counter(
        (doc_id, start, len(ids), ids[start : start + 128].tobytes())
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 128)
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist() == [
            99_999
        ] * (128 - sum(row.lengths))


def test_sample_corpus_packs_with_little_padding(spark, sample_dir, ids_of):
    pieces = packed_pieces(spark, sample_dir).toPandas()
    assert_contiguous(pieces, 2048)
    assert pieces.length.sum() >= 0.99 * 2048 * pieces.sequence_id.nunique()
    ids = {
        row.doc_id: ids_of(row.text)
        for row in read_sample_table(sample_dir).itertuples()
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in ids.items()
    }
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
        for row in pieces.itertuples()
    )


def test_duplicate_pieces_share_sequences_regardless_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "if(id < 2000, 10, 1 + id % 9) AS length", "if(id < 2000, 0, id) AS rank"
    )
    first_df, second_df = (
        assign_pieces_to_sequences(pieces_df.repartition(partitions), 100)
        for partitions in (2, 5)
    )
    assert Counter(first_df.collect()) == Counter(second_df.collect())
    assignments = first_df.toPandas()
    assert_contiguous(assignments, 100)
    assert len(assignments) == 3000 and assignments.sequence_id.nunique() <= 252


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        assign_pieces_to_sequences(
            spark.createDataFrame([(0,), (9,), (None,), (8,)], "length int"), 8
        )
