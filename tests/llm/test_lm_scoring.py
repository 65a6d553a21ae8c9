"""Likelihoods against listing every segmentation, and the word model against plain counting."""

import base64
import math
import random
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.lattice import LATTICE_BYTES, Vocabulary
from tallymill.llm.lm_scoring import (
    score_documents,
    score_with_baseline,
    train_language_model,
)
from tallymill.llm.queries import SCORING_VOCABULARY, document_likelihoods
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)

WEIGHTS = {
    b" ": 3,
    b"a": 9,
    b"b": 4,
    b" a": 5,
    b"ab": 2,
    b"aba": 7,
    b" bbab": 6,
    "é".encode(): 2,
    "aé".encode(): 1,
}
PIECES = WEIGHTS | {
    bytes([byte]): 1 for byte in range(256) if bytes([byte]) not in WEIGHTS
}
END_TOKEN = object()


def segmentations(rest):
    if not rest:
        yield []
    for length in range(1, len(rest) + 1):
        if rest[:length] in PIECES:
            yield from (
                [rest[:length], *others] for others in segmentations(rest[length:])
            )


def probability(pieces):
    return math.prod(PIECES[piece] / sum(PIECES.values()) for piece in pieces)


def marginal_probability(word):
    return sum(map(probability, segmentations(f" {word}".encode())))


def tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def baseline(text, counts):
    tokens = tokenize(text)
    denominator = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), round(score, 5)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aabéz", min_size=1, max_size=6), min_size=1, max_size=4))
def test_the_recursions_equal_listing_all_segmentations(words):
    vocabulary = Vocabulary.of(WEIGHTS)
    uses = np.arange(1, len(words) + 1)
    np.testing.assert_allclose(
        vocabulary.log_marginals(pa.array(words)),
        [math.log(marginal_probability(w)) for w in words],
    )
    expected = dict.fromkeys(PIECES, 0.0)
    for word, times in zip(words, uses):
        weight = times / marginal_probability(word)
        for pieces in segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += weight * probability(pieces)
    np.testing.assert_allclose(
        vocabulary.expected_counts(pa.array(words), uses), list(expected.values())
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aabbéz", max_size=40), min_size=1, max_size=4), st.integers(1, 9)
)
def test_cutting_words_changes_neither_scores_nor_counts(words, window):
    vocabulary, words, uses = (
        Vocabulary.of(WEIGHTS),
        pa.array(words),
        np.arange(1, len(words) + 1),
    )
    scores = vocabulary.log_marginals(words)
    counts = vocabulary.expected_counts(words, uses)
    with patch.multiple(
        "tallymill.llm.lattice", UNCUT_WORD_BYTES=3, LATTICE_BYTES=window
    ):
        np.testing.assert_allclose(vocabulary.log_marginals(words), scores)
        np.testing.assert_allclose(vocabulary.expected_counts(words, uses), counts)


def test_a_long_word_is_covered_by_lattices_of_bounded_size():
    # Made up: random bytes, encoded like a file that is embedded in a page.
    blob = base64.b64encode(random.Random(0).randbytes(3 * LATTICE_BYTES)).decode()
    lattices = list(Vocabulary.read(SCORING_VOCABULARY).lattices(pa.array([blob])))
    assert (
        len(lattices) >= 4
        and max(len(lattice.pieces) for lattice, _ in lattices) < 2 * LATTICE_BYTES
    )


def test_a_text_scores_as_its_words_and_one_end(spark):
    model = train_language_model(documents(spark, []), Vocabulary.of(WEIGHTS))
    end = math.exp(model.end_log_probability)
    assert np.exp(model.vocabulary.log_probabilities).sum() + end == pytest.approx(1)
    docs = documents(spark, [(1, " ABa\n\tbbab "), (2, None)])
    expected = [
        math.log10(end * marginal_probability("aba") * marginal_probability("bbab")),
        math.log10(end),
    ]
    assert [
        row.score for row in sorted(score_documents(docs, model).collect())
    ] == pytest.approx(expected, rel=1e-3)
    assert {row.n_known for row in score_with_baseline(docs, model).collect()} == {0}


def test_adapting_raises_the_likelihood_of_held_out_text_of_the_same_kind(spark):
    training = documents(
        spark, [(seed, generate_text(seed, 4000)) for seed in range(10)]
    )
    held_out = documents(
        spark, [(1, generate_text(99, 200)), (2, generate_text(99, 200, "or"))]
    )
    published = Vocabulary.read(SCORING_VOCABULARY)
    (own_before, other_before), (own_after, other_after) = (
        [
            row.score
            for row in sorted(
                score_documents(
                    held_out, train_language_model(training, published, n)
                ).collect()
            )
        ]
        for n in (0, 2)
    )
    assert own_before < 1.5 * own_after < 0 and other_after < other_before


def test_the_query_scores_every_odd_row(spark, odd_dir):
    rows = [
        (i, i is not None and zlib.crc32(str(i).encode()) % 7 == 2, text)
        for i, text, *_ in edge_case_rows()
    ]
    counts = Counter(
        token for _, held_out, text in rows if not held_out for token in tokenize(text)
    )
    found = document_likelihoods(spark, odd_dir).collect()
    assert Counter((*row[:4], round(row.base_score, 5)) for row in found) == Counter(
        (doc_id, held_out, *baseline(text, counts)) for doc_id, held_out, text in rows
    )
    assert all(
        row.train_tokens == counts.total() and -math.inf < row.score < 0
        for row in found
    )


@pytest.mark.usefixtures("no_broadcasts", "small_hot_keys")
def test_words_beyond_the_common_ones_are_counted_exactly(odd_docs):
    model = train_language_model(
        odd_docs.where("doc_id > 8"), Vocabulary.of(WEIGHTS), passes=0
    )
    counts = Counter(
        token
        for doc_id, text, *_ in edge_case_rows()
        if (doc_id or 0) > 8
        for token in tokenize(text)
    )
    for common_words in (0, 50):
        found = score_with_baseline(odd_docs, model, common_words).collect()
        assert Counter(
            (row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 5))
            for row in found
        ) == Counter(
            (doc_id, *baseline(text, counts)) for doc_id, text, *_ in edge_case_rows()
        )
        assert {row.serial for row in found} == {"extra"}
