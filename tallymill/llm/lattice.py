"""Segmentation lattices for words over a subword vocabulary.

Implements the unigram model from Kudo, "Subword Regularization" (2018): pieces are drawn independently, and a word's
probability is the sum over all its segmentations. Byte fallback gives every word a nonzero probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tallymill.llm.batches import (
    split_texts_by_bytes,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    lengths_to_parent_indices,
)
from tallymill.llm.encoding import TokenizerFile

LATTICE_BYTES = 128 * 1024
# A lattice pass takes one step per byte of its longest segment, so longer words are split. Scores are unaffected.
UNCUT_WORD_BYTES = 2 * 1024

_WORD_MARK = "▁"
_ROOT = 0


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level trie of subword pieces. `branches[i]` is the edge to node `i + 1`, encoded as 256 * parent + byte."""

    branches: np.ndarray
    piece_at: np.ndarray
    longest_piece: int
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from unnormalized piece probabilities. A space marks the beginning of a word."""
        min_weight = min(weights.values())
        weights = weights | {
            piece: min_weight
            for byte in range(256)
            if (piece := bytes([byte])) not in weights
        }
        nodes, terminal_nodes = {}, []
        for piece in weights:
            node = _ROOT
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(nodes) + 1, -1)
        piece_at[terminal_nodes] = np.arange(len(weights))
        piece_weights = np.array(list(weights.values()))
        return cls(
            np.array(list(nodes)),
            piece_at,
            max(map(len, weights)),
            np.log(piece_weights / piece_weights.sum()),
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are integer ranks, which are converted to
        probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_proto=TokenizerFile.read(path).content
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece
            for piece in range(len(model))
            if not any(is_special(piece) for is_special in special_checks)
        ]
        scores = np.array([model.get_score(piece) for piece in ids])
        are_ranks = (scores == scores.round()).all()
        weights = (
            1 / pd.Series(-scores).rank(method="max").to_numpy()
            if are_ranks
            else np.exp(scores)
        )
        return cls.of(
            {
                model.id_to_piece(id_).replace(_WORD_MARK, " ").encode(): w
                for id_, w in zip(ids, weights)
            }
        )

    @cached_property
    def _branch_index(self) -> pd.Index:
        return pd.Index(self.branches)

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield stacked match starts, ends and piece ids per piece length. Matches from byte `i` end by `limits[i]`."""
        starts = np.arange(len(data))
        nodes = np.full(len(data), _ROOT)
        length = 0
        while len(starts):
            nodes = (
                self._branch_index.get_indexer(256 * nodes + data[starts + length]) + 1
            )
            length += 1
            pieces = self.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            yield np.stack([starts[matched], starts[matched] + length, pieces[matched]])
            active = np.flatnonzero(
                (nodes != _ROOT) & (starts + length < limits[starts])
            )
            starts, nodes = starts[active], nodes[active]

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        log_probs = np.zeros(len(words))
        for lattice, word_indices in self.lattices(words):
            np.add.at(log_probs, word_indices, lattice.log_marginals)
        return log_probs

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `word_counts`."""
        counts = np.zeros(len(self.log_probabilities))
        for lattice, word_indices in self.lattices(words):
            counts += np.bincount(
                lattice.pieces,
                lattice.posteriors() * word_counts[word_indices][lattice.stretches],
                len(counts),
            )
        return counts

    def lattices(self, words: pa.Array) -> Iterator[tuple["Lattice", np.ndarray]]:
        """Yield a lattice per batch of about `LATTICE_BYTES`, along with the word index of each of its segments.

        Long words, such as unspaced script or encoded files, are split at every position that no piece spans. All
        segmentations share these boundaries, so a word's probability is the product of its segment probabilities.
        """
        if not len(words):
            return
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        for word_index in np.flatnonzero(np.diff(offsets) > UNCUT_WORD_BYTES):
            start, end = offsets[word_index : word_index + 2]
            is_boundary[start + 1 : end + 1] = ~self._joins_next(data[start:end])
        boundaries = np.flatnonzero(is_boundary)
        batch_start = 0
        for batch in split_texts_by_bytes(
            to_binary_array(data, boundaries), LATTICE_BYTES
        ):
            yield Lattice(self, batch), np.searchsorted(
                offsets, boundaries[batch_start : batch_start + len(batch)], "right"
            ) - 1
            batch_start += len(batch)

    def _joins_next(self, word: np.ndarray) -> np.ndarray:
        """Return a mask of bytes that share a piece with the next byte, scanning the word in overlapping windows."""
        joins_next = np.zeros(len(word), bool)
        for offset in range(0, len(word), LATTICE_BYTES):
            window = word[offset : offset + LATTICE_BYTES + self.longest_piece]
            max_ends = np.zeros(len(window), np.int64)
            for starts, ends, _ in self.occurrences(
                window, np.full(len(window), len(window))
            ):
                max_ends[starts] = ends
            joins_next[offset : offset + len(window)] |= (
                np.maximum.accumulate(max_ends) > np.arange(len(window)) + 1
            )
        return joins_next


class Lattice:
    """Lattices for a batch of segments (words or parts of words). The forward pass runs on construction.

    A segment has a node at every byte boundary, including both ends, and an edge for each matching piece. Each step of
    the forward or backward pass is vectorized over the edges that start at the same position in all segments.
    """

    def __init__(self, vocabulary: Vocabulary, segments: pa.Array) -> None:
        data, offsets = flatten_bytes(segments)
        lengths = np.diff(offsets)
        segment_indices = lengths_to_parent_indices(lengths)
        edges = np.hstack(
            list(vocabulary.occurrences(data, offsets[1:][segment_indices]))
        )
        positions = (np.arange(len(data)) - offsets[segment_indices]).astype(
            np.min_scalar_type(lengths.max())
        )[edges[0]]
        starts, ends, self.pieces = edges.take(
            np.argsort(positions, kind="stable"), axis=1
        )
        self.stretches = segment_indices[starts]
        self._sources, self._targets = starts + self.stretches, ends + self.stretches
        self._weights = vocabulary.log_probabilities[self.pieces]
        self._steps = lengths_to_offsets(np.bincount(positions))
        self._last_nodes = offsets[1:] + np.arange(len(segments))

        self._forward = np.full(len(data) + len(segments), -np.inf)
        self._forward[self._last_nodes - lengths] = 0
        for step in map(slice, self._steps, self._steps[1:]):
            _add_paths(
                self._forward,
                self._sources[step],
                self._targets[step],
                self._weights[step],
            )
        self.log_marginals = self._forward[self._last_nodes]

    def posteriors(self) -> np.ndarray:
        """Run the backward pass and return each edge's posterior probability given its segment."""
        backward = np.full(len(self._forward), -np.inf)
        backward[self._last_nodes] = -self.log_marginals
        for step in map(slice, self._steps[-2::-1], self._steps[:0:-1]):
            _add_paths(
                backward, self._targets[step], self._sources[step], self._weights[step]
            )
        return np.exp(
            self._forward[self._sources] + self._weights + backward[self._targets]
        )


def _add_paths(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    np.logaddexp.at(log_sums, targets, log_sums[sources] + weights)
