"""Dictionary encoding of the words in a batch of texts, so that expensive work runs once per distinct word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallymill.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    lengths_to_parent_indices,
    stretches,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def build_byte_table(pattern: str) -> bytes:
    """Build a lookup table of the bytes allowed in a word.

    `pattern` must match every byte above 127, or multi-byte characters would be split.
    """
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


NOT_WHITE_SPACE = build_byte_table(WORD_PATTERN)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text `i` are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_table: bytes = NOT_WHITE_SPACE) -> "Words":
        """Split texts into words: maximal runs of the bytes allowed by `byte_table` (see `build_byte_table`)."""
        data, offsets = flatten_bytes(texts)
        is_word_byte = np.frombuffer(data.tobytes().translate(byte_table), bool)
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = offsets[offsets < len(data)]
        is_word_start[text_starts] = is_word_byte[text_starts]
        return cls.cut(
            data[is_word_byte],
            np.flatnonzero(is_word_start[is_word_byte]),
            np.searchsorted(np.flatnonzero(is_word_start), offsets),
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, word_starts: np.ndarray, bounds: np.ndarray
    ) -> "Words":
        """Split `data` at the offsets in `word_starts` and dictionary-encode the resulting words."""
        encoded = to_binary_array(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        return cls(
            encoded.dictionary.view(pa.large_string()),
            encoded.indices.to_numpy().astype(np.int64),
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_parent_indices(self.counts)

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `word_values`, indexed by vocabulary ID, over the words of each text."""
        return segment_sums(np.asarray(word_values)[self.ids], self.bounds)

    def take(self, text_indices: np.ndarray) -> "Words":
        counts = self.counts[text_indices]
        return Words(
            self.vocabulary,
            self.ids[stretches(self.bounds[text_indices], counts)],
            lengths_to_offsets(counts),
        )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one value."""
    mixed = (hashes ^ values) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))
