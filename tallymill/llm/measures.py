"""Text statistics used by quality rules, computed lazily per batch."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import byte_lengths, segment_sums
from tallymill.llm.words import WORD_PATTERN, Words, build_byte_table

SYMBOLS = "[#*$%&|<>]"
PHRASE_WORDS = 3

_NOT_LINE_FEED = build_byte_table(r"[^\n]")


class Measures:
    """Batch statistics, each an integer array with one value per text. Words are delimited by ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts

    def take(self, indices: np.ndarray) -> "Measures":
        """Return the measures for the texts at `indices`, preserving any cached values."""
        subset = Measures(self.texts)
        vars(subset).update(
            {name: values.take(indices) for name, values in vars(self).items()}
        )
        return subset

    @cached_property
    def words(self) -> Words:
        return Words.of(self.texts)

    @cached_property
    def lines(self) -> Words:
        return Words.of(self.texts, _NOT_LINE_FEED)

    @cached_property
    def n_bytes(self) -> np.ndarray:
        return byte_lengths(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        return self.words.total(pc.utf8_length(self.words.vocabulary))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.words.total(
            pc.count_substring_regex(self.words.vocabulary, SYMBOLS)
        )

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words containing at least one Unicode letter."""
        return self.words.total(pc.match_substring_regex(self.words.vocabulary, r"\pL"))

    @cached_property
    def n_upper_words(self) -> np.ndarray:
        """Number of words with at least one uppercase letter and no lowercase letters."""
        return self.words.total(
            pc.match_substring_regex(self.words.vocabulary, r"^\P{Ll}*\p{Lu}\P{Ll}*$")
        )

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        return segment_sums(self._repeated_lines(), self.lines.bounds)

    @cached_property
    def dup_line_bytes(self) -> np.ndarray:
        line_bytes = byte_lengths(self.lines.vocabulary)[self.lines.ids]
        return segment_sums(line_bytes * self._repeated_lines(), self.lines.bounds)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by trigrams that repeat within the text, including their first occurrences."""
        ids = self.words.ids
        text_indices = self.words.owners
        starts = np.flatnonzero(
            text_indices[: 1 - PHRASE_WORDS] == text_indices[PHRASE_WORDS - 1 :]
        )
        ngram_ids = text_indices[starts]
        # Build collision-free n-gram ids word by word, pruning each n-gram once its prefix is unique within its text.
        for offset in range(PHRASE_WORDS):
            ngram_ids, _ = pd.factorize(
                ngram_ids * len(self.words.vocabulary) + ids[starts + offset]
            )
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(ids), bool)
        is_covered[starts[:, None] + np.arange(PHRASE_WORDS)] = True
        return segment_sums(is_covered, self.words.bounds)

    def _repeated_lines(self) -> np.ndarray:
        lines = self.lines
        has_word = np.asarray(pc.match_substring_regex(lines.vocabulary, WORD_PATTERN))
        return (
            has_word[lines.ids]
            & pd.Index(lines.owners * len(lines.vocabulary) + lines.ids).duplicated()
        )
