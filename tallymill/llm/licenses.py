"""Exact and fuzzy detection of license names and notices using a word-level suffix automaton.

For each word of a text, the automaton returns the longest template substring ending there. Sufficiently long matches
that appear in the same order in the text and a template are chained into a span that covers part of that template.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.batches import apply_text_udf
from tallymill.llm.license_templates import DEFAULT_TEMPLATES, Template
from tallymill.llm.suffix_automaton import ROOT, SuffixAutomaton
from tallymill.llm.tables import with_struct_fields
from tallymill.llm.words import Words, build_byte_table

MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 16
MIN_COVERAGE = 0.5

_LETTERS_AND_DIGITS = build_byte_table(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPAN_FIELDS = (
    "label string, template string, first_word long, last_word long, coverage double"
)
_SPAN_TYPE = pa.struct(
    {
        "label": "string",
        "template": "string",
        "first_word": "int64",
        "last_word": "int64",
        "coverage": "float64",
    }
)


class Span(NamedTuple):
    """A word range `[start, end)` that matches `covered` words of a template, up to `template_end` (exclusive)."""

    template: int
    start: int
    end: int
    template_end: int
    covered: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_match: int = MIN_MATCH_WORDS,
    max_gap: int = MAX_GAP_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add `n_words` and `licenses`: ordered spans with `label`, `template`, `first_word`, `last_word` and `coverage`.

    Words are runs of digits, letters and non-ASCII characters, ASCII-lowercased and indexed from 0. Every full template
    match produces a span. So does a chain of matches of at least `min_match` words, at most `max_gap` words apart,
    that covers `min_coverage` of a template, unless higher-ranked spans overlap at least half of it.

    Scans each text in full, without a shuffle. Null or empty texts have no spans, and duplicate rows are preserved.
    Other columns may be null, existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    scanner = LicenseScanner(templates, min_match, max_gap, min_coverage)
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda: scanner, f"n_words long, licenses array<struct<{_SPAN_FIELDS}>>"
        ),
    )


class LicenseScanner:
    """Scans batches of texts for licenses. The scanner's size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        words = _split_words(
            pa.array([template.text for template in templates], pa.string())
        )
        if not words.counts.all():
            raise ValueError("Every template needs at least one word.")
        self._templates = templates
        self._sizes = words.counts.tolist()
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._vocabulary = words.vocabulary
        self._pairs = np.unique(self._pair_codes(words.ids))
        self._automaton = SuffixAutomaton(
            [ids.tolist() for ids in np.split(words.ids, words.bounds[1:-1])]
        )

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        words = _split_words(texts)
        full_matches = defaultdict(list)
        partial_matches = defaultdict(list)
        for text_index, word_offset, tokens in self._stretches(words):
            for match in self._matches(word_offset, tokens):
                (
                    full_matches
                    if match.covered == self._sizes[match.template]
                    else partial_matches
                )[text_index].append(match)
        spans = [
            self._describe(full_matches[i], self._chain(partial_matches[i]))
            for i in range(len(texts))
        ]
        return {
            "n_words": words.counts,
            "licenses": pa.array(spans, pa.list_(_SPAN_TYPE)),
        }

    def _pair_codes(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] * (len(self._vocabulary) + 1) + tokens[1:]

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, word offset and tokens of each segment that could contain a match.

        A match can only contain bigrams that occur in a template, so a vectorized prefilter skips most of the text.
        """
        template_word_ids = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        tokens = template_word_ids.to_numpy().astype(np.int64)[words.ids]
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = ~np.isin(self._pair_codes(tokens), self._pairs)
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = np.diff(boundaries) >= min([self._min_match, *self._sizes])
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        for text_index, word_offset, start, end in np.stack(
            [text_indices, starts - words.bounds[text_indices], starts, ends], 1
        ).tolist():
            yield text_index, word_offset, tokens[start:end].tolist()

    def _matches(self, word_offset: int, tokens: list[int]) -> Iterator[Span]:
        """Yield all full template matches and all maximal partial matches of at least `min_match` words."""
        stats = [*self._automaton.matching_statistics(tokens), (ROOT, 0)]
        for end, ((state, length), (_, next_length)) in enumerate(
            zip(stats, stats[1:]), word_offset + 1
        ):
            for template in self._automaton.whole[state]:
                if (size := self._sizes[template]) <= length:
                    yield Span(template, end - size, end, size, size)
            if length >= self._min_match and next_length <= length:
                for template, template_end in self._automaton.ends[state]:
                    if length < self._sizes[template]:
                        yield Span(template, end - length, end, template_end, length)

    def _chain(self, matches: list[Span]) -> list[Span]:
        """Return the highest-coverage chain ending at each match, excluding chains below `min_coverage`."""
        chains, active_chains = [], []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self._max_gap
            ]
            best = match
            for chain in active_chains:
                advance = match.template_end - chain.template_end
                gain = min(match.covered, advance, match.end - chain.end)
                can_extend = (
                    chain.template == match.template
                    and gain > 0
                    and advance - match.covered <= self._max_gap
                )
                if can_extend and chain.covered + gain > best.covered:
                    best = match._replace(
                        start=chain.start, covered=chain.covered + gain
                    )
            active_chains.append(best)
            if best.covered >= self._min_coverage * self._sizes[best.template]:
                chains.append(best)
        return chains

    def _describe(self, full_matches: list[Span], chains: list[Span]) -> list[tuple]:
        """Return output records for all full matches, and for chains less than half covered by higher-ranked spans."""
        covered_mask = bytearray(
            max((span.end for span in full_matches + chains), default=0)
        )
        records = []
        for span in sorted(
            full_matches + chains,
            key=lambda span: (-span.covered, self._sizes[span.template], span),
        ):
            template = self._templates[span.template]
            coverage = span.covered / self._sizes[span.template]
            if (
                coverage == 1
                or 2 * covered_mask.count(1, span.start, span.end)
                < span.end - span.start
            ):
                covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                records.append(
                    (template.label, template.name, span.start, span.end - 1, coverage)
                )
        return sorted(records, key=lambda record: record[2:4])


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _LETTERS_AND_DIGITS)
