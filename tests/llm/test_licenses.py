"""Tests for the suffix automaton and license scanner, using brute-force references and synthetic files."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.license_templates import DEFAULT_TEMPLATES, NOTICES, Template
from tallymill.llm.licenses import LicenseScanner, scan_licenses
from tallymill.llm.queries import license_findings
from tallymill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import arrow_documents, ascii_lower, edge_case_rows, generate_text

BASE_LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=7)


def find_sublist_offsets(sublist, sequence):
    return [
        start
        for start in range(len(sequence))
        if sequence[start : start + len(sublist)] == sublist
    ]


def scan(*texts, templates=DEFAULT_TEMPLATES):
    return LicenseScanner(templates, 4, 16, 0.5)(pa.array(texts))[
        "licenses"
    ].to_pylist()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(TOKENS, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=12)
)
def test_matching_statistics_equal_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            n
            for n in range(end + 1)
            if any(find_sublist_offsets(text[end - n : end], s) for s in sequences)
        )
        if length:
            suffix = text[end - length : end]
            expected_ends = [
                (i, start + length)
                for i, s in enumerate(sequences)
                for start in find_sublist_offsets(suffix, s)
            ]
            assert sorted(automaton.ends[state]) == expected_ends


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(TOKENS, min_size=1, max_size=4),
    st.lists(st.lists(st.integers(0, 3), max_size=12), min_size=1),
)
def test_finds_all_full_template_matches_including_nested(sequences, texts):
    templates = [
        Template(str(i), "x", str(sequence)) for i, sequence in enumerate(sequences)
    ]
    for text, spans in zip(texts, scan(*map(str, texts), templates=templates)):
        actual = sorted(
            (int(span["template"]), span["first_word"])
            for span in spans
            if span["coverage"] == 1
        )
        assert actual == [
            (i, start)
            for i, sequence in enumerate(sequences)
            for start in find_sublist_offsets(sequence, text)
        ]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.name)
def test_reworded_notice_matches_as_single_span(notice):
    words = notice.text.split()
    words[8:9] = ["zork", "blip", "quux"]
    [spans] = scan(
        f"{generate_text(0, 10)}\n// {' '.join(words).upper()}\n{generate_text(1, 10)}"
    )
    [span] = [
        span
        for span in spans
        if span["template"] in {template.name for template in NOTICES}
    ]
    assert (span["template"], span["first_word"]) == (notice.name, 10) and 0.9 <= span[
        "coverage"
    ] < 1


def test_ignores_scattered_or_short_fragments():
    words = next(notice for notice in NOTICES if notice.label == "mit").text.split()
    scattered = f" {generate_text(0, 20)} ".join(
        " ".join(words[start : start + 10]) for start in range(0, len(words), 10)
    )
    assert (
        scan(
            scattered, "the terms of the deal", "ends in MIT", "license begins this one"
        )
        == [[]] * 4
    )


def test_query_counts_all_occurrences_of_common_license_names(spark, tmp_path):
    notices = [
        "CC-BY cc by CC BY-NC",
        "MIT\nLicense; Apache_License.",
        "mit licenses, émit license, mit licenseé",
    ]
    notices += [
        generate_text(0, 50_000) + " GNU General Public License",
        "GNU Lesser General Public License",
    ]
    rows = edge_case_rows() + list(enumerate(notices, 100))
    pq.write_table(arrow_documents(rows), tmp_path / "documents.parquet")
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        hits = {
            start: label
            for phrase, label in BASE_LICENSES.items()
            for start in find_sublist_offsets(phrase.split(), words)
        }
        hit_bounds = min(hits, default=None), max(hits, default=None)
        expected[
            doc_id,
            len(words),
            len(hits),
            *hit_bounds,
            ",".join(sorted(set(hits.values()))),
        ] += 1
    actual = license_findings(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in actual) == expected
    expected_labels = {
        100: "cc-by,cc-by-nc",
        101: "apache,mit",
        103: "gpl",
        104: "lgpl",
    }
    assert {row.doc_id: row.labels for row in actual if row.score} == expected_labels


def test_scan_overwrites_conflicting_columns(odd_docs):
    scanned_df = scan_licenses(odd_docs)
    assert scanned_df.columns == odd_docs.columns and all(
        row.licenses == [] for row in scanned_df.collect()
    )
