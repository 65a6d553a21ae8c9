"""Tests for quality metrics against a pure-Python reference, and for verdicts against labelled documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.measures import Measures
from tallymill.llm.quality import (
    DEFAULT_RULES,
    Rule,
    drop_low_quality,
    estimate_rules,
    run_cascade,
)
from tallymill.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_sample_table,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic low-quality texts. Each fails only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 49),
    "repeated_phrases": " ".join([generate_text(1, 40)] * 2),
    "word_length": " ".join(
        generate_text(seed, 9).replace(" ", "") for seed in range(60)
    ),
    "symbols": generate_text(2, 60).replace(" ", "# "),
    "repeated_lines": "".join(
        f"{generate_text(seed, 6)}\n{'long' * 14}\n" for seed in range(10)
    ),
    "few_letters": " ".join(map(str, range(100, 160))),
    "shouting": generate_text(3, 60).upper(),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é ", "#", "\n", "a\n", " ", "\r"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_metrics_match_python_reference(texts):
    metrics = Measures(pa.array(texts))
    assert list(zip(*(getattr(metrics, name) for name in METRIC_COLUMNS))) == [
        reference_metrics(text) for text in texts
    ]


def test_each_rule_rejects_its_example_regardless_of_rule_order():
    texts = pa.array(
        [*LOW_QUALITY_TEXTS.values(), generate_text(4, 50), generate_text(5, 300, "ду")]
    )
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert run_cascade(Measures(texts), rules).to_pylist() == [
            *LOW_QUALITY_TEXTS,
            None,
            None,
        ]


def test_cascade_skips_rows_rejected_by_earlier_rules():
    calls = []

    def make_max_words_rule(limit):
        def rejects(metrics):
            calls.append(metrics.n_words.tolist())
            return metrics.n_words > limit

        return Rule(f"over {limit}", rejects)

    verdicts = run_cascade(
        Measures(pa.array(["a b c", "a", "a b"])),
        [make_max_words_rule(n) for n in (2, 1, 0, -1)],
    )
    assert verdicts.to_pylist() == ["over 2", "over 0", "over 1"] and calls == [
        [3, 1, 2],
        [1, 2],
        [1],
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(metrics):
        np.sort(np.random.default_rng(0).random(3_000_000), kind="stable")
        return metrics.n_bytes < 90

    rules = [
        Rule("never", lambda metrics: metrics.n_bytes < 0),
        Rule("most, slowly", slow_predicate),
    ]
    rules += [Rule("half", lambda metrics: metrics.n_bytes < 50)]
    estimates = estimate_rules(
        documents(spark, [(size, "x" * size) for size in range(100)]), rules, 100
    )
    assert [(e.rule.name, e.rejection) for e in estimates] == [
        ("half", 0.5),
        ("most, slowly", 0.9),
        ("never", 0),
    ]


def test_edge_case_rows_are_measured_and_filtered(spark, odd_docs, odd_dir):
    expected = Counter()
    for doc_id, text, *_ in edge_case_rows():
        n_words, *_, n_repeat_words = metrics = reference_metrics(text)
        is_rejected = n_words < 50 or 100 * n_repeat_words > 50 * n_words
        expected[doc_id, *metrics, is_rejected, not is_rejected] += 1
    assert Counter(quality_verdicts(spark, odd_dir).collect()) == expected
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row[0] for row in expected.elements() if row[-1]
    )


def test_verdicts_agree_with_labels(spark, sample_dir):
    verdicts = (
        quality_verdicts(spark, sample_dir)
        .toPandas()
        .merge(read_sample_table(sample_dir, "labels"))
    )
    assert verdicts[verdicts.quality == 0].kept.mean() <= 0.02
    assert verdicts[(verdicts.quality == 1) & ~verdicts.base_failed].kept.mean() >= 0.99
