"""Tests for language identification, using held-out accuracy and a per-word reference backoff implementation."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from tallymill.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from tallymill.llm.queries import language_predictions
from tests.llm.corpus import SYLLABLES, documents, generate_text, read_sample_table

TRAINING_ROWS = [
    (seed, generate_text(seed, 60, lang), lang)
    for seed in range(5)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        documents(
            spark,
            TRAINING_ROWS
            + TRAINING_ROWS[:1] * 50
            + [(8, None, "xx"), (9, "unlabelled", None)],
        )
    )


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def test_scores_match_reference_backoff(profiles):
    words_by_lang = {
        lang: " ".join(
            text for _, text, label in TRAINING_ROWS if label == lang
        ).split()
        for lang in sorted(SYLLABLES)
    }
    counts = [
        [
            Counter(f for word in words for f in features(word, n))
            for words in words_by_lang.values()
        ]
        for n in range(6)
    ]

    def score_word(word):
        for order in (0, 5, 4, 3, 2, 1):
            if known_features := [
                f
                for f in features(word, order)
                if any(f in freqs for freqs in counts[order])
            ]:
                return [
                    sum(
                        math.log10(freqs[f] / freqs.total()) + 7
                        for f in known_features
                        if f in freqs
                    )
                    / len(known_features)
                    for freqs in counts[order]
                ]
        return [0, 0, 0]

    texts = [
        generate_text(90, 9, "or"),
        "karitomunesakino",
        "qqkqq",
        "qornq ду",
        "ξξξ ka",
    ]
    texts += [f"{generate_text(91, 4)} {generate_text(9, 3, 'ду')}"]
    actual = profiles(pa.array([text.title().replace(" ", "—1, ") for text in texts]))
    for text, lang, score in zip(
        texts, actual["lang_pred"].to_pylist(), actual["lang_score"]
    ):
        likelihoods = 10 ** np.mean([score_word(word) for word in text.split()], axis=0)
        assert lang == sorted(SYLLABLES)[likelihoods.argmax()]
        assert score == pytest.approx(
            likelihoods.max() / (1 + likelihoods.sum()), rel=1e-4
        )


def test_prediction_uses_full_text(profiles):
    text = f"{generate_text(0, 2000, 'or')} {generate_text(0, 5000, 'ka')}"
    assert profiles(pa.array([text]))["lang_pred"].to_pylist() == ["ka"]


def test_only_texts_without_letters_are_undetermined(odd_docs, profiles):
    for row in identify_languages(odd_docs, profiles).collect():
        if regex.search(r"\p{L}", row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.lang_score < 1
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)


def test_filter_drops_unknown_and_unwanted_languages(spark, profiles):
    texts = [
        generate_text(70, 30, "ka"),
        generate_text(70, 30, "or"),
        "ξένη γλώσσα εδώ",
        "1234",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    assert sorted(
        row.doc_id for row in filter_by_language(docs, profiles).collect()
    ) == [0, 1]
    assert filter_by_language(docs, profiles, wanted=["or"]).collect() == [
        (1, texts[1], None, None)
    ]


def test_small_sample_and_model_cover_all_languages(spark, odd_docs):
    small_model = train_language_profiles(
        documents(spark, TRAINING_ROWS), documents_per_language=1, model_entries=200
    )
    assert len(small_model.entry_gain) == 200
    assert small_model(pa.array([generate_text(80, 30, lang) for lang in SYLLABLES]))[
        "lang_pred"
    ].to_pylist() == list(SYLLABLES)
    assert train_language_profiles(odd_docs).languages == ["ka", "or"]


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words")])
    assert identify_languages(docs, train_language_profiles(docs)).first()[-2:] == (
        "und",
        0,
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_sample_table(sample_dir)
    predictions = docs[["doc_id", "lang"]].merge(
        language_predictions(spark, sample_dir).toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(held_out) > 200 and (held_out.lang == held_out.lang_pred).mean() >= 0.98

    docs.loc[predictions.held_out, "lang"] = "wrong"
    pq.write_table(pa.Table.from_pandas(docs), tmp_path / "documents.parquet")
    rerun_predictions = docs[["doc_id"]].merge(
        language_predictions(spark, str(tmp_path)).toPandas()
    )
    assert rerun_predictions.equals(predictions.drop(columns="lang"))
