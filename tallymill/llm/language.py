"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016). A word found in
any language profile is scored by its log frequency in each language. An out-of-vocabulary word gets the mean log
frequency of its longest n-grams found in any profile. The prediction is the language with the highest mean score over
all words in the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    broadcast,
    col,
    desc,
    get,
    isnotnull,
    lit,
    log10,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallymill.llm.batches import (
    split_texts_by_bytes,
    split_batches_by_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    stretches,
    apply_text_udf,
    sanitized_text,
)
from tallymill.llm.tables import stored, with_struct_fields
from tallymill.llm.words import Words, build_byte_table, extend_hash, hash_words
from tallymill.workspace import scratch_folder

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2_000
MAX_MODEL_ENTRIES = 300_000
MAX_LANGUAGES = 1_000
MAX_NGRAM_ORDER = 5
# Default log frequency for a word or n-gram that is missing from a language's profile.
UNSEEN_LOG_FREQUENCY = -7.0
# Low enough to accept a text split evenly between two known languages.
MIN_SCORE = 0.4

_WHOLE_WORD = 0
_LETTERS = build_byte_table(r"[a-z\x80-\xff]")
_SCORED_BYTES = 128 * 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """A sparse feature-by-language matrix in CSR layout.

    Feature `i`, the hash of a word or n-gram, has the entries `bounds[i]:bounds[i + 1]`. Each entry holds a language
    index and a `gain`: the feature's log10 frequency in that language minus that of an unseen feature.
    """

    languages: list[str]
    features: np.ndarray
    bounds: np.ndarray
    entry_language: np.ndarray
    entry_gain: np.ndarray

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Predict the language of each text, scored by its normalized per-word likelihood."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and has_letter.any():
            words = _split_words(texts.filter(has_letter))
            gains = np.concatenate(
                [
                    self._word_gains(batch)
                    for batch in split_texts_by_bytes(words.vocabulary, _SCORED_BYTES)
                ]
            )
            likelihoods = 10 ** np.stack(
                [words.total(lang_gains) / words.counts for lang_gains in gains.T],
                axis=1,
            )
            predictions[has_letter] = np.array(self.languages, object)[
                likelihoods.argmax(axis=1)
            ]
            # The 1 in the denominator represents an unknown language in which every feature is unseen.
            scores[has_letter] = likelihoods.max(axis=1) / (1 + likelihoods.sum(axis=1))
        return {"lang_pred": pa.array(predictions, pa.string()), "lang_score": scores}

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a gain matrix with one row per word and one column per language."""
        num_languages = len(self.languages)
        gains = np.zeros((len(vocabulary), num_languages), np.float32)
        unscored = np.arange(len(vocabulary))
        for order in (_WHOLE_WORD, *range(MAX_NGRAM_ORDER, 0, -1)):
            features, word_indices = _extract_features(vocabulary.take(unscored), order)
            feature_indices = self._index.get_indexer(features)
            feature_indices, word_indices = (
                feature_indices[feature_indices >= 0],
                word_indices[feature_indices >= 0],
            )
            entry_counts = (
                self.bounds[feature_indices + 1] - self.bounds[feature_indices]
            )
            entries = stretches(self.bounds[feature_indices], entry_counts)
            flat_indices = (
                np.repeat(word_indices, entry_counts) * num_languages
                + self.entry_language[entries]
            )
            sums = np.bincount(
                flat_indices, self.entry_gain[entries], len(unscored) * num_languages
            ).reshape(-1, num_languages)
            match_counts = np.bincount(word_indices, minlength=len(unscored))
            gains[unscored] = sums / np.maximum(match_counts, 1)[:, None]
            unscored = unscored[match_counts == 0]
        return gains


def train_language_profiles(
    labelled_docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    model_entries: int = MAX_MODEL_ENTRIES,
) -> LanguageProfiles:
    """Train language profiles on `text` and `lang`, ignoring rows in which either is null.

    Each language is downsampled to at most roughly `documents_per_language` rows by a hash of the text, and texts are
    deduplicated. The profiles keep the `model_entries` words and n-grams with the highest relative frequency, which
    bounds the size of the model sent to executors; rarer words are scored by backoff.
    """
    spark = labelled_docs.sparkSession
    rows = labelled_docs.select(col("lang").cast("string"), "text").where(
        isnotnull("lang") & isnotnull("text")
    )
    rows = rows.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53)
    language_stats = sorted(
        rows.groupBy("lang")
        .agg(approx_count_distinct("draw"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f'The column "lang" has more than {MAX_LANGUAGES} values.')
    languages = [language for language, _, _ in language_stats]
    sample_fractions = [
        max(documents_per_language / num_texts, min_draw)
        for _, num_texts, min_draw in language_stats
    ]
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    sample = rows.where(
        col("draw") <= get(lit(sample_fractions).cast("array<double>"), language_index)
    )
    sample = sample.select(
        language_index.alias("language"), sanitized_text()
    ).distinct()

    partial_counts = sample.mapInArrow(
        _count_features, "language long, order long, feature long, count long"
    )
    with scratch_folder(spark, "languages") as folder:
        counts = stored(
            partial_counts.groupBy("language", "order", "feature").agg(
                F.sum("count").alias("count")
            ),
            folder,
        )
        totals = counts.groupBy("language", "order").agg(F.sum("count").alias("total"))
        gain = log10(col("count") / col("total")) - UNSEEN_LOG_FREQUENCY
        gains = (
            counts.join(broadcast(totals), ["language", "order"])
            .withColumn("gain", gain)
            .where("gain > 0")
        )
        ranked_entries = gains.select("feature", "language", "gain").orderBy(
            desc("gain"), "feature", "language"
        )
        entries = ranked_entries.limit(model_entries).toArrow().sort_by("feature")
    features, entry_counts = np.unique(
        entries["feature"].to_numpy(), return_counts=True
    )
    entry_language = entries["language"].to_numpy().astype(np.int16)
    entry_gain = entries["gain"].to_numpy()
    return LanguageProfiles(
        languages,
        features,
        lengths_to_offsets(entry_counts),
        entry_language,
        entry_gain,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and its `lang_score` from 0 to 1, based only on the full text. Does not shuffle.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the profiles have no languages.
    Ties go to the first language in code point order. Duplicate rows are scored separately, other columns may be null,
    existing columns with the output names are overwritten, and empty input gives no rows.
    """
    return with_struct_fields(
        docs, apply_text_udf(lambda: profiles, "lang_pred string, lang_score double")
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents, unchanged, predicted as a `wanted` language (default: any trained) with at least `min_score`."""
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), profiles
    )
    is_target_language = col("lang_pred").isin(
        profiles.languages if wanted is None else wanted
    )
    return predictions.where(
        is_target_language & (col("lang_score") >= min_score)
    ).select("row.*")


def _split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words made of letters and combining marks."""
    return Words.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7f]", " ")),
        _LETTERS,
    )


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words, or of their n-grams of the given order, and the source word index of each."""
    if order == _WHOLE_WORD:
        return hash_words(words).view(np.int64), np.arange(len(words))
    padding = " " if order > 1 else ""
    padded_text = padding + (2 * padding).join(np.asarray(words)) + padding
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    ngram_counts = np.maximum(lengths - order + 1, 0)
    starts = stretches(lengths_to_offsets(lengths)[:-1], ngram_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(order):
        hashes = extend_hash(hashes, code_points[starts + offset])
    return hashes.view(np.int64), lengths_to_parent_indices(ngram_counts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        for language in pc.unique(batch["language"]):
            words = _split_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            word_counts = np.bincount(words.ids)
            for order in range(MAX_NGRAM_ORDER + 1):
                features, word_indices = _extract_features(words.vocabulary, order)
                feature_indices, unique_features = pd.factorize(features)
                columns = {
                    "language": pa.repeat(language, len(unique_features)),
                    "order": np.full(len(unique_features), order),
                }
                counts = np.bincount(feature_indices, word_counts[word_indices]).astype(
                    np.int64
                )
                yield pa.record_batch(
                    columns | {"feature": unique_features, "count": counts}
                )
