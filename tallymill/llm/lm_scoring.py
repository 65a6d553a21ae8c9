"""Document likelihood scoring with a subword unigram model, marginalized over all segmentations.

The pieces come from a pretrained vocabulary and stay fixed. Their scores initialize the model, which is then adapted
to the training word counts by expectation maximisation (EM). The same counts provide a word unigram baseline with
add-one smoothing. Texts are ASCII-lowercased, split into words on ASCII whitespace, and terminated with a single end
token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    zeroifnull,
)

from tallymill.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    apply_text_udf,
    sanitized_text,
)
from tallymill.llm.lattice import Vocabulary
from tallymill.llm.tables import most_frequent, stored, unwrap_row, with_struct_fields
from tallymill.llm.words import Words
from tallymill.operators.skew import salted_join

ADAPTATION_PASSES = 2
# Strength of the prior from the pretrained scores, as the average pseudocount per piece.
PRIOR_COUNT = 1.0
# Size limits for the lookup table of common word counts sent to each task. All other words are looked up with a join.
MAX_COMMON_WORDS = 200_000
MAX_COMMON_WORD_BYTES = 64

# Sum logarithms as decimals so that the result does not depend on row order after a shuffle.
_LOG_DECIMAL_TYPE = "decimal(18, 15)"


@dataclass(frozen=True)
class LanguageModel:
    """Piece and end-token probabilities, plus the `count` of each `word` in the training documents."""

    vocabulary: Vocabulary
    end_log_probability: float
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, vocabulary: Vocabulary, passes: int = ADAPTATION_PASSES
) -> LanguageModel:
    """Count the words in all documents and adapt the piece probabilities with `passes` EM iterations.

    Word counts are pre-aggregated per batch before the shuffle and stay distributed; each iteration collects one value
    per piece. Null text is treated as empty, and duplicate rows are all counted. With no words or no passes, the
    pretrained scores are only renormalized to include the end token.
    """
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct_words = word_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    n_docs = docs.count()

    prior = (
        np.exp(vocabulary.log_probabilities)
        * len(vocabulary.log_probabilities)
        * PRIOR_COUNT
    )
    vocabulary, end_log_prob = _normalize_counts(vocabulary, prior, PRIOR_COUNT)
    for _ in range(passes):
        piece_counts = prior + _expected_counts(word_counts, vocabulary)
        vocabulary, end_log_prob = _normalize_counts(
            vocabulary, piece_counts, PRIOR_COUNT + n_docs
        )
    return LanguageModel(
        vocabulary,
        end_log_prob,
        word_counts,
        n_docs,
        n_words + n_docs,
        n_distinct_words + (n_docs > 0),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `score` (the text's log10 probability) and `n_tokens` (its word count plus the end token), without a shuffle.

    Null or empty text is scored as just the end token. Duplicate rows are preserved, other columns may be null,
    existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    vocabulary = model.vocabulary
    end_log_prob = model.end_log_probability

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return _lattice_scores(_split_words(texts), vocabulary, end_log_prob)

    return with_struct_fields(
        docs, apply_text_udf(lambda: score_batch, "n_tokens long, score double")
    )


def score_with_baseline(
    docs: DataFrame, model: LanguageModel, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score as in `score_documents`, add the baseline's `base_score` and in-vocabulary count `n_known`, and drop `text`.

    Both baseline columns are exact for every word. Common words use a map-side lookup, which keeps the hottest keys out
    of the join used for the remaining words.
    """
    vocabulary = model.vocabulary
    end_log_prob = model.end_log_probability
    short_words = model.word_counts.where(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    common_words = (
        most_frequent(short_words, max_common_words).toArrow().combine_chunks()
    )

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = _split_words(texts)
        counts = (
            common_words["count"]
            .take(pc.index_in(words.vocabulary, common_words["word"]))
            .fill_null(0)
            .to_numpy()
        )
        rare_words = words.vocabulary.take(words.ids[counts[words.ids] == 0]).cast(
            pa.string()
        )
        return _lattice_scores(words, vocabulary, end_log_prob) | {
            "common_logs": words.total(np.log10(counts + 1)),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(words.total(counts == 0)), rare_words
            ),
        }

    scores = apply_text_udf(
        lambda: score_batch,
        "n_tokens long, score double, common_logs double, rare array<string>",
    )
    row_without_text = struct("*").withField("text", lit(""))
    scored_df = stored(
        docs.select(row_without_text.alias("row"), scores.alias("scores")).select(
            "row", "scores.*", monotonically_increasing_id().alias("serial")
        )
    )
    rare_word_stats = (
        salted_join(
            scored_df.select("serial", explode("rare").alias("word")),
            model.word_counts,
            ["word"],
        )
        .groupBy("serial")
        .agg(
            count("*").alias("known"),
            F.sum(log10(col("count") + 1).cast(_LOG_DECIMAL_TYPE)).alias("rare_logs"),
        )
    )
    n_unknown_end_tokens = int(model.documents == 0)
    joined_df = scored_df.withColumn("rare", size("rare")).join(
        rare_word_stats, "serial", "left"
    )
    log_count_sum = (
        col("common_logs")
        + zeroifnull("rare_logs").cast("double")
        + math.log10(model.documents + 1)
    )
    return unwrap_row(
        joined_df,
        n_tokens=col("n_tokens"),
        n_known=col("n_tokens")
        - col("rare")
        + zeroifnull("known")
        - n_unknown_end_tokens,
        base_score=log_count_sum
        - col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1),
        score=col("score"),
    ).drop("text")


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _lattice_scores(
    words: Words, vocabulary: Vocabulary, end_log_prob: float
) -> dict[str, np.ndarray]:
    """Return each text's token count and log10 probability. Pieces never span words, so word marginals multiply."""
    log_probs = words.total(vocabulary.log_marginals(words.vocabulary)) + end_log_prob
    return {"n_tokens": words.counts + 1, "score": log_probs / math.log(10)}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words = _split_words(batch["text"])
        yield pa.record_batch(
            {
                "word": words.vocabulary.cast(pa.string()),
                "count": np.bincount(words.ids),
            }
        )


def _expected_counts(word_counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(vocabulary.log_probabilities))
        for batch in batches:
            piece_counts += vocabulary.expected_counts(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        word_counts.mapInArrow(compute_partition_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    # Round to float32 to discard the low-order bits, which depend on summation order.
    return np.bincount(
        totals[0].to_numpy(),
        totals[1].to_numpy().astype(np.float32),
        len(vocabulary.log_probabilities),
    )


def _normalize_counts(
    vocabulary: Vocabulary, piece_counts: np.ndarray, end_count: float
) -> tuple[Vocabulary, float]:
    total = piece_counts.sum() + end_count
    return replace(
        vocabulary, log_probabilities=np.log(piece_counts / total)
    ), math.log(end_count / total)
