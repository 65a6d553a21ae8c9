"""Predefined queries that each apply one operator to a full table in a data folder and summarize its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    lit,
    octet_length,
    size,
    zeroifnull,
)

from tallymill.llm.jaccard import cluster_near_duplicates
from tallymill.llm.language import identify_languages, train_language_profiles
from tallymill.llm.lattice import Vocabulary
from tallymill.llm.license_templates import COMMON_LICENSE_NAMES
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.lm_scoring import score_with_baseline, train_language_model
from tallymill.llm.mixing import plan_mix, assign_round_robin_weights
from tallymill.llm.neighbours import VectorIndex
from tallymill.llm.packing import (
    SEQUENCE_TOKENS,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from tallymill.llm.quality import apply_quality_rules
from tallymill.llm.sharding import shard_documents
from tallymill.llm.token_counts import count_tokens
from tallymill.sources.filesystem import file_sizes
from tallymill.sources.tables import DataFolder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
SHARDS = 24

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
COUNTING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"

_REPARTITION_BYTES_PER_CORE_RANGE = range(512 * 1024, 32 * 1024 * 1024)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and any additional columns.

    Text processing is CPU-intensive per byte, so a table whose few files would leave most cores idle is repartitioned.
    """
    docs = _read_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return docs
    total_bytes = sum(sum(file_sizes(spark, file).values()) for file in files)
    return (
        docs.repartition(num_cores)
        if total_bytes // num_cores in _REPARTITION_BYTES_PER_CORE_RANGE
        else docs
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, for a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), PACKING_TOKENIZER, END_ID
    )
    return assign_pieces_to_sequences(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with match positions for the four most common license names."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    template_names = [template.name for template in COMMON_LICENSE_NAMES]
    common_spans = F.filter(
        "licenses",
        lambda span: span["template"].isin(template_names) & (span["coverage"] == 1),
    )

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(common_spans).cast("long").alias("n_base"),
        array_min(common_spans["first_word"]).alias("first_word"),
        array_max(common_spans["first_word"]).alias("last_word"),
        format_labels(common_spans).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        zeroifnull(array_max("licenses.coverage")).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, along with its main metrics."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    short_or_repetitive = (col("n_words") < 50) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    evaluated = apply_quality_rules(
        read_documents(spark, data_dir), report=metric_names
    )
    return evaluated.select(
        "doc_id", *metric_names, short_or_repetitive.alias("base_failed"), "kept"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 shards balanced by byte size, with a checksum of the sharded text."""
    return shard_documents(_read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with a quarter of the documents held out."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_held_out(4))
    predictions = identify_languages(
        docs, train_language_profiles(docs.where(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding itself."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).nearest(vectors.where(col("vec_id") % 50 == 0), 5)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under two models trained with a seventh of the documents held out."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(7).alias("held_out"), "text"
    )
    model = train_language_model(
        docs.where(~col("held_out")), Vocabulary.read(SCORING_VOCABULARY)
    )
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scored = score_with_baseline(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), width=3, similarity=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    return count_tokens(read_documents(spark, data_dir), COUNTING_TOKENIZER).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(DataFolder(spark, data_dir).path(table_name))


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        2
    )
