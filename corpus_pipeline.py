"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last preserve
the input schema. The first stage drops null, empty and very short texts; null languages or sources, null or duplicate
ids and arbitrary extra columns pass through. Duplicate rows are reduced to one, and empty input produces empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.jaccard import drop_near_duplicates
from tallymill.llm.language import filter_by_language, train_language_profiles
from tallymill.llm.mixing import mix_sources, assign_round_robin_weights
from tallymill.llm.packing import pack_documents
from tallymill.llm.quality import drop_low_quality
from tallymill.llm.queries import (
    END_ID,
    MAX_EPOCHS,
    MIX_SCALE,
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_documents,
)
from tallymill.llm.tables import stored
from tallymill.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that clearly match no profile.

    If no document is labelled, return the input unchanged.
    """
    profiles = train_language_profiles(docs)
    return filter_by_language(docs, profiles) if profiles.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicates (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep the original document id."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence."""
    return pack_documents(docs, PACKING_TOKENIZER, END_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", deduplicate),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet table for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
