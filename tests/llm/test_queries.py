"""Tests for the output schema of every built-in query, using empty input tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.llm import queries
from tests.llm.corpus import arrow_documents

EXPECTED_SCHEMAS = {
    queries.source_mix: """doc_id long, size long, source_size long, target double, taken long, source string,
        copies long""",
    queries.packed_pieces: """doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,
        offset long""",
    queries.license_findings: """doc_id long, n_words long, n_base long, first_word long, last_word long,
        base_labels string, labels string, score double""",
    queries.quality_verdicts: """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, base_failed boolean, kept boolean""",
    queries.shard_layout: "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    queries.language_predictions: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.nearest_embeddings: "query_id long, rank int, vec_id long, score double",
    queries.document_likelihoods: """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double""",
    queries.similar_documents: "doc_id long, n_shingles long, component_id long, n_links long",
    queries.token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, query):
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(embeddings_schema.empty_table(), tmp_path / "embeddings.parquet")
    pq.write_table(arrow_documents([]), tmp_path / "documents.parquet")
    result = query(spark, str(tmp_path))
    assert (
        result.collect() == []
        and result.dtypes == spark.createDataFrame([], EXPECTED_SCHEMAS[query]).dtypes
    )
