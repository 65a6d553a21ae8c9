"""Stage-by-stage tests of the corpus pipeline on synthetic documents with injected defects."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tallymill.llm.tables import stored
from tests.llm.corpus import (
    arrow_documents,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_removes_exactly_the_expected_documents(spark):
    clean = [
        (i, generate_text(i, 100, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["ka", "or"] * 30, 100)
    ]
    low_quality = [
        (200, generate_text(0, 80).upper()),
        (201, " | ".join(generate_text(1, 80).split())),
    ]
    unknown_lang = [
        (
            300,
            generate_text(2, 80).translate(str.maketrans("karitomunes", "καριτομυνεσ")),
        )
    ]
    duplicates = [(400, clean[0][1]), (401, clean[1][1] + " with a short tail")]
    docs_df = stored(
        with_conflicting_columns(
            documents(
                spark,
                clean + low_quality + unknown_lang + duplicates + edge_case_rows(),
            )
        )
    )
    input_dtypes = docs_df.dtypes
    snapshots = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, ""))
        snapshots.append(docs_df.collect())

    raw, high_quality, known_lang, deduped, mixed = (
        Counter(row.doc_id for row in rows) for rows in snapshots[:-1]
    )
    assert raw - high_quality == Counter([200, 201, None, *range(13)])
    assert high_quality - known_lang == Counter([300])
    assert known_lang - deduped == Counter([400, 401, 50, 50, 50])
    sizes_before, sizes_after = (
        [len(split_words(row.text)) for row in rows] for rows in snapshots[3:5]
    )
    assert (
        abs(sum(sizes_after) - 1.5 * sum(sizes_before)) <= max(sizes_before)
        and deduped != mixed <= deduped + deduped
    )
    assert Counter(row.doc_id for row in snapshots[-1] if row.start == 0) == mixed


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(arrow_documents([]), tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
