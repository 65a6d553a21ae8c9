"""Tests for helpers shared by multiple operators."""

import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallymill.llm.batches import split_texts_by_bytes
from tallymill.llm.ranges import with_exclusive_prefix_sum
from tallymill.llm.tables import replicate_documents, most_frequent, row_key
from tallymill.llm.words import WORD_PATTERN, Words
from tests.llm.corpus import documents


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\t\x00 ", max_size=8), min_size=1, max_size=6))
def test_word_tokenization_matches_regex(texts):
    words = Words.of(pa.array(["before", *texts])[1:])
    actual = [
        words.vocabulary.take(ids).to_pylist()
        for ids in np.split(words.ids, words.bounds[1:-1])
    ]
    assert actual == [re.findall(WORD_PATTERN, text) for text in texts]


def test_batching_by_byte_size_preserves_all_texts():
    texts = ["a" * 9] * 20 + ["b" * 500] + [""] * 150
    batches = [
        batch.to_pylist() for batch in split_texts_by_bytes(pa.array(texts), limit=100)
    ]
    assert sum(batches, []) == texts
    assert [len(batch) for batch in batches] == [10, 10, 1, 99, 51]


def test_prefix_sum_splits_hot_key_across_partitions(spark):
    df = spark.range(4000).select(
        "id", when(col("id") % 10 < 8, 5).otherwise(col("id") % 7).alias("group")
    )
    summed_df = with_exclusive_prefix_sum(
        df, "group", ["id"], col("id"), "before"
    ).withColumn("task", spark_partition_id())
    actual = summed_df.toPandas().sort_values("id")
    for _, group in actual.groupby("group"):
        assert group.before.tolist() == [0, *accumulate(group.id)][:-1]
    assert actual.task.value_counts().max() < 1600


def test_row_key_distinguishes_null_positions_and_empty_strings(spark):
    docs = documents(
        spark,
        [
            (1, "a", None, "x"),
            (1, "a", "x", None),
            (1, "a", "", "x"),
            (1, "a", None, "x"),
        ],
    )
    assert sorted(Counter(docs.select(row_key(docs)).collect()).values()) == [1, 1, 2]


def test_replication_count_applies_per_distinct_row(spark):
    target_counts = {"dropped": 0, "same": 1, "tripled": 3, "thinned": 1, "uneven": 7}
    docs = documents(
        spark,
        [
            (1, text)
            for text in [*target_counts, "undecided", *["thinned", "uneven"] * 2]
        ],
    )
    keyed_df = docs.select(row_key(docs).alias("row_key"), "text")
    counts_df = keyed_df.join(
        spark.createDataFrame(list(target_counts.items()), "text string, n long"),
        "text",
    )
    replicated_df = replicate_documents(docs, counts_df, F.max("n"))
    assert Counter(row.text for row in replicated_df.collect()) == Counter(
        target_counts | {"undecided": 1}
    )


def test_most_frequent_never_exceeds_limit(spark):
    counts_df = spark.createDataFrame([(100,), (10,), (10,), (10,), (1,)], "count long")
    assert [most_frequent(counts_df, limit).count() for limit in (0, 3, 4, 9)] == [
        0,
        1,
        4,
        5,
    ]
