"""Tests for sharding invariants and a round trip through Parquet files."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tallymill.llm.queries import shard_layout
from tallymill.llm.sharding import shard_documents, write_shards
from tallymill.session import temporary_settings
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_table
from tests.support import physical_plan


def assert_balanced_and_contiguous(layout, num_shards):
    sizes = np.bincount(layout.shard, layout["size"], num_shards)
    target_size = sizes.sum() / num_shards
    boundary_errors = np.abs(
        sizes.cumsum() - target_size * np.arange(1, num_shards + 1)
    )
    assert (
        boundary_errors.max() <= max(0.001 * target_size, layout["size"].max() / 2) + 1
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in layout.groupby("shard").slot
    )


def test_sample_corpus_is_sharded_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir
):
    result = shard_layout(spark, sample_dir)
    plan = physical_plan(result)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    layout = result.toPandas().sort_values("doc_id")
    assert_balanced_and_contiguous(layout, 24)
    texts = [
        text.encode()
        for text in read_sample_table(sample_dir).sort_values("doc_id").text
    ]
    assert list(zip(layout["size"], layout.text_crc32)) == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]


def test_only_large_duplicate_groups_are_split_across_shards(spark):
    rows = [(i, "the same text again") for i in range(2000)] + [(2000, "x" * 200)]
    rows += [(3000 + i, f"{i // 2} {generate_text(i // 2, 2)}") for i in range(2000)]
    layouts = []
    for partitions in (2, 23):
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(partitions)}
        ):
            sharded_df = shard_documents(
                documents(spark, rows, partitions), 6
            ).withColumn("task", spark_partition_id())
            layouts.append(sharded_df.toPandas().set_index("doc_id").sort_index())
    few_tasks_layout, many_tasks_layout = layouts
    assert few_tasks_layout.drop(columns="task").equals(
        many_tasks_layout.drop(columns="task")
    )
    assert_balanced_and_contiguous(many_tasks_layout, 6)
    assert (
        many_tasks_layout.groupby("task")["size"].sum().max()
        < many_tasks_layout["size"].sum() / 15
    )
    shards_per_text = many_tasks_layout.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == [
        "the same text again"
    ]


def test_edge_case_rows_round_trip_through_shard_files_in_order(odd_docs, tmp_path):
    sharded_df = shard_documents(odd_docs, 40)
    assert sharded_df.columns == odd_docs.columns
    write_shards(sharded_df, str(tmp_path / "shards"))
    table = pq.read_table(tmp_path / "shards")
    assert Counter(
        zip(*(column.to_pylist() for column in table.columns[:4]))
    ) == Counter(edge_case_rows())
    assert_balanced_and_contiguous(table.to_pandas().astype({"shard": int}), 40)
    for file in tmp_path.rglob("*.parquet"):
        assert set(np.diff(pq.ParquetFile(file).read(["slot"])["slot"])) <= {1}
