"""Tests for source mixing against a reference that iteratively redistributes targets."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from tallymill.llm.mixing import mix_sources, plan_mix, assign_round_robin_weights
from tallymill.llm.queries import source_mix
from tests.llm.corpus import documents, edge_case_rows, split_words
from tests.support import physical_plan


def reference_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_each_source_is_within_one_document_of_target_size(spark, request, folder):
    result = source_mix(spark, request.getfixturevalue(folder))
    rows_by_source = defaultdict(list)
    for row in result.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_redistributed_targets(sizes).items():
        rows, sampling_rate = rows_by_source[source], target / sizes[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )


def test_mix_matches_planned_copy_counts_for_edge_case_rows(odd_docs):
    weights_df = assign_round_robin_weights(odd_docs, (3, 1, 2))
    assert dict(weights_df.collect()) == {"": 3, "s0": 1, "s1": 2, "s2": 3, None: 1}
    plan = plan_mix(odd_docs, weights_df, 1.5, 2).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (i, len(split_words(t))) for i, t, *_ in edge_case_rows()
    )
    mixed_df = mix_sources(odd_docs.repartition(5), weights_df, 1.5, 2)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert Counter(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    ) == Counter((row.doc_id, row.size) for row in plan for _ in range(row.copies))


@pytest.mark.usefixtures("no_broadcasts", "small_hot_keys")
def test_skewed_source_of_duplicate_rows_is_downsampled_exactly(spark):
    rows = [(1, "a b", None, "hot")] * 900 + [
        (i, "a b", None, "small") for i in range(50)
    ]
    rows += [(i, "a b", None, "unweighted") for i in range(50)] + [
        (7, None, None, "wordless")
    ]
    mixed_df = mix_sources(
        documents(spark, rows),
        make_weights_df(spark, hot=1, small=1, wordless=5, absent=9),
        0.5,
        2,
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "hot": 400,
        "small": 100,
    }


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    docs_df = documents(spark, [(1, "a", None, "x"), (2, "bcd", None, "y")])
    plan_df = plan_mix(
        docs_df,
        make_weights_df(spark, x=1, y=9),
        scale=10,
        max_epochs=3,
        size=length("text"),
    )
    assert sorted(plan_df.select("size", "target", "copies").collect()) == [
        (1, 3.0, 3),
        (3, 9.0, 3),
    ]


@pytest.mark.usefixtures("no_broadcasts", "small_hot_keys")
def test_targets_are_redistributed_when_sources_span_multiple_tasks(spark):
    sizes = {f"site{i}": 1 + i * i % 23 for i in range(1500)}
    docs_df = documents(
        spark, [(1, "word " * size, None, source) for source, size in sizes.items()]
    )
    plan_df = plan_mix(docs_df, assign_round_robin_weights(docs_df, (3, 1, 2)), 1.5, 2)
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(
        reference_redistributed_targets(sizes)
    )
