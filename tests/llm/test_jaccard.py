"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import jaccard
from tallymill.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tallymill.llm.queries import similar_documents
from tallymill.llm.shingles import shingle_sets
from tallymill.llm.token_groups import TokenGroup
from tallymill.sql_definitions import load_sql
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

SETS = st.frozensets(st.integers(0, 9), min_size=1)


def make_shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_clusters(rows, width, percent):
    """Yield (ID, shingle count, minimum ID in the connected component, neighbor count) for each row."""
    sets = [make_shingles(row[1], width) for row in rows]
    neighbors = [
        {
            j
            for j, b in enumerate(sets)
            if a
            and i != j
            and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
        }
        for i, a in enumerate(sets)
    ]
    for i, row in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield row[0], len(sets[i]), component_id, len(neighbors[i])


def apply_random_edits(text, seed, num_edits=1):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"w{seed}"], [words[index], "added"]]
        )
    return " ".join(words)


def make_templated_text(template, seed, num_unique_words):
    return " ".join(
        [
            generate_text(template, 90),
            *(f"{template}{seed}-{i}" for i in range(num_unique_words)),
        ]
    )


def near_duplicate_rows():
    """Return near-duplicates above and below the threshold, a chain of edits, shared passages, and very short texts."""
    texts = [
        apply_random_edits(generate_text("star", 90), seed, seed % 4)
        for seed in range(150)
    ] + [generate_text("chain", 100)]
    for seed in range(40):
        texts.append(apply_random_edits(texts[-1], seed))
    texts += [
        apply_random_edits(generate_text("tight", 150), seed, 1 + seed % 3 // 2)
        for seed in range(200)
    ]
    texts += [
        f"{generate_text('passage', 70)} {generate_text(seed, seed % 12)}"
        for seed in range(60)
    ]
    texts += [
        make_templated_text("linked", seed, 2 + seed % 12) for seed in range(48)
    ] * 2
    texts += [
        make_templated_text("unlinked", seed, (6, 13)[seed % 2]) for seed in range(20)
    ]
    texts += [
        " ".join(random.Random(seed).choices("aAbB", k=seed % 30)) for seed in range(90)
    ]
    random.Random(0).shuffle(texts)
    return edge_case_rows() + list(enumerate(texts, 100))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAÉé  \n", max_size=14), min_size=2, max_size=4),
    st.integers(1, 4),
)
def test_shingle_codes_preserve_intersection_sizes(texts, width):
    codes, offsets = shingle_sets(pa.array(texts), width)
    actual = np.split(codes, offsets[1:-1])
    expected = [make_shingles(text, width) for text in texts]
    assert [np.isin(a, b).sum() for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(SETS, min_size=1, max_size=6), SETS)
def test_token_group_is_pruned_when_union_overlap_is_below_threshold(members, query):
    rows = [
        {
            "node": 0,
            "copies": 1,
            "size": len(member),
            "codes": np.array(sorted(member)).tobytes(),
        }
        for member in members
    ]
    union = frozenset().union(*members)
    group = TokenGroup(pa.array(rows))
    actual = group.similar_members(np.array(sorted(query)), len(query), Fraction(3, 5))
    assert actual.tolist() == [
        5 * len(query & member) >= 3 * len(query | member) for member in members
    ]
    assert "_opened" not in vars(group) or 5 * len(query & union) >= 3 * len(query)


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(3, 90, True), (3, 90, False), (5, 80, False)]
)
@pytest.mark.usefixtures("no_broadcasts", "small_hot_keys")
def test_clusters_match_brute_force_across_many_token_groups(
    spark, width, percent, count_links
):
    rows = near_duplicate_rows()
    num_columns = 3 + count_links
    actual = cluster_near_duplicates(
        documents(spark, rows), width, percent / 100, count_links, group_tokens=1500
    )
    assert Counter(actual.drop("row_key", "is_first").collect()) == Counter(
        row[:num_columns] for row in reference_clusters(rows, width, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[1:]).upper()),
        (3, " ".join(words[:-2])),
    ]
    actual = cluster_near_duplicates(documents(spark, rows), 3, 0.9).drop("row_key")
    assert sorted(actual.collect()) == [
        (1, 10, 1, True, 1),
        (2, 9, 1, False, 1),
        (3, 8, 3, True, 0),
    ]


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record an upper bound on the number of pairs compared by each `search_groups` call."""
    pair_counts = []
    original_search = jaccard.search_groups

    def counting_search(sets, members, probes, **options):
        pair_counts.append(
            members.groupBy("family")
            .count()
            .join(probes, "family")
            .groupBy()
            .sum("count")
            .first()[0]
            or 0
        )
        return original_search(sets, members, probes, **options)

    monkeypatch.setattr(jaccard, "search_groups", counting_search)
    return pair_counts


@pytest.mark.parametrize("count_links", [False, True])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, compared_pairs, count_links
):
    docs = documents(
        spark,
        [
            (seed, apply_random_edits(generate_text(0, 400), seed, 2))
            for seed in range(3000)
        ],
    )
    actual = cluster_near_duplicates(
        docs, count_links=count_links, group_tokens=20_000
    ).toPandas()
    assert set(actual.component_id) == {0} and set(actual.get("n_links", [2999])) == {
        2999
    }
    assert sum(compared_pairs) < 3000 * 150


def test_templated_documents_are_compared_once_per_size(spark, compared_pairs):
    docs = documents(
        spark,
        [
            (seed, make_templated_text("form", seed, (1, 15, 21)[seed % 3]))
            for seed in range(3000)
        ],
    )
    actual = {
        (row.doc_id % 3, row.component_id == 0, row.n_links)
        for row in cluster_near_duplicates(docs).collect()
    }
    assert actual == {
        (0, True, 1999),
        (1, True, 1000),
        (2, False, 0),
    } and compared_pairs == [9]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = edge_case_rows() + [
        (60, apply_random_edits(generate_text(1, 70), 0)),
        (61, generate_text("long", 60_000) + " and a tail"),
        (62, "ONE"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    dropped_counts = Counter(row[0] for row in rows) - Counter(
        row.doc_id for row in deduplicated_df.collect()
    )
    assert dropped_counts == {None: 1, 50: 3, 61: 1, 62: 1}


def test_query_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert_same_rows(
            similar_documents(spark, sample_dir),
            conn.sql(load_sql(similar_documents)).to_arrow_table(),
        )
