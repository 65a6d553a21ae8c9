"""Tests for approximate nearest neighbour search against brute force."""

import numpy as np
import pyarrow as pa

from tallymill.llm.neighbours import VectorIndex
from tallymill.llm.queries import nearest_embeddings
from tallymill.llm.small_world import EMPTY_SLOT, SmallWorld
from tests.llm.corpus import read_sample_table


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall_at_5(neighbours, vectors):
    """Return recall@5, asserting that every score is exact. IDs must be row indices into `vectors`."""
    hits = []
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        scores = l2_normalize(vectors) @ l2_normalize(vectors)[query_id]
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], atol=1e-14)
        assert (
            rows["rank"].tolist() == [1, 2, 3, 4, 5]
            and rows.score.is_monotonic_decreasing
        )
        scores[query_id] = -np.inf
        hits += list(
            np.isin(rows.vec_id, np.argsort(-scores.round(13), kind="stable")[:5])
        )
    return np.mean(hits)


def test_recall_is_high_when_graph_is_much_larger_than_beam_width():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(4100, 32))).astype(
        np.float32
    )
    graph = SmallWorld.build(vectors[100:], degree=16, beam=64)
    queries = vectors[:100]
    assert sorted(set(np.diff(graph.offsets))) == [32, 48, 64]
    base_layer = [
        [n for n in graph.links[start : start + 32] if n != EMPTY_SLOT]
        for start in graph.offsets[:-1]
    ]
    assert all(
        links and node not in links and len(set(links)) == len(links)
        for node, links in enumerate(base_layer)
    )
    nearest = np.argsort(-queries @ graph.vectors.T)[:, :5]
    assert (
        np.mean(
            [
                np.isin(exact, approx[:5])
                for exact, approx in zip(nearest, graph.search(queries, 64))
            ]
        )
        >= 0.95
    )


def test_sample_embeddings_meet_recall_threshold(spark, sample_dir):
    vectors = np.stack(
        read_sample_table(sample_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    neighbours = nearest_embeddings(spark, sample_dir).toPandas()
    assert sorted(set(neighbours.query_id)) == list(range(0, len(vectors), 50))
    assert recall_at_5(neighbours, vectors) >= 0.9


def test_recall_is_high_with_many_duplicates_and_near_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(9000, 24))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.05 * vectors[1::3]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(9000), "embedding": list(vectors)})
    )
    index = VectorIndex.build(vectors_df)
    assert index.rows.count() == 9000
    neighbours = index.nearest(
        vectors_df.where("vec_id % 20 = 0"), 5, block_vectors=200
    ).toPandas()
    assert (
        neighbours.query_id.nunique() == 450
        and recall_at_5(neighbours, vectors) >= 0.97
    )
    assert neighbours[neighbours.query_id == 0].sort_values("rank").vec_id.tolist() == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [0.0, 1e300]),
        (3, [0.0, -1e-300]),
    ]
    valid_rows += [(2, [-2.0, 0.0]), (2, [3.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (9, [1.0, 0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "'extra' AS shard")
    neighbours_df = VectorIndex.build(vectors_df).nearest(
        vectors_df.where("vec_id NOT IN (2, 3, 4)"), 5
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 0.6),
        (1, 2, 3, 0.0),
        (1, 3, 4, 0.0),
    ]
