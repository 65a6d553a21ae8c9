"""Approximate nearest neighbour search by cosine similarity, using one small-world graph per shard.

Shards and query blocks are hash-partitioned and bounded in size, so clusters of similar vectors cannot cause task skew.
Every query block is searched against every shard, and the results are merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.batches import lengths_to_offsets, stretches
from tallymill.llm.small_world import BATCH_NODES, EMPTY_SLOT, SmallWorld
from tallymill.llm.tables import stored

DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 160
# Approximate size limits for a shard or query block. High-dimensional vectors reach the component limit first.
VECTORS_PER_PARTITION = 20_000
COMPONENTS_PER_PARTITION = 4_000_000
MIN_SHARDS = 8

# Graph search uses single precision, so over-fetch candidates by this factor and rescore them exactly.
_RESCORE_FACTOR = 3
_INDEX_SCHEMA = (
    "shard int, node int, vec_id long, embedding array<double>, links array<int>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index with one row per vector: `shard`, `node`, `vec_id`, `embedding` and the node's flattened `links`.

    Duplicate vectors within a shard share a node, whose links are stored in its first row. To persist an index, write
    out `rows`, then reload them and pass them to the constructor with the same `shards` and `degree`.
    """

    rows: DataFrame
    shards: int
    degree: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = DEGREE,
        beam: int = BUILD_BEAM,
        shard_vectors: int = VECTORS_PER_PARTITION,
    ) -> "VectorIndex":
        """Build an index from `vec_id` and `embedding`, ignoring other columns. Empty input produces an empty index.

        Rows are dropped if the id is null, or the vector is null, all zero or has a null or non-finite component.
        Identical rows are deduplicated. Vectors of different dimensions are never compared.
        """

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard(shard, degree, beam)

        valid_df = _filter_valid_vectors(vectors)
        n_shards = max(_required_partition_count(valid_df, shard_vectors), MIN_SHARDS)
        shard_groups = (
            valid_df.distinct()
            .withColumn("shard", _part(n_shards))
            .groupBy("shard", size("embedding"))
        )
        return cls(
            stored(shard_groups.applyInArrow(build_shard, _INDEX_SCHEMA)),
            n_shards,
            degree,
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        beam: int = SEARCH_BEAM,
        block_vectors: int = VECTORS_PER_PARTITION,
    ) -> DataFrame:
        """Return each query's top `k` neighbours: `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

        Queries use the same schema and filtering as the indexed vectors and never match their own id. Ties go to the
        smaller id. An id with several vectors appears once, with its best score. Fewer candidates yield fewer rows.
        """

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(shard, query_block, degree, k, beam)

        degree = self.degree
        valid_df = _filter_valid_vectors(queries)
        n_blocks = _required_partition_count(valid_df, block_vectors)
        replicated_queries = (
            valid_df.distinct()
            .withColumn("block", _part(n_blocks))
            .withColumn("shard", _explode_partition_ids(self.shards))
        )
        replicated_index = self.rows.withColumn(
            "block", _explode_partition_ids(n_blocks)
        )
        cogroup_keys = ("shard", "block", size("embedding"))
        candidates = (
            replicated_index.groupBy(*cogroup_keys)
            .cogroup(replicated_queries.groupBy(*cogroup_keys))
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        best_scores = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return best_scores.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    return typed_df.where(
        isnotnull("vec_id")
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )


def _required_partition_count(df: DataFrame, vectors_per_partition: int) -> int:
    n_vectors, n_components = df.agg(
        count("*"), zeroifnull(F.sum(size("embedding")))
    ).first()
    return max(
        -(-n_vectors // vectors_per_partition),
        -(-n_components // COMPONENTS_PER_PARTITION),
        1,
    )


def _part(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the embedding matrix, scaling each row by a power of two to avoid overflow without changing cosines."""
    vectors = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _build_shard(shard: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build the graph for one shard. The result is deterministic regardless of input row order."""
    unique_vectors, inverse_indices = np.unique(
        _to_scaled_matrix(shard), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = SmallWorld.build(_l2_normalize(unique_vectors[permutation]), degree, beam)
    nodes = np.argsort(permutation)[inverse_indices].astype(np.int32)
    shard = shard.append_column("node", [nodes]).sort_by(
        [("node", "ascending"), ("vec_id", "ascending")]
    )
    link_offsets = graph.offsets[np.append(0, shard["node"].to_numpy() + 1)]
    links = pa.ListArray.from_arrays(link_offsets, graph.links)
    return shard.select(["shard", "node", "vec_id", "embedding"]).append_column(
        "links", links
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, degree: int, k: int, beam: int
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    ids = shard["vec_id"].to_numpy()
    rows_per_node = np.bincount(shard["node"].to_numpy())
    first_rows = lengths_to_offsets(rows_per_node)[:-1]
    vectors = _to_scaled_matrix(shard)[first_rows]
    offsets = lengths_to_offsets(
        pc.list_value_length(shard["links"]).to_numpy()[first_rows]
    )
    graph = SmallWorld(
        _l2_normalize(vectors),
        pc.list_flatten(shard["links"]).to_numpy(),
        offsets,
        degree,
    )

    results = []
    n_candidates = _RESCORE_FACTOR * (k + 1)
    for start in range(0, len(query_block), BATCH_NODES):
        batch = query_block.slice(start, BATCH_NODES)
        queries = _to_scaled_matrix(batch)
        candidates = graph.search(_l2_normalize(queries), max(beam, n_candidates))[
            :, :n_candidates
        ]
        query_indices = np.nonzero(candidates != EMPTY_SLOT)[0]
        nodes = candidates[candidates != EMPTY_SLOT]
        left = queries[query_indices]
        right = vectors[nodes]
        scores = (left * right).sum(axis=1) / (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        )
        # Ids that share a node tie on score, so only the smallest can rank. Keep k + 1 in case one is the query's own id.
        n_tied = np.minimum(rows_per_node[nodes], k + 1)
        query_ids = batch["vec_id"].to_numpy()[query_indices].repeat(n_tied)
        pairs = pa.table(
            [
                query_ids,
                ids[stretches(first_rows[nodes], n_tied)],
                scores.repeat(n_tied),
            ],
            _RESULT_SCHEMA,
        ).to_pandas()
        ranked = pairs[pairs.query_id != pairs.vec_id].sort_values(
            ["score", "vec_id"], ascending=[False, True]
        )
        top_k = (
            ranked.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
        )
        results.append(pa.Table.from_pandas(top_k, _RESULT_SCHEMA))
    return pa.concat_tables(results)
