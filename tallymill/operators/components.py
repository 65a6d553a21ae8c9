"""Connected components by alternating small-star and large-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
logarithmic in path length. Between iterations, each task also contracts the edges in its partition into stars, which
eliminates most iterations when linked ids are close in sort order.
"""

from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallymill.operators.skew import salted_join
from tallymill.workspace import checkpoint

EDGES_PER_CHUNK = 1_000_000


def build_star_edges(
    members: DataFrame, group_keys: Sequence[str], node_col: str
) -> DataFrame:
    """Connect each group's members to its minimum node, producing one edge per member rather than one per pair."""
    hubs = members.groupBy(*group_keys).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("last")
    )
    multi_member_hubs = hubs.where(col("hub") != col("last")).drop("last")
    return salted_join(members, multi_member_hubs, group_keys).select(node_col, "hub")


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by the component's minimum node.

    The minimum node itself has no output row, so callers should left join and coalesce to the node's own id.
    """
    forest = _contract_edges_locally(edges, edges_per_chunk)
    steps = cycle((_small_star, _large_star))
    while not _has_converged(forest):
        forest = _contract_edges_locally(next(steps)(forest), edges_per_chunk)
    return forest.toDF("node", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    return salted_join(edges, _min_parents(edges), ["child"]).select(
        new_child.alias("child"), "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the minimum parent of each of its parents."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    return salted_join(edges, grandparents, ["parent"], "left").select(
        "child", coalesce("lowest", "parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node is either a root or a leaf with a single parent."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("as_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("as_child").alias("is_child"), count("*").alias("degree")
    )
    return nodes.where((col("is_child") == 1) & (col("degree") > 1)).isEmpty()


def _contract_edges_locally(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Orient edges from the larger node to the smaller, then contract each bounded chunk into equivalent stars."""

    # Nested functions are pickled by value, so the package does not need to be installed on executors.
    def contract_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        nodes = pc.unique(
            pa.chunked_array(chunk["child"].chunks + chunk["parent"].chunks)
        ).sort()
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in chunk.columns]
        )
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table(
            {"child": nodes.take(leaves), "parent": nodes.take(root[leaves])}
        ).to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield from contract_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from contract_chunk(pa.Table.from_batches(buffer))

    directed = (
        edges.toDF("a", "b")
        .where(col("a") != col("b"))
        .select(greatest("a", "b").alias("child"), least("a", "b").alias("parent"))
        .distinct()
    )
    return checkpoint(
        directed.repartitionByRange("child", "parent").mapInArrow(
            contract_partition, directed.schema
        )
    )
