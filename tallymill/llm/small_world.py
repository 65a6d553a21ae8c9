"""A hierarchical navigable small world (HNSW) graph over the unit vectors of one shard.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using Hierarchical
Navigable Small World Graphs" (2018). Searches and insertions are vectorized over batches.
"""

from dataclasses import dataclass

import numpy as np

from tallymill.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    stretches,
)

EMPTY_SLOT = -1
BATCH_NODES = 256

# Single-precision similarities that differ by less than this are treated as equal.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW graph. Node `i` has neighbours `links[offsets[i]:offsets[i + 1]]`, with `EMPTY_SLOT` in unused slots.

    Each node has `2 * degree` slots for the base layer, followed by `degree` for each upper layer it belongs to. Nodes
    are numbered from the top layer down, so node 0 is the entry point for every search.
    """

    vectors: np.ndarray
    links: np.ndarray
    offsets: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build a graph from vectors already in random order. Each layer has 1/`degree` of the layer below's nodes."""
        levels = np.zeros(len(vectors), np.int64)
        layer_size = len(vectors)
        while layer_size := layer_size // degree:
            levels[:layer_size] += 1
        offsets = lengths_to_offsets((levels + 2) * degree)
        graph = cls(
            vectors, np.full(offsets[-1], EMPTY_SLOT, np.int32), offsets, degree
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(
                    num_inserted + min(num_inserted // 4 + 1, BATCH_NODES), len(vectors)
                ),
            )
            batch = batch[levels[batch] == levels[num_inserted]]
            graph._insert(batch, levels[num_inserted], beam)
            num_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to `beam` approximate nearest neighbours per query, nearest first, padded with `EMPTY_SLOT`."""
        return self._search_layer(queries, self._descend(queries, 0), 0, beam)

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        first_slot = (layer + 1) * self.degree if layer else 0
        return self.offsets[nodes][:, None] + np.arange(
            first_slot, (layer + 2) * self.degree
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == EMPTY_SLOT, -np.inf, dot_products)

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Find each query's entry point into `layer` by greedy search through the layers above it."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for upper_layer in range(self.offsets[1] // self.degree - 2, layer, -1):
            nodes = self._search_layer(queries, nodes, upper_layer, 1)
        return nodes

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Run beam search: keep each query's top `beam` nodes and expand the best unexpanded one until none remain."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=EMPTY_SLOT,
        )
        scores = self._similarities(queries, nodes)
        frontier_scores = scores.copy()
        # The extra column is a sentinel, indexed by EMPTY_SLOT (-1).
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[np.arange(len(queries))[:, None], nodes] = visited[:, EMPTY_SLOT] = True
        while len(active := np.flatnonzero(frontier_scores.max(axis=1) > -np.inf)):
            best = frontier_scores[active].argmax(axis=1)
            frontier_scores[active, best] = -np.inf
            neighbours = self.links[self._slots(nodes[active, best], layer)]
            neighbours[visited[active[:, None], neighbours]] = EMPTY_SLOT
            visited[active[:, None], neighbours] = True
            neighbour_scores = self._similarities(queries[active], neighbours)
            merged_scores = np.hstack([scores[active], neighbour_scores])
            top_indices = (
                np.argpartition(-merged_scores, beam - 1)[:, :beam]
                + merged_scores.shape[1] * np.arange(len(active))[:, None]
            )
            scores[active] = merged_scores.take(top_indices)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_indices)
            frontier_scores[active] = np.hstack(
                [frontier_scores[active], neighbour_scores]
            ).take(top_indices)
        return np.take_along_axis(nodes, np.argsort(-scores, kind="stable"), axis=1)

    def _insert(self, batch: np.ndarray, level: int, beam: int) -> None:
        queries = self.vectors[batch]
        # Nodes in the same batch cannot reach each other through the graph yet, so compare them directly.
        batch_neighbours = batch[np.argsort(-queries @ queries.T)[:, : self.degree + 1]]
        batch_neighbours[batch_neighbours == batch[:, None]] = EMPTY_SLOT
        candidates = self._descend(queries, level)
        for layer in range(level, -1, -1):
            candidates = self._search_layer(queries, candidates, layer, beam)
            selected = self._diverse(
                batch, np.hstack([candidates, batch_neighbours]), self.degree
            )
            self.links[self._slots(batch, layer)[:, : selected.shape[1]]] = selected
            self._link_back(
                batch[np.nonzero(selected != EMPTY_SLOT)[0]],
                selected[selected != EMPTY_SLOT],
                layer,
            )

    def _link_back(self, sources: np.ndarray, targets: np.ndarray, layer: int) -> None:
        """Add reverse edges from each target to its sources, and prune neighbour lists that overflow."""
        is_new = (self.links[self._slots(targets, layer)] != sources[:, None]).all(
            axis=1
        )
        sources = sources[is_new][np.argsort(targets[is_new], kind="stable")]
        nodes, counts = np.unique(targets[is_new], return_counts=True)
        incoming = np.full((len(nodes), counts.max(initial=0) + 1), EMPTY_SLOT)
        incoming[
            lengths_to_parent_indices(counts), stretches(np.zeros_like(counts), counts)
        ] = sources
        slots = self._slots(nodes, layer)
        max_neighbours = slots.shape[1]
        candidates = _compact_slots(np.hstack([self.links[slots], incoming]))
        self.links[slots] = candidates[:, :max_neighbours]
        overflow_rows = np.flatnonzero(candidates[:, max_neighbours] != EMPTY_SLOT)
        for start in range(0, len(overflow_rows), BATCH_NODES):
            batch_rows = overflow_rows[start : start + BATCH_NODES]
            self.links[slots[batch_rows]] = self._diverse(
                nodes[batch_rows], candidates[batch_rows], max_neighbours
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping candidates closer to a selected neighbour than to the node."""
        scores = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-scores, kind="stable")
        candidates = np.take_along_axis(candidates, order, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            vectors @ vectors.transpose(0, 2, 1)
            > np.minimum(scores + _ROUNDING_TOLERANCE, 1 - _ROUNDING_TOLERANCE)[
                :, None, :
            ]
        )
        is_selected = candidates != EMPTY_SLOT
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        return _compact_slots(np.where(is_selected, candidates, EMPTY_SLOT))[
            :, :max_neighbours
        ]


def _compact_slots(nodes: np.ndarray) -> np.ndarray:
    """Move empty slots to the end of each row."""
    return np.take_along_axis(
        nodes, np.argsort(nodes == EMPTY_SLOT, kind="stable"), axis=1
    )
