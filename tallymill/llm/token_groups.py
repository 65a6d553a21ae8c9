"""Set similarity search that prunes groups of similar sets using their token union.

Follows Li et al., "LES3: Learning-based Exact Set Similarity Search" (2021). A query's overlap with a group's union is
an upper bound on its overlap with any member, so members are compared only when that bound meets the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    lengths_to_parent_indices,
    stretches,
)
from tallymill.llm.tables import stored
from tallymill.operators.rows import union_tables
from tallymill.operators.skew import join_dimension

# Approximate token limit for a group or a batch of queries against it. A single set may exceed it.
GROUP_TOKENS = 250_000
# Minimum weight of a set in tokens, which also bounds the number of members per group.
MIN_SET_TOKENS = 100

_SEARCH_GROUP_KEYS = ("family", "group", "lane")
_ROLE_COLUMNS = ("answers", "asks")
_RESULT_TYPE = pa.struct({"node": pa.int64(), "other": pa.int64(), "links": pa.int64()})


def set_weight() -> Column:
    return greatest("size", lit(MIN_SET_TOKENS))


def hash_partition_id(partition_count_col: str, seed: int) -> Column:
    """Hash-partition sets evenly by `node`. Different seeds give independent assignments."""
    return pmod(xxhash64(lit(seed), "node"), col(partition_count_col))


def search_groups(
    sets: DataFrame,
    members: DataFrame,
    probes: DataFrame,
    threshold: Fraction,
    group_tokens: int,
    folder: str,
) -> DataFrame:
    """Compare each probe (`node`, `size`, `family`, `is_member`) with the members (`node`, `size`) of that `family`.

    `sets` holds each node's `size`, its number of `copies`, and the `codes` it could share with a match. Each family's
    members are partitioned into groups and its probes into query batches (`lane`), both of bounded size. Two members
    that both probe their family are compared only once.

    Matching pairs are not enumerated. Each result row either adds to a `node`'s edge count (`links`) or names an
    `other` node in the same connected component. Only enough of the latter are emitted to preserve connectivity.
    """
    partition_count = ceil(F.sum(set_weight()) / group_tokens)
    group_counts = members.groupBy("family").agg(partition_count.alias("groups"))
    family_partitions = stored(
        group_counts.join(
            probes.groupBy("family").agg(partition_count.alias("lanes")), "family"
        ),
        folder,
    )
    member_group = hash_partition_id("groups", 1)
    probed_groups = sequence(
        when(col("is_member"), member_group).otherwise(0), col("groups") - 1
    )
    member_assignments = join_dimension(
        members, family_partitions, ["family"]
    ).withColumns(
        {
            "group": member_group,
            "lane": explode(sequence(lit(0), col("lanes") - 1)),
            "answers": lit(True),
        }
    )
    probe_assignments = join_dimension(
        probes, family_partitions, ["family"]
    ).withColumns(
        {
            "group": explode(probed_groups),
            "lane": hash_partition_id("lanes", 2),
            "asks": lit(True),
        }
    )
    # Merge roles so that a set that is both a probe and a member of a bucket is shuffled there only once.
    role_flags = (bool_or(role).alias(role) for role in _ROLE_COLUMNS)
    assignments = stored(
        union_tables([member_assignments, probe_assignments])
        .groupBy("node", *_SEARCH_GROUP_KEYS)
        .agg(*role_flags),
        folder,
    )
    collected_sets = collect_list(struct(*sets.columns, *_ROLE_COLUMNS)).alias("sets")
    buckets = (
        join_dimension(sets, assignments, ["node"])
        .groupBy(*_SEARCH_GROUP_KEYS)
        .agg(collected_sets)
        .where(F.size("sets") > 1)
    )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for bucket in batch["sets"]:
                group_members, queries = (
                    bucket.values.filter(bucket.values.field(role))
                    for role in _ROLE_COLUMNS
                )
                results += TokenGroup(group_members).search(queries, threshold)
            yield pa.RecordBatch.from_struct_array(pa.array(results, _RESULT_TYPE))

    return stored(
        buckets.mapInArrow(search_buckets, "node long, other long, links long"), folder
    )


def family_core() -> Column:
    """Aggregate sets into their core: the `codes` present in more than half. The number of sets must be bounded."""

    def compute_cores(groups: pa.Array) -> pa.Array:
        cores = []
        for sets in groups:
            codes, frequencies = np.unique(
                flatten_bytes(sets.values)[0].view(np.int64), return_counts=True
            )
            cores.append(codes[2 * frequencies > len(sets)].tobytes())
        return pa.array(cores, pa.binary())

    return arrow_udf(compute_cores, "binary")(collect_list("codes"))


def is_near_core(threshold: Fraction) -> Column:
    """Check whether `codes` differs from `core` by at most half of what `threshold` allows. Any two such sets match."""

    def check_near_core(sets: pa.Array, cores: pa.Array, sizes: pa.Array) -> pa.Array:
        results = []
        for *pair, size in zip(sets, cores, sizes.to_pylist()):
            set_codes, core = (
                np.frombuffer(codes.as_buffer(), np.int64) for codes in pair
            )
            overlap = len(np.intersect1d(set_codes, core, assume_unique=True))
            min_overlap = 2 * overlap - len(core)
            max_union = len(core) + 2 * (size - overlap)
            results.append(min_overlap >= threshold * max_union)
        return pa.array(results, pa.bool_())

    return arrow_udf(check_near_core, "boolean")("codes", "core", "size")


def _codes(sets: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(sets.field("codes"))
    return data.view(np.int64), offsets // 8


class TokenGroup:
    """A group of sets and their sorted token union. Members are indexed lazily, when a query first survives pruning."""

    def __init__(self, members: pa.StructArray) -> None:
        self._nodes = members.field("node").to_numpy()
        self._copies = members.field("copies").to_numpy()
        self._codes, self._bounds = _codes(members)
        self._sizes, sorted_codes = members.field("size").to_numpy(), np.sort(
            self._codes
        )
        self._union = sorted_codes[np.diff(sorted_codes, prepend=-1) != 0]

    def search(
        self, queries: pa.StructArray, threshold: Fraction
    ) -> Iterator[tuple[int, int | None, int]]:
        """Yield `(node, other, links)` rows as described in `search_groups`."""
        codes, offsets = _codes(queries)
        query_fields = (
            queries.field(name).to_pylist() for name in ("node", "copies", "size")
        )
        roots = self._nodes.copy()
        link_counts = np.zeros(len(self._nodes), np.int64)
        for node, copies, size, query in zip(
            *query_fields, np.split(codes, offsets[1:-1])
        ):
            is_candidate = (
                self._nodes > node
                if node in self._nodes
                else np.ones(len(self._nodes), bool)
            )
            matches = (
                np.flatnonzero(
                    is_candidate & self.similar_members(query, size, threshold)
                )
                if is_candidate.any()
                else []
            )
            if len(matches):
                link_counts[matches] += copies
                yield node, None, int(self._copies[matches].sum())
                matched_roots = np.unique(roots[matches])
                yield from ((node, root, 0) for root in matched_roots.tolist())
                roots[np.isin(roots, matched_roots)] = matched_roots[0]
        yield from (
            (node, None, links)
            for node, links in zip(self._nodes.tolist(), link_counts.tolist())
            if links
        )

    def similar_members(
        self, query: np.ndarray, size: int, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the members whose exact Jaccard similarity to the sorted `query` meets the threshold."""
        positions = np.searchsorted(self._union, query)
        shared_indices = positions[self._union.take(positions, mode="clip") == query]

        def meets_threshold(overlaps: np.ndarray) -> np.ndarray:
            return threshold.denominator * overlaps >= threshold.numerator * (
                size + self._sizes - overlaps
            )

        is_candidate = meets_threshold(np.minimum(len(shared_indices), self._sizes))
        return (
            meets_threshold(self._overlaps(shared_indices))
            if is_candidate.any()
            else is_candidate
        )

    def _overlaps(self, shared_indices: np.ndarray) -> np.ndarray:
        """Compute query-member overlaps from their differences from the core, which are small for near-duplicates."""
        is_core, missing_core_counts, offsets, postings = self._opened
        differs_from_core = is_core.copy()
        differs_from_core[shared_indices] = ~is_core[shared_indices]
        tokens = np.flatnonzero(differs_from_core)
        matched_postings = postings[
            stretches(offsets[tokens], offsets[tokens + 1] - offsets[tokens])
        ]
        return (
            is_core[shared_indices].sum()
            - missing_core_counts
            + np.bincount(matched_postings, minlength=len(self._nodes))
        )

    @cached_property
    def _opened(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The core (majority) token mask, and an inverted index from each token to members differing from the core."""
        member_count = len(self._nodes)
        tokens = np.searchsorted(self._union, self._codes)
        member_indices = lengths_to_parent_indices(np.diff(self._bounds))
        is_core = 2 * np.bincount(tokens) > member_count
        core_pairs = (
            np.flatnonzero(is_core)[:, None] * member_count + np.arange(member_count)
        ).ravel()
        tokens, postings = np.divmod(
            np.setxor1d(
                tokens * member_count + member_indices, core_pairs, assume_unique=True
            ),
            member_count,
        )
        missing_core_counts = np.bincount(
            postings[is_core[tokens]], minlength=member_count
        )
        return (
            is_core,
            missing_core_counts,
            lengths_to_offsets(np.bincount(tokens, minlength=len(self._union))),
            postings,
        )
