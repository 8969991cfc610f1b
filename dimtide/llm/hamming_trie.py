"""Link 64-bit fingerprints within a Hamming distance, using a self-join of their binary trie.

Pairs of nodes at the same depth are traversed together and pruned once the Hamming distance between
their prefixes exceeds the threshold. Spark joins expand the pairs near the root. Once both nodes of
a pair are small, one task traverses it to the leaves, so skewed branches are simply split further.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import product
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.llm.tasks import prepare_workers
from dimtide.plans.joins import lookup, semi_join
from dimtide.plans.scratch import materialize

FINGERPRINT_BITS = 64
_MAX_LEVELS_PER_JOIN = 8
_PAIR_BATCH_SIZE = 1 << 16
_EDGE_SCHEMA = "one long, other long"


class _TrieLevel(NamedTuple):
    """Node arrays for one depth: first value index, single-value flag and children (-1 if absent)."""

    first: np.ndarray
    is_single: np.ndarray
    children: np.ndarray


class _Trie(dict[int, _TrieLevel]):
    """A binary trie of distinct values, stored as lazily built levels keyed by depth."""

    def __init__(self, values: np.ndarray):
        self.values = np.sort(values)
        self._differences = self.values[1:] ^ self.values[:-1]

    def _firsts(self, depth: int) -> np.ndarray:
        return np.flatnonzero(
            np.append(True, self._differences >= 1 << (FINGERPRINT_BITS - depth))
        )

    def __missing__(self, depth: int) -> _TrieLevel:
        starts = self._firsts(depth)
        children = np.full((2, len(starts)), -1)
        if depth < FINGERPRINT_BITS:
            child_starts = self._firsts(depth + 1)
            branch = (self.values[child_starts] >> (FINGERPRINT_BITS - 1 - depth)) & 1
            children[branch, np.searchsorted(starts, child_starts, "right") - 1] = (
                np.arange(len(child_starts))
            )
        self[depth] = _TrieLevel(
            starts, np.diff(starts, append=len(self.values)) == 1, children
        )
        return self[depth]


def _find_pairs_within_distance(
    left: _Trie, right: _Trie, depth: int, prefix_distance: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all value pairs within ``max_distance`` under two nodes at ``depth``."""
    stack = [
        (
            depth,
            np.zeros(1, np.intp),
            np.zeros(1, np.intp),
            np.full(1, prefix_distance, np.int8),
        )
    ]
    while stack:
        depth, left_nodes, right_nodes, distances = stack.pop()
        left_level = left[depth]
        right_level = right[depth]
        is_leaf_pair = (
            left_level.is_single[left_nodes] & right_level.is_single[right_nodes]
        )
        left_idx = left_level.first[left_nodes[is_leaf_pair]]
        right_idx = right_level.first[right_nodes[is_leaf_pair]]
        is_match = (
            np.bitwise_count(left.values[left_idx] ^ right.values[right_idx])
            <= max_distance
        )
        yield left_idx[is_match], right_idx[is_match]

        child_pairs = []
        for left_bit, right_bit in product((0, 1), repeat=2):
            left_idx = left_level.children[left_bit][left_nodes]
            right_idx = right_level.children[right_bit][right_nodes]
            child_distances = distances + (left_bit ^ right_bit)
            is_candidate = (
                ~is_leaf_pair
                & (left_idx >= 0)
                & (right_idx >= 0)
                & (child_distances <= max_distance)
            )
            # Skip the mirrored child pair when a node is paired with itself, to avoid duplicates.
            selected = np.flatnonzero(
                is_candidate & (distances > 0) if left_bit > right_bit else is_candidate
            )
            child_pairs.append(
                (left_idx[selected], right_idx[selected], child_distances[selected])
            )
        columns = [np.concatenate(chunks) for chunks in zip(*child_pairs)]
        for start in range(0, len(columns[0]), _PAIR_BATCH_SIZE):
            stack.append(
                (
                    depth + 1,
                    *(column[start : start + _PAIR_BATCH_SIZE] for column in columns),
                )
            )


def _union_components(
    roots: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> None:
    while (roots[left_idx] != roots[right_idx]).any():
        left_roots = roots[left_idx]
        right_roots = roots[right_idx]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _build_spanning_forest(nodes: pa.Table, depth: int, max_distance: int) -> pa.Table:
    """Build a spanning forest of the matching pairs between two nodes, or within a single node."""
    tries = [
        _Trie(members.values.to_numpy().view(np.uint64)) for members in nodes["members"]
    ]
    values = np.concatenate([trie.values for trie in tries]).view(np.int64)
    roots = np.arange(len(values))
    right_offset = len(values) - len(tries[-1].values)
    prefix_distance = nodes["errors"][0].as_py()
    for left_idx, right_idx in _find_pairs_within_distance(
        tries[0], tries[-1], depth, prefix_distance, max_distance
    ):
        _union_components(roots, left_idx, right_idx + right_offset)
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.table({"one": values[non_roots], "other": values[roots[non_roots]]})


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, levels: int, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` down by ``levels`` to the pairs of ``nodes`` still within ``max_distance``."""
    flip_masks = [
        mask for mask in range(1 << levels) if mask.bit_count() <= max_distance
    ]
    children = nodes.withColumn("left", F.shiftrightunsigned("node", levels))
    right_suffix = F.col("node").bitwiseXOR(F.col("flip")).bitwiseAND((1 << levels) - 1)
    right_node = F.shiftleft("right", levels).bitwiseOR(right_suffix)
    distance = F.col("errors") + F.bit_count("flip")
    candidate_pairs = (
        pairs.join(children, "left")
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .where(
            (distance <= max_distance)
            & ((F.col("errors") > 0) | (F.col("node") <= right_node))
        )
        .select("node", right_node, distance, "count")
        .toDF("left", "right", "errors", "left_count")
    )
    matched_pairs = lookup(
        candidate_pairs, nodes.withColumnRenamed("node", "right"), ["right"], "inner"
    )
    size = F.greatest("left_count", "count").alias("size")
    return matched_pairs.select("left", "right", "errors", size)


def _explode_by_node(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("left", "right")))
    )


def _build_edges_for_node_pairs(
    pairs: DataFrame, members: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    members_by_node = members.groupBy("node").agg(
        F.collect_list("fingerprint").alias("members")
    )
    grouped_pairs = (
        _explode_by_node(pairs).join(members_by_node, "node").groupBy("left", "right")
    )
    return grouped_pairs.applyInArrow(
        lambda nodes: _build_spanning_forest(nodes, depth, max_distance), _EDGE_SCHEMA
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_node_size: int = 1 << 15
) -> DataFrame:
    """Return ``(one, other)`` edges that connect near-duplicate fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` bits would.
    ``fingerprints`` must have a ``fingerprint`` column of distinct longs and is scanned several
    times. Each task holds two nodes of at most ``max_node_size`` fingerprints each and emits fewer
    edges than it holds fingerprints.
    """
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    pairs = spark.sql("SELECT 0L AS left, 0L AS right, 0 AS errors")
    edge_dfs = []
    depth = 0
    largest_size = fingerprints.count()
    while True:
        levels_needed = ceil(log2(max(largest_size / max_node_size, 1))) + 1
        levels = min(levels_needed, _MAX_LEVELS_PER_JOIN, FINGERPRINT_BITS - depth)
        depth += levels
        node = F.shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth)
        members = fingerprints.select("fingerprint", node.alias("node"))
        nodes = materialize(members.groupBy("node").count())
        pairs = materialize(_expand_node_pairs(pairs, nodes, levels, max_distance))

        small_node_members = lookup(
            members, nodes.where(F.col("count") <= max_node_size), ["node"], "semi"
        )
        is_small = F.col("size") <= max_node_size
        edge_dfs.append(
            _build_edges_for_node_pairs(
                pairs.where(is_small), small_node_members, depth, max_distance
            )
        )
        largest_size = nodes.agg(F.max("count")).first()[0] or 0
        if largest_size <= max_node_size:
            return reduce(DataFrame.union, edge_dfs)
        pairs = pairs.where(~is_small)
        fingerprints = materialize(
            semi_join(members, _explode_by_node(pairs), ["node"])
        )
