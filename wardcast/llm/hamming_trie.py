"""Linking 64-bit fingerprints within a small Hamming distance, using a binary trie self-join.

Pairs of trie nodes are traversed together. The Hamming distance between their prefixes accumulates, and a pair
is pruned once it exceeds the budget. Spark traverses the top of the trie, where nodes are large; once a pair
is small enough, a single task traverses the rest.

The budget increases with depth. Split the bits into ``distance + 1`` blocks. For any two fingerprints within
the distance there is a block from which, cyclically, the first j blocks differ in fewer than j bits
(the cycle lemma). So there is one trie per starting block, and its budget grows by one bit per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from wardcast.llm import skew
from wardcast.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_slices,
    offsets_to_segment_ids,
)
from wardcast.llm.components import EDGE_SCHEMA, UnionFind
from wardcast.runtime import materialise

BITS = 64
MAX_PAIR_MEMBERS = 20_000

_BITS_PER_STEP = 4
_MEMBERS_PER_SLICE = 50_000
_MAX_PENDING_PAIRS = 100_000
_PAIR_KEY_COLUMNS = ("rotation", "node", "flips")


@dataclass(frozen=True)
class DistanceBudget:
    """Maximum Hamming distance allowed between two path prefixes at each depth."""

    distance: int

    def __post_init__(self):
        if not 0 <= self.distance < BITS:
            raise ValueError(f"the distance must lie between 0 and {BITS - 1}")

    @property
    def block_bits(self) -> int:
        return BITS // (self.distance + 1)

    def at(self, depth: int) -> int:
        return min((depth - 1) // self.block_bits, self.distance)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_pair_members: int = MAX_PAIR_MEMBERS
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges spanning the clusters of distinct ``fingerprint`` values within ``max_distance``.

    Each task emits at most one edge per input fingerprint, so a dense cluster never expands into all of its pairs.
    ``max_pair_members`` (minimum 2) limits a task's group size and does not affect the connected components.
    """
    budget = DistanceBudget(max_distance)

    def find_batch_edges(batch: pa.RecordBatch) -> Columns:
        members = batch["members"].flatten()
        offsets = lengths_to_offsets(batch["members"].value_lengths())
        is_right, paths, member_fingerprints = (
            field.to_numpy(zero_copy_only=False) for field in members.flatten()
        )
        paths = paths.view(np.uint64)
        order = np.lexsort((paths, is_right, offsets_to_segment_ids(offsets)))
        starts, ends = offsets[:-1], offsets[1:]
        splits = ends - np.diff(lengths_to_offsets(is_right)[offsets])
        pairs = np.stack(
            [
                starts,
                splits,
                np.where(splits == ends, starts, splits),
                ends,
                np.zeros_like(ends),
            ]
        )
        union_find = UnionFind(len(order))
        for left, right in _iter_close_leaf_pairs(paths[order], pairs, budget):
            union_find.join(left, right)
        return union_find.links(member_fingerprints[order])

    small_pairs = reduce(
        DataFrame.union,
        _iter_small_node_pairs(fingerprints, budget, max(2, max_pair_members)),
    )
    return map_slices(
        small_pairs,
        find_batch_edges,
        EDGE_SCHEMA,
        sized_by="members",
        slice_size=_MEMBERS_PER_SLICE,
    )


def _iter_small_node_pairs(
    fingerprints: DataFrame, budget: DistanceBudget, max_members: int
) -> Iterator[DataFrame]:
    """Yield, for each depth, the ``members`` of the node pairs small enough for a single task.

    Each intermediate row is one fingerprint in one node pair. ``flips`` is the XOR of the two nodes'
    prefixes, and ``node`` is the smaller prefix.
    """
    rotations = array(
        *(lit(block * budget.block_bits) for block in range(budget.distance + 1))
    )
    path_expr = f"shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, {BITS} - rotation) AS path"
    members = fingerprints.select("fingerprint", explode(rotations).alias("rotation"))
    members = members.selectExpr("*", path_expr, "0L AS flips")
    depth = budget.block_bits
    while True:
        prefix = shiftrightunsigned("path", BITS - depth)
        paired_prefix = prefix.bitwiseXOR(col("flips"))
        members_with_counts = materialise(
            skew.with_group_aggregates(
                members.withColumns(
                    {
                        "node": least(prefix, paired_prefix),
                        "is_right": prefix > paired_prefix,
                    }
                ),
                _PAIR_KEY_COLUMNS,
                ["path"],
                count("*").alias("size"),
                count_if("is_right").alias("right_size"),
                having=expr(
                    "if(flips = 0, size > 1, right_size BETWEEN 1 AND size - 1)"
                ),
            )
        )
        small_pairs = members_with_counts.filter(col("size") <= max_members).groupBy(
            *_PAIR_KEY_COLUMNS
        )
        yield small_pairs.agg(
            collect_list(struct("is_right", "path", "fingerprint")).alias("members")
        ).select("members")

        large_pair_members = members_with_counts.filter(col("size") > max_members)
        if large_pair_members.isEmpty():
            return
        step = min(_BITS_PER_STEP, BITS - depth)
        depth += step
        flips = explode(
            sequence(
                shiftleft("flips", step),
                shiftleft("flips", step).bitwiseOR(2**step - 1),
            )
        )
        members = large_pair_members.select(
            "fingerprint", "rotation", "path", flips.alias("flips")
        )
        members = members.filter(bit_count("flips") <= budget.at(depth))


def _iter_close_leaf_pairs(
    paths: np.ndarray, pairs: np.ndarray, budget: DistanceBudget
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs down to the leaves and yield the indices of paths within the maximum distance.

    A node is a range of the sorted ``paths``. Each column of ``pairs`` holds the start and end of two nodes
    and the Hamming distance between their prefixes.
    """

    @cache
    def get_cumulative_bit_counts(depth: int) -> np.ndarray:
        return lengths_to_offsets(
            (paths >> np.uint64(BITS - 1 - depth) & np.uint64(1)).astype(bool)
        )

    stack = [(0, pairs)]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        within_distance = (
            np.bitwise_count(paths[left] ^ paths[right]) <= budget.distance
        )
        yield left[within_distance], right[within_distance]
        if is_leaf_pair.all():
            continue

        left, left_end, right, right_end, distances = pairs[:, ~is_leaf_pair]
        bit_counts = get_cumulative_bit_counts(depth)
        left_split = left_end - bit_counts[left_end] + bit_counts[left]
        right_split = right_end - bit_counts[right_end] + bit_counts[right]
        children = np.hstack(
            [
                [left, left_split, right, right_split, distances],
                [left_split, left_end, right_split, right_end, distances],
                [left, left_split, right_split, right_end, distances + 1],
                np.stack([left_split, left_end, right, right_split, distances + 1])[
                    :, left != right
                ],
            ]
        )
        keep_mask = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[4] <= budget.at(depth + 1))
        )
        children = children[:, keep_mask]
        for start in range(0, children.shape[1], _MAX_PENDING_PAIRS):
            stack.append((depth + 1, children[:, start : start + _MAX_PENDING_PAIRS]))
