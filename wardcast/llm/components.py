"""Distributed connected components by iterative contraction, for graphs too large for one machine."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from wardcast.llm import skew
from wardcast.runtime import materialise, distribute_library, create_small_df

EDGE_SCHEMA = "a long, b long"
EDGES_PER_BLOCK = 1_000_000

_COMPONENT_SCHEMA = "node long, component struct<level: int, name: long>"


class UnionFind:
    """Vectorised union-find over ``range(size)``; ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, nodes: np.ndarray) -> dict[str, np.ndarray]:
        """Return an edge from each non-root node to its root, preserving connectivity."""
        is_non_root = nodes != nodes[self.roots]
        return {"a": nodes[is_non_root], "b": nodes[self.roots[is_non_root]]}


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` in an ``EDGE_SCHEMA`` DataFrame with its connected ``component``.

    Each iteration merges every node into the minimum of itself and its neighbours. Merged nodes are relabelled
    with a bijective hash, which randomises their order for the next iteration so that even long chains shrink
    geometrically (Bögeholz et al. 2020, "In-database connected component analysis").
    """
    labels_by_level = []
    while n_edges := (edges := materialise(edges)).count():
        edges = materialise(
            _reduce_edges_to_stars(
                edges.coalesce(math.ceil(n_edges / edges_per_block)), edges_per_block
            )
        )
        symmetric_edges = edges.select(
            inline(
                array(struct("a", "b"), struct(edges.b.alias("a"), edges.a.alias("b")))
            )
        )
        label = xxhash64(F.min(least("a", "b"))).alias("name")
        labelled_edges = materialise(
            skew.with_group_aggregates(symmetric_edges, ["a"], ["b"], label)
        )
        labels_by_level.append(
            labelled_edges.select(labelled_edges.a.alias("node"), "name").distinct()
        )
        contracted_edges = labelled_edges.groupBy(
            least("a", "b"), greatest("a", "b")
        ).agg(F.min("name").alias("a"), F.max("name").alias("b"))
        edges = contracted_edges.select("a", "b").filter("a != b").distinct()

    components = None
    for level, labels in reversed(list(enumerate(labels_by_level))):
        component = struct(lit(level).alias("level"), "name")
        if components is not None:
            labels = skew.salted_left_join(
                labels,
                materialise(components).withColumnRenamed("node", "name"),
                ["name"],
                ["node"],
            )
            component = coalesce("component", component)
        components = labels.select("node", component.alias("component"))
    return (
        create_small_df(edges.sparkSession, [], _COMPONENT_SCHEMA)
        if components is None
        else components
    )


def _reduce_edges_to_stars(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Replace each block of edges with star graphs, which have fewer edges and contract in one iteration."""

    def build_star_edges(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in "ab" for batch in block]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.join(*np.split(node_indices, 2))
        return pa.record_batch(union_find.links(nodes))

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), edges_per_block):
                block.append(batch.slice(start, edges_per_block))
                if sum(map(len, block)) >= edges_per_block:
                    yield build_star_edges(block)
                    block = []
        if block:
            yield build_star_edges(block)

    distribute_library(edges.sparkSession)
    return edges.mapInArrow(reduce_partition, EDGE_SCHEMA)
