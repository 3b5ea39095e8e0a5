"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from issuemill.operators.keyed import lookup_join
from issuemill.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, task_edges: int = 250_000) -> DataFrame:
    """Given (``node``, ``root``) edges, map each non-root node to its component's smallest node (``root``).

    Each iteration contracts bounded buckets of edges within tasks, links a node's parents to the
    smallest one, and applies pointer jumping. A high-degree node's edges are never collected in one
    task: they only go through a min aggregation and joins whose skew adaptive execution can split.
    """
    edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while True:
        bucket = pmod(xxhash64("node", "root"), lit(edges.count() // task_edges + 1))
        edges = materialize(
            edges.groupBy(bucket.alias("share")).applyInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        child = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
        linked = lookup_join(edges, parents, "node").select(
            child.alias("child"), col("parent").alias("node")
        )
        compressed = lookup_join(linked, parents, "node").select(
            "child", coalesce("parent", "node")
        )
        edges = materialize(compressed.toDF("node", "root").distinct())


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a star forest with the same components, where each edge points to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return nodes[nodes != roots], roots[nodes != roots]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and return updated ``roots``, which maps each node index to its set's minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(edges: pa.Table) -> pa.Table:
    return pa.table(
        list(stars(edges["node"].to_numpy(), edges["root"].to_numpy())),
        ["node", "root"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).count() == 0
