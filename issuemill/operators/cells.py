"""Cluster normalized issue embeddings into cells to build a similarity search index."""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, count, lit

from issuemill.domain import DEFAULT_SEED
from issuemill.functions.arrays import to_matrix
from issuemill.functions.hashing import draw, to_unit_interval
from issuemill.functions.vectors import (
    aggregate_elementwise,
    is_usable,
    squared_distance,
    l2_normalize,
)
from issuemill.operators.keyed import repartition_deterministically
from issuemill.sources.scratch import materialize, materialize_with_count
from issuemill.sources.vector_index import VectorIndex

log = logging.getLogger(__name__)

INDEX_CELLS = 32

# Iteration limit for k-means, which normally converges much sooner.
_MAX_PASSES = 200

# Sample size per cell and iteration limit for cells that are only used to speed up search.
_SAMPLED_PER_CELL, _SAMPLED_PASSES = 64, 5

# Number of vector-to-centroid distances held in memory at a time.
_BATCH_PAIRS = 1 << 21


def normalize_embeddings(issues: DataFrame) -> DataFrame:
    """Filter to issues with a usable embedding and add the L2-normalized embedding as ``vector``."""
    return issues.filter(is_usable("embedding")).withColumn(
        "vector", l2_normalize("embedding")
    )


def fit_and_assign_cells(
    vectors: DataFrame,
    training_df: DataFrame,
    cells: int,
    seed: int = DEFAULT_SEED,
    max_iter: int | None = None,
) -> DataFrame:
    """Fit k-means on the ``vector`` column of ``training_df`` and add the nearest ``cell`` to ``vectors``.

    Training vectors are deduplicated and weighted by their count. Unless ``max_iter`` is given,
    k-means runs until it converges, up to ``_MAX_PASSES`` iterations.
    """
    distinct_vectors, num_distinct = materialize_with_count(
        training_df.groupBy("vector").agg(count("*").alias("copies"))
    )
    if num_distinct < 2:
        # MLlib requires at least two distinct points.
        return vectors.withColumn("cell", lit(0))
    features = array_to_vector("vector")
    points = materialize(
        repartition_deterministically(
            distinct_vectors, ["vector"], num_distinct
        ).withColumn("features", features)
    )
    # The block solver fails if initialization finds fewer than k centroids, which can happen with near-duplicates.
    kmeans = KMeans(
        k=cells, seed=seed, weightCol="copies", predictionCol="cell", solver="row"
    )
    model = kmeans.setMaxIter(max_iter or _MAX_PASSES).fit(points)
    if max_iter is None and model.summary.numIter >= _MAX_PASSES:
        log.warning(
            "The cells may not have settled: k-means was stopped after %d passes",
            _MAX_PASSES,
        )
    return model.transform(vectors.withColumn("features", features)).drop("features")


def index_vectors(
    issues: DataFrame, cells: int | None = INDEX_CELLS, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the cell centroids, and each issue's unit vector, cell and squared distance to its centroid.

    If ``cells`` is a number, k-means runs to convergence. If it is None, about sqrt(n) cells are fitted on
    a sample, which balances the cost of selecting cells against the cost of scoring their members.
    """
    vectors, num_vectors = materialize_with_count(
        normalize_embeddings(issues).select(col("id").alias("issue_id"), "vector")
    )
    if cells is None:
        cells = math.isqrt(num_vectors) + 1
        sample = vectors.filter(
            to_unit_interval(draw(seed, "cells", "issue_id"))
            < _SAMPLED_PER_CELL / cells
        )
        assignments = fit_and_assign_cells(
            vectors, sample, cells, seed, _SAMPLED_PASSES
        )
    else:
        assignments = fit_and_assign_cells(vectors, vectors, cells, seed)
    centroids = materialize(
        assignments.groupBy("cell").agg(
            aggregate_elementwise(avg, "vector").alias("centre"),
            count("*").alias("members"),
        )
    )
    # Safe to broadcast: at most ``cells`` rows.
    with_centroids = assignments.join(broadcast(centroids), "cell")
    distance = squared_distance("vector", "centre").alias("squared_distance")
    return centroids, materialize(
        with_centroids.select("issue_id", "cell", distance, "vector")
    )


def assign_nearest_cells(issues: DataFrame, index: VectorIndex) -> DataFrame:
    """Assign each issue to the nearest cell of a non-empty index, using the assignment schema of ``index_vectors``."""
    cells, centroids = index.cells, index.centres

    @arrow_udf("struct<cell: int, squared_distance: double>")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        offsets = (centroids**2).sum(axis=1) / 2
        chunks = np.array_split(
            points, len(points) * len(centroids) // _BATCH_PAIRS + 1
        )
        # Unlike matmul, einsum gives a vector the same floating-point results regardless of batch shape.
        nearest = np.concatenate(
            [
                (offsets - np.einsum("pd,cd->pc", chunk, centroids)).argmin(axis=1)
                for chunk in chunks
            ]
        )
        distances = ((points - centroids[nearest]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [cells[nearest], distances], ["cell", "squared_distance"]
        )

    assignments = normalize_embeddings(issues).select(
        col("id").alias("issue_id"), assign_cell("vector").alias("place"), "vector"
    )
    return assignments.select("issue_id", "place.*", "vector")
