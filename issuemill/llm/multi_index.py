"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of centroids identifies
the vector's cell. A query probes cells in order of its summed distance to the two centroids until
it has enough candidates, which are then reranked by exact cosine similarity.

Cells are concatenated and partitioned into equal-sized blocks to avoid skew: small cells share a
task, while a very large cell is split across many tasks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from issuemill.llm import arrays
from issuemill.operators.keyed import broadcast_if_small, lookup_join, top_per_key
from issuemill.operators.sampling import sample_rows
from issuemill.sources.scratch import materialize

Codebooks = tuple[np.ndarray, np.ndarray]

# Limits the cell size table, which is serialised with each task, to about a million values.
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 20
_POINTS_PER_CHUNK = 4096
_HIT_SCHEMA = "query_id long, vec_id long, cell long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an index.

    Codebooks are fitted on at most ``sample_rows`` vectors and sized for about ``cell_rows`` entries
    per cell. Exact ``neighbours`` are computed by brute force for ``trial_queries`` of the sampled
    vectors, to calibrate how many entries a search must scan to reach the target ``recall``. Each task
    ranks about ``block_rows`` entries for at most about as many queries. With ``exact``, a search
    scans every entry instead and returns the exact neighbours at brute-force cost.
    """

    neighbours: int = 5
    recall: float = 0.97
    sample_rows: int = 50_000
    trial_queries: int = 256
    cell_rows: int = 32
    block_rows: int = 4096
    seed: int = 42
    exact: bool = False


@dataclass(frozen=True)
class MultiIndex:
    """Indexed ``entries`` (``vec_id``, ``vector``, ``cell``) with their codebooks and cell start offsets.

    ``visits`` is the target number of entries to scan per query.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_offsets: np.ndarray
    visits: int
    settings: IndexSettings

    @property
    def dimension(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> MultiIndex:
    """Build an index from the ``vec_id`` and ``embedding`` of all valid rows; other columns are ignored.

    A row is dropped if its id or vector is null, or if its vector is zero, contains a null or
    non-finite value, or does not have the most common dimension. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Searching an empty index returns no results.
    """
    vectors = materialize(_get_valid_vectors(embeddings))
    dimension_counts = vectors.groupBy(size("vector").alias("dimension")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (0, 0)
    vectors = vectors.filter(size("vector") == dimension)
    if not num_vectors:
        empty_codebook = np.zeros((1, 0))
        return MultiIndex(
            vectors.withColumn("cell", lit(0)),
            (empty_codebook, empty_codebook),
            np.zeros(2, np.int64),
            0,
            settings,
        )

    sample = sample_rows(
        vectors, settings.sample_rows, "vec_id", settings.seed
    ).toArrow()
    num_centroids = min(
        math.ceil(math.sqrt(num_vectors / settings.cell_rows)),
        _MAX_CENTROIDS,
        len(sample),
    )
    codebooks = tuple(
        _fit_kmeans(half, num_centroids)
        for half in _normalize_and_split(_to_matrix(sample["vector"]))
    )
    entries = materialize(vectors.withColumn("cell", _assign_cell(codebooks)))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    trial_queries = sample[: settings.trial_queries]
    visits = (
        num_vectors
        if settings.exact
        else _estimate_visits_for_recall(
            entries, trial_queries, codebooks, cell_sizes, settings
        )
    )
    return MultiIndex(
        entries, codebooks, arrays.lengths_to_offsets(cell_sizes), visits, settings
    )


def search(index: MultiIndex, queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for each query's approximate nearest neighbours.

    Queries have the same schema as the indexed embeddings, and invalid ones are dropped. The entry
    with the query's own id is excluded. Ties are broken by ascending ``vec_id``.
    """
    settings = index.settings
    generate_probes = partial(
        _generate_probes,
        index.codebooks,
        index.cell_offsets,
        index.visits,
        settings.block_rows,
    )
    queries = _get_valid_vectors(queries).filter(size("vector") == index.dimension)
    probes = materialize(
        queries.mapInArrow(
            generate_probes,
            "vec_id long, vector array<double>, block long, cells array<long>",
        )
    )

    # Salt hot blocks to avoid skew: replicate each one and split its queries across the replicas.
    replica_counts = broadcast_if_small(
        probes.groupBy("block").agg(
            ceil(count("*") / settings.block_rows).alias("copies")
        )
    )
    probes = lookup_join(probes, replica_counts, "block").withColumn(
        "copy", pmod(xxhash64("vec_id"), col("copies"))
    )
    entries = index.entries.withColumn(
        "block", _assign_block(index.cell_offsets, settings.block_rows)
    )
    entries = lookup_join(entries, replica_counts, "block", "inner").withColumn(
        "copy", explode(expr("sequence(0, copies - 1)"))
    )
    cogrouped = entries.groupBy("block", "copy").cogroup(
        probes.groupBy("block", "copy")
    )
    hits = cogrouped.applyInArrow(
        lambda block_entries, block_probes: _rerank(
            block_entries, block_probes, settings.neighbours
        ),
        _HIT_SCHEMA,
    )
    return _top_k_per_query(hits, settings.neighbours).select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def nearest_cells(
    row_distances: np.ndarray, column_distances: np.ndarray
) -> Iterator[int]:
    """Yield all cells by ascending summed distance to their two centroids, using the multi-sequence algorithm."""
    rows, columns = (
        np.argsort(distances, kind="stable").tolist()
        for distances in (row_distances, column_distances)
    )
    row_distances, column_distances = (
        row_distances[rows].tolist(),
        column_distances[columns].tolist(),
    )
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # The range check also rejects nulls and NaNs: a null component makes the sum null, and Spark orders NaN above infinity.
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    vectors = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: arrays.ArrowColumn) -> np.ndarray:
    return arrays.unpack_lists(vectors)[0].reshape(len(vectors), -1)


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2, axis=1
    )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = arrays.chunk_slices(len(points), _POINTS_PER_CHUNK)
    return np.concatenate(
        [
            _centroid_distances(points[chunk], centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit k-means with Lloyd's algorithm, initialised from the first points. ``points`` must be in random order."""
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        cluster_ids, order, offsets = arrays.group_by_key(
            _assign_centroids(points, centroids)
        )
        centroids[cluster_ids] = (
            np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
    return centroids


def _assign_cell(codebooks: Codebooks) -> Column:
    @arrow_udf("long")
    def compute_cell_ids(vectors: pa.Array) -> pa.Array:
        row, column = map(
            _assign_centroids, _normalize_and_split(_to_matrix(vectors)), codebooks
        )
        return pa.array(row * len(codebooks[1]) + column)

    return compute_cell_ids("vector")


def _assign_block(offsets: np.ndarray, block_rows: int) -> Column:
    """Assign each entry to a block by hashing its id to a position within its cell's offset range."""

    @arrow_udf("long")
    def compute_block_ids(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        start = offsets[cells.to_numpy()]
        end = offsets[cells.to_numpy() + 1]
        return pa.array((start + hashes.to_numpy() % (end - start)) // block_rows)

    return compute_block_ids("cell", xxhash64("vec_id"))


def _estimate_visits_for_recall(
    entries: DataFrame,
    trial_queries: pa.Table,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    settings: IndexSettings,
) -> int:
    """Estimate how many entries to scan to reach the target recall, using the trial queries' exact neighbours."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rank_candidates(
                pa.table(batch),
                trial_queries,
                [slice(None)] * len(trial_queries),
                settings.neighbours,
            ).to_batches()

    ground_truth = (
        _top_k_per_query(
            entries.mapInArrow(search_brute_force, _HIT_SCHEMA), settings.neighbours
        )
        .select("query_id", "cell")
        .toArrow()
    )
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    scan_depths = [0]
    distances = map(
        _centroid_distances,
        _normalize_and_split(_to_matrix(trial_queries["vector"])),
        codebooks,
    )
    for query_id, row_distances, column_distances in zip(
        trial_queries["vec_id"].to_pylist(), *distances
    ):
        cell_distances = np.add.outer(row_distances, column_distances).ravel()
        scan_depths += [
            cell_sizes[cell_distances <= cell_distances[cell]].sum()
            for cell in cells[query_ids == query_id]
        ]
    return max(
        int(np.quantile(scan_depths, settings.recall, method="higher")),
        settings.neighbours + 1,
    )


def _generate_probes(
    codebooks: Codebooks,
    offsets: np.ndarray,
    visits: int,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed block, listing the cells to scan in that block."""
    cell_sizes = np.diff(offsets).tolist()
    for batch in batches:
        for row, distances in enumerate(
            zip(
                *map(
                    _centroid_distances,
                    _normalize_and_split(_to_matrix(batch["vector"])),
                    codebooks,
                )
            )
        ):
            cells, remaining = [], visits
            for cell in filter(cell_sizes.__getitem__, nearest_cells(*distances)):
                cells.append(cell)
                if (remaining := remaining - cell_sizes[cell]) <= 0:
                    break
            first_block = offsets[cells] // block_rows
            last_block = (offsets[1:][cells] - 1) // block_rows
            blocks, order, bounds = arrays.group_by_key(
                arrays.concat_ranges(first_block, last_block - first_block + 1)
            )
            cells_by_block = arrays.pack_lists(
                np.repeat(cells, last_block - first_block + 1)[order], bounds
            )
            query = batch.take([row] * len(blocks))
            yield query.append_column("block", pa.array(blocks)).append_column(
                "cells", cells_by_block
            )


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    entries = entries.sort_by("cell")
    cells, offsets = arrays.unpack_lists(probes["cells"])
    starts, ends = (
        np.searchsorted(entries["cell"].to_numpy(), cells, side)
        for side in ("left", "right")
    )
    candidates = (
        arrays.concat_ranges(starts[span], ends[span] - starts[span])
        for span in map(slice, offsets, offsets[1:])
    )
    return _rank_candidates(entries, probes, candidates, k)


def _rank_candidates(
    entries: pa.Table,
    queries: pa.Table,
    candidates: Iterator[np.ndarray | slice],
    k: int,
) -> pa.Table:
    """Return the top ``k`` candidates for each query by cosine similarity.

    Uses ``einsum`` because, unlike BLAS, it gives identical vectors identical scores.
    """
    ids = entries["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(entries) and len(queries):
        vectors = _to_matrix(entries["vector"])
        row_indices = np.arange(len(entries))
        norms = np.linalg.norm(vectors, axis=1)
        for query_id, query, rows in zip(
            query_ids, _to_matrix(queries["vector"]), candidates
        ):
            scores = np.einsum("ij,j->i", vectors[rows], query) / (
                norms[rows] * math.hypot(*query)
            )
            is_not_self = ids[rows] != query_id
            rows = row_indices[rows][is_not_self]
            scores = scores[is_not_self]
            if len(rows) > k:
                is_top_k = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[is_top_k], scores[is_top_k]
            top_indices = np.lexsort((ids[rows], -scores))[:k]
            hits.append(
                (
                    np.full(len(top_indices), query_id),
                    rows[top_indices],
                    scores[top_indices],
                )
            )
    hit_query_ids, rows, scores = map(np.concatenate, zip(*hits))
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": ids[rows],
            "cell": entries["cell"].take(rows),
            "score": scores,
        }
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_per_key(hits, "query_id", [desc("score"), "vec_id"], k)
