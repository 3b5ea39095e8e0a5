"""Top-k similarity search over a saved index of issue vectors, with no model fitting.

Approximate search probes only the cells nearest to each query. Exact search also probes every cell
that, by the triangle inequality, could contain an issue scoring as high as the query's k-th match.
Cells are selected from the index entries, and if few are needed, only those are read.

Query-cell pairs are never expanded into rows. Queries are packed into blocks and cells into item
partitions, each written once to shared storage. A task scores its blocks against one item partition
at a time and maintains a single top-k list per query, so the number of shuffled matches does not
grow with the number of item partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType

from issuemill.domain import DEFAULT_SEED
from issuemill.functions.arrays import to_matrix
from issuemill.operators.keyed import broadcast_if_small, lookup_join, top_per_key
from issuemill.operators.sampling import sample_rows
from issuemill.operators.tiles import (
    BATCH_CELLS,
    MATCH_SCHEMA,
    SCORE_DECIMALS,
    TileSize,
    top_k_columns,
    best_matches,
    top_k_pairs,
    cogroup_by_tile,
    build_match_table,
)
from issuemill.sources.scratch import materialize, materialize_with_metrics
from issuemill.sources.vector_index import VectorIndex

# Tie tolerance: scores this close may round to the same value.
_TIE = 2 * 10.0**-SCORE_DECIMALS
# Floating-point tolerance: cosines from matrix products of different shapes differ by far less than this.
_COSINE_ERROR = 1e-9
_LEAST_TASK_ROWS = 2048
_TASKS_PER_CORE = 2
_STEP_SCORES = 1 << 18
# A task prunes to the top k and raises its score thresholds once it buffers this multiple of k matches per query.
_HELD_LISTS = 2
# A centroid with a smaller norm carries no information about the directions of its members.
_LEAST_CENTRE_LENGTH = 1e-3
# A pass that probes more than this fraction of cells loads them all, so later passes need not reshuffle to add a few.
_MOST_CELLS = 0.5

# Matches as parallel arrays: query index within its block, item id and score.
_MatchArrays = tuple[np.ndarray, np.ndarray, np.ndarray]
_NO_LISTS: _MatchArrays = np.empty(0, int), np.empty(0, int), np.empty(0)


@dataclass(frozen=True)
class SearchSettings:
    """Settings that control how many cells the first pass probes.

    Exact search starts with ``first_cells`` cells. Approximate search probes enough cells to reach the
    target ``recall`` on a random sample of ``checked_queries`` queries. ``tile`` sets the size of a
    query block and of an item partition, which spans many cells.
    """

    first_cells: int = 4
    recall: float = 0.96
    checked_queries: int = 1000
    tile: TileSize = TileSize(queries=32_768, items=131_072)
    seed: int = DEFAULT_SEED


class CellSearch:
    """Search an index for each query's top ``size`` issues among the eligible items.

    ``eligible_items`` has an ``item_id`` and the join ``keys``, which must match the query's. Query-item
    pairs in ``barred`` are excluded from the results. If given, ``most_barred`` must be an upper bound on
    the exclusions per query; it allows surplus duplicate vectors to be dropped before scoring.
    """

    def __init__(
        self,
        index: VectorIndex,
        eligible_items: DataFrame,
        keys: Sequence[str],
        barred: DataFrame,
        size: int,
        search: SearchSettings = SearchSettings(),
        most_barred: int | None = None,
    ):
        self._index = index
        self._keys = keys
        self._size = size
        self._search = search
        self._most_barred = most_barred
        self._stock = materialize(
            eligible_items.join(
                index.entries().withColumnRenamed("issue_id", "item_id"), "item_id"
            )
        )
        self._barred = lookup_join(
            barred, self._stock.drop("squared_distance"), "item_id", "inner"
        )
        cell_aggregates = count("*").alias("members"), F.max("squared_distance").alias(
            "farthest"
        )
        # Each cell occupies a contiguous range of positions, and item partitions are fixed-size ranges of them.
        start_offset = F.sum("members").over(
            Window.partitionBy(*keys).orderBy("cell")
        ) - col("members")
        cell_stats = (
            self._stock.groupBy(*keys, "cell")
            .agg(*cell_aggregates)
            .withColumns({"item_id": col("cell"), "start": start_offset})
        )
        self._cones, self._stocked = materialize_with_metrics(
            cell_stats, total=zeroifnull(F.sum("members"))
        )
        self._opened: tuple[set[int], DataFrame] | None = None

    def best(self, queries: DataFrame, exact: bool) -> DataFrame:
        """Return the top matches as ``query_id``, ``position``, ``item_id`` and ``match_score``, or (1 + cosine) / 2.

        ``queries`` has an id, the join keys, a unit ``vector`` and ``load``, an upper bound on the query's
        number of excluded items. It is read multiple times. Ties are broken by lowest item id.
        """
        matches = self._exactly(queries) if exact else self._approximately(queries)
        match_score = greatest(F.least("score", lit(1.0)), lit(0.0)).alias(
            "match_score"
        )
        return best_matches(matches, self._size).select(
            "query_id", "position", "item_id", match_score
        )

    def _exactly(self, queries: DataFrame) -> DataFrame:
        return self._score_pass(queries, len(self._index.cells), self._floors(queries))

    def _approximately(self, queries: DataFrame) -> DataFrame:
        return self._score_pass(queries, self._cells_for_recall(queries))

    def _floors(self, queries: DataFrame) -> DataFrame:
        """Return each query's k-th best first-pass score, if any, as ``floor``: a lower bound on its final scores."""
        initial_matches = best_matches(
            self._score_pass(queries, self._search.first_cells), self._size
        )
        floors = initial_matches.filter(col("position") == self._size).select(
            "query_id", col("score").alias("floor")
        )
        return materialize(
            queries.select("query_id", *self._keys).join(floors, "query_id")
        )

    def _cells_for_recall(self, queries: DataFrame) -> int:
        """Estimate how many cells to probe for the target recall by running exact search on a query sample."""
        sample = materialize(
            sample_rows(
                queries, self._search.checked_queries, "query_id", self._search.seed
            )
        )
        exact_matches = materialize(
            best_matches(self._exactly(sample), self._size).join(sample, "query_id")
        )
        # At most ``size`` rows per sampled query are broadcast, and one is collected to the driver.
        matched_items = self._stock.join(
            broadcast(exact_matches), ["item_id", *self._keys]
        )
        cells_per_query = matched_items.groupBy("query_id", *self._keys, "vector").agg(
            collect_list("cell").alias("found")
        )
        eligible_cells = self._cones.groupBy(*self._keys).agg(
            sort_array(collect_list("cell")).alias("stocked")
        )
        ground_truth = (
            cells_per_query.join(eligible_cells, list(self._keys))
            .select("vector", "found", "stocked")
            .toArrow()
        )
        axes = _normalize_centroids(self._index.centres)[0]
        ranks = []
        for row in zip(*ground_truth.columns):
            vector, matched_cells, cells = (field.values.to_numpy() for field in row)
            cosines = axes[np.searchsorted(self._index.cells, cells)] @ vector
            ranks += [
                (cosines >= cosine).sum()
                for cosine in cosines[np.searchsorted(cells, matched_cells)]
            ]
        return int(np.quantile(ranks or [1], self._search.recall, method="higher"))

    def _score_pass(
        self, queries: DataFrame, nearest: int, floors: DataFrame | None = None
    ) -> DataFrame:
        """Return per-task top matches from each query's ``nearest`` cells, applying any score thresholds in ``floors``."""
        index = self._index
        keys = list(self._keys)
        tile = self._search.tile
        queries, num_queries = (
            queries.select("query_id", *keys, "vector", "load"),
            queries.count(),
        )
        # Cogroup the thresholds along with the exclusions; a join would shuffle all vectors again.
        constraints = self._barred.withColumn("floor", lit(None).cast("double"))
        if floors is not None:
            constraints = constraints.unionByName(floors, allowMissingColumns=True)
        # Use smaller blocks when there are few queries so that every core gets a task.
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        block_size = min(
            tile.queries, max(num_queries // num_cores + 1, _LEAST_TASK_ROWS)
        )

        # For cell selection, each tile must contain all cells.
        tiles = cogroup_by_tile(
            queries,
            self._cones,
            keys,
            TileSize(block_size, len(index.cells) + 1),
            constraints,
        )
        schema = (
            queries.select(keys).schema.add("block", "binary").add("barred", "binary")
        )
        pack = partial(
            _pack_query_block, index.cells, index.centres, self._size, nearest, keys
        )
        blocks = tiles.applyInArrow(pack, schema.add("cells", ArrayType(IntegerType())))
        num_partitions = num_queries // max(block_size, _LEAST_TASK_ROWS) + 1
        blocks = materialize(
            blocks.repartition(num_partitions).withColumn(
                "block_no", monotonically_increasing_id()
            )
        )
        probed_cells = (
            blocks.select(explode("cells").alias("cell"))
            .agg(collect_set("cell"))
            .first()[0]
        )

        # Each task emits its own top-k lists for a block, so spread a block across tasks only to avoid idle cores.
        item_partitions = self._parts(set(probed_cells)).coalesce(
            -(-_TASKS_PER_CORE * num_cores // num_partitions)
        )
        pairs = item_partitions.join(
            blocks.drop("cells").hint("shuffle_replicate_nl"), keys
        )
        search = partial(_search_partitions, index.cells, index.centres, self._size)
        return pairs.select("block_no", "block", "barred", "items").mapInArrow(
            search, MATCH_SCHEMA
        )

    def _parts(self, cells: set[int]) -> DataFrame:
        """Return item partitions (keys and packed ``items``) covering at least ``cells``, cached across passes."""
        if self._opened is None or not cells <= self._opened[0]:
            if len(cells) > _MOST_CELLS * len(self._index.cells):
                cells = set(self._index.cells.tolist())
            keys = list(self._keys)
            cell_keys = [*self._keys, "cell"]
            partition_size = self._search.tile.items
            vectors = self._index.vectors(sorted(cells)).select(
                col("issue_id").alias("item_id"), "vector"
            )
            items = self._stock.select("item_id", *cell_keys, "squared_distance").join(
                vectors, "item_id"
            )
            if self._most_barred is not None:
                items = top_per_key(
                    items,
                    [*cell_keys, "vector"],
                    ["item_id"],
                    self._size + self._most_barred,
                )
            position = col("start") + pmod(xxhash64("item_id"), col("members"))
            assigned = lookup_join(
                items,
                broadcast_if_small(self._cones.select(*cell_keys, "start", "members")),
                cell_keys,
                "inner",
            )
            item_partition_id = floor(position / partition_size).alias("part")
            assigned = assigned.select(
                *cell_keys, "item_id", "squared_distance", "vector", item_partition_id
            )
            num_partitions = (
                self._stocked["total"] // max(partition_size, _LEAST_TASK_ROWS) + 1
            )
            shuffle_partition_id = pmod(
                F.hash(*keys) + col("part"), lit(num_partitions)
            ).cast("int")
            grouped = (
                assigned.withColumn("home", shuffle_partition_id)
                .repartitionById(num_partitions, "home")
                .groupBy("home", *keys, "part")
            )
            schema = assigned.select(keys).schema.add("items", "binary")
            self._opened = cells, materialize(
                grouped.applyInArrow(
                    lambda rows: _pack_item_partition(keys, rows), schema
                )
            )
        return self._opened[1]


def _normalize_centroids(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized centroids and their L2 norms, which are clamped to a minimum."""
    lengths = np.maximum(np.linalg.norm(centres, axis=1), _LEAST_CENTRE_LENGTH)
    return centres / lengths[:, None], lengths


def _compute_probe_mask(
    cosines: np.ndarray,
    cutoffs: np.ndarray,
    floors: np.ndarray,
    lengths: np.ndarray,
    squared_radii: np.ndarray,
) -> np.ndarray:
    """Return a query-by-cell mask of the cells that pass the probe cutoff and could meet the score threshold.

    A cell's issues lie in a cone around its centroid, bounded by its farthest member. Issues that meet a
    threshold lie in a cone around the query. The cones intersect if the angle between their axes, given
    by ``cosines``, is at most the sum of their half-angles.
    """
    cos_cell = np.where(
        lengths > _LEAST_CENTRE_LENGTH,
        (1 + lengths**2 - squared_radii) / (2 * lengths),
        -1,
    ).clip(-1, 1)
    cos_query = (2 * (floors[:, None] - _TIE) - 1).clip(-1, 1)
    cos_angle_sum = cos_query * cos_cell - np.sqrt(1 - cos_query**2) * np.sqrt(
        1 - cos_cell**2
    )
    return (cosines >= cutoffs[:, None]) & (
        (cos_query <= -cos_cell) | (cosines >= cos_angle_sum - _COSINE_ERROR)
    )


def _pack_query_block(
    cells: np.ndarray,
    centres: np.ndarray,
    size: int,
    nearest: int,
    keys: list[str],
    queries: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    """Pack queries into one row along with the cells to probe. ``reach`` is each query's cosine cutoff for probing."""
    cell_stats = rows.filter(rows["query_id"].is_null())
    barred = rows.select(["query_id", "item_id"]).drop_null()
    thresholds = rows.select(["query_id", "floor"]).drop_null()
    floors = thresholds["floor"].take(
        pc.index_in(queries["query_id"], thresholds["query_id"])
    )
    queries = queries.append_column("floor", floors.fill_null(-1.0))
    axes, lengths = _normalize_centroids(
        centres[np.searchsorted(cells, cell_stats["cell"].to_numpy())]
    )
    cutoffs = np.full(len(queries), -np.inf)
    is_probed = np.zeros(len(cell_stats), bool)
    squared_radii = cell_stats["farthest"].to_numpy()
    batch_size = BATCH_CELLS // (len(cell_stats) + 1) + 1
    for offset in range(0, len(queries), batch_size):
        batch = queries.slice(offset, batch_size)
        batch_cutoffs = cutoffs[offset : offset + batch_size]
        cosines = to_matrix(batch["vector"]) @ axes.T
        if nearest < len(cell_stats):
            # Probe enough cells to return ``size`` issues even if they contain all of the query's excluded items.
            min_items = batch["load"].to_numpy() + size
            batch_cutoffs[:] = (
                _compute_probe_cutoffs(
                    cosines, cell_stats["members"].to_numpy(), min_items, nearest
                )
                - _COSINE_ERROR
            )
        if not is_probed.all():
            is_probed |= _compute_probe_mask(
                cosines,
                batch_cutoffs,
                batch["floor"].to_numpy(),
                lengths,
                squared_radii,
            ).any(axis=0)
    block = queries.select(["query_id", "vector", "floor"]).append_column(
        "reach", pa.array(cutoffs)
    )
    probed_cells = pa.array(
        [cell_stats["cell"].to_numpy()[is_probed]], pa.list_(pa.int32())
    )
    return _build_keyed_row(
        queries.select(keys),
        block=_packed(block),
        barred=_packed(barred),
        cells=probed_cells,
    )


def _compute_probe_cutoffs(
    cosines: np.ndarray, cell_sizes: np.ndarray, min_items: np.ndarray, nearest: int
) -> np.ndarray:
    """Return each query's cosine to its last probed cell, probing ``nearest`` cells or more to cover ``min_items``."""
    kth = max(nearest, 1) - 1
    nearest_cells = np.argpartition(-cosines, kth, axis=1)[:, : kth + 1]
    last_cells = nearest_cells[:, kth].copy()
    needs_more = cell_sizes[nearest_cells].sum(axis=1) < min_items
    order = np.argsort(-cosines[needs_more], axis=1)
    cutoff_ranks = (
        (cell_sizes[order].cumsum(axis=1) < min_items[needs_more, None])
        .sum(axis=1)
        .clip(max=len(cell_sizes) - 1)
    )
    last_cells[needs_more] = order[np.arange(len(order)), cutoff_ranks]
    return cosines[np.arange(len(cosines)), last_cells]


def _pack_item_partition(keys: list[str], items: pa.Table) -> pa.Table:
    sorted_items = items.select(["cell", "item_id", "squared_distance", "vector"])
    sorted_items = sorted_items.sort_by(
        [("cell", "ascending"), ("item_id", "ascending")]
    )
    return _build_keyed_row(items.select(keys), items=_packed(sorted_items))


def _search_partitions(
    cells: np.ndarray, centres: np.ndarray, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids, top_matches = {}, {}
    for batch in batches:
        for block_no, *tile in zip(batch["block_no"].to_pylist(), *batch.columns[1:]):
            queries, barred, items = (
                pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in tile
            )
            query_ids[block_no] = queries["query_id"].to_numpy().copy()
            top_matches[block_no] = _search_partition(
                cells,
                centres,
                size,
                queries,
                barred,
                items,
                top_matches.get(block_no, _NO_LISTS),
            )
    for block_no, (query_indices, *matches) in top_matches.items():
        yield from build_match_table(
            query_ids[block_no][query_indices], *matches
        ).to_batches()


def _search_partition(
    cells: np.ndarray,
    centres: np.ndarray,
    size: int,
    queries: pa.Table,
    barred: pa.Table,
    items: pa.Table,
    prior_matches: _MatchArrays,
) -> _MatchArrays:
    """Score ``items`` cell by cell, merge with ``prior_matches`` and return each query's top ``size`` matches."""
    # Prepend a 1 to the unit vectors on both sides so that half their dot product is (1 + cosine) / 2.
    query_matrix, item_matrix = (
        np.insert(to_matrix(table["vector"]), 0, 1.0, axis=1)
        for table in (queries, items)
    )
    item_matrix /= 2
    cutoffs = queries["reach"].to_numpy()
    floors = queries["floor"].to_numpy().copy()
    item_ids, (excluded_rows, excluded_columns) = items[
        "item_id"
    ].to_numpy(), _locate_excluded_pairs(queries, barred, items)
    partition_cells, starts, cell_sizes = np.unique(
        items["cell"].to_numpy(), return_index=True, return_counts=True
    )
    axes, lengths = _normalize_centroids(
        centres[np.searchsorted(cells, partition_cells)]
    )
    squared_radii = np.maximum.reduceat(items["squared_distance"].to_numpy(), starts)

    matches, num_buffered = [prior_matches], 0
    _update_score_thresholds(floors, prior_matches, size)
    for start, end, axis, length, squared_radius in zip(
        starts, starts + cell_sizes, axes, lengths, squared_radii
    ):
        query_indices = np.flatnonzero(
            _compute_probe_mask(
                query_matrix[:, 1:] @ axis[:, None],
                cutoffs,
                floors,
                length,
                squared_radius,
            )
        )
        in_cell = slice(*np.searchsorted(excluded_columns, [start, end]))
        batch_size = _STEP_SCORES // (end - start) + 1
        for offset in range(0, len(query_indices), batch_size):
            rows = query_indices[offset : offset + batch_size]
            scores = query_matrix[rows] @ item_matrix[start:end].T
            positions = np.searchsorted(rows, excluded_rows[in_cell]).clip(
                max=len(rows) - 1
            )
            is_excluded = rows[positions] == excluded_rows[in_cell]
            scores[
                positions[is_excluded], excluded_columns[in_cell][is_excluded] - start
            ] = -np.inf
            positions, columns = _select_candidates(scores, floors[rows] - _TIE, size)
            matches.append(
                (rows[positions], item_ids[start + columns], scores[positions, columns])
            )
            num_buffered += len(positions)
            if num_buffered > _HELD_LISTS * size * len(queries):
                matches = [top_k_pairs(*map(np.concatenate, zip(*matches)), size)]
                num_buffered = 0
                _update_score_thresholds(floors, matches[0], size)
    return (
        top_k_pairs(*map(np.concatenate, zip(*matches)), size)
        if num_buffered
        else matches[0]
    )


def _update_score_thresholds(
    floors: np.ndarray, matches: _MatchArrays, size: int
) -> None:
    """Set ``floors`` in place to the k-th best score of each query with ``size`` matches. ``matches`` must be sorted."""
    query_indices, _, scores = matches
    is_kth = (
        np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)
        == size - 1
    )
    floors[query_indices[is_kth]] = scores[is_kth]


def _select_candidates(
    scores: np.ndarray, least: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the scores that meet the per-row threshold ``least``.

    If more than ``size`` scores per row qualify on average, only each row's top ``size`` are considered.
    """
    meets_threshold = scores >= least[:, None]
    if np.count_nonzero(meets_threshold) <= size * len(scores):
        return np.divmod(np.flatnonzero(meets_threshold), scores.shape[1])
    columns, top_scores = top_k_columns(scores, size)
    rows, positions = np.nonzero(top_scores >= least[:, None])
    return rows, columns[rows, positions]


def _locate_excluded_pairs(
    queries: pa.Table, barred: pa.Table, items: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and item indices of the excluded pairs present in both tables, sorted by item index."""
    indices = {
        "row": pc.index_in(barred["query_id"], queries["query_id"]),
        "column": pc.index_in(barred["item_id"], items["item_id"]),
    }
    matched = pa.table(indices).drop_null().sort_by("column")
    return matched["row"].to_numpy(), matched["column"].to_numpy()


def _packed(table: pa.Table) -> pa.Array:
    """Serialize a table to a single binary value in Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def _build_keyed_row(keys: pa.Table, **values: pa.Array) -> pa.Table:
    """Return a single row of the group's keys and ``values``, or an empty table for an empty group."""
    row = keys.slice(0, 1)
    for name, value in values.items():
        row = row.append_column(name, value.slice(0, len(row)))
    return row
