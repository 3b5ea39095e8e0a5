"""Histogram-based split finding over sparse features partitioned into column blocks.

A block holds all entries of its features, so its histograms are complete and need no shuffle. Zero entries are
never scanned: their sums are derived from the node totals (Chen and Guestrin, 2016). Each task returns one
split per node and a bitmask of which rows go right.

Splits on sparse features are unbalanced, so most rows stay in one node. Each level's largest node is therefore
not scanned: its histogram is computed by subtracting the other nodes' histograms from the root's.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from issuemill.functions.arrays import concat_ranges
from issuemill.sources.scratch import materialize

_BLOCK_ENTRIES = 4_000_000
_LEAST_BLOCK_ENTRIES = 400_000
# Entries per strip: a fixed-size chunk of one row that shares a single weight and node lookup.
_STRIP_ENTRIES = 8
# Strips aggregated per batch, sized to fit in the CPU cache.
_STEP_STRIPS = 1 << 13

# A ``ColumnBlock`` is serialized as a dict of its fields, since executors may not have this library installed.
Fields = dict[str, Any]

# A boosting round's root histograms (weight sums by tree and bin), keyed by each block's first feature.
RootSums = dict[int, np.ndarray]


class TreeLevel(NamedTuple):
    """The nodes to split at one depth, with one array row per tree being grown.

    ``places`` maps each row to its node. ``totals`` holds each node's weight sum, or 0 if it should not be split.
    Features are permuted using ``seed``, and each node samples a fraction ``share`` from its offset in ``turns``.
    """

    places: np.ndarray
    totals: np.ndarray
    turns: np.ndarray
    share: float
    seed: int


class Splits(NamedTuple):
    """The best split per node of one tree (gain 0 if there is none), and a packed bitmask of rows that go right."""

    gains: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    goes_right: np.ndarray


@dataclass(frozen=True)
class ColumnBlock:
    """A subset of the ``width`` features, with one bin per distinct non-zero value of each feature.

    Bins with the same feature and sign are contiguous, in descending magnitude, so bins ``firsts[bin]`` through
    ``bin`` lie farther from zero than ``thresholds[bin]``. Each column of ``strips`` holds a chunk of bin indices
    for the row given by ``owners``, padded with an extra sentinel bin.
    """

    width: int
    strips: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def of(
        cls, width: int, rows: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> ColumnBlock:
        """Build a block from non-zero entries in coordinate (COO) format."""
        columns = 2 * features + (values > 0)
        order = np.lexsort((-abs(values), columns))
        rows = rows[order]
        columns = columns[order]
        values = values[order]
        is_new_bin = np.r_[
            True, (columns[1:] != columns[:-1]) | (values[1:] != values[:-1])
        ]
        columns = columns[is_new_bin]
        values = values[is_new_bin]
        next_values = np.r_[np.where(columns[1:] == columns[:-1], values[1:], 0), 0]

        row_lengths = np.bincount(rows)
        strip_counts = -(-row_lengths // _STRIP_ENTRIES)
        bins = np.full(
            strip_counts.sum() * _STRIP_ENTRIES,
            len(values),
            np.min_scalar_type(len(values)),
        )
        bins[
            concat_ranges(
                (strip_counts.cumsum() - strip_counts) * _STRIP_ENTRIES, row_lengths
            )
        ] = (is_new_bin.cumsum() - 1)[np.argsort(rows)]
        strips = bins.reshape(-1, _STRIP_ENTRIES).T.copy()
        row_indices = np.arange(len(strip_counts), dtype="i4").repeat(strip_counts)
        return cls(
            width,
            strips,
            row_indices,
            np.searchsorted(columns, columns),
            columns // 2,
            (values + next_values) / 2,
        )

    def best_splits(self, histograms: np.ndarray, level: TreeLevel) -> list[Splits]:
        """Find each tree's splits that most reduce the squared error. Ties go to the lowest feature index."""
        ranks = np.random.default_rng(level.seed).permutation(self.width)[self.features]
        splits = []
        is_sampled = np.arange(self.width) < math.ceil(level.share * self.width)
        for tree_hist, node_ids, totals, offsets in zip(
            histograms, level.places, level.totals, level.turns
        ):
            nodes = np.flatnonzero(totals)
            prefix_sums = np.zeros((len(nodes), len(self.firsts) + 1), complex)
            np.cumsum(tree_hist[nodes, :-1], axis=1, out=prefix_sums[:, 1:])
            gains = _compute_split_gains(
                prefix_sums[:, 1:] - prefix_sums.take(self.firsts, axis=1),
                totals[nodes, None],
            )
            gains *= is_sampled.take(ranks - offsets[nodes, None] % self.width)
            best_gains = np.zeros(len(totals))
            best_bins = np.zeros(len(totals), int)
            best_gains[nodes], best_bins[nodes] = gains.max(axis=1), gains.argmax(
                axis=1
            )
            goes_right = self._sides(node_ids, best_bins, int(totals.imag.argmax()))
            splits.append(
                Splits(
                    best_gains,
                    self.features[best_bins],
                    self.thresholds[best_bins],
                    goes_right,
                )
            )
        return splits

    def histograms(
        self, weights: np.ndarray, level: TreeLevel, roots: np.ndarray | None
    ) -> np.ndarray:
        """Sum the weights by tree, node and bin, using histogram subtraction when ``roots`` is available.

        Weights are complex so that one sum yields both the residual total (real) and the row count (imaginary).
        Rows that were not sampled have weight 0.
        """
        hist = np.zeros((*level.totals.shape, len(self.firsts) + 1), complex)
        for tree, (tree_hist, row_weights, node_ids) in enumerate(
            zip(hist, weights, level.places)
        ):
            is_sampled = row_weights.imag > 0
            largest_node = int(level.totals[tree].imag.argmax())
            if roots is None:
                self._add_rows(tree_hist, row_weights, node_ids, is_sampled)
            else:
                self._add_rows(
                    tree_hist,
                    row_weights,
                    node_ids,
                    is_sampled & (node_ids != largest_node),
                )
                tree_hist[largest_node] = roots[tree] - tree_hist.sum(axis=0)
        return hist

    def _add_rows(
        self,
        tree_hist: np.ndarray,
        weights: np.ndarray,
        node_ids: np.ndarray,
        row_mask: np.ndarray,
    ) -> None:
        """Accumulate the selected rows' weights into one tree's histogram by node and bin."""
        for batch, row_indices in self._steps(row_mask):
            offsets = node_ids.take(row_indices) * np.intp(tree_hist.shape[1])
            batch_weights = weights.take(row_indices).astype(complex)
            for bins in self.strips:
                np.add.at(
                    tree_hist.reshape(-1), offsets + bins.take(batch), batch_weights
                )

    def _sides(
        self, node_ids: np.ndarray, split_bins: np.ndarray, largest_node: int
    ) -> np.ndarray:
        """Return a packed bitmask of the rows above their node's split threshold."""
        first_bins, spans = (
            array.astype(self.strips.dtype)
            for array in (self.firsts[split_bins], split_bins - self.firsts[split_bins])
        )
        is_past_threshold = np.zeros(len(node_ids), bool)
        # Unsigned subtraction wraps around, so bins before the first bin fail the range check.
        for bins in self.strips:
            is_past_threshold[
                self.owners.compress(
                    bins - first_bins[largest_node] <= spans[largest_node]
                )
            ] = True
        # Only rows outside the largest node need a per-row split lookup.
        is_past_threshold &= node_ids == largest_node
        for batch, row_indices in self._steps(node_ids != largest_node):
            strips = self.strips.take(batch, axis=1)
            nodes = node_ids.take(row_indices)
            is_past_threshold[
                row_indices.compress(
                    (strips - first_bins.take(nodes)).min(axis=0) <= spans.take(nodes)
                )
            ] = True
        return np.packbits(
            is_past_threshold ^ (self.thresholds[split_bins] < 0).take(node_ids)
        )

    def _steps(self, row_mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (strip indices, row indices) for the selected rows."""
        strip_indices = np.flatnonzero(row_mask.take(self.owners))
        for batch in (
            strip_indices[start : start + _STEP_STRIPS]
            for start in range(0, len(strip_indices), _STEP_STRIPS)
        ):
            yield batch, self.owners.take(batch).astype(np.intp)


def build_column_blocks(
    entries: DataFrame, row_ids: np.ndarray, width: int
) -> RDD[Fields]:
    """Partition non-zero (``row_id``, ``index``, ``value``) entries into cached blocks of roughly equal size.

    Rows are indexed by their position in ``row_ids``, which must be ascending. ``entries`` is scanned twice.
    """
    spark = entries.sparkSession
    # Collects at most ``width`` rows to the driver.
    counts = (
        entries.groupBy("index")
        .count()
        .toArrow()
        .sort_by([("count", "descending"), ("index", "ascending")])
    )
    sizes = counts["count"].to_pylist()
    min_blocks = min(
        sum(sizes) // _LEAST_BLOCK_ENTRIES, spark.sparkContext.defaultParallelism
    )
    block_sizes = np.zeros(max(sum(sizes) // _BLOCK_ENTRIES + 1, min_blocks))
    block_ids = []
    for size in sizes:
        block_ids.append(block_sizes.argmin())
        block_sizes[block_ids[-1]] += size

    def serialize_block(group: pa.Table) -> pa.Table:
        ids, features, values = (
            group[name].to_numpy() for name in ("row_id", "index", "value")
        )
        block = ColumnBlock.of(width, np.searchsorted(row_ids, ids), features, values)
        return pa.table({"block": [pickle.dumps(vars(block))]})

    assignments = spark.createDataFrame(
        pa.table({"index": counts["index"], "home": pa.array(block_ids, pa.int32())})
    )
    partitioned = entries.join(broadcast(assignments), "index").repartitionById(
        len(block_sizes), "home"
    )
    serialized = materialize(
        partitioned.groupBy("home").applyInArrow(serialize_block, "block binary")
    )
    # Use an RDD: thousands of short jobs read the blocks, and query planning would take longer than execution.
    return serialized.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def search_blocks(
    blocks: Iterable[Fields],
    level: TreeLevel,
    weights: np.ndarray,
    roots: RootSums | None = None,
) -> Iterator[tuple[list[tuple], RootSums]]:
    """Yield each block's per-tree ``Splits`` as plain tuples, plus its root histograms if ``roots`` is not given."""
    for block in (ColumnBlock(**fields) for fields in blocks):
        block_key = int(block.features[0])
        hist = block.histograms(weights, level, roots[block_key] if roots else None)
        yield list(map(tuple, block.best_splits(hist, level))), (
            {} if roots else {block_key: hist.sum(axis=1)}
        )


def select_best_splits(candidates: Sequence[tuple], node_ids: np.ndarray) -> Splits:
    """Select the best split for each node of one tree from the blocks' candidate ``Splits``."""
    gains, features, thresholds, bitmasks = map(np.array, zip(*candidates))
    best_blocks = np.lexsort((features, -gains), axis=0)[0]
    rows = np.arange(len(node_ids))
    bits = np.unpackbits(bitmasks, axis=1)
    goes_right = bits.take((best_blocks * bits.shape[1]).take(node_ids) + rows)
    best_indices = (best_blocks, np.arange(len(best_blocks)))
    return Splits(
        gains[best_indices],
        features[best_indices],
        thresholds[best_indices],
        np.packbits(goes_right),
    )


def _compute_split_gains(child_sums: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute the reduction in squared error for each split, given one child's weight sums and the node totals."""
    denominator = child_sums.imag * (totals.imag - child_sums.imag) * totals.imag
    deviation = child_sums.real * totals.imag - totals.real * child_sums.imag
    return deviation * deviation / np.maximum(denominator, 1) * (denominator > 0)
