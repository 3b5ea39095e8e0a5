"""Gradient boosting over sparse column blocks, using MLlib's loss, tree structure and model format.

MLlib's own learner scans every feature of every row, including zeros, and shuffles once per level of each
tree. Here a single shuffle-free job splits one level of every label's tree (see ``splits``). The features stay
on the executors; the driver holds the trees, their root histograms, and a score and node assignment for each
training row and label.
"""

from __future__ import annotations

import gc
import json
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import array, col, lit, struct, try_divide, when, zeroifnull

from issuemill.domain import DEFAULT_SEED
from issuemill.models.splits import (
    Fields,
    TreeLevel,
    RootSums,
    select_best_splits,
    search_blocks,
)
from issuemill.sources.scratch import scratch_folder

# Returns the candidate splits for a level's nodes, by block and tree.
SplitSearch = Callable[[TreeLevel], list[list[tuple]]]

# Residuals are quantized to this step so that sums are exact and trees do not depend on feature partitioning.
_RESIDUAL_STEP = 2.0**-20

# A worker with more GC-tracked objects than this has not yet frozen those of its imported libraries.
_TASK_OBJECTS = 20_000

# Trees use a binary heap layout: node i has children 2i + 1 and 2i + 2. Leaves have zero gain.
_NODE = np.dtype(
    [("total", complex), ("gain", float), ("feature", np.int32), ("threshold", float)]
)


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Rows are subsampled per round, and features per node."""

    rounds: int = 400
    depth: int = 6
    rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = DEFAULT_SEED

    def tree_weights(self) -> list[float]:
        """Return the ensemble weight of each round's tree. The first tree is fitted directly to the labels."""
        fractions = self.rate, self.row_share, self.feature_share
        if (
            self.rounds < 1
            or self.depth < 0
            or not all(0 < fraction <= 1 for fraction in fractions)
        ):
            raise ValueError(
                f"Boosting needs a round, a depth from 0, and a rate and shares in (0, 1]: {self}"
            )
        return [1.0] + [float(self.rate)] * (self.rounds - 1)


def fit_boosted_trees(
    blocks: RDD[Fields], has_label: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Fit boosted trees to a boolean label-by-row matrix and return the nodes by label, round and node index."""
    if blocks.getNumPartitions() > 1:
        # Pickle the search function once, since it is sent with each of thousands of jobs.
        return _run_boosting_rounds(
            partial(
                _distributed_split_search, blocks, cloudpickle.dumps(_search_in_task)
            ),
            has_label,
            settings,
        )

    def fit_partition(partition: list[Fields]) -> np.ndarray:
        return _run_boosting_rounds(
            partial(_local_split_search, partition), has_label, settings
        )

    # A single block needs no cross-block comparison between levels, so one job can fit the same trees.
    return blocks.glom().map(fit_partition).collect()[0]


def to_mllib_model(
    spark: SparkSession, trees: np.ndarray, width: int, settings: TreeSettings
) -> GBTClassificationModel:
    """Convert one label's trees to an MLlib model, which can only be constructed by loading its saved format."""

    def build_metadata(
        class_name: str, params: dict[str, object], **extra_fields: int
    ) -> str:
        identifiers = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
        }
        param_maps = {
            "paramMap": {"impurity": "variance", "maxDepth": settings.depth, **params},
            "defaultParamMap": {},
        }
        return json.dumps(
            {
                **identifiers,
                "timestamp": 0,
                "sparkVersion": spark.version,
                **param_maps,
                **extra_fields,
            }
        )

    path = scratch_folder(spark, "booster")
    is_split = col("leftChild") >= 0
    split = struct(
        when(is_split, col("feature")).otherwise(-1).alias("featureIndex"),
        when(is_split, array("threshold"))
        .otherwise(array())
        .alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    # Node impurity (residual variance) is not tracked, since neither split gains nor predictions need it.
    row_count = col("rows")
    mean = zeroifnull(try_divide("residuals", "rows"))
    node = struct(
        "id",
        mean.alias("prediction"),
        lit(0.0).alias("impurity"),
        array(row_count, "residuals", row_count * mean * mean).alias("impurityStats"),
        row_count.cast("bigint").alias("rawCount"),
        when(is_split, col("gain") / row_count).otherwise(-1.0).alias("gain"),
        "leftChild",
        "rightChild",
        split.alias("split"),
    )
    nodes = spark.createDataFrame(
        pa.concat_tables(
            map(_to_preorder_nodes, range(len(trees)), trees)
        ).combine_chunks()
    )
    nodes.select("treeID", node.alias("nodeData")).write.parquet(f"{path}/data")
    trees_metadata = {
        "treeID": np.arange(len(trees), dtype=np.int32),
        "metadata": [
            build_metadata("regression.DecisionTreeRegressionModel", {}) for _ in trees
        ],
        "weights": settings.tree_weights(),
    }
    spark.createDataFrame(pa.table(trees_metadata)).write.parquet(
        f"{path}/treesMetadata"
    )
    params = {
        "maxIter": settings.rounds,
        "stepSize": float(settings.rate),
        "subsamplingRate": float(settings.row_share),
        "featureSubsetStrategy": str(float(settings.feature_share)),
        "seed": settings.seed,
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=width,
        numTrees=len(trees),
    )
    spark.range(1, numPartitions=1).select(lit(model_metadata)).write.text(
        f"{path}/metadata"
    )
    return GBTClassificationModel.load(path)


@contextmanager
def _distributed_split_search(
    blocks: RDD[Fields], pickled_search: bytes, weights: np.ndarray
) -> Iterator[SplitSearch]:
    """Run one job per level of a round, broadcasting the weights (exact in single precision) and root histograms."""
    broadcasts = [blocks.context.broadcast(weights.astype(np.complex64))]

    def search(level: TreeLevel) -> list[list[tuple]]:
        packed = _pack_level(level)
        results = blocks.mapPartitions(
            lambda partition: pickle.loads(pickled_search)(
                partition, packed, *(broadcast.value for broadcast in broadcasts)
            )
        ).collect()
        if roots := {
            block_key: hist
            for _, block_roots in results
            for block_key, hist in block_roots.items()
        }:
            broadcasts.append(blocks.context.broadcast(roots))
        return [splits for splits, _ in results]

    try:
        yield search
    finally:
        for broadcast in broadcasts:
            broadcast.destroy()


def _pack_level(level: TreeLevel) -> tuple:
    """Convert a level to a plain tuple, packing each row's node ID into the minimum number of bits."""
    bits = range((level.totals.shape[1] - 1).bit_length())
    return [np.packbits(level.places & (1 << bit), axis=1) for bit in bits], *level[1:]


def _search_in_task(
    blocks: Iterable[Fields],
    packed: tuple,
    weights: np.ndarray,
    roots: RootSums | None = None,
) -> Iterator[tuple[list[tuple], RootSums]]:
    """Run ``search_blocks`` on the output of ``_pack_level``, in a worker reused for thousands of short tasks."""
    # GC runs after every task and scanning library objects takes longer than the search, so freeze them.
    if len(gc.get_objects()) > _TASK_OBJECTS:
        gc.collect()
        gc.freeze()
    bit_planes, *level_fields = packed
    node_ids = np.zeros(weights.shape, np.min_scalar_type(2 ** len(bit_planes)))
    for plane in reversed(bit_planes):
        node_ids = 2 * node_ids + np.unpackbits(plane, axis=1, count=node_ids.shape[1])
    return search_blocks(blocks, TreeLevel(node_ids, *level_fields), weights, roots)


@contextmanager
def _local_split_search(
    blocks: list[Fields], weights: np.ndarray
) -> Iterator[SplitSearch]:
    roots: RootSums = {}

    def search(level: TreeLevel) -> list[list[tuple]]:
        results = list(search_blocks(blocks, level, weights, roots))
        for _, block_roots in results:
            roots.update(block_roots)
        return [splits for splits, _ in results]

    yield search


def _run_boosting_rounds(
    search_factory: Callable[[np.ndarray], AbstractContextManager[SplitSearch]],
    has_label: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    rng = np.random.default_rng(settings.seed % 2**64)
    targets = np.where(has_label, 1.0, -1.0)
    residuals = targets
    scores = np.zeros(targets.shape)
    trees_by_round = []
    for tree_weight in settings.tree_weights():
        is_sampled = (
            rng.permutation(targets.shape[1]) < settings.row_share * targets.shape[1]
        )
        weights = (
            np.rint(residuals / _RESIDUAL_STEP) * _RESIDUAL_STEP + 1j
        ) * is_sampled
        with search_factory(weights) as search:
            trees, predictions = _grow_trees(search, weights, settings, rng)
        trees_by_round.append(trees)
        scores += tree_weight * predictions
        # Negative gradient of twice the log loss, where a score is half the log-odds.
        residuals = 2 * (targets - np.tanh(scores))
    return np.stack(trees_by_round, axis=1)


def _grow_trees(
    search: SplitSearch,
    weights: np.ndarray,
    settings: TreeSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree per label and return the trees and per-row predictions. A leaf's rows move to its left child."""
    trees = np.zeros((len(weights), 2 ** (settings.depth + 1) - 1), _NODE)
    node_ids = np.zeros(weights.shape, np.min_scalar_type(2**settings.depth))
    totals = weights.sum(axis=1, keepdims=True)
    is_active = np.ones((len(weights), 1), bool)
    trees["total"][:, :1] = totals
    for num_nodes in (2**depth for depth in range(settings.depth)):
        nodes = trees[:, num_nodes - 1 : 2 * num_nodes - 1]
        splittable_totals = totals * (is_active & (totals.imag > 1))
        if not splittable_totals.any():
            break
        offsets = rng.integers(2**31, size=splittable_totals.shape)
        seed = rng.integers(2**31)
        for label, candidates in enumerate(
            zip(
                *search(
                    TreeLevel(
                        node_ids,
                        splittable_totals,
                        offsets,
                        settings.feature_share,
                        seed,
                    )
                )
            )
        ):
            best = select_best_splits(candidates, node_ids[label])
            label_nodes = nodes[label]
            label_nodes["gain"], label_nodes["feature"], label_nodes["threshold"] = (
                best.gains,
                best.features,
                best.thresholds,
            )
            goes_right = np.unpackbits(best.goes_right, count=node_ids.shape[1]) & (
                best.gains > 0
            ).take(node_ids[label])
            node_ids[label] = 2 * node_ids[label] + goes_right
        totals = np.zeros((len(weights), 2 * num_nodes), complex)
        is_active = (nodes["gain"] > 0).repeat(2, axis=1)
        for label_totals, label_node_ids, row_weights in zip(totals, node_ids, weights):
            np.add.at(label_totals, label_node_ids.astype(np.intp), row_weights)
        trees["total"][:, 2 * num_nodes - 1 : 4 * num_nodes - 1] = totals
    return trees, np.take_along_axis(
        totals.real / np.maximum(totals.imag, 1), node_ids, axis=1
    )


def _to_preorder_nodes(number: int, tree: np.ndarray) -> pa.Table:
    """Return a tree's reachable nodes, numbered in preorder to match MLlib."""

    def traverse(index: int) -> list[int]:
        return (
            [index, *traverse(2 * index + 1), *traverse(2 * index + 2)]
            if tree["gain"][index]
            else [index]
        )

    order = np.array(traverse(0))
    ids = np.full(2 * len(tree) + 1, -1, np.int32)
    ids[order] = np.arange(len(order))
    return pa.table(
        {
            "treeID": np.full(len(order), number, np.int32),
            "id": ids[order],
            "leftChild": ids[2 * order + 1],
            "rightChild": ids[2 * order + 2],
            "rows": tree["total"].imag[order],
            "residuals": tree["total"].real[order],
            **{name: tree[name][order] for name in ("gain", "feature", "threshold")},
        }
    )
