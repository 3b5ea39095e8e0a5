"""Column-block boosting builds the same trees as MLlib in few Spark jobs, regardless of feature partitioning."""

from __future__ import annotations

import gc
import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from issuemill.models import trees
from issuemill.models.splits import ColumnBlock, TreeLevel
from issuemill.sources.scratch import materialize

LABELS, ROWS = ["a", "b", "c"], 900


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic examples with all-zero, rare, common and dense mixed-sign features, as sparse and dense vectors."""
    rng = np.random.default_rng(3)
    densities = [0, 0.1, 0.3, 0.5, 0.6, 0.9, 1]
    values = rng.choice([-2, -0.5, 0.25, 1, 3], (ROWS, len(densities))) * (
        rng.random((ROWS, len(densities))) < densities
    )
    label_indices = (
        values @ rng.normal(size=(len(densities), 3)) + 2 * rng.normal(size=(ROWS, 3))
    ).argmax(axis=1)

    def to_vector(row_no, row):
        indices = np.flatnonzero(row)
        return (
            Vectors.dense(row)
            if row_no % 2
            else Vectors.sparse(len(row), indices, row[indices])
        )

    examples = [
        (LABELS[label_indices[row_no]], to_vector(row_no, row))
        for row_no, row in enumerate(values)
    ]
    return materialize(
        spark.createDataFrame(examples, ["label", "features"]).coalesce(2)
    )


@pytest.fixture
def use_small_blocks(monkeypatch):
    return lambda: monkeypatch.setattr("issuemill.models.splits._BLOCK_ENTRIES", 1000)


def chances(booster, df):
    return [row.probability[1] for row in booster.transform(df).collect()]


def count_spark_jobs(spark, job_group, action):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_histogram_subtraction_skips_rows_of_largest_node():
    rng = np.random.default_rng(4)
    nonzero_indices = np.nonzero(rng.random((ROWS, 20)) < 0.3)
    block = ColumnBlock.of(
        20, *nonzero_indices, rng.choice([-1.0, 1.0, 2.0], len(nonzero_indices[0]))
    )
    weights = (rng.integers(-8, 8, (1, ROWS)) / 4 + 1j) * (rng.random(ROWS) < 0.8)
    node_ids = rng.choice(4, (1, ROWS), p=[0.1, 0.1, 0.7, 0.1])
    # The first node is a leaf, whose rows must not be attributed to the largest node.
    totals = np.array([[0, *(weights[node_ids == node].sum() for node in (1, 2, 3))]])
    level = TreeLevel(node_ids, totals, np.zeros((1, 4), int), 1.0, 0)
    expected = block.histograms(weights, level, None)
    corrupted_weights = np.where(node_ids == 2, np.nan + 1j, weights)
    assert np.array_equal(
        block.histograms(corrupted_weights, level, expected.sum(axis=1)), expected
    )


def test_worker_has_few_gc_tracked_objects_after_split_search(spark):
    rng = np.random.default_rng(6)
    nonzero_indices = np.nonzero(rng.random((ROWS, 20)) < 0.3)
    block = vars(ColumnBlock.of(20, *nonzero_indices, np.ones(len(nonzero_indices[0]))))
    tracked_count = spark.sparkContext.accumulator(0)

    def count_tracked_objects(partition):
        yield from partition
        tracked_count.add(len(gc.get_objects()))

    def unfreeze_and_count(partition):
        gc.unfreeze()
        return count_tracked_objects(partition)

    blocks = spark.sparkContext.parallelize([block, block], 2).mapPartitions(
        unfreeze_and_count
    )
    trees.fit_boosted_trees(
        blocks, rng.random((1, ROWS)) < 0.5, trees.TreeSettings(rounds=1, depth=1)
    )
    assert 0 < tracked_count.value < 10_000


@pytest.mark.parametrize("depth", [0, 1, 5, 9])
def test_tree_level_serializes_to_one_bit_per_row_per_split(monkeypatch, depth):
    monkeypatch.setattr(
        trees, "search_blocks", lambda blocks, level, weights, roots: level
    )
    monkeypatch.setattr(gc, "freeze", lambda: None)
    node_ids = np.random.default_rng(7).integers(
        2**depth, size=(3, 80_001), dtype=np.uint16
    )
    packed = trees._pack_level(
        TreeLevel(
            node_ids, np.ones((3, 2**depth)), np.zeros((3, 2**depth), int), 1.0, 0
        )
    )
    assert len(pickle.dumps(packed)) < (depth + 1) * node_ids.size / 8
    assert np.array_equal(
        trees._search_in_task([], packed, np.zeros(node_ids.shape)).places, node_ids
    )
