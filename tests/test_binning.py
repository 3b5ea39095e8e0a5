"""Rare terms get few bins, and trees fitted on binned features also apply to the raw features."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from issuemill.models.binning import BINS, with_binned_features
from issuemill.sources.scratch import materialize

ROWS, SHARES = 310, [0, 0.02, 0.3, 1, 0.9]


@pytest.fixture(scope="module")
def values():
    """Return a matrix of all-zero, rare, common, dense and mixed-sign features whose first row is all zeros."""
    rng = np.random.default_rng(5)
    matrix = rng.uniform([0.1] * 4 + [-1], 1, (ROWS, len(SHARES))) * (
        rng.random((ROWS, len(SHARES))) < SHARES
    )
    matrix[0] = 0
    return matrix


@pytest.fixture(scope="module")
def examples(spark, values):
    def to_vector(row_no, row):
        indices = np.flatnonzero(row)
        return (
            Vectors.dense(row)
            if row_no % 2
            else Vectors.sparse(len(row), indices, row[indices])
        )

    rows = [
        (row_no, float(row[1:].sum() > 0.7), to_vector(row_no, row))
        for row_no, row in enumerate(values)
    ]
    return materialize(
        spark.createDataFrame(rows, ["row_no", "label", "features"]).coalesce(2)
    )


@pytest.fixture(scope="module")
def binned(examples):
    return materialize(
        with_binned_features(examples, ["row_no", "label"], ROWS, len(SHARES))
    )


def collect_ordered(df, column):
    return [row[column] for row in df.orderBy("row_no").collect()]


def test_values_round_to_nearest_quantile_of_nonzero_values(values, binned):
    actual = np.array(
        [vector.toArray() for vector in collect_ordered(binned, "features")]
    )
    for column, binned_column in zip(values.T, actual.T, strict=True):
        levels = np.unique([0, *np.sort(column[column != 0])[:: ROWS // (BINS - 1)]])
        assert (
            binned_column.tolist()
            == levels[abs(column[:, None] - levels).argmin(axis=1)].tolist()
        )
    absent_bins, rare_bins, common_bins, dense_bins, _ = (
        len(set(column)) for column in actual.T
    )
    assert (absent_bins, rare_bins, dense_bins) == (
        1,
        2,
        BINS,
    ) and rare_bins < common_bins < dense_bins
    assert ((actual != 0) == (values != 0))[:, :4].all()


def test_tree_assigns_raw_and_binned_features_to_same_leaves(examples, binned):
    tree = DecisionTreeClassifier(maxDepth=6, maxBins=BINS, leafCol="leaf").fit(binned)
    assert tree.numNodes > 10
    assert collect_ordered(tree.transform(examples), "leaf") == collect_ordered(
        tree.transform(binned), "leaf"
    )


def test_empty_input_returns_no_rows(examples):
    assert with_binned_features(examples.limit(0), ["row_no"], 0, len(SHARES)).isEmpty()
