"""Nearest-neighbour search and oversampling, checked against dense NumPy computations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from issuemill.operators import descent, terms
from issuemill.sources.scratch import materialize
from tests.builders import make_df, collect_tuples

VECTOR_SCHEMA = (
    "row_no bigint, label string, term_indexes array<int>, weights array<double>"
)


@pytest.fixture(scope="module")
def vectors(samples):
    documents_df = materialize(
        terms.build_training_rows(samples.read("labeled_issues"))
    )
    vocabulary_df = materialize(terms.fit_vocabulary(documents_df, "row_no"))
    return materialize(
        documents_df.select("row_no", "label").join(
            terms.build_tfidf_vectors(documents_df, "row_no", vocabulary_df), "row_no"
        )
    )


def to_dense(indexes, weights):
    vector = np.zeros(15_000)
    vector[indexes] = weights
    return vector


def test_neighbourhoods_hold_forward_and_nearest_reverse_neighbours_if_any_is_new(
    spark,
):
    edges = [
        (1, 2, -0.1, 0),
        (2, 1, -0.1, 0),
        (3, 2, -0.2, 0),
        (4, 3, -0.3, 1),
        (5, 3, -0.4, 0),
    ]
    graph_df = make_df(
        spark, "query_id bigint, item_id bigint, rounded double, born int", edges
    )
    neighbourhoods_df = descent._build_neighbourhoods(
        graph_df, spark.range(6).toDF("row_no"), width=1, last_pass=1
    )
    assert collect_tuples(neighbourhoods_df, "circle", "row_no") == [
        (3, 2),
        (3, 3),
        (3, 4),
        (4, 3),
        (4, 4),
    ]


@pytest.fixture(scope="module")
def large_label(spark):
    """Return unit vectors for one label, each with one dominant term and five lower-weight terms.

    There are 100 possible dominant terms, and a third of the rows share the same one.
    """
    rng, rows = np.random.default_rng(4), []
    for row_no in range(2400):
        minor_terms = rng.choice(range(100, 900), 5, replace=False)
        weights = np.array([1, *rng.uniform(0.4, 0.9, 5)])
        indexes = [row_no % 100 if row_no % 3 else 0, *sorted(minor_terms.tolist())]
        rows.append(
            (row_no, "a", indexes, (weights / np.linalg.norm(weights)).tolist())
        )
    return materialize(make_df(spark, VECTOR_SCHEMA, rows))
