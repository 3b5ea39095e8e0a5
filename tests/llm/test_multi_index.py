"""Tests for the inverted multi-index against brute-force nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from issuemill.llm import multi_index, queries
from tests.builders import make_df, collect_tuples
from tests.llm.corpora import sample_rows, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(results_df, vectors, query_ids):
    """Validate the scores and rank order, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits_by_query = (
        results_df.toPandas().sort_values(["query_id", "rank"]).groupby("query_id")
    )
    true_positives = 0
    assert list(hits_by_query.groups) == list(query_ids)
    for query_id, hits in hits_by_query:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert (
            hits["rank"].tolist() == [1, 2, 3, 4, 5]
            and hits.score.is_monotonic_decreasing
        )
        assert hits.score.tolist() == pytest.approx(
            similarities[hits.vec_id], abs=1e-12
        )
        true_positives += len(set(hits.vec_id) & set(np.argsort(-similarities)[1:6]))
    return true_positives / (5 * len(query_ids))


def test_cells_are_ordered_by_summed_distance():
    first_distances, second_distances = (
        np.random.default_rng(1).integers(0, 9, (2, 12)).astype(float)
    )
    cells = list(multi_index.nearest_cells(first_distances, second_distances))
    assert sorted(cells) == list(range(144))
    assert (
        np.diff(np.add.outer(first_distances, second_distances).ravel()[cells]) >= 0
    ).all()


def test_recall_on_sample_vectors(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sample_rows(
                sample_dir, "embeddings", "vec_id", "embedding"
            )
        ]
    )
    assert (
        recall(
            queries.find_nearest_vectors(spark, sample_dir),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )


def test_clustered_vectors_reach_high_recall_with_few_candidates_and_small_blocks(
    spark,
):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(40, 15))[rng.integers(0, 40, 3000)]
        + rng.normal(0, 0.3, (3000, 15))
    ).astype("f4")
    embeddings = make_df(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    index = multi_index.build_index(
        embeddings,
        multi_index.IndexSettings(sample_rows=1000, cell_rows=4, block_rows=50),
    )
    assert index.cell_offsets[-1] == 3000 and index.visits < 300
    assert (
        0.9
        <= recall(
            multi_index.search(index, embeddings), vectors.astype(float), range(3000)
        )
        < 1
    )


def test_exact_mode_has_full_recall_regardless_of_recall_target(spark):
    vectors = np.random.default_rng(4).normal(size=(400, 24)).astype("f4")
    embeddings = make_df(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    index = multi_index.build_index(
        embeddings, multi_index.IndexSettings(recall=0.1, cell_rows=4, exact=True)
    )
    assert (
        recall(multi_index.search(index, embeddings), vectors.astype(float), range(400))
        == 1
    )


def test_duplicate_vectors_spanning_blocks_break_ties_by_lowest_id(spark):
    rng = np.random.default_rng(3)
    vectors = [
        [0.3, -0.7, 0.1] if vec_id % 2 else rng.normal(size=3).tolist()
        for vec_id in range(400)
    ]
    embeddings = make_df(spark, EMBEDDING_SCHEMA, list(enumerate(vectors)))
    index = multi_index.build_index(
        embeddings, multi_index.IndexSettings(block_rows=16)
    )
    results_df = multi_index.search(index, embeddings.where("vec_id = 3"))
    assert collect_tuples(results_df, "rank", "vec_id") == [
        (1, 1),
        (2, 5),
        (3, 7),
        (4, 9),
        (5, 11),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 3e38]),
        (3, [-1e-40, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    embeddings = with_conflicting_columns(
        make_df(
            spark,
            EMBEDDING_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])],
        )
    )
    assert collect_tuples(
        multi_index.search(multi_index.build_index(embeddings), embeddings), "*"
    ) == [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    embeddings = make_df(spark, EMBEDDING_SCHEMA, rows)
    assert (
        collect_tuples(
            multi_index.search(multi_index.build_index(embeddings), embeddings), "*"
        )
        == []
    )
