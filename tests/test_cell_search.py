"""Cell search checkpoint and shuffle sizes scale with the number of queries, not the number of cells probed."""

from __future__ import annotations

import numpy as np
import pytest

from issuemill.jobs.recommendations import load_or_build_index
from issuemill.operators import cell_search, similarity
from issuemill.operators.cell_search import SearchSettings
from issuemill.operators.tiles import TileSize
from tests.builders import make_table_df, collect_tuples
from tests.comparison import assert_same_rows

# Random vectors with no cluster structure, so that no cell can be pruned.
POINTS = (
    np.random.default_rng(1).normal(size=(900, 32)).astype(np.float32).astype(float)
)


@pytest.fixture(scope="module")
def issues(spark):
    base_issue = {"difficulty": "beginner", "state": "open"}
    return make_table_df(
        spark,
        "issues",
        [
            {**base_issue, "id": n, "embedding": list(point)}
            for n, point in enumerate(POINTS)
        ],
    )


@pytest.fixture(scope="module")
def index(issues, tmp_path_factory):
    return load_or_build_index(issues, str(tmp_path_factory.mktemp("index")))


@pytest.fixture
def stored_vectors(issues, index, monkeypatch):
    """Record the row count of each checkpoint that has a vector column."""
    checkpoint = type(issues).checkpoint
    row_counts = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        if "vector" in checkpointed_df.columns:
            row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(issues), "checkpoint", checkpoint_spy)
    return row_counts


def test_exact_ranking_does_not_replicate_profiles_per_cell(
    spark, index, issues, stored_vectors
):
    users = make_table_df(
        spark, "app_users", [{"id": n, "skill_level": "beginner"} for n in range(200)]
    )
    enrollments = make_table_df(
        spark,
        "enrollments",
        [{"id": n, "user_id": n, "issue_id": n} for n in range(200)],
    )
    ranked = similarity.rank_by_similarity(
        index, users, issues, enrollments, search=SearchSettings(tile=TileSize(70, 200))
    )
    unit_vectors = POINTS / np.linalg.norm(POINTS, axis=1, keepdims=True)
    expected = np.argsort(
        -((1 + unit_vectors[:200] @ unit_vectors.T) / 2).round(6), axis=1, kind="stable"
    )[:, 1:11]
    assert [
        row[2] for row in collect_tuples(ranked, "user_id", "position", "issue_id")
    ] == expected.ravel().tolist()
    assert max(stored_vectors) <= len(POINTS)


def test_approximate_search_does_not_replicate_queries_or_depend_on_tile_size(
    index, issues, stored_vectors
):
    multi_tile_df, single_tile_df = (
        similarity.find_similar_issues(
            index, issues, issues, search=SearchSettings(checked_queries=80, tile=tile)
        )
        for tile in (TileSize(400, 100), TileSize(900, 900))
    )
    assert_same_rows(multi_tile_df, single_tile_df)
    assert max(stored_vectors) <= len(POINTS)


def test_passes_probing_most_cells_shuffle_index_once(index, issues, monkeypatch):
    read_vectors, calls = type(index).vectors, []
    monkeypatch.setattr(
        type(index),
        "vectors",
        lambda self, cells: calls.append(cells) or read_vectors(self, cells),
    )
    matches = similarity.find_similar_issues(
        index, issues, issues, search=SearchSettings(checked_queries=12)
    )
    assert matches.count() == 10 * len(POINTS) and len(calls) == 1


def test_exact_ranking_passes_share_one_profile_checkpoint(
    spark, index, issues, stored_vectors
):
    users = make_table_df(
        spark, "app_users", [{"id": n, "skill_level": "beginner"} for n in range(30)]
    )
    enrollments = make_table_df(
        spark,
        "enrollments",
        [{"id": n, "user_id": n, "issue_id": n} for n in range(30)],
    )
    assert (
        similarity.rank_by_similarity(index, users, issues, enrollments).count() == 300
    )
    assert stored_vectors == [30]


def test_multi_tile_search_passes_share_one_query_checkpoint(
    index, issues, stored_vectors
):
    search = SearchSettings(checked_queries=80, tile=TileSize(900, 100))
    assert similarity.find_similar_issues(
        index, issues, issues, search=search
    ).count() == 10 * len(POINTS)
    # One checkpoint each for all queries, the validation queries, and the validation queries' top matches.
    assert stored_vectors == [len(POINTS), 80, 800]


@pytest.fixture
def passes(monkeypatch):
    """Capture the DataFrame of matches that each search pass shuffles."""
    best_matches = cell_search.best_matches
    captured = []
    monkeypatch.setattr(
        cell_search,
        "best_matches",
        lambda df, size: captured.append(df) or best_matches(df, size),
    )
    return captured


def test_multi_tile_ranking_shuffles_one_top_k_list_per_user(
    spark, index, issues, passes
):
    users = make_table_df(
        spark, "app_users", [{"id": n, "skill_level": "beginner"} for n in range(30)]
    )
    enrollments = make_table_df(
        spark,
        "enrollments",
        [{"id": n, "user_id": n, "issue_id": n} for n in range(30)],
    )
    similarity.rank_by_similarity(
        index, users, issues, enrollments, search=SearchSettings(tile=TileSize(20, 50))
    )
    assert [matches.count() for matches in passes] == [300, 300]


def test_multi_tile_approximate_search_makes_one_pass_over_queries(
    index, issues, passes
):
    similarity.find_similar_issues(
        index,
        issues,
        issues,
        search=SearchSettings(checked_queries=80, tile=TileSize(400, 50)),
    )
    # The first two passes compute exact results for the validation queries.
    assert [matches.count() for matches in passes] == [800, 800, 10 * len(POINTS)]
