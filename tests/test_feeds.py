"""Tests for the feed selection rules, and that the optimizations do not drop results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from issuemill.jobs.recommendations import load_or_build_index
from issuemill.operators import feeds, shelves, similarity
from issuemill.operators.cell_search import SearchSettings
from issuemill.operators.tiles import TileSize
from issuemill.plans import recommendations, recommendations_sql
from tests.builders import at, make_df, make_table_df, collect_tuples
from tests.comparison import assert_same_rows, run_sql

FEED_INPUTS = ("app_users", "issues", "enrollments")

# Defers most of the work to the second pass, and splits even the small cells of the test tables into tiles.
CELL_SEARCH = SearchSettings(first_cells=1, tile=TileSize(40, 10))


def get_feed_issue_ids(spark, language, taken=(), size=10):
    candidates = [(1, "Go"), (2, "Python"), (3, None), (4, "Python"), (5, "")]
    issues = [
        {"id": issue_id, "language": lang, "difficulty": "beginner", "state": "open"}
        for issue_id, lang in candidates
    ]
    issues += [
        {"id": 6, "language": "C", "difficulty": "beginner"},
        {"id": 7, "language": "C", "state": "open"},
    ]
    feeds_df = feeds.feeds(
        make_table_df(
            spark,
            "app_users",
            [{"id": 1, "skill_level": "beginner", "primary_language": language}],
        ),
        make_table_df(spark, "issues", issues),
        make_table_df(
            spark,
            "enrollments",
            [{"user_id": 1, "issue_id": issue_id} for issue_id in taken],
        ),
        size,
    )
    return [
        issue_id
        for _, issue_id in collect_tuples(
            feeds.explode_feeds(feeds_df), "position", "issue_id"
        )
    ]


def test_short_feed_in_user_language_is_not_padded(spark):
    assert get_feed_issue_ids(spark, "Python", taken=[2]) == [4]


def test_feed_falls_back_to_any_language_when_user_language_is_exhausted(spark):
    assert get_feed_issue_ids(spark, "Python", taken=[2, 4, 4], size=2) == [1, 3]


def test_issues_without_state_or_difficulty_are_never_recommended(spark):
    assert get_feed_issue_ids(spark, "C") == [1, 2, 3, 4, 5]


def test_zero_size_feed_is_empty(spark):
    assert get_feed_issue_ids(spark, "Python", size=0) == []


def test_candidates_are_ranked_by_custom_score_or_by_id(spark):
    candidates = make_df(
        spark, "user_id bigint, issue_id bigint", [(1, 3), (1, 1), (1, 2), (2, 9)]
    )
    unscored, scored = (
        feeds.rank_candidates(candidates, 1, score)
        for score in (None, col("issue_id") / 10)
    )
    assert collect_tuples(unscored, "user_id", "issue_id", "match_score") == [
        (1, 1, 0.75),
        (2, 9, 0.75),
    ]
    assert collect_tuples(scored, "user_id", "issue_id", "match_score") == [
        (1, 3, 0.3),
        (2, 9, 0.9),
    ]


@pytest.mark.parametrize("front, skip", [(8, 0), (30, 7), (1000, 1100)])
def test_users_enrolled_in_most_of_candidate_pool_get_remaining_issues(
    spark, tiny_slices, front, skip
):
    rng = random.Random(2)
    issue_ids = list(range(0, 3000, 2))
    enrolled = {
        0: issue_ids[:1200:3] + issue_ids[:1200],
        1: issue_ids,
        2: issue_ids[:-2],
        3: [],
        4: [1, 2, 2],
        5: rng.sample(issue_ids, 60),
    }
    actual_df = shelves.get_first_available_issues(
        make_df(
            spark,
            "user_id bigint, difficulty string, shelf_language string",
            [(user, "any", "") for user in enrolled],
        ),
        make_df(
            spark,
            "difficulty string, shelf_language string, issue_id bigint",
            [("any", "", issue) for issue in issue_ids],
        ),
        make_df(
            spark,
            "user_id bigint, issue_id bigint",
            [(user, issue) for user in enrolled for issue in enrolled[user]],
        ),
        count=5,
        skip=skip,
        front=front,
    )
    expected = [
        (user, sorted(set(issue_ids) - set(enrolled_ids))[skip : skip + 5])
        for user, enrolled_ids in enrolled.items()
    ]
    assert collect_tuples(
        actual_df.where(F.size("issue_ids") > 0), "user_id", "issue_ids"
    ) == [row for row in expected if row[1]]


@pytest.mark.parametrize("offset, limit", [(0, 0), (0, 51), (-1, 10)])
def test_pagination_rejects_invalid_offset_or_limit(store, offset, limit):
    with pytest.raises(ValueError, match="limit|offset"):
        feeds.paginate_matches(*map(store.read, FEED_INPUTS), "Python", offset, limit)
    with pytest.raises(ValueError, match="limit|offset"):
        feeds.recommendation_cards(
            *map(store.read, (*FEED_INPUTS, "repos")), at(), None, offset, limit
        )


def test_language_filtered_cards_match_paginated_issue_ids(spark, awkward_dir):
    pages = run_sql(awkward_dir, recommendations_sql.PAGE_RECOMMENDATIONS).to_pylist()
    expected = [
        (page["user_id"], position, page["total"], int(issue_id))
        for page in pages
        for position, issue_id in enumerate(
            filter(None, page["issue_ids"].split(",")), 6
        )
    ]
    cards = recommendations.recommendation_cards(
        spark, awkward_dir, language="Python", offset=5
    )
    assert expected and collect_tuples(
        cards, "user_id", "position", "total", "issue_id"
    ) == sorted(expected)


def test_cell_pruning_preserves_exact_ranking(samples, sample_dir, tmp_path):
    index = load_or_build_index(samples.read("issues"), str(tmp_path))
    ranked = similarity.rank_by_similarity(
        index, *map(samples.read, FEED_INPUTS), search=CELL_SEARCH
    )
    assert_same_rows(
        ranked, run_sql(sample_dir, recommendations_sql.RANK_BY_SIMILARITY)
    )


def test_cell_pruning_preserves_ties_between_duplicate_vectors(
    store, awkward_dir, tmp_path
):
    index = load_or_build_index(store.read("issues"), str(tmp_path))
    ranked = similarity.rank_by_similarity(
        index, *map(store.read, FEED_INPUTS), search=CELL_SEARCH
    )
    assert_same_rows(
        ranked, run_sql(awkward_dir, recommendations_sql.RANK_BY_SIMILARITY)
    )


def test_large_candidate_pool_of_identical_vectors_is_ranked_by_id(spark, tmp_path):
    base_issue = {"difficulty": "beginner", "state": "open", "embedding": [0.5] * 32}
    issues = make_table_df(
        spark, "issues", [{**base_issue, "id": issue_id} for issue_id in range(200)]
    )
    ranked = similarity.rank_by_similarity(
        load_or_build_index(issues, str(tmp_path)),
        make_table_df(spark, "app_users", [{"id": 1, "skill_level": "beginner"}]),
        issues,
        make_table_df(spark, "enrollments", [{"user_id": 1, "issue_id": 1}]),
        size=3,
        search=CELL_SEARCH,
    )
    assert collect_tuples(ranked, "position", "issue_id") == [(1, 0), (2, 2), (3, 3)]


def test_approximate_ranking_returns_valid_candidates_with_high_recall(
    spark, sample_dir
):
    approx_pdf = recommendations.approx_rank_by_similarity(spark, sample_dir).toPandas()
    exact_pdf = run_sql(
        sample_dir, recommendations_sql.RANK_BY_SIMILARITY.replace("<= 10", "> 0")
    ).to_pandas()
    top_k_by_user = exact_pdf[exact_pdf.position <= 10].groupby("user_id")

    assert (
        approx_pdf.groupby("user_id").issue_id.nunique().to_dict()
        == top_k_by_user.size().to_dict()
    )
    joined_pdf = approx_pdf.merge(
        exact_pdf, on=["user_id", "issue_id"], how="left", suffixes=("", "_exact")
    )
    assert joined_pdf.match_score.to_list() == pytest.approx(
        joined_pdf.match_score_exact.to_list()
    )
    assert 0.9 <= (joined_pdf.position_exact <= 10).mean() < 1
