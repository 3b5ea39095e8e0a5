"""Queries that recommend issues to all users."""

from __future__ import annotations

from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from issuemill.jobs import recommendations as jobs
from issuemill.models.encoder import build_mean_embedding_encoder
from issuemill.operators import backtest, feeds, similarity, webhooks
from issuemill.operators.users import with_latest_preferences
from issuemill.plans.context import (
    EXPORT_TIME,
    SAMPLE_POLICY,
    create_scratch_store,
    table,
    tables,
    load_webhook_log,
)
from issuemill.session import run_in_parallel
from issuemill.sources.scratch import materialize, scratch_folder
from issuemill.sources.vector_index import VectorIndex

# The (difficulty, language) filters that ``filter_feed`` applies.
FACETS = (
    ("beginner", feeds.ALL),
    (feeds.ALL, "Python"),
    ("intermediate", "JavaScript"),
)

_FEED_INPUTS = ("app_users", "issues", "enrollments")


def recommend_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten open issues per user by skill level and language, excluding any they enrolled in."""
    return feeds.recommend_issues(*tables(spark, data_dir, *_FEED_INPUTS, "repos"))


def page_recommendations(
    spark: SparkSession,
    data_dir: str,
    language: str | None = "Python",
    offset: int = 5,
    limit: int = 10,
) -> DataFrame:
    """Return one page of each user's matching issues in a language, with the total match count."""
    return feeds.paginate_matches(
        *tables(spark, data_dir, *_FEED_INPUTS), language, offset, limit
    )


def recommendation_cards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORT_TIME,
    language: str | None = None,
    offset: int = 0,
    limit: int = feeds.FEED_SIZE,
) -> DataFrame:
    """Return a page of each user's feed with display fields (text, link, comments, age, repo) and the match count."""
    return feeds.recommendation_cards(
        *tables(spark, data_dir, *_FEED_INPUTS, "repos"), as_of, language, offset, limit
    )


def filter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each user's feed by every difficulty and language combination in ``FACETS``."""
    return feeds.filter_feed(
        _recommendations_with_details(spark, data_dir, "difficulty", "language"), FACETS
    )


def feed_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct languages in each user's feed."""
    return feeds.get_feed_languages(
        _recommendations_with_details(spark, data_dir, "language")
    )


def recommend_by_language_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feeds from each user's latest onboarding preferences, matching any of their selected languages."""
    users, issues, enrollments, requests = tables(
        spark, data_dir, *_FEED_INPUTS, "app_requests"
    )
    user_feeds = feeds.feeds(
        with_latest_preferences(users, requests),
        issues,
        enrollments,
        languages=feeds.language_list(),
    )
    recommendations = feeds.with_details(
        feeds.explode_feeds(user_feeds), issues, ["language"]
    )
    return recommendations.select(
        "user_id", "position", "issue_id", "language", "in_list"
    )


def rank_by_similarity(
    spark: SparkSession, data_dir: str, index_folder: str | None = None
) -> DataFrame:
    """Return each user's top ten candidates by similarity to the issues they previously enrolled in.

    Searches the index saved in ``index_folder``, building it only if it does not exist.
    By default, all queries on the same vectors in a session share one index.
    """
    return similarity.rank_by_similarity(
        _index(spark, data_dir, index_folder), *tables(spark, data_dir, *_FEED_INPUTS)
    )


def approx_rank_by_similarity(
    spark: SparkSession, data_dir: str, index_folder: str | None = None
) -> DataFrame:
    """Approximate ``rank_by_similarity`` by searching only the index cells nearest to the user's profile vector."""
    index = _index(spark, data_dir, index_folder)
    return similarity.rank_by_similarity(
        index, *tables(spark, data_dir, *_FEED_INPUTS), exact=False
    )


def search_similar_issues(
    spark: SparkSession, data_dir: str, index_folder: str | None = None
) -> DataFrame:
    """Find each issue's ten approximate nearest neighbors among the open issues.

    See ``rank_by_similarity`` for how the index is built and shared.
    """
    issues = table(spark, data_dir, "issues")
    return jobs.search_similar_issues(
        issues, index_folder or _shared_index_folder(issues)
    ).rows


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similarity-ranked issues, falling back to the rule-based feed for users who have none."""
    issues, repos = tables(spark, data_dir, "issues", "repos")
    recommendations = feeds.with_details(
        _feeds_by_method(spark, data_dir)["similarity"], issues, ["title"], repos
    )
    return recommendations.select(
        "user_id",
        "position",
        "issue_id",
        "source",
        "match_score",
        "title",
        "repo_name",
        "repo_owner",
    )


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for the rule-based and similarity feeds against the issues users later requested."""
    ground_truth = backtest.get_ground_truth_issues(
        *tables(spark, data_dir, "app_requests", "issues", "enrollments")
    )
    return backtest.compute_ranking_metrics(
        _feeds_by_method(spark, data_dir),
        ground_truth,
        table(spark, data_dir, "app_users"),
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations added or removed after applying the webhook log's issue close and reopen events."""
    users, issues, enrollments = tables(spark, data_dir, *_FEED_INPUTS)
    routed = webhooks.route_deliveries(
        load_webhook_log(spark, data_dir), SAMPLE_POLICY, ["issue"]
    )
    updated_issues = materialize(
        webhooks.with_latest_state(issues, routed).select(
            "id", "difficulty", "language", "state"
        )
    )
    old_feeds, new_feeds = run_in_parallel(
        spark,
        lambda snapshot: feeds.feeds(users, snapshot, enrollments),
        [issues, updated_issues],
    )
    return feeds.diff_feeds(old_feeds, new_feeds)


def embed_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store missing issue sentence embeddings from the word vector table; return the new embeddings."""
    encoder = build_mean_embedding_encoder(table(spark, data_dir, "encoder_tokens"))
    return jobs.embed_issues(
        create_scratch_store(spark, data_dir), encoder
    ).rows.select("issue_id", "encoder", "embedding")


def index_issue_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the issue vector index; return each issue's cell and distance to the cell's centroid."""
    result = jobs.index_issue_vectors(
        table(spark, data_dir, "issues"), scratch_folder(spark, "index")
    )
    return result.rows.drop("vector")


def _index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> VectorIndex:
    issues = table(spark, data_dir, "issues")
    return jobs.load_or_build_index(issues, folder or _shared_index_folder(issues))


def _shared_index_folder(issues: DataFrame) -> str:
    checksum = issues.agg(bit_xor(xxhash64("id", "embedding"))).first()[0]
    return f"{_session_index_root(issues.sparkSession)}/of_{checksum}"


@lru_cache(maxsize=1)
def _session_index_root(spark: SparkSession) -> str:
    return scratch_folder(spark, "indexes")


def _feeds_by_method(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    users, issues, enrollments = tables(spark, data_dir, *_FEED_INPUTS)
    user_feeds = materialize(feeds.feeds(users, issues, enrollments))
    index = _index(spark, data_dir)
    ranked = materialize(
        similarity.rank_by_similarity(
            index, users, issues, enrollments, user_feeds=user_feeds
        )
    )
    return {
        "rules": feeds.explode_feeds(user_feeds),
        "similarity": feeds.with_fallback(ranked, user_feeds),
    }


def _recommendations_with_details(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    users, issues, enrollments = tables(spark, data_dir, *_FEED_INPUTS)
    recommendations = feeds.explode_feeds(feeds.feeds(users, issues, enrollments))
    return feeds.with_details(recommendations, issues, columns).select(
        "user_id", "position", "issue_id", *columns
    )
