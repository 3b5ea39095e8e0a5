"""Rank issues from a saved vector index by similarity to a user's enrollment history or to another issue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, count, lit, when

from issuemill.functions.vectors import aggregate_elementwise, is_usable, l2_normalize
from issuemill.operators.cell_search import CellSearch, SearchSettings
from issuemill.operators.cells import normalize_embeddings
from issuemill.operators.feeds import FEED_SIZE, feeds
from issuemill.operators.keyed import lookup_join
from issuemill.operators.shelves import ANY_LANGUAGE, POOL_KEYS, build_candidate_pools
from issuemill.sources.scratch import materialize
from issuemill.sources.vector_index import VectorIndex


def build_user_embeddings(enrollments: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the L2-normalized mean embedding (``vector``) and count (``load``) of each user's distinct issues."""
    embeddings = issues.filter(is_usable("embedding")).select(
        col("id").alias("issue_id"), "embedding"
    )
    history = lookup_join(
        enrollments.select("user_id", "issue_id").distinct(),
        embeddings,
        "issue_id",
        "inner",
    )
    sums = history.groupBy("user_id").agg(
        aggregate_elementwise(F.sum, "embedding").alias("total"),
        count("*").alias("load"),
    )
    is_zero = (array_min("total") == 0) & (array_max("total") == 0)
    return sums.filter(~is_zero).select(
        "user_id", l2_normalize("total").alias("vector"), "load"
    )


def rank_by_similarity(
    index: VectorIndex,
    users: DataFrame,
    issues: DataFrame,
    enrollments: DataFrame,
    size: int = FEED_SIZE,
    exact: bool = True,
    search: SearchSettings = SearchSettings(),
    user_feeds: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top indexed candidates by ``match_score``, (1 + cosine) / 2, breaking ties by lowest id.

    Candidates come from the rule-based feed before truncation; pass ``user_feeds`` if already computed.
    They reflect the current issue state, so closing or rating an issue does not require rebuilding the index.
    """
    user_feeds = (
        feeds(users, issues, enrollments, size=1) if user_feeds is None else user_feeds
    )
    users_with_embeddings = users.withColumnRenamed("id", "user_id").join(
        build_user_embeddings(enrollments, issues), "user_id"
    )
    queries = users_with_embeddings.join(user_feeds, "user_id").select(
        col("user_id").alias("query_id"),
        col("skill_level").alias("difficulty"),
        when(col("in_list"), col("primary_language"))
        .otherwise(ANY_LANGUAGE)
        .alias("shelf_language"),
        "vector",
        "load",
    )
    enrolled_pairs = enrollments.select(
        col("user_id").alias("query_id"), col("issue_id").alias("item_id")
    ).distinct()
    searcher = CellSearch(
        index,
        build_candidate_pools(issues).withColumnRenamed("issue_id", "item_id"),
        POOL_KEYS,
        enrolled_pairs,
        size,
        search,
    )
    return searcher.best(materialize(queries), exact).toDF(
        "user_id", "position", "issue_id", "match_score"
    )


def find_similar_issues(
    index: VectorIndex,
    queries: DataFrame,
    issues: DataFrame,
    size: int = FEED_SIZE,
    exact: bool = False,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the nearest open, indexed issues for each ``id`` with a usable ``embedding``, excluding self-matches."""
    query_vectors = normalize_embeddings(queries).select(
        col("id").alias("query_id"), "vector"
    )
    query_vectors = materialize(query_vectors).withColumns(
        {"state": lit("open"), "load": lit(1)}
    )
    candidates = issues.filter(col("state") == "open").select(
        col("id").alias("item_id"), "state"
    )
    self_pairs = query_vectors.select("query_id", col("query_id").alias("item_id"))
    matches = CellSearch(
        index, candidates, ["state"], self_pairs, size, search, most_barred=1
    ).best(query_vectors, exact)
    return matches.toDF("issue_id", "position", "similar_issue_id", "match_score")
