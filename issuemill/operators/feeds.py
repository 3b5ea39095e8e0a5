"""Batch rule-based recommendations for all users, and the app views derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from issuemill.functions.text import null_to_empty
from issuemill.functions.times import timestamp_literal, whole_days_between
from issuemill.operators.keyed import (
    broadcast_if_small,
    last_per_key,
    lookup_join,
    top_per_key,
)
from issuemill.operators.shelves import (
    ANY_LANGUAGE,
    POOL_KEYS,
    get_first_available_issues,
    build_candidate_pools,
)
from issuemill.sources.scratch import materialize

FEED_SIZE = 10
MAX_PAGE_SIZE = 50

# Default match score for candidates that no model has scored.
NEUTRAL_SCORE = 0.75

# Wildcard facet value that disables the filter.
ALL = "all"

_MAX_BROADCAST_ISSUES = 1_000_000


def exact_language() -> Column:
    """Return the user's language preference as a single-element array, without splitting on commas."""
    return array(null_to_empty("primary_language"))


def language_list() -> Column:
    """Split the comma-separated language preference sent by onboarding into an array."""
    return transform(
        split(null_to_empty("primary_language"), ","), lambda language: trim(language)
    )


def feeds(
    users: DataFrame,
    issues: DataFrame,
    enrollments: DataFrame,
    size: int = FEED_SIZE,
    languages: Column | None = None,
) -> DataFrame:
    """Return one row per non-empty feed: the first open ``issue_ids`` at the user's level that they never enrolled in.

    If any candidate is in one of the user's ``languages``, the feed is restricted to those languages
    and ``in_list`` is true. A short feed is not padded with issues from other languages.
    """
    user_pools = _get_user_pools(
        users, exact_language() if languages is None else languages
    )
    is_preferred = col("shelf_language") != ANY_LANGUAGE
    pool_candidates = get_first_available_issues(
        user_pools, build_candidate_pools(issues), enrollments, size
    )
    # Each user has one short list per preferred language, plus one for the any-language pool.
    candidates = pool_candidates.groupBy("user_id").agg(
        flatten(collect_list(when(is_preferred, col("issue_ids")))).alias("preferred"),
        flatten(collect_list(when(~is_preferred, col("issue_ids")))).alias("others"),
    )
    has_preferred = F.size("preferred") > 0
    issue_ids = when(
        has_preferred, F.slice(sort_array("preferred"), 1, size)
    ).otherwise(col("others"))
    return candidates.filter(F.size("others") > 0).select(
        "user_id", issue_ids.alias("issue_ids"), has_preferred.alias("in_list")
    )


def explode_feeds(user_feeds: DataFrame) -> DataFrame:
    """Explode feeds into one row per user and issue, with a 1-based ``position``."""
    exploded = user_feeds.select(
        "user_id", posexplode("issue_ids").alias("index", "issue_id"), "in_list"
    )
    return exploded.select(
        "user_id", (col("index") + 1).alias("position"), "issue_id", "in_list"
    )


def rank_candidates(
    candidates: DataFrame, size: int = FEED_SIZE, score: Column | None = None
) -> DataFrame:
    """Return each user's top (``user_id``, ``issue_id``) candidates, with ``match_score`` and ``position``.

    Intended for externally supplied candidates and scores. Without a score, all tie and the lowest ids rank first.
    """
    scored = candidates.withColumn(
        "match_score", lit(NEUTRAL_SCORE) if score is None else score
    )
    return top_per_key(scored, "user_id", [desc("match_score"), "issue_id"], size)


def with_details(
    recommendations: DataFrame,
    issues: DataFrame,
    columns: Sequence[str],
    repos: DataFrame | None = None,
    repo_columns: Sequence[str] = ("name", "owner"),
) -> DataFrame:
    """Join recommendations to their open issues and add ``repo_``-prefixed columns, which are null for a missing repo.

    Feeds mostly share a small set of issues regardless of the number of users, so details are built for
    those issues only and broadcast if small enough. ``recommendations`` is read twice.
    """
    recommended_ids = broadcast_if_small(
        recommendations.select("issue_id").distinct(), _MAX_BROADCAST_ISSUES
    )
    open_issues = issues.filter(col("state") == "open").withColumnRenamed(
        "id", "issue_id"
    )
    details = open_issues.join(recommended_ids, "issue_id", "left_semi").select(
        "issue_id", "repo_id", *columns
    )
    if repos is not None:
        repo_details = repos.select(
            *(col(name).alias(f"repo_{name}") for name in ("id", *repo_columns))
        )
        details = lookup_join(details, repo_details, "repo_id")
    return lookup_join(
        recommendations,
        broadcast_if_small(details.drop("repo_id"), _MAX_BROADCAST_ISSUES),
        "issue_id",
        "inner",
    )


def recommend_issues(
    users: DataFrame,
    issues: DataFrame,
    enrollments: DataFrame,
    repos: DataFrame,
    size: int = FEED_SIZE,
) -> DataFrame:
    """Return every user's feed as one row per issue, with the details needed for display."""
    detail_columns = ("title", "difficulty", "language")
    enriched = with_details(
        explode_feeds(feeds(users, issues, enrollments, size)),
        issues,
        detail_columns,
        repos,
    )
    return enriched.select(
        "user_id", "position", "issue_id", *detail_columns, "repo_name", "repo_owner"
    )


def paginate_matches(
    users: DataFrame,
    issues: DataFrame,
    enrollments: DataFrame,
    language: str | None,
    offset: int,
    limit: int,
) -> DataFrame:
    """Return one page of each user's available issues, optionally filtered by language, with the total count."""
    return _paginate_pools(
        _get_user_pools(users, array()),
        _build_any_language_pools(issues, language),
        enrollments,
        offset,
        limit,
    ).select(
        "user_id",
        "total",
        zeroifnull(array_size("issue_ids")).alias("page_size"),
        concat_ws(",", col("issue_ids").cast("array<string>")).alias("issue_ids"),
    )


def recommendation_cards(
    users: DataFrame,
    issues: DataFrame,
    enrollments: DataFrame,
    repos: DataFrame,
    as_of: datetime,
    language: str | None = None,
    offset: int = 0,
    limit: int = FEED_SIZE,
) -> DataFrame:
    """Return one page of each user's matches, with all display fields and the ``total`` match count.

    Matches are the user's feed candidates or, if ``language`` is given, their available issues in that
    language. ``days_open`` counts whole days up to ``as_of``, and is 0 if the issue's age is unknown.
    """
    if language is None:
        pages = _paginate_pools(
            _get_user_pools(users, exact_language()),
            build_candidate_pools(issues),
            enrollments,
            offset,
            limit,
        )
        pages = last_per_key(
            pages.filter(col("total") > 0),
            ["user_id"],
            [col("shelf_language") != ANY_LANGUAGE],
        )
    else:
        pages = _paginate_pools(
            _get_user_pools(users, array()),
            _build_any_language_pools(issues, language),
            enrollments,
            offset,
            limit,
        )
    exploded = materialize(pages).select(
        "user_id", "total", posexplode("issue_ids").alias("index", "issue_id")
    )
    detail_columns = (
        "title",
        "description",
        "difficulty",
        "language",
        "state",
        "github_url",
        "comment_count",
    )
    return with_details(
        exploded, issues, [*detail_columns, "created_at"], repos, ["full_name", "stars"]
    ).select(
        "user_id",
        (col("index") + offset + 1).alias("position"),
        "total",
        "issue_id",
        *detail_columns,
        greatest(
            whole_days_between("created_at", timestamp_literal(as_of)), lit(0)
        ).alias("days_open"),
        "repo_full_name",
        "repo_stars",
    )


def filter_feed(
    recommendations: DataFrame, facets: Sequence[tuple[str, str]]
) -> DataFrame:
    """Filter recommendations by each (difficulty, language) facet pair in one pass, keeping the original positions."""
    facet_pairs = array(
        *(
            struct(
                lit(difficulty).alias("difficulty_facet"),
                lit(language).alias("language_facet"),
            )
            for difficulty, language in facets
        )
    )
    matches_difficulty = col("difficulty_facet").isin(ALL, lower("difficulty"))
    matches_language = col("language_facet").isin(ALL, col("language"))
    return recommendations.select(inline(facet_pairs), "*").filter(
        matches_difficulty & matches_language
    )


def get_feed_languages(recommendations: DataFrame) -> DataFrame:
    """Return the languages in each user's feed, with the position at which each first appears."""
    with_language = recommendations.filter(col("language") != "")
    return with_language.groupBy("user_id", "language").agg(
        F.min("position").alias("first_position")
    )


def diff_feeds(old_feeds: DataFrame, new_feeds: DataFrame) -> DataFrame:
    """Return the issues 'removed' from or 'added' to each user's feed, with their old or new position respectively."""
    joined = old_feeds.select("user_id", col("issue_ids").alias("removed")).join(
        new_feeds.select("user_id", col("issue_ids").alias("added")), "user_id", "full"
    )
    comparisons = array(
        *(
            struct(
                lit(change).alias("change"),
                col(change).alias("own"),
                col(other).alias("other"),
            )
            for change, other in (("removed", "added"), ("added", "removed"))
        )
    )
    exploded = joined.select("user_id", inline(comparisons)).select(
        "*", posexplode("own").alias("index", "issue_id")
    )
    is_shared = coalesce(array_contains("other", col("issue_id")), lit(False))
    return exploded.filter(~is_shared).select(
        "user_id", "issue_id", "change", (col("index") + 1).alias("position")
    )


def with_fallback(model_rankings: DataFrame, user_feeds: DataFrame) -> DataFrame:
    """Return ``model_rankings`` for users that have any, falling back to the rule-based feed for the rest."""
    fallback_feeds = user_feeds.join(
        model_rankings.filter(col("position") == 1).select("user_id"),
        "user_id",
        "left_anti",
    )
    rule_rankings = (
        explode_feeds(fallback_feeds).drop("in_list").withColumn("source", lit("rules"))
    )
    return model_rankings.withColumn("source", lit("model")).unionByName(
        rule_rankings, allowMissingColumns=True
    )


def _get_user_pools(users: DataFrame, languages: Column) -> DataFrame:
    """Map each user to their candidate pools: one per preferred language, plus the any-language pool."""
    return users.select(
        col("id").alias("user_id"),
        col("skill_level").alias("difficulty"),
        explode(array_union(languages, array(lit(ANY_LANGUAGE)))).alias(
            "shelf_language"
        ),
    )


def _build_any_language_pools(issues: DataFrame, language: str | None) -> DataFrame:
    """Build only the any-language pools, optionally restricted to issues in ``language``."""
    filtered = (
        issues if language is None else issues.filter(col("language") == language)
    )
    return build_candidate_pools(filtered.withColumn("language", lit(ANY_LANGUAGE)))


def _paginate_pools(
    user_pools: DataFrame,
    pools: DataFrame,
    enrollments: DataFrame,
    offset: int,
    limit: int,
) -> DataFrame:
    """Return, per user and pool, one page of the ``issue_ids`` the user never enrolled in and their ``total`` count."""
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be from 1 to {MAX_PAGE_SIZE}, not {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, but is {offset}")
    pages = get_first_available_issues(user_pools, pools, enrollments, limit, offset)
    pool_sizes = broadcast_if_small(
        pools.groupBy(*POOL_KEYS).agg(count("*").alias("stock"))
    )
    enrolled = lookup_join(
        enrollments.select("user_id", "issue_id"), pools, "issue_id", "inner"
    )
    enrolled_counts = enrolled.groupBy("user_id", *POOL_KEYS).agg(
        count_distinct("issue_id").alias("taken")
    )
    join_keys = ["user_id", *POOL_KEYS]
    with_counts = lookup_join(
        user_pools.join(enrolled_counts, join_keys, "left").join(
            pages, join_keys, "left"
        ),
        pool_sizes,
        POOL_KEYS,
    )
    return with_counts.select(
        *join_keys,
        (zeroifnull("stock") - zeroifnull("taken")).alias("total"),
        "issue_ids",
    )
