"""Backtest recommendation feeds against users' subsequent enrollment requests."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from issuemill.operators.keyed import lookup_join
from issuemill.sources.scratch import materialize

_USER_ISSUE_KEYS = ["user_id", "issue_id"]


def get_ground_truth_issues(
    requests: DataFrame, issues: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Return the distinct requested user-issue pairs eligible for a feed: issue open and user not yet enrolled."""
    requested = (
        requests.filter(col("kind") == "enroll")
        .select(_USER_ISSUE_KEYS)
        .dropna()
        .distinct()
    )
    open_ids = issues.filter(col("state") == "open").select(col("id").alias("issue_id"))
    not_enrolled = requested.join(
        enrollments.select(_USER_ISSUE_KEYS).distinct(), _USER_ISSUE_KEYS, "left_anti"
    )
    return lookup_join(not_enrolled, open_ids, "issue_id", "left_semi")


def compute_ranking_metrics(
    feeds: Mapping[str, DataFrame], ground_truth: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute hit rate, recall and mean reciprocal rank per ``method`` and skill level, for users with ground truth.

    Each method's feed has one row per ``user_id`` and ``issue_id``, with a 1-based ``position``.
    """
    ground_truth, skill_levels = materialize(ground_truth), users.select(
        col("id").alias("user_id"), "skill_level"
    )
    per_method = (
        ground_truth.join(
            feed.select(*_USER_ISSUE_KEYS, "position"), _USER_ISSUE_KEYS, "left"
        ).withColumn("method", lit(method))
        for method, feed in feeds.items()
    )
    per_user = (
        reduce(DataFrame.union, per_method)
        .groupBy("method", "user_id")
        .agg(
            count("*").alias("picked"),
            count("position").alias("shown"),
            F.min("position").alias("first_hit"),
        )
    )
    return (
        per_user.join(skill_levels, "user_id")
        .groupBy("method", "skill_level")
        .agg(
            count("*").alias("users"),
            F.sum("picked").alias("picks"),
            F.sum("shown").alias("hits"),
            (count("first_hit") / count("*")).alias("hit_rate"),
            (F.sum("shown") / F.sum("picked")).alias("recall"),
            avg(zeroifnull(1 / col("first_hit"))).alias("mean_reciprocal_rank"),
        )
    )
