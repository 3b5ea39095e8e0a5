"""User accounts: logins, profile updates and per-user activity summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from issuemill.domain import TIERS
from issuemill.operators.keyed import last_per_key, lookup_join
from issuemill.operators.points import compute_ledger_totals

# A login that omits one of these columns does not overwrite the stored value.
CONTACT_COLUMNS = ("email", "avatar_url")


def request_order() -> Column:
    """Return the sort key that orders requests as the service processes them."""
    return struct("requested_at", "request_id")


def summarize_logins(requests: DataFrame) -> DataFrame:
    """Aggregate logins into one row per account, with its ``first`` and ``latest`` login details."""
    logins = requests.filter(col("kind") == "login").dropna(
        subset=["github_id", "github_username"]
    )
    latest_contacts = (
        max_by(name, when(col(name) != "", request_order())).alias(name)
        for name in CONTACT_COLUMNS
    )
    return logins.groupBy("github_id").agg(
        min_by(struct("requested_at", *CONTACT_COLUMNS), request_order()).alias(
            "first"
        ),
        struct(
            max_by("github_username", request_order()).alias("github_username"),
            *latest_contacts,
        ).alias("latest"),
    )


def get_refreshed_users(login_summaries: DataFrame, users: DataFrame) -> DataFrame:
    """Return the stored users who logged in, with their latest username, email and avatar."""
    updated_columns = {
        name: coalesce(col("latest")[name], name)
        for name in ("github_username", *CONTACT_COLUMNS)
    }
    return (
        lookup_join(users, login_summaries, "github_id", "inner")
        .withColumns(updated_columns)
        .select(users.columns)
    )


def get_new_users(login_summaries: DataFrame, users: DataFrame) -> DataFrame:
    """Return the accounts that logged in for the first time, as beginners with no id assigned yet."""
    return login_summaries.join(
        users.select("github_id").distinct(), "github_id", "left_anti"
    ).select(
        "github_id",
        "latest.github_username",
        *(
            coalesce(col("latest")[name], col("first")[name]).alias(name)
            for name in CONTACT_COLUMNS
        ),
        lit(TIERS[0]).alias("skill_level"),
        lit(False).alias("is_mentor"),
        col("first.requested_at").alias("created_at"),
    )


def with_latest_preferences(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all users with their latest valid skill level and language update applied, and its ``changed_at`` time."""
    changes = requests.filter(
        (col("kind") == "profile") & col("skill_level").isin(*TIERS)
    ).select(
        col("user_id").alias("id"),
        struct("skill_level", "primary_language").alias("choice"),
        "requested_at",
        "request_id",
    )
    latest_changes = last_per_key(
        changes.dropna(subset=["id"]), ["id"], [request_order()]
    )
    was_changed = col("choice").isNotNull()
    updated_columns = {
        name: when(was_changed, col("choice")[name]).otherwise(col(name))
        for name in ("skill_level", "primary_language")
    }
    updated_users = users.join(latest_changes, "id", "left").withColumns(
        updated_columns
    )
    return updated_users.select(*users.columns, col("requested_at").alias("changed_at"))


def build_user_profiles(
    users: DataFrame, enrollments: DataFrame, user_badges: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return every user with their total points and counts of completions, active enrollments and badges."""
    enrollment_counts = enrollments.groupBy("user_id").agg(
        count_if(col("status") == "completed").alias("completed_contributions"),
        count_if(col("status") == "enrolled").alias("active_enrollments"),
    )
    badge_counts = user_badges.groupBy("user_id").agg(count("*").alias("badges_earned"))
    profiles = users.select(
        col("id").alias("user_id"),
        col("github_username").alias("username"),
        "skill_level",
        "primary_language",
        "is_mentor",
    )
    for user_metrics in (
        compute_ledger_totals(ledger).drop("entries"),
        enrollment_counts,
        badge_counts,
    ):
        profiles = profiles.join(user_metrics, "user_id", "left")
    return profiles.fillna(
        0,
        [
            "points_total",
            "completed_contributions",
            "active_enrollments",
            "badges_earned",
        ],
    )
