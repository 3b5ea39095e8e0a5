"""The badge catalog and the rules for deriving badges and mentor promotions from stored user history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit, when

from issuemill.functions.times import newest_first
from issuemill.operators.keyed import first_per_key, lookup_join, top_per_key
from issuemill.operators.points import (
    completion_order,
    completions,
    is_rewarded,
    compute_streak_weeks,
)
from issuemill.operators.running import (
    with_running_aggregates,
    number_rows,
    running_sum,
)
from issuemill.sources.schemas import SCHEMAS
from issuemill.sources.scratch import materialize


@dataclass(frozen=True)
class Badge:
    """A catalog entry. ``badge`` is the trigger name, which tables use as the badge's key."""

    id: int
    badge: str
    name: str
    description: str


# The service's badges.
BADGE_CATALOG = (
    Badge(1, "first_enrollment", "First Step", "Enrolled in your first GitHub issue"),
    Badge(2, "first_pr_merged", "First Merge", "Got your first pull request merged"),
    Badge(3, "5_prs_merged", "On a Roll", "Merged 5 pull requests"),
    Badge(4, "10_prs_merged", "Open Source Hero", "Merged 10 pull requests"),
    Badge(
        5, "mentor_promoted", "Mentor", "Promoted to mentor — 500pts + 10 merged PRs"
    ),
    Badge(6, "7_day_streak", "Week Warrior", "Maintained a 7-day contribution streak"),
    Badge(
        7,
        "helped_mentee",
        "Helper",
        "Helped a mentee complete their first contribution",
    ),
    Badge(
        8,
        "3_languages_contributed",
        "Polyglot",
        "Contributed to issues in 3 different languages",
    ),
)

# Number of completions required for each milestone badge.
MILESTONES = {"first_pr_merged": 1, "5_prs_merged": 5, "10_prs_merged": 10}

MENTOR_BADGE = "mentor_promoted"
MENTOR_POINTS = 500
MENTOR_COMPLETIONS = 10

# Ledger entry reasons that trigger a promotion check.
PROMOTION_REASONS = ("merged_pr", "streak")

FIRST_STEP_BADGE = "first_enrollment"
STREAK_BADGE = "7_day_streak"
POLYGLOT_BADGE = "3_languages_contributed"
POLYGLOT_LANGUAGES = 3


def build_catalog_table(
    spark: SparkSession, catalog: Sequence[Badge] = BADGE_CATALOG
) -> DataFrame:
    """Return the badge catalog as a DataFrame."""
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(badge) for badge in catalog]),
        SCHEMAS["badges"].struct,
    )


def qualifies_as_mentor(points: Column, completion_count: Column) -> Column:
    return (points >= MENTOR_POINTS) & (completion_count >= MENTOR_COMPLETIONS)


def exclude_held_badges(earned: DataFrame, user_badges: DataFrame) -> DataFrame:
    """Drop rows whose ``user_id`` already holds the ``badge``."""
    return earned.join(
        user_badges.select("user_id", "badge").distinct(),
        ["user_id", "badge"],
        "left_anti",
    )


def get_earned_badges(
    user_badges: DataFrame, catalog: Sequence[Badge] = BADGE_CATALOG
) -> DataFrame:
    """Return each user's badges joined to the catalog, ranked newest first."""
    catalog_df = build_catalog_table(
        user_badges.sparkSession, catalog
    ).withColumnRenamed("id", "badge_id")
    known_badges = user_badges.filter(
        col("badge").isin([entry.badge for entry in catalog])
    )
    ranked = number_rows(
        known_badges, "user_id", [newest_first("earned_at"), "id"], "position"
    )
    return ranked.join(broadcast(catalog_df), "badge").select(
        "user_id",
        col("position").cast("int"),
        "badge_id",
        "name",
        "description",
        "earned_at",
    )


def milestone_badges(
    enrollments: DataFrame, users: DataFrame, user_badges: DataFrame
) -> DataFrame:
    """Find unawarded milestone badges, each dated by the first rewarded completion at or past its milestone."""
    completed = completions(enrollments).select(
        "id", "user_id", "completed_at", is_rewarded().alias("paid")
    )
    rewarded = number_rows(
        completed, "user_id", completion_order(), "completions"
    ).filter("paid")
    reached_badges = array(
        *(
            when(col("completions") >= threshold, badge)
            for badge, threshold in MILESTONES.items()
        )
    )
    qualifying_events = rewarded.select(
        "user_id",
        explode(reached_badges).alias("badge"),
        col("id").alias("enrollment_id"),
        "completions",
        col("completed_at").alias("earned_at"),
    )
    earned = first_per_key(
        qualifying_events.dropna(subset=["badge"]),
        ["user_id", "badge"],
        ["completions"],
    )
    return exclude_held_badges(_filter_known_users(earned, users), user_badges)


def participation_badges(
    enrollments: DataFrame, issues: DataFrame, users: DataFrame, user_badges: DataFrame
) -> DataFrame:
    """Find unawarded badges for a first enrollment and for completions in three languages."""
    first_enrollments = (
        enrollments.groupBy("user_id")
        .agg(F.min("enrolled_at").alias("earned_at"))
        .dropna()
    )
    languages = issues.filter(col("language") != "").select(
        col("id").alias("issue_id"), "language"
    )
    completed = lookup_join(
        completions(enrollments).dropna(subset=["completed_at"]),
        languages,
        "issue_id",
        "inner",
    )
    first_per_language = completed.groupBy("user_id", "language").agg(
        F.min("completed_at").alias("earned_at")
    )
    earliest = top_per_key(
        first_per_language, "user_id", ["earned_at"], POLYGLOT_LANGUAGES
    )
    polyglots = earliest.filter(col("position") == POLYGLOT_LANGUAGES)
    earned = first_enrollments.select(
        "user_id", lit(FIRST_STEP_BADGE).alias("badge"), "earned_at"
    ).union(polyglots.select("user_id", lit(POLYGLOT_BADGE), "earned_at"))
    return exclude_held_badges(_filter_known_users(earned, users), user_badges)


def streak_badges(
    enrollments: DataFrame, users: DataFrame, user_badges: DataFrame
) -> DataFrame:
    """Find unawarded streak badges, each dated by the first completion on the day the streak was reached."""
    first_streaks = (
        compute_streak_weeks(enrollments)
        .groupBy("user_id")
        .agg(F.min("created_at").alias("earned_at"))
    )
    earned = first_streaks.select(
        "user_id", lit(STREAK_BADGE).alias("badge"), "earned_at"
    )
    return exclude_held_badges(_filter_known_users(earned, users), user_badges)


def mentor_promotions(
    users: DataFrame, ledger: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Find non-mentors who have qualified for promotion, with the first qualifying ledger entry for each."""
    completed = (
        completions(enrollments)
        .select("user_id", "id", col("completed_at").alias("created_at"))
        .dropna()
    )
    experienced_users = (
        completed.groupBy("user_id")
        .count()
        .filter(col("count") >= MENTOR_COMPLETIONS)
        .drop("count")
    )
    candidates = _filter_known_users(experienced_users, users.filter(~col("is_mentor")))
    entries = ledger.select("user_id", "id", "created_at", "points", "reason").dropna(
        subset=["created_at"]
    )
    timeline = lookup_join(
        entries.unionByName(completed, allowMissingColumns=True),
        candidates,
        "user_id",
        "left_semi",
    )
    is_ledger_entry = col("points").isNotNull()
    aggregates = {
        "balance": running_sum(col("points")),
        "completions": running_sum(~is_ledger_entry),
    }
    qualified = with_running_aggregates(
        materialize(timeline),
        "user_id",
        ["created_at", is_ledger_entry, "id"],
        aggregates,
    ).filter(
        col("reason").isin(*PROMOTION_REASONS)
        & qualifies_as_mentor(col("balance"), col("completions"))
    )
    qualifying_events = qualified.select(
        "user_id",
        col("id").alias("entry_id"),
        col("created_at").alias("promoted_at"),
        "balance",
        "completions",
    )
    return first_per_key(qualifying_events, ["user_id"], ["promoted_at", "entry_id"])


def _filter_known_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.join(users.select(col("id").alias("user_id")), "user_id", "left_semi")
