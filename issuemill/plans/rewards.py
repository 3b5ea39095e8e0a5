"""Queries on points, badges and mentors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.jobs import rewards as jobs
from issuemill.operators import badges, points, users
from issuemill.plans.context import create_scratch_store, table, tables
from issuemill.plans.enrollments import enrollment_lifecycle


def points_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total points and ledger entry count."""
    app_users, ledger = tables(spark, data_dir, "app_users", "points_log")
    return points.get_user_totals(app_users, points.compute_ledger_totals(ledger))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by total points."""
    return points.leaderboard(points_totals(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user with their points and counts of completions, active enrollments and badges."""
    return users.build_user_profiles(
        *tables(
            spark, data_dir, "app_users", "enrollments", "user_badges", "points_log"
        )
    )


def earned_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's badges, newest first."""
    return badges.get_earned_badges(table(spark, data_dir, "user_badges")).drop(
        "description"
    )


def points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs to build the points ledger with running balances."""
    return points.points_ledger(enrollment_lifecycle(spark, data_dir))


def reconcile_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with missing or duplicate awards in the ledger."""
    return points.reconcile_points(
        *tables(spark, data_dir, "enrollments", "points_log")
    )


def contribution_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's streaks of at least seven consecutive days with a completed contribution."""
    return points.contribution_streaks(table(spark, data_dir, "enrollments"))


def award_streak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award points for each streak week not yet credited; return each award with the user's resulting standing."""
    return jobs.award_streak_points(create_scratch_store(spark, data_dir)).rows


def settle_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the logged contribution claims and return every user's updated standing."""
    store = create_scratch_store(spark, data_dir)
    return jobs.settle_rewards(store, store.read("app_requests")).rows


def reward_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the logged contribution claims and return the resulting audit table."""
    store = create_scratch_store(spark, data_dir)
    jobs.settle_rewards(store, store.read("app_requests"))
    return store.read("reward_events")


def milestone_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing badges for 1, 5 and 10 merged contributions."""
    return jobs.backfill_milestone_badges(create_scratch_store(spark, data_dir)).rows


def participation_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award missing badges for a first enrollment and for contributions in three languages."""
    return jobs.award_participation_badges(create_scratch_store(spark, data_dir)).rows


def streak_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award missing badges for seven-day contribution streaks."""
    return jobs.award_streak_badges(create_scratch_store(spark, data_dir)).rows


def mentor_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote eligible users to mentor and return when each qualified."""
    return jobs.promote_mentors(create_scratch_store(spark, data_dir)).rows
