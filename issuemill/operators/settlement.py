"""Compute the points, badges and promotions awarded for accepted contribution claims and streaks.

A user's standing after their n-th accepted claim depends only on n and their opening standing,
so numbering the claims is the only order-dependent step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    zeroifnull,
)

from issuemill.operators.badges import MENTOR_BADGE, MILESTONES, qualifies_as_mentor
from issuemill.operators.keyed import lookup_join
from issuemill.operators.points import POINTS, completions, compute_ledger_totals
from issuemill.operators.running import number_rows

# Badges that a claim can earn, in award order.
CLAIM_BADGES = (*MILESTONES, MENTOR_BADGE)

BADGE_EVENT = "badge_earned"


def compute_opening_standings(
    users: DataFrame, enrollments: DataFrame, ledger: DataFrame, user_badges: DataFrame
) -> DataFrame:
    """Return each user's completion count, points, mentor flag and ``held`` claim badges before settlement."""
    completion_counts = (
        completions(enrollments).groupBy("user_id").agg(count("*").alias("completed"))
    )
    claim_badges = user_badges.filter(col("badge").isin(*CLAIM_BADGES))
    held_badges = claim_badges.groupBy("user_id").agg(
        collect_set("badge").alias("held")
    )
    standings = users.select(col("id").alias("user_id"), "is_mentor")
    for user_stats in (
        completion_counts,
        compute_ledger_totals(ledger).drop("entries"),
        held_badges,
    ):
        standings = standings.join(user_stats, "user_id", "left")
    return standings.fillna(0, ["completed", "points_total"]).withColumn(
        "held", coalesce("held", array())
    )


def reward_events(
    claims: DataFrame, standings: DataFrame, badges: Sequence[str] = CLAIM_BADGES
) -> DataFrame:
    """Build one audit row per points entry and per new badge earned by known users' accepted claims."""
    numbered = number_rows(
        claims, "user_id", ["completed_at", "request_id"], "claim_no"
    )
    claim_no = col("claim_no")

    def build_points_event(reason: str) -> Column:
        return _event_struct(reason, lit(POINTS[reason]), lit(None))

    def build_badge_event(badge: str) -> Column:
        is_newly_earned = (
            _has_earned(badge, claim_no)
            & ~_has_earned(badge, claim_no - 1)
            & ~array_contains("held", badge)
        )
        return when(is_newly_earned, _event_struct(BADGE_EVENT, lit(None), lit(badge)))

    events = array(
        when(
            col("completed") + claim_no == 1, build_points_event("first_contribution")
        ),
        build_points_event("merged_pr"),
        *map(build_badge_event, badges),
    )
    return (
        lookup_join(numbered, standings, "user_id", "inner")
        .select(
            "request_id",
            "user_id",
            "completed_at",
            posexplode(array_compact(events)).alias("index", "event"),
        )
        .select(
            "request_id",
            (col("index") + 1).alias("event_no"),
            "user_id",
            "event.*",
            col("completed_at").alias("created_at"),
        )
    )


def closing_standings(
    claims: DataFrame, standings: DataFrame, badges: Sequence[str] = CLAIM_BADGES
) -> DataFrame:
    """Return each user's standing after all their accepted claims, including the points and badges added."""
    claims_per_user = claims.groupBy("user_id").agg(count("*").alias("claims"))
    claim_count = zeroifnull("claims")
    new_badges = (
        when(_has_earned(badge, claim_count) & ~array_contains("held", badge), badge)
        for badge in badges
    )
    return standings.join(claims_per_user, "user_id", "left").select(
        "user_id",
        (col("completed") + claim_count).alias("completed"),
        _points_added(claim_count).alias("points_added"),
        (col("points_total") + _points_added(claim_count)).alias("points_total"),
        concat_ws(",", *new_badges).alias("new_badges"),
        (col("is_mentor") | _has_earned(MENTOR_BADGE, claim_count)).alias("is_mentor"),
    )


def compute_streak_awards(
    streak_weeks: DataFrame, standings: DataFrame, badges: Sequence[str] = CLAIM_BADGES
) -> DataFrame:
    """Return known users' unrewarded streak weeks, each with the resulting total, ``new_badges`` and mentor flag.

    A user has at most one award per week, so the date range bounds the window partition size.
    """
    award_no = col("award_no")

    def total_points_after(award_count: Column) -> Column:
        return col("points_total") + award_count * POINTS["streak"]

    def has_earned(badge: str, award_count: Column) -> Column:
        return (award_count > 0) & _qualifies_for_badge(
            badge, total_points_after(award_count), col("completed")
        )

    def get_badge_if_new(badge: str) -> Column:
        is_newly_eligible = has_earned(badge, award_no) & ~has_earned(
            badge, award_no - 1
        )
        return when(is_newly_eligible & ~array_contains("held", badge), badge)

    numbered = streak_weeks.withColumn(
        "award_no",
        row_number().over(Window.partitionBy("user_id").orderBy("award_day")),
    )
    return numbered.join(standings, "user_id").select(
        "user_id",
        "award_day",
        lit(POINTS["streak"]).cast("bigint").alias("points"),
        "created_at",
        total_points_after(award_no).alias("points_total"),
        array_compact(array(*map(get_badge_if_new, badges)))
        .cast("array<string>")
        .alias("new_badges"),
        (col("is_mentor") | has_earned(MENTOR_BADGE, award_no)).alias("is_mentor"),
    )


def build_streak_events(awards: DataFrame) -> DataFrame:
    """Build one audit row per award and per new badge from ``compute_streak_awards``, with a null ``request_id``."""
    points_event = _event_struct("streak", col("points"), lit(None))
    badge_events = transform(
        "new_badges", lambda badge: _event_struct(BADGE_EVENT, lit(None), badge)
    )
    exploded = awards.select(
        "user_id",
        "created_at",
        posexplode(array_prepend(badge_events, points_event)).alias("index", "event"),
    )
    request_id = lit(None).cast("bigint").alias("request_id")
    return exploded.select(
        request_id,
        (col("index") + 1).alias("event_no"),
        "user_id",
        "event.*",
        "created_at",
    )


def _points_added(claim_count: Column) -> Column:
    """Return the points earned by a user's first ``claim_count`` claims, given their opening standing."""
    includes_first = (claim_count > 0) & (col("completed") == 0)
    return (
        claim_count * POINTS["merged_pr"]
        + includes_first.cast("int") * POINTS["first_contribution"]
    )


def _has_earned(badge: str, claim_count: Column) -> Column:
    """Return whether a badge is earned after ``claim_count`` claims. False for zero claims, even if already eligible."""
    return (claim_count > 0) & _qualifies_for_badge(
        badge,
        col("points_total") + _points_added(claim_count),
        col("completed") + claim_count,
    )


def _qualifies_for_badge(
    badge: str, points: Column, completion_count: Column
) -> Column:
    return (
        qualifies_as_mentor(points, completion_count)
        if badge == MENTOR_BADGE
        else completion_count >= MILESTONES[badge]
    )


def _event_struct(event_type: str, points: Column, badge: Column) -> Column:
    return struct(
        lit(event_type).alias("event_type"),
        points.cast("bigint").alias("points"),
        badge.cast("string").alias("badge"),
    )
