"""Jobs that award points, badges and mentor status in the store."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit

from issuemill.jobs.entities import build_insert_change
from issuemill.jobs.outcome import JobResult, log
from issuemill.operators import badges, enrollments, points, settlement
from issuemill.operators.keyed import last_per_key
from issuemill.session import run_in_parallel
from issuemill.sources.scratch import materialize
from issuemill.sources.store import INSERT, REPLACE, UPSERT, Change, Store

_EVENT_ORDER = ("created_at", "request_id", "user_id", "event_no")


def settle_rewards(store: Store, requests: DataFrame) -> JobResult:
    """Verify the contribution claims in ``requests``, complete their enrollments, and record the rewards.

    Enrollments, ledger, badges, mentor flags, standings and the audit log are updated in one commit.
    A replayed claim earns nothing because its enrollment is already completed. The result contains
    every user's closing standing.
    """
    users = store.read("app_users")
    existing = store.read("enrollments")
    accepted = enrollments.verify_contributions(requests, existing).dropna(
        subset=["completed_at"]
    )
    standings = settlement.compute_opening_standings(
        users, existing, store.read("points_log"), store.read("user_badges")
    )
    claims, opening = run_in_parallel(store.spark, materialize, [accepted, standings])
    known_badges = _filter_known_badges(store, settlement.CLAIM_BADGES)
    results = (
        step(claims, opening, known_badges)
        for step in (settlement.reward_events, settlement.closing_standings)
    )
    events, closing = run_in_parallel(store.spark, materialize, results)

    completed = claims.select(
        col("enrollment_id").alias("id"),
        lit("completed").alias("status"),
        "completed_at",
    )
    store.commit(
        Change(
            UPSERT,
            "enrollments",
            existing.drop("status", "completed_at").join(completed, "id"),
        ),
        *_build_audit_changes(store, events),
        _build_mentor_upsert(users, closing.filter("is_mentor")),
        Change(REPLACE, "user_standings", closing),
    )
    return JobResult(closing)


def award_streak_points(store: Store) -> JobResult:
    """Award points for each full streak week not yet in the ledger, and record the resulting badges and promotions.

    Ledger entries are dated on the award day, which lets later runs detect weeks already rewarded. The
    result contains one row per award, with the user's standing after it.
    """
    users, enrollments_df, ledger = map(
        store.read, ("app_users", "enrollments", "points_log")
    )
    standings = settlement.compute_opening_standings(
        users, enrollments_df, ledger, store.read("user_badges")
    )
    known_badges = _filter_known_badges(store, settlement.CLAIM_BADGES)
    awards = materialize(
        settlement.compute_streak_awards(
            points.get_unrewarded_streak_weeks(enrollments_df, ledger),
            standings,
            known_badges,
        )
    )
    store.commit(
        *_build_audit_changes(store, settlement.build_streak_events(awards)),
        _build_mentor_upsert(users, awards.filter("is_mentor")),
        Change(
            UPSERT, "user_standings", last_per_key(awards, ["user_id"], ["award_day"])
        ),
    )
    return JobResult(awards.withColumn("new_badges", array_join("new_badges", ",")))


def backfill_milestone_badges(store: Store) -> JobResult:
    """Award the milestone badges that users earned but never received."""
    earned = badges.milestone_badges(
        store.read("enrollments"), store.read("app_users"), store.read("user_badges")
    )
    return _award_badges(store, earned, badges.MILESTONES)


def award_participation_badges(store: Store) -> JobResult:
    """Award the missing badges for a first enrollment and for contributions in three languages."""
    earned = badges.participation_badges(
        *map(store.read, ("enrollments", "issues", "app_users", "user_badges"))
    )
    return _award_badges(
        store, earned, [badges.FIRST_STEP_BADGE, badges.POLYGLOT_BADGE]
    )


def award_streak_badges(store: Store) -> JobResult:
    """Award the missing badges for seven consecutive days of contributions."""
    earned = badges.streak_badges(
        *map(store.read, ("enrollments", "app_users", "user_badges"))
    )
    return _award_badges(store, earned, [badges.STREAK_BADGE])


def promote_mentors(store: Store) -> JobResult:
    """Promote eligible users to mentor, and award the mentor badge to those who do not have it yet."""
    users = store.read("app_users")
    promotions = materialize(
        badges.mentor_promotions(
            users, store.read("points_log"), store.read("enrollments")
        )
    )
    earned = promotions.withColumns(
        {"badge": lit(badges.MENTOR_BADGE), "earned_at": col("promoted_at")}
    )
    new_badges = badges.exclude_held_badges(earned, store.read_or_empty("user_badges"))
    store.commit(
        _build_mentor_upsert(users, promotions),
        _build_badge_insert(store, new_badges, [badges.MENTOR_BADGE]),
    )
    return JobResult(promotions)


def _build_audit_changes(store: Store, events: DataFrame) -> list[Change]:
    """Build the inserts that record reward events in the audit log, the points ledger and ``user_badges``."""
    ledger_entries = events.dropna(subset=["points"]).withColumn(
        "reason", col("event_type")
    )
    new_badges = events.dropna(subset=["badge"]).withColumn(
        "earned_at", col("created_at")
    )
    new_rows = {"points_log": ledger_entries, "user_badges": new_badges}
    inserts = run_in_parallel(
        store.spark,
        lambda table: build_insert_change(store, table, new_rows[table], _EVENT_ORDER),
        new_rows,
    )
    return [*inserts, Change(INSERT, "reward_events", events)]


def _filter_known_badges(store: Store, badge_names: Collection[str]) -> list[str]:
    """Keep the names found in the store's catalog (or the built-in one if it has none) and warn about the rest."""
    if store.has("badges"):
        entries = (
            store.read("badges")
            .filter(col("badge").isin(*badge_names))
            .select("badge")
            .distinct()
            .collect()
        )
    else:
        entries = badges.BADGE_CATALOG
    known_badges = {entry.badge for entry in entries}
    for badge in badge_names:
        if badge not in known_badges:
            log.warning("The badge %s is not in the catalog and is not awarded", badge)
    return [badge for badge in badge_names if badge in known_badges]


def _award_badges(
    store: Store, earned: DataFrame, badge_names: Collection[str]
) -> JobResult:
    change = _build_badge_insert(store, earned, badge_names)
    store.commit(change)
    return JobResult(change.rows.drop("id"))


def _build_badge_insert(
    store: Store, earned: DataFrame, badge_names: Collection[str]
) -> Change:
    valid_awards = earned.filter(
        col("badge").isin(_filter_known_badges(store, badge_names))
    )
    return build_insert_change(
        store, "user_badges", valid_awards, ["earned_at", "user_id", "badge"]
    )


def _build_mentor_upsert(users: DataFrame, mentors: DataFrame) -> Change:
    promoted = users.filter(~col("is_mentor")).join(
        mentors.select(col("user_id").alias("id")), "id", "left_semi"
    )
    return Change(UPSERT, "app_users", promoted.withColumn("is_mentor", lit(True)))
