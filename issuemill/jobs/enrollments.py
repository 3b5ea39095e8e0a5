"""Jobs that create, withdraw and expire enrollments in the store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from issuemill.jobs.outcome import JobResult
from issuemill.jobs.webhooks import (
    route_merge_log,
    build_merge_changes,
    build_notification_change,
)
from issuemill.operators import enrollments, notifications
from issuemill.operators.enrollments import STALE_AFTER_DAYS
from issuemill.operators.keyed import lookup_join
from issuemill.operators.webhooks import SignaturePolicy
from issuemill.sources.scratch import materialize
from issuemill.sources.store import INSERT, UPSERT, Change, Store


def enroll_users(store: Store, requests: DataFrame) -> JobResult:
    """Validate enrollment requests that have no verdict yet and insert an enrollment for each accepted one.

    The request id becomes the enrollment id. On an id conflict, the job fails without writing anything.
    """
    users, existing, issues = map(store.read, ("app_users", "enrollments", "issues"))
    pending = lookup_join(
        requests,
        store.read("enrollment_verdicts").select("request_id"),
        "request_id",
        "left_anti",
    )
    verdicts = materialize(
        enrollments.validate_enrollment_requests(pending, users, existing, issues)
    )
    accepted = verdicts.dropna(subset=["enrolled_at"])
    enrolled = accepted.withColumns(
        {"id": col("request_id"), "status": lit("enrolled")}
    )
    new_enrollments = materialize(
        enrolled.join(
            existing, ["id", "user_id", "issue_id", "enrolled_at"], "left_anti"
        )
    )
    conflicting_id = (
        new_enrollments.join(existing, "id", "left_semi").agg(F.min("id")).first()[0]
    )
    if conflicting_id is not None:
        raise ValueError(
            f"Request {conflicting_id} was accepted, but another enrollment already has its id"
        )
    store.commit(
        Change(INSERT, "enrollment_verdicts", verdicts),
        Change(INSERT, "enrollments", new_enrollments),
    )
    return JobResult(verdicts)


def withdraw_enrollments(store: Store, requests: DataFrame) -> JobResult:
    """Withdraw active enrollments at their owners' request. The result contains all enrollments."""
    updated = enrollments.withdraw(store.read("enrollments"), requests)
    store.commit(
        Change(
            UPSERT,
            "enrollments",
            materialize(updated.filter(col("withdrawn_at").isNotNull())),
        )
    )
    return JobResult(updated)


def sweep_stale_enrollments(
    store: Store, as_of: datetime, days: int = STALE_AFTER_DAYS
) -> JobResult:
    """Mark enrollments active for more than ``days`` as stale and notify their users.

    The result contains all enrollments.
    """
    updated = enrollments.expire_stale_enrollments(
        store.read("enrollments"), as_of, days
    )
    expired = updated.filter("expired")
    messages = notifications.build_stale_notifications(expired, as_of, days)
    store.commit(
        Change(UPSERT, "enrollments", expired),
        build_notification_change(store, messages),
    )
    return JobResult(updated)


def notify_transitions(
    store: Store,
    log: DataFrame,
    policy: SignaturePolicy,
    as_of: datetime,
    days: int = STALE_AFTER_DAYS,
) -> JobResult:
    """Complete enrollments from merge events, expire the remaining overdue ones, and queue a notification for each."""
    completed, changes = build_merge_changes(store, route_merge_log(store, log, policy))
    overdue = enrollments.expire_stale_enrollments(
        store.read("enrollments"), as_of, days
    ).filter("expired")
    expired = materialize(overdue.join(completed.select("id"), "id", "left_anti"))
    messages = notifications.build_merge_notifications(completed).union(
        notifications.build_stale_notifications(expired, as_of, days)
    )
    store.commit(
        *changes,
        Change(UPSERT, "enrollments", expired),
        build_notification_change(store, messages),
    )
    return JobResult(messages)
