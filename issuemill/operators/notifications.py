"""Build user notifications for enrollment status changes and read pending ones from the outbox."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, substring

from issuemill.functions.times import timestamp_literal

# Notification message templates.
MERGED_MESSAGE = "Congratulations! Your PR was merged. Points have been awarded."
STALE_MESSAGE = (
    "Your enrollment in issue #%d has been marked stale after %d days of inactivity. "
    "Pick it back up or enroll in a new issue!"
)


def build_merge_notifications(completed: DataFrame) -> DataFrame:
    """Build one unread notification per enrollment completed by a merge."""
    return _build_notifications(
        completed, "completed", lit(MERGED_MESSAGE), col("completed_at")
    )


def build_stale_notifications(
    expired: DataFrame, as_of: datetime, stale_after_days: int
) -> DataFrame:
    """Build one unread notification per enrollment that went stale."""
    return _build_stale_notifications(
        expired, timestamp_literal(as_of), stale_after_days
    )


def build_outcome_notifications(
    replayed: DataFrame, stale_after_days: int
) -> DataFrame:
    """Build one unread notification per replayed enrollment ended by a merge or expiry, dated ``ended_at``."""
    enrollments = replayed.withColumns(
        {"id": col("enrollment_id"), "completed_at": col("ended_at")}
    )
    merged, expired = (
        enrollments.filter(col("ended_by") == kind) for kind in ("merge", "expiry")
    )
    return build_merge_notifications(merged).union(
        _build_stale_notifications(expired, col("ended_at"), stale_after_days)
    )


def pending(
    notifications: DataFrame, batch_size: int = 100, preview_chars: int = 80
) -> DataFrame:
    """Return the next batch of unread notifications with truncated messages, without marking them as read."""
    batch = notifications.filter(~col("is_read")).orderBy("id").limit(batch_size)
    preview = substring("message", 1, preview_chars)
    return batch.select(
        col("id").alias("notification_id"), "user_id", preview.alias("preview")
    )


def _build_stale_notifications(
    expired: DataFrame, created_at: Column, stale_after_days: int
) -> DataFrame:
    return _build_notifications(
        expired,
        "stale",
        format_string(STALE_MESSAGE, "issue_id", lit(stale_after_days)),
        created_at,
    )


def _build_notifications(
    enrollments: DataFrame, kind: str, message: Column, created_at: Column
) -> DataFrame:
    return enrollments.select(
        col("id").alias("enrollment_id"),
        "user_id",
        lit(kind).alias("kind"),
        message.alias("message"),
        lit(False).alias("is_read"),
        created_at.alias("created_at"),
    )
