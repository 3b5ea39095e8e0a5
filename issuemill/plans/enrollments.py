"""Queries on enrollments and the notifications triggered by status changes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from issuemill.domain import ENROLLMENT_STATUSES
from issuemill.jobs import enrollments as enrollment_jobs
from issuemill.jobs import webhooks as webhook_jobs
from issuemill.operators import enrollments, lifecycle, notifications, webhooks
from issuemill.plans.context import (
    CLOSING_TIME,
    EXPORT_TIME,
    SAMPLE_POLICY,
    create_scratch_store,
    table,
    tables,
    load_webhook_log,
)


def enroll_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate enrollment requests, store the accepted ones and return each request's result."""
    store = create_scratch_store(spark, data_dir)
    return enrollment_jobs.enroll_users(store, store.read("app_requests")).rows


def verify_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each request to verify that a contribution was merged."""
    return enrollments.verify_contributions(
        *tables(spark, data_dir, "app_requests", "enrollments")
    )


def withdraw_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store withdrawals requested by enrollment owners, and return all enrollments."""
    store = create_scratch_store(spark, data_dir)
    updated = enrollment_jobs.withdraw_enrollments(
        store, store.read("app_requests")
    ).rows
    return updated.select(
        col("id").alias("enrollment_id"),
        "user_id",
        "issue_id",
        "status",
        "withdrawn_at",
    )


def sweep_stale_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark expired enrollments as stale, notify their users and return all enrollments."""
    return enrollment_jobs.sweep_stale_enrollments(
        create_scratch_store(spark, data_dir), EXPORT_TIME
    ).rows


def complete_on_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the enrollments completed by webhook merge events, and notify their users."""
    store = create_scratch_store(spark, data_dir)
    completed = webhook_jobs.complete_on_merge(
        store, load_webhook_log(spark, data_dir), SAMPLE_POLICY
    ).rows
    return completed.select(
        col("id").alias("enrollment_id"),
        "user_id",
        "issue_id",
        "status",
        "seq",
        "pr_url",
        "completed_at",
    )


def match_prs_by_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active enrollments whose issue is referenced by a merged pull request from the same user."""
    matched = enrollments.complete_by_mention(
        _load_user_merges(spark, data_dir),
        *tables(spark, data_dir, "enrollments", "issues"),
    )
    return matched.select(
        col("id").alias("enrollment_id"),
        "user_id",
        "issue_id",
        "seq",
        "pr_url",
        "completed_at",
    )


def enrollment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request and webhook logs, and return the final state of each enrollment they create."""
    requests, users, issues = tables(
        spark, data_dir, "app_requests", "app_users", "issues"
    )
    return lifecycle.replay(
        lifecycle.commands(requests, _load_user_merges(spark, data_dir), users, issues),
        CLOSING_TIME,
    )


def enrollment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's enrollments, newest first, with issue details and totals."""
    return enrollments.build_enrollment_history(
        *tables(spark, data_dir, "enrollments", "issues")
    )


def enrollments_by_status(
    spark: SparkSession, data_dir: str, statuses: Collection[str] = ENROLLMENT_STATUSES
) -> DataFrame:
    """Return enrollments by user and status, newest first, with pull request, completion time, issue and repo."""
    inputs = tables(spark, data_dir, "enrollments", "app_users", "issues", "repos")
    return enrollments.enrollments_by_status(*inputs, statuses)


def transition_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification added to the outbox for each webhook completion and each expiry."""
    store = create_scratch_store(spark, data_dir)
    return enrollment_jobs.notify_transitions(
        store, load_webhook_log(spark, data_dir), SAMPLE_POLICY, CLOSING_TIME
    ).rows


def pending_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 100 unread notifications."""
    return notifications.pending(table(spark, data_dir, "notifications"))


def _load_user_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = webhooks.route_deliveries(
        load_webhook_log(spark, data_dir), SAMPLE_POLICY, ["merge"]
    )
    return webhooks.get_user_merges(routed, table(spark, data_dir, "app_users"))
