"""Incrementally ingest the webhook log into the store.

Log files must arrive in ``seq`` order; order within a batch does not matter. Each batch is a single
commit that also records its log offsets, so a retried batch is skipped. A batch reads and writes only
the buckets containing its keys, and detects duplicate deliveries using Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower
from pyspark.sql.streaming import StreamingQuery

from issuemill.jobs import webhooks as jobs
from issuemill.models.boosting import TextClassifier
from issuemill.models.difficulty import classify_issues
from issuemill.operators import notifications
from issuemill.operators.webhooks import SignaturePolicy
from issuemill.session import run_in_parallel
from issuemill.sources.scratch import materialize
from issuemill.sources.store import INSERT, REPLACE, UPSERT, Change, Counter, Store
from issuemill.sources.tables import conform_to_schema
from issuemill.streaming import deliveries, runner

# Computes a subset of a batch's changes from the store and the batch's routed deliveries.
Step = Callable[[Store, DataFrame], Sequence[Change | Counter]]


def ingest_webhooks(
    store: Store,
    log: DataFrame,
    policy: SignaturePolicy,
    steps: Sequence[Step] | None = None,
    interval: str | None = None,
    post_commit_hook: Callable[[Store], object] | None = None,
) -> StreamingQuery:
    """Verify, route and apply a stream of deliveries. ``steps`` defaults to ``store_issues`` and ``store_merges``.

    ``post_commit_hook`` runs after each batch is committed, and again if the batch is retried after a restart.
    """

    def apply_batch(batch: DataFrame) -> None:
        apply_deliveries(
            store,
            deliveries.route_batch(batch),
            (store_issues, store_merges) if steps is None else steps,
        )
        if post_commit_hook:
            post_commit_hook(store)

    return runner.start(
        deliveries.with_first_seen_rows(log, policy),
        store,
        "webhooks",
        apply_batch,
        interval,
    )


def apply_deliveries(store: Store, routed: DataFrame, steps: Sequence[Step]) -> None:
    """Apply the next batch of routed deliveries, skipping it if it matches the last committed batch."""
    if offsets := runner.log_progress(store, routed):
        step_changes = run_in_parallel(
            store.spark, lambda step: step(store, routed), steps
        )
        store.commit(
            *(change for changes in step_changes for change in changes),
            jobs.build_reject_change(routed),
            *offsets,
        )


def store_issues(store: Store, routed: DataFrame) -> Sequence[Change]:
    """Build the changes that insert new repos and issues and update the state of existing issues."""
    return jobs.build_issue_changes(store, routed)


def store_merges(store: Store, routed: DataFrame) -> Sequence[Change | Counter]:
    """Build the changes that complete enrollments for merged pull requests and notify their users."""
    completed = jobs.completions(store, jobs.get_unapplied_merges(store, routed))
    changes = [
        Change(UPSERT, "enrollments", completed),
        jobs.build_notification_change(
            store, notifications.build_merge_notifications(completed)
        ),
        Counter(jobs.MERGE_OFFSET_KEY, routed.agg(F.max("seq")).first()[0]),
    ]
    if "app_users" not in store.buckets:
        # Users are not modified here, but later batches need a bucketed copy to look them up without a full scan.
        changes.append(Change(REPLACE, "app_users", store.read("app_users")))
    return changes


def store_classified_issues(classifier: TextClassifier | None) -> Step:
    """Return a step like ``store_issues`` that also predicts the difficulty of delivered issues where it is null.

    The ids of those issues are recorded in ``predicted_issues``. Their difficulty is then populated,
    so later deliveries do not reclassify them.
    """

    def step(store: Store, routed: DataFrame) -> Sequence[Change]:
        repo_inserts, issue_inserts, issue_updates, observed = jobs.build_issue_changes(
            store, routed
        )
        issues = materialize(
            conform_to_schema(issue_inserts.rows, "issues").unionByName(
                issue_updates.rows
            )
        )
        unclassified = issues.filter(col("difficulty").isNull())
        classified = classify_issues(unclassified, classifier).withColumn(
            "difficulty", lower("predicted")
        )
        return [
            repo_inserts,
            observed,
            issue_inserts.counter,
            Change(UPSERT, "issues", materialize(classified)),
            Change(UPSERT, "issues", issues.dropna(subset=["difficulty"])),
            Change(INSERT, "predicted_issues", unclassified),
        ]

    return step
