"""Jobs that apply all or part of a webhook delivery log to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from issuemill.jobs.entities import build_insert_change
from issuemill.jobs.outcome import JobResult
from issuemill.operators import enrollments, notifications, webhooks
from issuemill.operators.webhooks import SignaturePolicy
from issuemill.sources.scratch import materialize
from issuemill.sources.store import INSERT, UPSERT, Change, Store

# Counter key for the log offset up to which a stream has applied merge events.
MERGE_OFFSET_KEY = "merges.last_seq"


def route_events(store: Store, log: DataFrame, policy: SignaturePolicy) -> JobResult:
    """Route every delivery and write the rejected and incomplete ones to ``rejected_deliveries``."""
    routed = webhooks.route_deliveries(log, policy, ["faulty_body"])
    store.commit(build_reject_change(routed))
    return JobResult(routed)


def upsert_repos(store: Store, log: DataFrame, policy: SignaturePolicy) -> JobResult:
    """Insert new repos referenced by issue deliveries. Existing repos are never updated."""
    routed = webhooks.route_deliveries(log, policy, ["repo"])
    store.commit(build_repo_change(store, routed, _get_referenced_repos(store, routed)))
    return JobResult(store.read("repos"))


def upsert_issues(store: Store, log: DataFrame, policy: SignaturePolicy) -> JobResult:
    """Insert new issues and their repos, and update existing issues with their latest state and comment count."""
    routed = materialize(webhooks.route_deliveries(log, policy, ["issue", "repo"]))
    store.commit(*build_issue_changes(store, routed))
    return JobResult(store.read("issues"))


def complete_on_merge(
    store: Store, log: DataFrame, policy: SignaturePolicy
) -> JobResult:
    """Complete an active enrollment for each unapplied merge event and notify its user."""
    completed, changes = build_merge_changes(store, route_merge_log(store, log, policy))
    store.commit(
        *changes,
        build_notification_change(
            store, notifications.build_merge_notifications(completed)
        ),
    )
    return JobResult(completed)


def route_merge_log(store: Store, log: DataFrame, policy: SignaturePolicy) -> DataFrame:
    """Route a log for merge events, deduplicating against those applied by earlier runs."""
    return webhooks.route_deliveries(
        log, policy, ["merge"], seen=store.read("applied_merges")
    )


def build_reject_change(routed: DataFrame) -> Change:
    """Build an idempotent upsert of the rejected deliveries, so replaying the log adds no duplicates."""
    return Change(
        UPSERT, "rejected_deliveries", webhooks.get_rejected_deliveries(routed)
    )


def build_repo_change(
    store: Store, routed: DataFrame, existing_repos: DataFrame
) -> Change:
    """Build an insert for the repos not in ``existing_repos``, in order of appearance in the log."""
    return build_insert_change(
        store, "repos", webhooks.get_new_repos(routed, existing_repos), ["seq"]
    )


def build_issue_changes(
    store: Store, routed: DataFrame
) -> tuple[Change, Change, Change, Change]:
    """Build the changes that insert repos, insert issues, update issues, and record issue state timestamps."""
    repos = _get_referenced_repos(store, routed)
    issues = store.read_for(
        "issues", webhooks.get_issue_deliveries(routed).select("issue.github_issue_id")
    )
    repo_insert = build_repo_change(store, routed, repos)
    repos = repos.unionByName(repo_insert.rows, allowMissingColumns=True)
    return (
        repo_insert,
        build_insert_change(
            store, "issues", webhooks.get_new_issues(routed, issues, repos), ["seq"]
        ),
        Change(UPSERT, "issues", webhooks.get_updated_issues(routed, issues)),
        Change(UPSERT, "issue_observations", webhooks.get_state_timestamps(routed)),
    )


def build_merge_changes(
    store: Store, routed: DataFrame
) -> tuple[DataFrame, list[Change]]:
    """Return the enrollments completed by new merge events, and the changes that record both.

    A merge is marked as applied even if it matches no user or enrollment, so it cannot complete a later enrollment.
    """
    unapplied = get_unapplied_merges(store, routed)
    completed = completions(store, unapplied)
    return completed, [
        Change(UPSERT, "enrollments", completed),
        Change(INSERT, "applied_merges", unapplied),
    ]


def get_unapplied_merges(store: Store, routed: DataFrame) -> DataFrame:
    """Return the merge deliveries not yet applied by a batch job or a stream."""
    merges = routed.filter(routed.route == "pr_merged")
    stream_offset = store.counters.get(MERGE_OFFSET_KEY)
    if stream_offset is not None:
        merges = merges.filter(merges.seq > stream_offset)
    return merges.join(
        store.read_for("applied_merges", merges.select("seq")).select("seq"),
        "seq",
        "left_anti",
    )


def completions(store: Store, unapplied: DataFrame) -> DataFrame:
    """Return the updated rows of the enrollments completed by the merges from ``get_unapplied_merges``."""
    merges = materialize(
        webhooks.get_user_merges(
            unapplied, store.read_for("app_users", unapplied.select("merge.login"))
        )
    )
    return materialize(
        enrollments.complete_in_order(
            merges, store.read_for("enrollments", merges.select("user_id"))
        )
    )


def build_notification_change(store: Store, messages: DataFrame) -> Change:
    """Build an insert that appends messages to the outbox, oldest first."""
    return build_insert_change(
        store, "notifications", messages, ["created_at", "enrollment_id"]
    )


def _get_referenced_repos(store: Store, routed: DataFrame) -> DataFrame:
    """Read the stored repos referenced by issue deliveries. The result may include other repos too."""
    if not store.has("repos"):
        return store.read_or_empty("repos")
    return store.read_for(
        "repos", webhooks.get_issue_deliveries(routed).select("repo.github_repo_id")
    )
