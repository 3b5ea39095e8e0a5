"""Validate and route the code host's webhook deliveries, and derive repo and issue changes from them.

Deliveries are always ordered by their ``seq`` in the log, never by ``received_at``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from issuemill.domain import ISSUE_STATES
from issuemill.functions import documents
from issuemill.functions.hashing import hmac_sha256
from issuemill.functions.text import null_to_empty
from issuemill.functions.times import utc_hour
from issuemill.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup_join,
    prefilter_by_keys,
)
from issuemill.sources.scratch import materialize

VERDICTS = ("ok", "unsigned", "bad_signature", "bad_json")

# The actions of an 'issues' event that create or update an issue.
ISSUE_ACTIONS = ("opened", "edited", "reopened", "closed")

# Optional columns of a routed delivery: the parsed issue, repo or merge, and the raw body if rejected or incomplete.
DETAIL_COLUMNS = ("issue", "repo", "merge", "faulty_body")

# Fields required to apply an issue delivery, in addition to a valid state.
_REQUIRED_FIELDS = (
    "issue.github_issue_id",
    "issue.title",
    "issue.github_url",
    "repo.github_repo_id",
    "repo.owner",
    "repo.name",
    "repo.full_name",
)


@dataclass(frozen=True)
class SignaturePolicy:
    """Signature verification settings for deliveries. An empty secret disables verification."""

    secret: str = field(repr=False)
    allow_unsigned: bool = True


def validate_deliveries(deliveries: DataFrame, policy: SignaturePolicy) -> DataFrame:
    """Add each delivery's ``verdict``, an ``accepted`` flag, and its parsed body as ``document``."""
    is_signed = null_to_empty("signature") != ""
    has_bad_signature = lit(False)
    if policy.secret:
        expected_signature = concat(
            lit("sha256="),
            hmac_sha256(deliveries.sparkSession, policy.secret, null_to_empty("body")),
        )
        has_bad_signature = is_signed & (col("signature") != expected_signature)
    verdict = (
        when(has_bad_signature, "bad_signature")
        .when(~documents.is_object("body", col("document")), "bad_json")
        .when(~is_signed, "unsigned")
        .otherwise("ok")
    )
    accepted_verdicts = (
        ("ok", "unsigned") if policy.allow_unsigned or not policy.secret else ("ok",)
    )
    validated = documents.with_parsed_json(deliveries, "body").withColumn(
        "verdict", verdict
    )
    return validated.withColumn("accepted", col("verdict").isin(*accepted_verdicts))


def count_hourly_verdicts(validated: DataFrame) -> DataFrame:
    """Count deliveries per UTC hour and event, in total and by verdict. Supports streaming DataFrames."""
    return validated.groupBy(utc_hour("received_at").alias("hour_start"), "event").agg(
        count("*").alias("deliveries"),
        *(
            count_if(col("verdict") == verdict).alias(f"{verdict}_count")
            for verdict in VERDICTS
        ),
    )


def route_deliveries(
    deliveries: DataFrame,
    policy: SignaturePolicy,
    detail_columns: Sequence[str] = DETAIL_COLUMNS,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Assign each delivery a ``route``: rejected, duplicate, issue, incomplete, pr_merged or ignored.

    Each body is verified and parsed once, and only the requested ``detail_columns`` are kept from it. ``seen``
    holds the ``get_accepted_delivery_ids`` output of earlier batches, so that their redeliveries are detected.
    """
    parsed = materialize(parse_deliveries(deliveries, policy, detail_columns))
    accepted_ids = get_accepted_delivery_ids(parsed)
    if seen is not None:
        previous_ids = prefilter_by_keys(seen, accepted_ids, "delivery_id")
        accepted_ids = accepted_ids.unionByName(
            previous_ids.join(
                accepted_ids.select("delivery_id").distinct(), "delivery_id"
            )
        )
    redelivered = (
        accepted_ids.groupBy("delivery_id")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .filter(col("first_seq") < col("last_seq"))
        .drop("last_seq")
    )
    return mark_duplicates(parsed, redelivered)


def parse_deliveries(
    deliveries: DataFrame,
    policy: SignaturePolicy,
    detail_columns: Sequence[str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Route deliveries like ``route_deliveries``, but without duplicate detection. Supports streaming DataFrames."""
    envelope_columns = (
        "seq",
        "delivery_id",
        "received_at",
        "event",
        "verdict",
        "accepted",
        "action",
        "route",
    )
    return _with_details_and_route(validate_deliveries(deliveries, policy)).select(
        *envelope_columns, *detail_columns
    )


def get_accepted_delivery_ids(parsed: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` and ``seq`` of each accepted delivery that has an id."""
    return parsed.filter("accepted").select("delivery_id", "seq").dropna()


def mark_duplicates(parsed: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Set the route to 'duplicate' for accepted deliveries that come after the ``first_seq`` of their id."""
    route = when(
        col("accepted") & (col("seq") > col("first_seq")), "duplicate"
    ).otherwise(col("route"))
    return (
        lookup_join(parsed, first_occurrences, "delivery_id")
        .withColumn("route", route)
        .drop("first_seq")
    )


def get_issue_deliveries(routed: DataFrame) -> DataFrame:
    """Return the deliveries that create or update an issue."""
    return routed.filter(col("route") == "issue")


def get_rejected_deliveries(routed: DataFrame) -> DataFrame:
    """Return the rejected and incomplete deliveries, with their raw body and rejection reason."""
    reason = when(col("accepted"), col("route")).otherwise(col("verdict"))
    return routed.filter(col("route").isin("rejected", "incomplete")).select(
        "seq",
        "delivery_id",
        "received_at",
        "event",
        reason.alias("reason"),
        col("faulty_body").alias("body"),
    )


def get_user_merges(routed: DataFrame, users: DataFrame) -> DataFrame:
    """Return the merged pull requests of known users. A duplicate username resolves to the lowest user id."""
    accounts = users.groupBy(col("github_username").alias("login")).agg(
        F.min("id").alias("user_id")
    )
    merges = routed.filter(col("route") == "pr_merged").select(
        "seq", "received_at", "merge.*"
    )
    return lookup_join(merges, accounts, "login", "inner").drop("login")


def get_new_repos(routed: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the repos that are not stored yet, with the attributes from their first issue delivery."""
    events = get_issue_deliveries(routed).select(
        "seq", col("received_at").alias("created_at"), "repo.*"
    )
    first_events = first_per_key(events, ["github_repo_id"], ["seq"])
    return first_events.join(
        repos.select("github_repo_id").distinct(), "github_repo_id", "left_anti"
    )


def get_new_issues(routed: DataFrame, issues: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the issues not stored yet, with the text of their first delivery and the state of their latest."""
    events = get_issue_deliveries(routed).select(
        "seq",
        col("received_at").alias("created_at"),
        "issue.*",
        "repo.github_repo_id",
        "repo.language",
    )
    history = events.groupBy("github_issue_id").agg(
        min_by(struct("*"), "seq").alias("first"),
        max_by(struct("state", "comment_count"), "seq").alias("last"),
    )
    unmatched = history.join(
        issues.select("github_issue_id").distinct(), "github_issue_id", "left_anti"
    )
    new_issues = unmatched.select("first.*", "last").withColumns(
        {"state": col("last.state"), "comment_count": col("last.comment_count")}
    )
    repo_ids = repos.groupBy("github_repo_id").agg(F.min("id").alias("repo_id"))
    return lookup_join(new_issues, repo_ids, "github_repo_id").drop(
        "last", "github_repo_id"
    )


def get_latest_issue_states(routed: DataFrame) -> DataFrame:
    """Return the latest delivered ``state`` and ``comment_count`` for each issue."""
    events = get_issue_deliveries(routed).select(
        "seq", "issue.github_issue_id", "issue.state", "issue.comment_count"
    )
    return last_per_key(events, ["github_issue_id"], ["seq"]).drop("seq")


def get_state_timestamps(routed: DataFrame) -> DataFrame:
    """Return the ``received_at`` of the delivery that last set each issue's state, as ``observed_at``."""
    events = get_issue_deliveries(routed).groupBy(
        col("issue.github_issue_id").alias("github_issue_id")
    )
    return events.agg(max_by("received_at", "seq").alias("observed_at"))


def get_updated_issues(routed: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the stored issues that have deliveries, with their latest state. Edits never change the stored text."""
    return lookup_join(
        issues.drop("state", "comment_count"),
        get_latest_issue_states(routed),
        "github_issue_id",
        "inner",
    )


def with_latest_state(issues: DataFrame, routed: DataFrame) -> DataFrame:
    """Return all stored issues, with ``state`` updated from their latest delivery, if any."""
    states = get_latest_issue_states(routed).select(
        "github_issue_id", col("state").alias("new_state")
    )
    joined = lookup_join(issues, states, "github_issue_id")
    return joined.withColumn("state", coalesce("new_state", "state")).drop("new_state")


def _with_details_and_route(validated: DataFrame) -> DataFrame:
    """Add the ``DETAIL_COLUMNS``, the ``action``, and each delivery's ``route`` before duplicate detection."""
    body = col("document")

    def extract_text(path: str) -> Column:
        return documents.text_at(body, path)

    def extract_count(path: str) -> Column:
        return zeroifnull(documents.integer_at(body, path, quoted=True))

    issue = struct(
        documents.integer_at(body, "issue.id").alias("github_issue_id"),
        extract_text("issue.title").alias("title"),
        when(documents.has_key(body, "issue.body"), extract_text("issue.body"))
        .otherwise("")
        .alias("description"),
        extract_text("issue.state").alias("state"),
        extract_text("issue.html_url").alias("github_url"),
        extract_count("issue.comments").alias("comment_count"),
    )
    repo = struct(
        documents.integer_at(body, "repository.id").alias("github_repo_id"),
        extract_text("repository.owner.login").alias("owner"),
        extract_text("repository.name").alias("name"),
        extract_text("repository.full_name").alias("full_name"),
        extract_text("repository.language").alias("language"),
        extract_count("repository.stargazers_count").alias("stars"),
        extract_text("repository.description").alias("description"),
    )
    merge = struct(
        extract_text("pull_request.user.login").alias("login"),
        null_to_empty(extract_text("pull_request.html_url")).alias("pr_url"),
        extract_text("repository.full_name").alias("repo_full_name"),
        array_distinct(
            regexp_extract_all(extract_text("pull_request.body"), lit("#([0-9]+)"))
        ).alias("issue_numbers"),
    )
    accepted = col("accepted")
    action = col("action")
    event = col("event")
    is_issue_event = (event == "issues") & action.isin(*ISSUE_ACTIONS)
    is_merge = (
        (event == "pull_request")
        & (action == "closed")
        & documents.is_true_at(body, "pull_request.merged")
    )
    is_complete = col("issue.state").isin(*ISSUE_STATES)
    for name in _REQUIRED_FIELDS:
        is_complete &= col(name).isNotNull()
    route = (
        when(~accepted, "rejected")
        .when(is_complete, "issue")
        .when(is_issue_event, "incomplete")
        .when(col("merge").isNotNull(), "pr_merged")
        .otherwise("ignored")
    )
    detail_columns = {
        "issue": when(is_issue_event, issue),
        "repo": when(is_issue_event, repo),
        "merge": when(is_merge, merge),
    }
    return (
        validated.withColumn(
            "action", when(accepted, null_to_empty(extract_text("action")))
        )
        .withColumns(detail_columns)
        .withColumn("route", route)
        .withColumn(
            "faulty_body",
            when(col("route").isin("rejected", "incomplete"), col("body")),
        )
    )
