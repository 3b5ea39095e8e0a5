"""Individual state transitions for stored enrollments: requests, claims, merges, withdrawals and expiry.

Request outcomes are the HTTP status codes that the service returns.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    substring_index,
    when,
)

from issuemill.domain import ENROLLMENT_STATUSES
from issuemill.functions.times import timestamp_literal, newest_first
from issuemill.operators.keyed import first_per_key, lookup_join
from issuemill.operators.running import number_rows
from issuemill.operators.users import request_order
from issuemill.sources.scratch import materialize

STALE_AFTER_DAYS = 14


def is_active() -> Column:
    return col("status").eqNullSafe("enrolled")


def validate_enrollment_requests(
    requests: DataFrame, users: DataFrame, enrollments: DataFrame, issues: DataFrame
) -> DataFrame:
    """Assign a status code to each 'enroll' request.

    A user without an active enrollment is enrolled in the first open issue they request.
    """
    issue_states = issues.select(
        col("id").alias("issue_id"), col("state").eqNullSafe("open").alias("is_open")
    )
    enroll_requests = lookup_join(
        _filter_requests(requests, "enroll", "issue_id"), issue_states, "issue_id"
    )
    first_valid = (
        enroll_requests.filter("is_open")
        .groupBy("user_id")
        .agg(F.min(request_order()).alias("first_valid"))
    )
    enrolled_users = (
        enrollments.filter(is_active())
        .select("user_id", lit(True).alias("is_busy"))
        .distinct()
    )
    known_users = users.select(col("id").alias("user_id"), lit(True).alias("is_known"))
    user_states = known_users.join(enrolled_users, "user_id", "left").join(
        first_valid, "user_id", "left"
    )
    status_code = (
        when(col("is_known").isNull(), HTTPStatus.UNAUTHORIZED.value)
        .when(
            col("is_busy") | (request_order() > col("first_valid")),
            HTTPStatus.CONFLICT.value,
        )
        .when(col("is_open").isNull(), HTTPStatus.NOT_FOUND.value)
        .when(~col("is_open"), HTTPStatus.BAD_REQUEST.value)
        .otherwise(HTTPStatus.CREATED.value)
    )
    enrolled_at = when(
        col("status_code") == HTTPStatus.CREATED.value, col("requested_at")
    )
    outcomes = lookup_join(enroll_requests, user_states, "user_id").withColumn(
        "status_code", status_code
    )
    return outcomes.select(
        "request_id",
        "user_id",
        "issue_id",
        "status_code",
        enrolled_at.alias("enrolled_at"),
    )


def verify_contributions(requests: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Assign a status code to each 'check' request, accepting the owner's first claim on an active enrollment."""
    claims = _filter_requests(requests, "check", "enrollment_id")
    first_claims = claims.groupBy("enrollment_id", col("user_id").alias("owner")).agg(
        F.min(request_order()).alias("first_claim")
    )
    stored_enrollments = enrollments.select(
        col("id").alias("enrollment_id"),
        col("user_id").alias("owner"),
        is_active().alias("is_active"),
    )
    status_code = (
        when(col("is_active").isNull(), HTTPStatus.NOT_FOUND.value)
        .when(
            col("user_id").isNull() | (col("user_id") != col("owner")),
            HTTPStatus.FORBIDDEN.value,
        )
        .when(
            ~col("is_active") | (request_order() > col("first_claim")),
            HTTPStatus.BAD_REQUEST.value,
        )
        .otherwise(HTTPStatus.OK.value)
    )
    completed_at = when(col("status_code") == HTTPStatus.OK.value, col("requested_at"))
    enrollment_states = stored_enrollments.join(
        first_claims, ["enrollment_id", "owner"], "left"
    )
    outcomes = lookup_join(claims, enrollment_states, "enrollment_id").withColumn(
        "status_code", status_code
    )
    return outcomes.select(
        "request_id",
        "user_id",
        "enrollment_id",
        "status_code",
        completed_at.alias("completed_at"),
    )


def withdraw(enrollments: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply owners' withdrawal requests and return all enrollments, with ``withdrawn_at`` set on those dropped."""
    withdrawals = (
        requests.filter(col("kind") == "withdraw")
        .groupBy(col("enrollment_id").alias("id"), "user_id")
        .agg(F.min("requested_at").alias("withdrawn_at"))
    )
    is_dropped = is_active() & col("withdrawn_at").isNotNull()
    return enrollments.join(withdrawals, ["id", "user_id"], "left").withColumns(
        {
            "status": when(is_dropped, "dropped").otherwise(col("status")),
            "withdrawn_at": when(is_dropped, col("withdrawn_at")),
        }
    )


def expire_stale_enrollments(
    enrollments: DataFrame, as_of: datetime, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return all enrollments, with those active for more than ``days`` set to 'stale' and flagged as ``expired``."""
    is_overdue = coalesce(
        col("enrolled_at") < timestamp_literal(as_of - timedelta(days=days)), lit(False)
    )
    flagged = enrollments.withColumn("expired", is_active() & is_overdue)
    return flagged.withColumn(
        "status", when(col("expired"), "stale").otherwise(col("status"))
    )


def complete_in_order(merges: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return the enrollments completed by matching each user's n-th merge to their n-th active enrollment by id."""
    merges = materialize(
        merges.select(
            "user_id", "seq", "pr_url", col("received_at").alias("completed_at")
        )
    )
    numbered = number_rows(_prepare_completions(enrollments), "user_id", ["id"], "turn")
    return numbered.join(
        number_rows(merges, "user_id", ["seq"], "turn"), ["user_id", "turn"]
    ).drop("turn")


def complete_by_mention(
    merges: DataFrame, enrollments: DataFrame, issues: DataFrame
) -> DataFrame:
    """Return the active enrollments completed by a merge that mentions their issue as ``#number`` (same user and repo)."""
    path = concat(lit("/"), "repo_full_name", lit("/issues/"), "number")
    mentions = merges.withColumn("number", explode("issue_numbers")).select(
        "user_id",
        path.alias("path"),
        "seq",
        "pr_url",
        col("received_at").alias("completed_at"),
    )
    first_mentions = first_per_key(
        mentions.dropna(subset=["path"]), ["user_id", "path"], ["seq"]
    )
    urls = issues.select(col("id").alias("issue_id"), "github_url")
    # A URL can only end with a path if both share the 'name/issues/number' suffix, so use it as an equi-join key.
    candidates = lookup_join(
        lookup_join(
            _prepare_completions(enrollments), urls, "issue_id", "inner"
        ).withColumn("tail", _url_suffix("github_url")),
        first_mentions.withColumn("tail", _url_suffix("path")),
        ["user_id", "tail"],
        "inner",
    )
    matches = candidates.filter(col("github_url").endswith(col("path"))).drop(
        "github_url", "path", "tail"
    )
    return first_per_key(matches, ["id"], ["seq"])


def build_enrollment_history(enrollments: DataFrame, issues: DataFrame) -> DataFrame:
    """Return each user's enrollments, ranked newest first, with issue details and the user's totals."""
    history = enrollments.select(
        col("id").alias("enrollment_id"), "user_id", "status", "enrolled_at", "issue_id"
    )
    status_totals = history.groupBy(
        "user_id", struct("status").alias("status_key")
    ).agg(count("*").alias("status_total"))
    user_totals = status_totals.groupBy("user_id").agg(
        F.sum("status_total").alias("user_total")
    )
    numbered = number_rows(
        history, "user_id", [newest_first("enrolled_at"), "enrollment_id"], "position"
    )
    with_totals = lookup_join(
        numbered.withColumn("status_key", struct("status")),
        status_totals.join(user_totals, "user_id"),
        ["user_id", "status_key"],
    )
    return lookup_join(
        with_totals,
        issues.select(col("id").alias("issue_id"), "title", "difficulty"),
        "issue_id",
    ).select(
        "enrollment_id",
        "user_id",
        "position",
        "status",
        "enrolled_at",
        "issue_id",
        "title",
        coalesce("difficulty", lit("unknown")).alias("difficulty"),
        "user_total",
        "status_total",
    )


def enrollments_by_status(
    enrollments: DataFrame,
    users: DataFrame,
    issues: DataFrame,
    repos: DataFrame,
    statuses: Collection[str] = ENROLLMENT_STATUSES,
) -> DataFrame:
    """Return each known user's enrollments per requested status, ranked newest first, with issue and repo details."""
    if invalid_statuses := [
        status for status in statuses if status not in ENROLLMENT_STATUSES
    ]:
        raise ValueError(
            f"{invalid_statuses[0]!r} is none of the statuses {', '.join(ENROLLMENT_STATUSES)}"
        )
    filtered = enrollments.filter(col("status").isin(list(statuses))).withColumnRenamed(
        "id", "enrollment_id"
    )
    group_keys = ["user_id", "status"]
    totals = filtered.groupBy(group_keys).agg(count("*").alias("total"))
    totals = totals.join(
        users.select(col("id").alias("user_id")), "user_id", "left_semi"
    )
    numbered = number_rows(
        filtered, group_keys, [newest_first("enrolled_at"), "enrollment_id"], "position"
    )

    detail_columns = ("title", "difficulty", "language", "github_url", "repo_full_name")
    repo_names = repos.select(
        col("id").alias("repo_id"), col("full_name").alias("repo_full_name")
    )
    details = lookup_join(issues, repo_names, "repo_id").select(
        col("id").alias("issue_id"), *detail_columns
    )
    enriched = lookup_join(
        lookup_join(numbered, totals, group_keys, "inner"), details, "issue_id"
    )
    return enriched.fillna({"difficulty": "unknown"}).select(
        "enrollment_id",
        *group_keys,
        "position",
        "total",
        "issue_id",
        "pr_url",
        "enrolled_at",
        "completed_at",
        *detail_columns,
    )


def _filter_requests(requests: DataFrame, kind: str, id_column: str) -> DataFrame:
    return (
        requests.filter(col("kind") == kind)
        .select("request_id", "requested_at", "user_id", id_column)
        .distinct()
    )


def _prepare_completions(enrollments: DataFrame) -> DataFrame:
    """Return active enrollments marked as completed, without the URL and timestamp that the merge supplies."""
    return (
        enrollments.filter(is_active())
        .drop("pr_url", "completed_at")
        .withColumn("status", lit("completed"))
    )


def _url_suffix(url_column: str) -> Column:
    return substring_index(url_column, "/", -3)
