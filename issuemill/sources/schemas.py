"""Explicit schemas for all tables. The library never infers a schema from data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSchema:
    """A table's DDL, primary key, non-nullable (``required``) columns, and ``optional`` columns that inputs may omit.

    Streams look up rows by the ``found_by`` column, which defaults to the last key column. ``rising`` marks
    it as an increasing number: new rows arrive in contiguous ranges, which are stored together.
    """

    ddl: str
    key: tuple[str, ...] = ("id",)
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    lookup_column: str | None = None
    rising: bool = False

    @property
    def found_by(self) -> str:
        return self.lookup_column or self.key[-1]

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.ddl)


_EXTERNAL_SCHEMAS = {
    "archive_events": TableSchema(
        "event_id bigint, type string, actor struct<login: string>, repo struct<name: string>, "
        "created_at timestamp, payload string",
        key=("event_id",),
    ),
    "api_pages": TableSchema(
        "page_id bigint, crawl string, endpoint string, tag string, repo_name string, page_no int, "
        "http_status int, fetched_at timestamp, body string",
        key=("page_id",),
    ),
    "labeled_issues": TableSchema(
        "row_no bigint, title string, body string, labels string, repo_name string, issue_number bigint, "
        "difficulty_label string, url string",
        key=("row_no",),
    ),
    "webhook_deliveries": TableSchema(
        "seq bigint, delivery_id string, received_at timestamp, event string, signature string, body string",
        key=("seq",),
    ),
    "app_requests": TableSchema(
        "request_id bigint, requested_at timestamp, kind string, user_id bigint, issue_id bigint, "
        "enrollment_id bigint, github_id bigint, github_username string, email string, avatar_url string, "
        "skill_level string, primary_language string",
        key=("request_id",),
    ),
    "repo_listings": TableSchema(
        "page_id bigint, repo_id bigint, page_no int, http_status int, fetched_at timestamp, stars bigint, "
        "items array<struct<id: bigint, number: bigint, title: string, body: string, state: string, "
        "html_url: string, comments: bigint, is_pull_request: boolean>>",
        key=("page_id",),
    ),
    "encoder_tokens": TableSchema(
        "token_id bigint, token string, vector array<float>", key=("token_id",)
    ),
}

_ENTITY_SCHEMAS = {
    "app_users": TableSchema(
        "id bigint, github_username string, github_id bigint, email string, avatar_url string, skill_level string, "
        "primary_language string, is_mentor boolean, created_at timestamp, updated_at timestamp",
        required=("id", "github_username", "github_id", "skill_level", "is_mentor"),
        lookup_column="github_username",
    ),
    "repos": TableSchema(
        "id bigint, github_repo_id bigint, owner string, name string, full_name string, language string, "
        "stars bigint, description string, last_synced_at timestamp, created_at timestamp",
        required=("id", "github_repo_id", "owner", "name", "full_name"),
        lookup_column="github_repo_id",
    ),
    "issues": TableSchema(
        "id bigint, github_issue_id bigint, repo_id bigint, title string, description string, difficulty string, "
        "language string, state string, embedding array<float>, github_url string, comment_count bigint, "
        "created_at timestamp, updated_at timestamp, embedding_id bigint",
        required=("id", "github_issue_id", "repo_id", "title"),
        optional=("embedding_id",),
        lookup_column="github_issue_id",
    ),
    "enrollments": TableSchema(
        "id bigint, user_id bigint, issue_id bigint, status string, pr_url string, enrolled_at timestamp, "
        "completed_at timestamp",
        required=("id", "user_id", "issue_id"),
        lookup_column="user_id",
    ),
    "points_log": TableSchema(
        "id bigint, user_id bigint, points bigint, reason string, extra_data string, created_at timestamp",
        required=("id", "user_id", "points", "reason"),
        rising=True,
    ),
    "user_badges": TableSchema(
        "id bigint, user_id bigint, badge string, earned_at timestamp",
        required=("id", "user_id", "badge"),
        rising=True,
    ),
    "notifications": TableSchema(
        "id bigint, user_id bigint, message string, is_read boolean, created_at timestamp",
        required=("id", "user_id", "message", "is_read"),
        rising=True,
    ),
}

# Tables written only by the library's own jobs. They are initially empty.
_DERIVED_SCHEMAS = {
    "badges": TableSchema("id int, badge string, name string, description string"),
    "reward_events": TableSchema(
        "request_id bigint, event_no int, user_id bigint, event_type string, points bigint, badge string, "
        "created_at timestamp",
        key=("user_id", "created_at", "request_id", "event_no"),
        lookup_column="user_id",
    ),
    "user_standings": TableSchema(
        "user_id bigint, points_total bigint, is_mentor boolean", key=("user_id",)
    ),
    "enrollment_verdicts": TableSchema(
        "request_id bigint, user_id bigint, issue_id bigint, status_code int, enrolled_at timestamp",
        key=("request_id",),
        rising=True,
    ),
    "rejected_deliveries": TableSchema(
        "seq bigint, delivery_id string, received_at timestamp, event string, reason string, body string",
        key=("seq",),
        rising=True,
    ),
    "applied_merges": TableSchema(
        "delivery_id string, seq bigint", key=("seq",), rising=True
    ),
    "predicted_issues": TableSchema("id bigint", rising=True),
    "issue_observations": TableSchema(
        "github_issue_id bigint, observed_at timestamp", key=("github_issue_id",)
    ),
    "rejected_listing_items": TableSchema(
        "page_id bigint, item_no int, repo_id bigint, github_issue_id bigint, github_url string, reason string",
        key=("page_id", "item_no"),
        lookup_column="page_id",
        rising=True,
    ),
    "sentence_vectors": TableSchema(
        "encoder string, issue_id bigint, embedding array<float>",
        key=("encoder", "issue_id"),
        rising=True,
    ),
    "enrollment_commands": TableSchema(
        "user_id bigint, moment struct<micros: bigint, is_merge: boolean, id: bigint>, kind string, "
        "issue_id bigint, enrollment_id bigint, pr_url string",
        key=("moment",),
    ),
    "live_enrollments": TableSchema(
        "enrollment_id bigint, user_id bigint, issue_id bigint, status string, enrolled_at timestamp, "
        "ended_at timestamp, ended_by string, pr_url string",
        key=("enrollment_id",),
        lookup_column="user_id",
    ),
    "enrollment_messages": TableSchema(
        "enrollment_id bigint, user_id bigint, kind string, message string, is_read boolean, created_at timestamp",
        key=("enrollment_id",),
        lookup_column="user_id",
    ),
    "contributor_experience": TableSchema(
        "contributor string, merged_prs bigint, first_pr_at timestamp, last_pr_at timestamp, tier string",
        key=("contributor",),
    ),
    "points_totals": TableSchema(
        "user_id bigint, points_total bigint, entries bigint", key=("user_id",)
    ),
    "delivery_counts": TableSchema(
        "hour_start timestamp, event string, deliveries bigint, ok_count bigint, unsigned_count bigint, "
        "bad_signature_count bigint, bad_json_count bigint",
        key=("hour_start", "event"),
        lookup_column="hour_start",
    ),
}

SCHEMAS = {**_EXTERNAL_SCHEMAS, **_ENTITY_SCHEMAS, **_DERIVED_SCHEMAS}
ENTITY_TABLES = tuple(_ENTITY_SCHEMAS)
INPUT_TABLES = (*_EXTERNAL_SCHEMAS, *_ENTITY_SCHEMAS)

# For each table, maps its foreign key columns to the tables whose id they reference.
FOREIGN_KEYS = {
    "issues": {"repo_id": "repos"},
    "enrollments": {"user_id": "app_users", "issue_id": "issues"},
    "points_log": {"user_id": "app_users"},
    "user_badges": {"user_id": "app_users"},
    "notifications": {"user_id": "app_users"},
}

# Schemas for the CSV export of the labelled archive and the training file derived from it.
ARCHIVE_EXPORT = (
    "event_id bigint, github_issue_id string, title string, description string, repo_full_name string, "
    "resolver string, resolver_prior_prs bigint, difficulty string, title_length bigint, description_length bigint, "
    "code_block_count bigint, comment_count bigint, days_open bigint, issue_created_at string, closed_at timestamp"
)
TRAINING_FILE = f"{ARCHIVE_EXPORT}, title_char_count bigint, description_char_count bigint, linked_issue_count bigint"

# Schema for a newly harvested corpus, before row numbers are assigned.
HARVESTED_CORPUS = (
    "title string, body string, labels string, repo_name string, issue_number bigint, difficulty_label string, "
    "url string"
)
