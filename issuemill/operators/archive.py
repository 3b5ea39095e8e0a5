"""Mine the event archive and label issue difficulty by the resolver's experience."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from issuemill.domain import TIERS
from issuemill.functions.payloads import extract_payload_fields
from issuemill.functions.text import char_count, code_block_count
from issuemill.functions.times import (
    DateRange,
    parse_iso_timestamp,
    utc_date,
    whole_days_between,
)
from issuemill.operators.keyed import lookup_join
from issuemill.operators.reports import build_summary_table
from issuemill.operators.running import count_prior_events

ISSUE_DAYS = DateRange.parse("2018-01-01..2019-12-31")
MERGE_DAYS = DateRange.parse("2015-01-01..2019-12-31")

# Maximum merged pull request counts for the beginner and intermediate tiers.
TIER_THRESHOLDS = (3, 20)

# An archived issue is only labelled if its raw title and description exceed these lengths.
TITLE_LENGTH_THRESHOLD = 10
DESCRIPTION_LENGTH_THRESHOLD = 20


def compute_daily_volume(events: DataFrame) -> DataFrame:
    """Compute the row count, distinct event count, payload size and time range per UTC day."""
    return events.groupBy(utc_date("created_at").alias("event_date")).agg(
        count("*").alias("event_rows"),
        count_distinct("event_id").alias("distinct_events"),
        F.sum(zeroifnull(length("payload"))).alias("payload_chars"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def payload_fields(events: DataFrame) -> DataFrame:
    """Parse each event's payload into typed fields, which are all null if the payload is malformed."""
    parsed, fields = extract_payload_fields(events)
    return parsed.select(
        "event_id",
        "type",
        fields["is_object"].alias("valid_payload"),
        fields["action"].alias("action"),
        fields["issue_id"].alias("github_issue_id"),
        fields["state_reason"].alias("state_reason"),
        fields["author"].alias("issue_author"),
        fields["sender"].alias("sender"),
        fields["merged"].alias("merged"),
        fields["comments"].alias("comment_count"),
        parse_iso_timestamp(fields["opened_at"]).alias("issue_opened_at"),
    )


def extract_closed_issues(
    events: DataFrame, date_range: DateRange = ISSUE_DAYS
) -> DataFrame:
    """Return one row per event that closed an issue as completed; the resolver is the payload's sender."""
    close_events, fields = extract_payload_fields(
        _filter_events(events, "IssuesEvent", date_range), action="closed"
    )
    issues = close_events.filter(fields["state_reason"] == "completed").select(
        "event_id",
        fields["issue_id"].alias("github_issue_id"),
        fields["title"].alias("title"),
        fields["body"].alias("description"),
        fields["author"].alias("issue_author"),
        fields["sender"].alias("resolver"),
        col("repo.name").alias("repo_full_name"),
        fields["comments"].alias("comment_count"),
        fields["opened_at"].alias("issue_created_at"),
        col("created_at").alias("closed_at"),
    )
    days_open = whole_days_between(
        parse_iso_timestamp(col("issue_created_at")), "closed_at"
    )
    return issues.dropna(subset=["title", "description"]).withColumn(
        "days_open", days_open
    )


def merged_prs(events: DataFrame, date_range: DateRange = MERGE_DAYS) -> DataFrame:
    """Return one row per pull request merge event, attributed to the event's actor."""
    close_events, fields = extract_payload_fields(
        _filter_events(events, "PullRequestEvent", date_range), action="closed"
    )
    merges = close_events.filter(fields["merged"] == "true")
    return merges.select(
        col("actor.login").alias("contributor"), col("created_at").alias("merged_at")
    )


def experience_tier(
    merge_count: Column, thresholds: tuple[int, int] = TIER_THRESHOLDS
) -> Column:
    """Map a merged pull request count to an experience tier, treating null as zero."""
    merge_count = zeroifnull(merge_count)
    return (
        when(merge_count <= thresholds[0], TIERS[0])
        .when(merge_count <= thresholds[1], TIERS[1])
        .otherwise(TIERS[2])
    )


def contributor_experience(merges: DataFrame) -> DataFrame:
    """Compute each contributor's merge count, first and last merge times, and tier. Also supports streaming input."""
    experience = merges.groupBy("contributor").agg(
        count("*").alias("merged_prs"),
        F.min("merged_at").alias("first_pr_at"),
        F.max("merged_at").alias("last_pr_at"),
    )
    return experience.withColumn("tier", experience_tier(col("merged_prs")))


def filter_by_text_length(issues: DataFrame) -> DataFrame:
    """Keep closed issues whose raw title and description are long enough for training."""
    return issues.filter(
        (length("title") > TITLE_LENGTH_THRESHOLD)
        & (length("description") > DESCRIPTION_LENGTH_THRESHOLD)
    )


def with_resolver_experience(issues: DataFrame, merges: DataFrame) -> DataFrame:
    """Add ``resolver_prior_prs``: the resolver's total merge count, including merges after the issue was closed."""
    counts = merges.groupBy(col("contributor").alias("resolver")).agg(
        count("*").alias("resolver_prior_prs")
    )
    return lookup_join(issues, counts, "resolver").fillna({"resolver_prior_prs": 0})


def with_experience_at_close(issues: DataFrame, merges: DataFrame) -> DataFrame:
    """Add ``prior_prs``: the resolver's merge count strictly before the issue was closed."""
    merges = merges.select(
        col("contributor").alias("resolver"), col("merged_at").alias("closed_at")
    )
    return count_prior_events(issues, merges, "resolver", "closed_at", "prior_prs")


def label_archive(
    events: DataFrame,
    issue_days: DateRange = ISSUE_DAYS,
    merge_days: DateRange = MERGE_DAYS,
) -> DataFrame:
    """Label each resolved issue with its resolver's tier as ``difficulty``, and add basic text features."""
    issues = filter_by_text_length(extract_closed_issues(events, issue_days))
    return with_resolver_experience(issues, merged_prs(events, merge_days)).select(
        "event_id",
        "github_issue_id",
        "title",
        "description",
        "repo_full_name",
        "resolver",
        "resolver_prior_prs",
        experience_tier(col("resolver_prior_prs")).alias("difficulty"),
        char_count("title").alias("title_length"),
        char_count("description").alias("description_length"),
        code_block_count("description", count_unclosed=True).alias("code_block_count"),
        "comment_count",
        "days_open",
        "issue_created_at",
        "closed_at",
    )


def label_at_close(issues: DataFrame, merges: DataFrame) -> DataFrame:
    """Label issues by their resolver's experience as of close time, to prevent leakage from later merges."""
    return with_experience_at_close(issues, merges).select(
        "event_id",
        "github_issue_id",
        "resolver",
        "closed_at",
        "prior_prs",
        experience_tier(col("prior_prs")).alias("difficulty"),
    )


def compute_label_leakage(issues: DataFrame, merges: DataFrame) -> DataFrame:
    """Cross-tabulate issues by all-time label and label as of close time, covering all nine combinations."""
    labels = with_resolver_experience(
        with_experience_at_close(issues, merges), merges
    ).select(
        experience_tier(col("resolver_prior_prs")).alias("all_time"),
        experience_tier(col("prior_prs")).alias("as_of"),
    )

    def build_cell(all_time: str, as_of: str) -> dict[str, Column | str]:
        matches_all_time = col("all_time") == all_time
        issue_count = count_if(matches_all_time & (col("as_of") == as_of))
        share = zeroifnull(try_divide(issue_count, count_if(matches_all_time)))
        return {
            "all_time_label": all_time,
            "as_of_label": as_of,
            "issue_rows": issue_count,
            "share": share,
        }

    return build_summary_table(
        labels, (build_cell(all_time, as_of) for all_time in TIERS for as_of in TIERS)
    )


def compute_approximate_profile(labelled_issues: DataFrame) -> DataFrame:
    """Estimate distinct counts and days-open quantiles per difficulty using fixed-size, mergeable sketches.

    The counts have a standard error of 0.8% and the quantiles a rank error of at most 0.1%.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash first, because the HLL sketch skips empty strings and they are valid values here.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(hashed, 14))

    quantiles = percentile_approx("days_open", [0.5, 0.9], 1000)
    return labelled_issues.groupBy("difficulty").agg(
        count("*").alias("issue_rows"),
        estimate_distinct("github_issue_id").alias("distinct_issues"),
        estimate_distinct("resolver").alias("distinct_resolvers"),
        estimate_distinct("repo_full_name").alias("distinct_repos"),
        quantiles[0].alias("days_open_p50"),
        quantiles[1].alias("days_open_p90"),
    )


def _filter_events(
    events: DataFrame, event_type: str, date_range: DateRange
) -> DataFrame:
    return events.filter((col("type") == event_type) & date_range.covers("created_at"))
