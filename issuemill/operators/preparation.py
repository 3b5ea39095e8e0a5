"""Build a training set from the labelled archive: normalize text, deduplicate issues and add features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, length, substring, try_divide

from issuemill.domain import TIERS
from issuemill.functions.text import (
    char_count,
    code_block_count,
    linked_issue_count,
    normalize_markdown,
)
from issuemill.operators.screening import (
    compute_funnel,
    validate_and_deduplicate,
    get_valid_rows,
)

MIN_TITLE_CHARS = 10
MIN_DESCRIPTION_CHARS = 20

# Descriptions in the training file are truncated to this length before features are computed.
MAX_DESCRIPTION_CHARS = 10_000

RULES = ("nulls", "length", "label")


def normalize_text(issues: DataFrame) -> DataFrame:
    """Normalize the Markdown in ``title`` and ``description``; nulls become empty strings."""
    return issues.withColumns(
        {
            "title": normalize_markdown("title"),
            "description": normalize_markdown("description"),
        }
    )


def with_text_features(
    issues: DataFrame, max_chars: int = MAX_DESCRIPTION_CHARS
) -> DataFrame:
    """Truncate descriptions to ``max_chars``, then add character, code block and linked issue counts."""
    return issues.withColumn(
        "description", substring("description", 1, max_chars)
    ).withColumns(
        {
            "title_char_count": char_count("title"),
            "description_char_count": char_count("description"),
            "code_block_count": code_block_count("description"),
            "linked_issue_count": linked_issue_count("description"),
        }
    )


def screen_export(export: DataFrame) -> DataFrame:
    """Normalize text, validate against ``RULES`` and keep each issue's earliest close event; see ``screening``."""
    has_required_fields = col("title").isNotNull() & col("difficulty").isNotNull()
    meets_min_length = (length("title") >= MIN_TITLE_CHARS) & (
        length("description") >= MIN_DESCRIPTION_CHARS
    )
    rules = dict(
        zip(
            RULES, (col("_is_filled"), meets_min_length, col("difficulty").isin(*TIERS))
        )
    )
    normalized = normalize_text(export.withColumn("_is_filled", has_required_fields))
    return validate_and_deduplicate(
        normalized, rules, "github_issue_id", ["closed_at", "event_id"], export.columns
    )


def build_training_set(screened: DataFrame) -> DataFrame:
    """Return the valid rows from ``screen_export`` with text features added and null counts filled with 0."""
    return with_text_features(
        get_valid_rows(screened).fillna(
            0, ["comment_count", "days_open", "resolver_prior_prs"]
        )
    )


def compute_preparation_funnel(screened: DataFrame) -> DataFrame:
    """Count the rows removed by each ``screen_export`` rule and by deduplication."""
    return compute_funnel(screened, RULES, "duplicate_issue")


def compute_dataset_stats(training_set: DataFrame) -> DataFrame:
    """Return a single row with the training set's row count, label distribution and feature means."""
    tier_counts = {tier: count_if(col("difficulty") == tier) for tier in TIERS}
    return training_set.agg(
        F.count("*").alias("total_rows"),
        *(count.alias(f"{tier}_rows") for tier, count in tier_counts.items()),
        *(
            try_divide(count * 100.0, F.count("*")).alias(f"{tier}_pct")
            for tier, count in tier_counts.items()
        ),
        avg("title_char_count").alias("avg_title_length"),
        avg("description_char_count").alias("avg_description_length"),
        avg("code_block_count").alias("avg_code_blocks"),
        avg("days_open").alias("avg_days_open"),
        avg("comment_count").alias("avg_comment_count"),
    )
