"""Remove short, mislabelled, bot-generated and duplicate issues from the raw corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    substring,
)

from issuemill.domain import DEFAULT_SEED, TIERS
from issuemill.functions.text import (
    contains_any,
    non_ascii_ratio,
    null_to_empty,
    empty_to_null,
    strip,
)
from issuemill.operators.running import number_rows
from issuemill.operators.sampling import sample_rows
from issuemill.operators.screening import (
    compute_funnel,
    validate_and_deduplicate,
    get_valid_rows,
)
from issuemill.sources.scratch import materialize

# Title phrases that identify bot-generated issues.
BOT_TITLE_PHRASES = (
    "dependency dashboard",
    "renovate",
    "dependabot",
    "happy new year",
    "[bounty]",
    "tutorial page",
    "qa orange",
    "qa green",
    "public thread",
    "issues digest",
    "release:",
    "studio plans,",
    "dependency review",
    "auto comment",
)

# Title phrases that identify uptime alerts.
UPTIME_TITLE_PHRASES = (
    "is down",
    "has degraded",
    "is up",
    "http code: 0",
    "response time: 0 ms",
    "was down",
    "was up",
)

# Body phrases that identify bot-generated issues.
BOT_BODY_PHRASES = (
    "this issue lists renovate",
    "renovate updates and detected dependencies",
    "affected server: qa",
    "no prs in v",
    "required reviews",
    "public thread",
    "message 6c366",
)

NOISE_FLAGS = ("bot_title", "uptime_title", "bot_body", "non_ascii_title")
RULES = ("length", "label", *NOISE_FLAGS)


@dataclass(frozen=True)
class CleaningRules:
    """Data quality rules for corpus issues. Lengths are measured after stripping whitespace."""

    min_title_chars: int = 10
    min_body_chars: int = 150
    max_non_ascii_share: float = 0.3
    bot_title_phrases: tuple[str, ...] = BOT_TITLE_PHRASES
    uptime_title_phrases: tuple[str, ...] = UPTIME_TITLE_PHRASES
    bot_body_phrases: tuple[str, ...] = BOT_BODY_PHRASES


def with_noise_flags(
    corpus: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add the ``NOISE_FLAGS`` columns. Phrases are matched as case-insensitive substrings."""
    title = lower(null_to_empty("title"))
    body = lower(null_to_empty("body"))
    flags = (
        contains_any(title, rules.bot_title_phrases),
        contains_any(title, rules.uptime_title_phrases),
        contains_any(body, rules.bot_body_phrases),
        non_ascii_ratio(null_to_empty("title")) > rules.max_non_ascii_share,
    )
    return corpus.withColumns(dict(zip(NOISE_FLAGS, flags)))


def screen_corpus(
    corpus: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Validate the corpus against ``RULES`` and deduplicate by URL, keeping the first row; see ``screening``.

    ``columns`` optionally limits the columns kept. Rows without a URL are treated as duplicates of each other.
    """
    meets_min_length = (length(strip("title")) >= rules.min_title_chars) & (
        length(strip("body")) >= rules.min_body_chars
    )
    checks = {
        "length": meets_min_length,
        "label": lower(null_to_empty("difficulty_label")).isin(*TIERS),
        **{flag: ~col(flag) for flag in NOISE_FLAGS},
    }
    return validate_and_deduplicate(
        with_noise_flags(corpus, rules),
        checks,
        null_to_empty("url"),
        ["row_no"],
        columns or corpus.columns,
    )


def clean_corpus(
    corpus: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the valid, deduplicated corpus rows for training, with their values unchanged."""
    return get_valid_rows(screen_corpus(corpus, rules))


def compute_cleaning_funnel(screened_df: DataFrame) -> DataFrame:
    """Count the rows removed by each ``screen_corpus`` rule and by deduplication."""
    return compute_funnel(screened_df, RULES, "duplicate_url")


def count_labels(df: DataFrame, column: str = "difficulty_label") -> DataFrame:
    """Count rows per lower-cased label, grouping null and empty labels under 'missing'."""
    label = coalesce(empty_to_null(lower(column)), lit("missing"))
    return df.groupBy(label.alias("label")).agg(count("*").alias("label_rows"))


def compute_label_distribution(
    corpus: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the count, percentage and rank of each label in the 'raw' and 'clean' stages of the corpus."""
    clean_df = get_valid_rows(screen_corpus(corpus, rules, ["difficulty_label"]))
    raw_counts = count_labels(corpus).withColumn("stage", lit("raw"))
    counts = materialize(
        raw_counts.union(count_labels(clean_df).withColumn("stage", lit("clean")))
    )
    stage_totals = counts.groupBy("stage").agg(F.sum("label_rows").alias("stage_rows"))
    ranked = number_rows(counts, "stage", [-col("label_rows"), "label"], "position")
    # Safe to broadcast: one row for each of the two stages.
    return ranked.join(broadcast(stage_totals), "stage").select(
        "stage",
        "label",
        "label_rows",
        (col("label_rows") * 100.0 / col("stage_rows")).alias("percent"),
        col("position").cast("int"),
    )


def preview(
    corpus: DataFrame, size: int = 20, title_chars: int = 70, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a random sample of rows with truncated titles for manual review."""
    preview_df = corpus.select(
        "row_no",
        substring("title", 1, title_chars).alias("title_preview"),
        "difficulty_label",
    )
    return sample_rows(preview_df, size, "row_no", seed)
