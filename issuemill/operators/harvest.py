"""Build a weakly labelled corpus from saved responses of the code host's issue API."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    exists,
    explode,
    get,
    length,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from issuemill.functions import documents
from issuemill.functions.text import null_to_empty, repo_from_url, strip
from issuemill.functions.times import DateRange, parse_iso_timestamp
from issuemill.operators.keyed import first_per_key, top_per_key

# Tags that maintainers use to mark difficulty. If several apply, the first one listed takes precedence.
TIER_TAGS = {
    "beginner": (
        "good first issue",
        "good-first-issue",
        "beginner",
        "easy",
        "first timers only",
        "first-timers-only",
        "low-hanging-fruit",
        "newbie",
        "trivial",
    ),
    "intermediate": (
        "help wanted",
        "help-wanted",
        "moderate",
        "intermediate",
        "difficulty: medium",
    ),
    "advanced": (
        "hard",
        "difficulty: hard",
        "difficulty: high",
        "advanced",
        "complex",
        "expert",
    ),
}

# Tags indicating that an issue is not advanced, even in a complex repo.
APPROACHABLE_TAGS = (
    "good first issue",
    "good-first-issue",
    "help wanted",
    "help-wanted",
)

TAGGED_DAYS = DateRange.parse("2022-01-01..2024-12-31")
MIN_BODY_CHARS = 100
TARGET_ROWS = 50_000

CORPUS_COLUMNS = (
    "title",
    "body",
    "labels",
    "repo_name",
    "issue_number",
    "difficulty_label",
    "url",
)

TierTags = Mapping[str, Sequence[str]]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's body with its parsed ``items`` array, which is null for failed or malformed responses."""
    response = col("document")
    items = when(
        col("endpoint") == "search", documents.array_at(response, "items")
    ).when(col("endpoint") == "repo", documents.array_at(response))
    parsed = documents.with_parsed_json(
        pages, when(col("http_status") == 200, col("body"))
    )
    return parsed.withColumn("items", items).drop("document", "body")


def extract_page_items(pages: DataFrame) -> DataFrame:
    """Return one flat row per item of the parseable search and listing pages."""
    return flatten_items(parse_pages(pages))


def flatten_items(parsed_pages: DataFrame) -> DataFrame:
    """Flatten the output of ``parse_pages`` to one row per item, with a 1-based ``item_no`` and the page's columns."""
    item = col("item")
    raw_names = transform(
        documents.array_at(item, "labels"),
        lambda label: documents.text_at(label, "name"),
    )
    label_names = coalesce(array_compact(raw_names), array())
    search_result_repo = repo_from_url(documents.text_at(item, "repository_url"))
    items = parsed_pages.select(
        "*", posexplode("items").alias("item_index", "item")
    ).select(
        *parsed_pages.drop("items", "repo_name").columns,
        (col("item_index") + 1).alias("item_no"),
        strip(documents.text_at(item, "title")).alias("title"),
        strip(documents.text_at(item, "body")).alias("body"),
        label_names.alias("label_names"),
        when(col("endpoint") == "repo", null_to_empty("repo_name"))
        .otherwise(search_result_repo)
        .alias("repo_name"),
        documents.integer_at(item, "number", quoted=True).alias("issue_number"),
        null_to_empty(documents.text_at(item, "html_url")).alias("url"),
        parse_iso_timestamp(documents.text_at(item, "created_at")).alias("created_at"),
        documents.has_key(item, "pull_request").alias("is_pull_request"),
    )
    return items.withColumn("labels", array_join("label_names", ","))


def label_by_tags(
    items: DataFrame,
    tier_tags: TierTags = TIER_TAGS,
    date_range: DateRange = TAGGED_DAYS,
) -> DataFrame:
    """Return one row per issue URL, labelled with the easiest tier that matches any of the issue's tags."""
    issues = items.filter(
        (col("url") != "") & ~col("is_pull_request") & date_range.covers("created_at")
    )
    tags = issues.select("url", explode("label_names").alias("name"))
    matches = tags.select(
        "url", _lookup_tag(col("name"), tier_tags).alias("match")
    ).dropna()
    tier_flags = [F.max((col("match.tier") == tier).cast("int")) for tier in tier_tags]
    best_matches = matches.groupBy("url").agg(
        F.min("match").alias("best"), sum(tier_flags).alias("tier_count")
    )
    return best_matches.select(
        "url",
        col("best.tier").alias("difficulty_label"),
        col("best.tag").alias("matched_tag"),
        "tier_count",
    )


def harvest_corpus(items: DataFrame, tier_tags: TierTags = TIER_TAGS) -> DataFrame:
    """Return one corpus row per URL in the tag search results, labelled by the easiest tag that returned it."""
    search_results = items.filter(col("endpoint") == "search").withColumn(
        "match", _lookup_tag(col("tag"), tier_tags)
    )
    valid_items = search_results.filter(
        col("match").isNotNull() & _has_sufficient_text()
    )
    return _deduplicate_by_url(
        valid_items.withColumn("difficulty_label", col("match.tier")),
        col("match.precedence"),
    )


def label_by_repo(
    items: DataFrame, repos: Sequence[str] | None = None, per_repo: int | None = None
) -> DataFrame:
    """Return one 'advanced' corpus row per issue in the listings of complex repos, excluding those tagged as approachable.

    By default all saved listings are used in full. ``repos`` restricts them to the named repos, and
    ``per_repo`` to each repo's first listed items, before any other rule is applied.
    """
    repo_items = items.filter(col("endpoint") == "repo")
    if repos is not None:
        repo_items = repo_items.filter(col("repo_name").isin(list(repos)))
    if per_repo is not None:
        repo_items = top_per_key(
            repo_items, "repo_name", ["page_id", "item_no"], per_repo
        )
    return select_top_up_candidates(repo_items)


def select_top_up_candidates(items: DataFrame) -> DataFrame:
    """Return one corpus row per URL: 'intermediate' if it is a search result, else 'advanced' if in a repo listing."""
    is_search_result = col("endpoint") == "search"
    is_approachable = exists(
        "label_names", lambda name: lower(name).isin(*APPROACHABLE_TAGS)
    )
    is_advanced = ~col("is_pull_request") & ~is_approachable
    valid_items = items.filter(
        (col("url") != "") & (is_search_result | is_advanced) & _has_sufficient_text()
    )
    labelled = valid_items.withColumn(
        "difficulty_label", when(is_search_result, "intermediate").otherwise("advanced")
    )
    return _deduplicate_by_url(labelled, ~is_search_result)


def stored_urls(corpus: DataFrame) -> DataFrame:
    """Return the distinct non-empty URLs of a stored corpus, stripped of whitespace."""
    return corpus.select(strip("url").alias("url")).filter(col("url") != "").distinct()


def top_up(items: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the new rows from an incremental crawl: candidates that match no corpus URL, raw or stripped."""
    existing_urls = corpus.select(
        explode(array("url", strip("url"))).alias("url")
    ).distinct()
    return (
        select_top_up_candidates(items)
        .join(existing_urls, "url", "left_anti")
        .select(*CORPUS_COLUMNS)
    )


def summarize_harvest(
    new_rows: DataFrame, corpus: DataFrame, target_rows: int = TARGET_ROWS
) -> DataFrame:
    """Count new rows per repo, per tier and in total, and report whether the corpus has reached its target size."""
    per_repo = new_rows.groupBy("difficulty_label", "repo_name").agg(
        count("*").alias("added")
    )
    per_tier = per_repo.groupBy("difficulty_label").agg(F.sum("added").alias("added"))
    existing = stored_urls(corpus).agg(count("*").alias("existing_urls"))
    total = (
        existing.unionByName(per_tier.select("added"), allowMissingColumns=True)
        .agg(
            zeroifnull(F.sum("added")).alias("added"),
            F.sum("existing_urls").alias("existing_urls"),
        )
        .withColumn("new_total", col("existing_urls") + col("added"))
        .withColumn("target_reached", col("new_total") >= target_rows)
    )
    summary = per_repo.select(lit("repo").alias("level"), "*")
    for level, counts in (("tier", per_tier), ("total", total)):
        summary = summary.unionByName(
            counts.withColumn("level", lit(level)), allowMissingColumns=True
        )
    return summary


def _has_sufficient_text() -> Column:
    return (col("title") != "") & (length("body") >= MIN_BODY_CHARS)


def _lookup_tag(name: Column, tier_tags: TierTags) -> Column:
    """Look up a tag case-insensitively and return its precedence, canonical name and tier, or null if unknown."""
    tag_tier_pairs = [(tag, tier) for tier, tags in tier_tags.items() for tag in tags]
    tags, tiers = (lit(list(column)) for column in zip(*tag_tier_pairs))
    precedence = array_position(tags, lower(name)).cast("int")
    return when(
        precedence > 0,
        struct(
            precedence.alias("precedence"),
            get(tags, precedence - 1).alias("tag"),
            get(tiers, precedence - 1).alias("tier"),
        ),
    )


def _deduplicate_by_url(items: DataFrame, precedence: Column) -> DataFrame:
    with_sort_key = items.select(
        *CORPUS_COLUMNS, struct(precedence, "page_id", "item_no").alias("order")
    )
    return first_per_key(with_sort_key, ["url"], ["order"]).drop("order")
