"""Reconcile tracked repos and issues with fetched listings to catch updates that the webhooks missed.

A listing is a snapshot of an issue at fetch time and may be ingested much later. It is therefore
applied only if no newer webhook or listing has already been applied to the store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from issuemill.domain import ISSUE_STATES
from issuemill.functions.text import null_to_empty
from issuemill.operators.keyed import lookup_join


def get_successful_pages(listings: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the HTTP 200 pages of tracked repos, each with its repo's ``language``."""
    tracked_repos = repos.select(col("id").alias("repo_id"), "language")
    return lookup_join(
        listings.filter(col("http_status") == 200), tracked_repos, "repo_id", "inner"
    )


def extract_issue_items(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per item, excluding pull requests. Invalid items get a rejection ``reason``."""
    items = pages.select("*", posexplode("items").alias("index", "item"))
    reason = (
        when(col("item.id").isNull(), "no_host_id")
        .when(col("item.title").isNull() | col("item.html_url").isNull(), "incomplete")
        .when(~null_to_empty("item.state").isin(*ISSUE_STATES), "unknown_state")
    )
    return items.filter(~col("item.is_pull_request").eqNullSafe(True)).select(
        "page_id",
        (col("index") + 1).alias("item_no"),
        "repo_id",
        col("item.id").alias("github_issue_id"),
        "item.title",
        col("item.body").alias("description"),
        "language",
        "item.state",
        col("item.html_url").alias("github_url"),
        zeroifnull("item.comments").alias("comment_count"),
        "fetched_at",
        reason.alias("reason"),
    )


def get_issue_updates(items: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each listed issue with the repo and text of its first valid item and the state of its latest.

    An update is dropped as stale unless its ``observed_at`` is later than the stored webhook or listing observation.
    """
    order = struct("fetched_at", "page_id", "item_no")
    history = (
        items.filter(col("reason").isNull())
        .groupBy("github_issue_id")
        .agg(
            min_by(
                struct("repo_id", "title", "description", "language", "github_url"),
                order,
            ).alias("first"),
            max_by(struct("state", "comment_count"), order).alias("last"),
            F.max("fetched_at").alias("observed_at"),
        )
    )
    joined = history.join(
        observations.withColumnRenamed("observed_at", "known_at"),
        "github_issue_id",
        "left",
    )
    updates = joined.filter(
        col("known_at").isNull() | (col("observed_at") > col("known_at"))
    )
    return updates.select("github_issue_id", "first.*", "last.*", "observed_at")


def get_changed_issues(updates: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the stored issues whose state or comment count differs in ``updates``, with the new values applied."""
    compared_fields = struct("state", "comment_count")
    joined = lookup_join(
        issues,
        updates.select("github_issue_id", compared_fields.alias("told")),
        "github_issue_id",
        "inner",
    )
    return (
        joined.filter(compared_fields != col("told"))
        .drop("state", "comment_count")
        .select("*", "told.*")
        .drop("told")
    )


def get_missing_issues(updates: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the ``get_issue_updates`` rows for issues that are not stored yet."""
    return updates.join(
        issues.select("github_issue_id").distinct(), "github_issue_id", "left_anti"
    )


def get_refreshed_repos(pages: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the repos that have fetched pages, with their latest fetch time and latest reported star count."""
    star_snapshot = when(
        col("stars").isNotNull(), struct("fetched_at", "page_id", "stars")
    )
    latest_fetches = pages.groupBy(col("repo_id").alias("id")).agg(
        F.max("fetched_at").alias("last_synced_at"),
        F.max(star_snapshot).alias("counted"),
    )
    return (
        repos.drop("last_synced_at")
        .join(latest_fetches, "id")
        .withColumn("stars", coalesce("counted.stars", "stars"))
    )


def build_sync_report(
    repos: DataFrame,
    issues: DataFrame,
    pages: DataFrame,
    added: DataFrame,
    corrected: DataFrame,
    rejected: DataFrame,
) -> DataFrame:
    """Return one row per tracked repo with its sync metrics and its open issue and comment counts after the sync."""
    one = lit(1)
    sources: list[tuple[DataFrame, dict[str, Column]]] = [
        (pages, {"pages_read": one}),
        (added, {"issues_added": one}),
        (corrected, {"issues_corrected": one}),
        (rejected, {"items_rejected": one}),
        (
            issues,
            {
                "open_issues": (col("state") == "open").cast("int"),
                "total_comments": col("comment_count"),
            },
        ),
    ]
    metric_names = [name for _, metrics in sources for name in metrics]
    metric_dfs = (
        df.withColumns(metrics).select("repo_id", *metrics) for df, metrics in sources
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    totals = unioned.groupBy("repo_id").agg(
        *(F.sum(name).alias(name) for name in metric_names)
    )
    tracked_repos = repos.select(col("id").alias("repo_id"), "stars", "last_synced_at")
    return tracked_repos.join(totals, "repo_id", "left").fillna(0, metric_names)
