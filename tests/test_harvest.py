"""Tests for the harvesting and labelling options that the catalog queries leave at their defaults."""

from __future__ import annotations

import json

from pyspark.sql.functions import col

from issuemill.functions.times import DateRange
from issuemill.jobs.corpus import harvest_corpus
from issuemill.operators import archive, harvest
from tests.builders import make_df, make_table_df, collect_tuples


def item(url, *tags, created_at="2023-01-01T00:00:00Z", **overrides):
    labels = [{"name": tag} for tag in tags]
    return {
        "html_url": url,
        "title": "t",
        "body": "b" * 100,
        "labels": labels,
        "created_at": created_at,
        **overrides,
    }


def make_listing_items(spark, **items_by_repo):
    pages = [
        {
            "page_id": page_id,
            "endpoint": "repo",
            "repo_name": repo,
            "http_status": 200,
            "body": json.dumps(items),
        }
        for page_id, (repo, items) in enumerate(items_by_repo.items())
    ]
    return harvest.extract_page_items(make_table_df(spark, "api_pages", pages))


def test_experience_tiers_change_after_three_and_twenty_merges(spark):
    merges = make_df(spark, "merges bigint", [(None,), (3,), (4,), (20,), (21,)])
    tiers = [
        tier
        for _, tier in collect_tuples(
            merges, "merges", archive.experience_tier(col("merges"))
        )
    ]
    assert tiers == ["beginner", "beginner", "intermediate", "intermediate", "advanced"]


def test_lowest_difficulty_tag_takes_precedence(spark):
    labelled = harvest.label_by_tags(
        make_listing_items(spark, a=[item("u", "hard"), item("u", "Easy", "expert")])
    )
    assert collect_tuples(labelled, "*") == [("u", "beginner", "easy", 2)]


def test_label_by_tags_accepts_custom_tags_and_date_range(spark):
    custom_tag = "status: help wanted"
    items = make_listing_items(
        spark,
        a=[
            item("1", custom_tag),
            item("2", "easy"),
            item("3", custom_tag, created_at="2024-07-01T00:00Z"),
        ],
    )
    labelled = harvest.label_by_tags(
        items, {"intermediate": [custom_tag]}, DateRange.parse("2022-07-01..2024-06-30")
    )
    assert collect_tuples(labelled, "url", "difficulty_label") == [
        ("1", "intermediate")
    ]


def test_per_repo_limit_applies_before_other_filters(spark):
    items = make_listing_items(
        spark, a=[item("1", pull_request=None), item("2"), item("3")], b=[item("4")]
    )
    assert collect_tuples(harvest.label_by_repo(items), "url") == [
        ("2",),
        ("3",),
        ("4",),
    ]
    assert collect_tuples(
        harvest.label_by_repo(items, repos=["a"], per_repo=2), "url"
    ) == [("2",)]


def test_harvest_skips_and_counts_invalid_pages(spark, tmp_path):
    body = json.dumps({"items": [item("1"), item("2", body="b" * 99)]})
    # The last response is deliberately truncated.
    responses = [(200, body), (403, body), (None, None), (200, body[:-1])]
    base_page = {"crawl": "first", "endpoint": "search", "tag": "HARD"}
    pages = [
        {**base_page, "page_id": n, "http_status": status, "body": text}
        for n, (status, text) in enumerate(responses)
    ]
    report = harvest_corpus(
        make_table_df(spark, "api_pages", pages), str(tmp_path)
    ).report
    assert (report["pages"], report["skipped_pages"]) == (4, 3)
    assert report["labels"] == {"beginner": 0, "intermediate": 0, "advanced": 1}
