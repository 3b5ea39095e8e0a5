"""Queries on the saved API pages and the corpus of tag-labelled issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from issuemill.jobs import corpus as jobs
from issuemill.operators import cleaning, harvest, preparation
from issuemill.plans.context import table
from issuemill.sources.csv_files import read_csv, write_csv
from issuemill.sources.scratch import scratch_folder


def flatten_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved search and listing responses to one row per item."""
    page_columns = ("page_id", "item_no", "crawl", "endpoint", "tag")
    item_columns = (
        "title",
        "body",
        "labels",
        "repo_name",
        "issue_number",
        "url",
        "created_at",
        "is_pull_request",
    )
    return harvest.extract_page_items(_load_pages(spark, data_dir)).select(
        *page_columns, *item_columns
    )


def label_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each crawled issue a difficulty label based on its tags."""
    return harvest.label_by_tags(
        harvest.extract_page_items(_load_pages(spark, data_dir))
    )


def label_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label issues from complex repos as advanced, including those already stored."""
    return harvest.label_by_repo(
        harvest.extract_page_items(_load_pages(spark, data_dir))
    )


def harvest_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the corpus from the first crawl's tag searches."""
    return jobs.harvest_corpus(
        _load_pages(spark, data_dir), scratch_folder(spark, "harvest")
    ).rows


def top_up_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the top-up crawl's new issues to a CSV copy of the corpus, and return them."""
    result = jobs.top_up_corpus(
        _load_pages(spark, data_dir),
        scratch_folder(spark, "corpus"),
        _load_corpus(spark, data_dir),
    )
    return result.rows.select(*harvest.CORPUS_COLUMNS)


def harvest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the issues added by the top-up crawl per repo, per tier and in total."""
    items = harvest.extract_page_items(
        _load_pages(spark, data_dir).filter(col("crawl") == "top_up")
    )
    corpus = _load_corpus(spark, data_dir)
    return harvest.summarize_harvest(harvest.top_up(items, corpus), corpus)


def corpus_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to CSV and read it back in splits, as for CSV files from any other tool."""
    return read_csv(
        spark,
        write_csv(_load_corpus(spark, data_dir), scratch_folder(spark, "corpus")),
        jobs.CORPUS_SCHEMA.ddl,
    )


def flag_corpus_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag corpus rows that look like bot output or uptime alerts, or have a largely non-ASCII title."""
    return cleaning.with_noise_flags(_load_corpus(spark, data_dir)).select(
        "row_no", *cleaning.NOISE_FLAGS
    )


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the corpus and write the result."""
    return jobs.clean_corpus(
        _load_corpus(spark, data_dir), scratch_folder(spark, "clean")
    ).rows


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corpus rows removed by each cleaning rule."""
    return cleaning.compute_cleaning_funnel(
        cleaning.screen_corpus(_load_corpus(spark, data_dir))
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corpus label distribution before and after cleaning."""
    return cleaning.compute_label_distribution(_load_corpus(spark, data_dir))


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus row's normalised text with character, code block and issue reference counts."""
    issues = _load_corpus(spark, data_dir).select(
        "row_no", "title", col("body").alias("description")
    )
    return preparation.with_text_features(preparation.normalize_text(issues))


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of 20 rows from the raw corpus."""
    return cleaning.preview(_load_corpus(spark, data_dir))


def shuffle_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus in a reproducible random order, and return each row's position."""
    shuffled = jobs.shuffle_corpus(
        _load_corpus(spark, data_dir), scratch_folder(spark, "shuffled")
    ).rows
    return shuffled.select("row_no", "difficulty_label", "position")


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "api_pages")


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labeled_issues")
