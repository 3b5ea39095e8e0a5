"""Jobs that build, incrementally update, clean and shuffle the corpus of tag-labelled issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from issuemill.domain import DEFAULT_SEED, TIERS
from issuemill.jobs.outcome import (
    JobResult,
    log,
    compute_metrics,
    report_result,
    count_by_tier,
)
from issuemill.operators import cleaning, harvest
from issuemill.operators.running import with_new_ids
from issuemill.operators.sampling import with_shuffle_positions, shuffle_rows
from issuemill.operators.screening import get_valid_rows
from issuemill.sources.csv_files import (
    FILE_ORDER,
    append_csv,
    csv_header,
    find_csv,
    read_csv,
    write_csv,
)
from issuemill.sources.schemas import HARVESTED_CORPUS, SCHEMAS
from issuemill.sources.scratch import materialize, materialize_with_metrics
from issuemill.sources.tables import empty_table

CORPUS_SCHEMA = SCHEMAS["labeled_issues"]


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus from Parquet or CSV. CSV rows without a ``row_no`` column are numbered in file order."""
    if find_csv(spark, path) is None:
        return spark.read.schema(CORPUS_SCHEMA.ddl).parquet(path)
    if "row_no" in csv_header(spark, path):
        return read_csv(spark, path, CORPUS_SCHEMA.ddl)
    raw_df = materialize(read_csv(spark, path, HARVESTED_CORPUS, with_file_order=True))
    return with_new_ids(raw_df, 0, [FILE_ORDER], "row_no").select(
        CORPUS_SCHEMA.struct.names
    )


def harvest_corpus(
    pages: DataFrame, output: str, target_rows: int = harvest.TARGET_ROWS
) -> JobResult:
    """Build the corpus from the initial crawl's tag searches and write it as CSV."""
    search_pages = pages.filter(
        (col("crawl") == "first") & (col("endpoint") == "search")
    )
    parsed_pages, page_counts = materialize_with_metrics(
        harvest.parse_pages(search_pages),
        pages=count("*"),
        skipped_pages=count("*") - count("items"),
    )
    corpus, row_counts = materialize_with_metrics(
        harvest.harvest_corpus(harvest.flatten_items(parsed_pages)),
        total_rows=count("*"),
        labels=count_by_tier("difficulty_label"),
    )
    report = {"path": write_csv(corpus, output), **page_counts, **row_counts}
    if report["total_rows"] < target_rows:
        log.warning(
            "The corpus has %d rows, short of the target of %d",
            report["total_rows"],
            target_rows,
        )
    return report_result("harvest_corpus", corpus, report)


def build_incremental_rows(pages: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return new rows from the incremental crawl, numbered after the corpus's highest ``row_no``."""
    items = harvest.extract_page_items(pages.filter(col("crawl") == "top_up"))
    max_row_no = corpus.agg(F.max("row_no")).first()[0] or 0
    new_rows_df = materialize(harvest.top_up(items, corpus))
    sort_keys = [col("difficulty_label") == "advanced", "url"]
    return with_new_ids(new_rows_df, max_row_no, sort_keys, "row_no").select(
        CORPUS_SCHEMA.struct.names
    )


def top_up_corpus(
    pages: DataFrame, corpus_dir: str, existing_df: DataFrame | None = None
) -> JobResult:
    """Append new issues from the incremental crawl to the CSV corpus in ``corpus_dir``.

    If no corpus exists there, it is initialized from ``existing_df`` or starts empty. Issues are
    deduplicated by URL against rows appended by earlier runs, including incomplete ones. Per-repo
    counts are too numerous to log, so they are written to a CSV file referenced in the report.
    """
    spark = pages.sparkSession
    has_csv = find_csv(spark, corpus_dir) is not None
    if has_csv:
        corpus = materialize(read_corpus(spark, corpus_dir).select("row_no", "url"))
        new_rows_df = build_incremental_rows(pages, corpus)
        append_csv(new_rows_df, corpus_dir)
    else:
        corpus = (
            empty_table(spark, "labeled_issues") if existing_df is None else existing_df
        )
        new_rows_df = build_incremental_rows(pages, corpus)
        write_csv(corpus.unionByName(new_rows_df), corpus_dir)
    summary_df = materialize(harvest.summarize_harvest(new_rows_df, corpus))
    total_row, *tier_rows = (
        summary_df.filter(col("level") != "repo")
        .orderBy(desc("level"))
        .head(1 + len(TIERS))
    )
    report = {
        "stored_urls": total_row.existing_urls,
        "added": total_row.added,
        "target_reached": total_row.target_reached,
        "added_per_tier": {row.difficulty_label: row.added for row in tier_rows},
        "added_per_repo": write_csv(summary_df, f"{corpus_dir}/_top_up_summary"),
    }
    return report_result("top_up_corpus", new_rows_df, report)


def clean_corpus(
    corpus: DataFrame,
    output: str,
    rules: cleaning.CleaningRules = cleaning.CleaningRules(),
) -> JobResult:
    """Filter and deduplicate a corpus for training and write it as CSV. See ``read_corpus`` for the input.

    Raw label cardinality is unbounded, so label counts are written to a CSV file referenced in the report.
    """
    screened_df = materialize(cleaning.screen_corpus(corpus, rules))
    valid_df = get_valid_rows(screened_df)
    input_stage, *filter_stages, dedup_stage = cleaning.compute_cleaning_funnel(
        screened_df
    ).collect()
    report = {
        "path": write_csv(valid_df, output),
        "raw_labels": write_csv(cleaning.count_labels(corpus), f"{output}/_raw_labels"),
        "rows_read": input_stage.rows_left,
        "filtered_out": sum(stage.rows_removed for stage in filter_stages),
        "duplicates_removed": dedup_stage.rows_removed,
        **compute_metrics(
            valid_df, total_rows=count("*"), labels=count_by_tier("difficulty_label")
        ),
    }
    return report_result("clean_corpus", valid_df, report)


def shuffle_corpus(
    corpus: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> JobResult:
    """Write the full corpus as CSV in a reproducible random order. The result includes each row's ``position``."""
    path = write_csv(shuffle_rows(corpus, "row_no", seed), output)
    return report_result(
        "shuffle_corpus", with_shuffle_positions(corpus, "row_no", seed), {"path": path}
    )
