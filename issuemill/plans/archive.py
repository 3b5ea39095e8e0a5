"""Queries on the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.jobs import archive as jobs
from issuemill.operators import archive
from issuemill.operators.reports import compute_null_profile
from issuemill.plans.context import table
from issuemill.plans.training import archive_training_set
from issuemill.session import run_in_parallel
from issuemill.sources.archive_shards import read_shards, write_shards
from issuemill.sources.csv_files import write_csv
from issuemill.sources.scratch import materialize, scratch_folder


def scan_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the archive by month, and read back the daily volume of issue events in the labelled period."""
    shard_dir = scratch_folder(spark, "shards")
    write_shards(table(spark, data_dir, "archive_events"), shard_dir)
    return archive.compute_daily_volume(
        read_shards(spark, shard_dir, archive.ISSUE_DAYS, "IssuesEvent")
    )


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed fields from each event's payload."""
    return archive.payload_fields(_events(spark, data_dir))


def closed_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues closed as completed, with their resolver and number of days open."""
    return archive.extract_closed_issues(_events(spark, data_dir))


def contributor_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's merged pull request count and tier."""
    return archive.contributor_experience(archive.merged_prs(_events(spark, data_dir)))


def label_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every resolved issue by its resolver's experience, and export the labelled dataset."""
    return jobs.export_labels(
        _events(spark, data_dir), scratch_folder(spark, "export")
    ).rows


def experience_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every resolved issue by its resolver's experience as of the time it was closed."""
    return archive.label_at_close(*_load_closes_and_merges(spark, data_dir))


def label_leakage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many labels change when only merges before the issue was closed are considered."""
    return archive.compute_label_leakage(*_load_closes_and_merges(spark, data_dir))


def sample_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a fixed-size random sample of the labelled issues."""
    return jobs.export_sample(
        _load_labelled_issues(spark, data_dir), scratch_folder(spark, "sample")
    ).rows


def export_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the labelled archive."""
    return compute_null_profile(_load_labelled_issues(spark, data_dir))


def approx_archive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct issue, resolver and repo counts, and quantiles of days open, per difficulty."""
    return archive.compute_approximate_profile(_load_labelled_issues(spark, data_dir))


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled archive as CSV and build the training file from that export."""
    output_dir = scratch_folder(spark, "training")
    write_csv(_load_labelled_issues(spark, data_dir), f"{output_dir}/export")
    return jobs.prepare_training_data(spark, f"{output_dir}/export", output_dir).rows


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's row count, label distribution and feature means, and write them as JSON."""
    return jobs.write_stats(
        archive_training_set(spark, data_dir), scratch_folder(spark, "stats")
    ).rows


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "archive_events")


def _load_labelled_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.label_archive(_events(spark, data_dir))


def _load_closes_and_merges(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the close and merge event columns needed for labelling, to avoid reparsing the payloads."""
    events = _events(spark, data_dir)
    close_events = archive.filter_by_text_length(archive.extract_closed_issues(events))
    projections = [
        close_events.select("event_id", "github_issue_id", "resolver", "closed_at"),
        archive.merged_prs(events),
    ]
    return run_in_parallel(spark, materialize, projections)
