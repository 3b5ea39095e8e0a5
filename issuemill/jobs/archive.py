"""Jobs that export labelled issues from the event archive and prepare training data from the export."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct

from issuemill.domain import DEFAULT_SEED
from issuemill.functions.times import DateRange
from issuemill.jobs.outcome import JobResult, report_result, count_by_tier
from issuemill.operators import archive, preparation
from issuemill.operators.sampling import sample_distinct, shuffle_rows
from issuemill.sources import folders
from issuemill.sources.csv_files import find_csv, read_csv, write_csv
from issuemill.sources.schemas import ARCHIVE_EXPORT
from issuemill.sources.scratch import materialize, materialize_with_metrics

SAMPLE_ROWS = 60_000


def export_labels(
    events: DataFrame,
    output: str,
    issue_days: DateRange = archive.ISSUE_DAYS,
    merge_days: DateRange = archive.MERGE_DAYS,
) -> JobResult:
    """Label issues closed within ``issue_days`` using merges within ``merge_days``, and export them as CSV."""
    labelled_df = archive.label_archive(events, issue_days, merge_days)
    null_counts = struct(
        *(count_if(col(name).isNull()).alias(name) for name in labelled_df.columns)
    )
    labelled_df, metrics = materialize_with_metrics(
        labelled_df,
        total_rows=count("*"),
        labels=count_by_tier("difficulty"),
        nulls=null_counts,
    )
    return report_result(
        "export_labels",
        labelled_df,
        {"path": write_csv(labelled_df, output), **metrics},
    )


def export_sample(
    labelled_df: DataFrame,
    output: str,
    size: int = SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Export a random sample of the distinct labelled rows as CSV, in random order."""
    sample_df = sample_distinct(labelled_df, size, "event_id", seed)
    return report_result(
        "export_sample", sample_df, {"path": write_csv(sample_df, output)}
    )


def prepare_training_data(
    spark: SparkSession, export_path: str, output: str, seed: int = DEFAULT_SEED
) -> JobResult:
    """Clean and shuffle an export, writing rows to ``output/training_data`` and statistics to ``output/stats``."""
    if find_csv(spark, export_path) is None:
        raise FileNotFoundError(
            f"There is no labelled export at {export_path}; run the archive labelling first"
        )
    screened_df = materialize(
        preparation.screen_export(read_csv(spark, export_path, ARCHIVE_EXPORT))
    )
    training_df = preparation.build_training_set(screened_df)
    funnel_df = preparation.compute_preparation_funnel(screened_df)
    report = {
        "path": write_csv(
            shuffle_rows(training_df, "event_id", seed), f"{output}/training_data"
        ),
        "rows_left": {stage.stage: stage.rows_left for stage in funnel_df.collect()},
        "stats": write_stats(training_df, f"{output}/stats").report,
    }
    return report_result("prepare_training_data", training_df, report)


def write_stats(training_df: DataFrame, output: str) -> JobResult:
    """Write a training set's rounded statistics and column names as a single JSON object."""
    spark = training_df.sparkSession
    stats_table = preparation.compute_dataset_stats(training_df).toArrow()
    report: dict[str, Any] = {
        name: (
            round(value, 2 if name == "avg_code_blocks" else 1)
            if isinstance(value, float)
            else value
        )
        for name, value in stats_table.to_pylist()[0].items()
    }
    report["columns"] = training_df.columns
    with folders.new_version(spark, output) as version_dir:
        folders.write_text(
            spark, f"{version_dir}/stats.json", json.dumps(report, indent=2)
        )
    return JobResult(spark.createDataFrame(stats_table), report)
