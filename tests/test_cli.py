"""End-to-end tests that chain the file-based jobs through the CLI, as an operator would run them."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from issuemill.cli import main
from issuemill.jobs import archive, corpus
from issuemill.plans import archive_sql, corpus_sql, entities_sql, recommendations_sql
from issuemill.plans.context import SAMPLE_POLICY
from issuemill.sources import folders
from issuemill.sources.csv_files import simulate_csv_round_trip, read_csv
from issuemill.sources.schemas import HARVESTED_CORPUS, TRAINING_FILE
from issuemill.sources.store import Store
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows, run_sql


def run(command, **options):
    main(
        [
            command,
            *(
                arg
                for name, value in options.items()
                for arg in ("--" + name.replace("_", "-"), str(value))
            ),
        ]
    )


def test_archive_pipeline_produces_training_data_and_stats(
    spark, awkward_dir, tmp_path
):
    run("shard-archive", tables=awkward_dir, output=tmp_path / "shards")
    run(
        "label-shards",
        source=tmp_path / "shards",
        output=tmp_path / "export",
        issue_days="2018-01-01..2019-12-31",
    )
    run("sample-export", source=tmp_path / "export", output=tmp_path / "sample")
    run("prepare-training-data", source=tmp_path / "sample", output=tmp_path)

    expected = run_sql(awkward_dir, archive_sql.PREPARE_TRAINING_DATA)
    assert_same_rows(
        read_csv(spark, str(tmp_path / "training_data"), TRAINING_FILE), expected
    )
    [stats] = (
        json.loads(file.read_text()) for file in tmp_path.glob("stats/*/stats.json")
    )
    [expected_stats] = run_sql(awkward_dir, archive_sql.DATASET_STATS).to_pylist()
    assert stats.pop("columns") == expected.column_names
    assert stats == {
        name: round(value, 2 if name == "avg_code_blocks" else 1)
        for name, value in expected_stats.items()
    }


def test_missing_export_raises_actionable_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="run the archive labelling first"):
        archive.prepare_training_data(spark, str(tmp_path / "nothing"), str(tmp_path))


def test_preparation_reports_row_counts_after_each_stage(spark, tmp_path):
    header = ",".join(
        column.split()[0] for column in archive.ARCHIVE_EXPORT.split(", ")
    )
    rows = [
        (1, "", "d" * 20, "beginner"),
        (2, "t" * 9 + " ", "d" * 20, "beginner"),
        (3, "t" * 10, "", "beginner"),
        (4, "t" * 10, "d" * 20, "Beginner"),
        (5, "t" * 10, "d" * 20, "beginner"),
        (6, "t" * 10, "d" * 20, "advanced"),
    ]
    lines = [
        f"{event_id},7,{title},{body},,,2.0,{label},,,,3.0,,,"
        for event_id, title, body, label in rows
    ]
    (tmp_path / "export.csv").write_text("\n".join([header, *lines]))
    result = archive.prepare_training_data(
        spark, str(tmp_path / "export.csv"), str(tmp_path)
    )
    assert result.report["rows_left"] == {
        "input": 6,
        "nulls": 5,
        "length": 3,
        "label": 2,
        "duplicate_issue": 1,
    }
    assert collect_tuples(
        result.rows, "event_id", "resolver_prior_prs", "comment_count", "days_open"
    ) == [(5, 2, 3, 0)]


def test_corpus_pipeline_builds_clean_corpus_from_saved_pages(
    spark, awkward_dir, tmp_path, caplog
):
    corpus_dir = str(tmp_path / "corpus")
    run("harvest-corpus", tables=awkward_dir, output=corpus_dir)
    assert "short of the target" in caplog.text
    harvested_df = simulate_csv_round_trip(
        spark.createDataFrame(run_sql(awkward_dir, corpus_sql.HARVEST_CORPUS))
    )
    assert_same_rows(read_csv(spark, corpus_dir, HARVESTED_CORPUS), harvested_df)

    for _ in range(2):
        run("top-up-corpus", tables=awkward_dir, output=corpus_dir)
    added_rows = run_sql(
        awkward_dir,
        corpus_sql.TOP_UP_CORPUS.replace(
            "labeled_issues", f"({corpus_sql.HARVEST_CORPUS})"
        ),
    )
    updated_df = corpus.read_corpus(spark, corpus_dir)
    assert_same_rows(
        updated_df.filter(updated_df.row_no <= harvested_df.count()).drop("row_no"),
        harvested_df,
    )
    assert_same_rows(
        updated_df.filter(updated_df.row_no > harvested_df.count()).drop("row_no"),
        simulate_csv_round_trip(spark.createDataFrame(added_rows)),
    )

    run("clean-corpus", source=corpus_dir, output=tmp_path / "clean")
    report = corpus.clean_corpus(
        corpus.read_corpus(spark, str(tmp_path / "clean")), str(tmp_path / "clean")
    ).report
    assert (
        report["rows_read"]
        == report["total_rows"]
        == sum(report["labels"].values())
        > 0
    )


def test_top_up_starts_from_stored_or_empty_corpus(spark, store, tmp_path):
    pages_df = store.read("api_pages")
    stored_df = store.read("labeled_issues")
    first_run = corpus.top_up_corpus(pages_df, str(tmp_path / "copy"), stored_df)
    second_run = corpus.top_up_corpus(pages_df, str(tmp_path / "copy"), stored_df)
    assert (
        first_run.report["added"]
        == sum(first_run.report["added_per_tier"].values())
        > 0
        == second_run.report["added"]
    )
    assert_same_rows(
        corpus.read_corpus(spark, str(tmp_path / "copy")),
        simulate_csv_round_trip(stored_df.union(first_run.rows)),
    )
    assert (
        corpus.top_up_corpus(pages_df, str(tmp_path / "new")).report["stored_urls"] == 0
    )


def test_seeded_store_supports_feed_publishing_and_stream_ingestion(
    spark, awkward_dir, tmp_path
):
    inputs = {"tables": awkward_dir, "store": tmp_path / "store"}
    run("seed-store", **inputs)
    run("publish-feeds", **inputs, output=tmp_path / "feeds")
    feeds = spark.read.parquet(folders.current_version(spark, str(tmp_path / "feeds")))
    assert_same_rows(feeds, run_sql(awkward_dir, recommendations_sql.RECOMMEND_ISSUES))

    # This is a dummy secret used only for testing.
    Path(tmp_path, "secret").write_text(SAMPLE_POLICY.secret + "\n")
    run("track-deliveries", **inputs, secret_file=tmp_path / "secret")
    counts = Store(spark, str(inputs["store"])).read("delivery_counts")
    assert_same_rows(counts, run_sql(awkward_dir, entities_sql.DELIVERY_COUNTS))
