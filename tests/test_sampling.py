"""Random sampling is unbiased, returns exact sample sizes, and is independent of input partitioning."""

from __future__ import annotations

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count_if, when

from issuemill.functions.hashing import draw
from issuemill.jobs.corpus import shuffle_corpus
from issuemill.operators import sampling
from issuemill.plans import archive, archive_sql, corpus
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("size", [20, 2000])
def test_sample_selects_rows_with_lowest_seeded_hashes(spark, size):
    df = spark.range(50_000)
    sample_df = sampling.sample_rows(df.repartition(5), size, "id")
    assert_same_rows(sample_df, df.orderBy(draw(42, "sample", "id")).limit(size))
    assert abs(sample_df.agg(avg("id")).first()[0] - 25_000) < 45_000 / size**0.5
    assert collect_tuples(sample_df, "id") != collect_tuples(
        sampling.sample_rows(df, size, "id", seed=1), "id"
    )


def test_duplicates_do_not_increase_sampling_probability(spark):
    df = spark.range(3000).withColumn("text", col("id").cast("string"))
    duplicated_df = df.union(df.where("id < 1000")).union(df.where("id < 500"))
    assert_same_rows(
        sampling.sample_distinct(duplicated_df, 1200, "id"),
        sampling.sample_rows(df, 1200, "id"),
    )


def test_small_archive_sample_returns_all_distinct_rows(spark, awkward_dir):
    expected = run_sql(
        awkward_dir, f"SELECT DISTINCT * FROM ({archive_sql.LABEL_ARCHIVE})"
    )
    assert_same_rows(archive.sample_archive_export(spark, awkward_dir), expected)


def test_preview_returns_twenty_stored_rows(spark, awkward_dir, store):
    stored_rows = collect_tuples(
        store.read("labeled_issues"), "row_no", "title", "difficulty_label"
    )
    preview_rows = set(collect_tuples(corpus.corpus_preview(spark, awkward_dir), "*"))
    assert len(preview_rows) == 20
    assert preview_rows <= {
        (row_no, title and title[:70], label) for row_no, title, label in stored_rows
    }


def test_shuffled_positions_are_a_random_permutation(spark):
    df = spark.range(5000)
    ids, positions = zip(
        *collect_tuples(sampling.with_shuffle_positions(df, "id"), "id", "position")
    )
    assert sorted(positions) == list(range(1, 5001))
    assert abs(np.corrcoef(ids, positions)[0, 1]) < 0.05
    assert_same_rows(
        sampling.with_shuffle_positions(df.repartition(3), "id"),
        sampling.with_shuffle_positions(df, "id"),
    )
    assert collect_tuples(
        sampling.with_shuffle_positions(df, "id", seed=1), "id", "position"
    ) != list(zip(ids, positions))


def test_shuffled_corpus_is_written_in_position_order(store, tmp_path):
    result = shuffle_corpus(store.read("labeled_issues"), str(tmp_path / "shuffled"))
    written_row_numbers = []
    for path in sorted(Path(result.report["path"]).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            written_row_numbers += [
                int(record["row_no"]) for record in csv.DictReader(csv_file)
            ]
    assert written_row_numbers == [
        row_no for _, row_no in collect_tuples(result.rows, "position", "row_no")
    ]


def test_stratified_split_holds_out_a_fifth_of_each_label(spark):
    label = (
        when(col("id") < 2, "two")
        .when(col("id") < 5, "three")
        .when(col("id") < 18, "13")
        .otherwise("many")
    )
    df = spark.range(4000).withColumn("label", label)
    split_df = sampling.stratified_split(df, "label", "id")
    counts_df = split_df.groupBy("label", "label_test_rows").agg(
        count_if(col("split") == "test")
    )
    assert collect_tuples(counts_df, "*") == [
        ("13", 3, 3),
        ("many", 796, 796),
        ("three", 1, 1),
        ("two", 0, 0),
    ]
    assert abs(split_df.where("split = 'test'").agg(avg("id")).first()[0] - 2000) < 150
    assert_same_rows(
        sampling.stratified_split(df.repartition(3), "label", "id"), split_df
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_archive_profile_is_close_to_exact_statistics(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labelled_pdf = run_sql(data_dir, archive_sql.LABEL_ARCHIVE).to_pandas()
    profile = archive.approx_archive_profile(spark, data_dir).collect()
    assert {row.difficulty for row in profile} == set(labelled_pdf.difficulty)
    for row in profile:
        group_pdf = labelled_pdf[labelled_pdf.difficulty == row.difficulty]
        assert row.issue_rows == len(group_pdf)
        estimates = (row.distinct_issues, row.distinct_resolvers, row.distinct_repos)
        assert estimates == pytest.approx(
            tuple(
                group_pdf[["github_issue_id", "resolver", "repo_full_name"]].nunique()
            ),
            rel=0.03,
        )
        days = np.sort(group_pdf.days_open.dropna())
        for quantile, value in ((0.5, row.days_open_p50), (0.9, row.days_open_p90)):
            assert (
                np.abs(np.flatnonzero(days == value) + 1 - quantile * len(days)).min()
                <= 0.01 * len(days) + 1
            )
