"""Models beat a naive baseline on held-out data and give the same predictions after saving and loading."""

from __future__ import annotations

import inspect
import math
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from issuemill.jobs import corpus as corpus_jobs
from issuemill.jobs import learning as jobs
from issuemill.models import difficulty, evaluation, merge_success
from issuemill.models.features import build_feature_stages, with_term_vectors
from issuemill.operators import cleaning, terms
from issuemill.plans import learning, recommendations_sql, streams
from issuemill.sources.csv_files import read_csv
from issuemill.sources.scratch import materialize
from tests.builders import at, make_df, make_table_df, collect_tuples, write_table
from tests.comparison import assert_same_rows, run_sql

PREDICTION_SCHEMA = "label string, predicted string, p_advanced double, p_beginner double, p_intermediate double"


@pytest.fixture(scope="module")
def clean(samples):
    return cleaning.clean_corpus(samples.read("labeled_issues"))


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("classifier"))


def beats_majority_baseline(pairs):
    true_labels = [label for label, _ in pairs]
    return sum(label == predicted for label, predicted in pairs) > max(
        map(true_labels.count, set(true_labels))
    )


def test_metrics_class_report_and_confusion_matrix_for_known_predictions(spark):
    rows = [("Beginner", "Beginner", 0.25, 0.5, 0.25)] * 3 + [
        ("Advanced", "Beginner", 0.0, 1.0, 0.0)
    ]
    predictions_df = make_df(spark, PREDICTION_SCHEMA, rows)
    log_loss = (3 * math.log(2) - math.log(1e-15)) / 4
    assert tuple(evaluation.compute_overall_metrics(predictions_df).first()) == (
        4,
        pytest.approx(log_loss),
        0.75,
        False,
    )

    report = {
        row[0]: row[1:] for row in evaluation.class_report(predictions_df).collect()
    }
    assert report == {
        "Advanced": (1, 0, 0, 0, 0, 0),
        "Beginner": pytest.approx((3, 4, 3, 3 / 4, 1, 6 / 7)),
        "Intermediate": (0, 0, 0, 0, 0, 0),
        "macro avg": pytest.approx((4, 4, 3, 1 / 4, 1 / 3, 2 / 7)),
        "weighted avg": pytest.approx((4, 4, 3, 9 / 16, 3 / 4, 9 / 14)),
    }
    matrix_df = evaluation.confusion_matrix(predictions_df)
    assert matrix_df.count() == 9
    assert collect_tuples(matrix_df.filter("issue_rows > 0"), "*") == [
        ("Advanced", "Beginner", 1, 1),
        ("Beginner", "Beginner", 3, 3),
    ]


def test_feature_stages_match_tfidf_vectors(store):
    documents_df = materialize(
        terms.build_training_rows(store.read("labeled_issues")).select("row_no", "text")
    )
    vocabulary_df = materialize(terms.fit_vocabulary(documents_df, "row_no"))
    features_df = (
        PipelineModel(build_feature_stages(vocabulary_df))
        .transform(documents_df)
        .drop("text")
    )
    vectors_df = with_term_vectors(features_df).withColumn(
        "weights", col("weights").cast("array<double>")
    )
    assert_same_rows(
        vectors_df, terms.build_tfidf_vectors(documents_df, "row_no", vocabulary_df)
    )


def test_label_reports_are_not_truncated_with_many_labels(spark, tmp_path, caplog):
    rare_label_counts = {f"label {i}": 1 for i in range(40)}
    labels = ["easy", "easy", None, "Beginner", *rare_label_counts]
    corpus_df = make_table_df(
        spark, "labeled_issues", [{"difficulty_label": label} for label in labels]
    )
    unknown_labels_path = jobs.report_unknown_labels(
        corpus_df, f"{tmp_path}/unknown"
    ).report["path"]
    report_df = read_csv(
        spark, unknown_labels_path, "difficulty_label string, label_rows bigint"
    )
    assert (
        dict(report_df.collect()) == {"easy": 2, None: 1, **rare_label_counts}
        and "43 rows" in caplog.text
    )
    raw_labels_path = corpus_jobs.clean_corpus(corpus_df, f"{tmp_path}/clean").report[
        "raw_labels"
    ]
    report_df = read_csv(spark, raw_labels_path, "label string, label_rows bigint")
    assert dict(report_df.collect()) == {
        "easy": 2,
        "missing": 1,
        "beginner": 1,
        **rare_label_counts,
    }


def test_label_matching_ignores_case_and_surrounding_whitespace(spark):
    assert terms.count_unknown_labels(
        make_table_df(spark, "labeled_issues", [{"difficulty_label": " BEGINNER\t"}])
    ).isEmpty()


def test_merge_success_model_meets_holdout_auc_and_reloads(spark, sample_dir, tmp_path):
    features_df = learning.pr_success_features(spark, sample_dir)
    result = jobs.train_merge_success(features_df, str(tmp_path))
    test_rows = collect_tuples(
        evaluation.held_out(result.rows), "merged", "probability"
    )
    positives, negatives = (
        [score for merged, score in test_rows if merged is label]
        for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert auc > 0.7 and result.report["area_under_roc"] == pytest.approx(auc)

    rescored_df = merge_success.with_probability(
        features_df, merge_success.load_forest(spark, str(tmp_path))
    )
    assert_same_rows(
        rescored_df.select("enrollment_id", "probability"),
        result.rows.select("enrollment_id", "probability"),
    )


def test_forest_vocabulary_keeps_all_300_languages(spark):
    rows = [
        (i, "beginner", 0, "beginner", f"language {i}", False, i % 2 == 0)
        for i in range(300)
    ]
    schema = "enrollment_id long, skill_level string, prior_merged long, difficulty string, language string"
    model = merge_success.fit_forest(
        make_df(spark, f"{schema}, language_match boolean, merged boolean", rows),
        trees=1,
    )
    assert {f"language=language {i}" for i in range(300)} < set(
        model.stages[0].vocabulary
    )


def test_every_finished_enrollment_gets_a_split_and_a_probability(spark, awkward_dir):
    scored_df = learning.train_pr_success_model(spark, awkward_dir).filter(
        col("probability").between(0, 1)
    )
    finished_df = learning.pr_success_features(spark, awkward_dir)
    assert collect_tuples(scored_df, "enrollment_id", "merged") == collect_tuples(
        finished_df, "enrollment_id", "merged"
    )
    assert evaluation.held_out(scored_df).count() == pytest.approx(
        finished_df.count() / 5, abs=1
    )


def test_every_recommendation_gets_a_probability(spark, awkward_dir):
    scored = learning.score_pr_success(spark, awkward_dir).toArrow()
    expected_sql = f"""
        SELECT user_id, position, issue_id,
               (SELECT count(*) FROM enrollments e WHERE e.user_id = r.user_id AND status = 'completed') AS merged_count
        FROM ({recommendations_sql.RECOMMEND_ISSUES}) r
    """
    assert_same_rows(
        scored.drop_columns("probability"), run_sql(awkward_dir, expected_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in scored["probability"].to_pylist()
    )


def test_missing_model_falls_back_to_default_probability(spark, tmp_path):
    scored_df = merge_success.with_probability(
        spark.range(2), merge_success.load_forest(spark, str(tmp_path))
    )
    assert collect_tuples(scored_df, "probability") == [(0.75,), (0.75,)]
