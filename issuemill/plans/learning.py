"""Queries that train, save, evaluate and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from issuemill.jobs import learning as jobs
from issuemill.models import evaluation, merge_success
from issuemill.models.boosting import BoostingSettings
from issuemill.operators import feeds
from issuemill.plans.context import table, tables
from issuemill.plans.training import DEFAULTS, archive_training_set, saved_classifier
from issuemill.sources.scratch import scratch_folder


def train_difficulty_classifier(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULTS
) -> DataFrame:
    """Train, evaluate and save the difficulty classifier; return predictions for all train and test rows."""
    return saved_classifier(spark, data_dir, settings).predictions


def classifier_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULTS
) -> DataFrame:
    """Return the classifier's held-out log loss and accuracy, and whether it meets the accuracy target."""
    return evaluation.compute_overall_metrics(
        evaluation.held_out(saved_classifier(spark, data_dir, settings).predictions)
    )


def classifier_class_report(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULTS
) -> DataFrame:
    """Return the classifier's held-out precision, recall and F1 per difficulty, with their averages."""
    return evaluation.class_report(
        evaluation.held_out(saved_classifier(spark, data_dir, settings).predictions)
    )


def classifier_confusion_matrix(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULTS
) -> DataFrame:
    """Return the classifier's confusion matrix on held-out issues."""
    return evaluation.confusion_matrix(
        evaluation.held_out(saved_classifier(spark, data_dir, settings).predictions)
    )


def classifier_loss_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULTS
) -> DataFrame:
    """Return the held-out log loss and accuracy after each boosting round."""
    training = saved_classifier(spark, data_dir, settings).training
    return training.classifier.loss_curve(evaluation.held_out(training.rows))


def classify_issues(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULTS
) -> DataFrame:
    """Predict the difficulty of every tracked issue with the saved classifier."""
    model_dir = saved_classifier(spark, data_dir, settings).folder
    return jobs.classify_issues(table(spark, data_dir, "issues"), model_dir).rows


def retrain_classifier(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULTS
) -> DataFrame:
    """Extend and clean the corpus, retrain, and count the rows and correct predictions per label."""
    output_dir = scratch_folder(spark, "retraining")
    corpus, pages = tables(spark, data_dir, "labeled_issues", "api_pages")
    return jobs.retrain_classifier(
        corpus, pages, f"{output_dir}/corpus", f"{output_dir}/model", settings
    ).rows


def train_archive_classifier(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULTS
) -> DataFrame:
    """Train and save a classifier on the archive's experience labels; return its prediction for every row."""
    model_dir = scratch_folder(spark, "classifier")
    result = jobs.train_archive_classifier(
        archive_training_set(spark, data_dir), model_dir, settings
    )
    return result.rows.select("event_id", "difficulty", "split", "predicted")


def pr_success_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merge success training table, using each user's experience as of enrollment time."""
    return merge_success.build_training_table(
        *tables(spark, data_dir, "enrollments", "app_users", "issues")
    )


def train_pr_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the merge success model; return the predicted probability for every finished enrollment."""
    return jobs.train_merge_success(
        pr_success_features(spark, data_dir), scratch_folder(spark, "forest")
    ).rows


def score_pr_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every recommendation with the saved model's predicted merge probability."""
    model_dir = scratch_folder(spark, "forest")
    jobs.train_merge_success(pr_success_features(spark, data_dir), model_dir)
    users, issues, enrollments = tables(
        spark, data_dir, "app_users", "issues", "enrollments"
    )
    recommendations = feeds.explode_feeds(feeds.feeds(users, issues, enrollments))
    scored = merge_success.with_probability(
        merge_success.with_current_features(
            recommendations, enrollments, users, issues
        ),
        merge_success.load_forest(spark, model_dir),
    )
    return scored.select(
        "user_id",
        "position",
        "issue_id",
        col("prior_merged").alias("merged_count"),
        "probability",
    )
