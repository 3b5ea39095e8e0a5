"""Queries that run a stream until all available input is processed, then return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from issuemill.jobs.recommendations import index_encoded_issues
from issuemill.models.boosting import BoostingSettings, TextClassifier
from issuemill.models.encoder import build_mean_embedding_encoder
from issuemill.plans.context import (
    CLOSING_TIME,
    SAMPLE_POLICY,
    create_scratch_store,
    stream,
    table,
)
from issuemill.plans.training import DEFAULTS, saved_classifier
from issuemill.plans.views import indexed_issues, issues_with_repos, with_stored_ids
from issuemill.sources.scratch import scratch_folder
from issuemill.sources.store import Store
from issuemill.streaming import aggregates, ingest, lifecycle
from issuemill.streaming.indexing import IndexingConfig


def ingest_webhook_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the webhook stream to repos, issues, enrollments and notifications; return the final issues."""
    store = create_scratch_store(spark, data_dir)
    ingest.ingest_webhooks(
        store, stream(spark, data_dir, "webhook_deliveries"), SAMPLE_POLICY
    ).awaitTermination()
    return issues_with_repos(store)


def classify_on_ingest(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULTS
) -> DataFrame:
    """Ingest issue webhooks and predict a difficulty for each incoming issue that has none."""
    store = create_scratch_store(spark, data_dir)
    classifier = TextClassifier.load(
        spark, saved_classifier(spark, data_dir, settings).folder
    )
    deliveries = stream(spark, data_dir, "webhook_deliveries")
    ingest.ingest_webhooks(
        store, deliveries, SAMPLE_POLICY, [ingest.store_classified_issues(classifier)]
    ).awaitTermination()
    predicted = store.read("predicted_issues").withColumn("is_predicted", lit(True))
    issues = (
        with_stored_ids(store, "issues")
        .join(predicted, "id", "left")
        .fillna({"is_predicted": False})
    )
    return issues.select(
        "github_issue_id", "stored_id", "state", "is_predicted", "difficulty"
    )


def index_on_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored issues' sentence embeddings, then incrementally index issues from the webhook stream."""
    store = create_scratch_store(spark, data_dir)
    encoder = build_mean_embedding_encoder(table(spark, data_dir, "encoder_tokens"))
    index = index_encoded_issues(store, encoder, scratch_folder(spark, "index"))
    deliveries = stream(spark, data_dir, "webhook_deliveries")
    IndexingConfig(encoder, index).start(
        store, deliveries, SAMPLE_POLICY
    ).awaitTermination()
    return indexed_issues(store, encoder.name, index)


def stream_enrollment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track enrollments from the request and webhook streams up to ``CLOSING_TIME``."""
    return _track_until_closing_time(spark, data_dir).read("live_enrollments")


def stream_enrollment_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment stream's outbox: one reminder per expiry and one congratulation message per merge."""
    return _track_until_closing_time(spark, data_dir).read("enrollment_messages")


def stream_contributor_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each contributor's merge count and tier from the archive files."""
    store = create_scratch_store(spark, data_dir)
    aggregates.track_experience(
        store, stream(spark, data_dir, "archive_events")
    ).awaitTermination()
    return store.read("contributor_experience")


def stream_points_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the ledger; return each user's total points and leaderboard position."""
    store = create_scratch_store(spark, data_dir)
    aggregates.track_points(
        store, stream(spark, data_dir, "points_log")
    ).awaitTermination()
    return aggregates.current_standings(store)


def stream_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count webhook deliveries by hour, event and verdict."""
    store = create_scratch_store(spark, data_dir)
    aggregates.track_deliveries(
        store, stream(spark, data_dir, "webhook_deliveries"), SAMPLE_POLICY
    ).awaitTermination()
    return store.read("delivery_counts")


def _track_until_closing_time(spark: SparkSession, data_dir: str) -> Store:
    store = create_scratch_store(spark, data_dir)
    requests, deliveries = (
        stream(spark, data_dir, name) for name in ("app_requests", "webhook_deliveries")
    )
    lifecycle.track_enrollments(
        store, requests, deliveries, SAMPLE_POLICY, CLOSING_TIME
    )
    lifecycle.advance_clock(store, CLOSING_TIME)
    return store
