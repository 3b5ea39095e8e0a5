"""Run an issuemill job. Jobs run on the cluster under spark-submit, and locally otherwise."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from issuemill.functions.times import DateRange
from issuemill.jobs import (
    archive,
    corpus,
    enrollments,
    entities,
    learning,
    recommendations,
    rewards,
)
from issuemill.models import merge_success
from issuemill.models.boosting import BoostingSettings, TextClassifier
from issuemill.models.encoder import build_mean_embedding_encoder
from issuemill.operators.archive import ISSUE_DAYS, MERGE_DAYS
from issuemill.operators.enrollments import STALE_AFTER_DAYS
from issuemill.operators.webhooks import SignaturePolicy
from issuemill.plans.catalog import QUERIES
from issuemill.session import build_session
from issuemill.sources.archive_shards import read_shards, write_shards
from issuemill.sources.csv_files import read_csv
from issuemill.sources.folders import publish_parquet
from issuemill.sources.schemas import ARCHIVE_EXPORT, TRAINING_FILE
from issuemill.sources.store import Store
from issuemill.sources.tables import Tables
from issuemill.streaming import aggregates, ingest, lifecycle
from issuemill.streaming.indexing import IndexingConfig

# Option definitions for all commands. Each command accepts the options that match its function's parameter names.
_OPTIONS: dict[str, dict[str, Any]] = {
    "tables": {
        "required": True,
        "help": "folder of input tables, each as NAME.parquet",
    },
    "name": {
        "required": True,
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "store": {
        "required": True,
        "help": "folder of the store; tables that it lacks are read from --tables",
    },
    "source": {"required": True, "help": "the output of the previous step"},
    "output": {"required": True, "help": "folder in which the result is published"},
    "model": {"required": True, "help": "folder of the saved model"},
    "classifier": {
        "help": "folder of a saved classifier that rates the issues as they come in"
    },
    "encoder": {
        "help": "use the vectors that this encoder made, like word-average, not the issues' own"
    },
    "index": {
        "required": True,
        "help": "folder of the saved index of the issues' vectors",
    },
    "cells": {
        "type": int,
        "help": "number of cells; by default the square root of the number of vectors",
    },
    "approximate": {"action": "store_true", "help": "search only the nearest cells"},
    "issue_days": {
        "type": DateRange.parse,
        "default": ISSUE_DAYS,
        "help": "days of the closes, as FIRST..LAST",
    },
    "merge_days": {
        "type": DateRange.parse,
        "default": MERGE_DAYS,
        "help": "days of the merges, as FIRST..LAST",
    },
    "rounds": {
        "type": int,
        "default": BoostingSettings.rounds,
        "help": "boosting rounds",
    },
    "depth": {
        "type": int,
        "default": BoostingSettings.depth,
        "help": "depth of each tree",
    },
    "rate": {"type": float, "default": BoostingSettings.rate, "help": "learning rate"},
    "max_fit_rows": {
        "type": int,
        "default": BoostingSettings.max_fit_rows,
        "help": "most labelled rows fitted",
    },
    "seed": {
        "type": int,
        "default": BoostingSettings.seed,
        "help": "seed of all random choices",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ISO 8601 time, in UTC if it has no offset",
    },
    "days": {
        "type": int,
        "default": STALE_AFTER_DAYS,
        "help": "days after which an enrollment is stale",
    },
    "secret_file": {
        "type": Path,
        "required": True,
        "help": "file with the webhook secret; empty to check nothing",
    },
    "signed_only": {
        "action": "store_true",
        "help": "reject deliveries without a signature",
    },
    "files_per_batch": {
        "type": int,
        "help": "most input files in a micro-batch; by default all that are new",
    },
    "interval": {
        "help": "keep running with a batch this often, like '1 minute'; by default catch up and stop"
    },
}

_COMMANDS: list[Callable[..., None]] = []


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("issuemill").setLevel(logging.INFO)
    options.pop("run")(SparkSession.getActiveSession() or build_session(), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("issuemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for run in _COMMANDS:
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in list(inspect.signature(run).parameters)[1:]:
            subparser.add_argument("--" + name.replace("_", "-"), **_OPTIONS[name])
    return parser


def _command(run: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS.append(run)
    return run


def _open_store(spark: SparkSession, tables: str, store: str) -> Store:
    return Store(spark, store, Tables(spark, tables))


def _read_table(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    return Tables(spark, tables, strict=True).read(table_name)


def _load_issues(store: Store, encoder: str | None) -> DataFrame:
    return (
        recommendations.read_issues_with_embeddings(store, encoder)
        if encoder
        else store.read("issues")
    )


def _load_signature_policy(
    secret_file: Path, signed_only: bool = False
) -> SignaturePolicy:
    return SignaturePolicy(
        secret_file.read_text().rstrip("\n"), allow_unsigned=not signed_only
    )


@_command
def query(spark, tables, name, output):
    """Run a predefined query and write the result as Parquet."""
    publish_parquet(QUERIES[name](spark, tables), output).show()


@_command
def shard_archive(spark, tables, output):
    """Rewrite the event archive in monthly shards."""
    write_shards(_read_table(spark, tables, "archive_events"), output)


@_command
def label_archive(spark, tables, output, issue_days, merge_days):
    """Label the archive's resolved issues by their resolver's experience and export them as CSV."""
    archive.export_labels(
        _read_table(spark, tables, "archive_events"), output, issue_days, merge_days
    )


@_command
def label_shards(spark, source, output, issue_days, merge_days):
    """Run label-archive on the monthly shards, reading only those in the required date range."""
    scan_range = DateRange(
        min(issue_days.first, merge_days.first), max(issue_days.last, merge_days.last)
    )
    archive.export_labels(
        read_shards(spark, source, scan_range), output, issue_days, merge_days
    )


@_command
def sample_export(spark, source, output, seed):
    """Write a fixed-size random sample of a labelled export."""
    archive.export_sample(read_csv(spark, source, ARCHIVE_EXPORT), output, seed=seed)


@_command
def prepare_training_data(spark, source, output, seed):
    """Build a shuffled training file and summary statistics from a labelled export."""
    archive.prepare_training_data(spark, source, output, seed)


@_command
def harvest_corpus(spark, tables, output):
    """Build a CSV corpus from the saved tag searches."""
    corpus.harvest_corpus(_read_table(spark, tables, "api_pages"), output)


@_command
def top_up_corpus(spark, tables, output):
    """Append new issues from the incremental crawl to a CSV corpus."""
    corpus.top_up_corpus(_read_table(spark, tables, "api_pages"), output)


@_command
def clean_corpus(spark, source, output):
    """Clean a CSV or Parquet corpus."""
    corpus.clean_corpus(corpus.read_corpus(spark, source), output)


@_command
def shuffle_corpus(spark, source, output, seed):
    """Write a corpus in a reproducible random order."""
    corpus.shuffle_corpus(corpus.read_corpus(spark, source), output, seed)


@_command
def train_classifier(spark, source, model, rounds, depth, rate, seed, max_fit_rows):
    """Train the difficulty classifier on a cleaned corpus."""
    settings = BoostingSettings(
        rounds, depth, rate, seed=seed, max_fit_rows=max_fit_rows
    )
    learning.train_difficulty_classifier(
        corpus.read_corpus(spark, source), model, settings
    )


@_command
def retrain_classifier(
    spark, tables, source, output, model, rounds, depth, rate, seed, max_fit_rows
):
    """Add new issues to a corpus, clean it, then retrain and replace the difficulty classifier."""
    existing_df = corpus.read_corpus(spark, source)
    pages = _read_table(spark, tables, "api_pages")
    settings = BoostingSettings(
        rounds, depth, rate, seed=seed, max_fit_rows=max_fit_rows
    )
    learning.retrain_classifier(existing_df, pages, output, model, settings).rows.show()


@_command
def train_archive_classifier(
    spark, source, model, rounds, depth, rate, seed, max_fit_rows
):
    """Train a classifier on the archive's training file."""
    settings = BoostingSettings(
        rounds, depth, rate, seed=seed, max_fit_rows=max_fit_rows
    )
    learning.train_archive_classifier(
        read_csv(spark, source, TRAINING_FILE), model, settings
    )


@_command
def classify_issues(spark, tables, store, model, output):
    """Predict the difficulty of every tracked issue."""
    publish_parquet(
        learning.classify_issues(
            _open_store(spark, tables, store).read("issues"), model
        ).rows,
        output,
    )


@_command
def train_merge_success(spark, tables, store, model, seed):
    """Train the model that predicts a contribution's merge probability."""
    inputs = map(
        _open_store(spark, tables, store).read, ("enrollments", "app_users", "issues")
    )
    learning.train_merge_success(
        merge_success.build_training_table(*inputs), model, seed
    )


@_command
def publish_feeds(spark, tables, store, output):
    """Write every user's recommended issues."""
    recommendations.publish_feeds(_open_store(spark, tables, store), output)


@_command
def embed_issues(spark, tables, store):
    """Compute missing sentence embeddings for issues from the word embedding table."""
    recommendations.embed_issues(
        _open_store(spark, tables, store),
        build_mean_embedding_encoder(_read_table(spark, tables, "encoder_tokens")),
    )


@_command
def index_vectors(spark, tables, store, index, encoder, cells, seed):
    """Rebuild the issue vector index."""
    recommendations.index_issue_vectors(
        _load_issues(_open_store(spark, tables, store), encoder), index, cells, seed
    )


@_command
def extend_index(spark, tables, store, index, encoder):
    """Add unindexed issues to their nearest cells in the saved index."""
    issues = _load_issues(_open_store(spark, tables, store), encoder)
    recommendations.extend_index(
        issues, recommendations.load_or_build_index(issues, index)
    )


@_command
def publish_similarity_feeds(spark, tables, store, index, encoder, approximate, output):
    """Write the candidate issues most similar to each user's past work, using the saved index."""
    table_store = _open_store(spark, tables, store)
    recommendations.publish_similarity_feeds(
        table_store,
        _load_issues(table_store, encoder),
        index,
        output,
        exact=not approximate,
    )


@_command
def search_similar_issues(spark, tables, store, index, encoder, output):
    """Write the open issues most similar to each issue, using the saved index."""
    issues = _load_issues(_open_store(spark, tables, store), encoder)
    publish_parquet(recommendations.search_similar_issues(issues, index).rows, output)


@_command
def seed_store(spark, tables, store):
    """Load the entity tables and the badge catalog into the store, skipping non-empty tables."""
    entities.seed_tables(Store(spark, store), Tables(spark, tables, strict=True))
    entities.seed_badges(Store(spark, store))


@_command
def seed_starter_data(spark, store, source):
    """Load the badge catalog and a Parquet list of starter issues into the store, skipping non-empty tables."""
    entities.seed_starter_data(Store(spark, store), spark.read.parquet(source))


@_command
def resize_store(spark, store):
    """Increase the bucket count of store tables whose buckets are too large."""
    entities.resize_tables(Store(spark, store))


@_command
def sync_repos(spark, tables, store):
    """Refresh the tracked repos and their issues from the saved listings."""
    entities.sync_tracked_repos(
        _open_store(spark, tables, store), _read_table(spark, tables, "repo_listings")
    )


@_command
def update_users(spark, tables, store):
    """Apply logins and profile changes from the request log."""
    for job in (entities.upsert_users, entities.update_preferences):
        job(
            _open_store(spark, tables, store),
            _read_table(spark, tables, "app_requests"),
        )


@_command
def enroll_users(spark, tables, store):
    """Validate new enrollment requests from the request log and store the accepted ones."""
    enrollments.enroll_users(
        _open_store(spark, tables, store), _read_table(spark, tables, "app_requests")
    )


@_command
def withdraw_enrollments(spark, tables, store):
    """Apply enrollment withdrawals from the request log."""
    enrollments.withdraw_enrollments(
        _open_store(spark, tables, store), _read_table(spark, tables, "app_requests")
    )


@_command
def sweep_stale(spark, tables, store, as_of, days):
    """Mark overdue enrollments as stale and notify their users."""
    enrollments.sweep_stale_enrollments(_open_store(spark, tables, store), as_of, days)


@_command
def settle_rewards(spark, tables, store):
    """Verify claims from the request log and award points, badges and promotions."""
    rewards.settle_rewards(
        _open_store(spark, tables, store), _read_table(spark, tables, "app_requests")
    )


@_command
def award_overdue(spark, tables, store):
    """Backfill the streak points, badges and promotions that users have earned but not received."""
    table_store = _open_store(spark, tables, store)
    rewards.backfill_milestone_badges(table_store)
    rewards.award_streak_points(table_store)
    rewards.award_participation_badges(table_store)
    rewards.award_streak_badges(table_store)
    rewards.promote_mentors(table_store)


@_command
def ingest_webhooks(
    spark,
    tables,
    store,
    secret_file,
    signed_only,
    classifier,
    files_per_batch,
    interval,
):
    """Stream the webhook log into repos, issues, enrollments and notifications."""
    issue_step = ingest.store_issues
    if classifier:
        issue_step = ingest.store_classified_issues(
            TextClassifier.load(spark, classifier)
        )
    deliveries = Tables(spark, tables).stream("webhook_deliveries", files_per_batch)
    policy = _load_signature_policy(secret_file, signed_only)
    steps = [issue_step, ingest.store_merges]
    ingest.ingest_webhooks(
        _open_store(spark, tables, store), deliveries, policy, steps, interval
    ).awaitTermination()


@_command
def index_on_ingest(
    spark, tables, store, index, secret_file, signed_only, files_per_batch, interval
):
    """Run ingest-webhooks, also embedding each new issue and adding it to the saved vector index."""
    table_store = _open_store(spark, tables, store)
    encoder = build_mean_embedding_encoder(_read_table(spark, tables, "encoder_tokens"))
    indexing = IndexingConfig(
        encoder, recommendations.index_encoded_issues(table_store, encoder, index)
    )
    deliveries = Tables(spark, tables).stream("webhook_deliveries", files_per_batch)
    indexing.start(
        table_store,
        deliveries,
        _load_signature_policy(secret_file, signed_only),
        [ingest.store_merges],
        interval,
    ).awaitTermination()


@_command
def track_enrollments(
    spark, tables, store, secret_file, signed_only, files_per_batch, interval
):
    """Stream requests and merges into the live enrollments, writing merge and expiry events to an outbox."""
    requests = Tables(spark, tables).stream("app_requests", files_per_batch)
    deliveries = Tables(spark, tables).stream("webhook_deliveries", files_per_batch)
    table_store = _open_store(spark, tables, store)
    policy = _load_signature_policy(secret_file, signed_only)
    lifecycle.track_enrollments(
        table_store, requests, deliveries, policy, interval=interval
    )


@_command
def track_experience(spark, tables, store, merge_days, files_per_batch, interval):
    """Stream the archive into the contributor experience table."""
    events = Tables(spark, tables).stream("archive_events", files_per_batch)
    aggregates.track_experience(
        _open_store(spark, tables, store), events, merge_days, interval
    ).awaitTermination()


@_command
def track_points(spark, tables, store, files_per_batch, interval):
    """Stream the ledger into the points totals table."""
    ledger = Tables(spark, tables).stream("points_log", files_per_batch)
    aggregates.track_points(
        _open_store(spark, tables, store), ledger, interval
    ).awaitTermination()


@_command
def track_deliveries(spark, tables, store, secret_file, files_per_batch, interval):
    """Stream the webhook log into hourly counts by validation result."""
    deliveries = Tables(spark, tables).stream("webhook_deliveries", files_per_batch)
    aggregates.track_deliveries(
        _open_store(spark, tables, store),
        deliveries,
        _load_signature_policy(secret_file),
        interval,
    ).awaitTermination()
