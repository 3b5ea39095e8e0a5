"""Queries that load, validate and update users, repos and issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from issuemill.jobs import entities as entity_jobs
from issuemill.jobs import webhooks as webhook_jobs
from issuemill.operators import constraints, webhooks
from issuemill.plans.context import (
    SAMPLE_POLICY,
    create_scratch_store,
    table,
    load_webhook_log,
)
from issuemill.plans.views import issues_with_repos, with_stored_ids
from issuemill.sources.schemas import ENTITY_TABLES
from issuemill.sources.scratch import scratch_folder
from issuemill.sources.store import Store
from issuemill.sources.tables import Tables


def seed_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty store twice to demonstrate idempotency: the second load writes nothing."""
    store = Store(spark, scratch_folder(spark, "store"))
    source = Tables(spark, data_dir, strict=True)
    first_load, second_load = (
        entity_jobs.seed_tables(store, source).rows.withColumn("load_no", lit(load_no))
        for load_no in (1, 2)
    )
    return first_load.union(second_load).select(
        "table_name", "load_no", "rows_before", "rows_written", "rows_after"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint type in each entity table."""
    return constraints.check_constraints(
        {name: table(spark, data_dir, name) for name in ENTITY_TABLES}
    )


def screen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each webhook delivery's signature and body."""
    validated = webhooks.validate_deliveries(
        load_webhook_log(spark, data_dir), SAMPLE_POLICY
    )
    return validated.select("seq", "delivery_id", "verdict", "accepted")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route of each webhook delivery, and write invalid deliveries to a rejects table."""
    store = create_scratch_store(spark, data_dir)
    routed = webhook_jobs.route_events(
        store, load_webhook_log(spark, data_dir), SAMPLE_POLICY
    ).rows
    return routed.select("seq", "event", "action", "route")


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected or incomplete webhook deliveries with their body and rejection reason."""
    return webhooks.get_rejected_deliveries(
        webhooks.route_deliveries(
            load_webhook_log(spark, data_dir), SAMPLE_POLICY, ["faulty_body"]
        )
    )


def upsert_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new repos from the webhook log, and return the updated repo table."""
    store = create_scratch_store(spark, data_dir)
    webhook_jobs.upsert_repos(store, load_webhook_log(spark, data_dir), SAMPLE_POLICY)
    columns = ("owner", "name", "full_name", "language", "stars", "description")
    return with_stored_ids(store, "repos").select(
        "github_repo_id", "stored_id", *columns
    )


def upsert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert issues from the webhook log, and return the updated issue table."""
    store = create_scratch_store(spark, data_dir)
    webhook_jobs.upsert_issues(store, load_webhook_log(spark, data_dir), SAMPLE_POLICY)
    return issues_with_repos(store).drop("repo_full_name")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from login requests, and return the updated user table."""
    store = create_scratch_store(spark, data_dir)
    entity_jobs.upsert_users(store, store.read("app_requests"))
    columns = (
        "github_username",
        "email",
        "avatar_url",
        "skill_level",
        "primary_language",
        "is_mentor",
        "created_at",
    )
    return with_stored_ids(store, "app_users").select(
        "github_id", "stored_id", *columns
    )


def update_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each user's latest skill level and languages."""
    store = create_scratch_store(spark, data_dir)
    users = entity_jobs.update_preferences(store, store.read("app_requests")).rows
    return users.select(
        col("id").alias("user_id"), "skill_level", "primary_language", "changed_at"
    )


def sync_tracked_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the tracked repos and their issues from the saved listings, and return a summary per repo."""
    store = create_scratch_store(spark, data_dir)
    return entity_jobs.sync_tracked_repos(store, store.read("repo_listings")).rows
