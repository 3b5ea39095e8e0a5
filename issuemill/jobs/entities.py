"""Jobs that seed the store and keep its users, repos and issues up to date."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from issuemill.jobs.outcome import JobResult, report_result
from issuemill.operators import sync, users
from issuemill.operators.badges import BADGE_CATALOG, Badge, build_catalog_table
from issuemill.operators.keyed import lookup_join
from issuemill.operators.running import number_rows, with_new_ids
from issuemill.session import run_in_parallel
from issuemill.sources.schemas import ENTITY_TABLES, FOREIGN_KEYS
from issuemill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from issuemill.sources.store import (
    DELETE,
    INSERT,
    REPLACE,
    UPSERT,
    Change,
    Counter,
    Store,
)
from issuemill.sources.tables import TableSource


def build_insert_change(
    store: Store, table: str, df: DataFrame, order_by: Sequence[Column | str]
) -> Change:
    """Build an insert that assigns the rows new, increasing ids in ``order_by`` order."""
    (df, row_count), max_id = materialize_with_count(df), get_max_id(store, table)
    return Change(
        INSERT,
        table,
        with_new_ids(df, max_id, order_by),
        Counter(f"{table}.id", max_id + row_count),
    )


def get_max_id(store: Store, table: str) -> int:
    """Return the highest id in use, including dangling foreign keys so that new rows never reuse them.

    Scans the tables until the first ``build_insert_change`` after seeding, then reads a sequence counter instead.
    """
    if (last_id := store.counters.get(f"{table}.id")) is not None:
        return last_id
    fk_columns = [
        (child, fk)
        for child, fks in FOREIGN_KEYS.items()
        for fk, parent in fks.items()
        if parent == table
    ]
    ids = reduce(
        DataFrame.union,
        (
            store.read_or_empty(name).select(col)
            for name, col in [(table, "id"), *fk_columns]
        ),
    )
    return ids.agg(greatest(F.max("id"), lit(0))).first()[0]


def resize_tables(store: Store) -> JobResult:
    """Rebucket tables that have grown to more than twice the row count their buckets were sized for."""
    row_counts = _count_rows(store, list(store.buckets))
    oversized = [
        table
        for table, n in row_counts.items()
        if n > 2 * store.bucket_rows * len(store.buckets[table])
    ]
    if oversized:
        store.commit(
            *(Change(REPLACE, table, store.read(table)) for table in oversized)
        )
    stats = [
        (table, row_counts[table], len(store.buckets[table])) for table in oversized
    ]
    resized = store.spark.createDataFrame(
        stats, "table_name string, table_rows bigint, buckets int"
    )
    return report_result("resize_tables", resized, {"tables": stats})


def seed_tables(
    store: Store, source: TableSource, tables: Sequence[str] = ENTITY_TABLES
) -> JobResult:
    """Load the tables from the source in one atomic commit, skipping any that already have rows in the store."""
    source_dfs = dict(zip(tables, run_in_parallel(store.spark, source.read, tables)))
    counts_before = _count_rows(store, tables)
    changes = [
        Change(REPLACE, table, source_dfs[table])
        for table in tables
        if counts_before[table] == 0
    ]
    counts_after = counts_before
    if changes:
        _commit_with_ids(store, changes)
        counts_after = _count_rows(store, tables)
    stats = [
        {
            "table_name": table,
            "rows_before": counts_before[table],
            "rows_written": counts_after[table] - counts_before[table],
            "rows_after": counts_after[table],
        }
        for table in tables
    ]
    return report_result(
        "seed_tables",
        store.spark.createDataFrame(pa.Table.from_pylist(stats)),
        {"tables": stats},
    )


def seed_starter_data(
    store: Store, starter_issues: DataFrame, catalog: Sequence[Badge] = BADGE_CATALOG
) -> JobResult:
    """Seed the badge catalog and the starter issues, marked open. Non-empty tables are skipped, never appended to.

    ``starter_issues`` has an ``id`` and any other issue columns. Because it predates the assignment of
    repo ids, it references repos by ``repo_index``, the zero-based position in repo id order. If an index
    matches no repo, the job fails without writing anything. The result contains all issues.
    """
    row_counts = _count_rows(store, ("badges", "issues"))
    changes = []
    if not row_counts["badges"]:
        changes.append(
            Change(REPLACE, "badges", build_catalog_table(store.spark, catalog))
        )
    if not row_counts["issues"]:
        changes.append(
            Change(
                REPLACE,
                "issues",
                _resolve_starter_repos(starter_issues, store.read("repos")),
            )
        )
    if changes:
        _commit_with_ids(store, changes)
    rows_written = _count_rows(store, [change.table for change in changes])
    report = {
        table: {"rows_found": n, "rows_written": rows_written.get(table, 0)}
        for table, n in row_counts.items()
    }
    return report_result("seed_starter_data", store.read("issues"), report)


def seed_badges(store: Store, catalog: Sequence[Badge] = BADGE_CATALOG) -> JobResult:
    """Write the badge catalog to the store if the ``badges`` table is empty."""
    if store.read("badges").isEmpty():
        store.commit(
            Change(REPLACE, "badges", build_catalog_table(store.spark, catalog))
        )
    return JobResult(store.read("badges"))


def upsert_users(store: Store, requests: DataFrame) -> JobResult:
    """Insert users on their first login, and update the name, email and avatar of returning users."""
    existing = store.read("app_users")
    logins = materialize(users.summarize_logins(requests))
    refreshed = materialize(users.get_refreshed_users(logins, existing))
    store.commit(
        # Delete the old row because a renamed user moves to another bucket.
        Change(DELETE, "app_users", existing.join(refreshed, "id", "left_semi")),
        Change(UPSERT, "app_users", refreshed),
        build_insert_change(
            store,
            "app_users",
            users.get_new_users(logins, existing),
            ["created_at", "github_id"],
        ),
    )
    return JobResult(store.read("app_users"))


def update_preferences(store: Store, requests: DataFrame) -> JobResult:
    """Store each user's latest skill level and languages. The result contains all users, with ``changed_at``."""
    updated = users.with_latest_preferences(store.read("app_users"), requests)
    store.commit(
        Change(
            UPSERT,
            "app_users",
            materialize(updated.filter(F.col("changed_at").isNotNull())),
        )
    )
    return JobResult(updated)


def sync_tracked_repos(store: Store, listings: DataFrame) -> JobResult:
    """Sync tracked repos and their issues with fetched listings, which may be out of order or duplicated.

    Inserts missing issues and updates stale states, comment counts and stars. Invalid items are written
    to ``rejected_listing_items`` with a reason. The result contains one row per tracked repo.
    """
    repos = store.read("repos")
    issues = store.read("issues")
    pages = sync.get_successful_pages(listings, repos)
    items = sync.extract_issue_items(pages)
    updates = materialize(
        sync.get_issue_updates(items, store.read("issue_observations"))
    )
    dfs = [sync.get_changed_issues(updates, issues), items.dropna(subset=["reason"])]
    changed, rejected = run_in_parallel(store.spark, materialize, dfs)
    issue_insert = build_insert_change(
        store,
        "issues",
        sync.get_missing_issues(updates, issues),
        ["observed_at", "github_issue_id"],
    )
    store.commit(
        issue_insert,
        Change(UPSERT, "issues", changed),
        Change(UPSERT, "issue_observations", updates),
        Change(UPSERT, "rejected_listing_items", rejected),
        Change(UPSERT, "repos", sync.get_refreshed_repos(pages, repos)),
    )
    return JobResult(
        sync.build_sync_report(
            store.read("repos"),
            store.read("issues"),
            pages,
            issue_insert.rows,
            changed,
            rejected,
        )
    )


def _commit_with_ids(store: Store, changes: Sequence[Change]) -> None:
    """Commit rows with preassigned ids and reset the id counters."""
    store.commit(*changes, *(Counter(f"{table}.id", None) for table in ENTITY_TABLES))


def _resolve_starter_repos(starter_issues: DataFrame, repos: DataFrame) -> DataFrame:
    numbered = number_rows(repos.select("id"), [], ["id"], "number")
    repo_lookup = numbered.select(
        (F.col("number") - 1).alias("repo_index"), F.col("id").alias("repo_id")
    )
    resolved = lookup_join(
        starter_issues.drop("repo_id"), repo_lookup, "repo_index"
    ).withColumn("state", lit("open"))
    resolved, unmatched = materialize_with_metrics(
        resolved, issues=count("*") - count("repo_id")
    )
    if unmatched["issues"]:
        raise ValueError(
            f"{unmatched['issues']} starter issue(s) have a repo_index at which there is no repo"
        )
    return resolved


def _count_rows(store: Store, tables: Sequence[str]) -> dict[str, int]:
    return dict(
        zip(
            tables,
            run_in_parallel(
                store.spark, lambda table: store.read(table).count(), tables
            ),
        )
    )
