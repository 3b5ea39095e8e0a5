"""Views of a store's tables after the logs have been applied, shared by the batch and streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from issuemill.operators.keyed import lookup_join
from issuemill.sources.store import Store
from issuemill.sources.vector_index import VectorIndex


def with_stored_ids(store: Store, table: str) -> DataFrame:
    """Read a table and add ``stored_id``: the id for rows already in the store's source, or null for new rows."""
    max_source_id = store.source.read(table).agg(F.max("id")).first()[0]
    return store.read(table).withColumn(
        "stored_id", when(col("id") <= lit(max_source_id), col("id"))
    )


def issues_with_repos(store: Store) -> DataFrame:
    """Return the store's issues keyed by GitHub id, with their repo's full name."""
    repos = store.read("repos").select(
        col("id").alias("repo_id"),
        "github_repo_id",
        col("full_name").alias("repo_full_name"),
    )
    detail_columns = (
        "title",
        "description",
        "difficulty",
        "language",
        "state",
        "github_url",
        "comment_count",
    )
    issues = lookup_join(with_stored_ids(store, "issues"), repos, "repo_id")
    return issues.select(
        "github_issue_id",
        "stored_id",
        "github_repo_id",
        *detail_columns,
        "repo_full_name",
    )


def indexed_issues(store: Store, encoder_name: str, index: VectorIndex) -> DataFrame:
    """Join the store's issues to their embeddings and index entries for the given encoder."""
    vectors = (
        store.read("sentence_vectors")
        .filter(col("encoder") == encoder_name)
        .withColumnRenamed("issue_id", "id")
    )
    entries = index.entries().withColumnRenamed("issue_id", "embedding_id")
    encoded = (
        with_stored_ids(store, "issues").drop("embedding").join(vectors, "id", "left")
    )
    return lookup_join(encoded, entries, "embedding_id").select(
        "github_issue_id",
        "stored_id",
        "state",
        "embedding",
        "cell",
        "squared_distance",
        "embedding_id",
    )
