"""Jobs that publish user feeds and maintain the issue embeddings used for similarity ranking."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from issuemill.domain import DEFAULT_SEED
from issuemill.jobs.outcome import JobResult, report_result
from issuemill.models.encoder import Encoder, issue_text
from issuemill.operators import cells, feeds, similarity
from issuemill.sources import folders
from issuemill.sources.scratch import materialize_with_metrics
from issuemill.sources.store import UPSERT, Change, Store
from issuemill.sources.tables import TableSource
from issuemill.sources.vector_index import VectorIndex

# If several threads find the same index missing, the first builds it while the others wait.
_INDEX_BUILD_LOCK = threading.Lock()


def publish_feeds(
    tables: TableSource, output_path: str, feed_size: int = feeds.FEED_SIZE
) -> JobResult:
    """Write rule-based recommendations for all users as Parquet."""
    feeds_df = feeds.recommend_issues(
        *map(tables.read, ("app_users", "issues", "enrollments", "repos")), feed_size
    )
    return JobResult(folders.publish_parquet(feeds_df, output_path))


def publish_similarity_feeds(
    tables: TableSource,
    issues: DataFrame,
    index_folder: str,
    output_path: str,
    exact: bool = True,
) -> JobResult:
    """Write the candidate issues most similar to each user's past work, using a saved vector index."""
    users = tables.read("app_users")
    enrollments = tables.read("enrollments")
    ranked = similarity.rank_by_similarity(
        load_or_build_index(issues, index_folder),
        users,
        issues,
        enrollments,
        exact=exact,
    )
    return JobResult(folders.publish_parquet(ranked, output_path))


def search_similar_issues(
    issues: DataFrame, index_folder: str, top_k: int = feeds.FEED_SIZE
) -> JobResult:
    """Find the open issues most similar to each issue, using a saved vector index."""
    return JobResult(
        similarity.find_similar_issues(
            load_or_build_index(issues, index_folder), issues, issues, top_k
        )
    )


def embed_issues(store: Store, encoder: Encoder) -> JobResult:
    """Embed the issues that have no ``sentence_vectors`` row for this encoder, and upsert them into that table.

    ``issues.embedding`` is left unchanged: it comes from an external encoder whose vectors are not
    comparable with these. No job modifies issue text, so embeddings never go stale.
    """
    existing_ids = (
        store.read("sentence_vectors")
        .filter(col("encoder") == encoder.name)
        .select(col("issue_id").alias("id"))
    )
    encoded = build_sentence_vectors(
        store.read("issues").join(existing_ids, "id", "left_anti"), encoder
    )
    encoded, report = materialize_with_metrics(
        encoded, issues=F.count("*"), with_vector=F.count("embedding")
    )
    store.commit(Change(UPSERT, "sentence_vectors", encoded))
    return report_result("embed_issues", encoded, report)


def build_sentence_vectors(issues: DataFrame, encoder: Encoder) -> DataFrame:
    """Build one ``sentence_vectors`` row per issue. Issues that cannot be encoded get a null embedding."""
    texts = issues.select(col("id").alias("issue_id"), issue_text().alias("text"))
    return (
        texts.drop("text")
        .join(encoder.encode(texts), "issue_id", "left")
        .withColumn("encoder", lit(encoder.name))
    )


def read_issues_with_embeddings(store: Store, encoder_name: str) -> DataFrame:
    """Read the issues with the given encoder's vectors as ``embedding``, for similarity ranking or indexing."""
    vectors = store.read("sentence_vectors").filter(col("encoder") == encoder_name)
    issues = store.read("issues").drop("embedding")
    return issues.join(
        vectors.select(col("issue_id").alias("id"), "embedding"), "id", "left"
    )


def index_issue_vectors(
    issues: DataFrame,
    output_path: str,
    count: int | None = cells.INDEX_CELLS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Cluster the issue vectors into cells (see ``cells.index_vectors``) and publish them as a ``VectorIndex``."""
    centroids, entries = cells.index_vectors(issues, count, seed)
    return report_result(
        "index_issue_vectors",
        entries,
        {"path": VectorIndex.save(centroids, entries, output_path)},
    )


def load_or_build_index(
    issues: DataFrame, folder: str, count: int | None = None
) -> VectorIndex:
    """Load the index saved in ``folder``, first building it from the issues if none exists."""
    with _INDEX_BUILD_LOCK:
        if folders.current_version(issues.sparkSession, folder) is None:
            index_issue_vectors(issues, folder, count)
    return VectorIndex.load(issues.sparkSession, folder)


def extend_index(issues: DataFrame, index: VectorIndex) -> JobResult:
    """Add each unindexed issue with a valid vector to its nearest cell, without refitting the centroids."""
    missing = issues.join(
        index.entries().select(col("issue_id").alias("id")), "id", "left_anti"
    )
    assigned = cells.assign_nearest_cells(
        missing if len(index.cells) else missing.limit(0), index
    )
    assigned, report = materialize_with_metrics(
        assigned, added=F.count("*"), first=F.min("issue_id"), last=F.max("issue_id")
    )
    if report["added"]:
        index.add(f"{report['first']}_{report['last']}", assigned)
    return report_result("extend_index", assigned, report)


def index_encoded_issues(store: Store, encoder: Encoder, folder: str) -> VectorIndex:
    """Embed the store's issues, build an index if none is saved, and backfill ``embedding_id`` on indexed issues."""
    embed_issues(store, encoder)
    index = load_or_build_index(
        read_issues_with_embeddings(store, encoder.name), folder, cells.INDEX_CELLS
    )
    indexed_ids = index.entries().select(col("issue_id").alias("id"))
    unlinked = (
        store.read("issues")
        .filter(col("embedding_id").isNull())
        .join(indexed_ids, "id", "left_semi")
    )
    store.commit(
        Change(UPSERT, "issues", unlinked.withColumn("embedding_id", col("id")))
    )
    return index
