"""Similarity searches use a persisted vector index that is extended incrementally without a rebuild."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from issuemill.jobs import recommendations as jobs
from issuemill.models.encoder import build_mean_embedding_encoder
from issuemill.operators import cells, similarity
from issuemill.operators.cell_search import SearchSettings
from issuemill.plans import entities_sql, recommendations, recommendations_sql, streams
from issuemill.plans.context import SAMPLE_POLICY
from issuemill.plans.views import indexed_issues
from issuemill.sources.vector_index import VectorIndex
from issuemill.streaming.indexing import IndexingConfig
from tests.builders import make_table_df, collect_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.inbox import NUM_CHUNKS, dying_after_a_commit


def get_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def test_extended_index_ranks_exactly_without_refitting(
    spark, samples, sample_dir, tmp_path, monkeypatch
):
    issues_df = samples.read("issues")
    index = jobs.load_or_build_index(issues_df.where("id % 3 = 0"), str(tmp_path))
    monkeypatch.delattr(cells, "KMeans")
    first_added, second_added = (
        jobs.extend_index(issues_df, index).report["added"] for _ in range(2)
    )
    initial_mtimes = get_file_mtimes(tmp_path)
    ranked_df = recommendations.rank_by_similarity(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        ranked_df, run_sql(sample_dir, recommendations_sql.RANK_BY_SIMILARITY)
    )
    assert (
        first_added > 0 == second_added and get_file_mtimes(tmp_path) == initial_mtimes
    )


def test_queries_in_same_session_reuse_index(spark, awkward_dir, monkeypatch):
    first_result = recommendations.search_similar_issues(spark, awkward_dir).toArrow()
    monkeypatch.delattr(cells, "KMeans")
    assert_same_rows(
        recommendations.search_similar_issues(spark, awkward_dir), first_result
    )


def test_ranking_reads_only_probed_cell_partitions(spark, tmp_path):
    embeddings = np.eye(32)[np.arange(160) % 8] + np.random.default_rng(1).normal(
        0, 0.02, (160, 32)
    )
    defaults = {"difficulty": "beginner", "state": "open"}
    issues_df = make_table_df(
        spark,
        "issues",
        [
            {**defaults, "id": n, "embedding": list(vector)}
            for n, vector in enumerate(embeddings)
        ],
    )
    index = jobs.load_or_build_index(issues_df, str(tmp_path), count=8)
    [(query_cell,)] = collect_tuples(index.entries().where("issue_id = 0"), "cell")
    for file in tmp_path.glob(f"*/vectors/cell=[!{query_cell}]/*.parquet"):
        file.write_text("deliberately corrupted for the test")
    users_df = make_table_df(spark, "app_users", [{"id": 1, "skill_level": "beginner"}])
    enrollments_df = make_table_df(
        spark, "enrollments", [{"user_id": 1, "issue_id": 0}]
    )
    ranked_df = similarity.rank_by_similarity(
        index, users_df, issues_df, enrollments_df, search=SearchSettings(first_cells=1)
    )
    expected = np.argsort(
        -embeddings @ embeddings[0] / np.linalg.norm(embeddings, axis=1)
    )[1:11]
    assert collect_tuples(ranked_df, "position", "issue_id") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approximate_search_returns_valid_ordered_candidates_with_high_recall(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    approx_pdf = (
        recommendations.search_similar_issues(spark, data_dir)
        .toPandas()
        .sort_values(["issue_id", "position"])
    )
    exact_pdf = run_sql(data_dir, recommendations_sql.ALL_SIMILAR_ISSUES).to_pandas()
    exact_top_k = exact_pdf[exact_pdf.position <= 10].groupby("issue_id")

    assert (
        approx_pdf.groupby("issue_id").similar_issue_id.nunique().to_dict()
        == exact_top_k.size().to_dict()
    )
    joined_pdf = approx_pdf.merge(
        exact_pdf,
        on=["issue_id", "similar_issue_id"],
        how="left",
        suffixes=("", "_exact"),
    )
    assert joined_pdf.match_score.to_list() == pytest.approx(
        joined_pdf.match_score_exact.to_list()
    )
    assert joined_pdf.groupby("issue_id").position_exact.is_monotonic_increasing.all()
    assert (joined_pdf.position_exact <= 10).mean() >= 0.9


def test_exact_search_preserves_ties_between_duplicates(store, awkward_dir, tmp_path):
    issues_df = store.read("issues")
    similar_df = similarity.find_similar_issues(
        jobs.load_or_build_index(issues_df, str(tmp_path)),
        issues_df,
        issues_df,
        size=3,
        exact=True,
    )
    expected = run_sql(
        awkward_dir,
        f"FROM ({recommendations_sql.ALL_SIMILAR_ISSUES}) WHERE position <= 3",
    )
    assert_same_rows(similar_df, expected.select(similar_df.columns))


def test_restarted_stream_indexes_each_new_issue_exactly_once(
    spark, store, inbox, awkward_dir, tmp_path, monkeypatch
):
    single_batch_result = streams.index_on_ingest(spark, awkward_dir).toArrow()
    encoder = build_mean_embedding_encoder(store.read("encoder_tokens"))
    original_add = VectorIndex.add
    index = jobs.index_encoded_issues(store, encoder, str(tmp_path / "index"))
    initial_mtimes = get_file_mtimes(tmp_path / "index")
    monkeypatch.delattr(cells, "KMeans")

    def run_stream():
        IndexingConfig(encoder, index).start(
            store, inbox.stream("webhook_deliveries"), SAMPLE_POLICY
        ).awaitTermination()

    for chunk_index in range(NUM_CHUNKS):
        inbox.receive_piece("webhook_deliveries", chunk_index)
    with dying_after_a_commit():
        run_stream()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(VectorIndex, "add", lambda *args: original_add(*args) / 0)
        run_stream()
    run_stream()

    indexed_df = indexed_issues(store, encoder.name, index)
    assert_same_rows(indexed_df, single_batch_result)
    assert initial_mtimes.items() < get_file_mtimes(tmp_path / "index").items()
    expected_sql = (
        f"SELECT github_issue_id, stored_id, state FROM ({entities_sql.UPSERT_ISSUES})"
    )
    assert_same_rows(
        indexed_df.select(indexed_df.columns[:3]), run_sql(awkward_dir, expected_sql)
    )
    encoded_df = jobs.build_sentence_vectors(store.read("issues"), encoder)
    assert_same_rows(
        store.read("sentence_vectors").select(encoded_df.columns), encoded_df
    )
    assert collect_tuples(index.entries(), "issue_id") == collect_tuples(
        indexed_df.dropna(subset=["embedding"]), "embedding_id"
    )

    new_entries = collect_tuples(
        indexed_df.where("stored_id IS NULL AND embedding IS NOT NULL"),
        "embedding",
        "cell",
        "squared_distance",
    )
    for embedding, cell, squared_distance in new_entries:
        distances = ((embedding / np.linalg.norm(embedding) - index.centres) ** 2).sum(
            axis=1
        )
        assert (cell, squared_distance) == (
            index.cells[distances.argmin()],
            pytest.approx(distances.min()),
        )
    assert new_entries
