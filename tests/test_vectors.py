"""Tests for the issue vector index and for generating missing embeddings."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from issuemill.jobs import recommendations as jobs
from issuemill.models.encoder import Encoder, build_mean_embedding_encoder
from issuemill.operators import cells
from issuemill.plans import recommendations
from issuemill.plans.catalog import QUERIES
from issuemill.sources.store import UPSERT, Change
from issuemill.sources.tables import Tables
from tests.builders import make_df, make_table_df, collect_tuples
from tests.comparison import assert_same_rows, executed_plan


def unit_vectors(issues):
    vectors = {
        issue_id: np.array(values, dtype=float)
        for issue_id, values in collect_tuples(issues, "id", "embedding")
        if values
    }
    return {
        issue_id: vector / np.linalg.norm(vector)
        for issue_id, vector in vectors.items()
        if len(vector) == 32 and np.isfinite(vector).all() and vector.any()
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clustering_converges_and_index_is_saved(spark, request, tmp_path, folder):
    issues = Tables(spark, request.getfixturevalue(folder)).read("issues")
    result = jobs.index_issue_vectors(issues, str(tmp_path))
    vectors_by_id = unit_vectors(issues)
    ids, assigned_cells, distances = map(
        np.array,
        zip(*collect_tuples(result.rows, "issue_id", "cell", "squared_distance")),
    )
    assert ids.tolist() == sorted(vectors_by_id)

    points = np.array([vectors_by_id[issue_id] for issue_id in ids])
    used_cells = np.unique(assigned_cells)
    centroids = np.array(
        [points[assigned_cells == cell].mean(axis=0) for cell in used_cells]
    )
    centroid_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert 24 <= len(used_cells) and used_cells.max() < 32
    assert np.allclose(
        distances,
        centroid_distances[
            np.arange(len(ids)), np.searchsorted(used_cells, assigned_cells)
        ],
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.99

    index_path = result.report["path"]
    assert np.allclose(
        [
            centroid
            for _, centroid in collect_tuples(
                spark.read.parquet(f"{index_path}/centres"), "cell", "centre"
            )
        ],
        centroids,
    )
    assert collect_tuples(
        spark.read.parquet(f"{index_path}/vectors"), "issue_id", "cell"
    ) == list(zip(ids, assigned_cells))


def test_cell_assignments_are_independent_of_input_partitioning(store):
    issues = store.read("issues")
    first, second = (
        cells.index_vectors(df)[1].select("issue_id", "cell")
        for df in (issues, issues.repartition(5))
    )
    assert_same_rows(first, second)


@pytest.mark.parametrize("directions", [1, 2, 5])
def test_few_distinct_directions_get_one_cell_each(spark, directions):
    rows = [
        {"id": i, "embedding": list(np.eye(32)[i % directions] * (i + 1))}
        for i in range(20)
    ]
    centroids, assignments = cells.index_vectors(make_table_df(spark, "issues", rows))
    assert centroids.count() == directions
    assert collect_tuples(assignments, "squared_distance") == [(0.0,)] * 20


def test_near_duplicate_vectors_may_leave_cells_empty(spark):
    rows = [{"id": i, "embedding": [1.0, 0.5**i, *[0.0] * 30]} for i in range(40)]
    centroids, assignments = cells.index_vectors(make_table_df(spark, "issues", rows))
    assert 1 < centroids.count() <= 32 and assignments.count() == 40


def test_warns_when_clustering_stops_before_convergence(samples, monkeypatch, caplog):
    monkeypatch.setattr(cells, "_MAX_PASSES", 1)
    cells.index_vectors(samples.read("issues"))
    assert "may not have settled" in caplog.text


def test_embedding_is_mean_of_known_token_vectors(spark):
    basis = np.eye(32).tolist()
    words = ["Slow", "slow", "slow", "slow", "Cache", None, "caf", "a"]
    vocabulary = zip(
        words,
        [
            basis[5],
            None,
            basis[0],
            basis[6],
            basis[3],
            basis[7],
            basis[1],
            [-1.0, *[0.0] * 31],
        ],
    )
    tokens = [
        {"token_id": i, "token": word, "vector": vector}
        for i, (word, vector) in enumerate(vocabulary)
    ]
    texts = [
        (1, "SLOW slow-slow Cache,\ncafé unheard_of"),
        (2, "unheard_of"),
        (3, ""),
        (4, "a slow"),
    ]
    encoder = build_mean_embedding_encoder(
        make_table_df(spark, "encoder_tokens", tokens)
    )
    encoded = collect_tuples(
        encoder.encode(make_df(spark, "issue_id bigint, text string", texts)), "*"
    )
    assert encoded == [(1, [0.75, 0.25, *[0] * 30]), (4, [0] * 32)]


def test_every_sample_issue_is_encoded_from_title_and_description(
    spark, samples, sample_dir
):
    vocabulary = collect_tuples(
        samples.read("encoder_tokens").dropna(), -col("token_id"), "token", "vector"
    )
    vectors_by_word = {
        word: vector
        for _, word, vector in vocabulary
        if len(vector) == 32 and any(vector)
    }
    texts = collect_tuples(samples.read("issues"), "id", "title", "description")
    encoded = collect_tuples(
        recommendations.embed_issues(spark, sample_dir), "issue_id", "embedding"
    )
    for (issue_id, title, description), (encoded_id, vector) in zip(
        texts, encoded, strict=True
    ):
        words = re.findall(r"[a-z0-9_]+", f"{title} {description or ''}".lower())
        known_vectors = [
            vectors_by_word[word] for word in words if word in vectors_by_word
        ]
        assert encoded_id == issue_id
        assert (
            np.allclose(vector, np.mean(known_vectors, axis=0), atol=1e-6)
            if known_vectors
            else vector is None
        )


def test_issues_are_encoded_once_per_encoder_and_keep_original_embeddings(spark, store):
    issues = store.read("issues")
    encoder = build_mean_embedding_encoder(store.read("encoder_tokens"))
    first_run = jobs.embed_issues(store, encoder)
    assert (
        first_run.report["issues"] == issues.count()
        and first_run.report["with_vector"] > 100
    )
    assert_same_rows(
        store.read("issues").select("id", "embedding"), issues.select("id", "embedding")
    )

    store.commit(
        Change(
            UPSERT,
            "issues",
            make_table_df(spark, "issues", [{"id": 9000, "title": "a new issue"}]),
        )
    )
    assert collect_tuples(jobs.embed_issues(store, encoder).rows, "issue_id") == [
        (9000,)
    ]
    issues = store.read("issues")
    external_encoder = Encoder(
        "outside",
        lambda texts: texts.selectExpr(
            "issue_id", "array_repeat(0.5D, 32) AS embedding"
        ),
    )
    assert (
        jobs.embed_issues(store, external_encoder).report["with_vector"]
        == issues.count()
    )
    assert (
        collect_tuples(jobs.read_issues_with_embeddings(store, "outside"), "embedding")
        == [([0.5] * 32,)] * issues.count()
    )
    assert store.read("sentence_vectors").count() == 2 * issues.count()


@pytest.mark.parametrize(
    "name",
    ["index_issue_vectors", "embed_issues", "search_similar_issues", "index_on_ingest"],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()


def test_large_vocabulary_broadcasts_hot_tokens_without_changing_embeddings(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("issuemill.models.encoder._FEW_TOKENS", 5)
    basis = np.eye(32)
    tokens = [
        {"token_id": i, "token": f"w{i}", "vector": list(vector)}
        for i, vector in enumerate(basis)
    ]
    texts = make_df(
        spark,
        "issue_id bigint, text string",
        [(n, f"w0 w{n % 32} w0 unheard_of w0") for n in range(64)],
    )
    encoded = build_mean_embedding_encoder(
        make_table_df(spark, "encoder_tokens", tokens)
    ).encode(texts)
    assert collect_tuples(encoded, "*") == [
        (n, list((3 * basis[0] + basis[n % 32]) / 4)) for n in range(64)
    ]
    plan = executed_plan(encoded)
    assert (
        re.search("BroadcastHashJoin .* LeftAnti", plan) and "ShuffledHashJoin" in plan
    )
    assert "SortMergeJoin" not in plan


def test_rare_tokens_avoid_shuffle_join_when_few_tokens_are_used(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("issuemill.models.encoder._FEW_TOKENS", 5)
    basis = np.eye(32)
    tokens = [
        {"token_id": i, "token": f"w{i}", "vector": list(vector)}
        for i, vector in enumerate(basis)
    ]
    texts = make_df(
        spark,
        "issue_id bigint, text string",
        [(n, f"w0 w{n % 5} w0 w0") for n in range(64)],
    )
    encoded = build_mean_embedding_encoder(
        make_table_df(spark, "encoder_tokens", tokens)
    ).encode(texts)
    assert collect_tuples(encoded, "*") == [
        (n, list((3 * basis[0] + basis[n % 5]) / 4)) for n in range(64)
    ]
    assert not re.search("ShuffledHashJoin|SortMergeJoin", executed_plan(encoded))
