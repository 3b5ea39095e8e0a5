"""Tests for ranked lexical search against a brute-force BM25 reference."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from issuemill.llm import queries, query_blocks
from issuemill.llm.lexical_search import (
    TERM_PATTERN,
    build_lexical_index,
    rank_documents,
)
from issuemill.llm.maxscore import BLOCK_POSTINGS, TopKHeap, Postings
from tests.builders import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def count_terms(text):
    return Counter(re.findall(TERM_PATTERN, (text or "").encode().lower().decode()))


def rank_brute_force(docs, query_rows, top_k):
    doc_terms = [
        (doc_id, counts)
        for doc_id, text in docs
        if doc_id is not None and (counts := count_terms(text))
    ]
    total_terms = sum(counts.total() for _, counts in doc_terms)
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    doc_stats = [
        (
            doc_id,
            counts,
            12 * (75 + 25 * counts.total() * len(doc_terms) // total_terms),
        )
        for doc_id, counts in doc_terms
    ]
    rows = []
    for query_id, text in query_rows:
        query_terms, hits = count_terms(text), []
        for doc_id, counts, length_norm in doc_stats:
            matches = (
                (query_tf * idf[term], counts[term])
                for term, query_tf in query_terms.items()
                if term in counts
            )
            hits.append(
                (
                    -sum(
                        weight * (10**9 * tf // (1000 * tf + length_norm))
                        for weight, tf in matches
                    ),
                    doc_id,
                )
            )
        top_hits = sorted(hit for hit in hits if hit[0])[:top_k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_hits, 1)
        ]
    return rows


def rank_with_index(spark, docs, query_rows, top_k=20, shard_bytes=1 << 20, **options):
    query_rows = with_conflicting_columns(
        make_df(spark, "query_id bigint, text string", query_rows)
    )
    return collect_tuples(
        rank_documents(
            build_lexical_index(docs, shard_bytes=shard_bytes),
            query_rows,
            top_k,
            **options,
        ),
        "*",
    )


def make_postings(impacts):
    """Return postings and their block count for a term-document impact matrix, where 0 means no posting."""
    term_ids, doc_ids = np.nonzero(impacts)
    compressed = Postings.compress(
        np.bincount(term_ids), doc_ids.astype(np.uint32), impacts[term_ids, doc_ids]
    )
    return Postings(np.arange(impacts.shape[1]), compressed), len(
        compressed["last_docs"]
    )


def test_benchmark_query_matches_brute_force(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = rank_brute_force(
        docs, sample_rows(sample_dir, "benchmark", "item_id", "text"), 20
    )
    assert (
        collect_tuples(
            queries.find_benchmark_matches(spark, sample_dir),
            "item_id",
            "rank",
            "doc_id",
            "score",
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_terms", [0, 10**6])
def test_sharding_and_query_blocks_preserve_ranking_and_break_ties_by_id(
    spark, configure, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(query_blocks, "BROADCAST_TERMS", broadcast_terms)
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(900)] + [
        generate_text(rng, 12)
    ] * 450
    docs = list(zip(rng.sample(range(-2000, 2000), len(texts)), texts))
    query_rows = list(
        enumerate(
            [*texts[::50], *(generate_text(rng, size) for size in (1, 2, 3, 400))]
        )
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    actual = rank_with_index(
        spark,
        documents(spark, docs).repartition(3),
        query_rows,
        7,
        shard_bytes=9000,
        block_terms=300,
    )
    assert actual == rank_brute_force(docs, query_rows, 7)


def test_handles_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "one two"),
        (-(2**63), "ONE_one-1"),
        (2**63 - 1, "one"),
    ]
    query_rows = list(enumerate([*EDGE_CASE_TEXTS, "unheard", "été ÉtÉ ab AB"]))
    actual = rank_with_index(
        spark,
        with_conflicting_columns(documents(spark, docs)),
        [*query_rows, *query_rows, (None, "one")],
    )
    assert actual == rank_brute_force(docs, query_rows, 20)


def test_term_with_near_zero_idf_returns_no_hits(spark):
    docs = [(doc_id, "always") for doc_id in range(1500)]
    assert rank_with_index(spark, documents(spark, docs), [(1, "always")]) == []


def test_indexes_last_term_of_20_mb_document(spark):
    docs = [(1, "filler words " * 1_600_000 + "needle"), (2, "words"), (3, "hay")]
    query_rows = [(1, "needle words")]
    assert rank_with_index(
        spark, documents(spark, docs), query_rows
    ) == rank_brute_force(docs, query_rows, 20)


@pytest.mark.parametrize(
    "docs, asked",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?!")], [(1, "a")])],
)
def test_empty_index_or_query_set_returns_no_hits(spark, docs, asked):
    assert rank_with_index(spark, documents(spark, docs), asked) == []


@pytest.mark.parametrize("seed", range(20))
def test_pruning_preserves_top_k(seed):
    rng = np.random.default_rng(seed)
    impact_limit = rng.choice([3, 2**32 - 1])
    impacts = rng.integers(1, impact_limit, (12, 6000)) * (
        rng.random((12, 6000)) < rng.random((12, 1)) ** 3
    )
    impacts[:, rng.integers(6000)] = 1
    (postings, _), weights, heap = (
        make_postings(impacts),
        rng.integers(1, 50, 12),
        TopKHeap(10),
    )
    postings.search(np.arange(12), weights, heap)
    assert (
        sorted(heap.hits)
        == sorted(zip((weights @ impacts).tolist(), range(0, -6000, -1)))[-10:]
    )


def test_block_max_prunes_candidates_that_list_max_cannot():
    impacts = np.zeros((2, 200 * BLOCK_POSTINGS), np.int64)
    impacts[0], impacts[0, 0] = 1, 50
    impacts[1, ::BLOCK_POSTINGS] = 100
    (postings, num_blocks), heap = make_postings(impacts), TopKHeap(1)
    postings.search(np.arange(2), np.ones(2, np.int64), heap)
    assert heap.hits == [(150, 0)] and postings.blocks_read < 0.15 * num_blocks
