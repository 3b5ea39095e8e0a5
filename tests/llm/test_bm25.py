"""Tests that block-max WAND matches brute-force BM25 ranking while scoring far fewer documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from issuemill.llm import arrays, bm25, queries, wand
from tests.builders import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def rank_brute_force(docs, query_rows, k):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    term_counts = [Counter(tokenize(text)) for _, text in docs]
    lengths = [counts.total() for counts in term_counts]
    postings = defaultdict(list)
    for doc_index, counts in enumerate(term_counts):
        for term in counts:
            postings[term].append(doc_index)
    mean_length = sum(lengths) / len(docs)
    ranking = []
    for query_id, text in query_rows:
        term_scores = defaultdict(list)
        for term in set(tokenize(text)):
            idf = math.log(
                1
                + (len(docs) - len(postings[term]) + 0.5) / (len(postings[term]) + 0.5)
            )
            for doc_index in postings[term]:
                tf = term_counts[doc_index][term]
                term_scores[doc_index].append(
                    idf
                    * tf
                    * 2.2
                    / (tf + 1.2 * (0.25 + 0.75 * lengths[doc_index] / mean_length))
                )
        top_hits = sorted(
            (-round(math.fsum(scores), 10), docs[doc_index][0])
            for doc_index, scores in term_scores.items()
        )[:k]
        ranking += [
            (query_id, rank, doc_id, pytest.approx(-score))
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        ]
    return ranking


def rank_with_bm25(spark, docs, query_rows, k, **options):
    index = bm25.build_search_index(
        with_conflicting_columns(documents(spark, docs)).repartition(11)
    )
    queries_df = with_conflicting_columns(
        documents(spark, query_rows)
    ).withColumnRenamed("doc_id", "query_id")
    return collect_tuples(bm25.search_top_k(index, queries_df, k, **options), "*")


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = rank_brute_force(docs, [row for row in docs if row[0] % 20 == 0], 10)
    assert collect_tuples(queries.best_matches(spark, sample_dir), "*") == expected


def test_handles_duplicates_and_edge_cases_across_shards_and_query_blocks(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    rng = random.Random(1)
    # Exclude the text with Unicode letters that older JVMs may not recognise.
    edge_cases = [text for text in EDGE_CASE_TEXTS if "\U0001e4d0" not in (text or "")]
    texts = [
        *edge_cases,
        *(
            generate_text(random.Random(rng.choice([0, seed, seed])), 30 + seed % 2)
            for seed in range(600)
        ),
    ]
    docs = [*enumerate(texts), (20, texts[20])]
    query_rows = [*docs[:40], (-1, "unheard of")]
    actual = rank_with_bm25(
        spark,
        [*docs, (None, texts[30])],
        [*query_rows, query_rows[25], (None, "ta")],
        4,
        block_terms=400,
    )
    assert actual == rank_brute_force(docs, query_rows, 4)


def test_batched_shard_search_does_not_collect_or_broadcast_queries(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(bm25, "_WAVE_GROWTH", 3)
    docs = [
        (doc_id, generate_text(random.Random(doc_id % 170), 25))
        for doc_id in range(220)
    ]
    index = bm25.build_search_index(
        documents(spark, docs).repartition(10), shard_terms=150
    )
    assert (
        len(list(bm25._iter_shard_batches(index))) == 3
        and index.shards.count() > 2 * index.parts
    )

    queries_df = documents(spark, docs[::9]).withColumnRenamed("doc_id", "query_id")
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(queries_df), action, None)
        result_df = bm25.search_top_k(index, queries_df, 3, block_docs=5)
    assert collect_tuples(result_df, "*") == rank_brute_force(docs, docs[::9], 3)


@pytest.mark.parametrize("long_lists, block_docs", [(1, 2), (40, 3), (600, 2)])
def test_prunes_most_postings_and_documents(monkeypatch, long_lists, block_docs):
    monkeypatch.setattr(wand, "_LONG_LISTS", long_lists)
    rng = np.random.default_rng(2)
    term_probs = 0.9 / np.arange(1, 601) ** 0.7
    has_term = rng.random((600, 4000)) < term_probs[:, None]
    impacts = has_term * np.ceil(
        -np.log(term_probs)[:, None] * rng.uniform(8, 16, 4000)
    )
    terms, docs = np.nonzero(impacts)
    offsets = arrays.lengths_to_offsets(np.bincount(terms))
    postings = wand.PostingLists(
        np.arange(4000), offsets, docs, impacts[terms, docs], block_docs
    )
    query_terms = np.array(
        [
            rng.choice(600, 12, replace=False, p=term_probs / term_probs.sum())
            for _ in range(64)
        ]
    )
    top_hits = wand.TopHits(np.zeros(64), 5)
    postings.search(query_terms.ravel(), np.arange(65) * 12, top_hits)

    scores = impacts[query_terms].sum(axis=1)
    assert (
        top_hits.doc_ids.tolist()
        == np.argsort(-scores, axis=1, kind="stable")[:, :5].tolist()
    )
    assert postings.pivots_scored < 0.5 * np.count_nonzero(scores)

    # Seed the score thresholds from an eighth of the documents to simulate an earlier shard batch.
    postings.postings_read, seeded_hits = 0, wand.TopHits(
        np.sort(scores[:, ::8])[:, -5], 5
    )
    postings.search(query_terms.ravel(), np.arange(65) * 12, seeded_hits)
    assert seeded_hits.doc_ids.tolist() == top_hits.doc_ids.tolist()
    assert postings.postings_read < 0.5 * has_term[query_terms].sum()


@pytest.mark.parametrize(
    "docs, asked",
    [([], [(1, "word")]), ([(1, None)], [(1, "word")]), ([(1, "word")], [])],
)
def test_empty_index_or_queries_return_no_results(spark, docs, asked):
    assert rank_with_bm25(spark, docs, asked, 3) == []


@pytest.mark.parametrize("block_docs", [1, 2, 7])
def test_long_query_joins_short_posting_lists_once_and_prunes_documents(
    monkeypatch, block_docs
):
    original_join = wand._PackedLists.join
    join_calls = []
    monkeypatch.setattr(
        wand._PackedLists,
        "join",
        lambda *args: join_calls.append(1) or original_join(*args),
    )
    monkeypatch.setattr(wand, "_LONG_LISTS", 20)
    rng = np.random.default_rng(3)
    impacts = (
        rng.random((300, 1000)) < 0.9 / np.arange(1, 301)[:, None] ** 0.5
    ) * rng.integers(1, 9, (300, 1000))
    terms, docs = np.nonzero(impacts)
    offsets = arrays.lengths_to_offsets(np.bincount(terms))
    postings = wand.PostingLists(
        np.arange(1000), offsets, docs, impacts[terms, docs].astype(float), block_docs
    )
    query_terms = np.array([rng.choice(300, 100, replace=False) for _ in range(10)])
    top_hits = wand.TopHits(np.zeros(10), 5)
    postings.search(query_terms.ravel(), np.arange(11) * 100, top_hits)

    assert (
        top_hits.doc_ids.tolist()
        == np.argsort(-impacts[query_terms].sum(axis=1), axis=1, kind="stable")[
            :, :5
        ].tolist()
    )
    assert len(join_calls) == 10 and postings.pivots_scored < 0.2 * 10 * 1000
