"""Tests that a 20 MB document is processed in full, without truncation."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from issuemill.llm import queries, url_filter
from tests.builders import make_df, collect_tuples
from tests.llm.corpora import generate_text

_RNG = random.Random(1)
_REPEATS = 40
_STRETCH = " " + generate_text(_RNG, 72_000)
ENDING = " " + generate_text(_RNG, 40, "vix juf qoz hac")
LONG_TEXT = _STRETCH * _REPEATS + ENDING


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Return a directory with three documents: the long text's suffix, the full text and its repeated segment."""
    path = tmp_path_factory.mktemp("long")
    columns = {
        "doc_id": [0, 1, 2],
        "text": [ENDING, LONG_TEXT, _STRETCH],
        "lang": ["aa"] * 3,
        "source": ["one"] * 3,
    }
    pq.write_table(pa.table(columns), path / "documents.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query, column, added",
    [
        (queries.source_mix, "size", 0),
        (queries.stored_tokens, "n_tokens", 1),
        (queries.bpe_round_trip, "n_tokens", 0),
        (queries.token_counts, "n_tokens", 0),
    ],
)
def test_long_text_count_equals_sum_of_parts(spark, folder, query, column, added):
    suffix_count, total_count, segment_count = (
        count - added
        for _, count in collect_tuples(query(spark, folder), "doc_id", column)
    )
    assert total_count == _REPEATS * segment_count + suffix_count


def test_removes_duplicate_suffix_from_long_text(spark, folder):
    actual = collect_tuples(
        queries.find_repeated_passages(spark, folder),
        "doc_id",
        "n_removed",
        "kept_sha256",
    )
    assert actual[1] == (
        1,
        len(ENDING),
        hashlib.sha256(LONG_TEXT.removesuffix(ENDING).encode()).hexdigest(),
    )


def test_long_text_is_searchable_by_suffix_and_is_near_duplicate_of_segment(
    spark, folder
):
    assert collect_tuples(queries.best_matches(spark, folder), "rank", "doc_id") == [
        (1, 0),
        (2, 1),
    ]
    assert collect_tuples(
        queries.find_near_duplicates(spark, folder), "doc_id", "component_id"
    ) == [(0, 0), (1, 1), (2, 1)]


def test_long_text_entropy_matches_segment_entropy(spark, folder):
    _, full_entropy, segment_entropy = (
        entropy
        for _, entropy in collect_tuples(
            queries.predict_document_languages(spark, folder), "doc_id", "entropy"
        )
    )
    assert full_entropy == pytest.approx(segment_entropy, rel=1e-3)


def test_extracts_link_at_end_of_long_page(spark):
    pages = make_df(
        spark,
        "url string, html string",
        [("https://a.example/", f'{LONG_TEXT}<a href="https://b.example/">')],
    )
    assert collect_tuples(url_filter.extract_host_links(pages), "*") == [
        ("a.example", "b.example")
    ]
