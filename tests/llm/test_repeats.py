"""Tests for longest previous factors and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import groupby, islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issuemill.llm import anchors, arrays, queries, suffix_arrays
from issuemill.llm.repeats import deduplicate_substrings
from tests.builders import collect_tuples
from tests.comparison import executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

small_alphabet_bytes = st.text("ab\0", min_size=2, max_size=30).map(str.encode)
deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def remove_repeats_brute_force(rows, width):
    """Return the expected ``(doc_id, n_bytes, kept, spans)`` tuples. ``rows`` must be sorted by ID."""
    seen, results = set(), []
    for doc_id, group in groupby(rows, key=lambda row: row[0]):
        texts = [(text or "").encode() for _, text in group]
        for text in texts:
            duplicate_mask = np.zeros(len(text), bool)
            for start in range(len(text) - width + 1):
                if text[start : start + width] in seen:
                    duplicate_mask[start : start + width] = True
            spans = (
                np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            )
            deduped = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
            results.append(
                (
                    doc_id,
                    len(text),
                    deduped,
                    [{"start": start, "end": end} for start, end in spans],
                )
            )
        seen.update(
            text[start : start + width]
            for text in texts
            for start in range(len(text) - width + 1)
        )
    return results


def assert_removal_matches_brute_force(spark, rows, width, **options):
    actual_df = deduplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), width, **options
    )
    assert sorted(
        collect_tuples(actual_df, "doc_id", "n_bytes", "kept", "spans"), key=repr
    ) == sorted(remove_repeats_brute_force(rows, width), key=repr)


@deterministic_settings
@given(st.lists(st.tuples(small_alphabet_bytes, st.integers(0, 5)), max_size=40))
def test_longest_previous_factors_match_brute_force(entries):
    suffixes = np.frombuffer(
        b"".join(text.ljust(30, b"\0") for text, _ in entries), np.uint8
    ).reshape(-1, 30)
    lengths = np.array([len(text) for text, _ in entries], int)
    times = np.array([time for _, time in entries])
    expected_lengths = [
        max(
            (
                len(os.path.commonprefix([text, other]))
                for other, other_time in entries
                if other_time < time
            ),
            default=0,
        )
        for text, time in entries
    ]
    actual = suffix_arrays.longest_previous_factors(suffixes, lengths, times, least=2)
    assert actual.tolist() == [
        length if length >= 2 else 0 for length in expected_lengths
    ]


@deterministic_settings
@given(st.lists(small_alphabet_bytes, max_size=8), st.integers(1, 24))
def test_runs_cover_each_window_once_and_identical_windows_share_a_key(texts, window):
    data = b"".join(texts * 2)
    offsets = arrays.lengths_to_offsets(
        np.array([len(text) for text in texts * 2], int)
    )
    runs = anchors.split_into_runs(np.frombuffer(data, np.uint8), offsets, window)
    starts = arrays.concat_ranges(runs.starts, runs.windows).tolist()
    assert starts == [
        start
        for begin, end in zip(offsets, offsets[1:])
        for start in range(begin, end - window + 1)
    ]
    contents = [data[start : start + window] for start in starts]
    assert len(set(zip(contents, np.repeat(runs.keys, runs.windows)))) == len(
        set(contents)
    )


def test_sample_deduplication_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, deduped, spans in remove_repeats_brute_force(
            sample_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert (
        collect_tuples(queries.find_repeated_passages(spark, sample_dir), "*")
        == expected
    )


@pytest.mark.parametrize("width, hot_anchor", [(50, 4096), (50, 5), (9, 30), (1, 4096)])
def test_handles_shared_passages_periodic_text_and_edge_case_rows(
    spark, width, hot_anchor
):
    rng = random.Random(width)
    passages = [generate_text(rng, rng.randint(3, 25)) for _ in range(12)] + [
        "ab " * 60,
        "\0" * 70,
        "é" * 40,
    ]
    fragments = (
        rng.choice([generate_text(rng, 4), *passages])[rng.randint(0, 9) :]
        for _ in range(900)
    )
    texts = ["".join(islice(fragments, 6)) for _ in range(150)]
    rows = [
        (i // 2 - 9, text)
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    ]
    rows += [rows[-1], (None, texts[0]), (None, "z" * 60), (None, "z" * 60)]
    assert_removal_matches_brute_force(
        spark, rows, width, hot_anchor=hot_anchor, shard_bytes=20_000
    )


def test_match_requires_min_length_within_single_earlier_document(spark):
    rows = [(1, "abc"), (2, "def"), (3, "cdef.xyzw.xyzw"), (4, "-xyzwcdef-xyz")]
    assert collect_tuples(
        deduplicate_substrings(documents(spark, rows), 4), "doc_id", "kept", "spans"
    ) == [
        (1, b"abc", []),
        (2, b"def", []),
        (3, b"cdef.xyzw.xyzw", []),
        (4, b"--xyz", [{"start": 1, "end": 9}]),
    ]


def test_whole_characters_mode_preserves_utf8_boundaries_and_extra_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "é shared é"), (2, "© shared è")])
    )
    deduped_df = deduplicate_substrings(docs, 8, whole_characters=True).filter(
        "doc_id = 2"
    )
    assert collect_tuples(deduped_df, "kept", "shard", "row", "`with.dot`") == [
        ("©è".encode(), "own shard", "own row", "own with.dot")
    ]


def test_document_shuffle_is_reused_across_all_three_passes(spark, sample_dir):
    assert (
        executed_plan(
            deduplicate_substrings(queries.read_table(spark, sample_dir))
        ).count("ReusedExchange")
        == 2
    )


def test_handles_empty_input(spark):
    assert_removal_matches_brute_force(spark, [], 50)
