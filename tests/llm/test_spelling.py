"""Tests for spelling variant grouping against brute-force pairwise comparison. All words are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from issuemill.llm import arrays, spelling
from issuemill.llm.automata import Acceptor
from tests.builders import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def is_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        word != other
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def group_brute_force(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w in sorted(counts)
    ]


def collect_variant_groups(spark, rows, **options):
    words = with_conflicting_columns(
        make_df(spark, "word string, n bigint", list(rows))
    )
    return collect_tuples(spelling.group_variants(words, **options), "*")


def build_acceptor(entries):
    partitions, words = zip(*entries)
    code_points = np.array([ord(char) for char in "".join(words)], np.uint32)
    return Acceptor.minimal(
        np.array(partitions),
        code_points,
        arrays.lengths_to_offsets(np.array(list(map(len, words)))),
    )


@given(
    st.sets(
        st.tuples(st.integers(0, 2), st.text("ab🐞", max_size=5)),
        min_size=1,
        max_size=60,
    ).map(sorted)
)
def test_acceptor_is_minimal_and_finds_pairs_at_edit_distance_one(entries):
    acceptor = build_acceptor(entries)
    prefixes = {
        (partition, word[:size])
        for partition, word in entries
        for size in range(len(word) + 1)
    }
    suffix_sets = {
        frozenset(
            word.removeprefix(prefix)
            for word_partition, word in entries
            if word_partition == partition and word.startswith(prefix)
        )
        for partition, prefix in prefixes
    }
    assert len(acceptor.is_final) == len(suffix_sets)
    actual = sorted(
        tuple(sorted((entries[left], entries[right])))
        for left, right in zip(*acceptor.near_pairs())
    )
    assert actual == [
        (a, b)
        for a, b in combinations(entries, 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]


@pytest.mark.parametrize("task_words", [6, 40_000])
def test_dense_vocabulary_matches_brute_force_regardless_of_partitioning(
    spark, task_words
):
    rng = random.Random(2)
    words = [
        "".join(letters)
        for size in range(7)
        for letters in product("aéz", repeat=size)
        if rng.random() < 0.4
    ]
    words += ["", "a", *(f"sharedbeginning{word}" for word in words[:200])]
    counts = {word: rng.choice([1, 1, 4, 5, 25, 125, 700]) for word in words}
    assert collect_variant_groups(
        spark, counts.items(), task_words=task_words
    ) == group_brute_force(counts)


def test_counts_whole_words_in_documents(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 300, "Ta ri É× n é") for _ in range(20)),
    ] * 2
    docs = with_conflicting_columns(
        documents(spark, [(i % 7 or None, text) for i, text in enumerate(texts)])
    )
    raw_counts = Counter(
        re.findall("[a-zÀ-ÿ]+", " ".join(filter(None, texts)).encode().lower().decode())
    )
    counts = {word: n for word, n in raw_counts.items() if len(word) >= 6 and n >= 5}
    actual_df = spelling.group_variants(
        spelling.count_words(spelling.extract_words(docs))
    )
    assert len(counts) > 100 and collect_tuples(actual_df, "*") == group_brute_force(
        counts
    )


def test_handles_variant_chains_ties_and_duplicate_rows(spark):
    chain = [("x" * (3 + step), 5**step) for step in range(9)]
    rows = [
        *chain,
        ("cat", 1),
        ("cat", 1),
        ("cut", 10),
        ("cot", 10),
        (None, 9),
        ("cit", None),
        ("cet", 0),
    ]
    actual = {word: rest for word, *rest in collect_variant_groups(spark, rows)}
    assert actual["xxx"] == ["xxxx", "x" * 11, 1, 1, 5] and actual["cat"] == [
        "cot",
        "cot",
        2,
        2,
        10,
    ]
    assert actual["cut"] == [None, "cut", 10, 2, None] and len(actual) == 12


def test_very_long_words_are_compared_without_truncation(spark):
    long_word = "".join(random.Random(4).choices("abc", k=2000))
    counts = {
        long_word: 50,
        long_word[:1333] + long_word[1334:]: 5,
        f"z{long_word[1:]}": 5,
        f"z{long_word[1:]}zz": 5,
        "q" * 3_000_000: 5,
    }
    assert collect_variant_groups(spark, counts.items()) == group_brute_force(counts)


def test_handles_empty_input(spark):
    assert spelling.group_variants(
        spelling.count_words(spelling.extract_words(documents(spark, [])))
    ).isEmpty()
