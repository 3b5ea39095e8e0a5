"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from issuemill.llm import arrays, jaccard, parity, queries
from issuemill.llm.columns import WORD_PATTERN
from issuemill.llm.jaccard import JaccardJoinConfig, cluster_similar_documents
from tests.builders import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def group_brute_force(docs, config):
    def get_shingles(text):
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        starts = range(max(len(words) - config.shingle_words + 1, bool(words)))
        return {
            " ".join(words[start : start + config.shingle_words]) for start in starts
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in docs]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        [entry for entry in shingle_sets if entry[1]], 2
    ):
        if clusters[left_id] is not clusters[right_id]:
            overlap = len(left_shingles & right_shingles)
            if 100 * overlap >= config.percent * (
                len(left_shingles) + len(right_shingles) - overlap
            ):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [f"new{rng.random()}"]
    return " ".join(words)


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = group_brute_force(
        sample_rows(sample_dir, "documents", "doc_id", "text"), JaccardJoinConfig(4, 85)
    )
    assert (
        collect_tuples(
            queries.find_jaccard_clusters(spark, sample_dir),
            "doc_id",
            "n_shingles",
            "component_id",
        )
        == expected
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(4, 85, part_bytes=6000),
        JaccardJoinConfig(1, 40, common_keys=3, part_bytes=30_000),
    ],
    ids=["default", "small parts", "low similarity"],
)
def test_handles_dense_clusters_transitive_chains_and_borderline_pairs(spark, join):
    rng = random.Random(5)
    original = generate_text(rng, 90)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 1) + " more")
    pairs = [
        edited(rng, text, n)
        for size in range(2, 140, 3)
        for text in [generate_text(rng, size)]
        for n in (0, 1, 2)
    ]
    texts = [
        *(edited(rng, original, rng.randint(1, 3)) for _ in range(150)),
        *chain,
        *pairs,
        *[pairs[40]] * 60,
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert collect_tuples(
        cluster_similar_documents(documents(spark, docs).repartition(5), join), "*"
    ) == group_brute_force(docs, join)


def test_pair_at_exact_threshold_matches_across_bands(spark):
    words = [f"w{number}" for number in range(140)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:119])), (3, " ".join(words[22:]))]
    result_df = cluster_similar_documents(
        documents(spark, docs), JaccardJoinConfig(1, 85)
    )
    assert collect_tuples(result_df, "*") == [(1, 140, 1), (2, 119, 1), (3, 118, 3)]


def test_handles_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (4, "one"),
        (50, "ONE\t"),
        (51, "É"),
        (52, "é"),
        (52, "a b"),
        (53, "a  B"),
    ]
    actual = collect_tuples(
        cluster_similar_documents(
            with_conflicting_columns(documents(spark, [*docs, (None, "one")]))
        ),
        "*",
    )
    assert actual == [(None, 1, None), *group_brute_force(docs, JaccardJoinConfig())]


def test_compares_ten_megabyte_texts_without_truncation(spark):
    prefix, suffix, other_suffix = (
        " ".join(f"{word}{number}" for number in range(400_000))
        for word in ("start", "end", "x")
    )
    docs = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {other_suffix}"),
        (3, f"new {prefix} {suffix}"),
    ]
    result_df = cluster_similar_documents(documents(spark, docs))
    assert collect_tuples(result_df, "*") == [
        (1, 799_996, 1),
        (2, 799_996, 2),
        (3, 799_997, 1),
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, docs):
    assert collect_tuples(
        cluster_similar_documents(documents(spark, docs)), "*"
    ) == group_brute_force(docs, JaccardJoinConfig())


def test_verification_cost_is_bounded_for_dense_clusters_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(6)
    original_verify = jaccard._verify
    verified_ids = []
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    texts = [edited(rng, original, 1) for _ in range(1500)]
    texts += [
        f"{passage} own{number} {generate_text(rng, 120)}" for number in range(3000)
    ]

    def verify_spy(tiles_df, *args):
        verified_ids.extend(doc_id for (doc_id,) in collect_tuples(tiles_df, "doc_id"))
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    result_df = cluster_similar_documents(
        documents(spark, list(enumerate(texts))), JaccardJoinConfig(part_bytes=50_000)
    )
    assert collect_tuples(result_df, "component_id") == [(0,)] * 1500 + [
        (doc_id,) for doc_id in range(1500, 4500)
    ]
    assert (
        sum(doc_id < 1500 for doc_id in verified_ids) <= 3 * 1500
        and sum(doc_id >= 1500 for doc_id in verified_ids) < 30
    )


@given(
    st.sets(st.integers(0, 400), min_size=1),
    st.sets(st.integers(0, 400), max_size=6),
    st.integers(5, 100),
)
def test_sketches_bound_symmetric_difference_and_similar_sets_share_join_key(
    base_set, symmetric_diff, percent
):
    sets = [base_set, base_set ^ symmetric_diff]
    sizes = np.array([len(members) for members in sets])
    hashes = np.concatenate(
        [np.sort(arrays.mix64(np.array(list(members), int))) for members in sets]
    )
    left_sketch, right_sketch = parity.build_parity_sketches(
        hashes, arrays.lengths_to_offsets(sizes)
    )
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= len(symmetric_diff)

    keys, _ = parity.segment_keys(hashes, arrays.lengths_to_offsets(sizes), percent)
    set_indices, key_indices = parity.select_join_keys(keys, sizes, keys % 3, percent)
    if 100 * len(sets[0] & sets[1]) >= percent * len(sets[0] | sets[1]):
        assert set(keys[key_indices[set_indices == 0]]) & set(
            keys[key_indices[set_indices == 1]]
        )
