"""Tests for SimHash fingerprints, fuzzy keys and near-duplicate grouping against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from issuemill.llm import golay, queries, simhash
from issuemill.llm.components import EDGE_SCHEMA, connected_components
from tests.builders import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def fingerprint_of(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(adjacency):
    """Label each node with the lowest index in its component. ``adjacency`` must be symmetric, with self-loops."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1), labels
    ):
        labels = next_labels
    return labels


def group_fingerprints(fingerprints, max_distance=4):
    fingerprints = np.array(fingerprints, np.uint64)
    return label_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def test_words_within_two_bits_share_one_of_their_one_or_six_codewords():
    bit_masks = [0, *(1 << bit for bit in range(23))]
    errors = np.array(
        [0, *(first ^ second for first, second in combinations(bit_masks, 2))]
    )
    for word in random.Random(1).sample(range(1 << 23), 300):
        rows, codewords = golay.nearby_codewords(word ^ errors)
        assert set(np.bincount(rows)) <= {1, 6} and codewords.max() < 4096
        assert set(rows[np.isin(codewords, codewords[rows == 0])]) == set(
            range(len(errors))
        )


def test_fingerprints_share_a_key_after_up_to_four_bit_flips_in_any_segments():
    rng = random.Random(2)
    segments = (range(22), range(22, 43), range(43, 64))
    for counts in [
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ] * 20:
        original = rng.getrandbits(64)
        perturbed = original ^ sum(
            1 << bit
            for bits, count in zip(segments, counts)
            for bit in rng.sample(bits, count)
        )
        rows, keys = golay.fuzzy_keys(
            np.array([original, perturbed], np.uint64).view(np.int64)
        )
        assert np.intersect1d(keys[rows == 0], keys[rows == 1]).size


def test_unrelated_fingerprints_have_low_key_collision_rate():
    _, keys = golay.fuzzy_keys(
        np.random.default_rng(3).integers(-(2**63), 2**63, 10_000)
    )
    key_counts = np.unique(keys, return_counts=True)[1]
    assert (key_counts * (key_counts - 1)).sum() / 10_000**2 < 3e-6


@pytest.mark.parametrize("max_distance", [2, 4])
def test_oversized_cells_preserve_connected_components(spark, max_distance):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(40)] + [2**64 - 1] * 120
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for centre in centres * 3
    }
    fingerprints = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(fingerprint,) for fingerprint in fingerprints.tolist()],
    )
    actual_df = connected_components(
        golay.find_spanning_edges(fingerprints_df, max_distance, cell_keys=150)
    )
    roots = fingerprints[group_fingerprints(fingerprints.view(np.uint64), max_distance)]
    assert collect_tuples(actual_df, "node", "root") == [
        (node, root) for node, root in zip(fingerprints, roots) if node != root
    ]


@pytest.mark.parametrize("max_distance", [1, 4])
def test_skewed_key_preserves_connected_components(spark, max_distance):
    flip_mask = (
        np.random.default_rng(8).random((6000, 64))
        < np.r_[np.full(22, 0.15), np.full(42, 0.01)]
    )
    fingerprints = np.unique(
        np.packbits(flip_mask, axis=1, bitorder="little").view(np.int64)
    )
    assert (
        np.unique(golay.fuzzy_keys(fingerprints)[1], return_counts=True)[1].max() > 2000
    )
    labels = group_fingerprints(fingerprints.view(np.uint64), max_distance)
    assert (
        golay.label_components(fingerprints.view(np.uint64), max_distance).tolist()
        == labels.tolist()
    )
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(fingerprint,) for fingerprint in fingerprints.tolist()],
    )
    actual = collect_tuples(
        connected_components(golay.find_spanning_edges(fingerprints_df, max_distance)),
        "node",
        "root",
    )
    assert actual == [
        (node, root)
        for node, root in zip(fingerprints, fingerprints[labels])
        if node != root
    ]


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(300), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:200]),
    ]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(60)] * 2
    adjacency = np.eye(300, dtype=bool)
    adjacency[tuple(zip(*edges))] = True
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(adjacency | adjacency.T))
        if node != root
    ]
    assert (
        collect_tuples(
            connected_components(make_df(spark, EDGE_SCHEMA, edges), task_edges=40), "*"
        )
        == expected
    )


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    ids, texts = zip(*sample_rows(sample_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(fingerprint_of, texts))
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[label])
        for doc_id, fingerprint, label in zip(
            ids, fingerprints, group_fingerprints(fingerprints)
        )
    ]
    assert (
        collect_tuples(queries.find_near_duplicates(spark, sample_dir), "*") == expected
    )
    assert (
        len(set(group_fingerprints(fingerprints))) < len(set(fingerprints)) < len(ids)
    )


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    rows = sorted(
        [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4])], key=lambda row: row[0]
    )
    fingerprints = [fingerprint_of(text) for _, text in rows]
    actual = collect_tuples(
        simhash.group_near_duplicates(with_conflicting_columns(documents(spark, rows))),
        "*",
    )
    assert [
        (fingerprint % 2**64, component_id) for _, fingerprint, component_id in actual
    ] == [
        (fingerprint, rows[label][0])
        for fingerprint, label in zip(fingerprints, group_fingerprints(fingerprints))
    ]


def test_keeps_one_document_per_group(spark):
    text, other_text = (generate_text(random.Random(seed), 3000) for seed in (6, 7))
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, text + " postscript"),
        (7, other_text),
        (None, other_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id", "copy") == [
        (3, "own copy"),
        (7, "own copy"),
    ]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third, fourth = sorted(
        generate_text(random.Random(seed), 300) for seed in range(4)
    )
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (2, third),
        (None, third),
        (None, fourth),
        (None, fourth),
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert collect_tuples(deduped_df, "*") == [
        (None, fourth),
        (1, first),
        (2, second),
        (2, third),
    ]


def test_handles_empty_input_and_rejects_out_of_range_distance(spark):
    assert (
        collect_tuples(simhash.group_near_duplicates(documents(spark, [])), "*") == []
    )
    with pytest.raises(ValueError, match="0 to 4 bits"):
        golay.find_spanning_edges(make_df(spark, "fingerprint bigint", []), 5)
