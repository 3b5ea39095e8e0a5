"""Tests that the cube method preserves inclusion probabilities and balancing totals, and the mix meets its targets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from issuemill.llm import mixing, queries
from tests.builders import make_df, collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.corpora import sample_rows, with_conflicting_columns

DOC_SCHEMA = "doc_id bigint, source string, text string"


def redistribute_targets(sizes, weights):
    """Cap each target at three times its source size and redistribute the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


@pytest.mark.parametrize(
    "sizes",
    [
        np.geomspace(20_000, 1, 500).round(),
        np.full(70, 9.0),
        np.r_[500.0, np.zeros(40)],
    ],
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(sizes):
    probs = np.random.default_rng(1).random(len(sizes))
    updated_probs = mixing.run_flight_phase(probs, sizes, np.random.default_rng(2))
    assert (
        np.count_nonzero(updated_probs % 1) <= 2
        and updated_probs.min() >= 0
        and updated_probs.max() <= 1
    )
    assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )


def test_flight_phase_preserves_inclusion_probabilities():
    sizes = np.array([90.0, 40, 40, 12, 5, 1])
    probs = np.array([0.1, 0.8, 0.3, 0.5, 0.95, 0.4])
    trials = [
        mixing.run_flight_phase(probs, sizes, np.random.default_rng(seed))
        for seed in range(2000)
    ]
    assert np.mean(trials, axis=0) == pytest.approx(probs, abs=0.04)


def test_very_long_document_is_resolved_before_landing_phase():
    sizes = np.r_[20_000, np.linspace(800, 10, 500).round()]
    assert all(
        mixing.run_flight_phase(np.full(501, 0.4), sizes, np.random.default_rng(seed))[
            0
        ]
        in (0, 1)
        for seed in range(10)
    )


def test_landing_phase_minimizes_size_error():
    assert mixing.run_landing_phase(
        np.array([1, 0.4, 0.4]), np.array([50.0, 10, 8])
    ).tolist() == [1, 0, 1]
    assert mixing.run_landing_phase(
        np.array([1.0, 0]), np.array([5.0, 1])
    ).tolist() == [1, 0]


def test_sample_mix_meets_redistributed_targets(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "source", "text")
    mix = queries.source_mix(spark, sample_dir).toPandas().sort_values("doc_id")
    assert mix["size"].tolist() == [len(text.encode().split()) for _, _, text in rows]
    sources = mix.groupby("source")
    sizes = sources["size"].sum().to_dict()
    targets = redistribute_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    assert sources.source_size.first().to_dict() == sizes
    assert sources.target.first().to_dict() == pytest.approx(targets)
    assert sources.taken.sum().to_dict() == pytest.approx(targets, rel=0.05)
    assert (
        abs(
            sources.copies.sum()
            - sources.size() * sources.target.first() / sources["size"].sum()
        )
        < 2
    ).all()


def test_small_source_gets_optimal_rounding(spark, sample_dir):
    mix = queries.source_mix(
        spark, str(Path(sample_dir).with_name("sf0.001"))
    ).toPandas()
    for _, source in mix.groupby("source"):
        target = source.target.iloc[0]
        sizes = source["size"].to_numpy()
        epochs = target / sizes.sum()
        roundings = np.array(
            list(product({np.floor(epochs), np.ceil(epochs)}, repeat=len(sizes)))
        )
        assert abs(source.taken.sum() - target) <= max(
            abs(roundings @ sizes - target).min() + 1e-6, 0.001 * target
        )


def test_batched_sampling_of_skewed_source_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    sources = (
        "rare" if doc_id % 50 == 0 else rng.choice(["hot", "hot", None])
        for doc_id in range(900)
    )
    rows = [
        (doc_id, source, rng.randint(0, 99)) for doc_id, source in enumerate(sources)
    ]
    docs = make_df(spark, "doc_id bigint, source string, tokens int", rows)
    weights = {"hot": 1, "rare": 5, None: 2}
    plan, repartitioned_plan = (
        mixing.plan_mix(
            df, mixing.weights_by_name(weights), col("tokens"), lot_size=16
        ).toArrow()
        for df in (docs, docs.repartition(5))
    )
    assert_same_rows(plan, repartitioned_plan)
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan.to_pylist():
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    assert len(plan) == len(rows) and sampled_sizes["rare"] == 3 * sizes["rare"]
    assert dict(sampled_sizes) == pytest.approx(
        redistribute_targets(sizes, weights), abs=50
    )


def test_targets_for_many_sources_are_computed_across_partitions(
    spark, tiny_slices, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(8)
    names = [*sorted(f"{rng.choice('aZé～😀')}{i}.org" for i in range(3000)), None]
    sizes = {name: int(rng.paretovariate(0.8)) - 1 for name in names}
    sizes_df = make_df(spark, "source string, size bigint", list(sizes.items()))
    targets = mixing.compute_source_targets(
        sizes_df, mixing.round_robin_weights((5, 2, 1))
    )
    expected = redistribute_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    )
    assert dict(collect_tuples(targets, "name", "target")) == pytest.approx(expected)
    assert (
        max(Counter(collect_tuples(targets, spark_partition_id())).values())
        < len(names) / 2
    )


def test_targets_are_capped_when_weighted_sources_are_too_small(spark):
    sizes_df = make_df(
        spark, "source string, size bigint", [("a", 1), ("b", 10), ("unlisted", 1000)]
    )
    targets = mixing.compute_source_targets(
        sizes_df, mixing.weights_by_name({"a": 0.9, "b": 0.001})
    )
    assert collect_tuples(targets, "name", "target") == [
        ("a", 3),
        ("b", 30),
        ("unlisted", 0),
    ]


def test_edge_case_rows_are_planned_and_replicated_with_all_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "b", None),
        (3, "b", ""),
        (4, None, "w " * 95),
    ]
    docs = with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows))
    plan = mixing.plan_mix(docs, mixing.round_robin_weights((5, 2, 1)))
    assert collect_tuples(plan, "doc_id", "size", "target", "copies") == [
        (None, 1, 15, 3),
        (1, 4, 15, 3),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 95, 85, 1),
    ]
    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert collect_tuples(mixed_df, "doc_id", "copies") == [
        (doc_id, "own copies") for doc_id in [None] * 3 + [1] * 6 + [4]
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "unlisted", "some words")]]
)
def test_zero_size_or_weight_yields_zero_copies(spark, rows):
    plan = mixing.plan_mix(
        make_df(spark, DOC_SCHEMA, rows), mixing.weights_by_name({None: 1})
    )
    assert collect_tuples(plan, "target", "copies") == [(0, 0)] * len(rows)
