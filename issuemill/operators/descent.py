"""Build an approximate k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. In each pass, every row's current neighbours and
reverse neighbours form a small *neighbourhood* whose members are compared pairwise. Each pass also
adds blocks of adjacent rows from a new random ordering, which initialize the search and help it
escape local optima. The per-row cost of a pass is therefore independent of the dataset size.

A vector is shuffled once per neighbourhood it belongs to. Large labels therefore start with passes that assign
each row to a single *wide* block of bounded size, and switch to neighbourhoods only if those passes stall.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count as counting
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from issuemill.domain import DEFAULT_SEED
from issuemill.functions.arrays import flatten_lists, concat_ranges
from issuemill.functions.hashing import draw, to_unit_interval
from issuemill.operators.keyed import broadcast_if_small, lookup_join, top_per_key
from issuemill.operators.prefix_filter import nearest_in_tile
from issuemill.operators.running import number_rows
from issuemill.operators.tiles import (
    MATCH_SCHEMA,
    best_matches,
    top_k_pairs,
    build_match_table,
)
from issuemill.session import shuffle_partitions
from issuemill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Approximate number of neighbourhood members compared per task.
_MAX_BATCH_MEMBERS = 40_000
# A pass has stalled if it reduces the relative error by less than this fraction.
_MIN_IMPROVEMENT = 0.1
# Minimum wide blocks per label, approximate maximum rows per block, and minimum block size as a multiple of the width.
_WIDE_BLOCKS = 8
_WIDE_ROWS = 8192
_WIDE_LISTS = 25
# Similar rows usually share their highest-weighted terms, which raising the weights to this power favours.
_WIDE_POWER = 8
_FEW_WINNERS = 200_000


class SearchConvergenceError(RuntimeError):
    """The approximate search did not converge within the allowed error. Increase its width or use exact search."""


@dataclass(frozen=True)
class NNDescentSettings:
    """Search parameters and limits on the relative error of each label's total neighbour distance.

    Each row keeps ``width`` candidates, doubling after every stalled pass up to ``max_width``. The search
    targets ``tolerance`` on a random sample of ``checked_rows`` rows per label. If it stalls at the maximum
    width, it logs a warning when the error is within ``allowed_error`` and raises otherwise.
    """

    width: int = 10
    max_width: int = 160
    block_rows: int = 64
    tolerance: float = 0.07
    allowed_error: float = 0.1
    checked_rows: int = 400
    seed: int = DEFAULT_SEED


def run_nn_descent(
    vectors: DataFrame, exact_matches: DataFrame, k: int, settings: NNDescentSettings
) -> DataFrame:
    """Find each row's top ``k`` matches within its label, using a sample's ``exact_matches`` to test convergence."""
    label_sizes = dict(vectors.groupBy("label").count().collect())
    query_labels = vectors.select(col("row_no").alias("query_id"), "label")
    sample = broadcast(
        materialize(
            query_labels.join(broadcast(exact_matches), "query_id", "left_semi")
        )
    )
    exact_sums, error, width = (
        _sum_neighbour_distances(exact_matches, sample),
        np.inf,
        max(settings.width, k),
    )
    graph, labels = None, list(exact_sums)
    wide_labels = {
        label
        for label in labels
        if min(label_sizes[label] // _WIDE_BLOCKS, _WIDE_ROWS) >= _WIDE_LISTS * width
    }
    for pass_no in counting():
        match_dfs = []
        if wide_sizes := {
            label: label_sizes[label] for label in labels if label in wide_labels
        }:
            match_dfs.append(
                _compare_wide_blocks(vectors, wide_sizes, pass_no, width, settings.seed)
            )
        neighbourhood_labels = [label for label in labels if label not in wide_labels]
        if neighbourhood_labels or not labels:
            active = vectors.filter(col("label").isin(neighbourhood_labels))
            neighbourhoods = [
                _build_minhash_blocks(
                    active,
                    label_sizes,
                    pass_no,
                    max(settings.block_rows, width + 1),
                    settings.seed,
                )
            ]
            neighbourhoods.append(
                _copies(active)
                if graph is None
                else _build_neighbourhoods(graph, active, width, pass_no - 1)
            )
            max_members = sum(label_sizes[label] for label in neighbourhood_labels) * (
                2 * width + 2
            )
            match_dfs.append(
                _compare_neighbourhoods(
                    reduce(DataFrame.union, neighbourhoods), active, width, max_members
                )
            )
        graph = _update_neighbour_graph(
            graph,
            reduce(DataFrame.union, match_dfs).withColumn("born", lit(pass_no)),
            width,
        )

        top_matches = graph.filter(col("position") <= k).drop("born")
        approx_sums = _sum_neighbour_distances(top_matches, sample)
        labels = [
            label
            for label in labels
            if approx_sums[label] > exact_sums[label] * (1 + settings.tolerance)
        ]
        if not labels:
            return top_matches
        prev_error = error
        error = max(
            approx_sums[label] / (exact_sums[label] or np.finfo(float).tiny) - 1
            for label in labels
        )
        log.info(
            "Pass %d with %d candidates leaves %s up to %.1f%% too far",
            pass_no,
            width,
            labels,
            100 * error,
        )
        if error >= prev_error * (1 - _MIN_IMPROVEMENT):
            if wide_sizes:
                # None of these matches has been used in a neighbourhood yet, so mark them all as new.
                wide_labels, graph = set(), graph.withColumn("born", lit(pass_no))
            elif width >= settings.max_width:
                break
            else:
                width = min(2 * width, settings.max_width)
    if error > settings.allowed_error:
        raise SearchConvergenceError(
            f"The neighbours of {labels} stay {error:.1%} farther than the exact ones"
        )
    log.warning(
        "The neighbours of %s miss their tolerance, but are only %.1f%% too far",
        labels,
        100 * error,
    )
    return top_matches


def _copies(vectors: DataFrame) -> DataFrame:
    """Group duplicate vectors into neighbourhoods. Each vector must have only a few duplicates."""
    return vectors.select(
        xxhash64("label", "term_indexes", "weights").alias("circle"), "row_no"
    )


def _build_neighbourhoods(
    graph: DataFrame, vectors: DataFrame, width: int, last_pass: int
) -> DataFrame:
    """Build the neighbourhoods that gained a member in the last pass, keeping only the nearest reverse neighbours."""
    edges = graph.join(
        vectors.select(col("row_no").alias("query_id")), "query_id", "left_semi"
    )
    reverse_edges = top_per_key(
        edges.drop("position"), "item_id", [desc("rounded"), "query_id"], width
    )
    forward_edges = edges.select(
        "query_id", explode(array("item_id", "query_id")), "born"
    )
    members = forward_edges.union(
        reverse_edges.select("item_id", "query_id", "born")
    ).toDF("circle", "row_no", "born")
    neighbourhoods = members.groupBy("circle").agg(
        collect_set("row_no").alias("members"), F.max("born").alias("born")
    )
    return neighbourhoods.filter(col("born") == last_pass).select(
        "circle", explode("members").alias("row_no")
    )


def _build_minhash_blocks(
    vectors: DataFrame,
    label_sizes: dict[str, int],
    pass_no: int,
    block_rows: int,
    seed: int,
) -> DataFrame:
    """Split each label into blocks of at least ``block_rows`` consecutive rows, or one block if it has fewer.

    Rows are sorted by a weighted MinHash signature: each term's random hash is divided by its squared
    weight, and the terms with the smallest results form the sort key.
    """
    signature = F.slice(
        sort_array(
            _weighted_term_hashes(pass_no, seed, lambda weight: weight * weight)
        ),
        1,
        3,
    )["term"]
    signatures = materialize(
        vectors.select("row_no", "label", signature.alias("signature"))
    )
    numbered = number_rows(
        signatures,
        "label",
        ["signature", draw(seed, f"tie {pass_no}", "row_no")],
        "number",
    )
    full_blocks = (
        when(col("label") == label, size // block_rows)
        for label, size in label_sizes.items()
    )
    block = least(ceil(col("number") / block_rows), coalesce(*full_blocks, lit(0)))
    return numbered.select(xxhash64("label", block).alias("circle"), "row_no")


def _weighted_term_hashes(
    pass_no: int, seed: int, rate_fn: Callable[[Column], Column]
) -> Column:
    """Pair each ``term`` of a row with a hash (``time``) that is exponentially distributed with rate ``rate_fn(weight)``."""

    def hash_term(term: Column, weight: Column) -> Column:
        hash_value = try_divide(
            -log1p(-to_unit_interval(draw(seed, f"race {pass_no}", term))),
            rate_fn(weight),
        )
        return struct(
            coalesce(hash_value, lit(np.inf)).alias("time"), term.alias("term")
        )

    return zip_with("term_indexes", "weights", hash_term)


def _compare_wide_blocks(
    vectors: DataFrame, label_sizes: dict[str, int], pass_no: int, width: int, seed: int
) -> DataFrame:
    """Group the given labels' rows into wide blocks by weighted MinHash and find each row's top matches in its block."""
    keys = ["label", "winner"]
    term_hashes = _weighted_term_hashes(
        pass_no, seed, lambda weight: F.pow(weight, _WIDE_POWER)
    )
    hashed = materialize(
        vectors.filter(col("label").isin(list(label_sizes))).withColumn(
            "winner", array_min(term_hashes)["term"]
        )
    )
    # MinHash buckets occupy consecutive position ranges, so a large bucket spans several blocks.
    label_window = Window.partitionBy("label")
    range_columns = {
        "start": F.sum("count").over(label_window.orderBy("winner")) - col("count"),
        "size": F.sum("count").over(label_window),
    }
    buckets = broadcast_if_small(
        hashed.groupBy(keys).count().withColumns(range_columns), _FEW_WINNERS
    )
    position = col("start") + pmod(
        draw(seed, f"place {pass_no}", "term_indexes", "weights"), col("count")
    )
    block = floor(
        position
        * greatest(ceil(col("size") / _WIDE_ROWS), lit(_WIDE_BLOCKS))
        / col("size")
    )
    assigned = lookup_join(hashed, buckets, keys, "inner").select(
        *vectors.columns, block.alias("block")
    )
    num_partitions = max(
        sum(label_sizes.values()) // _WIDE_ROWS + 1,
        shuffle_partitions(vectors.sparkSession),
    )
    blocks = assigned.repartition(num_partitions, "label", "block").groupBy(
        "label", "block"
    )
    return blocks.applyInArrow(lambda table: _compare_block(width, table), MATCH_SCHEMA)


def _compare_block(width: int, block: pa.Table) -> pa.Table:
    return nearest_in_tile(
        width,
        *(block.rename_columns({"row_no": name}) for name in ("query_id", "item_id")),
    )


def _compare_neighbourhoods(
    neighbourhoods: DataFrame, vectors: DataFrame, width: int, max_members: int
) -> DataFrame:
    """Find each member's top matches in its neighbourhoods, shuffling a vector once per batch that needs it."""
    num_batches = max(
        max_members // _MAX_BATCH_MEMBERS + 1, shuffle_partitions(vectors.sparkSession)
    )
    memberships = neighbourhoods.groupBy(
        pmod(xxhash64("circle"), lit(num_batches)).alias("lot"), "row_no"
    )
    member_vectors = lookup_join(
        memberships.agg(collect_set("circle").alias("circles")),
        vectors.drop("label"),
        "row_no",
        "inner",
    )
    # These partitions are compute-heavy for their size, so adaptive query execution must not coalesce them.
    return (
        member_vectors.repartition(num_batches, "lot")
        .groupBy("lot")
        .applyInArrow(lambda batch: _compare_batch(width, batch), MATCH_SCHEMA)
    )


def _compare_batch(width: int, batch: pa.Table) -> pa.Table:
    (term_rows, terms), (_, weights) = flatten_lists(
        batch["term_indexes"]
    ), flatten_lists(batch["weights"])
    ids, lengths, (member_rows, neighbourhood_ids) = (
        batch["row_no"].to_numpy(),
        np.bincount(term_rows),
        flatten_lists(batch["circles"]),
    )
    offsets = lengths.cumsum() - lengths
    order = np.lexsort((ids[member_rows], neighbourhood_ids))
    matches = [(ids[:0], ids[:0], weights[:0])]
    for start, end in pairwise(
        [*np.unique(neighbourhood_ids[order], return_index=True)[1], len(order)]
    ):
        members = member_rows[order[start:end]]
        if len(members) > 1:
            entries = concat_ranges(offsets[members], lengths[members])
            unique_terms, columns = np.unique(terms[entries], return_inverse=True)
            dense = np.zeros((len(members), len(unique_terms)))
            dense[np.repeat(np.arange(len(members)), lengths[members]), columns] = (
                weights[entries]
            )
            scores = 2 * (dense @ dense.T) - 2
            np.fill_diagonal(scores, -np.inf)
            top_idx = np.argsort(-scores, axis=1, kind="stable")[
                :, : min(width, len(members) - 1)
            ]
            query_idx = np.indices(top_idx.shape)[0].ravel()
            matches.append(
                (
                    ids[members[query_idx]],
                    ids[members[top_idx.ravel()]],
                    scores[query_idx, top_idx.ravel()],
                )
            )
    return build_match_table(*top_k_pairs(*map(np.concatenate, zip(*matches)), width))


def _update_neighbour_graph(
    graph: DataFrame | None, new_matches: DataFrame, width: int
) -> DataFrame:
    """Merge in new matches, deduplicate pairs and keep each row's best. ``born`` is the pass that first found a pair."""
    pairs = (
        new_matches
        if graph is None
        else new_matches.unionByName(graph.drop("position"))
    ).groupBy("query_id", "item_id")
    merged = pairs.agg(
        F.max("score").alias("score"),
        F.max("rounded").alias("rounded"),
        F.min("born").alias("born"),
    )
    return materialize(best_matches(merged, width))


def _sum_neighbour_distances(matches: DataFrame, sample: DataFrame) -> dict[str, float]:
    """Sum the sampled rows' neighbour distances per label, using decimals so the sum is exact in any row order."""
    total = -F.sum(col("rounded").cast("decimal(8, 6)")).cast("double")
    return dict(matches.join(sample, "query_id").groupBy("label").agg(total).collect())
