"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source upsampled to 1.4 times its size contributes every document once, plus a second copy with
probability 0.4. Independent sampling would miss the target due to variance. The cube method instead
runs a random walk that moves the inclusion probabilities towards 0 or 1 while preserving the expected
word and document counts (the flight phase). The walk could continue until two documents are undecided,
but it stops at 12 and evaluates all their roundings (the landing phase) so that small sources also
meet their targets.

The flight phase runs on hash buckets (``lot``) of bounded size, regardless of source size. Each
source's undecided documents are rebucketed until they fit in a single bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from issuemill.llm.columns import named, word_count
from issuemill.operators.keyed import broadcast_if_small
from issuemill.operators.running import number_rows
from issuemill.sources.scratch import materialize, materialize_with_metrics

# Adds a ``weight`` column to a DataFrame of sources keyed by ``name``. Weights are summed to 18 decimal places.
WeightFunction = Callable[[DataFrame], DataFrame]

_NUM_CONSTRAINTS = 2
# Minimum units per group, and minimum total group size as a multiple of the largest unit, so the rest can offset it.
_TEAM, _COUNTERWEIGHT = 32, 8
_ROUNDING_TOLERANCE = 1e-9
_MAX_LANDING_UNITS = 12
# Roundings with a relative size error below this tolerance are ranked by their unit count error.
_SIZE_TOLERANCE = 1e-3


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``cycle`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [], [col("name").isNull(), "name"], "place")
        weight = get(
            lit([float(weight) for weight in cycle]),
            ((col("place") - 1) % len(cycle)).cast("int"),
        )
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 42,
    lot_size: int = 4096,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    A ``share`` of the total size is allocated to the sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. ``size`` defaults
    to the word count of the text. Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    and ``copies``. The plan is deterministic for a given input and seed on any cluster.

    Null text has size 0, and a null source is treated as its own source. Rows with the same ``doc_id``
    and ``source`` count as one document, with their sizes summed. Other columns are ignored, and empty
    input produces an empty plan.
    """
    if lot_size < 2 * _NUM_CONSTRAINTS:
        raise ValueError(f"A lot must hold at least {2 * _NUM_CONSTRAINTS} documents")
    size = (
        word_count(col("text")) if size is None else coalesce(size.cast("long"), lit(0))
    )
    units = materialize(docs.groupBy("doc_id", "source").agg(F.sum(size).alias("size")))
    sources = broadcast_if_small(
        compute_source_targets(units, weights, share, max_epochs)
    )
    epochs = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_epochs))
    )
    undecided = units.join(sources, col("source").eqNullSafe(col("name"))).select(
        *units.columns, "source_size", "target", "rivals", epochs.alias("copies")
    )

    decided = []
    max_undecided = sources.agg(F.max("rivals")).first()[0] or 0
    while max_undecided > lot_size:
        flight_result = materialize(
            _run_flight_by_bucket(undecided, lot_size, seed, level=len(decided))
        )
        is_integer = col("copies") == floor("copies")
        decided.append(flight_result.filter(is_integer))
        undecided = flight_result.filter(~is_integer)
        max_undecided = _NUM_CONSTRAINTS * -(-max_undecided // lot_size)
    plan = reduce(
        DataFrame.unionByName,
        decided,
        _run_flight_by_bucket(undecided, lot_size, seed, level=len(decided)),
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", col("copies").cast("int")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row, unchanged, according to its document's ``copies`` in the plan."""
    join_key = struct("doc_id", "source").alias("key")
    keyed_docs = docs.select(join_key, struct(*map(named, docs.columns)).alias("row"))
    sampled = keyed_docs.join(
        plan.filter(col("copies") > 0).select(join_key, "copies"), "key"
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def compute_source_targets(
    units: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_epochs: float = 3.0,
) -> DataFrame:
    """Aggregate ``size`` by source and return ``name``, ``source_size``, ``target`` and row count (``rivals``).

    A target is the source's weight times a common scale factor, limited to the source's cap. Each
    iteration raises the scale to redistribute the excess from capped sources, until no new source is capped.
    This is Newton's method, so it converges in a few iterations, and no task ever holds all sources.
    """
    source_stats = units.groupBy(col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), count("*").alias("rivals")
    )
    # Decimal sums are order-independent, which keeps the plan deterministic.
    size = col("source_size")
    weight = col("weight").cast("decimal(38, 18)")
    sources, totals = materialize_with_metrics(
        weights(materialize(source_stats)), size=F.sum(size), weight=F.sum(weight)
    )
    cap = size * float(max_epochs)
    total_target = share * (totals["size"] or 0)

    scale, capped_size, capped_weight = 0.0, 0, 0
    while uncapped_weight := (totals["weight"] or 0) - capped_weight:
        scale = max(
            scale, (total_target - max_epochs * capped_size) / float(uncapped_weight)
        )
        capped = sources.filter(scale * col("weight") > cap)
        prev_capped_weight = capped_weight
        capped_size, capped_weight = capped.agg(
            zeroifnull(F.sum(size)), zeroifnull(F.sum(weight))
        ).first()
        if capped_weight == prev_capped_weight:
            break
    return sources.select(
        "name",
        "source_size",
        least(cap, scale * col("weight")).alias("target"),
        "rivals",
    )


def _run_flight_by_bucket(
    units: DataFrame, lot_size: int, seed: int, level: int
) -> DataFrame:
    """Hash each source's units into buckets and run the flight phase on each bucket.

    ``rivals`` is an upper bound on the number of undecided units in a source.
    """
    num_buckets = ceil(col("rivals") / lot_size)
    row_hash = xxhash64(lit(seed), lit(level), "doc_id", "source")
    bucketed = units.withColumns(
        {
            "draw": row_hash,
            "lot": pmod(row_hash, num_buckets),
            "rivals": num_buckets * _NUM_CONSTRAINTS,
        }
    )
    return (
        bucketed.groupBy("source", "lot")
        .applyInArrow(_run_bucket_flight, bucketed.schema)
        .drop("draw", "lot")
    )


def _run_bucket_flight(lot: pa.Table) -> pa.Table:
    lot = lot.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes, (probs, base_copies) = lot["size"].to_numpy().astype(float), np.modf(
        lot["copies"].to_numpy()
    )
    rng = np.random.default_rng(lot["draw"][0].as_py() % 2**64)
    if lot["rivals"][0].as_py() == _NUM_CONSTRAINTS:
        probs = run_landing_phase(
            run_flight_phase(probs, sizes, rng, _MAX_LANDING_UNITS), sizes
        )
    else:
        probs = run_flight_phase(probs, sizes, rng)
    return lot.drop_columns("copies").append_column(
        "copies", pa.array(base_copies + probs)
    )


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = _NUM_CONSTRAINTS,
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``max_undecided`` remain fractional.

    Preserves their sum, their size-weighted sum and the expectation of each. ``sizes`` must be sorted
    in descending order. Undecided units are split into groups that are updated in one vectorised step.
    Each group takes the largest feasible step forwards or backwards, which decides at least one unit.
    """
    probs = _round_near_integers(probs)
    while len(undecided := np.flatnonzero(probs % 1)) > max_undecided:
        max_groups_by_size = sizes[undecided].sum() // max(
            _COUNTERWEIGHT * sizes[undecided[0]], 1
        )
        num_groups = int(max(min(len(undecided) // _TEAM, max_groups_by_size), 1))
        members = undecided[: len(undecided) // num_groups * num_groups].reshape(
            -1, num_groups
        )
        group_probs = probs[members]
        direction = _balanced_direction(group_probs, sizes[members])
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - group_probs, group_probs) / abs(direction)
            ).min(axis=0)
            max_backward = (
                np.where(direction > 0, group_probs, 1 - group_probs) / abs(direction)
            ).min(axis=0)
        step = np.where(
            rng.random(num_groups) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        probs[members] = _round_near_integers(group_probs + step * direction)
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities by exhaustive search, minimising size error and then unit count error."""
    undecided = np.flatnonzero(probs % 1)
    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    errors = roundings - probs[undecided]
    size_errors = abs(errors @ sizes[undecided])
    rounded = probs.copy()
    count_errors = abs(roundings.sum(axis=1) - probs[undecided].sum())
    rounded[undecided] = roundings[
        np.lexsort(
            (
                size_errors,
                count_errors,
                size_errors.clip(_SIZE_TOLERANCE * probs @ sizes),
            )
        )[0]
    ]
    return rounded


def _balanced_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction in the null space of the two constraints for each group (column).

    Projects the largest unit's basis vector onto the null space, so large documents are decided early
    and small ones remain for the landing phase. Probabilities near 0 or 1 change the least.
    """
    weighted_mean = partial(np.average, axis=0, weights=probs * (1 - probs))
    basis = np.zeros_like(sizes)
    centred_sizes = sizes - weighted_mean(sizes)
    basis[0] = 1
    # If all other units have the same size, they cannot offset the largest, so move two of them in opposite directions.
    is_degenerate = sizes[1] == sizes[-1]
    slope = weighted_mean(basis * centred_sizes) / np.where(
        is_degenerate, 1, weighted_mean(centred_sizes**2)
    )
    direction = np.where(
        is_degenerate,
        0,
        probs * (1 - probs) * (basis - weighted_mean(basis) - slope * centred_sizes),
    )
    direction[1, is_degenerate], direction[2, is_degenerate] = 1, -1
    return direction


def _round_near_integers(probs: np.ndarray) -> np.ndarray:
    return np.where(
        abs(probs - probs.round()) < _ROUNDING_TOLERANCE, probs.round(), probs
    )
