"""Histogram binning for sparse features, to reduce the split candidates that trees evaluate for rare terms.

MLlib splits a feature at quantiles computed over all rows. When most rows are zero, all 31 splits
fall on the 31 smallest values, and every tree node fills and shuffles 32 bins per term. This module
computes quantiles over non-zero values only, with each bin holding about the same fraction of all
rows. A rare term then has two bins, absent and present, while a dense column keeps all 32.

A learner that splits at the midpoints between observed values needs no explicit split points.
Training values are therefore rounded to their feature's nearest bin level, and the resulting
trees can be applied unchanged to unbinned features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
)

from issuemill.functions.vectors import sparse_vector

BINS = 32


def with_binned_features(
    examples_df: DataFrame, key_columns: Sequence[str], num_rows: int, num_features: int
) -> DataFrame:
    """Return each example's ``key_columns``, which must identify it uniquely, and its binned ``features``.

    Each feature's values are sorted in a single task, so ``num_rows`` must be bounded. A non-zero value
    can only round to zero if its feature has both signs. The input is scanned twice.
    """
    entries_df = stored_entries(examples_df, key_columns)
    rows_per_bin = max(-(-num_rows // (BINS - 1)), 1)
    quantiles = F.filter(
        sort_array(collect_list("value")),
        lambda _, position: position % rows_per_bin == 0,
    )
    nonzero_by_feature = entries_df.filter(col("value") != 0).groupBy("index")
    levels_df = nonzero_by_feature.agg(
        array_union(quantiles, lit([0.0])).alias("levels")
    )

    # Ties round down, since a value equal to a split threshold goes to the left child.
    # The broadcast levels table has at most ``num_features`` rows.
    level_distances = transform(
        "levels",
        lambda level: struct(F.abs(level - col("value")), level.alias("level")),
    )
    entry = when(
        col("value") != 0,
        struct("index", array_min(level_distances)["level"].alias("level")),
    )
    binned_df = entries_df.join(broadcast(levels_df), "index", "left").select(
        *key_columns, entry.alias("entry")
    )
    grouped_df = binned_df.groupBy(*key_columns).agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    features = sparse_vector(num_features, col("entries.index"), col("entries.level"))
    return grouped_df.select(*key_columns, features.alias("features"))


def stored_entries(examples_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Explode sparse or dense vectors into stored ``index`` and ``value`` rows; an empty vector yields a null entry."""
    vector_struct = unwrap_udt("features")
    indexes = coalesce(
        vector_struct["indices"],
        transform(vector_struct["values"], lambda _, position: position),
    )
    return examples_df.select(
        *key_columns,
        inline_outer(
            arrays_zip(indexes.alias("index"), vector_struct["values"].alias("value"))
        ),
    )
