"""Deterministic sampling, shuffling and train/test splits that depend only on the seed and the row keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from issuemill.domain import DEFAULT_SEED
from issuemill.functions.hashing import draw, to_unit_interval
from issuemill.operators.keyed import MAX_TOP_ROWS, broadcast_if_small
from issuemill.operators.running import number_rows_by_random_key
from issuemill.sources.scratch import materialize

TEST_FRACTION = 0.2

_MAX_BROADCAST_KEYS = 1_000_000


def sample_rows(
    df: DataFrame, size: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, without replacement and in random order.

    Selects the rows with the lowest seeded hashes. For a large sample, every task would send ``size``
    rows to the final top-k merge, so the input is counted first and rows with a hash above a
    threshold are filtered out early. The probability that this leaves too few rows is below 1e-80.
    """
    random_key = draw(seed, "sample", key)
    if size > MAX_TOP_ROWS:
        df = df.filter(
            to_unit_interval(random_key) < (2 * size + 200) / max(df.count(), 1)
        )
    return df.orderBy(random_key, key).limit(size)


def sample_distinct(
    df: DataFrame, size: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like ``sample_rows``, but deduplicated. Rows that share a key must be exact duplicates.

    The keys are sampled first, so the other columns are shuffled only for the sampled rows.
    """
    sampled_keys = sample_rows(materialize(df.select(key).distinct()), size, key, seed)
    sampled = df.join(
        broadcast_if_small(sampled_keys, _MAX_BROADCAST_KEYS), key, "left_semi"
    ).distinct()
    return materialize(sampled).orderBy(draw(seed, "sample", key), key)


def shuffle_rows(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return all rows in random order, range-partitioned so that output files preserve that order."""
    return df.orderBy(draw(seed, "shuffle", key), key)


def with_shuffle_positions(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's 1-based ``position`` in the order produced by ``shuffle_rows``."""
    return number_rows_by_random_key(
        df, [], draw(seed, "shuffle", key), [key], "position"
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' for exactly ``test_fraction`` of each class and 'train' for the rest.

    ``label_test_rows`` is the test set size for the row's class, rounded to whole rows. Labels must
    be non-null and come from a small, fixed set of classes.
    """
    test_counts = df.groupBy(label_col).agg(
        F.round(count("*") * test_fraction).cast("bigint").alias("label_test_rows")
    )
    numbered = number_rows_by_random_key(
        df, label_col, draw(seed, "split", key), [key], "_number"
    )
    split = when(col("_number") <= col("label_test_rows"), "test").otherwise("train")
    # Safe to broadcast: one row per class.
    return numbered.join(broadcast(test_counts), label_col).select(
        *df.columns, split.alias("split"), "label_test_rows"
    )
