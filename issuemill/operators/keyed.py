"""Joins and per-key row selection that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    min_by,
    octet_length,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from issuemill.sources.scratch import materialize_with_metrics

Keys = str | Sequence[str]

# Up to this many rows per key, Spark applies a rank filter before the shuffle as well as after it.
MAX_TOP_ROWS = 1000

_MAX_BROADCAST_TEXT_BYTES = 64 << 20
_MAX_PUSHDOWN_KEYS = 1000


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits the
    skewed partition across several tasks. It can only split a join that reads two shuffles
    directly, which is not the case when the table was just aggregated by the same key. Adding the
    key's hash to the join keys forces a dedicated shuffle on each side.
    """
    keys, dtypes = to_key_list(keys), dict(df.dtypes)
    # Equal numbers of different widths hash differently, so cast the keys to the left side's types before hashing.
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys))
    df, lookup_df = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return df.join(lookup_df, ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its row count and string size are within the limits.

    Intended for a ``lookup_join`` on a low-cardinality key, where the other side must not be
    shuffled because it would end up in only a few partitions.
    """
    string_sizes = (
        zeroifnull(F.sum(octet_length(name)))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    df, metrics = materialize_with_metrics(
        df, total=count("*"), text_bytes=sum(string_sizes, lit(0))
    )
    is_small = (
        metrics["total"] <= max_rows
        and metrics["text_bytes"] <= _MAX_BROADCAST_TEXT_BYTES
    )
    return broadcast(df) if is_small else df


def prefilter_by_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` before a join with ``batch_df``, keeping at least every row with a matching key.

    If the batch has few distinct keys, they become a predicate that is pushed down to the scan. A small
    batch then reads only the parts of a large, sorted table that contain its keys.
    """
    key_values = (
        batch_df.select(key)
        .dropna()
        .distinct()
        .limit(_MAX_PUSHDOWN_KEYS + 1)
        .toArrow()[key]
        .to_pylist()
    )
    return (
        df.filter(col(key).isin(key_values))
        if len(key_values) <= _MAX_PUSHDOWN_KEYS
        else df
    )


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row that sorts first for each key; null keys form one group. Each task shuffles one row per key."""
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*df.columns), struct(*order_by)).alias("_row"))
        .select("_row.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row that sorts last for each key; see ``first_per_key``."""
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*df.columns), struct(*order_by)).alias("_row"))
        .select("_row.*")
    )


def top_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based ``position``.

    Each task keeps at most ``limit`` rows per key before the shuffle (WindowGroupLimit), so no
    single task receives all the rows of a hot key.
    """
    if limit > MAX_TOP_ROWS:
        raise ValueError(
            f"At most {MAX_TOP_ROWS} rows per key can be picked; number the rows to get more"
        )
    position = row_number().over(
        Window.partitionBy(*to_key_list(keys)).orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(col("position") <= limit)


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int, rows_per_partition: int = 20_000
) -> DataFrame:
    """Repartition a DataFrame of ``row_count`` rows by a unique key and sort each partition by that key.

    MLlib's seeded sampling depends on partitioning. These partitions depend only on the data, so a fit
    is reproducible regardless of the input partitioning or cluster size.
    """
    return df.repartition(
        row_count // rows_per_partition + 1, *keys
    ).sortWithinPartitions(*keys)
