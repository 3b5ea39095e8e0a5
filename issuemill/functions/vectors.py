"""Dense vector arithmetic on array columns, and conversion to MLlib sparse vectors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    sqrt,
    struct,
    to_json,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

EMBEDDING_SIZE = 32

# Type tag for sparse vectors in MLlib's VectorUDT.
_SPARSE_VECTOR_TYPE = 0


def is_usable(embedding: Column | str) -> Column:
    """Check whether an embedding has exactly ``EMBEDDING_SIZE`` finite values that are not all zero."""
    min_value = array_min(embedding)
    max_value = array_max(embedding)
    infinity = float("inf")
    has_expected_size = array_size(embedding) == EMBEDDING_SIZE
    # array_contains returns null if there is no match and an element is null. Spark orders NaN above infinity.
    is_finite = ~array_contains(embedding, lit(-infinity).cast("float")) & (
        max_value < infinity
    )
    return coalesce(
        has_expected_size & is_finite & ((min_value != 0) | (max_value != 0)),
        lit(False),
    )


def dot(left: Column | str, right: Column | str) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def l2_normalize(vector: Column | str) -> Column:
    """Scale a non-zero vector to unit length in double precision."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, value: acc + value.cast("double") * value,
        lambda squared_norm: transform(
            vector, lambda value: value / sqrt(squared_norm)
        ),
    )


def aggregate_elementwise(
    agg_func: Callable[[Column], Column], vector_col: str
) -> Column:
    """Apply an aggregate such as ``F.avg`` element-wise across embeddings, with map-side combining."""
    return array(*(agg_func(col(vector_col)[index]) for index in range(EMBEDDING_SIZE)))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values.

    MLlib has no column function for this, but Spark can parse VectorUDT from JSON, which keeps the rows in the JVM.
    """
    vector_struct = struct(
        lit(_SPARSE_VECTOR_TYPE).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
