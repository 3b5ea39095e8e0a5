"""Parse JSON that may be truncated, have missing keys or contain values of the wrong type.

Each string is parsed once into a variant, and fields are extracted by paths such as
``issue.user.login``. Malformed input yields null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def with_parsed_json(df: DataFrame, json_col: Column | str) -> DataFrame:
    """Add a ``document`` column with the parsed JSON, or null unless the entire string is valid JSON.

    Duplicate keys resolve to their last value. Spark's parser needs a session setting for this,
    which is applied here so that it also holds for externally created sessions.

    Spark's parser ignores content after the first value. To detect trailing content, the string is
    wrapped in an array ending with its checksum, which the parser only reaches if there is none.

    The result passes through a single-element ``explode`` as an optimization barrier. Otherwise
    Catalyst would duplicate the parse expression in every pushed-down predicate.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64(json_col)
    wrapped = try_parse_json(
        concat(lit("["), json_col, lit(","), checksum.cast("string"), lit("]"))
    )

    def unwrap(array: Column) -> Column:
        return when(
            try_variant_get(array, "$[1]", "bigint") == checksum,
            try_variant_get(array, "$[0]", "variant"),
        )

    return df.withColumn("document", explode(transform(F.array(wrapped), unwrap)))


def may_contain(json_col: str, word: str) -> Column:
    """Prefilter raw JSON for a plain or escaped word, with no false negatives. Much cheaper than parsing."""
    return col(json_col).contains(word) | col(json_col).contains("\\u00")


def is_object(json_col: str, document: Column) -> Column:
    """Check whether ``document``, parsed from ``json_col``, is a JSON object."""
    return document.isNotNull() & col(json_col).rlike(r"^\s*\{")


def has_key(document: Column, path: str) -> Column:
    """Check whether the path exists, even if its value is JSON null."""
    return _get_at_path(document, path, "variant").isNotNull()


def text_at(document: Column, path: str) -> Column:
    """Return the scalar at ``path`` as a string, or null if it is missing, JSON null, an object or an array."""
    is_nested = (
        _get_at_path(document, path, "array<variant>").isNotNull()
        | _get_at_path(document, path, "struct<>").isNotNull()
    )
    return when(~is_nested, _get_at_path(document, path, "string"))


def integer_at(document: Column, path: str, quoted: bool = False) -> Column:
    """Return the integer at ``path``, or null. If ``quoted`` is set, also accept integer strings."""
    value_type = schema_of_variant(_get_at_path(document, path, "variant"))
    is_integer = value_type == "BIGINT"
    if quoted:
        is_integer |= (value_type == "STRING") & _get_at_path(
            document, path, "string"
        ).rlike(r"^[+-]?\d+\z")
    return when(is_integer, _get_at_path(document, path, "bigint"))


def is_true_at(document: Column, path: str) -> Column:
    """Check whether the value at ``path`` is the JSON literal ``true``."""
    return to_json(_get_at_path(document, path, "variant")).eqNullSafe("true")


def array_at(document: Column, path: str = "") -> Column:
    """Return the array at ``path`` (the document root by default), or null if the value is not an array."""
    return _get_at_path(document, path, "array<variant>")


def _get_at_path(document: Column, path: str, sql_type: str) -> Column:
    return try_variant_get(document, f"$.{path}" if path else "$", sql_type)
