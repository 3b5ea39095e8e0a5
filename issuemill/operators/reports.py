"""Summary reports with a fixed set of output rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct


def build_summary_table(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Build one row per spec, where a spec maps column names to literals or aggregates over ``df``.

    All rows are computed in a single pass, and each is emitted even if no input row contributes to it.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))


def compute_null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its total row count and null count."""
    row_specs = (
        {
            "column_name": name,
            "total_rows": count("*"),
            "null_rows": count_if(col(name).isNull()),
        }
        for name in df.columns
    )
    return build_summary_table(df, row_specs)
