"""Validate rows against ordered rules, deduplicate them, and count the rows removed at each stage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from issuemill.operators.reports import build_summary_table

_FAILED_RULE_COLUMN = "_failed_rule"


def validate_and_deduplicate(
    df: DataFrame,
    rules: Mapping[str, Column],
    dedup_key: Column | str,
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``rules`` in order and keep the first valid row per ``dedup_key``, treating null as a key value.

    The result holds ``columns`` for the retained rows and counts for all others, so that
    ``get_valid_rows`` and ``compute_funnel`` both derive from one pass and one shuffle. Validation
    runs first, so an invalid row never displaces a later valid duplicate.
    """
    first_failed_rule = coalesce(
        *(when(~condition, name) for name, condition in rules.items())
    )
    is_valid = col(_FAILED_RULE_COLUMN).isNull()
    first_valid_row = min_by(when(is_valid, struct(*columns)), struct(*order_by))
    return (
        df.withColumn(_FAILED_RULE_COLUMN, first_failed_rule)
        .groupBy(
            _FAILED_RULE_COLUMN, when(is_valid, struct(dedup_key)).alias("_identity")
        )
        .agg(first_valid_row.alias("_row"), count("*").alias("_rows"))
        .drop("_identity")
    )


def get_valid_rows(screened: DataFrame) -> DataFrame:
    """Return the rows retained by ``validate_and_deduplicate``."""
    return screened.filter(col("_row").isNotNull()).select("_row.*")


def compute_funnel(
    screened: DataFrame, rule_names: Sequence[str], dedup_stage: str
) -> DataFrame:
    """Count rows removed and remaining per ``validate_and_deduplicate`` stage: input, each rule, deduplication."""

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("_rows"))))

    failed_rule = col(_FAILED_RULE_COLUMN)
    removed_by_stage = {
        "input": lit(0).cast("bigint"),
        **{rule: count_rows_where(failed_rule == rule) for rule in rule_names},
        dedup_stage: count_rows_where(failed_rule.isNull())
        - count_if(failed_rule.isNull()),
    }
    row_specs = []
    remaining = count_rows_where(lit(True))
    for stage_no, (stage, removed) in enumerate(removed_by_stage.items()):
        remaining = remaining - removed
        row_specs.append(
            {
                "stage_no": stage_no,
                "stage": stage,
                "rows_removed": removed,
                "rows_left": remaining,
            }
        )
    return build_summary_table(screened, row_specs)
