"""Count the rows in stored tables that violate database-style integrity constraints."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit

from issuemill.domain import ENROLLMENT_STATUSES, ISSUE_STATES, TIERS
from issuemill.operators.keyed import lookup_join
from issuemill.sources.schemas import FOREIGN_KEYS, SCHEMAS

# Maximum length in code points by column name, applied to every table.
MAX_LENGTHS = {
    "language": 50,
    "primary_language": 50,
    "github_username": 100,
    "owner": 100,
    "name": 100,
    "reason": 100,
    "full_name": 200,
    "email": 255,
    "title": 500,
    "avatar_url": 500,
    "github_url": 500,
    "pr_url": 500,
}

ALLOWED_VALUES = {
    "skill_level": TIERS,
    "difficulty": TIERS,
    "state": ISSUE_STATES,
    "status": ENROLLMENT_STATUSES,
}

# Unique keys per table, as SQL expressions. Rows with a null in a key are exempt from that constraint.
UNIQUE_KEYS = {
    "app_users": (("github_username",), ("github_id",)),
    "repos": (("github_repo_id",),),
    "issues": (("github_issue_id",),),
    "enrollments": (("if(status = 'enrolled', user_id, null)",),),
    "user_badges": (("user_id", "badge"),),
}


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of violating rows per table and rule, counting each row at most once per rule."""
    counts = []
    for table_name, df in tables.items():
        results = [_count_row_violations(table_name, df)]
        if table_name in UNIQUE_KEYS:
            results.append(_count_duplicate_rows(df, UNIQUE_KEYS[table_name]))
        if table_name in FOREIGN_KEYS:
            parents = {
                column: tables[parent]
                for column, parent in FOREIGN_KEYS[table_name].items()
            }
            results.append(_count_orphaned_rows(df, parents))
        counts += [
            result.select(lit(table_name).alias("table_name"), "rule", "violations")
            for result in results
        ]
    return (
        reduce(DataFrame.union, counts)
        .groupBy("table_name", "rule")
        .agg(F.sum("violations").alias("violations"))
    )


def _count_row_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Count violations of row-level constraints, with zero placeholders for the unique and foreign key rules."""
    columns = df.columns
    violation_conditions = {
        "not_null": _any(
            col(column).isNull() for column in SCHEMAS[table_name].required
        ),
        "length": _any(
            length(column) > max_length
            for column, max_length in MAX_LENGTHS.items()
            if column in columns
        ),
        "enum": _any(
            ~col(column).isin(*values)
            for column, values in ALLOWED_VALUES.items()
            if column in columns
        ),
        "unique": lit(False),
        "foreign_key": lit(False),
    }
    counts = df.agg(
        *(
            count_if(condition).alias(rule)
            for rule, condition in violation_conditions.items()
        )
    )
    return counts.unpivot([], list(violation_conditions), "rule", "violations")


def _count_duplicate_rows(
    df: DataFrame, unique_keys: tuple[tuple[str, ...], ...]
) -> DataFrame:
    """Return partial counts that sum to the number of rows sharing any unique key with a lower-id row."""
    duplicate_ids = []
    for key in unique_keys:
        key_columns = [f"key_{index}" for index in range(len(key))]
        keyed_df = df.selectExpr("id", *key).toDF("id", *key_columns).dropna()
        duplicate_keys = keyed_df.groupBy(*key_columns).agg(
            F.min("id").alias("first_id"), (count("*") - 1).alias("violations")
        )
        duplicate_keys = duplicate_keys.filter(col("violations") > 0)
        if len(unique_keys) == 1:
            return duplicate_keys.withColumn("rule", lit("unique"))
        duplicate_ids.append(
            lookup_join(keyed_df, duplicate_keys, key_columns, "inner")
            .filter(col("id") > col("first_id"))
            .select("id")
        )
    return (
        reduce(DataFrame.union, duplicate_ids)
        .distinct()
        .withColumns({"rule": lit("unique"), "violations": lit(1)})
    )


def _count_orphaned_rows(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return one violation for each row with a foreign key that references a missing parent row."""
    for column, parent in parents.items():
        parent_ids = parent.select(
            col("id").alias(column), lit(True).alias(f"has_{column}")
        ).distinct()
        df = lookup_join(df, parent_ids, column)
    is_orphan = _any(
        col(column).isNotNull() & col(f"has_{column}").isNull() for column in parents
    )
    return df.filter(is_orphan).withColumns(
        {"rule": lit("foreign_key"), "violations": lit(1)}
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
