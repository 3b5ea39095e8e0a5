"""Read the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from issuemill.sources import folders
from issuemill.sources.schemas import ENTITY_TABLES, SCHEMAS


class TableSource(Protocol):
    """Interface for reading tables by name."""

    def has(self, table: str) -> bool: ...

    def read(self, table: str) -> DataFrame: ...


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing columns with nulls."""
    input_columns = set(df.columns)
    casts = (
        f"CAST({column.name if column.name in input_columns else 'NULL'} AS {column.dataType.simpleString()}) {column.name}"
        for column in SCHEMAS[table].struct
    )
    return df.selectExpr(*casts)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which Catalyst can prune from joins and unions."""
    return conform_to_schema(spark.range(0).select(), table).limit(0)


def require_columns(columns: list[str], table: str) -> None:
    """Raise ValueError if any of the table's non-optional columns are missing."""
    missing = [
        name
        for name in SCHEMAS[table].struct.names
        if name not in (*columns, *SCHEMAS[table].optional)
    ]
    if missing:
        raise ValueError(f"Table {table} lacks the column(s) {', '.join(missing)}")


@dataclass(frozen=True)
class Tables:
    """A table source backed by a folder with one ``NAME.parquet`` file or subfolder per table.

    The Parquet reader fills missing columns with nulls. With ``strict``, they raise an error instead,
    at the cost of opening one file per table.
    """

    spark: SparkSession
    folder: str
    strict: bool = False

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return folders.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        if self.strict:
            require_columns(self.spark.read.parquet(self.path(table)).columns, table)
        return self.spark.read.schema(SCHEMAS[table].ddl).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest file first, including files that arrive later."""
        reader = self.spark.readStream.schema(SCHEMAS[table].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")


@dataclass(frozen=True)
class DatabaseTables:
    """A table source that reads the live service's entity tables over JDBC, range-partitioned by ``id``.

    ``relations`` maps a library table name to a database table, view or subquery when the two
    differ.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def has(self, table: str) -> bool:
        return table in ENTITY_TABLES

    def read(self, table: str) -> DataFrame:
        relation = self.relations.get(table, table)
        properties = dict(self.properties)
        bounds_query = (
            f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {relation}) bounds"
        )
        min_id, max_id = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = self.spark.read.jdbc(
            self.url,
            relation,
            "id",
            min_id or 0,
            (max_id or 0) + 1,
            self.connections,
            properties=properties,
        )
        require_columns(df.columns, table)
        return conform_to_schema(df, table)
