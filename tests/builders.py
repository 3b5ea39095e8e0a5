"""Builders for small test tables and webhook deliveries."""

from __future__ import annotations

import hashlib
import hmac
import json
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issuemill.plans.context import SAMPLE_POLICY
from issuemill.sources.schemas import SCHEMAS

Record = dict[str, Any]

START = datetime(2025, 10, 1, tzinfo=timezone.utc)


def at(days: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, seconds=seconds)


def arrow_table(table: str, rows: Sequence[Record]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table].struct))


def make_table_df(spark: SparkSession, table: str, rows: Sequence[Record]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def write_table(path: Path, table: str, rows: Sequence[Record]) -> None:
    pq.write_table(arrow_table(table, rows), path)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def collect_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns)
    selected_df = selected_df.toDF(
        *(f"c{index}" for index in range(len(selected_df.columns)))
    )
    return list(
        zip(
            *(
                column.to_pylist()
                for column in selected_df.orderBy(selected_df.columns).toArrow().columns
            )
        )
    )


def evaluate(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression over the ``text`` column and return the results in input order."""
    indexed_df = make_df(spark, "number int, text string", list(enumerate(texts)))
    return [value for _, value in collect_tuples(indexed_df, "number", expression)]


def sign(body: str, secret: str = SAMPLE_POLICY.secret) -> str:
    return (
        "sha256=" + hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()
    )


def make_delivery(
    seq: int, event: str, payload: Record | str, **overrides: Any
) -> Record:
    """Build a webhook delivery with a valid signature."""
    body = payload if isinstance(payload, str) else json.dumps(payload)
    envelope = {
        "seq": seq,
        "delivery_id": f"d{seq}",
        "received_at": at(seconds=seq),
        "event": event,
    }
    return {**envelope, "signature": sign(body), "body": body, **overrides}


def issue_payload(
    issue_id: int, repo_id: int, action: str = "opened", **issue: Any
) -> Record:
    repo = {
        "id": repo_id,
        "name": f"r{repo_id}",
        "full_name": f"o/r{repo_id}",
        "owner": {"login": "o"},
    }
    url = f"https://code.example/o/r{repo_id}/issues/{issue_id}"
    return {
        "action": action,
        "repository": repo,
        "issue": {
            "id": issue_id,
            "title": f"Issue {issue_id}",
            "state": "open",
            "html_url": url,
            **issue,
        },
    }


def merge_payload(login: str | None, **pull_request: Any) -> Record:
    return {
        "action": "closed",
        "pull_request": {"merged": True, "user": {"login": login}, **pull_request},
    }
