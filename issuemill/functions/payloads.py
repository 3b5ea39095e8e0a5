"""Extract fields from archived event payloads, using either the raw JSON or shredded columns.

Shredding stores each field as a separate column in the ``fields`` struct, alongside the raw
payload. Readers can then skip JSON parsing and benefit from Parquet column pruning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from issuemill.functions import documents

# JSON paths of the scalar payload fields that are extracted as strings.
_TEXT_PATHS = {
    "action": "action",
    "sender": "sender.login",
    "issue_id": "issue.id",
    "title": "issue.title",
    "body": "issue.body",
    "author": "issue.user.login",
    "state_reason": "issue.state_reason",
    "opened_at": "issue.created_at",
    "merged": "pull_request.merged",
}

_TEXT_FIELDS = ", ".join(f"{name}: string" for name in _TEXT_PATHS)
PAYLOAD_FIELDS_SCHEMA = (
    f"fields struct<is_object: boolean, comments: bigint, {_TEXT_FIELDS}>"
)


def with_payload_fields(events: DataFrame) -> DataFrame:
    """Add the ``fields`` struct. Malformed payloads are kept, with ``is_object`` false and all other fields null."""
    parsed_df, fields = extract_payload_fields(events.drop("fields"))
    shredded = struct(*(field.alias(name) for name, field in fields.items()))
    return parsed_df.withColumn("fields", shredded).drop("document")


def extract_payload_fields(
    events: DataFrame, action: str | None = None
) -> tuple[DataFrame, Mapping[str, Column]]:
    """Return the events, optionally filtered by ``action``, and a column expression for each payload field."""
    if "fields" in events.columns:
        fields = {
            name: col("fields")[name] for name in events.schema["fields"].dataType.names
        }
    else:
        candidates_df = (
            events
            if action is None
            else events.filter(documents.may_contain("payload", action))
        )
        events, payload = documents.with_parsed_json(candidates_df, "payload"), col(
            "document"
        )
        fields = {
            "is_object": documents.is_object("payload", payload),
            "comments": documents.integer_at(payload, "issue.comments", quoted=True),
            **{
                name: documents.text_at(payload, path)
                for name, path in _TEXT_PATHS.items()
            },
        }
    return (
        events if action is None else events.filter(fields["action"] == action)
    ), fields
