"""Tests for the column expressions and Arrow batch size limit shared by the operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat

from issuemill.llm import columns
from tests.builders import evaluate, collect_tuples


def test_lowercasing_and_word_delimiters_are_ascii_only(spark):
    texts = ["AB\x0bC", "ÉA\xa0İK \x1c", "", None]
    assert evaluate(spark, columns.ascii_lower(col("text")), texts) == [
        "ab\x0bc",
        "Éa\xa0İk \x1c",
        "",
        None,
    ]
    assert evaluate(spark, columns.word_count(col("text")), texts) == [2, 2, 0, 0]


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    columns.limit_arrow_batches(session)
    texts_df = session.range(0, 200, 1, 1).select(repeat(lit("x"), 100_000))
    assert (
        max(collect_tuples(texts_df.mapInArrow(get_batch_sizes, "size long"), "size"))[
            0
        ]
        < 1.1 * columns.BATCH_BYTES
    )
