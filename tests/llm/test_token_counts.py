"""Tests for token counts, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from issuemill.llm import queries
from issuemill.llm.token_counts import count_tokens
from issuemill.llm.tokenizer_files import TokenizerFile
from tests.builders import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    tokenizer_path,
    with_conflicting_columns,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_token_counts(rows, name=BYTE_LEVEL_TOKENIZER):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, len(text.encode()), len(encoding))
        for (doc_id, _), text, encoding in zip(rows, texts, encodings)
    ]


def counted(spark, rows, name=BYTE_LEVEL_TOKENIZER, **options):
    docs = with_conflicting_columns(documents(spark, rows))
    return collect_tuples(
        count_tokens(docs, TokenizerFile.load(tokenizer_path(name)), **options), "*"
    )


def test_sample_token_counts_match_reference(spark, sample_dir):
    expected = reference_token_counts(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_tuples(queries.token_counts(spark, sample_dir), "*") == [
        (*row, row[2] > 512) for row in expected
    ]


@pytest.mark.parametrize(
    "name, common",
    [(BYTE_LEVEL_TOKENIZER, 0), (BYTE_LEVEL_TOKENIZER, 20), ("word_bpe_49k.json", 20)],
)
def test_edge_case_and_unicode_counts_match_reference_for_any_broadcast_size(
    spark, name, common
):
    characters = [
        chr(code_point) for code_point in (*range(0x3100), *range(0xE000, 0x33000, 23))
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(f"a{char}'s  {char}1" for char in characters)])
    )
    assert counted(
        spark, rows, name, common_pre_tokens=common
    ) == reference_token_counts(rows, name)


def test_sums_counts_for_duplicate_ids(spark):
    rows = [(1, "two words"), (1, "two words"), (None, "one"), (None, None)]
    assert counted(spark, rows) == [(None, 3, 1), (1, 18, 4)]


def test_handles_empty_input(spark):
    assert counted(spark, []) == []
