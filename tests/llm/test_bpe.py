"""Tests that BPE encoding matches tiktoken's token IDs and that decoding restores the text."""

from __future__ import annotations

import base64
import hashlib
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from issuemill.llm import bpe, queries, words
from tests.builders import make_df, collect_tuples
from tests.comparison import executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    tokenizer_path,
    with_conflicting_columns,
)

RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
_TEXT_FRAGMENTS = (
    "a",
    "aa",
    "the",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2028",
    "\x1c",
    "é",
    "à",
    "0",
    "-",
    "語",
    "🐞",
)


@cache
def ranks_and_library(name=RANK_FILES[0]):
    with open(tokenizer_path(name), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    reference_encoding = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.MergeRanks.load(tokenizer_path(name)), reference_encoding.encode_ordinary


def assert_encoding_matches_reference(texts, name=RANK_FILES[0], **encoder_options):
    ranks, reference_encode = ranks_and_library(name)
    encoder = words.WordEncoder(
        partial(bpe.encode_words, ranks=ranks), **encoder_options
    )
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("name", RANK_FILES)
@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=30,
    )
)
def test_edge_case_encoding_matches_tiktoken(name, texts):
    assert_encoding_matches_reference(texts, name)


@pytest.mark.parametrize("name", RANK_FILES)
def test_all_vocabulary_merges_match_tiktoken(name):
    tokens = [
        token.decode(errors="ignore")
        for token in ranks_and_library(name)[0].tokens.to_pylist()
    ]
    assert_encoding_matches_reference(
        [*tokens, *(token + token.strip() * 2 for token in tokens[::7])], name
    )


def test_pretokenization_matches_tiktoken_across_unicode_planes():
    characters = map(chr, (*range(0x3100), *range(0xE000, 0x34000, 11)))
    assert_encoding_matches_reference(
        [f"a{char}'s  {char} 1{char}." for char in characters]
    )


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(words, "_MAX_KNOWN_WORDS", 12)
    assert_encoding_matches_reference(
        [text or "" for text in EDGE_CASE_TEXTS * 2], block_bytes=20
    )


def test_rejects_ranks_with_invalid_merge_order(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc", b"ab"]
    (tmp_path / "ranks").write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ValueError, match="no merge order"):
        bpe.encode_words(["abc"], bpe.MergeRanks.load(str(tmp_path / "ranks")))


@pytest.mark.parametrize(
    "code",
    [bpe.round_trip, lambda docs, ranks: bpe.decode(bpe.encode(docs, ranks), ranks)],
)
def test_edge_case_and_duplicate_rows_round_trip(spark, code):
    (ranks, reference_encode), rows = ranks_and_library(), [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (13, EDGE_CASE_TEXTS[13]),
    ]
    result_df = code(with_conflicting_columns(documents(spark, rows)), ranks)
    assert collect_tuples(result_df, "doc_id", "ids", "decoded", "words") == [
        (doc_id, reference_encode(text or ""), (text or "").encode(), "own words")
        for doc_id, text in rows
    ]
    assert collect_tuples(code(documents(spark, []), ranks), "*") == []


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    ranks, _ = ranks_and_library()
    assert collect_tuples(
        bpe.decode(make_df(spark, "ids array<int>", [(None,)]), ranks), "decoded"
    ) == [(b"",)]
    with pytest.raises(PythonException):
        bpe.decode(make_df(spark, "ids array<int>", [([60_000],)]), ranks).collect()


def test_encodes_sample_documents_without_shuffle(spark, sample_dir):
    expected = []
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(ranks_and_library()[1](text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert collect_tuples(result_df, "*") == expected
    plan = executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("encode_texts") == 1
