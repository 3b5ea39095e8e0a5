"""Token ids read from the ORC files match the tokenizers library's output, and lookups skip most of the data."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer, pre_tokenizers

from issuemill.llm import queries
from issuemill.llm.token_store import StorageLayout, read_token_store, write_token_store
from issuemill.llm.tokenizer_files import (
    TokenizerFile,
    iter_token_ids,
    build_word_encoder,
)
from tests.builders import collect_tuples
from tests.comparison import executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    tokenizer_path,
    with_conflicting_columns,
)

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def reference_token_rows(rows, tokenizer_name=WORD_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    texts = [text or "" for _, text in rows]
    token_ids = [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, token_ids)
    ]


def rows_scanned(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_sample_documents_match_reference_tokenizer(spark, sample_dir):
    expected = reference_token_rows(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_tuples(queries.stored_tokens(spark, sample_dir), "*") == [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_and_duplicate_rows_round_trip_in_small_batches(
    spark, tmp_path, configure, name
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = [
        (None, "no id"),
        (-1, "a"),
        (-1, "a"),
        (-1, "b c"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_store(
        docs, str(tmp_path), TokenizerFile.load(tokenizer_path(name)), end_id=1
    )
    assert collect_tuples(
        read_token_store(spark, str(tmp_path)), "*"
    ) == reference_token_rows(rows, name)


def test_word_encoder_matches_tokenizer_at_word_boundaries():
    tokenizer = TokenizerFile.load(tokenizer_path(WORD_LEVEL_TOKENIZER)).build()
    texts = [
        f"a{char}. b{char} c{char}'s {char}\nd.{char}"
        for char in map(chr, range(0x3100))
    ]
    assert build_word_encoder(tokenizer).encode(pa.array(texts)).to_pylist() == list(
        iter_token_ids(tokenizer, texts)
    )


def test_files_are_sorted_and_have_stripes_row_indexes_and_bloom_filters(
    spark, tmp_path, configure
):
    docs = spark.range(0, 80_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id % 999)) AS text"
    )
    layout = StorageLayout(stripe_bytes=100_000, index_stride=1000, bloom_error=0.0001)
    version_dir = write_token_store(
        docs,
        str(tmp_path),
        TokenizerFile.load(tokenizer_path(WORD_LEVEL_TOKENIZER)),
        1,
        layout,
    )
    files = [
        orc.ORCFile(path) for path in sorted(Path(version_dir, "tokens").glob("*.orc"))
    ]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(0, 80_000, 2))
    assert min(file.nstripes for file in files) > 1

    configure("spark.sql.files.maxPartitionBytes", 10_000)
    configure("spark.sql.maxMetadataStringLength", 2000)
    tokens = spark.read.orc(f"{version_dir}/tokens")
    assert tokens.select(spark_partition_id()).distinct().count() > len(files)
    assert 0 < rows_scanned(tokens.filter("doc_id = 40404")) <= 1000
    # This odd id is absent but within a row group's min/max range, so only the Bloom filter can prune that group.
    assert rows_scanned(tokens.filter("doc_id = 40405")) == 0
    assert "EqualTo(doc_id,8)" in executed_plan(
        read_token_store(spark, str(tmp_path)).filter("doc_id = 8")
    )


def test_missing_store_raises_and_empty_store_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))
    write_token_store(
        documents(spark, []),
        str(tmp_path),
        TokenizerFile.load(tokenizer_path(WORD_LEVEL_TOKENIZER)),
        end_id=1,
    )
    assert collect_tuples(read_token_store(spark, str(tmp_path)), "*") == []


def test_rejects_tokenizer_that_adds_prefix_space(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="word by word"):
        TokenizerFile.load(str(tmp_path / "tokenizer.json"))
