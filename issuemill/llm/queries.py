"""Predefined queries that apply each operator to a full table in ``data_dir`` with production settings.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, length, lower, lpad, sha2, size

from issuemill.llm import (
    arrays,
    bm25,
    bpe,
    language_id,
    mixing,
    multi_index,
    repeats,
    simhash,
    url_filter,
)
from issuemill.llm.jaccard import JaccardJoinConfig, cluster_similar_documents
from issuemill.llm.lexical_search import build_lexical_index, rank_documents
from issuemill.llm.token_counts import count_tokens
from issuemill.llm.token_store import read_token_store, write_token_store
from issuemill.llm.tokenizer_files import TokenizerFile
from issuemill.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_JACCARD_PERCENT = 85
MIN_REPEAT_BYTES = 50
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 512


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_bpe_ranks(tokenizer_dir: str | None = None) -> bpe.MergeRanks:
    return bpe.MergeRanks.load(_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with round-robin source weights 5, 2 and 1."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, including the rule or host scores behind the decision."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"),
        url_filter.build_rule_table(spark, URL_RULES),
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate cosine nearest neighbours, excluding self-matches, for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return multi_index.search(
        multi_index.build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0)
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, and read back each document's offset, token count and checksum."""
    store_dir = scratch_folder(spark, "tokens")
    tokenizer = TokenizerFile.load(_tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    write_token_store(
        read_table(spark, data_dir), store_dir, tokenizer, END_OF_DOCUMENT
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", _checksum("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token ids and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, data_dir), load_bpe_ranks(tokenizer_dir), packed=True
    ).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% of documents are marked ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    predictions = language_id.identify_languages(
        docs, language_id.train_identifier(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "entropy", "rejected"
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings against earlier documents; return removed byte and span counts and a digest of the remainder."""
    return repeats.deduplicate_substrings(
        read_table(spark, data_dir).select("doc_id", "text"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose id is divisible by 20."""
    docs = read_table(spark, data_dir)
    queries = docs.filter(col("doc_id") % 20 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return bm25.search_top_k(bm25.build_search_index(docs), queries)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    tokenizer = TokenizerFile.load(_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def find_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item's text, ranked by BM25 in integer arithmetic."""
    items = read_table(spark, data_dir, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    ranked = rank_documents(build_lexical_index(read_table(spark, data_dir)), items)
    return ranked.withColumnRenamed("query_id", "item_id")


def find_jaccard_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and the smallest id in its connected component at 85% Jaccard similarity."""
    return cluster_similar_documents(
        read_table(spark, data_dir),
        JaccardJoinConfig(SHINGLE_WORDS, MIN_JACCARD_PERCENT),
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _checksum(column: str) -> Column:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.unpack_lists(id_lists)
        return pa.array(
            [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets)
            ],
            pa.int64(),
        )

    return compute_checksums(column)
