"""Count tokens per document without materialising token ids.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently, and a corpus
has far fewer distinct pre-tokens than words. Each distinct pre-token is therefore encoded once, and a
document's count is the sum, over its pre-tokens, of frequency times token count (``pieces``).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from issuemill.llm.bpe import SPLIT_PATTERN
from issuemill.llm.columns import text_or_empty
from issuemill.llm.tokenizer_files import TokenizerFile, iter_token_ids
from issuemill.sources.scratch import materialize

# A word with its leading whitespace. A match never splits a pre-token or a special token.
_WORD_PATTERN = r"\s*+\S+|\s+"
_MAX_COMMON_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, common_pre_tokens: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, matching the tokenizer's count for the full text.

    Special tokens are not added, and one that appears in the text counts as a single token. Null and
    empty texts have zero tokens. Rows with the same ``doc_id``, including null, are summed as one
    document. Other columns are ignored, empty input produces empty output, and texts may be of any length.

    Up to ``common_pre_tokens`` of the most frequent short pre-tokens are broadcast to avoid shuffling
    hot keys. The rest go through a shuffle join; the setting does not affect the result.
    """
    text = text_or_empty()
    # Only a document's first row holds its size. The outer explode keeps documents with no pre-tokens.
    exploded = posexplode_outer(_pre_tokenize(text, tokenizer)).alias(
        "place", "pre_token"
    )
    occurrences_df = docs.select("doc_id", octet_length(text).alias("size"), exploded)
    occurrences_df = occurrences_df.withColumn(
        "size", when(col("place") > 0, 0).otherwise(col("size"))
    )
    distinct_df = (
        occurrences_df.filter(col("pre_token").isNotNull())
        .groupBy("pre_token")
        .agg(F.count("*").alias("uses"))
    )
    vocabulary_df = materialize(
        distinct_df.withColumn("pieces", _pieces(col("pre_token"), tokenizer))
    )

    # Aggregate each document's broadcast pre-tokens into a single row with a null pre-token.
    frequencies_df = (
        occurrences_df.join(
            broadcast(_most_frequent_pre_tokens(vocabulary_df, common_pre_tokens)),
            "pre_token",
            "left",
        )
        .groupBy(
            "doc_id", when(col("pieces").isNull(), col("pre_token")).alias("pre_token")
        )
        .agg(
            coalesce(F.sum("pieces"), F.count("pre_token")).alias("frequency"),
            F.sum("size").alias("size"),
        )
    )
    # Those rows need no match. Salt them by doc_id, or the null key would send them all to one task.
    salt = when(col("pre_token").isNull(), F.hash("doc_id")).otherwise(
        F.hash("pre_token")
    )
    lookup_df = vocabulary_df.select(
        F.hash("pre_token").alias("route"), "pre_token", "pieces"
    )
    joined_df = frequencies_df.withColumn("route", salt).join(
        lookup_df, ["route", "pre_token"], "left"
    )
    token_count = col("frequency") * coalesce("pieces", lit(1))
    return joined_df.groupBy("doc_id").agg(
        F.sum("size").alias("n_bytes"), F.sum(token_count).alias("n_tokens")
    )


def _pre_tokenize(text: Column, tokenizer: TokenizerFile) -> Column:
    """Split text into strings that encode to the same tokens in isolation as they do in context.

    These are the tokenizer's pre-tokens when the JVM can reproduce them. Fall back to whole words
    if the tokenizer uses a different pattern, or if the text contains a special token or a character
    that is newer than the JVM's Unicode tables.
    """
    definition = json.loads(tokenizer.definition)
    words, pre_tokens = (
        regexp_extract_all(text, lit(f"(?U){pattern}"), 0)
        for pattern in (_WORD_PATTERN, SPLIT_PATTERN)
    )
    byte_level = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    if (
        definition["normalizer"]
        or not byte_level.items() <= (definition["pre_tokenizer"] or {}).items()
    ):
        return words
    fallback_patterns = [
        r"\p{Cn}",
        *(re.escape(token["content"]) for token in definition["added_tokens"]),
    ]
    return when(text.rlike("|".join(fallback_patterns)), words).otherwise(pre_tokens)


def _pieces(pre_token: Column, tokenizer: TokenizerFile) -> Column:
    @arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hf_tokenizer = tokenizer.build()
        for batch in batches:
            yield pa.array(
                map(len, iter_token_ids(hf_tokenizer, batch.to_pylist())), pa.int32()
            )

    return count_pieces(pre_token)


def _most_frequent_pre_tokens(vocabulary_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` short pre-tokens with their token counts, taking whole log2 frequency buckets from the top."""
    short_df = vocabulary_df.filter(
        octet_length("pre_token") <= _MAX_COMMON_BYTES
    ).withColumn("bits", length(F.bin("uses")))
    for bit_length, count in sorted(
        short_df.groupBy("bits").count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return short_df.filter(col("bits") > bit_length).select(
                "pre_token", "pieces"
            )
    return short_df.select("pre_token", "pieces")
