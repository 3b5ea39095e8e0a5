"""Sentence encoders that embed issue text for similarity search."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    zeroifnull,
)

from issuemill.functions.vectors import aggregate_elementwise, is_usable
from issuemill.operators.keyed import first_per_key
from issuemill.sources.scratch import materialize, materialize_with_metrics

_WORD_PATTERN = "[a-z0-9_]+"
# At most _FEW_TOKENS tokens are broadcast. A token longer than _TOKEN_BYTES counts proportionally more.
_FEW_TOKENS, _TOKEN_BYTES = 500_000, 128
_TASK_TEXTS = 50_000
_TASK_ROWS = 100_000
_LEAST_TASK_ROWS = 1000


@dataclass(frozen=True)
class Encoder:
    """Maps (``issue_id``, ``text``) rows to (``issue_id``, ``embedding``) rows, dropping those it cannot encode.

    Embeddings are only comparable between encoders with the same name.
    """

    name: str
    encode: Callable[[DataFrame], DataFrame]


def issue_text() -> Column:
    """Concatenate an issue's full title and description."""
    return concat_ws(" ", "title", "description")


def build_mean_embedding_encoder(
    word_vectors_df: DataFrame, name: str = "word-average"
) -> Encoder:
    """Build an encoder that averages the pretrained vectors of a text's in-vocabulary words.

    Words are runs of a-z, 0-9 and _ in the lowercased text, so a capitalised token never matches.
    Tokens are deduplicated by keeping the valid vector with the lowest ``token_id``. Texts with no
    in-vocabulary words get no embedding.
    """
    valid_df = word_vectors_df.filter(col("token").isNotNull() & is_usable("vector"))
    valid_df = valid_df.select("token_id", "token", "vector")
    partitioned_df = valid_df.repartition(
        _get_partition_count(valid_df, valid_df.count(), _TASK_ROWS), "token"
    )
    vocabulary_df = materialize(
        first_per_key(partitioned_df, ["token"], ["token_id"]).select("token", "vector")
    )

    def encode(texts_df: DataFrame) -> DataFrame:
        # Each task keeps a running sum per issue, so limit the number of issues per partition.
        texts_df = texts_df.select("issue_id", "text")
        texts_df = materialize(
            texts_df.repartition(
                _get_partition_count(texts_df, texts_df.count(), _TASK_TEXTS),
                "issue_id",
            )
        )
        word = explode(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
        words_df = texts_df.select("issue_id", word.alias("token"))
        broadcast_cost = greatest(octet_length("token") / _TOKEN_BYTES, lit(1.0))
        used_tokens_df, metrics = materialize_with_metrics(
            words_df.groupBy("token")
            .agg(count("*").alias("uses"))
            .join(vocabulary_df, "token"),
            uses=zeroifnull(F.sum("uses")),
            length=zeroifnull(F.sum(broadcast_cost)),
        )

        # Broadcast the vectors of common words. Only rare words are shuffled, so that join has no hot keys.
        min_frequency = (
            metrics["uses"] / _FEW_TOKENS if metrics["length"] > _FEW_TOKENS else 0
        )
        is_common = col("uses") / broadcast_cost >= min_frequency
        common_df, rare_df = (
            used_tokens_df.filter(condition).drop("uses")
            for condition in (is_common, ~is_common)
        )
        matched_df = words_df.join(broadcast(common_df), "token")
        if (
            rare_occurrences := used_tokens_df.filter(~is_common)
            .agg(F.sum("uses"))
            .first()[0]
        ):
            unmatched_df = words_df.join(
                broadcast(common_df.select("token")), "token", "left_anti"
            )
            num_partitions = _get_partition_count(
                texts_df, rare_occurrences, _TASK_ROWS
            )
            unmatched_df, rare_df = (
                df.repartition(num_partitions, "token")
                for df in (unmatched_df, rare_df)
            )
            matched_df = matched_df.unionByName(
                unmatched_df.join(rare_df.hint("shuffle_hash"), "token")
            )
        return matched_df.groupBy("issue_id").agg(
            aggregate_elementwise(avg, "vector").cast("array<float>").alias("embedding")
        )

    return Encoder(name, encode)


def _get_partition_count(df: DataFrame, num_rows: int, rows_per_task: int) -> int:
    """Return a partition count that caps tasks at about ``rows_per_task`` and uses every core unless the input is small."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        num_rows // rows_per_task + 1, min(num_rows // _LEAST_TASK_ROWS, parallelism)
    )
