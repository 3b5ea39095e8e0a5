"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage
processes texts of any length without truncation and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from issuemill.llm import bpe, language_id, mixing, queries, repeats, simhash
from issuemill.llm.columns import named
from issuemill.sources.scratch import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that match no known language.

    Texts that are null or contain no letters are dropped. Unlabelled documents are classified like any
    other, and duplicate rows get the same result. Raises ``ValueError`` if there are texts but none is
    labelled, since every document would be dropped.
    """
    identifier = language_id.train_identifier(docs)
    if (
        not identifier.models.languages
        and not docs.filter(language_id.has_letter()).isEmpty()
    ):
        raise ValueError(
            "No language can be learned: none of the documents with a text has a lang"
        )
    packed_df = docs.select("text", struct(*map(named, docs.columns)).alias("row"))
    identified_df = language_id.identify_languages(packed_df, identifier)
    return identified_df.filter(~col("rejected")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Null and empty texts form one cluster, null IDs sort last, and identical rows are deduplicated.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Null texts are kept as empty strings. Rows with
    the same ID are not deduplicated against each other.
    """
    other_columns = struct(
        *(named(name) for name in docs.columns if name != "text")
    ).alias("others")
    deduplicated_df = repeats.deduplicate_substrings(
        docs.select("doc_id", "text", other_columns),
        queries.MIN_REPEAT_BYTES,
        whole_characters=True,
    )
    remaining_df = deduplicated_df.filter((length("kept") > 0) | (col("n_bytes") == 0))
    remaining_df = remaining_df.select(
        "others.*", col("kept").cast("string").alias("text")
    )
    return remaining_df.withColumn("n_chars", length("text").cast("long")).select(
        *map(named, docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to 3x) to give each source its target share of words.

    Null is treated as its own source, and null texts count as zero words. Duplicate rows are sampled together.
    """
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.round_robin_weights(queries.SOURCE_WEIGHTS))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text (null as empty) into ``ids``; ``round_trip`` flags whether they decode back to it."""
    encoded_df = bpe.round_trip(docs, queries.load_bpe_ranks())
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
