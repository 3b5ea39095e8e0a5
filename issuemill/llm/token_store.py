"""Read and write a tokenised corpus as ORC files.

Each version of a store contains two tables::

    tokens/   doc_id, shard, offset, n_tokens, ids     one file per shard, globally sorted by doc_id
    shards/   shard, shard_start, n_docs, n_tokens     one row per shard

ORC run-length encodes the integers and splits each file into stripes that tasks read in parallel.
Its row indexes and the Bloom filters on ``doc_id`` let a lookup skip files, stripes and row
groups, and counts can be read without scanning the ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id

from issuemill.llm import arrays
from issuemill.llm.columns import limit_arrow_batches, shard_count, text_or_empty
from issuemill.llm.tokenizer_files import TokenizerFile, build_word_encoder
from issuemill.sources import folders

_TOKEN_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start long, n_docs long, n_tokens long"
# Bounds the size of the shard table that readers broadcast. At this limit, shards grow larger instead.
_MAX_SHARDS = 1 << 20


@dataclass(frozen=True)
class StorageLayout:
    """Text bytes per shard, bytes per stripe, documents per row group, and the Bloom filter false positive rate."""

    shard_bytes: int = 160 << 20
    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    bloom_error: float = 0.01

    def orc_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.index_stride,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


def write_token_store(
    docs: DataFrame,
    store_path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> str:
    """Encode each text in full, append ``end_id``, publish a new version of the store and return its path.

    Null and empty texts are stored as just ``end_id``. No rows are dropped: null ids sort first,
    and rows with the same id are ordered by text. Other columns are ignored. Empty input produces
    an empty store. Each text is encoded by a single task and must fit in its memory.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Range partitioning samples its input, so do it first to avoid encoding everything twice.
    sorted_df = (
        texts_df.repartitionByRange(
            min(shard_count(texts_df, layout.shard_bytes), _MAX_SHARDS), "doc_id"
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    encoded_df = sorted_df.mapInArrow(
        partial(_encode_shard, tokenizer=tokenizer, end_id=end_id), _TOKEN_SCHEMA
    )
    with folders.new_version(spark, store_path) as version_path:
        encoded_df.write.options(**layout.orc_options()).orc(f"{version_path}/tokens")
        _build_shard_table(
            spark.read.schema(_TOKEN_SCHEMA).orc(f"{version_path}/tokens")
        ).write.orc(f"{version_path}/shards")
    return version_path


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    version_path = folders.current_version(spark, store_path)
    if version_path is None:
        raise FileNotFoundError(f"No token store was published in {store_path}")
    tokens_df = spark.read.schema(_TOKEN_SCHEMA).orc(f"{version_path}/tokens")
    shards_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .orc(f"{version_path}/shards")
        .select("shard", "shard_start")
    )
    start = col("shard_start") + col("offset")
    return tokens_df.join(broadcast(shards_df), "shard", "left").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = build_word_encoder(tokenizer.build())
    tokens_written = 0
    for batch in batches:
        ids, offsets = arrays.unpack_lists(encoder.encode(batch["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.pack_lists(ids, offsets),
            }
        )
        tokens_written += len(ids)


def _build_shard_table(tokens_df: DataFrame) -> DataFrame:
    shards_df = tokens_df.groupBy("shard").agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    return shards_df.select("shard", start.alias("shard_start"), "n_docs", "n_tokens")
