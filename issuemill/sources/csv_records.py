"""Split large CSV files with multiline fields into records in parallel.

A line feed terminates a record if an even number of quotes precede it in the file. Files are read
in blocks of lines, and each block computes its record boundaries for both initial quote states:
outside and inside quotes. A running quote count over the blocks then selects the actual state.
Only the head and tail of each block are shuffled, to reassemble records that span blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    every,
    get,
    inline,
    lit,
    posexplode,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from issuemill.operators.keyed import broadcast_if_small
from issuemill.operators.running import with_running_aggregates, running_sum
from issuemill.sources.scratch import materialize

_SPLIT_COLUMNS = ["modified", "file", "start"]
_BLOCK_KEY = ("file", "start", "number")
_BLOCK_SCHEMA = (
    "modified timestamp, file string, start long, number long, text binary, quotes long, begins_with_crlf boolean, "
    "is_standard array<boolean>, ends array<array<int>>"
)
_BLOCK_COUNT_THRESHOLD = 200_000
_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
# Spark's single-record CSV parser treats this Unicode noncharacter as a line separator.
_RESERVED = "\uffff".encode()


def split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return each non-empty ``record`` in the files at a path, with an ``is_header`` flag and a ``place`` sort key.

    Returns None if any file cannot be split by counting quotes, for example because an unquoted
    field contains a quote. If a file's first line ends with CRLF, every CRLF in its records is normalized to LF.
    """
    metadata_cols = (
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    lines = spark.read.text(path, lineSep="\n").select(
        *metadata_cols, col("value").cast("binary")
    )
    # Materialize the blocks because a second scan might split the files at different offsets.
    blocks = materialize(
        lines.toDF(*_SPLIT_COLUMNS, "line").mapInArrow(_scan_blocks, _BLOCK_SCHEMA)
    )

    running_counts = {
        "quotes_so_far": running_sum(col("quotes")),
        "crlf": running_sum(col("begins_with_crlf")),
    }
    summaries = blocks.withColumn("first_end", transform("ends", array_min)).drop(
        "modified", "text", "ends"
    )
    with_counts = with_running_aggregates(
        materialize(summaries), "file", _BLOCK_KEY[1:], running_counts
    )
    quote_state = ((col("quotes_so_far") - col("quotes")) % 2).cast("int")
    state_cols = (
        get(name, quote_state).alias(name) for name in ("is_standard", "first_end")
    )
    block_states = with_counts.select(
        *_BLOCK_KEY, "quotes", "crlf", quote_state.alias("case"), *state_cols
    )
    boundary_counts = {"seams": running_sum(col("first_end") > 0)}
    block_states = broadcast_if_small(
        with_running_aggregates(block_states, "file", _BLOCK_KEY[1:], boundary_counts),
        _BLOCK_COUNT_THRESHOLD,
    )
    missing_header = (
        (col("start") == 0)
        & (col("number") == 0)
        & col("first_end").eqNullSafe(1 + col("crlf"))
    )
    is_valid = every(col("is_standard") & ~missing_header) & (F.sum("quotes") % 2 == 0)
    if (
        not block_states.groupBy("file")
        .agg(is_valid.alias("is_sound"))
        .filter(~col("is_sound"))
        .isEmpty()
    ):
        return None

    blocks = blocks.select("modified", *_BLOCK_KEY, "text", "ends").join(
        block_states, list(_BLOCK_KEY)
    )
    blocks = blocks.withColumn("ends", get("ends", "case"))
    trimmed = rtrim("record", lit("\r\n"))
    record = when(col("crlf") > 0, replace(trimmed, lit("\r\n"), lit("\n"))).otherwise(
        trimmed
    )
    records = (
        _extract_complete_records(blocks)
        .unionByName(_reassemble_spanning_records(blocks))
        .filter(~col("record").isin("\n", "\r\n"))
    )
    return records.select(record.alias("record"), "is_header", "place")


def _extract_complete_records(blocks: DataFrame) -> DataFrame:
    """Extract the records between each block's first and last record boundary."""

    @arrow_udf("array<binary>")
    def split_blocks(texts: pa.Array, ends: pa.Array) -> pa.Array:
        def slice_records(text: pa.Buffer, offsets: np.ndarray) -> pa.Array:
            records = pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), text]
            )
            return pa.ListArray.from_arrays([0, len(records)], records)

        return pa.concat_arrays(
            [
                slice_records(text.as_buffer(), block_ends.values.to_numpy())
                for text, block_ends in zip(texts, ends)
            ]
        )

    records = split_blocks("text", "ends").cast("array<string>")
    blocks_with_records = blocks.filter(size("ends") > 1)
    exploded = blocks_with_records.select(
        "modified", *_BLOCK_KEY, "crlf", posexplode(records).alias("index", "record")
    )
    return exploded.select("record", "crlf", lit(False).alias("is_header"), _place())


def _reassemble_spanning_records(blocks: DataFrame) -> DataFrame:
    """Reassemble records at block edges from one block's tail, any fully spanned blocks, and the next block's head."""
    first_end = array_min("ends")
    last_end = zeroifnull(array_max("ends"))
    length = F.length("text")
    boundary_id = col("seams")
    head = struct(
        (boundary_id - 1).alias("seam"),
        lit(-1).alias("index"),
        substring("text", 1, first_end).alias("piece"),
    )
    tail = struct(
        boundary_id.alias("seam"),
        length.alias("index"),
        substring("text", last_end + 1, length).alias("piece"),
    )
    fragments = blocks.select(
        "modified", *_BLOCK_KEY, "crlf", inline(array(head, tail))
    ).filter(F.length("piece") > 0)
    sorted_fragments = sort_array(
        collect_list(struct(_place(), col("piece").cast("string").alias("piece")))
    )
    return (
        fragments.groupBy("file", "crlf", "seam")
        .agg(sorted_fragments.alias("pieces"))
        .select(
            array_join("pieces.piece", "").alias("record"),
            "crlf",
            (col("seam") == 0).alias("is_header"),
            col("pieces")[0]["place"].alias("place"),
        )
    )


def _place() -> Column:
    return struct("modified", *_BLOCK_KEY, "index").alias("place")


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch's lines by file split and yield one block per group."""
    block_counts: Counter[tuple[str, int]] = Counter()
    for batch in batches:
        splits = (
            pa.table(batch)
            .group_by(_SPLIT_COLUMNS, use_threads=False)
            .aggregate([("line", "list")])
        )
        for row_idx, split_key in enumerate(
            zip(splits["file"].to_pylist(), splits["start"].to_pylist())
        ):
            lines = splits["line_list"][row_idx]
            text = pc.binary_join(lines, pa.scalar(b"\n")).as_py() + b"\n"
            is_standard, ends = zip(*_scan_quote_states(text))
            block = {
                "number": block_counts[split_key],
                "text": text,
                "quotes": text.count(_QUOTE),
                "begins_with_crlf": split_key[1] == block_counts[split_key] == 0
                and lines[0].as_py().endswith(b"\r"),
                "is_standard": is_standard,
                "ends": ends,
            }
            block_counts[split_key] += 1
            split_metadata = {
                name: splits[name][row_idx : row_idx + 1].combine_chunks()
                for name in _SPLIT_COLUMNS
            }
            yield pa.record_batch(
                split_metadata | {name: [value] for name, value in block.items()}
            )


def _scan_quote_states(text: bytes) -> Iterator[tuple[bool, np.ndarray]]:
    """Yield (is standard CSV, record end offsets) for a block of whole lines, starting outside then inside quotes."""
    data = np.frombuffer(text, np.uint8)
    quote_offsets, lf_offsets, cr_offsets = (
        np.flatnonzero(data == byte) for byte in (_QUOTE, _LINE_FEED, _RETURN)
    )
    bare_cr_offsets = cr_offsets[data[cr_offsets + 1] != _LINE_FEED]
    for in_quotes in (0, 1):
        ends = (
            lf_offsets[np.searchsorted(quote_offsets, lf_offsets) % 2 == in_quotes] + 1
        )
        is_standard = (
            np.isin(data[quote_offsets[in_quotes::2] - 1], list(b',\n"')).all()
            and np.isin(
                data[quote_offsets[1 - in_quotes :: 2] + 1], list(b',\r\n"')
            ).all()
            and (np.searchsorted(quote_offsets, bare_cr_offsets) % 2 != in_quotes).all()
            and _RESERVED not in text
        )
        yield bool(is_standard), ends.astype(np.int32)
