"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "It's they'RE  we've\n\n  done.  \n",
    "MiXed ÉTÉ İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "日本語のテキスト。 русский текст ٣٤٥ 🐞🐞 \U0001e4d0\U0001e4d1's 1\U0001e4f0",
    "a\xa0 b\u2003 \u3000c\x85 d\x1c e\x1f \x0b\x0c f\u200b g",
    "nul\0\0 \0bytes",
    "end<|endoftext|>start <|endoftext|> <|startoftext|>x <|ENDOFTEXT|>",
    "1234567 3.14 !!!??? ...",
    "a" * 3001,
    "ab " * 40_000,
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "shard",
        "bucket",
        "size",
        "words",
        "terms",
        "col",
        "pos",
        "count",
        "copy",
        "copies",
        "cell",
    ),
    *(
        "score",
        "ids",
        "kept",
        "fingerprint",
        "root",
        "host",
        "rule",
        "vector",
        "time",
        "held_back",
        "with.dot",
    ),
)


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ri no ke su mal pen dor"
) -> str:
    """Generate text whose words are random combinations of the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, sorted by the first column."""
    sorted_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
