"""Load tokenizers stored in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from issuemill.llm import arrays
from issuemill.llm.words import PUNCTUATION, WordEncoder

_WORDS_PER_CALL = 256
_PLAIN_SAMPLE = " " + string.ascii_lowercase
# Detects tokenizers that add a start-of-text marker or produce tokens that cross word boundaries.
_PROBE_TEXT = "It's  one of the  \n\n texts:\n\tin New York, 12 345 (été)!\r\nend \n"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialised with each task so that executors need no access to the file."""

    definition: str

    @classmethod
    def load(cls, path: str) -> TokenizerFile:
        """Read a tokenizer file and validate that word-by-word encoding matches full-text encoding."""
        tokenizer_file = cls(Path(path).read_text(encoding="utf-8"))
        tokenizer = tokenizer_file.build()
        added_tokens = (
            " " + token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        probes = [
            _PROBE_TEXT,
            _PLAIN_SAMPLE,
            *added_tokens,
            *(f"it{mark}s" for mark in PUNCTUATION),
        ]
        if build_word_encoder(tokenizer).encode(pa.array(probes)).to_pylist() != list(
            iter_token_ids(tokenizer, probes)
        ):
            raise ValueError(f"The tokenizer {path} does not encode word by word")
        return tokenizer_file

    def build(self) -> Tokenizer:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def build_word_encoder(tokenizer: Tokenizer) -> WordEncoder:
    """Build a text encoder that calls the tokenizer once per distinct word.

    Most words are a space followed by lowercase ASCII letters. If the normalizer and pre-tokenizer leave
    those letters intact, such words go directly to the tokenizer's model, which takes a quarter of the time.
    """
    sample = (
        tokenizer.normalizer.normalize_str(_PLAIN_SAMPLE)
        if tokenizer.normalizer
        else _PLAIN_SAMPLE
    )
    pre_tokens = (
        tokenizer.pre_tokenizer.pre_tokenize_str(sample)
        if tokenizer.pre_tokenizer
        else []
    )
    prefix = (
        pre_tokens[0][0].removesuffix(string.ascii_lowercase)
        if len(pre_tokens) == 1
        else None
    )
    is_plain = (
        re.compile(" [a-z]+").fullmatch if prefix is not None else lambda _: False
    )

    def encode_words(words: list[str]) -> pa.Array:
        fallback_ids = iter_token_ids(tokenizer, list(filterfalse(is_plain, words)))
        tokenize = tokenizer.model.tokenize
        ids = (
            (
                [token.id for token in tokenize(prefix + word[1:])]
                if is_plain(word)
                else next(fallback_ids)
            )
            for word in words
        )
        return pa.array(ids, pa.list_(pa.int32()), size=len(words))

    return WordEncoder(encode_words)


def iter_token_ids(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    """Yield each text's token ids without adding special tokens. Encodings are large, so batches are kept small."""
    batches = (
        texts[chunk] for chunk in arrays.chunk_slices(len(texts), _WORDS_PER_CALL)
    )
    return (
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
