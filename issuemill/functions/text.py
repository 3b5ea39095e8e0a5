"""Normalization and feature extraction for issue text."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    ceil,
    char,
    coalesce,
    floor,
    greatest,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    substring_index,
    trim,
)

# Unicode whitespace and the four information separators. Spark's trim() only strips spaces by default.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

CODE_FENCE = "```"

# Listed explicitly because Java matches a character list several times faster than a union of ranges.
_WORD_CHARACTERS = string.ascii_lowercase + string.digits + "_-"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Null becomes an empty string."""
    return btrim(null_to_empty(text), lit(WHITE_SPACE))


def normalize_markdown(text: Column | str) -> Column:
    """Convert line endings to LF, remove NULs, collapse consecutive blank lines and trim, keeping code blocks."""
    lf_text = regexp_replace(text, r"\r\n?", "\n")
    without_nuls = replace(lf_text, char(lit(0)))
    return strip(regexp_replace(without_nuls, r"\n{3,}", "\n\n"))


def to_plain_words(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII words, dropping URLs and replacing each fenced block with 'code'."""
    without_links = regexp_replace(
        lower(null_to_empty(text)), r"(?U)http[^\s\x1c-\x1f]+", " "
    )
    without_code = regexp_replace(
        without_links, f"(?s){CODE_FENCE}.*?{CODE_FENCE}", " code "
    )
    return trim(regexp_replace(without_code, f"[^{_WORD_CHARACTERS}]+", " "))


def code_block_count(text: Column | str, count_unclosed: bool = False) -> Column:
    """Count fenced code blocks, including a trailing unclosed block only if ``count_unclosed`` is set."""
    fence_count = (
        octet_length(text) - octet_length(replace(text, lit(CODE_FENCE)))
    ) / len(CODE_FENCE)
    return ceil(fence_count / 2) if count_unclosed else floor(fence_count / 2)


def linked_issue_count(text: Column | str) -> Column:
    """Count issue references such as ``#123``, matching any Unicode decimal digit."""
    return regexp_count(text, lit(r"#\p{Nd}")).cast("bigint")


def char_count(text: Column | str) -> Column:
    """Return the length in code points as a bigint."""
    return length(text).cast("bigint")


def non_ascii_ratio(text: Column | str) -> Column:
    """Return the fraction of non-ASCII code points, or 0 for an empty string."""
    return regexp_count(text, lit(r"[^\x00-\x7F]")) / greatest(length(text), lit(1))


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases as a literal substring."""
    return reduce(
        operator.or_, (text.contains(phrase) for phrase in phrases), lit(False)
    )


def repo_from_url(url: Column | str) -> Column:
    """Extract the trailing 'owner/name' from a repository URL. Null becomes an empty string."""
    return substring_index(regexp_replace(null_to_empty(url), r"/+\z", ""), "/", -2)
