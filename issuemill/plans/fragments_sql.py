"""DuckDB expressions shared by the plain SQL queries."""

from __future__ import annotations

# Unicode whitespace and information separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

TIERS = "('beginner', 'intermediate', 'advanced')"


def stripped(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_text(text: str) -> str:
    unix_lines = (
        f"replace(replace({text}, chr(13) || chr(10), chr(10)), chr(13), chr(10))"
    )
    return stripped(
        rf"regexp_replace(replace({unix_lines}, chr(0), ''), '\n{{3,}}', chr(10) || chr(10), 'g')"
    )


def count_code_fences(text: str) -> str:
    return f"(len(string_split({text}, '```')) - 1)"


def valid_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def scalar(document: str, path: str) -> str:
    return (
        f"(CASE WHEN json_type({document}, '$.{path}') NOT IN ('OBJECT', 'ARRAY') "
        f"THEN json_extract_string({document}, '$.{path}') END)"
    )


def parse_integer(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END)"


def parse_timestamp(text: str) -> str:
    has_timezone = f"regexp_full_match({text}, '[0-9-]+T[0-9:.]+(Z|[+-][0-9:]+)')"
    return f"(CASE WHEN {has_timezone} THEN try_cast({text} AS TIMESTAMPTZ) END)"


def in_year_range(timestamp: str, start_year: int, end_year: int) -> str:
    return f"year({timestamp} AT TIME ZONE 'UTC') BETWEEN {start_year} AND {end_year}"


def tier(merge_count: str) -> str:
    return f"CASE WHEN {merge_count} <= 3 THEN 'beginner' WHEN {merge_count} <= 20 THEN 'intermediate' ELSE 'advanced' END"
