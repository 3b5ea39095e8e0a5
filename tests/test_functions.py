"""Edge-case tests for column expressions, and property-based comparisons with plain Python on generated text."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, corr, lit, struct

from issuemill.functions import documents, text, times, vectors
from issuemill.functions.hashing import draw, hmac_sha256, to_unit_interval
from tests.builders import evaluate, make_df, sign, collect_tuples

_TEXT_FRAGMENTS = (
    "\r",
    "\n",
    "\r\n",
    "\0",
    " ",
    "\x1c",
    "\x85",
    "\xa0",
    "​",
    "`",
    "```",
    "http",
    "HTTP",
    "#",
    "7",
    "٣",
)
tricky_texts = st.lists(
    st.lists(
        st.sampled_from((*_TEXT_FRAGMENTS, "a", "É", "İ", "-", "_", ".", "🐞")),
        max_size=14,
    ).map("".join),
    min_size=50,
    max_size=100,
)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def read_json(spark, texts, expression):
    df = make_df(spark, "number int, text string", list(enumerate(texts)))
    return [
        value
        for _, value in collect_tuples(
            documents.with_parsed_json(df, "text"), "number", expression
        )
    ]


def test_normalize_markdown_applies_steps_in_order(spark):
    texts = [" a\r\n\r\n\r\nb\0 ", "a\r\0\nb", "a\n\0\n\0\nb", None]
    assert evaluate(spark, text.normalize_markdown("text"), texts) == [
        "a\n\nb",
        "a\n\nb",
        "a\n\nb",
        "",
    ]


def test_to_plain_words_removes_urls_and_replaces_code_with_placeholder(spark):
    texts = [
        "See https://x.y/z Café_au-lait!",
        "a```b\nc```d```e",
        "http x",
        "a http://b```c``` d",
        None,
    ]
    assert evaluate(spark, text.to_plain_words("text"), texts) == [
        "see caf _au-lait",
        "a code d e",
        "http x",
        "a d",
        "",
    ]


def test_unclosed_code_block_is_counted_only_when_enabled(spark):
    texts = ["", "```", "``````", "``` ```` ```"]
    assert evaluate(spark, text.code_block_count("text"), texts) == [0, 0, 1, 1]
    assert evaluate(
        spark, text.code_block_count("text", count_unclosed=True), texts
    ) == [0, 1, 1, 2]


def test_repo_from_url(spark):
    urls = [
        "https://api.example/repos/o/r",
        "https://api.example/repos/o/r//",
        "r",
        None,
    ]
    assert evaluate(spark, text.repo_from_url("text"), urls) == ["o/r", "o/r", "r", ""]


@few_examples
@given(texts=tricky_texts)
def test_strip_and_text_metrics_match_python(spark, texts):
    metrics = struct(
        text.strip("text").alias("stripped"),
        text.code_block_count("text").alias("blocks"),
        text.linked_issue_count("text").alias("links"),
        text.non_ascii_ratio("text").alias("share"),
    )
    assert evaluate(spark, metrics, texts) == [
        {
            "stripped": sample.strip(),
            "blocks": sample.count("```") // 2,
            "links": sum(
                char == "#" and next_char.isdecimal()
                for char, next_char in zip(sample, sample[1:])
            ),
            "share": sum(not char.isascii() for char in sample) / max(len(sample), 1),
        }
        for sample in texts
    ]


@few_examples
@given(texts=tricky_texts)
def test_cleaned_text_satisfies_format_invariants(spark, texts):
    for normalized, plain in evaluate(
        spark,
        array(text.normalize_markdown("text"), text.to_plain_words("text")),
        texts,
    ):
        assert normalized == normalized.strip()
        assert not any(substring in normalized for substring in ("\r", "\0", "\n\n\n"))
        assert re.fullmatch(r"([a-z0-9_-]+( [a-z0-9_-]+)*)?", plain)


def test_is_object_accepts_only_well_formed_json_objects(spark):
    # All but the first three are deliberately invalid.
    texts = [
        "{}",
        ' {"a": 1}\n',
        '{"a": [1]}',
        '{"a": 1',
        '{"a": 1}x',
        "{},{}",
        "{}]",
        "{'a': 1}",
        "[{}]",
        "",
        None,
    ]
    assert (
        read_json(spark, texts, documents.is_object("text", col("document")))
        == [True] * 3 + [False] * 8
    )


def test_json_path_extracts_only_scalars(spark):
    values = ['" x\\n"', "12", "true", '"{}"', "null", "{}", '{"b": 1}', "[]"]
    texts = [f'{{"a": {value}}}' for value in values] + ['{"A": 1}']
    assert read_json(spark, texts, documents.text_at(col("document"), "a")) == [
        " x\n",
        "12",
        "true",
        "{}",
        *[None] * 5,
    ]
    assert read_json(spark, texts, documents.has_key(col("document"), "a")) == [
        True
    ] * 8 + [False]


def test_integers_and_booleans_are_not_implicitly_coerced(spark):
    texts = [
        f'{{"a": {value}}}'
        for value in ("-3", '"4"', "3.0", '"4 "', "1" * 25, "true", '"true"')
    ]
    assert read_json(spark, texts, documents.integer_at(col("document"), "a")) == [
        -3,
        *[None] * 6,
    ]
    assert read_json(
        spark, texts, documents.integer_at(col("document"), "a", quoted=True)
    ) == [-3, 4, *[None] * 5]
    assert read_json(spark, texts, documents.is_true_at(col("document"), "a")) == [
        False
    ] * 5 + [True, False]


def test_may_contain_accepts_unicode_escaped_word(spark):
    texts = ['"closed"', '"\\u0063losed"', '"opened"']
    assert evaluate(spark, documents.may_contain("text", "closed"), texts) == [
        True,
        True,
        False,
    ]


def test_parse_iso_timestamp_requires_time_zone(spark):
    valid = [
        "2019-05-01T12:00:00Z",
        "2019-05-01T17:30:00+05:30",
        "2019-05-01T04:00-0800",
        "2019-05-01T12:00:00.0Z",
    ]
    invalid = [
        "2019-05-01T12:00:00",
        "2019-05-01",
        "2019-02-30T12:00:00Z",
        "2019-05-01T12:00:00Z\n",
        "now",
        None,
    ]
    noon = datetime(2019, 5, 1, 12, tzinfo=timezone.utc)
    assert (
        evaluate(spark, times.parse_iso_timestamp(col("text")), valid + invalid)
        == [noon] * 4 + [None] * 6
    )


def test_whole_days_between_truncates_elapsed_time_toward_zero(spark):
    start = times.timestamp_literal(datetime(2019, 5, 1, 23))
    ends = [
        "2019-05-02T01:00:00Z",
        "2019-05-02T23:00:00Z",
        "2019-04-30T23:00:01Z",
        "2019-04-30T11:00:00Z",
    ]
    assert evaluate(
        spark,
        times.whole_days_between(start, times.parse_iso_timestamp(col("text"))),
        ends,
    ) == [0, 1, 0, -1]


def test_utc_date_uses_utc_day_boundaries(spark):
    timestamps = [
        "2019-05-02T00:00:00Z",
        "2019-05-01T23:59:59.999999Z",
        "1969-12-31T12:00:00Z",
    ]
    dates = evaluate(
        spark, times.utc_date(times.parse_iso_timestamp(col("text"))), timestamps
    )
    assert dates == [date(2019, 5, 2), date(2019, 5, 1), date(1969, 12, 31)]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        times.DateRange.parse("2019-01-02..2019-01-01")


# These are dummy secrets used only for testing.
@pytest.mark.parametrize("secret", ["short", "k" * 64, "ü" * 40])
def test_hmac_matches_standard_library(spark, secret):
    bodies = ["", "{}", "🐞\0" * 100]
    signatures = evaluate(
        spark, concat(lit("sha256="), hmac_sha256(spark, secret, col("text"))), bodies
    )
    assert signatures == [sign(body, secret) for body in bodies]


def test_random_draws_are_uniform_and_independent(spark):
    first, second = (to_unit_interval(draw(42, salt, "id")) for salt in ("one", "two"))
    stats_df = spark.range(20_000).agg(
        F.min(first), F.max(first), avg(first), corr(first, second)
    )
    minimum, maximum, mean, correlation = stats_df.first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert abs(mean - 0.5) < 0.01 and abs(correlation) < 0.03


def test_sparse_vector_preserves_full_precision(spark):
    df = make_df(
        spark,
        "indexes array<int>, values array<double>",
        [([1, 3], [0.1 + 0.2, 1e-300]), ([], [])],
    )
    actual = [
        row[0]
        for row in df.select(
            vectors.sparse_vector(5, col("indexes"), col("values"))
        ).collect()
    ]
    assert actual == [
        SparseVector(5, [1, 3], [0.1 + 0.2, 1e-300]),
        SparseVector(5, [], []),
    ]
