"""Reading an external CSV file in splits gives the same values and row order as reading it whole."""

from __future__ import annotations

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from issuemill.jobs.corpus import read_corpus
from issuemill.sources.csv_files import FILE_ORDER, read_csv
from tests.builders import collect_tuples

SCHEMA = "title string, number bigint, body string"


@pytest.fixture(autouse=True)
def tiny_pieces(configure):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)


def read_in_file_order(spark, path):
    df = read_csv(spark, str(path), SCHEMA, with_file_order=True)
    return [
        row[1:] for row in collect_tuples(df, FILE_ORDER, "title", "number", "body")
    ]


@pytest.mark.parametrize(
    "ending, quoting",
    [("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_MINIMAL), ("\n", csv.QUOTE_ALL)],
)
def test_single_file_is_split_across_tasks(spark, tmp_path, caplog, ending, quoting):
    rng = random.Random(7)

    def make_random_text():
        return "".join(
            rng.choices(
                ['"', ",", "\r", "\n", "\0", "\\", " ", "#", "é🐞", "NA"],
                k=rng.randrange(12),
            )
        )

    # One multiline field spans many splits, and its lines look like CSV records.
    rows = [
        (
            make_random_text(),
            number,
            'a,1,"b"\n' * 2000 if number == 700 else make_random_text(),
        )
        for number in range(1500)
    ]
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending, quoting=quoting).writerows(
            [("title", "number", "body"), *rows]
        )

    expected = [
        (title.replace(ending, "\n") or None, n, body.replace(ending, "\n") or None)
        for title, n, body in rows
    ]
    assert (
        read_in_file_order(spark, tmp_path / "large.csv") == expected
        and not caplog.text
    )
    partition_counts_df = (
        read_csv(spark, str(tmp_path / "large.csv"), SCHEMA)
        .groupBy(spark_partition_id())
        .count()
    )
    assert (
        max(row_count for (row_count,) in collect_tuples(partition_counts_df, "count"))
        < 500
    )


def test_directory_read_handles_header_and_last_record_per_file(
    spark, tmp_path, caplog
):
    (tmp_path / "a.csv").write_text(
        '\ufeffTitle,number,body\n\none,1,"no\nend"', encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("title,number,body")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"title,number,body\r\ntwo,2, padded \r\n\r\n")
    )
    assert (
        read_in_file_order(spark, tmp_path)
        == [("one", 1, "no\nend"), ("two", 2, " padded ")]
        and not caplog.text
    )


@pytest.mark.parametrize(
    "content, expected",
    [
        (
            'title,number,body\n5" disk,1,a\n3" disk,2,b\n',
            [('5" disk', 1, "a"), ('3" disk', 2, "b")],
        ),
        ("title,number,body\rold,1,a\rmac,2,b\r", [("old", 1, "a"), ("mac", 2, "b")]),
        ("\ntitle,number,body\nlate,1,header\n", [("late", 1, "header")]),
    ],
)
def test_ambiguous_record_boundaries_fall_back_to_single_task(
    spark, tmp_path, caplog, content, expected
):
    (tmp_path / "loose.csv").write_bytes(content.encode())
    assert (
        read_in_file_order(spark, tmp_path / "loose.csv") == expected
        and "single task" in caplog.text
    )


def test_read_corpus_numbers_rows_in_file_order(spark, samples, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    corpus_pdf = (
        samples.read("labeled_issues").orderBy("row_no").drop("row_no").toPandas()
    )
    corpus_pdf.to_csv(tmp_path / "corpus.csv", index=False)
    expected = [
        (row_no, body or None) for row_no, body in enumerate(corpus_pdf.body, 1)
    ]
    assert (
        collect_tuples(
            read_corpus(spark, str(tmp_path / "corpus.csv")), "row_no", "body"
        )
        == expected
    )
