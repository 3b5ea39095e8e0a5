"""Tests for file round trips and atomic writes."""

from __future__ import annotations

import csv
import itertools
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from issuemill.functions.times import DateRange
from issuemill.jobs.entities import get_max_id, build_insert_change, resize_tables
from issuemill.operators import archive
from issuemill.session import run_in_parallel
from issuemill.sources import folders, scratch
from issuemill.sources.archive_shards import read_shards, write_shards
from issuemill.sources.csv_files import read_csv, write_csv
from issuemill.sources.store import (
    DELETE,
    INSERT,
    REPLACE,
    UPSERT,
    Change,
    ConcurrentCommitError,
    Counter,
    Store,
)
from issuemill.sources.tables import DatabaseTables, Tables
from tests.builders import at, make_df, make_table_df, collect_tuples
from tests.comparison import assert_same_rows

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def make_experience_df(spark, *rows):
    return make_df(spark, "contributor string, merged_prs bigint", rows)


def stored_experience(store):
    return collect_tuples(
        store.read("contributor_experience"), "contributor", "merged_prs"
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    combos = (itertools.product('a",\r\n\0\\ #', repeat=length) for length in (1, 2, 3))
    texts = ["".join(chars) for chars in itertools.chain(*combos)] + [
        "NA",
        "null",
        "﻿a",
        "🐞" * 50_000,
    ]
    df = make_df(
        spark,
        "first string, time timestamp, last string",
        [(text, at(seconds=1e-6), text) for text in texts],
    )
    path = write_csv(df, str(tmp_path))

    assert_same_rows(
        read_csv(spark, str(tmp_path), "first string, time timestamp, last string"), df
    )
    parsed = []
    for file in Path(path).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            parsed += [record["last"] for record in csv.DictReader(lines)]
    assert sorted(parsed) == sorted(texts)


def test_read_csv_handles_decimal_counts_and_crlf(spark, tmp_path):
    file = tmp_path / "export.csv"
    file.write_bytes(
        b'title,count\r\n"two\r\nlines\nand more",3.0\r\nNA,\r\n"",9007199254740993\r\n'
    )
    df = read_csv(spark, str(file), "title string, count bigint")
    assert collect_tuples(df, "count", "title") == [
        (None, "NA"),
        (3, "two\nlines\nand more"),
        (9007199254740993, None),
    ]


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    file = tmp_path / "export.csv"
    file.write_text("body,title\na,b\n")
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(file), "title string, body string").collect()


def test_new_version_is_published_atomically(spark, tmp_path):
    folder = str(tmp_path)
    for num_rows in (1, 2):
        write_csv(spark.range(num_rows), folder)
    with pytest.raises(KeyboardInterrupt), folders.new_version(
        spark, folder
    ) as version_path:
        spark.range(9).write.csv(version_path, mode="append", header=True)
        raise KeyboardInterrupt
    assert read_csv(spark, folder, "id bigint").count() == 2
    write_csv(spark.range(3), folder)
    assert read_csv(spark, folder, "id bigint").count() == 3


def test_read_shards_prunes_partitions_outside_date_range(spark, store, tmp_path):
    events = store.read("archive_events")
    date_range = DateRange.parse("2019-01-02..2019-12-31")
    write_shards(events, str(tmp_path / "shards"))
    for file in tmp_path.glob("shards/*/month=2018-*/*.parquet"):
        file.write_text("deliberately corrupted for the test")
    expected = events.filter(
        date_range.covers("created_at") & (col("type") == "IssuesEvent")
    )
    assert_same_rows(
        read_shards(spark, str(tmp_path / "shards"), date_range, "IssuesEvent").drop(
            "fields"
        ),
        expected,
    )


def test_shredded_shards_preserve_fields_and_malformed_payloads(spark, store, tmp_path):
    events = store.read("archive_events")
    write_shards(events, str(tmp_path / "shards"))
    shards = read_shards(
        spark, str(tmp_path / "shards"), DateRange.parse("2000-01-01..2030-01-01")
    )
    assert_same_rows(shards.drop("fields"), events)
    assert not shards.filter("payload IS NOT NULL AND NOT fields.is_object").isEmpty()
    for operator in (archive.payload_fields, archive.label_archive):
        assert_same_rows(operator(shards), operator(events))


def test_merged_prs_prunes_text_columns_from_shards(spark, store, tmp_path):
    events = store.read("archive_events")
    write_shards(events, str(tmp_path / "shards"))
    for file in tmp_path.glob("shards/*/*/*.parquet"):
        # Deliberately corrupt the text column chunks in a copy that has no checksum file.
        data = bytearray(file.read_bytes())
        row_group = pq.read_metadata(file).row_group(0)
        for chunk in map(row_group.column, range(row_group.num_columns)):
            if chunk.path_in_schema in ("payload", "fields.body", "fields.title"):
                start = chunk.dictionary_page_offset or chunk.data_page_offset
                data[start : start + chunk.total_compressed_size] = bytes(
                    chunk.total_compressed_size
                )
        copy_path = tmp_path / "damaged" / file.relative_to(tmp_path / "shards")
        copy_path.parent.mkdir(parents=True, exist_ok=True)
        copy_path.write_bytes(data)
        (copy_path.parents[1] / "_PUBLISHED").touch()
    corrupted = read_shards(spark, str(tmp_path / "damaged"), archive.MERGE_DAYS)
    assert_same_rows(archive.merged_prs(corrupted), archive.merged_prs(events))
    with pytest.raises(SPARK_ERRORS):
        archive.extract_closed_issues(corrupted).collect()


def test_strict_tables_fail_on_missing_column(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "repos.parquet"))
    with pytest.raises(ValueError, match="repos lacks the column.*github_repo_id"):
        Tables(spark, str(tmp_path), strict=True).read("repos")


def test_jdbc_reads_are_partitioned_by_id_range(spark):
    calls = []

    def fake_jdbc(url, relation, *partitioning, properties):
        calls.append((relation, *partitioning))
        if partitioning:
            return make_table_df(spark, "app_users", [{"id": 5}]).withColumn(
                "points_total", lit(0)
            )
        return make_df(spark, "lowest bigint, highest bigint", [(5, 90)])

    session = SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc))
    users = DatabaseTables(
        session, "jdbc:made-up", relations={"app_users": "users"}, connections=4
    ).read("app_users")
    assert calls[-1] == ("users", "id", 5, 91, 4)
    assert_same_rows(users, make_table_df(spark, "app_users", [{"id": 5}]))


@pytest.mark.parametrize("bucket_rows", [1, 24])
def test_store_applies_changes_in_order(spark, tmp_path, bucket_rows):
    store = Store(spark, str(tmp_path), bucket_rows=bucket_rows)
    table = "contributor_experience"
    store.commit(Change(INSERT, table, make_experience_df(spark, ("a", 1), (None, 1))))
    first_snapshot = store.read(table)
    store.commit(
        Change(INSERT, table, make_experience_df(spark, ("b", 1))),
        Change(UPSERT, table, make_experience_df(spark, (None, 2))),
    )
    store.commit(
        Change(DELETE, table, make_experience_df(spark, ("a", 0))),
        Change(UPSERT, table, make_experience_df(spark, ("b", 3))),
    )
    assert stored_experience(store) == [(None, 2), ("b", 3)]
    store.commit(Change(UPSERT, table, make_experience_df(spark, ("a", 4))))
    assert stored_experience(store) == [(None, 2), ("a", 4), ("b", 3)]
    store.commit(Change(REPLACE, table, make_experience_df(spark, ("c", 5))))
    assert stored_experience(store) == [("c", 5)]
    assert collect_tuples(first_snapshot, "contributor", "merged_prs") == [
        (None, 1),
        ("a", 1),
    ]


def test_change_rewrites_only_affected_bucket(spark, tmp_path):
    store = Store(spark, str(tmp_path), bucket_rows=4)
    table = "contributor_experience"
    expected = {f"{i:02}": 0 for i in range(30)}
    store.commit(Change(REPLACE, table, make_experience_df(spark, *expected.items())))
    steps = zip(
        [UPSERT, DELETE, INSERT, DELETE, UPSERT, DELETE, UPSERT],
        ["01", "02", "30", "01", "02", "30", "03"],
    )
    for i, (action, key) in enumerate(steps, 1):
        files_before = set(store.read(table).inputFiles())
        store.commit(Change(action, table, make_experience_df(spark, (key, i))))
        assert (
            len(files_before - set(store.read(table).inputFiles()))
            == 1
            < len(files_before)
            <= 8
        )
    del expected["01"]
    assert dict(stored_experience(store)) == expected | {"02": 5, "03": 7}
    bucket_df = store.read_for(
        table, make_experience_df(spark, ("03", 0)).select("contributor")
    )
    assert len(bucket_df.inputFiles()) == 1 and ("03", 7) in collect_tuples(
        bucket_df, "contributor", "merged_prs"
    )


def test_appending_sequential_ids_rewrites_few_buckets(spark, tmp_path):
    store = Store(spark, str(tmp_path), bucket_rows=4000)
    store.commit(Change(INSERT, "notifications", spark.range(60_000)))
    files_before = set(store.read("notifications").inputFiles())
    store.commit(Change(INSERT, "notifications", spark.range(60_000, 61_000)))
    assert (
        len(files_before - set(store.read("notifications").inputFiles())) <= 2
        and len(files_before) > 10
    )
    assert store.read("notifications").count() == 61_000


def test_resize_tables_rebuckets_oversized_table(spark, tmp_path):
    store = Store(spark, str(tmp_path), bucket_rows=10)
    for ids in (spark.range(5), spark.range(5, 55)):
        store.commit(Change(INSERT, "predicted_issues", ids))
    assert collect_tuples(resize_tables(store).rows, "*") == [
        ("predicted_issues", 55, 6)
    ]
    assert resize_tables(store).rows.isEmpty()
    assert_same_rows(store.read("predicted_issues"), spark.range(55))


def test_subsequent_commits_skip_max_id_scan_and_version_listing(
    spark, store, monkeypatch
):
    store.commit(
        build_insert_change(
            store, "repos", make_table_df(spark, "repos", [{"name": "first"}]), ["name"]
        )
    )
    reopened = Store(spark, store.folder, store.source)
    monkeypatch.setattr(folders, "_VERSION_PATTERN", "matches nothing")
    monkeypatch.delattr(Store, "read")
    reopened.commit(
        build_insert_change(
            reopened,
            "repos",
            make_table_df(spark, "repos", [{"name": "second"}]),
            ["name"],
        )
    )
    assert (get_max_id(store, "repos"), get_max_id(reopened, "repos")) == (11, 12)


def test_commit_that_loses_publish_race_is_rejected(spark, tmp_path, monkeypatch):
    slow_writer = Store(spark, str(tmp_path))
    fast_writer = Store(spark, str(tmp_path))
    write_text = folders.write_text

    def inject_commit_before_rename(session, path, text):
        write_text(session, path, text)
        if path.endswith(".own"):
            monkeypatch.undo()
            fast_writer.commit(
                Change(
                    INSERT,
                    "contributor_experience",
                    make_experience_df(spark, ("quick", 1)),
                )
            )

    monkeypatch.setattr(folders, "write_text", inject_commit_before_rename)
    with pytest.raises(ConcurrentCommitError):
        slow_writer.commit(
            Change(
                INSERT, "contributor_experience", make_experience_df(spark, ("slow", 1))
            )
        )
    assert stored_experience(Store(spark, str(tmp_path))) == [("quick", 1)]


def test_concurrent_commits_do_not_lose_updates(spark, tmp_path):
    def increment_counter(_):
        store = Store(spark, str(tmp_path))
        num_commits = 0
        while num_commits < 3:
            with suppress(ConcurrentCommitError):
                store.commit(Counter("total", store.counters.get("total", 0) + 1))
                num_commits += 1
            store.refresh()

    run_in_parallel(spark, increment_counter, range(5))
    assert Store(spark, str(tmp_path)).counters == {"total": 15}


def test_failed_commit_leaves_tables_unchanged(spark, store):
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("bigint").alias("id")
    )
    with pytest.raises(SPARK_ERRORS):
        store.commit(
            Change(
                INSERT, "contributor_experience", make_experience_df(spark, ("a", 1))
            ),
            Change(INSERT, "repos", failing_df),
        )
    assert stored_experience(store) == []
    assert_same_rows(store.read("repos"), store.source.read("repos"))


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    slow_writer = Store(spark, str(tmp_path))
    fast_writer = Store(spark, str(tmp_path))
    fast_writer.commit(
        Change(
            INSERT, "contributor_experience", make_experience_df(spark, ("quick", 1))
        )
    )
    late_change = Change(
        INSERT, "contributor_experience", make_experience_df(spark, ("slow", 1))
    )
    with pytest.raises(ConcurrentCommitError):
        slow_writer.commit(late_change)
    slow_writer.refresh()
    slow_writer.commit(late_change)
    assert stored_experience(Store(spark, str(tmp_path))) == [("quick", 1), ("slow", 1)]


def test_new_ids_start_above_dangling_foreign_keys(store):
    assert store.read("repos").agg(F.max("id")).first()[0] == 8
    assert get_max_id(store, "repos") == 10


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.scratch_folder(spark, "test").startswith(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized = scratch.materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and materialized.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
