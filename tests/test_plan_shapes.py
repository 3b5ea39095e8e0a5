"""Properties of the physical plans that matter on a large cluster and that small data would not reveal."""

from __future__ import annotations

import re

import pytest

from issuemill.operators.webhooks import route_deliveries
from issuemill.plans import (
    archive,
    corpus,
    enrollments,
    entities,
    recommendations,
    rewards,
)
from issuemill.plans.context import SAMPLE_POLICY
from issuemill.sources.store import INSERT, Change
from tests.builders import make_delivery, make_table_df, collect_tuples
from tests.comparison import executed_plan


@pytest.fixture(autouse=True)
def long_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", 2000)


def test_type_and_date_filters_are_pushed_down_to_archive_scan(spark, awkward_dir):
    plan = executed_plan(archive.contributor_experience(spark, awkward_dir))
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)
    assert (
        "EqualTo(type,PullRequestEvent)" in pushed_filters
        and "LessThan(created_at" in pushed_filters
    )
    assert "repo" not in plan.partition("ReadSchema")[2]


@pytest.mark.parametrize(
    "query",
    [
        archive.closed_issues,
        archive.extract_payload_fields,
        corpus.label_by_tags,
        entities.screen_deliveries,
    ],
)
def test_json_is_parsed_once_per_row(spark, awkward_dir, query):
    assert executed_plan(query(spark, awkward_dir)).count("parseJson") == 1


def test_padded_secret_is_not_exposed_in_plans(spark, awkward_dir, capsys):
    assert not spark.conf.get("spark.sql.redaction.string.regex", None)
    validated_df = entities.screen_deliveries(spark, awkward_dir)
    validated_df.toArrow()
    for mode in ("extended", "formatted", "cost", "codegen"):
        validated_df.explain(mode)
    assert not re.search("[0-9A-F]{64}|6{8}|(54, ?){8}", capsys.readouterr().out)


def test_duplicate_json_keys_are_accepted_regardless_of_session_config(
    spark, configure
):
    configure("spark.sql.variant.allowDuplicateKeys", False)
    deliveries_df = make_table_df(
        spark,
        "webhook_deliveries",
        [make_delivery(1, "ping", '{"action": "first", "action": "last"}')],
    )
    assert collect_tuples(
        route_deliveries(deliveries_df, SAMPLE_POLICY), "verdict", "action"
    ) == [("ok", "last")]


def test_small_batch_pushes_down_delivery_id_filter(spark, store):
    seen_df = make_table_df(spark, "applied_merges", [{"delivery_id": "d2", "seq": 1}])
    store.commit(Change(INSERT, "applied_merges", seen_df))
    deliveries_df = make_table_df(
        spark, "webhook_deliveries", [make_delivery(seq, "ping", {}) for seq in (2, 3)]
    )
    routed_df = route_deliveries(
        deliveries_df, SAMPLE_POLICY, [], seen=store.read("applied_merges")
    )
    assert re.search(
        r"PushedFilters: .*In\(delivery_id, \[d2,d3\]\)", executed_plan(routed_df)
    )
    assert collect_tuples(routed_df, "seq", "route") == [
        (2, "duplicate"),
        (3, "ignored"),
    ]


def test_feed_shuffles_titles_only_for_recommended_issues(
    spark, awkward_dir, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(executed_plan(df)) or original_checkpoint(df),
    )
    final_plan = executed_plan(recommendations.recommend_issues(spark, awkward_dir))

    schemas = re.findall(r"ReadSchema: (\S+)", "".join(plans))
    assert schemas and not any(
        "description" in schema or "embedding" in schema for schema in schemas
    )
    # Titles are scanned once, and a broadcast semi join filters them to the recommended issues before the shuffle.
    [plan_above_scan] = re.findall(
        r"(?s)(.*)FileScan parquet \[[^\]]*title", "".join(plans)
    )
    assert sum("title" in schema for schema in schemas) == 1
    assert re.search(
        "BroadcastHashJoin .* LeftSemi",
        plan_above_scan.rpartition("Exchange hashpartitioning")[2],
    )
    assert "BroadcastHashJoin" in final_plan and "SortMergeJoin" not in final_plan


@pytest.mark.parametrize(
    "query",
    [
        archive.export_null_profile,
        corpus.harvest_summary,
        enrollments.match_prs_by_reference,
        entities.check_constraints,
        recommendations.page_recommendations,
        rewards.user_profiles,
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, awkward_dir, configure, query):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        executed_plan(query(spark, awkward_dir)),
    )
