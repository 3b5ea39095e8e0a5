"""URLs are classified by matching rules, falling back to link graph scores when no rule matches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from issuemill.llm import page_rank, queries, url_filter
from issuemill.sources.scratch import materialize
from tests.builders import make_df, collect_tuples
from tests.comparison import executed_plan
from tests.llm.corpora import sample_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def apply_url_rules(spark, pages, rules=queries.URL_RULES):
    pages_df = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages))
    return url_filter.classify_urls(pages_df, url_filter.build_rule_table(spark, rules))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://example.com/en/1#top": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://b.example.com/EN/": ("b.example.com", "/EN/", "com/", "allow"),
        "https://bare.com?next=://x.net/es/": ("bare.com", "", None, "allow"),
        "https://É.net/es/\n": ("É.net", "/es/\n", "net/es/", "block"),
        "https://c.net:80/fr/": ("c.net:80", "/fr/", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://" + "a." * 20_000 + "org": ("a." * 20_000 + "org", "", None, "allow"),
    }
    pages = [(page_id, url, None) for page_id, url in enumerate(cases)]
    expected = [(page_id, *verdict) for page_id, verdict in enumerate(cases.values())]
    actual = collect_tuples(
        apply_url_rules(spark, pages + pages[-2:-1]),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == sorted(expected + expected[-2:-1])


def test_rule_ties_prefer_longer_host_then_block_action(spark):
    rules = [
        ("block", "org", "/ab"),
        ("allow", "x.org", "/"),
        ("allow", "y.io", ""),
        ("block", "Y.io", ""),
    ]
    rules.append((None, "io", ""))
    pages = [(1, "http://x.org/ab", ""), (None, "http://y.io", "")]
    assert collect_tuples(apply_url_rules(spark, pages, rules), "rule", "verdict") == [
        ("x.org/", "allow"),
        ("y.io", "block"),
    ]


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    html_by_host = {
        "bad.org": "<a href='https://victim.org/'>",
        "farm.org": '<A class=x HREF="//BAD.org/buy">one</A> <a href="/local">two</a> <a href=http://farm.org>',
        "feeder.org": "<a href=http://farm.org>" * 3,
        "vouched.org": '<a\nhref = "http://worse.org?x">',
        "good.org": '<a href="https://vouched.org">',
        "victim.org": '<img src="http://bad.org"> <a data-href="http://bad.org">',
        "worse.org": None,
    }
    rules = [
        ("block", "bad.org", "/"),
        ("block", "worse.org", "/"),
        ("allow", "good.org", "/"),
    ]
    verdicts = apply_url_rules(
        spark,
        [(0, f"https://{host}/", html) for host, html in html_by_host.items()],
        rules,
    )
    assert collect_tuples(
        verdicts.filter("rule IS NULL"), "host", "verdict", "trust", "distrust"
    ) == [
        ("farm.org", "block", 0, 0.85),
        ("feeder.org", "block", 0, 0.7225),
        ("victim.org", "allow", 0, 0),
        ("vouched.org", "allow", 0.85, 0.85),
    ]


def test_small_distrust_contributions_from_hub_accumulate_downstream(spark):
    link_farms = [f"farm{i}.org" for i in range(1000)]
    html_by_host = {
        "bad.org": None,
        "feeder.org": "".join(f"<a href=//{farm}>" for farm in link_farms),
    }
    html_by_host |= dict.fromkeys(link_farms, "<a href=//bad.org>")
    pages = [(0, f"https://{host}/", html) for host, html in html_by_host.items()]
    feeder_df = apply_url_rules(spark, pages, [("block", "bad.org", "/")]).filter(
        "host = 'feeder.org'"
    )
    assert collect_tuples(feeder_df, "verdict", "distrust") == [("block", 0.7225)]


@pytest.mark.parametrize("piece_edges", [3, 10_000])
def test_scores_match_exact_page_rank_on_graph_with_cycles_and_hub(
    spark, monkeypatch, piece_edges
):
    monkeypatch.setattr(page_rank, "_PIECE_EDGES", piece_edges)
    rng = random.Random(4)
    num_hosts = 30
    damping = 0.3
    edges = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    }
    seeds = np.array(
        [[rng.choice([0, 0, 0.5, 1]) for _ in range(2)] for _ in range(num_hosts)],
        float,
    )
    scores = url_filter.compute_host_scores(
        make_df(
            spark,
            "origin string, target string",
            [(f"{origin:02}", f"{target:02}") for origin, target in edges],
        ),
        make_df(
            spark,
            "host string, trust double, distrust double",
            [(f"{n:02}", *seed) for n, seed in enumerate(seeds)],
        ),
        url_filter.PropagationConfig(damping, tolerance=1e-4),
    )
    actual = np.zeros_like(seeds)
    for host, *host_scores in collect_tuples(scores, "host", "trust", "distrust"):
        actual[int(host)] = host_scores
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for signal, graph in enumerate((adjacency, adjacency.T)):
        transitions = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T, seeds[:, signal]
        )
        assert actual[:, signal] == pytest.approx(expected, abs=2e-4)


def make_linked_host_pairs(spark, num_hosts):
    """Return the edges of mutually linked host pairs and a seed score for each host."""
    edges = spark.range(num_hosts).selectExpr(
        "'trust' AS signal", "string(id) AS host", "string(id ^ 1) AS next"
    )
    return edges, edges.selectExpr("signal", "host", "1d AS score")


def test_residual_bound_holds_and_is_independent_of_graph_size(spark):
    bounds = []

    def should_stop(scores, unreached_bound):
        bounds.append(
            (
                *scores.selectExpr(
                    "min(score + to_come)", "max(score + to_come)"
                ).first(),
                unreached_bound,
            )
        )
        return len(bounds) == 2

    page_rank.page_rank(
        *make_linked_host_pairs(spark, 2000), ["trust"], 0.85, should_stop
    )
    assert bounds == [pytest.approx((1 / 0.15, 1 / 0.15, 0))] * 2


def test_iteration_shuffles_score_deltas_but_not_edges(spark):
    edges, seeds = make_linked_host_pairs(spark, 50)
    graph = page_rank._Graph.of(edges, 0.85)
    plan = executed_plan(
        graph.step(materialize(seeds.withColumnRenamed("score", "gain")))
    )
    graph.lists.unpersist()
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_propagation_stops_early_once_no_verdict_can_change(spark):
    pages = [
        (1, "http://bad.org/", "<a href=//ally.org>"),
        (2, "http://ally.org/", "<a href=//bad.org>"),
    ]
    ally_df = apply_url_rules(spark, pages, [("block", "bad.org", "/")]).filter(
        "page_id = 2"
    )
    assert collect_tuples(ally_df, "verdict", "distrust") == [
        ("block", pytest.approx(sum(0.85**hops for hops in (1, 3, 5, 7))))
    ]


def test_distrust_keeps_propagating_to_unreached_hosts(spark):
    links = make_df(
        spark,
        "origin string, target string",
        [(str(host + 1), str(host)) for host in range(10)],
    )
    seeds = make_df(
        spark, "host string, trust double, distrust double", [("0", 0.0, 1.0)]
    )
    scores = url_filter.compute_host_scores(
        links, seeds, url_filter.PropagationConfig(damping=0.95), until_decided=True
    )
    assert collect_tuples(scores.filter("host = '10'"), "distrust") == [
        (pytest.approx(0.95**10),)
    ]


def test_handles_empty_inputs_and_rejects_invalid_damping(spark):
    assert apply_url_rules(spark, []).isEmpty()
    assert collect_tuples(
        apply_url_rules(spark, [(1, "http://a.org/", "")], []), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(ValueError, match="settle"):
        url_filter.PropagationConfig(damping=1)


def test_sample_page_rules_match_brute_force_search(spark, sample_dir):
    actual = collect_tuples(
        queries.classify_page_urls(spark, sample_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    pages = sample_rows(sample_dir, "pages", "page_id", "url")
    for (page_id, url), (actual_id, host, path, rule, verdict) in zip(
        pages, actual, strict=True
    ):
        matching_rules = [
            (domain + prefix, action)
            for action, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        assert page_id == actual_id and f"://{host}{path}" in url.lower()
        assert (rule, verdict) == max(
            matching_rules, key=lambda match: len(match[0]), default=(None, verdict)
        )
