"""Allow or block URLs using rules, falling back to link graph scores when no rule matches.

Rule verdicts determine the seed hosts. Trust propagates from allowed hosts along outgoing links, as in
TrustRank (Gyöngyi et al., 2004). Distrust propagates backwards from blocked hosts to the hosts
that link to them, as in Anti-Trust Rank (Krishnan and Raj, 2006). Both are personalised PageRank.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from issuemill.llm.columns import ascii_lower
from issuemill.llm.page_rank import page_rank
from issuemill.operators.keyed import lookup_join
from issuemill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_SIGNALS = ["trust", "distrust"]
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the blocking threshold.

    Each host propagates a ``damping`` fraction of the score it receives, until every host's residual
    for each signal is below ``tolerance``. A host is blocked if its distrust exceeds its trust by more
    than ``threshold``. All values are relative to a seed score of 1.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Scores only settle with a damping below 1 and a positive tolerance"
            )


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from (verdict, host, path) tuples."""
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages_df`` has ``page_id``, ``url`` and ``html``; ``rules_df`` has ``verdict``, ``host`` and ``path``
    and may be of any size. A rule matches its host and all subdomains by path prefix. The longest rule
    takes precedence, with ties broken by the longer host and then in favour of blocking. If no rule
    matches, the host's scores determine the verdict. Propagation stops early once no verdict can
    change; use ``compute_host_scores`` for fully converged scores.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null HTML has no
    links. Every row is classified, including duplicates. Extra columns and rules containing a null are
    ignored. Empty input returns no rows, and HTML is scanned in full regardless of length.
    """
    urls_df = pages_df.select(
        "page_id", _host().alias("host"), _url_part(2).alias("path")
    )
    host_rules_df = materialize(
        _rules_by_host(urls_df.select("host").distinct(), rules_df)
    )
    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    with_rule_df = lookup_join(urls_df, host_rules_df, "host").select(
        *urls_df.columns, best_rule.alias("rule")
    )

    # A host's seed scores are the fractions of its pages that the rules allow and block.
    allowed_fraction, blocked_fraction = (
        count_if(col("rule.verdict") == verdict) / count("*")
        for verdict in (ALLOW, BLOCK)
    )
    seeds_df = materialize(
        with_rule_df.groupBy("host").agg(
            allowed_fraction.alias("trust"), blocked_fraction.alias("distrust")
        )
    )
    host_scores_df = compute_host_scores(
        extract_host_links(pages_df), seeds_df, propagation, until_decided=True
    )
    scored_df = lookup_join(with_rule_df, host_scores_df, "host").fillna(0, _SIGNALS)

    graph_verdict = when(
        col("distrust") - col("trust") > propagation.threshold, BLOCK
    ).otherwise(ALLOW)
    rule = concat("rule.host", "rule.path")
    verdict = coalesce("rule.verdict", graph_verdict)
    return scored_df.select(
        *urls_df.columns,
        rule.alias("rule"),
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Extract distinct cross-host links (``origin`` to ``target``) from the pages' anchor tags."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links_df = pages_df.select(
        _host().alias("origin"), explode(targets).alias("target")
    )
    links_df = links_df.withColumn("target", ascii_lower(col("target")))
    return links_df.filter(
        (col("origin") != "") & (col("origin") != col("target"))
    ).distinct()


def compute_host_scores(
    links_df: DataFrame,
    seeds_df: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
    until_decided: bool = False,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached by either signal.

    ``seeds_df`` has the same three columns. A score is the seed value plus the contributions from paths
    of any length. This is personalised PageRank, scaled so that seeds keep their values and the same
    threshold works for any graph size. ``until_decided`` enables early stopping: a host's residual may
    exceed the tolerance as long as it cannot move the host across the threshold.
    """
    # Propagate both signals in the same iterations, using a forward and a reversed copy of the graph.
    forward_edges_df = links_df.select(
        lit("trust").alias("signal"),
        col("origin").alias("host"),
        col("target").alias("next"),
    )
    edges_df = forward_edges_df.union(
        links_df.select(lit("distrust"), "target", "origin")
    )
    seeds_df = seeds_df.unpivot("host", _SIGNALS, "signal", "score").filter(
        col("score") > 0
    )
    should_stop = partial(_is_decided if until_decided else _has_converged, propagation)
    scores_df = page_rank(
        edges_df, seeds_df, _SIGNALS, propagation.damping, should_stop
    )
    # Round away floating-point differences caused by nondeterministic summation order.
    return scores_df.groupBy("host").agg(
        *(
            F.round(zeroifnull(_signal_value(signal, "score")), 9).alias(signal)
            for signal in _SIGNALS
        )
    )


def _signal_value(signal: str, column: str) -> Column:
    """Aggregate a host's value for one signal, or null if the signal has not reached the host."""
    return F.sum(when(col("signal") == signal, col(column)))


def _has_converged(
    propagation: PropagationConfig, scores: DataFrame, to_unreached: float
) -> bool:
    return (
        to_unreached < propagation.tolerance
        and scores.filter(col("to_come") >= propagation.tolerance).isEmpty()
    )


def _is_decided(
    propagation: PropagationConfig, scores: DataFrame, to_unreached: float
) -> bool:
    """Return whether every host has either converged or has too small a residual to cross the threshold."""
    if to_unreached >= max(abs(propagation.threshold), propagation.tolerance):
        return False
    margin = (
        zeroifnull(_signal_value("distrust", "score"))
        - zeroifnull(_signal_value("trust", "score"))
        - propagation.threshold
    )
    opposing_residual = when(margin > 0, _signal_value("trust", "to_come")).otherwise(
        _signal_value("distrust", "to_come")
    )
    is_undecided = coalesce(opposing_residual, lit(to_unreached)) >= greatest(
        F.abs(margin), lit(propagation.tolerance)
    )
    return (
        scores.groupBy("host")
        .agg(is_undecided.alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _rules_by_host(hosts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, as structs that sort by precedence."""
    rules_df = (
        rules_df.select("verdict", ascii_lower(col("host")).alias("host"), "path")
        .dropna()
        .distinct()
    )
    label_count = size(split("host", r"\."))
    max_depth = rules_df.agg(F.max(label_count)).first()[0] or 1
    depths_df = hosts_df.select(
        "host",
        explode(sequence(lit(1), least(label_count, lit(max_depth)))).alias("depth"),
    )
    domains_df = depths_df.select(
        "host", expr("substring_index(host, '.', -depth)").alias("domain")
    )

    lengths = (length("host") + length("path")).alias("length"), length("host").alias(
        "host_length"
    )
    rules_df = rules_df.select(
        col("host").alias("domain"),
        struct(*lengths, "verdict", "host", "path").alias("rule"),
    )
    return (
        lookup_join(domains_df, rules_df, "domain", "inner")
        .groupBy("host")
        .agg(collect_list("rule").alias("rules"))
    )


def _url_part(group_index: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group_index), lit(""))


def _host() -> Column:
    return ascii_lower(_url_part(1))
