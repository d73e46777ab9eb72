"""Allow or block web pages using URL rules, falling back to host link-graph scores when no rule matches.

Trust propagates from trusted hosts along outgoing links, as in personalized PageRank. Distrust
propagates backward from blocked hosts to the hosts that link to them. A host is blocked when its
distrust reaches a threshold and exceeds its trust.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from martwright.llm.frames import store, store_with_metrics
from martwright.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
_URL_REGEX = r"://([^/?#]*)([^?#]*)"
# Comments and scripts are consumed without a capture, so links inside them are ignored.
_LINKED_HOST_REGEX = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++))"""
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase host, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    threshold: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each ``(page_id, url, html)`` row by its longest matching rule, falling back to its host's scores.

    A host is a trust or distrust seed if the rules allow or block a majority of its pages. ``seeds``
    can supply any number of additional ``(host, verdict)`` rows. See :func:`propagate_trust` for how
    scores are computed.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and
    ``distrust``. Among rules of equal length, the first listed takes precedence. A URL that is null or
    lacks ``://`` has an empty host and path and is allowed, like any host with no distrust. Null HTML
    has no links, and long HTML is not truncated. Duplicate rows are each classified, while links
    between hosts are deduplicated. Empty input produces empty output.
    """
    url = coalesce("url", lit(""))
    parsed_pages = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _URL_REGEX, 1)).alias("host"),
        regexp_extract(url, _URL_REGEX, 2).alias("path"),
        "html",
    )
    pages_with_rules = store(
        parsed_pages.select(
            "page_id", "host", "path", _match_longest_rule(rules).alias("fit")
        )
    )
    seed_hosts = _derive_seed_hosts(pages_with_rules)
    if seeds is not None:
        seed_hosts = seed_hosts.union(
            seeds.select(_ascii_lower(col("host")), "verdict")
        )
    host_scores = propagate_trust(
        extract_host_links(parsed_pages), seed_hosts, damping, tolerance, threshold
    )

    scored_pages = lookup(pages_with_rules, host_scores, ["host"]).fillna(
        0.0, ["trust", "distrust"]
    )
    is_suspect = _is_suspect(col("trust"), col("distrust"), threshold)
    verdict = coalesce("fit.verdict", when(is_suspect, BLOCK).otherwise(ALLOW))
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(host, target)`` edges from the links in ``html``, excluding links to the same host."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_REGEX), 1))
    links = pages.select("host", explode(targets).alias("target")).withColumn(
        "target", _ascii_lower(col("target"))
    )
    return links.filter("host != '' AND target != '' AND host != target").distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    threshold: float | None = None,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the ``(host, verdict)`` seeds.

    Each seed starts with a score of 1, so scores are comparable across graph sizes. In each iteration,
    a host distributes ``damping`` times its residual (the score it just received) evenly among its
    neighbors. All remaining iterations can therefore add at most ``damping / (1 - damping)`` times the
    total residual. Iteration stops when this bound is at most ``tolerance`` for both trust and distrust,
    so no score is underestimated by more than ``tolerance``, regardless of the number of seeds.

    If ``threshold`` is set, iteration continues while the remaining error could change a host's
    verdict. Only ties continue until the error falls below floating-point precision.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance above 0")
    forward_edge = struct(lit(ALLOW).alias("verdict"), "host", "target")
    reverse_edge = struct(
        lit(BLOCK).alias("verdict"),
        col("target").alias("host"),
        col("host").alias("target"),
    )
    edges = store(links.select(inline(array(forward_edge, reverse_edge))))
    key_cols = ["verdict", "host"]
    weighted_edges = store(
        lookup(
            edges,
            edges.groupBy(*key_cols).agg((damping / count("*")).alias("share")),
            key_cols,
        )
    )

    def compute_error_bound(verdict: str) -> Column:
        total_residual = F.sum(when(col("verdict") == verdict, col("fresh")))
        return coalesce(total_residual, lit(0.0)) * (damping / (1 - damping))

    bound_exprs = {
        "trust": compute_error_bound(ALLOW),
        "distrust": compute_error_bound(BLOCK),
    }
    initial_ranks = (
        seeds.select(*key_cols)
        .distinct()
        .withColumns({"score": lit(1.0), "fresh": lit(1.0)})
    )
    ranks, error_bounds = store_with_metrics(initial_ranks, **bound_exprs)
    while max(error_bounds.values()) > tolerance or (
        threshold is not None and _any_undecided(ranks, error_bounds, threshold)
    ):
        contribution = col("fresh") * col("share")
        messages = lookup(
            weighted_edges, ranks.filter("fresh > 0"), key_cols, "inner"
        ).select("verdict", "target", contribution, contribution)
        grouped_ranks = (
            ranks.withColumn("fresh", lit(0.0)).union(messages).groupBy(*key_cols)
        )
        ranks, error_bounds = store_with_metrics(
            grouped_ranks.agg(
                F.sum("score").alias("score"), F.sum("fresh").alias("fresh")
            ),
            **bound_exprs,
        )
    return store(_ranks_to_host_scores(ranks))


def _ranks_to_host_scores(ranks: DataFrame) -> DataFrame:
    host_scores = ranks.groupBy("host").pivot("verdict", [ALLOW, BLOCK]).sum("score")
    return host_scores.withColumnsRenamed({ALLOW: "trust", BLOCK: "distrust"}).fillna(
        0.0
    )


def _is_suspect(trust: Column, distrust: Column, threshold: float) -> Column:
    return (distrust >= threshold) & (distrust > trust)


def _any_undecided(
    ranks: DataFrame, error_bounds: dict[str, float], threshold: float
) -> bool:
    """Return whether any host's verdict differs between the best and worst case allowed by ``error_bounds``."""
    if max(error_bounds.values()) < math.ulp(threshold or 1.0):
        return False
    if error_bounds["distrust"] >= threshold and error_bounds["distrust"] > 0:
        # The remaining distrust could block a host that has not been reached yet and so is not in ``ranks``.
        return True
    trust = col("trust")
    distrust = col("distrust")
    is_suspect_best_case = _is_suspect(
        trust + error_bounds["trust"], distrust, threshold
    )
    is_suspect_worst_case = _is_suspect(
        trust, distrust + error_bounds["distrust"], threshold
    )
    return (
        not _ranks_to_host_scores(ranks)
        .filter(is_suspect_best_case != is_suspect_worst_case)
        .isEmpty()
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _derive_seed_hosts(pages_with_rules: DataFrame) -> DataFrame:
    def verdict_if_majority(verdict: str) -> Column:
        return when(2 * count_if(col("fit.verdict") == verdict) > count("*"), verdict)

    return (
        pages_with_rules.groupBy("host")
        .agg(
            coalesce(verdict_if_majority(ALLOW), verdict_if_majority(BLOCK)).alias(
                "verdict"
            )
        )
        .dropna()
    )
