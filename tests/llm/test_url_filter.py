"""Tests for URL rule matching, link extraction and trust propagation. All hosts are fictitious."""

import numpy as np
import pytest

from martwright.llm.queries import URL_RULES
from martwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_pages,
    propagate_trust,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, make_df


def pages(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def make_linked_pages(spark, links):
    html = {
        host: "".join(f"<a href=//{target}/>" for target in targets)
        for host, targets in links.items()
    }
    return pages(
        spark, [(1, f"http://{host}/", anchors) for host, anchors in html.items()]
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/x?y#z",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("x://net/fr/1?u=http://example.com/", "net", "/fr/1", "net/fr/", BLOCK),
        ("http://É.example.org?q=/es/", "É.example.org", "", None, ALLOW),
        ("http://example.com:80/en/\nx", "example.com:80", "/en/\nx", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]

    classified = classify_pages(
        pages(spark, [(None, url, url and "<a " * 50_000) for url, *_ in cases]),
        URL_RULES,
    )

    assert_same_rows(
        classified.select("host", "path", "rule", "verdict").collect(),
        [case[1:] for case in cases],
    )


def test_hosts_without_matching_rule_are_classified_by_links(spark):
    links = {
        "good.test": '<a href="https://cited.test/">',
        "cited.test": "<a href=//spam.test/>",
        "spam.test": "",
        "farm.test": "<A class='x' HREF='http://SPAM.test/a'><a href='/own'>",
        "feeder.test": '<a href="http://farm.test">',
        "quiet.test": '<!-- <a href="http://spam.test/"> --><script>"<a href=//spam.test>"</script>',
        "fan.test": '<a href="http://listed.test/">',
    }
    pages_df = pages(
        spark, [(1, f"http://{host}/", html) for host, html in links.items()]
    )
    blocklist_df = make_df(
        spark, "host string, verdict string", [("Listed.test", BLOCK)]
    )

    classified = classify_pages(
        pages_df,
        [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")],
        blocklist_df,
    ).collect()

    assert {row.host for row in classified if row.verdict == BLOCK} == {
        "spam.test",
        "farm.test",
        "feeder.test",
        "fan.test",
    }
    assert {row.host: row.distrust for row in classified}[
        "feeder.test"
    ] == pytest.approx(0.85 / 2 * 0.85)


@pytest.mark.parametrize("verdict", [ALLOW, BLOCK])
def test_unrelated_seeds_do_not_affect_verdicts(spark, verdict):
    links = {
        "spam.test": [],
        "farm.test": ["spam.test"],
        "feeder.test": ["farm.test"],
        "far.test": ["feeder.test"],
        "good.test": ["friend.test"],
        "friend.test": ["cited.test"],
        "cited.test": ["spam.test"],
    }
    unrelated = {f"site{n}.crowd": [] for n in range(3000)}
    rules = [
        UrlRule(ALLOW, "good.test"),
        UrlRule(BLOCK, "spam.test"),
        UrlRule(verdict, "crowd"),
    ]

    baseline = classify_pages(make_linked_pages(spark, links), rules).collect()
    actual = (
        classify_pages(make_linked_pages(spark, links | unrelated), rules)
        .filter("host LIKE '%.test'")
        .collect()
    )

    blocked = {row.host for row in actual if row.verdict == BLOCK}
    assert blocked == {"spam.test", "farm.test", "feeder.test", "far.test"}
    assert_same_rows(actual, baseline)


@pytest.mark.parametrize(("threshold", "verdict"), [(0.10101, BLOCK), (0.10102, ALLOW)])
def test_distrust_near_threshold_iterates_until_verdict_is_stable(
    spark, threshold, verdict
):
    # The distrust score of ring.test converges to 0.1 + 0.1^3 + 0.1^5 + ... = 0.101010...
    pages_df = make_linked_pages(
        spark, {"spam.test": ["ring.test"], "ring.test": ["spam.test"]}
    )

    classified = classify_pages(
        pages_df, [UrlRule(BLOCK, "spam.test")], threshold=threshold, damping=0.1
    )

    assert classified.filter("host = 'ring.test'").first().verdict == verdict


def test_equal_trust_and_distrust_terminates_and_allows_host(spark):
    cycle = {
        "good.test": ["torn.test"],
        "torn.test": ["spam.test"],
        "spam.test": ["good.test"],
    }
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")]

    classified = classify_pages(
        make_linked_pages(spark, cycle), rules, threshold=0.005, damping=0.01
    )

    tied_row = classified.filter("host = 'torn.test'").first()
    assert tied_row.verdict == ALLOW and tied_row.trust == tied_row.distrust > 0.005


def test_scores_satisfy_pagerank_equations(spark):
    links = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (1, 3)]
    graph = make_df(
        spark, "host string, target string", [map(str, link) for link in links]
    )
    seeds = make_df(spark, "host string, verdict string", [("0", ALLOW), ("3", BLOCK)])

    scores = np.array(
        [
            row[1:]
            for row in sorted(
                propagate_trust(graph, seeds, damping=0.3, tolerance=0.005).collect()
            )
        ]
    )

    adjacency = np.zeros((4, 4))
    adjacency[tuple(zip(*links))] = 1
    for actual, edges, seed in zip(scores.T, (adjacency, adjacency.T), (0, 3)):
        transition = (edges / edges.sum(axis=1, keepdims=True)).T
        assert actual == pytest.approx(
            np.linalg.solve(np.eye(4) - 0.3 * transition, np.eye(4)[seed]), abs=0.005
        )
