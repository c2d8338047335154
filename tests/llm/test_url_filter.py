"""Tests for URL rule matching, and for trust propagation against dense-matrix PageRank. All hosts are fictitious."""

import random
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm.link_graph import PropagationConfig
from shiftledger.llm.url_filter import filter_urls, extract_host_edges, build_rule_table
from tests.building import row_multiset, table
from tests.llm.corpus import collect_by_id, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
SHORT_PROPAGATION = PropagationConfig(steps=3)


def reference_page_rank(adjacency, seeds, steps):
    seed_scores = np.isin(np.arange(len(adjacency)), seeds) / len(seeds)
    scores = seed_scores
    for _ in range(steps):
        scores = 0.15 * seed_scores + 0.85 * scores @ (
            adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
    return scores


def test_trust_propagates_forward_and_distrust_backward(spark):
    rng = random.Random(1)
    adjacency = np.zeros((40, 40))
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(90)]
    for source, target in pairs:
        adjacency[source, target] = source != target
    edges = table(
        spark,
        [*[map(str, pair) for pair in pairs * 2], (None, "1")],
        "source string, target string",
    )
    seeds = [
        ("0", True),
        ("1", True),
        ("1", True),
        ("2", True),
        ("2", False),
        ("3", False),
        (None, True),
        ("4", None),
    ]
    hosts = PropagationConfig(steps=7).judge_hosts(
        edges, table(spark, seeds, "host string, trusted boolean")
    )
    actual = collect_by_id(hosts, "trust", "distrust", "blocked", key="host")
    scores = np.array([actual.get(str(host), (0, 0))[:2] for host in range(40)])
    assert scores[:, 0] == pytest.approx(reference_page_rank(adjacency, [0, 1], 7))
    assert scores[:, 1] == pytest.approx(reference_page_rank(adjacency.T, [2, 3], 7))
    assert [actual[host][2] for host in "0123"] == [False, False, True, True]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/de/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/a": ("example.net", "/EN/a", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://a.internet/": ("a.internet", "/", None, "allow"),
        "http://bare.net?u=http://example.net/": ("bare.net", "", None, "allow"),
        "x://É.org/tie\nmore": ("É.org", "/tie\nmore", "org/tie", "block"),
        f"http://{'a.' * 5_000}net/": (f"{'a.' * 5_000}net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = add_conflicting_columns(
        table(spark, [(None, url, None) for url in cases] * 2, PAGE_SCHEMA),
        "host",
        "verdict",
        "record",
    )
    rules = build_rule_table(
        spark,
        allow=["Example.net/en/", "org/tie"],
        block=["net/", "net/", "org/tie", "/"],
    )
    verdicts = filter_urls(pages, rules, extract_host_edges(pages), SHORT_PROPAGATION)
    assert row_multiset(verdicts, "host", "path", "rule", "verdict") == Counter(
        [*cases.values()] * 2
    )


def test_falls_back_to_link_graph_when_no_rule_matches(spark):
    html_by_host = {
        "trusted.example": '<a href="http://endorsed.example/">',
        "bad.example": '<a href="http://victim.example/">',
        "farm.example": "<A rel=x HREF='//BAD.example?x'>",
        "feeder.example": "filler " * 100_000 + "<a href=https://farm.example>",
        "endorsed.example": '<a href="/local">',
        "victim.example": "",
        "quoting.example": '<!-- <a href="http://bad.example"> --><script>"<a href=//bad.example>"</script>',
        "best-casino.example": None,
        "casinology.example": None,
    }
    pages = table(
        spark,
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()],
        PAGE_SCHEMA,
    )
    rules = build_rule_table(spark, allow=["trusted.example"], block=["bad.example"])
    blocked = filter_urls(
        pages, rules, extract_host_edges(pages), SHORT_PROPAGATION
    ).filter("verdict = 'block'")
    blocked_by_graph = dict.fromkeys(
        ["farm.example", "feeder.example", "best-casino.example"]
    )
    assert collect_by_id(blocked, "rule", key="host") == {
        "bad.example": "bad.example",
        **blocked_by_graph,
    }


def test_handles_empty_pages_and_rules(spark):
    pages = table(spark, [], PAGE_SCHEMA)
    assert filter_urls(
        pages,
        build_rule_table(spark),
        extract_host_edges(pages),
        SHORT_PROPAGATION,
        suspect_words=(),
    ).isEmpty()
