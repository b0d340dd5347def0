"""Tests that matching rules determine the verdict, and that trust and distrust match a dense PageRank solution."""

import numpy as np
import pytest

from bidroster.llm import lookups, queries
from bidroster.llm.link_graph import extract_host_links, propagate_trust
from bidroster.llm.url_filter import classify_urls, build_rule_table
from tests.llm.corpora import PAGES_SCHEMA, add_conflicting_columns
from tests.support import create_df, sort_rows, rows

MANY_LABEL_HOST = "a." * 20_000 + "org"
EXPECTED_URL_RESULTS = {
    "https://WWW.Example.ORG/es/1?q=/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://É.com/de/x?to=http://a.org/": ("É.com", "/de/x", "com/de/", "block"),
    "://com/fr/\nx": ("com", "/fr/\nx", "com/fr/", "allow"),
    "http://bare.org?x/": ("bare.org", "", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    f"http://{MANY_LABEL_HOST}/": (MANY_LABEL_HOST, "/", "org/", "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_links_html(*hosts):
    return "".join(f'<a href="http://{host}/">link</a>' for host in hosts)


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    records = [
        (page_id, url, None)
        for i, url in enumerate(EXPECTED_URL_RESULTS)
        for page_id in (i, i, None)
    ]
    rules_df = build_rule_table(spark, queries.ALLOWED_URLS, queries.BLOCKED_URLS)
    classified_df = classify_urls(
        add_conflicting_columns(create_df(spark, records, PAGES_SCHEMA)),
        rules_df,
        iterations=1,
    )
    assert rows(classified_df.drop("trust", "distrust")) == sort_rows(
        (page_id, *EXPECTED_URL_RESULTS[url]) for page_id, url, _ in records
    )


def test_many_rules_for_one_host_match_brute_force_without_broadcast(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(lookups, "_BROADCAST_BYTES", 0)
    rules = [
        ("blogs.net", f"/{i}", ("allow", "block")[i % 2]) for i in range(3, 9000, 7)
    ]
    rules += [
        ("a.blogs.net", "/", "block"),
        ("net", "/1", "allow"),
        ("blogs.net", "/10", "block"),
    ]
    urls = [
        (host, f"/{i}")
        for host in ("blogs.net", "a.blogs.net", "b.net")
        for i in range(0, 20_000, 97)
    ]

    def find_longest_match(host, path):
        matches = [
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return [(host, path, *max(matches)[1:])] if matches else []

    pages_df = create_df(
        spark, [(1, f"http://{host}{path}", None) for host, path in urls], PAGES_SCHEMA
    )
    rules_df = create_df(
        spark,
        [(domain + path, verdict) for domain, path, verdict in rules],
        "rule string, verdict string",
    )
    matched_df = classify_urls(pages_df, rules_df, iterations=1).dropna(subset="rule")
    assert rows(matched_df, "host", "path", "verdict", "rule") == sort_rows(
        row for url in urls for row in find_longest_match(*url)
    )


def test_extracts_links_only_from_anchors_to_other_hosts(spark):
    html = (
        "<A class=x HREF='HTTPS://One.net/p'>1</A><a\nhref=//two.net>2</a><a href=\"/local\">3</a>"
        '<img src="http://image.net/"><abbr href="http://abbr.net/"><a data-href="http://data.net/">'
        f'{make_links_html("one.net", "self.net")}{"<a " * 20_000}'
    )
    pages = [
        (1, "http://Self.net/", html),
        (2, "http://self.net/2", make_links_html("one.net")),
        (3, None, html),
    ]
    assert rows(extract_host_links(create_df(spark, pages, PAGES_SCHEMA))) == [
        ("self.net", "one.net", 2),
        ("self.net", "two.net", 1),
    ]


def test_host_is_blocked_for_outbound_but_not_inbound_spam_links(spark):
    verdicts_and_links = {
        "good.org": ("allow", ["friend.net", "reporter.net"]),
        "spam.biz": ("block", ["victim.net"]),
        "farm.net": ("block", ["spam.biz", "good.org"]),
        "feeder.net": ("block", ["farm.net"]),
        "reporter.net": ("allow", ["spam.biz"]),
        "friend.net": ("allow", []),
        "victim.net": ("allow", []),
        "lonely.net": ("allow", []),
        "disputed.info": ("block", []),
    }
    pages = [
        (1, f"http://{host}/", make_links_html(*targets))
        for host, (_, targets) in verdicts_and_links.items()
    ]
    rules_df = build_rule_table(
        spark, allow=["good.org/", "info/", None], block=["biz/", "info/"]
    )
    classified_df = classify_urls(
        create_df(spark, pages, PAGES_SCHEMA), rules_df, iterations=3
    )
    assert dict(rows(classified_df, "host", "verdict")) == {
        host: verdict for host, (verdict, _) in verdicts_and_links.items()
    }


def test_scores_match_pagerank_with_salted_hub_and_dangling_nodes(
    spark, like_a_cluster
):
    n_hosts, damping = 12, 0.2
    weights = np.random.default_rng(0).integers(-6, 4, (n_hosts, n_hosts)).clip(0)
    weights[0], weights[9:] = 1, 0
    restarts = np.zeros((2, n_hosts))
    restarts[0, [0, 3]], restarts[1, [3, 11]] = (0.75, 0.25), (0.5, 0.5)

    def solve_pagerank(adjacency, restart):
        transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, restart)
        transitions = transitions / transitions.sum(axis=1, keepdims=True)
        return np.linalg.solve(
            np.eye(n_hosts) - damping * transitions.T, (1 - damping) * restart
        )

    links = [(*edge, int(weight)) for edge, weight in np.ndenumerate(weights)] + [
        (None, 1, 1),
        (1, 2, None),
    ]
    links = create_df(spark, links, "source long, target long, weight long")
    seeds = create_df(
        spark,
        zip(range(n_hosts), *restarts, strict=True),
        "host long, trust double, distrust double",
    )
    _, trust, distrust = zip(
        *rows(propagate_trust(links, seeds, damping, iterations=7, lane_links=3)),
        strict=True,
    )
    assert trust == pytest.approx(solve_pagerank(weights, restarts[0]), abs=1e-5)
    assert distrust == pytest.approx(solve_pagerank(weights.T, restarts[1]), abs=1e-5)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        rows(
            classify_urls(
                create_df(spark, [], PAGES_SCHEMA),
                build_rule_table(spark),
                iterations=1,
            )
        )
        == []
    )
