import random
import re

import numpy as np
import pytest

from batchwell.llm import link_graph, queries
from batchwell.llm.link_graph import propagate_trust
from batchwell.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.support import assert_rows, get_final_plan, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_applies_to_supplied_pages(
    spark, supplied, supplied_tables
):
    results_by_page = {
        page_id: rest
        for page_id, *rest in collect_rows(queries.url_verdicts(spark, supplied_tables))
    }
    for page_id, url in supplied("pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        keyword_verdict = (
            BLOCK if re.search("casino|adult|ads-|spam|pills|bets", host) else ALLOW
        )
        expected = (
            [rule.host + rule.path, rule.verdict] if rule else [None, keyword_verdict]
        )
        assert results_by_page.pop(page_id)[:4] == [host, path, *expected]
    assert not results_by_page


def test_handles_edge_case_urls_and_empty_input(cluttered):
    cases = {
        None: ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "HTTP://WWW.Example.ORG/es/x?a=://b/#c": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, ALLOW),
        "http://com/de/"
        + "x" * 500_000: ("com", "/de/" + "x" * 500_000, "com/de/", BLOCK),
    }
    pages_df = cluttered(
        PAGES_SCHEMA,
        [(None, url, html) for url in cases for html in (None, "<a " * 100_000)],
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_rows(classified_df, [*cases.values()] * 2)
    assert_rows(classify_urls(pages_df.limit(0), []), [])


def test_host_verdict_depends_on_outbound_and_inbound_links(frame):
    links = {
        "good.edu": ["news.net"],
        "news.net": ["bad.biz", "news.net"],
        "farm.net": ["bad.biz", "Casino-X.net"],
        "feeder.net": ["farm.net"],
        "bad.biz": ["victim.net"],
        "victim.net": [],
        "listed.net": [],
    }
    html = {
        host: "".join(f"<A class=x HREF='//{target}/p'>x</a>" for target in targets)
        for host, targets in links.items()
    }
    pages_df = frame(
        PAGES_SCHEMA,
        [(n, f"http://{host}/", html[host]) for n, host in enumerate(links)],
    )
    seeds_df = frame(
        "host string, trusted boolean",
        [("listed.net", False), ("listed.net", True), (None, True)],
    )
    classified_df = classify_urls(
        pages_df,
        [UrlRule(ALLOW, "edu"), UrlRule(ALLOW, "biz"), UrlRule(BLOCK, "biz")],
        seeds_df,
    )
    blocked_hosts = {"farm.net", "feeder.net", "bad.biz", "listed.net"}
    assert_rows(
        classified_df.select("host", "verdict"),
        [(host, BLOCK if host in blocked_hosts else ALLOW) for host in links],
    )


@pytest.mark.parametrize(
    ("unlinked", "damping", "min_distrust", "blocked_hops"),
    [(3000, 0.85, 0.01, 4), (0, 0.02, 1e-6, 3)],
)
def test_distrust_propagates_along_chain_regardless_of_seed_count_and_threshold(
    frame, unlinked, damping, min_distrust, blocked_hops
):
    # These hostnames are fictional.
    chain = ["casino-x.net", "farm.net", "feeder.net", "far.net", "farthest.net"]
    hops = range(1, len(chain))
    rows = [
        (hop, f"http://{chain[hop]}/", f"<a href='//{chain[hop - 1]}/'>x</a>")
        for hop in hops
    ]
    rows += [(0, f"http://poker-{i}.net/", "") for i in range(unlinked)]
    classified_df = classify_urls(
        frame(PAGES_SCHEMA, rows), [], min_distrust=min_distrust, damping=damping
    ).filter("page_id > 0")
    _, verdicts, scores = zip(
        *sorted(collect_rows(classified_df.select("page_id", "verdict", "distrust")))
    )
    assert list(verdicts) == [BLOCK if hop <= blocked_hops else ALLOW for hop in hops]
    assert list(scores) == pytest.approx([(1 - damping) * damping**hop for hop in hops])


def test_scores_match_exact_pagerank_when_hubs_are_split(frame, monkeypatch):
    monkeypatch.setattr(link_graph, "LINKS_PER_PART", 4)
    rng = random.Random(1)
    num_hosts = 30
    damping = 0.4
    links = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    ]
    seeds = {True: [1, 2], False: [0]}
    links_df = frame("source long, target long", [*links, (None, 1)])
    seeds_df = frame(
        "host long, trusted boolean",
        [(host, trusted) for trusted in seeds for host in seeds[trusted]] * 2,
    )
    scores = {
        host: rest
        for host, *rest in collect_rows(
            propagate_trust(links_df, seeds_df, damping, tolerance=1e-4)
        )
    }
    adjacency = np.array(
        [
            [a != b and (a, b) in links for a in range(num_hosts)]
            for b in range(num_hosts)
        ],
        float,
    )
    for column, (matrix, seed_hosts) in enumerate(
        [(adjacency, seeds[True]), (adjacency.T, seeds[False])]
    ):
        transition = matrix / matrix.sum(axis=0).clip(min=1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition,
            (1 - damping) * np.isin(np.arange(num_hosts), seed_hosts),
        )
        assert [
            scores.get(host, (0, 0))[column] for host in range(num_hosts)
        ] == pytest.approx(expected, abs=2e-4)


def test_propagation_iteration_does_not_shuffle_links(frame, configured, monkeypatch):
    plans = []
    original_after_pass = link_graph._after_pass

    def record_plan(*args):
        plans.append(get_final_plan(original_after_pass(*args)))
        return original_after_pass(*args)

    monkeypatch.setattr(link_graph, "_after_pass", record_plan)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        propagate_trust(
            frame("source int, target int", [(1, 2)]),
            frame("host int, trusted boolean", [(1, True)]),
        )
    plan_above_scan, scan, _ = (
        plans[0].partition("SortMergeJoin")[2].partition("InMemoryTableScan")
    )
    assert scan and "Exchange" not in plan_above_scan
