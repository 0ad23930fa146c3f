"""Tests for URL rules against pure Python, and trust propagation against a linear solver. All hosts are fictional."""

import random
import re

import numpy as np
import pytest

from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.url_filter import (
    RULE_SCHEMA,
    RULES,
    evaluate_urls,
    propagate_trust,
    run_url_filter,
)
from fleetmeter.sources.tables import create_literal_df
from tests.llm.corpus import index_by_id, table


def assert_url_verdict(row, url: str | None) -> None:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [
        (h + p, verdict)
        for h, p, verdict in RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    rule, verdict = max(
        matching_rules, key=lambda match: len(match[0]), default=(None, row.verdict)
    )
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    urls = [
        *(
            "https://A.Example.NET/en/1?q=/x#y",
            "http://example.net/EN/",
            "http://badexample.net/en/",
            "x://net/",
        ),
        *(
            "http://a.net",
            "http://a.net?/en/",
            "http://a.net:80/",
            "http://É.org/fr/\né",
            "http://a.org/fr",
        ),
        *(
            "http://example.com/de/?u=http://b.org/fr/",
            "a.org/?u=http://b.net/x",
            ":///path",
            "a.net/",
            "",
            None,
        ),
    ]
    pages = table(spark, "pages", [(i, url, None) for i, url in enumerate(urls)] * 2)
    rows = evaluate_urls(
        pages,
        create_literal_df(spark, [*RULES, *RULES, (None, "/", "block")], RULE_SCHEMA),
    ).collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        assert_url_verdict(row, urls[row.page_id])
    assert {row.verdict for row in rows if not row.host} == {"block"}


def test_scores_solve_pagerank_equations(spark):
    rng, n_hosts = random.Random(0), 25
    edges = [
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(70)
    ]
    seeds = np.zeros((n_hosts, 2))
    seeds[[1, 2, 0, 3], [0, 0, 1, 1]] = 1, 0.5, 1, 0.25
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    links = create_literal_df(spark, edges, "source int, target int")
    weights = create_literal_df(
        spark, zip(range(n_hosts), *seeds.T), "host int, trust double, distrust double"
    )
    actual = index_by_id(propagate_trust(links, weights, damping=0.4, tolerance=1e-3))
    for score_index, (name, matrix) in enumerate(
        (("trust", adjacency), ("distrust", adjacency.T))
    ):
        transition_matrix = (
            matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        ).T
        expected = np.linalg.solve(
            np.eye(n_hosts) - 0.4 * transition_matrix, seeds[:, score_index]
        )
        assert [
            actual[i][name] if i in actual else 0 for i in range(n_hosts)
        ] == pytest.approx(list(expected), abs=2e-3)


def test_small_contributions_from_many_hosts_propagate_to_hub(spark):
    doorways = [f"doorway-{i}" for i in range(1200)]
    edges = [
        edge
        for doorway in doorways
        for edge in (("hub", doorway), (doorway, "blocked"))
    ]
    links = create_literal_df(spark, edges, "source string, target string")
    weights = [("hub", 0.25, 0.0), ("blocked", 0.0, 1.0)]
    seeds = create_literal_df(
        spark, weights, "host string, trust double, distrust double"
    )
    actual = index_by_id(propagate_trust(links, seeds, damping=0.85))
    assert (actual["hub"].distrust, actual["blocked"].trust) == pytest.approx(
        (0.85**2, 0.25 * 0.85**2)
    )


def test_linking_to_spam_blocks_a_host_unless_trusted_hosts_link_to_it(spark):
    sites = {
        "https://casino.test/": "",
        "https://pills.test/": "",
        "https://doorway.test/": "<A class=x HREF='//CASINO.test/win'>"
        + "<p>" * 100_000,
        "https://feeder.test/": '<a href="http://doorway.test">',
        "https://reporter.test/": "<a href=https://pills.test/x>",
        "https://library.org/fr/": '<a href="https://reporter.test/"> <a href="/local">',
        "https://roads.test/": '<img src="//casino.test/"> <a data-href="//casino.test/">',
    }
    pages = table(spark, "pages", [(None, *site) for site in sites.items()])
    blocked = evaluate_urls(pages, create_literal_df(spark, RULES, RULE_SCHEMA)).filter(
        "verdict = 'block'"
    )
    assert {row.host for row in blocked.collect()} == {
        "casino.test",
        "pills.test",
        "doorway.test",
        "feeder.test",
    }


def test_verdicts_match_reference_on_sample_pages(spark, sample_dir):
    actual = index_by_id(run_url_filter(spark, sample_dir))
    for page_id, url in (
        read_text_table(spark, sample_dir, "pages").select("page_id", "url").collect()
    ):
        assert_url_verdict(actual[page_id], url)
    assert {row.verdict for row in actual.values() if row.rule is None} == {
        "allow",
        "block",
    }
