"""Tests for URL rule matching and propagation to aliases, using hand-derived expectations. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from rollbook.llm import columns
from rollbook.llm.reports import URL_RULES, url_verdicts
from rollbook.llm.url_filter import classify_urls
from rollbook.scaling.lookups import create_local_df
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, verdict string"
RULES_SCHEMA = "host string, path string, verdict string"


def make_canonical_link_html(target: str) -> str:
    return f"<head><LINK href='{target}' rel='Canonical'></head>"


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(columns, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://bare.net?next=http://example.com/de/": ("bare.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://tie.test/a": ("tie.test", "/a", "tie.test", "allow"),
        f"http://{'a.' * 5_000}net/": (f"{'a.' * 5_000}net", "/", "net/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*URL_RULES * 2, ("TIE.test", None, "block"), ("tie.test", "", "allow")]
    rules += [(None, "/", "block"), ("a", "", None)]
    pages_df = create_local_df(
        spark, [(None, url, None, "mine") for url in expected] * 2, PAGES_SCHEMA
    )
    result_df = classify_urls(pages_df, create_local_df(spark, rules, RULES_SCHEMA))
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"), [*expected.values()] * 2
    )


def test_blocks_propagate_through_redirects_and_canonical_links_unless_alias_is_allowed(
    spark, many_tasks
):
    blocked = ("block", "net/")
    allowed = ("allow", None)
    pages = [
        (
            "http://one.test/a",
            make_canonical_link_html("https://uncrawled.net/x"),
            blocked,
        ),
        ("https://www.one.test/a/?utm_source=feed#top", "", blocked),
        (
            "http://one.test/deep/b",
            '<meta http-equiv="Refresh" content="0; URL=\'../a\'">',
            blocked,
        ),
        (
            "http://two.test/",
            f"<base href='http://one.test/deep/'>{make_canonical_link_html('b')}",
            blocked,
        ),
        ("http://one.test/a?page=2", "", allowed),
        ("http://hop.test/0", None, blocked),
        (
            "http://three.test/",
            "<!-- {0} --><script>{0}</script>".format(
                make_canonical_link_html("http://x.net/")
            ),
            allowed,
        ),
        (
            "http://four.test/",
            make_canonical_link_html("http://[broken")
            + make_canonical_link_html("http://four.test/"),
            allowed,
        ),
        (
            "http://five.test/",
            make_canonical_link_html("http://example.com/de/5"),
            ("allow", "org/fr/"),
        ),
        (
            "http://example.com/de/5",
            make_canonical_link_html("http://good.org/fr/5"),
            ("block", None),
        ),
        (
            "http://good.org/fr/5",
            make_canonical_link_html("http://five.test/"),
            allowed,
        ),
    ]
    redirects = [
        (f"http://hop.test/{n + 1}", f"http://hop.test/{n}") for n in range(200)
    ]
    redirects += [
        ("http://bad.net/", "http://hop.test/200"),
        (None, "http://four.test/"),
        ("http://bad.net/", None),
    ]
    result_df = classify_urls(
        create_local_df(
            spark,
            [
                (page_id, url, html, None)
                for page_id, (url, html, _) in enumerate(pages)
            ],
            PAGES_SCHEMA,
        ),
        create_local_df(spark, URL_RULES, RULES_SCHEMA),
        create_local_df(spark, redirects, "url string, target string"),
    )
    expected = [(page_id, *outcome) for page_id, (*_, outcome) in enumerate(pages)]
    assert_same_rows(result_df.select("page_id", "verdict", "alias_rule"), expected)


def test_report_matches_reference_union_find_on_random_graph(
    spark, many_tasks, tmp_path
):
    rng = random.Random(2)
    hosts = ["a.net", "example.net", "example.com", "b.org", *["c.test"] * 8]
    url_parts = [
        (rng.choice(hosts), f"/{rng.choice(['en', 'de', 'fr'])}/{n}")
        for n in range(900)
    ]
    urls = [f"http://{host}{path}" for host, path in url_parts]
    parents = list(range(900))

    def find_root(node: int) -> int:
        return node if parents[node] == node else find_root(parents[node])

    def find_longest_rule(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        candidates = [
            (domain + path_prefix, verdict)
            for domain, path_prefix, verdict in matching_rules
        ]
        return max(
            candidates, key=lambda candidate: len(candidate[0]), default=(None, None)
        )

    pages = []
    for page_id in range(700):
        html = "<p>long " * 100_000 * (page_id == 0)
        for target in rng.sample(
            range(900), rng.choice([0, 0, 0, 1, 2]) if page_id else 1
        ):
            parents[find_root(page_id)] = find_root(target)
            html += rng.choice(
                [
                    make_canonical_link_html(urls[target]),
                    f"<meta http-equiv=refresh content=0;{urls[target]}>",
                ]
            )
        pages.append((page_id, urls[page_id], html, None))
    create_local_df(spark, pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    rules = [find_longest_rule(*host_and_path) for host_and_path in url_parts]
    component_verdicts = {
        (find_root(node), verdict) for node, (_, verdict) in enumerate(rules)
    }
    blocked_components = {
        component
        for component, verdict in component_verdicts
        if verdict == "block" and (component, "allow") not in component_verdicts
    }
    expected = [
        (
            page_id,
            *url_parts[page_id],
            rule,
            verdict
            or ("block" if find_root(page_id) in blocked_components else "allow"),
        )
        for page_id, (rule, verdict) in enumerate(rules[:700])
    ]
    assert sum(row[3:] == (None, "block") for row in expected) > 20
    assert_same_rows(url_verdicts(spark, str(tmp_path)).drop("alias_rule"), expected)
