"""Tests for URL filtering. All URLs and pages are synthetic."""

import random

from chronomart.llm.urls import extract_declared_aliases, with_url_verdicts
from chronomart.operators.frames import from_records
from tests.llm.support import (
    collect_column_by_id,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def table(spark, columns, rows):
    return from_records(
        spark,
        [dict(zip(columns, row)) for row in rows],
        ", ".join(f"{column} string" for column in columns),
    )


def apply_url_rules(spark, pages, rules, redirects=()):
    return with_url_verdicts(
        with_conflicting_columns(
            table(spark, ["url", "html"], pages), "host", "rule", "action", "source"
        ),
        table(spark, ["action", "host", "path"], rules),
        table(spark, ["source", "target"], redirects),
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("block", "test", "/"),
        ("allow", "Good.test", "/en/"),
        ("block", "good.test", "/en/ads"),
    ]
    rules += [("block", "tie.example", "/"), ("allow", "tie.example", "/")]
    rules += [("block", None, "/"), (None, "example", "/")]
    expected = {
        "https://A.Good.TEST/en/x?y=/z#f": (
            "a.good.test",
            "/en/x",
            "good.test/en/",
            "allow",
        ),
        "http://good.test/en/ads/1": (
            "good.test",
            "/en/ads/1",
            "good.test/en/ads",
            "block",
        ),
        "http://notgood.test/en/": ("notgood.test", "/en/", "test/", "block"),
        "http://good.test/EN/": ("good.test", "/EN/", "test/", "block"),
        "http://contest/": ("contest", "/", None, "allow"),
        "http://É.test?to=http://good.test/en/": ("É.test", "", None, "allow"),
        "http://tie.example/\n": ("tie.example", "/\n", "tie.example/", "allow"),
        "://"
        + "a." * 20_000
        + "test/": ("a." * 20_000 + "test", "/", "test/", "block"),
        "good.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(url, None) for url in expected] * 2
    actual = to_sorted_tuples(
        apply_url_rules(spark, pages, rules), "url", "host", "path", "rule", "verdict"
    )
    assert len(actual) == 2 * len(expected)
    assert {url: tuple(rest) for url, *rest in actual} == expected


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        ("http://short.example/1", None),
        ("https://www.short.example:443/1/?utm_source=feed#top", ""),
        ("http://mirror.example/a", "<LINK href='//short.example/1' REL=canonical>"),
        (
            "http://old.example/",
            '<meta http-equiv="refresh" content="0; url=http://trusted.example/a">',
        ),
        (
            "http://trusted.example/a",
            '<link rel="canonical" href="http://mirror.example/a">',
        ),
        (
            "http://short.example/1?page=2",
            '<!-- <link rel="canonical" href="http://spam.test/"> -->',
        ),
    ]
    redirect_chain = [
        "http://short.example/1",
        "http://hop.example/",
        "http://spam.test/",
        "http://short.example/1",
        None,
    ]
    rules = [("block", "test", "/"), ("allow", "trusted.example", "/")]
    result = apply_url_rules(
        spark, pages, rules, zip(redirect_chain, redirect_chain[1:])
    )
    verdicts, blocked_via = (
        collect_column_by_id(result, column, "url")
        for column in ("verdict", "blocked_via")
    )
    assert [verdicts[url] for url, _ in pages] == ["block"] * 4 + ["allow"] * 2
    assert [blocked_via[url] for url, _ in pages] == ["http://spam.test/"] * 4 + [
        None
    ] * 2
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_blocks_propagate_through_components_of_random_redirect_graph(spark):
    rng = random.Random(1)
    urls = [
        f"http://site{i}.{'test' if i % 40 == 0 else 'example'}/" for i in range(300)
    ]
    redirects = {tuple(rng.sample(urls[:200], 2)) for _ in range(90)} | set(
        zip(urls[241:], urls[242:])
    )
    component_by_url = brute_force_components(
        urls, lambda a, b: bool({(a, b), (b, a)} & redirects)
    )
    blocked_components = {
        component_by_url[url] for url in urls if url.endswith(".test/")
    }
    result = apply_url_rules(
        spark, [(url, None) for url in urls], [("block", "test", "/")], redirects
    )
    assert collect_column_by_id(result, "verdict", "url") == {
        url: "block" if component_by_url[url] in blocked_components else "allow"
        for url in urls
    }


def test_relative_references_are_resolved(spark):
    targets_by_href = {"/c": "/c", "c?x=1&amp;y": "/b/c?x=1&y", "?p=2": "/b/i?p=2"}
    pages = [
        ("http://a.example/b/i?from=/x", f'<link rel="canonical" href="{href}">')
        for href in targets_by_href
    ]
    pages.append(
        (
            "http://a.example/",
            "<script>'<link rel=canonical href=/x>'</script>" + "<link " * 20_000,
        )
    )
    aliases = extract_declared_aliases(table(spark, ["url", "html"], pages))
    assert to_sorted_tuples(aliases, "target") == sorted(
        (f"http://a.example{target}",) for target in targets_by_href.values()
    )


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(spark, [], [("block", "test", "/")]).isEmpty()
    assert to_sorted_tuples(
        apply_url_rules(spark, [("http://a.test/", None)], []), "verdict"
    ) == [("allow",)]
