"""Tests for URL filtering. All URLs are synthetic."""

from itertools import product
from random import Random

from inkshelf.llm import bloom
from inkshelf.llm.queries import URL_RULES
from inkshelf.llm.url_filter import classify_urls, build_page_rules, build_site_rules
from tests.builders import make_df, collect_rows
from tests.llm.corpus import assert_extra_columns_preserved, with_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark, either_plan):
    long_host = "a." * 20_000 + "net"
    long_path = "/fr" * 50_000
    cases = [
        (
            "https://WWW.Example.COM/en/x?y#z",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en?/", "example.com", "/en", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com#/en/", "example.com", "", None, "allow"),
        ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
        ("a/b?://É.net/es/\n://c", "É.net", "/es/\n://c", "net/es/", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/fr/", "block"),
        ("file:///es/", "", "/es/", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.net/es/", "", None)],
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, [(n, case[0]) for n, case in enumerate(cases)] * 2)
    )
    classified_df = classify_urls(
        pages_df, build_site_rules(make_df(spark, RULES, list(URL_RULES)))
    )
    expected = [(n, *case) for n, case in enumerate(cases) for _ in range(2)]
    assert (
        collect_rows(classified_df, "page_id", "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert_extra_columns_preserved(classified_df, pages_df, "rule")


def test_exact_join_removes_bloom_filter_false_positives(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    rng = Random(3)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in product("abcd", repeat=count)
    ]
    host_paths = list(product(hosts, ["", "/", "/x", "/x/", "/xy", "/y/z"]))
    rules = [
        (*host_path, rng.choice(["allow", "block"]))
        for host_path in rng.choices(host_paths, k=200)
    ]

    def expected_verdict(host, path):
        matches = [
            (len(h + p), v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches, default=(0, "unknown"))[1]

    pages_df = make_df(
        spark,
        PAGES,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(host_paths)],
    )
    classified_df = classify_urls(
        pages_df,
        build_site_rules(make_df(spark, RULES, [*rules, (None, "/", "block")])),
        default="unknown",
    )
    assert collect_rows(classified_df, "page_id", "verdict") == [
        (n, expected_verdict(*host_path)) for n, host_path in enumerate(host_paths)
    ]


def test_page_rule_matches_normalized_url_and_overrides_site_rule(spark):
    blocklist_df = make_df(
        spark,
        "url string, verdict string",
        [("http://a.org/p?y=2&x=1", "block"), (None, "block")],
    )
    rules_df = build_page_rules(blocklist_df).union(
        build_site_rules(make_df(spark, RULES, [("A.org", None, "allow")]))
    )
    urls = [
        "https://A.ORG/p?x=1&utm_source=feed&y=2#top",
        "http://a.org/p?x=1",
        "http://b.a.org/p?x=1&y=2",
        None,
    ]
    classified_df = classify_urls(
        make_df(spark, PAGES, list(enumerate(urls))), rules_df
    )
    assert collect_rows(classified_df, "page_id", "rule") == [
        (0, "a.org/p?x=1&y=2"),
        (1, "a.org"),
        (2, "a.org"),
        (3, None),
    ]


def test_handles_empty_rules_or_pages(spark):
    empty_rules_df = build_site_rules(make_df(spark, RULES, []))
    assert collect_rows(
        classify_urls(make_df(spark, PAGES, [(None, "x://y/")]), empty_rules_df),
        "verdict",
    ) == [("allow",)]
    assert classify_urls(
        make_df(spark, PAGES, []),
        build_site_rules(make_df(spark, RULES, list(URL_RULES))),
    ).isEmpty()
