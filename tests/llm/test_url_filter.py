"""Tests for URL filtering. All URLs and pages defined here are synthetic."""

import random
from urllib.parse import urljoin, urlsplit

from sheetmill.llm.url_filter import (
    ALLOWED_URLS,
    BLOCKED_URLS,
    extract_aliases,
    classify_urls,
    build_rule_table,
    url_verdicts,
)
from tests.llm.corpus import (
    create_df,
    read_sample_rows,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

PAGES = "page_id bigint, url string"
ALIASES = "url string, target string"


def verdicts(spark, urls, aliases=(), block=BLOCKED_URLS, allow=ALLOWED_URLS):
    pages_df = with_conflicting_columns(
        create_df(spark, enumerate(urls), PAGES), "host path rule verdict address"
    )
    classified_df = classify_urls(
        pages_df,
        build_rule_table(spark, block, allow),
        create_df(spark, aliases, ALIASES),
    )
    return [row[1:] for row in collect_sorted_tuples(classified_df)]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com/de/"
        + "a"
        * 100_000: ("example.com", "/de/" + "a" * 100_000, "example.com/de/", "block"),
        "file:///net/": ("", "/net/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[:4] for row in verdicts(spark, [*expected, *expected])] == [
        *expected.values()
    ] * 2


def test_allow_takes_precedence_among_equal_length_rules(spark):
    actual = verdicts(
        spark, ["http://a.test/x/"], block=["a.test/", "test/x/"], allow=["a.test/"]
    )
    assert actual == [("a.test", "/x/", "a.test/", "allow", None)]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    chain = [f"http://hop.test/{index}" for index in range(12)]
    aliases = [
        *zip(chain, chain[1:]),
        (chain[-1], "http://uncrawled.net/a"),
        (chain[5], chain[2]),
    ]
    aliases += [
        ("http://example.net/en/ok", chain[3]),
        ("http://mirror.test/", "http://example.net/en/ok"),
    ]
    aliases += [
        ("http://example.com/de/old", "http://moved.test/?id=1"),
        ("http://clean.test/", "http://x.org/fr/"),
    ]
    aliases += [
        (None, "http://uncrawled.net/a"),
        ("junk", "http://uncrawled.net/a"),
        ("http://clean.test/", None),
    ]
    expected = {
        "https://HOP.test/0?utm_source=feed#top": ("block", "uncrawled.net/a"),
        "http://example.net/en/ok": ("allow", None),
        "http://mirror.test/": ("block", "uncrawled.net/a"),
        "http://moved.test/?id=1": ("block", "example.com/de/old"),
        "http://moved.test/?id=2": ("allow", None),
        "http://clean.test/": ("allow", None),
        "junk": ("allow", None),
        None: ("allow", None),
    }
    assert [row[3:] for row in verdicts(spark, expected, aliases * 2)] == list(
        expected.values()
    )


def test_block_propagation_matches_connected_components_on_random_graph(spark):
    rng = random.Random(0)
    site_verdicts = {"free.test": None, "bad.net": "block", "example.net/en": "allow"}
    direct_verdicts = {
        f"http://{site}/{n}": site_verdicts[site]
        for n, site in enumerate(rng.choices(list(site_verdicts), [20, 1, 3], k=400))
    }
    aliases = [tuple(rng.choices(list(direct_verdicts), k=2)) for _ in range(190)]
    component_by_url = find_connected_components(direct_verdicts, aliases)
    blocked_components = {
        component_by_url[url]
        for url, verdict in direct_verdicts.items()
        if verdict == "block"
    }
    expected = [
        direct_verdicts[url]
        or ("block" if component_by_url[url] in blocked_components else "allow")
        for url in direct_verdicts
    ]
    assert [row[3] for row in verdicts(spark, direct_verdicts, aliases)] == expected
    assert expected.count("block") > 2 * len(blocked_components)


def test_extracts_and_resolves_canonical_links_and_meta_refreshes(spark):
    url = "https://a.test/x/y/page?old=1"
    pages = {
        '<LINK HREF="http://b.test/?a=1&amp;b=2" REL="Canonical">': "http://b.test/?a=1&b=2",
        "<link rel=canonical href=//b.test/p>": "//b.test/p",
        "<link rel='canonical' href='../up/./here?z=../1'/>": "../up/./here?z=../1",
        '<meta http-equiv="refresh" content="0; URL=\'/root\'">': "/root",
        '<meta content="5;url=?page=2" http-equiv=Refresh>': "?page=2",
        "<p>" * 100_000 + '<link rel="canonical" href="last">': "last",
        '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>': None,
        '<link rel="stylesheet" href="/canonical"><meta http-equiv="refresh" content="30">': None,
        None: None,
    }
    aliases_df = extract_aliases(
        create_df(spark, [(url, html) for html in pages], "url string, html string")
    )
    assert collect_sorted_tuples(aliases_df) == sorted(
        (url, urljoin(url, target)) for target in pages.values() if target
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert verdicts(spark, []) == []
    assert verdicts(spark, ["http://a.net/"], block=[], allow=[]) == [
        ("a.net", "/", None, "allow", None)
    ]


def test_sample_page_verdicts_match_reference(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        _, host, path, *_ = urlsplit(page["url"])
        rules = [rule.partition("/") for rule in (*BLOCKED_URLS, *ALLOWED_URLS)]
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(f"/{rule[2]}")
        ]
        rule = max(map("".join, matching_rules), key=len, default=None)
        expected.append(
            (
                page["page_id"],
                host,
                path,
                rule,
                "block" if rule in BLOCKED_URLS else "allow",
                None,
            )
        )
    assert collect_sorted_tuples(url_verdicts(spark, sample_dir)) == sorted(expected)
