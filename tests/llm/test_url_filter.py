"""Tests for URL filtering rules and the path template tree. All URLs are fictional."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm.queries import URL_RULES, url_verdicts
from skyledger.llm.url_filter import Rule, filter_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, collect_values

PAGE_SCHEMA = "url string, bad boolean"

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def run_url_filter(spark, pages, rules=()):
    return {
        row["url"]: row
        for row in collect_rows(
            filter_urls(table(spark, PAGE_SCHEMA, pages), rules, F.col("bad"))
        )
    }


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/Uno?x=/y#z": (
            "www.example.org",
            "/es/Uno",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "x://com/de/://y/fr/": ("com", "/de/://y/fr/", "com/de/", "block"),
        "http://É.com/fr/a\nb": ("É.com", "/fr/a\nb", "com/fr/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, [(url,) for url in expected], URL_RULES)
    assert {
        url: (row["host"], row["path"], row["rule"], row["verdict"])
        for url, row in actual.items()
    } == expected


def test_blocks_bad_branch_and_merges_similar_branches(either_spark):
    pages = [(f"http://a.net/tag/{n}", True) for n in range(30)]
    pages += [(f"http://a.net/news/{n}", False) for n in range(30)]
    pages += [
        (f"http://b.net/{segment}/print/{n}", True)
        for segment in "uvwxyz"
        for n in range(3)
    ]
    pages += [
        (f"http://b.net/{segment}/story/{n}", False)
        for segment in "uvwxyz"
        for n in range(3)
    ]
    expected = {
        "http://a.net/tag/99": ("/tag/*", "block"),
        "http://a.net/news/99": ("/news/*", "allow"),
        "http://b.net/unseen/print/7": ("/*/print/*", "block"),
        "http://b.net/unseen/story/7": ("/*/story/*", "allow"),
        "http://c.net/tag/99": ("/*/*", "allow"),
    }
    actual = run_url_filter(either_spark, pages + [(url, None) for url in expected])
    assert {
        url: (actual[url]["template"], actual[url]["verdict"]) for url in expected
    } == expected


def make_forum_pages(base_url):
    slugs = [f"{first}-{second}" for first in "uvwxyz" for second in "uvwxyz"]
    return [
        (f"{base_url}/{segment}/{slug}", segment == "spam")
        for segment in ("spam", "help")
        for slug in slugs
    ]


def test_detects_bad_branch_with_variable_slugs_beyond_depth_three(either_spark):
    expected = {
        "http://a.net/en/forum/spam/unseen": ("/*/*/spam/*", "block"),
        "http://a.net/en/forum/spam/unseen/and/longer": ("/*/*/spam/*", "block"),
        "http://a.net/en/forum/help/unseen": ("/*/*/help/*", "allow"),
        "http://a.net/en": ("/*", "allow"),
    }
    actual = run_url_filter(
        either_spark,
        make_forum_pages("http://a.net/en/forum") + [(url, None) for url in expected],
    )
    assert {
        url: (actual[url]["template"], actual[url]["verdict"]) for url in expected
    } == expected


def test_tree_depth_adapts_per_host_to_separate_labels(spark):
    pages = [
        page
        for depth in (0, 3, 11)
        for page in make_forum_pages(f"http://h{depth}.net" + "/part" * depth)
    ]
    result = filter_urls(table(spark, PAGE_SCHEMA, pages), is_bad=F.col("bad"))
    assert collect_values(result, "url", "verdict") == sorted(
        (url, "block" if is_bad else "allow") for url, is_bad in pages
    )


def test_conflicting_labels_on_one_long_path_stop_tree_growth(spark):
    long_url = "http://a.net" + "/deep9" * 50_000
    assert (
        run_url_filter(spark, [(long_url, True), (long_url, False)] * 5)[long_url][
            "template"
        ]
        == "/*/*/*"
    )


def test_single_bad_label_does_not_block_template(spark):
    pages = [
        ("http://a.net/x/1/2", True),
        *((f"http://b.net/{n}", False) for n in range(9)),
    ]
    assert run_url_filter(spark, pages)["http://a.net/x/1/2"]["verdict"] == "allow"


def test_uses_rule_verdicts_as_training_labels(spark):
    pages = [(f"http://a.net/ad/1{n}",) for n in range(40)] + [
        (f"http://b.net/{n}",) for n in range(200)
    ]
    actual = run_url_filter(
        spark, [*pages, ("http://a.net/ad/2",)], [Rule("a.net", "/ad/1", "block")]
    )
    assert (
        actual["http://a.net/ad/2"]["rule"],
        actual["http://a.net/ad/2"]["verdict"],
    ) == (None, "block")


def test_handles_long_urls_duplicates_conflicting_columns_and_empty_input(spark):
    long_url = "http://a.net" + "/deep9" * 50_000
    result = filter_urls(
        with_conflicting_columns(
            table(spark, "url string, Verdict int", [(long_url, 1), (long_url, 1)])
        )
    )
    assert_conflicting_columns_preserved(result)
    assert (
        collect_values(result, "path", "verdict")
        == [(long_url.removeprefix("http://a.net"), "allow")] * 2
    )
    assert filter_urls(table(spark, PAGE_SCHEMA, []), URL_RULES).count() == 0


def test_query_returns_a_verdict_for_every_page(spark, corpus_dir):
    actual = {
        row["page_id"]: row for row in collect_rows(url_verdicts(spark, corpus_dir))
    }
    pages = read_table_rows(corpus_dir, "pages")
    assert len(actual) == len(pages)
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule, row = (
            max(matching_rules, key=lambda rule: len(str(rule)), default=None),
            actual[page["page_id"]],
        )
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            rule and str(rule),
        )
        assert row["verdict"] in ([rule.verdict] if rule else ["allow", "block"])
