"""Test explicit URL rules and learned path templates. All URLs are synthetic."""

import re

from pyspark.sql import functions as F

from matchyard.llm import queries
from matchyard.llm.urls import is_thin_content, classify_urls
from matchyard.runtime import create_local_df
from tests.llm.corpus import (
    clashes_survive,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, get_physical_plan


def collect_url_verdicts(spark, labelled_urls, rules=()):
    pages = with_conflicting_columns(
        create_local_df(spark, labelled_urls, "url string, spam boolean")
    )
    return classify_urls(
        pages.withColumn("Verdict", F.lit(0)), F.col("spam"), rules
    ).collect()


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("x://com/de/://other.org/", "com", "/de/://other.org/", "com/de/", "block"),
        ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://deep" + "/x" * 2000, "deep", "/x" * 2000, None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = collect_url_verdicts(
        spark, [(url, None) for url, *_ in expected], queries.URL_RULES
    )
    assert_rows_equal(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows], expected
    )
    assert all(map(clashes_survive, rows))


def test_templates_propagate_labels_to_unlabelled_pages_on_same_host(spark):
    names = [generate_text(seed, 1) for seed in range(60)]
    labelled = [(f"http://a.net/tag/{name}", True) for name in names]
    labelled += [(f"http://a.net/post/{n}", n == 0) for n in range(60)]
    labelled += [(f"http://b.net/tag/{name}", False) for name in names]
    labelled += [("http://b.net/one/bad/page", True)]
    expected = {
        "http://a.net/tag/unseen": ("/tag/*", "block"),
        "http://a.net/post/777?ref=x": ("/post/{n}", "allow"),
        "http://b.net/tag/unseen": ("/tag/*", "allow"),
        "http://b.net/one/bad/page": ("/*/*/*", "allow"),
    }
    rows = collect_url_verdicts(spark, labelled + [(url, None) for url in expected])
    assert {
        row.url: (row.template, row.verdict) for row in rows if row.spam is None
    } == expected


def test_merges_only_branches_with_similar_spam_rates(spark):
    spam_counts = {
        "shop": 5,
        "store": 5,
        "mall": 4,
        "outlet": 5,
        "market": 5,
        "sale": 5,
        "help": 0,
    }
    pages = [
        (name, n, n < spam_count)
        for name, spam_count in spam_counts.items()
        for n in range(5)
    ]
    rows = collect_url_verdicts(
        spark, [(f"http://a.net/{name}/{n}", is_spam) for name, n, is_spam in pages]
    )
    assert {(row.template, row.verdict) for row in rows} == {
        ("/*/{n}", "block"),
        ("/help/{n}", "allow"),
    }


def test_detects_thin_content(spark):
    pages = [("<p>one two</p><p>three</p>",), ("<a href='a b c d'>one</a>",), (None,)]
    labels = create_local_df(spark, pages, "html string").select(
        is_thin_content("html", min_words=3)
    )
    assert labels.collect() == [(False,), (True,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert collect_url_verdicts(spark, []) == []


def test_sample_pages_match_reference(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    pages = sorted(read_rows(sample_dir, "pages"), key=lambda page: page["page_id"])
    for row, page in zip(sorted(result.collect()), pages, strict=True):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        assert (row.page_id, row.host, row.path) == (
            page["page_id"],
            host.lower(),
            path,
        )
        matching_rules = [
            (str(rule), rule.verdict)
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        learned_fallback = None, "block" if row.purity >= 0.8 else "allow"
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda r: len(r[0]), default=learned_fallback
        )
    assert "Python" not in get_physical_plan(result)
