"""Tests for URL filter rules and the fallback character n-gram models. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pytest import approx

from lapwise.llm import url_filter
from lapwise.llm.queries import URL_RULES
from lapwise.llm.url_filter import Rule, filter_urls, score_urls
from lapwise.sources.constants import create_literal_df
from tests.llm.corpus import CONFLICTING_COLUMNS, make_df, words
from tests.support import rows_of

PAGE_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_applies_and_edge_case_urls_get_a_verdict(cluster_spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("ftp://org/fr/\n😀", "org", "/fr/\n😀", "org/fr/", "allow"),
        (
            "https://example.com/de/" + "x" * 50_000,
            "example.com",
            "/de/" + "x" * 50_000,
            "example.com/de/",
            "block",
        ),
        ("http://example.net?to=http://example.com/de/", "example.net", "", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("http://É.com#/de/", "É.com", "", None, None),
        ("example.net/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = make_df(
        cluster_spark,
        [(page_id, case[0]) for page_id, case in enumerate(cases)] * 2,
        PAGE_SCHEMA,
    )
    verdicts = (
        filter_urls(pages_df.selectExpr("*", "1 AS verdict"), URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert verdicts[::2] == verdicts[1::2]
    assert [
        (row.url, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in verdicts[::2]
    ] == cases
    assert {row.verdict for row in verdicts} == {"allow", "block"}
    assert {row[column] for row in verdicts for column in CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_rule_selection_matches_reference_and_breaks_ties_by_rule_order(spark):
    hosts = ["b", "a.b", "aa.b", "a.a.b"]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y"]
    rules = [
        Rule("block", "b"),
        Rule("allow", "b", "/x/"),
        Rule("block", "a.b"),
        Rule("allow", "a.a.b", "/x"),
    ]
    expected = []
    for host, path in product(hosts, paths):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append(
            (
                f"x://{host}{path}",
                max((rule.name for rule in matching_rules), key=len, default=None),
            )
        )
    urls_df = create_literal_df(spark, [(url,) for url, _ in expected], "url string")
    assert ("x://a.b/x/", "b/x/") in expected
    assert rows_of(url_filter.apply_rules(urls_df, rules), "url", "rule") == sorted(
        expected
    )


@pytest.mark.parametrize("max_broadcast_grams", [20, 100_000])
def test_scores_match_reference_witten_bell_model_without_python_udfs(
    spark, capsys, max_broadcast_grams
):
    urls = [
        (
            url_id,
            "/".join(words(3, url_id)) + "😀" * (url_id % 2),
            ["allow", "block", None][url_id % 3],
        )
        for url_id in range(40)
    ]

    def extract_trigrams(url: str) -> list[str]:
        padded = url_filter._START * 2 + url + url_filter._END
        return [padded[start : start + 3] for start in range(len(url) + 1)]

    next_char_counts = defaultdict(Counter)
    for _, url, label in urls:
        for trigram in extract_trigrams(url):
            for start in range(3):
                next_char_counts[label, trigram[start:2]][trigram[2]] += 1

    def log_prob(label: str, trigram: str) -> float:
        prob = 1 / 256
        for counts in filter(
            None, (next_char_counts[label, trigram[start:2]] for start in (2, 1, 0))
        ):
            prob = (counts[trigram[2]] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        return math.log(prob)

    expected = {
        url_id: sum(
            log_prob("allow", trigram) - log_prob("block", trigram)
            for trigram in extract_trigrams(url)
        )
        / (len(url) + 1)
        for url_id, url, _ in urls
    }
    scores_df = score_urls(
        create_literal_df(spark, urls, "url_id long, url string, label string"),
        2,
        max_broadcast_grams,
    )
    assert dict(scores_df.collect()) == approx(expected, abs=1e-6)
    scores_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_unmatched_hosts_are_classified_like_similar_urls(spark):
    topics = {
        "allow": ["science", "history", "article", "library"],
        "block": ["casino", "pills", "bonus", "xxx"],
    }
    hosts = {"allow": "good.org", "block": "bad.net"}
    pages = [
        (
            page_id,
            f"https://{hosts[label] if page_id % 4 else 'new.com'}/{'-'.join(words(2, page_id, topics[label]))}/{page_id}",
            label,
        )
        for label in topics
        for page_id in range(200)
    ]
    rules = [Rule(label, host) for label, host in hosts.items()]
    predictions = (
        filter_urls(make_df(spark, pages, f"{PAGE_SCHEMA}, kind string"), rules)
        .where("rule IS NULL")
        .toPandas()
    )
    assert len(predictions) == 100 and (predictions.verdict == predictions.kind).all()
    assert ((predictions.p_allow - (predictions.kind == "allow")) ** 2).mean() < 0.01


def test_only_rules_block_when_training_data_lacks_a_class(spark):
    pages_df = make_df(spark, [(1, "http://a.net/"), (2, "http://a.com/")], PAGE_SCHEMA)
    verdicts_df = filter_urls(pages_df, [Rule("block", "net")])
    assert rows_of(verdicts_df, "page_id", "verdict", "p_allow") == [
        (1, "block", None),
        (2, "allow", None),
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert filter_urls(make_df(spark, [], PAGE_SCHEMA), []).count() == 0
