"""Tests for URL filtering, where rules take precedence over vocabulary matching. All URLs are synthetic."""

from __future__ import annotations

import re
from urllib.parse import unquote

import pytest

from tests.llm.corpus import (
    assert_only_output_columns_replaced,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillcast.llm import jobs
from tillcast.llm.url_filter import Rule, UrlVocabulary, classify_urls
from tillcast.session import create_local_frame

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/xxx", "", "", None, "block"),
    (
        "HTTP://É.Example.NET/en/casino?x#y",
        "É.example.net",
        "/en/casino",
        "example.net/en/",
        "allow",
    ),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net?/x", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("a://b/c://d\ne#f", "b", "/c://d\ne", None, "allow"),
    (
        "http://essex.test/alphabet/downloads",
        "essex.test",
        "/alphabet/downloads",
        None,
        "allow",
    ),
    ("http://adult.test/adult/adult", "adult.test", "/adult/adult", None, "allow"),
    ("http://free-range-farm.test", "free-range-farm.test", "", None, "allow"),
    ("http://free-bets.test", "free-bets.test", "", None, "block"),
    ("http://a.test/?q=%43asino24", "a.test", "/", None, "block"),
    ("http://a.test/?" + "word-" * 50_000 + "xxx", "a.test", "/", None, "block"),
]


def create_urls_df(spark, urls):
    return create_local_frame(spark, [(url,) for url in urls], "url string")


def test_sample_verdicts_match_reference_implementation(spark, sample_dir):
    vocabulary, expected = UrlVocabulary(), []
    for page in read_table_rows(sample_dir, "pages"):
        host, slash, path = re.split("[?#]", page["url"].partition("://")[2])[
            0
        ].partition("/")
        matching_rules = [
            r
            for r in jobs.URL_RULES
            if f".{host}".endswith(f".{r.host}") and f"/{path}".startswith(r.path)
        ]
        words = set(re.findall("[a-z]+", unquote(page["url"]).lower()))
        blocked_by_terms = (
            words & vocabulary.strict
            or sum(vocabulary.soft.get(word, 0) for word in words) >= 3
        )
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        outcome = (
            (rule.name, rule.verdict)
            if rule
            else (None, "block" if blocked_by_terms else "allow")
        )
        expected.append((page["page_id"], host, slash + path, *outcome))
    assert_same_rows(
        jobs.url_verdicts(spark, sample_dir).drop("strict_terms", "soft_terms"),
        expected,
    )


def test_handles_edge_case_and_duplicate_urls(spark):
    classified_df = classify_urls(
        create_urls_df(spark, [case[0] for case in CASES * 2]), jobs.URL_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES * 2
    )


def test_overlapping_terms_all_match_and_single_soft_term_never_blocks(spark):
    vocabulary = UrlVocabulary(
        [], {"red": 9.0, "Red-Hot": 0.5, "hot": 0.5}, soft_limit=2
    )
    classified_df = classify_urls(
        create_urls_df(spark, ["red", "red-hot"]), vocabulary=vocabulary
    )
    expected = [(["red"], 9.0, "allow"), (["hot", "red", "red-hot"], 10.0, "block")]
    assert_same_rows(
        classified_df.select("soft_terms", "soft_weight", "verdict"), expected
    )


def test_rule_tie_breaking_and_verdict_validation(spark):
    rules = [
        Rule("block", "b", "/cd"),
        Rule("allow", "a.b", "/"),
        Rule("allow", "z"),
        Rule("block", "z"),
    ]
    classified_df = classify_urls(
        create_urls_df(spark, ["x://a.b/cd", "x://z/"]), rules, UrlVocabulary([], {})
    )
    assert_same_rows(
        classified_df.select("rule", "verdict"), [("a.b/", "allow"), ("z/", "block")]
    )
    with pytest.raises(ValueError, match="allow or block"):
        Rule("maybe", "z")


def test_handles_empty_input_and_conflicting_columns(spark):
    assert classify_urls(create_urls_df(spark, [])).collect() == []
    classified_df = classify_urls(
        with_conflicting_columns(
            create_urls_df(spark, ["x://y"]), "Host", "verdict", "rule", "_fields"
        )
    )
    assert_only_output_columns_replaced(
        classified_df, ["host", "verdict", "rule"], ["_fields"]
    )
