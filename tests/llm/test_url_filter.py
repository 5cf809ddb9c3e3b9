"""Tests for longest-match URL rules and the classifier fallback. All URLs are synthetic."""

import re

import pytest

from tallycart.llm.queries import URL_RULES, run_url_verdicts
from tallycart.llm.url_examples import generate_seed_urls
from tallycart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.org/es/1": ("", "", None, ALLOW),
    "HTTP://Wiki.Example.ORG/es/A?x=/#y": (
        "wiki.example.org",
        "/es/A",
        "example.org/es/",
        BLOCK,
    ),
    "https://example.org/en/19#top": (
        "example.org",
        "/en/19",
        "example.org/en/1",
        BLOCK,
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "https://noexample.org/es/": ("noexample.org", "/es/", "org/", ALLOW),
    "https://example.org?/es/": ("example.org", "", None, ALLOW),
    "https://É.example.org:80/es/\n": ("É.example.org:80", "/es/\n", None, ALLOW),
    "x://com/de/://other/": ("com", "/de/://other/", "com/de/", BLOCK),
    "https://poker.example.com/fr/": ("poker.example.com", "/fr/", "com/fr/", ALLOW),
    "https://royal-poker.example.net/it/": (
        "royal-poker.example.net",
        "/it/",
        None,
        BLOCK,
    ),
    "https://megacasino7.test/a": ("megacasino7.test", "/a", None, BLOCK),
    "https://harbour-museum.test/visit": ("harbour-museum.test", "/visit", None, ALLOW),
    "https://zirbelwald.example.net/9": ("zirbelwald.example.net", "/9", None, ALLOW),
    "https://a.org/" + "é" * 300_000: ("a.org", "/" + "é" * 300_000, "org/", ALLOW),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_seed_urls(spark))


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def test_parses_and_classifies_edge_case_urls(spark, model):
    rows = [*enumerate(CASES), *enumerate(CASES), (None, None)]
    actual = classify_urls(pages(spark, rows), model, URL_RULES).collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(
        (i, *CASES[url]) for i, url in rows
    )
    assert all(0 <= row.block_score <= 1 for row in actual)
    assert classify_urls(pages(spark, []), model).collect() == []


def test_first_rule_takes_precedence_on_equal_length(spark, model):
    rules = [UrlRule(BLOCK, "a.test", "/"), UrlRule(ALLOW, "test", "/bc")]
    pages_df = pages(spark, [(1, "http://a.test/bc")])
    assert classify_urls(pages_df, model, rules).first().verdict == BLOCK
    assert classify_urls(pages_df, model, rules[::-1]).first().verdict == ALLOW


def test_single_class_training_allows_all_urls(spark):
    rows = [("http://casino.test/", True), ("http://news.test/", None), (None, False)]
    fallback_model = train_url_model(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    assert (
        classify_urls(pages(spark, [(1, "http://casino.test/")]), fallback_model)
        .first()
        .verdict
        == ALLOW
    )


def test_classifies_sample_without_python_udfs_or_shuffle(spark, sample_dir, capsys):
    verdicts = run_url_verdicts(spark, sample_dir)
    assert {row.verdict for row in verdicts.collect() if row.rule is None} == {
        ALLOW,
        BLOCK,
    }
    verdicts.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
