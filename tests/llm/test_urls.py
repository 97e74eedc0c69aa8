"""Test URL rules, hostname segmentation, and naive Bayes scores against hand-computed values."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from invoicemill.llm import urls
from invoicemill.llm.queries import URL_RULES
from invoicemill.llm.urls import ALLOW, BLOCK, Unigrams, UrlClassifier
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    with_conflicting_columns,
)

# All URLs are synthetic test data.
URL_RULE_CASES = {
    "http://A.Example.COM/en/X?q=/#f": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", BLOCK),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, page_urls):
    return spark.createDataFrame([(url,) for url in page_urls], "url string").coalesce(
        2
    )


@pytest.fixture(scope="module")
def unigrams(spark):
    text = (
        "Cheap pills, garden news; the garden of the pen is land, an island. Island news! "
        * 50
    )
    return Unigrams.fit(documents(spark, [(1, text), (2, None)]))


def test_applies_longest_matching_rule(spark):
    result_df = urls.apply_rules(pages(spark, URL_RULE_CASES), URL_RULES)
    assert {row.url: tuple(row[1:]) for row in result_df.collect()} == URL_RULE_CASES


def test_extracts_only_visible_text(spark):
    html = "<p>one&amp;<b>two</b></p><SCRIPT>var x = '</p>'</SCRIPT><style>p{}</style>three"
    text = spark.range(1).select(urls.extract_visible_text(lit(html))).first()[0]
    assert text.split() == ["one", "two", "three"]


def test_segments_names_into_most_likely_words(spark, unigrams):
    names_df = pages(
        spark, ["cheappills", "theisland", "gardenxyznews", "q", "", None]
    ).toDF("name")
    assert dict(unigrams.segment(names_df).collect()) == {
        "cheappills": ["cheap", "pills"],
        "theisland": ["the", "island"],
        "gardenxyznews": ["garden", "xyz", "news"],
        "q": ["q"],
        "": [],
    }


def test_falls_back_to_naive_bayes_when_no_rule_matches(spark, as_if_large, unigrams):
    examples = [("x://cheappills/buy", BLOCK), ("x://news", None), (None, None)]
    examples += [("x://gardennews", ALLOW)] * 2
    model = UrlClassifier.fit(
        spark.createDataFrame(examples, ["url", "verdict"]), unigrams
    )
    # The vocabulary has 5 tokens, with 3 blocked and 4 allowed occurrences. The prior odds are 2:3.
    block_token_ratio = (2 / 8) / (1 / 9)
    allow_token_ratio = (1 / 8) / (3 / 9)
    prior_odds = 2 / 3
    expected = {
        "x://pillscheap.test/buy": (prior_odds * block_token_ratio**3, BLOCK),
        "x://cheapgarden.test/news": (
            prior_odds * block_token_ratio * allow_token_ratio,
            ALLOW,
        ),
        "x://pills.example.com/": (prior_odds * block_token_ratio, ALLOW),
        "x://" + "z" * 20_000 + "/buy" * 3: (prior_odds * block_token_ratio**3, BLOCK),
        "no address": (prior_odds, ALLOW),
        None: (prior_odds, ALLOW),
    }
    input_urls = [*expected, *["x://pillscheap.test/buy"] * 50]
    predictions = model.judge(
        with_conflicting_columns(pages(spark, input_urls), "host"), URL_RULES
    ).collect()
    assert Counter(row.url for row in predictions) == Counter(
        input_urls
    ) and conflicting_columns_preserved(predictions)
    for row in predictions:
        odds, verdict = expected[row.url]
        assert (row.score, row.verdict) == (pytest.approx(odds / (1 + odds)), verdict)


def test_empty_training_set_defaults_to_allow(spark):
    empty_df = urls.apply_rules(pages(spark, []), {})
    model = UrlClassifier.fit(empty_df, Unigrams.fit(documents(spark, [])))
    assert model.judge(pages(spark, ["x://any.test/"]), {}).first().verdict == ALLOW
