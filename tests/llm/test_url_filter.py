"""Tests for URL rules against known cases, and character models against a dictionary-based reference."""

import math
import random
from collections import Counter, defaultdict

import pytest

from cartcast.llm.jobs import URL_RULES, url_verdicts
from cartcast.llm.url_filter import CharacterMarkovModels, apply_rules, filter_urls
from cartcast.operators.reshape import report
from tests.llm.texts import read_sample_table, add_extra_columns, words
from tests.support import assert_rows_equal, to_pandas

# All URLs in these tests are fictitious.
RULE_CASES = [
    (
        "http://WWW.Example.com/en/A?/",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.example.com/en/#top",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("a://net/es/b://c.com/", "net", "/es/b://c.com/", "net/es/", "block"),
    ("http://a.net/es", "a.net", "/es", None, None),
    ("http://a.com?next=/", "a.com", "", None, None),
    ("http://É.telecom/\n", "É.telecom", "/\n", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, urls):
    return report(spark, [(url,) for url in urls], "url string").repartition(3)


def log_likelihood(url, training_urls, order, min_context):
    next_char_counts = defaultdict(Counter)
    for text in ("\x02" * (order - 1) + text + "\x03" for text in training_urls):
        for end in range(order - 1, len(text)):
            for length in range(order):
                next_char_counts[text[end - length : end]][text[end]] += 1
    text, total = "\x02" * (order - 1) + url + "\x03", 0
    for end in range(order - 1, len(text)):
        prob = 1 / 256
        for counts in (
            next_char_counts[text[end - length : end]] for length in range(order)
        ):
            if counts.total() >= min_context:
                prob = (counts[text[end]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    assert_rows_equal(
        apply_rules(pages(spark, [row[0] for row in RULE_CASES]), URL_RULES), RULE_CASES
    )


def test_log_ratios_match_reference_witten_bell_models(spark, as_if_large):
    rng = random.Random(0)
    allowed = words(rng, 40)
    blocked = [f"{word}-🎰{len(word)}" for word in words(rng, 30)]
    rows = [
        *((url, "allow") for url in allowed),
        *((url, "block") for url in blocked),
        ("z", None),
    ]
    model = CharacterMarkovModels.fit(
        report(spark, rows, "url string, verdict string"), 4, 2
    )
    query_urls = ["", "zz", "ba-🎰2", *set(allowed[:5] + blocked[:5])]
    actual = dict(
        model.log_ratios(
            pages(spark, query_urls).selectExpr("url AS key", "url")
        ).collect()
    )
    expected = {
        url: log_likelihood(url, blocked, 4, 2) - log_likelihood(url, allowed, 4, 2)
        for url in query_urls
    }
    assert actual == pytest.approx(expected, abs=1e-9)


def test_unmatched_urls_are_classified_like_similar_labeled_urls(spark):
    rng = random.Random(1)
    topics = {
        "allow": ["news", "library", "recipes"],
        "block": ["casino", "free-bets", "pills"],
    }

    def make_url(verdict, tld):
        return f"https://{rng.choice(topics[verdict])}{rng.randint(1, 9999)}.{tld}/"

    expected_verdicts = {
        make_url(verdict, "org"): verdict for verdict in list(topics) * 50
    }
    matched_urls = [
        make_url(*args)
        for args in [("allow", "com"), ("allow", "com"), ("block", "biz")] * 150
    ]
    rules = {"com": "allow", "biz": "block"}
    classified = to_pandas(
        filter_urls(pages(spark, [*matched_urls, *expected_verdicts]), rules)
    )
    unmatched = classified[classified.rule.isna()]
    assert dict(zip(unmatched.url, unmatched.verdict)) == expected_verdicts
    assert classified.block_chance[classified.rule.notna()].mean() == pytest.approx(
        1 / 3, abs=0.02
    )


def test_handles_edge_cases_and_column_collisions(spark):
    urls = [row[0] for row in RULE_CASES] * 2 + ["http://a.org/" + "é" * 200_000]
    classified = to_pandas(
        filter_urls(add_extra_columns(pages(spark, urls), "key", "verdict"), URL_RULES)
    )
    assert Counter(classified.url) == Counter(urls) and set(classified.key) == {"key"}
    assert (
        set(classified.verdict) == {"allow", "block"}
        and classified.block_chance.between(0, 1).all()
    )
    assert_rows_equal(filter_urls(pages(spark, []), URL_RULES), [])


def test_unmatched_urls_are_allowed_with_single_class_training_data(spark):
    classified_df = filter_urls(
        pages(spark, ["http://a.net/es/", "http://a.net/et/"]), URL_RULES
    )
    assert_rows_equal(
        classified_df.select("verdict", "block_chance"),
        [("block", 0.5), ("allow", 0.5)],
    )


def test_job_classifies_every_sample_page(spark, larger_sample):
    classified = to_pandas(url_verdicts(spark, larger_sample))
    assert sorted(classified.page_id) == sorted(
        read_sample_table(larger_sample, "pages").page_id
    )
    matched = classified.dropna(subset="rule")
    assert list(matched.verdict) == [URL_RULES[rule] for rule in matched.rule]
    assert set(classified.verdict[classified.rule.isna()]) == {"allow", "block"}
