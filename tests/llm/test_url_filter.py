"""Tests for URL filtering and block rule mining. All URLs are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.llm import queries
from daymill.llm.sql import WRITTEN_URL_RULES
from daymill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    mine_block_rules,
    tokenize_url,
)
from daymill.plans.inspection import operators
from tests.llm.corpus import assert_runs_in_the_jvm, make_dataframe
from tests.support import to_multiset


def generate_labelled_urls(count, seed):
    """Return ``(url, blocked)`` pairs, blocking the whole ``bets`` site and ``.php`` files under ``/ads/`` on any site."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        site = rng.choice(["news", "shop", "wiki", "bets"])
        section = rng.choice(["ads", "docs", "blog"])
        extension = rng.choice([".php", ".html", ""])
        blocked = site == "bets" or (section, extension) == ("ads", ".php")
        rows.append((f"https://{site}.example.org/{section}/{i}{extension}", blocked))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    noisy_rows = [
        (url, blocked != (i % 25 == 0))
        for i, (url, blocked) in enumerate(generate_labelled_urls(1500, seed=1))
    ]
    edge_case_rows = [
        (None, True),
        ("https://example.org/", None),
        *[("https://news.example.org/docs/hot", True)] * 700,
    ]
    return create_literal_df(
        spark, noisy_rows + edge_case_rows, "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def mined(labelled):
    return mine_block_rules(labelled, min_support=0.01)


def test_manual_rules_match_sql_and_determine_verdict(
    spark, corpus, assert_agrees_with_sql
):
    rows = queries.url_verdicts(spark, corpus).collect()
    assert_agrees_with_sql(rows, WRITTEN_URL_RULES)
    for row in rows:
        allowed = (row.rule or row.mined_rule) in (None, "com/", "www.example.com/en/")
        assert row.verdict == (ALLOW if allowed else BLOCK)


def test_tokenize_url_extracts_host_path_and_query_tokens(spark):
    tokens_df = spark.range(1).select(
        tokenize_url(
            F.lit("https://A.b.shop.example.org/En/x/y/p12.tar.gz?q=1&r=2#top")
        )
    )
    assert " ".join(tokens_df.first()[0]) == (
        "suffix=org domain=example site=shop subdomain=a.b section=en folders=x/y name=p0 extension=.tar.gz "
        "parameters=q&r"
    )


def test_mined_rules_match_brute_force(labelled, mined):
    baskets = (
        labelled.dropna()
        .distinct()
        .select(F.array_compact(tokenize_url(F.col("url"))), "blocked")
        .collect()
    )
    labels_by_itemset = {}
    for tokens, blocked in baskets:
        for size in range(1, len(tokens) + 1):
            for itemset in combinations(tokens, size):
                labels_by_itemset.setdefault(frozenset(itemset), []).append(blocked)
    rules = {
        tokens: sum(labels) / len(labels)
        for tokens, labels in labels_by_itemset.items()
        if sum(labels) >= max(0.01 * len(baskets), 0.8 * len(labels))
    }
    minimal_rules = {
        tokens: rules[tokens]
        for tokens in rules
        if not any(tokens - {token} in rules for token in tokens)
    }
    assert {
        frozenset(row.tokens): row.confidence for row in mined.collect()
    } == pytest.approx(minimal_rules)
    assert set(minimal_rules) == {
        frozenset(["site=bets"]),
        frozenset(["section=ads", "extension=.php"]),
    }


def test_mined_rules_classify_held_out_urls_without_shuffle(spark, mined):
    urls = generate_labelled_urls(300, seed=2)
    verdicts_df = classify_urls(
        make_dataframe(
            spark, [(page_id, url) for page_id, (url, _) in enumerate(urls)], "pages"
        ),
        mined,
    )
    assert [row.verdict == BLOCK for row in sorted(verdicts_df.collect())] == [
        blocked for _, blocked in urls
    ]
    assert "Exchange" not in operators(verdicts_df)
    assert_runs_in_the_jvm(verdicts_df)


def test_manual_rule_overrides_mined_rule_and_every_row_is_classified(spark, mined):
    rows = [
        (1, "http://bets.example.org/help/"),
        *[(None, "http://bets.example.org/")] * 2,
        (1, None),
    ]
    verdicts_df = classify_urls(
        make_dataframe(spark, rows, "pages"), mined, [UrlRule(ALLOW, "org", "/help/")]
    )
    expected = [
        (1, ALLOW, "site=bets"),
        (None, BLOCK, "site=bets"),
        (None, BLOCK, "site=bets"),
        (1, ALLOW, None),
    ]
    assert to_multiset(
        verdicts_df.select("page_id", "verdict", "mined_rule")
    ) == to_multiset(expected)
