"""Tests for listed URL rules on handwritten cases, and mined rules against brute-force counts."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from crossfoot.llm.queries import URL_RULES, url_verdicts
from crossfoot.llm.urls import (
    apply_listed_rules,
    apply_mined_rules,
    build_listed_rules,
    mine_url_rules,
)
from tests.support import assert_same_rows, create_df

EXAMPLES_SCHEMA = "url string, verdict string"
# All URLs are synthetic test data.
URL_RULE_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, None),
    ("http://É.com/fr/\n://b/", "É.com", "/fr/\n://b/", "com/fr/", "allow"),
    ("http://" + "a." * 20_000 + "org/", "a." * 20_000 + "org", "/", "org/", "allow"),
    ("example.org/es/", "", "", None, None),
    (":///es/", "", "/es/", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def create_pages_df(spark, rows):
    df = create_df(spark, "page_id long, url string", rows)
    return df.withColumns(
        dict.fromkeys(("host", "row", "rule", "verdict"), lit("mine"))
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    rows = []
    for i in range(600):
        site = rng.choice(["shop", "news", "wiki", "bets"])
        topic = rng.choice(["free", "a", "b"])
        should_block = site == "bets" or (site, topic) == ("shop", "free")
        verdict = "block" if should_block != (rng.random() < 0.03) else "allow"
        rows.append((f"https://{site}.test/{topic}/{i}", verdict))
    return rows


@pytest.fixture(scope="module")
def mined(spark, examples):
    ignored_rows = [(None, "block"), ("https://wiki.test/", None), *[examples[0]] * 50]
    return mine_url_rules(create_df(spark, EXAMPLES_SCHEMA, examples + ignored_rows))


def test_longest_listed_rule_takes_precedence(spark):
    cases = [
        *enumerate(URL_RULE_CASES),
        (0, URL_RULE_CASES[0]),
        (None, URL_RULE_CASES[1]),
    ]
    pages_df = create_pages_df(spark, [(page_id, case[0]) for page_id, case in cases])
    actual_df = apply_listed_rules(pages_df, build_listed_rules(spark, URL_RULES))
    assert_same_rows(actual_df, [(page_id, *case) for page_id, case in cases])


def test_mined_rules_match_brute_force(mined, examples):
    rule_counts, verdict_counts = Counter(), Counter()
    for url, verdict in examples:
        _, site, domain, topic, _ = re.findall(r"\w+", url)
        tokens = sorted([f"host:{site}", f"host:{domain}", f"path:{topic}"])
        for rule in (rule for size in (1, 2, 3) for rule in combinations(tokens, size)):
            rule_counts[rule] += 1
            verdict_counts[rule, verdict] += 1
    confidences = {
        key: n / rule_counts[key[0]] for key, n in verdict_counts.items() if n >= 10
    }
    strong_rules = {
        key: confidence for key, confidence in confidences.items() if confidence >= 0.9
    }
    expected = [
        (rule, verdict, verdict_counts[rule, verdict], confidence)
        for (rule, verdict), confidence in strong_rules.items()
        if not any(
            strong_rules.get((subset, verdict), 0) >= confidence
            for size in range(1, len(rule))
            for subset in combinations(rule, size)
        )
    ]
    assert (("host:shop", "path:free"), "block") in [rule[:2] for rule in expected]
    assert_same_rows([(tuple(row.rule), *row[2:]) for row in mined.collect()], expected)


def test_precedence_is_listed_then_mined_then_default(spark, mined):
    verdicts = {
        "http://bets.other/new": "block",
        "http://shop.test/x/FREE": "block",
        "http://shop.test/a": "allow",
        "http://unknown/free": "allow",
        "http://bets.test/help": "allow",
        "http://wiki.test/tied": "block",
        None: "allow",
    }
    rules = [
        ("allow", "bets.test/help"),
        ("allow", "test/tied"),
        ("block", "test/tied"),
    ]
    listed_df = apply_listed_rules(
        create_pages_df(spark, enumerate(verdicts)), build_listed_rules(spark, rules)
    )
    assert_same_rows(
        apply_mined_rules(listed_df, mined).select("url", "verdict"), verdicts.items()
    )


def test_mining_handles_urls_with_many_shared_tokens(spark):
    shared_path = "/".join(f"t{i}" for i in range(60))
    rows = [
        (f"http://{site}/{shared_path}/{i}", verdict)
        for site, verdict in [("bets", "block"), ("wiki", "allow")]
        for i in range(30)
    ]
    rules = mine_url_rules(create_df(spark, EXAMPLES_SCHEMA, rows)).collect()
    assert sorted(row.rule for row in rules) == [["host:bets"], ["host:wiki"]]


def test_frequent_tokens_do_not_mask_rare_predictive_host(spark):
    query_string = "?utm_source=feed&utm_medium=rss&utm_campaign=daily&ref=x"
    rows = [(f"http://wiki.example.net/{n}", "allow") for n in range(6000)]
    rows += [
        (f"http://hot.example.net/{n}{query_string}", "allow") for n in range(1500)
    ]
    rows += [
        (f"http://hot.example.net/{n}{query_string}", "block")
        for n in range(1500, 3000)
    ]
    rows += [
        (f"http://casino.example.net/{n}{query_string}", "block") for n in range(200)
    ]
    unseen_df = create_pages_df(spark, [(1, "http://casino.example.net/new")])
    listed_df = apply_listed_rules(unseen_df, build_listed_rules(spark, []))
    (page,) = apply_mined_rules(
        listed_df, mine_url_rules(create_df(spark, EXAMPLES_SCHEMA, rows))
    ).collect()
    assert (page.verdict, page.mined_rule) == ("block", ["host:casino"])


def test_mined_rules_match_brute_force_for_short_and_long_urls(spark):
    rng = random.Random(4)
    rows = []
    rule_counts = Counter()
    verdict_counts = Counter()
    for i in range(500):
        words = {f"w{n}" for n in rng.sample(range(24), rng.choice([3, 6, 8, 12, 18]))}
        should_block = {"w0", "w1", "w2"} <= words or {"w3", "w4"} <= words
        verdict = "block" if should_block != (rng.random() < 0.03) else "allow"
        words |= {f"{word}twin" for word in words & {"w0", "w3", "w4"}}
        rows.append((f"http://site/{'/'.join(sorted(words))}/{i}", verdict))
        tokens = sorted(["host:site", *(f"path:{word}" for word in words)])
        for rule in (rule for size in (1, 2, 3) for rule in combinations(tokens, size)):
            rule_counts[rule] += 1
            verdict_counts[rule, verdict] += 1
    confidences = {
        key: n / rule_counts[key[0]] for key, n in verdict_counts.items() if n >= 10
    }
    expected = [
        (
            min(rule, key=lambda token: rule_counts[(token,)]),
            rule,
            verdict,
            verdict_counts[rule, verdict],
            confidence,
        )
        for (rule, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and not any(
            confidences[subset, verdict] >= confidence
            for size in range(1, len(rule))
            for subset in combinations(rule, size)
        )
    ]
    assert (("path:w3twin", "path:w4twin"), "block") in [rule[1:3] for rule in expected]
    actual = mine_url_rules(create_df(spark, EXAMPLES_SCHEMA, rows)).collect()
    assert_same_rows([(row.key, tuple(row.rule), *row[2:]) for row in actual], expected)


def test_empty_tables(spark):
    listed_rules = build_listed_rules(spark, [])
    mined_rules = mine_url_rules(create_df(spark, EXAMPLES_SCHEMA, []))
    for rows, expected in [([], []), ([(1, "http://a/")], ["allow"])]:
        verdicts_df = apply_mined_rules(
            apply_listed_rules(create_pages_df(spark, rows), listed_rules), mined_rules
        )
        assert [row.verdict for row in verdicts_df.collect()] == expected


def test_sample_page_verdicts_follow_longest_matching_rule(spark, sample_dir):
    verdict_by_rule = {rule: verdict for verdict, rule in URL_RULES}
    rows = url_verdicts(spark, sample_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    for row in rows:
        matching_rules = [
            rule
            for rule in verdict_by_rule
            for host, path in [rule.split("/", 1)]
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(f"/{path}")
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict in (
            [verdict_by_rule[row.rule]] if row.rule else ["allow", "block"]
        )
