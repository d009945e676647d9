from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from shelfcast.llm.urls import UrlModel, UrlSettings, classify_urls, lexical_features
from tests.llm.corpus import LONG_WORD, generate_text, with_conflicting_columns
from tests.support import make_df

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/es/ok", "allow"),
    ("tie.net", None, "allow"),
    ("tie.net", "", "block"),
    (None, "/", "block"),
    ("com", "/", None),
]

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "HTTP://WWW.Example.ORG/es/Ä?x#y": (
        "www.example.org",
        "/es/Ä",
        "example.org/es/",
        "block",
    ),
    "http://example.org/es/okay": (
        "example.org",
        "/es/okay",
        "example.org/es/ok",
        "allow",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?to=http://b.org/": ("example.org", "", None, "allow"),
    "x://Ü.example.org:80/es/\n": ("Ü.example.org:80", "/es/\n", None, "allow"),
    "://tie.net#/": ("tie.net", "", "tie.net", "block"),
    f"http://a.com/{LONG_WORD}": ("a.com", f"/{LONG_WORD}", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages(spark, urls):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string", enumerate(urls))
    )


def make_rules(spark, rows=RULES):
    return make_df(spark, "host string, path string, verdict string", rows)


def make_labelled_urls(spark, rows):
    return make_df(spark, "url string, blocked boolean", rows)


def made_up_url(seed: int) -> tuple[str, bool]:
    rng, (host, page) = random.Random(seed), generate_text(seed, 2).split()
    if seed % 4 == 0:
        return (
            f"http://{host}.example/{rng.getrandbits(64):x}?a=1&b={rng.randrange(999)}&c=3",
            True,
        )
    return (
        f"http://{host}.{'invalid' if seed % 4 == 1 else 'example'}/{page}",
        seed % 4 == 1,
    )


def test_longest_matching_rule_takes_precedence(spark):
    urls = make_pages(spark, [*CASES] * 2)
    model = UrlModel.fit(make_labelled_urls(spark, []), urls)
    actual = classify_urls(urls, make_rules(spark), model).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == [
        *CASES.values()
    ] * 2
    assert classify_urls(make_pages(spark, []), make_rules(spark, []), model).isEmpty()


def test_lexical_features(spark):
    url = "http://a-1.b.org/x/%20y?utm_s=1&z"
    parts = (url, "a-1.b.org", "/x/%20y", "utm_s=1&z")
    df = make_df(spark, "url string, host string, path string, query string", [parts])
    features = df.withColumns(lexical_features()).first()
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    assert (features.entropy, features.digit_ratio) == pytest.approx(
        (entropy, 4 / len(url))
    )
    assert (
        features.host_depth,
        features.path_depth,
        features.parameters,
        features.tracking_parameters,
    ) == (3, 2, 2, 1)


def test_model_classifies_unseen_urls_by_lexical_features_and_suffix_unless_rule_matches(
    spark,
):
    urls, labels = zip(*map(made_up_url, range(1000, 1200)))
    train_df = make_labelled_urls(
        spark, [*map(made_up_url, range(400)), (None, True), ("x", None)]
    )
    test_df = make_pages(spark, [*urls, *CASES])
    model = UrlModel.fit(
        with_conflicting_columns(train_df),
        test_df,
        UrlSettings(trees=5, max_training_urls=300),
    )
    actual = (
        classify_urls(test_df, make_rules(spark), model).orderBy("page_id").collect()
    )
    assert (
        sum((row.verdict == "block") == label for row, label in zip(actual, labels))
        >= 196
    )
    assert all(
        row.verdict == case[3]
        for row, case in zip(actual[200:], CASES.values())
        if row.rule
    )
    assert len(actual) == 200 + len(CASES) and all(
        0 <= row.block_probability <= 1 for row in actual
    )
