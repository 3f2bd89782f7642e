"""Test URL rules on worked examples and the tree model on held-out data. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aislewise.llm.url_filter import Rule, entropy, classify_urls, train_url_model
from tests.llm.corpora import (
    to_multiset,
    with_conflicting_columns,
    preserves_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url STRING, blocked BOOLEAN"
RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
]


def make_labelled_urls(seed, n):
    """Yield (url, blocked) pairs. Each blocked URL has one anomaly: host, path depth, query parameters or suffix."""
    rng = random.Random(seed)
    words = ["news", "garden", "recipes", "town", "maps", "history", "library"]
    for _ in range(n):
        host = rng.choice(words)
        suffix = "example"
        path = rng.choices(words, k=rng.randint(1, 3))
        query = ""
        match anomaly := rng.choice(
            [None, None, None, None, "host", "depth", "parameters", "suffix"]
        ):
            case "host":
                host = f"{rng.getrandbits(64):x}"
            case "depth":
                path = rng.choices(words, k=9)
            case "parameters":
                query = "?" + "&".join(f"{word}=1" for word in rng.sample(words, 5))
            case "suffix":
                suffix = "invalid"
        yield f"https://{host}.{suffix}/{'/'.join(path)}{query}", anomaly is not None


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(0, 1500),
        (None, True),
        ("https://unlabelled.example/", None),
    ]
    return train_url_model(
        with_conflicting_columns(
            spark.createDataFrame(rows, LABELLED_URL_SCHEMA), "label"
        )
    )


def test_held_out_accuracy(spark, model):
    classified_rows = classify_urls(
        spark.createDataFrame(make_labelled_urls(1, 600), LABELLED_URL_SCHEMA),
        [],
        model,
    ).collect()
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified_rows)
        >= 0.98 * 600
    )
    assert all(
        row.rule is None and 0 <= row.block_score <= 1 for row in classified_rows
    )


def test_longest_matching_rule_overrides_model(spark, model):
    deep_path = "/a" * 50_000
    cases = [
        (
            "https://example.com/en/1?x=/y#z",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "HTTP://M.Example.COM/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/x",
            "a.www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            f"http://0123456789abcdef.com{deep_path}",
            "0123456789abcdef.com",
            deep_path,
            "com/",
            "allow",
        ),
        *[("x://com/a\nb://c", "com", "/a\nb://c", "com/", "allow")] * 2,
    ]
    urls_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url STRING"),
        "host",
        "verdict",
        "prediction",
    )
    classified_df = classify_urls(urls_df, RULES, model)
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(cases)
    assert preserves_conflicting_columns(classified_df)


def test_classifies_urls_with_no_matching_rule(spark, model):
    cases = [
        (None, "", ""),
        ("", "", ""),
        ("example.com/en/", "", ""),
        ("http://example.com", "example.com", ""),
        ("http://example.com?next=/en/", "example.com", ""),
        ("http://example.com:80/en/", "example.com:80", "/en/"),
        ("http://ÉCOLE.telecom/", "École.telecom", "/"),
    ]
    classified_rows = classify_urls(
        spark.createDataFrame([case[:1] for case in cases], "url STRING"), RULES, model
    ).collect()
    assert to_multiset(row[:3] for row in classified_rows) == to_multiset(cases)
    assert all(
        row.rule is None and row.verdict in ("allow", "block")
        for row in classified_rows
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], "allow"), ([("http://a.example/", True)], "block")]
)
def test_handles_empty_or_single_class_training_data(spark, rows, verdict):
    constant_model = train_url_model(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    assert (
        classify_urls(
            spark.createDataFrame([("x",)], "url STRING"), RULES, constant_model
        )
        .first()
        .verdict
        == verdict
    )


def test_handles_empty_input(spark, model):
    assert (
        classify_urls(spark.createDataFrame([], "url STRING"), RULES, model).collect()
        == []
    )


def test_entropy(spark):
    texts = ["", "a", "aaaa", "abab", "http://é😀.example/12"]
    result_df = spark.createDataFrame(
        [(text,) for text in texts], "text STRING"
    ).select(entropy(F.col("text")))
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    assert [row[0] for row in result_df.collect()] == pytest.approx(expected)
