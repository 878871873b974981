"""URL filter tests. All URLs are synthetic and use reserved domain names."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from causebridge.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tests.llm.support import assert_no_python_udfs, collect_multiset

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_examples(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site, page = (
            "".join(rng.choices("abcdefghijklmnoprstu", k=6)) for _ in range(2)
        )
        prefix, path = rng.choice(
            [("casino-", ""), ("", "/pills"), ("", ""), ("news-", "")]
        )
        rows.append(
            (
                f"http://{prefix}{site}.test{path}/{page}",
                "casino" in prefix or bool(path),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, True), ("http://a.test/", None), ("no scheme", False)]
    return fit_url_model(
        spark.createDataFrame(
            generate_examples(0, 400) * 2 + edge_cases, LABELLED_SCHEMA
        )
    )


def test_classifies_held_out_urls_by_host_and_path(spark, model):
    predictions = classify_urls(
        spark.createDataFrame(generate_examples(1, 300), LABELLED_SCHEMA), model
    )
    assert collect_multiset(predictions, "row.blocked", "verdict").keys() == {
        (True, BLOCK),
        (False, ALLOW),
    }
    assert_no_python_udfs(predictions)


def test_mean_probability_matches_training_block_rate(spark, model):
    predictions = classify_urls(
        spark.createDataFrame(generate_examples(0, 400), LABELLED_SCHEMA), model
    )
    block_rate = np.mean([blocked for _, blocked in generate_examples(0, 400)])
    assert predictions.agg(F.avg("block_probability")).first()[0] == pytest.approx(
        block_rate, abs=0.01
    )


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule(ALLOW, "test", "/"),
        UrlRule(BLOCK, "a.test", "/x"),
        UrlRule(ALLOW, "a.test", "/xy"),
    ]
    cases = {
        "HTTP://WWW.A.Test/x1?q=/xy#f": ("www.a.test", "/x1", "a.test/x", BLOCK),
        "http://a.test/xyz": ("a.test", "/xyz", "a.test/xy", ALLOW),
        "http://a.test/X": ("a.test", "/X", "test/", ALLOW),
        "http://casino-ba.test/x": ("casino-ba.test", "/x", "test/", ALLOW),
        "http://casino-abc.test?u=http://a.test/": ("casino-abc.test", "", None, BLOCK),
        "x://É.atest:80/\n"
        + "a" * 300_000: ("É.atest:80", "/\n" + "a" * 300_000, None, ALLOW),
        "a.test/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = spark.createDataFrame(
        [(url, 1, 2) for url in cases] * 2, ["url", "host", "rule"]
    )
    actual = collect_multiset(
        classify_urls(pages, model, rules), "row.url", "host", "path", "rule", "verdict"
    )
    assert actual == {(url, *expected): 2 for url, expected in cases.items()}


def test_empty_training_set_allows_all_urls(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    model = fit_url_model(empty_df)
    assert classify_urls(empty_df, model).count() == 0
    predictions = classify_urls(
        spark.createDataFrame(generate_examples(2, 9), LABELLED_SCHEMA), model
    )
    assert collect_multiset(predictions, "verdict") == {(ALLOW,): 9}
