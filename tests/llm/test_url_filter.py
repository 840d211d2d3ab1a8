"""Tests for URL rules and the fallback boosted-tree classifier. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import col

from ferrylane.llm.queries import url_verdicts
from ferrylane.llm.url_filter import (
    UrlRule,
    character_entropy,
    fit_url_model,
    classify_urls,
    weak_labels,
)
from tests.llm.corpora import words
from tests.support import to_multiset, run_reference_sql

LABELLED_URL_SCHEMA = "page_id bigint, url string, blocked boolean"


def test_rules_match_reference_sql_and_every_url_is_classified(spark, corpus_dir):
    rows = url_verdicts(spark, corpus_dir).collect()
    rule_verdicts = [(*row[:4], row.verdict if row.rule else None) for row in rows]
    assert to_multiset(rule_verdicts) == to_multiset(
        run_reference_sql("fitting_url_rules", corpus_dir)
    )
    for row in (row for row in rows if not row.rule):
        assert row.verdict == (
            "block" if row.block_score >= 0.5 or not row.host else "allow"
        )


def test_model_classifies_unseen_urls_by_lexical_features_and_suffix(frame):
    rng, rows = random.Random(1), []
    for page_id, word in enumerate(words(900, "hosts")):
        url = [
            f"https://{word}.example/{word}/{page_id}",
            f"https://{word}.invalid/{word}/{page_id}",
            f"https://{rng.getrandbits(40):x}.example/go?id={page_id}&a=1&b=2",
        ][page_id % 3]
        rows.append((page_id, url, page_id % 3 > 0))
    model = fit_url_model(
        frame(LABELLED_URL_SCHEMA, *rows[:600], (0, None, True), (0, "a://b", None)),
        trees=4,
    )
    predictions = classify_urls(
        frame(LABELLED_URL_SCHEMA, *rows[600:]), [], model
    ).collect()
    assert (
        sum((row.verdict == "block") == rows[row.page_id][2] for row in predictions)
        >= 297
    )


def test_rules_override_constant_model_trained_on_single_class(frame):
    pages = frame(
        LABELLED_URL_SCHEMA, (1, "a://x.example/a", True), (2, "a://x.example/b", True)
    )
    classified_df = classify_urls(
        pages, [UrlRule("allow", "example", "/a")], fit_url_model(pages)
    )
    assert dict(classified_df.select("page_id", "verdict").collect()) == {
        1: "allow",
        2: "block",
    }


def test_weak_labels_use_rules_then_whole_word_spam_matches(frame):
    expected = {
        "a://casino.test/": False,
        "a://top-casino.example/": True,
        "a://roads.example/": False,
    }
    pages = frame("page_id bigint, url string", *enumerate(expected))
    assert dict(weak_labels(pages, [UrlRule("allow", "test")]).collect()) == expected


def test_entropy_is_in_bits_per_character(frame):
    expected = {"": 0, "aaaa": 0, "abab": 1, "a😀c": math.log2(3)}
    actual = frame("text string", *zip(expected)).select(
        "text", character_entropy(col("text"))
    )
    assert dict(actual.collect()) == pytest.approx(expected)
