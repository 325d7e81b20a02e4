"""Tests that compare the Bloom filter cascade with exact sets, and URL rules with a Python reference. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from rollforward.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    CascadeTooLargeError,
    build_cascade,
    build_cascades,
)
from rollforward.llm.queries import URL_RULES
from rollforward.llm.url_filter import apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.samples import with_conflicting_columns

RULE_COLUMNS = "action string, host string, path string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_COLUMNS), **options
    )
    return result_df.select("url", "host", "path", "rule", "verdict")


def test_cascade_is_exact_within_key_universe(spark):
    universe_df = spark.range(60_000).select(
        (col("id") % 40_000).cast("string").alias("key")
    )
    members_df = spark.range(0, 50_000, 20).select(col("id").cast("string"))
    cascade = build_cascade(members_df, universe_df)
    assert len(cascade.levels) > 3
    assert (
        universe_df.filter(cascade.levels[0].passes(col("key"))).distinct().count()
        > 2000
    )
    matched_keys = {
        int(key)
        for (key,) in universe_df.filter(cascade.contains(col("key"))).collect()
    }
    assert matched_keys == set(range(0, 40_000, 20))
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_splits_oversized_key_set_across_cascades(spark):
    universe_df = spark.range(4000).select(col("id").cast("string").alias("key"))
    members_df = universe_df.filter("key % 10 = 0")
    cascades = list(build_cascades(members_df, universe_df, max_bytes=400))
    assert len(cascades) > 1
    assert all(
        8 * sum(len(level.words) for level in cascade.levels) <= 400
        for cascade in cascades
    )
    matched_keys = [
        int(key)
        for cascade in cascades
        for (key,) in universe_df.filter(cascade.contains(col("key"))).collect()
    ]
    assert sorted(matched_keys) == list(range(0, 4000, 10))
    with pytest.raises(CascadeTooLargeError):
        list(build_cascades(members_df.filter("key = '0'"), universe_df, max_bytes=7))


def test_url_parsing_and_rule_precedence(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/y", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "x://example.com/de/#a://b.org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("://example.com/de", "example.com", "/de", None, "allow"),
        (
            "https://É\n.org/fr/" + "x" * 50_000,
            "É\n.org",
            "/fr/" + "x" * 50_000,
            "org/fr/",
            "allow",
        ),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    result_df = run_url_filter(spark, [row[0] for row in expected], URL_RULES)
    assert_same_rows(result_df, expected)
    assert not re.search(
        "Join|Exchange|EvalPython",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 400])
def test_large_rule_set_matches_reference(spark, max_bytes):
    rng = random.Random(1)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        host_labels = rng.choices("abcd", k=rng.randint(2, max_depth))
        path_segments = rng.choices("xy", k=rng.randrange(max_depth))
        return ".".join(host_labels), "/".join(["", *path_segments])

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(300)
    ]
    expected = []
    for host, path in (generate_host_and_path(6) for _ in range(1500)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best_rule and best_rule[1] + best_rule[2],
                best_rule[0] if best_rule else "block",
            )
        )
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "a", "/"),
        (None, "b", "/"),
    ]
    result_df = run_url_filter(
        spark,
        [row[0] for row in expected],
        rules + invalid_rules,
        default="block",
        max_bytes=max_bytes,
    )
    assert_same_rows(result_df, expected)
    assert bool(result_df.inputFiles()) == (max_bytes < MAX_CASCADE_BYTES)


def test_handles_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert run_url_filter(spark, ["http://a.net/"], []).collect() == [
        ("http://a.net/", "a.net", "/", None, "allow")
    ]
