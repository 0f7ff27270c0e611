"""Tests for URL filtering. All URLs are synthetic."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_tuples
from tillwatch.llm.bloom import build_cascade, build_filter
from tillwatch.llm.queries import URL_RULES
from tillwatch.llm.url_filter import classify_urls


def run_url_filter(
    spark, urls, rules=URL_RULES, blocked_words=("casino",), **options
) -> list[tuple]:
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )
    rules = spark.createDataFrame(
        list(rules), "action string, host string, path string"
    )
    blocked_words = spark.createDataFrame(
        [(word,) for word in blocked_words], "word string"
    )
    result_df = classify_urls(
        pages_df.withColumn("host", F.lit("other")), rules, blocked_words, **options
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ]


def test_parses_host_and_path_and_applies_rules(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://É.org/fr/#://example.com/de/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://big-casino.com/": ("big-casino.com", "/", None, "block"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://net/" + "x" * 50_000: ("net", "/" + "x" * 50_000, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, list(cases) * 2) == list(cases.values()) * 2


def test_large_rule_set_matches_brute_force_with_small_bloom_filters(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(1500)):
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
                host,
                path,
                best_rule and best_rule[1] + best_rule[2],
                best_rule[0] if best_rule else "allow",
            )
        )
    invalid_rules = [
        (None, "a", "/"),
        ("block", None, "/"),
        ("block", "a", "x"),
        ("ban", "a", "/"),
    ]
    urls = [f"https://{host}{path}" for host, path, _, _ in expected]
    assert (
        run_url_filter(spark, urls, rules + invalid_rules, [None], bits_per_key=4)
        == expected
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, ["http://a.net/"], [], []) == [
        ("a.net", "/", None, "allow")
    ]


def test_multi_level_bloom_cascade_is_exact_for_known_keys(spark):
    universe_df = spark.range(20_000).selectExpr(
        "string(id) AS key", "id % 9 = 0 AS listed"
    )
    cascade = build_cascade(universe_df.filter("listed"), universe_df, bits_per_key=6)
    assert len(cascade.levels) > 3
    assert (
        universe_df.filter(cascade.contains(F.col("key")) != F.col("listed")).count()
        == 0
    )


def test_bloom_filter_lookups_match_in_spark_and_numpy(spark):
    hashes_df = spark.range(20_000).select("id", F.xxhash64("id").alias("hashed"))
    bloom = build_filter(
        hashes_df.filter("id < 2000"), F.col("hashed"), bits_per_key=16
    )
    result = hashes_df.select(
        "hashed", bloom.might_contain(F.col("hashed")).alias("passes")
    ).toArrow()
    spark_hits = result["passes"].to_numpy()
    assert np.array_equal(
        bloom.might_contain_each(result["hashed"].to_numpy()), spark_hits
    )
    assert spark_hits[:2000].all() and spark_hits[2000:].mean() < 0.01
