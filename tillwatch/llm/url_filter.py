"""Allow or block pages by URL. Allowlists and blocklists become Bloom filter cascades, so lookups need no join."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.literals import constant_array
from tillwatch.llm.bloom import build_cascade
from tillwatch.sources.small_tables import collect_at_most

# Maximum number of distinct rule shapes, where a shape is a (host label count, path length) pair.
MAX_RULE_SHAPES = 100_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocked_words: DataFrame, bits_per_key: int = 32
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and blocked_word for each row of `pages`.

    `rules` has the columns action (`allow` or `block`), host and path. A rule matches its host and all subdomains if
    its path is a prefix of the URL's; a null path matches every path. The longest matching rule sets the verdict.
    Ties go to the longer host, and `block` takes precedence if a rule is listed with both actions.
    Rules with no host, an unknown action or a non-empty path that doesn't start with `/` are ignored.

    If no rule matches, a page is blocked when a word of its host (split on dots and hyphens) is in the `word` column
    of `blocked_words`, and allowed otherwise. A URL that is null or lacks `://` has an empty host and path and is
    allowed. Duplicate rows and null ids are classified normally; extra columns are ignored.

    The cascades are exact only for the lookup keys of these pages, so they are rebuilt for each corpus.
    """
    urls = pages.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    rules = _with_rule_key(rules)
    rule_keys = _candidate_rule_keys(rules)
    host_words = F.split("host", "[.-]")
    blocked_word_keys = blocked_words.select(
        _ascii_lower(F.col("word")).alias("key")
    ).filter("key != ''")

    rule_filter = build_cascade(
        rules, urls.select(F.explode(rule_keys).alias("key")), bits_per_key
    )
    block_rule_filter = build_cascade(
        rules.filter("action = 'block'"), rules, bits_per_key
    )
    blocked_word_filter = build_cascade(
        blocked_word_keys, urls.select(F.explode(host_words).alias("key")), bits_per_key
    )

    def precedence(key: Column) -> Column:
        return F.struct(
            F.length(key), F.length(F.substring_index(key, "/", 1)), key.alias("key")
        )

    matches = urls.select(
        "*",
        F.array_max(F.transform(F.filter(rule_keys, rule_filter.contains), precedence))[
            "key"
        ].alias("rule"),
        F.get(F.filter(host_words, blocked_word_filter.contains), 0).alias(
            "blocked_word"
        ),
    )
    rule = F.col("rule")
    is_blocked = F.when(rule.isNotNull(), block_rule_filter.contains(rule)).otherwise(
        F.col("blocked_word").isNotNull()
    )
    verdict = F.when(is_blocked, "block").otherwise("allow")
    return matches.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_word"
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_rule_key(rules: DataFrame) -> DataFrame:
    """The rules that can fit a URL, each with its host and path joined into a key such as `example.net/en/`."""
    return (
        rules.select(
            "action",
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .filter(
            "action IN ('allow', 'block') AND host != '' AND instr(host, '/') = 0 AND left(path, 1) IN ('', '/')"
        )
        .withColumn("key", F.concat("host", "path"))
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Return a URL's candidate rule keys: its host and path, truncated to each distinct rule shape."""
    shapes = rules.select(F.size(F.split("host", "[.]")), F.length("path")).distinct()
    shapes = sorted(
        map(list, collect_at_most(shapes, MAX_RULE_SHAPES, "shapes of rules"))
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(domain, F.left("path", shape[1]))

    return F.array_distinct(
        F.transform(constant_array(shapes, "array<int>"), build_key)
    )
