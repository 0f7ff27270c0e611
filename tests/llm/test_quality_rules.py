import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_prose,
    split_words,
    add_dirty_rows,
)
from tillwatch.llm.quality_rules import QualityRule, drop_low_quality, evaluate_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "A\n", "é😀\t", "#<> ", "\n", "\r\n", " "]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["a a a a a", "a a a a a a", generate_prose(rng, 100_000) * 2]
    assert collect_by_id(
        evaluate_quality(make_corpus(spark, texts)), *COUNT_COLUMNS
    ) == dict(enumerate(map(brute_force, texts)))


def test_low_quality_texts_fail_expected_rules(spark):
    rng = random.Random(1)
    lines = [generate_prose(rng, 15) for _ in range(6)]
    cases = {
        "\n".join(lines): [],
        generate_prose(rng, 10): [],
        generate_prose(rng, 9): ["words"],
        f"{lines[0]} {lines[1]} {lines[0]}": ["repeated_word_share"],
        " ".join(lines) + " " + "x" * 2000: ["word_length"],
        " ### ".join(lines): ["symbols_per_word"],
        " ".join(f"item{i}" for i in range(60)): ["stop_word_share"],
        " ".join(lines).upper(): ["capital_share"],
        " ".join(lines) + "\nHome" * 4: ["duplicate_line_share"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
        None: ["words"],
    }
    actual = collect_by_id(
        evaluate_quality(make_corpus(spark, list(cases))), "failed_rules", "kept"
    )
    assert actual == {
        doc_id: (failed_rules, not failed_rules)
        for doc_id, failed_rules in enumerate(cases.values())
    }


def test_ratio_threshold_is_inclusive(spark):
    docs = make_corpus(spark, ["# " * 29 + "a " * 71, "# " * 30 + "a " * 70, ""])
    assert collect_by_id(
        evaluate_quality(docs, [QualityRule("symbols_per_word", at_most=0.29)]), "kept"
    ) == {0: True, 1: False, 2: True}
    with pytest.raises(ValueError, match="unknown signal"):
        QualityRule("beauty")


def test_filters_dirty_rows_independently_and_handles_empty_corpus(spark):
    docs = add_dirty_rows(
        make_corpus(spark, [generate_prose(random.Random(2), 40), "too short"])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == {0: 2, None: 1}
    empty_df = evaluate_quality(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert empty_df.count() == 0
