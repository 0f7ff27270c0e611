import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    add_typos,
    generate_prose,
    add_dirty_rows,
)
from tillwatch.llm.suffix_arrays import longest_previous_factors, previous_smaller
from tillwatch.llm.suffix_dedup import remove_repeated_spans


def brute_force_span_dedup(texts: dict, window_size: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        results[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
        )
    return results


def run_span_dedup(docs_df, **options) -> dict:
    return collect_by_id(
        remove_repeated_spans(docs_df, **options), "n_bytes", "spans", "kept"
    )


@given(st.lists(st.integers(0, 6)))
def test_previous_smaller_matches_brute_force(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


def test_longest_previous_factors_match_textbook_example():
    text = b"abbaabbbaaabab"
    suffixes = np.array(
        [list(text[start:].ljust(len(text), b"\0")) for start in range(len(text))],
        np.uint8,
    )
    positions = np.arange(len(text))
    factors = longest_previous_factors(suffixes, len(text) - positions, positions)
    assert factors.tolist() == [0, 0, 1, 1, 3, 2, 4, 3, 2, 3, 2, 2, 2, 1]


def test_removes_only_duplicate_spans_of_at_least_50_bytes(spark):
    passage = generate_prose(random.Random(0), 40).replace("ä", "a")
    texts = [
        passage,
        f"<{passage[:49]}>",
        f"[{passage[5:55]}]",
        passage[100:130],
        passage[130:160] + "!" * 30,
    ]
    actual = run_span_dedup(make_corpus(spark, texts))
    assert [actual[doc_id][2].decode() for doc_id in range(5)] == [
        texts[0],
        texts[1],
        "[]",
        texts[3],
        texts[4],
    ]


@pytest.mark.parametrize(("window", "crowded"), [(50, 2000), (50, 3), (17, 0)])
def test_matches_brute_force(spark, window, crowded):
    rng = random.Random(window + crowded)
    passages = [generate_prose(rng, rng.randint(5, 60)) for _ in range(12)] + [
        "ab" * 90,
        "\0" * 70,
        "abcdefg" * 30,
        "z" * 55,
    ]
    texts = [
        "".join(
            add_typos(rng, passage[rng.randrange(20) :], rng.randrange(3))
            for passage in rng.sample(passages, 3)
        )
        for _ in range(150)
    ]
    texts += (
        EDGE_CASE_TEXTS * 2
        + texts[:5]
        + ["".join(rng.choices("ab", [9, 1], k=400)) for _ in range(20)]
    )
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert run_span_dedup(
        make_corpus(spark, texts), min_bytes=window, crowded=crowded
    ) == brute_force_span_dedup(texts, window)


def test_very_long_and_periodic_texts(spark):
    rng = random.Random(1)
    long_text = generate_prose(rng, 70_000)
    texts = dict(
        enumerate(
            [
                long_text,
                add_typos(rng, long_text, 500),
                "na" * 200_000,
                "b" + "na" * 300_000 + "b",
            ]
        )
    )
    assert run_span_dedup(make_corpus(spark, texts)) == brute_force_span_dedup(
        texts, 50
    )


def test_handles_dirty_and_empty_input(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2))
    assert run_span_dedup(
        add_dirty_rows(make_corpus(spark, texts))
    ) == brute_force_span_dedup(texts, 50)
    assert run_span_dedup(make_corpus(spark, [])) == {}
