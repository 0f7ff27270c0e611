import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    lower_words,
    generate_prose,
    add_dirty_rows,
)
from tillwatch.llm.arrays import KeyIndex
from tillwatch.llm.bit_mixer import ORDERS, BitCounts, Mixer
from tillwatch.llm.context_mixing import (
    ContextMixingModel,
    code_lengths,
    score_texts,
    train_context_mixing,
)
from tillwatch.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    perplexities,
    train_kneser_ney,
)
from tillwatch.llm.perplexity_filter import classify_by_perplexity
from tillwatch.llm.unigram import unigram_scores

BEGIN, END = 0, 1


def generate_zipf_texts(rng: random.Random, count: int) -> list[str]:
    words = [f"w{rank}" * (1 + rank % 7) for rank in range(900)]
    weights = [1 / (rank + 1) for rank in range(900)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(80))) for _ in range(count)
    ]


@pytest.mark.parametrize("head_size", [20, 10_000])
def test_unigram_baseline_matches_brute_force(spark, head_size):
    texts = (
        generate_zipf_texts(random.Random(0), 60)
        + EDGE_CASE_TEXTS * 2
        + ["W0 " * 300_000]
    )
    counts = Counter(
        token for text in texts[::2] for token in [*lower_words(text), END]
    )
    docs = add_dirty_rows(make_corpus(spark, texts))
    scores_df = unigram_scores(docs, docs.where("doc_id % 2 = 0"), head_size)
    for doc_id, row in collect_by_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score"
    ).items():
        token_counts = [counts[token] for token in [*lower_words(texts[doc_id]), END]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(score, rel=1e-9),
        )
    assert scores_df.count() == len(texts)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_key_index_finds_only_indexed_keys(size):
    keys = np.random.default_rng(0).permutation(np.arange(-size - 1, size + 1) << 40)
    assert KeyIndex(keys[:size]).places(keys).tolist() == [
        *range(size),
        *[-1] * (size + 2),
    ]


def recursive_kneser_ney(texts: list, order: int):
    """Build a reference Kneser-Ney model directly from the recursive definition.

    Return a function giving the conditional probability of an n-gram's last token, and the vocabulary.
    """
    counts = {order: Counter(ngram for text in texts for ngram in ngrams(text, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts_by_order = {
        n: (
            0,
            *estimate_discounts(
                [list(ngram_counts.values()).count(c) for c in (1, 2, 3, 4)]
            ),
        )
        for n, ngram_counts in counts.items()
    }
    counts_by_context = defaultdict(list)
    for ngram_counts in counts.values():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        discounts = discounts_by_order[len(ngram)]
        if not context_counts:
            return probability(ngram[1:])
        return (
            count
            - discounts[min(count, 3)]
            + sum(discounts[min(c, 3)] for c in context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return probability, [word for (word,) in counts[1]]


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[BEGIN] * (order - 1), *lower_words(text), END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def test_discount_estimation_and_fallback():
    assert estimate_discounts([100, 50, 25, 10]) == pytest.approx((0.5, 1.25, 2.2))
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([100, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(("order", "head_size"), [(3, 50), (4, 10**6)])
def test_kneser_ney_matches_recursive_reference(spark, order, head_size):
    texts = generate_zipf_texts(random.Random(order), 150) + EDGE_CASE_TEXTS * 2
    probability, vocabulary = recursive_kneser_ney(texts[::2], order)
    assert sum(
        probability(("w0",) * (order - 1) + (word,)) for word in [*vocabulary, "unseen"]
    ) == pytest.approx(1)
    model = train_kneser_ney(make_corpus(spark, texts[::2]), order)
    actual = collect_by_id(
        perplexities(add_dirty_rows(make_corpus(spark, texts)), model, head_size),
        "log10_prob",
    )
    expected = [
        sum(math.log10(probability(ngram)) for ngram in ngrams(text, order))
        for text in texts
    ]
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-9)


def test_per_language_perplexity_thresholds_filter_noise(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefgh", k=60)) for _ in range(150)] + [
        generate_prose(rng, 60) for _ in range(150)
    ]
    texts += [" ".join(f"{rng.random():.5f}" for _ in range(50)) for _ in range(10)] + [
        None,
        "a b " * 100_000,
    ]
    docs = make_corpus(
        spark,
        texts,
        lang=lambda doc_id: (
            "easy" if doc_id < 150 else "hard" if doc_id < 310 else None
        ),
    )
    trusted_ids_df = spark.range(300).toDF("doc_id")
    result_df = classify_by_perplexity(
        add_dirty_rows(docs),
        trusted_ids_df.union(trusted_ids_df),
        0.9,
        max_training_bytes=30_000,
    )
    actual = result_df.toPandas().set_index("doc_id").sort_index()

    assert (
        29_000
        < sum(
            len(texts[doc_id].encode()) for doc_id in actual.query("trained_on").index
        )
        <= 30_000
    )
    assert len(actual) == len(texts) and not actual.loc[300:309, "kept"].any()
    for _, group in actual.loc[:299].query("not trained_on").groupby("lang"):
        assert group["limit"].max() == pytest.approx(
            np.quantile(group["perplexity"], 0.9, method="inverted_cdf"), 0.003
        )
        assert group["kept"].mean() >= 0.9
    assert actual.query("lang == 'easy'")["bucket"].value_counts().between(40, 60).all()


def test_empty_training_set_gives_uniform_models(spark):
    docs = make_corpus(spark, ["a b", None])
    empty_df = make_corpus(spark, [])
    assert collect_by_id(
        classify_by_perplexity(docs, empty_df), "perplexity", "kept"
    ) == {0: (1, True), 1: (1, True)}
    assert collect_by_id(unigram_scores(docs, empty_df), "n_known", "base_score") == {
        0: (0, 0),
        1: (0, 0),
    }
    assert collect_by_id(
        score_texts(docs, train_context_mixing(empty_df)), "bits"
    ) == pytest.approx({0: 32, 1: 8})


@pytest.fixture(scope="module")
def mixer_texts() -> list[str | None]:
    rng = random.Random(0)
    return [generate_prose(rng, 200) for _ in range(150)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark, mixer_texts) -> ContextMixingModel:
    return train_context_mixing(add_dirty_rows(make_corpus(spark, mixer_texts)), 30_000)


@pytest.fixture(scope="module")
def whole_table(mixer_texts) -> BitCounts:
    """Return the predictors' bit counts for the full training set as a single unsharded table."""
    events = np.concatenate(
        [extract_events(normalise_text(text)) for text in mixer_texts]
    )
    return BitCounts(dict.fromkeys(ORDERS, np.unique(events, return_counts=True)))


def normalise_text(text: str | None) -> bytes:
    return " ".join(lower_words(text)).encode() + b"\n"


@cache
def event_of(window: bytes) -> bytes:
    word_prefix = window[:-1].replace(b"\n", b" ").rpartition(b" ")[2]
    return window[-max(len(word_prefix) + 2, 6) :].rjust(8, b"\0")


def extract_events(data: bytes) -> np.ndarray:
    padded = b"\n" * 7 + data
    return np.frombuffer(
        b"".join(event_of(padded[start : start + 8]) for start in range(len(data))),
        "<i8",
    )


def test_predictors_count_bits_by_context():
    table = BitCounts(
        dict.fromkeys(
            ORDERS, np.unique(extract_events(b"abc abc xb\xff"), return_counts=True)
        )
    )
    zeros, ones = table.at(extract_events(b"x abc")[-1:], np.ones((1, 1), np.int64))
    assert zeros.ravel().tolist() == [2, 2, 1, 0, 0, 0] and ones.ravel().tolist() == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("context", [b"", b"of th", b"to badako", b"\xff\x00?!"])
def test_next_byte_probabilities_sum_to_one(model, whole_table, context):
    events = np.array(
        [extract_events(context + bytes([byte]))[-1] for byte in range(256)]
    )
    assert (
        0.5 ** model.mixer.code_lengths(whole_table, events)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_compresses_unseen_text_better_and_cannot_compress_noise(
    model, whole_table
):
    unseen_events = extract_events(generate_prose(random.Random(1), 3000).encode())
    trained_bits, untrained_bits = (
        mixer.code_lengths(whole_table, unseen_events).mean()
        for mixer in (model.mixer, Mixer())
    )
    # The entropy of `generate_prose` is a lower bound for any model: 12.25 bits per word, at 5.54 bytes per word.
    entropy = 12.25 / 5.54
    assert entropy < trained_bits < 1.04 * entropy < untrained_bits
    assert (
        model.mixer.code_lengths(
            whole_table, extract_events(random.Random(1).randbytes(3000))
        ).mean()
        > 8
    )


def test_sharded_event_counts_and_code_lengths_match_unsharded(
    model, whole_table, mixer_texts
):
    event_counts = Counter(
        event
        for text in mixer_texts
        for event in extract_events(normalise_text(text)).tolist()
    )
    actual = code_lengths(model.events, model, events_per_shard=4000).toPandas()
    assert (
        len(actual) == len(event_counts)
        and dict(zip(actual["key"], actual["count"])) == event_counts
    )
    expected = model.mixer.code_lengths(whole_table, actual["key"].to_numpy())
    np.testing.assert_allclose(actual["bits"], expected, rtol=1e-5)


@pytest.mark.parametrize("head_size", [5000, 10**6])
def test_score_sums_byte_code_lengths_independently_per_document(
    spark, model, whole_table, head_size
):
    rng = random.Random(2)
    texts = (
        [generate_prose(rng, rng.randrange(6)) for _ in range(30)]
        + EDGE_CASE_TEXTS
        + [generate_prose(rng, 4000) * 100, "The  END\n"]
    )
    actual = collect_by_id(
        score_texts(add_dirty_rows(make_corpus(spark, texts)), model, head_size),
        "n_bytes",
        "bits",
        "score",
    )
    for doc_id, text in enumerate(texts):
        data = normalise_text(text)
        events, counts = np.unique(extract_events(data), return_counts=True)
        bits = model.mixer.code_lengths(whole_table, events) @ counts
        assert actual[doc_id] == pytest.approx(
            (len(data), bits, -bits * math.log10(2)), rel=1e-5
        )


def test_scoring_raises_when_new_text_is_not_declared_unseen(spark, model):
    with pytest.raises(Exception, match="lacks a new text"):
        score_texts(
            make_corpus(spark, ["qqq zzz"]), model, unseen=make_corpus(spark, [])
        )
