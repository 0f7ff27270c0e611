"""A word n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), stored as a table.

A text's log probability is expressed as a sum with one term for each of its n-grams in the model. Each term is the
n-gram's gain over backing off to a lower order, plus its own backoff weight as a context. Scoring therefore takes one
join of the documents' n-grams with the table and a sum, instead of a chain of lookups per word.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import enumerate_runs, ngram_hashes, text_chunks, word_hashes
from tillwatch.llm.corpus import deduplicate_by_id, utf8_texts
from tillwatch.llm.packed import Batches
from tillwatch.llm.storage import materialise_in_passes, materialise, stored_step
from tillwatch.llm.weight_join import HEAD_SIZE, sum_weights
from tillwatch.operators.skew import lookup_join
from tillwatch.sources.scratch import new_scratch_path, scratch_scope

# Arbitrary hashes for the beginning-of-text padding token and the end-of-text token.
_BEGIN = 0x243F6A8885A308D3
_END = 0x13198A2E03707344

# Discounts for counts of 1, 2 and 3 or more, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_NUM_PASSES = 2


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram language model.

    `table` holds each n-gram's key, count and weight. `unknown` is the log10 probability of an out-of-vocabulary word.
    """

    order: int
    table: DataFrame
    unknown: float


def train_kneser_ney(docs: DataFrame, order: int = 3) -> NgramModel:
    """Train a model on every row's words, with A-Z lower-cased, followed by an end-of-text token.

    A model trained on empty input assigns probability 1 to every text.
    """
    if not 2 <= order <= 8:
        raise ValueError("order must be from 2 to 8")
    spark = docs.sparkSession
    path = new_scratch_path(docs.sparkSession, "ngrams")
    # Word columns are numbered by their offset from the end of the n-gram.
    names = [f"word_{offset}" for offset in range(order)]
    with scratch_scope(spark):
        top_order_ngrams = utf8_texts(docs).mapInArrow(
            partial(_extract_highest_order_ngrams, names),
            ", ".join(f"{n} long" for n in names),
        )
        terms_path = new_scratch_path(spark, "terms")
        with scratch_scope(spark):
            terms, unknown_prob = _estimate_model(top_order_ngrams)
            terms = materialise(terms, terms_path)
        table = terms.groupBy("key").agg(
            F.max("count").alias("count"), F.sum("weight").alias("weight")
        )
        return NgramModel(order, materialise(table, path), math.log10(unknown_prob))


@stored_step
def perplexities(
    docs: DataFrame, model: NgramModel, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Return one row per document with doc_id, n_tokens (words plus the end token), log10_prob and perplexity.

    A null text is treated as empty and scored on its end token alone. Ids are handled as in `deduplicate_by_id`,
    and extra columns are ignored.
    """
    weight_sums = sum_weights(
        utf8_texts(deduplicate_by_id(docs)),
        partial(_extract_all_ngrams, model.order),
        model.table,
        head_size,
    )
    log10_prob = F.col("weight") + F.col("n_tokens") * model.unknown
    perplexity = F.pow(10.0, -log10_prob / F.col("n_tokens"))
    return weight_sums.select(
        "doc_id",
        "n_tokens",
        log10_prob.alias("log10_prob"),
        perplexity.alias("perplexity"),
    )


def estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        c - (c + 1) * scale * counts_of_counts[c] / counts_of_counts[c - 1]
        for c in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _estimate_model(top_order_ngrams: DataFrame) -> tuple[DataFrame, float]:
    """Estimate all weight terms and the unknown-word probability from the highest-order n-gram occurrences."""
    names = top_order_ngrams.columns
    order = len(top_order_ngrams.columns)
    counts = {
        order: materialise(top_order_ngrams.groupBy(*names).count()).withColumn(
            "adjusted", F.col("count")
        )
    }
    for n in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
        by_suffix = counts[n + 1].groupBy(*names[:n])
        counts[n] = materialise(
            by_suffix.agg(F.sum("count").alias("count"), F.count("*").alias("adjusted"))
        )

    unigrams = _with_discount(counts[1])
    vocab_size, total_count, total_discount = unigrams.agg(
        F.count("*"), F.sum("adjusted"), F.sum("discount")
    ).first()
    unknown_prob = (
        total_discount / total_count / (vocab_size + 1) if vocab_size else 1.0
    )
    level = _with_interpolated_probability(
        unigrams, F.lit(total_count).cast("long"), F.lit(unknown_prob)
    )
    terms = [_build_terms(level, names[:1], F.col("gain"))]
    for n in range(2, order + 1):
        ngrams = _with_discount(counts[n])
        contexts = materialise(
            ngrams.groupBy(*names[1:n]).agg(
                F.sum("adjusted").alias("total"),
                (F.sum("discount") / F.sum("adjusted")).alias("backoff"),
                F.sum("count").alias("count"),
            )
        )
        level = materialise_in_passes(
            _NUM_PASSES, partial(_interpolate_level, names[:n], ngrams, contexts, level)
        )
        terms += [
            _build_terms(level, names[:n], F.col("gain")),
            _build_terms(contexts, names[1:n], F.log10("backoff")),
        ]
    return reduce(DataFrame.union, terms), unknown_prob


def _interpolate_level(
    names: list[str],
    ngrams: DataFrame,
    contexts: DataFrame,
    level: DataFrame,
    wave: int,
) -> DataFrame:
    """Interpolate the n-grams in pass `wave` with the next lower order's probabilities in `level`."""
    in_pass = F.pmod(names[1], _NUM_PASSES) == wave
    lower_order = level.select(*names[:-1], F.col("probability").alias("shorter"))
    with_context = lookup_join(
        ngrams.filter(in_pass), contexts.filter(in_pass).drop("count"), names[1:]
    )
    joined = lookup_join(
        with_context,
        lower_order.filter(in_pass) if len(names) > 2 else lower_order,
        names[:-1],
    )
    interpolated = _with_interpolated_probability(
        joined, F.col("total"), F.expr("backoff * shorter")
    )
    return interpolated.select(*names, "count", "probability", "gain")


def _with_discount(ngrams: DataFrame) -> DataFrame:
    adjusted = F.col("adjusted")
    d1, d2, d3_plus = estimate_discounts(
        list(ngrams.agg(*(F.count_if(adjusted == c) for c in (1, 2, 3, 4))).first())
    )
    return ngrams.withColumn(
        "discount", F.when(adjusted == 1, d1).when(adjusted == 2, d2).otherwise(d3_plus)
    )


def _with_interpolated_probability(
    ngrams: DataFrame, context_total: Column, backoff_prob: Column
) -> DataFrame:
    probability = (F.col("adjusted") - F.col("discount")) / context_total + backoff_prob
    return ngrams.withColumns(
        {"probability": probability, "gain": F.log10(probability / backoff_prob)}
    )


def _build_terms(ngrams: DataFrame, names: list[str], weight: Column) -> DataFrame:
    """Return each n-gram's key, count and weight. Keys match those computed by `ngram_hashes`."""
    key = F.col(names[0])
    for offset, name in enumerate(names[1:], 1):
        key = key.bitwiseXOR(
            F.shiftleft(name, offset).bitwiseOR(F.shiftrightunsigned(name, 64 - offset))
        )
    return ngrams.select(key.alias("key"), "count", weight.alias("weight"))


def _tokenise_and_pad(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded tokens of all texts, each token's text index and position, and each text's word count."""
    hashes, lengths = word_hashes(texts)
    text_indices, positions = enumerate_runs(lengths + order)
    tokens = np.where(positions < order - 1, np.uint64(_BEGIN), np.uint64(_END))
    tokens[
        (positions >= order - 1) & (positions < lengths[text_indices] + order - 1)
    ] = hashes
    return tokens, text_indices, positions, lengths


def _extract_highest_order_ngrams(names: list[str], batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        tokens, _, positions, _ = _tokenise_and_pad(
            chunk["text"].to_pylist(), len(names)
        )
        ends = np.flatnonzero(positions >= len(names) - 1)
        yield pa.record_batch(
            {
                name: tokens[ends - offset].view(np.int64)
                for offset, name in enumerate(names)
            }
        )


def _extract_all_ngrams(
    order: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the n-grams ending at each token, plus the padding-only contexts of each text's first token."""
    tokens, text_indices, positions, lengths = _tokenise_and_pad(texts, order)
    keys = np.column_stack(list(ngram_hashes(tokens, positions, order)))
    is_valid = positions[:, None] >= np.maximum(np.arange(order), order - 2)
    return (
        keys[is_valid],
        np.broadcast_to(text_indices[:, None], keys.shape)[is_valid],
        lengths + 1,
    )
