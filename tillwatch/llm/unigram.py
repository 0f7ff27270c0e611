"""A word unigram model with add-one smoothing, used as the baseline for language model scores."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import enumerate_runs, text_chunks, word_hashes
from tillwatch.llm.corpus import deduplicate_by_id, total_bytes, utf8_texts
from tillwatch.llm.packed import Batches, count_keys
from tillwatch.llm.storage import materialise, stored_step
from tillwatch.llm.weight_join import HEAD_SIZE, sum_weights

# Estimated bytes of text that a task reads per distinct word.
_BYTES_PER_KEY = 32


@stored_step
def unigram_scores(
    docs: DataFrame, training: DataFrame, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Return one row per document: doc_id, n_tokens, n_known, train_tokens and base_score (log10 probability).

    A text is tokenised into words, with A-Z lower-cased, plus an end token. A token that occurs c times among the
    N tokens of `training`, V of them distinct, has probability (c + 1) / (N + V + 1). Null text is treated as empty,
    so it has one token. Without training documents every score is 0. Ids are handled as in `deduplicate_by_id`.
    """
    training = utf8_texts(deduplicate_by_id(training))
    counts = materialise(
        count_keys(training, _hash_words, total_bytes(training) / _BYTES_PER_KEY)
    )
    n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    n_end_tokens = training.count()
    has_end_token = int(n_end_tokens > 0)
    train_tokens = (n_words or 0) + n_end_tokens

    weight_table = counts.withColumn("weight", F.log10(F.col("count") + 1))
    doc_totals = sum_weights(
        utf8_texts(deduplicate_by_id(docs)), _tokenize, weight_table, head_size
    )
    log_denominator = F.col("n_tokens") * math.log10(
        train_tokens + n_distinct + has_end_token + 1
    )
    return doc_totals.select(
        "doc_id",
        "n_tokens",
        (F.col("n_found") + has_end_token).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("weight") + math.log10(n_end_tokens + 1) - log_denominator).alias(
            "base_score"
        ),
    )


def _hash_words(batches: Batches) -> Iterator[np.ndarray]:
    for chunk in text_chunks(batches):
        yield word_hashes(chunk["text"].to_pylist())[0].view(np.int64)


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, lengths = word_hashes(texts)
    return hashes.view(np.int64), enumerate_runs(lengths)[0], lengths + 1
