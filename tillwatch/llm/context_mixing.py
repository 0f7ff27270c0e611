"""A language model that predicts text bit by bit, by logistic mixing of context models (Mahoney, 2005).

Six predictors count the 0 and 1 bits following a hashed context: the last one to five bytes, or up to seven within
a word, plus the preceding bits of the current byte. A mixer sums their logits with gated weights, and an adaptive
probability map refines the result. Both are trained by online gradient descent.

An event is a byte plus its context, which fully determines its code length. The model is therefore a Spark table of
training events, which grows with the corpus and is never collected. Events are sharded by context; each shard builds
its own predictors, either for training or to score events from other texts. A text's code length is then a join
and a sum. Scoring never updates the model, so a document's score is independent of the documents scored with it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    CHUNK_BYTES,
    LOWERCASE_TABLE,
    sliding_uint64,
    text_chunks,
)
from tillwatch.llm.bit_mixer import (
    ORDERS,
    NUM_PARAMETERS,
    MAX_ORDER,
    BitCounts,
    Mixer,
    is_word_boundary,
)
from tillwatch.llm.corpus import deduplicate_by_id, total_bytes, utf8_texts
from tillwatch.llm.packed import (
    KEYS_PER_BATCH,
    Batches,
    count_keys,
    rebatch_arrays,
    reduce_shards,
    sum_vectors_by_group,
    partition_by_shard,
)
from tillwatch.llm.storage import materialise, stored_step
from tillwatch.llm.weight_join import sum_weights
from tillwatch.sources.scratch import scratch_scope

EVENTS_PER_SHARD = 2**16

# Maximum number of events whose code lengths are shipped with the scoring tasks (16 MB). The rest are joined.
HEAD_SIZE = 2**20

_END_MARKER = b"\n"
_BYTES_PER_EVENT = 12
# Masks applied to an event's eight bytes when the word prefix is shorter than, equal to or longer than five bytes.
_CONTEXT_MASKS = np.array([-(2**16), -(2**8), -1])

# Events sharing this many context bytes are co-located. Totals for shorter contexts are replicated to the shards that need them.
_LOCAL_ORDER = 4
_GROUPS_PER_SHARD = 16
# `role` values for an event to score and a training event. Any other value is the order of a replicated total.
_ASKED, _COUNTED = 0, _LOCAL_ORDER


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model. `events` holds the key and count of each training event."""

    events: DataFrame
    mixer: Mixer


def train_context_mixing(
    training_docs: DataFrame, events_per_shard: int = EVENTS_PER_SHARD
) -> ContextMixingModel:
    """Train on every byte of the documents, normalised as in `score_texts`. With no documents, each bit has probability 0.5.

    Shards train in parallel. Their parameters are then averaged, weighted by their sums of squared gradients.
    """
    events = _count_events(utf8_texts(deduplicate_by_id(training_docs)))
    with scratch_scope(events.sparkSession):
        rows, n_shards = _shard_events(
            events.withColumn("role", F.lit(_COUNTED)), events_per_shard
        )
        totals = sum_vectors_by_group(
            partition_by_shard(rows, n_shards),
            F.col("shard"),
            _train_shard,
            2 * NUM_PARAMETERS,
        )
    weighted_sums, total_weights = totals.reshape(2, NUM_PARAMETERS)
    return ContextMixingModel(
        events,
        Mixer(
            (weighted_sums / np.where(total_weights > 0, total_weights, 1)).astype(
                np.float32
            )
        ),
    )


@stored_step
def code_lengths(
    events: DataFrame,
    model: ContextMixingModel,
    events_per_shard: int = EVENTS_PER_SHARD,
) -> DataFrame:
    """Return each key in `events` with its total count and code length in `bits`. The result is independent of shard size."""

    def score_shard(shard: pa.Table) -> pa.Table:
        query_keys, counts = _counts_for_role(shard, _ASKED)
        return pa.table(
            {
                "key": query_keys,
                "count": counts,
                "bits": mixer.code_lengths(_build_predictors(shard), query_keys),
            }
        )

    mixer = model.mixer
    all_events = events.withColumn("role", F.lit(_ASKED)).unionByName(
        model.events.withColumn("role", F.lit(_COUNTED))
    )
    rows, n_shards = _shard_events(all_events, events_per_shard)
    return reduce_shards(
        rows, n_shards, score_shard, "key long, count long, bits double"
    )


@stored_step
def score_texts(
    docs: DataFrame,
    model: ContextMixingModel,
    head_size: int = HEAD_SIZE,
    unseen: DataFrame | None = None,
) -> DataFrame:
    """Return one row per document: doc_id, n_bytes, bits, bits_per_byte and score (the text's log10 probability).

    Text is normalised by lowercasing A-Z, joining words with single spaces and appending an end marker, which counts
    as a byte. Null and empty texts therefore get a score too. Long texts are processed in chunks. Ids are handled as in
    `deduplicate_by_id`; other columns are ignored. The result doesn't depend on `head_size`.

    If the model was trained on all of `docs` except `unseen`, pass `unseen` to avoid recounting the training events.
    An error is raised if this leaves any byte without a code length.
    """
    texts = utf8_texts(deduplicate_by_id(docs))
    events = (
        _count_events(texts)
        if unseen is None
        else model.events.union(_count_events(utf8_texts(unseen)))
    )
    event_weights = code_lengths(events, model).withColumnRenamed("bits", "weight")
    doc_totals = sum_weights(
        texts,
        _extract_events_with_owners,
        event_weights,
        head_size,
        chunks_of=_split_texts,
        has_all_keys=True,
    )
    bits = F.when(F.expr("n_found = n_tokens"), F.col("weight")).otherwise(
        F.raise_error("`unseen` lacks a new text")
    )
    doc_totals = doc_totals.select(
        "doc_id", F.col("n_tokens").alias("n_bytes"), bits.alias("bits")
    )
    return doc_totals.withColumns(
        {
            "bits_per_byte": F.expr("bits / n_bytes"),
            "score": F.col("bits") * -math.log10(2),
        }
    )


def _count_events(texts: DataFrame) -> DataFrame:
    def iter_event_batches(batches: Batches) -> Iterator[np.ndarray]:
        chunk_events = (
            (_extract_events(chunk["text"].to_pylist()),)
            for chunk in _split_texts(batches)
        )
        return (
            events for (events,) in rebatch_arrays(chunk_events, 2 * KEYS_PER_BATCH)
        )

    return materialise(
        count_keys(texts, iter_event_batches, total_bytes(texts) / _BYTES_PER_EVENT)
    )


def _split_texts(batches: Batches) -> Batches:
    """Normalise texts and yield batches of bounded-size pieces, each prefixed with its preceding context bytes."""
    for chunk in text_chunks(batches):
        texts = [
            _END_MARKER * MAX_ORDER + _collapse_spaces(text) + _END_MARKER
            for text in chunk["text"].to_pylist()
        ]
        splits = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(MAX_ORDER, len(text), CHUNK_BYTES)
        ]
        pieces = [
            texts[row][start - MAX_ORDER : start + CHUNK_BYTES] for row, start in splits
        ]
        doc_ids = chunk["doc_id"].take([row for row, _ in splits])
        yield from text_chunks([pa.record_batch({"doc_id": doc_ids, "text": pieces})])


def _collapse_spaces(text: bytes) -> bytes:
    text = text.translate(LOWERCASE_TABLE).strip()
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _extract_events(pieces: list[bytes]) -> np.ndarray:
    data = b"".join(pieces)
    in_word = ~is_word_boundary(np.frombuffer(data, np.uint8))
    n_windows = len(data) - MAX_ORDER
    last_five_in_word = np.logical_and.reduce(
        [in_word[start : start + n_windows] for start in range(2, MAX_ORDER)]
    )
    mask_indices = last_five_in_word.view(np.uint8) + (
        last_five_in_word & in_word[1 : 1 + n_windows]
    )
    within_piece = np.ones(len(data), bool)
    within_piece[
        np.cumsum([len(piece) for piece in pieces])[:, None]
        - np.arange(1, MAX_ORDER + 1)
    ] = False
    return (
        sliding_uint64(data)[:n_windows].astype(np.int64)
        & _CONTEXT_MASKS.take(mask_indices)
    )[within_piece[:n_windows]]


def _extract_events_with_owners(
    pieces: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(piece) - MAX_ORDER for piece in pieces])
    return _extract_events(pieces), np.repeat(np.arange(len(pieces)), lengths), lengths


def _context_key(order: int) -> Column:
    """Mask `key` to keep only its `order` most recent context bytes."""
    return F.col("key").bitwiseAND(2**56 - 2 ** (56 - 8 * order))


def _shard_events(events: DataFrame, events_per_shard: int) -> tuple[DataFrame, int]:
    """Return the events and replicated totals each shard needs (shard, role, key, count), and the number of shards.

    Events with the same two-byte context are co-located to limit the replication of totals. Frequent byte pairs
    are salted with the two preceding bytes.
    """
    pair = _context_key(2).alias("pair")
    pair_counts = materialise(events.groupBy(pair).agg(F.count("*").alias("events")))
    n_shards = (
        pair_counts.agg(F.sum("events")).first()[0] or 0
    ) // events_per_shard + 1
    salt = F.pmod(
        F.xxhash64(_context_key(_LOCAL_ORDER)),
        F.ceil(F.col("events") * _GROUPS_PER_SHARD / events_per_shard),
    )
    shard = F.pmod(F.hash("pair", salt), F.lit(n_shards)).alias("shard")
    # Safe to broadcast: there are at most 65,536 byte pairs.
    sharded_events = (
        events.select("*", pair)
        .join(F.broadcast(pair_counts), "pair")
        .select(shard, "role", "key", "count")
    )

    low_order_contexts = (
        F.struct(F.lit(order).alias("role"), _context_key(order).alias("context"))
        for order in range(1, _LOCAL_ORDER)
    )
    low_order_contexts = F.inline(F.array(*low_order_contexts))
    low_order_key = _context_key(_LOCAL_ORDER - 1).alias("key")
    shard_contexts = (
        sharded_events.select("shard", low_order_key)
        .distinct()
        .select("shard", low_order_contexts)
        .distinct()
    )
    totals = (
        events.filter(F.col("role") == _COUNTED)
        .groupBy(low_order_key, F.col("key").bitwiseAND(-(2**56)).alias("byte"))
        .agg(F.sum("count").alias("count"))
        .select(low_order_contexts, "byte", "count")
        .groupBy("role", "context", "byte")
        .agg(F.sum("count").alias("count"))
    )
    replicated_totals = shard_contexts.join(totals, ["role", "context"]).select(
        "shard", "role", F.expr("context | byte"), "count"
    )
    return sharded_events.union(replicated_totals), n_shards


def _counts_for_role(shard: pa.Table, role: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys for `role` and their total counts, sorted by key so that input order doesn't matter."""
    rows = shard.filter(shard["role"].to_numpy() == role)
    keys, codes = np.unique(rows["key"].to_numpy(), return_inverse=True)
    return keys, np.bincount(codes, rows["count"].to_numpy()).astype(np.int64)


def _build_predictors(shard: pa.Table) -> BitCounts:
    return BitCounts(
        {order: _counts_for_role(shard, min(order, _COUNTED)) for order in ORDERS}
    )


def _train_shard(shard: pa.Table) -> np.ndarray:
    """Train on one shard and return its weighted parameters concatenated with their averaging weights.

    Events with above-average counts are split into several lower-weight samples to avoid large gradient steps.
    """
    events, counts = _counts_for_role(shard, _COUNTED)
    sample_weights = counts / counts.mean()
    repeats = np.ceil(sample_weights).astype(np.int64)
    indices = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(events)), repeats)
    )
    mixer = Mixer()
    squared_gradients = mixer.learn(
        _build_predictors(shard),
        events[indices],
        (sample_weights / repeats).astype(np.float32)[indices],
    )
    return (
        np.concatenate([mixer.parameters * squared_gradients, squared_gradients])
        * counts.mean()
    )
