"""A toxicity classifier: logistic regression on hashed unigrams, bigrams and skip-grams, trained with FTRL-Proximal.

FTRL (McMahan et al., 2013) gives each feature its own learning rate, so rare insults are learnt from few examples,
and its L1 term keeps most weights at exactly 0, so the model sent to the scoring tasks is small. Training runs in
parallel on shards of the documents, and the shard states are averaged every few epochs (McDonald et al., 2010).
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    enumerate_runs,
    make_translation_table,
    to_list_array,
    rotate_left,
    run_starts,
    sigmoid,
    text_chunks,
    word_hashes,
)
from tillwatch.llm.bloom import BloomFilter, build_filter
from tillwatch.llm.corpus import deduplicate_by_id, total_bytes, utf8_texts
from tillwatch.llm.packed import Batches, count_keys, sum_vectors_by_group
from tillwatch.llm.sampling import training_sample
from tillwatch.llm.storage import materialise
from tillwatch.sources.scratch import scratch_scope

# Maximum distance between the words of a pair feature: adjacent, or with one word skipped.
PAIR_DISTANCE = 2

_WORDS_WITHOUT_PUNCTUATION = make_translation_table(
    string.whitespace + string.punctuation
)
# Pseudo-count that smooths each feature's toxic rate towards the overall rate.
_PRIOR_DOCUMENTS = 10
# A feature's value is its absolute log-odds ratio minus this threshold, which is an odds ratio of about two.
_NEUTRAL_LIFT = 0.7


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL hyperparameters. The optimiser state is z (adjusted sum of gradients) and n (sum of squared gradients)."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 8
    epochs_between_averages: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated z and n for the features of one training example."""
        weights = self.weights(z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        return (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding only non-zero weights. Features are binary: each adds its weight at most once per text."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


DEFAULT_OPTIMISER = FtrlOptimiser()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    optimiser: FtrlOptimiser = DEFAULT_OPTIMISER,
    max_training_bytes: int = 2**28,
    max_features: int = 2**19,
    docs_per_lane: int = 20_000,
) -> ToxicityModel:
    """Fit the model to `labels` (doc_id, toxic), using whole documents totalling at most `max_training_bytes`.

    Only the `max_features` most informative features are used. Labels other than 0 and 1 are ignored, and a document
    with both is treated as toxic. Unless both classes are present, the model predicts a constant: the toxic rate
    with add-one smoothing. Ids are handled as in `deduplicate_by_id`; extra columns are ignored.
    """
    doc_labels = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    with scratch_scope(docs.sparkSession):
        sample = training_sample(
            utf8_texts(deduplicate_by_id(docs)), doc_labels, max_training_bytes
        )
        n_docs, n_toxic = sample.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        if n_toxic in (0, n_docs):
            return ToxicityModel(
                np.zeros(0, np.int64),
                np.zeros(0),
                math.log((n_toxic + 1) / (n_docs - n_toxic + 1)),
            )

        keys, values = _compute_feature_values(sample, n_toxic / n_docs, max_features)
        examples = materialise(
            sample.mapInArrow(
                partial(_build_examples, keys),
                "doc_id long, toxic int, features array<int>",
            )
        )
        # The last feature is the bias.
        values, state = np.append(values, 1.0), np.zeros((2, len(keys) + 1))
        shard_id = F.pmod(
            F.xxhash64("doc_id"), F.lit(math.ceil(n_docs / docs_per_lane))
        )
        for start_epoch in range(
            0, optimiser.epochs, optimiser.epochs_between_averages
        ):
            epochs = range(
                start_epoch,
                min(start_epoch + optimiser.epochs_between_averages, optimiser.epochs),
            )
            weighted_sum = sum_vectors_by_group(
                examples,
                shard_id,
                partial(_train_on_shard, optimiser, values, state, epochs),
                state.size,
            )
            state = weighted_sum.reshape(state.shape) / n_docs
    weights = optimiser.weights(*state) * values
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(keys[nonzero_idx], weights[nonzero_idx], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and score, the probability that the text is toxic, for each row of `docs`.

    The score depends only on the text. Null text is treated as empty and scored with the bias alone. Duplicate rows
    and null ids are scored normally; extra columns are ignored.
    """

    def score_batches(batches: Batches) -> Batches:
        index = pd.Index(model.keys)
        for chunk in text_chunks(batches):
            text_idx, features = _lookup_features(index, chunk)
            logits = model.bias + np.bincount(
                text_idx, model.weights[features], len(chunk)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": sigmoid(logits)})

    return utf8_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def _features(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated feature keys of all texts and the number of keys per text.

    A word with no preceding word to pair with uses its unigram key for that pair.
    """
    hashes, lengths = word_hashes(chunk["text"].to_pylist(), _WORDS_WITHOUT_PUNCTUATION)
    _, positions = enumerate_runs(lengths)
    distances = range(1, PAIR_DISTANCE + 1)
    pairs = [
        hashes
        ^ rotate_left(np.roll(hashes, distance), distance) * (positions >= distance)
        for distance in distances
    ]
    return np.column_stack([hashes, *pairs]).ravel().view(np.int64), lengths * (
        PAIR_DISTANCE + 1
    )


def _lookup_features(
    index: pd.Index, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs in ascending order, as two arrays."""
    keys, lengths = _features(chunk)
    feature_idx = index.get_indexer(keys)
    matched_idx = np.flatnonzero(feature_idx >= 0)
    pairs = np.sort(
        np.searchsorted(np.cumsum(lengths), matched_idx, "right") << 32
        | feature_idx[matched_idx]
    )
    return np.divmod(pairs[run_starts(pairs)], 2**32)


def _extract_distinct_features(
    wanted: BloomFilter | None, batches: Batches
) -> Iterator[np.ndarray]:
    for chunk in text_chunks(batches):
        keys, lengths = _features(chunk)
        sorted_keys = [
            np.sort(doc_keys) for doc_keys in np.split(keys, np.cumsum(lengths)[:-1])
        ]
        keys = np.concatenate(
            [doc_keys[run_starts(doc_keys)] for doc_keys in sorted_keys]
        )
        yield keys[wanted.might_contain_each(keys)] if wanted else keys


def _compute_feature_values(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and regression input values of the top features found in at least two toxic documents.

    As in Wang and Manning (2012), each value reflects the feature's own log-odds ratio. If all values were 1, the
    thousands of neutral features in a long text would outweigh a single insult.
    """

    def count_docs_by_feature(label: int, wanted: BloomFilter | None) -> DataFrame:
        texts = sample.where(F.col("toxic") == label).select("text")
        return count_keys(
            texts, partial(_extract_distinct_features, wanted), total_bytes(texts) / 2
        )

    toxic_counts = materialise(
        count_docs_by_feature(1, None).where("count >= 2").toDF("key", "toxic")
    )
    non_toxic_counts = count_docs_by_feature(
        0, build_filter(toxic_counts, F.col("key"), bits_per_key=16)
    )
    odds = (F.col("toxic") + _PRIOR_DOCUMENTS * toxic_rate) / (
        F.col("count") + _PRIOR_DOCUMENTS * (1 - toxic_rate)
    )
    value = F.abs(F.log(odds) - math.log(toxic_rate / (1 - toxic_rate))) - _NEUTRAL_LIFT
    informative = (
        toxic_counts.join(non_toxic_counts, "key", "left")
        .fillna(0)
        .select("key", value.alias("value"))
        .where("value > 0")
    )
    top_features = (
        informative.orderBy(F.desc("value"), "key").limit(max_features).toArrow()
    )
    return top_features["key"].to_numpy(), top_features["value"].to_numpy()


def _build_examples(keys: np.ndarray, batches: Batches) -> Batches:
    index = pd.Index(keys)
    for chunk in text_chunks(batches):
        text_idx, features = _lookup_features(index, chunk)
        features = to_list_array(
            features.astype(np.int32), np.bincount(text_idx, minlength=len(chunk))
        )
        doc_ids = chunk["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_ids, "toxic": chunk["toxic"], "features": features}
        )


def _train_on_shard(
    optimiser: FtrlOptimiser,
    values: np.ndarray,
    state: np.ndarray,
    epochs: range,
    lane: pa.Table,
) -> np.ndarray:
    """Train on one shard, in a seeded random order per epoch, and return the state weighted by its document count."""
    z, n = state.copy()
    lane = lane.sort_by("doc_id")
    features = lane["features"].to_numpy()
    labels = lane["toxic"].to_pylist()
    for epoch in epochs:
        for example in np.random.default_rng(epoch).permutation(len(lane)):
            active = np.append(features[example], len(values) - 1)
            z[active], n[active] = optimiser.update(
                z[active], n[active], values[active], labels[example]
            )
    return np.concatenate([z, n]) * len(lane)
