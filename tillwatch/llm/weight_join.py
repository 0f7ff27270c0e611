"""Sum the weights of each document's n-grams, using an n-gram table of any size.

The most frequent n-grams (the head) would be hot join keys, so they are sent to the tasks for a map-side lookup.
The rest (the tail) are joined shard by shard, after a Bloom filter drops most keys that aren't in the table.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import KeyIndex, to_list_array, text_chunks
from tillwatch.llm.bloom import build_filter
from tillwatch.llm.packed import Batches
from tillwatch.llm.storage import materialise_in_passes, materialise

# Maximum number of n-grams in the map-side lookup: 8 MB of keys and weights.
HEAD_SIZE = 2**19

_WAVES = 3

# Maps texts to their keys, the text index of each key (ascending), and the token count of each text.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sum_weights(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    head_size: int = HEAD_SIZE,
    chunks_of: Callable[[Batches], Batches] = text_chunks,
    has_all_keys: bool = False,
) -> DataFrame:
    """Return doc_id, n_tokens, n_found (keys found in the table) and their total `weight` for each `utf8_texts` row.

    The table has one row per key, with its count and weight. The result doesn't depend on `head_size`.
    `chunks_of` may split a text into several rows. Set `has_all_keys` to skip the Bloom filter when the table
    contains every key in the texts.
    """
    is_frequent = F.col("count") >= _min_head_count(table, head_size)
    head_keys, head_weights = _sort_by_frequency(table.filter(is_frequent))
    bloom_filter = (
        None if has_all_keys else build_filter(table, F.col("key"), bits_per_key=16)
    )

    def look_up_head(batches: Batches) -> Batches:
        index = KeyIndex(head_keys)
        for chunk in chunks_of(batches):
            keys, text_idx, n_tokens = extract_keys(chunk["text"].to_pylist())
            if bloom_filter:
                is_candidate = bloom_filter.might_contain_each(keys)
                keys = keys[is_candidate]
                text_idx = text_idx[is_candidate]
            head_idx = index.places(keys)
            bounds = np.searchsorted(text_idx, np.arange(len(chunk) + 1))
            unmatched_idx = np.flatnonzero(head_idx < 0)
            n_keys = np.diff(bounds)
            weights = np.zeros(len(chunk))
            n_unmatched = np.diff(np.searchsorted(unmatched_idx, bounds))
            # Pairwise summation keeps the rounding error small, even for long texts.
            weights[n_keys > 0] = np.add.reduceat(
                head_weights.take(head_idx), bounds[:-1][n_keys > 0]
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": n_tokens,
                "n_found": n_keys - n_unmatched,
                "weight": weights,
                "rest": to_list_array(keys[unmatched_idx], n_unmatched),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, n_found long, weight double, rest array<long>"
    head_sums = materialise(texts.mapInArrow(look_up_head, schema))

    def sum_tail_weights(pass_index: int) -> DataFrame:
        tail = table.filter(~is_frequent & (F.pmod("key", _WAVES) == pass_index))
        matches = head_sums.select("doc_id", F.explode("rest").alias("key")).join(
            tail, "key"
        )
        return (
            matches.groupBy("doc_id")
            .agg(F.lit(0), F.count("*"), F.sum("weight"))
            .toDF(*head_sums.columns[:-1])
        )

    partial_sums = head_sums.drop("rest").union(
        materialise_in_passes(_WAVES, sum_tail_weights)
    )
    return partial_sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_found", "weight"))
    )


def _sort_by_frequency(head: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in roughly descending frequency, and their weights with a trailing 0 for unmatched keys."""
    rows = head.select(
        "key", "weight", F.length(F.bin("count")).cast("byte").alias("bits")
    ).toArrow()
    order = np.argsort(-rows["bits"].to_numpy(), kind="stable")
    return rows["key"].to_numpy()[order], np.append(
        rows["weight"].to_numpy()[order], 0.0
    )


def _min_head_count(table: DataFrame, head_size: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most `head_size` keys, or 0 if all keys fit."""
    histogram = (
        table.groupBy(F.length(F.bin("count")).alias("bits"))
        .agg(F.count("*"))
        .collect()
    )
    remaining = head_size
    for bits, n_keys in sorted(histogram, reverse=True):
        remaining -= n_keys
        if remaining < 0:
            return 2**bits
    return 0
