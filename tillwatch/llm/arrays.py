"""Shared utilities for Python workers: chunking Arrow batches and hashing words with NumPy.

Words and n-grams are represented by 64-bit hashes, stored as longs in Spark.
"""

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of about this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def make_translation_table(separators: str = string.whitespace) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes(
        _SPACE if chr(code) in separators else code for code in range(256)
    ).lower()


LOWERCASE_TABLE = make_translation_table()


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `chunk_bytes` of `text`. Rows are never split, so the last row may exceed the target."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // chunk_bytes))
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive run lengths, return each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_ids,
        np.arange(len(run_ids))
        - (np.cumsum(lengths, dtype=np.int64) - lengths)[run_ids],
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values or rows of bytes. Return the codes and the index of each code's first occurrence."""
    if values.ndim == 1:
        # Use pandas for numeric values, where Arrow's hash table would need several times the memory.
        codes, _ = pd.factorize(values)
    else:
        rows = pa.Array.from_buffers(
            pa.binary(values.shape[1]),
            len(values),
            [None, pa.py_buffer(values.ravel())],
        )
        codes = pc.dictionary_encode(
            rows, memory_pool=pa.system_memory_pool()
        ).indices.to_numpy()
    return codes, np.flatnonzero(run_starts(np.maximum.accumulate(codes)))


class KeyIndex:
    """Vectorised hash index from distinct 64-bit keys to their positions. Earlier keys are fastest to look up.

    Each level is a hash table with one key per slot. On a collision, later keys overflow to the next level.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._keys, self._levels = keys, []
        pending = np.arange(len(keys), dtype=np.int32)[::-1]
        while len(pending):
            table = np.zeros(2 ** (2 * len(pending)).bit_length(), np.int32)
            slots = self._slots(keys[pending], len(self._levels), len(table))
            table[slots] = pending
            self._levels.append(table)
            pending = pending[table[slots] != pending]

    def places(self, keys: np.ndarray, depth: int = 0) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        if depth == len(self._levels) or not len(keys):
            return np.full(len(keys), -1)
        table = self._levels[depth]
        indices = table.take(self._slots(keys, depth, len(table))).astype(np.intp)
        misses = np.flatnonzero(self._keys.take(indices) != keys)
        indices[misses] = self.places(keys[misses], depth + 1)
        return indices

    @staticmethod
    def _slots(keys: np.ndarray, depth: int, table_size: int) -> np.ndarray:
        """Map keys to slots by multiply-shift hashing, with a different odd multiplier per level."""
        slots = keys.view(np.uint64) * pow(0x9E3779B97F4A7C15, depth + 1, 2**64)
        slots >>= 65 - table_size.bit_length()
        return slots.view(np.int64)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def word_hashes(
    texts: Sequence[bytes], translation_table: bytes = LOWERCASE_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    data = b" ".join([b"", *texts, b""]).translate(translation_table)
    boundaries = np.flatnonzero(run_starts(np.frombuffer(data, np.uint8) == _SPACE))
    starts = boundaries[1::2]
    lengths = boundaries[2::2] - boundaries[1::2]
    windows = sliding_uint64(data)
    hashes = mix64(
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64)
    )

    long_words = np.flatnonzero(lengths > 8)
    word_indices, block_indices = enumerate_runs((lengths[long_words] - 1) // 8)
    word_indices = long_words[word_indices]
    offsets = 8 * (block_indices + 1)
    tail_blocks = (
        windows[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(hashes, word_indices, mix64(tail_blocks + mix64(offsets)))

    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes, np.diff(np.searchsorted(starts, text_ends))


def rotate_left(hashes: np.ndarray, distance: int) -> np.ndarray:
    return (hashes << distance) | (hashes >> (64 - distance))


def ngram_hashes(
    hashes: np.ndarray, positions: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For n from 1 to `order`, yield the hash of the n-gram ending at each word, truncated at the start of its text.

    Word hashes are rotated by their distance from the n-gram's end and XORed. `positions` is each word's index in its text.
    """
    ngrams = hashes
    yield ngrams.view(np.int64)
    for distance in range(1, order):
        ngrams = ngrams ^ (
            rotate_left(np.roll(hashes, distance), distance) * (positions >= distance)
        )
        yield ngrams.view(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
