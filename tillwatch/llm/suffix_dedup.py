"""Exact substring deduplication: remove long byte strings seen in earlier documents, using a sharded suffix array.

A window is a substring of the minimum match length. Its anchor is the half-window substring that starts at the
8-byte sequence with the smallest hash (a minimizer; Roberts et al., 2004), so equal windows have equal anchors.
Consecutive windows with the same anchor form a piece. Matching suffixes thus come from pieces with equal anchors:

1. Shuffle only the anchor hashes to find those that occur in more than one document.
2. Shuffle the pieces with those anchors. Each shard sorts their suffixes, and a longest-previous-factor array
   gives the length of each suffix's match with an earlier document.
3. Join the duplicate spans back to the texts and remove them.

Hashes only determine which pieces are compared. Every match is verified on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    enumerate_runs,
    factorize,
    sliding_uint64,
    run_starts,
    mix64,
    text_chunks,
)
from tillwatch.llm.bloom import BloomFilter, build_filter
from tillwatch.llm.corpus import deduplicate_by_id, total_bytes, utf8_texts
from tillwatch.llm.packed import (
    Batches,
    rebatch_arrays,
    group_values_by_owner,
    pack,
    packed_schema,
    shard_count,
    find_shared_keys,
    unpack,
)
from tillwatch.llm.storage import materialise_in_passes, materialise, stored_step
from tillwatch.llm.suffix_arrays import longest_previous_factors

# An anchor in more documents than this would skew its shard, so its windows are sharded individually by content hash.
HOT_ANCHOR_THRESHOLD = 2000

# Pieces overlap, so they are several times the size of the text they cover. Shuffling them in this many passes,
# each for a subset of the anchors, limits peak disk usage.
NUM_PASSES = 2

_BYTES_PER_BATCH = 2**17
_PIECES_PER_BATCH = 2**17
_PIECES_PER_SORT = 2**10


class Pieces(NamedTuple):
    """Runs of consecutive windows. `stretch` is the number of extra bytes covered by a piece's periodic repeats."""

    anchor: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    stretch: np.ndarray
    content: np.ndarray

    def take(self, indexer: np.ndarray) -> "Pieces":
        return Pieces(*(column[indexer] for column in self))


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, crowded: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return one row per document: doc_id, n_bytes, the removed `spans` (start and end) and the `kept` bytes.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes`-byte substring that also occurs in a document
    with a smaller doc_id. Matching uses the original input; repeats within one document are kept. Spans are maximal
    and may end mid-character. Null text is treated as empty. Ids are handled as in `deduplicate_by_id`; extra
    columns are ignored.
    """
    if not 16 <= min_bytes <= 500:
        raise ValueError("min_bytes must be from 16 to 500")
    texts = utf8_texts(deduplicate_by_id(docs))
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return texts.join(_repeats(texts, min_bytes, crowded), "doc_id", "left").mapInArrow(
        _remove_duplicate_spans, schema
    )


@stored_step
def _repeats(texts: DataFrame, window: int, crowded: int) -> DataFrame:
    """Return doc_id and its duplicate `spans`, each packed as start (high 32 bits) and end (low 32 bits)."""
    expected_keys = total_bytes(texts) * 2 / _max_windows_per_piece(window)
    anchors = materialise(
        find_shared_keys(
            texts, partial(_iter_anchors, window), expected_keys
        ).withColumnRenamed("owner", "doc_id")
    )
    doc_counts = anchors.select(F.explode("keys").alias("key")).groupBy("key").count()
    hot_anchor_filter = build_filter(
        materialise(doc_counts.filter(F.col("count") > crowded)),
        F.col("key"),
        bits_per_key=64,
    )
    shards = shard_count(
        texts,
        (anchors.agg(F.sum(F.size("keys"))).first()[0] or 0) / NUM_PASSES,
        _PIECES_PER_BATCH,
    )
    assign_shards = partial(_assign_shards, window, hot_anchor_filter, shards)

    def find_spans_for_pass(pass_index: int) -> DataFrame:
        pass_anchors = anchors.withColumn(
            "keys",
            F.filter(
                "keys",
                lambda key: F.pmod(F.shiftright(key, 32), NUM_PASSES) == pass_index,
            ),
        )
        # Sort for determinism, so a retried task combines the same pieces.
        sorted_texts = texts.join(pass_anchors, "doc_id").sortWithinPartitions("doc_id")
        packed = sorted_texts.mapInArrow(assign_shards, packed_schema(*Pieces._fields))
        return group_values_by_owner(
            packed, shards, partial(_find_duplicates_in_shard, window)
        ).toDF("doc_id", "spans")

    return (
        materialise_in_passes(NUM_PASSES, find_spans_for_pass)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _max_windows_per_piece(window: int) -> int:
    """Return the maximum number of windows in a piece, which equals the number of anchor positions in a window."""
    return window - window // 2 + 1


def _find_pieces(window: int, chunk: pa.RecordBatch) -> Iterator[tuple[Pieces, bytes]]:
    """Yield the pieces and bytes of each block of text. `content` holds each piece's offset into the block."""
    texts = chunk["text"].to_pylist()
    concatenated = b"".join(texts)
    doc_ids = chunk["doc_id"].to_numpy()
    text_starts = np.cumsum([0, *map(len, texts)])
    n_candidates = _max_windows_per_piece(window)
    anchor_bytes = window // 2
    for base in range(0, len(concatenated) - window + 1, _BYTES_PER_BATCH):
        data = concatenated[base : base + _BYTES_PER_BATCH + window - 1]
        shingles = sliding_uint64(data)
        n_windows = len(data) - window + 1
        # Pack the position into the low bits of each hash, so the sliding minimum also gives its position.
        min_hashes = (shingles * 0x9E3779B97F4A7C15 & 0xFFFFFFFF00000000) | np.arange(
            len(data), dtype=np.uint64
        )
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step

        is_piece_start = run_starts(min_hashes[:n_windows])
        boundaries = np.concatenate([text_starts, text_starts - window + 1]) - base
        is_piece_start[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = True
        positions = np.flatnonzero(is_piece_start)
        windows = np.diff(positions, append=n_windows)
        text_idx = np.searchsorted(text_starts, positions + base, "right") - 1
        within_text = positions + base + window <= text_starts[text_idx + 1]
        positions = positions[within_text]
        windows = windows[within_text]
        text_idx = text_idx[within_text]

        anchor_positions = (min_hashes[positions] & 0xFFFFFFFF).view(np.int64)
        anchors = np.zeros(len(positions), np.uint64)
        for offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
            anchors = mix64(anchors + shingles[anchor_positions + offset])
        starts = positions + base - text_starts[text_idx]
        yield Pieces(
            anchors.view(np.int64),
            doc_ids[text_idx],
            starts,
            windows,
            np.zeros_like(starts),
            positions,
        ), data


def _iter_anchors(
    window: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in text_chunks(batches):
        for pieces, _ in _find_pieces(window, chunk):
            yield pieces.anchor, pieces.doc_id


def _iter_candidates(window: int, batches: Batches) -> Iterator[Pieces]:
    """Yield the pieces whose anchors are in the shared `keys`, with their bytes in `content`."""
    width = window + _max_windows_per_piece(window) - 1
    for chunk in text_chunks(batches):
        shared_keys = chunk["keys"].flatten()
        for pieces, data in _find_pieces(window, chunk):
            pieces = pieces.take(
                pc.is_in(pieces.anchor, shared_keys).to_numpy(zero_copy_only=False)
            )
            rows = sliding_window_view(
                np.frombuffer(data + bytes(width), np.uint8), width
            )[pieces.content]
            rows *= np.arange(width) < (pieces.windows + window - 1)[:, None]
            yield _collapse_periodic_runs(pieces._replace(content=rows))


def _collapse_periodic_runs(pieces: Pieces) -> Pieces:
    """Collapse each run of adjacent identical pieces into one. Periodic text like `ababab` produces such runs."""
    continues_run = np.zeros(len(pieces.start), bool)
    candidates = np.flatnonzero(
        ~run_starts(pieces.anchor)
        & ~run_starts(pieces.doc_id)
        & ~run_starts(pieces.windows)
    )
    adjacent = (
        pieces.start[candidates]
        == pieces.start[candidates - 1] + pieces.windows[candidates]
    )
    continues_run[candidates] = adjacent & (
        pieces.content[candidates] == pieces.content[candidates - 1]
    ).all(axis=1)
    first_idx = np.flatnonzero(~continues_run)
    collapsed = pieces.take(first_idx)
    return collapsed._replace(
        stretch=(np.diff(first_idx, append=len(continues_run)) - 1) * collapsed.windows
    )


def _group_equal_pieces(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group identical pieces. Return each piece's group id, and each group's representative index and minimum doc_id."""
    group_ids, first_idx = factorize(
        np.column_stack([pieces.content, pieces.windows.astype(np.uint8)])
    )
    min_doc_ids = pieces.doc_id[first_idx]
    np.minimum.at(min_doc_ids, group_ids, pieces.doc_id)
    return group_ids, first_idx, min_doc_ids


def _resolve_exact_duplicates(window: int, pieces: Pieces) -> Pieces:
    """Replace each exact duplicate of an earlier document's piece with a span of `stretch` bytes and no windows.

    Its content can't produce new matches, and it is sharded by doc_id so that duplicates don't cause skew.
    """
    group_ids, _, min_doc_ids = _group_equal_pieces(pieces)
    is_duplicate = (pieces.doc_id > min_doc_ids[group_ids]) & (pieces.windows > 0)
    return pieces._replace(
        anchor=np.where(is_duplicate, pieces.doc_id, pieces.anchor),
        windows=pieces.windows * ~is_duplicate,
        stretch=pieces.stretch + is_duplicate * (pieces.windows + window - 1),
        content=pieces.content * ~is_duplicate[:, None],
    )


def _extract_suffixes(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's piece index, its offset in that piece, and the suffix starting at that offset."""
    piece_idx, offset = enumerate_runs(pieces.windows)
    width = pieces.content.shape[1]
    padded = np.hstack([pieces.content, np.zeros_like(pieces.content)])
    return (
        piece_idx,
        offset,
        sliding_window_view(padded, width, axis=1)[piece_idx, offset],
    )


def _split_into_single_windows(window: int, pieces: Pieces) -> Pieces:
    """Return one piece per window, using the hash of the whole window as its anchor."""
    piece_idx, offset, rows = _extract_suffixes(pieces)
    rows[:, window:] = 0
    shingles = sliding_uint64(rows.tobytes())
    anchors = np.zeros(len(rows), np.uint64)
    for column in [*range(0, window - 8, 8), window - 8]:
        anchors = mix64(anchors + shingles[column :: rows.shape[1]])
    starts = pieces.start[piece_idx] + offset
    windows = np.ones_like(offset)
    return Pieces(
        anchors.view(np.int64),
        pieces.doc_id[piece_idx],
        starts,
        windows,
        pieces.stretch[piece_idx],
        rows,
    )


def _assign_shards(
    window: int, is_crowded: BloomFilter, shards: int, batches: Batches
) -> Batches:
    for columns in rebatch_arrays(_iter_candidates(window, batches), _PIECES_PER_BATCH):
        pieces = _resolve_exact_duplicates(window, Pieces(*columns))
        is_hot = (pieces.windows > 0) & is_crowded.might_contain_each(pieces.anchor)
        regular_pieces = pieces.take(~is_hot)
        hot_idx = np.flatnonzero(is_hot)
        yield pack(regular_pieces.anchor, shards, regular_pieces._asdict())
        batch_size = _PIECES_PER_BATCH // _max_windows_per_piece(window)
        for start in range(0, len(hot_idx), batch_size):
            split_pieces = _resolve_exact_duplicates(
                window,
                _split_into_single_windows(
                    window, pieces.take(hot_idx[start : start + batch_size])
                ),
            )
            yield pack(split_pieces.anchor, shards, split_pieces._asdict())


def _find_duplicates_in_shard(
    window: int, shard: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the doc_ids and packed spans of text that also occurs in earlier documents."""
    numeric_columns = [unpack(shard, name) for name in Pieces._fields[:-1]]
    pieces = Pieces(
        *numeric_columns,
        unpack(shard, "content", np.uint8).reshape(len(numeric_columns[0]), -1)
    )
    starts = pieces.start.copy()
    ends = pieces.start + pieces.stretch
    is_duplicate = pieces.windows == 0

    # Different anchors share no window, so bucket by anchor into small suffix arrays, which sort faster.
    unresolved = np.flatnonzero(~is_duplicate)
    buckets = pieces.anchor[unresolved] % (len(unresolved) // _PIECES_PER_SORT + 1)
    order = np.argsort(buckets)
    for piece_idx in np.split(
        unresolved[order], np.flatnonzero(run_starts(buckets[order]))
    )[1:]:
        start_offsets, end_offsets = _find_duplicate_ranges(
            window, pieces.take(piece_idx)
        )
        is_duplicate[piece_idx] = start_offsets < end_offsets
        starts[piece_idx] += start_offsets
        ends[piece_idx] += end_offsets
    return pieces.doc_id[is_duplicate], (starts << 32 | ends)[is_duplicate]


def _find_duplicate_ranges(
    window: int, pieces: Pieces
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the bytes in each piece that also occur in earlier documents.

    All windows of a piece overlap, so its matches form a single range.
    """
    group_ids, first_idx, min_doc_ids = _group_equal_pieces(pieces)
    distinct = pieces.take(first_idx)
    piece_idx, offset, suffixes = _extract_suffixes(distinct)
    factors = longest_previous_factors(
        suffixes,
        distinct.windows[piece_idx] + window - 1 - offset,
        min_doc_ids[piece_idx],
    )

    is_match = factors >= window
    boundaries = np.flatnonzero(offset == 0)
    starts = np.minimum.reduceat(np.where(is_match, offset, window), boundaries)[
        group_ids
    ]
    ends = np.maximum.reduceat(np.where(is_match, offset + factors, 0), boundaries)[
        group_ids
    ]
    is_exact_duplicate = pieces.doc_id > min_doc_ids[group_ids]
    return np.where(is_exact_duplicate, 0, starts), np.where(
        is_exact_duplicate, pieces.windows + window - 1, ends
    )


def _merge_spans(spans: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans and return their starts and ends."""
    sorted_spans = (
        np.sort(spans.values.to_numpy()) if spans.is_valid else np.zeros(0, np.int64)
    )
    starts = sorted_spans >> 32
    max_ends = np.maximum.accumulate(sorted_spans & 0xFFFFFFFF)
    after_gap = np.ones(len(sorted_spans), bool)
    after_gap[1:] = starts[1:] > max_ends[:-1]
    return starts[after_gap], max_ends[np.roll(after_gap, -1)]


def _remove_duplicate_spans(batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for chunk in text_chunks(batches, 2**22):
        texts, spans, deduplicated = chunk["text"].to_pylist(), [], []
        for text, duplicate_spans in zip(texts, chunk["spans"]):
            starts, ends = (
                offsets.tolist() for offsets in _merge_spans(duplicate_spans)
            )
            spans.append(list(zip(starts, ends)))
            deduplicated.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
            )
        sizes = [len(text) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "spans": pa.array(spans, spans_type),
                "kept": deduplicated,
            }
        )
