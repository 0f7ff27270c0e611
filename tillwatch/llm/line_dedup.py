"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with a partition-based edit distance join (Li et al., 2011). A line split into
`max_edits + 1` segments keeps at least one segment intact, so each line is indexed by its segments and probes with
the few substrings that could match a segment of a line of similar length. Lines that share a bucket are verified.

Lines from the same template would all collide in the buckets of its fixed parts, so lines in a hot bucket are
re-segmented on the positions where they differ. If a bucket is still hot, a sample of its earliest lines resolves the
true near duplicates, and the remaining lines are compared block by block in separate tasks.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import text_chunks
from tillwatch.llm.bloom import build_filter
from tillwatch.llm.corpus import WORD_PATTERN, deduplicate_by_id, let
from tillwatch.llm.edit_distance import (
    SIGNATURE_BITS_PER_EDIT,
    compute_signatures,
    within_edits,
)
from tillwatch.llm.packed import Batches, find_shared_keys
from tillwatch.llm.storage import materialise, stored_step
from tillwatch.operators.skew import lookup_join

# Larger buckets are split into blocks of about this many lines, which are compared in separate tasks.
BLOCK_LINES = 512

_SPLIT_SAMPLE_LINES = 128


@stored_step
def repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 30,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return doc_id and zero-based line_no of each line that duplicates an earlier one in (doc_id, line_no) order.

    Two lines are duplicates if they are equal, or if both have at least `min_length` code points and are within
    `max_edits` edits. Texts are split on line feeds and matched against the original input, so a duplicate line can
    still match later lines. Lines without a word are treated as formatting and never flagged. Null and empty texts
    have no lines. IDs are handled as in `deduplicate_by_id`.
    """
    if not 0 <= 2 * max_edits < min_length:
        raise ValueError(
            "max_edits can't be negative, and min_length must exceed twice max_edits"
        )
    lines = (
        deduplicate_by_id(docs)
        .select(
            F.col("doc_id").cast("long"),
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .select(
            F.struct("doc_id", "line_no").alias("place"),
            "line",
            F.xxhash64("line").alias("owner"),
        )
    )
    # Identify each line by two independent hashes to find exact duplicates without shuffling any text.
    hashed = materialise(
        lines.select("place", "owner", F.xxhash64(F.lit(1), "line").alias("check"))
    )
    first_seen = hashed.groupBy("owner", "check").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    exact_dups = lookup_join(
        hashed, first_seen.filter("copies > 1"), ["owner", "check"], "inner"
    ).filter("place > first")
    near_dups = _find_near_duplicates(
        lines.filter(F.length("line") >= min_length),
        hashed.count(),
        max_edits,
        block_lines,
    )
    return exact_dups.select("place").union(near_dups.distinct()).select("place.*")


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 30
) -> DataFrame:
    """Return one row per document: doc_id, text without its `repeated_lines`, the original n_lines, and n_removed.

    Texts with no duplicate lines, including null texts, are unchanged. Extra columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return docs.join(
        _find_lines_to_remove(docs, max_edits, min_length), "doc_id", "left"
    ).select(
        "doc_id",
        _remaining_text(F.col("text")).alias("text"),
        F.when(F.col("text") != "", F.size(F.split("text", "\n")))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 30
) -> DataFrame:
    """Remove the `repeated_lines`, preserving all columns, and drop documents that lose all their words.

    If an `n_chars` column exists, it is recomputed for each text that changed.
    """
    docs = deduplicate_by_id(docs)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    is_changed = F.col("removed").isNotNull()
    cleaned = rows.join(
        _find_lines_to_remove(docs, max_edits, min_length), "doc_id", "left"
    ).select(
        "row",
        "removed",
        F.explode(F.array(_remaining_text(F.col("row.text")))).alias("text"),
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, length).otherwise(F.col("row.n_chars"))
        )
    return (
        cleaned.filter(~is_changed | F.col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    return (
        repeated_lines(docs, max_edits, min_length)
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("removed"))
    )


def _remaining_text(text: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.concat_ws(
            "\n", F.transform(remaining_line_nos, lambda line_no: lines[line_no])
        )

    return F.when(F.col("removed").isNull(), text).otherwise(
        let(F.split(text, "\n"), concat_remaining_lines)
    )


def _segment_key(
    length: Column, boundaries: Sequence[Column], segment: int, shift: int = 0
) -> Column:
    """Hash the substring of `line` that `segment` covers in a line of the given length, offset by `shift`."""
    start = boundaries[segment]
    end = boundaries[segment + 1]
    return F.xxhash64(
        length,
        start,
        F.lit(segment),
        F.substring("line", start + (shift + 1), end - start),
    )


def _uniform_segment_key(
    max_edits: int, segment: int, shift: int = 0, length_diff: int = 0
) -> Column:
    length = F.length("line") - length_diff
    boundaries = [
        F.call_function("div", length * i, F.lit(max_edits + 1))
        for i in range(max_edits + 2)
    ]
    return _segment_key(length, boundaries, segment, shift)


def _enumerate_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return every (segment, shift, length difference) combination to probe.

    Some intact segment i has at most i edits before it and the rest after it, which limits its possible positions.
    """
    return [
        (segment, shift, length_diff)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]


def _find_near_duplicates(
    lines: DataFrame, n_lines: int, max_edits: int, block_lines: int
) -> DataFrame:
    """Return the first occurrence of each line within `max_edits` of a different, earlier line. Rows may repeat."""
    keys = [
        _uniform_segment_key(max_edits, *probe)
        for probe in _enumerate_probes(max_edits)
    ]
    shared_keys = materialise(
        find_shared_keys(
            lines.select("owner", F.array(*keys).alias("keys")),
            _flatten_keys,
            n_lines * len(keys),
        )
    )
    is_candidate = build_filter(
        shared_keys, F.col("owner"), bits_per_key=16
    ).might_contain(F.col("owner"))
    candidates = materialise(
        lines.filter(is_candidate)
        .groupBy("owner", "line")
        .agg(F.min("place").alias("place"))
    )
    texts = candidates.select("place", "line")

    segment_keys = F.array(
        *(_uniform_segment_key(max_edits, segment) for segment in range(max_edits + 1))
    )
    entries = (
        candidates.select("owner", "place", segment_keys.alias("segments"))
        .join(shared_keys, "owner")
        .withColumn("key", F.explode("keys"))
        .select(
            "key", "place", F.array_contains("segments", F.col("key")).alias("indexed")
        )
    )
    members = _build_candidate_buckets(entries)
    is_hot = F.col("lines") > block_lines
    find_matches = partial(_match_candidates, texts, max_edits, block_lines)
    if members.filter(is_hot).isEmpty():
        return find_matches(members.filter("place > first"), members)

    members = members.filter(~is_hot).union(
        _build_candidate_buckets(
            _resegment_hot_buckets(members.filter(is_hot), texts, max_edits)
        )
    )
    hot_members = members.filter(is_hot)
    matched = materialise(
        find_matches(hot_members, _sample_bucket_lines(hot_members, block_lines))
    )
    return matched.union(
        find_matches(
            materialise(members.filter("place > first").join(matched, "place", "anti")),
            members,
        )
    )


def _build_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with multiple lines, at least one of them indexed, adding the bucket's size and first location."""
    entries = materialise(entries)
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("lines"),
        F.min("place").alias("first"),
        F.bool_or("indexed").alias("has_segment"),
    )
    return materialise(
        lookup_join(
            entries, buckets.filter("has_segment AND lines > 1"), ["key"], "inner"
        )
    )


def _sample_bucket_lines(members: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` early lines from each bucket, always including its first line."""
    return members.groupBy("key", F.pmod(F.hash("place"), F.lit(sample_size))).agg(
        F.min("place").alias("place")
    )


def _resegment_hot_buckets(
    hot_members: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Re-key the lines in hot buckets using segments of roughly equal entropy.

    Segment boundaries are chosen from a sample of each bucket. Any boundaries find every near duplicate; good ones
    also produce few false positives.
    """
    char_counts = (
        _sample_bucket_lines(hot_members.filter("indexed"), _SPLIT_SAMPLE_LINES)
        .join(texts, "place")
        .select("key", F.posexplode(F.split("line", "")).alias("position", "letter"))
        .groupBy("key", "position", "letter")
        .count()
    )
    # Collision entropy per position, plus an epsilon so that zero-entropy positions are distributed evenly.
    entropy = F.expr("ln(pow(sum(count), 2) / sum(count * count)) + 1e-6")
    position_entropy = char_counts.groupBy("key", "position").agg(entropy.alias("own"))
    window = Window.partitionBy("key")
    cumulative_share = (
        F.sum("own").over(window.orderBy("position")) - F.col("own") / 2
    ) / F.sum("own").over(window)
    boundaries = [F.col(f"cut_{i}") for i in range(max_edits + 2)]
    bucket_boundaries = (
        position_entropy.withColumn(
            "segment", F.floor(cumulative_share * (max_edits + 1))
        )
        .groupBy("key")
        .agg(
            *(
                F.count_if(F.col("segment") < i).alias(f"cut_{i}")
                for i in range(max_edits + 2)
            )
        )
    )

    def build_entry(segment: int, shift: int, length_diff: int) -> Column:
        key = F.when(
            F.length("line") == boundaries[-1] + length_diff,
            _segment_key(boundaries[-1], boundaries, segment, shift),
        )
        return F.struct(
            key.alias("key"), F.lit(shift == length_diff == 0).alias("indexed")
        )

    return (
        lookup_join(hot_members, bucket_boundaries, ["key"], "inner")
        .select("place", *boundaries)
        .distinct()
        .join(texts, "place")
        .select(
            "place",
            F.inline(
                F.array(
                    *(build_entry(*probe) for probe in _enumerate_probes(max_edits))
                )
            ),
        )
        .filter("key IS NOT NULL")
        .groupBy(F.xxhash64("key").alias("key"), "place")
        .agg(F.bool_or("indexed").alias("indexed"))
    )


def _flatten_keys(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        keys = batch["keys"]
        yield keys.flatten().to_numpy(), np.repeat(
            batch["owner"].to_numpy(), keys.value_lengths().to_numpy()
        )


def _match_candidates(
    texts: DataFrame,
    max_edits: int,
    block_lines: int,
    asking: DataFrame,
    offered: DataFrame,
) -> DataFrame:
    """Return the locations of query lines (`asking`) with an earlier same-key duplicate in `offered`."""

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("key").agg(
            F.ceil(F.count("*") / block_lines).alias(f"{side}_blocks")
        )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(df, block_counts, ["key"], "inner").select(
            "key",
            "place",
            F.lit(side == "offered").alias("offers"),
            F.pmod(F.xxhash64("place"), f"{side}_blocks").alias(side),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                other_side
            ),
        )

    block_counts = count_blocks(asking, "asking").join(
        count_blocks(offered, "offered"), "key"
    )
    block_pairs = (
        salt_and_replicate(asking, "asking", "offered")
        .unionByName(salt_and_replicate(offered, "offered", "asking"))
        .join(texts, "place")
        .groupBy("key", "asking", "offered")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "offers", "line"))).alias(
                "lines"
            )
        )
    )
    return block_pairs.select("lines").mapInArrow(
        partial(_verify_candidates, max_edits), "place struct<doc_id long, line_no int>"
    )


def _verify_candidates(max_edits: int, batches: Batches) -> Batches:
    """Yield the locations of query lines within `max_edits` of an earlier reference line in the same block pair.

    Lines must be in corpus order. A line on both sides appears twice, with its query entry first.
    """
    for batch in batches:
        entries = batch["lines"].flatten()
        lines, is_ref = entries.field("line"), entries.field("offers").to_numpy(
            zero_copy_only=False
        )
        chunks = text_chunks([pa.record_batch({"text": lines})])
        signatures = np.concatenate(
            [compute_signatures(chunk["text"].to_pylist()) for chunk in chunks]
        )
        duplicate_idx = []
        for start, end in pairwise(
            np.cumsum([0, *batch["lines"].value_lengths().to_pylist()])
        ):
            query_idx, ref_idx = (
                start + np.flatnonzero(is_ref[start:end] == side)
                for side in (False, True)
            )
            hamming_dist = np.bitwise_count(
                signatures[query_idx, None] ^ signatures[ref_idx]
            )
            is_candidate = (hamming_dist <= SIGNATURE_BITS_PER_EDIT * max_edits) & (
                ref_idx < query_idx[:, None]
            )
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                line, candidates = lines[query_idx[row]].as_py(), np.flatnonzero(
                    is_candidate[row]
                )
                ranked_candidates = ref_idx[
                    candidates[np.argsort(hamming_dist[row, candidates])]
                ]
                if any(
                    within_edits(line, lines[candidate].as_py(), max_edits)
                    for candidate in ranked_candidates
                ):
                    duplicate_idx.append(query_idx[row])
        yield pa.record_batch(
            {"place": entries.field("place").take(pa.array(duplicate_idx, pa.int64()))}
        )
