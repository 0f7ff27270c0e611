"""Bounded edit distance checks between lines of text."""

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np

# A single edit removes at most two character bigrams and adds at most two.
SIGNATURE_BITS_PER_EDIT = 4


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most `max_edits`.

    Computes only the diagonal band of the edit matrix reachable within that limit, one column at a time, using bit
    vectors of the deltas between adjacent cells (Myers, 1999; Hyyrö, 2003).
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    distance = length_diff = len(longer) - len(shorter)
    if length_diff > max_edits:
        return False
    # Strip the common prefix, then the common suffix, as neither needs edits. Reversing twice restores the order.
    for _ in range(2):
        prefix_length = len(commonprefix([longer, shorter]))
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]

    # In column j, bit b is row j - max_edits + b. `char_masks` holds each character's row mask and last updated column.
    bottom_row_bit = 1 << 2 * max_edits
    band_mask = 2 * bottom_row_bit - 1
    vert_pos = band_mask >> max_edits << max_edits
    vert_neg = 0
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = char_masks.get(char, (0, column))
        return mask >> (column - last_column)

    for column in range(-max_edits, len(shorter)):
        if column + max_edits < len(longer):
            next_char = longer[column + max_edits]
            char_masks[next_char] = (
                get_match_mask(next_char, column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(shorter[column], column)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
        # Values along the diagonal ending in the last cell never decrease, so it is safe to exit early.
        distance += not diag_zero >> (max_edits + length_diff) & 1
        if distance > max_edits:
            return False
    return True


def compute_signatures(lines: Sequence[str]) -> np.ndarray:
    """Return a 64-bit parity signature of each line's character bigrams.

    Signatures of dissimilar lines differ in about half of their bits.
    """
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    buckets = (code_points[:-1] * 0x9E3779B1 + code_points[1:]) * 0x85EBCA6B >> 26
    line_starts = np.cumsum([0, *(len(line) + 1 for line in lines)])[:-1]
    return np.bitwise_xor.reduceat(np.uint64(1) << buckets, line_starts)
