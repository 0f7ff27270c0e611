"""Longest previous factors from a suffix array (Crochemore and Ilie, 2008), for suffixes of bounded length."""

import numpy as np


def longest_previous_factors(
    suffixes: np.ndarray, lengths: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with any suffix at a smaller position.

    `suffixes` has one zero-padded row of bytes per suffix. In sorted order, the LCP never grows with distance,
    so the best match is the nearest suffix with a smaller position on either side.
    Suffixes with equal positions don't match each other.
    """
    width = suffixes.shape[1]
    suffix_array = np.argsort(suffixes.view(f"S{width}").ravel())
    factors = np.zeros(len(suffixes), np.int64)
    for order in (suffix_array, suffix_array[::-1]):
        nearest = previous_smaller(positions[order])
        current = order[nearest >= 0]
        previous = order[nearest[nearest >= 0]]
        mismatches = np.ones((len(current), width + 1), bool)
        np.not_equal(
            suffixes.take(current, axis=0),
            suffixes.take(previous, axis=0),
            out=mismatches[:, :width],
        )
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[current], lengths[previous])
        )
        factors[current] = np.maximum(factors[current], lcp)
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest strictly smaller value before each value, or -1 if there is none.

    Uses pointer jumping: a candidate that is not smaller is replaced by its own candidate, since no value between
    the two can be smaller either.
    """
    nearest = np.arange(-1, len(values) - 1)
    unresolved = np.arange(1, len(values))
    while len(unresolved):
        candidates = nearest[unresolved]
        too_large = (candidates >= 0) & (values[candidates] >= values[unresolved])
        unresolved = unresolved[too_large]
        nearest[unresolved] = nearest[candidates[too_large]]
    return nearest
