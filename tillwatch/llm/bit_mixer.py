"""Per-shard bit counting, prediction mixing and training for the context-mixing model.

An event is a long that packs a byte of text into its top eight bits, followed by the preceding bytes, most recent first.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from tillwatch.llm.arrays import KeyIndex, mix64, sigmoid

# The number of bytes in each predictor's context.
ORDERS = (1, 2, 3, 4, 5, 7)
MAX_ORDER = ORDERS[-1]

# A gate encodes how many predictors' context counts reach each threshold, and the current word prefix length.
_COUNT_THRESHOLDS = (1, 12)
_NUM_GATES = (len(ORDERS) + 1) ** len(_COUNT_THRESHOLDS) * (MAX_ORDER + 1)
# The adaptive probability map (APM) has one row per partial byte, with corrections at integer logits up to this magnitude.
_MAP_MAX_LOGIT = 12
_MAP_POINTS = 2 * _MAP_MAX_LOGIT + 1
_NUM_WEIGHTS = len(ORDERS) * _NUM_GATES
NUM_PARAMETERS = _NUM_WEIGHTS + 256 * _MAP_POINTS

_PRIOR_COUNT = 0.4
_LEARNING_RATE = 0.05
_EVENTS_PER_STEP = 256
_EVENTS_PER_BATCH = 2**11


def is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a word: a space or the end marker."""
    return (data == ord(" ")) | (data == ord("\n"))


class BitCounts:
    """Counts of the 0 and 1 bits following each hashed context. The table grows with the number of distinct contexts."""

    def __init__(
        self, counts_by_order: Mapping[int, tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Build the tables from a mapping of each order to its events and their counts."""
        self._tables = []
        for order in ORDERS:
            events, counts = counts_by_order[order]
            bits, prefixes = _bits_and_prefixes(events)
            codes, unique_slots = pd.factorize(
                _slots(events, prefixes, [order]).ravel()
            )
            totals = np.bincount(
                2 * codes + bits.ravel(), np.tile(counts, 8), 2 * len(unique_slots)
            )
            # Unseen contexts get index -1, which selects the trailing pair of zeros.
            self._tables.append(
                (
                    KeyIndex(unique_slots),
                    np.append(totals, [0, 0]).astype(np.float32).reshape(-1, 2),
                )
            )

    def at(
        self, events: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts of zeros and ones, each indexed by predictor, bit and event."""
        query_slots = _slots(events, prefixes, ORDERS)
        counts = [
            pairs.take(index.places(slots.ravel()), axis=0).T
            for (index, pairs), slots in zip(self._tables, query_slots)
        ]
        zeros, ones = np.ascontiguousarray(np.stack(counts, axis=1)).reshape(
            2, *query_slots.shape
        )
        return zeros, ones


@dataclass(frozen=True)
class Mixer:
    """Gated logistic mixer. `parameters` holds each gate's offsets from uniform weights, followed by the APM corrections."""

    parameters: np.ndarray = field(
        default_factory=lambda: np.zeros(NUM_PARAMETERS, np.float32)
    )

    def code_lengths(self, bit_counts: BitCounts, events: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each event's byte."""
        lengths = np.zeros(len(events))
        for event_slice, bits, prefixes, inputs, weight_indices in _iter_predictions(
            bit_counts, events, _EVENTS_PER_BATCH, leave_out=False
        ):
            *_, refined_logits = self._refine(
                prefixes, self._mix(inputs, weight_indices)
            )
            error_logits = np.where(bits, -refined_logits, refined_logits)
            lengths[event_slice] = (
                np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
            ).sum(axis=0) / math.log(2)
        return lengths

    def learn(
        self, bit_counts: BitCounts, events: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Train the mixer weights and APM in place with mini-batch AdaGrad, processing events in order.

        Predictions use leave-one-out counts; otherwise the mixer would overfit to contexts seen only once.
        Return each parameter's sum of squared gradients, a measure of the evidence these events provide for it.
        """
        parameters = self.parameters
        squared_gradients = np.zeros(NUM_PARAMETERS, np.float32)
        for event_slice, bits, prefixes, inputs, weight_indices in _iter_predictions(
            bit_counts, events, _EVENTS_PER_STEP, leave_out=True
        ):
            mixed_logits = self._mix(inputs, weight_indices)
            map_indices, interp_weights, refined_logits = self._refine(
                prefixes, mixed_logits
            )
            mixer_error, map_error = (
                (sigmoid(logits) - bits) * sample_weights[event_slice]
                for logits in (mixed_logits, refined_logits)
            )
            indices = np.vstack([weight_indices, map_indices])
            terms = np.vstack([mixer_error * inputs, map_error * interp_weights])
            gradient = np.bincount(
                indices.ravel(), terms.ravel(), NUM_PARAMETERS
            ).astype(np.float32)
            squared_gradients += gradient**2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(1 + squared_gradients)
        return squared_gradients

    def _mix(self, inputs: np.ndarray, weight_indices: np.ndarray) -> np.ndarray:
        return (inputs * (self.parameters.take(weight_indices) + 1 / len(ORDERS))).sum(
            axis=0
        )

    def _refine(
        self, prefixes: np.ndarray, mixed_logits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the APM indices bracketing each prediction, their interpolation weights, and the refined logits."""
        position = (
            mixed_logits.clip(-_MAP_MAX_LOGIT, _MAP_MAX_LOGIT - 0.001) + _MAP_MAX_LOGIT
        )
        lower_position = np.floor(position)
        lower_index = (
            _NUM_WEIGHTS + prefixes * _MAP_POINTS + lower_position.astype(np.int64)
        )
        upper_weight = position - lower_position
        map_indices = np.array([lower_index, lower_index + 1])
        interp_weights = np.array([1 - upper_weight, upper_weight])
        return (
            map_indices,
            interp_weights,
            mixed_logits
            + (interp_weights * self.parameters.take(map_indices)).sum(axis=0),
        )


def _iter_predictions(
    bit_counts: BitCounts, events: np.ndarray, step: int, leave_out: bool
) -> Iterator[tuple]:
    """Yield the slice, bits, bit prefixes, predictor logits and gated weight indices for each mini-batch of `step` events."""
    for offset in range(0, len(events), _EVENTS_PER_BATCH):
        batch = events[offset : offset + _EVENTS_PER_BATCH]
        bits, prefixes = _bits_and_prefixes(batch)
        zeros, ones = bit_counts.at(batch, prefixes)
        if leave_out:
            zeros, ones = zeros - ~bits, ones - bits
        inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        totals = zeros + ones
        gates = _word_prefix_lengths(batch)
        for threshold in _COUNT_THRESHOLDS:
            gates = gates * (len(ORDERS) + 1) + (totals >= threshold).sum(
                axis=0, dtype=np.uint8
            )
        columns = (
            bits,
            prefixes,
            inputs,
            gates + _NUM_GATES * np.arange(len(ORDERS))[:, None, None],
        )
        for start in range(0, len(batch), step):
            yield slice(offset + start, offset + start + step), *(
                column[..., start : start + step] for column in columns
            )


def _bits_and_prefixes(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight bits of each event's byte, and each bit's prefix: a sentinel 1 followed by the preceding bits."""
    with_sentinel = events >> 56 & 255 | 256
    shifts = np.arange(7, -1, -1)[:, None]
    return (with_sentinel >> shifts & 1).astype(bool), with_sentinel >> shifts + 1


def _slots(
    events: np.ndarray, prefixes: np.ndarray, orders: Sequence[int]
) -> np.ndarray:
    """Return the hash of each context and bit prefix, indexed by order, bit and event."""
    shifts = 64 - 8 * np.array(orders, np.uint64)[:, None]
    return (
        mix64(events.view(np.uint64) << 8 >> shifts).view(np.int64)[:, None, :]
        + prefixes
    )


def _word_prefix_lengths(events: np.ndarray) -> np.ndarray:
    """Return the number of bytes in each event's context that belong to the current word."""
    context_bytes = events >> np.arange(48, -1, -8)[:, None] & 255
    return np.logical_and.accumulate(~is_word_boundary(context_bytes)).sum(axis=0)
