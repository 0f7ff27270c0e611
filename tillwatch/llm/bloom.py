"""Bloom filters and filter cascades, built with Spark aggregations and queried with column expressions."""

import json
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.literals import constant_array
from tillwatch.llm.corpus import let
from tillwatch.llm.storage import materialise
from tillwatch.sources.scratch import scratch_scope

# Filters are embedded in the query plan, so each is capped at 16 MB. Extra keys only raise the false positive rate.
MAX_CELLS = 2**21
MAX_CASCADE_LEVELS = 32

# The upper half of a hash selects a 64-bit cell; the six-bit fields at these offsets in the lower half select its bits.
_HASH_SHIFTS = (0, 6, 12, 18, 24)


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter over 64-bit hashes. False positives are possible; false negatives are not.

    All bits for a hash are in one cell (Putze et al., 2007), so a lookup needs a single memory read.
    """

    cells: np.ndarray

    def might_contain(self, hash_col: Column) -> Column:
        cell = constant_array(self.cells, "long")[
            _cell_index(hash_col, len(self.cells))
        ]
        return F.bitwise_not(cell).bitwiseAND(_bit_mask(hash_col)) == 0

    def might_contain_each(self, hashes: np.ndarray) -> np.ndarray:
        """NumPy equivalent of `might_contain`, for use inside a task."""
        masks = reduce(
            np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _HASH_SHIFTS)
        )
        return (
            ~self.cells[(hashes >> 32 & 0xFFFFFFFF) * len(self.cells) >> 32] & masks
            == 0
        )


def build_filter(df: DataFrame, hash_col: Column, bits_per_key: int) -> BloomFilter:
    """Build a Bloom filter over `hash_col`. The false positive rate is 1 in 200 at 16 bits per key, and 1 in 10,000 at 64."""
    cells = np.zeros(min(df.count() * bits_per_key // 64 + 1, MAX_CELLS), np.int64)
    nonzero_cells = df.groupBy(_cell_index(hash_col, len(cells)).alias("cell")).agg(
        F.bit_or(_bit_mask(hash_col)).alias("bits")
    )
    pages = nonzero_cells.groupBy(F.shiftright("cell", 14)).agg(
        F.collect_list(F.struct("cell", "bits")).alias("page")
    )
    # Collect pages as JSON, which takes a third of the memory of Python integer lists.
    for indices_json, bits_json in pages.select(
        F.to_json("page.cell"), F.to_json("page.bits")
    ).collect():
        cells[json.loads(indices_json)] = json.loads(bits_json)
    return BloomFilter(cells)


def _cell_index(hash_col: Column, n_cells: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(hash_col, 32) * n_cells, 32).cast("int")


def _bit_mask(hash_col: Column) -> Column:
    positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_SHIFTS
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        ),
    )


@dataclass(frozen=True)
class FilterCascade:
    """Bloom filter cascade giving exact membership over a known universe of keys (Larisch et al., 2017).

    Level 0 holds the members, level 1 the non-members that pass level 0, level 2 the members that pass level 1,
    and so on until a level has no false positives. A key is a member if it passes an odd number of levels.
    """

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        is_member = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = F.when(
                _level_might_contain(level, depth, key), is_member
            ).otherwise(depth % 2 == 1)
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, bits_per_key: int = 32
) -> FilterCascade:
    """Build a cascade that separates the `key` values in `members` from the rest of `universe`. Duplicate keys are allowed."""
    levels: list[BloomFilter] = []
    with scratch_scope(members.sparkSession):
        level_keys = materialise(members.select("key").distinct())
        probe_keys = universe.select("key")
        while not level_keys.isEmpty():
            depth = len(levels)
            if depth == MAX_CASCADE_LEVELS:
                raise ValueError(
                    f"the keys don't fit into {MAX_CASCADE_LEVELS} levels; filter the corpus in parts"
                )
            levels.append(
                build_filter(level_keys, F.xxhash64(F.lit(depth), "key"), bits_per_key)
            )
            false_positives = (
                probe_keys.filter(_level_might_contain(levels[-1], depth, F.col("key")))
                .distinct()
                .join(level_keys, "key", "anti")
            )
            level_keys, probe_keys = materialise(false_positives), level_keys
    return FilterCascade(tuple(levels))


def _level_might_contain(level: BloomFilter, depth: int, key: Column) -> Column:
    return let(F.xxhash64(F.lit(depth), key), level.might_contain)
