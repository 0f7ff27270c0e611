"""Detect benchmark contamination in training documents, tolerating a few token substitutions.

Both sides are hashed with spaced seeds (Ma et al., 2002), which are masks that skip some token positions. They are
joined on the seed hash, and each hit is verified against its token context. Only hits are shuffled, never the corpus.

A hot seed, from a template shared by many items, would join every hit to all of those items. To avoid this fan-out,
it is replaced with extended seeds, one for each way of hashing a surrounding window minus the allowed substitutions.
Any match on an extended seed is then an overlap.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.literals import constant_array
from tillwatch.llm.bloom import build_filter
from tillwatch.llm.corpus import text_or_empty, exclude_documents
from tillwatch.llm.storage import materialise, stored_step
from tillwatch.operators.skew import lookup_join

# Seeds with more distinct contexts than this are extended, which costs roughly this many probes.
HOT_SEED_THRESHOLD = 128

# Match only letters and digits, so that punctuation and layout do not affect detection.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SeedDesign:
    """Spaced seed configuration for overlap detection.

    Two texts overlap if `window` consecutive tokens match with at most `substitutions` mismatches.

    A mask hashes the tokens at the positions marked 1. The masks must be lossless: for any placement of the
    substitutions, some mask must fit in the window and avoid them all. An item too short for such a window must
    match in full. Items with fewer than `min_item_tokens` tokens are ignored as too generic to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110001101")
    min_item_tokens: int = 8

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("masks are made of 0 and 1, and begin and end with 1")
        if self.min_item_tokens < self.window - self.reach:
            raise ValueError("the shortest items must have room for a mask")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss a window with substitutions at {substituted}"
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed, in tokens, from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def completions(self, mask: str) -> list[list[int]]:
        """Return every minimal set of positions around a seed that proves an overlap if all of them match.

        Positions are counted from `reach` tokens before the seed.
        """
        seed_positions = {self.reach + offset for offset in _mask_offsets(mask)}
        windows = (
            set(range(start, start + self.window)) for start in range(self.reach + 1)
        )
        return [
            sorted(window.difference(substituted))
            for window in windows
            if seed_positions <= window
            for substituted in combinations(
                sorted(window - seed_positions), self.substitutions
            )
        ]


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_DESIGN = SeedDesign()


@stored_step
def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    design: SeedDesign = DEFAULT_DESIGN,
    crowded: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item.

    The columns are doc_id, item_id, first_token, last_token and equal_tokens. Tokens are runs of letters and digits,
    compared case-insensitively. first_token and last_token are the zero-based bounds of the verified seeds in the
    document, and equal_tokens is the maximum number of matching tokens in a window. When several items share a
    passage, only the smallest item_id may be reported.

    Null and empty texts never match. Rows with the same doc_id are treated as one document. Rows with a null doc_id
    are dropped, but items with a null item_id are still matched. Extra columns are ignored.
    """
    index = materialise(_index(benchmark, design))
    seed_filter = build_filter(index, F.col("seed"), bits_per_key=64)
    hits = (
        _extract_seeds(docs.filter(F.col("doc_id").isNotNull()), "doc_id", design)
        .filter(seed_filter.might_contain(F.col("seed")))
        .select(
            "doc_id",
            "start",
            "mask",
            "seed",
            _seed_context(design).alias("in_document"),
        )
    )
    hits, index = _extend_hot_seeds(hits, index, design, crowded)
    hits = hits.join(index, ["mask", "seed"])
    match_flags = F.zip_with(
        "in_document",
        "in_item",
        lambda left, right: F.when(left == right, 1).otherwise(0),
    )

    def max_window_matches(flags: Column) -> Column:
        def count_matches(start: Column) -> Column:
            return F.aggregate(
                F.slice(flags, start + 1, design.window),
                F.lit(0),
                lambda acc, flag: acc + flag,
            )

        return F.array_max(
            F.transform(F.sequence(F.lit(0), F.lit(design.reach)), count_matches)
        )

    return (
        hits.withColumn(
            "equal_tokens",
            F.explode(F.transform(F.array(match_flags), max_window_matches)),
        )
        .filter("equal_tokens >= needed")
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("start").alias("first_token"),
            F.max(F.col("start") + F.col("span") - 1).alias("last_token"),
            F.max("equal_tokens").alias("equal_tokens"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return one row per doc_id with a contaminated flag and n_items, the number of items `find_overlaps` matches."""
    overlap_counts = find_overlaps(docs, benchmark, design).groupBy("doc_id").count()
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(overlap_counts, "doc_id", "left").select(
        "doc_id",
        F.col("count").isNotNull().alias("contaminated"),
        F.coalesce("count", F.lit(0)).alias("n_items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Drop documents matched by `find_overlaps` and rows with a null doc_id, preserving all columns."""
    return exclude_documents(
        docs.filter(F.col("doc_id").isNotNull()), find_overlaps(docs, benchmark, design)
    )


def _index(benchmark: DataFrame, design: SeedDesign) -> DataFrame:
    """Build an index of distinct benchmark seeds with their token context and the matches required per window."""
    item_length = F.size("tokens") - design.reach
    span = F.lit([len(mask) for mask in design.masks])[F.col("mask")]
    return (
        _extract_seeds(benchmark, "item_id", design)
        .filter(
            item_length
            >= F.greatest(F.col("start") + span, F.lit(design.min_item_tokens))
        )
        .groupBy(
            "mask",
            "seed",
            span.alias("span"),
            _seed_context(design).alias("in_item"),
            F.least(item_length, F.lit(design.window - design.substitutions)).alias(
                "needed"
            ),
        )
        .agg(F.min("item_id").alias("item_id"))
    )


def _extend_hot_seeds(
    hits: DataFrame, index: DataFrame, design: SeedDesign, crowded: int
) -> tuple[DataFrame, DataFrame]:
    """Extend hot seeds on both sides of the join. Items too short for a full window keep their original seeds."""
    fills_window = F.col("needed") == design.window - design.substitutions
    hot_seeds = materialise(
        index.filter(fills_window)
        .groupBy("seed", "needed")
        .count()
        .filter(F.col("count") > crowded)
    )
    if hot_seeds.isEmpty():
        return hits, index
    completions = constant_array(
        map(design.completions, design.masks), "array<array<int>>"
    )[F.col("mask")]

    def build_extended_seeds(context_column: str) -> Column:
        def hash_completion(positions: Column) -> Column:
            return F.xxhash64(
                positions,
                F.transform(
                    positions, lambda pos: F.zeroifnull(F.get(context_column, pos))
                ),
            )

        return F.transform(completions, hash_completion)

    extended_index = (
        lookup_join(index, hot_seeds, ["seed", "needed"], "left_semi")
        .withColumn("seed", F.explode(build_extended_seeds("in_item")))
        .groupBy("mask", "seed", "span", "needed")
        .agg(F.min(F.struct("item_id", "in_item")).alias("first"))
        .select("mask", "seed", "span", "needed", "first.*")
    )
    index = materialise(
        lookup_join(index, hot_seeds, ["seed", "needed"], "left_anti").unionByName(
            extended_index
        )
    )
    is_hot = build_filter(hot_seeds, F.col("seed"), bits_per_key=64).might_contain(
        F.col("seed")
    )
    seeds = F.when(
        is_hot, F.array_append(build_extended_seeds("in_document"), F.col("seed"))
    ).otherwise(F.array("seed"))
    is_indexed = build_filter(index, F.col("seed"), bits_per_key=64).might_contain(
        F.col("seed")
    )
    return hits.withColumn("seed", F.explode(seeds)).filter(is_indexed), index


def _extract_seeds(texts: DataFrame, id_column: str, design: SeedDesign) -> DataFrame:
    """Return one row per mask and token position. `tokens` is left-padded with nulls to give early seeds a context."""
    # Upper-casing also normalises `ß` to `SS`, which lower-casing does not.
    tokens = F.transform(
        F.regexp_extract_all(F.upper(text_or_empty()), F.lit(_TOKEN_PATTERN), 0),
        lambda token: F.xxhash64(token),
    )
    padded = F.concat(F.array_repeat(F.lit(None).cast("long"), design.reach), tokens)
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("tokens") - design.window, F.lit(0))
    )
    seeds = [
        F.xxhash64(
            F.lit(mask_id),
            *(
                F.get("tokens", F.col("start") + (design.reach + offset))
                for offset in _mask_offsets(mask)
            ),
        )
        for mask_id, mask in enumerate(design.masks)
    ]
    return (
        texts.select(id_column, padded.alias("tokens"))
        .select("*", F.explode(starts).alias("start"))
        .select("*", F.posexplode(F.array(*seeds)).alias("mask", "seed"))
    )


def _seed_context(design: SeedDesign) -> Column:
    """Return the token slice covering every window that can contain the seed at `start`."""
    return F.slice("tokens", F.col("start") + 1, design.reach + design.window)
