"""Mix the sources of a corpus to target weights, in blocks with a fixed word count.

Blocks are apportioned with the Sainte-Laguë method: each source's target is divided by 1, 3, 5 and so on, and
blocks go to the highest quotients. Any contiguous range of allocated blocks also approximates the weights, so
splitting them into shards gives each shard integer quotas that reflect the overall mix. Each source then fills its
quotas with blocks taken from its documents in a seeded order. Planning a mix shuffles no text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import deduplicate_by_id, text_or_empty, extract_words
from tillwatch.llm.storage import materialise, stored_step
from tillwatch.operators.ranking import with_position, with_running_total
from tillwatch.operators.skew import lookup_join

# Targets are computed in a single task, from one row per source.
MAX_SOURCES = 1_000_000

# The block size is reduced until a mix has this many blocks, so that a small corpus can also meet its weights.
MIN_BLOCKS = 16_384


@dataclass(frozen=True)
class MixPlan:
    """The allocation plan for a source mix.

    - `sizes`: doc_id, source and size (the document's word count).
    - `targets`: source, source_size and target (the number of words the source should contribute).
    - `blocks`: shard, source and block (a zero-based index within the source).
    - `spans`: the document spans in each block: shard, source, block, doc_id, epoch, first_word and n_words.
    """

    block_words: int
    sizes: DataFrame
    targets: DataFrame
    blocks: DataFrame
    spans: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of blocks per shard and source."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("quota"))

    def usage(self) -> DataFrame:
        """Return the word count `taken` from each document, including repeats, with its source's size and target."""
        words_used = self.spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        documents = (
            lookup_join(self.sizes, self.targets, ["source"])
            .join(words_used, "doc_id", "left")
            .fillna({"taken": 0})
        )
        return documents.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: one row per use of a document in `docs`, with a `mix` metadata struct.

        The struct holds epoch, shard (where the document starts) and n_words, which is the full word count except for
        the document truncated by a source's last block. An existing `mix` column is replaced.
        """
        mix_metadata = self.spans.groupBy("doc_id", "epoch").agg(
            F.struct(
                "epoch",
                F.min("shard").alias("shard"),
                F.sum("n_words").alias("n_words"),
            ).alias("mix")
        )
        rows = (
            deduplicate_by_id(docs)
            .drop("mix")
            .select("doc_id", F.struct("*").alias("row"))
        )
        return rows.join(mix_metadata, "doc_id").select("row.*", "mix")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return source and weight, assigning weights round-robin to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = _check_source_count(docs.select("source").distinct())
    return sources.select(
        "source",
        F.lit([float(weight) for weight in cycle])[source_index % len(cycle)].alias(
            "weight"
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 256,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, split across sources by `weights` (source, weight).

    No source is used more than `max_epochs` times; any shortfall is redistributed to the others by weight.
    Each source meets its target to within about one block, and the plan is deterministic for the given data and seed.

    A null source is treated as a regular source, and a null text has no words. Sources without a positive weight are
    excluded, and a source listed twice gets the larger weight. Ties between quotients go to the source that sorts
    first. IDs are handled as in `deduplicate_by_id`, and extra columns are ignored.
    """
    if share < 0 or min(max_epochs, block_words, blocks_per_shard) < 1:
        raise ValueError(
            "share can't be negative, and max_epochs, block_words and blocks_per_shard must be positive"
        )
    sizes = materialise(
        deduplicate_by_id(docs).select(
            "doc_id",
            "source",
            F.size(extract_words(text_or_empty())).cast("long").alias("size"),
        )
    )
    targets = _targets(sizes, weights, share, max_epochs)
    total, n_sources = targets.agg(
        F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")
    ).first()
    total = round(total)
    block_words = max(min(block_words, total // MIN_BLOCKS), 1)
    supply = targets.withColumn(
        "available", F.ceil(F.col("source_size") * max_epochs / block_words)
    )
    blocks = _apportion(
        supply, n_sources, total, round(total / block_words), blocks_per_shard
    )
    return MixPlan(
        block_words,
        sizes,
        targets,
        blocks,
        _fill(sizes, targets, blocks, block_words, max_epochs, seed),
    )


def _check_source_count(sources: DataFrame) -> DataFrame:
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"found more than {MAX_SOURCES} sources")
    return sources


@stored_step
def _targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: `level` words per unit of weight, capped at its capacity.

    Sources are exhausted in order of capacity per weight. Assuming that exactly the sources before a given one are
    exhausted yields a candidate level for the rest. No candidate is too high and one is correct, so the maximum is used.
    """
    valid_weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = _check_source_count(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = lookup_join(source_sizes, valid_weights, ["source"])
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.col("source_size") * max_epochs

    exhaustion_order = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    all_rows = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(all_rows) * share - F.coalesce(
        F.sum(capacity).over(preceding_rows), F.lit(0)
    )
    weight_left = F.sum(weight).over(all_rows) - F.coalesce(
        F.sum(weight).over(preceding_rows), F.lit(0)
    )
    candidate_levels = sources.withColumn(
        "level", F.when(weight > 0, F.try_divide(words_left, weight_left))
    )
    level = F.coalesce(F.max("level").over(all_rows), F.lit(0.0))
    return candidate_levels.select(
        "source",
        "source_size",
        F.least(capacity.cast("double"), level * weight).alias("target"),
    )


@stored_step
def _apportion(
    supply: DataFrame, n_sources: int, total: int, n_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Select the `n_blocks` blocks with the highest quotients and assign them to shards in rank order."""
    # Rounding shifts a source's allocation by at most half a block, so candidates past this bound can't be selected.
    max_candidates = F.ceil(
        F.col("target") * ((n_blocks + n_sources / 2) / max(total, 1)) + 1
    )
    candidate_counts = supply.filter("target > 0").select(
        "source", "target", F.least(max_candidates, F.col("available")).alias("claims")
    )
    # A large source has too many candidate blocks to explode in one task, so repartition them in ranges.
    ranges = candidate_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("claims") - 1, F.lit(MIN_BLOCKS)))
    )
    block_ids = F.sequence(
        "first", F.least(F.col("first") + MIN_BLOCKS, F.col("claims")) - 1
    )
    repartitioned = ranges.repartition(
        supply.sparkSession.sparkContext.defaultParallelism, "source", "first"
    )
    candidates = repartitioned.select(
        "source", "target", F.explode(block_ids).alias("block")
    )
    # A quotient's reciprocal approximates its rank. Round it so that floating-point error doesn't break ties.
    order = [
        F.round((F.col("block") + 0.5) * total / F.col("target"), 4),
        F.asc_nulls_last("source"),
    ]
    allocated = with_position(candidates, "seat", order).filter(
        F.col("seat") <= n_blocks
    )
    return allocated.select(
        F.expr(f"(seat - 1) div {blocks_per_shard:d}").alias("shard"), "source", "block"
    )


def _fill(
    sizes: DataFrame,
    targets: DataFrame,
    blocks: DataFrame,
    block_words: int,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Concatenate each source's documents in a seeded order, once per epoch, and slice its blocks from the start."""
    seeded_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    doc_offsets = with_running_total(
        sizes.filter("size > 0"), "end", F.col("size"), seeded_order, ["source"]
    )
    quotas = materialise(
        lookup_join(
            blocks.groupBy("source").agg(F.count("*").alias("quota")),
            targets,
            ["source"],
        )
    )
    spans = (
        lookup_join(doc_offsets, quotas, ["source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("start", F.expr("epoch * source_size + end - size"))
        .filter(F.col("start") < F.col("quota") * block_words)
        .withColumn(
            "last_block",
            F.expr(f"least((start + size - 1) div {block_words}, quota - 1)"),
        )
        .withColumn(
            "block", F.expr(f"explode(sequence(start div {block_words}, last_block))")
        )
        .withColumn("first_word", F.expr(f"greatest(block * {block_words} - start, 0)"))
        .withColumn(
            "n_words",
            F.expr(f"least((block + 1) * {block_words} - start, size) - first_word"),
        )
    )
    sharded_spans = lookup_join(spans, blocks, ["source", "block"])
    return sharded_spans.select(
        "shard", "source", "block", "doc_id", "epoch", "first_word", "n_words"
    )
