"""An exact Jaccard self-join of documents on word n-grams, as a blocked sparse matrix product.

If A is the document by n-gram incidence matrix, A·Aᵀ holds every pairwise intersection size. These steps avoid
computing almost all of it:

1. Deduplicate documents with identical sets, and drop n-grams that occur in only one row.
2. Drop rows with too few remaining entries to reach the threshold. Merge rows that are now identical, such as
   documents generated from the same template.
3. Apply prefix filtering (Bayardo et al., 2007): two rows can only reach the threshold if their prefixes, made of
   their rarest n-grams, intersect. Rows are assigned to bands by one prefix n-gram, and each pair of bands compares
   only the rows whose prefixes intersect.
4. Split the candidates into blocks of bounded size. Each task multiplies two blocks, discards pairs below the minimum
   overlap for their sizes, and returns one row per document rather than per pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    enumerate_runs,
    ngram_hashes,
    factorize,
    run_starts,
    mix64,
    text_chunks,
    word_hashes,
)
from tillwatch.llm.components import connected_components
from tillwatch.llm.corpus import deduplicate_by_id, let, utf8_texts, exclude_documents
from tillwatch.llm.packed import Batches, find_shared_keys
from tillwatch.llm.storage import materialise_in_passes, materialise, stored_step
from tillwatch.operators.skew import lookup_join

# Approximate block size limits in rows and entries. Whichever is reached first applies.
BLOCK_ROWS = 1024
BLOCK_ENTRIES = 2**19

# The matrix is larger than the input text, so its columns are shuffled in multiple passes.
_NUM_PASSES = 2

# Number of columns processed at a time when multiplying two blocks.
_PANEL_COLUMNS = 2048


@stored_step
def similar_documents(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by Jaccard similarity.

    Returns one row per document with doc_id, n_shingles, component_id and, if `count_links` is set, n_links.

    A document's shingles are its distinct runs of `n` words, with A-Z lower-cased. A shorter text is a single shingle.
    Two documents are linked if their Jaccard similarity is at least `threshold`, compared as exact fractions.
    component_id is the smallest doc_id in the connected component, and n_links counts direct links, including exact
    duplicates. Counting links requires comparing all pairs in a group of distinct near-duplicates. Without
    `count_links`, pairs already known to be connected are skipped.

    A text that is null or has no words has an empty set and no links. Shingles and sets are identified by 64-bit
    hashes. Ids are handled as in `deduplicate_by_id`, and extra columns are ignored.
    """
    if not (0 < threshold <= 1 and 1 <= n <= 32):
        raise ValueError("threshold must be above 0 and at most 1, and n from 1 to 32")
    least = Fraction(threshold).limit_denominator(10**6)
    texts = utf8_texts(deduplicate_by_id(docs))
    summaries = materialise(
        texts.mapInArrow(
            partial(_summarise_shingle_sets, n), "doc_id long, set_hash long, size long"
        )
    )
    entries_per_pass = (summaries.agg(F.sum("size")).first()[0] or 0) / _NUM_PASSES
    shared_keys = materialise_in_passes(
        _NUM_PASSES,
        lambda wave: find_shared_keys(
            texts, partial(_iter_incidence_entries, n, wave), entries_per_pass
        ),
    )
    shared_keys = shared_keys.groupBy("owner").agg(
        F.sort_array(F.flatten(F.collect_list("keys")))
    )
    distinct_sets = materialise(
        summaries.filter("size > 0")
        .groupBy("set_hash", "size")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("equals"))
        .join(shared_keys.toDF("set_hash", "keys"), "set_hash", "left")
        .withColumn(
            "keys",
            F.when(
                F.array_size("keys") >= _min_overlap(F.col("size"), least),
                F.col("keys"),
            ),
        )
        .withColumn("entries", F.array_size("keys").cast("long"))
        .withColumn(
            "row_hash",
            F.when(F.isnotnull("keys"), F.xxhash64("keys")).otherwise(
                F.col("set_hash")
            ),
        )
    )
    matrix = materialise(
        distinct_sets.filter("keys IS NOT NULL")
        .groupBy("row_hash", "size", "keys")
        .agg(F.min("first").alias("row"), F.sum("equals").alias("copies"))
    )

    links = _find_links(matrix, least, block_rows, count_links)
    row_components = (
        matrix.drop("keys")
        .join(
            connected_components(links.select("row", "root")).toDF("row", "component"),
            "row",
            "left",
        )
        .join(links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
    )
    # Distinct sets merged into one row intersect in exactly that row's entries, and have the same links to other rows.
    are_linked = F.col("entries") * (
        least.numerator + least.denominator
    ) >= 2 * least.numerator * F.col("size")
    component = F.when(
        are_linked | (F.col("links") > 0), F.coalesce("component", "row")
    )
    n_links = (
        F.when(are_linked, F.col("copies")).otherwise(F.col("equals"))
        - 1
        + F.zeroifnull("links")
    )
    set_components = lookup_join(
        distinct_sets.drop("keys"), row_components, ["row_hash", "size"]
    )
    return lookup_join(summaries, set_components, ["set_hash", "size"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce(component, "first", "doc_id").alias("component_id"),
        *([F.zeroifnull(n_links).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `similar_documents` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    components = similar_documents(docs, n, threshold, count_links=False)
    return exclude_documents(
        docs, materialise(components.filter("component_id != doc_id").select("doc_id"))
    )


def _find_links(
    matrix: DataFrame, least: Fraction, block_rows: int, count_links: bool
) -> DataFrame:
    """Return each row's local component `root` and link count for every tile in which it has links."""

    def compute_tile_links(tiles: DataFrame) -> DataFrame:
        operand = F.struct("row", "size", "copies", "keys", "left", "right")
        blocks = (
            tiles.join(matrix, "row")
            .groupBy("tile")
            .agg(F.collect_list(operand).alias("rows"))
        )
        return materialise(
            blocks.select("rows").mapInArrow(
                partial(_multiply_tiles, least), "row long, root long, links long"
            )
        )

    prefixes = _build_prefixes(matrix, least).withColumn(
        "core", F.lit(None).cast("long")
    )
    members = _assign_blocks(prefixes, least, block_rows)
    hot_band_members = members.filter("band = partner AND blocks > 1")
    if count_links or hot_band_members.isEmpty():
        return compute_tile_links(_build_tiles(members, F.col("partner_blocks")))

    # Comparing a hot band with just its first block connects most rows. Large components can then skip internal pairs.
    initial_links = compute_tile_links(
        _build_tiles(hot_band_members, F.expr("if(block = 0, blocks, 1)"))
    )
    components = connected_components(initial_links.select("row", "root")).toDF(
        "row", "core"
    )
    large_components = lookup_join(
        components,
        components.groupBy("core").count().filter(F.col("count") > block_rows),
        ["core"],
        "left_semi",
    )
    prefixes = materialise(
        prefixes.drop("core")
        .join(large_components, "row", "left")
        .withColumn("band", F.xxhash64("band", "core"))
    )
    return initial_links.union(
        compute_tile_links(
            _build_tiles(
                _assign_blocks(prefixes, least, block_rows), F.col("partner_blocks")
            )
        )
    )


def _min_overlap(size: Column, least: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share to reach the threshold `least`."""
    return F.call_function(
        "div",
        size * least.numerator + (least.denominator - 1),
        F.lit(least.denominator),
    )


def _shingle_sets(
    n: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated distinct shingles of each text, along with each set's size and hash."""
    hashes, lengths = word_hashes(chunk["text"].to_pylist())
    *_, shingles = ngram_hashes(hashes, enumerate_runs(lengths)[1], n)
    sets = []
    for doc_shingles in np.split(shingles, np.cumsum(lengths)[:-1]):
        sorted_shingles = np.sort(
            doc_shingles[n - 1 :] if len(doc_shingles) >= n else doc_shingles[-1:]
        )
        sets.append(sorted_shingles[run_starts(sorted_shingles)])
    keys = np.concatenate(sets)
    sizes = np.array([len(doc_shingles) for doc_shingles in sets])
    set_hashes = np.zeros(len(sets), np.uint64)
    np.add.at(set_hashes, enumerate_runs(sizes)[0], mix64(keys))
    return keys, sizes, set_hashes.view(np.int64)


def _summarise_shingle_sets(n: int, batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        _, sizes, set_hashes = _shingle_sets(n, chunk)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "set_hash": set_hashes, "size": sizes}
        )


def _iter_incidence_entries(
    n: int, wave: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in text_chunks(batches):
        keys, sizes, set_hashes = _shingle_sets(n, chunk)
        pass_indices = np.flatnonzero(keys % _NUM_PASSES == wave)
        yield keys[pass_indices], np.repeat(set_hashes, sizes)[pass_indices]


def _build_prefixes(matrix: DataFrame, least: Fraction) -> DataFrame:
    """Compute each row's prefix and band, ordering n-grams by frequency magnitude, then by hash.

    The n-grams dropped earlier are the rarest, so they count towards the prefix length. The band is the first
    n-gram with the same magnitude as the last one in the prefix, which near-duplicates usually have in common.
    """
    entries = matrix.select("row", "size", F.explode("keys").alias("key"))
    frequent_keys = (
        entries.groupBy("key")
        .agg(F.floor(F.log(4.0, F.count("*"))).alias("magnitude"))
        .filter("magnitude > 0")
    )
    ranked = (
        lookup_join(entries, materialise(frequent_keys), ["key"])
        .groupBy("row", "size")
        .agg(F.sort_array(F.collect_list(F.struct("magnitude", "key"))).alias("ranked"))
    )

    def build_prefix_struct(prefix: Column) -> Column:
        last_magnitude = F.element_at(prefix, -1)["magnitude"]
        band = F.filter(
            prefix, lambda entry: entry["magnitude"].eqNullSafe(last_magnitude)
        )[0]["key"]
        return F.struct(prefix["key"].alias("prefix"), band.alias("band"))

    prefix = F.slice(
        "ranked",
        1,
        (F.size("ranked") - _min_overlap(F.col("size"), least) + 1).cast("int"),
    )
    prefix_and_band = F.inline(F.array(let(prefix, build_prefix_struct)))
    return materialise(
        ranked.select("row", "size", F.size("ranked").alias("entries"), prefix_and_band)
    )


def _assign_blocks(prefixes: DataFrame, least: Fraction, block_rows: int) -> DataFrame:
    """Pair each row with every candidate `partner` band, and assign it a block on its own side of the band pair."""
    probes = prefixes.select(
        "row", "size", "entries", "band", "core", F.explode("prefix").alias("key")
    )
    bands = probes.groupBy(
        "key", F.col("band").alias("partner"), F.col("core").alias("partner_core")
    ).agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    members = materialise(
        probes.join(bands, "key")
        .filter("core IS NULL OR core IS DISTINCT FROM partner_core")
        .filter(F.col("largest") >= _min_overlap(F.col("size"), least))
        .filter(F.col("size") >= _min_overlap(F.col("smallest"), least))
        .select("row", "entries", "band", "partner")
        .distinct()
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / block_rows, F.sum("entries") / BLOCK_ENTRIES)
    )
    block_counts = materialise(
        members.groupBy("band", "partner").agg(n_blocks.alias("blocks"))
    )
    band_pairs = block_counts.join(
        block_counts.toDF("partner", "band", "partner_blocks"), ["band", "partner"]
    )
    members_with_counts = lookup_join(members, band_pairs, ["band", "partner"], "inner")
    return members_with_counts.withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))


def _build_tiles(members: DataFrame, partner_blocks: Column) -> DataFrame:
    """Assign rows to tiles, the pairs of blocks to multiply.

    Returns tile, row, and whether the row is on the left, right or both. No pair of rows is compared twice.
    """
    block_key = F.array("band", "block")
    partner_key = F.array("partner", "partner_block")
    return (
        members.withColumn(
            "partner_block", F.explode(F.sequence(F.lit(0), partner_blocks - 1))
        )
        .withColumn(
            "tile",
            F.concat(
                F.least(block_key, partner_key), F.greatest(block_key, partner_key)
            ),
        )
        .select(
            "tile",
            "row",
            (block_key <= partner_key).alias("left"),
            (block_key >= partner_key).alias("right"),
        )
    )


def _multiply_tiles(least: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        tile_links = [_find_links_in_tile(least, tile.values) for tile in batch["rows"]]
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*tile_links)],
            ["row", "root", "links"],
        )


def _find_links_in_tile(
    least: Fraction, tile: pa.StructArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's linked rows, the smallest row in each one's component, and their linked document counts."""
    rows, sizes, copies = (
        tile.field(name).to_numpy() for name in ("row", "size", "copies")
    )
    is_left, is_right = (
        tile.field(name).to_numpy(zero_copy_only=False) for name in ("left", "right")
    )
    on_diagonal = (is_left & is_right).all()
    overlaps = _count_overlaps(tile.field("keys"), is_left, is_right)
    # |a ∩ b| / |a ∪ b| ≥ p / q is the same as |a ∩ b| (p + q) ≥ p (|a| + |b|).
    bounds = least.numerator * np.add.outer(sizes[is_left], sizes[is_right])
    meets_threshold = overlaps * (least.numerator + least.denominator) >= bounds
    left_idx, right_idx = np.nonzero(
        np.triu(meets_threshold, 1) if on_diagonal else meets_threshold
    )
    left_idx = np.flatnonzero(is_left)[left_idx]
    right_idx = np.flatnonzero(is_right)[right_idx]
    source = np.concatenate([left_idx, right_idx])
    target = np.concatenate([right_idx, left_idx])

    link_counts = np.bincount(source, copies[target], len(rows)).astype(np.int64)
    roots = rows.copy()
    while (roots[left_idx] != roots[right_idx]).any():
        np.minimum.at(roots, source, roots[target])
    return rows[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]


def _count_overlaps(
    keys: pa.ListArray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying the left and right rows, one panel of shared columns at a time."""
    rows, _ = enumerate_runs(keys.value_lengths().to_numpy())
    columns, distinct_keys = factorize(keys.flatten().to_numpy())
    on_left, on_right = (
        np.bincount(columns[side[rows]], minlength=len(distinct_keys)) > 0
        for side in (is_left, is_right)
    )
    is_shared = on_left & on_right & (np.bincount(columns) > 1)
    entry_mask = is_shared[columns]
    rows, columns = rows[entry_mask], (np.cumsum(is_shared) - 1)[columns[entry_mask]]

    overlaps = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    for start in range(0, is_shared.sum(), _PANEL_COLUMNS):
        in_panel = (columns >= start) & (columns < start + _PANEL_COLUMNS)
        panel = np.zeros(
            (len(is_left), min(_PANEL_COLUMNS, is_shared.sum() - start)), np.float32
        )
        panel[rows[in_panel], columns[in_panel] - start] = 1
        overlaps += (panel[is_left] @ panel[is_right].T).astype(np.int64)
    return overlaps
