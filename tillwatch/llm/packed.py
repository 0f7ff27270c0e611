"""Aggregations over several keys per word of a corpus, where one Spark row per key would be too expensive.

Each task pre-aggregates its keys, partitions them by shard and emits one row of packed arrays per shard. Spark
shuffles those rows, and the number of shards scales with the input so that each shard fits in a worker's memory.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillwatch.llm.arrays import to_list_array, factorize, run_starts, mix64

Batches = Iterator[pa.RecordBatch]
KeySource = Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]]

# Approximate number of keys a worker holds in memory at a time, on either side of a shuffle.
KEYS_PER_BATCH = 2**20

# Above this many shards, a task processes several shards sequentially.
MAX_TASKS = 100_000

_PAGE_SIZE = 2**16


def shard_count(
    df: DataFrame, expected_keys: float, keys_per_shard: int = KEYS_PER_BATCH
) -> int:
    return max(
        int(expected_keys // keys_per_shard) + 1,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def rebatch_arrays(
    chunks: Iterable[tuple[np.ndarray, ...]], batch_size: int = KEYS_PER_BATCH
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive tuples of equal-length arrays until they reach `batch_size`."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= batch_size:
            batch, buffer, n_buffered = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield batch
    if n_buffered:
        yield [np.concatenate(column) for column in zip(*buffer)]


def pack(
    shard_keys: np.ndarray, n_shards: int, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack each column as raw bytes, one row per shard. Records with equal 64-bit shard keys go to the same shard."""
    shard_ids = (mix64(shard_keys) % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_starts(shard_ids[order]))
    packed = {"shard": pa.array(shard_ids[order[starts]], pa.int32())}
    for name, column in columns.items():
        offsets = (np.append(starts, len(order)) * column[:1].nbytes).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column[order].ravel())]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(packed)


def packed_schema(*columns: str) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in columns)])


def unpack(shard: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(shard[column].to_pylist()), dtype)


def partition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition by the `shard` column, assigning shards to partitions round-robin."""
    return df.repartitionById(min(n_shards, MAX_TASKS), "shard")


def reduce_shards(
    packed: DataFrame,
    n_shards: int,
    reduce_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `reduce_fn` to the rows of each shard."""
    return (
        partition_by_shard(packed, n_shards)
        .groupBy("shard")
        .applyInArrow(reduce_fn, schema)
    )


def group_values_by_owner(
    packed: DataFrame,
    n_shards: int,
    extract_pairs: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return owner and values, collecting each owner's distinct values across all shards."""

    def pack_by_owner(shard: pa.Table) -> pa.Table:
        owners, values = extract_pairs(shard)
        order = np.argsort(owners)
        return pa.table(
            pack(
                owners[order],
                n_shards,
                {"owners": owners[order], "values": values[order]},
            )
        )

    def collect_distinct_values(shard: pa.Table) -> pa.Table:
        owners = unpack(shard, "owners")
        values = unpack(shard, "values")
        order = np.lexsort([values, owners])
        order = order[run_starts(owners[order]) | run_starts(values[order])]
        starts = np.flatnonzero(run_starts(owners[order]))
        lengths = np.diff(starts, append=len(order))
        return pa.table(
            {
                "owner": owners[order[starts]],
                "values": to_list_array(values[order], lengths),
            }
        )

    packed_pairs = reduce_shards(
        packed, n_shards, pack_by_owner, packed_schema("owners", "values")
    )
    return reduce_shards(
        packed_pairs,
        n_shards,
        collect_distinct_values,
        "owner long, values array<long>",
    )


def find_shared_keys(
    df: DataFrame, key_source: KeySource, expected_keys: float
) -> DataFrame:
    """Return owner and the keys it shares with another owner. `expected_keys` estimates the total key count.

    To avoid hot keys, a task sends each key to its shard once; any additional owners are already known to share the
    key and are spread across the other shards. A record's shard therefore depends on the preceding rows. Rows are
    sorted by their first column, which must identify them, so that a retried task produces the same output.
    """
    n_shards = shard_count(df, expected_keys)

    def combine_and_pack(batches: Batches) -> Batches:
        for keys, owners in rebatch_arrays(key_source(batches)):
            first_idx, is_shared, extra_idx = _classify_keys(
                keys, owners, np.zeros(len(keys), bool)
            )
            output_idx = np.concatenate([first_idx, extra_idx])
            shard_keys = np.concatenate(
                [keys[first_idx], _pair_hashes(keys[extra_idx], owners[extra_idx])]
            )
            yield pack(
                shard_keys,
                n_shards,
                {
                    "keys": keys[output_idx],
                    "owners": owners[output_idx],
                    "shared": is_shared[output_idx],
                },
            )

    def reduce_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = unpack(shard, "keys")
        owners = unpack(shard, "owners")
        first_idx, is_shared, extra_idx = _classify_keys(
            keys, owners, unpack(shard, "shared", bool)
        )
        shared_idx = np.concatenate([first_idx[is_shared[first_idx]], extra_idx])
        return owners[shared_idx], keys[shared_idx]

    packed = df.sortWithinPartitions(df.columns[0]).mapInArrow(
        combine_and_pack, packed_schema("keys", "owners", "shared")
    )
    return group_values_by_owner(packed, n_shards, reduce_shard).withColumnRenamed(
        "values", "keys"
    )


def _classify_keys(
    keys: np.ndarray, owners: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's first index, a per-record mask of shared keys, and one index per additional owner of a key."""
    codes, first_idx = factorize(keys)
    is_extra_owner = owners != owners[first_idx][codes]
    is_shared = np.zeros(len(first_idx), bool)
    is_shared[codes[is_extra_owner | known_shared]] = True
    extra_idx = np.flatnonzero(is_extra_owner)
    _, distinct_idx = factorize(_pair_hashes(keys[extra_idx], owners[extra_idx]))
    return first_idx, is_shared[codes], extra_idx[distinct_idx]


def _pair_hashes(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    return keys + mix64(owners).view(np.int64)


def count_keys(
    df: DataFrame,
    extract_keys: Callable[[Batches], Iterator[np.ndarray]],
    expected_keys: float,
) -> DataFrame:
    """Return key and count. `expected_keys` estimates the number of keys left after map-side aggregation."""
    n_shards = shard_count(df, expected_keys)

    def combine_and_pack(batches: Batches) -> Batches:
        keys = counts = np.zeros(0, np.int64)
        chunks = (
            np.unique(chunk, return_counts=True) for chunk in extract_keys(batches)
        )
        for batch_keys, batch_counts in rebatch_arrays(chunks, KEYS_PER_BATCH // 2):
            if len(keys) > KEYS_PER_BATCH:
                yield pack(keys, n_shards, {"keys": keys, "counts": counts})
                keys, counts = keys[:0], counts[:0]
            keys, counts = _sum_by_key(
                np.append(keys, batch_keys), np.append(counts, batch_counts)
            )
        yield pack(keys, n_shards, {"keys": keys, "counts": counts})

    def reduce_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            list(_sum_by_key(unpack(shard, "keys"), unpack(shard, "counts"))),
            ["key", "count"],
        )

    packed = df.mapInArrow(combine_and_pack, packed_schema("keys", "counts"))
    return reduce_shards(packed, n_shards, reduce_shard, "key long, count long")


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, first_idx = factorize(keys)
    return keys[first_idx], np.bincount(codes, counts).astype(np.int64)


def sum_vectors_by_group(
    df: DataFrame,
    group_key: Column,
    compute_vector: Callable[[pa.Table], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute a vector of length `size` from each group's rows and return the element-wise sum.

    Vectors are summed page by page on the executors, so the data collected to the driver doesn't grow with the
    number of groups.
    """

    def compute_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(pa.Table.from_batches(batches))
        for page, values in enumerate(
            np.split(vector, range(_PAGE_SIZE, size, _PAGE_SIZE))
        ):
            yield pa.record_batch(
                {"page": [page], "numbers": [values.astype(np.float64).tobytes()]}
            )

    def sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            page = pc.min(batch["page"]).as_py()
            total += sum(
                np.frombuffer(values.as_buffer()) for values in batch["numbers"]
            )
        yield pa.record_batch({"page": [page], "numbers": [total.tobytes()]})

    schema = "page long, numbers binary"
    vectors = (
        df.withColumn("lane", group_key)
        .groupBy("lane")
        .applyInArrow(compute_pages, schema)
    )
    total = np.zeros(size)
    for page, values in (
        vectors.groupBy("page").applyInArrow(sum_pages, schema).collect()
    ):
        total[page * _PAGE_SIZE : (page + 1) * _PAGE_SIZE] = np.frombuffer(values)
    return total
