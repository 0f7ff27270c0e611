"""Rebalancing by table partition with about half the bytes of a regular shuffle.

Spark's shuffle format is row-oriented and lightly compressed. Rows with the same partition key compress much better in
columnar form, so each group is shuffled as its first row, with the remaining rows attached as a Parquet block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from tillwatch.schemas import build_schema

# Groups up to this size are shuffled unpacked, since the Parquet footer would outweigh the savings.
_MIN_BLOCK_ROWS = 150


def rebalance_packed(
    df: DataFrame, partition_keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Rebalance `df` by non-null integer keys. `sort_columns` should cluster similar rows to improve compression."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_values = np.column_stack(
                [batch[key].to_numpy() for key in partition_keys]
            )
            group_ends = np.append(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1,
                len(batch),
            )
            keep_mask = np.ones(len(batch), bool)
            blocks = np.full(len(batch), None)
            for start, end in zip([0, *group_ends], group_ends):
                if end - start > _MIN_BLOCK_ROWS:
                    sink = pa.BufferOutputStream()
                    block_table = pa.table(batch[start + 1 : end])
                    write_options = {
                        "use_dictionary": False,
                        "write_statistics": False,
                        "store_schema": False,
                    }
                    pq.write_table(
                        block_table, sink, compression="zstd", **write_options
                    )
                    blocks[start], keep_mask[start + 1 : end] = (
                        sink.getvalue().to_pybytes(),
                        False,
                    )
            yield batch.append_column("_block", pa.array(blocks, pa.binary())).filter(
                keep_mask
            )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data_batch = batch.drop_columns("_block")
            yield data_batch
            for block in batch["_block"].drop_null():
                block_table = pq.ParquetFile(block.as_buffer()).read(use_threads=False)
                yield from block_table.cast(data_batch.schema).to_batches()

    packed_df = df.sortWithinPartitions(*partition_keys, *sort_columns).mapInArrow(
        pack, build_schema(df.schema, _block=BinaryType())
    )
    return packed_df.hint("rebalance", *partition_keys).mapInArrow(unpack, df.schema)
