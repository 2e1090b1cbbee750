"""Group large numbers of small records by hash bucket, packing many records into each row.

A corpus has as many windows as words. Shuffling one row per window would cost several times the
corpus size, so each task packs its records into one binary block per bucket for Spark to group.

The bucket count grows with the corpus, until a text slice has one record per bucket and packing no
longer helps. Large bucket counts therefore use a two-stage shuffle over a square grid of buckets.
Each slice sends to one relay (intermediate bucket) per grid row, which forwards to the buckets in
that row. A relay holds as much data as a bucket, and a block has dozens of records even at 100 TB.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from devpulse.llm import arrays

BLOCK_SCHEMA = "bucket long, block binary"

# Pre-aggregates a relay's records. For each output record it also returns the index of an input
# record whose bucket it must be routed to, or `ANYWHERE`.
Combiner = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
ANYWHERE = -1

_RECORDS_PER_BUCKET = 1 << 19
# At this bucket count (about 50 GB of text), a slice still has about twenty records per bucket.
_MAX_DIRECT_BUCKETS = 1 << 14


def bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count high enough to fit each bucket in task memory and use all cores."""
    return max(
        -(-n_records // _RECORDS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )


def make_records(dtype: np.dtype, count: int, **fields: np.ndarray | int) -> np.ndarray:
    """Create a structured array with the given field values. Other fields default to zero."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(records: np.ndarray, hashes: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack records into `BLOCK_SCHEMA` rows for `map_buckets` to route to their hash buckets."""
    bucket = hashes % np.uint64(n_buckets)
    if n_buckets <= _MAX_DIRECT_BUCKETS:
        return _serialize_blocks(records, bucket)
    grid_width = np.uint64(math.isqrt(n_buckets))
    # Pick the grid column with an order-independent hash, so a retried task uses the same relays.
    relay = bucket - bucket % grid_width + arrays.mix64(hashes).sum() % grid_width
    return _serialize_blocks(
        make_records(
            _bucketed_dtype(records.dtype), len(records), bucket=bucket, item=records
        ),
        relay,
    )


def map_buckets(
    blocks: DataFrame,
    n_buckets: int,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
    combine: Combiner | None = None,
) -> DataFrame:
    """Apply `func` to all records of each bucket. Record order is not guaranteed.

    `n_buckets` must match the value passed to `pack`. In a two-stage shuffle the relays apply
    `combine`, which must not change the overall output across buckets.
    """

    def forward_to_buckets(group: pa.Table) -> pa.Table:
        bucketed_records = _deserialize_blocks(group, _bucketed_dtype(dtype))
        records = bucketed_records["item"].copy()
        bucket = bucketed_records["bucket"]
        if combine:
            records, source_index = combine(records)
            bucket = np.where(
                source_index == ANYWHERE,
                group["bucket"][0].as_py(),
                bucket[source_index],
            )
        return pa.Table.from_batches([_serialize_blocks(records, bucket)])

    def process_bucket(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(_deserialize_blocks(group, dtype))])

    if n_buckets > _MAX_DIRECT_BUCKETS:
        blocks = blocks.groupBy("bucket").applyInArrow(forward_to_buckets, BLOCK_SCHEMA)
    return blocks.groupBy("bucket").applyInArrow(process_bucket, schema)


def _bucketed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("bucket", "<u4"), ("item", dtype)])


def _serialize_blocks(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one byte-transposed block per bucket.

    A block stores the first byte of every record, then the second, and so on. This lets shuffle
    compression shrink ids, positions and small counts to almost nothing.
    """
    bucket = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    offsets = arrays.run_offsets(bucket)
    blocks = [
        record_bytes[start:stop].T.tobytes()
        for start, stop in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {
            "bucket": bucket[offsets[:-1]].astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _deserialize_blocks(group: pa.Table, dtype: np.dtype) -> np.ndarray:
    buffers = [np.frombuffer(block.as_buffer(), np.uint8) for block in group["block"]]
    byte_planes = np.concatenate(
        [buffer.reshape(dtype.itemsize, -1) for buffer in buffers], axis=1
    )
    return np.ascontiguousarray(byte_planes.T).view(dtype).ravel()
