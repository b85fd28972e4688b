"""Shuffle small per-word records by packing many of them into each row.

Stored one per row, these records take several times the size of the text. Instead, each task groups them by bucket and
emits one compressed block per bucket. Spark shuffles the blocks, and the downstream task reads one bucket at a time.

With very many buckets, a batch would have only a record or two per bucket. In that case each block covers a range of
buckets, and blocks are merged and split again until each range is a single bucket, so they stay large at any scale.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import mix64, records, run_start_mask
from caseflow.operators.batches import Batches, map_batches
from caseflow.operators.sizing import get_shuffle_partitions

BLOCK_SCHEMA = "bucket bigint, n_records bigint, payload binary"
RECORDS_PER_BUCKET = 750_000
FAN_OUT = 512
_PIECE_BYTES = 24 * 2**20

# Leading fields of the records that `pack_keyed_records` and `find_duplicates_by_document` operate on.
KEYED_RECORD_FIELDS = [("key", "u8"), ("doc", "i8"), ("repeated", "?")]

RecordChunks = Iterator[np.ndarray]


def choose_bucket_count(
    df: DataFrame, n_records: int, per_bucket: int = RECORDS_PER_BUCKET
) -> int:
    """Return a bucket count for about ``per_bucket`` records each, rounded up to a multiple of the shuffle partitions."""
    n_partitions = get_shuffle_partitions(df)
    return n_partitions * max(ceil(n_records / per_bucket / n_partitions), 1)


def count_records(blocks: DataFrame) -> int:
    """Return the total number of records across all blocks."""
    return blocks.agg(F.sum("n_records")).first()[0] or 0


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each key to a bucket id."""
    return (mix64(keys) % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))


def pack_by_key(rows: np.ndarray, keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition records by key and pack them into blocks for :func:`route_blocks`."""
    return pack_by_bucket(rows, assign_buckets(keys, n_buckets), n_buckets)


def pack_by_bucket(
    rows: np.ndarray, buckets: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack records with explicit bucket ids into blocks for :func:`route_blocks`."""
    return pack_by_bucket_range(rows, buckets, _range_widths_per_hop(n_buckets)[0])


def pack_by_bucket_range(
    rows: np.ndarray, buckets: np.ndarray, width: int = 1
) -> pa.RecordBatch:
    """Pack one block per ``width`` buckets. Records are stored as byte planes, so ids and positions compress well."""
    if width > 1:
        rows = records(_dtype_with_bucket(rows.dtype), record=rows, bucket=buckets)
        buckets = buckets // width
    order = np.argsort(buckets, kind="stable")
    byte_planes = rows.take(order).view(np.uint8).reshape(len(rows), rows.itemsize).T
    buckets = buckets[order]
    offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(rows))
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(byte_planes[:, start:end].flatten(), asbytes=True)
        for start, end in pairwise(offsets)
    ]
    columns = [
        buckets[offsets[:-1]].astype(np.int64),
        np.diff(offsets),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "n_records", "payload"])


def unpack_blocks(blocks: pa.RecordBatch, dtype: np.dtype) -> RecordChunks:
    """Decompress each block and yield its records."""
    codec = pa.Codec("zstd")
    for count, payload in zip(
        blocks["n_records"].to_pylist(), blocks["payload"], strict=True
    ):
        byte_planes = np.frombuffer(
            codec.decompress(payload.as_buffer(), count * dtype.itemsize), np.uint8
        )
        yield byte_planes.reshape(dtype.itemsize, count).T.flatten().view(dtype)


def concat_records(
    chunks: RecordChunks | list[np.ndarray], dtype: np.dtype
) -> np.ndarray:
    """Concatenate arrays of records into one array."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(dtype)


def route_blocks(blocks: DataFrame, dtype: np.dtype, n_buckets: int) -> DataFrame:
    """Split :func:`pack_by_key` output into single-bucket blocks. The first hop merges locally; later hops shuffle."""

    def split_ranges(width: int, chunks: RecordChunks) -> Batches:
        return (
            pack_by_bucket_range(chunk["record"], chunk["bucket"], width)
            for chunk in chunks
        )

    for hop, width in enumerate(_range_widths_per_hop(n_buckets)[1:]):
        if hop:
            partition_group = F.floor(F.spark_partition_id() / FAN_OUT)
            blocks = blocks.repartition(
                get_shuffle_partitions(blocks), "bucket", partition_group
            )
        blocks = _apply_per_bucket(
            blocks,
            _dtype_with_bucket(dtype),
            partial(split_ranges, width),
            BLOCK_SCHEMA,
        )
    return blocks


def map_buckets(
    blocks: DataFrame,
    dtype: np.dtype,
    func: Callable[[RecordChunks], Batches],
    schema: str,
) -> DataFrame:
    """Shuffle :func:`route_blocks` output by bucket and call ``func`` on each bucket's records, in bounded chunks."""
    n_partitions = get_shuffle_partitions(blocks)
    repartitioned = blocks.repartitionById(
        n_partitions, F.pmod("bucket", F.lit(n_partitions)).cast("int")
    )
    return _apply_per_bucket(repartitioned, dtype, func, schema)


def iter_bounded_chunks(blocks: RecordChunks, dtype: np.dtype) -> RecordChunks:
    """Merge the records of one or more blocks into chunks that fit in a task's memory."""
    buffered, buffered_bytes = [], 0
    for rows in blocks:
        if buffered_bytes >= _PIECE_BYTES:
            yield concat_records(buffered, dtype)
            buffered, buffered_bytes = [], 0
        buffered.append(rows)
        buffered_bytes += rows.nbytes
    yield concat_records(buffered, dtype)


def _apply_per_bucket(
    blocks: DataFrame,
    dtype: np.dtype,
    func: Callable[[RecordChunks], Batches],
    schema: str,
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["bucket"].to_pylist(), unpack_blocks(batch, dtype), strict=True
            )
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            yield from func(iter_bounded_chunks(map(itemgetter(1), bucket_rows), dtype))

    return map_batches(blocks.sortWithinPartitions("bucket"), process_partition, schema)


def _range_widths_per_hop(n_buckets: int) -> list[int]:
    """Return the number of buckets that a block covers at each hop."""
    widths = [1]
    while widths[0] * FAN_OUT < n_buckets:
        widths.insert(0, widths[0] * FAN_OUT)
    return widths


def _dtype_with_bucket(dtype: np.dtype) -> np.dtype:
    return np.dtype([("record", dtype), ("bucket", "u4")])


def sort_partitions_by_id(docs: DataFrame) -> DataFrame:
    """Sort each partition by ``doc_id``, so that a retried task produces the same batches and blocks."""
    return docs.sortWithinPartitions("doc_id")


def pack_keyed_records(rows: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack keyed records for :func:`find_duplicates_by_document`.

    A key that repeats within ``rows`` is already a known duplicate. One of its records goes to the key's bucket to
    flag matches from other batches, and the rest are partitioned by document. This limits skew: even a key in a third
    of all documents adds only one record per batch to its bucket.
    """
    order = np.argsort(rows["key"])
    dup_indices = np.flatnonzero(~run_start_mask(rows["key"][order]))
    rows["repeated"][order[dup_indices]] = rows["repeated"][order[dup_indices - 1]] = (
        True
    )
    partition_keys = rows["key"].copy()
    partition_keys[order[dup_indices]] = rows["doc"][order[dup_indices]]
    return pack_by_key(rows, partition_keys, n_buckets)


def find_duplicates_by_document(
    blocks: DataFrame, dtype: np.dtype, n_buckets: int
) -> DataFrame:
    """Return the records whose key occurs more than once, packed into blocks bucketed by document."""

    def filter_duplicates(chunks: RecordChunks) -> Batches:
        singletons = np.empty(0, dtype)
        dup_keys = np.empty(0, np.uint64)
        for chunk in chunks:
            rows = concat_records([singletons, chunk], dtype)
            keys = np.concatenate([rows["key"], dup_keys])
            order = np.argsort(keys)
            dup_indices = np.flatnonzero(~run_start_mask(keys[order]))
            is_dup = np.concatenate([rows["repeated"], np.ones(len(dup_keys), bool)])
            is_dup[order[dup_indices]] = is_dup[order[dup_indices - 1]] = True
            duplicates = rows.compress(is_dup[: len(rows)])
            singletons = rows.compress(~is_dup[: len(rows)])
            dup_keys = keys[order[is_dup[order]]]
            dup_keys = dup_keys[run_start_mask(dup_keys)]
            yield pack_by_key(duplicates, duplicates["doc"], n_buckets)

    return route_blocks(
        map_buckets(
            route_blocks(blocks, dtype, n_buckets),
            dtype,
            filter_duplicates,
            BLOCK_SCHEMA,
        ),
        dtype,
        n_buckets,
    )
