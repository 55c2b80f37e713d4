"""Duplicate key detection for large datasets of narrow rows where most keys are unique."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatlens.operators.batches import (
    compress_array,
    decompress_array,
    map_slices,
    sizes_to_offsets,
    mix64,
)
from flatlens.operators.membership import MAX_FILTER_WORDS
from flatlens.sources.storage import materialize, release_table, scratch_scope

_BUCKET_KEYS = 1 << 20
_BUCKET_SUMMARIES = 1 << 18
_ROWS_PER_WORD = 16

# The Bloom filter ignores this many low-order bytes of each hash, so they are not shuffled.
_UNUSED_BYTES = 3

# Bytes of packed slices that are filtered into one chunk of candidate rows (a ``part``).
_PART_BYTES = 1 << 21

_PACKED_SCHEMA = "size long, keys binary, rest binary"
_MESSAGES_SCHEMA = "part long, bucket long, keys binary, summaries binary"


@dataclass(frozen=True)
class KeyAggregator:
    """A per-key aggregation. Rows and aggregation states are NumPy structured arrays.

    ``start`` creates a state of type ``dtype`` for each row. ``merge`` reduces each group of states
    to one, given the group start offsets; it is also applied to its own partial results. ``finish``
    maps rows, and the final state for each row's key, to the columns of ``schema``.
    """

    dtype: np.dtype
    start: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray, np.ndarray], Mapping]
    schema: str


def find_duplicate_key_candidates(
    df: DataFrame,
    function: Callable,
    schema: str,
    key: str,
    aggregator: KeyAggregator | None = None,
) -> DataFrame:
    """Return the numeric rows from ``map_slices`` with a duplicate long ``key``, plus false positives.

    Each slice is packed into a single row. Only keys are shuffled, packed by bucket and at most
    twice per batch, so hot keys cause no skew. Each bucket builds one shard of a bounded-size Bloom
    filter. The false positive rate rises as the filter fills, so an exact check must follow. An
    ``aggregator`` provides that check, in which case its ``finish`` output is returned. It receives
    the candidate rows of a slice together and in their original order.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)
    payload_dtype = np.dtype(
        [(f.name, f.type.to_pandas_dtype()) for f in arrow_schema if f.name != key]
    )
    pack = partial(_map_and_pack, function=function, key=key, rest=payload_dtype)
    unpack = partial(_unpack, key=key, rest=payload_dtype)
    with scratch_scope() as retain:
        chunks_df = _filter_packed_slices(
            map_slices(df, pack, _PACKED_SCHEMA), payload_dtype
        )
        if aggregator:
            return retain(_join_key_aggregates(chunks_df, unpack, aggregator))
        return retain(
            map_slices(
                chunks_df,
                lambda batch: structured_array_to_columns(unpack(batch)),
                schema,
            )
        )


def structured_array_to_columns(records: np.ndarray) -> dict[str, np.ndarray]:
    """Copy the fields of a structured array into a dict of column arrays."""
    return {name: records[name].copy() for name in records.dtype.names}


def _filter_packed_slices(slices_df: DataFrame, rest: np.dtype) -> DataFrame:
    """Materialize the packed rows that pass the duplicate-key Bloom filter, in numbered chunks."""
    packed_df = materialize(slices_df, large_rows=True)
    row_count = packed_df.agg(F.sum("size")).first()[0] or 0
    num_words = min(1 << (row_count // _ROWS_PER_WORD).bit_length(), MAX_FILTER_WORDS)
    num_buckets = min(1 << (row_count // _BUCKET_KEYS).bit_length(), num_words)
    partition_keys = partial(_partition_keys, buckets=num_buckets)
    shards_df = (
        map_slices(
            packed_df.select("keys"),
            partition_keys,
            "bucket long, keys binary",
            4 * _BUCKET_KEYS,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda keys: _build_filter_shard(keys, num_words, num_buckets),
            "bucket long, words binary",
        )
    )
    words = np.zeros((num_buckets, num_words // num_buckets), np.uint64)
    for bucket, shard in shards_df.collect():
        words[bucket] = np.frombuffer(shard, np.uint64)
    broadcast_filter = slices_df.sparkSession.sparkContext.broadcast(words.ravel())
    try:
        filtered_df = map_slices(
            packed_df,
            partial(_filter_packed_batch, rest=rest, words=broadcast_filter),
            _PACKED_SCHEMA,
            _PART_BYTES,
        )
        chunks_df = filtered_df.where("size > 0").withColumn(
            "part", F.monotonically_increasing_id()
        )
        return materialize(chunks_df, large_rows=True)
    finally:
        broadcast_filter.destroy()
        release_table(packed_df)


def _join_key_aggregates(
    chunks_df: DataFrame, unpack: Callable, aggregator: KeyAggregator
) -> DataFrame:
    """Aggregate by key and join the result back to the rows, all in packed form.

    Each chunk sends one partial aggregate per distinct key to that key's bucket. The bucket returns
    the merged aggregates in request order, so the keys do not need to be shuffled back.
    """
    num_buckets = (
        chunks_df.agg(F.sum("size")).first()[0] or 0
    ) // _BUCKET_SUMMARIES + 1
    output_schema = _ddl_to_arrow_schema(aggregator.schema)

    def unpack_aggregates(messages: pa.Table) -> np.ndarray:
        return np.frombuffer(
            b"".join(messages["summaries"].to_pylist()), aggregator.dtype
        )

    def compute_partial_aggregates(chunk: pa.RecordBatch) -> dict:
        sort_indices, group_starts, _ = _group_keys(
            hashes := mix64(_unpack_keys(chunk))
        )
        partial_aggregates = aggregator.merge(
            aggregator.start(unpack(chunk)).take(sort_indices), group_starts
        )
        hashes = hashes[sort_indices[group_starts]]
        bucket_ids, counts = np.unique(
            _hash_to_slot(hashes, num_buckets), return_counts=True
        )
        return {
            "part": pa.repeat(chunk["part"][0], len(bucket_ids)),
            "bucket": bucket_ids,
            "keys": _to_binary_array(hashes, counts),
            "summaries": _to_binary_array(partial_aggregates, counts),
        }

    def merge_partial_aggregates(requests: pa.Table) -> pa.Table:
        sort_indices, group_starts, group_ids = _group_keys(_unpack_keys(requests))
        aggregates = aggregator.merge(
            unpack_aggregates(requests).take(sort_indices), group_starts
        ).take(group_ids)
        packed_aggregates = _to_binary_array(
            aggregates, [len(keys) // 8 for keys in requests["keys"].to_pylist()]
        )
        return requests.select(["part", "bucket"]).append_column(
            "summaries", packed_aggregates
        )

    def finalize_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        *_, group_ids = _group_keys(mix64(_unpack_keys(chunk)))
        aggregates = unpack_aggregates(responses.sort_by("bucket")).take(group_ids)
        return pa.table(
            dict(aggregator.finish(unpack(chunk), aggregates)), schema=output_schema
        )

    requests_by_bucket = map_slices(
        chunks_df, compute_partial_aggregates, _MESSAGES_SCHEMA, slice_bytes=1
    ).groupBy("bucket")
    responses_df = requests_by_bucket.applyInArrow(
        merge_partial_aggregates, "part long, bucket long, summaries binary"
    )
    responses_by_chunk = materialize(responses_df, large_rows=True).groupBy("part")
    return (
        chunks_df.groupBy("part")
        .cogroup(responses_by_chunk)
        .applyInArrow(finalize_chunk, aggregator.schema)
    )


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices, the group start offsets in sorted order, and each key's group ID."""
    sort_indices = keys.argsort()
    group_ids = np.empty(len(keys), np.int64)
    is_group_start = np.append(True, np.diff(keys[sort_indices]) != 0)
    group_ids[sort_indices] = is_group_start.cumsum() - 1
    return sort_indices, np.flatnonzero(is_group_start), group_ids


def _to_binary_array(elements: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (sizes_to_offsets(counts) * elements.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(elements.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _map_and_pack(
    batch: pa.RecordBatch, function: Callable, key: str, rest: np.dtype
) -> dict:
    columns = function(batch)
    payload = np.rec.fromarrays([columns[name] for name in rest.names], rest)
    return _pack_arrays(np.asarray(columns[key], np.int64), payload)


def _pack_arrays(keys: np.ndarray, payload: np.ndarray) -> dict:
    return {
        "size": [len(keys)],
        "keys": [keys.tobytes()],
        "rest": [compress_array(payload)],
    }


def _unpack(packed: pa.RecordBatch | pa.Table, key: str, rest: np.dtype) -> np.ndarray:
    payload = _unpack_payload(packed, rest)
    columns = [
        _unpack_keys(packed).view(np.int64),
        *(payload[name] for name in rest.names),
    ]
    return np.rec.fromarrays(columns, names=[key, *rest.names])


def _unpack_payload(packed: pa.RecordBatch | pa.Table, rest: np.dtype) -> np.ndarray:
    payloads = zip(packed["rest"].to_pylist(), packed["size"].to_pylist())
    return np.frombuffer(
        b"".join(
            decompress_array(compressed, size, rest) for compressed, size in payloads
        ),
        rest,
    )


def _unpack_keys(packed: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(packed["keys"].to_pylist()), np.uint64)


def _hash_to_slot(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> 32) * count >> 32).view(np.int64)


def _hash_to_bitmask(hashes: np.ndarray) -> np.ndarray:
    high_bits = hashes >> 8 * _UNUSED_BYTES
    return np.bitwise_or.reduce(
        [np.uint64(1) << (high_bits >> shift & 63) for shift in (0, 6, 12)]
    )


def _partition_keys(batch: pa.RecordBatch, buckets: int) -> dict:
    hashes = np.sort(mix64(_unpack_keys(batch)))
    hashes = np.append(hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]])
    high_bytes = hashes.view(np.uint8).reshape(-1, 8)[:, _UNUSED_BYTES:]
    partitions = np.split(
        high_bytes, _hash_to_slot(hashes, buckets).searchsorted(np.arange(1, buckets))
    )
    return {
        "bucket": np.arange(buckets),
        "keys": [partition.tobytes() for partition in partitions],
    }


def _build_filter_shard(keys: pa.Table, size: int, buckets: int) -> pa.Table:
    high_bytes = np.frombuffer(b"".join(keys["keys"].to_pylist()), np.uint8)
    padded_bytes = np.pad(
        high_bytes.reshape(-1, 8 - _UNUSED_BYTES), [(0, 0), (_UNUSED_BYTES, 0)]
    )
    hashes = np.sort(padded_bytes.ravel().view(np.uint64))
    words = np.zeros(size // buckets, np.uint64)
    duplicate_hashes = hashes[1:][hashes[1:] == hashes[:-1]]
    np.bitwise_or.at(
        words,
        _hash_to_slot(duplicate_hashes, size) % len(words),
        _hash_to_bitmask(duplicate_hashes),
    )
    return pa.table({"bucket": keys["bucket"][:1], "words": [words.tobytes()]})


def _filter_packed_batch(
    batch: pa.RecordBatch, rest: np.dtype, words: Broadcast
) -> dict:
    hashes = mix64(keys := _unpack_keys(batch))
    missing_bits = _hash_to_bitmask(hashes) & ~words.value.take(
        _hash_to_slot(hashes, len(words.value))
    )
    candidate_indices = np.flatnonzero(missing_bits == 0)
    return _pack_arrays(
        keys[candidate_indices], _unpack_payload(batch, rest).take(candidate_indices)
    )
