"""Vectorised Python execution over size-bounded Arrow batches, and supporting array helpers."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatlens.parallel import ship_package

SLICE_BYTES = 1 << 20

# Spark defaults to 64 MB batches, and both the JVM and Python hold several copies off-heap.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * SLICE_BYTES

_task_caches = []


def kept_between_tasks(function: Callable) -> Callable:
    """Cache an expensive result in a worker process until it runs a different step of a job."""
    _task_caches.append(lru_cache(maxsize=1)(function))
    return _task_caches[-1]


@lru_cache(maxsize=1)
def _reset_caches_for_step(step: uuid.UUID) -> None:
    for cache in _task_caches:
        cache.cache_clear()


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function that maps a record batch to the columns of ``schema``, keyed by name.

    String and binary data in each slice is limited to ``slice_bytes`` plus one row, so task memory
    depends on the largest row rather than the partition size. Arrow transfers are capped at the
    size of a few slices unless the session already sets a byte limit.
    """
    step_id = _create_step_id(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _reset_caches_for_step(step_id)
        for batch in batches:
            for chunk in _split_batch(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(dict(function(chunk)), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, spark_schema)


def map_slices_to_double(
    spark: SparkSession,
    values: Column,
    function: Callable[[pa.Array], np.ndarray],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_slices``, but return one double per value. Other columns stay in the JVM."""
    step_id = _create_step_id(spark)

    def apply(batch: pa.Array) -> pa.Array:
        _reset_caches_for_step(step_id)
        chunks = _split_batch(pa.record_batch({"values": batch}), slice_bytes)
        return pa.array(
            np.concatenate([np.zeros(0), *(function(chunk[0]) for chunk in chunks)])
        )

    # Mark as nondeterministic, or Spark may duplicate the UDF and its Python worker per reference.
    return F.arrow_udf(apply, "double").asNondeterministic()(values)


def _create_step_id(spark: SparkSession) -> uuid.UUID:
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    return uuid.uuid4()


def _split_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        sizes_to_offsets(row_bytes)[:-1] // slice_bytes,
        return_index=True,
        return_counts=True,
    )
    return map(batch.slice, starts, counts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each list, or 0 for an empty list."""
    return np.diff(sizes_to_offsets(values)[offsets])


def safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating a zero denominator as 1 so that 0 / 0 gives 0."""
    return numerators / np.maximum(denominators, 1)


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle a numeric array (group its bytes by position) and compress it with zstd."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def decompress_array(data: bytes, count: int, dtype: np.dtype) -> np.ndarray:
    """Restore an array of ``count`` values from the output of ``compress_array``."""
    byte_planes = np.frombuffer(
        pa.decompress(data, count * dtype.itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(dtype.itemsize, count).T.copy().ravel().view(dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uniform_draws(ids: np.ndarray, *seeds: int) -> np.ndarray:
    """Draw a uniform value in (0, 1) per id, deterministic across partitionings and retries."""
    state = np.zeros(1, np.uint64)
    for seed in seeds:
        state = mix64(~state + np.uint64(seed % 2**64))
    bits = mix64(mix64(ids.astype(np.uint64)) + state) >> 12
    return (bits + 0.5) / 2**52
