"""Shared storage utilities and intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scratch_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, on any file system Spark supports."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or fail fast with ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return str(path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI. Fail if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"Output already exists: {path}")
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


class ManagedFolder:
    """A folder created and owned by this object, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        create_folder(spark, path)
        self._file_system, self._path = _resolve_hadoop_path(spark, path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flatlens-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/flatlens-{prefix}-{uuid.uuid4().hex}"
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Configure reliable checkpoints, including MLlib's, to use the shared folder."""
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, preserving its partitioning."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame,
    reader: SparkSession | None = None,
    *,
    large_rows: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using ``reader`` if given.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size
    statistics for choosing broadcast joins. It is deleted when released, when its
    ``scratch_scope`` exits or when the application ends. Set ``large_rows`` for data such as packed
    arrays to use small row groups, since writers and readers buffer a whole group in memory. Set
    ``compact`` for stronger compression, which is worthwhile for text.
    """
    spark = reader or rows.sparkSession
    path = make_unique_path(spark, "scratch")
    options = (_SMALL_ROW_GROUP_OPTIONS if large_rows else {}) | (
        _COMPRESSION_OPTIONS if compact else {}
    )
    rows.write.options(**options).parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    table = spark.read.schema(rows.schema).parquet(path)
    _scratch_paths[table] = path
    _active_scratch_scope.get([]).append(table)
    return table


def release_table(table: DataFrame) -> None:
    """Delete a table returned by ``materialize``. This is a no-op for any other DataFrame."""
    if path := _scratch_paths.pop(table, None):
        file_system, hadoop_path = _resolve_hadoop_path(table.sparkSession, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def replace_table(old_table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as the next iteration's state, then release ``old_table``."""
    new_table = materialize(rows)
    release_table(old_table)
    return new_table


@contextmanager
def materialized(rows: DataFrame, *, compact: bool = False) -> Iterator[DataFrame]:
    """Materialize ``rows`` and release the table when the ``with`` block exits."""
    table = materialize(rows, compact=compact)
    try:
        yield table
    finally:
        release_table(table)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all tables materialized in the ``with`` block when it exits.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    parent_tables = _active_scratch_scope.get([])
    scope_tables = []

    def materialize_in_parent_scope(rows: DataFrame) -> DataFrame:
        parent_tables.append(table := materialize(rows))
        scope_tables.remove(table)
        return table

    token = _active_scratch_scope.set(scope_tables)
    try:
        yield materialize_in_parent_scope
    finally:
        _active_scratch_scope.reset(token)
        for table in scope_tables:
            release_table(table)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query for the duration of the ``with`` block.

    Shuffle files otherwise accumulate until the next garbage collection. Use this when every
    step's result is materialized, so no shuffle output is reused.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def write_scratch_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write ``content`` to a new file on shared storage that is deleted on application exit."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, make_unique_path(spark, "file") + suffix
    )
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()
