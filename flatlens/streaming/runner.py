"""Helpers for reading input tables as streams and processing all available micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from flatlens.schemas import LISTING_FILES_SCHEMA, TABLE_SCHEMAS, nan_to_null
from flatlens.sources import storage
from flatlens.sources.deliveries import as_file_rows
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import get_table_path
from flatlens.sources.versioned import AppendTable, UpsertTable

# Cap the files per micro-batch so that little work is lost if a backlog run is interrupted.
FILES_PER_BATCH = 10_000

# State is never evicted, so store it on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the input table ``table_name`` as a Parquet file stream."""
    storage.require_path(spark, get_table_path(data_dir, table_name))
    # The file source accepts only directories and globs; a glob also matches a single-file table.
    path_glob = get_table_path(data_dir, f"{{{table_name}}}")
    return nan_to_null(
        _build_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(path_glob)
    )


def read_landing_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the files in a landing folder as a stream of ``listing_files`` rows."""
    reader = (
        _build_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return as_file_rows(
        reader.load(storage.require_path(spark, folder)), LISTING_FILES_SCHEMA
    )


def _build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # Include late-arriving files: by default, Spark ignores files much older than the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def process_available_batches(
    stream: DataFrame,
    output: OutputFolder,
    save_batch: Callable[[int, DataFrame], None],
) -> None:
    """Pass each micro-batch's new or changed rows to ``save_batch`` until no input is left.

    An interrupted batch is replayed with the same batch ID, so ``save_batch`` should commit to
    versioned tables. Offsets and state are checkpointed alongside them, in ``output``. Empty
    batches are skipped, and each batch's scratch tables are deleted when it ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits its state exactly once, regardless of how often it is
        # read, even when every table already has this version and nothing reads it.
        # Read it back outside the query's own session, where adaptive query execution is disabled.
        with storage.scratch_scope():
            materialized_df = storage.materialize(batch_df, reader=stream.sparkSession)
            if not materialized_df.isEmpty():
                save_batch(batch_id, materialized_df)

    writer = stream.writeStream.outputMode("update").trigger(availableNow=True)
    with _use_state_store_defaults(stream.sparkSession):
        query = writer.foreachBatch(process_batch).start(
            checkpointLocation=f"{output.path}/_progress"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store settings so that a starting query inherits them."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def append_to_tables(
    stream: DataFrame,
    output: OutputFolder,
    **transforms: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Append each transform's output to the table of the same name and return the tables."""
    tables = {
        name: AppendTable(
            stream.sparkSession, f"{output.path}/{name}", transform(stream).schema
        )
        for name, transform in transforms.items()
    }

    def save_batch(version: int, batch_df: DataFrame) -> None:
        for name, transform in transforms.items():
            tables[name].commit(version, transform(batch_df))

    process_available_batches(stream, output, save_batch)
    return {name: table.read() for name, table in tables.items()}


def upsert_into_table(
    aggregate: DataFrame, output: OutputFolder, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into a table and return the table."""
    table = UpsertTable(aggregate.sparkSession, output.path, aggregate.schema, keys)
    process_available_batches(aggregate, output, table.commit)
    return table.read()
