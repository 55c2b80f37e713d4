"""Versioned Parquet tables for merge and streaming jobs.

Each commit is a subfolder that becomes visible once Spark writes its ``_SUCCESS`` marker. An
interrupted write therefore leaves the table unchanged, and a commit replayed after a restart is
skipped. Concurrent writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatlens.operators.membership import bloom_semi_join
from flatlens.schemas import BOOLEAN, LONG, build_schema, add_missing_columns
from flatlens.sources import storage
from flatlens.sources.tables import create_local_dataframe

_METADATA_SCHEMA = build_schema(_version=LONG, _is_removal=BOOLEAN)


class _CommitStore:
    """One Parquet folder per version, sorted by ``order`` and with Bloom filters on ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._order = order
        self._options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            **{f"parquet.bloom.filter.enabled#{key}": True for key in keys},
        }
        self._created: list[storage.ManagedFolder] = []

    def complete(self, max_version: int | None = None) -> list[int]:
        markers = storage.glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        versions = sorted(int(marker.split("/")[-2]) for marker in markers)
        return [
            version
            for version in versions
            if max_version is None or version <= max_version
        ]

    def write(self, version: int, df: DataFrame) -> None:
        folder = self._folder(version)
        if storage.exists(self.spark, f"{folder}/_SUCCESS"):
            return
        if not storage.exists(self.spark, folder):
            self._created.append(storage.ManagedFolder(self.spark, folder))
        sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
        writer = sorted_df.select(*self.schema.names).write.options(**self._options)
        writer.parquet(folder, mode="overwrite")

    def expire(self, keep: int) -> None:
        """Delete all but the latest ``keep`` folders created by this instance."""
        while len(self._created) > keep:
            self._created.pop(0).remove()

    def read(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, versions))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"


class AppendTable:
    """An append-only versioned table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._commits = _CommitStore(spark, path, schema)

    def commit(self, version: int, df: DataFrame) -> None:
        """Append ``df``, unless this version is already committed."""
        self._commits.write(version, df)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._commits.complete()

    def rows_of(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``."""
        return self._commits.read([version])

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._commits.read(self.versions())


class UpsertTable:
    """A versioned table in which each commit upserts rows by key. Keys must be non-null.

    A commit writes only its changes, so its cost does not grow with the table. Every
    ``compact_after`` commits a full snapshot is also written, which bounds merge-on-read cost.
    Each run retains its last two snapshots; expiring snapshots from earlier runs is left to
    the storage retention policy. Files are sorted by ``order`` (the keys by default) and have
    Bloom filters on the keys, which enables data skipping on both.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 16,
        order: Sequence[str] = (),
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        changelog_schema = StructType([*schema, *_METADATA_SCHEMA])
        layout = (keys, order or keys)
        self._changes = _CommitStore(
            spark, f"{path}/changes", changelog_schema, *layout
        )
        self._snapshots = _CommitStore(spark, f"{path}/snapshots", schema, *layout)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._changes.complete()

    def commit(
        self, version: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, also deleting existing rows whose keys are in ``replacing``."""
        changes = df.select(*self.schema.names, F.lit(False).alias("_is_removal"))
        if replacing is not None and self._changes.complete(version - 1):
            tombstones = replacing.select(*self.keys, F.lit(True).alias("_is_removal"))
            changes = changes.unionByName(add_missing_columns(tombstones, self.schema))
        self._changes.write(
            version, changes.withColumn("_version", F.lit(version).cast(LONG))
        )
        if len(self._layers(version)[1]) >= self.compact_after:
            self._snapshots.write(version, self.read(version))
            self._snapshots.expire(keep=2)

    def rows_of(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        return self._live(self._changes.read([version]))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or as of version ``as_of``."""
        snapshot_versions, delta_versions = self._layers(as_of)
        if snapshot_versions:
            base_df = self._snapshots.read(snapshot_versions)
        else:
            base_df = self._live(self._changes.read(delta_versions[:1]))
            delta_versions = delta_versions[1:]
        if not delta_versions:
            return base_df
        unchanged_df = base_df.join(
            self._changes.read(delta_versions), self.keys, "left_anti"
        )
        return self.newest_of(delta_versions).unionByName(unchanged_df)

    def newest_of(self, versions: Sequence[int]) -> DataFrame:
        """Return the latest rows for each key across ``versions``, excluding tombstones."""
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        ranked_df = self._changes.read(versions).withColumn("_age", version_rank)
        return self._live(ranked_df.filter(F.col("_age") == 1).drop("_age"))

    def lookup(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return rows whose key is in the materialized ``keys_df``. Requires a single key column."""
        return bloom_semi_join(self.read(as_of), keys_df.select(*self.keys))

    def _layers(self, as_of: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the versions committed after it."""
        snapshot_versions = self._snapshots.complete(as_of)[-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            version
            for version in self._changes.complete(as_of)
            if version > base_version
        ]

    @staticmethod
    def _live(changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col("_is_removal")).drop(*_METADATA_SCHEMA.names)
