"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Callable, Sequence
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Lookup tables grow with the dataset, so ``table`` is broadcast only if its size is within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, each key is salted into ``salts`` buckets
    by a hash of ``spread_by``, which is deterministic across task retries. Salting also forces a
    shuffle directly before the join on both sides, even if ``table`` was just grouped by ``keys``.
    Adaptive query execution (AQE) needs this to split any remaining skewed partitions. With
    ``salts=1``, nothing is replicated and AQE handles all skew, which suits a table as large as
    ``rows``. If AQE is disabled, salt counts are derived from key counts, as in ``hot_key_join``.
    """
    if salts > 1 and fits_broadcast(table):
        return _join(rows, F.broadcast(table), keys, how, eq)
    if not rows.isStreaming and not rows.sparkSession._jconf.adaptiveExecutionEnabled():
        return _size_aware_join(rows, table, keys, spread_by, how)
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(salts)))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return _join(salted, replicated, [*keys, "_salt"], how, eq).drop("_salt")


def hot_key_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Like ``lookup_join``, but detect and salt hot keys without relying on adaptive execution.

    A key is hot if its row count exceeds half the average shuffle partition. It gets one salt per
    bucket of that size, and only hot keys are replicated in ``table``. There are fewer hot keys
    than twice the partition count, which bounds the data collected and broadcast. Keys are counted
    eagerly, so ``rows`` should be materialised unless ``counted_in`` names a column of ``table``
    that holds the row count for each key.
    """
    if fits_broadcast(table):
        return _join(rows, F.broadcast(table), keys, how, eq)
    return _size_aware_join(rows, table, keys, spread_by, how, counted_in)


def _size_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str,
    counted_in: str | None = None,
) -> DataFrame:
    spark = rows.sparkSession
    bucket_size = (
        rows.count() // (2 * int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1
    )
    counts = (
        table.select(*keys, counted_in) if counted_in else rows.groupBy(*keys).count()
    )
    counts = counts.toDF(*keys, "count").filter(F.col("count") > bucket_size)
    key_salts = counts.select(
        *keys, F.ceil(F.col("count") / bucket_size).alias("_salts")
    ).toArrow()
    if not key_salts.num_rows:
        return _join(rows, table, keys, how, eq)
    hot_keys = F.broadcast(spark.createDataFrame(key_salts))
    salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted = add_salt(rows, F.pmod(F.xxhash64(spread_by), salts))
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), salts - 1)))
    return _join(salted, replicated, [*keys, "_salt"], how, eq).drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the planner's size estimate for ``table`` is within the broadcast threshold."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in which null keys match each other, as they do in a ``groupBy``."""
    return _join(left, right, keys, how, F.equal_null)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    comparator: Callable,
) -> DataFrame:
    """Join on ``keys``, returning ``left`` columns in order, then non-key ``right`` columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [comparator(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
