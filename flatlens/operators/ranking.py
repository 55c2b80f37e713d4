"""Ranking and top-N operators. ``order`` must be a total ordering so that ranks are deterministic."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlens.sources.storage import checkpoint, materialize

SortOrder = Sequence[Column | str]


def with_global_rank(
    df: DataFrame, order: SortOrder, rank_col: str, rank_type: str = "int"
) -> DataFrame:
    """Add a global 1-based row number without shuffling all rows to a single partition.

    Rows are sorted into range partitions and numbered within each. Only each partition's first ID
    and row count are collected to the driver, to compute the offsets that make the numbers global.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets, next_rank = {}, 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_rank - first_row_id
        next_rank += row_count
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    rank = F.col("_serial") + F.get(offset_array, "_range")
    return sorted_df.withColumn(rank_col, rank.cast(rank_type)).drop(*position_cols)


def with_cumulative_offset(
    df: DataFrame, order: SortOrder, size_col: str, offset_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size_col``, using partition offsets like ``with_global_rank``."""
    partitioned_df = df.repartitionByRange(*order)
    materialized_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    partition_totals = dict(
        materialized_df.groupBy("_range").agg(F.sum(size_col)).collect()
    )
    sizes = (
        partition_totals.get(partition_id, 0)
        for partition_id in range(max(partition_totals, default=0))
    )
    partition_offset = F.get(F.lit(list(accumulate(sizes, initial=0))), "_range")
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        partition_offset + F.sum(size_col).over(cumulative_window) - F.col(size_col)
    )
    return materialized_df.withColumn(offset_col, offset).drop("_range")


def get_top_n(df: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so no task receives an entire skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
