"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module uses
bucketed selection instead: distinct values are counted in narrow buckets, cumulative counts locate
the buckets containing the target ranks, and only those are expanded. Each is split repeatedly until
it is small enough to sort. A task therefore processes a group's bucket counts, or a bounded number
of distinct values near its quantiles, but never the group's raw rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flatlens.functions.numbers import magnitude_bucket
from flatlens.operators.joins import null_safe_join
from flatlens.sources.storage import materialize, replace_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

DEFAULT_RESOLUTION = 1024
MAX_SORTED_VALUES = 200_000
_NUM_SUB_BUCKETS = 1024


def exact_quantiles(
    df: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    resolution: int = DEFAULT_RESOLUTION,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values.

    Returns ``by``, ``value_count``, ``value_mean`` and one column per key of ``quantiles`` for each
    group with a non-null value. Initial buckets have a relative width of ``1 / resolution``, and
    final buckets hold at most ``max_sorted`` distinct values. Both settings affect only
    performance, not the result.
    """
    weight = F.col("_weight")
    value_col = F.col("_value")
    bucket_min = F.col("_low")
    value_counts_df = (
        df.select(*by, F.col(value).cast("double").alias("_value"))
        .filter(value_col.isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_weight"))
        .withColumns(
            {
                "_bucket": magnitude_bucket(value_col, resolution),
                "_first_rank": F.lit(0),
            }
        )
    )
    group_window = Window.partitionBy(*by, "_first_rank")
    count = F.sum(weight).over(group_window)
    group_stats = {
        "value_count": count,
        "value_mean": F.sum("_sum").over(group_window) / count,
    }
    positions = {
        name: (F.col("value_count") - 1) * float(p) for name, p in quantiles.items()
    }
    is_target = reduce(or_, map(_covers_adjacent_rank, positions.values()))

    candidates_df = materialize(
        _expand_target_buckets(value_counts_df, by, group_stats, is_target)
    )
    while not candidates_df.filter(F.col("_distinct") > max_sorted).isEmpty():
        sub_bucket = F.floor(
            F.try_divide(value_col - bucket_min, F.col("_high") - bucket_min)
            * _NUM_SUB_BUCKETS
        )
        refined_df = _expand_target_buckets(
            candidates_df.withColumn("_bucket", sub_bucket),
            [*by, *group_stats],
            {},
            is_target,
        )
        candidates_df = replace_table(candidates_df, refined_df)

    offset_in_bucket = _count_preceding_rows(group_window.orderBy(value_col))
    return (
        candidates_df.withColumn("_first_rank", F.col("_first_rank") + offset_in_bucket)
        .groupBy(*by, "value_count")
        .agg(
            F.first("value_mean").alias("value_mean"),
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def _expand_target_buckets(
    values: DataFrame,
    by: Sequence[str],
    group_stats: Mapping[str, Column],
    is_target: Column,
) -> DataFrame:
    """Return the values in target buckets, replacing the parent's ``_first_rank`` with the bucket's."""
    weight = F.col("_weight")
    value_col = F.col("_value")
    parent_keys = [*by, "_first_rank"]
    join_key = F.struct(*parent_keys, "_bucket").alias("_key")
    buckets_df = values.groupBy(*parent_keys, "_bucket").agg(
        F.sum(weight).alias("_weight"),
        F.sum(weight * value_col).alias("_sum"),
        F.count("*").alias("_distinct"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    )
    first_rank = F.col("_first_rank") + _count_preceding_rows(
        Window.partitionBy(*parent_keys).orderBy("_bucket")
    )
    ranked_buckets_df = buckets_df.withColumns(
        {**group_stats, "_key": join_key, "_first_rank": first_rank}
    )
    target_buckets_df = ranked_buckets_df.filter(is_target).drop(
        "_weight", "_sum", "_bucket"
    )
    keyed_df = values.select(join_key, value_col, weight)
    return keyed_df.join(target_buckets_df, "_key").drop("_key")


def summarize(
    df: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    by: Sequence[str],
    *aggregates: Column,
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Compute ``aggregates`` and exact quantiles per group. All-null groups get null quantiles."""
    quantiles_df = exact_quantiles(df, value, quantiles, by, resolution).select(
        *by, *quantiles
    )
    return null_safe_join(df.groupBy(*by).agg(*aggregates), quantiles_df, by, "left")


def _count_preceding_rows(order: WindowSpec) -> Column:
    cumulative_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_weight").over(cumulative_window) - F.col("_weight")


def _covers_adjacent_rank(position: Column) -> Column:
    """Check whether a bucket's or value's ranks include the floor or ceiling of ``position``."""
    first_rank = F.col("_first_rank")
    return (first_rank <= F.ceil(position)) & (
        F.floor(position) < first_rank + F.col("_weight")
    )


def _interpolate(position: Column) -> Column:
    adjacent_value = F.when(_covers_adjacent_rank(position), F.col("_value"))
    lower = F.min(adjacent_value)
    upper = F.max(adjacent_value)
    return lower + (upper - lower) * (position % 1)
