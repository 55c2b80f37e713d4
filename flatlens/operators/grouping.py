"""Grouping helpers that use map-side partial aggregation to keep large groups cheap to shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the full row with the largest ``order_by`` values per key. Nulls sort lowest.

    ``aggregates`` are computed over all rows of the key and added as columns. Supports streaming.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest, *aggregates)
    agg_cols = grouped.columns[len(keys) + 1 :]
    original_cols = [
        name if name in keys else f"_latest.`{name}`" for name in df.columns
    ]
    return grouped.select(*original_cols, *agg_cols)


def aggregate_with_total(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate per ``key`` and add a grand total row, flagged ``is_total``, in a single scan.

    A placeholder row of nulls ensures that the total exists even for empty input. The aggregates
    must therefore ignore nulls: count a column, not ``*``.
    """
    exploded = df.withColumn("is_total", F.explode(F.lit([False, True])))
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias("is_total")
    )
    return (
        exploded.withColumn(key, F.when(~F.col("is_total"), F.col(key)))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("is_total", key)
        .agg(*aggregates)
    )


def with_share_pct(groups: DataFrame, count_col: str) -> DataFrame:
    """Add ``share_pct``, each group's percentage of the ``count_col`` total; null if that is 0."""
    total = groups.agg(F.sum(count_col)).scalar()
    return groups.withColumn("share_pct", F.try_divide(100.0 * F.col(count_col), total))
