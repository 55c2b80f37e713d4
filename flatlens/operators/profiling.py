"""Data profiling for raw tables: missing values, cardinality, and head and tail samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens.functions.places import normalize_district
from flatlens.operators.grouping import aggregate_with_total
from flatlens.operators.ranking import get_top_n
from flatlens.schemas import nan_to_null

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and missing-value stats, in a single scan."""
    column_stats = [
        F.struct(F.lit(name), F.lit(column_no), F.lit(data_type), F.count(name))
        for column_no, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    metadata_cols = ["column_name", "column_no", "data_type"]
    counts_df = (
        nan_to_null(df)
        .agg(F.count("*").alias("row_count"), F.array(*column_stats).alias("columns"))
        .select(
            "row_count", F.inline("columns").alias(*metadata_cols, "non_null_count")
        )
    )
    missing_count = F.col("row_count") - F.col("non_null_count")
    # Use decimal arithmetic so that exact halves round up.
    missing_pct = F.try_divide(
        missing_count.cast("decimal(18, 0)") * 100, F.col("row_count")
    )
    return counts_df.select(
        *metadata_cols,
        "row_count",
        "non_null_count",
        F.round(missing_pct, 2).cast("double").alias("missing_pct"),
        F.row_number()
        .over(Window.orderBy(missing_count.desc(), "column_no"))
        .alias("missing_rank"),
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its exact non-null count and approximate distinct count."""

    def build_column_stats(name: str):
        # Hash the values first, because the HLL sketch ignores empty strings.
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        estimate = F.hll_sketch_estimate(
            F.hll_sketch_agg(value_hash, _HLL_PRECISION_BITS)
        )
        return F.struct(F.lit(name), F.count(name), F.least(estimate, F.count(name)))

    stats_df = df.agg(F.array(*map(build_column_stats, columns)).alias("columns"))
    return stats_df.select(
        F.inline("columns").alias("column_name", "non_null_count", "distinct_estimate")
    )


def profile_district_spellings(listings_df: DataFrame) -> DataFrame:
    """Return row counts and min/max direction and area per raw district spelling and overall."""
    min_max_specs = [
        (f"{agg_fn.__name__}_{column}", agg_fn, column)
        for column in ("direction", "area_m2")
        for agg_fn in (F.min, F.max)
    ]
    spellings_df = listings_df.groupBy("district").agg(
        F.count("*").alias("row_count"),
        *(agg_fn(c).alias(name) for name, agg_fn, c in min_max_specs),
    )
    stats_df = aggregate_with_total(
        spellings_df.withColumn("spelling", F.col("district")),
        "district",
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.count("spelling").alias("spelling_count"),
        *(agg_fn(name).alias(name) for name, agg_fn, _ in min_max_specs),
    )
    district_clean = normalize_district("district").alias("district_clean")
    return stats_df.select(*stats_df.columns[:2], district_clean, *stats_df.columns[2:])


def get_head_and_tail(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` rows, numbered in ascending order within each ``side``."""
    last_rows_df = df.orderBy(*map(F.desc, order)).limit(n)
    head_df, tail_df = (
        get_top_n(source_df, order, n, "row_no").select(
            F.lit(side).alias("side"), "row_no", *df.columns
        )
        for side, source_df in (("head", df), ("tail", last_rows_df))
    )
    return head_df.union(tail_df)
