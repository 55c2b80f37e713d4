"""Descriptive statistics for numeric columns. Nulls are ignored throughout.

Constant columns are always detected by comparing the minimum and maximum, because a variance merged
across partitions can be slightly above zero even when all values are equal.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.operators.joins import lookup_join
from flatlens.operators.quantiles import QUARTILES, exact_quantiles, summarize
from flatlens.schemas import DOUBLE, INT, TEXT, build_schema
from flatlens.sources.storage import materialize
from flatlens.sources.tables import create_local_dataframe

WHISKER_IQR_MULTIPLIER = 1.5

# Values outside an IQR fence only because of rounding error are treated as inside it.
_FENCE_TOLERANCE = 1e-9

# Log-scaled values are tightly clustered, so their quantiles use narrower buckets than the default.
_FINE_BUCKETS = 8192


def has_variation(column: Column | str) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct values."""
    return F.min(column) < F.max(column)


def iqr_fences() -> tuple[Column, Column]:
    """Return the lower and upper IQR fences, computed from the ``q1`` and ``q3`` columns."""
    margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def compute_boxplot_stats(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Compute count, quartiles and whiskers (the extreme values within the IQR fences) per group."""
    non_null_df = df.select("id", group_col, value_col).dropna(
        subset=[group_col, value_col]
    )
    quartiles_df = exact_quantiles(non_null_df, value_col, QUARTILES, [group_col])
    box_stats_df = quartiles_df.select(
        group_col, F.col("value_count").alias("listing_count"), *QUARTILES
    )
    lower, upper = iqr_fences()
    is_inlier = F.col(value_col).between(
        lower - _FENCE_TOLERANCE, upper + _FENCE_TOLERANCE
    )
    inlier_value = F.when(is_inlier, F.col(value_col))
    return (
        lookup_join(non_null_df, materialize(box_stats_df), [group_col], spread_by="id")
        .groupBy(*box_stats_df.columns)
        .agg(
            F.least("q1", F.min(inlier_value)).alias("whisker_low"),
            F.greatest("q3", F.max(inlier_value)).alias("whisker_high"),
        )
        .select(group_col, "listing_count", "whisker_low", *QUARTILES, "whisker_high")
    )


def _unpivot_scales(df: DataFrame, scales: Mapping[str, Column]) -> DataFrame:
    scaled_df = df.select(*(expr.alias(name) for name, expr in scales.items()))
    return scaled_df.unpivot([], list(scales), "scale", "x")


def describe(df: DataFrame, scales: Mapping[str, Column]) -> DataFrame:
    """Compute count, mean, stddev, min/max, quartiles and bias-corrected skewness per expression."""
    count = F.count("x")
    bias_correction = F.sqrt(count * (count - 1.0)) / (count - 2)
    skewness = F.when(has_variation("x"), F.skewness("x") * bias_correction).otherwise(
        0.0
    )
    stats_df = summarize(
        _unpivot_scales(df, scales),
        "x",
        QUARTILES,
        ["scale"],
        count.alias("listing_count"),
        F.avg("x").alias("mean"),
        F.when(has_variation("x"), F.stddev_samp("x"))
        .when(count > 1, 0.0)
        .alias("std_dev"),
        F.min("x").alias("minimum"),
        F.max("x").alias("maximum"),
        F.when(count > 2, skewness).alias("skewness"),
        resolution=_FINE_BUCKETS,
    )
    scale_names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in scales], build_schema(scale=TEXT)
    )
    stat_cols = ["mean", "std_dev", "minimum", *QUARTILES, "maximum", "skewness"]
    all_scales_df = scale_names_df.join(stats_df, "scale", "left").fillna(
        {"listing_count": 0}
    )
    return all_scales_df.select("scale", "listing_count", *stat_cols)


def compute_histograms(
    df: DataFrame, scales: Mapping[str, Column], num_bins: int
) -> DataFrame:
    """Compute an equal-width histogram for each named expression.

    Empty bins are included, and the last bin includes its upper edge.
    """
    value_ranges = df.agg(
        *(F.array(F.min(x), F.max(x)) for x in scales.values())
    ).first()
    bin_rows = []
    bin_exprs = {name: F.lit(None).cast(INT) for name in scales}
    for (name, x), (low, high) in zip(scales.items(), value_ranges):
        if low is None:
            continue
        if low == high:
            low, high = low - 0.5, high + 0.5
        width = (high - low) / num_bins
        edges = [*(low + bin_no * width for bin_no in range(num_bins)), high]
        bin_rows += [
            (name, bin_no, *edges[bin_no : bin_no + 2]) for bin_no in range(num_bins)
        ]
        # Division can be off by one at a bin edge, so compare against the nearest edge directly.
        nearest_edge_index = F.floor((x - low) / width + 0.5)
        bin_no = nearest_edge_index - (x < low + nearest_edge_index * width).cast("int")
        bin_exprs[name] = (
            F.when(bin_no >= num_bins, num_bins - 1).otherwise(bin_no).cast(INT)
        )

    bin_counts = _unpivot_scales(df, bin_exprs).groupBy(
        "scale", F.col("x").alias("bin_no")
    )
    bin_counts = bin_counts.agg(F.count("*").alias("listing_count"))
    schema = build_schema(scale=TEXT, bin_no=INT, bin_low=DOUBLE, bin_high=DOUBLE)
    all_bins_df = create_local_dataframe(df.sparkSession, bin_rows, schema)
    return all_bins_df.join(bin_counts, ["scale", "bin_no"], "left").fillna(
        {"listing_count": 0}
    )


def pearson_corr(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate, which is null if either column is constant.

    The two columns must be null in the same rows.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    return F.when(has_variation(x) & has_variation(y), clamped)


def linear_fit_aggregates(x: str, y: str) -> list[Column]:
    """Return ``slope``, ``intercept`` and ``r2`` aggregates for the least-squares fit of y on x."""
    slope = F.when(has_variation(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    intercept = F.avg(y) - slope * F.avg(x)
    return [
        slope.alias("slope"),
        intercept.alias("intercept"),
        (pearson_corr(x, y) ** 2).alias("r2"),
    ]


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, dropping nulls pairwise.

    Each row is exploded into value pairs, which are partially aggregated before the shuffle. A
    separate aggregate per pair would make the plan too wide for Spark's code generation.
    """
    num_columns = len(columns)
    pair_id = F.col("pair")
    upper_triangle_ids = [
        a * num_columns + b
        for a, b in combinations_with_replacement(range(num_columns), 2)
    ]
    values_df = df.select(
        F.array(*(F.col(name).cast("double") for name in columns)).alias("all")
    )
    pair_stats_df = (
        values_df.select("all", F.explode(F.lit(upper_triangle_ids)).alias("pair"))
        .select(
            pair_id,
            F.get("all", (pair_id / num_columns).cast("int")).alias("x"),
            F.get("all", pair_id % num_columns).alias("y"),
        )
        .dropna()
        .groupBy(pair_id)
        .agg(
            F.count("*").alias("pair_count"),
            pearson_corr("x", "y").alias("correlation"),
        )
    )
    matrix_cells = [
        (columns[a], columns[b], min(a, b) * num_columns + max(a, b))
        for a, b in product(range(num_columns), repeat=2)
    ]
    matrix_df = create_local_dataframe(
        df.sparkSession,
        matrix_cells,
        build_schema(column_a=TEXT, column_b=TEXT, pair=INT),
    )
    # Round away floating-point error so that a column's correlation with itself is exactly 1.
    self_correlation = F.when(
        F.col("column_a") == F.col("column_b"), F.round("correlation")
    )
    return matrix_df.join(pair_stats_df, "pair", "left").select(
        "column_a",
        "column_b",
        F.zeroifnull("pair_count").alias("pair_count"),
        self_correlation.otherwise(F.col("correlation")).alias("correlation"),
    )
