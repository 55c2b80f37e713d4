"""Cluster a score into three tiers using one-dimensional K-Means with branch and bound.

In one dimension clusters are intervals, so two cut points define a clustering. Spark aggregates
the rows by bucket. Cutting at bucket edges gives a feasible clustering, and excluding the two
buckets being cut gives a lower bound for all cuts inside them. Buckets whose bound allows a better
clustering are subdivided and re-aggregated until no such buckets remain.
"""

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Guaranteed maximum relative gap between the resulting sum of squares and the optimum.
TOLERANCE = 0.01

_BUCKETS_SPLIT_PER_PASS = 16
_NUM_SUB_BUCKETS = 16


def with_tiers(df: DataFrame, score_col: str) -> DataFrame:
    """Add ``tier`` (zero-based, by ascending score) and ``tier_mean`` to materialised, scored rows."""
    edges = np.array([-np.inf, 0.0, np.inf])
    while True:
        buckets = _summarize_buckets(df, score_col, edges)
        cuts, candidates = _find_tier_boundaries(buckets)
        if not len(candidates):
            break
        to_split = buckets.iloc[candidates[:_BUCKETS_SPLIT_PER_PASS]]
        edges = np.union1d(
            edges, np.linspace(to_split.low, to_split.high, _NUM_SUB_BUCKETS + 1)
        )

    tiers = buckets.groupby(np.searchsorted(cuts, buckets.index, "right"))
    means = (tiers.total.sum() / tiers.weight.sum()).tolist()
    tier = sum(
        ((F.col(score_col) >= low).cast("int") for low in buckets.low[cuts].tolist()),
        F.lit(0),
    )
    tier_mean = F.get(F.lit(means).cast("array<double>"), tier)
    return df.withColumns({"tier": tier, "tier_mean": tier_mean})


def _summarize_buckets(
    df: DataFrame, score_col: str, edges: np.ndarray
) -> pd.DataFrame:
    """Return range, count, sum and centred sum of squares per non-empty bucket, lowest first."""
    bucketizer = Bucketizer(splits=edges.tolist(), inputCol="value", outputCol="bucket")
    bucketed_df = bucketizer.transform(
        df.select((F.col(score_col) + 0.0).alias("value"))
    )
    summary_df = bucketed_df.groupBy("bucket").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("weight"),
        F.sum("value").alias("total"),
        (F.var_pop("value") * F.count("*")).alias("squares"),
    )
    return summary_df.toArrow().sort_by("bucket").to_pandas()


def _find_tier_boundaries(buckets: pd.DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the best start buckets for the upper tiers and those to split, lowest bound first."""
    num_buckets = len(buckets)
    is_splittable = (buckets.high > buckets.low).to_numpy()
    if num_buckets < 3:
        return list(range(1, num_buckets)), np.flatnonzero(is_splittable)
    costs = _interval_costs(buckets)
    first_cut, second_cut = np.triu_indices(num_buckets)
    edge_costs = (
        costs[0, first_cut]
        + costs[first_cut, second_cut]
        + costs[second_cut, num_buckets]
    )
    edge_costs[(first_cut == 0) | (first_cut == second_cut)] = np.inf
    best = edge_costs.argmin()

    next_start = np.arange(num_buckets) + is_splittable
    pair_bounds = (
        costs[0, first_cut]
        + costs[next_start[first_cut], second_cut]
        + costs[next_start[second_cut], num_buckets]
    )
    lower_bounds = np.full(num_buckets, np.inf)
    np.minimum.at(lower_bounds, first_cut, pair_bounds)
    np.minimum.at(lower_bounds, second_cut, pair_bounds)
    candidates = np.flatnonzero(
        is_splittable & (lower_bounds * (1 + TOLERANCE) < edge_costs[best])
    )
    return [first_cut[best], second_cut[best]], candidates[
        lower_bounds[candidates].argsort()
    ]


def _interval_costs(buckets: pd.DataFrame) -> np.ndarray:
    """Return the within-cluster sum of squares for every bucket range ``[start, end)``."""
    weights = buckets.weight.to_numpy()
    squares = buckets.squares.to_numpy()
    means = buckets.total.to_numpy() / weights
    costs = np.zeros((len(buckets) + 1, len(buckets) + 1))
    for start in range(len(buckets)):
        counts = weights[start:]
        offsets = means[start:] - means[start]
        shifted_squares = np.cumsum(squares[start:] + counts * offsets**2)
        costs[start, start + 1 :] = shifted_squares - np.cumsum(
            counts * offsets
        ) ** 2 / np.cumsum(counts)
    return costs
