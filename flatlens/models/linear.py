"""Least squares regression on sparse features, using preconditioned conjugate gradients.

The normal equations are aggregated in a single pass, and the solver iterates on them alone: in
memory on one executor if they are small enough, otherwise through distributed joins. Both solvers
use the same updates and stopping criterion, and only a few scalars are collected to the driver.

The one-hot indicators of a column always sum to one, so the solution is not unique. Initialized at
zero, the solver converges to the solution in which each column's effects have zero mean, so an
unseen category is treated as an average one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flatlens.models.features import FeaturePreparation, feature_entry
from flatlens.models.weights import INTERCEPT_INDEX, WeightTable
from flatlens.operators.joins import DEFAULT_SALTS
from flatlens.parallel import ship_package
from flatlens.sources.storage import materialize, materialized, replace_table

# Maximum entries fetched by one task, at 16 bytes each. Only half the symmetric matrix is stored.
MAX_FETCHED_PRODUCTS = 16_000_000

# Convergence threshold for the preconditioned squared residual, relative to the label's sum of squares.
TOLERANCE = 1e-16
MAX_STEPS = 5000

# The centred label is aggregated as a pseudo-feature with this index.
_LABEL_INDEX = -2

_WEIGHTS_SCHEMA = "feature_index int, weight double"
_PRODUCTS_PER_TASK = 2_000_000
_CHUNK_SIZE = 1 << 16


def fit_least_squares(
    train_df: DataFrame, preparation: FeaturePreparation, labels: Row
) -> WeightTable:
    """Fit a linear model of ``label``, given its ``rows``, ``mean`` and ``spread`` statistics.

    Raises ``RuntimeError`` if the solver does not converge.
    """
    index = F.col("feature_index")
    other_index = F.col("other")
    extra_entries = F.array(
        feature_entry(INTERCEPT_INDEX, F.lit(1.0)),
        feature_entry(_LABEL_INDEX, F.col("label") - labels.mean),
    )
    products = (
        train_df.select(F.concat(preparation.entries(), extra_entries).alias("entries"))
        .select("entries", F.inline("entries"))
        .select(index, "value", F.inline("entries").alias("other", "other_value"))
        .filter((index >= other_index) & (index != _LABEL_INDEX))
        .groupBy(index, other_index)
        .agg(F.expr("sum(value * other_value) AS product"))
    )
    residual_threshold = TOLERANCE * labels.rows * labels.spread**2
    with materialized(products) as materialized_df:
        solve = (
            _solve_in_memory
            if materialized_df.count() <= MAX_FETCHED_PRODUCTS
            else _solve_distributed
        )
        weights_df = solve(materialized_df, residual_threshold)
    weight = F.col("weight") + F.when(index == INTERCEPT_INDEX, labels.mean).otherwise(
        0.0
    )
    return WeightTable(
        weights_df.select(index, F.array(weight).alias("weights")), preparation
    )


def _solve_in_memory(products: DataFrame, enough: float) -> DataFrame:
    ship_package(products.sparkSession)
    solve = partial(_iterate_in_memory, enough=enough, steps=MAX_STEPS)
    weights_df = materialize(products.coalesce(1).mapInArrow(solve, _WEIGHTS_SCHEMA))
    if weights_df.isEmpty():
        raise _convergence_error()
    return weights_df


def _iterate_in_memory(
    batches: Iterator[pa.RecordBatch], enough: float, steps: int
) -> Iterator[pa.RecordBatch]:
    """Yield the weights if the solver converges to the threshold ``enough``, otherwise nothing."""
    products = pa.Table.from_batches(batches)
    row, column = (
        products[name].to_numpy() - INTERCEPT_INDEX
        for name in ("feature_index", "other")
    )
    values = products["product"].to_numpy()
    del products
    residual = np.bincount(row, values * (column < 0))
    diagonal = np.bincount(row, values * (column == row))
    diagonal[diagonal == 0] = np.inf
    coords = np.column_stack([row, column])[column >= 0]
    values = values[column >= 0]
    del row, column

    weights = np.zeros(len(residual))
    direction = residual / diagonal
    residual_sq = residual @ direction
    for _ in range(steps):
        if residual_sq <= enough:
            indices = np.arange(len(weights), dtype=np.int32) + INTERCEPT_INDEX
            yield pa.record_batch({"feature_index": indices, "weight": weights})
            return
        matvec = _symmetric_matvec(coords, values, direction)
        step_size = residual_sq / (direction @ matvec)
        weights = weights + step_size * direction
        residual = residual - step_size * matvec
        prev_residual_sq = residual_sq
        residual_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + (residual_sq / prev_residual_sq) * direction


def _symmetric_matvec(
    coords: np.ndarray, products: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Multiply a symmetric matrix, stored as one triangle in COO format, by a vector."""
    result = np.zeros(len(vector))
    for start in range(0, len(coords), _CHUNK_SIZE):
        pairs = coords[start : start + _CHUNK_SIZE].astype(np.int64)
        terms = vector.take(pairs[:, ::-1]).ravel() * products[
            start : start + _CHUNK_SIZE
        ].repeat(2)
        terms[1::2] *= pairs[:, 0] != pairs[:, 1]
        np.add.at(result, pairs.ravel(), terms)
    return result


def _solve_distributed(half: DataFrame, enough: float) -> DataFrame:
    """Solve the normal equations with distributed joins.

    The matrix is partitioned once, so each iteration shuffles only vectors and broadcasts nothing.
    """
    mirrored_index = F.explode(
        F.array_distinct(F.array("feature_index", "other"))
    ).alias("end")
    products = (
        half.select("*", mirrored_index)
        .selectExpr(
            "end AS feature_index", "feature_index + other - end AS other", "product"
        )
        .filter(F.col("feature_index") != _LABEL_INDEX)
    )
    salt = F.pmod(F.hash("feature_index"), F.lit(DEFAULT_SALTS))
    num_partitions = max(
        half.sparkSession.sparkContext.defaultParallelism,
        half.count() // _PRODUCTS_PER_TASK,
    )
    salted_df = products.filter(F.col("other") != _LABEL_INDEX).withColumn("salt", salt)
    gram_df = salted_df.repartition(num_partitions, "other", "salt").persist()
    try:
        gram_df.count()
        return _iterate_distributed(products, gram_df, enough)
    finally:
        gram_df.unpersist()


def _iterate_distributed(
    products: DataFrame, gram_df: DataFrame, enough: float
) -> DataFrame:
    def compute_sum(expr: str) -> float:
        return state_df.selectExpr(f"sum({expr})").first()[0]

    direction = F.col("direction")
    salts = F.explode(F.lit([*range(DEFAULT_SALTS)])).alias("salt")
    state_df = materialized_df = materialize(
        products.groupBy("feature_index")
        .agg(
            F.expr("sum(product) FILTER (WHERE other = feature_index) AS diagonal"),
            F.expr(f"sum(product) FILTER (WHERE other = {_LABEL_INDEX}) AS residual"),
        )
        .filter("diagonal > 0")
        .selectExpr("*", "0D AS weight", "residual / diagonal AS direction")
    )
    residual_sq = compute_sum("residual * direction")
    for _ in range(MAX_STEPS):
        if residual_sq <= enough:
            return state_df
        directions_df = state_df.select(
            F.col("feature_index").alias("other"), direction, salts
        )
        matvec_df = (
            gram_df.join(directions_df.hint("shuffle_hash"), ["other", "salt"])
            .groupBy("feature_index")
            .agg(F.expr("sum(product * direction) AS image"))
            .hint("shuffle_hash")
        )
        state_df = materialized_df = replace_table(
            materialized_df, state_df.drop("image").join(matvec_df, "feature_index")
        )
        step_size = residual_sq / compute_sum("direction * image")
        state_df = state_df.withColumn(
            "weight", F.col("weight") + step_size * direction
        )
        state_df = state_df.withColumn(
            "residual", F.col("residual") - step_size * F.col("image")
        )
        prev_residual_sq = residual_sq
        residual_sq = compute_sum("residual * residual / diagonal")
        next_direction = (
            F.expr("residual / diagonal") + (residual_sq / prev_residual_sq) * direction
        )
        state_df = state_df.withColumn("direction", next_direction)
    raise _convergence_error()


def _convergence_error() -> RuntimeError:
    return RuntimeError(f"Least squares did not converge in {MAX_STEPS} steps")
