"""Tests that subtrees trained in the executor JVM match those trained with NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from flatlens.models import forest
from flatlens.models.forest import Binning, GrownForest, ForestParams
from flatlens.models.regression_trees import NODE_DTYPE
from flatlens.parallel import run_concurrently
from flatlens.sources.storage import checkpoint
from tests.support import collect_sorted_tuples


def flatten_tree_depth_first(serialized_tree: bytes) -> list[tuple]:
    """Return a tree's splits and values in depth-first order, regardless of node storage order."""
    nodes = np.frombuffer(serialized_tree, NODE_DTYPE).tolist()
    stack = [0]
    flattened = []
    while stack:
        feature, threshold, left_offset, mean = nodes[index := stack.pop()]
        flattened.append((feature, threshold, mean) if left_offset else (mean,))
        stack += [index + left_offset, index + left_offset + 1] if left_offset else []
    assert len(flattened) == len(nodes)
    return flattened


@pytest.mark.parametrize("min_leaf_rows", [0, 1, 2, 7])
def test_compiled_subtrees_match_numpy_splits_including_ties(spark, min_leaf_rows):
    rng = np.random.default_rng(3)
    bins_per_feature = [256, 2, 1, 5, 40, 40]
    binning = Binning(dict.fromkeys("abcdef", []), 0.0, 1.0)
    samples = []
    for num_rows in (1, 2, 3, 4, 5, 60, 3000):
        for num_labels, remaining_depth in [
            (1, 99),
            (3, 99),
            (1 << 26, 99),
            (1 << 26, 3),
            (1 << 26, 0),
        ]:
            records = np.zeros(num_rows, binning.record)
            records["bins"] = rng.integers(
                0, bins_per_feature, (num_rows, len(bins_per_feature))
            )
            records["bins"][:, -1] = 39 - records["bins"][:, -2]
            records["weight"] = rng.choice([1, 1, 1, 2, 3, 200], num_rows)
            records["label"] = rng.integers(0, num_labels, num_rows)
            samples.append((len(samples), remaining_depth, records.tobytes()))
    samples_df = spark.createDataFrame(
        samples, "node int, room int, records binary"
    ).coalesce(2)

    def train_subtrees(estimated_work):
        subtrees_df = forest._train_subtrees(
            samples_df,
            estimated_work,
            binning,
            ForestParams(1, None, min_leaf_rows, seed=42),
        )
        return {
            row.node: flatten_tree_depth_first(row.nodes)
            for row in subtrees_df.collect()
        }

    assert train_subtrees(forest._MIN_COMPILED_WORK) == train_subtrees(0)


def test_large_forest_trains_in_jvm_in_any_session(spark, monkeypatch):
    x, y, noise = np.random.default_rng(4).normal(size=(3, 10_000))
    label = np.tanh(x) + np.tanh(y) + noise / 10
    table = pa.table({"id": range(10_000), "x": x, "y": y, "label": label})

    def fit_and_predict(session):
        df = checkpoint(session.createDataFrame(table).repartition(2))
        binning = Binning.fit(df, ["x", "y"], label.min().item(), label.max().item())
        params = ForestParams(6, None, min_leaf_rows=2, seed=42, subtree_rows=5000)
        return collect_sorted_tuples(
            GrownForest.fit(df, 10_000, binning, params).transform(df)
        )

    with monkeypatch.context() as patch:
        patch.setattr(forest, "map_slices", lambda *_: pytest.fail("grown in Python"))
        new_session = spark.newSession()
        actual = run_concurrently(
            new_session, [lambda: fit_and_predict(new_session)] * 2
        )
    monkeypatch.setattr(forest, "_MIN_COMPILED_WORK", float("inf"))
    assert actual == [fit_and_predict(spark)] * 2
