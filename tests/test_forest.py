from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from flatlens.models import forest, regression_trees
from flatlens.models.forest import Binning, GrownForest, ForestParams
from flatlens.models.regression_trees import NODE_DTYPE, find_leaves, grow_trees
from flatlens.operators.batches import uniform_draws
from flatlens.sources.storage import checkpoint
from tests.support import collect_sorted_tuples


def fit_reference_tree(bins, weights, labels, max_depth):
    """Fit a regression tree by exhaustive split search and return each row's prediction."""

    def compute_weighted_sse(mask):
        mean = np.average(labels[mask], weights=weights[mask])
        return (weights[mask] * (labels[mask] - mean) ** 2).sum()

    predictions = np.full(len(labels), np.rint(np.average(labels, weights=weights)))
    candidate_splits = [
        feature_bins <= threshold
        for feature_bins in bins
        for threshold in np.unique(feature_bins)
    ]
    candidate_splits = [
        left for left in candidate_splits if min(left.sum(), (~left).sum()) >= 2
    ]
    if candidate_splits and max_depth:
        best_split = min(
            candidate_splits,
            key=lambda left: compute_weighted_sse(left) + compute_weighted_sse(~left),
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = fit_reference_tree(
                bins[:, mask], weights[mask], labels[mask], max_depth - 1
            )
    return predictions


def test_batch_trained_trees_match_reference():
    rng = np.random.default_rng(0)
    max_depths = np.array([99, 3, 0])
    bins = rng.integers(0, [[256], [4], [1], [30]], (4, 300)).astype(np.uint8)
    tree_ids, weights, labels = rng.integers(
        [[0], [1], [0]], [[3], [4], [1 << 26]], (3, 300)
    )
    statistics = np.stack([np.ones_like(weights), weights, weights * labels])
    for tree_id, nodes in enumerate(
        grow_trees(tree_ids, bins, statistics, max_depths, min_rows=2)
    ):
        mask = tree_ids == tree_id
        expected = fit_reference_tree(
            bins[:, mask], weights[mask], labels[mask], max_depths[tree_id]
        )
        assert (nodes["value"][find_leaves(nodes, 0, bins[:, mask])] == expected).all()


@pytest.mark.parametrize("max_depth", [None, 2])
def test_predictions_are_independent_of_subtree_row_threshold(spark, max_depth):
    x, y, noise = np.random.default_rng(1).normal(size=(3, 900))
    # A third of the rows have identical features, so no split can fit them within subtree_rows.
    x[:300], y[:300] = 5.0, 5.0
    label = np.tanh(x) + np.tanh(y) + noise / 10
    df = spark.createDataFrame(
        pa.table({"id": range(900), "x": x, "y": y, "label": label})
    )
    binning = Binning.fit(df, ["x", "y"], label.min().item(), label.max().item())

    def fit(num_partitions, subtree_rows):
        params = ForestParams(
            4, max_depth, min_leaf_rows=2, seed=42, subtree_rows=subtree_rows
        )
        return GrownForest.fit(
            checkpoint(df.repartition(num_partitions)), 900, binning, params
        )

    unsplit_model = fit(1, 1000)
    split_model = fit(3, 150)
    assert len(unsplit_model.crown) == 4 < len(split_model.crown)
    assert collect_sorted_tuples(unsplit_model.transform(df)) == collect_sorted_tuples(
        split_model.transform(df)
    )


def test_large_nodes_trained_in_chunks_match_reference(monkeypatch):
    monkeypatch.setattr(regression_trees, "_PART_ROWS", 40)
    rng = np.random.default_rng(2)
    bins = rng.integers(0, [[256], [4], [30]], (3, 200)).astype(np.uint8)
    weights, labels = rng.integers([[1], [0]], [[200], [1 << 26]], (2, 200))
    statistics = np.stack([np.ones_like(weights), weights, weights * labels])
    [nodes] = grow_trees(
        np.zeros(200, int), bins, statistics, np.array([99]), min_rows=2
    )
    assert (
        nodes["value"][find_leaves(nodes, 0, bins)]
        == fit_reference_tree(bins, weights, labels, 99)
    ).all()


def test_subtree_sent_once_scores_all_blocks(monkeypatch):
    monkeypatch.setattr(forest, "_BLOCK_ROWS", 4)
    monkeypatch.setattr(forest, "_MAX_OPEN_BLOCKS", 2)
    binning = Binning({"x": [4.5]}, 0.0, 1.0)
    data = {"_inputs": range(11), "x": range(11)}
    batches = pa.table(data).to_batches(3)
    blocks = pa.Table.from_batches(forest._pack_blocks(batches, binning))
    feature_blocks = blocks.select(["records", "block"]).to_pylist()
    scoring_rows = [{"node": 0, **block} for block in feature_blocks]
    for node in (1, 2):
        subtree = np.array(
            [(0, 0, 1, 0), (0, 0, 0, node - 1), (0, 0, 0, 10 * node)], NODE_DTYPE
        )
        scoring_rows.append({"node": node, "records": subtree.tobytes(), "block": None})
        scoring_rows += [{"node": node, **block} for block in feature_blocks]
    votes = pa.Table.from_batches(
        forest._predict_subtrees(
            pa.Table.from_pylist(scoring_rows).to_batches(2), binning, 3
        )
    )
    votes_and_keys = pa.concat_tables(
        [votes, blocks.select(["block", "keys"])], promote_options="default"
    )
    predictions = forest._aggregate_votes(
        votes_and_keys.sort_by("block").to_batches(2), binning, 3
    )
    expected = {"_inputs": list(range(11)), "prediction": [0.5] * 5 + [15.0] * 6}
    assert pa.Table.from_batches(predictions).to_pydict() == expected


def test_larger_child_histogram_is_not_recomputed_from_rows(monkeypatch):
    update_counts = []

    def add_at(array, indices, values):
        update_counts.append(len(indices))
        np.add.at(array, indices, values)

    numpy_spy = SimpleNamespace(**{**vars(np), "add": SimpleNamespace(at=add_at)})
    monkeypatch.setattr(regression_trees, "np", numpy_spy)
    # Each split isolates the two highest-label rows, so the 1,000 rows in bin 0 traverse 12 levels.
    bins = np.repeat(np.arange(13, dtype=np.uint8), [1000] + [2] * 12)[None]
    weights = np.ones(1024, int)
    labels = 4 ** bins[0].astype(int)
    statistics = np.stack([weights, weights, labels])
    [nodes] = grow_trees(
        np.zeros(1024, int), bins, statistics, np.array([99]), min_rows=2
    )
    assert (nodes["value"][find_leaves(nodes, 0, bins)] == labels).all()
    assert sum(update_counts) < 3 * 1024


def test_trees_are_distributed_evenly_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(forest, "_tasks", lambda spark, work: 6)
    df = checkpoint(
        spark.range(50).selectExpr("id", "double(id) AS x", "id / 50 AS label")
    )
    params = ForestParams(12, None, min_leaf_rows=2, seed=42)
    model = GrownForest.fit(df, 50, Binning({"x": [24.5]}, 0.0, 1e-3), params)
    subtrees_per_task_df = model.subtrees.groupBy("_metadata.file_path").count()
    assert collect_sorted_tuples(subtrees_per_task_df, "count") == [(2,)] * 6


def test_histogram_pass_samples_only_trees_with_active_nodes(monkeypatch):
    sampled_tree_ids = []

    def spy_uniform_draws(ids, seed, tree_id):
        sampled_tree_ids.append(tree_id)
        return uniform_draws(ids, seed, tree_id)

    monkeypatch.setattr(forest, "uniform_draws", spy_uniform_draws)
    ids = np.arange(5000)
    x, y, labels = ids % 2, ids % 3, ids % 7
    batches = pa.table({"id": ids, "x": x, "y": y, "label": labels}).to_batches(999)
    # Only the second of the three trees has a node left to split: the right child of its root.
    top_nodes = np.zeros(5, NODE_DTYPE)
    remaining_depths = np.array([-1, -1, -1, -1, 0])
    top_nodes["left"][1] = 2
    binning = Binning({"x": [0.5], "y": [0.5, 1.5]}, 0.0, 1.0)
    params = ForestParams(3, None, 2, seed=42)
    [histogram_batch] = forest._build_histograms(
        batches, binning, params, SimpleNamespace(value=(top_nodes, remaining_depths))
    )
    assert sampled_tree_ids == [1] and histogram_batch["node"].to_pylist() == [4]

    weights = np.searchsorted(forest._POISSON_CDF, uniform_draws(ids, 42, 1)) * (x == 1)
    bin_indicators = np.column_stack([x == 0, x == 1, y == 0, y == 1, y == 2])
    expected = np.stack([weights > 0, weights, weights * labels]) @ bin_indicators
    assert histogram_batch["histogram"][0].as_py() == expected.tobytes()
