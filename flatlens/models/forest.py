"""A distributed random forest that supports fully grown trees.

MLlib collects every node to the driver, which limits it to shallow trees. Following Panda et al.,
"PLANET" (2009), only the top tree (``crown``) is grown level by level from aggregated histograms.
Once a node's rows fit in one task, they are shuffled to that task to train the node's subtree.
Subtrees are stored in a table, and rows are routed to them for prediction. The top tree cutoff does
not affect the result, and bootstrap weights derive from row ids, so the forest is reproducible
across clusters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from math import ceil, exp, factorial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.functions.numbers import magnitude_bucket
from flatlens.java_udf import java_udf
from flatlens.models.regression_trees import (
    BINS,
    NODE_DTYPE,
    Cells,
    JointBins,
    TreeRouter,
    BinSlots,
    find_best_splits,
    grow_trees,
    pack_statistics,
    unpack_statistics,
)
from flatlens.operators.batches import map_slices, uniform_draws
from flatlens.operators.joins import lookup_join
from flatlens.parallel import ship_package
from flatlens.schemas import BINARY, LONG, build_schema
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import materialize
from flatlens.sources.tables import create_local_dataframe, read_json_document

SUBTREE_ROWS = 500_000

# Each node takes 11 bytes. A top tree has about four nodes per ``SUBTREE_ROWS`` training rows.
MAX_TOP_TREE_NODES = 20_000_000

# Minimum and maximum work per task, measured in rows times trees.
_MIN_TASK_WORK = 50_000
_MAX_TASK_WORK = 2_000_000

# Below this much work (rows times trees), compiling the Java UDF takes longer than training.
_MIN_COMPILED_WORK = 50_000

# Prediction inputs are shuffled in blocks, sized so that a row offset fits in two bytes.
_BLOCK_ROWS = 1 << 16
_MAX_OPEN_BLOCKS = 256

_LABEL_QUANTIZATION_STEPS = 1 << 26
_EDGE_RESOLUTION = 256
_UNLIMITED = 1 << 30
_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(16)])
_FAST_PATH_COUNTS = 4
_DRAW_BATCH_SIZE = 1 << 14

_SUBTREES_SCHEMA = build_schema(node=LONG, nodes=BINARY)
_BLOCKS_SCHEMA = build_schema(block=LONG, size=LONG, keys=BINARY, records=BINARY)
_PREDICTION_INPUTS_SCHEMA = build_schema(node=LONG, records=BINARY, block=LONG)
_VOTE_DTYPE = np.dtype([("place", "<u2"), ("tally", "<i8")])


@dataclass(frozen=True)
class ForestParams:
    """Training parameters. ``subtree_rows`` affects how work is distributed, not the result."""

    trees: int
    max_depth: int | None
    min_leaf_rows: int
    seed: int
    subtree_rows: int = SUBTREE_ROWS


@dataclass(frozen=True)
class Binning:
    """Interior bin edges for each feature, and the label's quantization parameters."""

    edges: dict[str, list[float]]
    lowest_label: float
    label_step: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, input_cols: Sequence[str], low: float, high: float
    ) -> "Binning":
        """Fit approximately equal-frequency bins from a fine-grained histogram of all rows."""
        buckets = (
            train_df.unpivot([], list(input_cols), "input", "value")
            .groupBy(
                "input",
                magnitude_bucket(F.col("value"), _EDGE_RESOLUTION).alias("bucket"),
            )
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.count("*").alias("n"),
            )
            .toArrow()
            .sort_by("bucket")
            .to_pandas()
        )
        edges = {}
        for name in input_cols:
            hist = buckets[buckets.input == name]
            bin_starts = np.arange(1, len(hist))
            if len(hist) > BINS:
                bins = (hist.n.cumsum() - hist.n) * BINS // hist.n.sum()
                bin_starts = bin_starts[np.diff(bins) > 0]
            edges[name] = (
                (hist.high.values[bin_starts - 1] + hist.low.values[bin_starts]) / 2
            ).tolist()
        return cls(edges, low, (high - low) / _LABEL_QUANTIZATION_STEPS)

    @property
    def slots(self) -> BinSlots:
        """The flattened bin layout across all features."""
        return BinSlots([len(edges) + 1 for edges in self.edges.values()])

    @property
    def record(self) -> np.dtype:
        """The dtype of a training record: feature bins, bootstrap weight and quantized label."""
        return np.dtype(
            [("bins", "u1", (len(self.edges),)), ("weight", "u1"), ("label", "<i4")]
        )

    @property
    def question(self) -> np.dtype:
        """The dtype of a prediction input: feature bins and the row's offset in its block."""
        return np.dtype([("bins", "u1", (len(self.edges),)), ("place", "<u2")])

    def records(self, table: pa.Table, dtype: np.dtype) -> np.ndarray:
        """Bin the features into a structured array, leaving its other fields zero."""
        records = np.zeros(table.num_rows, dtype)
        for feature, (name, edges) in enumerate(self.edges.items()):
            records["bins"][:, feature] = np.searchsorted(edges, table[name].to_numpy())
        return records


@dataclass(frozen=True)
class GrownForest:
    """A fitted forest: all top trees in ``crown`` (roots first), and a subtree for each leaf."""

    binning: Binning
    trees: int
    crown: np.ndarray
    subtrees: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, size: int, binning: Binning, growth: ForestParams
    ) -> "GrownForest":
        """Fit ``label`` on ``size`` materialized rows with an ``id``, in bounded-size partitions."""
        spark = train_df.sparkSession
        ship_package(spark)
        # Each partition emits a full histogram per active node, so keep the partition count low.
        train_df = train_df.coalesce(
            max(spark.sparkContext.defaultParallelism, size // SUBTREE_ROWS)
        )
        top_trees = np.zeros(growth.trees, NODE_DTYPE)
        frontier = np.arange(growth.trees)
        sizes = np.full(growth.trees, size)
        remaining_depth = (
            _UNLIMITED
            if growth.max_depth is None
            else min(growth.max_depth, _UNLIMITED)
        )
        depth_limits = np.full(growth.trees, remaining_depth)
        leaves = []
        while len(frontier := frontier[sizes > growth.subtree_rows]):
            frontier, nodes, child_sizes = _split_top_tree_level(
                train_df, binning, growth, top_trees, frontier
            )
            is_split = (nodes["left"] > 0) & (remaining_depth > 0)
            nodes["left"], depth_limits[frontier], remaining_depth = (
                0,
                -1,
                remaining_depth - 1,
            )
            leaves += zip(
                frontier[~is_split].tolist(),
                (node.tobytes() for node in nodes[~is_split]),
            )

            children = len(top_trees) + np.arange(2 * is_split.sum())
            nodes["left"][is_split] = children[::2] - frontier[is_split]
            top_trees[frontier] = nodes
            top_trees = np.append(top_trees, np.zeros(len(children), NODE_DTYPE))
            depth_limits = np.append(
                depth_limits, np.full(len(children), remaining_depth)
            )
            frontier = children
            sizes = child_sizes[is_split].ravel()
            if len(top_trees) > MAX_TOP_TREE_NODES:
                raise ValueError(
                    "The crowns are too large to broadcast: raise subtree_rows"
                )

        shared = spark.sparkContext.broadcast((top_trees, depth_limits))
        route_samples = partial(
            _route_samples, binning=binning, growth=growth, shared=shared
        )
        samples_df = (
            train_df.mapInArrow(route_samples, "node int, room int, records binary")
            .repartitionById(_tasks(spark, size * growth.trees), "node")
            .groupBy("node")
            .agg(F.max("room").alias("room"), F.listagg("records").alias("records"))
        )
        trained_df = _train_subtrees(samples_df, size * growth.trees, binning, growth)
        subtrees_df = materialize(
            trained_df.union(create_local_dataframe(spark, leaves, _SUBTREES_SCHEMA))
        )
        return cls(binning, growth.trees, top_trees, subtrees_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the mean over all trees as ``prediction``. Inputs are deduplicated for scoring.

        Each subtree is read once, and its rows are streamed through it. Each task pre-aggregates
        the votes of its subtrees before they are shuffled back by block.
        """
        spark = df.sparkSession
        input_cols = list(self.binning.edges)
        ship_package(spark)
        keyed_df = df.withColumn("_inputs", F.xxhash64(*input_cols))
        distinct_df = keyed_df.select("_inputs", *input_cols).distinct()
        pack_blocks = partial(_pack_blocks, binning=self.binning)
        blocks_df = materialize(
            distinct_df.mapInArrow(pack_blocks, _BLOCKS_SCHEMA), large_rows=True
        )
        num_rows = blocks_df.agg(F.sum("size")).first()[0] or 0

        model_kwargs = {"binning": self.binning, "trees": self.trees}
        route_inputs = partial(
            _route_prediction_inputs,
            crown=spark.sparkContext.broadcast(self.crown),
            **model_kwargs,
        )
        routed_df = blocks_df.select("block", "records").mapInArrow(
            route_inputs, _PREDICTION_INPUTS_SCHEMA
        )
        num_partitions = _tasks(
            spark, num_rows * self.trees, _MAX_OPEN_BLOCKS * _BLOCK_ROWS
        )
        predictions_df = (
            routed_df.union(self.subtrees.select("node", "nodes", F.lit(None)))
            .repartition(num_partitions, "node")
            .sortWithinPartitions("node", F.asc_nulls_first("block"))
            .mapInArrow(
                partial(_predict_subtrees, **model_kwargs), "block long, votes binary"
            )
            .unionByName(blocks_df.select("block", "keys"), allowMissingColumns=True)
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(
                partial(_aggregate_votes, **model_kwargs),
                "_inputs long, prediction double",
            )
        )
        # The planner cannot estimate the row count of packed blocks, so prevent a broadcast join.
        predictions_df = predictions_df.hint("merge")
        return lookup_join(
            keyed_df, predictions_df, ["_inputs"], spread_by="id", salts=1
        ).drop("_inputs")

    def save(self, folder: OutputFolder) -> None:
        """Write the forest to a folder."""
        top_trees_df = create_local_dataframe(
            folder.spark, [(0, self.crown.tobytes())], _SUBTREES_SCHEMA
        )
        folder.table("crown", top_trees_df)
        folder.table("subtrees", self.subtrees)
        folder.document(
            "forest", {"binning": asdict(self.binning), "trees": self.trees}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GrownForest":
        """Load a forest written by ``save``."""
        metadata = read_json_document(spark, f"{path}/forest.json")
        top_trees = np.frombuffer(
            spark.read.parquet(f"{path}/crown.parquet").first().nodes, NODE_DTYPE
        )
        subtrees_df = spark.read.parquet(f"{path}/subtrees.parquet")
        return cls(
            Binning(**metadata["binning"]), metadata["trees"], top_trees, subtrees_df
        )


def _tasks(spark: SparkSession, work: int, most: int = _MAX_TASK_WORK) -> int:
    parallel_tasks = min(
        spark.sparkContext.defaultParallelism, ceil(work / _MIN_TASK_WORK)
    )
    return max(1, parallel_tasks, ceil(work / most))


def _split_top_tree_level(
    train_df: DataFrame,
    binning: Binning,
    growth: ForestParams,
    crown: np.ndarray,
    frontier: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, best splits and child row counts of the non-empty frontier nodes."""
    depth_limits = np.full(len(crown), -1)
    depth_limits[frontier] = 0
    shared = train_df.sparkSession.sparkContext.broadcast((crown, depth_limits))

    def find_node_split(group: pa.Table) -> pa.Table:
        partial_histograms = (
            np.frombuffer(payload.as_buffer(), np.int64)
            for payload in group["histogram"]
        )
        histogram = sum(partial_histograms).reshape(3, -1)
        slots = binning.slots
        totals = histogram[:, slots.features == 0].sum(axis=1, keepdims=True)
        best_split, left_totals = find_best_splits(
            totals, Cells.of(histogram, slots), slots, growth.min_leaf_rows
        )
        child_sizes = {"left": left_totals[0], "right": totals[0] - left_totals[0]}
        return pa.table(
            {"node": group["node"][:1], "split": [best_split.tobytes()], **child_sizes}
        )

    build_histograms = partial(
        _build_histograms, binning=binning, growth=growth, shared=shared
    )
    results = (
        train_df.mapInArrow(build_histograms, "node long, histogram binary")
        .groupBy("node")
        .applyInArrow(find_node_split, "node long, split binary, left long, right long")
        .toArrow()
        .sort_by("node")
    )
    shared.destroy()
    splits = np.frombuffer(b"".join(results["split"].to_pylist()), NODE_DTYPE).copy()
    return (
        results["node"].to_numpy(),
        splits,
        np.column_stack([results["left"], results["right"]]),
    )


class _TrainingPartition:
    """One partition of binned training rows, with bootstrap sampling."""

    def __init__(self, batches: list[pa.RecordBatch], binning: Binning) -> None:
        table = pa.Table.from_batches(batches)
        scaled_labels = (
            table["label"].to_numpy() - binning.lowest_label
        ) / binning.label_step
        records = binning.records(table, binning.record)
        records["label"], order = np.rint(scaled_labels), _compression_sort_order(
            records
        )
        self.ids = table["id"].to_numpy().take(order)
        self.records = records.take(order)
        self.bins, self.labels = (
            self.records["bins"].T.copy(),
            self.records["label"].copy(),
        )

    def samples(
        self, growth: ForestParams, crown: np.ndarray, depth_limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the node id, row indices and bootstrap weights of each non-empty active leaf.

        A leaf is active if its depth limit is non-negative. Trees and branches without an active
        leaf are skipped.
        """
        should_visit = _with_ancestors(
            crown, (depth_limits >= 0) & (crown["left"] == 0)
        )
        for tree in np.flatnonzero(should_visit[: growth.trees]).tolist():
            weights = _bootstrap_weights(self.ids, growth.seed, tree)
            stack = [(tree, np.flatnonzero(weights > 0))]
            while stack:
                node, row_indices = stack.pop()
                feature, threshold, left_offset, _ = crown[node].item()
                if left_offset:
                    goes_right = self.bins[feature].take(row_indices) > threshold
                    for child, mask in enumerate(
                        (~goes_right, goes_right), node + left_offset
                    ):
                        if should_visit[child]:
                            stack.append((child, row_indices.compress(mask)))
                elif len(row_indices):
                    yield node, row_indices, weights.take(row_indices)


def _with_ancestors(crown: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    is_marked = is_marked.copy()
    parents = np.flatnonzero(crown["left"])
    left_children = parents + crown["left"][parents]
    while (
        is_new := (is_marked[left_children] | is_marked[left_children + 1])
        & ~is_marked[parents]
    ).any():
        is_marked[parents[is_new]] = True
    return is_marked


def _bootstrap_weights(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return a tree's Poisson(1) row weights. Small counts use comparisons, faster than a search."""
    weights = np.zeros(len(ids), np.uint8)
    for start in range(0, len(ids), _DRAW_BATCH_SIZE):
        chunk = slice(start, start + _DRAW_BATCH_SIZE)
        draws = uniform_draws(ids[chunk], seed, tree)
        counts = weights[chunk]
        for threshold in _POISSON_CDF[:_FAST_PATH_COUNTS]:
            counts += draws > threshold
        tail_indices = np.flatnonzero(counts == _FAST_PATH_COUNTS)
        counts[tail_indices] = _POISSON_CDF.searchsorted(draws[tail_indices])
    return weights


def _compression_sort_order(records: np.ndarray) -> np.ndarray:
    """Return a sort order, lowest-cardinality features first, that improves shuffle compression."""
    feature_order = records["bins"].max(axis=0).argsort()[::-1]
    return np.lexsort(records["bins"].T[feature_order])


def _build_histograms(
    batches: Iterator[pa.RecordBatch],
    binning: Binning,
    growth: ForestParams,
    shared: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield a serialized histogram of the partition's sampled rows for each active node."""
    if not (batches := list(batches)):
        return
    partition = _TrainingPartition(batches, binning)
    joint_bins = JointBins(partition.bins, binning.slots)
    for node, row_indices, weights in partition.samples(growth, *shared.value):
        packed_stats = pack_statistics(
            _statistics(weights, partition.labels.take(row_indices))
        )
        histogram = np.stack(
            unpack_statistics(joint_bins.histogram(row_indices, packed_stats))
        )
        yield pa.record_batch({"node": [node], "histogram": [histogram.tobytes()]})


def _statistics(weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = weights.astype(np.int64)
    return np.stack([np.ones_like(weights), weights, weights * labels])


def _factorize_nodes(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids and each row's index into them, in the smallest dtype."""
    encoded = pa.array(nodes).dictionary_encode()
    unique_nodes = encoded.dictionary.to_numpy()
    return unique_nodes, encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(unique_nodes))
    )


def _pack_by_node(nodes: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack each node's records into one binary value, which shuffles much faster than rows."""
    unique_nodes, codes = _factorize_nodes(nodes)
    groups = np.split(
        records.take(codes.argsort(kind="stable")), np.bincount(codes).cumsum()
    )
    values = pa.array([group.tobytes() for group in groups[:-1]], pa.binary())
    return pa.record_batch({"node": unique_nodes, "records": values})


def _unpack(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary values into one array, and return it with the record count per value."""
    payloads = values.to_pylist()
    sizes = np.array([len(payload) // dtype.itemsize for payload in payloads])
    return np.frombuffer(b"".join(payloads), dtype), sizes


def _route_samples(
    batches: Iterator[pa.RecordBatch],
    binning: Binning,
    growth: ForestParams,
    shared: Broadcast,
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    partition, (top_trees, depth_limits) = (
        _TrainingPartition(batches, binning),
        shared.value,
    )
    for node, row_indices, weights in partition.samples(
        growth, top_trees, depth_limits
    ):
        records = partition.records.take(row_indices)
        records["weight"] = weights
        node_columns = {
            "node": np.int32([node]),
            "room": np.int32([depth_limits[node]]),
        }
        yield pa.record_batch({**node_columns, "records": [records.tobytes()]})


def _train_subtrees(
    samples_df: DataFrame, work: int, binning: Binning, growth: ForestParams
) -> DataFrame:
    """Train a subtree on each node's sample. The Python and Java paths give identical trees."""
    if work < _MIN_COMPILED_WORK:
        grow_subtrees = partial(_grow_subtrees, binning=binning, growth=growth)
        return map_slices(samples_df, grow_subtrees, _SUBTREES_SCHEMA.toDDL())
    grow_subtree_udf = java_udf(
        samples_df.sparkSession, Path(__file__).with_name("GrowSubtree.java"), "binary"
    )
    nodes = grow_subtree_udf(
        "records", F.lit(len(binning.edges)), "room", F.lit(growth.min_leaf_rows)
    )
    return samples_df.select(F.col("node").cast(LONG), nodes.alias("nodes"))


def _grow_subtrees(
    batch: pa.RecordBatch, binning: Binning, growth: ForestParams
) -> dict:
    (records, sizes), depth_limits = (
        _unpack(batch["records"], binning.record),
        batch["room"].to_numpy(),
    )
    subtree_ids = np.repeat(np.arange(len(sizes)), sizes)
    bins = records["bins"].T.copy()
    statistics = _statistics(records["weight"], records["label"])
    subtrees = grow_trees(
        subtree_ids, bins, statistics, depth_limits, growth.min_leaf_rows
    )
    return {"node": batch["node"], "nodes": [subtree.tobytes() for subtree in subtrees]}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], binning: Binning
) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks, using each block's first key as its id."""

    def build_block(table: pa.Table) -> pa.RecordBatch:
        keys = table["_inputs"].to_numpy()
        records = binning.records(table, binning.question)
        records["place"] = np.arange(len(keys))
        columns = [keys[:1], [len(keys)], [keys.tobytes()], [records.tobytes()]]
        return pa.record_batch(columns, _BLOCKS_SCHEMA.names)

    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows > _BLOCK_ROWS:
            yield build_block(table[:_BLOCK_ROWS])
            table = table[_BLOCK_ROWS:]
        buffered = table.to_batches()
    if buffered:
        yield build_block(pa.Table.from_batches(buffered))


def _route_prediction_inputs(
    batches: Iterator[pa.RecordBatch], binning: Binning, trees: int, crown: Broadcast
) -> Iterator[pa.RecordBatch]:
    router = TreeRouter(crown.value)
    for block_id, payload in _iter_rows(batches):
        records = np.frombuffer(payload, binning.question)
        records = records.take(_compression_sort_order(records))
        bins = records["bins"].copy().T
        for tree in range(trees):
            routed = _pack_by_node(router.leaves(tree, bins), records)
            yield routed.append_column("block", pa.repeat(block_id, routed.num_rows))


def _predict_subtrees(
    batches: Iterator[pa.RecordBatch], binning: Binning, trees: int
) -> Iterator[pa.RecordBatch]:
    """Yield partially aggregated votes per block. Each subtree must precede its rows in the input.

    A tally packs the sum and count of its votes, recoverable with ``divmod(tally, trees + 1)``.
    """
    tallies = {}

    def flush_block(block_id: int) -> pa.RecordBatch:
        tally = tallies.pop(block_id)
        offsets = np.flatnonzero(tally != 0)
        votes = np.rec.fromarrays([offsets, tally[offsets]], _VOTE_DTYPE)
        return pa.record_batch({"block": [block_id], "votes": [votes.tobytes()]})

    for _, rows in groupby(_iter_rows(batches), itemgetter(0)):
        _, payload, block_id = next(rows)
        # A tree with an empty bootstrap sample has no subtree and does not vote.
        if block_id is not None:
            continue
        nodes = np.frombuffer(payload, NODE_DTYPE)
        router = TreeRouter(nodes)
        packed_votes = nodes["value"] * np.int64(trees + 1) + 1
        for _, payload, block_id in rows:
            if block_id not in tallies:
                if len(tallies) == _MAX_OPEN_BLOCKS:
                    yield flush_block(next(reversed(tallies)))
                tallies[block_id] = np.zeros(_BLOCK_ROWS, np.int64)
            records = np.frombuffer(payload, binning.question)
            leaves = router.leaves(0, records["bins"].T)
            np.add.at(
                tallies[block_id],
                records["place"].astype(np.int64),
                packed_votes.take(leaves),
            )
    yield from map(flush_block, list(tallies))


def _aggregate_votes(
    batches: Iterator[pa.RecordBatch], binning: Binning, trees: int
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(_iter_rows(batches), itemgetter(0)):
        tally = np.zeros(_BLOCK_ROWS, np.int64)
        for _, vote_bytes, key_bytes in rows:
            if key_bytes:
                keys = np.frombuffer(key_bytes, np.int64)
            else:
                votes = np.frombuffer(vote_bytes, _VOTE_DTYPE)
                tally[votes["place"]] += votes["tally"]
        offsets = np.flatnonzero(tally)
        totals, counts = np.divmod(tally[offsets], trees + 1)
        means = binning.lowest_label + binning.label_step * (totals / counts)
        yield pa.record_batch({"_inputs": keys[offsets], "prediction": means})
