"""Tests for quantiles, ranking, joins and connected components on skewed data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatlens.operators.batches import map_slices_to_double
from flatlens.operators.components import find_connected_components
from flatlens.operators.joins import lookup_join
from flatlens.operators.membership import (
    might_contain,
    bloom_semi_join,
    bloom_anti_join,
)
from flatlens.operators.quantiles import exact_quantiles
from flatlens.operators.ranking import (
    get_top_n_per_group,
    with_cumulative_offset,
    with_global_rank,
)
from flatlens.schemas import DOUBLE, LONG, TEXT, build_schema
from flatlens.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_shuffle_stats,
    collect_sorted_tuples,
)

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("resolution", [1, 1024])
def test_quantiles_match_numpy(spark, configured, resolution):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.lognormal(17, 1, 3000),
        "around zero": np.append(rng.normal(0, 1, 101), [0.0, -0.0]),
        "one value dominates": np.append(np.full(900, 5.0), rng.uniform(0, 10, 1100)),
        "nearly equal": 1e9 + rng.uniform(0, 1, 50),
        "two": [1.0, 1e12],
        None: [3.0],
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    df = create_local_dataframe(
        spark, [*rows, ("two", None), ("none", None)], build_schema(g=TEXT, x=DOUBLE)
    )
    probabilities = {"low": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1}
    with configured(CLUSTER_LIKE_CONF):
        actual = collect_sorted_tuples(
            exact_quantiles(df, "x", probabilities, ["g"], resolution)
        )
    expected = [
        (
            name,
            len(values),
            np.mean(values),
            *np.quantile(values, list(probabilities.values())),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_oversized_quantile_bucket_is_split_before_sorting(spark):
    rng = np.random.default_rng(2)
    values = 1e9 + np.concatenate(
        [rng.uniform(0, 1e5, 100), 5e4 + rng.uniform(0, 1, 5000)]
    )
    df = create_local_dataframe(spark, zip(values), build_schema(x=DOUBLE))
    result_df = exact_quantiles(df, "x", {"q1": 0.25, "median": 0.5}, max_sorted=50)
    assert result_df.first()[2:] == pytest.approx(
        np.quantile(values, [0.25, 0.5]), rel=1e-15
    )
    assert max(row_count for _, row_count in collect_shuffle_stats(result_df)) <= 4 * 50


def test_cumulative_offsets_span_partitions(spark, configured):
    with configured(CLUSTER_LIKE_CONF):
        actual = collect_sorted_tuples(
            with_cumulative_offset(spark.range(300), ["id"], "id", "before")
        )
    assert actual == [(n, n * (n - 1) // 2) for n in range(300)]


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_bloom_semi_and_anti_joins_are_exact(spark, count):
    df = spark.range(50_000)
    keys_df = spark.range(0, 7 * count, 7)
    assert count <= df.filter(might_contain(keys_df, "id")).count() <= count + 500
    assert collect_sorted_tuples(bloom_semi_join(df, keys_df)) == collect_sorted_tuples(
        keys_df
    )
    assert bloom_anti_join(df, keys_df).count() == 50_000 - count


def test_anti_join_scans_input_once_when_bloom_filter_is_saturated(spark):
    df = spark.range(50_000)
    keys_df = spark.range(3, 50_000)
    unmatched_df = bloom_anti_join(df, keys_df, max_words=16)
    assert collect_sorted_tuples(unmatched_df) == [(0,), (1,), (2,)]
    assert get_final_plan(unmatched_df).count("Range (0, 50000") == 1


def test_map_slices_to_double_limits_slice_size(spark):
    df = spark.range(0, 7, 1, 1).withColumn("text", F.lit("four"))
    slice_sizes = map_slices_to_double(
        spark, F.col("text"), lambda texts: np.full(len(texts), len(texts)), 12
    )
    assert collect_sorted_tuples(df.select("id", slice_sizes)) == list(
        enumerate([3.0] * 6 + [1.0])
    )


def test_global_ranks_span_partitions(spark, configured):
    df = spark.range(1000).withColumn("score", F.greatest(F.col("id") % 7, F.lit(4)))
    with configured(CLUSTER_LIKE_CONF):
        ranked_df = with_global_rank(df, [F.desc("score"), "id"], "rank")
    assert ranked_df.rdd.getNumPartitions() == 16
    expected_ids = sorted(range(1000), key=lambda row_id: (-max(row_id % 7, 4), row_id))
    assert collect_sorted_tuples(ranked_df, "rank", "id") == list(
        enumerate(expected_ids, start=1)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_df = get_top_n_per_group(df, ["group"], [F.desc("id")], 2, "rank")
    assert collect_sorted_tuples(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "Partial" in get_final_plan(top_df)


@pytest.fixture
def skewed_join(spark):
    """Return a factory for a join where half the rows share a hot key and one key is unmatched."""

    def build(**options):
        join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1001)
        skewed_df = spark.range(0, 60_000, numPartitions=12).withColumn("key", join_key)
        lookup_df = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
        return lookup_join(skewed_df, lookup_df, ["key"], spread_by="id", **options)

    return build


def test_small_lookup_table_is_broadcast(skewed_join):
    assert "BroadcastHashJoin" in get_final_plan(skewed_join())


def test_hot_key_is_salted_when_lookup_table_is_too_large_to_broadcast(
    skewed_join, configured
):
    with configured(CLUSTER_LIKE_CONF):
        partition_stats_df = (
            skewed_join()
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("count"))
        )
        _, row_counts, match_counts = zip(*partition_stats_df.collect())
    assert (sum(row_counts), sum(match_counts)) == (60_000, 60_000 - 29)
    assert max(row_counts) < 15_000


@pytest.mark.parametrize("tasks", [8, 48])
def test_salt_count_scales_with_shuffle_partitions_without_aqe(
    skewed_join, configured, tasks
):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(tasks),
    }
    with configured(CLUSTER_LIKE_CONF | no_aqe_conf):
        partition_stats_df = (
            skewed_join()
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("count"))
        )
        _, row_counts, match_counts = zip(*partition_stats_df.collect())
    assert (sum(row_counts), sum(match_counts)) == (60_000, 60_000 - 29)
    assert max(row_counts) < 3.5 * 60_000 / tasks


def test_aqe_splits_skewed_partition_without_salting(skewed_join, configured):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(CLUSTER_LIKE_CONF | small_partition_conf):
        assert "skew=true" in get_final_plan(skewed_join(salts=1))


def test_connected_components_match_depth_first_search(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, spoke) for spoke in range(4800, 5200)),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(120)),
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack.extend(neighbours[node])

    components_df = find_connected_components(
        create_local_dataframe(spark, edges, build_schema(a=LONG, b=LONG))
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
