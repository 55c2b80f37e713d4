"""Test that duplicate key detection finds every duplicate with few false positives."""

import numpy as np
from pyspark.sql import functions as F

from flatlens.operators import recurrence
from flatlens.operators.joins import hot_key_join
from tests.support import collect_sorted_tuples


def make_skewed_key_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows share one hot key.

    With 30,000 rows, another 2,000 form widely separated pairs with the same key.
    All other keys are unique.
    """
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 15000 < 1500 THEN id % 15000 ELSE id END AS key"
    return spark.range(num_rows, numPartitions=5).selectExpr("id", key_expr)


def test_finds_duplicate_keys_across_tasks_and_buckets(spark, monkeypatch):
    def collect_candidates(num_rows):
        df = make_skewed_key_df(spark, num_rows)
        schema = "id long, key long"
        return collect_sorted_tuples(
            recurrence.find_duplicate_key_candidates(
                df, lambda batch: batch.to_pydict(), schema, "key"
            )
        )

    monkeypatch.setattr(recurrence, "_BUCKET_KEYS", 4000)
    all_rows = set(collect_sorted_tuples(make_skewed_key_df(spark, 30_000)))
    candidates = collect_candidates(30_000)
    expected = {row for row in all_rows if row[1] < 1500}
    assert (
        expected <= set(candidates) <= all_rows
        and len(candidates) < len(expected) + 100
    )
    assert collect_candidates(0) == []


def test_hot_key_is_pre_aggregated_to_one_entry_per_partition(spark, monkeypatch):
    dtype = np.dtype([("uses", "<i8"), ("entries", "<i8")])

    def merge(partials, group_starts):
        entry_counts = np.diff(group_starts, append=len(partials))
        return np.rec.fromarrays(
            [np.add.reduceat(partials["uses"], group_starts), entry_counts], dtype
        )

    def finalize(rows, aggregates):
        return {
            "id": rows["id"].copy(),
            **recurrence.structured_array_to_columns(aggregates),
        }

    monkeypatch.setattr(recurrence, "_BUCKET_SUMMARIES", 2000)
    monkeypatch.setattr(recurrence, "_PART_BYTES", 1)
    schema = "id long, uses long, entries long"
    df = make_skewed_key_df(spark, 30_000)
    aggregator = recurrence.KeyAggregator(
        dtype, lambda rows: np.ones(len(rows), dtype), merge, finalize, schema
    )
    candidates_df = recurrence.find_duplicate_key_candidates(
        df, lambda batch: batch, "id long, key long", "key", aggregator
    )
    expected = [
        (n, 10_000, 5) if key < 0 else (n, 2, 2)
        for n, key in collect_sorted_tuples(df)
        if key < 1500
    ]
    assert collect_sorted_tuples(candidates_df.filter("uses > 1")) == expected


def test_hot_key_join_accepts_precomputed_counts(spark, configured):
    df = make_skewed_key_df(spark, 3000)
    counts_df = df.groupBy("key").agg(F.count("*").alias("uses"))
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = hot_key_join(
            df, counts_df, ["key"], spread_by="id", counted_in="uses"
        )
        assert collect_sorted_tuples(joined_df, "id", "uses") == [
            (n, 1 if n % 3 else 1000) for n in range(3000)
        ]
