"""Boosting uses few partitions because every task reports results in each of its many stages."""

import pytest

from flatlens.models.training import repartition_for_boosting


@pytest.mark.parametrize(
    ("rows", "tasks"),
    [
        (0, 1),
        (38_000, 2),
        (400_000, 4),
        (4_000_000, 16),
        (24_000_000, 24),
        (200_000_000, 100),
    ],
)
def test_partition_size_grows_before_partition_count(spark, rows, tasks):
    assert (
        repartition_for_boosting(spark.range(10), rows).rdd.getNumPartitions() == tasks
    )
