"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from flatlens.catalog import JOBS
from flatlens.operators import quantiles
from flatlens.sources.storage import materialize
from flatlens.sources.tables import load
from tests.support import get_final_plan


def test_statistics_job_prunes_columns_and_pushes_down_filters(
    spark, data_dir, configured
):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(JOBS["bedroom_distribution"](spark, data_dir))
    read_schemas = set(re.findall(r"ReadSchema: (\S+)", plan))
    assert read_schemas == {"struct<area_m2:double,bedrooms:double,total_price:bigint>"}
    assert "GreaterThanOrEqual(total_price,100000000)" in plan


def test_exact_quantiles_scan_input_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(quantiles, "materialize", lambda df: df)
    assert (
        get_final_plan(JOBS["price_by_attribute"](spark, data_dir)).count("FileScan")
        == 1
    )


def test_single_buyer_query_pushes_down_filters_and_avoids_shuffle(
    spark, data_dir, configured
):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(JOBS["recommend_single_buyer"](spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "LessThanOrEqual(total_price,3600000000)" in plan


@pytest.mark.parametrize(
    "name", ["fill_amenity_median", "price_box_by_bedrooms", "profile_candidate_counts"]
)
def test_large_tables_use_equi_joins_without_forced_broadcast(
    spark, data_dir, configured, name
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(JOBS[name](spark, data_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)
