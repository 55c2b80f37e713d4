"""Tests against hand-calculated results for synthetic listings."""

import math

import pytest
from pyspark.sql import functions as F

from flatlens.operators import market, statistics
from flatlens.operators.cleaning import clean
from flatlens.operators.duplicates import find_duplicate_members
from flatlens.recommend.reach import compute_segment_reach
from flatlens.recommend.unmatched import explain_unmatched
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_listing,
    make_profile,
    collect_sorted_tuples,
)


def clean_sample_listings(spark, *row_overrides):
    return clean(
        make_dataframe(
            spark,
            "listings",
            [make_listing(i, **overrides) for i, overrides in enumerate(row_overrides)],
        )
    )


def at(millions, **more):
    """Return listing overrides for the given price per square metre, in millions of VND."""
    return {"total_price": round(millions * 60_000_000), **more}


def test_whiskers_end_at_most_extreme_values_within_inclusive_fences(spark):
    # The quartiles are 40 and 50, so the fences are 25 and 65.
    prices = [24, 25, 40, 42, 44, 46, 50, 60, 66]
    listings_df = clean_sample_listings(
        spark, *map(at, prices), *(at(price, bedrooms=1.0) for price in (10, 20))
    )
    assert_same_rows(
        collect_sorted_tuples(market.price_box_by_bedrooms(listings_df)),
        [
            (1.0, 2, 10.0, 12.5, 15.0, 17.5, 20.0),
            (2.0, 9, 25.0, 40.0, 44.0, 50.0, 60.0),
        ],
    )


def test_histogram_bins_are_right_open_except_last(spark):
    histogram_df = market.price_histograms(
        clean_sample_listings(spark, *map(at, [10, 19.5, 20, 40, 50])), bins=4
    )
    assert collect_sorted_tuples(
        histogram_df.filter("scale = 'millions'").drop("scale")
    ) == [
        (0, 10.0, 20.0, 2),
        (1, 20.0, 30.0, 1),
        (2, 30.0, 40.0, 0),
        (3, 40.0, 50.0, 2),
    ]


def test_skewness_is_corrected_for_sample_size(spark):
    # For deviations -1, -1, -1 and 3, population skewness is 6 / 3^1.5 and the correction factor is sqrt(12) / 2.
    listings_df = clean_sample_listings(spark, *map(at, [10, 10, 10, 14]))
    [summary] = statistics.describe(
        listings_df, {"millions": F.col("price_per_m2") / 1e6}
    ).collect()
    assert summary[1:-1] == pytest.approx((4, 11, 2, 10, 10, 10, 11, 14))
    assert summary.skewness == pytest.approx(6 / 3**1.5 * math.sqrt(12) / 2)


def test_tied_districts_are_ranked_by_name(spark):
    listings_df = clean_sample_listings(
        spark, at(50, district="B"), at(50, district="A"), at(70, district="C")
    )
    by_price_df = market.district_price_median(listings_df)
    assert collect_sorted_tuples(by_price_df, "price_rank", "district_clean") == [
        (1, "C"),
        (2, "A"),
        (3, "B"),
    ]
    by_count_df = market.listings_by_district(listings_df)
    assert collect_sorted_tuples(by_count_df, "count_rank", "district_clean") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]


def test_duplicates_require_distinct_listing_ids_and_non_null_keys(spark):
    duplicate_rows = [{"listing_id": listing_id} for listing_id in (7, 7, 5)]
    same_id_rows = [{"listing_id": 9, "area_m2": 70.0}] * 2
    duplicates_df = find_duplicate_members(
        clean_sample_listings(
            spark, *duplicate_rows, *same_id_rows, {"ward": None}, {"ward": None}
        )
    )
    columns = (
        "listing_id",
        "copy_count",
        "first_listing_id",
        "listing_count",
        "row_count",
    )
    assert collect_sorted_tuples(duplicates_df, *columns) == [
        (5, 1, 5, 2, 3),
        (7, 2, 5, 2, 3),
    ]


def test_unmatched_reason_is_first_failing_filter_with_inclusive_bounds(spark):
    profiles = [
        make_profile(1, budget_vnd=2.5e9, target_bedrooms=1),
        make_profile(2, budget_vnd=3.75e9, target_bedrooms=3),
        make_profile(3, target_area_m2=None, preferred_districts=["Nowhere"]),
        make_profile(
            4, budget_vnd=1.0, preferred_districts=["north", None, "East", "north"]
        ),
        make_profile(
            5,
            budget_vnd=2.5e9 - 1,
            target_bedrooms=9,
            preferred_districts=["North", "East"],
        ),
        make_profile(6, budget_vnd=3.75e9 + 2),
        make_profile(7, target_bedrooms=4),
    ]
    unmatched_df = explain_unmatched(
        clean_sample_listings(spark, {}),
        make_dataframe(spark, "buyer_profiles", profiles),
    )
    assert collect_sorted_tuples(unmatched_df) == [
        (3, "incomplete", ["Nowhere"]),
        (4, "district", ["East", "north"]),
        (5, "budget", ["East"]),
        (6, "budget", []),
        (7, "bedrooms", []),
    ]


def test_suggests_segment_with_most_matches_only_when_preferred_has_none(spark):
    cluster_id_col = F.lit([2, 1, 0, 0]).cast("array<long>")[F.col("id")]
    listings_df = clean_sample_listings(
        spark, at(50), at(51), at(10), at(20)
    ).withColumn("cluster_id", cluster_id_col)
    profiles = [
        make_profile(i, preferred_cluster=cluster_id)
        for i, cluster_id in enumerate([2, 0, 9, None])
    ]
    profiles.append(make_profile(4, budget_vnd=1, preferred_cluster=9))
    profiles_df = make_dataframe(spark, "buyer_profiles", profiles)
    assert collect_sorted_tuples(
        compute_segment_reach(listings_df, profiles_df, [0, 1, 2])
    ) == [
        (0, 2, 2, 1, 3_000_000_000, 3_000_000_000, None, None),
        (1, 0, 2, 0, 600_000_000, 1_200_000_000, 1, 1),
        (2, 9, 2, 0, None, None, 1, 1),
        (4, 9, 0, 0, None, None, None, None),
    ]
