"""Tests that approximate jobs stay within their documented error bounds."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from flatlens.models.tiers import with_tiers
from flatlens.operators.cleaning import filter_priced
from flatlens.operators.quantiles import QUARTILES
from flatlens.plans import amenities, exploration, profiling
from flatlens.plans.stages import cleaned_listings
from flatlens.schemas import DOUBLE, build_schema
from flatlens.sources.tables import create_local_dataframe
from tests.support import (
    make_listing,
    get_sample_dir,
    collect_sorted_tuples,
    write_tables,
)


def test_distinct_estimates_are_within_five_percent(spark):
    listings_pdf = pd.read_parquet(f"{get_sample_dir('sf0.1')}/listings.parquet")
    for row in profiling.approx_distinct_values(
        spark, get_sample_dir("sf0.1")
    ).collect():
        values = listings_pdf[row.column_name]
        assert row.non_null_count == values.count()
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05)


def test_distinct_count_includes_empty_string_and_excludes_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, listings=[make_listing(1, title=""), make_listing(2, title="")]
    )
    estimates = profiling.approx_distinct_values(spark, data_dir).collect()
    counts_by_column = {name: counts for name, *counts in estimates}
    assert (counts_by_column["title"], counts_by_column["street"]) == ([2, 1], [0, 0])


def test_approx_quartiles_are_within_one_percent_rank_error(spark):
    sample_dir = get_sample_dir("sf0.1")
    listings_df = filter_priced(cleaned_listings(spark, sample_dir))
    prices_pdf = listings_df.select("district_clean", "price_per_m2").toPandas()
    estimates = exploration.approx_district_price_quantiles(spark, sample_dir).collect()
    assert len(estimates) == prices_pdf.district_clean.nunique() + 1
    for row in estimates:
        prices = prices_pdf.price_per_m2[
            row.is_total | (prices_pdf.district_clean == row.district_clean)
        ]
        assert row.listing_count == len(prices)
        for name, probability in QUARTILES.items():
            assert (prices < row[name]).sum() <= (probability + 0.01) * len(prices) + 1
            assert (prices <= row[name]).sum() >= (probability - 0.01) * len(prices) - 1


def min_within_tier_sse(scores) -> float:
    sorted_scores = np.sort(scores)
    return min(
        sum(len(tier) * tier.var() for tier in np.split(sorted_scores, split_indices))
        for split_indices in combinations(range(1, len(sorted_scores)), 2)
    )


def test_amenity_tiers_minimize_within_tier_sse(spark, data_dir):
    tiers_pdf = (
        amenities.district_amenity_tiers(spark, data_dir)
        .toPandas()
        .sort_values("mean_score")
    )
    assert tiers_pdf.tier.is_monotonic_increasing and set(tiers_pdf.tier) == {0, 1, 2}
    assert np.allclose(
        tiers_pdf.groupby("tier").mean_score.transform("mean"), tiers_pdf.tier_mean
    )
    sse = ((tiers_pdf.mean_score - tiers_pdf.tier_mean) ** 2).sum()
    assert sse == pytest.approx(min_within_tier_sse(tiers_pdf.mean_score))


def compute_within_tier_sse(spark, scores) -> float:
    tiers_pdf = with_tiers(
        create_local_dataframe(spark, zip(scores), build_schema(score=DOUBLE)), "score"
    ).toPandas()
    return ((tiers_pdf.score - tiers_pdf.tier_mean) ** 2).sum()


@pytest.mark.parametrize("outliers", [[], [-1e12]], ids=["plain", "with an outlier"])
def test_tiers_are_near_optimal_for_many_scores(spark, outliers):
    scores = np.append(1000 + np.random.default_rng(3).lognormal(0, 1, 120), outliers)
    assert compute_within_tier_sse(spark, scores) <= 1.01 * min_within_tier_sse(scores)


def test_separates_two_close_clusters_far_from_other_scores(spark):
    offsets = np.arange(2600) / 100
    scores = np.concatenate([np.full(6000, 5.0), 20_050 + offsets, 20_150 + offsets])
    assert compute_within_tier_sse(spark, scores) == pytest.approx(
        2 * len(offsets) * offsets.var()
    )


@pytest.mark.parametrize(
    "scores, expected",
    [([], []), ([2.0, 1.0, 2.0], [(1.0, 0, 1.0), (2.0, 1, 2.0), (2.0, 1, 2.0)])],
)
def test_fewer_than_three_distinct_scores_each_form_a_tier(spark, scores, expected):
    df = create_local_dataframe(spark, zip(scores), build_schema(score=DOUBLE))
    assert collect_sorted_tuples(with_tiers(df, "score")) == expected
