import random

import numpy as np
import pytest

from flatlens.operators.cleaning import clean
from flatlens.plans import recommendations
from flatlens.schemas import DOUBLE, LISTINGS_SCHEMA, LONG, TEXT, build_schema
from flatlens.sources.storage import materialize
from flatlens.sources.tables import create_local_dataframe
from tests.support import make_dataframe, make_profile, collect_sorted_tuples

OFFERS_SCHEMA = build_schema(
    id=LONG,
    listing_id=LONG,
    district_clean=TEXT,
    bedrooms=DOUBLE,
    total_price=LONG,
    area_m2=DOUBLE,
    price_per_m2=DOUBLE,
    amenity_score=DOUBLE,
    cluster_id=LONG,
)


@pytest.fixture(scope="module")
def offers():
    """Generate synthetic offers skewed toward one district, 10% of them near-duplicates."""
    rng, rows = random.Random(5), []
    for offer_id in range(20_000):
        price = rng.randrange(200, 450) * 10_000_000
        area = rng.randrange(400, 900) / 10
        district = rng.choice(["Hot"] * 8 + ["Cold", None])
        bedrooms = rng.choice([1.0, 2.0, 2.0, 2.5, 3.0, 3.5, None])
        amenity_score = rng.choice(
            [None, 0.0, -3.0, 6.0, 6.0 + 1e-12, round(rng.uniform(1, 9), 1)]
        )
        if offer_id % 10 == 0:
            district = "Hot"
            bedrooms = 2.0
            price = 3_000_000_000
            area = 60.0
            amenity_score = 9.0
        values = (
            district,
            bedrooms,
            price,
            area,
            price / area,
            amenity_score,
            rng.choice([0, 1, None]),
        )
        rows.append(
            dict(zip(OFFERS_SCHEMA.names, (offer_id, rng.randrange(15_000), *values)))
        )
    return rows


@pytest.fixture(scope="module")
def buyers():
    rng = random.Random(6)
    return [make_profile(0, preferred_districts=None, preferred_cluster=None)] + [
        make_profile(
            profile_id,
            budget_vnd=rng.choice([1.7e9, 2.5e9, 3e9, 5.6e9, rng.uniform(2e9, 5e9)]),
            target_bedrooms=rng.randrange(5),
            target_area_m2=rng.choice([0.5, 30.0, 60.0, 200.0, rng.uniform(40, 90)]),
            preferred_districts=rng.choice(
                [[], ["Hot"], ["Cold"], ["Cold", "Hot", "Cold"]]
            ),
            preferred_cluster=rng.choice([None, 0, 1, 9]),
        )
        for profile_id in range(1, 80)
    ]


@pytest.fixture(scope="module")
def market(spark, offers, buyers):
    offers_df = materialize(
        create_local_dataframe(
            spark, (offer.values() for offer in offers), OFFERS_SCHEMA
        )
    )
    return offers_df, make_dataframe(spark, "buyer_profiles", buyers)


def filter_candidates(buyer, offers):
    budget = buyer["budget_vnd"]
    districts = buyer["preferred_districts"]
    return [
        offer
        for offer in offers
        if 0.8 * budget <= offer["total_price"] <= 1.2 * budget
        and offer["bedrooms"] is not None
        and abs(offer["bedrooms"] - buyer["target_bedrooms"]) <= 1
        and (not districts or offer["district_clean"] in districts)
    ]


def max_amenity_score(candidates):
    return max(
        {candidate["amenity_score"] for candidate in candidates} - {None}, default=0
    )


def rank_top_offers(buyer, offers, top_n):
    candidates = filter_candidates(buyer, offers)
    area_scale = max(buyer["target_area_m2"], 1)
    target_price_per_m2 = buyer["budget_vnd"] / area_scale
    max_amenity = max_amenity_score(candidates)

    def score(offer):
        is_preferred_cluster = (
            offer["cluster_id"] is not None
            and offer["cluster_id"] == buyer["preferred_cluster"]
        )
        return (
            (1 - abs(offer["price_per_m2"] - target_price_per_m2) / target_price_per_m2)
            + (1 - abs(offer["area_m2"] - buyer["target_area_m2"]) / area_scale)
            + 0.3 * is_preferred_cluster
            + (
                0.2 * (offer["amenity_score"] or 0) / max_amenity
                if max_amenity > 0
                else 0
            )
        )

    candidates.sort(
        key=lambda offer: (-round(score(offer), 9), offer["listing_id"], offer["id"])
    )
    return [
        (rank, offer["id"], score(offer))
        for rank, offer in enumerate(candidates[:top_n], 1)
    ]


def test_saved_recommendations_include_score_breakdown(spark, data_dir, tmp_path):
    recommendations.recommend_with_segments(spark, data_dir, str(tmp_path))
    saved_df = spark.read.parquet(f"{tmp_path}/recommendations.parquet")
    assert {"profile_name", "amenity_score", *LISTINGS_SCHEMA.names} <= set(
        saved_df.columns
    )
    for row in saved_df.collect():
        components = {
            name: row[f"score_{name}"]
            for name in ("price", "area", "segment", "amenity")
        }
        assert row.score_components == components
        assert row.score_total == pytest.approx(sum(components.values()))
