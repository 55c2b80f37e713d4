"""Recommending listings to buyers and diagnosing unmatched buyer profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.models.scaling import NumericScaling
from flatlens.models.split import split_priced_listings, train_rows
from flatlens.models.stored_segments import StoredSegments
from flatlens.operators.amenities import with_amenity_score
from flatlens.operators.cleaning import filter_priced
from flatlens.operators.duplicates import OFFER_KEY, deduplicate_offers
from flatlens.operators.market import listings_by_district
from flatlens.plans import stages
from flatlens.recommend.candidates import candidate_figures
from flatlens.recommend.engine import Buyer, recommend, recommend_to
from flatlens.recommend.reach import compute_segment_reach
from flatlens.recommend.scoring import SCORE_COLUMNS, TOP_COUNT
from flatlens.recommend.unmatched import explain_unmatched
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import load


def _load_stored_segments(spark: SparkSession, data_dir: str) -> StoredSegments:
    scaling = NumericScaling.fit(
        train_rows(split_priced_listings(stages.cleaned_listings(spark, data_dir)))
    )
    return StoredSegments.of(load(spark, data_dir, "segment_centers"), scaling)


def recommend_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five listings per buyer profile, scored on budget, area and amenities.

    Saves ``recommendations`` with all listing columns and the score components.
    """
    cleaned = stages.cleaned_listings(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    offers = with_amenity_score(
        cleaned, load(spark, data_dir, "neighborhood_amenities")
    )
    profiles = load(spark, data_dir, "buyer_profiles")
    return stages.save_recommendations(offers, cleaned, profiles, output).select(
        "profile_id",
        "score_rank",
        "profile_name",
        "id",
        "listing_id",
        "district_clean",
        "total_price",
        "score_price",
        "score_area",
        "score_amenity",
        "score_total",
    )


def recommend_with_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five listings per buyer, with a bonus for their preferred stored segment.

    Saves ``recommendations`` with all listing columns and the score components.
    """
    cleaned = stages.cleaned_listings(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    enriched = with_amenity_score(
        cleaned, load(spark, data_dir, "neighborhood_amenities")
    )
    profiles = load(spark, data_dir, "buyer_profiles")
    offers = _load_stored_segments(spark, data_dir).label(enriched)
    return stages.save_recommendations(offers, cleaned, profiles, output).select(
        "profile_id", "score_rank", "id", "listing_id", "cluster_id", *SCORE_COLUMNS
    )


def recommend_distinct_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five distinct flats per buyer, removing duplicates and reposts first."""
    listings = filter_priced(stages.cleaned_listings(spark, data_dir))
    projected = listings.select(
        "id", "listing_id", "posted_at", "price_per_m2", *OFFER_KEY
    )
    amenities = load(spark, data_dir, "neighborhood_amenities")
    offers = with_amenity_score(deduplicate_offers(projected), amenities)
    return recommend(
        offers, load(spark, data_dir, "buyer_profiles"), carry=["ward"]
    ).select(
        "profile_id",
        "score_rank",
        "id",
        "listing_id",
        "district_clean",
        "ward",
        "area_m2",
        "total_price",
        "score_total",
    )


def recommend_single_buyer(
    spark: SparkSession,
    data_dir: str,
    *,
    budget_vnd: float = 3e9,
    target_bedrooms: int = 2,
    target_area_m2: float = 65.0,
    districts: Sequence[str] = (),
    count: int = TOP_COUNT,
) -> DataFrame:
    """Recommend cleaned listings to a single buyer, without amenity or segment scoring."""
    buyer = Buyer(budget_vnd, target_bedrooms, target_area_m2, districts)
    return recommend_to(buyer, stages.cleaned_listings(spark, data_dir), count).select(
        "score_rank",
        "id",
        "listing_id",
        "total_price",
        "area_m2",
        "bedrooms",
        *SCORE_COLUMNS,
    )


def recommend_buyer_full_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    budget_vnd: float = 3e9,
    target_bedrooms: int = 2,
    target_area_m2: float = 65.0,
    preferred_cluster: int | None = 0,
    districts: Sequence[str] = (),
    busiest_districts: int = 2,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Recommend listings to a single buyer, scored on price, area, segment and amenities.

    If ``districts`` is empty, searches the top ``busiest_districts`` districts by listing count,
    or all districts if that is 0. Saves ``recommendations`` with all listing columns and the
    score components.
    """
    if not districts and busiest_districts:
        ranking = listings_by_district(stages.cleaned_listings(spark, data_dir))
        top_districts = ranking.filter(F.col("count_rank") <= busiest_districts).select(
            "district_clean"
        )
        districts = [name for (name,) in top_districts.collect()]
    buyer = Buyer(
        budget_vnd, target_bedrooms, target_area_m2, districts, preferred_cluster
    )
    enriched = filter_priced(stages.load_enriched_listings(spark, data_dir))
    if load(spark, data_dir, "segment_centers").isEmpty():
        offers = enriched.withColumn("cluster_id", F.lit(None).cast("bigint"))
    else:
        offers = _load_stored_segments(spark, data_dir).label(enriched)
    recommendations = recommend_to(buyer, offers, count)
    saved = OutputFolder(spark, output_dir).table("recommendations", recommendations)
    return saved.select(
        "score_rank",
        "id",
        "listing_id",
        "district_clean",
        "ward",
        "total_price",
        "area_m2",
        "bedrooms",
        "amenity_score",
        "cluster_id",
        *SCORE_COLUMNS,
    )


def preferred_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each buyer's preferred segment for candidates and suggest a fallback if it has none."""
    stored_segments = _load_stored_segments(spark, data_dir)
    offers = stored_segments.label(
        filter_priced(stages.cleaned_listings(spark, data_dir))
    )
    return compute_segment_reach(
        offers, load(spark, data_dir, "buyer_profiles"), stored_segments.centers
    )


def profile_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and price range of listings that pass each buyer's hard filters."""
    profiles = load(spark, data_dir, "buyer_profiles")
    offers = filter_priced(stages.load_enriched_listings(spark, data_dir))
    candidate_stats = candidate_figures(offers, profiles)
    profile_stats = profiles.select("profile_id").join(
        candidate_stats, "profile_id", "left"
    )
    return profile_stats.fillna({"candidate_count": 0})


def unmatched_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer profiles with no candidates, and the filter or misspelt district responsible."""
    offers = filter_priced(stages.cleaned_listings(spark, data_dir))
    return explain_unmatched(offers, load(spark, data_dir, "buyer_profiles"))
