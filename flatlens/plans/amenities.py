"""Jobs that build the ward amenity table and join it to listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.functions.places import location_label
from flatlens.models.tiers import with_tiers
from flatlens.operators import amenities
from flatlens.operators.amenities import WARD_KEY
from flatlens.operators.cleaning import decode
from flatlens.operators.ranking import with_global_rank
from flatlens.plans import stages
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import materialize
from flatlens.sources.tables import load


def _load_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "neighborhood_amenities")


def enrich_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean listings and enrich them with their ward's amenity score.

    Writes ``enriched_listings`` with all columns and ``enrichment_report`` with score coverage.
    """
    cleaned_df = stages.cleaned_listings(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return stages.save_enriched(
        cleaned_df, _load_amenities(spark, data_dir), output
    ).select(
        "id",
        "listing_id",
        *WARD_KEY,
        "area_m2",
        "bedrooms",
        "total_price",
        "price_per_m2",
        "amenity_score",
    )


def build_ward_amenities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listings_path: str | None = None,
    map_elements_path: str | None = None,
) -> DataFrame:
    """Build the ward amenity table from map elements: five amenity counts per district and a score.

    Writes ``neighborhood_amenities`` and ``districts_without_map_data`` as CSV.
    """
    listings_df = load(spark, data_dir, "listings", listings_path)
    map_elements_df = load(spark, data_dir, "map_elements", map_elements_path)
    return stages.save_ward_amenities(
        listings_df, map_elements_df, OutputFolder(spark, output_dir)
    )


def map_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count map elements per district and amenity tag, as a breakdown of the five amenity counts."""
    return amenities.count_elements_by_tag(load(spark, data_dir, "map_elements"))


def ward_locations(
    spark: SparkSession, data_dir: str, *, batch_size: int = 100
) -> DataFrame:
    """List the wards that have listings, with a row number, label and score, for batch rating."""
    wards_df = (
        decode(load(spark, data_dir, "listings")).select(*WARD_KEY).dropna().distinct()
    )
    scores_df = amenities.compute_ward_means(
        _load_amenities(spark, data_dir), "amenity_score"
    )
    return with_global_rank(
        wards_df.join(scores_df, WARD_KEY, "left"), WARD_KEY, "pair_no", "bigint"
    ).select(
        *WARD_KEY,
        location_label(*WARD_KEY).alias("location_label"),
        "pair_no",
        (F.col("pair_no") <= batch_size).alias("in_first_batch"),
        "amenity_score",
    )


def amenity_district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the districts in the amenity table by mean ward score."""
    scores_df = amenities.compute_district_scores(_load_amenities(spark, data_dir))
    return with_global_rank(
        scores_df, [F.desc_nulls_last("mean_score"), "district_clean"], "score_rank"
    )


def amenity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amenity score coverage of cleaned listings, per district and overall."""
    cleaned_df = stages.cleaned_listings(spark, data_dir)
    return amenities.compute_score_coverage(
        cleaned_df, _load_amenities(spark, data_dir)
    )


def fill_amenity_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the amenity score of listings in unrated wards with the district median."""
    imputed_df = amenities.fill_with_district_median(
        stages.load_enriched_listings(spark, data_dir)
    )
    return imputed_df.select(
        "id", "listing_id", *WARD_KEY, "amenity_score", "score_source"
    )


def amenity_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by their listings' mean amenity score, with a breakdown by amenity type."""
    cleaned_df = stages.cleaned_listings(spark, data_dir)
    return amenities.by_district(cleaned_df, _load_amenities(spark, data_dir))


def district_amenity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts into three market tiers by their amenity score."""
    scores_df = amenities.compute_district_scores(_load_amenities(spark, data_dir))
    return with_tiers(materialize(scores_df.drop("ward_count").dropna()), "mean_score")
