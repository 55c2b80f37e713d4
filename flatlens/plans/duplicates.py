"""Detecting duplicate listings and reposts of the same flat."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.operators import duplicates
from flatlens.plans.stages import cleaned_listings
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import load


def dedup_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate listings by ``listing_id``, keeping the most recently posted row.

    Saves ``deduplicated_listings`` with all columns.
    """
    listings = load(spark, data_dir, "listings")
    latest = duplicates.get_latest_postings(
        listings, ["listing_id"], F.count("*").alias("copy_count")
    )
    saved = OutputFolder(spark, output_dir).table("deduplicated_listings", latest)
    return saved.select(
        "listing_id",
        "id",
        "posted_at",
        "title",
        "district",
        "ward",
        "total_price",
        "copy_count",
    )


def possible_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate listings by location, area, bedrooms and price."""
    return duplicates.find_duplicate_groups(cleaned_listings(spark, data_dir))


def possible_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member of each likely duplicate group, which scales to any group size."""
    return duplicates.find_duplicate_members(cleaned_listings(spark, data_dir))


def duplicate_flat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign flat ids by transitively linking reposts, allowing for price or coordinate changes."""
    return duplicates.assign_flat_ids(cleaned_listings(spark, data_dir))


def district_duplicate_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates and reposts affect each district's listing count and median price."""
    return duplicates.compute_district_duplicate_effect(
        cleaned_listings(spark, data_dir)
    )
