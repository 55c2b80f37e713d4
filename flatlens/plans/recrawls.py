"""Merging recrawled listings into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from flatlens.operators.recrawls import ListingStore
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import load


def _build_merged_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ListingStore:
    listings = load(spark, data_dir, "listings")
    recrawls = load(spark, data_dir, "listing_recrawls")
    store = ListingStore(spark, OutputFolder(spark, output_dir).path)
    store.start_from(listings)
    store.merge(recrawls)
    return store


def upsert_recrawled_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert recrawls into the stored listings, keeping the latest version of each listing.

    Maintains ``stored_listings``, which is initialised from the listings table on the first run.
    """
    stored_listings = _build_merged_store(spark, data_dir, output_dir).table.read()
    return stored_listings.select(
        "listing_id",
        "id",
        "change_type",
        "crawled_at",
        "status",
        "district",
        "ward",
        "area_m2",
        "total_price",
    )


def refresh_cleaned_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply recrawls to the cleaned table and report added, replaced, removed and rejected rows.

    Maintains ``stored_listings``, ``cleaned_listings``, ``cleaning_log`` and ``refresh_bases``.
    """
    amenities = load(spark, data_dir, "neighborhood_amenities")
    store = _build_merged_store(spark, data_dir, output_dir)
    store.refresh_cleaned(amenities)
    return store.cleaned_changes(amenities)
