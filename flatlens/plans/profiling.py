"""Profiling raw listings before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.operators import profiling
from flatlens.operators.cleaning import decode
from flatlens.sources.tables import load

_DISTINCT_COUNT_COLUMNS = (
    "listing_id",
    "title",
    "description",
    "project_name",
    "province",
    "district",
    "ward",
    "street",
)


def profile_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw listings: table size, column types and missing values per column."""
    return profiling.profile_columns(load(spark, data_dir, "listings"))


def raw_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw district spellings, with the ranges of direction codes and areas."""
    return profiling.profile_district_spellings(load(spark, data_dir, "listings"))


def direction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings by compass direction, including those with a missing direction."""
    decoded = decode(load(spark, data_dir, "listings"))
    return decoded.groupBy("direction_clean").agg(F.count("*").alias("listing_count"))


def listing_preview(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Preview the first and last raw listings, ordered by ``listing_id``."""
    listings = load(spark, data_dir, "listings").select(
        "id", "listing_id", "title", "district", "total_price", "posted_at"
    )
    return profiling.get_head_and_tail(listings, ["listing_id", "id"], count)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the raw listing id, text, project and location columns."""
    return profiling.estimate_distinct_counts(
        load(spark, data_dir, "listings"), _DISTINCT_COUNT_COLUMNS
    )
