"""Cleaning, validating and exporting listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.functions.prices import price_band
from flatlens.functions.rules import STRICT_RULES
from flatlens.operators import cleaning, outliers
from flatlens.plans import stages
from flatlens.schemas import LONG, TEXT, build_schema
from flatlens.sources.listings import read_listings
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import load, create_local_dataframe, get_table_path


def _load_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, get_table_path(data_dir, "listings"))


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode crawled listings, drop outliers and recompute the price per square metre.

    Saves ``cleaned_listings`` with all columns, ``cleaning_log`` and ``error_summary``.
    """
    output = OutputFolder(spark, output_dir)
    cleaned, _ = stages.save_cleaned(
        _load_raw_listings(spark, data_dir), output, output
    )
    return cleaned.select(
        "id",
        "listing_id",
        "district_clean",
        "ward",
        "project_name",
        "area_m2",
        "bedrooms",
        "total_price",
        "price_per_m2",
        "direction_clean",
        "furnishing_label",
        "legal_label",
        "direction_code",
        "balcony_code",
        "furnishing_code",
        "legal_code",
    )


def cleaning_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an audit log of dropped listings, with the first cleaning rule each one failed.

    Saves ``cleaning_log``.
    """
    log = cleaning.drop_log(_load_raw_listings(spark, data_dir))
    return OutputFolder(spark, output_dir).table("cleaning_log", log)


def cleaning_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cleaning row counts: dropped by issue type, missing a district, and remaining.

    Saves ``error_summary``.
    """
    counts = cleaning.compute_cleaning_counts(
        _load_raw_listings(spark, data_dir)
    ).first()
    OutputFolder(spark, output_dir).text(
        "error_summary", cleaning.format_error_summary(counts)
    )
    measures = [
        item for item in counts.asDict().items() if not item[0].startswith("lacks_")
    ]
    return create_local_dataframe(
        spark, measures, build_schema(measure=TEXT, row_count=LONG)
    )


def strict_price_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean with an additional unit price limit of 500 million and return the cleaning log.

    Saves ``cleaned_listings``, ``cleaning_log`` and ``error_summary``.
    """
    output = OutputFolder(spark, output_dir)
    _, log = stages.save_cleaned(
        _load_raw_listings(spark, data_dir), output, output, STRICT_RULES
    )
    return log


def validate_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that each listing has a positive area and unit price.

    Valid rows get a price band. Invalid rows get a reason and are saved as ``invalid_listings``.
    """
    validated = cleaning.validate(load(spark, data_dir, "listings"))
    invalid = validated.filter(F.col("invalid_reason").isNotNull())
    OutputFolder(spark, output_dir).table(
        "invalid_listings", invalid.drop("price_band")
    )
    return validated.select(
        "id", "listing_id", "area_m2", "price_per_m2", "invalid_reason", "price_band"
    )


def iqr_price_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return listings whose unit price is outside the market-wide IQR outlier bounds.

    Saves the non-outliers as ``remaining_listings``.
    """
    cleaned = stages.cleaned_listings(spark, data_dir)
    flagged = outliers.with_iqr_outlier_side(cleaned)
    is_inlier = F.col("side").isNull()
    remaining = flagged.filter(is_inlier).select(*cleaned.columns)
    OutputFolder(spark, output_dir).table("remaining_listings", remaining)
    return flagged.filter(~is_inlier).select(
        "id", "listing_id", "price_per_m2", "side", "lower_limit", "upper_limit"
    )


def three_sigma_price_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return listings with an absolute price z-score above 3, which are likely fake or mistyped.

    Saves the non-outliers as ``remaining_listings``.
    """
    scored = outliers.with_z_score(stages.cleaned_listings(spark, data_dir))
    is_outlier = F.coalesce(F.abs("z_score") > 3, F.lit(False))
    remaining = scored.filter(~is_outlier).drop("z_score")
    OutputFolder(spark, output_dir).table("remaining_listings", remaining)
    return scored.filter(is_outlier).select(
        "id", "listing_id", "price_per_m2", "z_score"
    )


def stated_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose stated unit price is missing or over 1% off the recomputed value."""
    return cleaning.find_price_mismatches(load(spark, data_dir, "listings"))


def export_listing_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export priced listings with their price band as JSON records for downstream systems.

    Saves ``listing_records`` and returns the data read back from the export.
    """
    records = cleaning.filter_priced(stages.cleaned_listings(spark, data_dir)).select(
        "id",
        "listing_id",
        "district_clean",
        "area_m2",
        "bedrooms",
        "total_price",
        "price_per_m2",
        "ward",
        "bathrooms",
        "direction_code",
        "direction_clean",
        "balcony_code",
        "furnishing_code",
        "legal_code",
        "latitude",
        "longitude",
        "project_name",
        "apartment_type",
        "property_type",
        price_band(F.col("price_per_m2")).alias("price_band"),
    )
    return OutputFolder(spark, output_dir).json("listing_records", records)


def export_cleaned_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export cleaned listings as CSV that round-trips, including multi-line descriptions.

    Saves ``cleaned_listings`` with all columns and returns the data read back from the export.
    """
    cleaned = stages.cleaned_listings(spark, data_dir)
    exported = OutputFolder(spark, output_dir).csv("cleaned_listings", cleaned)
    return exported.select(
        "id",
        "listing_id",
        "title",
        "description",
        "project_name",
        "district_clean",
        "ward",
        "area_m2",
        "total_price",
        "price_text",
        "price_per_m2",
        "posted_at",
        "crawled_at",
    )
