"""Streaming jobs that maintain tables of running aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.functions.amenities import amenity_score
from flatlens.functions.dates import month_of
from flatlens.functions.rules import OUTLIER_RULES
from flatlens.operators.amenities import count_amenities_by_district
from flatlens.operators.cleaning import clean, with_cleaning_decision
from flatlens.operators.recrawls import get_latest_crawls
from flatlens.sources.outputs import OutputFolder
from flatlens.streaming.runner import FILES_PER_BATCH, read_stream, upsert_into_table

# A record counts as late when it is stored more than this long after it was crawled.
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def stream_latest_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest crawled version and the version count of each listing.

    Upserts into ``latest_listings``.
    """
    records = (
        read_stream(spark, data_dir, "listing_recrawls", files_per_batch)
        .select("listing_id", "id", "crawled_at", "status", "district", "total_price")
        .dropDuplicates(["id"])
    )
    history_aggs = F.count("*").alias("version_count"), F.min("crawled_at").alias(
        "first_crawled_at"
    )
    output = OutputFolder(spark, output_dir).subfolder("latest_listings")
    return upsert_into_table(
        get_latest_crawls(records, *history_aggs), output, ["listing_id"]
    )


def stream_crawl_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track daily crawl quality: volume, duplicates, late records, outliers and missing districts.

    Upserts into ``crawl_quality``.
    """
    issue_type = F.col("issue_type")
    flagged_records = with_cleaning_decision(
        read_stream(spark, data_dir, "listing_recrawls", files_per_batch)
    )
    quality_flags = flagged_records.select(
        "id",
        F.to_date("crawled_at").alias("crawl_date"),
        (
            F.col("db_updated_at") > F.col("crawled_at") + F.expr(LATENESS_THRESHOLD)
        ).alias("is_late"),
        issue_type,
        issue_type.isNull().alias("is_kept"),
        F.col("district_clean").isNull().alias("lacks_district"),
    )
    # Date-only rows count all deliveries, including duplicates; deduplicated rows carry the flags.
    events = quality_flags.select("crawl_date").unionByName(
        quality_flags.dropDuplicates(["id"]), allowMissingColumns=True
    )
    daily_metrics = events.groupBy("crawl_date").agg(
        F.count_if(F.col("id").isNull()).alias("delivered_count"),
        F.count("id").alias("record_count"),
        F.count_if("is_late").alias("late_count"),
        *(
            F.count_if(issue_type == rule.issue_type).alias(rule.issue_type)
            for rule in OUTLIER_RULES
        ),
        F.count_if("is_kept").alias("kept_count"),
        F.count_if("lacks_district").alias("missing_district"),
    )
    output = OutputFolder(spark, output_dir).subfolder("crawl_quality")
    return upsert_into_table(daily_metrics, output, ["crawl_date"])


def stream_monthly_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain exact distinct listing counts by posting month and district.

    Upserts into ``monthly_postings``.
    """
    keys = ["posted_month", "district_clean"]
    counts = (
        clean(read_stream(spark, data_dir, "listing_recrawls", files_per_batch))
        .select(
            month_of("posted_at").alias("posted_month"), "district_clean", "listing_id"
        )
        .dropna()
        .dropDuplicates()
        .groupBy(*keys)
        .agg(F.count("*").alias("listing_count"))
    )
    output = OutputFolder(spark, output_dir).subfolder("monthly_postings")
    return upsert_into_table(counts, output, keys)


def stream_amenity_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain amenity counts and scores by district, ignoring duplicates from map request retries.

    Upserts into ``amenity_counts``.
    """
    counts = count_amenities_by_district(
        read_stream(spark, data_dir, "map_elements", files_per_batch)
    )
    district_scores = counts.withColumn("amenity_score", amenity_score())
    output = OutputFolder(spark, output_dir).subfolder("amenity_counts")
    return upsert_into_table(district_scores, output, ["district"])
